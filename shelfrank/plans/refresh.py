"""The nightly refresh: compute every managed list, then replace bucket members.

A refresh runs in three steps:

1. :func:`fresh_lists` computes the list of every managed bucket in one plan
   (one scope closure for all roots, one sub-plan per list type) and
   materialises it in the shared checkpoint folder, so every list exists
   before anything is written.
2. The lists that changed are written as a new version of their buckets'
   members (see :mod:`shelfrank.plans.store`).  A bucket is refreshed only when
   its list is non-empty; empty results, buckets without a scope, near-miss
   descriptions and other buckets keep their rows exactly, repeats included.
3. A log entry puts the version in force.  A run that stops at any point
   before leaves the members as they were, and a rerun simply writes another
   version: no bucket is ever half-replaced or given members twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import lists as L
from ..operators.scope import managed_buckets, maybe_broadcast
from ..sources.catalog import Catalog
from . import specs as S
from .store import MemberStore

# Passes of a refresh computed at the same time.
PASS_THREADS = 4

FRESH_COLUMNS = ["bucket", "description", "record", "position", "last_added", "checkouts"]


def shared_scope(cat: Catalog, managed: DataFrame) -> L.Scope:
    """One closure for the roots of every scoped managed bucket."""
    return L.Scope.for_roots(cat, managed.where(F.col("level") != "all"))


def restrict(scope: L.Scope, roots: DataFrame) -> L.Scope:
    """The scope limited to ``roots.root``; the size bounds stay valid upper bounds."""
    wanted = roots.select("root").where(F.col("root").isNotNull()).distinct()
    closure = scope.closure.join(maybe_broadcast(wanted, scope.roots), "root", "left_semi")
    return L.Scope(closure.checkpoint(), scope.rows, scope.roots)


def _as_fresh(df: DataFrame) -> DataFrame:
    cols = []
    for name, dtype in (("last_added", T.DateType()), ("checkouts", T.LongType())):
        cols.append(F.col(name) if name in df.columns else F.lit(None).cast(dtype).alias(name))
    return df.select("bucket", "description", "record",
                     F.col("position").cast("int").alias("position"), *cols)


def _groups(specs: tuple[S.ListSpec, ...]) -> list[list[S.ListSpec]]:
    """List types that share one pass: same computation and scope level."""
    groups: dict[tuple, list[S.ListSpec]] = {}
    for spec in specs:
        batched = spec.family == "borrowed" or (spec.family == "new" and spec.pool_size)
        key = (spec.family, spec.level, spec.years) if batched else (spec.key,)
        groups.setdefault(key, []).append(spec)
    return list(groups.values())


def ranked_lists(cat: Catalog, specs: list[S.ListSpec], as_of: str,
                 scope: L.Scope | None) -> DataFrame:
    """``(kind, root, record, position, value)`` for list types of one family and level."""
    spec = specs[0]
    if spec.family == "borrowed":
        return L.most_borrowed_many(cat, specs, as_of, scope)
    if spec.family == "new":
        return L.new_arrivals_many(cat, specs, scope)
    return L.compute(cat, spec, as_of, scope).withColumn("kind", F.lit(spec.key))


def fresh_lists(cat: Catalog, specs: tuple[S.ListSpec, ...], as_of: str,
                managed: DataFrame | None = None) -> DataFrame:
    """``(bucket, description, record, position, last_added, checkouts)`` for all types.

    Types of one family and scope level are computed in one pass (one read of
    the loans for all most-borrowed types, one copy pool pass for all
    new-arrival types), for the roots their buckets need, and each pass is
    materialised before the next starts.
    """
    if managed is None:
        managed = managed_buckets(cat.bucket, cat.usr, cat.org_unit, specs)
    scope = shared_scope(cat, managed) if any(s.scoped for s in specs) else None
    managed = managed.checkpoint()  # one row per managed bucket, read by every pass

    def one_pass(group: list[S.ListSpec]) -> DataFrame:
        kinds = F.create_map(*[x for s in group for x in (F.lit(s.description), F.lit(s.key))])
        buckets = (managed.where(F.col("description").isin([s.description for s in group]))
                   .select("bucket", "description", "root", kinds[F.col("description")].alias("kind")))
        if group[0].scoped:
            buckets = buckets.where(F.col("root").isNotNull())
            ranked = ranked_lists(cat, group, as_of, restrict(scope, buckets))
            bound = sum(s.limit for s in group) * scope.roots
        else:
            ranked = ranked_lists(cat, group, as_of, None)
            bound = sum(s.limit for s in group)
        ranked = maybe_broadcast(ranked.withColumnRenamed("root", "list_root")
                                 .withColumnRenamed("kind", "list_kind"), bound)
        joined = buckets.join(ranked, (buckets["kind"] == ranked["list_kind"])
                              & buckets["root"].eqNullSafe(ranked["list_root"]))
        # Each pass is materialised on its own: the lists are small, and one plan
        # holding every pass would grow past what the optimizer handles well.
        return _as_fresh(joined).checkpoint()

    return reduce(DataFrame.unionByName, run_passes(one_pass, _groups(specs)))


def run_passes(one_pass: Callable[[list[S.ListSpec]], DataFrame],
               groups: list[list[S.ListSpec]]) -> list[DataFrame]:
    """Materialise independent passes concurrently.

    Spark schedules jobs submitted from several driver threads side by side,
    so the small stages of one pass fill slots left idle by another.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(PASS_THREADS, len(groups)))) as pool:
        return list(pool.map(one_pass, groups))


def refresh_report(managed: DataFrame, fresh: DataFrame) -> DataFrame:
    """Status of each managed bucket: ``refreshed``, ``kept`` or ``no_scope``."""
    items = fresh.groupBy("bucket").agg(F.count(F.lit(1)).alias("items"))
    no_scope = (F.col("level") != "all") & F.col("root").isNull()
    n = F.coalesce(F.col("items"), F.lit(0)).cast("long")
    return (managed.join(items, "bucket", "left")
            .select("bucket", "description",
                    F.when(no_scope, "no_scope").when(n > 0, "refreshed").otherwise("kept")
                    .alias("status"),
                    F.when(no_scope, F.lit(0).cast("long")).otherwise(n).alias("items")))


def current_items(spark: SparkSession, target: str, initial: DataFrame) -> DataFrame:
    """The members in force: the stored ones of refreshed buckets, ``initial`` for all others."""
    return MemberStore(spark, target).items(initial)


def refresh(cat: Catalog, target: str, as_of: str,
            specs: tuple[S.ListSpec, ...] = S.NIGHTLY) -> tuple[DataFrame, DataFrame]:
    """Refresh the managed lists into ``target``; returns ``(bucket_item, report)``.

    Safe to rerun after a failure at any point: see the module notes.
    """
    managed = managed_buckets(cat.bucket, cat.usr, cat.org_unit, specs)
    # Every list is computed and stored before the first member is written.
    fresh = fresh_lists(cat, specs, as_of, managed)
    return publish(cat, target, managed, fresh, as_of)


def publish(cat: Catalog, target: str, managed: DataFrame, fresh: DataFrame,
            as_of: str) -> tuple[DataFrame, DataFrame]:
    """Put the ``fresh`` lists in force; returns ``(bucket_item, report)``.

    ``fresh`` holds materialised ``(bucket, description, record, position, ...)``
    rows for buckets of ``managed``.  Only lists that differ from the stored ones
    are written.  When another run publishes meanwhile, this one starts again
    from what is in force then.
    """
    store = MemberStore(cat.spark, target)
    report = refresh_report(managed, fresh)
    while True:
        entry = store.write(fresh.select("bucket", "record", "position"), as_of)
        reports = f"{target.rstrip('/')}/refresh_report/run={entry.number:012d}-{uuid.uuid4().hex[:12]}"
        report.write.parquet(reports)
        if store.commit(entry):
            return store.items(cat.bucket_item, entry), cat.spark.read.parquet(reports)


def list_changes(current: DataFrame, fresh: DataFrame) -> DataFrame:
    """Titles each refreshed bucket gains (``added``) and loses (``removed``)."""
    new = fresh.select("bucket", "record", "position")
    refreshed = maybe_broadcast(new.select("bucket").distinct(), fresh.count())
    old = (current.join(refreshed, "bucket", "left_semi")
           .select("bucket", F.col("target_biblio_record_entry").alias("record")).distinct())
    added = (new.join(old, ["bucket", "record"], "left_anti")
             .select("bucket", "record", F.lit("added").alias("change"), "position"))
    removed = (old.join(new, ["bucket", "record"], "left_anti")
               .select("bucket", "record", F.lit("removed").alias("change"),
                       F.lit(None).cast("int").alias("position")))
    return added.unionByName(removed)


def title_list_counts(fresh: DataFrame) -> DataFrame:
    """Per title: how many fresh lists feature it, of how many types, best position."""
    return fresh.groupBy("record").agg(
        F.countDistinct("bucket").alias("lists"),
        F.countDistinct("description").alias("types"),
        F.min("position").cast("int").alias("best_position"))


def lists_for_every_scope(cat: Catalog, as_of: str,
                          specs: tuple[S.ListSpec, ...] = S.SCOPED) -> DataFrame:
    """Every scoped list type computed with every organisation unit as its root."""
    from ..operators.lookups import all_units_scope
    scope = all_units_scope(cat)
    descriptions = F.create_map(*[x for s in specs for x in (F.lit(s.key), F.lit(s.description))])

    def one_pass(group: list[S.ListSpec]) -> DataFrame:
        ranked = ranked_lists(cat, group, as_of, scope)
        cols = []
        for name, dtype in (("last_added", T.DateType()), ("checkouts", T.LongType())):
            cols.append(F.col(name) if name in ranked.columns
                        else F.lit(None).cast(dtype).alias(name))
        return ranked.select(descriptions[F.col("kind")].alias("description"), "root",
                             "record", F.col("position").cast("int").alias("position"),
                             *cols).checkpoint()

    return reduce(DataFrame.unionByName, run_passes(one_pass, _groups(specs)))
