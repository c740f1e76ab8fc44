"""Organisation tree, managed buckets and the scope of each bucket.

A scoped list covers a root unit and every unit below it.  The tree is small
(one row per library unit), but one of any size and depth is expanded, even with
cyclic ``parent_ou`` chains.  The closure is the only table broadcast into the
fact joins, and only after its row count has been checked.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans import specs as S
from ..session import shared_dir
from ..sources.catalog import Catalog

# A broadcast side may hold at most this many rows.
BROADCAST_ROWS = 2_000_000

# A tree of at most this many units is expanded on the driver, in no time.
SMALL_TREE = 10_000


def fits_broadcast(rows: int | None) -> bool:
    """Whether a table of at most ``rows`` rows (None: unknown) may be broadcast."""
    return rows is not None and rows <= BROADCAST_ROWS


def maybe_broadcast(df: DataFrame, rows: int | None) -> DataFrame:
    """Broadcast ``df`` when its row count (or a proven bound) is small enough.

    Beyond the limit the frame is returned as it is, and the planner uses a
    shuffle join instead.
    """
    return F.broadcast(df) if fits_broadcast(rows) else df


def org_descendants(org_unit: DataFrame) -> DataFrame:
    """Every unit paired with itself and each unit below it: ``(root, org_id, depth)``.

    Each pair appears once, at its smallest depth.  A unit whose parent does
    not exist still heads its own subtree.  Links that form a cycle end where
    they add no new pair.  Trees of up to ``SMALL_TREE`` units are walked at once.
    """
    pairs = small_tree(org_unit)
    return expand(_links(org_unit)) if pairs is None else org_unit.sparkSession.createDataFrame(pairs)


def _links(org_unit: DataFrame) -> DataFrame:
    return org_unit.select(F.col("id").cast("int").alias("id"), F.col("parent_ou").cast("int").alias("parent_ou"))


def small_tree(org_unit: DataFrame) -> pa.Table | None:
    """The pairs of a tree of at most ``SMALL_TREE`` units, None for a larger one."""
    few = _links(org_unit).limit(SMALL_TREE + 1).collect()
    pairs = walk(few) if len(few) <= SMALL_TREE else None
    return None if pairs is None else pa.table(dict(zip(("root", "org_id", "depth"), pairs, strict=True)))


def walk(units: list) -> list[pa.Array] | None:
    """The pairs of a small tree as columns; None if there are more than a broadcast may hold."""
    below: dict[int, list[int]] = {}
    for unit, parent in units:
        below.setdefault(parent, []).append(unit)
    known, pairs = {unit for unit, _ in units}, []
    for root in known:
        found, level = {root}, [root]
        pairs.append((root, root, 0))
        while level := [unit for parent in level for unit in below.get(parent, ()) if unit not in found]:
            level = list(dict.fromkeys(level))
            found.update(level)
            depth = pairs[-1][2] + 1
            pairs += [(root, unit, depth) for unit in level]
        if len(pairs) > BROADCAST_ROWS:
            return None
    return [pa.array([pair[at] for pair in pairs], pa.int32()) for at in range(3)]


def expand(units: DataFrame) -> DataFrame:
    """The pairs of a tree of any size, ``(id, parent_ou)``.

    Joining the pairs with themselves doubles their reach, so a tree of any depth
    takes a few steps.
    """
    shared_dir(units.sparkSession)
    own = units.select(F.col("id").alias("root"), F.col("id").alias("org_id"), F.lit(0).alias("depth"))
    links = (units.join(units.select(F.col("id").alias("parent_ou")).distinct(), "parent_ou")
             .select(F.col("parent_ou").alias("root"), F.col("id").alias("org_id"),
                     F.lit(1).alias("depth")))

    def nearest(pairs: DataFrame) -> DataFrame:
        # Stored in the shared checkpoint folder, so that plans do not nest.
        return pairs.groupBy("root", "org_id").agg(F.min("depth").alias("depth")).checkpoint()

    pairs = nearest(own.union(links))
    found = pairs.count()
    while True:
        further = pairs.select(F.col("root").alias("org_id"), F.col("org_id").alias("below"),
                               F.col("depth").alias("more")).where("more > 0")
        pairs = nearest(pairs.union(pairs.where("depth > 0").join(further, "org_id").select(
            "root", F.col("below").alias("org_id"), (F.col("depth") + F.col("more")).alias("depth"))))
        before, found = found, pairs.count()
        if found == before:
            return pairs


def managed_buckets(bucket: DataFrame, usr: DataFrame, org_unit: DataFrame,
                    types: Iterable[S.ListSpec] = S.MANAGED) -> DataFrame:
    """Buckets whose description is exactly a managed type, with level and scope root.

    ``root`` is NULL for consortium lists, the owner's home unit for branch
    lists and that unit's parent for system lists; it is also NULL when the
    owner, the home unit or the parent is missing.
    """
    types = list(types)
    levels = F.create_map(*[x for s in types for x in (F.lit(s.description), F.lit(s.level))])
    b = (bucket.where(F.col("description").isin([s.description for s in types]))
         .select(F.col("id").alias("bucket"), "description", "owner")
         .withColumn("level", levels[F.col("description")]))
    owners = usr.select(F.col("id").alias("owner"), "home_ou")
    units = org_unit.select(F.col("id").alias("home_ou"), F.col("id").alias("home_id"), "parent_ou")
    joined = b.join(owners, "owner", "left").join(units, "home_ou", "left")
    root = (F.when(F.col("level") == "branch", F.col("home_id"))
            .when(F.col("level") == "system", F.col("parent_ou"))
            .otherwise(F.lit(None)).cast("int"))
    return joined.select("bucket", "description", "level", root.alias("root"))


def bucket_scope_units(managed: DataFrame, closure: DataFrame) -> DataFrame:
    """For scoped managed buckets with a root: ``(bucket, root, org_id)``."""
    scoped = managed.where((F.col("level") != "all") & F.col("root").isNotNull())
    return scoped.select("bucket", "root").join(
        maybe_broadcast(closure.select("root", "org_id"), closure.count()), "root").select(
        "bucket", "root", "org_id")


def unit_closure(cat: Catalog) -> DataFrame:
    """``(root, org_id, depth)`` with every unit as a root, expanded once for each catalog object."""
    if cat.closure is None:
        cat.pairs = small_tree(cat.org_unit)
        cat.closure = expand(_links(cat.org_unit)) if cat.pairs is None else cat.spark.createDataFrame(cat.pairs)
    return cat.closure


def scope_closure(cat: Catalog, roots: DataFrame) -> tuple[DataFrame, int, int]:
    """The closure ``(root, org_id)`` for the distinct roots in ``roots.root``, with its numbers of rows and roots.

    A root's rows do not depend on which other units are roots, so they are
    taken from :func:`unit_closure`.  Those of a small tree need no further job.
    """
    closure = unit_closure(cat)
    wanted = roots.where(F.col("root").isNotNull()).select("root").distinct()
    if cat.pairs is not None:
        # Roots are units of the tree or parents it lacks: no more than it has rows.
        ids = pa.array([r.root for r in wanted.collect()], pa.int32())
        pairs = cat.pairs.filter(pc.is_in(cat.pairs["root"], ids)).select(["root", "org_id"])
        return cat.spark.createDataFrame(pairs), pairs.num_rows, len(pairs["root"].unique())
    shared_dir(cat.spark)
    pairs = closure.join(wanted, "root", "left_semi").select("root", "org_id").checkpoint()
    return pairs, *pairs.agg(F.count(F.lit(1)), F.count_distinct("root")).first()
