"""The four list computations, for all scope roots at once.

Every function returns ``(root, record, position, <value>)``: one ranked list
per scope root.  Consortium lists have the single root NULL.  Scoped lists
take a :class:`Scope`, the closure ``(root, org_id)`` of the roots wanted, and
compute every root in the same plan: facts are tagged with each root whose
scope holds them (a broadcast join with the closure, whose size is known), and
per-root cuts are ``row_number``/``dense_rank`` windows bounded by literals, so
Spark applies them as a partial limit before the shuffle and no root's rows
ever gather in one task.

Order of operations follows the list rules exactly, including the parts
that look odd: candidate pools are cut *before* titles are resolved, so a copy
whose title fails later tests still takes a pool slot; the "no title" group of
loans competes for a slot and is dropped only after the cut.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import predicates as P
from ..plans.specs import ListSpec
from ..sources.catalog import Catalog
from .joins import join_copies
from .scope import fits_broadcast, maybe_broadcast, scope_closure

# Days before the extract in which most roots' latest check-ins lie.
RECENT_DAYS = 32


def null_root() -> Column:
    """The root of consortium lists."""
    return F.lit(None).cast("int")


@dataclass(frozen=True)
class Scope:
    """Closure ``(root, org_id)`` of the roots a scoped list is computed for."""

    closure: DataFrame
    rows: int
    roots: int

    @classmethod
    def of(cls, closure: DataFrame) -> "Scope":
        """A scope over a stored closure, with its row and root counts (one job)."""
        # Every root pairs with itself, so the roots are the rows with root == org_id.
        sizes = closure.agg(F.count(F.lit(1)).alias("rows"),
                            F.count(F.when(F.col("root") == F.col("org_id"), 1)).alias("roots")).first()
        return cls(closure, sizes["rows"], max(sizes["roots"], 1))

    @classmethod
    def for_roots(cls, cat: Catalog, roots: DataFrame) -> "Scope":
        """The scope of the roots in ``roots.root``."""
        closure, rows, count = scope_closure(cat, roots)
        return cls(closure, rows, max(count, 1))

    def units(self, unit_col: str) -> DataFrame:
        """The closure with ``org_id`` renamed to ``unit_col``, broadcast if small."""
        return maybe_broadcast(self.closure.select("root", F.col("org_id").alias(unit_col)),
                               self.rows)

    def tag(self, df: DataFrame, unit_col: str) -> DataFrame:
        """Rows of ``df`` once per root whose scope holds ``df[unit_col]``."""
        return df.join(self.units(unit_col), unit_col)

    def keep_in_scope(self, df: DataFrame, unit_col: str) -> DataFrame:
        """Rows (already tagged with ``root``) whose ``unit_col`` is in that root's scope."""
        return df.join(self.units(unit_col), ["root", unit_col], "left_semi")

    def flag_in_scope(self, df: DataFrame, unit_col: str, name: str) -> DataFrame:
        """Add a boolean ``name``: is ``unit_col`` in the row's root scope."""
        marks = self.units(unit_col).withColumn(name, F.lit(True))
        return (df.join(marks, ["root", unit_col], "left")
                .withColumn(name, P.is_true(name)))


def top_per_group(df: DataFrame, order: list[Column], limit: int, fn=F.row_number,
         by: tuple[str, ...] = ("root",)) -> DataFrame:
    """Rows ranked within ``limit`` per ``by`` group (``rank`` column added)."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("rank", fn().over(w)).where(F.col("rank") <= F.lit(int(limit)))


def number_positions(ranked: DataFrame, order: list[Column], value: str | None,
            by: tuple[str, ...] = ("root",)) -> DataFrame:
    """Drop the no-title row and number the rest from 1 in ``order``."""
    kept = ranked.where(F.col("record").isNotNull())
    w = Window.partitionBy(*by).orderBy(*order)
    cols = [*by, "record", F.row_number().over(w).cast("int").alias("position")]
    if value:
        cols.append(value)
    return kept.select(*cols)


def _kinds(tests: list[tuple[str, Column]]) -> Column:
    """The keys whose test holds, as an array (empty when none holds)."""
    tagged = F.array(*[F.when(test, F.lit(key)) for key, test in tests])
    return F.filter(tagged, lambda k: k.isNotNull())


def _kind_mask(tests: list[tuple[str, Column]]) -> Column:
    """The tests that hold as bits of an int (bit ``i`` for test ``i``); 0 when none holds.

    An int keeps rows fixed-width, so aggregations over them stay hash-based.
    """
    bits = [F.when(test, F.lit(1 << i)).otherwise(F.lit(0)) for i, (_, test) in enumerate(tests)]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def _mask_kinds(mask: Column, keys: list[str]) -> Column:
    """The keys whose bit is set in ``mask``, as an array."""
    tagged = F.array(*[F.when((mask.bitwiseAND(F.lit(1 << i))) != 0, F.lit(key))
                       for i, key in enumerate(keys)])
    return F.filter(tagged, lambda k: k.isNotNull())


def _lookup(values: dict[str, object], key: str = "kind") -> Column:
    """A per-kind constant, looked up from a literal map."""
    pairs = [x for k, v in values.items() for x in (F.lit(k), F.lit(v))]
    return F.element_at(F.create_map(*pairs), F.col(key))


def _copy_test(spec: ListSpec) -> Column:
    return spec.copy_test() if spec.copy_test is not None else F.lit(True)


def eligible_locations(cat: Catalog, spec: ListSpec) -> DataFrame:
    loc = cat.copy_location
    test = P.full_flags() if spec.location == "full" else P.is_true("opac_visible")
    if spec.location_name is not None:
        test = test & spec.location_name(F.col("name"))
    return loc.where(test).select(F.col("id").alias("location"), "owning_lib")


def _call_numbers(cat: Catalog) -> DataFrame:
    return cat.call_number.select(F.col("id").alias("call_number"), "record")


def real_record(c: str = "record") -> Column:
    return F.when(F.col(c) > 0, F.col(c))


# ---------------------------------------------------------------- most borrowed

def qualifying_copies(cat: Catalog, specs: list[ListSpec]) -> DataFrame:
    """``(target_copy, record, owning_lib, kinds)`` for copies that a most-borrowed list may count.

    The copy is real with three flags true and passes the list's copy test; its
    location has three flags true and passes the list's name test.  ``kinds``
    holds these lists as bits, in the order of ``specs``; ``record`` is NULL when
    the copy's call number has no record above 0.
    """
    locs = cat.copy_location.where(P.full_flags()).select(
        F.col("id").alias("location"), "owning_lib", "name")
    mask = _kind_mask([(s.key, _copy_test(s) & (s.location_name(F.col("name"))
                                                if s.location_name else F.lit(True)))
                       for s in specs])
    return (cat.copies.where(P.available_copy())
            .select(F.col("id").alias("target_copy"), "call_number", "location", "circ_modifier")
            .join(locs, "location")
            .join(_call_numbers(cat), "call_number", "left")
            .select("target_copy", real_record().alias("record"), "owning_lib",
                    mask.alias("kinds"))
            .where(F.col("kinds") != 0))


def expand_lists(facts: DataFrame, specs: list[ListSpec], scope: Scope | None = None) -> DataFrame:
    """Loans joined to :func:`qualifying_copies`, once for every list and root that may count them.

    Scoped lists also need the loan's ``circ_lib`` and the location's owner in
    scope.  Other columns are kept beside ``(kind, root, record)``.
    """
    kept = [c for c in facts.columns if c not in ("record", "target_copy", "circ_lib", "owning_lib", "kinds")]
    parts = []
    for scoped in (False, True):
        keys = [s.key if s.scoped == scoped else None for s in specs]
        if any(keys):
            rows = (scope.keep_in_scope(scope.tag(facts, "circ_lib"), "owning_lib") if scoped
                    else facts.withColumn("root", null_root()))
            parts.append(rows.select("root", "record", *kept, F.explode(_mask_kinds(F.col("kinds"), keys)).alias("kind")))
    return reduce(DataFrame.unionByName, parts)


def qualifying_loans(cat: Catalog, specs: list[ListSpec], loans: DataFrame,
                     scope: Scope | None = None) -> DataFrame:
    """Each of ``loans`` (one row per id) once for every list and root that may count it.

    All lists share one pass: a row is expanded into its lists only after the
    join with the copies.
    """
    facts = loans.where(F.col("target_copy") != P.PLACEHOLDER_COPY).join(qualifying_copies(cat, specs), "target_copy")
    return expand_lists(facts, specs, scope)


def borrowed_loans_many(cat: Catalog, specs: list[ListSpec], as_of: str,
                        scope: Scope | None = None) -> DataFrame:
    """Loans the most-borrowed lists of ``specs`` count: ``(kind, root, id, record)``.

    For each list (``kind`` is its key): the loan started after ``as_of``
    minus its ``days`` (no upper bound), counted once per id, and qualifies for
    the list (see :func:`qualifying_loans`).  Loans are read once, for the
    longest window.
    """
    longest = max(s.days for s in specs)
    loans = (cat.circulation
             .where(F.col("xact_start") > P.window_start(as_of, longest))
             .where(F.col("target_copy") != P.PLACEHOLDER_COPY)
             .select("id", "target_copy", "circ_lib", "xact_start"))
    # One row per loan id before the join: ids never hold many rows, so this
    # shuffle is balanced whatever the copies, and a copy holding a large share
    # of the loans only skews the join, which adaptive execution splits.
    facts = qualifying_loans(cat, specs, loans.dropDuplicates(["id"]), scope)
    start = P.ntz(as_of) - F.make_dt_interval(days=window_days(specs))
    return facts.where(F.col("xact_start") > start).select("kind", "root", "id", "record")


def list_limits(specs: list[ListSpec]) -> Column:
    """The length of the row's list (``kind``)."""
    return _lookup({s.key: s.limit for s in specs})


def window_days(specs: list[ListSpec]) -> Column:
    """The window length of the row's list (``kind``), in days."""
    return _lookup({s.key: str(s.days) for s in specs}).cast("int")


def borrowed_loans(cat: Catalog, spec: ListSpec, as_of: str,
                   scope: Scope | None = None) -> DataFrame:
    """The loans one most-borrowed list counts: ``(root, id, record)``."""
    return borrowed_loans_many(cat, [spec], as_of, scope).drop("kind")


def most_borrowed_many(cat: Catalog, specs: list[ListSpec], as_of: str,
                       scope: Scope | None = None) -> DataFrame:
    """Titles by loans in the trailing window, for several lists at once.

    Returns ``(kind, root, record, position, checkouts)``.  Loans whose copy
    has no title above 0 form one NULL group that competes for a slot and is
    then dropped.
    """
    facts = borrowed_loans_many(cat, specs, as_of, scope)
    return rank_borrowed(count_borrowed(facts), specs)


def count_borrowed(facts: DataFrame) -> DataFrame:
    """Loans per ``(kind, root, record)`` as ``checkouts``."""
    return facts.groupBy("kind", "root", "record").agg(F.count(F.lit(1)).alias("checkouts"))


def borrowed_order() -> list[Column]:
    """Order of the most-borrowed lists: loans, then record id."""
    return [F.desc("checkouts"), F.desc_nulls_last("record")]


def rank_borrowed(counts: DataFrame, specs: list[ListSpec]) -> DataFrame:
    """The top ``limit`` titles per ``(kind, root)`` by checkouts, the NULL title dropped."""
    order = borrowed_order()
    limit = max(s.limit for s in specs)
    ranked = top_per_group(counts, order, limit, by=("kind", "root"))
    ranked = ranked.where(F.col("rank") <= list_limits(specs))
    return number_positions(ranked, order, "checkouts", by=("kind", "root"))


def most_borrowed(cat: Catalog, spec: ListSpec, as_of: str, scope: Scope | None = None) -> DataFrame:
    """Titles by number of loans started after ``as_of`` minus ``spec.days`` days."""
    return most_borrowed_many(cat, [spec], as_of, scope).drop("kind")


# ------------------------------------------------------------ recently returned

def recently_returned(cat: Catalog, spec: ListSpec, scope: Scope | None = None,
                      overfetch: int = 4, as_of: str | None = None) -> DataFrame:
    """Distinct titles among the latest check-ins, cut by record id.

    The pool is the ``pool_size`` checked-in loans (once per id) with the
    latest check-in day, then time, then loan id, among loans whose copy
    leads to a record above 0 (scoped: ``circ_lib`` in scope).  A pooled loan
    names its record only if the copy is real with three flags and its
    location exists with three flags (scoped: owned in scope).

    The loan history is never joined as a whole: see :func:`returned_pool`.
    """
    loans = checked_in(cat.circulation, scope)
    if spec.pool_size is None:
        pool = join_copies(loans, returned_copies(cat), how="inner")
    else:
        pool = returned_pool(cat, loans, spec.pool_size, overfetch,
                             scope.roots if scope is not None else 1, as_of)
    return returned_from_pool(pool.dropDuplicates(["root", "id"]), spec, scope)


def returned_order() -> list[Column]:
    """Pool order of the recently-returned lists: check-in day, then time, then loan id."""
    return [F.desc("day"), F.desc("checkin_scan_time"), F.desc("id")]


def checked_in(loans: DataFrame, scope: Scope | None) -> DataFrame:
    """Checked-in loans ``(root, id, target_copy, checkin_scan_time, day)``.

    Scoped rows are tagged with every root whose scope holds the loan's
    ``circ_lib``; consortium rows get the NULL root.
    """
    loans = (loans.where(F.col("checkin_scan_time").isNotNull())
             .select("id", "target_copy", "circ_lib", "checkin_scan_time"))
    tagged = loans.withColumn("root", null_root()) if scope is None else scope.tag(loans, "circ_lib")
    return tagged.select("root", "id", "target_copy", "checkin_scan_time",
                         F.to_date("checkin_scan_time").alias("day"))


def returned_copies(cat: Catalog, wanted: DataFrame | None = None,
                    rows: int | None = None) -> DataFrame:
    """``(target_copy, record, owning_lib, usable)`` for copies whose title is above 0.

    ``usable`` says whether the copy and its location pass the flag tests.
    ``wanted`` (a ``target_copy`` column of at most ``rows`` rows) limits the
    copies looked up, through broadcast semi-joins, so neither the copies nor
    the call numbers are shuffled.
    """
    copies = cat.copies.select(F.col("id").alias("target_copy"), "call_number", "location",
                               P.available_copy().alias("copy_ok"))
    call_numbers = _call_numbers(cat).where(F.col("record") > 0)
    if wanted is not None:
        copies = copies.join(maybe_broadcast(wanted, rows), "target_copy", "left_semi").checkpoint()
        call_numbers = call_numbers.join(
            maybe_broadcast(copies.select("call_number").distinct(), rows), "call_number",
            "left_semi")
    locs = cat.copy_location.select(F.col("id").alias("location"), "owning_lib",
                                    P.full_flags().alias("location_ok"))
    return (copies.join(call_numbers, "call_number")
            .join(locs, "location", "left")
            .select("target_copy", "record", "owning_lib",
                    (F.col("copy_ok") & P.is_true("location_ok")).alias("usable")))


def latest_days(loans: DataFrame, wanted: int, roots: int,
                as_of: str | None = None) -> tuple[DataFrame, set[int | None]]:
    """The check-ins of each root's last days that hold ``wanted`` rows, and the roots with earlier ones.

    Counting by day needs no sort of the history, and the earliest day kept is a
    filter that reaches the scan.  With ``as_of``, only the last ``RECENT_DAYS``
    before it are counted, so files and row groups with older check-ins stay
    unread, unless some of the ``roots`` roots need more.
    """
    later = Window.partitionBy("root").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    needed = F.coalesce(F.sum("n").over(later), F.lit(0)) < wanted

    def first_days_of(part: DataFrame) -> list:
        days = part.groupBy("root", "day").agg(F.count(F.lit(1)).alias("n"))
        return (days.withColumn("needed", needed).groupBy("root")
                .agg(F.min(F.when(F.col("needed"), F.col("day"))).alias("first_day"), F.sum("n").alias("held"),
                     F.min("day").alias("oldest")).collect())  # one row per root

    first_days, older = [], as_of is not None
    if as_of is not None:
        first_days = first_days_of(loans.where(F.col("checkin_scan_time") >= P.window_start(as_of, RECENT_DAYS)))
    if sum(r.held >= wanted for r in first_days) < roots:
        first_days, older = first_days_of(loans), False
    if not first_days:
        return loans, set()
    earliest = min(r.first_day for r in first_days)
    bounds = loans.sparkSession.createDataFrame(
        [(r.root, r.first_day) for r in first_days], "day_root int, first_day date")
    recent = (loans.where(F.col("checkin_scan_time") >= F.lit(earliest).cast("timestamp_ntz"))
              .join(maybe_broadcast(bounds, roots), F.col("root").eqNullSafe(F.col("day_root"))
                    & (F.col("day") >= F.col("first_day")), "left_semi"))
    return recent, {r.root for r in first_days if older or r.oldest < r.first_day}


def returned_pool(cat: Catalog, loans: DataFrame, size: int, overfetch: int = 4,
                  roots: int = 1, as_of: str | None = None) -> DataFrame:
    """The latest ``size`` check-ins per root whose copy has a title above 0.

    Only a title lookup decides which loans qualify, yet the pool is tiny
    next to the loan history.  So each of the ``roots`` roots first keeps its
    latest ``size * overfetch`` check-ins (from its last days only, with a
    partial limit in every task before any shuffle), and only those are looked up.  If at least ``size``
    of them qualify, they hold the root's pool exactly: a qualifying loan
    outside the candidates ranks below every candidate.  A root whose
    candidates were cut and hold fewer than ``size`` qualifying loans is
    recomputed over all its loans.
    """
    order = returned_order()
    cut = size * overfetch
    recent, cut_roots = latest_days(loans, cut, roots, as_of)
    # Repeated rows of one loan share all sort keys, so dense_rank keeps each
    # loan whole and the cut stays a partial limit before the shuffle.  Each
    # root keeps at most ``cut`` distinct loans, hence copies.
    candidates = top_per_group(recent, order, cut, F.dense_rank).drop("rank").checkpoint()
    bound = cut * roots
    copies = returned_copies(cat, candidates.select("target_copy").distinct(), bound)
    resolved = candidates.join(maybe_broadcast(copies, bound), "target_copy")
    pool = top_per_group(resolved, order, size, F.dense_rank).drop("rank")
    found = copies.select("target_copy", F.lit(True).alias("found"))
    short = (candidates.join(maybe_broadcast(found, bound), "target_copy", "left")
             .groupBy("root")
             .agg(F.countDistinct("id").alias("candidates"),
                  F.countDistinct(F.when(F.col("found"), F.col("id"))).alias("qualifying"))
             .where(F.col("qualifying") < size)
             .select("root", "candidates").collect())  # at most one row per root
    short = [r for r in short if r.candidates >= cut or r.root in cut_roots]
    if not short:
        return pool
    short_roots = F.broadcast(cat.spark.createDataFrame(
        [(r.root,) for r in short], "short_root int"))
    same = F.col("root").eqNullSafe(F.col("short_root"))
    rest = join_copies(loans.join(short_roots, same, "left_semi"), returned_copies(cat),
                       how="inner")
    return (pool.join(short_roots, same, "left_anti")
            .unionByName(top_per_group(rest, order, size, F.dense_rank).drop("rank")))


def returned_from_pool(pool: DataFrame, spec: ListSpec, scope: Scope | None) -> DataFrame:
    """Distinct titles of a check-in pool (one row per root and loan), cut by record id."""
    if scope is not None and spec.location_owned:
        pool = scope.flag_in_scope(pool, "owning_lib", "owned")
        usable = F.col("usable") & F.col("owned")
    else:
        usable = F.col("usable")
    titles = pool.select("root", F.when(usable, F.col("record")).alias("record")).distinct()
    order = [F.desc_nulls_first("record")]
    return number_positions(top_per_group(titles, order, spec.limit), [F.desc("record")], None)


# ----------------------------------------------------------------- new arrivals

def _location_test(spec: ListSpec) -> Column:
    if spec.location is None:
        return F.lit(True)
    flags = (P.full_flags() if spec.location == "full" else P.is_true("opac_visible"))
    test = F.col("location_found") & flags
    if spec.location_name is not None:
        test = test & spec.location_name(F.col("name"))
    return test


def _pool_titles(cat: Catalog, specs: list[ListSpec], scope: Scope | None,
                 marc_flags: DataFrame | None) -> tuple[DataFrame, int | None]:
    """The copy pools of ``specs`` with each copy's title (NULL when it fails).

    Returns ``(kind, root, id, call_number, day, record, title)`` rows and a
    bound on their number (``None`` when a list has no pool cut).  Eligible
    copies are read once for all lists; each copy is expanded into the lists
    it qualifies for, and each ``(kind, root)`` keeps its ``pool_size``
    copies with the latest creation day (NULL days first, then higher id).
    """
    locs = cat.copy_location.select(F.col("id").alias("location"), "owning_lib", "name",
                                    "opac_visible", "holdable", "circulate",
                                    F.lit(True).alias("location_found"))
    copies = (cat.copies.where(P.available_copy())
              .select("id", "call_number", "circ_lib", "location", "circ_modifier",
                      F.to_date("create_date").alias("day"))
              .join(locs, "location", "left")
              .withColumn("location_found", P.is_true("location_found")))
    kinds = _kinds([(s.key, _copy_test(s) & _location_test(s)) for s in specs])
    copies = (copies.select("id", "call_number", "circ_lib", "owning_lib", "day",
                            kinds.alias("kinds"))
              .where(F.size("kinds") > 0))
    if scope is None:
        copies = copies.withColumn("root", null_root())
    else:
        copies = scope.flag_in_scope(scope.tag(copies, "circ_lib"), "owning_lib", "shelf_in_scope")
        owned = [s.key for s in specs if s.location is not None and s.location_owned]
        if owned:
            copies = copies.withColumn("kinds", F.filter(
                "kinds", lambda k: ~k.isin(owned) | F.col("shelf_in_scope")))
    copies = copies.select("root", "id", "call_number", "day", F.explode("kinds").alias("kind"))
    sizes = [s.pool_size for s in specs]
    if any(size is None for size in sizes):
        if len(specs) > 1:
            raise ValueError("lists without a pool cut are computed one at a time")
        pool, bound = copies, None
    else:
        order = [F.desc_nulls_first("day"), F.desc("id")]
        pool = top_per_group(copies, order, max(sizes), by=("kind", "root"))
        pool = pool.where(F.col("rank") <= _lookup({s.key: s.pool_size for s in specs})).drop("rank")
        bound = sum(sizes) * (scope.roots if scope is not None else 1)
    call_numbers = _call_numbers(cat)
    if bound is not None:
        # The pools are small and read several times below: store them once,
        # and look up only their call numbers (a broadcast semi-join, so the
        # call-number table is scanned but never shuffled).
        pool = pool.checkpoint()
        call_numbers = call_numbers.join(
            maybe_broadcast(pool.select("call_number").distinct(), bound), "call_number",
            "left_semi")
        pool = pool.join(maybe_broadcast(call_numbers, bound), "call_number", "left")
    else:
        pool = pool.join(call_numbers, "call_number", "left")
    pool = pool.withColumn("record", real_record())
    if bound is not None:
        pool = pool.checkpoint()
    ok = F.col("record").isNotNull()
    if any(s.non_serial or s.in_years for s in specs):
        years = {s.years for s in specs if s.in_years}
        if len(years) > 1:
            raise ValueError("lists tested for different years are computed one at a time")
        flags = marc_flags
        if flags is None:
            records = cat.record_entry
            if fits_broadcast(bound):
                ids = pool.select(F.col("record").alias("id")).where(F.col("id").isNotNull()).distinct()
                records = records.join(F.broadcast(ids), "id", "left_semi")
            # Without a small set of records, all are tested at the scan, so that the
            # join below moves ids and flags, never the MARC text.
            flags = record_marc_flags(records, next(iter(years)) if years else P.DEFAULT_YEARS)
        pool = pool.join(flags.select(F.col("id").alias("record"), "non_serial", "in_years"),
                         "record", "left")
        needs_ns = _lookup({s.key: s.non_serial for s in specs})
        needs_iy = _lookup({s.key: s.in_years for s in specs})
        ok = ok & (~needs_ns | P.is_true("non_serial")) & (~needs_iy | P.is_true("in_years"))
    if scope is not None and any(s.title_owned for s in specs):
        ids = pool.select("record").where(F.col("record").isNotNull()).distinct()
        owned = (cat.call_number.select("record", "owning_lib")
                 .join(maybe_broadcast(ids, bound), "record", "left_semi"))
        owned = scope.tag(owned, "owning_lib").select("root", "record").distinct()
        pool = pool.join(owned.withColumn("owned", F.lit(True)), ["root", "record"], "left")
        needs_owned = _lookup({s.key: s.title_owned for s in specs})
        ok = ok & (~needs_owned | P.is_true("owned"))
    return pool.withColumn("title", F.when(ok, F.col("record"))), bound


def record_marc_flags(records: DataFrame, years=P.DEFAULT_YEARS) -> DataFrame:
    """``(id, non_serial, in_years)`` for catalogue records; NULL marc gives NULLs."""
    return records.select("id", P.non_serial("marc").alias("non_serial"),
                          P.in_years("marc", years).alias("in_years"))


def title_dates(cat: Catalog, titles: DataFrame, bound: int | None,
                scope: Scope | None) -> DataFrame:
    """Date ``(root, record)`` titles by their highest-id call number.

    The date is the latest creation day of the copies on that call number
    (chosen over all libraries), with no other test; scoped roots count only
    copies whose ``circ_lib`` is in scope.  Undated titles get no row.
    """
    records = titles.select("record").distinct()
    latest = (cat.call_number.select("record", "id")
              .join(maybe_broadcast(records, bound), "record", "left_semi")
              .groupBy("record").agg(F.max("id").alias("call_number")))
    copies = (cat.copies.select("call_number", "circ_lib", F.to_date("create_date").alias("day"))
              .where(F.col("day").isNotNull())
              .join(maybe_broadcast(latest.select("call_number"), bound), "call_number",
                    "left_semi"))
    keep = [c for c in titles.columns if c not in ("record",)] + ["record", "call_number",
                                                                   "last_added"]
    if scope is None:
        dates = copies.groupBy("call_number").agg(F.max("day").alias("last_added"))
        return titles.join(latest, "record").join(dates, "call_number").select(*keep)
    dates = (scope.tag(copies, "circ_lib")
             .groupBy("root", "call_number").agg(F.max("day").alias("last_added")))
    return titles.join(latest, "record").join(dates, ["root", "call_number"]).select(*keep)


def new_arrivals_many(cat: Catalog, specs: list[ListSpec], scope: Scope | None = None,
                      marc_flags: DataFrame | None = None) -> DataFrame:
    """Newest titles among the newest copies, for several lists at once.

    Returns ``(kind, root, record, position, last_added)``.  Copies whose
    title fails a list's record tests keep their pool slot but add no title.
    Each remaining title is dated by :func:`title_dates`, and the latest
    ``limit`` are kept.
    """
    pool, bound = _pool_titles(cat, specs, scope, marc_flags)
    titles = pool.where(F.col("title").isNotNull()).select(
        "kind", "root", F.col("title").alias("record")).distinct()
    dated = title_dates(cat, titles, bound, scope)
    order = [F.desc("last_added"), F.desc("record")]
    ranked = top_per_group(dated, order, max(s.limit for s in specs), by=("kind", "root"))
    ranked = ranked.where(F.col("rank") <= _lookup({s.key: s.limit for s in specs}))
    return number_positions(ranked, order, "last_added", by=("kind", "root"))


def new_arrivals(cat: Catalog, spec: ListSpec, scope: Scope | None = None,
                 marc_flags: DataFrame | None = None) -> DataFrame:
    """Newest titles among the newest copies, dated by the title's newest call number."""
    return new_arrivals_many(cat, [spec], scope, marc_flags).drop("kind")


def new_arrivals_by_pool_date(cat: Catalog, spec: ListSpec, scope: Scope | None = None,
                              marc_flags: DataFrame | None = None) -> DataFrame:
    """Newest titles among the newest copies, dated within that pool (branch lists).

    The no-title group of the pool is dated too and may take one of the
    ``limit`` slots before it is dropped.
    """
    pool, _ = _pool_titles(cat, [spec], scope, marc_flags)
    groups = (pool.groupBy("root", F.col("title").alias("record"))
              .agg(F.max("day").alias("last_added"))
              .where(F.col("last_added").isNotNull()))
    order = [F.desc("last_added"), F.desc_nulls_last("record")]
    return number_positions(top_per_group(groups, order, spec.limit), order, "last_added")


def compute(cat: Catalog, spec: ListSpec, as_of: str, scope: Scope | None = None,
            marc_flags: DataFrame | None = None) -> DataFrame:
    """The ranked lists of ``spec`` for every root of ``scope`` (or the consortium)."""
    if spec.scoped and scope is None:
        raise ValueError(f"{spec.key} needs a scope")
    scope = scope if spec.scoped else None
    if spec.family == "borrowed":
        return most_borrowed(cat, spec, as_of, scope)
    if spec.family == "returned":
        return recently_returned(cat, spec, scope, as_of=as_of)
    if spec.family == "new":
        return new_arrivals(cat, spec, scope, marc_flags)
    if spec.family == "new_pool":
        return new_arrivals_by_pool_date(cat, spec, scope, marc_flags)
    raise ValueError(f"unknown list family {spec.family}")
