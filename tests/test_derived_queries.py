"""Queries without reference SQL, checked against brute force or exact results."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfrank.operators import approx as A
from shelfrank.operators import lists as L
from shelfrank.operators.scope import managed_buckets
from shelfrank.plans import jobs
from shelfrank.plans import refresh as R
from shelfrank.plans import specs as S
from shelfrank.operators import notices as N
from shelfrank.plans.lists import list_for_buckets, lists_for_roots, scope_for
from shelfrank.sources.catalog import load_catalog

FOLDER = "odd"
AS_OF = jobs.EXTRACT_AS_OF


@pytest.fixture(scope="module")
def cat(spark, data_root):
    return load_catalog(spark, str(data_root / FOLDER))


@pytest.fixture(scope="module")
def fresh(cat):
    return R.fresh_lists(cat, S.MANAGED, AS_OF).collect()


# ------------------------------------------------------------- approximate

def test_frequent_titles_keep_their_error_bound_on_skewed_loans(spark):
    # Made-up titles with Zipf-like counts, many more of them than the summary tracks.
    rng = random.Random(3)
    titles = [k for k in range(1, 3000) for _ in range(max(1, 3000 // k))] + [None] * 2000
    rng.shuffle(titles)
    loans = spark.createDataFrame([(t,) for t in titles], "record long").repartition(13)
    error = 1 / 50
    got = {r.record: r.estimate for r in A.frequent_titles(loans, error).collect()}
    exact, n = Counter(titles), len(titles)
    assert len(got) < len(exact)
    assert all(abs(estimate - exact[t]) <= error * n and exact[t] for t, estimate in got.items())
    assert {t for t, c in exact.items() if c > error * n} <= set(got)


def test_approximate_queries_run_on_builtin_summaries_alone(spark, cat, capsys):
    for result in (A.approx_most_borrowed(cat, S.TOP_14D_ALL, AS_OF), A.approx_loans_per_title(cat, AS_OF)):
        capsys.readouterr()
        result.explain()
        plan = capsys.readouterr().out
        assert "approx_top_k" in plan and "Python" not in plan and "InPandas" not in plan


def test_approximate_most_borrowed_meets_its_bounds(spark, data_root, cat):
    loans = L.borrowed_loans(cat, S.TOP_14D_ALL, AS_OF).collect()
    n = len(loans)
    exact = Counter(r.record for r in loans)
    titled = sorted((c for rec, c in exact.items() if rec is not None), reverse=True)
    c100 = titled[99] if len(titled) >= 100 else 0
    rows = jobs.top_14d_all_approx(spark, str(data_root / FOLDER)).collect()
    by_bucket = defaultdict(list)
    for r in rows:
        by_bucket[r.bucket].append(r)
    assert by_bucket
    for members in by_bucket.values():
        assert len(members) <= 100
        reported = {r.record for r in members}
        assert None not in reported
        for r in members:
            assert abs(r.checkouts - exact[r.record]) <= n / 1000
            assert exact[r.record] >= c100 - n / 500
        for rec, c in exact.items():
            if rec is not None and c > c100 + n / 500:
                assert rec in reported
        ordered = sorted(members, key=lambda r: (-r.checkouts, -r.record))
        assert [r.position for r in ordered] == list(range(1, len(members) + 1))


def test_approximate_loans_per_title_meets_its_bounds(spark, data_root):
    exact = {r.record: r.loans_90d
             for r in jobs.loans_per_title(spark, str(data_root / FOLDER)).collect()}
    n = sum(exact.values())
    got = {r.record: r.loans_90d
           for r in jobs.loans_per_title_approx(spark, str(data_root / FOLDER)).collect()}
    for rec, estimate in got.items():
        assert exact.get(rec, 0) > 0
        assert abs(estimate - exact[rec]) <= n / 10000
    for rec, c in exact.items():
        if c > n / 10000:
            assert rec in got


# ----------------------------------------------------------------- refresh

def test_refresh_swaps_in_non_empty_lists_and_keeps_the_rest(cat, fresh, scratch_dir):
    nightly = {s.description for s in S.NIGHTLY}
    mine = [r for r in fresh if r.description in nightly]
    items, report = R.refresh(cat, scratch_dir, AS_OF, S.NIGHTLY)
    stored = Counter((r.bucket, r.target_biblio_record_entry) for r in cat.bucket_item.collect())
    refreshed = {r.bucket for r in mine}
    want = Counter({k: v for k, v in stored.items() if k[0] not in refreshed})
    want.update((r.bucket, r.record) for r in mine)
    assert Counter((r.bucket, r.target_biblio_record_entry) for r in items.collect()) == want
    status = {r.bucket: r.status for r in report.collect()}
    assert {b for b, s in status.items() if s == "refreshed"} == refreshed
    # A second run on the same extracts changes nothing.
    again, _ = R.refresh(cat, scratch_dir, AS_OF, S.NIGHTLY)
    assert Counter((r.bucket, r.target_biblio_record_entry) for r in again.collect()) == want


def test_list_changes_are_the_set_differences(cat, fresh):
    got = R.list_changes(cat.bucket_item, cat.spark.createDataFrame(fresh)).collect()
    new = defaultdict(dict)
    for r in fresh:
        new[r.bucket][r.record] = r.position
    old = defaultdict(set)
    for r in cat.bucket_item.collect():
        if r.bucket in new:
            old[r.bucket].add(r.target_biblio_record_entry)
    want = set()
    for bucket, members in new.items():
        want |= {(bucket, rec, "added", pos) for rec, pos in members.items()
                 if rec not in old[bucket]}
        want |= {(bucket, rec, "removed", None) for rec in old[bucket] if rec not in members}
    assert Counter(tuple(r) for r in got) == Counter(want)


def test_title_list_counts_by_brute_force(cat, fresh):
    got = {r.record: (r.lists, r.types, r.best_position)
           for r in R.title_list_counts(cat.spark.createDataFrame(fresh)).collect()}
    lists, types, best = defaultdict(set), defaultdict(set), {}
    for r in fresh:
        lists[r.record].add(r.bucket)
        types[r.record].add(r.description)
        best[r.record] = min(best.get(r.record, r.position), r.position)
    assert got == {rec: (len(lists[rec]), len(types[rec]), best[rec]) for rec in lists}


def test_every_scope_at_once_equals_one_scope_at_a_time(spark, cat):
    every = R.lists_for_every_scope(cat, AS_OF).collect()
    units = [r.id for r in cat.org_unit.orderBy("id").collect()]
    roots = [units[0], units[len(units) // 2], units[-1]]
    for spec in (S.NEW_ITEMS_SYSTEM, S.NEW_ITEMS_BRANCH, S.RETURNED_SYSTEM, S.TOP_14D_SYSTEM):
        for root in roots:
            one = lists_for_roots(cat, spec, AS_OF,
                                  spark.createDataFrame([(root,)], "root int")).collect()
            value = "checkouts" if spec.family == "borrowed" else "last_added"
            want = sorted((r.record, r.position, r.asDict().get(value)) for r in one)
            got = sorted((r.record, r.position, r[value]) for r in every
                         if r.description == spec.description and r.root == root)
            assert got == want, (spec.key, root)


def test_managed_buckets_need_an_exact_description(cat):
    got = {r.bucket for r in managed_buckets(cat.bucket, cat.usr, cat.org_unit).collect()}
    types = {s.description for s in S.MANAGED}
    want = {r.id for r in cat.bucket.collect() if r.description in types}
    assert got == want


@pytest.mark.parametrize("spec", [S.RETURNED_ALL, S.RETURNED_SYSTEM], ids=lambda s: s.key)
def test_returned_pool_is_exact_when_candidates_run_short(spark, cat, spec):
    # With no overfetch most roots hold fewer usable candidates than the pool
    # needs, so they are recomputed over all their loans.
    managed = managed_buckets(cat.bucket, cat.usr, cat.org_unit, [spec])
    scope = scope_for(cat, managed) if spec.scoped else None
    tight = L.recently_returned(cat, spec, scope, overfetch=1).collect()
    loose = L.recently_returned(cat, spec, scope, overfetch=50).collect()
    assert sorted(tight) == sorted(loose)


def test_digest_of_one_definition_and_day_equals_its_row_of_all(spark, cat):
    every = N.notice_digest(cat.trigger_event, cat.event_output).collect()
    pick = max(every, key=lambda r: r.outputs)
    one = N.notice_digest(cat.trigger_event, cat.event_output, event_def=pick.event_def,
                          day=pick.run_date.isoformat()).collect()
    assert one == [pick]


@pytest.mark.parametrize("parts", [1, 7])
def test_lists_do_not_depend_on_partitioning_or_row_order(spark, cat, parts):
    shuffled = cat
    for table in ("circulation", "copies", "call_number", "copy_location", "bucket"):
        shuffled = shuffled.with_table(
            table, getattr(cat, table).repartition(parts, F.rand(parts)))
    for spec in (S.TOP_14D_SYSTEM, S.NEW_ITEMS_ALL, S.RETURNED_SYSTEM, S.NEW_ITEMS_BRANCH):
        want = sorted(list_for_buckets(cat, spec, AS_OF).collect())
        got = sorted(list_for_buckets(shuffled, spec, AS_OF).collect())
        assert got == want, spec.key


def test_a_replaced_tree_is_expanded_afresh(spark, cat):
    from shelfrank.operators.scope import unit_closure
    stored = {(r.root, r.org_id) for r in unit_closure(cat).collect()}
    # Made-up tree: every unit directly under unit 1.
    flat = cat.org_unit.withColumn("parent_ou", F.when(F.col("id") != 1, F.lit(1)))
    swapped = {(r.root, r.org_id) for r in unit_closure(cat.with_table("org_unit", flat)).collect()}
    assert swapped != stored
    assert (1, 1) in swapped and all(root in (1, org) for root, org in swapped)
