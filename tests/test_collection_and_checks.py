"""Extract checks, collection reports and pools on small hand-made catalogues."""

import datetime as dt

import numpy as np
import pytest
from builders import AS_OF, bucket, call_number, catalog, copy, item, loan, record

from shelfrank.functions import predicates as P
from shelfrank.operators import lists as L
from shelfrank.operators import scope as scope_ops
from shelfrank.operators.checks import extract_checks
from shelfrank.plans import refresh as R
from shelfrank.plans import specs as S
from shelfrank.plans.store import MemberStore


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_extract_checks_tell_repeated_rows_from_repeated_ids(spark):
    cat = catalog(spark, record_entry=[record(1), record(1), record(1, text=""), record(2, text="a"), record(3)],
                  copies=[copy(1), copy(2, location=9)], call_number=[call_number(1), call_number(2, record=7)],
                  circulation=[loan(n, 5) for n in range(4)] + [loan(9, 1, checkin="2016-06-01 00:00:00")])
    found = {(r.table_name, r.check_name): r.bad_rows for r in extract_checks(cat).collect()}
    assert found["record_entry", "rows"] == 5
    assert found["record_entry", "repeated_id"] == 3
    assert found["record_entry", "repeated_row"] == 1
    assert found["circulation", "dangling_target_copy"] == 4
    assert found["circulation", "checkin_before_start"] == 1
    assert found["copies", "dangling_location"] == 1
    assert found["call_number", "dangling_record"] == 1
    assert found["bucket", "rows"] == found["bucket", "repeated_row"] == 0


def test_returned_pool_reaches_past_days_without_titles(spark):
    # The last day holds only placeholder loans, so the pool comes from the days before.
    loans = [loan(n, -1, checkin="2016-06-30 10:00:00") for n in range(20)]
    loans += [loan(100 + n, n, checkin=f"2016-06-{10 + n} 10:00:00") for n in range(1, 6)]
    numbers = range(1, 6)
    cat = catalog(spark, copies=[copy(-1)] + [copy(n) for n in numbers], circulation=loans,
                  call_number=[call_number(n) for n in numbers])
    pool = L.returned_pool(cat, L.checked_in(cat.circulation, None), size=3, overfetch=2)
    assert sorted(r.record for r in pool.collect()) == [3, 4, 5]


def test_returned_pool_of_a_catalogue_without_loans_is_empty(spark):
    cat = catalog(spark)
    assert L.returned_pool(cat, L.checked_in(cat.circulation, None), size=3).count() == 0


@pytest.mark.parametrize("broadcast_rows", [0, scope_ops.BROADCAST_ROWS])
def test_marc_text_stays_off_the_shuffle(spark, monkeypatch, capsys, broadcast_rows):
    monkeypatch.setattr(scope_ops, "BROADCAST_ROWS", broadcast_rows)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cat = catalog(spark, copies=[copy(1)], call_number=[call_number(1)], record_entry=[record(1)])
        for spec in (S.NEW_ITEMS_ALL_NO_POOL, S.NEW_ITEMS_ALL):
            pool, _ = L._pool_titles(cat, [spec], None, None)
            capsys.readouterr()
            pool.explain("formatted")
            blocks = capsys.readouterr().out.split("\n\n")
            exchanges = [b for b in blocks if ") Exchange" in b.split("\n")[0]]
            assert not [b for b in exchanges if "marc#" in b]
            assert [r.title for r in pool.collect()] == [1]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_new_member_ids_differ_for_lists_of_any_length(spark, scratch_dir):
    cat = catalog(spark, bucket_item=[item(7, 3, 1)])
    fresh = spark.createDataFrame([(b, r, r) for b in (1, 2) for r in range(1, 1502)],
                                  "bucket long, record long, position int")
    stored = MemberStore(spark, scratch_dir)
    ids = [r.id for r in stored.items(cat.bucket_item, stored.write(fresh, AS_OF)).collect()]
    assert len(ids) == len(set(ids)) == 3003


def test_refresh_report_tells_kept_from_unscoped_buckets(spark):
    managed = spark.createDataFrame([(1, "a", "all", None), (2, "b", "system", None), (3, "c", "system", 10)],
                                    "bucket long, description string, level string, root int")
    fresh = spark.createDataFrame([(3, 1), (3, 2)], "bucket long, record long")
    assert rows(R.refresh_report(managed, fresh)) == [
        (1, "a", "kept", 0), (2, "b", "no_scope", 0), (3, "c", "refreshed", 2)]


def test_days_back_crosses_the_year_in_both_spellings(spark):
    first, second = P.days_back("2016-01-03 00:00:00", 5)
    assert tuple(spark.range(1).select(first, second).first()) == ("2015-12-29", "12-29-2015")
