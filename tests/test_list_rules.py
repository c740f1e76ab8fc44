"""List rules on tiny hand-made catalogues, including the deliberate quirks."""

from builders import (AS_OF, bucket, call_number, catalog, copy, item, location, loan, record,
                      user)
from shelfrank.plans import specs as S
from shelfrank.plans.lists import list_for_buckets


def records_of(cat, spec, description=None):
    rows = list_for_buckets(cat, spec, AS_OF, description=description).orderBy("position").collect()
    return [r["record"] for r in rows]


def test_pool_slot_taken_by_failing_title(spark):
    # Copy 1 is the newest but its record is a serial: it uses one of the two pool slots.
    cat = catalog(spark,
                  copies=[copy(1, created="2016-06-30 09:00:00"), copy(2, created="2016-06-29 09:00:00"),
                          copy(3, created="2016-06-28 09:00:00")],
                  call_number=[call_number(i) for i in (1, 2, 3)],
                  record_entry=[record(1, level="s"), record(2), record(3)],
                  bucket=[bucket(1, "sagenewitems")])
    assert records_of(cat, S.NEW_ITEMS_ALL.but(pool_size=2)) == [2]
    assert records_of(cat, S.NEW_ITEMS_ALL) == [2, 3]


def test_dating_by_highest_call_number_and_by_pool(spark):
    # Record 1 also has call number 9 (a higher id) with one hidden copy from January.
    cat = catalog(spark,
                  copies=[copy(1, created="2016-06-30 09:00:00"), copy(2, created="2016-06-15 09:00:00"),
                          copy(3, call_number=9, created="2016-01-01 09:00:00", opac_visible=False)],
                  call_number=[call_number(1), call_number(2), call_number(9, record=1)],
                  record_entry=[record(1), record(2)],
                  usr=[user(1, 100)],
                  bucket=[bucket(1, "sagenewitems"), bucket(2, "newitemsbranch")])
    assert records_of(cat, S.NEW_ITEMS_ALL) == [2, 1]
    assert records_of(cat, S.NEW_ITEMS_BRANCH) == [1, 2]


def test_title_without_copies_on_newest_call_number_vanishes(spark):
    cat = catalog(spark,
                  copies=[copy(1, created="2016-06-30 09:00:00"), copy(2, created="2016-06-15 09:00:00")],
                  call_number=[call_number(1), call_number(2), call_number(9, record=1)],
                  record_entry=[record(1), record(2)],
                  bucket=[bucket(1, "sagenewitems")])
    assert records_of(cat, S.NEW_ITEMS_ALL) == [2]


def test_null_creation_day_sorts_first(spark):
    cat = catalog(spark,
                  copies=[copy(1, created=None), copy(2, created="2016-06-30 09:00:00")],
                  call_number=[call_number(1), call_number(2)],
                  record_entry=[record(1), record(2)],
                  bucket=[bucket(1, "sagenewitems")])
    assert records_of(cat, S.NEW_ITEMS_ALL.but(pool_size=1)) == []


def test_returned_cut_by_record_id_and_null_takes_a_slot(spark):
    copies = [copy(1), copy(2), copy(3)]
    loans = [loan(1, 1, "2016-06-01 09:00:00", "2016-06-30 09:00:00"),
             loan(2, 2, "2016-06-01 09:00:00", "2016-06-29 09:00:00"),
             loan(3, 3, "2016-06-01 09:00:00", "2016-06-28 09:00:00")]
    base = dict(call_number=[call_number(i) for i in (1, 2, 3)],
                record_entry=[record(i) for i in (1, 2, 3)], circulation=loans,
                bucket=[bucket(1, "sagerecentreturned")])
    cat = catalog(spark, copies=copies, **base)
    assert records_of(cat, S.RETURNED_ALL.but(limit=2)) == [3, 2]
    cat = catalog(spark, copies=[copy(1), copy(2), copy(3, holdable=False)], **base)
    assert records_of(cat, S.RETURNED_ALL.but(limit=2)) == [2]


def test_repeated_loan_rows_count_once(spark):
    loans = [loan(1, 1), loan(1, 1), loan(2, 2), loan(3, 2)]
    cat = catalog(spark, copies=[copy(1), copy(2)], call_number=[call_number(1), call_number(2)],
                  circulation=loans, bucket=[bucket(1, "sagelast14daytopcirc")])
    rows = list_for_buckets(cat, S.TOP_14D_ALL, AS_OF).orderBy("position").collect()
    assert [(r["record"], r["checkouts"]) for r in rows] == [(2, 2), (1, 1)]


def test_no_title_group_competes_for_a_slot(spark):
    # Three loans on a copy whose call number points to record -1.
    loans = [loan(i, 5) for i in (1, 2, 3)] + [loan(4, 1), loan(5, 1), loan(6, 2)]
    cat = catalog(spark, copies=[copy(1), copy(2), copy(5)],
                  call_number=[call_number(1), call_number(2), call_number(5, record=-1)],
                  circulation=loans, bucket=[bucket(1, "sagelast14daytopcirc")])
    assert records_of(cat, S.TOP_14D_ALL.but(limit=2)) == [1]


def test_window_is_open_below_and_unbounded_above(spark):
    loans = [loan(1, 1, "2016-06-17 00:00:00"), loan(2, 2, "2016-06-17 00:00:01"),
             loan(3, 3, "2016-07-02 00:00:00")]
    cat = catalog(spark, copies=[copy(1), copy(2), copy(3)],
                  call_number=[call_number(i) for i in (1, 2, 3)], circulation=loans,
                  bucket=[bucket(1, "sagelast14daytopcirc")])
    assert records_of(cat, S.TOP_14D_ALL) == [3, 2]


def test_video_and_non_video_lists_are_not_complements(spark):
    copies = [copy(1, modifier=None), copy(2, modifier="DVD Box Set"), copy(3, modifier="Bluray"),
              copy(4, modifier="Book")]
    cat = catalog(spark, copies=copies, call_number=[call_number(i) for i in (1, 2, 3, 4)],
                  circulation=[loan(i, i) for i in (1, 2, 3, 4)],
                  bucket=[bucket(1, "last90daytopcircnodvd"), bucket(2, "last90daytopcircdvd")])
    assert records_of(cat, S.TOP_90D_NONVIDEO_SYSTEM) == [4, 3]
    assert records_of(cat, S.TOP_90D_VIDEO_SYSTEM) == []


def test_general_and_shipped_ninety_day_rules(spark):
    cat = catalog(spark, copy_location=[location(1), location(2, name="DVD")],
                  copies=[copy(1), copy(2, location=2)],
                  call_number=[call_number(1), call_number(2)],
                  circulation=[loan(1, 1), loan(2, 2)],
                  bucket=[bucket(1, "last90daytopcirc")])
    assert records_of(cat, S.TOP_90D_SYSTEM) == [2, 1]
    assert records_of(cat, S.TOP_90D_SYSTEM_AS_SHIPPED, "last90daytopcirc") == [2]


def test_spanish_magazines_pass_only_the_shipped_token(spark):
    cat = catalog(spark, copy_location=[location(1, name="ADULTOS ESPANOL REVISTAS")],
                  copies=[copy(1)], call_number=[call_number(1)], circulation=[loan(1, 1)],
                  bucket=[bucket(1, "last90daytopcircnodvd")])
    assert records_of(cat, S.TOP_90D_NONVIDEO_SYSTEM) == []
    assert records_of(cat, S.TOP_90D_NONVIDEO_SYSTEM_AS_SHIPPED) == [1]


def test_name_sets_differ_between_lists(spark):
    cat = catalog(spark, copy_location=[location(1, name="Periodicals")], copies=[copy(1)],
                  call_number=[call_number(1)], record_entry=[record(1)], circulation=[loan(1, 1)],
                  bucket=[bucket(1, "sagenewitems"), bucket(2, "newitems"),
                          bucket(3, "sagelast14daytopcirc")])
    assert records_of(cat, S.NEW_ITEMS_ALL) == []
    assert records_of(cat, S.NEW_ITEMS_SYSTEM) == [1]
    assert records_of(cat, S.TOP_14D_ALL) == [1]


def test_kids_location_needs_only_visibility(spark):
    cat = catalog(spark, copy_location=[location(1, name="Children Books", holdable=False)],
                  copies=[copy(1)], call_number=[call_number(1)], record_entry=[record(1)],
                  bucket=[bucket(1, "sagenewkids"), bucket(2, "sagenewitems")])
    assert records_of(cat, S.NEW_KIDS_ALL) == [1]
    assert records_of(cat, S.NEW_ITEMS_ALL) == []


def test_scope_follows_the_owner_and_all_roots_compute_at_once(spark):
    # Owner 1 is at branch 100 (system 10); owner 2 sits at the consortium root.
    cat = catalog(spark,
                  usr=[user(1, 100), user(2, 1)],
                  copy_location=[location(1, owning_lib=100), location(2, owning_lib=101)],
                  copies=[copy(1, circ_lib=100), copy(2, circ_lib=101, location=2)],
                  call_number=[call_number(1), call_number(2, owning_lib=101)],
                  circulation=[loan(1, 1, circ_lib=100), loan(2, 2, circ_lib=101), loan(3, 2, circ_lib=101)],
                  bucket=[bucket(1, "last14daytopcirc", owner=1), bucket(2, "last14daytopcirc", owner=2),
                          bucket(3, "newitemsbranch", owner=1)])
    rows = list_for_buckets(cat, S.TOP_14D_SYSTEM, AS_OF).orderBy("bucket", "position").collect()
    assert [(r["bucket"], r["record"]) for r in rows] == [(1, 2), (1, 1)]
    assert records_of(cat, S.NEW_ITEMS_BRANCH) == []


def test_stored_items_are_ignored_by_the_lists(spark):
    cat = catalog(spark, copies=[copy(1)], call_number=[call_number(1)], circulation=[loan(1, 1)],
                  bucket=[bucket(1, "sagelast14daytopcirc")], bucket_item=[item(1, 1, 7)])
    assert records_of(cat, S.TOP_14D_ALL) == [1]
