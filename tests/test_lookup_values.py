"""The lookups behind the lists, on small catalogues with values worked out by hand."""

import datetime as dt

from builders import bucket, call_number, catalog, copy, location, record, user
from pyspark.sql import functions as F

from shelfrank.operators import lists as L
from shelfrank.operators import lookups as K
from shelfrank.operators import scope as scope_ops


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def flags(df, key):
    """The true columns of each row."""
    return {row[key]: {name for name, value in row.asDict().items() if value is True} for row in df.collect()}


def test_titles_are_dated_by_their_latest_call_number(spark):
    june, july = dt.date(2016, 6, 1), dt.date(2016, 7, 2)
    cat = catalog(spark, call_number=[call_number(1, record=5), call_number(2, record=5, owning_lib=101), call_number(3, record=6),
                                      call_number(4, record=-1)],
                  copies=[copy(1, 1, "2016-08-01 00:00:00"), copy(2, 2, "2016-06-01 23:59:59"), copy(3, 2, "2016-07-02 00:00:00", circ_lib=101),
                          copy(4, 2, None), copy(5, 4)])
    assert rows(K.title_added_date(cat)) == [(5, 2, july), (6, 3, None)]
    found = K.title_added_date_in_scope(cat, K.all_units_scope(cat))
    assert rows(found) == [(1, 5, july), (10, 5, july), (100, 5, june), (101, 5, july)]


def test_titles_owned_below_each_unit(spark):
    cat = catalog(spark, call_number=[call_number(1, record=5, owning_lib=101), call_number(2, record=5, owning_lib=101),
                                      call_number(3, record=6, owning_lib=10), call_number(4, record=0), call_number(5, record=7, owning_lib=999)])
    assert rows(K.titles_owned_in_scope(cat, K.all_units_scope(cat))) == [(1, 5), (1, 6), (10, 5), (10, 6), (101, 5)]


def test_units_in_the_scope_of_each_bucket(spark):
    cat = catalog(spark, usr=[user(1, 100), user(2, 10), user(3, 1), user(4, 999)],
                  bucket=[bucket(1, "newitems", 1), bucket(2, "newitems", 2), bucket(3, "newitems", 3), bucket(4, "newitems", 4),
                          bucket(5, "newitemsbranch", 1), bucket(6, "sagenewitems", 1), bucket(7, "newitems ", 1), bucket(8, "newitems", 9)])
    managed = scope_ops.managed_buckets(cat.bucket, cat.usr, cat.org_unit)
    found = scope_ops.bucket_scope_units(managed, scope_ops.unit_closure(cat))
    # The parent of a branch is its system, the parent of a system the consortium, which has none.
    assert rows(found) == sorted([(1, 10, 10), (1, 10, 100), (1, 10, 101), (2, 1, 1), (2, 1, 10), (2, 1, 100), (2, 1, 101), (5, 100, 100)], key=repr)


def test_location_classes(spark):
    names = ["Young Adult DVD", "LARGE print", "Magazines", "JUV Fiction", "Juvenile Magazines", " Magazines", None, "Stacks", "yacht"]
    cat = catalog(spark, copy_location=[location(n, name) for n, name in enumerate(names)] + [location(20, "x", holdable=False)])
    assert flags(K.location_classes(cat).drop("owning_lib"), "id") == {
        0: {"full", "visible", "young_adult", "video"}, 1: {"full", "visible", "large_print"},
        2: {"full", "visible", "excl_all", "excl_system", "magazine"}, 3: {"full", "visible", "kids"},
        4: {"full", "visible", "magazine"}, 5: {"full", "visible", "magazine"}, 6: {"full", "visible"},
        7: {"full", "visible", "excl_all", "excl_system"}, 8: {"full", "visible"}, 20: {"visible"}}


def test_copy_modifier_classes(spark):
    names = ["DVD", "DVD ", "dvd", "Bluray", "Blu-ray", "Audiobook CD", None]
    cat = catalog(spark, copies=[copy(n, modifier=name) for n, name in enumerate(names)])
    assert flags(K.copy_modifier_classes(cat), "id") == {
        0: {"video"}, 1: set(), 2: {"non_dvd"}, 3: {"video", "non_dvd"}, 4: {"non_dvd"}, 5: {"audiobook", "non_dvd"}, 6: set()}


def test_record_marc_flags(spark):
    marc = record(1)["marc"]
    kinds = [marc, marc.replace("nam", "nas"), marc.replace("nam", "nab"), record(1, year="2014")["marc"], record(1, year="uuuu")["marc"],
             marc.replace('"', "'"), marc.replace("<", "<m:").replace("<m:/", "</m:"), None]
    cat = catalog(spark, record_entry=[{**record(n), "marc": text} for n, text in enumerate(kinds)])
    found = {r.id: (r.non_serial, r.in_years) for r in L.record_marc_flags(cat.record_entry.orderBy(F.desc("id"))).collect()}
    assert [found[n] for n in range(5)] == [(True, True), (False, True), (False, True), (True, False), (True, False)]
    assert found[7] == (None, None)
