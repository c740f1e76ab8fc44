"""The organisation tree, in-place changes of extracts, and interrupted writes."""

from pathlib import Path

import pytest
from builders import AS_OF, frame
from pyspark.sql import functions as F

from shelfrank.operators.scope import expand, org_descendants, unit_closure
from shelfrank.plans import refresh as R
from shelfrank.plans import store
from shelfrank.sources.catalog import SchemaMismatch, load_catalog


def tree(spark, parents):
    return frame(spark, "org_unit", [dict(id=unit, parent_ou=parent) for unit, parent in parents.items()])


def closure(spark, parents):
    found = {tuple(row) for row in org_descendants(tree(spark, parents)).collect()}
    units = tree(spark, parents).select(F.col("id").cast("int"), F.col("parent_ou").cast("int"))
    assert found == {tuple(row) for row in expand(units).collect()}  # the way of large trees
    return found


def test_a_chain_of_eighty_units_is_followed_to_its_end(spark):
    found = closure(spark, {unit: unit - 1 or None for unit in range(1, 81)})
    assert found == {(root, unit, unit - root) for root in range(1, 81) for unit in range(root, 81)}


def test_cycles_self_links_and_missing_parents(spark):
    found = closure(spark, {1: 2, 2: 1, 3: 3, 4: 99, 5: 4})
    assert found == {(1, 1, 0), (1, 2, 1), (2, 2, 0), (2, 1, 1), (3, 3, 0), (4, 4, 0), (4, 5, 1), (5, 5, 0)}


def test_extracts_changed_in_place_are_read_anew(spark, scratch_dir):
    path = f"{scratch_dir}/org_unit.parquet"
    tree(spark, {1: None, 2: 1}).write.parquet(path)
    assert unit_closure(load_catalog(spark, scratch_dir)).count() == 3
    tree(spark, {1: None, 2: 1, 3: 2}).write.mode("overwrite").parquet(path)
    assert unit_closure(load_catalog(spark, scratch_dir)).count() == 6
    tree(spark, {1: None}).drop("name").write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatch, match="name"):
        load_catalog(spark, scratch_dir).org_unit


@pytest.fixture()
def lists(spark):
    """Made-up members of two buckets, of which the first has a fresh list."""
    item = dict(pos=None, create_time=None)
    stored = frame(spark, "bucket_item", [dict(id=1, bucket=1, target_biblio_record_entry=5, **item),
                                          dict(id=2, bucket=2, target_biblio_record_entry=6, **item)])
    managed = spark.createDataFrame([(1, "x", "all", None)], "bucket long, description string, level string, root int")
    fresh = spark.createDataFrame([(1, "x", 7, 1), (1, "x", 8, 2)],
                                  "bucket long, description string, record long, position int")
    return stored, managed, fresh


def publish(spark, target, lists):
    from shelfrank.sources.catalog import catalog_from_frames
    stored, managed, fresh = lists
    items, _ = R.publish(catalog_from_frames(spark, {"bucket_item": stored}), target, managed, fresh, AS_OF)
    return sorted((row.bucket, row.target_biblio_record_entry) for row in items.collect())


@pytest.mark.parametrize("table", ["bucket_item", "refreshed", "refresh_report", "refresh_log"])
def test_a_run_stopped_in_its_first_write_can_be_repeated(spark, scratch_dir, lists, table):
    Path(scratch_dir, table, "_temporary", "0").mkdir(parents=True)
    assert publish(spark, scratch_dir, lists) == [(1, 7), (1, 8), (2, 6)]
    assert publish(spark, scratch_dir, lists) == [(1, 7), (1, 8), (2, 6)]


def test_a_version_committed_meanwhile_is_not_lost(spark, scratch_dir, lists, monkeypatch):
    stored, managed, fresh = lists
    other = fresh.withColumn("bucket", F.lit(2).cast("long"))
    commit, calls = store.MemberStore.commit, []

    def slow(*args):
        calls.append(1)
        if len(calls) == 1:  # another run publishes bucket 2 while this one writes
            publish(spark, scratch_dir, (stored, managed, other))
        return commit(*args)

    monkeypatch.setattr(store.MemberStore, "commit", slow)
    assert publish(spark, scratch_dir, lists) == [(1, 7), (1, 8), (2, 7), (2, 8)]


def written(target):
    """The versions on disk, with the buckets each one holds."""
    import pyarrow.parquet as pq
    folders = sorted(Path(target, "bucket_item").glob("version=*"))
    return [sorted(set(pq.read_table(folder, columns=["bucket"])["bucket"].to_pylist())) for folder in folders]


def test_only_changed_buckets_are_written_and_old_versions_drop_out(spark, scratch_dir, lists, monkeypatch):
    monkeypatch.setattr(store, "MOST_VERSIONS", 4)
    stored, managed, fresh = lists
    both = fresh.unionByName(fresh.withColumn("bucket", F.lit(3).cast("long")))
    assert publish(spark, scratch_dir, (stored, managed, both)) == [(1, 7), (1, 8), (2, 6), (3, 7), (3, 8)]
    for record in range(10, 16):  # bucket 1 gets a new list each time, bucket 3 keeps its own
        lists = both.withColumn("record", F.when(F.col("bucket") == 1, record + F.col("position")).otherwise(F.col("record")))
        assert publish(spark, scratch_dir, (stored, managed, lists)) == [
            (1, record + 1), (1, record + 2), (2, 6), (3, 7), (3, 8)]
    assert written(scratch_dir) == [[1, 3], [1], [1], [1], [1, 3], [1], [1]]
    assert publish(spark, scratch_dir, (stored, managed, lists)) and len(written(scratch_dir)) == 7
    kept = store.MemberStore(spark, scratch_dir)
    assert len(kept.newest().versions) <= 4
    ids = [row.id for row in kept.items(stored).collect()]
    assert len(set(ids)) == len(ids) == 5


def test_a_log_entry_has_one_owner(spark, scratch_dir, lists):
    publish(spark, scratch_dir, lists)
    kept = store.MemberStore(spark, scratch_dir)
    assert not kept.commit(kept.newest()) and kept.next_number() == 2
    Path(scratch_dir, "refresh_log", f"{2:012d}.json").write_text('{"number": 2, "ver')  # a run stopped here
    assert kept.newest().number == 1 and publish(spark, scratch_dir, lists) == [(1, 7), (1, 8), (2, 6)]
    assert kept.newest().number == 3
