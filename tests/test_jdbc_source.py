"""The database reader's pure parts: read partitioning, type and time conforming.

No database is reachable from the tests, so reading itself is not exercised.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from shelfrank.sources.catalog import SCHEMAS, SchemaMismatch
from shelfrank.sources.jdbc import JdbcCatalog, JdbcSource, conform, partition_options, since


def test_partition_options_cover_the_whole_id_range():
    opts = partition_options(-1, 1_000_000, 64)
    assert opts == {"partitionColumn": "id", "lowerBound": "-1", "upperBound": "1000001",
                    "numPartitions": "64"}
    assert partition_options(5, 7, 64)["numPartitions"] == "3"


@pytest.mark.parametrize("lower,upper", [(None, None), (3, 3), (9, 2)])
def test_empty_or_single_id_tables_are_read_in_one_query(lower, upper):
    assert partition_options(lower, upper, 64) == {}


def test_conform_casts_types_and_renders_instants_in_local_time(spark):
    stored = T.StructType([
        T.StructField("id", T.DecimalType(20, 0)), T.StructField("usr", T.IntegerType()),
        T.StructField("target_copy", T.LongType()), T.StructField("circ_lib", T.LongType()),
        T.StructField("xact_start", T.TimestampType()), T.StructField("due_date", T.TimestampType()),
        T.StructField("checkin_scan_time", T.TimestampType()),
        T.StructField("create_time", T.TimestampType()), T.StructField("extra", T.StringType())])
    instant = dt.datetime(2016, 6, 30, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(Decimal(1), 2, 3, 4, instant, instant, None, instant, "x")], stored)
    out = conform(df, "circulation", "America/Chicago")
    assert out.schema == SCHEMAS["circulation"]
    row = out.first()
    # 23:30 UTC on June 30 is 18:30 the same day in Chicago (daylight time).
    assert row.xact_start == dt.datetime(2016, 6, 30, 18, 30)
    assert row.checkin_scan_time is None


@pytest.mark.parametrize("local,instant", [("2016-07-01 00:00:00", "2016-07-01T05:00:00+00:00"),
                                           ("2016-01-01 00:00:00", "2016-01-01T06:00:00+00:00"),
                                           ("2016-11-06 01:30:00", "2016-11-06T06:30:00+00:00")])
def test_loan_window_compares_the_stored_instant(spark, capsys, local, instant):
    at = dt.datetime.fromisoformat(instant)
    rows = [(n, at + dt.timedelta(seconds=n)) for n in (-1, 0, 1)]
    kept = since(spark.createDataFrame(rows, "id long, xact_start timestamp"), "xact_start", local, "America/Chicago")
    assert sorted(r.id for r in kept.collect()) == [0, 1]
    kept.explain("extended")
    optimized = capsys.readouterr().out.split("Optimized Logical Plan")[1]
    assert "convert_timezone" not in optimized and "cast(xact_start" not in optimized
    plain = spark.createDataFrame([(1, dt.datetime.fromisoformat(local))], "id long, xact_start timestamp_ntz")
    assert since(plain, "xact_start", local, "America/Chicago").count() == 1


def test_conform_names_missing_columns(spark):
    df = spark.createDataFrame([(1,)], "id long")
    with pytest.raises(SchemaMismatch, match="parent_ou"):
        conform(df, "org_unit", "UTC")


def test_given_tables_are_used_without_reading(spark):
    source = JdbcSource("jdbc:postgresql://library-db/catalog", {"user": "reader"})
    org = spark.createDataFrame([], SCHEMAS["org_unit"])
    cat = JdbcCatalog(spark, None, {"org_unit": org}, jdbc=source)
    assert cat.org_unit is org
    swapped = cat.with_table("usr", spark.createDataFrame([], SCHEMAS["usr"]))
    assert isinstance(swapped, JdbcCatalog) and swapped.jdbc == source
