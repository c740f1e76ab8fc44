"""Reading the catalogue tables straight from the library database over JDBC.

The lists can be computed from the live database instead of Parquet
extracts.  Every table is read with Spark's JDBC source, which pushes column
selection and simple filters (such as the loan window's start) into the
database query.  Large tables are read in parallel: their id range, fetched
once with a one-row query, is split into ``partitions`` strides, so each task
runs one bounded ``WHERE id >= a AND id < b`` query.

Columns are cast to the expected types; zoned timestamps are turned into
library-local wall-clock time (``TimestampNTZType``), since list rankings
are by local day.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .catalog import SCHEMAS, Catalog, SchemaMismatch

# Database tables behind each catalogue table (schema-qualified names).
DATABASE_TABLES = {
    "org_unit": "actor.org_unit",
    "usr": "actor.usr",
    "bucket": "container.biblio_record_entry_bucket",
    "bucket_item": "container.biblio_record_entry_bucket_item",
    "record_entry": "biblio.record_entry",
    "call_number": "asset.call_number",
    "copies": "asset.copy",
    "copy_location": "asset.copy_location",
    "circulation": "action.circulation",
    "trigger_event": "action_trigger.event",
    "event_output": "action_trigger.event_output",
}

# Tables small enough to read in one query: the organisation tree and shelving locations.
SINGLE_QUERY_TABLES = ("org_unit", "copy_location")


@dataclass(frozen=True)
class JdbcSource:
    """Where and how to read: connection URL, JDBC properties and read parallelism.

    ``time_zone`` is the libraries' zone, used to turn zoned timestamps into
    local time.  ``loans_since``, a local time, leaves earlier loans in the
    database; the most-borrowed lists need only their window.  ``partitions`` is the number of parallel queries per large
    table; ``fetch_size`` the rows fetched per round trip.
    """

    url: str
    properties: dict[str, str]
    time_zone: str = "UTC"
    partitions: int = 64
    fetch_size: int = 10_000
    tables: tuple[tuple[str, str], ...] = tuple(DATABASE_TABLES.items())
    loans_since: str | None = None

    def table(self, name: str) -> str:
        return dict(self.tables)[name]


def partition_options(lower: int | None, upper: int | None, partitions: int,
                      column: str = "id") -> dict[str, str]:
    """Options splitting ``column``'s range ``[lower, upper]`` into parallel reads.

    Spark's JDBC source strides the range evenly; rows outside it (or with a
    NULL key) still fall into the first or last partition, so none is lost.
    An empty table, or a single id, is read in one query.
    """
    if lower is None or upper is None or upper <= lower or partitions <= 1:
        return {}
    return {"partitionColumn": column, "lowerBound": str(lower), "upperBound": str(upper + 1),
            "numPartitions": str(min(partitions, upper - lower + 1))}


def conform(df: DataFrame, name: str, time_zone: str) -> DataFrame:
    """The expected columns of ``name``, cast to their types, times in local time."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in SCHEMAS[name].fields if f.name not in stored]
    if missing:
        raise SchemaMismatch(f"{name}: missing columns {', '.join(missing)}")
    cols = []
    for field in SCHEMAS[name].fields:
        c = F.col(field.name)
        if isinstance(stored[field.name], T.TimestampType):
            # An instant: render it as the libraries' wall-clock time.
            c = F.convert_timezone(F.lit("UTC"), F.lit(time_zone), c.cast("timestamp_ntz"))
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def since(df: DataFrame, column: str, local: str, time_zone: str) -> DataFrame:
    """Rows whose ``column`` is at or after a local time.

    The stored column itself is compared, with the equivalent instant if it is
    zoned, so the database applies the filter.  Of a local time that happens
    twice, when clocks go back, the first counts.
    """
    time = dt.datetime.fromisoformat(local)
    if isinstance(df.schema[column].dataType, T.TimestampType):
        return df.where(F.col(column) >= F.lit(time.replace(tzinfo=ZoneInfo(time_zone)).astimezone(dt.timezone.utc)))
    return df.where(F.col(column) >= F.lit(local).cast("timestamp_ntz"))


def read_jdbc_table(spark: SparkSession, source: JdbcSource, name: str) -> DataFrame:
    """One catalogue table from the database, read in parallel when large."""
    def reader():
        # A new reader per query: options set on a reader stay on it.
        return (spark.read.format("jdbc").option("url", source.url)
                .options(**source.properties).option("fetchsize", str(source.fetch_size)))

    table = source.table(name)
    options: dict[str, str] = {}
    if name not in SINGLE_QUERY_TABLES:
        bounds = (reader().option("query", f"SELECT min(id) AS lo, max(id) AS hi FROM {table}")
                  .load().first())
        options = partition_options(bounds["lo"], bounds["hi"], source.partitions)
    df = reader().option("dbtable", table).options(**options).load()
    if name == "circulation" and source.loans_since:
        df = since(df, "xact_start", source.loans_since, source.time_zone)
    return conform(df, name, source.time_zone)


@dataclass
class JdbcCatalog(Catalog):
    """Catalog whose tables are read from the database, each when first used."""

    jdbc: JdbcSource | None = None

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS or self.jdbc is None:
            raise AttributeError(name)
        if name not in self.tables:
            self.tables[name] = read_jdbc_table(self.spark, self.jdbc, name)
        return self.tables[name]


def load_catalog_jdbc(spark: SparkSession, source: JdbcSource) -> Catalog:
    """Catalog over the library database.

    The session zone is set to UTC so that local times compare as written.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return JdbcCatalog(spark, None, {}, jdbc=source)
