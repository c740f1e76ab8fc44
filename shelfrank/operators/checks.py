"""Checks of the loaded extracts, run before any list is computed.

Each check counts offending rows in one table, so a nightly run can stop or
warn when an extract is broken instead of publishing wrong lists.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.catalog import SCHEMAS, Catalog

# References checked: (table, column, referenced table); the referenced column is id.
REFERENCES = (
    ("copies", "call_number", "call_number"),
    ("copies", "location", "copy_location"),
    ("call_number", "record", "record_entry"),
    ("circulation", "target_copy", "copies"),
    ("bucket", "owner", "usr"),
    ("bucket_item", "bucket", "bucket"),
    ("usr", "home_ou", "org_unit"),
    ("trigger_event", "template_output", "event_output"),
)


def _check(table: str, name: str, count: DataFrame) -> DataFrame:
    return count.select(F.lit(table).alias("table_name"), F.lit(name).alias("check_name"),
                        F.coalesce(F.col("bad_rows"), F.lit(0)).cast("long").alias("bad_rows"))


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row, equal only for rows equal in all ``columns`` (NULLs included)."""
    texts = [F.col(c).cast("string") for c in columns]
    # Each value is preceded by its length, so no two rows give the same text.
    parts = [F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def table_checks(table: str, df: DataFrame) -> DataFrame:
    """Number of rows, rows with a repeated id and repeated rows, in one pass.

    Rows travel as their id and a digest, whatever texts they hold.
    """
    digest = row_digest([f.name for f in SCHEMAS[table].fields])
    ids = (df.select("id", digest.alias("digest"))
           .groupBy("id", "digest").agg(F.count(F.lit(1)).alias("n"))
           .groupBy("id").agg(F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("extra")))
    counts = ids.agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("n") > 1, F.col("n"))).alias("repeated_id"),
                     F.sum("extra").alias("repeated_row"))
    checks = F.array(*[F.struct(F.lit(c).alias("check_name"), F.coalesce(c, F.lit(0)).alias("bad_rows"))
                       for c in counts.columns])
    return counts.select(F.lit(table).alias("table_name"), F.inline(checks))


def dangling(cat: Catalog, table: str, column: str, target: str) -> DataFrame:
    keys = getattr(cat, target).select(F.col("id").alias(column))
    # Counted per key first: a copy with very many loans is one row in the join.
    missing = (getattr(cat, table).where(F.col(column).isNotNull())
               .groupBy(column).agg(F.count(F.lit(1)).alias("n"))
               .join(keys, column, "left_anti").agg(F.sum("n").alias("bad_rows")))
    return _check(table, f"dangling_{column}", missing)


def extract_checks(cat: Catalog) -> DataFrame:
    """``(table_name, check_name, bad_rows)`` for every extract."""
    parts = [table_checks(table, getattr(cat, table)) for table in SCHEMAS]
    parts.extend(dangling(cat, t, c, r) for t, c, r in REFERENCES)
    circ = cat.circulation.where(F.col("checkin_scan_time") < F.col("xact_start"))
    parts.append(_check("circulation", "checkin_before_start",
                        circ.agg(F.count(F.lit(1)).alias("bad_rows"))))
    flags = cat.copies.where(F.col("opac_visible").isNull() | F.col("holdable").isNull()
                             | F.col("circulate").isNull())
    parts.append(_check("copies", "null_flags", flags.agg(F.count(F.lit(1)).alias("bad_rows"))))
    return reduce(DataFrame.unionByName, parts)
