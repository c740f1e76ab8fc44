"""Catalogue records that describe the same edition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.markup import edition_keys
from ..session import shared_dir
from ..sources.catalog import Catalog


def smallest_linked(members: DataFrame) -> DataFrame:
    """``(record, original)``: the smallest record reachable over shared keys.

    ``members`` holds ``(record, key)``.  Each step takes the smallest record known
    for any key, and then what is known of that record itself, so long chains
    shorten quickly.  A key that very many records share stays one row per record.
    """
    shared_dir(members.sparkSession)
    members = members.checkpoint()
    found = members.select("record", F.col("record").alias("original")).distinct().checkpoint()
    total = None
    while True:
        lowest = members.join(found, "record").groupBy("key").agg(F.min("original").alias("original"))
        nearer = members.join(lowest, "key").groupBy("record").agg(F.min("original").alias("near"))
        known = found.select(F.col("record").alias("near"), "original")
        found = nearer.join(known, "near").select("record", "original").checkpoint()
        before, total = total, found.agg(F.sum(F.col("original").cast("decimal(38,0)"))).first()[0]
        if total == before:  # originals only ever fall
            return found


def duplicate_records(cat: Catalog) -> DataFrame:
    """``(record, original, records)`` for records in use that share an ISBN or an edition with others.

    ``original`` is the lowest id of all that belong together, ``records`` their number.
    """
    keys = (cat.record_entry.where((F.col("id") > 0) & ~F.col("deleted"))
            .select(F.col("id").alias("record"), F.explode(edition_keys(F.col("marc"))).alias("key")))
    found = smallest_linked(keys)
    sizes = found.groupBy("original").agg(F.count(F.lit(1)).alias("records")).where("records > 1")
    return found.join(sizes, "original").select("record", "original", "records")
