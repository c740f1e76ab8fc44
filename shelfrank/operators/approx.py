"""Approximate loan counts with a guaranteed error bound, for very long histories.

Counts come from Spark's ``approx_top_k`` summary: every task sums up its own
loans in a table of bounded size and Spark merges the tables, so no shuffle grows
with the number of titles.  A summary that tracks ``m`` titles misjudges a
title by at most ``3.5 * N / m`` among ``N`` loans, and misses no title with
more loans than that.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import predicates as P
from ..plans.specs import ListSpec
from ..sources.catalog import Catalog
from .lists import borrowed_loans, null_root
from .lookups import copy_records, resolve_copies

# Stand-in for loans without a title inside the summaries (real records are above 0).
NO_TITLE = 0


def frequent_titles(loans: DataFrame, error: float) -> DataFrame:
    """``(record, estimate)``, estimates within ``error`` of all ``loans`` (a ``record`` column).

    Every title above that share of the loans is in the result; loans without a title
    count as one title, NULL.
    """
    tracked = ceil(4 / error)
    top = loans.select(F.coalesce("record", F.lit(NO_TITLE)).cast("long").alias("record")).agg(
        F.call_function("approx_top_k", F.col("record"), F.lit(tracked), F.lit(tracked)).alias("top"))
    return (top.select(F.inline("top").alias("record", "estimate"))
            .select(F.when(F.col("record") != NO_TITLE, F.col("record")).alias("record"), "estimate"))


def approx_most_borrowed(cat: Catalog, spec: ListSpec, as_of: str,
                         error: float = 1 / 1000) -> DataFrame:
    """Consortium most-borrowed list from estimated counts: ``(root, record, position, checkouts)``.

    ``error`` bounds each estimate's error as a share of all qualifying loans.
    """
    counts = frequent_titles(borrowed_loans(cat, spec, as_of), error)
    ranked = (counts.where(F.col("record").isNotNull()).withColumnRenamed("estimate", "checkouts")
              .orderBy(F.desc("checkouts"), F.desc("record")).limit(spec.limit))
    w = Window.orderBy(F.desc("checkouts"), F.desc("record"))
    return ranked.select(null_root().alias("root"), "record",
                         F.row_number().over(w).cast("int").alias("position"), "checkouts")


def approx_loans_per_title(cat: Catalog, as_of: str, error: float = 1 / 10000) -> DataFrame:
    """``(record, loans_90d)`` estimates for every title above ``error`` of all loans."""
    loans = (cat.circulation.where(F.col("xact_start") > P.window_start(as_of, 90))
             .select("id", "target_copy").dropDuplicates(["id"]))
    return (frequent_titles(resolve_copies(loans, copy_records(cat)), error)
            .withColumnRenamed("estimate", "loans_90d"))
