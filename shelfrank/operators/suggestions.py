"""What readers of a title also borrowed, and reading suggestions from it.

Pairs of titles are counted exactly.  A patron with ``t`` titles gives ``t * t``
pairs, so accounts that borrow for many people (schools, homebound services)
would outweigh everyone else's work.  Their pairs are never listed:

* titles that the same busy patrons borrowed form one class; two titles share
  as many busy patrons as their classes do, whatever the titles;
* pairs that other patrons made are looked up, and get that number on top;
* for all other pairs only the highest ids of a class can reach the first
  places, as equal counts go by id.  So each class of titles needs one short
  list of others, found from the classes alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.specs import TOP_14D_ALL
from ..session import shared_dir
from ..sources.catalog import Catalog
from . import lists as L
from .lookups import copy_records, resolve_copies

# Titles a patron may have before their pairs are no longer listed.
BUSY_TITLES = 500
# Classes of one busy patron joined by one task.
CLASSES_PER_TASK = 500


def recent_titles(cat: Catalog, as_of: str, days: int = 90) -> DataFrame:
    """``(usr, record)`` once for each title a patron borrowed in the last ``days`` days.

    The copy and its location pass the tests of the consortium most-borrowed list.
    """
    start = L.P.window_start(as_of, days)
    loans = cat.circulation.where(F.col("xact_start") > start).select("usr", "target_copy", "circ_lib")
    facts = L.qualifying_loans(cat, [TOP_14D_ALL], loans.distinct())
    return facts.where(F.col("record").isNotNull()).select("usr", "record").distinct()


def _ranked(pairs: DataFrame, limit: int) -> DataFrame:
    order = Window.partitionBy("record").orderBy(F.desc("patrons"), F.desc("other"))
    return pairs.withColumn("position", F.row_number().over(order)).where(F.col("position") <= F.lit(limit))


def _both_ways(pairs: DataFrame) -> DataFrame:
    swapped = F.struct(F.col("other").alias("record"), F.col("record").alias("other"))
    return pairs.select(F.explode(F.array(F.struct("record", "other"), swapped)).alias("pair"), "patrons").select("pair.*", "patrons")


def _with_busy_patrons(pairs: DataFrame, busy: DataFrame, limit: int) -> DataFrame:
    """The best pairs once the busy patrons count, too.

    ``pairs`` holds ``(record, other, patrons)``, one way, for all other patrons, and
    ``busy`` the ``(usr, record)`` rows of the busy ones.
    """
    titles = busy.groupBy("record").agg(F.sort_array(F.collect_set("usr")).alias("who")).checkpoint()
    shared = F.coalesce(F.size(F.array_intersect("who", "other_who")), F.lit(0))
    others = titles.withColumnsRenamed({"record": "other", "who": "other_who"})
    counted = (pairs.join(titles, "record", "left").join(others, "other", "left")
               .select("record", "other", (F.col("patrons") + F.greatest(shared, F.lit(0))).alias("patrons")))
    listed = _ranked(_both_ways(counted), limit).drop("position").checkpoint()

    # What a new pair of a title must reach: its last listed place, once all are taken.
    floors = listed.groupBy("record").agg(F.when(F.count(F.lit(1)) == limit, F.min("patrons")).otherwise(F.lit(1)).alias("floor"))
    # The highest titles of each class; one more than the places, as a title isn't its own partner.
    top = Window.partitionBy("who").orderBy(F.desc("record"))
    members = (titles.withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= F.lit(limit + 1))
               .groupBy("who").agg(F.collect_list("record").alias("records")))
    needs = titles.join(floors, "record", "left").groupBy("who").agg(F.min(F.coalesce("floor", F.lit(1))).alias("floor"))
    classes = needs.join(members, "who").withColumn("class", F.monotonically_increasing_id()).checkpoint()
    held = classes.select("class", "floor", F.size("who").alias("size"), F.explode("who").alias("usr"))
    parts = held.groupBy("usr").agg(F.ceil(F.count(F.lit(1)) / CLASSES_PER_TASK).cast("int").alias("parts"))
    held = held.join(parts, "usr").checkpoint()
    # A patron with very many classes is split: each part of them meets all of the patron's classes.
    left = held.select("usr", "class", "floor", F.pmod(F.xxhash64("class"), F.col("parts")).cast("int").alias("part"))
    right = held.select("usr", F.col("class").alias("other_class"), "size", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    overlaps = (left.join(right, ["usr", "part"]).where(F.col("size") >= F.col("floor"))
                .groupBy("class", "other_class").agg(F.count(F.lit(1)).alias("patrons"), F.first("floor").alias("floor"))
                .where(F.col("patrons") >= F.col("floor")))
    partners = (overlaps.join(classes.select(F.col("class").alias("other_class"), "records"), "other_class")
                .select(F.col("class").alias("record"), F.explode("records").alias("other"), "patrons"))
    best = _ranked(partners, limit + 1).select(F.col("record").alias("class"), "other", "patrons")
    new = (titles.join(classes.select("who", "class"), "who").select("record", "class").join(best, "class")
           .where(F.col("record") != F.col("other")).select("record", "other", "patrons"))
    # A pair that is listed already has its full count there.
    return listed.unionByName(new).groupBy("record", "other").agg(F.max("patrons").alias("patrons"))


def also_borrowed(titles: DataFrame, limit: int = 10, busy_titles: int = BUSY_TITLES) -> DataFrame:
    """``(record, other, position, patrons)``: the titles most patrons of a title also borrowed.

    ``titles`` holds each ``(usr, record)`` once.  Equal numbers of patrons go by higher ``other``.
    """
    shared_dir(titles.sparkSession)
    titles = titles.checkpoint()
    amounts = titles.groupBy("usr").agg((F.count(F.lit(1)) > busy_titles).alias("busy"))
    marked = titles.join(amounts, "usr").checkpoint()
    rest = marked.where(~F.col("busy")).select("usr", "record")
    pairs = (rest.join(rest.withColumnRenamed("record", "other"), "usr").where(F.col("record") < F.col("other"))
             .groupBy("record", "other").agg(F.count(F.lit(1)).alias("patrons")))
    busy = marked.where("busy").select("usr", "record")
    pairs = _both_ways(pairs) if busy.isEmpty() else _with_busy_patrons(pairs, busy, limit)
    return _ranked(pairs, limit).select("record", "other", F.col("position").cast("int").alias("position"), "patrons")


def reading_suggestions(cat: Catalog, as_of: str, limit: int = 10) -> DataFrame:
    """``(usr, record, position, score)``: titles new to a patron that readers of their recent titles borrowed.

    The score adds up the patrons of every :func:`also_borrowed` row that leads
    from one of the patron's recent titles to the suggestion.
    """
    shared_dir(cat.spark)
    recent = recent_titles(cat, as_of).checkpoint()
    partners = also_borrowed(recent, limit)
    scores = (recent.join(partners, "record").groupBy("usr", F.col("other").alias("record"))
              .agg(F.sum("patrons").alias("score")))
    loans = cat.circulation.select("id", "usr", "target_copy").dropDuplicates(["usr", "target_copy"])
    known = resolve_copies(loans, copy_records(cat)).where(F.col("record").isNotNull()).select("usr", "record")
    order = Window.partitionBy("usr").orderBy(F.desc("score"), F.desc("record"))
    return (scores.join(known, ["usr", "record"], "left_anti")
            .withColumn("position", F.row_number().over(order)).where(F.col("position") <= F.lit(limit))
            .select("usr", "record", F.col("position").cast("int").alias("position"), "score"))
