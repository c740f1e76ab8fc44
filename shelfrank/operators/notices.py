"""Daily notice files: the rendered outputs of one event definition and run day.

Events point to rendered outputs; several events may share one output, and
an output may no longer exist.  A digest gathers each existing output once,
in ascending id order, into one XML file body per ``(event_def, run_date)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import predicates as P
from ..functions.markup import notified_items
from ..session import shared_dir

# The file envelope: an XML declaration, a line feed and the notice file element.
ENVELOPE_HEAD = "<?xml version='1.0' encoding='UTF-8'?>\n<file type='notice'>"
ENVELOPE_TAIL = "</file>"

# Output ids in one piece of a digest.
PIECE = 1024


def notice_envelope(body: Column) -> Column:
    """Wrap concatenated notice text in the file envelope, without escaping."""
    return F.concat(F.lit(ENVELOPE_HEAD), F.coalesce(body, F.lit("")), F.lit(ENVELOPE_TAIL))


def dated_events(events: DataFrame) -> DataFrame:
    return (events.where(F.col("run_time").isNotNull())
            .select("event_def", F.to_date("run_time").alias("run_date"), "template_output"))


def notice_outputs(events: DataFrame, outputs: DataFrame) -> DataFrame:
    """``(event_def, run_date, output, events)`` for outputs that still exist."""
    refs = (dated_events(events).where(F.col("template_output").isNotNull())
            .groupBy("event_def", "run_date", F.col("template_output").alias("output"))
            .agg(F.count(F.lit(1)).alias("events")))
    return refs.join(outputs.select(F.col("id").alias("output")), "output", "left_semi").select(
        "event_def", "run_date", "output", "events")


def missed_notice_days(events: DataFrame, outputs: DataFrame, as_of: str) -> DataFrame:
    """Days on which a notice run is missing or left notices unsent.

    Returns ``(event_def, days_back, ymd, mdy, events, unsent)`` for every such
    day from an event definition's first run to the day before ``as_of``.  An
    event is unsent if its output is missing, marked as an error or without
    text, unless the event was found invalid.
    """
    today = F.to_date(P.ntz(as_of))
    # Events that share an output are counted before the outputs are looked up.
    refs = (events.where(F.col("run_time") < P.ntz(as_of))
            .groupBy("event_def", F.datediff(today, F.to_date("run_time")).alias("days_back"),
                     F.col("template_output").alias("id"), (F.col("state") != "invalid").alias("due"))
            .agg(F.count(F.lit(1)).alias("events")))
    sent = outputs.where(~F.col("is_error") & F.col("data").isNotNull()).select("id", F.lit(True).alias("sent"))
    runs = (refs.join(sent, "id", "left").groupBy("event_def", "days_back")
            .agg(F.sum("events").alias("events"),
                 F.sum(F.when(F.col("due") & F.col("sent").isNull(), F.col("events")).otherwise(0)).alias("unsent")))
    days = (runs.groupBy("event_def").agg(F.max("days_back").alias("first")).where("first > 0")
            .select("event_def", F.explode(F.sequence(F.lit(1), "first")).alias("days_back")))
    count = {name: F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("events", "unsent")}
    ymd, mdy = P.days_back(as_of, F.col("days_back"))
    return (days.join(runs, ["event_def", "days_back"], "left")
            .select("event_def", "days_back", ymd.alias("ymd"), mdy.alias("mdy"), *count.values())
            .where((F.col("events") == 0) | (F.col("unsent") > 0)))


def notice_digest(events: DataFrame, outputs: DataFrame, event_def: int | None = None,
                  day: str | None = None) -> DataFrame:
    """One notice file body per ``(event_def, run_date)`` with at least one event.

    ``outputs`` counts the distinct existing outputs; the body holds their
    data in ascending id order, NULL data as empty text, with no separator.
    ``event_def`` and ``day`` (``yyyy-MM-dd``) restrict the digests built;
    both filters reach the event scan.
    """
    if event_def is not None:
        events = events.where(F.col("event_def") == F.lit(event_def))
    if day is not None:
        start = F.lit(day).cast("date").cast("timestamp_ntz")
        events = events.where((F.col("run_time") >= start)
                              & (F.col("run_time") < start + F.expr("INTERVAL 1 DAY")))
    groups = dated_events(events).select("event_def", "run_date").distinct()

    def joined(rows: DataFrame, by: list[str], order: str, count: Column) -> DataFrame:
        parts = F.sort_array(F.collect_list(F.struct(order, "data")))
        return (rows.groupBy(*by).agg(count.alias("outputs"), parts.alias("parts"))
                .select(*by, "outputs", F.array_join(F.transform("parts", lambda p: p["data"]), "").alias("data")))

    # The outputs of a busy day are sorted and put together piece by piece, in many
    # tasks; only the finished pieces meet.
    rows = (notice_outputs(events, outputs)
            .join(outputs.select(F.col("id").alias("output"), F.coalesce("data", F.lit("")).alias("data")), "output")
            .withColumn("piece", F.floor(F.col("output") / PIECE)))
    pieces = joined(rows, ["event_def", "run_date", "piece"], "output", F.count(F.lit(1)))
    members = joined(pieces, ["event_def", "run_date"], "piece", F.sum("outputs"))
    return (groups.join(members, ["event_def", "run_date"], "left")
            .select("event_def", "run_date",
                    F.coalesce(F.col("outputs"), F.lit(0)).cast("long").alias("outputs"),
                    notice_envelope(F.col("data")).alias("body")))


def notice_items(events: DataFrame, outputs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per item that a patron was notified about, and the outputs that can't be read.

    The items are ``(event_def, run_date, output, item, type, name, email, title,
    barcode, due)``, for every daily file that holds the output.  Outputs that are
    not well-formed come back as ``(id, data)``; they change no other output's rows.
    """
    shared_dir(events.sparkSession)
    files = notice_outputs(events, outputs).select("event_def", "run_date", "output").checkpoint()
    held = outputs.where(F.col("data").isNotNull()).join(files.select(F.col("output").alias("id")).distinct(), "id", "left_semi")
    # Each output is read once, however many files hold it.
    read = held.select("id", "data", notified_items(F.col("data")).alias("items"))
    read = read.select("id", F.when(F.col("items").isNull(), F.col("data")).alias("data"), "items").checkpoint()
    items = (read.select(F.col("id").alias("output"), F.inline("items")).join(files, "output")
             .select("event_def", "run_date", "output", "item", "type", "name", "email", "title", "barcode", "due"))
    return items, read.where(F.col("items").isNull()).select("id", "data")
