"""Lookups behind the lists: titles of copies and loans, dates, classes and counts.

These are the building blocks of the lists, exposed on their own so they can
be inspected, tested and reused (for example, a nightly job can persist
:func:`record_marc_flags` and hand it to the new-arrival lists).

Loans are the one large table.  The placeholder copy (-1) holds about a tenth
of them, so loans are resolved to titles with :func:`resolve_copies`, which
spreads placeholder loans over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import predicates as P
from ..sources.catalog import Catalog
from .joins import join_copies
from .lists import Scope, real_record, record_marc_flags

__all__ = ["record_marc_flags"]


def resolve_copies(facts: DataFrame, copy_side: DataFrame, key: str = "target_copy") -> DataFrame:
    """Left join ``facts`` to ``copy_side`` on ``key``, the placeholder copy's loans spread out."""
    return join_copies(facts, copy_side, key, "left")


def copy_records(cat: Catalog) -> DataFrame:
    """``(target_copy, record)`` for every copy; record NULL unless above 0."""
    return (cat.copies.select(F.col("id").alias("target_copy"), "call_number")
            .join(cat.call_number.select(F.col("id").alias("call_number"), "record"),
                  "call_number", "left")
            .select("target_copy", real_record().alias("record")))


def copy_titles(cat: Catalog) -> DataFrame:
    """Every copy with its title (record above 0, else NULL) and creation day."""
    cn = cat.call_number.select(F.col("id").alias("call_number"), "record")
    return (cat.copies.select("id", "call_number", "circ_lib",
                              F.to_date("create_date").alias("day"))
            .join(cn, "call_number", "left")
            .select("id", "call_number", "circ_lib", real_record().alias("record"), "day"))


def loan_titles(cat: Catalog) -> DataFrame:
    """One row per loan id with its copy's title and the start and check-in days."""
    loans = cat.circulation.select("id", "target_copy", "circ_lib",
                                   F.to_date("xact_start").alias("start_day"),
                                   F.to_date("checkin_scan_time").alias("checkin_day"))
    return (resolve_copies(loans.dropDuplicates(["id"]), copy_records(cat))
            .select("id", "target_copy", "circ_lib", "record", "start_day", "checkin_day"))


def loans_per_title(cat: Catalog, as_of: str) -> DataFrame:
    """Loans per title started in the trailing 14 and 90 days, each loan id once."""
    loans = (cat.circulation.where(F.col("xact_start") > P.window_start(as_of, 90))
             .select("id", "target_copy", "xact_start").dropDuplicates(["id"]))
    facts = resolve_copies(loans, copy_records(cat))
    recent = F.col("xact_start") > P.window_start(as_of, 14)
    return facts.groupBy("record").agg(
        F.count(F.when(recent, F.lit(1))).alias("loans_14d"),
        F.count(F.lit(1)).alias("loans_90d"))


def location_classes(cat: Catalog) -> DataFrame:
    """Each shelving location with every flag and name test the lists apply."""
    name = F.col("name")
    return cat.copy_location.select(
        "id", "owning_lib",
        P.full_flags().alias("full"),
        P.is_true("opac_visible").alias("visible"),
        P.equals_any(name, P.EXCLUDE_ALL).alias("excl_all"),
        P.equals_any(name, P.EXCLUDE_SYSTEM).alias("excl_system"),
        P.contains_any(name, P.YOUNG_ADULT).alias("young_adult"),
        P.kids_name(name).alias("kids"),
        P.contains_ignore_case(name, P.LARGE_PRINT).alias("large_print"),
        P.contains_any(name, P.MAGAZINE).alias("magazine"),
        P.contains_any(name, P.VIDEO).alias("video"))


def copy_modifier_classes(cat: Catalog) -> DataFrame:
    """Each copy with the exact and substring tests of its circulation modifier."""
    return cat.copies.select(
        "id",
        P.equals_any("circ_modifier", P.VIDEO_MODIFIERS).alias("video"),
        P.equals_any("circ_modifier", P.AUDIOBOOK_MODIFIERS).alias("audiobook"),
        P.contains_none("circ_modifier", (P.DVD_TOKEN,)).alias("non_dvd"))


def available_copies(cat: Catalog) -> DataFrame:
    """Real, visible, holdable, circulating copies in a fully enabled location."""
    locs = cat.copy_location.where(P.full_flags()).select(F.col("id").alias("location"))
    return (cat.copies.where(P.available_copy())
            .join(locs, "location", "left_semi")
            .select("id", "call_number", "circ_lib", "location", "circ_modifier",
                    F.to_date("create_date").alias("day")))


def titles_owned_in_scope(cat: Catalog, scope: Scope) -> DataFrame:
    """``(root, record)`` where some call number of the record is owned in the root's scope."""
    cn = cat.call_number.where(F.col("record") > 0).select("record", "owning_lib")
    return scope.tag(cn, "owning_lib").select("root", "record").distinct()


def latest_call_numbers(cat: Catalog) -> DataFrame:
    """``(record, call_number)``: each record's highest call-number id, any library."""
    return (cat.call_number.where(F.col("record") > 0)
            .groupBy("record").agg(F.max("id").alias("call_number")))


def title_added_date(cat: Catalog) -> DataFrame:
    """Each title dated by the newest copy on its highest-id call number (NULL if none)."""
    latest = latest_call_numbers(cat)
    days = (cat.copies.select("call_number", F.to_date("create_date").alias("day"))
            .join(latest.select("call_number"), "call_number", "left_semi")
            .groupBy("call_number").agg(F.max("day").alias("last_added")))
    return latest.join(days, "call_number", "left").select("record", "call_number", "last_added")


def title_added_date_in_scope(cat: Catalog, scope: Scope) -> DataFrame:
    """``(root, record, last_added)`` from in-scope copies on the highest-id call number."""
    latest = latest_call_numbers(cat)
    copies = (cat.copies.select("call_number", "circ_lib", F.to_date("create_date").alias("day"))
              .where(F.col("day").isNotNull())
              .join(latest.select("call_number"), "call_number", "left_semi"))
    days = (scope.tag(copies, "circ_lib")
            .groupBy("root", "call_number").agg(F.max("day").alias("last_added")))
    return days.join(latest, "call_number").select("root", "record", "last_added")


def all_units_scope(cat: Catalog) -> Scope:
    """Every organisation unit as a scope root."""
    from .scope import unit_closure
    return Scope.of(unit_closure(cat).select("root", "org_id"))
