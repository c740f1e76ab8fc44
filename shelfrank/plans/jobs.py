"""Ready-to-run jobs: each reads the extracts in a folder and returns one result.

Every job takes ``(spark, source)``, where ``source`` is a folder holding the
extracts as ``<table>.parquet``, and returns a DataFrame.  Some run small
Spark jobs first, to size scopes and pools.
``as_of`` is the time the extracts were taken; it anchors the trailing
windows of the most-borrowed lists.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import approx as A
from ..operators import checks as C
from ..operators import collection, duplicates
from ..operators import lists as L
from ..operators import lookups as K
from ..operators import notices as N
from ..operators import scope as scope_ops
from ..operators import suggestions
from ..session import shared_dir
from ..sources.catalog import load_catalog
from . import refresh as R
from . import specs as S
from .lists import list_for_buckets

# Time the bundled extracts were taken, in library-local time.
EXTRACT_AS_OF = "2016-07-01 00:00:00"


def _list(spark: SparkSession, source: str, spec: S.ListSpec, as_of: str,
          description: str | None = None) -> DataFrame:
    return list_for_buckets(load_catalog(spark, source), spec, as_of, description=description)


def new_items_all(spark: SparkSession, source: str, as_of: str = EXTRACT_AS_OF) -> DataFrame:
    """The 100 newest non-serial titles of the chosen years, consortium-wide."""
    return _list(spark, source, S.NEW_ITEMS_ALL, as_of)


def new_items_all_no_pool(spark: SparkSession, source: str,
                          as_of: str = EXTRACT_AS_OF) -> DataFrame:
    """The consortium new-items list with every eligible copy as a candidate."""
    return _list(spark, source, S.NEW_ITEMS_ALL_NO_POOL, as_of)


def new_young_adult_all(spark: SparkSession, source: str, as_of: str = EXTRACT_AS_OF) -> DataFrame:
    """The 100 newest titles on young-adult shelves, consortium-wide."""
    return _list(spark, source, S.NEW_YOUNG_ADULT_ALL, as_of)


def new_kids_all(spark: SparkSession, source: str, as_of: str = EXTRACT_AS_OF) -> DataFrame:
    """The 100 newest titles on children's shelves, consortium-wide."""
    return _list(spark, source, S.NEW_KIDS_ALL, as_of)


def new_large_print_all(spark: SparkSession, source: str, as_of: str = EXTRACT_AS_OF) -> DataFrame:
    """The 100 newest large-print titles of the chosen years, consortium-wide."""
    return _list(spark, source, S.NEW_LARGE_PRINT_ALL, as_of)


def new_video_all(spark: SparkSession, source: str, as_of: str = EXTRACT_AS_OF) -> DataFrame:
    """The 100 newest DVD and Blu-ray titles of the chosen years, consortium-wide."""
    return _list(spark, source, S.NEW_VIDEO_ALL, as_of)


def new_audiobooks_all(spark: SparkSession, source: str, as_of: str = EXTRACT_AS_OF) -> DataFrame:
    """The 100 newest audiobook-CD titles of the chosen years, consortium-wide."""
    return _list(spark, source, S.NEW_AUDIOBOOKS_ALL, as_of)


def new_items_system(spark: SparkSession, source: str, as_of: str = EXTRACT_AS_OF) -> DataFrame:
    """The 100 newest non-serial titles held in each owner's library system."""
    return _list(spark, source, S.NEW_ITEMS_SYSTEM, as_of)


def new_young_adult_system(spark: SparkSession, source: str,
                           as_of: str = EXTRACT_AS_OF) -> DataFrame:
    """The 100 newest young-adult titles in each owner's library system."""
    return _list(spark, source, S.NEW_YOUNG_ADULT_SYSTEM, as_of)


def new_kids_system(spark: SparkSession, source: str, as_of: str = EXTRACT_AS_OF) -> DataFrame:
    """The 100 newest children's titles in each owner's library system."""
    return _list(spark, source, S.NEW_KIDS_SYSTEM, as_of)


def new_items_branch(spark: SparkSession, source: str, as_of: str = EXTRACT_AS_OF) -> DataFrame:
    """The 100 newest titles at each owner's own branch, dated within the pool."""
    return _list(spark, source, S.NEW_ITEMS_BRANCH, as_of)


def returned_all(spark: SparkSession, source: str, as_of: str = EXTRACT_AS_OF) -> DataFrame:
    """Up to 100 titles among the 200 latest check-ins, consortium-wide."""
    return _list(spark, source, S.RETURNED_ALL, as_of)


def returned_system(spark: SparkSession, source: str, as_of: str = EXTRACT_AS_OF) -> DataFrame:
    """Up to 100 titles among the 200 latest check-ins in each owner's system."""
    return _list(spark, source, S.RETURNED_SYSTEM, as_of)


def top_14d_all(spark: SparkSession, source: str, as_of: str = EXTRACT_AS_OF) -> DataFrame:
    """The 100 most borrowed titles of the last 14 days, consortium-wide."""
    return _list(spark, source, S.TOP_14D_ALL, as_of)


def top_14d_system(spark: SparkSession, source: str, as_of: str = EXTRACT_AS_OF) -> DataFrame:
    """The 100 most borrowed titles of the last 14 days in each owner's system."""
    return _list(spark, source, S.TOP_14D_SYSTEM, as_of)


def top_90d_system(spark: SparkSession, source: str, as_of: str = EXTRACT_AS_OF) -> DataFrame:
    """The 100 most borrowed titles of the last 90 days in each owner's system."""
    return _list(spark, source, S.TOP_90D_SYSTEM, as_of)


def top_90d_video_system(spark: SparkSession, source: str,
                         as_of: str = EXTRACT_AS_OF) -> DataFrame:
    """The 100 most borrowed titles from video shelves, 90 days, each owner's system."""
    return _list(spark, source, S.TOP_90D_VIDEO_SYSTEM, as_of)


def top_90d_nonvideo_system(spark: SparkSession, source: str,
                            as_of: str = EXTRACT_AS_OF) -> DataFrame:
    """The 100 most borrowed non-video titles, 90 days, each owner's system."""
    return _list(spark, source, S.TOP_90D_NONVIDEO_SYSTEM, as_of)


def top_90d_system_as_shipped(spark: SparkSession, source: str,
                              as_of: str = EXTRACT_AS_OF) -> DataFrame:
    """What 90-day system buckets received before the fix: the video-shelf rule."""
    return _list(spark, source, S.TOP_90D_SYSTEM_AS_SHIPPED, as_of)


def top_90d_nonvideo_system_as_shipped(spark: SparkSession, source: str,
                                       as_of: str = EXTRACT_AS_OF) -> DataFrame:
    """The non-video 90-day list with the exclusion token as it was first spelled."""
    return _list(spark, source, S.TOP_90D_NONVIDEO_SYSTEM_AS_SHIPPED, as_of)


# ------------------------------------------------------------------- lookups

def record_marc_flags(spark: SparkSession, source: str) -> DataFrame:
    """Per catalogue record: not a serial, and published in 2015 or 2016."""
    return L.record_marc_flags(load_catalog(spark, source).record_entry)


def location_classes(spark: SparkSession, source: str) -> DataFrame:
    """Each shelving location with the flag and name tests of the lists."""
    return K.location_classes(load_catalog(spark, source))


def available_copies(spark: SparkSession, source: str) -> DataFrame:
    """Copies that can appear on any list."""
    return K.available_copies(load_catalog(spark, source))


def copy_modifier_classes(spark: SparkSession, source: str) -> DataFrame:
    """Each copy's circulation-modifier tests."""
    return K.copy_modifier_classes(load_catalog(spark, source))


def copy_titles(spark: SparkSession, source: str) -> DataFrame:
    """Every copy with its title and creation day."""
    return K.copy_titles(load_catalog(spark, source))


def loan_titles(spark: SparkSession, source: str) -> DataFrame:
    """Every loan (once per id) with its copy's title."""
    return K.loan_titles(load_catalog(spark, source))


def loans_per_title(spark: SparkSession, source: str, as_of: str = EXTRACT_AS_OF) -> DataFrame:
    """Loans per title in the trailing 14 and 90 days."""
    return K.loans_per_title(load_catalog(spark, source), as_of)


def title_added_date(spark: SparkSession, source: str) -> DataFrame:
    """Each title dated by the newest copy on its highest-id call number."""
    return K.title_added_date(load_catalog(spark, source))


def title_added_date_in_scope(spark: SparkSession, source: str) -> DataFrame:
    """Each title dated per scope root by in-scope copies of its newest call number."""
    cat = load_catalog(spark, source)
    return K.title_added_date_in_scope(cat, K.all_units_scope(cat))


def titles_owned_in_scope(spark: SparkSession, source: str) -> DataFrame:
    """For every unit as scope root, the titles with a call number owned in scope."""
    cat = load_catalog(spark, source)
    return K.titles_owned_in_scope(cat, K.all_units_scope(cat))


# --------------------------------------------------------------------- scope

def org_descendants(spark: SparkSession, source: str) -> DataFrame:
    """Every unit paired with itself and each unit below it, with the depth."""
    return scope_ops.org_descendants(load_catalog(spark, source).org_unit)


def managed_buckets(spark: SparkSession, source: str) -> DataFrame:
    """Buckets the refresh manages, with list type, scope level and scope root."""
    cat = load_catalog(spark, source)
    return scope_ops.managed_buckets(cat.bucket, cat.usr, cat.org_unit)


def bucket_scope_units(spark: SparkSession, source: str) -> DataFrame:
    """For each scoped managed bucket, the units inside its scope."""
    cat = load_catalog(spark, source)
    managed = scope_ops.managed_buckets(cat.bucket, cat.usr, cat.org_unit)
    closure, *_ = scope_ops.scope_closure(cat, managed.where(F.col("level") != "all"))
    return scope_ops.bucket_scope_units(managed, closure)


# ---------------------------------------------------------- notices, checks

def notice_outputs(spark: SparkSession, source: str) -> DataFrame:
    """Rendered outputs of each event definition and run day, each once."""
    cat = load_catalog(spark, source)
    return N.notice_outputs(cat.trigger_event, cat.event_output)


def notice_digest(spark: SparkSession, source: str) -> DataFrame:
    """One XML notice file body per event definition and run day."""
    cat = load_catalog(spark, source)
    return N.notice_digest(cat.trigger_event, cat.event_output)


def extract_checks(spark: SparkSession, source: str) -> DataFrame:
    """Counts of rows breaking key and reference expectations, per table."""
    return C.extract_checks(load_catalog(spark, source))


# ---------------------------------------------------------------- collection

def idle_copies(spark: SparkSession, source: str, as_of: str = EXTRACT_AS_OF) -> DataFrame:
    """Copies that nobody has borrowed for a year, to promote or withdraw."""
    return collection.idle_copies(load_catalog(spark, source), as_of)


def unavailable_list_members(spark: SparkSession, source: str) -> DataFrame:
    """Stored list members that patrons can no longer borrow, with the reason."""
    return collection.unavailable_list_members(load_catalog(spark, source))


def monthly_loan_statistics(spark: SparkSession, source: str) -> DataFrame:
    """Loans, borrowers and titles lent by month, for every unit with all units below it."""
    return collection.monthly_loan_statistics(load_catalog(spark, source))


# ------------------------------------------------------------------- refresh

def _new_target(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def refresh_lists(spark: SparkSession, source: str, target: str | None = None,
                  as_of: str = EXTRACT_AS_OF) -> DataFrame:
    """Nightly refresh of the 16 consortium and system list types.

    Writes a new ``bucket_item`` version (and the refresh report) under
    ``target`` (by default a new folder in the shared checkpoint folder) and
    returns the members in force afterwards as ``(bucket, target_biblio_record_entry)``.
    """
    cat = load_catalog(spark, source)
    items, _ = R.refresh(cat, target or _new_target(spark, "refresh"), as_of, S.NIGHTLY)
    return items.select("bucket", "target_biblio_record_entry")


def refresh_branch_lists(spark: SparkSession, source: str, target: str | None = None,
                         as_of: str = EXTRACT_AS_OF) -> DataFrame:
    """Branch refresh: the branch new-items lists only."""
    cat = load_catalog(spark, source)
    items, _ = R.refresh(cat, target or _new_target(spark, "branch-refresh"), as_of, S.BRANCH)
    return items.select("bucket", "target_biblio_record_entry")


def refresh_report(spark: SparkSession, source: str, as_of: str = EXTRACT_AS_OF) -> DataFrame:
    """Status each managed bucket would get from a refresh of all 17 list types."""
    cat = load_catalog(spark, source)
    managed = scope_ops.managed_buckets(cat.bucket, cat.usr, cat.org_unit, S.MANAGED)
    return R.refresh_report(managed, R.fresh_lists(cat, S.MANAGED, as_of, managed))


def list_changes(spark: SparkSession, source: str, as_of: str = EXTRACT_AS_OF) -> DataFrame:
    """Titles each refreshed bucket would gain and lose against its stored members."""
    cat = load_catalog(spark, source)
    return R.list_changes(cat.bucket_item, R.fresh_lists(cat, S.MANAGED, as_of))


def title_list_counts(spark: SparkSession, source: str, as_of: str = EXTRACT_AS_OF) -> DataFrame:
    """Per title, the number of fresh managed lists and types featuring it."""
    cat = load_catalog(spark, source)
    return R.title_list_counts(R.fresh_lists(cat, S.MANAGED, as_of))


def lists_for_every_scope(spark: SparkSession, source: str,
                          as_of: str = EXTRACT_AS_OF) -> DataFrame:
    """Every scoped list type precomputed for every organisation unit as root."""
    return R.lists_for_every_scope(load_catalog(spark, source), as_of)


# --------------------------------------------------------------- approximate

def top_14d_all_approx(spark: SparkSession, source: str, as_of: str = EXTRACT_AS_OF) -> DataFrame:
    """The consortium 14-day most-borrowed list from counts within N/1000 of exact."""
    cat = load_catalog(spark, source)
    managed = scope_ops.managed_buckets(cat.bucket, cat.usr, cat.org_unit, [S.TOP_14D_ALL])
    buckets = managed.where(F.col("description") == S.TOP_14D_ALL.description)
    ranked = F.broadcast(A.approx_most_borrowed(cat, S.TOP_14D_ALL, as_of)
                         .withColumnRenamed("root", "list_root"))
    return (buckets.join(ranked, buckets["root"].eqNullSafe(ranked["list_root"]))
            .select("bucket", "record", "position", "checkouts"))


def loans_per_title_approx(spark: SparkSession, source: str,
                           as_of: str = EXTRACT_AS_OF) -> DataFrame:
    """Estimated 90-day loans per title, within N/10000 of exact."""
    return A.approx_loans_per_title(load_catalog(spark, source), as_of)


def also_borrowed(spark: SparkSession, source: str, as_of: str = EXTRACT_AS_OF) -> DataFrame:
    """For each title, the ten others that most of its recent borrowers also borrowed."""
    return suggestions.also_borrowed(suggestions.recent_titles(load_catalog(spark, source), as_of))


def reading_suggestions(spark: SparkSession, source: str, as_of: str = EXTRACT_AS_OF) -> DataFrame:
    """Ten titles new to each patron that readers of their recent titles borrowed most."""
    return suggestions.reading_suggestions(load_catalog(spark, source), as_of)


def missed_notice_days(spark: SparkSession, source: str, as_of: str = EXTRACT_AS_OF) -> DataFrame:
    """Days on which a notice run is missing or left notices unsent, to be repeated."""
    cat = load_catalog(spark, source)
    return N.missed_notice_days(cat.trigger_event, cat.event_output, as_of)


def sold_out_titles(spark: SparkSession, source: str, as_of: str = EXTRACT_AS_OF) -> DataFrame:
    """Titles whose copies were all on loan at once in the last 90 days, and for how long."""
    return collection.sold_out_titles(load_catalog(spark, source), as_of)


def list_effect(spark: SparkSession, source: str, first: str = "2014-07-31 00:00:00",
                last: str = "2016-06-01 00:00:00") -> DataFrame:
    """Loans of each list's titles in the 30 days before and after they joined it.

    Only titles with 30 days of loans on both sides count, hence ``first`` and ``last``.
    """
    return collection.list_effect(load_catalog(spark, source), first, last)


def published_lists(spark: SparkSession, source: str) -> DataFrame:
    """Every public list with the name, author and free copies of its titles."""
    return collection.published_lists(load_catalog(spark, source))


def notice_items(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """One row per item in the daily notice files.

    Outputs that are not well-formed are written to ``<target>/quarantine``, with
    their id, and leave all others as they are.
    """
    cat = load_catalog(spark, source)
    items, damaged = N.notice_items(cat.trigger_event, cat.event_output)
    damaged.write.mode("append").parquet(f"{target or _new_target(spark, 'notice-items')}/quarantine")
    return items


def duplicate_records(spark: SparkSession, source: str) -> DataFrame:
    """Catalogue records that describe the same edition, with the lowest id of each group."""
    return duplicates.duplicate_records(load_catalog(spark, source))
