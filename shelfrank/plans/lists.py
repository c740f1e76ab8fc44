"""Per-bucket lists: each managed bucket gets the ranked list of its type and scope.

Lists are computed once per distinct ``(type, root)`` and joined to the
buckets that ask for them, so a hundred buckets of one type and root cost one
list.  The joined-in side is at most ``limit`` rows per root, a bound known
before the job runs, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import lists as L
from ..operators.scope import managed_buckets, maybe_broadcast
from ..sources.catalog import Catalog
from . import specs as S

VALUE = {"borrowed": "checkouts", "new": "last_added", "new_pool": "last_added",
         "returned": None}


def value_column(spec: S.ListSpec) -> str | None:
    return VALUE[spec.family]


def output_columns(spec: S.ListSpec) -> list[str]:
    cols = ["bucket", "record", "position"]
    if value_column(spec):
        cols.append(value_column(spec))
    return cols


def scope_for(cat: Catalog, roots: DataFrame) -> L.Scope:
    """Closure of the non-NULL roots in ``roots.root``, with its size checked."""
    return L.Scope.for_roots(cat, roots)


def lists_for_roots(cat: Catalog, spec: S.ListSpec, as_of: str,
                    roots: DataFrame | None = None) -> DataFrame:
    """Ranked ``(root, record, position, value)`` of ``spec`` for the given roots."""
    if not spec.scoped:
        return L.compute(cat, spec, as_of)
    return L.compute(cat, spec, as_of, scope_for(cat, roots))


def list_for_buckets(cat: Catalog, spec: S.ListSpec, as_of: str,
                     managed: DataFrame | None = None,
                     description: str | None = None) -> DataFrame:
    """Rows ``(bucket, record, position[, value])`` for every bucket of the type.

    ``description`` overrides which bucket description receives the rule (used
    by the comparison variants, which share a description with a fixed rule).
    """
    description = description or spec.description
    if managed is None:
        managed = managed_buckets(cat.bucket, cat.usr, cat.org_unit,
                                  [spec.but(description=description)])
    buckets = managed.where(F.col("description") == description).select("bucket", "root")
    if spec.scoped:
        buckets = buckets.where(F.col("root").isNotNull())
        scope = scope_for(cat, buckets)
        ranked = L.compute(cat, spec, as_of, scope)
        bound = spec.limit * scope.roots
        joined = buckets.join(maybe_broadcast(ranked, bound), "root")
    else:
        # Consortium buckets and their list both have the root NULL.
        ranked = maybe_broadcast(L.compute(cat, spec, as_of).withColumnRenamed("root", "list_root"),
                                 spec.limit)
        joined = buckets.join(ranked, buckets["root"].eqNullSafe(ranked["list_root"]))
    return joined.select(*output_columns(spec))
