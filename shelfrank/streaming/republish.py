"""Republishing the loan-driven lists while loans stream in.

The nightly refresh recomputes every list once a day.  The lists that depend
only on loans (recently returned and most borrowed, consortium-wide and per
system) can instead follow the loan stream, with two streaming queries over
it:

* ``borrowed``: every batch adds its loans to the counts of
  :class:`~shelfrank.streaming.nights.BorrowedByNight`, whose windows move on as
  loans come in, and ranks the counts of the midnight after the latest loan.
* ``returned``: checked-in loans; each batch merges the candidate pool of
  every ``(kind, root)`` with the batch (top ``k`` of pool + batch), which
  gives the same pool as one cut over every row received, then ranks it.

After a batch, its family's lists are stored by batch id (a rerun of the
batch overwrites its own partition), and the bucket members are republished
through :func:`shelfrank.plans.refresh.publish`: a new ``bucket_item``
version in which every loan-driven bucket with a non-empty list holds that
list.  Publishes are serialised, so each version holds the newest lists of
both families.
"""

from __future__ import annotations

import datetime as dt
import threading
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import lists as L
from ..operators.scope import managed_buckets, maybe_broadcast
from ..plans import refresh as R
from ..plans import specs as S
from ..sources.catalog import Catalog
from . import lists as SL
from .copies import StoredCopies
from .nights import BorrowedByNight

# The list types that depend on loans only.
LOAN_SPECS = tuple(s for s in S.MANAGED if s.family in ("borrowed", "returned"))

FAMILIES = ("borrowed", "returned")

RANKED_SCHEMA = "kind string, root int, record bigint, position int, checkouts bigint"
RANKED_COLUMNS = ["kind", "root", "record", "position", "checkouts"]

_PUBLISH_LOCK = threading.Lock()


class Republisher:
    """Both loan-stream queries and the publishing of their lists.

    ``work`` holds the stored lists and the streams' checkpoints; ``target``
    is the versioned ``bucket_item`` folder the nightly refresh also writes.
    Windows move on with the loans, to ``as_of`` at most if that is given.
    """

    def __init__(self, cat: Catalog, work: str, target: str, as_of: str | None = None,
                 specs: tuple[S.ListSpec, ...] = LOAN_SPECS):
        self.cat = cat
        self.spark: SparkSession = cat.spark
        self.work = work.rstrip("/")
        self.target = target
        self.as_of = as_of
        self.specs = specs
        self.managed = managed_buckets(cat.bucket, cat.usr, cat.org_unit, specs).checkpoint()
        scoped = self.managed.where((F.col("level") != "all") & F.col("root").isNotNull())
        self.scope = R.restrict(R.shared_scope(self.cat, self.managed), scoped) \
            if any(s.scoped for s in specs) else None
        self.copies = StoredCopies(L.returned_copies(cat), f"{self.work}/state/returned_copies")
        kinds = F.create_map(*[x for s in specs for x in (F.lit(s.description), F.lit(s.key))])
        wanted = self.managed.where((F.col("level") == "all") | F.col("root").isNotNull())
        self.nights = BorrowedByNight(
            cat, [s for s in specs if s.family == "borrowed"], wanted.select(kinds[F.col("description")].alias("kind"), "root"),
            self.scope, f"{self.work}/state/nights", dt.date(1970, 1, 1), history=False)

    # ---------------------------------------------------------- the streams

    def _split(self, family: str) -> tuple[list[S.ListSpec], list[S.ListSpec]]:
        specs = [s for s in self.specs if s.family == family]
        return [s for s in specs if not s.scoped], [s for s in specs if s.scoped]

    def checkins(self, batch: DataFrame) -> DataFrame:
        """Check-ins tagged with the kind and root of every returned type."""
        consortium, scoped = self._split("returned")
        parts = [L.checked_in(batch, None).withColumn("kind", F.lit(s.key)) for s in consortium]
        if self.scope is not None:
            parts += [L.checked_in(batch, self.scope).withColumn("kind", F.lit(s.key)) for s in scoped]
        return self.copies.join(reduce(DataFrame.unionByName, parts))

    def _lists_path(self, family: str) -> str:
        return f"{self.work}/lists/{family}"

    def _on_loans(self, batch: DataFrame, batch_id: int) -> None:
        self.nights.add(batch, batch_id, dt.date.fromisoformat(self.as_of[:10]) if self.as_of else None)
        self._store_and_publish("borrowed", self.nights.current(), batch_id)

    def _on_checkins(self, batch: DataFrame, batch_id: int) -> None:
        consortium, scoped = self._split("returned")
        pool = SL.merge_pool(self.spark, self.checkins(batch), f"{self.work}/state/returned_pool", batch_id,
                             L.returned_order(), max(s.pool_size for s in consortium + scoped),
                             ["kind", "root", "id"], by=("kind", "root"))
        parts = []
        for spec in consortium + scoped:
            scope = self.scope if spec.scoped else None
            mine = pool.where(F.col("kind") == spec.key)
            mine = L.top_per_group(mine, L.returned_order(), spec.pool_size, by=("kind", "root")).drop("rank")
            parts.append(L.returned_from_pool(mine.drop("kind"), spec, scope)
                         .withColumn("kind", F.lit(spec.key))
                         .withColumn("checkouts", F.lit(None).cast("long")))
        self._store_and_publish("returned", reduce(DataFrame.unionByName, parts), batch_id)

    def _store_and_publish(self, family: str, ranked: DataFrame, batch_id: int) -> None:
        SL.store_batch(ranked.select(*RANKED_COLUMNS), self._lists_path(family), batch_id)
        self.publish()

    def start(self, loans: DataFrame, trigger: dict | None = None) -> list[StreamingQuery]:
        """Start both queries over the loan stream ``loans``.

        ``trigger`` is passed to ``DataStreamWriter.trigger``; by default each
        query processes what is available now and stops.
        """
        trigger = trigger or {"availableNow": True}
        borrowed = (loans.writeStream.outputMode("append")
                    .foreachBatch(self._on_loans)
                    .option("checkpointLocation", f"{self.work}/checkpoint/borrowed")
                    .trigger(**trigger).start())
        returned = (loans.where(F.col("checkin_scan_time").isNotNull()).writeStream.outputMode("append")
                    .foreachBatch(self._on_checkins)
                    .option("checkpointLocation", f"{self.work}/checkpoint/returned")
                    .trigger(**trigger).start())
        return [borrowed, returned]

    # ---------------------------------------------------------- publishing

    def ranked_lists(self) -> DataFrame:
        """The newest stored lists of both families: ``(kind, root, record, position, checkouts)``."""
        parts = []
        for family in FAMILIES:
            latest = SL.latest_batch_before(self.spark, self._lists_path(family), 1 << 62,
                                            RANKED_SCHEMA)
            if latest is not None:
                parts.append(latest)
        if not parts:
            return self.spark.createDataFrame([], RANKED_SCHEMA)
        return reduce(DataFrame.unionByName, parts)

    def fresh_lists(self) -> DataFrame:
        """``(bucket, description, record, position, last_added, checkouts)`` per loan-driven bucket."""
        kinds = F.create_map(*[x for s in self.specs for x in (F.lit(s.description), F.lit(s.key))])
        buckets = (self.managed.select("bucket", "description", "level", "root",
                                       kinds[F.col("description")].alias("kind"))
                   .where((F.col("level") == "all") | F.col("root").isNotNull()))
        bound = sum(s.limit for s in self.specs) * (self.scope.roots if self.scope is not None else 1)
        ranked = maybe_broadcast(self.ranked_lists().withColumnRenamed("root", "list_root")
                                 .withColumnRenamed("kind", "list_kind"), bound)
        joined = buckets.join(ranked, (buckets["kind"] == ranked["list_kind"])
                              & buckets["root"].eqNullSafe(ranked["list_root"]))
        return joined.select("bucket", "description", "record", "position",
                             F.lit(None).cast("date").alias("last_added"), "checkouts")

    def publish(self) -> None:
        """Write a new ``bucket_item`` version holding the newest loan-driven lists."""
        with _PUBLISH_LOCK:
            fresh = self.fresh_lists().checkpoint()
            as_of = self.as_of or f"{self.nights.coming_night()} 00:00:00"
            R.publish(self.cat, self.target, self.managed, fresh, as_of)
