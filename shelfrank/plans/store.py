"""Stored members of refreshed buckets, version by version.

A publish writes the buckets whose list changed, and nothing else:

* ``bucket_item/version=...``: their new members;
* ``refreshed/version=...``: one row for each of these buckets, with a digest of
  its list.  The newest version that names a bucket holds its members, and the
  digest tells a later run whether the list changed, without reading it;
* ``refresh_log/<number>.json``: the versions in force.  A version counts once
  its entry exists.  An entry's number can be taken by one run only; a run that
  finds it taken starts again from the newer entry.

Buckets that no version names have the members of the extract.  Once many
versions are in force, the buckets of the oldest move into the next one.
Versions that dropped out are never read again, and their folders can be deleted.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.scope import maybe_broadcast
from ..sources.catalog import SCHEMAS

ITEM_COLUMNS = [f.name for f in SCHEMAS["bucket_item"].fields]
ITEM_SCHEMA = T.StructType([*SCHEMAS["bucket_item"].fields, T.StructField("version", T.StringType())])
REFRESHED = "bucket bigint, digest string, version string"

# Versions in force at most; beyond that the older half moves into the next one.
MOST_VERSIONS = 32
# Ids of members written here start above all ids of the extracts.
FIRST_ID = 1 << 62


@dataclass(frozen=True)
class Entry:
    """One entry of the log: the versions in force after a publish, oldest first."""

    number: int = 0
    versions: list[str] = field(default_factory=list)
    next_id: int = FIRST_ID
    as_of: str = ""
    abandoned: list[str] = field(default_factory=list)


class MemberStore:
    """The versioned members under the folder ``target``."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.target = spark, target.rstrip("/")

    def _path(self, name: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.target}/{name}")

    def _files(self, path):
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        path = self._path(folder)
        files = self._files(path)
        return sorted(s.getPath().getName() for s in files.listStatus(path)) if files.exists(path) else []

    def _read(self, table: str, schema: T.StructType | str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.target}/{table}")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    # ------------------------------------------------------------------- the log

    def newest(self) -> Entry:
        """The newest complete log entry; an empty one before the first publish."""
        for name in reversed([n for n in self._names("refresh_log") if n.endswith(".json") and n[0].isdigit()]):
            text = "".join(r.value for r in self.spark.read.text(f"{self.target}/refresh_log/{name}").collect())
            if text.endswith("}"):  # else its run stopped while writing it
                return Entry(**json.loads(text))
        return Entry()

    def commit(self, entry: Entry) -> bool:
        """Write a log entry; False if another run took its number."""
        path = self._path(f"refresh_log/{entry.number:012d}.json")
        try:
            out = self._files(path).create(path, False)
        except Py4JJavaError as exc:
            if "FileAlreadyExists" in str(exc.java_exception):
                return False
            raise
        out.write(bytearray(json.dumps(entry.__dict__).encode()))
        out.close()
        return True

    def next_number(self) -> int:
        numbers = [int(n[:-5]) for n in self._names("refresh_log") if n.endswith(".json") and n[:-5].isdigit()]
        return max(numbers, default=0) + 1

    def unfinished(self, number: int) -> list[str]:
        """Versions that runs wrote for an entry they never committed."""
        names = (n.removeprefix("version=") for n in self._names("bucket_item") if n.startswith("version="))
        return [n for n in names if n >= f"{number:012d}"]

    # --------------------------------------------------------------- the members

    def refreshed(self, entry: Entry) -> DataFrame:
        """``(bucket, version, digest)``: which version holds the members of each refreshed bucket."""
        rows = self._read("refreshed", REFRESHED).where(F.col("version").isin(entry.versions))
        newest = rows.groupBy("bucket").agg(F.max(F.struct("version", "digest")).alias("newest"))
        return newest.select("bucket", "newest.*")

    def _members(self, entry: Entry, held: DataFrame, versions: list[str]) -> DataFrame:
        rows = self._read("bucket_item", ITEM_SCHEMA).where(F.col("version").isin(versions))
        return rows.join(held.select("bucket", "version"), ["bucket", "version"], "left_semi").select(*ITEM_COLUMNS)

    def items(self, initial: DataFrame, entry: Entry | None = None) -> DataFrame:
        """All members in force: stored ones, and those of ``initial`` for other buckets."""
        entry = entry or self.newest()
        if not entry.versions:
            return initial.select(*ITEM_COLUMNS)
        held = self.refreshed(entry)
        return (initial.join(held.select("bucket"), "bucket", "left_anti").select(*ITEM_COLUMNS)
                .unionByName(self._members(entry, held, entry.versions)))

    def write(self, fresh: DataFrame, as_of: str) -> Entry:
        """Store the lists of ``fresh`` (bucket, record, position) that changed; returns the entry to commit.

        Lists are short, so a digest of a whole one is made in one row.
        """
        base, number = self.newest(), self.next_number()
        abandoned = self.unfinished(number)
        listed = F.sort_array(F.collect_list(F.struct("position", "record")))
        digests = fresh.groupBy("bucket").agg(F.sha2(F.to_json(listed), 256).alias("digest"))
        held = self.refreshed(base)
        changed = digests.join(held, ["bucket", "digest"], "left_anti").checkpoint()
        size = changed.count()
        if not size:
            return Entry(number, base.versions, base.next_id, as_of, abandoned)
        rows = fresh.join(maybe_broadcast(changed.select("bucket"), size), "bucket", "left_semi")
        low, high, last = rows.agg(F.min("bucket"), F.max("bucket"), F.max("position")).first()
        members = rows.select(
            (F.lit(base.next_id) + (F.col("bucket") - low) * (last + 1) + F.col("position")).alias("id"),
            "bucket", F.col("record").alias("target_biblio_record_entry"), F.col("position").cast("int").alias("pos"),
            F.lit(as_of).cast("timestamp_ntz").alias("create_time"))
        versions = base.versions
        if len(versions) >= MOST_VERSIONS:
            old, versions = versions[:MOST_VERSIONS // 2], versions[MOST_VERSIONS // 2:]
            moving = held.where(F.col("version").isin(old)).join(changed.select("bucket"), "bucket", "left_anti")
            members = members.unionByName(self._members(base, moving, old))
            changed = changed.unionByName(moving.select("bucket", "digest"))
        version = f"{number:012d}-{uuid.uuid4().hex[:12]}"
        for table, stored in (("bucket_item", members.select(*ITEM_COLUMNS)), ("refreshed", changed)):
            stored.write.mode("append").parquet(f"{self.target}/{table}/version={version}")
        return Entry(number, [*versions, version], base.next_id + (high - low + 1) * (last + 1), as_of, abandoned)
