"""Removing every long byte string that an earlier document already holds.

This is suffix sorting, cut down to what de-duplication needs.  Sorting all
suffixes of a corpus would move many times its size, so only a cover sample of
positions is sorted:

* Any string of ``length`` bytes contains a sampled position, and equal strings
  contain it at the same place, so two equal strings always meet through it.
* Sampled suffixes fall into buckets by their first bytes; Spark sorts the
  buckets apart, spilling to disk where one is long.
* Long ties in a bucket are resolved by the rank (a hash) of the sample's whole
  surroundings: equal surroundings need no further comparison.
* Only samples that begin alike in different surroundings, and go on or come
  alike for some way, are compared string by string.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from shelfrank.llm.text import saved, utf8

LENGTH = 50
#: Bytes by which sampled suffixes are put into buckets.
HEAD = 16
_CHUNK = 1 << 20
_PLACE = np.uint64(0xFFFFFFFF)
#: Bits for a run's count and for a row's mark; the other 33 hold its start.
_COUNT, _MARK = 10, 20
#: Bits of the head's hash, and of each side's, which fill the last bits of the rank.
_HASH, _SIDE = 48, 12


def _heads(text: bytes) -> np.ndarray:
    """A hash of the HEAD bytes from each position on."""
    words = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    mixed = words[:-8] * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed += words[8:]
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    return mixed * np.uint64(0x94D049BB133111EB)


def _side(words: np.ndarray, at: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """A short hash, never 0, of the 16 bytes from each position; 0 where they are not inside the run."""
    at = np.where(inside, at, 0)
    mixed = (words[at] * np.uint64(0x9E3779B97F4A7C15) ^ words[at + 8]) * np.uint64(0xBF58476D1CE4E5B9)
    return np.where(inside, mixed >> np.uint64(64 - _SIDE) | np.uint64(1), np.uint64(0))


def cover_sample(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, count, head, sides) of the runs of strings that share a sampled position.

    A run is the strings starting at start, start + 1, ..., ``count`` of them.
    The sampled position of a string is where the head's hash is smallest.
    ``sides`` hashes the bytes just before and just after the head.
    """
    found = []
    for at in range(0, len(text) - length + 1, _CHUNK):
        part = text[at:at + _CHUNK + length - 1]
        heads = _heads(part)
        least = (heads & ~_PLACE) | np.arange(len(heads), dtype=np.uint64)
        window, size = length - HEAD + 1, 1
        while size < window:
            step = min(size, window - size)
            least = np.minimum(least[:-step], least[step:])
            size += step
        place = (least & _PLACE).astype(np.int64)
        start = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
        count, sample = np.diff(start, append=len(place)), place[start]
        words = np.ndarray((len(part) - 7,), "<u8", part, strides=(1,))
        before = _side(words, sample - 16, sample - start >= 16)
        after = _side(words, sample + HEAD, start + count - 1 + length - sample - HEAD >= 16)
        found.append((start + at, count, (heads[sample] >> np.uint64(64 - _HASH)).view(np.int64),
                      before << np.uint64(_SIDE) | after))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


_RUN = pa.struct([("start", pa.int64()), ("count", pa.int64()), ("head", pa.int64()), ("rank", pa.int64())])


def _listed(rows: list[list[np.ndarray]], kind: pa.StructType) -> pa.Array:
    """A list column of structs from the arrays of each row."""
    ends = np.cumsum([0, *(len(row[0]) if row else 0 for row in rows)])
    full = [row for row in rows if row]
    columns = [np.concatenate(part) for part in zip(*full, strict=True)] or [np.empty(0, np.int64)] * kind.num_fields
    values = pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], fields=list(kind))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def _samples(text: Column, length: int) -> Column:
    @F.arrow_udf("array<struct<start:bigint,count:bigint,head:bigint,rank:bigint>>")
    def of(texts: pa.Array) -> pa.Array:
        rows = []
        for value in utf8(texts):
            if len(value) < length:
                rows.append([])
                continue
            start, count, head, sides = cover_sample(value, length)
            ends = (start + count + length - 1).tolist()
            ranks = [xxhash.xxh64_intdigest(value[a:b]) for a, b in zip(start.tolist(), ends, strict=True)]
            rows.append([start, count, head, (np.array(ranks, np.uint64) << np.uint64(2 * _SIDE) | sides).view(np.int64)])
        return _listed(rows, _RUN)

    return of(text)


_STRING = pa.struct([("start", pa.int64()), ("string", pa.int64())])


def _strings(text: Column, runs: Column, length: int) -> Column:
    """The place and hash of each string in the given runs."""
    @F.arrow_udf("array<struct<start:bigint,string:bigint>>")
    def of(texts: pa.Array, runs: pa.Array) -> pa.Array:
        rows = []
        for value, own in zip(utf8(texts), runs, strict=True):
            starts = [at for run in own.as_py() for at in range(run["start"], run["start"] + run["count"])]
            hashes = [xxhash.xxh64_intdigest(value[at:at + length]) for at in starts]
            rows.append([np.array(starts, np.int64), np.array(hashes, np.uint64).view(np.int64)] if starts else [])
        return _listed(rows, _STRING)

    return of(text, runs)


def _without(text: Column, runs: Column, length: int) -> Column:
    """The text without its removed bytes, and the removed byte ranges."""
    kind = pa.struct([("n_bytes", pa.int64()), ("kept", pa.binary()), ("removed", pa.list_(
        pa.struct([("start", pa.int64()), ("stop", pa.int64())])))])

    @F.arrow_udf("n_bytes bigint, kept binary, removed array<struct<start:bigint,stop:bigint>>")
    def of(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for value, own in zip(utf8(texts), runs, strict=True):
            removed: list[list[int]] = []
            for run in sorted(own.as_py() or [], key=lambda run: run["start"]):
                start, stop = run["start"], run["start"] + run["count"] + length - 1
                if removed and start <= removed[-1][1]:
                    removed[-1][1] = max(stop, removed[-1][1])
                else:
                    removed.append([start, stop])
            edges = [0, *(edge for pair in removed for edge in pair), len(value)]
            kept = b"".join(value[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            out.append({"n_bytes": len(value), "kept": kept,
                        "removed": [{"start": a, "stop": b} for a, b in removed]})
        return pa.array(out, kind)

    return of.asNondeterministic()(text, runs)


def drop_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, kept, removed) for every row of ``docs``.

    A byte goes if it is inside a string of ``length`` bytes that also starts in
    a document with a smaller doc_id; strings are judged on the input.  ``kept``
    holds the other bytes, ``removed`` the ranges gone.  Texts are UTF-8, a null
    text is empty.  Rows with the same doc_id do not count against each other,
    and a row without one neither loses bytes nor makes others lose any.
    Strings are compared by 64-bit hashes.  ``length`` is from 50 to 1000.
    """
    # Rows that share a doc_id are told apart by a few bits of their text's hash.
    rows = docs.select("doc_id", "text", F.xxhash64("text").bitwiseAND(F.lit((1 << _MARK) - 1)).alias("mark"))
    row = ["doc_id", "mark"]
    named = rows.where("doc_id is not null")
    samples = named.select(*row, F.explode(_samples(F.col("text"), length)).alias("run"))
    # These are by far the most rows that move, so they are packed and need one shuffle and one sort.
    place = F.expr(f"shiftleft(run.start, {_COUNT + _MARK}) | shiftleft(run.count, {_MARK}) | mark")
    samples = samples.select("doc_id", place.alias("place"), "run.head", "run.rank")
    samples = samples.repartition("head").sortWithinPartitions("head", "rank")

    bucket, tie = Window.partitionBy("head"), Window.partitionBy("head", "rank")
    buckets = samples.select(
        "*", F.min("doc_id").over(bucket).alias("low"), F.max("doc_id").over(bucket).alias("high"),
        (F.min("rank").over(bucket) != F.max("rank").over(bucket)).alias("mixed")).where("low < high")
    buckets = buckets.withColumn("first", F.min("doc_id").over(tie))
    whole = F.col("doc_id") > F.col("first")

    def shared(side: str) -> Column:
        """Whether other surroundings have the same bytes on this side of the head.

        A common string reaches 17 bytes or more past the head on one side.
        """
        alike = Window.partitionBy("head", side)
        return (F.col(side) != 0) & (F.min("rank").over(alike) != F.max("rank").over(alike))

    sides = {"before": F.expr(f"shiftright(rank, {_SIDE}) & {(1 << _SIDE) - 1}L"),
             "after": F.expr(f"rank & {(1 << _SIDE) - 1}L")}
    # Of equal surroundings the earliest stands for all when strings are compared.
    compared = buckets.withColumns(sides).withColumn("compared", shared("before") | shared("after"))
    runs = compared.where(whole | F.col("mixed") & F.col("compared")).select(
        "doc_id", F.expr(f"place & {(1 << _MARK) - 1}L").alias("mark"), F.struct(
            F.expr(f"shiftright(place, {_COUNT + _MARK})").alias("start"),
            F.expr(f"shiftright(place, {_MARK}) & {(1 << _COUNT) - 1}L").alias("count"), whole.alias("whole")).alias("run"))
    runs = saved(runs.groupBy(*row).agg(F.collect_list("run").alias("runs")))

    strings = rows.join(runs, row).select(*row, F.explode(_strings(
        F.col("text"), F.filter("runs", lambda run: ~run.whole), length)).alias("at")).select(*row, "at.*")
    strings = strings.withColumn("first", F.min("doc_id").over(Window.partitionBy("string"))).where("doc_id > first")
    strings = saved(strings.groupBy(*row).agg(F.collect_list(
        F.struct("start", F.lit(1).cast("bigint").alias("count"), F.lit(True).alias("whole"))).alias("strings")))
    none = F.array().cast("array<struct<start:bigint,count:bigint,whole:boolean>>")
    gone = F.concat(F.coalesce(F.filter("runs", lambda run: run.whole), none), F.coalesce("strings", none))
    result = rows.join(runs, row, "left").join(strings, row, "left").select(
        "doc_id", _without(F.col("text"), gone, length).alias("result"))
    return result.select("doc_id", "result.*")
