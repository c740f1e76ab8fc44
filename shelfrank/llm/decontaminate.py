"""Finding benchmark passages in documents with Wu-Manber multi-pattern search over words.

Every run of ``window`` consecutive words of a benchmark item is a pattern; an
item with fewer words is one pattern of its own length.  Patterns of one length
are searched together: a table tells, for the block of words under the end of
the search window, how far the window may jump; where it may not, the patterns
that end in this block and begin with the window's first word are compared
word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from shelfrank.llm.text import alnum_words, free_name, saved, utf8

WINDOW = 13
#: UTF-8 bytes of benchmark text that one search holds in every task; more text is searched in turns.
BLOCK_BYTES = 2_000_000


class _Search:
    """The tables for patterns of one length. A pattern is (item, first word)."""

    def __init__(self, length: int, items: list[list[bytes]], patterns: list[tuple[int, int]]):
        self.length, self.items = length, items
        self.block = min(2, length)
        self.jump = length - self.block + 1
        self.shifts: dict[tuple, int] = {}
        self.endings: dict[tuple, list[tuple[int, int]]] = defaultdict(list)
        for item, first in patterns:
            words = items[item][first:first + length]
            for end in range(self.block, length + 1):
                block = tuple(words[end - self.block:end])
                self.shifts[block] = min(self.shifts.get(block, self.jump), length - end)
            self.endings[(*words[-self.block:], words[0])].append((item, first))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, list[int]]]:
        """(start, items) for each place where a pattern occurs."""
        length, block, jump, shifts, items = self.length, self.block, self.jump, self.shifts, self.items
        end, count = length, len(words)
        while end <= count:
            under = tuple(words[end - block:end])
            if shift := shifts.get(under, jump):
                end += shift
                continue
            start = end - length
            here = words[start:end]
            found = [item for item, first in self.endings.get((*under, words[start]), ())
                     if items[item][first:first + length] == here]
            if found:
                yield start, found
            end += 1


class BenchmarkSearch:
    """Searches documents for the patterns of a list of benchmark texts."""

    def __init__(self, texts: list[bytes], window: int = WINDOW):
        items = [alnum_words(text) for text in texts]
        patterns = defaultdict(list)
        for item, words in enumerate(items):
            length = min(window, len(words))
            if length:
                patterns[length] += [(item, first) for first in range(len(words) - length + 1)]
        self.searches = [_Search(length, items, own) for length, own in sorted(patterns.items())]

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """The word ranges [start, stop) hit, sorted and merged, and the items found."""
        ranges, found = [], set()
        for search in self.searches:
            for start, items in search.find(words):
                ranges.append((start, start + search.length))
                found.update(items)
        merged: list[tuple[int, int]] = []
        for start, stop in sorted(ranges):
            if merged and start <= merged[-1][1]:
                merged[-1] = merged[-1][0], max(stop, merged[-1][1])
            else:
                merged.append((start, stop))
        return merged, found


_FOUND = pa.struct([
    ("n_words", pa.int64()),
    ("hits", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
    ("items", pa.list_(pa.string())),
])


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, bytes]]]:
    """The benchmark's (item_id, text) rows in lists of at most BLOCK_BYTES, or of one longer text."""
    block, size = [], 0
    rows = benchmark.where("text is not null").select(F.col("item_id").cast("string"), F.encode("text", "UTF-8"))
    for item, text in rows.toLocalIterator():
        if block and size + len(text) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((item, bytes(text)))
        size += len(text)
    yield block


def _search(docs: DataFrame, block: list[tuple[str | None, bytes]], window: int) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(block)
    ready: list[BenchmarkSearch] = []

    @F.arrow_udf("n_words bigint, hits array<struct<start:bigint,stop:bigint>>, items array<string>")
    def find(texts: pa.Array) -> pa.Array:
        if not ready:  # once in each task
            ready.append(BenchmarkSearch([text for _, text in shared.value], window))
        out = []
        for text in utf8(texts):
            words = alnum_words(text)
            hits, items = ready[0].find(words)
            names = {shared.value[i][0] for i in items} - {None}
            out.append({"n_words": len(words), "hits": [{"start": a, "stop": b} for a, b in hits], "items": sorted(names)})
        return pa.array(out, _FOUND)

    return find.asNondeterministic()("text")  # so that a filter on the result does not run it twice


def _with_overlap(docs: DataFrame, benchmark: DataFrame, window: int) -> tuple[DataFrame, str]:
    """``docs`` with one more struct column, and that column's name."""
    frame, found = docs, []
    for block in _blocks(benchmark):
        if found:  # one search at a time holds its tables in memory
            frame = saved(frame)
        found.append(free_name(frame, f"found_{len(found)}"))
        frame = frame.withColumn(found[-1], _search(frame, block, window))
    hits = F.array_sort(F.concat(*(F.col(name).hits for name in found)))
    covered = F.aggregate(
        hits, F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(0).cast("bigint").alias("stop")),
        lambda sofar, hit: F.struct(
            (sofar.words + F.greatest(hit.stop - F.greatest(hit.start, sofar.stop), F.lit(0))).alias("words"),
            F.greatest(sofar.stop, hit.stop).alias("stop")), lambda end: end.words)
    name = free_name(frame, "overlap")
    n_words = F.col(found[0]).n_words
    overlap = F.struct(n_words.alias("n_words"), covered.alias("n_hit"), hits.alias("hits"),
                       F.array_sort(F.array_distinct(F.concat(*(F.col(x).items for x in found)))).alias("items"))
    return frame.withColumn(name, overlap).drop(*found), name


def _contaminated(overlap: str, share: int) -> Column:
    n_hit = F.col(f"{overlap}.n_hit")
    return (n_hit > 0) & (share * n_hit >= F.col(f"{overlap}.n_words"))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, share: int = 20) -> DataFrame:
    """How far each document repeats passages of the benchmark items.

    Returns for each row of ``docs`` its doc_id, n_words, n_hit (words inside
    any benchmark passage), hits (the word ranges), items (ids of the items
    found, as sorted strings) and contaminated: at least one in ``share`` words
    is hit.  A null text has no words; null, empty and wordless items match
    nothing; an item with a null id counts for the words but is not listed.
    An empty benchmark leaves every document clean.
    """
    frame, name = _with_overlap(docs.select("doc_id", "text"), benchmark, window)
    return frame.select("doc_id", f"{name}.*", _contaminated(name, share).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, share: int = 20) -> DataFrame:
    """``docs``, all columns, without the documents that ``benchmark_overlap`` calls contaminated."""
    frame, name = _with_overlap(docs, benchmark, window)
    return frame.where(~_contaminated(name, share)).select(*docs.columns)
