"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint summarises a text's word shingles in 64 bits; texts that share
most shingles differ in few bits.  Pairs within a few bits are found exactly:

* Two fingerprints within ``max_bits`` differ in at most ``max_bits // 2`` bits
  of their lower or of their upper half, so each half gets a tree of its own,
  searched with that smaller radius.
* A tree splits the space by the Hamming distance to vantage points.  It is
  fitted on a bounded sample of fingerprints; its leaves are the shards that
  Spark joins.  Every fingerprint is stored in one leaf and asks all leaves
  that the triangle inequality cannot rule out.
* Equal fingerprints are searched once, however many documents share them.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from shelfrank.llm.components import connected_components
from shelfrank.llm.text import free_name, saved, space_words, utf8

#: Distinct fingerprints that a tree is fitted on, and the fewest of them in a leaf.
TREE_SAMPLE = 32_768
LEAF_SAMPLE = 16
_HALVES = (np.uint64(0xFFFFFFFF), np.uint64(0xFFFFFFFF00000000))
_CHUNK = 65_536


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of one text: the majority of each bit over its shingles' XXH64 (seed 42)."""
    words = space_words(text)
    if not words:
        return 0
    size = min(shingle, len(words))
    grams = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    count = len(words) - size + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(42)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, _CHUNK):
        octets = hashes[at:at + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column, shingle: int) -> Column:
    """The fingerprint as a signed 64-bit integer; null and wordless texts give zero."""
    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle) for t in utf8(texts)], pa.int64())

    return of(text)


class VantageTree:
    """A vantage-point tree over one half of the fingerprints.

    Nodes are rows of flat arrays: the vantage point, the distance up to which
    a fingerprint lies inside, and the two children.  A negative child is a leaf.
    """

    def __init__(self, sample: np.ndarray, mask: np.uint64, radius: int):
        self.mask, self.radius, self.leaves = mask, radius, 0
        self.points: list[int] = []
        self.limits: list[int] = []
        self.children: list[list[int]] = []
        self.root = self._grow(sample, np.random.default_rng(0))

    def _grow(self, sample: np.ndarray, rng: np.random.Generator) -> int:
        best = None
        if len(sample) >= 2 * LEAF_SAMPLE:
            for point in rng.choice(sample, 8):
                distance = self.distance(sample, point)
                limit = int(np.sort(distance)[(len(distance) - 1) // 2])
                if limit == distance.max():
                    limit -= 1
                # Rows at the boundary are searched on both sides.
                shared = np.count_nonzero(np.abs(distance - limit - 0.5) < self.radius)
                inside = np.count_nonzero(distance <= limit)
                cost = max(inside, len(sample) - inside) + shared
                if 0 < inside < len(sample) and (best is None or cost < best[0]):
                    best = cost, point, limit, distance <= limit
        if best is None:
            self.leaves += 1
            return -self.leaves
        _, point, limit, inside = best
        node = len(self.points)
        self.points.append(int(point))
        self.limits.append(limit)
        self.children.append([0, 0])
        self.children[node] = [self._grow(sample[inside], rng), self._grow(sample[~inside], rng)]
        return node

    def distance(self, values: np.ndarray, points: np.ndarray | np.uint64) -> np.ndarray:
        return np.bitwise_count((values ^ points) & self.mask).astype(np.int64)

    def visits(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, leaf, home): each leaf that may hold a neighbour; home marks the row's own leaf."""
        points, limits = np.array(self.points, np.uint64), np.array(self.limits, np.int64)
        children = np.array(self.children, np.int64).reshape(-1, 2)
        rows, nodes = np.arange(len(values)), np.full(len(values), self.root, np.int64)
        home = np.ones(len(values), bool)
        done = []
        while True:
            leaf = nodes < 0
            done.append((rows[leaf], -nodes[leaf], home[leaf]))
            rows, nodes, home = rows[~leaf], nodes[~leaf], home[~leaf]
            if not len(rows):
                return tuple(np.concatenate(part) for part in zip(*done, strict=True))
            distance, limit = self.distance(values[rows], points[nodes]), limits[nodes]
            inner, outer = distance - self.radius <= limit, distance + self.radius > limit
            inside = distance <= limit
            rows = np.concatenate([rows[inner], rows[outer]])
            home = np.concatenate([(home & inside)[inner], (home & ~inside)[outer]])
            nodes = np.concatenate([children[nodes[inner], 0], children[nodes[outer], 1]])


def close_pairs(fingerprints: DataFrame, max_bits: int, sample: int = TREE_SAMPLE) -> DataFrame:
    """All pairs (low, high) of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``fingerprints`` has one bigint column ``fingerprint`` without repeats.
    """
    rows = fingerprints.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(sample).collect()
    values = np.array([row.fingerprint for row in rows], np.int64).view(np.uint64)
    trees = [VantageTree(values, mask, max_bits // 2) for mask in _HALVES]

    @F.arrow_udf("array<int>")
    def leaves(column: pa.Array) -> pa.Array:
        """The leaves to ask, numbered through both trees; the home leaf's number is negated."""
        own = column.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        found, first = [], 0
        for tree in trees:
            row, leaf, home = tree.visits(own)
            found.append((row, np.where(home, -1, 1) * (leaf + first)))
            first += tree.leaves
        row, leaf = (np.concatenate(part) for part in zip(*found, strict=True))
        order = np.argsort(row, kind="stable")
        ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(own)))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(leaf[order], pa.int32()))

    asked = fingerprints.select("fingerprint", F.explode(leaves("fingerprint")).alias("leaf"))
    low = asked.select(F.col("fingerprint").alias("low"), F.abs("leaf").alias("leaf"))
    high = asked.where("leaf < 0").select(F.col("fingerprint").alias("high"), (-F.col("leaf")).alias("leaf"))
    near = F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= max_bits
    return low.join(high, "leaf").where((F.col("low") < F.col("high")) & near).select("low", "high").distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; component_id is the smallest doc_id among all documents reachable
    over links, the document itself included.  Texts without words, null
    included, have fingerprint zero and link like any other.  Repeated rows
    come back repeated; a null doc_id is never chosen as component_id unless
    its whole component has none.
    """
    own = saved(docs.select("doc_id", fingerprint_column(F.col("text"), shingle).alias("fingerprint")))
    return _components(own, max_bits).drop("root")


def _components(own: DataFrame, max_bits: int) -> DataFrame:
    """``own`` (doc_id, fingerprint, ...) with each row's component: its key, root, and its component_id."""
    classes = saved(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(close_pairs(classes.select("fingerprint"), max_bits), "low", "high")
    linked = classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = linked.join(smallest, "root").select("fingerprint", "root", "component_id")
    return own.join(components, "fingerprint").select(*own.columns, "root", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id.

    All columns stay.  Of repeated rows one stays; when different texts carry
    the smallest doc_id, any one of them stays.
    """
    # A row is recognised by two hashes of its id and text, so that repeated and null ids are safe.
    row = F.xxhash64("doc_id", "text"), F.hash("text", "doc_id")
    own = saved(docs.select("doc_id", row[0].alias("row_key"), row[1].alias("row_check"),
                            fingerprint_column(F.col("text"), shingle).alias("fingerprint")))
    kept = (_components(own, max_bits).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy("root").agg(F.min(F.struct("row_key", "row_check")).alias("row")).select("row.*"))
    key, check, place = (free_name(docs, name) for name in ("row_key", "row_check", "row_place"))
    kept = kept.toDF(key, check)
    first = F.row_number().over(Window.partitionBy(key, check).orderBy(key, check))
    return (docs.withColumns({key: row[0], check: row[1]}).join(kept, [key, check])
            .withColumn(place, first).where(F.col(place) == 1).select(*docs.columns))

