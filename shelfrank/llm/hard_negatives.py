"""Hard negatives for contrastive training, by exact maximum inner products.

Anchors that point in similar directions form clusters.  The angle between a
candidate and a cluster's axis, less the width of the cluster, bounds the inner
product of the candidate with every member.  The candidates are sorted by that
bound once for each cluster, and its members walk the shared list until the
bound of the next candidate proves that nothing further can enter their results.

Candidates stay where they are, packed into blocks; the anchors are packed into
clusters of bounded size and meet every block.  Each task keeps only the best
rows of its anchors, so no task and no message grows with the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from shelfrank.llm.text import saved
from shelfrank.llm.vectors import finite_vectors

#: Bytes of vectors packed into one row, and anchors in one cluster at most.
BLOCK_BYTES, MEMBERS = 4 << 20, 1024
#: Anchors that the axes are fitted on (chosen by a hash of their id), anchors for each axis, and axes at most.
SAMPLE, PER_AXIS, AXES = 10_000, 256, 256
#: Anchor clusters held by one task.
CLUSTERS = 64
#: Candidates that one task meets at least, and tasks they are split over at most: each task returns the best for its anchors.
CANDIDATES, TASKS = 8192, 2000
_PACKED = "width int, ids binary, labels binary, vectors binary, floors binary, caps binary"


def _pack(width: int, ids, labels, vectors, floors=(), caps=()) -> pa.RecordBatch:
    values = [np.asarray(ids, np.int64), np.asarray(labels, np.int64), np.asarray(vectors, np.float64),
              np.asarray(floors, np.float64), np.asarray(caps, np.float64)]
    names = ("ids", "labels", "vectors", "floors", "caps")
    return pa.RecordBatch.from_pydict({
        "width": pa.array([width], pa.int32()),
        **{name: pa.array([value.tobytes()], pa.binary()) for name, value in zip(names, values, strict=True)}})


def _candidate_blocks(rows: DataFrame) -> DataFrame:
    """``rows`` (id, label, vector) packed, each partition on its own."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}
        for batch in batches:
            ids, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for places, matrix in finite_vectors(batch.column(2)):
                width = matrix.shape[1]
                held = waiting.setdefault(width, [])
                held.append((ids[places], labels[places], matrix))
                most = max(1, BLOCK_BYTES // (8 * width))
                if sum(len(part[0]) for part in held) >= most:
                    ids_, labels_, vectors = map(np.concatenate, zip(*held, strict=True))
                    whole = len(ids_) // most * most
                    for at in range(0, whole, most):
                        yield _pack(width, ids_[at:at + most], labels_[at:at + most], vectors[at:at + most])
                    waiting[width] = [(ids_[whole:], labels_[whole:], vectors[whole:])]
        for width, held in waiting.items():
            if sum(len(part[0]) for part in held):
                yield _pack(width, *map(np.concatenate, zip(*held, strict=True)))

    return rows.select("id", "label", "vector").mapInArrow(pack, _PACKED)


def _units(matrix: np.ndarray) -> np.ndarray:
    """The rows with length 1; rows of zeros stay."""
    length = np.linalg.norm(matrix, axis=-1, keepdims=True)
    return matrix / np.where(length > 0, length, 1)


def _axes(anchors: DataFrame, count: int) -> dict[int, np.ndarray]:
    """Directions that anchors gather around, for each vector width, by k-means on a sample."""
    sample = anchors.orderBy(F.xxhash64("id"), "id").select("vector").limit(SAMPLE).toArrow()
    found = {}
    for _, matrix in finite_vectors(sample.column(0).combine_chunks()):
        units = _units(matrix)
        axes = units[np.linspace(0, len(units) - 1, min(len(units), AXES, -(-count // PER_AXIS))).astype(int)]
        for _ in range(10):
            nearest = (units @ axes.T).argmax(axis=1)
            sums = np.zeros_like(axes)
            np.add.at(sums, nearest, units)
            axes = np.where(np.abs(sums).sum(axis=1, keepdims=True) > 0, _units(sums), axes)
        found[matrix.shape[1]] = axes
    return found


def _with_axis(anchors: DataFrame, count: int) -> DataFrame:
    axes = _axes(anchors, count)

    @F.arrow_udf("int")
    def nearest(column: pa.Array) -> pa.Array:
        out = np.zeros(len(column), np.int32)
        for places, matrix in finite_vectors(column):
            # Widths that the sample missed share one axis, which costs time only.
            known = axes.get(matrix.shape[1], np.zeros((1, matrix.shape[1])))
            out[places] = (_units(matrix) @ known.T).argmax(axis=1)
        return pa.array(out)

    return anchors.withColumn("axis", nearest("vector"))


def _clusters(anchors: DataFrame, count: int) -> DataFrame:
    """Anchors (axis, id, label, vector, floors, caps) packed by axis, at most ``MEMBERS`` together.

    A range of axis and id goes to each task, so an axis that most anchors share is split.
    """
    parts = max(1, -(-count // (MEMBERS * CLUSTERS)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            axis = batch.column(0).to_numpy()
            ids, labels = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            bounds = [batch.column(at).flatten().to_numpy().reshape(len(ids), -1) for at in (4, 5)]
            for places, matrix in finite_vectors(batch.column(3)):
                cuts = np.flatnonzero(np.diff(axis[places])) + 1
                for group in np.split(np.arange(len(places)), cuts):
                    for at in range(0, len(group), MEMBERS):
                        part = group[at:at + MEMBERS]
                        who = places[part]
                        yield _pack(matrix.shape[1], ids[who], labels[who], matrix[part], bounds[0][who], bounds[1][who])

    ordered = anchors.select("axis", "id", "label", "vector", "floors", "caps").repartitionByRange(parts, "axis", "id")
    return ordered.coalesce(parts).sortWithinPartitions("axis", "id").mapInArrow(pack, _PACKED)


class _Members:
    """One cluster of anchors and the best candidates it has met.

    Each anchor has the same number of slots; a slot wants the ``keep`` highest
    scores between its floor and its cap, equal scores by smaller id.
    """

    def __init__(self, row: dict, keep: int, same_label: bool):
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.labels = np.frombuffer(row["labels"], np.int64)
        self.vectors = np.frombuffer(row["vectors"]).reshape(len(self.ids), -1)
        self.floors = np.frombuffer(row["floors"]).reshape(len(self.ids), -1).copy()
        self.caps = np.frombuffer(row["caps"]).reshape(len(self.ids), -1)
        self.keep, self.same_label = keep, same_label
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        units = _units(self.vectors)
        self.axis = _units(units.mean(axis=0))
        self.angle = np.arccos(np.clip(units @ self.axis, -1, 1)).max() + 1e-6
        self.best = [np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)]  # slot, score, id

    def _keep(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        slots, scores, ids = (np.concatenate(pair) for pair in zip(self.best, (slots, scores, ids), strict=True))
        order = np.lexsort((ids, -scores, slots))
        slots, scores, ids = slots[order], scores[order], ids[order]
        starts = np.flatnonzero(np.diff(slots, prepend=-1))
        rank = np.arange(len(slots)) - np.repeat(starts, np.diff(starts, append=len(slots)))
        last = rank == self.keep - 1
        self.floors.reshape(-1)[slots[last]] = scores[last]
        self.best = [values[rank < self.keep] for values in (slots, scores, ids)]

    def walk(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Meet the candidates of one block in the order of their bound."""
        lengths = np.linalg.norm(vectors, axis=1)
        angles = np.arccos(np.clip(_units(vectors) @ self.axis, -1, 1))
        bounds = lengths * np.cos(np.minimum(np.maximum(angles - self.angle, 0), np.pi))
        order, at, step = np.argsort(-bounds), 0, 128
        exact = np.abs(vectors).max() * max(np.abs(self.vectors).max(), 1) * vectors.shape[1] < 2 ** 53
        while at < len(order):
            reach = self.lengths * bounds[order[at]]
            active = np.flatnonzero(reach + 1e-9 * np.abs(reach) + 1e-6 >= self.floors.min(axis=1))
            if not len(active):
                return  # certified: no candidate further down can enter any result
            block = order[at:at + step]
            if exact:
                scores = self.vectors[active] @ vectors[block].T
            else:  # whole numbers too large for doubles
                scores = (self.vectors[active].astype(np.int64) @ vectors[block].T.astype(np.int64)).astype(np.float64)
            wanted = (self.labels[active][:, None] == labels[block]) == self.same_label
            wanted &= self.ids[active][:, None] != ids[block]
            wanted &= scores >= self.floors[active].min(axis=1)[:, None]
            who, what = np.nonzero(wanted)
            found, member = scores[who, what], active[who]
            slots = self.floors.shape[1]
            hits = [np.flatnonzero((found >= self.floors[member, slot]) & (found <= self.caps[member, slot])) for slot in range(slots)]
            if any(map(len, hits)):
                self._keep(np.concatenate([member[hit] * slots + slot for slot, hit in enumerate(hits)]),
                           np.concatenate([found[hit] for hit in hits]),
                           np.concatenate([ids[block[what[hit]]] for hit in hits]))
            at, step = at + step, min(2 * step, 4096)


def _search(clusters: DataFrame, blocks: DataFrame, keep: int, same_label: bool) -> DataFrame:
    """(anchor, slot, id, score, rank) of the best candidates for each slot of each anchor."""
    sides = [clusters.select(F.struct("*").alias("members")), blocks.select(F.struct("*").alias("block"))]

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: dict[tuple[int, int], _Members] = {}
        for batch in batches:
            for at in range(len(batch)):
                row, block = batch.column(0)[at].as_py(), batch.column(1)[at].as_py()
                if row["width"] != block["width"]:
                    continue
                key = row["width"], int.from_bytes(row["ids"][:8], "little", signed=True)
                if key not in met:
                    met[key] = _Members(row, keep, same_label)
                ids = np.frombuffer(block["ids"], np.int64)
                met[key].walk(ids, np.frombuffer(block["labels"], np.int64), np.frombuffer(block["vectors"]).reshape(len(ids), -1))
        for members in met.values():
            slots, scores, ids = members.best
            each = members.floors.shape[1]
            yield pa.RecordBatch.from_pydict({"anchor": members.ids[slots // each], "slot": (slots % each).astype(np.int32),
                                              "id": ids, "score": scores.astype(np.int64)})

    # Blocks of candidates against clusters of anchors: rows never multiply, only blocks do.
    found = sides[1].crossJoin(sides[0]).select("members", "block").mapInArrow(meet, "anchor long, slot int, id long, score long")
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def hard_negatives(rows: DataFrame, anchors: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding",
                   positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """For each anchor and positive, the closest rows of other labels that are not too close.

    ``anchors`` is the test that makes a row of ``rows`` an anchor; all rows are
    candidates.  The score of two rows is the inner product of their vectors in
    whole numbers (``floor(scale * entry)``).  An anchor's positives are the rows
    of its own label with the highest scores.  Its negatives for a positive are
    the highest-scoring rows of other labels whose score is between ``band[0]``
    and ``band[1]`` percent of the positive's.  Equal scores go by smaller key.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score); a positive without negatives has no row.  Rows with a null
    key, label or vector, or a null or non-finite entry, take no part.  Rows that
    repeat a key count once, with the smallest label and vector.  Vectors are
    compared with vectors of their own width.
    """
    scaled = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    known = rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                        F.when(usable, scaled).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("chosen"))
    once = known.dropna().groupBy("id").agg(F.min(F.struct("label", "vector", "chosen")).alias("row")).select("id", "row.*")
    once = saved(once.where(F.size("vector") > 0))
    blocks = saved(_candidate_blocks(once.coalesce(min(TASKS, 1 + once.count() // CANDIDATES))))
    asking = once.where("chosen").drop("chosen")
    count = asking.count()
    if not count:
        return rows.sparkSession.createDataFrame([], (
            "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"))
    asking = saved(_with_axis(asking, count))
    open_ended = asking.withColumns({"floors": F.array(F.lit(float("-inf"))), "caps": F.array(F.lit(float("inf")))})
    closest = saved(_search(saved(_clusters(open_ended, count)), blocks, positives, same_label=True))
    low, high = band
    # Whole bounds: 100 * negative_score lies between low and high times the positive's score.
    floors, caps = F.ceil(F.lit(low) * F.col("score") / 100), F.floor(F.lit(high) * F.col("score") / 100)
    slots = closest.groupBy(F.col("anchor").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", floors.cast("double").alias("floor"), caps.cast("double").alias("cap")))).alias("slots"))

    def filled(name: str, missing: float) -> Column:
        """One bound for each slot; anchors with fewer positives have slots that nothing fits."""
        return F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda at: F.coalesce(F.get("slots", at)[name], F.lit(missing)))

    bounded = asking.join(slots, "id").withColumns({"floors": filled("floor", float("inf")), "caps": filled("cap", float("-inf"))})
    found = _search(saved(_clusters(bounded, count)), blocks, negatives, same_label=False)
    return (found.select("anchor", (F.col("slot") + 1).alias("place"), F.col("id").alias("negative_id"), F.col("score").alias("negative_score"),
                         F.col("rank").cast("int").alias("rank"))
            .join(closest.select("anchor", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
                  ["anchor", "place"])
            .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
