"""Whitening of embedding vectors: the main components with unit variance.

Entries become whole numbers, so every sum is exact and does not depend on how
rows are spread over tasks or on tasks that run again.  Two passes over the
vectors give their mean and their covariance, centred before it is multiplied;
only these two, whose size depends on the width alone, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from shelfrank.llm.eigen import largest_eigenpairs
from shelfrank.llm.text import saved
from shelfrank.llm.vectors import finite_vectors

#: Rows multiplied at a time.
BLOCK = 4096


def _whole_vectors(column: pa.Array, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``finite_vectors`` in whole numbers, without vectors that have an entry no long can hold."""
    for places, matrix in finite_vectors(column):
        whole = np.floor(scale * matrix)
        fits = (np.abs(whole) < 2.0 ** 63).all(axis=1)
        if fits.any():
            yield places[fits], whole[fits]


class Whitening:
    """Mean, main components and their variances of a vector column.

    Each entry c counts as ``floor(scale * c)``.  Null vectors and those with a
    null or non-finite entry, or one too large for a long, are left out, as are
    vectors of another width than most have (of equally frequent widths the largest counts).  Repeated rows
    count each time.  A component needs variance: there are none for an empty
    table or equal vectors, and fewer than wanted for few or flat ones.
    """

    def __init__(self, vectors: Column | str, rows: DataFrame, components: int = 8, scale: int = 1024):
        self.scale = scale
        rows = rows.select(F.col(vectors) if isinstance(vectors, str) else vectors)
        self.n, self.sums = self._totals(rows)
        self.width = len(self.sums)
        self.centre = [round(total / self.n) for total in self.sums]
        #: What the whole-number centre leaves of each sum.
        self.rest = [total - self.n * centre for total, centre in zip(self.sums, self.centre, strict=True)]
        self.covariance = self._covariance(rows)
        self.variances, self.components = largest_eigenpairs(self.covariance, components)
        #: The share of all variance that each component explains.
        self.explained = self.variances / max(float(np.trace(self.covariance)), np.finfo(float).tiny)
        projection = self.components / np.sqrt(self.variances)
        identity = np.eye(len(self.variances))
        #: How far the covariance of the whitened vectors is from the identity.
        self.identity_error = float(np.abs(projection.T @ self.covariance @ projection - identity).max(initial=0.0))

    def _totals(self, rows: DataFrame) -> tuple[int, list[int]]:
        scale = self.scale

        def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: dict[int, list] = {}
            for batch in batches:
                for _, whole in _whole_vectors(batch.column(0), scale):
                    exact = np.abs(whole).max() * len(whole) < 2 ** 53
                    sums = [int(x) for x in whole.sum(axis=0)] if exact else [sum(map(int, x)) for x in whole.T]
                    before = found.setdefault(len(sums), [0, [0] * len(sums)])
                    found[len(sums)] = [before[0] + len(whole), [a + b for a, b in zip(before[1], sums, strict=True)]]
            yield pa.RecordBatch.from_pydict({
                "width": pa.array(list(found), pa.int32()),
                "n": pa.array([n for n, _ in found.values()], pa.int64()),
                "sums": pa.array([[Decimal(x) for x in sums] for _, sums in found.values()], pa.list_(pa.decimal128(38, 0)))})

        parts = saved(rows.mapInArrow(totals, "width int, n long, sums array<decimal(38,0)>"))
        usual = parts.groupBy("width").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
        if usual is None:
            return 0, []
        sums = (parts.where(F.col("width") == usual.width).select(F.posexplode("sums"))
                .groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect())
        return usual.n, [int(row.total) for row in sums]

    def _covariance(self, rows: DataFrame) -> np.ndarray:
        width, scale, centre = self.width, self.scale, np.array(self.centre, np.float64)
        if not self.n:
            return np.zeros((0, 0))

        def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((width, width))
            for batch in batches:
                for _, whole in _whole_vectors(batch.column(0), scale):
                    for at in range(0, len(whole) if whole.shape[1] == width else 0, BLOCK):
                        centred = whole[at:at + BLOCK] - centre
                        total += centred.T @ centred
            if total.any():
                for at in range(width):
                    yield pa.RecordBatch.from_pydict({"i": pa.array([at], pa.int32()), "products": pa.array([total[at]])})

        summed = (rows.mapInArrow(products, "i int, products array<double>").select("i", F.posexplode("products"))
                  .groupBy("i", F.col("pos").alias("j")).agg(F.sum("col").alias("total")).collect())
        out = np.zeros((width, width))
        for row in summed:  # width x width entries
            out[row.i, row.j] = row.total
        rest = np.array([x / self.n for x in self.rest])
        out = out / self.n - np.outer(rest, rest)
        return (out + out.T) / 2

    def apply(self, vectors: Column) -> Column:
        """``(whitened, deviation)`` of each vector; null for those left out.

        ``whitened`` has one entry for each component.  ``deviation`` is the squared
        distance of the vector from the mean, times n squared: a whole number,
        exact, and null if it has over 38 digits.
        """
        n, width, scale, centre = self.n, self.width, self.scale, np.array(self.centre, np.float64)
        whole_centre = self.centre
        rest, squares = np.array(self.rest, object), sum(x * x for x in self.rest)
        mean_rest = np.array([x / n for x in self.rest])
        projection = self.components / np.sqrt(self.variances)

        @F.arrow_udf("whitened array<double>, deviation decimal(38,0)")
        def of(column: pa.Array) -> pa.Array:
            out: list = [None] * len(column)
            for places, whole in _whole_vectors(column, scale):
                if whole.shape[1] != width:
                    continue
                centred = whole - centre
                whitened = (centred - mean_rest) @ projection
                small = np.abs(centred).max() < 2 ** 20 and n < 2 ** 31 and width < 2 ** 12
                if small:
                    exact = centred.astype(np.int64)
                else:
                    exact = np.array([[int(x) for x in row] for row in whole], object) - np.array(whole_centre, object)
                mixed = (exact * (rest.astype(np.int64) if small else rest)).sum(axis=1).astype(object)
                far = n * n * (exact * exact).sum(axis=1).astype(object) - 2 * n * mixed + squares
                for place, row, total in zip(places.tolist(), whitened.tolist(), far, strict=True):
                    out[place] = {"whitened": row, "deviation": Decimal(int(total)) if total < 10 ** 38 else None}
            return pa.array(out, pa.struct([("whitened", pa.list_(pa.float64())), ("deviation", pa.decimal128(38, 0))]))

        return of.asNondeterministic()(vectors)


def whiten(rows: DataFrame, vectors: str = "embedding", components: int = 8, scale: int = 1024) -> tuple[DataFrame, Whitening]:
    """``rows``, all columns, with ``whitened`` and ``deviation``, without the vectors left out; and the model.

    A column of ``rows`` that has one of these names is replaced.
    """
    model = Whitening(vectors, rows, components, scale)
    if not len(model.variances):
        return rows.withColumns({"whitened": F.array().cast("array<double>"), "deviation": F.lit(None).cast("decimal(38,0)")}).limit(0), model
    kept = [name for name in rows.columns if name.lower() not in ("whitened", "deviation")]
    found = rows.select(*kept, model.apply(F.col(vectors)).alias("whitened"))
    return found.where("whitened is not null").select(*kept, "whitened.*"), model
