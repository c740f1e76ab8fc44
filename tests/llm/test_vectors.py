"""Hard negatives and whitening of embeddings, against plain versions of their rules."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.llm.eigen import inertia, largest_eigenpairs
from shelfrank.llm.hard_negatives import hard_negatives
from shelfrank.llm.whitening import whiten

RNG = np.random.default_rng(11)
WIDTH = 12


def vectors(count):
    """Clustered, partly repeated vectors of different lengths."""
    centres = RNG.standard_normal((6, WIDTH))
    out = centres[RNG.integers(0, 6, count)] + RNG.standard_normal((count, WIDTH)) * 0.7
    out[1::9] = out[0]  # a large group of equal vectors: ties everywhere
    return (out * RNG.choice([0.1, 0.3, 1.0], count)[:, None]).round(3)


ODD = [(None, 1, [0.5] * WIDTH), (9001, None, [0.5] * WIDTH), (9002, 1, None), (9003, 1, [0.5] * (WIDTH - 1) + [None]),
       (9004, 1, [0.5] * (WIDTH - 1) + [float("nan")]), (9005, 1, [0.5] * (WIDTH - 1) + [float("inf")]), (9006, 1, []),
       (9007, 1, [0.5, 0.25]), (9010, 1, [0.5, 0.5]), (9008, 1, [0.0] * WIDTH), (9009, 2, [0.0] * WIDTH)]
SCHEMA = "vec_id long, label int, embedding array<double>"


def brute(rows, anchors):
    """The rule of ``hard_negatives``, row by row."""
    rows = {i: (label, np.floor(256 * np.array(v, float)).astype(int)) for i, label, v in sorted(rows, key=repr)
            if None not in (i, label, v) and len(v) and None not in v and np.isfinite(v).all()}
    out = []
    for anchor in anchors & rows.keys():
        own, mine = rows[anchor]
        scores = [(-int(mine @ v), i, label) for i, (label, v) in rows.items() if i != anchor and len(v) == len(mine)]
        scores.sort()
        for positive, i, _ in [x for x in scores if x[2] == own][:5]:
            fit = [x for x in scores if x[2] != own and 30 * -positive <= 100 * -x[0] <= 90 * -positive]
            out += [(anchor, i, rank, other, -positive, -score) for rank, (score, other, _) in enumerate(fit[:10], 1)]
    return sorted(out)


def test_hard_negatives_equal_a_full_search(spark):
    rows = [(i, int(i * 7 % 4), v.tolist()) for i, v in enumerate(vectors(900))] + ODD
    frame = spark.createDataFrame(rows + rows[:40], SCHEMA).repartition(5)
    frame = frame.withColumns({"id": F.lit("mine"), "anchor": F.lit("mine"), "slot": F.lit(0)})
    got = hard_negatives(frame, (F.col("vec_id") % 10 == 0) | (F.col("vec_id") > 9000))
    anchors = {i for i, *_ in rows if i is not None and (i % 10 == 0 or i > 9000)}
    expected = brute(rows, anchors)
    assert sorted(map(tuple, got.collect())) == expected and len(expected) > 3000


def test_hard_negatives_of_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(0, 1, [0.5, 0.5])], SCHEMA)
    same = spark.createDataFrame([(i, 1, [0.5, 0.5]) for i in range(20)], SCHEMA)
    for frame in (empty, one, same, spark.createDataFrame(ODD, SCHEMA).where("vec_id < 9007")):
        found = hard_negatives(frame, F.col("vec_id") >= 0)
        assert found.count() == 0 and len(found.columns) == 6


@pytest.mark.parametrize("values", [[5, 5, 5, 1, 1, 1, 0, 0], [3.0], [9, 8, 7.5, 7.4, 7.39, 2, 1e-3, 1e-13], np.logspace(0, -3, 60)])
def test_eigenpairs_by_contours(values):
    turn = np.linalg.qr(RNG.standard_normal((len(values), len(values))))[0]
    matrix = turn * np.asarray(values, float) @ turn.T
    matrix = (matrix + matrix.T) / 2
    above = inertia(matrix)
    for shift in (-1.0, 0.5, 1.5, 7.45, 100.0):
        assert above(shift) == sum(x > shift for x in values)
    found, basis = largest_eigenpairs(matrix, 5)
    expected = sorted((x for x in values if x > 1e-12 * sum(values)), reverse=True)[:5]
    assert np.allclose(found, expected, rtol=1e-12, atol=0)
    assert np.allclose(matrix @ basis, basis * found, atol=1e-12) and np.allclose(basis.T @ basis, np.eye(len(found)), atol=1e-12)


def test_whitened_vectors_have_unit_covariance(spark):
    data = vectors(700) @ np.diag(np.linspace(1, 9, WIDTH))
    rows = [(i, 0, v.tolist()) for i, v in enumerate(data)] + [row for row in ODD if row[2] != [0.0] * WIDTH]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4).withColumns({"whitened": F.lit("mine"), "n": F.lit("mine")})
    found, model = whiten(frame, components=4)
    kept = found.where("vec_id < 700").orderBy("vec_id").collect()
    used = np.array([row.embedding for row in found.collect()])
    assert model.n == len(used) == 702 and found.columns == ["vec_id", "label", "embedding", "n", "whitened", "deviation"]
    whole = [[int(x) for x in np.floor(1024 * np.array(row.embedding))] for row in kept]
    sums = [int(x) for x in np.floor(1024 * used).sum(axis=0)]
    for row, x in zip(kept[:50], whole, strict=False):
        assert int(row.deviation) == sum((702 * a - b) ** 2 for a, b in zip(x, sums, strict=True))
    covariance = np.cov(np.floor(1024 * used).T, bias=True)
    values, basis = np.linalg.eigh(covariance)
    whitened = np.array([row.whitened for row in found.collect()])
    assert np.abs(np.cov(whitened.T, bias=True) - np.eye(4)).max() < 1e-9 and model.identity_error < 1e-9
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-10)
    expected = (np.floor(1024 * used) - np.array(sums) / 702) @ basis[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(whitened), np.abs(expected), atol=1e-8)


def test_whitening_of_odd_tables(spark):
    equal = [(i, 0, [0.5, 0.25]) for i in range(5)]
    for rows in ([], equal, [(1, 0, None)], equal[:1]):
        assert whiten(spark.createDataFrame(rows, SCHEMA))[0].collect() == []
    huge = [(1, 0, [3e38, 1.0]), (2, 0, [-3e15, 1.0]), (3, 0, [1.0, 1.0]), (4, 0, [3e15, 2.0])]
    found = {row.vec_id: int(row.deviation) for row in whiten(spark.createDataFrame(huge, SCHEMA))[0].collect()}
    whole = {i: [int(1024 * x) for x in v] for i, _, v in huge[1:]}
    assert found == {i: sum((3 * x - sum(column)) ** 2 for x, column in zip(v, zip(*whole.values()), strict=True)) for i, v in whole.items()}
    found, model = whiten(spark.createDataFrame([(1, 0, [1.0, 2.0]), (2, 0, [3.0, 2.0]), (3, 0, [3.0, 2.0])], SCHEMA))
    assert len(model.variances) == 1 and all(len(row.whitened) == 1 for row in found.collect())
