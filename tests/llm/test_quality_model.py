"""Document quality: accuracy on held-out rows, and odd inputs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.llm.quality_model import FEATURES, AdditiveModel, QualityModel, keep_good, measure

RNG = np.random.default_rng(5)
WORDS = ["".join(RNG.choice(list("abdegiklmnorstu"), 2 + n % 7)) for n in range(300)]


def prose(count, quality):
    """Made-up text; poor texts repeat themselves, shout or are full of symbols."""
    words = list(RNG.choice(WORDS, count))
    if quality:
        return " ".join(words) + "."
    return RNG.choice([" ".join(words[:3] * count), " | ".join(words), " ".join(words).upper() + "!!", "## ".join(words)])


def test_lookup_tables_learn_an_interaction():
    x = RNG.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)  # neither measurement tells anything alone
    model = AdditiveModel(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95 and (0, 1) in model.pairs
    again = AdditiveModel(x[:3000], y[:3000])
    assert np.array_equal(again.score(x), model.score(x))


def test_measurements():
    found = dict(zip(FEATURES, measure("The cat|cat 12\nthe Cat\nthe Cat".encode()), strict=True))
    assert found["words"] == pytest.approx(np.log1p(7)) and found["different words"] == 5 / 7
    assert found["symbols"] == 1 / 24 and found["digits"] == 2 / 24 and found["repeated lines"] == pytest.approx(1 / 3)
    assert found["words with a capital"] == 3 / 7 and found["commonest word"] == 2 / 7
    assert measure(b"") == measure(b" \n\t") == [0.0] * len(FEATURES)


def test_scores_of_held_out_and_odd_documents(spark):
    kinds = RNG.random(600) < 0.8
    rows = [(i, prose(int(RNG.integers(5, 120)), good)) for i, good in enumerate(kinds)]
    odd = [(1000, None), (1001, ""), (1002, "word " * 200_000), (None, "no id"), (1003, "Żółw 漢字"), (5, rows[5][1])]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string").withColumns({"quality_score": F.lit("mine"), "quality": F.lit(7)})
    labels = spark.createDataFrame([(i, int(good)) for i, good in enumerate(kinds) if i % 3] + [(None, 1), (3, None), (1, 9), (7777, 0)],
                                   "doc_id long, quality int")
    model = QualityModel(docs, labels)
    scores = {row.doc_id: row.score for row in docs.select("doc_id", model.score(F.col("text")).alias("score")).collect()}
    assert len(scores) == 605 and all(0 <= score <= 1 for score in scores.values())
    assert np.mean([(scores[i] >= 0.5) == good for i, good in enumerate(kinds) if not i % 3]) > 0.95
    kept = keep_good(docs, model)
    assert kept.columns == docs.columns and {row.quality_score for row in kept.collect()} == {"mine"}
    assert QualityModel(docs, labels.limit(0)).model is None
    alike = docs.select(QualityModel(docs, labels.where("quality = 1")).score(F.col("text")).alias("score")).distinct()
    assert alike.count() == 1 and keep_good(docs.limit(0), model).count() == 0
