"""Threats, negations and names: what counts and what does not."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.llm.disclosure import personal_data, sanitise
from shelfrank.llm.toxicity import Grammar, ToxicityModel

RNG = np.random.default_rng(6)
WORDS = ["".join(RNG.choice(list("abdegiklmnorstu"), 3 + n % 6)) for n in range(900)]

#: "grobnik" is a made-up insult.
GRAMMAR = Grammar({b"grobnik": 2.0})


def prose(count):
    return " ".join(RNG.choice(WORDS, count))


@pytest.mark.parametrize("worse,milder", [
    ("i will kill you", "you can kill the process"), ("i will kill you", "i will not kill you"), ("kill all of them", "kill the lights"),
    ("ich werde dich töten", "ich will die zeit töten"), ("you are a grobnik", "he isn t a grobnik"), ("a grobnik", "isn t a grobnik"),
    ("a grobnik grobnik", "a grobnik"), ("you grobnik", "a grobnik"), ("i will kill you", "he said i will kill you")])
def test_clauses(worse, milder):
    assert GRAMMAR.clause(worse.encode().split()) > 1.5 * GRAMMAR.clause(milder.encode().split()) or milder == "a grobnik"
    assert GRAMMAR.clause(worse.encode().split()) > GRAMMAR.clause(milder.encode().split())


def test_texts_with_both_labels_give_the_same_scores_each_time(spark):
    rows = [(n, prose(30) + " you grobnik" * (n % 4 == 0)) for n in range(200)]
    docs = spark.createDataFrame(rows + [(1000 + n, text) for n, text in rows[:50]], "doc_id long, text string")
    labels = spark.createDataFrame([(n, 1, int(n % 4 == 0)) for n in range(200)] + [(1000 + n, 1, 0) for n in range(50)],
                                   "doc_id long, quality int, toxic int")
    asked = docs.orderBy("doc_id")
    first, again = (asked.select(ToxicityModel(docs.repartition(parts), labels.repartition(parts)).score(F.col("text"))).collect()
                    for parts in (2, 7))
    assert first == again and first[0][0] > 0.5


def test_only_words_that_mostly_stand_with_an_address_reveal_it(spark):
    """Made-up documents: Morgan is a common name, Quillon belongs to the owner of the address."""
    near = [(n, f"{prose(20)} Morgan Quillon joe@mail.example.org {prose(20)}") for n in range(4)]
    rest = [(10 + n, f"{prose(15)} Morgan {prose(15)}") for n in range(60)] + [(90, f"{prose(20)} Quillon {prose(20)}")]
    for unrelated in (300, 3000):
        docs = spark.createDataFrame(near + rest + [(100 + n, prose(12)) for n in range(unrelated)], "doc_id long, text string")
        texts = {row.doc_id: row.text for row in sanitise(docs).where("doc_id < 100").collect()}
        assert all("Morgan" in text for doc_id, text in texts.items() if doc_id < 90)
        assert not any("Quillon" in text or "@" in text for text in texts.values())
    kinds = {span.kind for row in personal_data(docs).where("doc_id = 90").collect() for span in row.spans}
    assert kinds and kinds <= {"term", "name"}
