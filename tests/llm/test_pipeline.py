"""All stages of the corpus pipeline over small made-up documents."""

import re
from pathlib import Path

import numpy as np

import corpus_pipeline
from shelfrank.session import shared_dir

RNG = np.random.default_rng(4)
WORDS = ["".join(RNG.choice(list("abdegiklmnorstu"), 2 + n % 7)) for n in range(500)]


def prose(count):
    return " ".join(RNG.choice(WORDS, count))


def test_cleaned_texts_reach_their_batches(spark, scratch_dir):
    passage, copied = prose(60), prose(90)
    rows = [(i, prose(80), "en", "web", 0) for i in range(300)]
    rows += [(1000 + i, f"grobnik {prose(40)} you grobnik", "en", "web", 0) for i in range(60)]  # toxic, by the labels
    rows += [(2000, copied, None, None, None), (2001, copied, "en", "web", 1), (2002, copied, "en", "web", 1),
             (2003, passage, "en", "web", 1), (2004, None, None, None, None), (2005, "", None, None, None),
             (2006, f"write to joe@mail.example.org or 10.1.2.3 {prose(60)}", "en", "web", 5)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, 1, int(1000 <= i < 2000)) for i, *_ in rows if i < 2000]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    before = set(Path(shared_dir(spark).removeprefix("file:")).glob("corpus-*"))
    found = corpus_pipeline.run(spark, scratch_dir)
    assert found.columns == ["doc_id", "text", "n_tokens", "padded_to", "batch", "slot"]
    texts = {row.doc_id: row.text for row in found.collect()}
    assert found.count() == len(texts) == 300 + 3  # one copy, the address, and one of the two empty texts
    assert texts[2000] == copied and {2001, 2002, 2003, 2005}.isdisjoint(texts) and texts[5] == rows[5][1]
    assert not [text for text in texts.values() if text and re.search(r"@|\d\.\d|grobnik", text)]
    assert set(Path(shared_dir(spark).removeprefix("file:")).glob("corpus-*")) == before
