"""From raw documents to padded training batches, stage by stage.

Each stage takes ``(spark, docs, source)`` and returns a DataFrame; ``source``
is the extract folder with the ``labels`` and ``benchmark`` tables.  All stages
but the last keep the columns of ``docs``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfrank.llm.decontaminate import drop_contaminated
from shelfrank.llm.disclosure import sanitise
from shelfrank.llm.jobs import held_out, read
from shelfrank.llm.packing import pack
from shelfrank.llm.simhash import drop_near_duplicates
from shelfrank.llm.toxicity import ToxicityModel, drop_toxic
from shelfrank.session import shared_dir


def without_toxic(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drops documents that a model fitted on the training labels finds toxic."""
    return drop_toxic(docs, ToxicityModel(docs, read(spark, source, "labels").where(~held_out())))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each near-duplicate group."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drops documents that repeat benchmark passages."""
    return drop_contaminated(docs, read(spark, source, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Replaces personal data in the texts; no document goes."""
    clean = sanitise(docs)
    return clean.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else clean


def batches(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The text of every document that is left, with its batch and slot."""
    return pack(docs, carry=("text",))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("personal data", without_personal_data),
    ("packing", batches),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """All stages over ``documents``: (doc_id, text, n_tokens, padded_to, batch, slot).

    What each stage keeps is written to the shared folder and read again.  These
    tables hold personal data that later stages remove, so they are deleted at
    the end; packing has stored the cleaned texts by then.
    """
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, source, "documents")
    try:
        for number, (_, stage) in enumerate(STAGES[:-1]):
            stage(spark, docs, source).write.parquet(f"{folder}/{number}")
            docs = spark.read.parquet(f"{folder}/{number}")
        return STAGES[-1][1](spark, docs, source)
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
