"""The text operators applied to the tables of an extract folder.

Every job takes ``(spark, source)``, where ``source`` holds ``documents.parquet``
(doc_id, text, lang, source, n_chars) and, where needed, ``labels.parquet``
(doc_id, quality, toxic), ``benchmark.parquet`` (item_id, text) and
``embeddings.parquet`` (vec_id, embedding, label).  Each reads the whole table;
those on documents return one row per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shelfrank.llm.decontaminate import benchmark_overlap
from shelfrank.llm.disclosure import KINDS, personal_data
from shelfrank.llm.hard_negatives import hard_negatives
from shelfrank.llm.language import LanguageModel, identify
from shelfrank.llm.licenses import license_notices
from shelfrank.llm.packing import pack
from shelfrank.llm.passages import repeated_passages
from shelfrank.llm.quality import passes, rule_ledger
from shelfrank.llm.quality_model import QualityModel
from shelfrank.llm.simhash import near_duplicate_groups
from shelfrank.llm.substrings import drop_repeated_strings
from shelfrank.llm.toxicity import ToxicityModel
from shelfrank.llm.whitening import whiten


def read(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{table}.parquet")


def held_out() -> Column:
    """Whether a row's labels are kept from training: one document in five, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """The measurements, failed rules and verdict of each document."""
    ledger = rule_ledger(read(spark, source, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failed")


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Personal data in each document: counts by kind, and where each piece starts and ends."""
    found = personal_data(read(spark, source, "documents"))
    kinds = [kind for kind, *_ in KINDS]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.stop)), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x.kind == kind)).cast("bigint").alias(f"n_{kind}")

    base = listed(F.filter("spans", lambda x: x.rank < len(kinds)))
    return found.select("doc_id", *map(counted, kinds), F.sha2(base, 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Words of each document inside benchmark passages, and a digest of the items found."""
    found = benchmark_overlap(read(spark, source, "documents"), read(spark, source, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """The fingerprint of each document and the smallest doc_id of its near-duplicate group."""
    groups = near_duplicate_groups(read(spark, source, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """The toxicity of each document, by a model fitted on the labels that are not held out."""
    docs, labels = read(spark, source, "documents"), read(spark, source, "labels")
    model = ToxicityModel(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_batches(spark: SparkSession, source: str) -> DataFrame:
    """The batch and slot of each document when documents of similar length are padded together."""
    return pack(read(spark, source, "documents"))


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """The license phrases and templates in each document."""
    found = license_notices(read(spark, source, "documents"))
    return found.withColumns({name: F.array_join(name, ",") for name in ("base_labels", "labels")})


def languages(spark: SparkSession, source: str) -> DataFrame:
    """The language of each document, by classifiers fitted on the documents that are not held out."""
    docs = read(spark, source, "documents")
    model = LanguageModel(docs.where(~held_out()))
    found = identify(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def repeated_strings(spark: SparkSession, source: str) -> DataFrame:
    """The bytes of each document that repeat 50 bytes of an earlier one, and a digest of the rest."""
    found = drop_repeated_strings(read(spark, source, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, x: total + x.stop - x.start)
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"),
                        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def passages(spark: SparkSession, source: str) -> DataFrame:
    """Passages of 50 words or more that nearly repeat another document's."""
    return repeated_passages(read(spark, source, "documents"))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """The quality of each document, by a model fitted on the labels that are not held out."""
    docs, labels = read(spark, source, "documents"), read(spark, source, "labels")
    model = QualityModel(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def mined_negatives(spark: SparkSession, source: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, searched among all of them.

    The label of every seventh embedding is moved on by one, so that neighbours
    of an anchor carry other labels.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read(spark, source, "embeddings").withColumn("label", label), F.col("vec_id") % 100 == 0)


def whitened_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Each embedding on the eight main components, one row for each component."""
    found, model = whiten(read(spark, source, "embeddings").select("vec_id", "embedding"))
    explained = F.array(*[F.lit(float(x)) for x in model.explained]).cast("array<double>")
    return (found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    F.expr("try_cast(deviation as bigint)").alias("deviation"), "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error")))
