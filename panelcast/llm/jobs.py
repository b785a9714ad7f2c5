"""Each operator of this package applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import (
    decontamination,
    jaccard,
    language,
    neighbours,
    odd_sketch,
    packing,
    quality,
    sharding,
    token_counts,
    toxicity,
)
from panelcast.llm.tables import fold, read_table


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """A tokenizer file as text, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the three quarters that are not held out."""
    docs = read_table(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    model = language.fit_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.margin", "found.accepted"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes, copies of a text together."""
    return sharding.shard_documents(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = fold("doc_id", 3) == 1
    model = toxicity.fit_toxicity(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document under the lower-case word vocabulary."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_text("word_bpe_49k.json"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_text("byte_bpe_50k.json"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that are not held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = fold("doc_id", 5) == 0
    model = quality.fit_quality(docs.filter(~held_out), labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that occur in benchmark items, in windows of 13 words."""
    return decontamination.contamination_report(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth embedding."""
    vectors = neighbours.usable_vectors(read_table(spark, folder, "embeddings"))
    return neighbours.nearest_vectors(vectors, vectors.filter(F.col("vec_id") % 20 == 0))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 or more over four-word shingles."""
    return jaccard.link_documents(read_table(spark, folder, "documents"), words=4, percent=85)


def sketched_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents found with odd sketches, with a similarity of 0.85 or more over three-word shingles."""
    return odd_sketch.sketch_components(read_table(spark, folder, "documents"), words=3, percent=85)
