"""A corpus pipeline from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. All but the last
return the columns of the documents; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm import decontamination, jaccard, language, packing, toxicity
from panelcast.llm.jobs import tokenizer_text
from panelcast.llm.tables import read_table
from panelcast.sources.storage import scratch_path, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the labelled examples do not show to be toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, read_table(spark, folder, "labels")))


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is clear."""
    return language.keep_identified(docs, language.fit_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group that is linked by near-equal five-word shingles."""
    return jaccard.keep_one_of_each(docs, words=5, percent=80)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages: contaminated ones go, slight hits are cut out."""
    return decontamination.remove_benchmark_text(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces with their place in sequences of 1,024 tokens."""
    return packing.pack_documents(docs, tokenizer_text("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_identified),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmarks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, writing each result as Parquet for the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, folder), scratch_path(spark, name))
    return docs
