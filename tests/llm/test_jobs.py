"""The jobs over a folder of tables: held-out rows, cut-offs, and the whole pipeline."""

from __future__ import annotations

from zlib import crc32

import pytest

import corpus_pipeline
from panelcast.llm import jobs


@pytest.mark.parametrize(
    ("job", "folds", "held", "cutoff"), [(jobs.document_toxicity, 3, 1, 0.7), (jobs.document_quality, 5, 0, 0.3)]
)
def test_scores_have_their_fold_and_cutoff(spark, sf0001, job, folds, held, cutoff):
    rows = job(spark, sf0001).collect()
    assert len(rows) == spark.read.parquet(f"{sf0001}/documents.parquet").count()
    for row in rows:
        assert row["held_out"] == (crc32(str(row["doc_id"]).encode()) % folds == held)
        assert 0 <= row["score"] <= 1
        assert row["predicted"] == int(row["score"] >= cutoff)


def test_held_out_toxic_texts_are_caught(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "toxic")
    rows = jobs.document_toxicity(spark, sf01).filter("held_out").join(labels, "doc_id").toPandas()
    flagged = rows.groupby("toxic")["predicted"].mean()
    assert flagged[1] >= 0.9
    assert flagged[0] <= 0.02


def test_shards_hold_nearly_equal_bytes(spark, sf001):
    shards = jobs.document_shards(spark, sf001).groupBy("shard").sum("size").collect()
    sizes = [r["sum(size)"] for r in shards]
    assert len(sizes) == 16
    assert max(sizes) - min(sizes) < 0.001 * max(sizes)


def test_pipeline_packs_what_its_stages_keep(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, sf0001)
        assert kept.columns == docs.columns
        assert kept.join(before, "doc_id", "left_anti").count() == 0
    pieces = corpus_pipeline.run(spark, sf0001).toPandas()
    assert set(pieces["doc_id"]) == {r["doc_id"] for r in kept.select("doc_id").collect()}
    lengths = pieces.groupby("sequence_id")["length"].sum()
    assert lengths.max() <= 1_024
    assert len(lengths) <= 1.05 * lengths.sum() / 1_024 + 1
