"""Text operators against brute force, exact recounts and held-out accuracy."""

from __future__ import annotations

import os
import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelcast.llm import decontamination, jaccard, language, packing, quality, sharding, token_counts, toxicity
from panelcast.llm.jobs import tokenizer_text
from panelcast.llm.tables import fit_logistic
from tests.llm.conftest import prose


def brute_components(rows, words, percent):
    """Smallest reachable id of every text by comparing all pairs."""
    sets = {}
    for doc_id, text, *_ in rows:
        tokens = (text or "").lower().split()
        sets[doc_id] = {tuple(tokens[i : i + words]) for i in range(max(1, len(tokens) - words + 1))} if tokens else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and label[a] > label[b]:
                    label[a], changed = label[b], True
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize(("words", "percent", "block"), [(4, 85, 1000), (5, 80, 1000), (2, 50, 3)])
def test_linked_groups_equal_brute_force(docs, texts, monkeypatch, words, percent, block):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", block)
    found = jaccard.link_documents(docs, words, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_components(texts, words, percent)


def test_one_document_of_each_group_stays(docs, texts, no_docs):
    groups = brute_components(texts, 5, 80)
    kept = jaccard.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, (_, first) in groups.items() if i == first}
    assert jaccard.keep_one_of_each(no_docs).count() == 0


def test_automaton_equals_brute_force():
    rng = random.Random(3)
    for _ in range(500):
        window = rng.choice([2, 3, 4])
        items = [(str(i), [rng.choice("ab").encode() for _ in range(rng.randrange(1, 8))]) for i in range(3)]
        words = [rng.choice("abz").encode() for _ in range(rng.randrange(15))]
        hit, names = set(), set()
        for name, item in items:
            size = min(window, len(item))
            for part in (item[i : i + size] for i in range(len(item) - size + 1)):
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == part:
                        hit |= set(range(at, at + size))
                        names.add(name)
        spans, found = decontamination.ItemAutomaton(items, window).scan(words)
        assert {i for first, end in spans for i in range(first, end)} == hit
        assert found == names


def test_benchmark_passages_are_cut_or_dropped(spark, docs, no_docs):
    passage = " ".join(f"item{i}" for i in range(20))
    benchmark = spark.createDataFrame([(1, passage), (2, None), (3, "!"), (4, "Lone Answer")], "item_id long, text string")
    rng = random.Random(1)
    mostly, slightly = f"intro {passage} end", f"{prose(rng, 'en', 900)} ({passage.upper()}) {prose(rng, 'en', 50)}"
    both = docs.unionByName(spark.createDataFrame([(900, mostly, "en", 0.1, "x"), (901, slightly, "en", 0.1, "x")], docs.schema))
    one = {r["doc_id"]: r for r in decontamination.contamination_report(both, benchmark).collect()}
    assert (one[900]["n_hit"], one[900]["contaminated"]) == (20, True)
    assert (one[901]["n_hit"], one[901]["contaminated"]) == (20, False)
    assert sum(r["n_hit"] for r in one.values()) == 40
    blocks = decontamination.find_benchmark_words(both, benchmark, block_words=5)
    assert blocks.filter("size(spans) > 0").count() == 2
    clean = {r["doc_id"]: r["text"] for r in decontamination.remove_benchmark_text(both, benchmark).collect()}
    assert set(clean) == {r["doc_id"] for r in docs.collect()} | {901}
    assert "ITEM3" not in clean[901]
    assert len(clean[901].split()) == 951
    assert decontamination.remove_benchmark_text(no_docs, benchmark).count() == 0


def test_shards_are_even_and_keep_copies_together(docs, texts, no_docs):
    rows = sharding.shard_documents(docs, shards=4, bundles=64).collect()
    assert len(rows) == len(texts)
    shard = {r["doc_id"]: r["shard"] for r in rows}
    assert len({shard[i] for i in (4, 200, 201, 202, 203, 204)}) == 1
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(4)]
    assert sum(sizes) == sum(len((t or "").encode()) + 1 for _, t, _ in texts)
    for s in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == s)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(no_docs).count() == 0
    even = sharding.difference_partition([random.Random(2).randrange(1, 1000) for _ in range(500)], 4)
    assert set(even) == {0, 1, 2, 3}


def test_packing_restores_every_document(docs, texts, no_docs):
    from tokenizers import Tokenizer

    spec = tokenizer_text("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(spec)
    rows = packing.pack_documents(docs, spec, length=256).collect()
    by_doc: dict = {}
    for row in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        by_doc.setdefault(row["doc_id"], []).append(row)
    for doc_id, text, _ in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert sum(r["length"] for r in by_doc[doc_id]) == len(ids)
        assert all(r["length"] == 256 for r in by_doc[doc_id][1:])
        for r in by_doc[doc_id]:
            assert crc32(ids[r["start"] : r["start"] + r["length"]].tobytes()) == r["ids_crc32"]
    for sequence in {r["sequence_id"] for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 256
    assert packing.pack_documents(no_docs, spec).count() == 0


def test_exchanges_empty_bins():
    lengths = [6, 3, 6, 3, 5, 5]
    assert len(packing.improve([[0], [1], [2], [3], [4], [5]], lengths, 10)) == 3
    assert packing.best_exchange((4, 4), (3, 5), 1) == ((5,), (4,))


def test_token_counts_equal_the_tokenizer(docs, texts, no_docs, spark):
    from tokenizers import Tokenizer

    spec = tokenizer_text("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(spec)
    odd = ["It's 42² naïve™ “quotes”", "<|endoftext|> inside", "日本語 text", "x\x1cy\x85z", "ÀÉ ß_under__score"]
    more = docs.unionByName(spark.createDataFrame([(700 + i, t, "en", 0.0, "x") for i, t in enumerate(odd)], docs.schema))
    expected = {i: t or "" for i, t, *_ in [*texts, *((700 + i, t) for i, t in enumerate(odd))]}
    for row in token_counts.count_tokens(more, spec, limit=50).collect():
        text = expected[row["doc_id"]]
        count = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len(text.encode()), count, count > 50)
    assert token_counts.count_tokens(no_docs, spec).count() == 0


def test_languages_are_told_apart(docs, no_docs):
    model = language.fit_languages(docs.filter("doc_id % 3 = 0"))
    found = docs.select("doc_id", "lang", language.language_of(F.col("text"), model).alias("f")).select("doc_id", "lang", "f.*").toPandas()
    found.columns = ["doc_id", "truth", "lang", "score", "margin", "accepted"]
    held_out = found[(found.doc_id < 120) & (found.doc_id % 3 != 0)]
    assert (held_out.truth == held_out.lang).mean() > 0.95
    assert set(found[found.doc_id.isin([400, 401, 402, 403])].lang) == {"und"}
    assert found.score.between(0, 1).all()
    assert language.keep_identified(docs, model).columns == docs.columns
    nothing = language.fit_languages(no_docs)
    assert language.keep_identified(docs, nothing).count() == 0


def test_copies_take_one_place_in_a_dictionary(spark, docs):
    once = docs.dropDuplicates(["text", "lang"])
    first = once.filter("lang = 'en' and trim(text) != ''").orderBy(F.xxhash64("text")).limit(1)
    copied = once.unionByName(first.crossJoin(spark.range(3000)).select(once.columns))
    expected, found = language.fit_languages(once), language.fit_languages(copied)
    assert dict(zip(found.languages, found.dictionaries)) == dict(zip(expected.languages, expected.dictionaries))


def labelled(spark, spoil):
    """200 made-up texts, every fourth of them spoilt and labelled so."""
    rng = random.Random(5)
    rows = [(i, prose(rng, "en", 80)) for i in range(200)]
    rows = [(i, spoil(rng, t) if i % 4 == 0 else t, "en", 0.0, "x") for i, t in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, shard string")
    return docs, spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, mark int")


def test_toxic_texts_are_found(spark, docs, no_docs):
    def insult(rng, text):  # mild insults, made up for the test
        words = text.split()
        for _ in range(6):
            words.insert(rng.randrange(len(words)), rng.choice(["nitwit", "blockhead", "dunce"]))
        return " ".join(words)

    marked, labels = labelled(spark, insult)
    model = toxicity.fit_toxicity(marked, labels.filter("doc_id % 8 < 5"), "mark")
    assert all(b"  quickly" in dictionary for dictionary in (model.toxic, model.ordinary))
    assert b"  nitwit" in model.toxic and b"  nitwit" not in model.ordinary
    kept = {r["doc_id"] for r in toxicity.drop_toxic(marked, model).collect()}
    assert kept == {i for i in range(200) if i % 4}
    assert toxicity.drop_toxic(docs, model).count() == docs.count()
    assert toxicity.drop_toxic(docs, toxicity.fit_toxicity(no_docs, labels, "mark")).count() == docs.count()


def test_one_entry_stands_for_a_family_of_beginnings():
    found = [("dunc", 40, 9.0), ("dunce", 38, 8.8), ("dunces", 10, 4.0), ("bloc", 30, 7.0), ("block", 12, 6.5)]
    assert toxicity.choose_entries(found) == ["bloc", "dunce"]


def test_quality_ranks_held_out_texts(spark, docs, no_docs):
    marked, labels = labelled(spark, lambda rng, text: " | ".join(text.upper().split()[:9] * 6))
    labels = labels.withColumn("mark", 1 - F.col("mark"))
    model = quality.fit_quality(marked, labels.filter("doc_id % 8 < 5"), "mark")
    good = {r["doc_id"] for r in marked.filter(quality.quality_of(F.col("text"), model) >= 0.3).collect()}
    assert good == {i for i in range(200) if i % 4}
    scores = docs.select(quality.quality_of(F.col("text"), model).alias("q")).toPandas().q
    assert scores.between(0, 1).all()
    assert quality.fit_quality(no_docs, labels, "mark") is None


def test_quality_learns_from_every_labelled_text(spark):
    # Made-up texts: good ones that come late in the order of the hash look bad but for their digits.
    late = F.row_number().over(Window.orderBy(F.xxhash64("doc_id"), "doc_id")) > 8_000
    good = spark.range(11_000).select(F.col("id").alias("doc_id")).select("doc_id", F.lit(1).alias("mark"), late.alias("late"))
    bad = spark.range(11_000, 13_000).select(F.col("id").alias("doc_id"), F.lit(0).alias("mark"), F.lit(False).alias("late"))
    text = F.when(F.col("late"), "# calm | river # 7777").when(F.col("mark") == 1, "a calm river by a stone").otherwise("# calm | river # stone")
    rows = good.union(bad).withColumn("text", text)
    model = quality.fit_quality(rows.select("doc_id", "text"), rows.select("doc_id", "mark"), "mark")
    scored = rows.select("text", "mark").distinct().select("mark", quality.quality_of(F.col("text"), model).alias("score"))
    assert {(r["mark"], r["score"] >= 0.3) for r in scored.collect()} == {(1, True), (0, False)}


def test_strengths_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(2)
    features, label = rng.normal(size=(120, quality.FEATURES)), np.arange(120) % 3 % 2
    features[:, 0] += label
    rows = spark.createDataFrame([(int(m), f.tolist()) for m, f in zip(label, features)], "label int, features array<double>")
    edges = quality.feature_edges(rows)
    x = quality.indicators(quality.find_bins(features, edges))
    pairs = (x[label == 1][:, None] - x[label == 0][None]).reshape(-1, x.shape[1])
    both = np.concatenate([pairs, -pairs])
    expected = fit_logistic(both, np.repeat([1.0, 0.0], len(pairs)))
    found = quality.learn_strengths(quality.packed_bins(rows, edges))
    np.testing.assert_allclose(x @ found, x @ expected, atol=0.05)


def test_tokenizer_folder_is_named():
    assert os.path.isdir(os.environ["TOKENIZER_DIR"])
