"""Spelling variants, conversation prefixes and sketched duplicates against brute force, on made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from panelcast.llm import odd_sketch, prefix_trie, spelling
from tests.llm.test_text_operators import brute_components


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def test_composed_acceptor_equals_brute_force():
    draw = random.Random(1)
    for _ in range(300):
        words = list({"".join(draw.choices("abé", k=draw.randrange(1, 7))) for _ in range(draw.randrange(2, 25))})
        found = {frozenset(pair) for pair in spelling.near_words(words)} if len(words) > 1 else set()
        assert found == {frozenset((a, b)) for a in words for b in words if one_edit_apart(a, b)}


@pytest.mark.parametrize("partition_words", [10, 20_000])
def test_spelling_groups_equal_brute_force(spark, monkeypatch, partition_words):
    monkeypatch.setattr(spelling.near_pairs, "__defaults__", (partition_words,))
    draw = random.Random(2)
    words = ["".join(draw.choices("abcé", k=draw.randrange(4, 8))) for _ in range(250)]
    occurrences = [w for w in words for _ in range(draw.choice([2, 3, 4, 8, 20]))] + ["x" * 3_000] * 3 + ["x" * 2_999 + "y"] * 9
    draw.shuffle(occurrences)
    texts = [(" 7,".join(occurrences[k::9]).replace("a", "A"), "clash") for k in range(9)] + [(None, "a"), ("", "b"), ("12 ÷", None)]
    counts = {w: n for w, n in Counter(occurrences).items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit_apart(v, w)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 2 * counts[word]:
            form[word] = best

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    found = spelling.group_spellings(spark.createDataFrame(texts, "text string, word string").repartition(3)).collect()
    assert {tuple(r) for r in found} == {
        (w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()
    }
    assert len(found) == len(counts)
    assert spelling.group_spellings(spark.createDataFrame([], "text string")).count() == 0


def brute_prefixes(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv in sorted(talks):
        turns = tuple(talks[conv])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
        ends[turns].append(conv)
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].split()) if node else 0
    return {
        (own[0], len(n), members[n[:-1]][0] if n else None, len(own), len(children[n]), leaves[n], saved[n],
         hashlib.sha256(",".join(map(str, ends.get(n, []))).encode()).hexdigest())
        for n, own in members.items()
    }


@pytest.mark.parametrize(("batches", "run_turns"), [(1, 1_000), (3, 2)])
def test_conversation_prefixes_equal_brute_force(spark, monkeypatch, batches, run_turns):
    monkeypatch.setattr(prefix_trie, "RUN_TURNS", run_turns)
    monkeypatch.setattr(prefix_trie, "RANGE_IDS", 4)
    draw = random.Random(3)
    talks = {c: [(draw.choice("ua"), draw.choice(["yes", "no no", ""])) for _ in range(draw.randrange(0, 6))] for c in range(60)}
    talks |= {100 + c: [("u", "yes")] * 9 for c in range(12)} | {200: [("u", "yes")] * 40}
    rows = [(c, k + 1, role, text or None, "clash") for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
    rows += [(c, 0, None, None, None) for c in talks]
    table = spark.createDataFrame(rows, "conv_id long, position long, role string, text string, prefix string").repartition(3)
    found = [tuple(r) for r in prefix_trie.conversation_prefixes(table, batches).collect()]
    expected = brute_prefixes(talks)
    assert set(found) == expected and len(found) == len(expected)
    assert prefix_trie.conversation_prefixes(table.limit(0), 1).count() == 0


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 85, 1_000), (5, 80, 2)])
def test_sketched_groups_equal_brute_force(docs, no_docs, texts, monkeypatch, words, percent, block):
    monkeypatch.setattr(odd_sketch, "BLOCK_ROWS", block)
    monkeypatch.setattr(odd_sketch, "BUCKET_ROWS", 3 if block == 2 else 1_000)
    found = odd_sketch.sketch_components(docs, words, percent).collect()
    groups = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found}
    assert groups == brute_components(texts, words, percent) and len(found) == len(texts)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)
    assert odd_sketch.sketch_components(no_docs).count() == 0
