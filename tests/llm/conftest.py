"""Small made-up document tables with the odd rows that every operator must take."""

from __future__ import annotations

import os
import random

import pytest

from tests.conftest import data_root

WORDS = {
    "en": "the river and stone with wonder garden over quickly under morning another thought".split(),
    "de": "der fluss und stein mit wunder garten schnell unter morgen anderer gedanke zwischen".split(),
}
SCHEMA = "doc_id long, text string, lang string, score double, shard string"


def prose(rng: random.Random, lang: str, length: int) -> str:
    """Invented prose of known words with a few unique ones."""
    return " ".join(rng.choice(WORDS[lang]) if rng.random() < 0.7 else f"{rng.choice(WORDS[lang])}{rng.randrange(9999)}" for _ in range(length))


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.1")


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    """Texts in two languages, copies, near copies, null, empty, wordless and very long ones."""
    rng = random.Random(7)
    rows = [(i, prose(rng, "de" if i % 2 else "en", rng.randrange(20, 120)), "de" if i % 2 else "en") for i in range(120)]
    base = rows[4][1]
    rows += [(200 + i, base, "en") for i in range(5)]
    rows += [(300 + i, f"{base} ending{i}", "en") for i in range(5)]
    rows += [(400, None, None), (401, "", "en"), (402, " \n\t ", None), (403, "12 34 !!", "de"), (404, "word", "en")]
    rows += [(405, prose(rng, "en", 20_000), "en"), (406, "a" * 50_000, None)]
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame([(*row, 0.5, "clash") for row in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
