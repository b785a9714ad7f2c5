"""Language identification by compression.

Each language has a dictionary of raw text. A text is compressed in windows under
every dictionary, and the language whose dictionary makes it smallest wins. The
margin to the runner-up tells how sure the choice is; texts with a narrow margin
are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.batches import text_column
from panelcast.llm.compression import compressed_lengths, cut_windows

UNDETERMINED = "und"
WINDOW_BYTES = 1024
# Rise in the odds of the chosen language with each byte saved.
NATS_PER_BYTE = 0.2


@dataclass(frozen=True)
class LanguageModel:
    """Languages, most frequent first, with one dictionary each."""

    languages: tuple[str, ...]
    dictionaries: tuple[bytes, ...]


def fit_languages(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", pieces: int = 128, piece_chars: int = 256
) -> LanguageModel:
    """Build each language's dictionary from ``pieces`` passages of different texts.

    Texts and the place of each passage are chosen by a hash of the text, so the
    model does not depend on row order, and copies of a text give one passage.
    Rows without text or language are left out. At most ``pieces * piece_chars``
    characters a language reach the driver.
    """
    spot = F.xxhash64(text_col)
    room = F.greatest(F.length(text_col) - piece_chars, F.lit(0)) + 1
    passages = (
        labelled.filter(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull() & (F.trim(text_col) != ""))
        .select(
            F.col(lang_col).alias("lang"),
            spot.alias("spot"),
            F.lower(F.substring(F.col(text_col), (F.pmod(spot, room) + 1).cast("int"), F.lit(piece_chars))).alias("passage"),
        )
    )
    sizes = {row["lang"]: row["count"] for row in passages.groupBy("lang").count().collect()}
    order = Window.partitionBy("lang").orderBy("spot", "passage")
    different = passages.dropDuplicates(["lang", "spot", "passage"])
    chosen = different.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= pieces)
    parts: dict[str, list[tuple[int, str]]] = {}
    for row in chosen.collect():
        parts.setdefault(row["lang"], []).append((row["rank"], row["passage"]))
    languages = tuple(sorted(parts, key=lambda lang: (-sizes[lang], lang)))
    return LanguageModel(languages, tuple("\n".join(p for _, p in sorted(parts[lang])).encode() for lang in languages))


def language_of(text: Column, model: LanguageModel, min_margin: float = 0.003) -> Column:
    """Struct of lang, score (0 to 1), margin and accepted for every whole text.

    ``margin`` is the share of bytes that the best dictionary saves against the
    second best. ``accepted`` is false where it is below ``min_margin``. A null
    text or one without a letter is ``und`` with score 0, and not accepted. Ties
    go to the language with more training texts.
    """
    schema = "lang string, score double, margin double, accepted boolean"
    return text_column(lambda texts: classify(texts, model, min_margin), schema, text)


def classify(texts: pd.Series, model: LanguageModel, min_margin: float) -> pd.DataFrame:
    """Languages of a few texts, with all their windows at once."""
    known = bool(model.languages)
    usable = np.array([known and t is not None and any(map(str.isalpha, t)) for t in texts], dtype=bool)
    raw = [t.lower().encode() if ok else b"" for t, ok in zip(texts, usable, strict=True)]
    counts, windows = cut_windows(raw, WINDOW_BYTES, WINDOW_BYTES)
    owner, joined = np.repeat(np.arange(len(raw)), counts), b"".join(raw)
    totals = np.zeros((len(raw), max(2, len(model.languages))))
    totals[:, len(model.languages) :] = np.inf
    for k, dictionary in enumerate(model.dictionaries):
        totals[:, k] = np.bincount(owner, compressed_lengths(joined, windows, dictionary), len(raw))
    best = totals.argmin(axis=1)
    saved = totals - totals.min(axis=1, keepdims=True)
    second = np.sort(totals, axis=1)[:, 1]
    with np.errstate(invalid="ignore"):
        margin = np.where(usable, np.where(np.isinf(second), 1.0, np.sort(saved, axis=1)[:, 1] / second), 0.0)
    score = np.where(usable, 1.0 / np.exp(-NATS_PER_BYTE * saved).sum(axis=1), 0.0)
    return pd.DataFrame(
        {
            "lang": [model.languages[b] if ok else UNDETERMINED for b, ok in zip(best, usable, strict=True)],
            "score": score,
            "margin": margin,
            "accepted": usable & (margin >= min_margin),
        }
    )


def keep_identified(docs: DataFrame, model: LanguageModel, min_margin: float = 0.003) -> DataFrame:
    """The documents whose language is clear, with their columns as they are."""
    return docs.filter(language_of(F.col("text"), model, min_margin)["accepted"])
