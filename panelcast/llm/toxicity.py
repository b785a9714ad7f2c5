"""Toxicity by compression distance.

One dictionary is trained on toxic texts and one on ordinary texts. Both hold the
frequent words of ordinary text, at the same distance from the end, and each also
holds the word beginnings that are typical of its own class. A text is compressed
in short overlapping windows under both. Common words save the same under either,
so a window that shrinks more under the toxic dictionary holds toxic language. A
text is judged by how many such windows it has and how much they shrink, with
weights and a threshold calibrated on labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import text_column
from panelcast.llm.compression import compressed_lengths, cut_windows
from panelcast.llm.tables import fit_logistic, sample_labelled
from panelcast.sources import materialize

WINDOW_BYTES, STRIDE_BYTES = 128, 112
# Bytes that a window must save under the toxic dictionary to count, by feature.
CUTOFFS = (1, 2, 3, 5)
# Lengths, in characters, of the word beginnings that are counted.
SHORTEST, LONGEST = 4, 10
# Begins every window and ends both dictionaries. The first repetition in a window
# costs more than later ones, and this one takes that cost in all windows alike.
LEAD = b"0123456789abcdef"
LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


@dataclass(frozen=True)
class ToxicityModel:
    """The two dictionaries, and the weights of the window features."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]


def spaced_words(text: str | None) -> bytes:
    """Lower-case words, each between two spaces, so that even a short word is a long repetition."""
    return b"  " + b"  ".join((text or "").lower().encode().translate(LETTERS).split()) + b"  "


def build_dictionary(typical: list[str], shared: list[str], size: int) -> bytes:
    """Entries in the form that windows have; typical ones are filled up to ``size`` bytes, so that distances are alike."""
    own, common = (b"".join(b"  " + entry.encode() + b"\x01" for entry in entries) for entries in (typical, shared))
    return own.rjust(size, b"\x01") + common + LEAD


def count_beginnings(sample: DataFrame) -> DataFrame:
    """For each word beginning, its number of different contexts in ordinary and in toxic texts.

    A context is a word with the word before it. Counting contexts instead of
    texts keeps copies of one text from making its words typical. ``whole`` tells
    whole words from beginnings.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"([a-z\x{80}-\x{10FFFF}]+)"), 1)
    contexts = (
        sample.select("label", words.alias("words"))
        .select("label", F.explode(F.arrays_zip(F.concat(F.array(F.lit("")), "words").alias("before"), "words")).alias("pair"))
        .select("label", F.col("pair.before").alias("before"), F.col("pair.words").alias("word"))
        .filter(F.length("word") >= SHORTEST)
        .distinct()
    )
    lengths = F.sequence(F.lit(SHORTEST), F.least(F.length("word"), F.lit(LONGEST)))
    beginnings = F.transform(
        lengths, lambda n: F.struct(F.substring(F.col("word"), F.lit(1), n).alias("entry"), F.lit(False).alias("whole"))
    )
    entries = F.concat(beginnings, F.array(F.struct(F.col("word").alias("entry"), F.lit(True).alias("whole"))))
    return (
        contexts.select("label", F.explode(entries).alias("e"))
        .groupBy("e.entry", "e.whole")
        .agg(*(F.sum((F.col("label") == k).cast("long")).alias(f"in_{k}") for k in (0, 1)))
    )


def choose_entries(found: list[tuple[str, int, float]]) -> list[str]:
    """One entry for every family of beginnings, from (beginning, contexts, evidence).

    The beginning with most evidence stands for all that it begins or that begin
    it. It is then lengthened as long as a longer one keeps four fifths of its
    contexts, since long repetitions save more.
    """
    longer: dict[str, list[tuple[int, str]]] = {}
    for entry, contexts, _ in found:
        longer.setdefault(entry[:-1], []).append((contexts, entry))
    chosen, taken, covered = [], set(), set()
    for entry, contexts, _ in sorted(found, key=lambda row: (-row[2], row[0])):
        shorter = {entry[:n] for n in range(SHORTEST, len(entry))}
        if entry in covered or shorter & taken:
            continue
        taken.add(entry)
        covered |= shorter
        while entry in longer and max(longer[entry])[0] >= 0.8 * contexts:
            contexts, entry = max(longer[entry])
        chosen.append(entry)
    return chosen[::-1]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label_col: str = "toxic", max_per_class: int = 3_000, shared_bytes: int = 16_000,
    min_contexts: int = 8, min_ratio: float = 3.0, cutoff: float = 0.7,
) -> ToxicityModel:
    """Learn dictionaries and calibration from at most ``max_per_class`` labelled texts of each class.

    A word beginning is typical of a class if it has ``min_ratio`` times as many
    contexts there as in the other class, for their sizes, and if an even spread
    over the classes would hardly bring forth even one such beginning among all
    that were counted. About ``shared_bytes`` of frequent ordinary words are in
    both dictionaries. Scores are shifted so that ``cutoff`` separates the sample
    best. Only entries and the window features of the sample reach the driver.
    Without texts of both classes every score is 0.
    """
    sample = materialize(sample_labelled(docs, labels, label_col, max_per_class).filter(F.col("text").isNotNull()))
    if sample.select("label").distinct().count() < 2:
        return ToxicityModel(b"", b"", ())
    counts = materialize(count_beginnings(sample))
    chance = 2 * np.log(max(1, counts.filter(~F.col("whole")).count()))
    total = counts.filter("whole").agg(*(F.coalesce(F.sum(f"in_{k}"), F.lit(0)).alias(f"in_{k}") for k in (0, 1))).first()

    def typical(own: int) -> list[str]:
        share = (total[f"in_{own}"] + 1) / (total["in_0"] + total["in_1"] + 2)
        here, there = F.col(f"in_{own}"), F.col(f"in_{1 - own}")
        both = here + there
        elsewhere = F.when(there > 0, there * F.log(there / (both * (1 - share)))).otherwise(0.0)
        ratio = 2 * (here * F.log(here / (both * share)) + elsewhere)
        found = counts.filter(~F.col("whole") & (here >= min_contexts) & (here * (1 - share) > min_ratio * there * share))
        rows = found.select("entry", here, ratio.alias("evidence")).filter(F.col("evidence") > float(chance))
        return choose_entries([tuple(row) for row in rows.collect()])

    toxic, ordinary = typical(1), typical(0)
    separate = [entry[:SHORTEST] for entry in toxic + ordinary]
    frequent = counts.filter(F.col("whole") & (F.col("in_0") > 0) & ~F.substring("entry", 1, SHORTEST).isin(separate))
    ranked = frequent.orderBy(F.desc(F.col("in_0") * F.length("entry")), "entry").limit(shared_bytes // (SHORTEST + 3))
    shared, room = [], shared_bytes
    for row in ranked.collect():
        room -= len(row["entry"].encode()) + 3
        if room < 0:
            break
        shared.append(row["entry"])
    size = max(len(build_dictionary(entries, [], 0)) for entries in (toxic, ordinary))
    draft = ToxicityModel(build_dictionary(toxic, shared, size), build_dictionary(ordinary, shared, size), ())
    measured = text_column(lambda texts: pd.Series(list(window_features(texts, draft))), "array<double>", F.col("text"))
    rows = sample.select("doc_id", "label", measured.alias("features")).toPandas().sort_values("doc_id")
    features, marked = np.stack(rows["features"]), rows["label"].to_numpy() == 1
    weights = fit_logistic(features, marked.astype(float))
    weights[-1] += np.log(cutoff / (1 - cutoff)) - best_threshold(features @ weights, marked)
    return ToxicityModel(draft.toxic, draft.ordinary, tuple(map(float, weights)))


def best_threshold(strength: np.ndarray, marked: np.ndarray, cost: float = 5.0) -> float:
    """The strength that catches most marked texts, where flagging a share of the others counts ``cost`` times."""
    levels = np.quantile(strength, np.arange(1, 1000) / 1000)
    gains = np.array([(strength[marked] >= t).mean() - cost * (strength[~marked] >= t).mean() for t in levels])
    best = np.flatnonzero(np.isclose(gains, gains.max()))
    return float(levels[best[len(best) // 2]])


def window_features(texts: pd.Series, model: ToxicityModel) -> np.ndarray:
    """What the windows of each text save under the toxic dictionary, and a constant.

    The number and the share of windows above each cutoff, the mean saving, and the
    number of windows that are clearly shorter under the ordinary dictionary.
    """
    raw = [spaced_words(t) for t in texts]
    counts, windows = cut_windows(raw, WINDOW_BYTES, STRIDE_BYTES)
    joined, owner = b"".join(raw), np.repeat(np.arange(len(raw)), counts)
    led = b"".join([LEAD + joined[at : at + size] for at, size in windows.tolist()])
    sizes = windows[:, 1] + np.uint64(len(LEAD))
    led_windows = np.stack([np.cumsum(sizes) - sizes, sizes], axis=1)
    under_ordinary, under_toxic = (
        compressed_lengths(led, led_windows, d, wordwise=True) for d in (model.ordinary, model.toxic)
    )
    saved = under_ordinary - under_toxic
    hits = [np.bincount(owner, saved >= cutoff, len(raw)) for cutoff in CUTOFFS]
    ordinary = np.bincount(owner, saved <= -2, len(raw))
    shares = [h / np.maximum(counts, 1) for h in (*hits, np.bincount(owner, saved, len(raw)))]
    return np.stack([*map(np.log1p, (*hits, ordinary)), *shares, np.ones(len(raw))], axis=1)


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """Probability, 0 to 1, that a whole text is toxic; null, empty and wordless texts have no toxic window."""

    def score(texts: pd.Series) -> pd.Series:
        if not model.weights:
            return pd.Series(np.zeros(len(texts)))
        return pd.Series(1.0 / (1.0 + np.exp(-np.clip(window_features(texts, model) @ np.array(model.weights), -30, 30))))

    return text_column(score, "double", text)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The documents that score below ``threshold``, with their columns as they are."""
    return docs.filter(toxicity_of(F.col("text"), model) < threshold)
