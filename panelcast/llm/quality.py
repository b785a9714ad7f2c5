"""Text quality by pairwise ranking.

A Bradley-Terry model gives every text a strength, so that the odds of one text
being preferred over another are the exponent of the difference of their
strengths. Strength is a linear function of binned surface features, learned by
logistic loss over all pairs of a preferred and a rejected text. A threshold on
the strengths then divides good from bad.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import text_column
from panelcast.llm.tables import fit_logistic
from panelcast.sources import materialize

# Byte classes whose shares are features.
BYTE_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "space": b" ",
    "line": b"\n",
    "stop": b".,;:",
    "loud": b"!?",
    "markup": b"|#*<>{}[]=_~^\\/%$&@+",
}
FEATURES = 6 + len(BYTE_CLASSES)
BINS = 8
# Strengths are counted in steps of this size.
LEVEL = 0.01
BLOCK_ROWS = 16_384


@dataclass(frozen=True)
class QualityModel:
    """Feature bin edges, a weight for each bin, and the strength at which quality begins."""

    edges: np.ndarray
    weights: np.ndarray
    threshold: float
    slope: float


def surface_features(texts: pd.Series) -> np.ndarray:
    """Length, repetition and character mix of every whole text."""
    packer = zstandard.ZstdCompressor(level=1)
    rows = []
    for text in texts:
        raw = (text or "").encode()
        size, words = max(1, len(raw)), raw.split()
        lines = raw.split(b"\n")
        shares = [(len(raw) - len(raw.translate(None, chars))) / size for chars in BYTE_CLASSES.values()]
        rows.append(
            [
                np.log1p(len(words)),
                np.log1p(len(raw) / (len(words) + 1)),
                len(set(words)) / (len(words) + 1),
                len(set(lines)) / len(lines),
                np.log1p(len(raw) / len(lines)),
                len(packer.compress(raw)) / size,
                *shares,
            ]
        )
    return np.array(rows, dtype=float).reshape(-1, FEATURES)


def find_bins(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The bin of each feature."""
    return np.stack([np.searchsorted(e, features[:, k], side="right") for k, e in enumerate(edges)], axis=1)


def indicators(bins: np.ndarray) -> np.ndarray:
    """One indicator column for each bin of each feature."""
    return np.eye(BINS)[bins].reshape(len(bins), -1)


def feature_edges(rows: DataFrame) -> np.ndarray:
    """Edges that cut every feature of all ``rows`` into bins of about equal size.

    Values are counted to four decimals first, so that few distinct ones are left to rank.
    """
    counted = rows.select(F.posexplode("features").alias("feature", "value")).groupBy("feature", F.round("value", 4).alias("value")).count()
    cuts = F.percentile("value", [k / BINS for k in range(1, BINS)], F.col("count")).alias("cuts")
    return np.array([row["cuts"] for row in counted.groupBy("feature").agg(cuts).orderBy("feature").collect()])


def packed_bins(rows: DataFrame, edges: np.ndarray) -> DataFrame:
    """The bins and labels of ``rows``, one byte each, with many rows in every binary ``block``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[np.ndarray] = []
        for batch in batches:
            if len(batch):
                waiting.append(np.column_stack([find_bins(np.stack(batch["features"]), edges), batch["label"]]).astype(np.uint8))
            if sum(map(len, waiting)) >= BLOCK_ROWS:
                yield pd.DataFrame({"block": [np.concatenate(waiting).tobytes()]})
                waiting = []
        if waiting:
            yield pd.DataFrame({"block": [np.concatenate(waiting).tobytes()]})

    return rows.mapInPandas(run, "block binary")


def sum_blocks(blocks: DataFrame, function: Callable[[np.ndarray, np.ndarray], dict[int, float] | np.ndarray]) -> pd.Series:
    """Sums, by cell, of what ``function`` finds for the indicator columns and labels of every block."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = pd.Series(dtype=float)
        for batch in batches:
            for block in batch["block"]:
                table = np.frombuffer(block, np.uint8).reshape(-1, FEATURES + 1)
                total = total.add(pd.Series(function(indicators(table[:, :-1]), table[:, -1])), fill_value=0.0)
        yield pd.DataFrame({"cell": total.index.astype(np.int64), "value": total.to_numpy()})

    sums = blocks.mapInPandas(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    return sums.toPandas().set_index("cell")["value"].sort_index()


def count_levels(blocks: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strength levels without gaps, and the number of bad and of good texts at each."""

    def count(x: np.ndarray, label: np.ndarray) -> dict[int, float]:
        cells, counts = np.unique(2 * np.rint(x @ weights / LEVEL).astype(np.int64) + label, return_counts=True)
        return dict(zip(cells.tolist(), counts.astype(float).tolist(), strict=True))

    found = sum_blocks(blocks, count)
    levels = np.arange(found.index[0] // 2, found.index[-1] // 2 + 1)
    return levels, np.stack([found.reindex(2 * levels + k, fill_value=0.0).to_numpy() for k in (0, 1)])


def learn_strengths(blocks: DataFrame, l2: float = 1e-3, steps: int = 25) -> np.ndarray:
    """Weights that make every good text win against every bad one, as far as possible.

    The logistic loss is over all pairs of a good and a bad text. A text meets the
    other class as counts of strength levels, so a step takes time in proportion to
    the texts, not to the pairs. The steps are Newton's, with the weight of a pair in
    the curvature taken as the product of what its two texts weigh over all their pairs.
    """
    size = FEATURES * BINS
    weights = np.zeros(size)
    for _ in range(steps):
        levels, counts = count_levels(blocks, weights)
        share = counts / counts.sum(axis=1, keepdims=True)
        gaps = np.arange(1 - len(levels), len(levels)) * LEVEL
        upset = 1.0 / (1.0 + np.exp(np.clip(gaps, -30, 30)))
        middle = slice(len(levels) - 1, 2 * len(levels) - 1)
        # Mean over all opponents, by label and level: the chance that the bad text wins, and its variance.
        chance = np.stack([np.convolve(share[1], upset[::-1])[middle], np.convolve(share[0], upset)[middle]])
        variance = np.stack([np.convolve(share[1 - k], upset * (1 - upset))[middle] for k in (0, 1)])
        texts, first = counts.sum(axis=1), levels[0]

        def moments(x: np.ndarray, label: np.ndarray) -> np.ndarray:
            at = np.rint(x @ weights / LEVEL).astype(np.int64) - first
            at = np.clip(at, 0, chance.shape[1] - 1)
            pull = np.where(label == 1, -1.0, 1.0) * chance[label, at] / texts[label]
            weight = variance[label, at] / texts[label]
            return (x.T @ np.column_stack([x * weight[:, None], pull, weight * (label == 0), weight * (label == 1)])).ravel()

        found = sum_blocks(blocks, moments).to_numpy().reshape(size, size + 3)
        products, gradient, bad, good = found[:, :size], found[:, size], found[:, size + 1], found[:, size + 2]
        across = np.outer(bad, good) / (share[0] @ variance[0])
        step = np.linalg.solve(products - across - across.T + l2 * np.eye(size), gradient + l2 * weights)
        weights = weights - step
        if np.abs(step).max() < LEVEL:
            break
    return weights


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality") -> QualityModel | None:
    """Learn strengths from the preference of every good text over every bad one.

    All labelled texts are measured, and bins, strengths and threshold come from all
    of them; only sums and counts reach the driver. The threshold is the strength
    that tells the classes apart best. Rows whose label is not 0 or 1 take no part.
    Returns None without texts of both classes.
    """
    known = labels.select("doc_id", F.col(label_col).cast("int").alias("label")).filter(F.col("label").isin(0, 1))
    measured = text_column(lambda texts: pd.Series(list(surface_features(texts))), "array<double>", F.col("text"))
    rows = materialize(docs.select("doc_id", measured.alias("features")).join(known, "doc_id").select("label", "features"))
    if rows.select("label").distinct().count() < 2:
        return None
    edges = feature_edges(rows)
    blocks = materialize(packed_bins(rows, edges))
    weights = learn_strengths(blocks)
    levels, (bad, good) = count_levels(blocks, weights)
    balanced = (1 - (np.cumsum(good) - good) / good.sum() + (np.cumsum(bad) - bad) / bad.sum()) / 2
    best = np.flatnonzero(np.isclose(balanced, balanced.max()))
    threshold = float(levels[best[len(best) // 2]] - 0.5) * LEVEL
    above = np.tile(levels * LEVEL - threshold, 2)
    marks = np.repeat([0.0, 1.0], len(levels))
    scale = fit_logistic(np.stack([above, np.ones(len(above))], axis=1), marks, counts=np.concatenate([bad, good]))
    return QualityModel(edges, weights, threshold, float(max(scale[0], 0.1)))


def quality_of(text: Column, model: QualityModel | None, cutoff: float = 0.3) -> Column:
    """Score from 0 to 1 that rises with strength and equals ``cutoff`` at the threshold.

    A null text is scored as an empty one. Without a model every score is 0.
    """

    def score(texts: pd.Series) -> pd.Series:
        if model is None:
            return pd.Series(np.zeros(len(texts)))
        strength = indicators(find_bins(surface_features(texts), model.edges)) @ model.weights
        odds = np.clip(model.slope * (strength - model.threshold), -30, 30)
        return pd.Series(1.0 / (1.0 + np.exp(-odds) * (1.0 - cutoff) / cutoff))

    return text_column(score, "double", text)
