"""Small helpers shared by the operators of this package."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources import materialize

# Ids up to this many are sent to every executor; more of them are joined by a shuffle.
SMALL_IDS = 4_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(id_col: str, folds: int) -> Column:
    """Stable fold number of a row: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def rows_with_ids(df: DataFrame, ids: DataFrame, id_col: str = "doc_id", present: bool = True) -> DataFrame:
    """Rows of ``df`` whose id is in ``ids``, or with ``present`` false, is not.

    ``ids`` is counted first. While it is small it goes to the rows, so that wide
    rows such as texts are not shuffled.
    """
    ids = materialize(ids.select(id_col))
    side = F.broadcast(ids) if ids.count() <= SMALL_IDS else ids
    return df.join(side, id_col, "left_semi" if present else "left_anti")


def sample_labelled(
    docs: DataFrame, labels: DataFrame, label_col: str, max_per_class: int, id_col: str = "doc_id"
) -> DataFrame:
    """Texts of at most ``max_per_class`` labelled rows of each class, chosen by a hash of the id.

    The choice is made on the label table alone, so the broadcast side has at
    most ``2 * max_per_class`` rows and the documents are scanned, not shuffled.
    Rows whose label is not 0 or 1 take no part. Returns id, text, label.
    """
    known = labels.select(id_col, F.col(label_col).cast("int").alias("label")).filter(F.col(id_col).isNotNull())
    first, second = (
        known.filter(F.col("label") == k).orderBy(F.xxhash64(id_col), id_col).limit(max_per_class) for k in (0, 1)
    )
    chosen = first.union(second)
    return docs.select(id_col, "text").join(F.broadcast(chosen), id_col)


def fit_logistic(
    x: np.ndarray, y: np.ndarray, l2: float = 1e-3, steps: int = 50, counts: np.ndarray | None = None
) -> np.ndarray:
    """Weights of an L2-penalised logistic regression by Newton's method.

    The last column of ``x`` may be a constant; it is penalised like the others.
    ``counts`` tells how many times each row occurs, once if not given.
    """
    counts = np.ones(len(y)) if counts is None else counts
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1.0 / (1.0 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (counts * (p - y)) / counts.sum() + l2 * w
        hessian = (x * (counts * p * (1 - p))[:, None]).T @ x / counts.sum() + l2 * np.eye(x.shape[1])
        step = np.linalg.solve(hessian, gradient)
        w -= step
        if np.abs(step).max() < 1e-9:
            break
    return w
