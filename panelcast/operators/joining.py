"""Joins of fact rows to summary tables, which are usually small but need not be."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 * 1024 * 1024
# Room for one value with its place in a row; strings take their own bytes besides.
_VALUE_BYTES = 16


def broadcast_if_small(table: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``table``, to be sent to every executor if its rows take at most ``limit`` bytes.

    Spark estimates the size of a summary from the facts behind it and so would
    shuffle all fact rows to meet it. Here the rows are measured, which reads
    ``table`` once: pass a checkpointed or written one. A larger table is left as
    it is, for a shuffle join.
    """
    texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in table.dtypes if kind in ("string", "binary")]
    arrays = [F.greatest(F.size(c), F.lit(0)) * _VALUE_BYTES for c, kind in table.dtypes if kind.startswith("array")]
    width = sum(texts + arrays, F.lit(_VALUE_BYTES * len(table.columns)))
    measured = table.agg(F.coalesce(F.sum(width), F.lit(0)).alias("bytes")).first()["bytes"]
    return F.broadcast(table) if measured <= limit else table
