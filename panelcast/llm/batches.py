"""Python work on texts in small parts.

Spark hands over ten thousand rows at a time by default, which for long texts is a
lot of memory on both sides. These helpers set ``BATCH_ROWS`` for the session, leave
each batch in Arrow form, and turn only about a million bytes of text at a time into
Python objects.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

PART_BYTES = 1_000_000
BATCH_ROWS = 500


def use_small_batches() -> None:
    """Have the active session exchange at most ``BATCH_ROWS`` rows at a time with Python."""
    if session := SparkSession.getActiveSession():
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def parts(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """First and end row of consecutive parts of about ``PART_BYTES`` each; a longer text is a part of its own."""
    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    edges = [0, *(np.flatnonzero(np.diff(total // PART_BYTES)) + 1).tolist(), len(texts)]
    yield from ((first, end) for first, end in zip(edges, edges[1:], strict=False) if end > first)


def map_texts(docs: DataFrame, function: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``docs.mapInPandas`` for a function of one frame, in parts by the length of the column text."""
    use_small_batches()
    arrow_schema = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in parts(batch.column("text")):
                result = function(batch.slice(first, end - first).to_pandas())
                yield pa.RecordBatch.from_pandas(result, schema=arrow_schema, preserve_index=False)

    return docs.mapInArrow(run, schema)


def text_column(function: Callable[[pd.Series], pd.Series | pd.DataFrame], schema: str, text: Column) -> Column:
    """A pandas UDF of one text column, in parts; a frame becomes a struct."""
    use_small_batches()
    spark_type = _parse_datatype_string(schema)
    fields = to_arrow_schema(spark_type if isinstance(spark_type, StructType) else StructType().add("value", spark_type))

    def run(texts: pa.Array) -> pa.Array:
        results = []
        for first, end in parts(texts):
            result = function(texts.slice(first, end - first).to_pandas())
            frame = result if isinstance(result, pd.DataFrame) else pd.DataFrame({"value": result})
            results.append(pa.RecordBatch.from_pandas(frame, schema=fields, preserve_index=False))
        table = pa.Table.from_batches(results, schema=fields).combine_chunks()
        columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in table.columns]
        return pa.StructArray.from_arrays(columns, fields=list(fields)) if isinstance(spark_type, StructType) else columns[0]

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, spark_type)(text)


def map_groups(rows: DataFrame, key: str, function: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``function`` of many small groups at a time, each of them whole and all sorted by the long column ``key``.

    ``applyInPandas`` hands over one group a call, which is slow for millions of them.
    """
    use_small_batches()
    columns = [field.name for field in _parse_datatype_string(schema)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            keys = batch[key].to_numpy()
            last_group = int(np.searchsorted(keys, keys[-1]))
            if last_group or (waiting and waiting[0][key].iloc[0] != keys[-1]):
                whole = pd.concat([*waiting, batch.iloc[:last_group]])
                waiting = []
                yield function(whole)[columns]
            waiting.append(batch.iloc[last_group:])
        if waiting:
            yield function(pd.concat(waiting))[columns]

    return rows.repartition(key).sortWithinPartitions(key).mapInPandas(run, schema)
