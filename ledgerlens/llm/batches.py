"""Arrow batches of rows with long texts, cut to a size that a Python worker can hold many times over."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

MAX_BYTES = 4 << 20
MAX_ROWS = 1000
_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def map_texts(docs: DataFrame, function: Callable, schema: StructType | str) -> DataFrame:
    """``docs.mapInArrow`` for rows with long texts.

    Spark hands rows to Python 10,000 at a time unless told otherwise; with texts, the buffers
    for that would fill an executor's memory outside its heap. This lowers the session's setting
    to ``MAX_ROWS`` and never raises it.
    """
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(_ROWS)) <= MAX_ROWS:
        conf.set(_ROWS, str(MAX_ROWS))
    return docs.mapInArrow(function, schema)


def bounded(batches: Iterable[pa.RecordBatch], column: int = 1, max_bytes: int = MAX_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in batches with at most ``max_bytes`` in ``column``, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends, start = np.cumsum(sizes), 0
        while start < len(sizes):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end
