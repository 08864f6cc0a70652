"""Arrow batches of texts, cut into pieces of bounded size for array work inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Text handled at once, in bytes. Array code needs about forty times this much memory.
PIECE_BYTES = 300_000
# Rows sent to Python at once. Texts are long rows: Spark's default of 10,000 can make a batch of hundreds of megabytes.
BATCH_ROWS = 500
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def map_texts(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: T.StructType | str) -> DataFrame:
    """``rows.mapInArrow`` with batches of BATCH_ROWS rows at most.

    Spark reads the size from the session when the plan runs, so a larger setting is lowered for the session.
    """
    conf = rows.sparkSession.conf
    if not 0 < int(conf.get(_BATCH_SETTING)) <= BATCH_ROWS:
        conf.set(_BATCH_SETTING, str(BATCH_ROWS))
    return rows.mapInArrow(function, schema)


def text_bytes(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8; a null text is an empty one."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def pieces(texts: list, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges (start, end) of consecutive texts that together hold about ``limit`` characters; a longer text is alone."""
    start = total = 0
    for i, text in enumerate(texts):
        if i > start and total + len(text) > limit:
            yield start, i
            start, total = i, 0
        total += len(text)
    if start < len(texts):
        yield start, len(texts)
