"""Reading text columns inside tasks, as UTF-8 bytes."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# The six ASCII white-space characters, which separate words everywhere in this package.
SPACE = re.compile(rb"[\x09-\x0d\x20]")
BLOCK_BYTES = 1 << 20
ROWS_AT_A_TIME = 128
# Texts can be long, so Spark hands over fewer at a time than its default of 10,000 rows.
BATCH_LIMITS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000", "spark.sql.execution.arrow.maxBytesPerBatch": "16m"}


def map_texts(table: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """``table.mapInArrow`` with ``BATCH_LIMITS``, which are set in the session where it has no
    limits of its own."""
    conf = table.sparkSession.conf
    for option, limit in BATCH_LIMITS.items():
        if conf.get(option, None) is None:
            conf.set(option, limit)
    return table.mapInArrow(function, schema)


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow string column as UTF-8, a few at a time; a null text is empty."""
    for start in range(0, len(column), ROWS_AT_A_TIME):
        for text in column.slice(start, ROWS_AT_A_TIME).cast(pa.large_binary()).to_pylist():
            yield text or b""


def word_blocks(text: bytes, size: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The words of ``text`` in order, in lists cut from about ``size`` bytes each, so that a
    very long text is never held as one list of words."""
    start = 0
    while start < len(text):
        space = SPACE.search(text, start + size)
        end = space.start() if space else len(text)
        yield text[start:end].split()
        start = end
