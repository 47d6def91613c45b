"""Small helpers the text operators share: raw bytes, words and repeatable splits.

A word is a longest run of bytes other than the six ASCII white-space bytes
(space, tab, line feed, vertical tab, form feed, carriage return). That is
what ``bytes.split()`` returns, and ``bytes.lower()`` changes A-Z alone, so
Python tasks work on UTF-8 bytes and need no pattern matching.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def utf8(text: str = "text") -> Column:
    """The text's UTF-8 bytes; a null text counts as empty."""
    return F.coalesce(F.col(text).cast("binary"), F.lit(b""))


def id_split(doc_id: str, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``: the same on every run."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % F.lit(modulus)


def plain(frame: DataFrame, **columns: Column) -> DataFrame:
    """Only the named columns, so that no other column of the input can clash."""
    return frame.select(*[column.alias(name) for name, column in columns.items()])


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """The rows as one Arrow batch with exactly the schema's types."""
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


@contextlib.contextmanager
def small_batches(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """Within this block, what is run hands at most so many rows at once to Python: for rows of many kilobytes."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def filled_batches(batches: Iterator[pa.RecordBatch], size: int = 6_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in batches with about ``size`` bytes in ``text``, or with one text that is larger."""
    held, held_size = [], 0
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = done = 0
        while at < len(batch):
            stop = int(np.searchsorted(ends, done + size - held_size, "right"))
            stop = stop if held else max(at + 1, stop)
            if stop > at:
                held.append(batch.slice(at, stop - at))
                held_size += int(ends[stop - 1]) - done
                at, done = stop, int(ends[stop - 1])
            if at < len(batch):
                yield pa.concat_batches(held)
                held, held_size = [], 0
    if held:
        yield pa.concat_batches(held)
