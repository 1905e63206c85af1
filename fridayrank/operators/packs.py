"""Helpers for packed rows ("packs"), which store multiple days of one series in array columns.

Spark's shuffle, sort and join overhead is per row, so packing makes these operations much cheaper.
The arrays in a pack are non-empty, of equal length, and sorted by date.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, posexplode
from pyspark.sql.types import ArrayType

# Spark reads thousands of rows per batch, so rows must stay small regardless of history length.
DAYS_PER_PACK = 128

_PACKS_PER_BATCH = 512
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
_UNLIMITED_BATCH_BYTES = str(2**31 - 1)


def is_packed(df: DataFrame, date_col: str = "trade_date") -> bool:
    """Check whether the DataFrame is packed, i.e. its date column is an array."""
    return isinstance(df.schema[date_col].dataType, ArrayType)


def unpack(df: DataFrame) -> DataFrame:
    """Explode packs into one row per day. Return ``df`` unchanged if it has no array columns."""
    array_cols = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    if not array_cols:
        return df
    exploded = df.select("*", posexplode(array_cols[0]).alias("_place", "_element"))
    elements = {name: get(name, col("_place")) for name in array_cols}
    return exploded.withColumns(elements).select(df.columns)


def unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode packed Arrow batches within a task, as ``unpack`` does for DataFrames."""
    for batch in batches:
        array_cols = [
            field.name for field in batch.schema if pa.types.is_list(field.type)
        ]
        if not array_cols:
            yield batch
            continue
        for offset in range(0, batch.num_rows, _PACKS_PER_BATCH):
            packs = batch.slice(offset, _PACKS_PER_BATCH)
            parent_indices = np.repeat(
                np.arange(len(packs)), packs[array_cols[0]].value_lengths()
            )
            yield pa.record_batch(
                {
                    name: (
                        packs[name].flatten()
                        if name in array_cols
                        else packs[name].take(parent_indices)
                    )
                    for name in packs.schema.names
                }
            )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``target_rows``. No output is empty."""
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_rows += len(batch)
        if n_buffered_rows >= target_rows:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


@contextmanager
def short_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable the Arrow batch byte limit so batches are split by row count only.

    Otherwise Spark checks the batch size after every row, which costs more than processing a
    narrow row.
    """
    original_max_bytes = spark.conf.get(_MAX_BATCH_BYTES_KEY)
    if (
        original_max_bytes == _UNLIMITED_BATCH_BYTES
        or int(spark.conf.get(_MAX_BATCH_ROWS_KEY)) <= 0
    ):
        yield
        return
    spark.conf.set(_MAX_BATCH_BYTES_KEY, _UNLIMITED_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, original_max_bytes)


def find_run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])


def split_at_offsets(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Split ``values`` into consecutive lists that start at the given offsets."""
    return pa.ListArray.from_arrays(
        np.append(offsets, len(values)).astype(np.int32), values
    )
