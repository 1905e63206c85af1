"""Partitioning helpers and batch types for Python functions that run in Spark tasks."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

Batches = Iterator[pa.RecordBatch]


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_and_sort(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition and sort within partitions so that rows with equal keys are adjacent.

    The explicit partition count prevents AQE coalescing, as data size understates the compute cost.
    """
    return df.repartition(get_shuffle_partitions(df), *keys).sortWithinPartitions(*keys)
