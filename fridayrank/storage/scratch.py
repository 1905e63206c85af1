"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
from collections.abc import Callable, Iterator
from contextvars import ContextVar
from functools import cache
from typing import TypeVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod

from fridayrank.storage.files import PARQUET_CODEC, TemporaryFolder

Result = TypeVar("Result")

_PARTITION_COL = "scratch_part"
_scoped_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None)
    # MLlib only truncates lineage during a long fit if the SparkContext has a checkpoint dir too.
    if context.getCheckpointDir() is None:
        if not folder and not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(folder or _get_local_temp_folder().name)
    return f"{(folder or context.getCheckpointDir()).rstrip('/')}/fridayrank"


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback shared folder for local mode. It is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="fridayrank-", ignore_cleanup_errors=True)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a unique path under the shared folder."""
    return output_dir or f"{get_shared_folder(spark)}/output-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to scratch storage and return a DataFrame that reads it back.

    This truncates the lineage, survives executor loss and gives Spark accurate size statistics.
    The files remain until ``run_with_cleanup`` deletes them or the application exits.
    """
    folder = _create_scratch_folder(df.sparkSession)
    df.write.parquet(folder.path, mode="append", compression=PARQUET_CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def materialize_partitions(
    df: DataFrame, key: Column, n_partitions: int
) -> Iterator[tuple[int, DataFrame]]:
    """Write ``df`` once, partitioned by the integer ``key`` modulo ``n_partitions``.

    Returns an ordered iterator of (partition ID, DataFrame) pairs for the non-empty partitions.
    Each DataFrame scans only its own files.
    """
    folder = _create_scratch_folder(df.sparkSession)
    partitioned_df = df.withColumn(_PARTITION_COL, pmod(key, lit(n_partitions))).hint(
        "rebalance", _PARTITION_COL
    )
    partitioned_df.write.partitionBy(_PARTITION_COL).parquet(folder.path, mode="append")
    reader = df.sparkSession.read.schema(df.schema)
    part_ids = sorted(
        int(name.removeprefix(f"{_PARTITION_COL}="))
        for name in folder.names(folder.path)
    )
    return (
        (part_id, reader.parquet(f"{folder.path}/{_PARTITION_COL}={part_id}"))
        for part_id in part_ids
    )


def _create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_shared_folder(spark), "table")
    _scoped_temp_folders.get([]).append(folder)
    return folder


def run_with_cleanup(func: Callable[[], Result]) -> Result:
    """Call ``func``, then delete the tables it materialized, except those its result reads."""
    created_folders: list[TemporaryFolder] = []
    referenced_names: set[str] = set()
    token = _scoped_temp_folders.set(created_folders)
    try:
        result = func()
        if created_folders and isinstance(result, DataFrame):
            referenced_names = {
                name for file in result.inputFiles() for name in file.split("/")[-3:-1]
            }
        return result
    finally:
        _scoped_temp_folders.reset(token)
        for folder in created_folders:
            if folder.name in referenced_names:
                _scoped_temp_folders.get([]).append(folder)
            else:
                folder.remove()
