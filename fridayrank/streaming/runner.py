"""Read input tables as streams and run the queries that update incremental views."""

import hashlib
import math
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.streaming import StreamingQuery

from fridayrank.sources.inputs import Inputs
from fridayrank.sources.schemas import SCHEMAS
from fridayrank.storage.files import Files
from fridayrank.storage.scratch import run_with_cleanup

BACKLOG_BATCHES = 3
MAX_BATCH_BYTES = 64 << 30


class IncrementalView(Protocol):
    """A materialized view that is updated one micro-batch at a time."""

    def update(self, batch: DataFrame) -> None:
        """Merge the batch into the view. Must be idempotent, even after a partial failure."""

    def read(self) -> DataFrame:
        """Return the current contents of the view."""


def read_stream(
    inputs: Inputs, name: str, folder: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the named table in micro-batches of about ``batch_bytes`` of input files.

    By default, existing data is split into ``BACKLOG_BATCHES`` batches, or more if they would
    exceed ``MAX_BATCH_BYTES``. A Parquet folder is streamed in place, and new files are picked up
    as they arrive. A single-file or CSV table is first staged under the job's ``folder``, so rows
    added to it are picked up by the next call.
    """
    spark, source = inputs.spark, inputs.path(name)
    if source.endswith(".csv") or not Files(spark, source).is_folder(source):
        source = _stage_new_rows(inputs, name, f"{folder}/landing/{name}")
    reader = spark.readStream.schema(SCHEMAS[name])
    if (
        batch_bytes
        or Files(spark, source).total_bytes(source) > BACKLOG_BATCHES * MAX_BATCH_BYTES
    ):
        return reader.option(
            "maxBytesPerTrigger", batch_bytes or MAX_BATCH_BYTES
        ).parquet(source)
    n_files = len(spark.read.schema(SCHEMAS[name]).parquet(source).inputFiles())
    files_per_batch = max(math.ceil(n_files / BACKLOG_BATCHES), 1)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(source)


def _stage_new_rows(inputs: Inputs, name: str, landing_path: str) -> str:
    """Append the table's new rows to ``landing_path``, range-partitioned by time into files.

    A marker file records the fingerprint of each fully staged input. If there is no matching
    marker, the input is diffed against the staged rows, so an interrupted run resumes without
    creating duplicates.
    """
    spark, source = inputs.spark, inputs.path(name)
    files = Files(spark, landing_path)
    fingerprint = hashlib.sha256(
        repr(Files(spark, source).stamps(source)).encode()
    ).hexdigest()
    marker = f"{landing_path}/_landed-{fingerprint}"
    if not files.exists(marker):
        df = inputs[name]
        if files.names(landing_path):
            df = df.exceptAll(spark.read.schema(df.schema).parquet(landing_path))
        time_col = "fetched_at" if "fetched_at" in df.columns else "friday_date"
        n_partitions = BACKLOG_BATCHES * spark.sparkContext.defaultParallelism
        # The row hash acts as a salt, so a skewed time value can span several files.
        partitioned_df = df.repartitionByRange(
            n_partitions, time_col, xxhash64(*df.columns)
        )
        partitioned_df.write.parquet(landing_path, mode="append")
        files.write_text(marker, "")
    return landing_path


def start(
    stream: DataFrame, view: IncrementalView, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start updating ``view`` at interval ``every``; if unset, process available data and stop."""
    writer = stream.writeStream.foreachBatch(
        lambda batch, _: run_with_cleanup(partial(view.update, batch))
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{folder}/checkpoint").start()


def process_available_batches(
    stream: DataFrame, view: IncrementalView, folder: str
) -> DataFrame:
    """Process all new data since the checkpoint in ``folder`` and return the view's contents."""
    start(stream, view, folder).awaitTermination()
    return view.read()
