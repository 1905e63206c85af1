"""CSV outputs: the price snapshot and the submission file."""

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2
from pyspark.sql.types import StructField, StructType

from fridayrank.operators.submission import project_submission
from fridayrank.sources.csv_files import (
    merge_part_files,
    read_csv,
    read_latest_csv,
    write_csv,
    write_part_files,
    write_single_csv,
)
from fridayrank.storage.files import Files, TemporaryFolder
from fridayrank.storage.versions import VersionStore

SNAPSHOT_SCHEMA = "trade_date date, ticker string, price double"
SUBMISSION_SCHEMA = "ticker string, friday_date int, data_type string, signal double"


def write_price_snapshot(prices: DataFrame, path: str) -> None:
    """Publish ``trade_date, ticker, price`` as the current snapshot under ``path``."""
    write_csv(prices.select("trade_date", "ticker", "price"), path)


def read_price_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot published under ``path``."""
    return read_latest_csv(spark, path, SNAPSHOT_SCHEMA)


def write_submission(df: DataFrame, path: str, ticker_col: str = "ticker") -> None:
    """Write the four submission columns to a single CSV file, as required for upload."""
    write_single_csv(project_submission(df, ticker_col), path)


def write_submissions(
    df: DataFrame, partition_col: str, paths: Mapping[str, str]
) -> dict[str, Exception]:
    """Write one submission file per value of the string column ``partition_col``, in one pass.

    ``paths`` maps each value to its output file; all files must be in the same folder. Returns
    the exception for each value whose file was left unchanged, including values with no rows.
    """
    if not paths:
        return {}
    spark = df.sparkSession
    header = StructType.fromDDL(SUBMISSION_SCHEMA).names
    failures = {}
    with TemporaryFolder(spark, dirname(min(paths.values())), "_staging") as staging:
        # Partition by digest, since a raw value may be too long or unsafe for a folder name.
        hashed_df = df.select(*header, sha2(partition_col, 256).alias("digest"))
        write_part_files(hashed_df, f"{staging}/pieces", ["digest"])
        for value, path in paths.items():
            folder = (
                f"{staging}/pieces/digest={hashlib.sha256(value.encode()).hexdigest()}"
            )
            try:
                if not Files(spark, folder).exists(folder):
                    raise EmptySubmissionError("the submission has no rows")
                merge_part_files(spark, folder, header, path)
            except Exception as error:
                failures[value] = error
    return failures


def read_submission(
    spark: SparkSession, path: str, ticker_col: str = "ticker"
) -> DataFrame:
    """Read a file or part folder with the submission schema; rename ``ticker_col`` to ``ticker``."""
    ticker_field, *other_fields = StructType.fromDDL(SUBMISSION_SCHEMA)
    schema = StructType([StructField(ticker_col, ticker_field.dataType), *other_fields])
    return read_csv(spark, path, schema).withColumnRenamed(ticker_col, "ticker")


class EmptySubmissionError(Exception):
    """Raised when a job completes but its submission has no rows."""


@dataclass(frozen=True)
class PublishOptions:
    """Options for publishing a job's submission to its output folder.

    The default output is a single file, ``<job>_submission.csv``. Except on HDFS, that file is
    streamed through a single process. With ``in_parts``, each task writes its own part file, with
    a header, to a new version of the folder ``<job>_submission``. With ``require_rows``, an empty
    submission raises an error and leaves the previous one in place.
    """

    ticker_col: str = "ticker"
    in_parts: bool = False
    require_rows: bool = False

    def publish(self, submission: DataFrame, folder: str, job_name: str) -> None:
        if self.require_rows and submission.isEmpty():
            raise EmptySubmissionError("the submission has no rows")
        if self.in_parts:
            output_df = project_submission(submission, self.ticker_col)
            write_csv(output_df, f"{folder}/{job_name}_submission")
        else:
            path = self.path(submission.sparkSession, folder, job_name)
            write_submission(submission, path, self.ticker_col)

    def path(self, spark: SparkSession, folder: str, job_name: str) -> str:
        """Return the path of the submission file, or of the latest folder of part files."""
        base = f"{folder}/{job_name}_submission"
        return VersionStore(spark, base).latest() if self.in_parts else f"{base}.csv"


DEFAULT_PUBLISH_OPTIONS = PublishOptions()
