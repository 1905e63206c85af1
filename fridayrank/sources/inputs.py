"""Read the input tables, each with its declared schema, from Parquet or CSV."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fridayrank.frames import literal_frame
from fridayrank.operators.symbols import build_short_ticker_lookup
from fridayrank.sources.csv_files import read_csv
from fridayrank.sources.schemas import SCHEMAS
from fridayrank.storage.files import Files


def scan_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the named input table as CSV if the path ends in ``.csv``, otherwise as Parquet."""
    if path.endswith(".csv"):
        return read_csv(spark, path, SCHEMAS[name]).replace("", None)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    # Fail fast: Spark would fill missing columns with nulls, and the job's output would be empty.
    if missing := sorted(set(df.columns) - set(spark.read.parquet(path).columns)):
        raise ValueError(f"The table {path} lacks {missing}")
    return df


def scan_universe(spark: SparkSession, path: str) -> DataFrame:
    """Read the tickers that are eligible this week."""
    return scan_table(spark, path, "universe")


def scan_ticker_map(spark: SparkSession, path: str) -> DataFrame:
    """Read the ticker map. For CSV input, ``map_order`` is the record number in the file."""
    if not path.endswith(".csv"):
        return scan_table(spark, path, "ticker_map")
    schema = "ticker string, bloomberg_ticker string, yahoo string"
    return read_csv(spark, path, schema, record_no="map_order").replace("", None)


def scan_targets(spark: SparkSession, path: str) -> DataFrame:
    """Read the published labels."""
    return scan_table(spark, path, "targets")


def scan_search_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the manually maintained list of search words and topics per short ticker."""
    return scan_table(spark, path, "trend_search_list")


def scan_trend_cache(spark: SparkSession, path: str, run_date: date) -> DataFrame:
    """Read the distinct series rows cached on the run date, treating a missing cache as empty."""
    if not Files(spark, path).exists(path):
        return literal_frame(spark, [], SCHEMAS["trend_cache"])
    return (
        scan_table(spark, path, "trend_cache")
        .where(col("run_date") == run_date)
        .distinct()
    )


class Inputs:
    """The tables in an input folder, each stored as ``<name>.parquet`` or ``<name>.csv``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the table's path, preferring Parquet if both formats exist."""
        files = Files(self.spark, self.folder)
        parquet_path = f"{self.folder}/{name}.parquet"
        csv_path = f"{self.folder}/{name}.csv"
        return (
            csv_path
            if not files.exists(parquet_path) and files.exists(csv_path)
            else parquet_path
        )

    def __getitem__(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.path(name), name)

    @cached_property
    def universe(self) -> DataFrame:
        return scan_universe(self.spark, self.path("universe"))

    @cached_property
    def ticker_map(self) -> DataFrame:
        return scan_ticker_map(self.spark, self.path("ticker_map"))

    @cached_property
    def short_tickers(self) -> DataFrame:
        """The lookup from short to canonical tickers, built once and reused across joins."""
        return build_short_ticker_lookup(self.ticker_map)

    @cached_property
    def targets(self) -> DataFrame:
        return scan_targets(self.spark, self.path("targets"))

    @cached_property
    def search_list(self) -> DataFrame:
        return scan_search_list(self.spark, self.path("trend_search_list"))

    def trend_cache(self, run_date: date) -> DataFrame:
        return scan_trend_cache(self.spark, self.path("trend_cache"), run_date)
