"""Incremental views over the price download stream."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    pmod,
    sort_array,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from fridayrank.frames import literal_frame
from fridayrank.functions.dates import utc_date, truncate_to_utc_hour
from fridayrank.functions.numbers import is_finite
from fridayrank.operators.indicators import BY_SYMBOL, rsi
from fridayrank.operators.logs import (
    PRICE_KEY,
    current_prices,
    is_late,
    filter_priced_rows,
)
from fridayrank.operators.merges import changed_rows
from fridayrank.operators.panel import select_last_n
from fridayrank.settings import RSI_INTERVAL
from fridayrank.sources.schemas import SCHEMAS
from fridayrank.storage.files import PARQUET_CODEC, Files
from fridayrank.storage.periods import PeriodPartitionedTable
from fridayrank.storage.scratch import materialize
from fridayrank.storage.table import Table

MIN_SYMBOL_BUCKETS = 8
# Bytes of the initial price log per symbol bucket in the current prices table.
LOG_BYTES_PER_BUCKET = 128 << 30
# Maximum row count of the broadcast summary of a batch's symbols.
SYMBOL_HASH_SLOTS = 1 << 20

_ARRIVALS_SCHEMA = "yahoo string, trade_date date, fetched_at timestamp, is_missing boolean, hour bigint"


def compute_symbol_bucket_count(log_bytes: int) -> int:
    """Return the bucket count for the current prices table, given the size of the price log."""
    return max(MIN_SYMBOL_BUCKETS, math.ceil(log_bytes / LOG_BYTES_PER_BUCKET))


class CurrentPricesView:
    """The most recently fetched finite price and first price fetch time per symbol and date.

    The table is partitioned by month and symbol hash bucket, and the same aggregation both
    deduplicates a batch and merges it with stored rows. A daily download therefore rewrites one
    month, and a restated history one bucket. Years before ``monthly_from`` receive no daily
    downloads, so they are partitioned by year, which needs a twelfth of the files. An existing
    table keeps its original partition layout.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int = MIN_SYMBOL_BUCKETS,
        monthly_from: int = 0,
    ):
        path, buckets = _resolve_layout_setting(
            spark, f"{folder}/prices", "buckets", buckets
        )
        path, monthly_from = _resolve_layout_setting(
            spark, path, "monthly_from", monthly_from
        )
        bucket = pmod(xxhash64("yahoo"), lit(buckets))
        year = F.year("trade_date")
        date_key = when(year < monthly_from, 100 * year).otherwise(
            _month_key(col("trade_date"))
        )
        self.table = PeriodPartitionedTable(
            spark,
            path,
            schema=f"{SCHEMAS['prices_raw']}, first_fetched_at timestamp",
            period=bucket * 1_000_000 + date_key,
            reduce=lambda df: df.groupBy(*PRICE_KEY).agg(
                max_by("adj_close", "fetched_at").alias("adj_close"),
                F.max("fetched_at").alias("fetched_at"),
                F.min("first_fetched_at").alias("first_fetched_at"),
            ),
            split=_split_revision_candidates,
            sort_by=PRICE_KEY,
        )

    def update(self, batch: DataFrame) -> None:
        self.table.merge(
            filter_priced_rows(batch).withColumn("first_fetched_at", col("fetched_at"))
        )

    def read(self) -> DataFrame:
        return self.table.read()


class LatestRsiView:
    """The latest price and relative strength index (RSI) per symbol.

    Each row stores the symbol's 15 latest priced dates. This is sufficient state, since an evicted
    date can never re-enter the window. Each batch upserts only the symbols that changed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(
            spark,
            f"{folder}/symbols",
            keys=BY_SYMBOL,
            schema=(
                "yahoo string, trade_date date, price double, rsi double, "
                "recent array<struct<trade_date: date, adj_close: double, fetched_at: timestamp>>"
            ),
        )

    def update(self, batch: DataFrame) -> None:
        # Materialize the symbols so Spark knows whether they are small enough to filter the scans.
        stored = self.table.read(only=materialize(batch.select("yahoo").distinct()))
        prices = current_prices(
            batch.unionByName(stored.select("yahoo", inline("recent")))
        )
        recent = select_last_n(prices, ["trade_date"], RSI_INTERVAL + 1, BY_SYMBOL)
        price_struct = struct("trade_date", "adj_close", "fetched_at")
        latest_rsi = (
            rsi(recent.withColumn("price", col("adj_close")), by=BY_SYMBOL)
            .groupBy("yahoo")
            .agg(
                F.max("trade_date").alias("trade_date"),
                max_by("price", "trade_date").alias("price"),
                max_by("rsi", "trade_date").alias("rsi"),
                sort_array(collect_list(price_struct)).alias("recent"),
            )
        )
        changed = changed_rows(latest_rsi, stored, BY_SYMBOL, ("recent",))
        self.table.merge(changed.drop("merge_action"))

    def read(self) -> DataFrame:
        return self.table.read().drop("recent")


class FeedMonitorView:
    """Counts of distinct, missing and late rows per UTC download hour.

    Duplicates can arrive in any later batch, so arrivals are stored as Parquet partitioned by
    month. Each batch appends only new rows, and counts for the affected hours are recomputed
    rather than incremented. Files are sorted by hour so that scans can skip other hours.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._arrivals = f"{folder}/arrivals"
        self.hours = Table(
            spark,
            f"{folder}/hours",
            keys=["hour_start"],
            schema=(
                "hour_start timestamp, n_rows bigint, missing_rows bigint, late_rows bigint, "
                "oldest_date date, newest_date date"
            ),
        )

    def update(self, batch: DataFrame) -> None:
        is_missing = (~is_finite(col("adj_close"))).alias("is_missing")
        hour = unix_seconds(truncate_to_utc_hour(col("fetched_at"))).alias("hour")
        arrivals = batch.select(*PRICE_KEY, "fetched_at", is_missing)
        # Collects only one row per hour, regardless of the number of downloads.
        affected_hours = (
            arrivals.select(_arrival_month_key(), hour).distinct().collect()
        )
        existing = (
            self._stored_hours(affected_hours)
            .drop("hour")
            .withColumn("is_new", lit(False))
        )
        # A single range shuffle on time co-locates duplicates and limits the months per write task.
        new_arrivals = (
            existing.unionByName(arrivals.withColumn("is_new", lit(True)))
            .repartitionByRange("fetched_at", *PRICE_KEY)
            .groupBy(*arrivals.columns)
            .agg(bool_and("is_new").alias("is_new"))
            .where("is_new")
            .select(*arrivals.columns, hour, _arrival_month_key())
        )
        writer = new_arrivals.sortWithinPartitions("month", "hour").write.partitionBy(
            "month"
        )
        writer.parquet(self._arrivals, mode="append", compression=PARQUET_CODEC)
        stored = self._stored_hours(affected_hours)
        self.hours.merge(
            stored.groupBy(timestamp_seconds("hour").alias("hour_start")).agg(
                count("*").alias("n_rows"),
                count_if("is_missing").alias("missing_rows"),
                count_if(is_late(col("fetched_at"))).alias("late_rows"),
                F.min("trade_date").alias("oldest_date"),
                F.max("trade_date").alias("newest_date"),
            )
        )

    def read(self) -> DataFrame:
        return self.hours.read()

    def _stored_hours(self, month_hours: Sequence[Row]) -> DataFrame:
        """Read the stored arrivals for the given (month, hour) pairs."""
        stored_months = _list_partition_values(self._spark, self._arrivals, "month")
        months = sorted({month for month, _ in month_hours}.intersection(stored_months))
        if not months:
            return literal_frame(self._spark, [], _ARRIVALS_SCHEMA)
        hours = [hour for _, hour in month_hours if hour is not None]
        is_in_range = col("hour").between(min(hours, default=0), max(hours, default=0))
        hours_df = literal_frame(
            self._spark, [(hour,) for _, hour in month_hours], "wanted bigint"
        )
        return (
            self._spark.read.schema(_ARRIVALS_SCHEMA)
            .parquet(*(f"{self._arrivals}/month={month}" for month in months))
            .where(is_in_range | col("hour").isNull())
            .join(
                broadcast(hours_df), col("hour").eqNullSafe(col("wanted")), "left_semi"
            )
        )


def _split_revision_candidates(
    stored: DataFrame, batch: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split stored prices into those the batch may revise and those it cannot affect.

    Symbols are hashed to slots, and each eight-day range maps to one bit of a slot's 64-bit mask.
    Collisions cause false positives, which only add work; there are no false negatives.
    """
    slot = pmod(xxhash64("yahoo"), lit(SYMBOL_HASH_SLOTS))
    date_bit = expr("shiftleft(1L, pmod(shiftright(unix_date(trade_date), 3), 64))")
    slot_masks = batch.groupBy(slot.alias("slot")).agg(bit_or(date_bit).alias("days"))
    broadcast_masks = broadcast(materialize(slot_masks))
    may_match = (slot == col("slot")) & (col("days").bitwiseAND(date_bit) != 0)
    return stored.join(broadcast_masks, may_match, "left_semi"), stored.join(
        broadcast_masks, may_match, "left_anti"
    )


def _resolve_layout_setting(
    spark: SparkSession, path: str, name: str, default: int
) -> tuple[str, int]:
    """Return a layout setting's folder and value, preferring the stored value over ``default``."""
    (value,) = _list_partition_values(spark, path, name) or [default]
    return f"{path}/{name}={value}", value


def _list_partition_values(spark: SparkSession, path: str, column: str) -> list[int]:
    """Parse integer partition values from the ``column=value`` folders under ``path``."""
    names = Files(spark, path).names(path)
    if not all(name.startswith(f"{column}=") for name in names):
        raise ValueError(f"{path} is not laid out by {column}; use a new output folder")
    return [int(name.removeprefix(f"{column}=")) for name in names]


def _arrival_month_key() -> Column:
    return coalesce(_month_key(utc_date(col("fetched_at"))), lit(0)).alias("month")


def _month_key(date_col: Column) -> Column:
    return 100 * F.year(date_col) + F.month(date_col)
