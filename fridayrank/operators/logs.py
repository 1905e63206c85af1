"""Reduce download logs, which contain duplicates and revisions, to their latest values.

Each reduction aggregates map-side before the shuffle, so even a heavily polled symbol reaches
downstream stages as one row per date.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    element_at,
    floor,
    inline,
    lag,
    lit,
    max_by,
    pmod,
    size,
    sort_array,
    struct,
    unix_micros,
    unix_seconds,
    when,
    xxhash64,
)

from fridayrank.functions.dates import utc_date
from fridayrank.functions.numbers import finite_or_null
from fridayrank.operators.packs import (
    DAYS_PER_PACK,
    split_at_offsets,
    coalesce_batches,
    find_run_starts,
)
from fridayrank.operators.panel import drop_incomplete
from fridayrank.settings import LATE_AFTER_DAYS

PRICE_KEY = ("yahoo", "trade_date")

# Approximate number of log rows that a task deduplicates at a time before the shuffle.
LOG_ROWS_PER_STEP = 500_000
# Target number of log rows per bucket when hashing symbols into buckets.
LOG_ROWS_PER_BUCKET = 125_000

_PACK_SCHEMA = "yahoo string, trade_date array<date>, adj_close array<double>"
_BUCKET_SCHEMA = (
    "bucket bigint, yahoo array<string>, n_days array<bigint>, trade_date array<date>, "
    "adj_close array<double>, fetched array<bigint>"
)


def filter_priced_rows(log: DataFrame) -> DataFrame:
    """Keep the rows that have a symbol, date and price, including zero and negative prices."""
    return drop_incomplete(log, [*PRICE_KEY, "adj_close"])


def current_prices(log: DataFrame, *, packed: bool = False) -> DataFrame:
    """Return the latest finite ``adj_close`` and its ``fetched_at`` per symbol and date.

    With ``packed``, return the same prices in packed form (see ``packs``), without ``fetched_at``.
    This triggers an eager count of the log.
    """
    if packed:
        return _pack_latest_prices(log)
    return (
        filter_priced_rows(log)
        .groupBy(*PRICE_KEY)
        .agg(
            max_by("adj_close", "fetched_at").alias("adj_close"),
            F.max("fetched_at").alias("fetched_at"),
        )
    )


def get_symbol_prices(log: DataFrame) -> DataFrame:
    """The current prices as a panel by vendor symbol: ``yahoo, trade_date, price``."""
    return current_prices(log).select(*PRICE_KEY, col("adj_close").alias("price"))


def get_latest_trends(log: DataFrame) -> DataFrame:
    """Return the latest ``trend``, even if null, and its ``fetched_at`` per topic and week."""
    return log.groupBy("trend_topics", "week_start").agg(
        max_by("trend", "fetched_at").alias("trend"),
        F.max("fetched_at").alias("fetched_at"),
    )


def with_previous_row(log: DataFrame, by: Sequence[str]) -> DataFrame:
    """Deduplicate rows and add ``previous``, a struct of the preceding row's non-key columns.

    Within each key, rows are ordered by ``fetched_at``, nulls first, and then by the remaining
    columns. A heavily polled key can skew the log, so rows are paired within one-minute buckets,
    and only the first and last row of each bucket go through the per-key window.
    """
    value_cols = [
        "fetched_at",
        *(name for name in log.columns if name not in (*by, "fetched_at")),
    ]
    minute = floor(unix_seconds("fetched_at") / 60).alias("_minute")
    sorted_rows = sort_array(collect_set(struct(*value_cols))).alias("_rows")
    minute_buckets = log.groupBy(*by, minute).agg(sorted_rows)

    previous_bucket_last = lag("_last").over(Window.partitionBy(*by).orderBy("_minute"))
    boundary_cols = {"_row": element_at("_rows", 1), "_last": element_at("_rows", -1)}
    first_rows = minute_buckets.withColumns(boundary_cols).select(
        *by, "_row", previous_bucket_last.alias("previous")
    )
    n_pairs = size("_rows") - 1
    pairs = arrays_zip(F.slice("_rows", 2, n_pairs), F.slice("_rows", 1, n_pairs))
    remaining_rows = minute_buckets.select(*by, inline(pairs).alias("_row", "previous"))
    return first_rows.unionByName(remaining_rows).select(*by, "_row.*", "previous")


def is_late(fetched_at: Column) -> Column:
    """Check whether a download arrived more than ``LATE_AFTER_DAYS`` days after its trade date."""
    return datediff(utc_date(fetched_at), "trade_date") > LATE_AFTER_DAYS


def compute_feed_quality(log: DataFrame) -> DataFrame:
    """Report duplicates, missing values, revisions, late dates and the longest gap per symbol."""
    price = col("price")
    downloads = log.groupBy(*PRICE_KEY, "fetched_at").agg(
        count("*").alias("copies"),
        F.max(finite_or_null(col("adj_close"))).alias("price"),
    )
    price_fetched_at = when(price.isNotNull(), col("fetched_at"))
    daily_stats = downloads.groupBy(*PRICE_KEY).agg(
        F.sum("copies").alias("copies"),
        count("*").alias("downloads"),
        count_if(price.isNull()).alias("missing"),
        (F.min(price) < F.max(price)).alias("revised"),
        is_late(F.min(price_fetched_at)).alias("late"),
        max_by(price, price_fetched_at).alias("price"),
    )
    priced_date = when(price.isNotNull(), col("trade_date"))
    preceding_frame = (
        Window.partitionBy("yahoo")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = daily_stats.withColumn(
        "gap", datediff(priced_date, F.max(priced_date).over(preceding_frame))
    )
    return gaps.groupBy("yahoo").agg(
        F.sum("copies").alias("n_rows"),
        F.sum(col("copies") - col("downloads")).alias("repeated_rows"),
        F.sum("missing").alias("missing_rows"),
        count(price).alias("n_dates"),
        count_if("revised").alias("revised_dates"),
        count_if("late").alias("late_dates"),
        count_if(price <= 0).alias("nonpositive_dates"),
        F.max("gap").alias("longest_gap_days"),
    )


def _pack_latest_prices(log: DataFrame) -> DataFrame:
    """Pack the latest prices, shuffling one pre-aggregated row per batch and symbol bucket.

    When the log is in arrival order, a batch has few rows per symbol but many per bucket.
    """
    n_buckets = log.count() // LOG_ROWS_PER_BUCKET + 1
    bucketed_log = filter_priced_rows(log).select(
        pmod(xxhash64("yahoo"), lit(n_buckets)).alias("bucket"),
        *PRICE_KEY,
        # Match max_by semantics: a row with a null timestamp contributes no price.
        when(col("fetched_at").isNotNull(), col("adj_close")).alias("adj_close"),
        coalesce(unix_micros("fetched_at"), lit(-(2**63))).alias("fetched"),
    )
    batch_size = LOG_ROWS_PER_STEP

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_pack_by_bucket, coalesce_batches(batches, batch_size))

    partial_aggregates = bucketed_log.mapInArrow(pack_batches, _BUCKET_SCHEMA)
    return partial_aggregates.groupBy("bucket").applyInArrow(
        _merge_buckets, _PACK_SCHEMA
    )


def _pack_by_bucket(rows: pa.RecordBatch) -> pa.RecordBatch:
    symbols = rows["yahoo"].dictionary_encode()
    buckets = np.empty(len(symbols.dictionary), np.int64)
    buckets[symbols.indices.to_numpy()] = rows["bucket"].to_numpy()
    bucket_order = np.argsort(buckets)
    symbol_ids = np.argsort(bucket_order)[symbols.indices.to_numpy()]
    latest_indices = _get_latest_indices(
        symbol_ids, rows["trade_date"], rows["fetched"]
    )
    symbol_starts = find_run_starts(symbol_ids[latest_indices])
    bucket_starts = find_run_starts(buckets[bucket_order])
    columns = {
        "bucket": buckets[bucket_order][bucket_starts],
        "yahoo": split_at_offsets(bucket_starts, symbols.dictionary.take(bucket_order)),
        "n_days": split_at_offsets(
            bucket_starts, pa.array(np.diff(symbol_starts, append=len(latest_indices)))
        ),
    }
    for name in ("trade_date", "adj_close", "fetched"):
        columns[name] = split_at_offsets(
            symbol_starts[bucket_starts], rows[name].take(latest_indices)
        )
    return pa.record_batch(columns)


def _merge_buckets(parcels: pa.Table) -> pa.Table:
    symbol_names, n_days, dates, prices, fetched_at = (
        column.combine_chunks().flatten()
        for column in parcels.drop_columns("bucket").columns
    )
    symbols = symbol_names.dictionary_encode()
    symbol_ids = np.repeat(symbols.indices.to_numpy().astype(np.int64), n_days)
    latest_indices = _get_latest_indices(symbol_ids, dates, fetched_at)
    symbol_ids = symbol_ids[latest_indices]
    positions = np.arange(len(latest_indices)) - find_run_starts(symbol_ids)[symbol_ids]
    pack_starts = np.flatnonzero(positions % DAYS_PER_PACK == 0)
    return pa.table(
        {
            "yahoo": symbols.dictionary.take(symbol_ids[pack_starts]),
            "trade_date": split_at_offsets(pack_starts, dates.take(latest_indices)),
            "adj_close": split_at_offsets(pack_starts, prices.take(latest_indices)),
        }
    )


def _get_latest_indices(
    symbol_ids: np.ndarray, dates: pa.Array, fetched_at: pa.Array
) -> np.ndarray:
    """Return the index of the latest row per symbol ID and date, in ascending key order."""
    keys = (symbol_ids << 32) + dates.cast(pa.int32()).to_numpy()
    sort_order = np.argsort(keys)
    key_starts = find_run_starts(keys[sort_order])
    timestamps = fetched_at.to_numpy()[sort_order]
    max_timestamps = np.repeat(
        np.maximum.reduceat(timestamps, key_starts),
        np.diff(key_starts, append=len(timestamps)),
    )
    latest_indices = sort_order[timestamps == max_timestamps]
    return latest_indices[find_run_starts(keys[latest_indices])]
