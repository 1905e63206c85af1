"""Compute indicators and lags over full price series, shuffled once and then stored as arrays.

A *chunk* is one row that holds consecutive days of one ticker. It starts with an overlap of the
``n_earlier`` preceding days, so its lags need no other row and no second shuffle. Sums accumulate
in date order, so results are bitwise identical to the window functions in ``indicators``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, xxhash64

from fridayrank.operators.indicators import TRAILING, WHOLE_HISTORY
from fridayrank.operators.packs import unpack_batches
from fridayrank.settings import (
    FEATURES,
    INDICATORS,
    MAX_LAG,
    QUINTILES,
    RSI_INTERVAL,
    SMA_WINDOW,
)

# Spark reads thousands of rows per batch, so rows must stay small regardless of history length.
DAYS_PER_CHUNK = 128
# Approximate number of days that a task processes at a time.
DAYS_PER_STEP = 65_536

_NUMERIC_COLUMNS = ("price", *INDICATORS)
_QUINTILE_COLUMNS = (*(f"{name}_quintile" for name in INDICATORS), *FEATURES)
_CHUNK_SCHEMA = "ticker string, n_earlier int, trade_date array<date>, " + ", ".join(
    f"{name} array<double>" for name in _NUMERIC_COLUMNS
)
_PANEL_SCHEMA = "ticker string, trade_date date, " + ", ".join(
    [
        *(f"{name} double" for name in _NUMERIC_COLUMNS),
        *(f"{name} float" for name in _QUINTILE_COLUMNS),
    ]
)


class _QuantileCuts(NamedTuple):
    """An indicator's cuts by boundary and date (NaN if merged), and a mask of dates with cuts."""

    values: np.ndarray
    present: np.ndarray


def compute_indicator_chunks(
    prices: DataFrame, sma_mode: str = WHOLE_HISTORY
) -> DataFrame:
    """Compute chunks of ``price``, ``rsi`` and ``sma_10`` from packed or unpacked prices.

    Rows are deduplicated by ticker and date, keeping the highest price. Every row must have a
    ticker and a date, and all rows of a ticker are processed in one task.
    """
    if sma_mode not in (WHOLE_HISTORY, TRAILING):
        raise ValueError(
            f"mode must be {WHOLE_HISTORY!r} or {TRAILING!r}, not {sma_mode!r}"
        )

    def compute_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_ticker(unpack_batches(batches)):
            yield _stretches(table, sma_mode)

    # Sorting by a hash is much faster than by ticker and date. Hash collisions are resolved later.
    partitioned = prices.select("ticker", "trade_date", "price").repartition("ticker")
    sorted_df = partitioned.withColumn(
        "_hash", xxhash64("ticker")
    ).sortWithinPartitions("_hash")
    return sorted_df.mapInArrow(compute_chunks, _CHUNK_SCHEMA)


def select_daily_indicators(chunks: DataFrame) -> DataFrame:
    """Select ``trade_date`` and the indicators as packed arrays, excluding each chunk's overlap."""
    start = col("n_earlier") + 1
    names = ("trade_date", *INDICATORS)
    return chunks.select(
        *[F.slice(name, start, DAYS_PER_CHUNK).alias(name) for name in names]
    )


def compute_lagged_quintiles(
    chunks: DataFrame, cuts: DataFrame, date_filter: Column
) -> DataFrame:
    """Build panel rows with lagged quintiles for the dates that match ``date_filter``.

    ``cuts`` is the output of ``compute_quantile_cuts`` for all dates.
    """
    cut_cols = [
        col(f"{name}_cuts")[i].alias(f"{name}_{i}")
        for name in INDICATORS
        for i in range(QUINTILES - 1)
    ]
    # One row per calendar date, regardless of the ticker count. Dates without values have no cuts.
    dates = chunks.select(explode("trade_date").alias("trade_date")).distinct()
    daily_cuts = dates.join(cuts, "trade_date", "left")
    calendar = (
        daily_cuts.select("*", *cut_cols, date_filter.alias("wanted"))
        .toArrow()
        .sort_by("trade_date")
    )
    epoch_days = calendar["trade_date"].cast(pa.int32()).to_numpy()
    date_mask = calendar["wanted"].fill_null(False).to_numpy()
    cuts_by_indicator = {
        name: _QuantileCuts(
            np.array(
                [calendar[f"{name}_{i}"].to_numpy() for i in range(QUINTILES - 1)]
            ),
            calendar[f"{name}_cuts"].is_valid().to_numpy(),
        )
        for name in INDICATORS
    }

    def unpack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = DAYS_PER_STEP // DAYS_PER_CHUNK
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                yield _build_panel_batch(
                    batch.slice(start, step), epoch_days, date_mask, cuts_by_indicator
                )

    return chunks.mapInArrow(unpack_chunks, _PANEL_SCHEMA)


def _rebatch_by_ticker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``_hash``, splitting only where the hash changes."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= DAYS_PER_STEP:
            table = pa.Table.from_batches(buffer)
            last_group_start = pc.index(table["_hash"], table["_hash"][-1]).as_py()
            if last_group_start:
                yield table.slice(0, last_group_start)
            buffer = table.slice(last_group_start).to_batches()
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def _stretches(table: pa.Table, sma_mode: str) -> pa.RecordBatch:
    tickers = table["ticker"].combine_chunks().dictionary_encode()
    dates = table["trade_date"].combine_chunks()
    prices = table["price"].combine_chunks()
    ticker_ids = tickers.indices.to_numpy().astype(np.int64)
    dedup_indices = _get_max_price_indices(
        (ticker_ids << 32) + dates.cast(pa.int32()).to_numpy(), prices
    )
    ticker_ids = ticker_ids[dedup_indices]
    prices = prices.take(dedup_indices).cast(pa.float64())
    positions = _get_positions_in_groups(np.bincount(ticker_ids))
    with np.errstate(all="ignore"):
        is_trailing = sma_mode == TRAILING
        sma = (
            _compute_trailing_sma(prices, positions)
            if is_trailing
            else _compute_whole_history_sma(prices, ticker_ids)
        )
        columns = [
            dates.take(dedup_indices),
            prices,
            _compute_rsi(prices, positions),
            sma,
        ]

    chunk_starts = np.flatnonzero(positions % DAYS_PER_CHUNK == 0)
    n_overlap = np.minimum(positions[chunk_starts], MAX_LAG).astype(np.int32)
    sizes = np.diff(chunk_starts, append=len(positions)) + n_overlap
    row_indices = np.repeat(chunk_starts - n_overlap, sizes) + _get_positions_in_groups(
        sizes
    )
    offsets = np.append(0, sizes.cumsum()).astype(np.int32)
    arrays = [
        pa.ListArray.from_arrays(offsets, column.take(row_indices))
        for column in columns
    ]
    return pa.record_batch(
        [
            tickers.dictionary.take(ticker_ids[chunk_starts]),
            pa.array(n_overlap),
            *arrays,
        ],
        names=["ticker", "n_earlier", "trade_date", *_NUMERIC_COLUMNS],
    )


def _get_max_price_indices(keys: np.ndarray, prices: pa.Array) -> np.ndarray:
    """Return the index of the highest price for each key, in ascending key order."""
    order = np.argsort(keys)
    is_last = np.append(np.diff(keys[order]) != 0, True)
    is_duplicate = ~(is_last & np.roll(is_last, 1))
    duplicate_indices = order[is_duplicate]
    duplicate_prices = _to_numpy(
        prices.take(duplicate_indices).cast(pa.float64()).fill_null(-np.inf)
    )
    order[is_duplicate] = duplicate_indices[
        np.lexsort((duplicate_prices, keys[duplicate_indices]))
    ]
    return order[is_last]


def _compute_rsi(prices: pa.Array, positions: np.ndarray) -> pa.Array:
    # A missing change, including a ticker's first, is NaN and propagates to every mean over it.
    changes = np.where(
        positions > 0, np.diff(_to_numpy(prices), prepend=np.nan), np.nan
    )
    avg_gain = (
        _compute_rolling_sums(np.maximum(changes, 0), RSI_INTERVAL) / RSI_INTERVAL
    )
    avg_loss = (
        _compute_rolling_sums(np.maximum(-changes, 0), RSI_INTERVAL) / RSI_INTERVAL
    )
    return pa.array(
        100 - 100 / (1 + avg_gain / avg_loss), mask=~((avg_gain > 0) | (avg_loss > 0))
    )


def _compute_trailing_sma(prices: pa.Array, positions: np.ndarray) -> pa.Array:
    null_counts = _compute_rolling_sums(_to_numpy(prices.is_null()), SMA_WINDOW)
    means = _compute_rolling_sums(_to_numpy(prices), SMA_WINDOW) / SMA_WINDOW
    return pa.array(means, mask=(positions < SMA_WINDOW - 1) | (null_counts > 0))


def _compute_whole_history_sma(prices: pa.Array, ticker_ids: np.ndarray) -> pa.Array:
    sums = np.bincount(ticker_ids, _to_numpy(prices.fill_null(0.0)))
    counts = np.bincount(ticker_ids, _to_numpy(prices.is_valid()))
    return pa.array((sums + SMA_WINDOW) / SMA_WINDOW, mask=counts == 0).take(ticker_ids)


def _build_panel_batch(
    chunks: pa.RecordBatch,
    epoch_days: np.ndarray,
    wanted: np.ndarray,
    cuts_by_indicator: dict[str, _QuantileCuts],
) -> pa.RecordBatch:
    flattened = {
        name: chunks[name].flatten() for name in ("trade_date", *_NUMERIC_COLUMNS)
    }
    sizes = chunks["trade_date"].value_lengths().to_numpy()
    positions = _get_positions_in_groups(sizes)
    chunk_ids = np.repeat(np.arange(len(sizes)), sizes)
    date_indices = np.searchsorted(
        epoch_days, flattened["trade_date"].cast(pa.int32()).to_numpy()
    )
    row_indices = np.flatnonzero(
        wanted[date_indices] & (positions >= chunks["n_earlier"].to_numpy()[chunk_ids])
    )

    columns = {"ticker": chunks["ticker"].take(chunk_ids[row_indices])}
    columns |= {name: column.take(row_indices) for name, column in flattened.items()}
    for name, cuts in cuts_by_indicator.items():
        buckets = _assign_buckets(flattened[name], cuts, date_indices)
        for lag in range(MAX_LAG + 1):
            lagged = buckets.take(row_indices - lag, mode="clip")
            is_missing = np.isnan(lagged) | (positions[row_indices] < lag)
            columns[f"{name}_quintile_lag_{lag}"] = pa.array(lagged, mask=is_missing)
        columns[f"{name}_quintile"] = columns[f"{name}_quintile_lag_0"]
    return pa.record_batch(columns).select(["ticker", *flattened, *_QUINTILE_COLUMNS])


def _assign_buckets(
    column: pa.Array, cuts: _QuantileCuts, date_indices: np.ndarray
) -> np.ndarray:
    """Assign each value a bucket: the number of its date's cuts that it exceeds.

    Null values and dates without cuts yield NaN. As in Spark, a NaN input exceeds any number.
    """
    values = _to_numpy(column)
    buckets = np.zeros(len(column), np.float32)
    for cut_by_date in cuts.values:
        cut = cut_by_date[date_indices]
        buckets += ~((values <= cut) | np.isnan(cut))
    buckets[_to_numpy(column.is_null()) | ~cuts.present[date_indices]] = np.nan
    return buckets


def _compute_rolling_sums(values: np.ndarray, window_size: int) -> np.ndarray:
    """Sum each window independently, so a huge value causes no rounding error in later windows."""
    padded = np.append(np.zeros(window_size - 1), values)
    sums = np.zeros(len(values))
    for offset in range(window_size):
        sums += padded[offset : offset + len(values)]
    return sums


def _get_positions_in_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within consecutive groups of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(sizes.cumsum() - sizes, sizes)


def _to_numpy(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)
