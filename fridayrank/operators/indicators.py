"""Technical indicators computed over each ticker's price series.

Inputs have one row per key and date, so series length is bounded by the number of dates, no
matter how often the key was downloaded. Windows count rows, not days, and gaps aren't filled.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, nanvl, row_number, when

from fridayrank.functions.numbers import (
    split_gain_loss,
    safe_ratio,
    relative_strength_index,
)
from fridayrank.settings import MAX_LAG, RSI_INTERVAL, SMA_WINDOW

WHOLE_HISTORY = "whole_history"
TRAILING = "trailing"

BY_TICKER = ("ticker",)
BY_SYMBOL = ("yahoo",)

_GAIN_LOSS_COLUMNS = ("gain", "loss")


def add_rolling_mean(
    df: DataFrame,
    col: str,
    n: int,
    *,
    by: Sequence[str] = BY_TICKER,
    order: str = "trade_date",
    output: str | None = None,
) -> DataFrame:
    """Add the mean of the ``n`` rows ending at the current row, or null if any is missing."""
    frame = Window.partitionBy(*by).orderBy(order).rowsBetween(1 - n, Window.currentRow)
    mean = when(count(col).over(frame) == n, F.sum(col).over(frame) / n)
    return df.withColumn(output or f"{col}_mean", mean)


def add_price_delta(df: DataFrame, *, by: Sequence[str] = BY_TICKER) -> DataFrame:
    """Add ``delta``, ``gain``, ``loss`` and ``day_return`` relative to the previous price.

    All four are null on the first row of a series. ``day_return`` is also null when the previous
    price isn't positive.
    """
    previous_price = F.col("_previous")
    delta = F.col("price") - previous_price
    gain, loss = split_gain_loss(delta)
    day_return = when(previous_price > 0, safe_ratio(delta, previous_price))
    return (
        df.withColumn("_previous", F.lag("price").over(_series_window(by)))
        .withColumns(
            {"delta": delta, "gain": gain, "loss": loss, "day_return": day_return}
        )
        .drop("_previous")
    )


def rsi(
    df: DataFrame,
    interval: int = RSI_INTERVAL,
    *,
    by: Sequence[str] = BY_TICKER,
    output: str = "rsi",
) -> DataFrame:
    """Add the relative strength index using simple averages of the last ``interval`` changes."""
    # Fill missing changes, including the first, with NaN so they invalidate every frame that
    # contains them. This avoids a row count per frame, which would cost as much as the sums.
    frame = _series_window(by).rowsBetween(1 - interval, Window.currentRow)
    changes = add_price_delta(df, by=by).withColumns(
        {col: coalesce(col, lit(math.nan)) for col in _GAIN_LOSS_COLUMNS}
    )
    means = changes.withColumns(
        {
            col: nanvl(F.sum(col).over(frame), lit(None)) / interval
            for col in _GAIN_LOSS_COLUMNS
        }
    )
    return means.select(
        *df.columns, relative_strength_index(F.col("gain"), F.col("loss")).alias(output)
    )


def add_sma(
    df: DataFrame,
    window: int = SMA_WINDOW,
    mode: str = WHOLE_HISTORY,
    *,
    by: Sequence[str] = BY_TICKER,
    output: str | None = None,
) -> DataFrame:
    """Add the price level ``sma_<window>``.

    ``whole_history`` is the price signal's original formula: the sum of all the ticker's prices
    plus ``window``, divided by ``window``. It is constant per ticker and **uses future prices
    (look-ahead bias)**. ``trailing`` is the true moving average.
    """
    output = output or f"sma_{window}"
    if mode == TRAILING:
        return add_rolling_mean(df, "price", window, by=by, output=output)
    if mode != WHOLE_HISTORY:
        raise ValueError(
            f"mode must be {WHOLE_HISTORY!r} or {TRAILING!r}, not {mode!r}"
        )
    # Sum in date order so the floating-point result is deterministic.
    unbounded_frame = _series_window(by).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumn(
        output, (F.sum("price").over(unbounded_frame) + window) / window
    )


def add_lag_features(
    df: DataFrame,
    cols: Sequence[str],
    max_lag: int = MAX_LAG,
    *,
    by: Sequence[str] = BY_TICKER,
) -> DataFrame:
    """Add ``<col>_lag_0`` through ``<col>_lag_<max_lag>``, with lags measured in rows."""
    series_window = _series_window(by)
    return df.withColumns(
        {
            f"{col}_lag_{lag}": (
                F.lag(col, lag).over(series_window) if lag else F.col(col)
            )
            for col in cols
            for lag in range(max_lag + 1)
        }
    )


def compute_wilder_rsi(
    df: DataFrame, interval: int = RSI_INTERVAL, *, by: Sequence[str] = BY_TICKER
) -> DataFrame:
    """Compute ``avg_gain``, ``avg_loss`` and ``rsi`` per key and date with Wilder's smoothing.

    Each average is seeded with the simple mean of the first changes and then updated recursively,
    which a window frame can't express. Spark sorts and differences the series; the recurrence is
    solved one sorted batch at a time, carrying the two averages over to the next batch.
    """

    def smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_averages = np.zeros(len(_GAIN_LOSS_COLUMNS))
        for batch in batches:
            gains_losses = np.column_stack([batch[col] for col in _GAIN_LOSS_COLUMNS])
            averages = _compute_wilder_averages(
                gains_losses, batch["change_no"].to_numpy(), last_averages, interval
            )
            last_averages = averages[-1]
            for col, values in zip(_GAIN_LOSS_COLUMNS, averages.T, strict=True):
                batch = batch.set_column(
                    batch.schema.get_field_index(col), col, pa.array(values)
                )
            yield batch

    changes = add_price_delta(
        df.withColumn("change_no", row_number().over(_series_window(by)) - 1), by=by
    )
    changes = changes.select(
        *by, "trade_date", "change_no", *_GAIN_LOSS_COLUMNS
    ).fillna(0.0, _GAIN_LOSS_COLUMNS)
    smoothed = changes.sortWithinPartitions(*by, "trade_date").mapInArrow(
        smooth_batches, changes.schema
    )
    gain, loss = (
        when(F.col("change_no") >= interval, F.col(col)) for col in _GAIN_LOSS_COLUMNS
    )
    rsi_value = 100 * safe_ratio(gain, gain + loss)
    return smoothed.select(
        *by,
        "trade_date",
        gain.alias("avg_gain"),
        loss.alias("avg_loss"),
        rsi_value.alias("rsi"),
    )


def _compute_wilder_averages(
    values: np.ndarray,
    positions: np.ndarray,
    initial_averages: np.ndarray,
    interval: int,
) -> np.ndarray:
    """Solve ``average[i] = decay[i] * average[i - 1] + values[i] / interval`` for a whole batch.

    The decay is 0 at the start of a series, 1 while the seed mean accumulates, and then constant.
    A prefix scan doubles the lookback on each pass until every row reaches the start of its
    series, so no history is truncated.
    """
    decay = np.select(
        [positions == 0, positions <= interval], [0.0, 1.0], 1 - 1 / interval
    )
    decay = np.append(0.0, decay)[:, None]
    averages = np.vstack([initial_averages, values / interval])
    stride = 1
    while decay.any():
        lagged_averages = np.where(decay[stride:] > 0, averages[:-stride], 0.0)
        averages[stride:] += decay[stride:] * lagged_averages
        decay[stride:] = decay[stride:] * decay[:-stride]
        stride *= 2
    return averages[1:]


def _series_window(by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*by).orderBy("trade_date")
