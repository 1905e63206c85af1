from datetime import date, timedelta
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest

from fridayrank.operators.indicators import (
    TRAILING,
    add_lag_features,
    add_price_delta,
    add_rolling_mean,
    rsi,
    add_sma,
    compute_wilder_rsi,
)
from fridayrank.operators.point_in_time import (
    get_prices_as_of_fridays,
    compute_point_in_time_rsi,
)
from fridayrank.sources.schemas import SCHEMAS
from tests.compare import assert_rows_equal, values
from tests.made_up import RUN_DATE, at


@pytest.fixture
def panel(frame):
    """Return a factory for price panels with dates three days apart and rows in reverse order."""

    def make_panel(**prices_by_ticker):
        rows = [
            (ticker, date(2021, 1, 1) + timedelta(3 * index), price)
            for ticker, prices in prices_by_ticker.items()
            for index, price in enumerate(prices)
        ]
        return frame(rows[::-1], "ticker string, trade_date date, price double")

    return make_panel


def get_ordered_values(df, col):
    return values(df, col, "ticker", "trade_date")


def test_rolling_mean_requires_full_window(panel):
    means_df = add_rolling_mean(panel(a=[1, 2, 3, None, 5, 6, 7]), "price", 3)
    assert get_ordered_values(means_df, "price_mean") == [
        None,
        None,
        2,
        None,
        None,
        None,
        6,
    ]


def test_price_delta_is_partitioned_by_ticker(panel):
    deltas_df = add_price_delta(panel(a=[4, 0, 3], b=[-2, 1]))
    assert get_ordered_values(deltas_df, "delta") == [None, -4, 3, None, 3]
    assert get_ordered_values(deltas_df, "day_return") == [None, -1, None, None, None]


@pytest.mark.parametrize(
    ("steps", "expected"),
    [([1, 1], 100), ([-1, -1], 0), ([0, 0], None), ([2, -1], pytest.approx(200 / 3))],
)
def test_rsi_starts_on_row_15(panel, steps, expected):
    prices = list(accumulate(steps * 7, initial=50))
    assert get_ordered_values(rsi(panel(a=prices)), "rsi") == [None] * 14 + [expected]


def test_rsi_is_null_when_window_contains_null_price(panel):
    rsi_df = rsi(panel(a=[1, 2, 3, None, 5, 6, 7]), 2)
    assert get_ordered_values(rsi_df, "rsi") == [None, None, 100, None, None, None, 100]


def test_rsi_is_unaffected_by_outlier_outside_window(panel):
    assert get_ordered_values(rsi(panel(a=[1e17, 0.1, 0.1, 0.1]), 2), "rsi") == [
        None,
        None,
        0,
        None,
    ]


def test_sma_supports_default_and_trailing_modes(panel):
    prices_df = panel(a=[10, 20, 30])
    assert get_ordered_values(add_sma(prices_df), "sma_10") == [7, 7, 7]
    assert get_ordered_values(add_sma(prices_df, 2, TRAILING), "sma_2") == [
        None,
        15,
        25,
    ]
    with pytest.raises(ValueError, match="mode"):
        add_sma(prices_df, mode="centred")


def test_lags_count_rows_not_days(panel):
    lagged_df = add_lag_features(panel(a=[3, 4, 5], b=[6]), ["price"], 2)
    assert get_ordered_values(lagged_df, "price_lag_0") == [3, 4, 5, 6]
    assert get_ordered_values(lagged_df, "price_lag_2") == [None, None, 3, None]


def test_wilder_smoothing_spans_arrow_batches_and_resets_per_ticker(panel, configured):
    rng = np.random.default_rng(1)
    prices_by_ticker = {
        f"t{n:03d}": rng.normal(size=n).cumsum() for n in (1, 14, 15, 16, 300)
    }
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = get_ordered_values(
            compute_wilder_rsi(panel(**prices_by_ticker)), "avg_gain"
        )

    expected = []
    for prices in prices_by_ticker.values():
        gains = np.diff(prices).clip(min=0)
        expected += [None] * min(len(prices), 14)
        if len(gains) >= 14:
            seeded_gains = pd.Series([gains[:14].mean(), *gains[14:]])
            expected += seeded_gains.ewm(alpha=1 / 14, adjust=False).mean().tolist()
    assert actual == pytest.approx(expected)


def test_as_of_prices_forward_fill_latest_close_for_up_to_two_weeks(frame):
    days = [date(2021, 4, 2), date(2021, 5, 20), date(2021, 5, 28)]
    closes = [("a", day, price) for price, day in enumerate(days, 1)]
    prices_df = get_prices_as_of_fridays(
        frame(closes, "yahoo string, trade_date date, price double"), RUN_DATE
    )
    assert_rows_equal(
        prices_df.select("friday_date", "price", "age_days"),
        [
            (20210402, 1, 0),
            (20210409, 1, 7),
            (20210416, 1, 14),
            (20210521, 2, 1),
            (20210528, 3, 0),
            (20210604, 3, 7),
        ],
    )


def test_point_in_time_rsi_lookback_skips_late_arriving_prices(frame):
    friday = date(2021, 6, 4)
    old_prices = [(friday - timedelta(100), 1.0), (friday - timedelta(99), 2.0)]
    log_rows = [("a", day, price, at(day)) for day, price in old_prices]
    log_rows += [
        ("a", friday - timedelta(n), 10.0 + n, at(friday, 48)) for n in range(5)
    ]
    log_rows += [("a", friday, 3.0, at(friday, 47.99))]
    result_df = compute_point_in_time_rsi(
        frame(log_rows, SCHEMAS["prices_raw"]), interval=2
    )
    assert_rows_equal(result_df, [("a", friday, 3.0, 100.0, 0.0)])
