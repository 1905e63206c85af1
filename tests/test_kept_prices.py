"""Tests for incremental price refreshes and retries of failed batches, using fake vendors."""

from datetime import date, timedelta

import pandas as pd
import pytest

from fridayrank.operators.panel import union_panels
from fridayrank.sources.kept_prices import (
    STORED_PRICES_SCHEMA,
    RefreshPolicy,
    download_increment,
    find_symbols_due_for_review,
    merge_increment,
)
from fridayrank.storage.scratch import materialize
from tests.compare import assert_rows_equal
from tests.made_up import RUN_DATE, at

DAYS = [date(2021, 4, 1) + timedelta(n) for n in range(60)]
LAST_WEEK = RUN_DATE - timedelta(weeks=1)
STORED_PRICES = dict.fromkeys(DAYS[:50], 8.0)
CONSTANT_PRICES = dict.fromkeys(DAYS, 8.0)
VENDOR_PRICES = {
    "steady": CONSTANT_PRICES,
    "corrected": CONSTANT_PRICES | {DAYS[3]: 9.0},
    "split": dict.fromkeys(DAYS[10:], 4.0),
    "withdrawn": {day: 8.0 for day in DAYS if day != DAYS[48]},
    "unseen": CONSTANT_PRICES,
}
PRICES_WITHOUT_RESPONSE = {"gone": STORED_PRICES, "refused": STORED_PRICES}


def cells(prices):
    return [
        (symbol, *date_price)
        for symbol, series in prices.items()
        for date_price in series.items()
    ]


def make_fake_vendor(prices, request_log_path, rejected_symbols):
    def fetch(symbols, start):
        with open(request_log_path, "a") as file:
            print(len(symbols), file=file)
        if rejected_symbols.intersection(symbols):
            raise KeyError("unknown symbol")
        return pd.DataFrame(
            {symbol: prices[symbol] for symbol in symbols if symbol in prices}
        )

    return fetch


@pytest.mark.parametrize(
    ("review_days", "unnoticed"), [(10**9, {"corrected": CONSTANT_PRICES}), (7, {})]
)
def test_incremental_refresh_syncs_stored_prices_with_vendor(
    frame, tmp_path, review_days, unnoticed
):
    initial_prices = dict.fromkeys(
        [*VENDOR_PRICES.keys() - {"unseen"}, *PRICES_WITHOUT_RESPONSE, "not wanted"],
        STORED_PRICES,
    )
    stored_df = frame(
        [(*row, at(LAST_WEEK), LAST_WEEK) for row in cells(initial_prices)],
        STORED_PRICES_SCHEMA,
    )
    symbols_df = frame(
        [(symbol,) for symbol in VENDOR_PRICES | PRICES_WITHOUT_RESPONSE] * 2,
        "yahoo string",
    )
    fetch = make_fake_vendor(
        VENDOR_PRICES | {"not wanted": CONSTANT_PRICES}, tmp_path / "notes", {"refused"}
    )
    increment_df = materialize(
        download_increment(
            symbols_df, stored_df, fetch, RUN_DATE, RefreshPolicy(review_days)
        )
    )

    merged_df = merge_increment(stored_df, increment_df, RUN_DATE).select(
        "yahoo", "trade_date", "adj_close"
    )
    assert_rows_equal(
        merged_df,
        cells(
            VENDOR_PRICES
            | unnoticed
            | PRICES_WITHOUT_RESPONSE
            | {"not wanted": STORED_PRICES}
        ),
    )
    assert_rows_equal(
        increment_df.dropna(subset="error_text").select("yahoo"), [("refused",)]
    )


def test_reviews_are_staggered_and_overdue_symbols_remain_due(frame):
    rows = [(f"S{n}", DAYS[0], 8.0, at(RUN_DATE), RUN_DATE) for n in range(400)]
    stored_df = frame(rows, STORED_PRICES_SCHEMA)
    weekly_due_dfs = (
        find_symbols_due_for_review(stored_df, RUN_DATE + timedelta(weeks=n), 28)
        for n in range(5)
    )
    weeks_due = union_panels(*weekly_due_dfs).toPandas()["yahoo"].value_counts()
    assert len(weeks_due) == 400 and set(weeks_due) == {1, 2, 3, 4}
    assert weeks_due.value_counts().between(70, 130).all()
