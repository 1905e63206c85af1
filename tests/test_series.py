"""The panel built from series chunks is bit-identical to the one built by row-wise operators."""

from datetime import date, timedelta
from random import Random

import pyarrow as pa
import pytest

from fridayrank.operators import series
from fridayrank.operators.features import (
    build_friday_features,
    select_model_inputs,
    build_price_features,
    deduplicate_ticker_prices,
)
from fridayrank.operators.indicators import (
    TRAILING,
    WHOLE_HISTORY,
    add_lag_features,
    rsi,
    add_sma,
)
from fridayrank.operators.quantiles import add_quantile_buckets
from fridayrank.settings import INDICATORS
from fridayrank.sources.schemas import SCHEMAS
from fridayrank.sources.sinks import SNAPSHOT_SCHEMA


@pytest.fixture(scope="module")
def snapshot(frame):
    rng, rows = Random(1), []
    edge_case_prices = {
        "gaps": [None, *range(40)],
        "huge": [1.5e308, -1.5e308, 0.1],
        "flat": [0.0],
    }
    for ticker in (*edge_case_prices, 1, 9, 15, 127, 128, 129, 131, 300, None):
        days = rng.sample(range(320), ticker if isinstance(ticker, int) else 200)
        for day in days + days[:20]:
            price = rng.choice(edge_case_prices.get(ticker, [rng.uniform(-1, 99)]))
            rows.append(
                (date(1969, 9, 1) + timedelta(day), ticker and str(ticker), price)
            )
    return frame([*rows, (date(1970, 1, 2), "unpriced", None)], SNAPSHOT_SCHEMA)


@pytest.fixture(scope="module")
def no_map(frame):
    return frame([], SCHEMAS["ticker_map"])


def collect_dtypes_and_rows(df):
    return df.dtypes, sorted(map(repr, df.collect()))


@pytest.mark.parametrize("mode", [WHOLE_HISTORY, TRAILING])
def test_chunked_features_match_window_features(snapshot, no_map, mode):
    indicators = rsi(add_sma(deduplicate_ticker_prices(snapshot, no_map), mode=mode))
    daily_df = indicators.select("ticker", "trade_date", "price", *INDICATORS)
    quintile_cols = [f"{name}_quintile" for name in INDICATORS]
    panel = add_lag_features(add_quantile_buckets(daily_df, INDICATORS), quintile_cols)
    assert collect_dtypes_and_rows(
        build_price_features(snapshot, no_map, mode)
    ) == collect_dtypes_and_rows(panel)
    assert collect_dtypes_and_rows(
        build_friday_features(snapshot, no_map, mode)
    ) == collect_dtypes_and_rows(select_model_inputs(panel))


def test_lag_features_add_no_extra_shuffle(snapshot, no_map):
    panel = build_price_features(snapshot, no_map, TRAILING)
    assert "Exchange" not in panel._jdf.queryExecution().executedPlan().toString()


def test_rebatching_does_not_split_tickers(monkeypatch):
    monkeypatch.setattr(series, "DAYS_PER_STEP", 4)
    batches = pa.table({"_hash": [1] * 7 + [2, 3, 3, 3, 3, 4]}).to_batches(3)
    batch_hashes = [
        batch["_hash"].to_pylist() for batch in series._rebatch_by_ticker(iter(batches))
    ]
    assert batch_hashes == [[1] * 7 + [2], [3] * 4, [4]]
