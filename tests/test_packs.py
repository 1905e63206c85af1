"""Tests that array-packed prices match row-level prices and shuffle far fewer rows."""

import math
from datetime import UTC, datetime, timedelta
from random import Random

import pytest

from fridayrank.operators import features, logs
from fridayrank.operators.packs import DAYS_PER_PACK, short_rows, unpack
from fridayrank.operators.series import compute_indicator_chunks
from fridayrank.plans import common
from fridayrank.settings import HISTORY_START
from fridayrank.sources.inputs import Inputs
from tests.compare import measure_shuffle_row_counts
from tests.made_up import write_tables

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    rng, log_rows = Random(2), []
    days_by_symbol = {
        "a": 400,
        "A": 129,
        "a ": 128,
        "": 40,
        "é": 1,
        "early": 20,
        "unlisted": 50,
    }
    for symbol, n_days in days_by_symbol.items():
        for day in range(-20, n_days - 20):
            for hour in rng.sample([None, 0, 1, 2], rng.randint(1, 3)):
                price = rng.choice(
                    [None, math.nan, math.inf, -1.0, *map(float, range(30))]
                )
                fetched_at = (
                    None if hour is None else datetime(1969, 1, 1, hour, tzinfo=UTC)
                )
                log_rows += [
                    (symbol, HISTORY_START + timedelta(day), price, fetched_at)
                ] * 2
    log_rows += [(None, HISTORY_START, 1.0, None), ("a", None, 1.0, None)]
    rng.shuffle(log_rows)
    mappings = [("X", "a"), ("Y", "A"), ("Z", "a "), ("W", ""), ("V", "early")]
    mappings += [("X", "A"), ("X", "a"), (None, "")]
    tables = {
        "prices_raw": log_rows,
        "ticker_map": [(order, "x", *pair) for order, pair in enumerate(mappings)],
        "universe": [(ticker,) for ticker in "VWXYZ"],
    }
    return Inputs(spark, write_tables(tmp_path_factory.mktemp("packs"), **tables))


def collect_dtypes_and_rows(df):
    return df.dtypes, sorted(map(repr, df.collect()))


@pytest.mark.parametrize("size", [50, 100_000])
def test_packed_current_prices_match_row_level_prices(
    inputs, many_partitions, configured, monkeypatch, size
):
    monkeypatch.setattr(logs, "LOG_ROWS_PER_STEP", size)
    monkeypatch.setattr(logs, "LOG_ROWS_PER_BUCKET", 20 * size)
    log_df = inputs["prices_raw"].repartition(3)
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "30"}):
        packed_df = logs.current_prices(log_df, packed=True)
        assert collect_dtypes_and_rows(unpack(packed_df)) == collect_dtypes_and_rows(
            logs.current_prices(log_df).drop("fetched_at")
        )
        assert max(len(row.trade_date) for row in packed_df.collect()) == DAYS_PER_PACK


def test_packed_snapshot_applies_same_start_date(inputs):
    unpacked_df = unpack(common.load_price_snapshot(inputs, packed=True))
    assert collect_dtypes_and_rows(unpacked_df) == collect_dtypes_and_rows(
        common.load_price_snapshot(inputs)
    )


@pytest.mark.parametrize("max_symbols", [1, 100])
def test_packed_prices_produce_same_feature_panel(inputs, monkeypatch, max_symbols):
    monkeypatch.setattr(features, "MAX_SYMBOLS_PER_TICKER", max_symbols)
    expected_df = features.build_price_features(
        common.load_price_snapshot(inputs), inputs.ticker_map
    )
    assert collect_dtypes_and_rows(
        common.load_feature_panel(inputs)
    ) == collect_dtypes_and_rows(expected_df)


def test_prices_stay_packed_across_shuffles(inputs, many_partitions):
    chunks_df = compute_indicator_chunks(
        common.load_price_snapshot(inputs, packed=True).dropna()
    )
    assert max(measure_shuffle_row_counts(chunks_df)) < 20


def test_arrow_batch_limit_is_restored_after_exception(spark):
    original_limit = spark.conf.get(BATCH_BYTES_CONF)
    with pytest.raises(OSError), short_rows(spark):
        assert spark.conf.get(BATCH_BYTES_CONF) != original_limit
        raise OSError
    assert spark.conf.get(BATCH_BYTES_CONF) == original_limit
