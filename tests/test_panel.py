from datetime import date

import pytest
from pyspark.errors import PySparkException

from fridayrank.operators import panel
from fridayrank.operators.labels import filter_large_eras, build_training_set
from fridayrank.operators.submission import (
    blend_submissions,
    fill_live_defaults,
    price_signal,
    project_submission,
    union_validation_live,
)
from fridayrank.sources.schemas import SCHEMAS
from fridayrank.sources.sinks import SUBMISSION_SCHEMA
from tests.compare import assert_rows_equal, values
from tests.made_up import INF, NAN, RUN_DATE

THURSDAY = date(2021, 6, 3)
FRIDAY = date(2021, 6, 4)
SATURDAY = date(2021, 6, 5)


@pytest.fixture
def prices(frame):
    rows = [
        (SATURDAY, "a", 1.0),
        (FRIDAY, "b", 2.0),
        (FRIDAY, "a", 3.0),
        (THURSDAY, "A", 4.0),
    ]
    return frame(rows, "trade_date date, ticker string, price double")


def get_sorted_prices(df):
    return values(df, "price", "price")


def test_normalize_panel_standardizes_schema_and_converts_nan_to_null(frame):
    feed_df = frame(
        [("2021-06-04", 7, 1.5), ("2021-06-04", 8, NAN)], "d string, id int, px float"
    )
    normalized_df = panel.normalize_panel(feed_df, "d", "id", "px")
    assert_rows_equal(normalized_df, [(FRIDAY, "7", 1.5), (FRIDAY, "8", None)])


def test_filters_by_date_and_ticker(prices):
    assert get_sorted_prices(panel.filter_history(prices, FRIDAY)) == [1, 2, 3]
    assert get_sorted_prices(panel.filter_history(prices, THURSDAY, FRIDAY)) == [
        2,
        3,
        4,
    ]
    assert get_sorted_prices(panel.filter_fridays(prices)) == [2, 3]
    assert get_sorted_prices(panel.filter_dates(prices, THURSDAY, RUN_DATE)) == [4]
    assert get_sorted_prices(panel.filter_ticker(prices, "a")) == [1, 3]


def test_sorts_panel_and_selects_first_and_last_n(prices):
    assert [row.price for row in panel.sort_panel(prices).collect()] == [4, 3, 2, 1]
    assert values(
        panel.select_first_n(prices, ["trade_date", "ticker"], 2), "price", "place"
    ) == [4, 3]
    assert get_sorted_prices(
        panel.select_last_n(prices, ["trade_date"], 1, by=["ticker"])
    ) == [1, 2, 4]


def test_row_numbers_are_contiguous_when_n_exceeds_row_count(prices, many_partitions):
    last_n_df = panel.select_last_n(prices, ["price"], 9)
    assert values(last_n_df, "place", "price") == [4, 3, 2, 1]


def test_drops_rows_with_null_or_non_finite_values(frame):
    df = frame(
        [("a", 1.0), (None, 2.0), ("c", NAN), ("d", INF), ("e", None)],
        "s string, x float",
    )
    assert_rows_equal(panel.drop_incomplete(df), [("a", 1.0)])
    assert_rows_equal(panel.drop_incomplete(df, ["x"]), [("a", 1.0), (None, 2.0)])


def test_selects_feature_columns_by_name(frame):
    df = frame([], "ticker string, rsi double, rsi_lag_1 float, rsi_diff_1 float")
    assert panel.select_features(df).columns == ["rsi_lag_1", "rsi_diff_1"]


def test_keeps_only_eras_with_more_than_200_rows(frame):
    df = frame([(THURSDAY,)] * 200 + [(FRIDAY,)] * 201, "trade_date date")
    assert_rows_equal(filter_large_eras(df), [(FRIDAY,)] * 201)


def test_invalid_label_date_raises_even_if_row_would_be_dropped(frame, prices):
    with pytest.raises(PySparkException):
        build_training_set(
            prices, frame([("z", 20210231, None, None)], SCHEMAS["targets"])
        )


def test_live_rows_get_default_date_and_data_type(frame):
    validation_df = frame([("a", 20210528, "validation", 0.1)], SUBMISSION_SCHEMA)
    combined_df = union_validation_live(
        validation_df, frame([(0.2, "a")], "signal double, ticker string")
    )
    submission_df = project_submission(
        fill_live_defaults(combined_df, RUN_DATE), "listing"
    )
    assert submission_df.columns == ["listing", "friday_date", "data_type", "signal"]
    assert_rows_equal(
        submission_df,
        [("a", 20210528, "validation", 0.1), ("a", 20210604, "live", 0.2)],
    )


def test_tied_predictions_rank_by_ticker_then_validation_before_live(frame):
    keys = [("a", "validation"), ("a", "live"), ("b", "validation"), ("b", "live")]
    rows = [(ticker, 1, split, 0.5) for ticker, split in [("c", "train"), *keys[::-1]]]
    predictions_df = frame(rows, SUBMISSION_SCHEMA).withColumnRenamed(
        "signal", "prediction"
    )
    expected = [
        (ticker, 1, split, rank / 4) for rank, (ticker, split) in enumerate(keys, 1)
    ]
    assert_rows_equal(price_signal(predictions_df), expected)


def test_blend_uses_available_signals_per_ticker(frame):
    price_rows = [("a", 1, "validation", 0.1), ("b", 1, "validation", 0.15)]
    trend_rows = [
        ("a", 1, "live", 0.1),
        ("a", 1, "validation", 0.3),
        ("c", 1, "validation", 0.12),
    ]
    blend_df = blend_submissions(
        frame(price_rows, SUBMISSION_SCHEMA), frame(trend_rows, SUBMISSION_SCHEMA)
    )
    assert_rows_equal(
        blend_df,
        [
            ("c", 1, "validation", None, 0.12, 1 / 3),
            ("a", 1, "live", 0.1, 0.2, 2 / 3),
            ("b", 1, "validation", 0.15, None, 1.0),
        ],
    )
