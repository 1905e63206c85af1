"""The trend signal join includes only rows whose dates have signals."""

from unittest.mock import Mock

from fridayrank.plans import price_model
from tests.compare import assert_rows_equal

KEYS_SCHEMA = "ticker string, friday_date int"
SIGNALS_SCHEMA = f"{KEYS_SCHEMA}, signal double"


def test_dates_without_signals_skip_join(frame, monkeypatch):
    join_spy = Mock(wraps=price_model.join_large)
    monkeypatch.setattr(price_model, "join_large", join_spy)
    unmatched_keys = [("a", 1), ("b", 3), ("a", 4), ("a", 4), ("a", None)]
    keys_df = frame([*unmatched_keys, ("a", 2), ("a", 3)], KEYS_SCHEMA)
    signals_df = frame(
        [("a", 2, 0.1), ("a", 2, 0.3), ("a", 3, 1.0), ("c", 3, 0.9)], SIGNALS_SCHEMA
    )
    expected = [*((*key, 0.5) for key in unmatched_keys), ("a", 2, 0.2), ("a", 3, 1.0)]
    assert_rows_equal(price_model.with_trend_signal(keys_df, signals_df), expected)
    assert join_spy.call_args.args[0].count() == 3


def test_defaults_to_neutral_when_signals_are_empty(frame):
    result = price_model.with_trend_signal(
        frame([("a", 1)], KEYS_SCHEMA), frame([], SIGNALS_SCHEMA)
    )
    assert_rows_equal(result, [("a", 1, 0.5)])
