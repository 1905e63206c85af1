"""Tests that the feed monitor writes each batch once and computes counts from the stored data."""

from fridayrank.sources.schemas import SCHEMAS
from fridayrank.streaming.prices import FeedMonitorView
from tests.compare import assert_rows_equal
from tests.made_up import TRADING_DAYS, RUN_DATE, at


def test_monitor_does_not_materialize_intermediate_table(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.delattr("fridayrank.storage.scratch.TemporaryFolder")
    view = FeedMonitorView(spark, str(tmp_path))
    log = [
        (str(n), TRADING_DAYS[-1], 1.0 if n else None, at(RUN_DATE, n % 2))
        for n in range(9)
    ]
    for batch in (log[:6] * 2, [], log[3:]):
        view.update(frame(batch, SCHEMAS["prices_raw"]))
    assert_rows_equal(view.read().select("n_rows", "missing_rows"), [(5, 1), (4, 0)])
