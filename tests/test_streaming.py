"""Each view reaches the same final state regardless of arrival order or stream interruptions."""

from datetime import date
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, pmod, xxhash64

from fridayrank.jobs import JOBS
from fridayrank.plans.sql import build_statement
from fridayrank.sources.csv_files import write_single_csv
from fridayrank.sources.inputs import Inputs
from fridayrank.sources.schemas import SCHEMAS
from fridayrank.storage.files import Files
from fridayrank.streaming.prices import (
    CurrentPricesView,
    FeedMonitorView,
    LatestRsiView,
)
from fridayrank.streaming.runner import process_available_batches, read_stream, start
from fridayrank.streaming.trends import FetchOutagesView, LiveTrendRankingView
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    measure_shuffle_row_counts,
    values,
)
from tests.made_up import TRADING_DAYS, RUN_DATE, SUNDAYS, at, write_table

STREAMED_TABLES = {
    "stream_current_prices": ["prices_raw"],
    "stream_rsi": ["prices_raw"],
    "stream_feed_monitor": ["prices_raw"],
    "stream_live_trend_signal": ["trends_raw"],
    "stream_fetch_outages": ["trend_responses"],
    "stream_era_scores": ["candidate_scores", "targets"],
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_handles_out_of_order_data_and_mid_batch_failure(
    spark, awkward_tables, tmp_path, name
):
    input_dir = tmp_path / "in"
    streamed_tables = STREAMED_TABLES[name]
    for table in awkward_tables.keys() - streamed_tables:
        write_table(input_dir / f"{table}.parquet", table, awkward_tables[table])

    def write_part_and_run(part):
        for table in streamed_tables:
            path = input_dir / f"{table}.parquet" / f"{part}.parquet"
            write_table(path, table, awkward_tables[table][part::3])
        return JOBS[name](spark, str(input_dir), output_dir=str(tmp_path / "out"))

    original_write_text = Files.write_text

    def fail_after_first_commit(files, path, text):
        original_write_text(files, path, text)
        raise OSError("stopped")

    write_part_and_run(0)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Files, "write_text", fail_after_first_commit)
        write_part_and_run(1)
    assert_matches_sql(write_part_and_run(2), build_statement(name), input_dir)


def test_running_stream_picks_up_new_files(spark, tmp_path):
    def write_price_file(price, hour):
        path = tmp_path / "prices_raw.parquet" / f"{hour}.parquet"
        write_table(
            tmp_path / "next",
            "prices_raw",
            [("a", TRADING_DAYS[0], price, at(TRADING_DAYS[0], hour))],
        )
        path.parent.mkdir(exist_ok=True)
        (tmp_path / "next").rename(path)

    output_dir = str(tmp_path / "out")
    view = CurrentPricesView(spark, output_dir)
    write_price_file(1.0, 2)
    stream = read_stream(Inputs(spark, str(tmp_path)), "prices_raw", output_dir)
    query = start(stream, view, output_dir, every="1 second")
    try:
        write_price_file(2.0, 3)
        write_price_file(3.0, 1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(view.read(), "adj_close") == [2]


def test_single_file_is_fully_ingested_in_three_batches(
    spark, awkward_dir, awkward_tables, tmp_path
):
    batch_sizes = []
    stream = read_stream(Inputs(spark, awkward_dir), "targets", str(tmp_path))
    process_available_batches(
        stream,
        Mock(update=lambda batch: batch_sizes.append(batch.count())),
        str(tmp_path),
    )
    assert (len(batch_sizes), sum(batch_sizes)) == (3, len(awkward_tables["targets"]))


def test_batches_respect_byte_limit(spark, awkward_tables, tmp_path):
    for part in range(5):
        path = tmp_path / "targets.parquet" / f"{part}.parquet"
        write_table(path, "targets", awkward_tables["targets"][:10])
    batch_sizes = []
    output_dir = str(tmp_path / "out")
    stream = read_stream(
        Inputs(spark, str(tmp_path)), "targets", output_dir, path.stat().st_size + 1
    )
    process_available_batches(
        stream, Mock(update=lambda batch: batch_sizes.append(batch.count())), output_dir
    )
    assert batch_sizes == [10] * 5


@pytest.mark.parametrize("suffix", ["parquet", "csv"])
def test_ingests_all_rows_when_single_file_grows_between_runs(
    spark, awkward_dir, awkward_tables, tmp_path, suffix
):
    raw_prices = awkward_tables["prices_raw"]
    for run, rows in enumerate(
        (raw_prices[: len(raw_prices) // 2], raw_prices, raw_prices)
    ):
        write_table(tmp_path / "parquet" / "prices_raw.parquet", "prices_raw", rows)
        if suffix == "csv" and run < 2:
            prices_df = Inputs(spark, str(tmp_path / "parquet"))["prices_raw"]
            write_single_csv(prices_df, str(tmp_path / "csv" / "prices_raw.csv"))
        hourly_stats = JOBS["stream_feed_monitor"](
            spark, str(tmp_path / suffix), output_dir=str(tmp_path)
        )
    assert_matches_sql(
        hourly_stats, build_statement("stream_feed_monitor"), awkward_dir
    )
    assert spark.read.parquet(
        f"{tmp_path}/feed_monitor/landing/prices_raw"
    ).count() == len(raw_prices)


def test_restatement_rewrites_one_bucket_and_new_day_rewrites_one_month(
    spark, frame, tmp_path
):
    symbols = [str(n) for n in range(160)]

    def update_and_read_latest_version(view, rows):
        view.update(frame(rows, SCHEMAS["prices_raw"]))
        return spark.read.parquet(view.table.versions.latest())

    history = [
        (symbol, day, 2.0, at(day)) for symbol in symbols for day in TRADING_DAYS
    ]
    update_and_read_latest_version(
        CurrentPricesView(spark, str(tmp_path), buckets=16), history
    )
    view = CurrentPricesView(spark, str(tmp_path), buckets=3)
    restated_df = update_and_read_latest_version(
        view, [("7", day, 1.0, at(RUN_DATE)) for day in TRADING_DAYS]
    )
    assert restated_df.select(pmod(xxhash64("yahoo"), lit(16))).distinct().count() == 1
    assert restated_df.count() < len(history) / 8
    new_day_df = update_and_read_latest_version(
        view, [(symbol, RUN_DATE, 3.0, at(RUN_DATE)) for symbol in symbols]
    )
    assert {day.month for day in values(new_day_df, "trade_date")} == {6}
    expected_counts = [
        (1.0, len(TRADING_DAYS)),
        (2.0, 159 * len(TRADING_DAYS)),
        (3.0, 160),
    ]
    assert_rows_equal(view.read().groupBy("adj_close").count(), expected_counts)


def test_unaffected_prices_are_copied_without_deduplication(
    spark, frame, tmp_path, monkeypatch
):
    view = CurrentPricesView(spark, str(tmp_path), buckets=1)
    history = [
        (str(n), day, 2.0, at(day)) for n in range(20) for day in TRADING_DAYS[:20]
    ]
    view.update(frame(history, SCHEMAS["prices_raw"]))
    reduce_spy = Mock(wraps=view.table._reduce)
    monkeypatch.setattr(view.table, "_reduce", reduce_spy)
    view.update(
        frame([("7", TRADING_DAYS[9], 1.0, at(RUN_DATE))], SCHEMAS["prices_raw"])
    )
    assert reduce_spy.call_args.args[0].count() <= 8 + 1
    assert_rows_equal(view.read().groupBy("adj_close").count(), [(1.0, 1), (2.0, 399)])


def test_past_years_keep_yearly_partitions_when_table_is_reopened(
    spark, frame, tmp_path
):
    days = [
        date(year, month, 15) for year in range(2016, 2022) for month in range(1, 6)
    ]
    view = CurrentPricesView(spark, str(tmp_path), buckets=1, monthly_from=2021)
    view.update(
        frame([("A", day, 2.0, at(day)) for day in days], SCHEMAS["prices_raw"])
    )
    expected_periods = [*range(201600, 202100, 100), *range(202101, 202106)]
    assert view.table.periods() == expected_periods

    reopened_view = CurrentPricesView(spark, str(tmp_path), monthly_from=2022)
    revisions = [("A", day, 1.0, at(RUN_DATE)) for day in (days[0], days[-1])]
    reopened_view.update(frame(revisions, SCHEMAS["prices_raw"]))
    assert reopened_view.table.periods() == expected_periods
    assert spark.read.parquet(reopened_view.table.versions.latest()).count() == 5 + 1
    assert values(reopened_view.read(), "adj_close", "trade_date") == [
        1.0,
        *[2.0] * 28,
        1.0,
    ]


def test_feed_monitor_stores_rows_exactly_once_after_mid_batch_failure(
    spark, frame, tmp_path
):
    view = FeedMonitorView(spark, str(tmp_path))
    raw_prices = [
        (str(n), TRADING_DAYS[-1], 1.0, at(RUN_DATE, n % 3)) for n in range(90)
    ]
    view.update(frame(raw_prices[:80], SCHEMAS["prices_raw"]))
    batch = frame(raw_prices[70:] * 2, SCHEMAS["prices_raw"])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(view.hours, "merge", Mock(side_effect=KeyboardInterrupt))
        view.update(batch)
    view.update(batch)
    assert values(view.read(), "n_rows") == [30] * 3
    files = tmp_path.glob("arrivals/**/part-*")
    assert sum(pq.read_metadata(file).num_rows for file in files) == 90


def test_rejects_incompatible_state_layout(spark, tmp_path):
    (tmp_path / "prices" / "00000000-periods").mkdir(parents=True)
    with pytest.raises(ValueError, match="new output folder"):
        CurrentPricesView(spark, str(tmp_path))


def test_unaffected_symbols_are_filtered_before_shuffle(
    spark, frame, tmp_path, monkeypatch
):
    view = LatestRsiView(spark, str(tmp_path))
    for day in TRADING_DAYS[:2]:
        view.update(
            frame(
                [(str(n), day, 1.0, at(day)) for n in range(50)], SCHEMAS["prices_raw"]
            )
        )
    merged_dfs = []
    monkeypatch.setattr(view.table, "merge", merged_dfs.append)
    view.update(
        frame([("7", TRADING_DAYS[2], 1.0, at(TRADING_DAYS[2]))], SCHEMAS["prices_raw"])
    )
    assert 0 < max(measure_shuffle_row_counts(merged_dfs[0])) <= 3


def test_only_changed_symbols_are_published(spark, frame, tmp_path):
    view = LatestRsiView(spark, str(tmp_path))
    raw_prices = [
        (symbol, day, float(n), at(day))
        for symbol in "ab"
        for n, day in enumerate(TRADING_DAYS[:16])
    ]
    view.update(frame(raw_prices, SCHEMAS["prices_raw"]))
    revisions = [
        ("a", TRADING_DAYS[0], 99.0, at(RUN_DATE)),
        ("b", TRADING_DAYS[1], 15.0, at(RUN_DATE)),
    ]
    view.update(frame(revisions, SCHEMAS["prices_raw"]))
    assert_rows_equal(
        view.read(),
        [("a", TRADING_DAYS[15], 15.0, 100.0), ("b", TRADING_DAYS[15], 15.0, 50.0)],
    )
    assert values(spark.read.parquet(view.table.versions.latest()), "yahoo") == ["b"]


def test_retracted_value_reverts_ranking_to_previous_week(spark, frame, tmp_path):
    terms = frame(
        [("a", "x", "A")], "ticker string, trend_topics string, bloomberg_ticker string"
    )
    view = LiveTrendRankingView(spark, str(tmp_path), terms, RUN_DATE)
    weeks = SUNDAYS[-15:-1]
    view.update(
        frame([("x", week, 5, at(week)) for week in weeks], SCHEMAS["trends_raw"])
    )
    assert_rows_equal(view.read(), [("a", "x", "A", 20210611, 0.0, 1.0)])
    view.update(frame([("x", weeks[-1], None, at(RUN_DATE))], SCHEMAS["trends_raw"]))
    assert_rows_equal(view.read(), [("a", "x", "A", 20210604, 0.0, 1.0)])


def test_late_arriving_failure_merges_two_outages(spark, frame, tmp_path):
    view = FetchOutagesView(spark, str(tmp_path))

    def ingest_failures(*minutes):
        rows = [
            (minute, "x", at(RUN_DATE, minute / 60), None, "busy") for minute in minutes
        ]
        view.update(frame(rows, SCHEMAS["trend_responses"]))
        return values(view.read(), "n_failures", "first_at")

    assert ingest_failures(0, 25, 30, 40) == [1, 2, 1]
    assert ingest_failures(35) == [1, 4]
    assert ingest_failures() == [1, 4]
