"""Tests for the download jobs, using fake services that record each call in a file."""

import time
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise
from urllib.parse import urlparse

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, greatest, lit, spark_partition_id
from fridayrank.plans.submissions import trend_submission_after_restart
from fridayrank.plans.trend_ingest import download_trends, make_live_client
from fridayrank.sources.answer_log import ResponseLog, ask_in_portions
from fridayrank.sources.search_service import (
    RESPONSE_SCHEMA,
    RateLimit,
    classify_fetch_outcomes,
    explode_fetched_series,
    ingest_trends,
)
from fridayrank.storage.scratch import materialize
from fridayrank.storage.table import Table
from tests.compare import assert_rows_equal, values
from tests.made_up import RUN_DATE, write_tables

WEEK = date(2021, 6, 6)
TERMS_SCHEMA = "ticker string, trend_topics string"
NO_PAUSE_THROTTLE = RateLimit(pause=0)


@pytest.fixture
def calls(tmp_path):
    """Return functions to record a call from a Spark task and to read and clear the call log."""
    path = tmp_path / "calls.txt"
    path.touch()

    def record_call(entry):
        with open(path, "a") as file:
            print(entry, file=file)
        return path.read_text().splitlines().count(str(entry))

    def drain_calls():
        entries = path.read_text().splitlines()
        path.write_text("")
        return entries

    return record_call, drain_calls


@pytest.fixture
def input_dir(tmp_path):
    return write_tables(
        tmp_path / "in",
        universe=[(ticker.upper(),) for ticker in "abcdefg"],
        ticker_map=[
            (i, ticker, ticker.upper(), ticker) for i, ticker in enumerate("abcdefgh")
        ],
        trend_search_list=[("a", None, "up"), ("b", None, "up"), ("c", None, "down")],
    )


def test_makes_up_to_five_attempts_and_sleeps_before_each(frame, calls):
    record_call, drain_calls = calls

    def fetch(topic, start, end):
        assert (start, end) == (date(2020, 6, 8), RUN_DATE)
        attempt = record_call(topic)
        if attempt <= {"flaky": 4, "down": 5}.get(topic, 0):
            raise ConnectionError(f"attempt {attempt}")
        return {"quiet": None, "garbled": [("soon", "high")]}.get(topic, [(WEEK, 7)])

    terms = frame(
        [("t", topic) for topic in ("flaky", "down", "quiet", "garbled")], TERMS_SCHEMA
    )
    responses = materialize(
        ingest_trends(terms, fetch, RUN_DATE, RateLimit(sleep=record_call))
    )
    outcomes = classify_fetch_outcomes(terms, responses)
    assert_rows_equal(
        outcomes.drop("ticker", "last_error"),
        [
            ("flaky", "fetched", 5, 1),
            ("down", "exhausted", 5, 0),
            ("quiet", "empty", 1, 0),
            ("garbled", "exhausted", 5, 0),
        ],
    )
    assert (
        outcomes.where("trend_topics = 'flaky'")
        .first()
        .last_error.endswith("attempt 4")
    )
    assert Counter(drain_calls()) == {
        "flaky": 5,
        "down": 5,
        "quiet": 1,
        "garbled": 5,
        "2.0": 16,
    }


def test_respects_concurrency_limit(frame, calls):
    record_call, drain_calls = calls

    def fetch(topic, start, end):
        record_call(TaskContext.get().partitionId())

    terms = frame([("t", f"topic {n}") for n in range(50)], TERMS_SCHEMA)
    materialize(
        ingest_trends(terms, fetch, RUN_DATE, RateLimit(concurrency=3, pause=0))
    )
    assert set(drain_calls()) == {"0", "1", "2"}


def test_rerun_fetches_only_missing_topics(spark, input_dir, calls, tmp_path):
    record_call, drain_calls = calls

    def fetch(topic, start, end):
        record_call(topic)
        if topic == "down":
            raise ConnectionError("refused")
        return [(WEEK, 7), (WEEK, 9), (None, 1)]

    for expected_calls in ({"up": 1, "down": 5}, {"down": 5}):
        series = download_trends(
            spark,
            input_dir,
            fetch,
            output_dir=str(tmp_path),
            throttle=NO_PAUSE_THROTTLE,
        )
        fetched = [(ticker, "up", WEEK, 9, "fetched", 1, None) for ticker in "ab"]
        assert_rows_equal(
            series, [*fetched, ("c", "down", None, None, "exhausted", 5, "refused")]
        )
        assert Counter(drain_calls()) == expected_calls
        exhausted = Table(spark, f"{tmp_path}/exhausted_terms/{RUN_DATE}").read()
        assert_rows_equal(exhausted, [("c", "down", 5, "refused")])


def test_interrupted_run_preserves_saved_batches(frame, calls, tmp_path):
    record_call, drain_calls = calls
    terms = frame(
        [(f"t{n}", f"{n} {suffix}") for n in range(10) for suffix in "xy"], TERMS_SCHEMA
    )
    batches = []

    def fetch_batch(batch):
        batches.append(batch)
        if len(batches) == 2:
            raise KeyboardInterrupt
        return ingest_trends(
            batch,
            lambda topic, *_: [(WEEK, record_call(topic))],
            RUN_DATE,
            NO_PAUSE_THROTTLE,
        )

    with pytest.raises(KeyboardInterrupt):
        ask_in_portions(fetch_batch, str(tmp_path / "answers"), 10, terms)
    first_run_calls = drain_calls()
    responses = ask_in_portions(fetch_batch, str(tmp_path / "answers"), 10, terms)
    assert 0 < len(first_run_calls) < 20
    assert sorted(first_run_calls + drain_calls()) == sorted(
        row.trend_topics for row in terms.collect()
    )
    assert explode_fetched_series(terms, responses).count() == 20


def answered_at_once(topics, succeeded=True):
    response = {
        "attempts": 1,
        "succeeded": succeeded,
        "points": None,
        "last_error": None,
    }
    columns = [
        lit(x).cast(RESPONSE_SCHEMA[key].dataType).alias(key)
        for key, x in response.items()
    ]
    return topics.select("trend_topics", *columns)


def test_each_batch_is_read_and_written_once(spark, tmp_path):
    terms = spark.range(800).select(
        (col("id") % 400).cast("string").alias("trend_topics")
    )
    files_read = []

    def fetch_batch(batch):
        files_read.extend(urlparse(file).path for file in batch.inputFiles())
        return answered_at_once(batch)

    assert ask_in_portions(fetch_batch, str(tmp_path), 10, terms).count() == 400
    assert len(files_read) == len(set(files_read)) == 40
    for files in (files_read, tmp_path.rglob("*.parquet")):
        assert sum(pq.read_metadata(file).num_rows for file in files) == 400


def test_rerun_appends_only_failed_or_unsaved_topics(spark, frame, tmp_path):
    terms = frame([("t", str(n)) for n in range(20)], TERMS_SCHEMA)
    should_succeed = col("trend_topics") != "7"
    first_responses = ask_in_portions(
        lambda batch: answered_at_once(batch, should_succeed).repartition(2),
        str(tmp_path),
        50,
        terms,
    )
    assert values(first_responses.where("NOT succeeded"), "trend_topics") == ["7"]
    # Simulate a partial commit by deleting one of the batch's two files.
    lost_file = min(tmp_path.rglob("*.parquet"))
    missing_topics = {
        "7",
        *pq.ParquetFile(lost_file).read()["trend_topics"].to_pylist(),
    }
    lost_file.unlink()

    for fetch_batch in (answered_at_once, pytest.fail):
        responses = ask_in_portions(fetch_batch, str(tmp_path), 50, terms)
        assert_rows_equal(responses.groupBy("succeeded").count(), [(True, 20)])
    refetched = ResponseLog(spark, str(tmp_path)).read().where("run > 0")
    assert sorted(values(refetched, "trend_topics")) == sorted(missing_topics)


def test_resumed_download_completes_partially_fetched_ticker(spark, calls, tmp_path):
    record_call, drain_calls = calls
    topics = [f"topic {n}" for n in range(9)]
    input_dir = write_tables(
        tmp_path / "in",
        ticker_map=[(1, "a", "A", "a")],
        trend_search_list=[("a", None, topic) for topic in topics],
    )

    def fetch(topic, start, end):
        return [(WEEK, record_call(topic))]

    def interrupt_download(n_saved, n_batches):
        if n_saved < n_batches:
            raise TimeoutError

    options = {
        "output_dir": str(tmp_path),
        "throttle": NO_PAUSE_THROTTLE,
        "topics_per_save": 5,
    }
    with pytest.raises(TimeoutError):
        download_trends(spark, input_dir, fetch, on_saved=interrupt_download, **options)
    first_run_calls = drain_calls()
    series = download_trends(spark, input_dir, fetch, **options)
    assert 0 < len(first_run_calls) < 9
    assert (
        values(series, "trend_topics", "trend_topics")
        == sorted(first_run_calls + drain_calls())
        == topics
    )


def test_rate_limit_is_enforced_across_batches(frame, calls, tmp_path):
    record_call, drain_calls = calls
    rate_limit = RateLimit(concurrency=1, pause=0.05)
    client = make_live_client(
        lambda *_: [(WEEK, record_call(time.time()))],
        str(tmp_path),
        RUN_DATE,
        rate_limit,
        4,
    )
    assert client(frame([("t", str(n)) for n in range(8)], TERMS_SCHEMA)).count() == 8
    assert (
        min(later - earlier for earlier, later in pairwise(map(float, drain_calls())))
        >= 0.05
    )


def test_batches_contain_consecutive_topics(spark, frame, tmp_path):
    topics = [f"{n:02d}" for n in range(11)]
    client = make_live_client(
        lambda *_: [(WEEK, 1)], str(tmp_path), RUN_DATE, NO_PAUSE_THROTTLE, 4
    )
    assert client(frame([("t", topic) for topic in topics], TERMS_SCHEMA)).count() == 11
    saved_responses = spark.read.parquet(f"{tmp_path}/trend_answers/{RUN_DATE}")
    assert values(saved_responses, "portion", "trend_topics") == [
        n // 4 for n in range(11)
    ]


def test_rate_limit_rejects_zero_attempts():
    with pytest.raises(ValueError, match="attempts"):
        RateLimit(attempts=0)


@pytest.mark.parametrize("topics_per_save", [2, 1000])
def test_shared_topics_are_deduplicated_regardless_of_batch_size(
    spark, calls, tmp_path, topics_per_save
):
    record_call, drain_calls = calls

    def fetch(topic, start, end):
        attempt = record_call(topic)
        if topic == "down":
            raise ConnectionError("refused")
        return [(WEEK, attempt)]

    terms = [
        (ticker, topic) for ticker in "abcdef" for topic in (ticker, "shared", "down")
    ]
    input_dir = write_tables(
        tmp_path / "in",
        ticker_map=[
            (i, ticker, ticker.upper(), ticker) for i, ticker in enumerate("abcdef")
        ],
        trend_search_list=[(ticker, None, topic) for ticker, topic in terms],
    )
    series = download_trends(
        spark,
        input_dir,
        fetch,
        throttle=NO_PAUSE_THROTTLE,
        topics_per_save=topics_per_save,
    )
    expected = [
        (ticker, topic, None if topic == "down" else 1) for ticker, topic in terms
    ]
    assert_rows_equal(series.select("ticker", "trend_topics", "trend"), expected)
    assert Counter(drain_calls()) == dict.fromkeys("abcdef", 1) | {
        "shared": 1,
        "down": 5,
    }


def test_live_restart_skips_cached_tickers(spark, calls, tmp_path):
    record_call, drain_calls = calls
    weeks = [WEEK - timedelta(weeks=n) for n in range(13)]

    def fetch(topic, start, end):
        record_call(topic)
        return [(week, 50 if week == WEEK else 10) for week in weeks]

    input_dir = write_tables(
        tmp_path / "in",
        ticker_map=[(1, "a", "A", "a"), (2, "b", "B", "b")],
        trend_search_list=[
            ("a", None, "cached"),
            ("a", None, "second"),
            ("b", None, "fresh"),
        ],
        trend_cache=[(RUN_DATE, "a", "cached", week, 10) for week in weeks],
    )
    ranked = trend_submission_after_restart(
        spark, input_dir, trend_source=fetch, throttle=NO_PAUSE_THROTTLE
    )
    assert_rows_equal(
        ranked, [("A", 20210611, "live", 0.5), ("B", 20210611, "live", 1.0)]
    )
    assert drain_calls() == ["fresh"]


def test_skewed_topic_series_are_balanced_across_partitions(
    spark, frame, many_partitions
):
    topic = greatest("id", lit(1000)).cast("string").alias("trend_topics")
    terms = spark.range(2000).select(col("id").cast("string").alias("ticker"), topic)
    points = [(WEEK - timedelta(weeks=n), n) for n in range(20)]
    responses = frame(
        [(str(n), 1, True, points, None) for n in range(1000, 2000)], RESPONSE_SCHEMA
    )
    partition_sizes = values(
        explode_fetched_series(terms, responses).groupBy(spark_partition_id()).count(),
        "count",
    )
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 1.6 * 40_000 / 8
