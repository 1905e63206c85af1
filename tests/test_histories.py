"""Tests for restatement detection, price repair and search interest stitching on synthetic logs."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql.functions import col, lit, timestamp_millis

from fridayrank.operators.indicators import BY_SYMBOL, rsi
from fridayrank.operators.logs import PRICE_KEY, current_prices, with_previous_row
from fridayrank.operators.restatements import repair_prices, detect_restatements
from fridayrank.operators.stitching import (
    compute_response_overlaps,
    union_stored_and_fetched_weeks,
)
from fridayrank.plans.histories import price_history_repair, trend_history_stitch
from fridayrank.sources.schemas import SCHEMAS
from fridayrank.storage.table import Table
from tests.compare import assert_rows_equal, measure_shuffle_row_counts, values
from tests.made_up import TRADING_DAYS, INF, NAN, RUN_DATE, SUNDAYS, at, write_tables


def download(symbol, hour, prices, first_day=0):
    days = TRADING_DAYS[first_day : first_day + len(prices)]
    return [
        (symbol, *point, at(RUN_DATE, hour)) for point in zip(days, prices, strict=True)
    ]


@pytest.fixture(scope="module")
def log(frame):
    return lambda *downloads: frame(sum(downloads, []), SCHEMAS["prices_raw"])


def test_restatement_requires_five_prices_changed_by_same_factor(log):
    cases = {
        "halved": [4.0] * 5,
        "four only": [4.0] * 4 + [None],
        "unchanged": [8.0] * 9,
        "barely moved": [8.004] * 9,
        "one correction": [8.0] * 8 + [4.0],
        "with strays": [1.0, 4.0, 4.002, 4.0, 4.0, 4.0, 4.1, NAN, -4.0],
        "lower middle": [2.0] * 5 + [16.0] * 5,
    }
    downloads = [
        download(symbol, 0, [8.0] * 10) + download(symbol, 1, revised)
        for symbol, revised in cases.items()
    ]
    assert_rows_equal(
        detect_restatements(log(*downloads, *downloads)).drop("fetched_at"),
        [
            ("halved", 0.5, 5, 5, TRADING_DAYS[0], TRADING_DAYS[4]),
            ("with strays", 0.5, 7, 5, TRADING_DAYS[1], TRADING_DAYS[5]),
            ("lower middle", 0.25, 10, 5, TRADING_DAYS[0], TRADING_DAYS[4]),
        ],
    )


def test_price_ratio_skips_invalid_prices_and_tolerates_overflow(log):
    restatements = detect_restatements(
        log(
            *(
                download("a", n / 3600, [p] * 5)
                for n, p in enumerate([8.0, 0.0, INF, 4.0, 12.0])
            ),
            *(
                download("b", n, [price] * 5)
                for n, price in enumerate([1e300, 1e-300, 1e300])
            ),
        )
    )
    assert values(restatements, "factor", "fetched_at") == [0.5, 3.0]


def test_stale_prices_are_rescaled_by_all_applicable_later_restatements(log):
    price_log = log(
        download("a", 0, [40.0] * 9),
        download("a", 1, [20.0] * 6, first_day=1),
        download("a", 2, [5.0] * 5, first_day=2),
    )
    repaired = repair_prices(current_prices(price_log), detect_restatements(price_log))
    assert values(repaired, "verdict", "trade_date") == ["rescaled"] * 2 + ["ok"] * 7
    assert values(repaired, "clean_price", "trade_date") == [5.0] * 7 + [40.0] * 2


def test_invalid_prices_are_quarantined_and_forward_filled(spark, tmp_path):
    prices = [0.0, 200.0, 2.0, 3.0, -1.0, 0.02, 2.0, None, 20.0, 2.0]
    input_dir = write_tables(tmp_path / "in", prices_raw=download("a", 0, prices) * 2)
    for _ in range(2):
        repaired = price_history_repair(spark, input_dir, output_dir=str(tmp_path))
        assert values(repaired, "clean_price", "trade_date") == [
            None,
            None,
            2,
            3,
            3,
            3,
            2,
            20,
            2,
        ]
        clean_prices = Table(spark, f"{tmp_path}/clean_prices").read()
        assert values(clean_prices, "price", "trade_date") == [2, 3, 3, 3, 2, 20, 2]
        assert_rows_equal(
            Table(spark, f"{tmp_path}/price_quarantine").read().drop(*PRICE_KEY),
            [
                *[(price, None, "nonpositive") for price in (0.0, -1.0)],
                *[(price, 2.0, "spike") for price in (200.0, 0.02)],
            ],
        )
    assert values(rsi(clean_prices, 6, by=BY_SYMBOL), "rsi", "trade_date")[-1] == 50


def test_previous_row_lookup_reduces_hot_key_to_one_row_per_minute(
    spark, many_partitions
):
    polls = spark.range(0, 24_000, 1, 8).select(
        lit("hot").alias("yahoo"),
        timestamp_millis(col("id") % 12_000 * 100).alias("fetched_at"),
        (col("id") % 12_000).alias("poll"),
    )
    lagged = with_previous_row(polls, ["yahoo"]).select("poll", "previous.poll")
    assert_rows_equal(lagged, [(n, n - 1 if n else None) for n in range(12_000)])
    assert min(measure_shuffle_row_counts(lagged)) == 20


def stitch_reference_history(stored, responses):
    """Rescale the history and upsert each response in turn; return it with the unanchored response IDs."""
    history, unanchored_ids = {
        week: (trend, 1.0, None) for week, trend in stored.items()
    }, []
    for response_id, response in responses:
        overlap = [
            w
            for w, trend in response.items()
            if trend > 0 and history.get(w, [0])[0] > 0
        ]
        if history and response and not overlap:
            unanchored_ids.append(response_id)
        sums = [sum(response[w] for w in overlap), sum(history[w][0] for w in overlap)]
        factor = sums[0] / sums[1] if overlap else 1
        history = {
            w: (x * factor, scale * factor, source_id)
            for w, (x, scale, source_id) in history.items()
        }
        history |= {week: (trend, 1.0, response_id) for week, trend in response.items()}
    return history, unanchored_ids


def test_stitching_matches_reference_implementation(
    spark, tmp_path, many_partitions, configured
):
    rng = Random(3)
    log = []
    response_rows = []
    expected = []
    unanchored_ids = []

    def make_weekly_series():
        start = rng.randrange(20)
        weeks = SUNDAYS[start : start + rng.randrange(9)]
        return {week: rng.choice([0, -1, *range(40, 50)]) for week in weeks}

    for topic in map(str, range(40)):
        stored = make_weekly_series()
        id_offsets = rng.sample(range(1000), 300 if topic == "0" else rng.randrange(5))
        responses = [
            (1000 * int(topic) + offset, make_weekly_series()) for offset in id_offsets
        ]
        log += [(topic, week, trend, at(week, 1)) for week, trend in stored.items()] * 2
        log += [
            (topic, w, x, at(w, hour))
            for w in stored
            for x, hour in ((99, 0), (None, 2))
        ]
        for index, (response_id, response) in enumerate(responses):
            points = [
                *response.items(),
                *((week, trend - 1) for week, trend in response.items()),
            ]
            points += [None, (None, 7), (SUNDAYS[0], None)]
            fetched_at = at(SUNDAYS[0]) + timedelta(seconds=7 * index)
            response_rows += [(response_id, topic, fetched_at, points, None)] * 2
            response_rows += [
                (-1 - response_id, topic, fetched_at, [(SUNDAYS[1], 1)], "busy")
            ]
        history, topic_unanchored_ids = stitch_reference_history(stored, responses)
        expected += [
            (topic, week, float(x), *rest) for week, (x, *rest) in history.items()
        ]
        unanchored_ids += topic_unanchored_ids

    input_dir = write_tables(
        tmp_path / "in", trends_raw=log, trend_responses=response_rows
    )
    for _ in range(2):
        with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
            stitched = trend_history_stitch(spark, input_dir, output_dir=str(tmp_path))
        assert_rows_equal(stitched, expected)
    assert_rows_equal(Table(spark, f"{tmp_path}/trend_history").read(), expected)
    unanchored_responses = Table(spark, f"{tmp_path}/unanchored_answers").read()
    assert (
        values(unanchored_responses, "response_id", "response_id")
        == sorted(unanchored_ids)
        != []
    )


def test_overlaps_are_aggregated_to_one_row_per_response(frame):
    points = [(week, 5) for week in SUNDAYS]
    responses = [(n, "hot", at(RUN_DATE, n / 100), points, None) for n in range(200)]
    weeks = union_stored_and_fetched_weeks(
        frame([], SCHEMAS["trends_raw"]), frame(responses, SCHEMAS["trend_responses"])
    )
    assert compute_response_overlaps(weeks).count() == 200


def test_restatement_detection_does_not_shuffle_daily_closes(log):
    daily_closes = [
        (str(n), day, 8.0, at(day)) for n in range(40) for day in TRADING_DAYS[:5]
    ]
    restated_closes = [
        ("7", day, 4.0, at(TRADING_DAYS[4], 23)) for day in TRADING_DAYS[:5]
    ]
    restatements = detect_restatements(log(daily_closes, restated_closes))
    assert_rows_equal(
        restatements.select("yahoo", "factor", "n_agreeing"), [("7", 0.5, 5)]
    )
    assert max(measure_shuffle_row_counts(restatements)) <= 10
