from datetime import date

from fridayrank.operators.trends import (
    exclude_search_words,
    label_latest_live,
    filter_uncached_terms,
    filter_recent_weeks,
    add_trend_deviation,
    compute_weekly_deviations,
)
from tests.compare import assert_rows_equal, values
from tests.made_up import RUN_DATE, SUNDAYS

WEEKLY_TRENDS_SCHEMA = "trend_topics string, week_start date, trend int"


def make_weekly_trends_df(frame, **trends_by_topic):
    rows = [
        (topic, SUNDAYS[index], trend)
        for topic, trends in trends_by_topic.items()
        for index, trend in enumerate(trends)
    ]
    return frame(rows, WEEKLY_TRENDS_SCHEMA)


def test_replaces_zeros_with_ones_before_averaging(frame):
    result = add_trend_deviation(make_weekly_trends_df(frame, a=[0] * 12 + [14]))
    assert values(result, "trend_mean", "week_start") == [None] * 12 + [2]
    assert values(result, "deviation", "week_start") == [None] * 12 + [6]


def test_labels_latest_week_live_per_series(frame):
    live_df = label_latest_live(
        make_weekly_trends_df(frame, a=[1, 2], b=[3, 4, 5])
    ).where("data_type = 'live'")
    assert values(live_df, "week_start", "trend_topics") == [SUNDAYS[1], SUNDAYS[2]]


def test_series_with_incomplete_last_week_has_no_live_row(frame):
    result = compute_weekly_deviations(
        make_weekly_trends_df(frame, a=[1, 3, None], zero_mean=[1, -1]), 2
    )
    assert_rows_equal(result, [("a", 20200529, "validation", 0.5)])


def test_excludes_denylisted_words_and_keeps_nulls(frame):
    words = frame(
        [("listed",), ("tabled",), ("Listed",), (None,)], "search_word string"
    )
    denylist = frame([("tabled",)], "search_word string")
    assert_rows_equal(
        exclude_search_words(words, ["listed"], denylist), [("Listed",), (None,)]
    )
    assert exclude_search_words(words, [], denylist).count() == 3


def test_excludes_tickers_cached_under_any_topic(frame):
    schema = "ticker string, trend_topics string"
    terms = frame([("a", "x"), ("b", "y")], schema)
    cache = frame([("a", "y")] * 2, schema)
    assert_rows_equal(filter_uncached_terms(terms, cache), [("b", "y")])


def test_twelve_month_lookback_bounds_are_inclusive(frame):
    days = [date(2020, 6, 7), date(2020, 6, 8), RUN_DATE, date(2021, 6, 9)]
    recent_df = filter_recent_weeks(
        frame([("a", day, 1) for day in days], WEEKLY_TRENDS_SCHEMA), RUN_DATE
    )
    assert values(recent_df, "week_start", "week_start") == days[1:3]
