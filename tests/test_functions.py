from datetime import UTC, date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, col, lit, transform, unix_seconds

from fridayrank.functions import dates, numbers
from fridayrank.functions.csv_text import split_fields, split_lines, unquote
from tests.made_up import INF, NAN


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, frame, configured):
    """Apply a column function to a list of values, with ANSI mode on and off."""

    def apply(column_fn, inputs, dtype):
        df = frame([(value,) for value in inputs], f"x {dtype}")
        return [result for (result,) in df.select(column_fn(col("x"))).collect()]

    with configured({"spark.sql.ansi.enabled": request.param}):
        yield apply


def test_dates_round_trip_through_yyyymmdd(evaluate):
    days = [date(2020, 2, 29), date(2021, 12, 1), None]
    date_ints = [20200229, 20211201, None]
    assert evaluate(dates.to_yyyymmdd, days, "date") == date_ints
    assert evaluate(dates.parse_yyyymmdd, date_ints, "int") == days
    assert evaluate(
        lambda day: dates.format_date(day, "yyyy-MM"), days[:1], "date"
    ) == ["2020-02"]


@pytest.mark.parametrize("number", [20210229, 20211301, 604, -20210604])
def test_parse_yyyymmdd_raises_on_invalid_date(evaluate, number):
    with pytest.raises(PySparkException):
        evaluate(dates.parse_yyyymmdd, [number], "int")


def test_last_and_next_friday_are_inclusive(evaluate):
    days = [date(2021, 6, 3), date(2021, 6, 4), date(2021, 6, 5)]
    assert evaluate(dates.last_friday, days, "date") == [
        date(2021, 5, 28),
        days[1],
        days[1],
    ]
    assert evaluate(dates.next_friday, days, "date") == [
        days[1],
        days[1],
        date(2021, 6, 11),
    ]
    assert evaluate(dates.weekday_index, days, "date") == [3, 4, 5]


def test_weeks_start_on_sunday(evaluate):
    sunday = date(2021, 5, 30)
    assert evaluate(dates.week_to_friday, [sunday], "date") == [date(2021, 6, 4)]
    assert evaluate(dates.last_sunday, [sunday, date(2021, 6, 5)], "date") == [
        sunday,
        sunday,
    ]


def test_date_and_hour_truncation_use_utc(evaluate):
    timestamps = [
        datetime(2021, 6, 4, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 1, tzinfo=UTC),
    ]
    assert evaluate(dates.utc_date, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
    hours = evaluate(
        lambda ts: unix_seconds(dates.truncate_to_utc_hour(ts)), timestamps, "timestamp"
    )
    assert hours == [ts.replace(minute=0).timestamp() for ts in timestamps]


def test_null_nan_and_infinity_are_not_finite(evaluate):
    inputs = [0.0, -1.5, None, NAN, INF, -INF]
    assert evaluate(numbers.is_finite, inputs, "double") == [True] * 2 + [False] * 4
    assert (
        evaluate(numbers.finite_or_null, inputs, "double") == [0.0, -1.5] + [None] * 4
    )


def test_split_gain_loss_propagates_null(evaluate):
    gain_loss_pairs = evaluate(
        lambda x: array(*numbers.split_gain_loss(x)), [2.0, -3.0, 0.0, None], "double"
    )
    assert gain_loss_pairs == [[2, 0], [0, 3], [0, 0], [None, None]]


def test_division_by_zero_is_null(evaluate):
    assert evaluate(lambda x: numbers.safe_ratio(lit(1), x), [4.0, 0.0], "double") == [
        0.25,
        None,
    ]


def test_rounded_score_sign_ignores_floating_point_error(evaluate):
    scores = [0.2, -0.2, 1e-17, None]
    signs = evaluate(
        lambda x: numbers.score_sign(numbers.round_score(x)), scores, "double"
    )
    assert signs == [1, -1, 0, None]


def test_lines_are_split_on_lf_or_crlf_only(evaluate):
    text = "\N{BYTE ORDER MARK}a\r\nb\rc\n\nd"
    assert evaluate(split_lines, [text], "string") == [["a", "b\rc", "", "d"]]


def test_fields_are_split_and_unquoted(evaluate):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        '5" disk, "x" ': ['5" disk', "x "],
        'a,"open,b': None,
        'a,"still open""': None,
        '"' + 'x""' * 100_000 + '",y': ['x"' * 100_000, "y"],
    }
    fields = evaluate(
        lambda line: transform(split_fields(line), unquote), list(cases), "string"
    )
    assert fields == list(cases.values())
