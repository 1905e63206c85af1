"""Compute the trend signal from the relative deviation of search interest from its rolling mean.

A *term* is a (short ticker, topic) pair. Each term has one weekly series.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    count,
    count_if,
    desc,
    explode,
    lead,
    lit,
    map_from_arrays,
    row_number,
    when,
)

from fridayrank.functions.dates import last_sunday, to_yyyymmdd, week_to_friday
from fridayrank.functions.numbers import safe_ratio
from fridayrank.operators.indicators import add_rolling_mean
from fridayrank.operators.joins import join_skewed, join_salted
from fridayrank.operators.panel import drop_incomplete, filter_history
from fridayrank.operators.ranking import add_percentile_rank
from fridayrank.operators.symbols import map_trend_ticker
from fridayrank.settings import (
    DENIED_SEARCH_WORDS,
    LIVE,
    TREND_MONTHS,
    TREND_WINDOW,
    VALIDATION,
)

BY_TOPIC = ("trend_topics",)
BY_TERM = ("ticker", "trend_topics")
TIEBREAK_COLUMNS = ("ticker", "short_ticker", "trend_topics")


def exclude_search_words(
    df: DataFrame, words: Sequence[str], denylist: DataFrame
) -> DataFrame:
    """Drop the rows whose search word is in ``words`` or ``denylist``. Nulls are kept."""
    word = F.col("search_word")
    return df.where(word.isNull() | ~word.isin(*words)).join(
        denylist, "search_word", "left_anti"
    )


def join_search_terms(
    ticker_lookup: DataFrame,
    search_list: DataFrame,
    denylist: DataFrame,
    denied_words: Sequence[str] = DENIED_SEARCH_WORDS,
) -> DataFrame:
    """Inner-join the allowed terms to the short ticker lookup, adding ``bloomberg_ticker``."""
    allowed = exclude_search_words(search_list, denied_words, denylist)
    terms = drop_incomplete(allowed.select(*BY_TERM)).distinct()
    return map_trend_ticker(terms, ticker_lookup, strict=False)


def filter_uncached_terms(terms: DataFrame, cache: DataFrame) -> DataFrame:
    """Keep the terms whose ticker isn't cached under any topic."""
    return join_skewed(terms, cache.select("ticker").distinct(), "ticker", "left_anti")


def filter_recent_weeks(df: DataFrame, run_date: date) -> DataFrame:
    """Keep the weeks that start in the twelve months through the run date."""
    start = add_months(lit(run_date), -TREND_MONTHS)
    return filter_history(df, start, run_date, day="week_start")


def replace_zero(df: DataFrame, col: str = "trend") -> DataFrame:
    """Replace zero interest with 1 to avoid dividing by a zero mean for low-volume topics."""
    return df.replace(0, 1, subset=[col])


def add_trend_deviation(
    df: DataFrame, window_size: int = TREND_WINDOW, *, by: Sequence[str] = BY_TOPIC
) -> DataFrame:
    """Add the rolling ``trend_mean`` (full windows only) and the relative ``deviation`` from it."""
    with_mean = add_rolling_mean(
        replace_zero(df), "trend", window_size, by=by, order="week_start"
    )
    mean = F.col("trend_mean")
    return with_mean.withColumn("deviation", safe_ratio(F.col("trend") - mean, mean))


def label_latest_live(df: DataFrame, *, by: Sequence[str] = BY_TOPIC) -> DataFrame:
    """Tag each series' latest row as ``live``, even if stale, and the rest as ``validation``."""
    is_latest = (
        lead("week_start").over(Window.partitionBy(*by).orderBy("week_start")).isNull()
    )
    return df.withColumn("data_type", when(is_latest, LIVE).otherwise(VALIDATION))


def compute_weekly_deviations(
    weeks: DataFrame, window_size: int = TREND_WINDOW, *, by: Sequence[str] = BY_TOPIC
) -> DataFrame:
    """Return each series' non-null weekly deviations, with ``friday_date`` and ``data_type``."""
    deviations = label_latest_live(
        add_trend_deviation(weeks, window_size, by=by), by=by
    )
    complete = drop_incomplete(deviations, ["deviation"])
    return complete.select(*by, _friday_date(), "data_type", "deviation")


def compute_deviations_by_lookback(
    weeks: DataFrame, lookbacks: Sequence[int]
) -> DataFrame:
    """Compute each topic's weekly deviations for every ``lookback``, using a single sort."""
    for n in lookbacks:
        weeks = add_trend_deviation(weeks, n).withColumnRenamed(
            "deviation", f"deviation_{n}"
        )
    deviations = array(*[f"deviation_{n}" for n in lookbacks])
    exploded = explode(map_from_arrays(lit(list(lookbacks)), deviations))
    unpivoted = weeks.select(
        *BY_TOPIC, _friday_date(), exploded.alias("lookback", "deviation")
    )
    return drop_incomplete(unpivoted, ["deviation"])


def canonicalize_tickers(df: DataFrame) -> DataFrame:
    """Use the canonical ticker as ``ticker``, keep the ``short_ticker``, and drop unmapped rows."""
    mapped = drop_incomplete(df, ["bloomberg_ticker"])
    return mapped.withColumnsRenamed(
        {"ticker": "short_ticker", "bloomberg_ticker": "ticker"}
    )


def join_term_deviations(terms: DataFrame, topic_deviations: DataFrame) -> DataFrame:
    """Join the deviations, computed once per topic, to all the mapped terms with that topic."""
    return join_salted(canonicalize_tickers(terms), topic_deviations, "trend_topics")


def trend_signal(deviations: DataFrame) -> DataFrame:
    """Add ``signal``: the percentile rank of each series' deviation within its week."""
    return add_percentile_rank(deviations, "deviation", ties=TIEBREAK_COLUMNS)


def compute_series_health(
    terms: DataFrame, weeks: DataFrame, run_date: date
) -> DataFrame:
    """Return each term's week counts and its first failed live-signal quality check, or ``ok``."""
    recency_rank = row_number().over(
        Window.partitionBy(*BY_TOPIC).orderBy(desc("week_start"))
    )
    is_null = F.col("trend").isNull()
    topic_stats = (
        weeks.withColumn("age", recency_rank)
        .groupBy(*BY_TOPIC)
        .agg(
            count("*").alias("n_weeks"),
            count_if(is_null).alias("null_weeks"),
            count_if(F.col("trend") == 0).alias("zero_weeks"),
            F.max("week_start").alias("last_week"),
            bool_or(is_null & (F.col("age") <= TREND_WINDOW)).alias("recent_null"),
        )
    )
    health = (
        when(F.col("n_weeks") == 0, "no_data")
        .when(F.col("n_weeks") < TREND_WINDOW, "too_short")
        .when(F.col("recent_null"), "incomplete")
        .when(F.col("last_week") < last_sunday(lit(run_date)), "stale")
        .when(2 * F.col("zero_weeks") > F.col("n_weeks"), "mostly_zero")
        .otherwise("ok")
    )
    count_cols = ["n_weeks", "null_weeks", "zero_weeks"]
    term_stats = join_skewed(terms, topic_stats, "trend_topics", "left").fillna(
        0, count_cols
    )
    return term_stats.select(*BY_TERM, *count_cols, "last_week", health.alias("health"))


def _friday_date() -> Column:
    return to_yyyymmdd(week_to_friday(F.col("week_start"))).alias("friday_date")
