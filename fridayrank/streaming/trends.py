"""Incremental views over the streams of search-interest readings and search service responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    least,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from fridayrank.functions.dates import to_yyyymmdd, utc_date, week_to_friday
from fridayrank.operators.joins import join_skewed
from fridayrank.operators.logs import get_latest_trends
from fridayrank.operators.outages import MAX_GAP, failures, outages
from fridayrank.operators.trends import (
    BY_TOPIC,
    canonicalize_tickers,
    filter_recent_weeks,
    add_trend_deviation,
    trend_signal,
)
from fridayrank.storage.periods import PeriodPartitionedTable
from fridayrank.storage.scratch import materialize
from fridayrank.storage.table import Table

_MICROSECONDS_PER_DAY = 86_400_000_000


class LiveTrendRankingView:
    """The trend ranking for the latest week in which any mapped series has a deviation.

    Each topic's row stores twelve months of readings and its latest deviation, so a batch
    recomputes only the affected topics before republishing the ranking.
    """

    def __init__(
        self, spark: SparkSession, folder: str, terms: DataFrame, run_date: date
    ):
        self._terms = materialize(canonicalize_tickers(terms))
        self._run_date = run_date
        self.topics = Table(
            spark,
            f"{folder}/topics",
            keys=BY_TOPIC,
            schema=(
                "trend_topics string, friday_date int, deviation double, "
                "readings array<struct<week_start: date, trend: int, fetched_at: timestamp>>"
            ),
        )
        self.ranking = Table(
            spark,
            f"{folder}/ranking",
            schema=(
                "short_ticker string, trend_topics string, ticker string, friday_date int, "
                "deviation double, signal double"
            ),
        )

    def update(self, batch: DataFrame) -> None:
        self.topics.merge(
            self._touched_topics(filter_recent_weeks(batch, self._run_date))
        )
        series = join_skewed(
            self._terms, self.topics.read().drop("readings"), "trend_topics"
        )
        (latest_friday,) = series.agg(F.max("friday_date")).first()
        ranked = trend_signal(series.where(col("friday_date") == latest_friday))
        self.ranking.replace(ranked.select(self.ranking.read().columns))

    def read(self) -> DataFrame:
        return self.ranking.read()

    def _touched_topics(self, batch: DataFrame) -> DataFrame:
        stored = self.topics.read(only=materialize(batch.select(*BY_TOPIC).distinct()))
        weekly_trends = get_latest_trends(
            batch.unionByName(stored.select(*BY_TOPIC, inline("readings")))
        )
        readings = weekly_trends.withColumn(
            "reading", struct("week_start", "trend", "fetched_at")
        )
        week_with_deviation = when(col("deviation").isNotNull(), col("week_start"))
        return (
            add_trend_deviation(readings)
            .groupBy(*BY_TOPIC)
            .agg(
                to_yyyymmdd(week_to_friday(F.max(week_with_deviation))).alias(
                    "friday_date"
                ),
                max_by("deviation", week_with_deviation).alias("deviation"),
                collect_list("reading").alias("readings"),
            )
        )


class FetchOutagesView:
    """Search service outages, derived from failed responses.

    A late-arriving failure can merge two outages, but only affects those that end no earlier than
    ``MAX_GAP`` before it. These are recomputed from the stored failures; earlier outages are
    kept unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.failures = PeriodPartitionedTable(
            spark,
            f"{folder}/failures",
            schema=(
                "response_id bigint, error_kind string, trend_topics string, fetched_at timestamp"
            ),
            period=unix_date(utc_date(col("fetched_at"))),
        )
        self.outages = Table(
            spark,
            f"{folder}/outages",
            schema=(
                "error_kind string, first_at timestamp, last_at timestamp, "
                "n_failures bigint, n_topics bigint"
            ),
        )

    def update(self, batch: DataFrame) -> None:
        fetched_at = col("fetched_at")
        incoming = failures(batch)
        (earliest_micros,) = incoming.agg(unix_micros(F.min(fetched_at))).first()
        if earliest_micros is None:
            return
        self.failures.merge(incoming)

        stored = self.outages.read()
        is_affected = col("last_at") >= timestamp_micros(lit(earliest_micros)) - MAX_GAP
        first_affected = least(unix_micros(F.min("first_at")), lit(earliest_micros))
        (start_micros,) = stored.where(is_affected).agg(first_affected).first()
        days = [
            day
            for day in self.failures.periods()
            if day >= start_micros // _MICROSECONDS_PER_DAY
        ]
        recent_failures = self.failures.read(days).where(
            fetched_at >= timestamp_micros(lit(start_micros))
        )
        recomputed = outages(recent_failures).where(is_affected)
        self.outages.replace(stored.where(~is_affected).unionByName(recomputed))

    def read(self) -> DataFrame:
        return self.outages.read()
