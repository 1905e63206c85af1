"""Fetch weekly series per topic from the search service, or replay its recorded responses.

Both modes return one row per topic with the number of ``attempts``, whether one ``succeeded``,
the ``points`` it returned and the ``last_error`` from any failed attempts.
"""

import logging
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from dateutil.relativedelta import relativedelta
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fridayrank.operators.joins import join_salted
from fridayrank.operators.panel import select_first_n
from fridayrank.operators.trends import BY_TERM, BY_TOPIC
from fridayrank.settings import FETCH_ATTEMPTS, FETCH_PAUSE_SECONDS, TREND_MONTHS

logger = logging.getLogger(__name__)

# Takes a topic and inclusive start and end dates. Returns (week start, interest) pairs.
TrendSource = Callable[[str, date, date], Iterable[tuple[date, int | None]] | None]

_POINTS_TYPE = pa.list_(pa.struct([("week_start", pa.date32()), ("trend", pa.int32())]))
_RESPONSE_ARROW_SCHEMA = pa.schema(
    [
        ("trend_topics", pa.string()),
        ("attempts", pa.int32()),
        ("succeeded", pa.bool_()),
        ("points", _POINTS_TYPE),
        ("last_error", pa.string()),
    ]
)
RESPONSE_SCHEMA = from_arrow_schema(_RESPONSE_ARROW_SCHEMA)


@dataclass(frozen=True)
class RateLimit:
    """Limits on concurrent calls and attempts per topic, and the delay in seconds before each call."""

    concurrency: int = 4
    attempts: int = FETCH_ATTEMPTS
    pause: float = FETCH_PAUSE_SECONDS
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self) -> None:
        if self.concurrency < 1 or self.attempts < 1 or self.pause < 0:
            raise ValueError(
                "concurrency and attempts must be at least 1, and pause at least 0"
            )


DEFAULT_RATE_LIMIT = RateLimit()


def ingest_trends(
    terms: DataFrame,
    fetch: TrendSource,
    run_date: date,
    throttle: RateLimit = DEFAULT_RATE_LIMIT,
) -> DataFrame:
    """Call ``fetch`` on the executors for each distinct topic's last twelve months.

    Retries happen inside the task, because a Spark task retry would refetch all its topics.
    Every action on the result repeats the download, so write it out before using it.
    """
    if terms.sparkSession.conf.get("spark.speculation", "false").lower() == "true":
        logger.warning(
            "Speculative copies of tasks may call the service beyond its throttle"
        )
    start_date = run_date - relativedelta(months=TREND_MONTHS)

    def fetch_with_retries(topic: str) -> pa.RecordBatch:
        last_error = None
        for attempt in range(1, throttle.attempts + 1):
            throttle.sleep(throttle.pause)
            try:
                points = [
                    tuple(point) for point in fetch(topic, start_date, run_date) or ()
                ]
                return _build_response_batch(topic, attempt, True, points, last_error)
            except Exception as error:
                last_error = str(error)
        return _build_response_batch(topic, throttle.attempts, False, None, last_error)

    def download(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            responses = map(fetch_with_retries, batch["trend_topics"].to_pylist())
            yield from pa.Table.from_batches(
                responses, _RESPONSE_ARROW_SCHEMA
            ).combine_chunks().to_batches()

    topics = (
        terms.select(*BY_TOPIC).distinct().repartition(throttle.concurrency, *BY_TOPIC)
    )
    return topics.sortWithinPartitions(*BY_TOPIC).mapInArrow(download, RESPONSE_SCHEMA)


def recorded_answers(
    terms: DataFrame, responses: DataFrame, attempts: int = FETCH_ATTEMPTS
) -> DataFrame:
    """Replay each topic's recorded responses in order, one per attempt.

    An attempt without a recorded response fails; responses after the first success are ignored.
    """
    attempts_df = select_first_n(
        responses, ["fetched_at", "response_id"], attempts, BY_TOPIC
    )
    successful_attempt = when(col("error_text").isNull(), col("place"))
    topic_results = attempts_df.groupBy(*BY_TOPIC).agg(
        F.min(successful_attempt).alias("success"),
        min_by("points", successful_attempt).alias("points"),
        sort_array(collect_list(struct("place", "error_text")))["error_text"].alias(
            "errors"
        ),
    )
    n_failures = coalesce(col("success") - 1, array_size("errors"))
    return (
        terms.select(*BY_TOPIC)
        .distinct()
        .join(topic_results, "trend_topics", "left")
        .select(
            "trend_topics",
            coalesce("success", lit(attempts)).alias("attempts"),
            col("success").isNotNull().alias("succeeded"),
            "points",
            get("errors", n_failures - 1).alias("last_error"),
        )
    )


def explode_fetched_series(terms: DataFrame, responses: DataFrame) -> DataFrame:
    """Explode responses into one row per term and week, with the number of ``attempts``.

    Duplicate weeks keep the maximum value. Each response is exploded once and then joined to its
    terms, regardless of how many share the topic.
    """
    points = responses.select(*BY_TOPIC, "attempts", inline("points")).dropna(
        subset="week_start"
    )
    weekly_trends = points.groupBy(*BY_TOPIC, "attempts", "week_start").agg(
        F.max("trend").alias("trend")
    )
    series = join_salted(terms.select(*BY_TERM), weekly_trends, "trend_topics")
    return series.select(*BY_TERM, "week_start", "trend", "attempts")


def classify_fetch_outcomes(terms: DataFrame, responses: DataFrame) -> DataFrame:
    """Classify each term as ``fetched``, ``empty`` or ``exhausted`` (all attempts failed)."""
    weeks = array_distinct(array_compact(col("points.week_start")))
    n_weeks = coalesce(array_size(weeks), lit(0))
    succeeded = col("succeeded")
    outcome = (
        when(~succeeded, "exhausted").when(n_weeks > 0, "fetched").otherwise("empty")
    )
    topic_outcomes = responses.select(
        "trend_topics",
        outcome.alias("outcome"),
        "attempts",
        n_weeks.alias("n_weeks"),
        "last_error",
    )
    return (
        terms.select(*BY_TERM)
        .join(topic_outcomes, "trend_topics")
        .select("ticker", *topic_outcomes.columns)
    )


def _build_response_batch(*values: object) -> pa.RecordBatch:
    return pa.record_batch([[value] for value in values], schema=_RESPONSE_ARROW_SCHEMA)
