"""Stitch independently scaled search-interest responses into one history on a common scale.

The service normalises every response to a peak of 100. A response's rescaling factor is its sum
divided by the history's sum, both taken over the weeks where both are positive. The history is
multiplied by that factor, and the response's weeks are then upserted into it.

Each factor depends on the earlier ones, but which response overwrites which does not. So Spark
first aggregates the weeks to a few sums per response and earlier *source* (a response or the
stored history). Only those are processed sequentially, and each week is scaled once, at the end.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from fridayrank.operators.joins import join_skewed, join_large
from fridayrank.operators.logs import get_latest_trends, with_previous_row
from fridayrank.operators.trends import BY_TOPIC

_TOPIC_WEEK_KEY = (*BY_TOPIC, "week_start")
# Sort order of a topic's sources. The stored history has nulls here, so it sorts first.
_RESPONSE_ORDER = ("fetched_at", "response_id")
_SCALE_SCHEMA = pa.schema(
    {"topic": pa.string(), "supplier": pa.int64(), "scale_factor": pa.float64()}
)
_SCALES_PER_BATCH = 10_000


def union_stored_and_fetched_weeks(
    trend_log: DataFrame, responses: DataFrame
) -> DataFrame:
    """Union each topic's stored weeks with fetched weeks, tagged by fetch time and ``response_id``.

    Null values and failed responses are dropped. Duplicate weeks within a response are
    deduplicated by keeping the maximum value.
    """
    stored = get_latest_trends(trend_log.where(col("trend").isNotNull())).drop(
        "fetched_at"
    )
    successful = responses.where(col("error_text").isNull())
    points = successful.select(*BY_TOPIC, *_RESPONSE_ORDER, inline("points")).dropna()
    fetched = points.groupBy(*_TOPIC_WEEK_KEY, *_RESPONSE_ORDER).agg(
        F.max("trend").alias("trend")
    )
    return fetched.unionByName(stored, allowMissingColumns=True)


def compute_response_overlaps(weeks: DataFrame) -> DataFrame:
    """Aggregate the overlap between each source and each earlier source that it overwrites.

    ``weeks`` is the output of ``union_stored_and_fetched_weeks``. ``n_weeks`` counts the weeks last
    written by ``earlier_id``, or the new weeks if ``were_known`` is false. ``own_sum`` and
    ``earlier_sum`` sum each side's unscaled values over the weeks where both are positive.
    """
    previous = col("previous")
    both_positive = (col("trend") > 0) & (previous["trend"] > 0)

    def sum_overlap(value: Column) -> Column:
        return F.sum(when(both_positive, value).otherwise(0))

    previous_source = [
        previous.isNotNull().alias("were_known"),
        previous["response_id"].alias("earlier_id"),
    ]
    return (
        with_previous_row(
            weeks.select(*_TOPIC_WEEK_KEY, *_RESPONSE_ORDER, "trend"), _TOPIC_WEEK_KEY
        )
        .groupBy(*BY_TOPIC, *_RESPONSE_ORDER, *previous_source)
        .agg(
            F.count("*").alias("n_weeks"),
            sum_overlap(col("trend")).alias("own_sum"),
            sum_overlap(previous["trend"]).alias("earlier_sum"),
        )
    )


def stitch_history(weeks: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return ``interest`` per topic and week, rescaled to the topic's latest response.

    ``response_id`` is the response that last wrote the week, or null for a stored week, and
    ``scale_factor`` is the product of all later factors. ``overlaps`` is the output of
    ``compute_response_overlaps``.
    """
    latest = F.max(struct(*_RESPONSE_ORDER, "trend")).alias("last")
    latest_values = (
        weeks.groupBy(*_TOPIC_WEEK_KEY)
        .agg(latest)
        .select(*_TOPIC_WEEK_KEY, "last.response_id", "last.trend")
    )
    sorted_overlaps = overlaps.repartition(*BY_TOPIC).sortWithinPartitions(
        *BY_TOPIC, *_RESPONSE_ORDER, "earlier_id"
    )
    scales = sorted_overlaps.mapInArrow(
        _compute_scale_batches, from_arrow_schema(_SCALE_SCHEMA)
    )
    join_condition = [
        col("trend_topics") == col("topic"),
        col("response_id").eqNullSafe(col("supplier")),
    ]
    return join_large(latest_values, scales, join_condition).select(
        *_TOPIC_WEEK_KEY,
        (col("trend") * col("scale_factor")).alias("interest"),
        "scale_factor",
        "response_id",
    )


def unanchored_answers(overlaps: DataFrame) -> DataFrame:
    """Return responses with no positive overlap, and so no common scale, with existing history."""
    sources = overlaps.groupBy(*BY_TOPIC, *_RESPONSE_ORDER).agg(
        F.sum("n_weeks").alias("n_weeks"), F.sum("own_sum").alias("own_sum")
    )
    first_sources = overlaps.groupBy(*BY_TOPIC).agg(
        F.min(struct(*_RESPONSE_ORDER)).alias("first")
    )
    return (
        join_skewed(sources.where(col("own_sum") == 0), first_sources, [*BY_TOPIC])
        .where(struct(*_RESPONSE_ORDER) > col("first"))
        .select(*BY_TOPIC, "response_id", "fetched_at", "n_weeks")
    )


def _compute_scale_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    scales = (
        {"topic": topic, "supplier": source_id, "scale_factor": scale}
        for topic, topic_rows in groupby(rows, itemgetter(*BY_TOPIC))
        for source_id, scale in _compute_final_scales(topic_rows).items()
    )
    while chunk := list(islice(scales, _SCALES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _SCALE_SCHEMA)


def _compute_final_scales(rows: Iterable[dict]) -> dict[int | None, float]:
    """Compute the final scale factor of each remaining source from one topic's sorted overlaps.

    A source is evicted once all its weeks are overwritten, so state is bounded by the week count.
    """
    scales, weeks_remaining = {}, {}
    for source_id, source_rows in groupby(rows, itemgetter("response_id")):
        n_weeks = own_sum = history_sum = 0
        for row in source_rows:
            n_weeks += row["n_weeks"]
            if row["were_known"]:
                own_sum += row["own_sum"]
                history_sum += row["earlier_sum"] * scales[row["earlier_id"]]
                weeks_remaining[row["earlier_id"]] -= row["n_weeks"]
        factor = own_sum / history_sum if history_sum else 1.0
        weeks_remaining = {
            earlier_id: count for earlier_id, count in weeks_remaining.items() if count
        }
        scales = {
            earlier_id: scales[earlier_id] * factor for earlier_id in weeks_remaining
        }
        scales[source_id], weeks_remaining[source_id] = 1.0, n_weeks
    return scales
