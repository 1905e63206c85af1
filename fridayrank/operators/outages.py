"""Group the search service's failures into outages."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    pmod,
    substring_index,
    unix_micros,
)

from fridayrank.operators.joins import join_skewed

MAX_GAP = timedelta(minutes=5)


def failures(responses: DataFrame) -> DataFrame:
    """Return the failed responses with ``error_kind``, the error text before the first colon."""
    error_kind = substring_index("error_text", ":", 1).alias("error_kind")
    failed_responses = responses.where(col("error_text").isNotNull())
    return failed_responses.select(
        "response_id", error_kind, "trend_topics", "fetched_at"
    )


def outages(failed_responses: DataFrame, max_gap: timedelta = MAX_GAP) -> DataFrame:
    """Sessionize failures by ``error_kind`` into one row per outage.

    A gap longer than ``max_gap`` starts a new outage. The data is usually skewed towards one
    error kind, which a session window would sort in a single task. Failures within a time bucket
    of width ``max_gap`` always belong to the same outage, so only the buckets are sorted, and
    their number is bounded by the time range.
    """
    max_gap_micros = max_gap // timedelta(microseconds=1)
    fetched_micros = unix_micros("fetched_at")
    bucketed_failures = failed_responses.withColumn(
        "slot", fetched_micros - pmod(fetched_micros, lit(max_gap_micros))
    )
    bucket_bounds = bucketed_failures.groupBy("error_kind", "slot").agg(
        F.min(fetched_micros).alias("first"), F.max(fetched_micros).alias("last")
    )
    error_kind_window = Window.partitionBy("error_kind").orderBy("slot")
    is_new_outage = col("first") - lag("last").over(error_kind_window) > max_gap_micros
    outage_lookup = bucket_bounds.withColumn("is_new", is_new_outage).select(
        "error_kind",
        "slot",
        count_if("is_new").over(error_kind_window).alias("outage_no"),
    )
    return (
        join_skewed(bucketed_failures, outage_lookup, ["error_kind", "slot"], "left")
        .groupBy("error_kind", "outage_no")
        .agg(
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
            count("*").alias("n_failures"),
            count_distinct("trend_topics").alias("n_topics"),
        )
        .drop("outage_no")
    )
