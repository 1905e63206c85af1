"""Streaming jobs that update a materialized view with all available input and return it.

Each job stores its tables and checkpoint in its own subfolder of the output folder. Rerunning
with the same output folder resumes from the checkpoint. ``batch_bytes`` sets the input size of
each micro-batch.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fridayrank.plans import common
from fridayrank.plans.registry import job
from fridayrank.sources.inputs import Inputs
from fridayrank.storage.files import Files
from fridayrank.storage.scratch import resolve_output_folder
from fridayrank.streaming.prices import (
    CurrentPricesView,
    FeedMonitorView,
    LatestRsiView,
    compute_symbol_bucket_count,
)
from fridayrank.streaming.runner import process_available_batches, read_stream
from fridayrank.streaming.scores import EraScoresView, union_predictions_and_labels
from fridayrank.streaming.trends import FetchOutagesView, LiveTrendRankingView


@job
def stream_current_prices(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Maintain a table of current prices, handling duplicates, revisions and late-arriving rows.

    ``run_date`` affects only the storage layout, not the results: a new table is partitioned by
    month from that date's year onward.
    """
    inputs = Inputs(spark, input_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/current_prices"
    log_path = inputs.path("prices_raw")
    num_buckets = compute_symbol_bucket_count(
        Files(spark, log_path).total_bytes(log_path)
    )
    view = CurrentPricesView(spark, folder, num_buckets, monthly_from=run_date.year)
    return process_available_batches(
        read_stream(inputs, "prices_raw", folder, batch_bytes), view, folder
    )


@job
def stream_rsi(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Update each symbol's latest RSI as prices and corrections arrive."""
    folder = f"{resolve_output_folder(spark, output_dir)}/latest_rsi"
    price_stream = read_stream(
        Inputs(spark, input_dir), "prices_raw", folder, batch_bytes
    )
    return process_available_batches(price_stream, LatestRsiView(spark, folder), folder)


@job
def stream_feed_monitor(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Monitor the price feed's data volume, missing values and late-arriving rows per hour."""
    folder = f"{resolve_output_folder(spark, output_dir)}/feed_monitor"
    price_stream = read_stream(
        Inputs(spark, input_dir), "prices_raw", folder, batch_bytes
    )
    return process_available_batches(
        price_stream, FeedMonitorView(spark, folder), folder
    )


@job
def stream_live_trend_signal(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Update the latest week's search-interest ranking as observations and revisions arrive."""
    inputs = Inputs(spark, input_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/live_trend_signal/{run_date}"
    view = LiveTrendRankingView(
        spark, folder, common.load_search_terms(inputs), run_date
    )
    return process_available_batches(
        read_stream(inputs, "trends_raw", folder, batch_bytes), view, folder
    )


@job
def stream_fetch_outages(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Group the search service's failures into outages as its responses arrive."""
    folder = f"{resolve_output_folder(spark, output_dir)}/fetch_outages"
    response_stream = read_stream(
        Inputs(spark, input_dir), "trend_responses", folder, batch_bytes
    )
    return process_available_batches(
        response_stream, FetchOutagesView(spark, folder), folder
    )


@job
def stream_era_scores(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Score models incrementally from streamed predictions and labels that arrive weeks later."""
    inputs = Inputs(spark, input_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/streamed_era_scores"
    combined_stream = union_predictions_and_labels(
        read_stream(inputs, "candidate_scores", folder, batch_bytes),
        read_stream(inputs, "targets", folder, batch_bytes),
    )
    return process_available_batches(
        combined_stream, EraScoresView(spark, folder), folder
    )
