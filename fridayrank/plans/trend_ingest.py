"""Jobs that ingest search-interest series, with retries and a cache for resuming runs."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fridayrank.operators.joins import join_skewed
from fridayrank.operators.trends import (
    BY_TERM,
    filter_uncached_terms,
    filter_recent_weeks,
)
from fridayrank.plans import common
from fridayrank.plans.registry import job
from fridayrank.settings import DENIED_SEARCH_WORDS, get_default_run_date
from fridayrank.sources.answer_log import (
    TrendClient,
    ProgressCallback,
    ask_in_portions,
    log_progress,
)
from fridayrank.sources.inputs import Inputs
from fridayrank.sources.search_service import (
    DEFAULT_RATE_LIMIT,
    RateLimit,
    TrendSource,
    classify_fetch_outcomes,
    explode_fetched_series,
    ingest_trends,
    recorded_answers,
)
from fridayrank.storage.scratch import (
    materialize,
    resolve_output_folder,
    run_with_cleanup,
)
from fridayrank.storage.table import Table

# Approximate checkpoint interval for live downloads, which limits the work lost on interruption.
TOPICS_PER_SAVE = 2000


def download_trends(
    spark: SparkSession,
    input_dir: str,
    fetch: TrendSource,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
    denied_words: Sequence[str] = DENIED_SEARCH_WORDS,
    throttle: RateLimit = DEFAULT_RATE_LIMIT,
    topics_per_save: int = TOPICS_PER_SAVE,
    on_saved: ProgressCallback = log_progress,
) -> DataFrame:
    """Download twelve months of search interest per term using ``fetch``.

    Requests only terms missing from the run date's cache and writes the same tables as
    ``trend_ingest_resume``. Returns twelve months of each series with its ``origin`` and number of
    ``attempts`` (0 for cached series). A term that exhausts its retries has a single ``exhausted``
    row, with the last error message in ``error_text``.

    ``on_saved`` is called after each batch of ``topics_per_save`` topics. If it raises, e.g. on a
    deadline or quota limit, the next call with the same output folder resumes from that point.
    """
    inputs = Inputs(spark, input_dir)
    folder = resolve_output_folder(spark, output_dir)
    run_date = run_date or get_default_run_date()
    client = make_live_client(
        fetch, folder, run_date, throttle, topics_per_save, on_saved
    )
    series = run_with_cleanup(
        partial(collect_series, inputs, client, folder, run_date, denied_words)
    )
    exhausted_df = exhausted_terms(spark, folder, run_date).read()
    failures = exhausted_df.withColumnRenamed("last_error", "error_text")
    return filter_recent_weeks(series, run_date).unionByName(
        failures.withColumn("origin", lit("exhausted")), allowMissingColumns=True
    )


@job
def trend_ingest_resume(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Ingest one weekly series per term from the run date's cache and the recorded responses.

    Merges fetched series into ``trend_cache/<run date>``, a working copy of the cache, and
    returns it. ``origin`` distinguishes cached from fetched series. Terms that exhaust their
    retries are written to ``exhausted_terms/<run date>``.
    """
    inputs = Inputs(spark, input_dir)
    folder = resolve_output_folder(spark, output_dir)
    return collect_series(inputs, make_replay_client(inputs), folder, run_date).drop(
        "attempts"
    )


@job
def trend_fetch_outcomes(
    spark: SparkSession, input_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Report each term's fetch outcome (cached, fetched, empty or exhausted) and attempt count."""
    inputs = Inputs(spark, input_dir)
    cached_tickers = inputs.trend_cache(run_date).select(
        "ticker", lit(True).alias("is_cached")
    )
    terms = materialize(
        join_skewed(
            common.load_search_terms(inputs),
            cached_tickers.distinct(),
            "ticker",
            "left",
        )
    )
    pending_terms = terms.where(col("is_cached").isNull())
    responses = materialize(recorded_answers(pending_terms, inputs["trend_responses"]))
    cached_outcomes = terms.where("is_cached").select(
        *BY_TERM,
        lit("cached").alias("outcome"),
        lit(0).alias("attempts"),
        lit(0).alias("n_weeks"),
    )
    return classify_fetch_outcomes(pending_terms, responses).unionByName(
        cached_outcomes, allowMissingColumns=True
    )


def get_trend_cache_table(spark: SparkSession, folder: str, run_date: date) -> Table:
    """Return the cache table for ``run_date``, which stores each series and its origin."""
    schema = (
        "ticker string, trend_topics string, week_start date, trend int, "
        "origin string, attempts int"
    )
    return Table(spark, f"{folder}/trend_cache/{run_date}", schema=schema)


def exhausted_terms(spark: SparkSession, folder: str, run_date: date) -> Table:
    """Return the table of terms that exhausted their retries in the latest run for ``run_date``."""
    schema = "ticker string, trend_topics string, attempts int, last_error string"
    return Table(spark, f"{folder}/exhausted_terms/{run_date}", schema=schema)


def collect_series(
    inputs: Inputs,
    ask: TrendClient,
    folder: str,
    run_date: date,
    denied_words: Sequence[str] = DENIED_SEARCH_WORDS,
) -> DataFrame:
    """Fetch uncached terms with ``ask`` and merge them into a working copy of the run date's cache.

    A ticker is considered cached as soon as any of its topics is, so the series are merged in a
    single write after every topic has a final outcome.
    """
    cache_table = get_trend_cache_table(inputs.spark, folder, run_date)
    if not cache_table.exists():
        input_cache = inputs.trend_cache(run_date).drop("run_date")
        cache_table.replace(
            input_cache.withColumns({"origin": lit("cache"), "attempts": lit(0)})
        )
    pending_terms = materialize(
        filter_uncached_terms(
            common.load_search_terms(inputs, denied_words), cache_table.read()
        )
    )
    responses = materialize(ask(pending_terms))
    exhausted_df = classify_fetch_outcomes(pending_terms, responses).where(
        col("outcome") == "exhausted"
    )
    exhausted_table = exhausted_terms(inputs.spark, folder, run_date)
    exhausted_table.replace(exhausted_df.select(*BY_TERM, "attempts", "last_error"))
    cache_table.merge(
        explode_fetched_series(pending_terms, responses).withColumn(
            "origin", lit("fetched")
        )
    )
    return cache_table.read()


def make_replay_client(inputs: Inputs) -> TrendClient:
    """Create a client that replays the recorded responses in the input folder."""
    return partial(recorded_answers, responses=inputs["trend_responses"])


def make_live_client(
    fetch: TrendSource,
    folder: str,
    run_date: date,
    throttle: RateLimit,
    topics_per_save: int = TOPICS_PER_SAVE,
    on_saved: ProgressCallback = log_progress,
) -> TrendClient:
    """Create a client that calls ``fetch`` and checkpoints to ``trend_answers/<run date>``."""
    client = partial(ingest_trends, fetch=fetch, run_date=run_date, throttle=throttle)
    checkpoint_path = f"{folder}/trend_answers/{run_date}"
    return partial(
        ask_in_portions, client, checkpoint_path, topics_per_save, on_saved=on_saved
    )
