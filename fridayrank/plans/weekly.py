"""Weekly entry points that run both submission jobs for a run date and record their outcomes."""

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if

from fridayrank.frames import literal_frame
from fridayrank.models.boosting import DEFAULT_BOOSTING_PARAMS, BoostingParams
from fridayrank.plans.registry import job
from fridayrank.plans.submissions import (
    price_signal_submission,
    trend_signal_submission,
    trend_submission_after_restart,
)
from fridayrank.run_log import WRITE, Notifier, RunLog, Uploader
from fridayrank.settings import LIVE, VALIDATION
from fridayrank.sources.kept_prices import RefreshPolicy
from fridayrank.sources.price_vendor import PriceSource
from fridayrank.sources.search_service import DEFAULT_RATE_LIMIT, RateLimit, TrendSource
from fridayrank.sources.sinks import (
    DEFAULT_PUBLISH_OPTIONS,
    PublishOptions,
    read_submission,
)
from fridayrank.storage.scratch import resolve_output_folder
from fridayrank.storage.table import Table

_OUTCOME_SCHEMA = (
    "job_name string, status string, validation_rows bigint, live_rows bigint, "
    "n_tickers bigint, first_friday int, last_friday int"
)
_ITEM_SCHEMA = "item string, bin_no int, n_rows bigint, lower_edge double, upper_edge double, bin_rows bigint"
_COUNTED_ITEMS = (
    *(
        "universe_rows",
        "map_rows",
        "mapped_tickers",
        "tickers_with_prices",
        "eras",
        "live_rows",
    ),
    *("failed_symbols", "exhausted_terms", "price_rows", "trend_rows"),
)


class JobOutcome(NamedTuple):
    """A job's final status and summary statistics for its submission."""

    job_name: str
    status: str
    validation_rows: int = 0
    live_rows: int = 0
    n_tickers: int = 0
    first_friday: int | None = None
    last_friday: int | None = None


@job
def weekly_run(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
    boosting: BoostingParams = DEFAULT_BOOSTING_PARAMS,
    price_source: PriceSource | None = None,
    keep_prices: RefreshPolicy | None = None,
    trend_source: TrendSource | None = None,
    throttle: RateLimit = DEFAULT_RATE_LIMIT,
    price_delivery: PublishOptions = DEFAULT_PUBLISH_OPTIONS,
    trend_delivery: PublishOptions = DEFAULT_PUBLISH_OPTIONS,
    upload: Uploader | None = None,
    notify: Notifier | None = None,
) -> DataFrame:
    """Run the price job and then the trend job, and summarize each job's submission.

    Each job reads its input log, or downloads if given a source. A job that raises or produces no
    rows is marked ``failed`` and its previous submission is preserved; the other job still runs.
    Each written file is then passed to ``upload``; an upload failure affects neither the file nor
    the result. Start and end events for both stages, including failure tracebacks, are written to
    a JSON file in ``run_log`` and sent to ``notify``.

    With ``keep_prices``, runs that share an output folder download prices incrementally.
    """
    download_options = {"price_source": price_source, "keep_prices": keep_prices}
    price_job = partial(price_signal_submission, boosting=boosting, **download_options)
    trend_job = partial(
        trend_signal_submission, trend_source=trend_source, throttle=throttle
    )
    jobs = {"price": (price_job, price_delivery), "trend": (trend_job, trend_delivery)}
    folder = resolve_output_folder(spark, output_dir)
    outcomes = _run_jobs(spark, input_dir, folder, run_date, jobs, upload, notify)
    return literal_frame(spark, outcomes, _OUTCOME_SCHEMA)


@job
def weekly_run_from_sources(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
    boosting: BoostingParams = DEFAULT_BOOSTING_PARAMS,
    price_source: PriceSource | None = None,
    keep_prices: RefreshPolicy | None = None,
    trend_source: TrendSource | None = None,
    throttle: RateLimit = DEFAULT_RATE_LIMIT,
    price_delivery: PublishOptions = DEFAULT_PUBLISH_OPTIONS,
    trend_delivery: PublishOptions = DEFAULT_PUBLISH_OPTIONS,
    upload: Uploader | None = None,
    notify: Notifier | None = None,
) -> DataFrame:
    """Run both jobs from their sources, save the feature panel, and report counts and histograms.

    Failure handling and logging match ``weekly_run``. The trend download resumes from the run
    date's cache. If a source is omitted, the price log or the recorded responses are used instead.

    Each count is one ``item``: the price job's stage counts, the failures of both downloads, and
    the row counts of both submissions. Stages that a failed job didn't reach report 0. The items
    ``validation_predictions`` and ``live_predictions`` have one row per histogram bin.
    """
    download_options = {"price_source": price_source, "keep_prices": keep_prices}
    price_job = partial(
        price_signal_submission, boosting=boosting, keep_panel=True, **download_options
    )
    trend_job = partial(
        trend_submission_after_restart, trend_source=trend_source, throttle=throttle
    )
    jobs = {"price": (price_job, price_delivery), "trend": (trend_job, trend_delivery)}
    folder = resolve_output_folder(spark, output_dir)
    exhausted_table = f"exhausted_terms/{run_date}"
    download_table = "price_increment" if keep_prices else "price_download"
    table_names = (
        "stage_counts",
        download_table,
        exhausted_table,
        "prediction_histograms",
    )
    tables = [Table(spark, f"{folder}/{name}") for name in table_names]
    previous_versions = [table.versions.current() for table in tables]
    outcomes = _run_jobs(spark, input_dir, folder, run_date, jobs, upload, notify)
    run_outputs = [
        table.read() if table.versions.current() != previous_version else None
        for table, previous_version in zip(tables, previous_versions, strict=True)
    ]
    return literal_frame(spark, _items(outcomes, *run_outputs), _ITEM_SCHEMA)


def _run_jobs(
    spark: SparkSession,
    input_dir: str,
    folder: str,
    run_date: date,
    jobs: Mapping[str, tuple[Callable[..., DataFrame], PublishOptions]],
    upload: Uploader | None,
    notify: Notifier | None,
) -> list[JobOutcome]:
    log = RunLog(spark, folder, run_date, notify)
    outcomes = []
    for job_name, (run_job, publish_options) in jobs.items():
        log.started(job_name, WRITE)
        try:
            strict_options = replace(publish_options, require_rows=True)
            run_job(
                spark,
                input_dir,
                output_dir=folder,
                run_date=run_date,
                delivery=strict_options,
            )
            path = publish_options.path(spark, folder, job_name)
            summary = _summarize_submission(
                read_submission(spark, path, publish_options.ticker_col)
            )
        except Exception as error:
            log.failed(job_name, WRITE, error)
            outcomes.append(JobOutcome(job_name, "failed"))
            continue
        log.succeeded(job_name, WRITE, path)
        outcomes.append(JobOutcome(job_name, "ok", *summary))
        if upload is not None:
            log.upload(upload, job_name, path)
    return outcomes


def _summarize_submission(submission: DataFrame) -> Row:
    return submission.agg(
        count_if(col("data_type") == VALIDATION),
        count_if(col("data_type") == LIVE),
        count_distinct("ticker"),
        F.min("friday_date"),
        F.max("friday_date"),
    ).first()


def _items(
    outcomes: list[JobOutcome],
    stage_counts: DataFrame | None,
    price_download: DataFrame | None,
    exhausted_terms: DataFrame | None,
    histograms: DataFrame | None,
) -> list[tuple]:
    """Build the report rows: ten counts and at most 40 histogram bins."""
    counts = dict.fromkeys(_COUNTED_ITEMS, 0)
    counts |= {
        f"{outcome.job_name}_rows": outcome.validation_rows + outcome.live_rows
        for outcome in outcomes
    }
    if stage_counts is not None:
        counts |= dict(stage_counts.collect())
    if price_download is not None:
        counts["failed_symbols"] = price_download.where(
            col("error_text").isNotNull()
        ).count()
    if exhausted_terms is not None:
        counts["exhausted_terms"] = exhausted_terms.count()
    items = [(item, 0, count, None, None, None) for item, count in counts.items()]

    bins = [] if histograms is None else sorted(histograms.collect())
    for row in bins:
        total = sum(other.n_rows for other in bins if other.data_type == row.data_type)
        edges = (row.lower_edge, row.upper_edge)
        items.append(
            (f"{row.data_type}_predictions", row.bin_no, total, *edges, row.n_rows)
        )
    return items
