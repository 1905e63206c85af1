"""Jobs that build a submission and publish it according to the ``delivery`` options."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fridayrank.concurrency import run_concurrently
from fridayrank.models.boosting import (
    DEFAULT_BOOSTING_PARAMS,
    BoostingParams,
    AggregatedDataset,
    save_model,
    train_model,
)
from fridayrank.operators.features import (
    build_friday_features,
    select_model_inputs,
    build_price_features,
)
from fridayrank.operators.labels import build_training_and_live_sets
from fridayrank.operators.panel import select_split
from fridayrank.operators.submission import (
    blend_submissions,
    price_signal,
    project_submission,
)
from fridayrank.operators.symbols import map_trend_ticker, unknown_tickers
from fridayrank.operators.trends import (
    BY_TERM,
    canonicalize_tickers,
    filter_recent_weeks,
    trend_signal,
    compute_weekly_deviations,
)
from fridayrank.plans import common, price_model
from fridayrank.plans.features import panel_table, price_snapshot_export
from fridayrank.plans.registry import job
from fridayrank.plans.trend_ingest import (
    collect_series,
    make_live_client,
    make_replay_client,
)
from fridayrank.settings import DENIED_SEARCH_WORDS, LIVE, VALIDATION
from fridayrank.sources.inputs import Inputs
from fridayrank.sources.kept_prices import RefreshPolicy
from fridayrank.sources.price_vendor import PriceSource
from fridayrank.sources.search_service import DEFAULT_RATE_LIMIT, RateLimit, TrendSource
from fridayrank.sources.sinks import DEFAULT_PUBLISH_OPTIONS, PublishOptions
from fridayrank.storage.scratch import materialize, resolve_output_folder
from fridayrank.storage.table import Table


@job
def price_signal_submission(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
    boosting: BoostingParams = DEFAULT_BOOSTING_PARAMS,
    price_source: PriceSource | None = None,
    keep_prices: RefreshPolicy | None = None,
    delivery: PublishOptions = DEFAULT_PUBLISH_OPTIONS,
    keep_panel: bool = False,
) -> DataFrame:
    """Run the full price pipeline, from raw prices and labels to ranked validation and live rows.

    Trains the model once and writes ``price_snapshot``, ``price_model``, ``era_scores``,
    ``price_metrics``, ``prediction_histograms`` and ``stage_counts``, plus ``feature_panel`` if
    ``keep_panel`` is set. The submission is written last and contains only a header if there is no
    training data. If ``price_source`` is given, prices are downloaded instead of read from the log;
    ``keep_prices`` limits the download to prices not already stored by earlier runs.
    """
    inputs = Inputs(spark, input_dir)
    folder = resolve_output_folder(spark, output_dir)
    download_options = {
        "price_source": price_source,
        "keep_prices": keep_prices,
        "run_date": run_date,
    }
    prices = price_snapshot_export(
        spark, input_dir, output_dir=folder, packed=True, **download_options
    )
    if keep_panel:
        panel = panel_table(spark, folder).replace(
            build_price_features(prices, inputs.ticker_map)
        )
        friday_features = select_model_inputs(panel)
    else:
        friday_features = build_friday_features(prices, inputs.ticker_map)
    training, live = build_training_and_live_sets(
        friday_features, inputs.targets, run_date
    )
    features_df = price_model.union_labelled_and_live_rows(training, live, run_date)

    def write_report(name: str, df: DataFrame) -> None:
        Table(spark, f"{folder}/{name}").replace(df)

    model, _ = run_concurrently(
        spark,
        lambda: train_model(AggregatedDataset.from_rows(features_df), boosting),
        lambda: write_report(
            "stage_counts", common.stage_counts(inputs, prices, training, live)
        ),
    )
    predictions = materialize(price_model.predict(model, features_df))
    tasks = [
        partial(price_signal, predictions),
        lambda: write_report(
            "price_metrics", price_model.evaluate(predictions, folder)
        ),
        lambda: write_report(
            "prediction_histograms", price_model.prediction_histograms(predictions)
        ),
    ]
    if model is not None:
        tasks.append(
            partial(save_model, spark, model, price_model.get_model_path(folder))
        )
    submission, *_ = run_concurrently(spark, *tasks)
    delivery.publish(submission, folder, "price")
    return submission


@job
def trend_signal_submission(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
    denied_words: Sequence[str] = DENIED_SEARCH_WORDS,
    trend_source: TrendSource | None = None,
    throttle: RateLimit = DEFAULT_RATE_LIMIT,
    delivery: PublishOptions = DEFAULT_PUBLISH_OPTIONS,
) -> DataFrame:
    """Run the full trend pipeline, ranking series weekly by deviation from their 13-week mean.

    A ticker with two topics appears twice, and no universe filter is applied. If ``trend_source``
    is given, the job delegates to ``trend_submission_after_restart`` instead of reading the log.
    """
    if trend_source is not None:
        return trend_submission_after_restart(
            spark,
            input_dir,
            output_dir=output_dir,
            run_date=run_date,
            denied_words=denied_words,
            trend_source=trend_source,
            throttle=throttle,
            delivery=delivery,
        )
    deviations = common.compute_series_deviations(
        Inputs(spark, input_dir), run_date, denied_words
    )
    return _submit_trends(
        deviations, resolve_output_folder(spark, output_dir), delivery
    )


@job
def trend_submission_after_restart(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
    denied_words: Sequence[str] = DENIED_SEARCH_WORDS,
    trend_source: TrendSource | None = None,
    throttle: RateLimit = DEFAULT_RATE_LIMIT,
    delivery: PublishOptions = DEFAULT_PUBLISH_OPTIONS,
) -> DataFrame:
    """Resume the trend pipeline from the run date's cache, fetching missing series before ranking.

    Missing series come from ``trend_source`` if given, otherwise from the recorded responses.
    Cached tickers no longer in the symbol map are excluded from ranking and written to
    ``unknown_tickers``.
    """
    inputs = Inputs(spark, input_dir)
    folder = resolve_output_folder(spark, output_dir)
    if trend_source is None:
        client = make_replay_client(inputs)
    else:
        client = make_live_client(trend_source, folder, run_date, throttle)
    series = collect_series(inputs, client, folder, run_date, denied_words)
    Table(spark, f"{folder}/unknown_tickers").replace(
        unknown_tickers(series, inputs.short_tickers)
    )
    deviations = compute_weekly_deviations(
        filter_recent_weeks(series, run_date), by=BY_TERM
    )
    mapped = canonicalize_tickers(
        map_trend_ticker(deviations, inputs.short_tickers, strict=False)
    )
    return _submit_trends(mapped, folder, delivery)


@job
def price_trend_blend(
    spark: SparkSession,
    input_dir: str,
    *,
    panel_dir: str | None = None,
    output_dir: str | None = None,
    run_date: date | None = None,
    boosting: BoostingParams = DEFAULT_BOOSTING_PARAMS,
    delivery: PublishOptions = DEFAULT_PUBLISH_OPTIONS,
) -> DataFrame:
    """Blend the price and trend signals into one ranking, and write ``blend_submission.csv``."""
    inputs = Inputs(spark, input_dir)
    features_df = price_model.model_rows(inputs, panel_dir, run_date)
    model = train_model(AggregatedDataset.from_rows(features_df), boosting)
    validation_live_df = select_split(features_df, VALIDATION, LIVE)
    price_submission = price_signal(
        materialize(price_model.predict(model, validation_live_df))
    )
    trend_submission = project_submission(
        trend_signal(common.compute_series_deviations(inputs, run_date))
    )
    blended_submission = blend_submissions(price_submission, trend_submission)
    delivery.publish(
        blended_submission, resolve_output_folder(spark, output_dir), "blend"
    )
    return blended_submission


def _submit_trends(
    deviations: DataFrame, folder: str, delivery: PublishOptions
) -> DataFrame:
    submission = project_submission(trend_signal(deviations))
    delivery.publish(submission, folder, "trend")
    return submission
