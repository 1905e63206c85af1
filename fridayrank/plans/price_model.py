"""Jobs that train, apply and evaluate the price model. All return no rows without training data."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from fridayrank.frames import literal_frame
from fridayrank.models.boosting import (
    DEFAULT_BOOSTING_PARAMS,
    BoostingParams,
    AggregatedDataset,
    get_feature_importances,
    load_model,
    predict_signal,
    compute_rmse_by_split,
    get_num_trees,
    save_model,
    train_model,
)
from fridayrank.operators.joins import join_large
from fridayrank.operators.labels import LABEL_KEY, build_training_and_live_sets
from fridayrank.operators.panel import select_split
from fridayrank.operators.scoring import (
    era_scores,
    build_evaluation_report,
    build_score_curves,
)
from fridayrank.operators.submission import fill_live_defaults, union_validation_live
from fridayrank.operators.summaries import compute_signal_histogram
from fridayrank.operators.trends import trend_signal
from fridayrank.plans import common
from fridayrank.plans.registry import job
from fridayrank.settings import (
    FEATURES,
    HISTOGRAM_BINS,
    NEUTRAL_SIGNAL,
    SPLITS,
    VALIDATION,
)
from fridayrank.sources.inputs import Inputs
from fridayrank.storage.scratch import materialize, resolve_output_folder
from fridayrank.storage.table import Table

# Smaller datasets may be fitted unsorted, in which case MLlib's binning depends on row order.
MIN_ROWS_TO_SPLIT = 1_000_000


@job
def price_model_train(
    spark: SparkSession,
    input_dir: str,
    *,
    panel_dir: str | None = None,
    output_dir: str | None = None,
    boosting: BoostingParams = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Train boosted trees on the 12 lag features, save ``price_model``, and report RMSE per split.

    ``baseline_rmse`` is the RMSE of always predicting the mean training target.
    """
    schema = "data_type string, n_rows bigint, baseline_rmse double, rmse double, n_rounds int"
    dataset = AggregatedDataset.from_rows(
        common.load_labelled_features(Inputs(spark, input_dir), panel_dir)
    )
    model = train_model(dataset, boosting)
    if model is None:
        return literal_frame(spark, [], schema)
    save_model(spark, model, get_model_path(resolve_output_folder(spark, output_dir)))
    report_rows = [
        (
            split,
            dataset.splits[split].n_rows,
            dataset.baseline_rmse(split),
            rmse,
            get_num_trees(model),
        )
        for split, rmse in sorted(compute_rmse_by_split(model, dataset).items())
    ]
    return literal_frame(spark, report_rows, schema)


@job
def price_model_predictions(
    spark: SparkSession,
    input_dir: str,
    *,
    panel_dir: str | None = None,
    output_dir: str | None = None,
    run_date: date | None = None,
    boosting: BoostingParams = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Load ``price_model`` and write ``predictions`` for all train, validation and live rows.

    If the output folder has no saved model, one is trained and saved first.
    """
    inputs = Inputs(spark, input_dir)
    folder = resolve_output_folder(spark, output_dir)
    features_df = model_rows(inputs, panel_dir, run_date)
    model = load_model(spark, get_model_path(folder))
    if model is None and (
        trained_model := train_model(AggregatedDataset.from_rows(features_df), boosting)
    ):
        save_model(spark, trained_model, get_model_path(folder))
        model = load_model(spark, get_model_path(folder))
    return Table(spark, f"{folder}/predictions").replace(predict(model, features_df))


@job
def price_model_evaluation(
    spark: SparkSession,
    input_dir: str,
    *,
    panel_dir: str | None = None,
    output_dir: str | None = None,
    boosting: BoostingParams = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Train the price model, write ``era_scores``, and report six evaluation metrics per split."""
    features_df = common.load_labelled_features(Inputs(spark, input_dir), panel_dir)
    predictions = fit_and_predict(features_df, boosting)
    return evaluate(predictions, resolve_output_folder(spark, output_dir))


@job
def price_model_era_curves(
    spark: SparkSession,
    input_dir: str,
    *,
    panel_dir: str | None = None,
    boosting: BoostingParams = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Compute the price model's score per era, with its 10-era rolling mean and cumulative sum."""
    features_df = common.load_labelled_features(Inputs(spark, input_dir), panel_dir)
    predictions = fit_and_predict(features_df, boosting)
    return build_score_curves(era_scores(select_split(predictions, *SPLITS)))


@job
def price_prediction_histogram(
    spark: SparkSession,
    input_dir: str,
    *,
    panel_dir: str | None = None,
    run_date: date | None = None,
    boosting: BoostingParams = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Compare the distributions of the price model's live and validation predictions."""
    features_df = model_rows(Inputs(spark, input_dir), panel_dir, run_date)
    return prediction_histograms(fit_and_predict(features_df, boosting))


@job
def feature_importance(
    spark: SparkSession,
    input_dir: str,
    *,
    panel_dir: str | None = None,
    boosting: BoostingParams = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Rank the 12 lag features by importance, measured as their share of total split gain."""
    features_df = common.load_labelled_features(Inputs(spark, input_dir), panel_dir)
    model = train_model(AggregatedDataset.from_rows(features_df), boosting)
    importances = get_feature_importances(model) if model else []
    report_rows = [
        (feature, importance, rank)
        for rank, (feature, importance) in enumerate(importances, 1)
    ]
    return literal_frame(
        spark, report_rows, "feature string, importance double, place int"
    )


@job
def price_trend_model(
    spark: SparkSession,
    input_dir: str,
    *,
    panel_dir: str | None = None,
    run_date: date | None = None,
    boosting: BoostingParams = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Train a model on the price features and trend signal, and predict on the validation split.

    A ticker's ``trend_signal`` is the mean across its series, or neutral if it has none.
    """
    inputs = Inputs(spark, input_dir)
    trend = trend_signal(common.compute_series_deviations(inputs, run_date))
    labelled_df = common.load_labelled_features(inputs, panel_dir)
    features_df = with_trend_signal(
        labelled_df, trend, split=labelled_df.count() >= MIN_ROWS_TO_SPLIT
    )
    model = train_model(
        AggregatedDataset.from_rows(features_df, [*FEATURES, "trend_signal"]), boosting
    )
    return predict(
        model, select_split(features_df, VALIDATION), keep=("trend_signal", "target")
    )


def with_trend_signal(
    df: DataFrame, trend: DataFrame, *, split: bool = True
) -> DataFrame:
    """Add the mean ``trend_signal`` per label key. Both DataFrames are scanned multiple times.

    Labels span years but signals cover only twelve months, so with ``split`` enabled, rows outside
    the signal's date range bypass the join and are appended at the end.
    """
    mean_signals = trend.groupBy(*LABEL_KEY).agg(avg("signal").alias("trend_signal"))
    if not split:
        joined_df = join_large(df, mean_signals, LABEL_KEY, "left")
        return materialize(joined_df.fillna(NEUTRAL_SIGNAL, "trend_signal"))
    friday_date = col("friday_date")
    min_date, max_date = trend.agg(F.min(friday_date), F.max(friday_date)).first()
    is_in_range = friday_date.between(min_date, max_date).eqNullSafe(True)
    in_range_df = materialize(
        join_large(df.where(is_in_range), mean_signals, LABEL_KEY, "left")
    )
    combined_df = in_range_df.unionByName(
        df.where(~is_in_range), allowMissingColumns=True
    )
    return combined_df.fillna(NEUTRAL_SIGNAL, "trend_signal")


def get_model_path(folder: str) -> str:
    """Return the price model's path within an output folder."""
    return f"{folder}/price_model"


def model_rows(inputs: Inputs, panel_dir: str | None, run_date: date) -> DataFrame:
    """Load train, validation and live rows from ``panel_dir`` if set, or from the price log."""
    datasets = build_training_and_live_sets(
        common.load_model_inputs(inputs, panel_dir), inputs.targets, run_date
    )
    return union_labelled_and_live_rows(*datasets, run_date)


def union_labelled_and_live_rows(
    training: DataFrame, live: DataFrame, run_date: date
) -> DataFrame:
    """Union the train, validation and live rows, with ``data_type`` identifying the split."""
    combined_df = union_validation_live(select_split(training, *SPLITS), live)
    return fill_live_defaults(combined_df, run_date)


def fit_and_predict(df: DataFrame, boosting: BoostingParams) -> DataFrame:
    """Fit a model on the train split of ``df`` and predict on all rows.

    The predictions are materialized because ranking scans its input twice.
    """
    return materialize(
        predict(train_model(AggregatedDataset.from_rows(df), boosting), df)
    )


def predict(
    model: PipelineModel | None,
    df: DataFrame,
    keep: tuple[str, ...] = ("data_type", "target"),
    cells: AggregatedDataset | None = None,
) -> DataFrame:
    """Return the key, ``keep`` and ``prediction`` columns, with no rows if ``model`` is None."""
    if model is None:
        return df.limit(0).select(*LABEL_KEY, *keep, lit(0.0).alias("prediction"))
    return predict_signal(model, df, cells=cells).select(
        *LABEL_KEY, *keep, "prediction"
    )


def prediction_histograms(predictions: DataFrame) -> DataFrame:
    """Compute separate histograms for the validation and live predictions."""
    validation_live_df = select_split(predictions, *HISTOGRAM_BINS)
    return compute_signal_histogram(validation_live_df, "prediction", HISTOGRAM_BINS)


def evaluate(predictions: DataFrame, folder: str) -> DataFrame:
    """Write each era's score and curves to ``era_scores``, and return the metrics per split."""
    curves = build_score_curves(era_scores(select_split(predictions, *SPLITS)))
    table = Table(predictions.sparkSession, f"{folder}/era_scores")
    return build_evaluation_report(table.replace(curves))
