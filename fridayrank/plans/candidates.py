"""Jobs that evaluate the predictions submitted by external models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from fridayrank.frames import literal_frame
from fridayrank.functions.dates import get_live_friday, to_yyyymmdd
from fridayrank.models.ensemble import select_greedy_blend
from fridayrank.models.least_squares import add_fitted_values
from fridayrank.operators import summaries
from fridayrank.operators.candidates import (
    MODEL_ERA_KEY,
    MODEL_SPLIT_KEY,
    compute_candidate_era_scores,
    add_candidate_signals,
    select_top_and_bottom_n,
    get_finite_scores,
    compute_pairwise_correlations,
    compute_turnover,
)
from fridayrank.operators.joins import join_large
from fridayrank.operators.labels import (
    LABEL_KEY,
    filter_to_eras,
    get_non_null_labels,
    get_train_validation_labels,
)
from fridayrank.operators.panel import drop_incomplete, select_split, union_panels
from fridayrank.operators.point_in_time import get_prices_as_of_fridays
from fridayrank.operators.portfolios import (
    compute_long_short_returns,
    compute_weekly_returns,
    with_drawdown,
)
from fridayrank.operators.ranking import add_percentile_rank
from fridayrank.operators.scoring import build_evaluation_report, build_score_curves
from fridayrank.operators.submission import (
    build_validation_report,
    flag_validation_errors,
)
from fridayrank.plans import common
from fridayrank.plans.registry import job
from fridayrank.settings import FEATURES, HISTOGRAM_BINS, LIVE, VALIDATION
from fridayrank.sources.csv_files import write_csv
from fridayrank.sources.inputs import Inputs
from fridayrank.storage.scratch import materialize, resolve_output_folder
from fridayrank.storage.table import Table

# Residuals that differ only by rounding errors count as ties.
RESIDUAL_DECIMALS = 9


@job
def candidate_percentile_ranks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert each model's raw predictions to percentile ranks per date."""
    signals = add_candidate_signals(
        Inputs(spark, input_dir)["candidate_scores"].distinct()
    )
    return signals.select("model_name", "friday_date", "ticker", "signal")


@job
def era_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each model per era by the correlation of the target with the prediction's rank."""
    inputs = Inputs(spark, input_dir)
    return compute_candidate_era_scores(inputs["candidate_scores"], inputs.targets)


@job
def era_score_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise each model's era scores per split in six quality metrics."""
    return build_evaluation_report(era_scores(spark, input_dir), MODEL_SPLIT_KEY)


@job
def era_score_curves(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the 10-era rolling mean and the cumulative sum of each model's scores."""
    return build_score_curves(era_scores(spark, input_dir), MODEL_SPLIT_KEY)


@job
def signal_histogram(
    spark: SparkSession, input_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Compute histograms of each model's predictions: 30 bins for validation rows, 10 for live."""
    inputs = Inputs(spark, input_dir)
    scores = get_finite_scores(inputs["candidate_scores"])
    validation_keys = (
        select_split(inputs.targets, VALIDATION).select(*LABEL_KEY).distinct()
    )
    validation = join_large(scores, validation_keys, LABEL_KEY, "left_semi")
    live = scores.where(col("friday_date") == to_yyyymmdd(get_live_friday(run_date)))
    combined = union_panels(
        validation.withColumn("data_type", lit(VALIDATION)),
        live.withColumn("data_type", lit(LIVE)),
    )
    materialized = materialize(combined.select("model_name", "data_type", "raw_score"))
    return summaries.compute_signal_histogram(
        materialized, "raw_score", HISTOGRAM_BINS, ["model_name"]
    )


@job
def submission_validation(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate predictions before upload, and count each model's errors per date.

    Writes the valid rows as CSV to ``valid_scores`` and the invalid rows to ``score_quarantine``.
    """
    inputs = Inputs(spark, input_dir)
    output_path = resolve_output_folder(spark, output_dir)
    flagged = materialize(
        flag_validation_errors(inputs["candidate_scores"], inputs.universe)
    )
    is_valid = size("faults") == 0
    write_csv(
        flagged.where(is_valid).drop("copies", "faults"), f"{output_path}/valid_scores"
    )
    Table(spark, f"{output_path}/score_quarantine").replace(flagged.where(~is_valid))
    return build_validation_report(flagged, inputs.universe)


@job
def top_bottom_picks(spark: SparkSession, input_dir: str, *, n: int = 10) -> DataFrame:
    """List each model's top and bottom ``n`` tickers per date, with the realised target."""
    inputs = Inputs(spark, input_dir)
    picks = materialize(select_top_and_bottom_n(inputs["candidate_scores"], n))
    labels = get_non_null_labels(
        inputs.targets.join(picks, list(LABEL_KEY), "left_semi")
    )
    return picks.join(labels, list(LABEL_KEY), "left").select(
        "model_name", "friday_date", "side", "place", "ticker", "raw_score", "target"
    )


@job
def signal_turnover(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how much each model's ranks change from one week to the next."""
    return compute_turnover(
        add_candidate_signals(
            get_finite_scores(Inputs(spark, input_dir)["candidate_scores"])
        )
    )


@job
def model_pair_correlation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute pairwise rank correlations per date to find redundant models."""
    return compute_pairwise_correlations(Inputs(spark, input_dir)["candidate_scores"])


@job
def long_short_backtest(
    spark: SparkSession, input_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Compute each model's returns and drawdown, long its top quintile and short its bottom one."""
    inputs = Inputs(spark, input_dir)
    signals = add_candidate_signals(get_finite_scores(inputs["candidate_scores"]))
    returns = compute_weekly_returns(
        get_prices_as_of_fridays(common.load_all_prices(inputs), run_date)
    )
    return with_drawdown(
        compute_long_short_returns(signals, inputs.ticker_map, returns)
    )


@job
def signal_neutralization(
    spark: SparkSession, input_dir: str, *, panel_dir: str | None = None
) -> DataFrame:
    """Regress each model's weekly ranks linearly on the price features and rank the residuals.

    ``explained`` is the fitted value and ``neutral_signal`` is the rank of the residual.
    Predictions for tickers with a missing feature on that date are dropped.
    """
    inputs = Inputs(spark, input_dir)
    signals = add_candidate_signals(get_finite_scores(inputs["candidate_scores"]))
    panel = filter_to_eras(
        common.load_feature_panel(inputs, panel_dir), inputs["candidate_scores"]
    )
    features = drop_incomplete(panel, FEATURES).select(
        "ticker", to_yyyymmdd(col("trade_date")).alias("friday_date"), *FEATURES
    )
    joined = materialize(join_large(signals.drop("raw_score"), features, LABEL_KEY))
    columns = ["model_name", "friday_date", "ticker", "signal", "explained"]
    residual = F.round(col("signal") - col("explained"), RESIDUAL_DECIMALS).alias(
        "neutral_signal"
    )
    fitted = add_fitted_values(
        joined, "signal", FEATURES, MODEL_ERA_KEY, "explained"
    ).select(*columns, residual)
    return add_percentile_rank(
        fitted, "neutral_signal", by=MODEL_ERA_KEY, output="neutral_signal"
    )


@job
def greedy_model_blend(
    spark: SparkSession, input_dir: str, *, rounds: int = 10
) -> DataFrame:
    """Build an ensemble by greedily adding the model that most improves its train score."""
    inputs = Inputs(spark, input_dir)
    signals = add_candidate_signals(inputs["candidate_scores"].distinct())
    selections = select_greedy_blend(
        signals, get_train_validation_labels(inputs.targets), rounds
    )
    schema = (
        "round_no int, model_name string, train_score double, validation_score double"
    )
    return literal_frame(spark, selections, schema)
