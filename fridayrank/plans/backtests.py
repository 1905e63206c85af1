"""Jobs that backtest features, signals and their parameters against the labels."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    explode,
    lit,
    map_from_arrays,
)

from fridayrank.frames import literal_frame
from fridayrank.functions.numbers import cast_output
from fridayrank.models.boosting import DEFAULT_BOOSTING_PARAMS, BoostingParams
from fridayrank.models.selection import predict_walk_forward
from fridayrank.operators.features import (
    build_friday_features,
    deduplicate_ticker_prices,
)
from fridayrank.operators.indicators import TRAILING, rsi
from fridayrank.operators.joins import join_large
from fridayrank.operators.labels import (
    LABEL_KEY,
    join_targets,
    get_non_null_labels,
    get_train_validation_labels,
    build_training_set,
)
from fridayrank.operators.panel import (
    drop_incomplete,
    filter_fridays,
    select_split,
    union_panels,
)
from fridayrank.operators.scoring import (
    add_cumulative_era_score,
    era_scores,
    summarize_scores,
)
from fridayrank.operators.trends import (
    TIEBREAK_COLUMNS,
    compute_deviations_by_lookback,
    join_term_deviations,
)
from fridayrank.plans import common
from fridayrank.plans.registry import job
from fridayrank.settings import ERA_SIZE_THRESHOLD, FEATURES, SPLITS, TREND_WINDOW
from fridayrank.sources.inputs import Inputs
from fridayrank.storage.scratch import materialize

RSI_LOOKBACKS = (7, 14, 21, 28)
TREND_LOOKBACKS = (4, 8, 13, 26)


@job
def feature_era_scores(
    spark: SparkSession, input_dir: str, *, panel_dir: str | None = None
) -> DataFrame:
    """Screen the 12 lag features by scoring each as a standalone prediction."""
    labelled = select_split(
        common.load_labelled_features(Inputs(spark, input_dir), panel_dir), *SPLITS
    )
    unpivoted = labelled.unpivot(
        [*LABEL_KEY, "data_type", "target"], list(FEATURES), "feature", "value"
    )
    group_cols = ["feature", "data_type"]
    return summarize_scores(
        era_scores(unpivoted, "value", by=group_cols), group_cols
    ).drop("median_score")


@job
def quintile_target_profile(
    spark: SparkSession, input_dir: str, *, panel_dir: str | None = None
) -> DataFrame:
    """Compute the mean target for each combination of RSI and SMA quintiles, per split."""
    labelled = select_split(
        common.load_training_rows(Inputs(spark, input_dir), panel_dir), *SPLITS
    )
    quintiles = [
        cast_output("rsi_quintile", "int"),
        cast_output("sma_10_quintile", "int"),
    ]
    return labelled.groupBy("data_type", *quintiles).agg(
        count("*").alias("n_rows"),
        count_distinct("trade_date").alias("n_eras"),
        count_distinct("ticker").alias("n_tickers"),
        avg("target").alias("mean_target"),
    )


@job
def rsi_interval_sweep(
    spark: SparkSession, input_dir: str, *, lookbacks: Sequence[int] = RSI_LOOKBACKS
) -> DataFrame:
    """Score RSI as a signal for each lookback, in every era above the size threshold."""
    inputs = Inputs(spark, input_dir)
    prices = deduplicate_ticker_prices(
        common.load_price_snapshot(inputs), inputs.ticker_map
    )
    for lookback in lookbacks:
        prices = rsi(prices, lookback, output=f"rsi_{lookback}")
    rsi_by_lookback = map_from_arrays(
        lit(list(lookbacks)), array(*[f"rsi_{n}" for n in lookbacks])
    )
    labelled = join_targets(
        filter_fridays(prices), get_train_validation_labels(inputs.targets)
    ).select(
        *LABEL_KEY,
        "data_type",
        "target",
        explode(rsi_by_lookback).alias("lookback", "rsi"),
    )
    scores = era_scores(
        drop_incomplete(labelled, ["rsi"]), "rsi", by=["lookback", "data_type"]
    )
    return scores.where(col("n_rows") > ERA_SIZE_THRESHOLD)


@job
def walk_forward_backtest(
    spark: SparkSession,
    input_dir: str,
    *,
    blocks: int = 4,
    boosting: BoostingParams = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Refit the model on an expanding window and score the eras that follow.

    The features use the trailing moving average, so neither future labels nor future prices
    leak into any score.
    """
    inputs = Inputs(spark, input_dir)
    friday_features = build_friday_features(
        common.load_price_snapshot(inputs), inputs.ticker_map, TRAILING
    )
    training = build_training_set(friday_features.where("complete"), inputs.targets)
    folds = predict_walk_forward(training, blocks, boosting)
    if not folds:
        schema = (
            "friday_date int, fold int, past_rows bigint, n_rows bigint, score double"
        )
        return literal_frame(spark, [], schema)
    scores = era_scores(union_panels(*folds), by=["fold", "past_rows"])
    return scores.select("friday_date", "fold", "past_rows", "n_rows", "score")


@job
def trend_signal_backtest(
    spark: SparkSession, input_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Score the trend signal against the labels per week, and add the cumulative score."""
    inputs = Inputs(spark, input_dir)
    scores = _compute_trend_scores(
        _compute_lookback_deviations(inputs, run_date, [TREND_WINDOW]), inputs.targets
    )
    return add_cumulative_era_score(scores, ["lookback"]).drop("lookback")


@job
def trend_window_sweep(
    spark: SparkSession,
    input_dir: str,
    *,
    run_date: date | None = None,
    lookbacks: Sequence[int] = TREND_LOOKBACKS,
) -> DataFrame:
    """Summarise the trend signal's weekly scores for each rolling-mean lookback."""
    inputs = Inputs(spark, input_dir)
    deviations = materialize(_compute_lookback_deviations(inputs, run_date, lookbacks))
    signal_counts = deviations.groupBy("lookback").agg(count("*").alias("n_signals"))
    summary = summarize_scores(
        _compute_trend_scores(deviations, inputs.targets), ["lookback"]
    )
    return (
        literal_frame(spark, [(n,) for n in lookbacks], "lookback int")
        .join(signal_counts, "lookback", "left")
        .join(summary.drop("median_score"), "lookback", "left")
        .fillna(0, ["n_signals", "n_eras"])
    )


def _compute_lookback_deviations(
    inputs: Inputs, run_date: date, lookbacks: Sequence[int]
) -> DataFrame:
    """Return the unranked rows of the trend submission for each ``lookback``."""
    topic_deviations = compute_deviations_by_lookback(
        common.load_trend_weeks(inputs, run_date), lookbacks
    )
    return join_term_deviations(common.load_search_terms(inputs), topic_deviations)


def _compute_trend_scores(deviations: DataFrame, targets: DataFrame) -> DataFrame:
    """Score the deviations directly, since they have the same rank order as the signals."""
    # One ticker may have most of the series; materialize the labels so Spark can split skewed keys.
    labels = materialize(get_non_null_labels(targets).drop("data_type"))
    labelled = join_large(deviations, labels, LABEL_KEY)
    return era_scores(labelled, "deviation", by=["lookback"], ties=TIEBREAK_COLUMNS)
