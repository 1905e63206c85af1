"""Jobs that compare variants of the price model on the validation split."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, posexplode

from fridayrank.frames import literal_frame
from fridayrank.models.boosting import (
    DEFAULT_BOOSTING_PARAMS,
    BoostingParams,
    AggregatedDataset,
    get_feature_importances,
    predict_signal,
    save_model,
)
from fridayrank.models.selection import (
    run_backward_elimination,
    run_depth_trials,
    compute_learning_curves,
)
from fridayrank.operators.panel import select_split
from fridayrank.operators.scoring import era_scores
from fridayrank.plans import common
from fridayrank.plans.registry import job
from fridayrank.settings import SPLITS, TRAIN, VALIDATION
from fridayrank.sources.inputs import Inputs
from fridayrank.storage.scratch import materialize, resolve_output_folder

DEPTHS = (2, 4, 6, 8)
# Maximum drop in mean era score for a feature subset to count as equivalent to the full set.
SCORE_TOLERANCE = 0.005


@job
def validation_curve(
    spark: SparkSession,
    input_dir: str,
    *,
    panel_dir: str | None = None,
    boosting: BoostingParams = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Report train and validation RMSE after each boosting round, and flag the best round.

    ``price_model_train`` stops at the first round that doesn't improve. The curve runs for at
    least ten rounds, so it also shows whether more early-stopping patience would have helped.
    """
    schema = "round_no int, train_rmse double, validation_rmse double, is_best boolean"
    dataset = AggregatedDataset.from_rows(
        common.load_labelled_features(Inputs(spark, input_dir), panel_dir)
    )
    if TRAIN not in dataset.splits:
        return literal_frame(spark, [], schema)
    curves = compute_learning_curves(dataset, boosting)
    train_rmse = curves[TRAIN]
    validation_rmse = curves.get(VALIDATION)
    best_index = (
        validation_rmse.index(min(validation_rmse))
        if validation_rmse
        else len(train_rmse) - 1
    )
    report = [
        (
            index + 1,
            rmse,
            validation_rmse[index] if validation_rmse else None,
            index == best_index,
        )
        for index, rmse in enumerate(train_rmse)
    ]
    return literal_frame(spark, report, schema)


@job
def model_depth_search(
    spark: SparkSession,
    input_dir: str,
    *,
    panel_dir: str | None = None,
    output_dir: str | None = None,
    depths: Sequence[int] = DEPTHS,
    boosting: BoostingParams = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Compare tree depths by validation RMSE, and save the best model as ``best_depth_model``.

    The weekly ``price_model`` is not modified.
    """
    schema = (
        "max_depth int, train_rows bigint, validation_rows bigint, "
        "train_rmse double, validation_rmse double, chosen boolean"
    )
    dataset = AggregatedDataset.from_rows(
        common.load_labelled_features(Inputs(spark, input_dir), panel_dir)
    )
    if set(dataset.splits) != set(SPLITS):
        return literal_frame(spark, [], schema)
    trials = run_depth_trials(dataset, depths, boosting)
    best_depth = min(trials, key=lambda depth: (trials[depth].rmse[VALIDATION], depth))
    save_model(
        spark,
        trials[best_depth].model,
        f"{resolve_output_folder(spark, output_dir)}/best_depth_model",
    )
    row_counts = [dataset.splits[split].n_rows for split in SPLITS]
    report = [
        (
            depth,
            *row_counts,
            trial.rmse[TRAIN],
            trial.rmse[VALIDATION],
            depth == best_depth,
        )
        for depth, trial in trials.items()
    ]
    return literal_frame(spark, report, schema)


@job
def feature_subset_search(
    spark: SparkSession,
    input_dir: str,
    *,
    panel_dir: str | None = None,
    slack: float = SCORE_TOLERANCE,
    boosting: BoostingParams = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Run backward elimination to find the smallest feature set that scores as well as the full set.

    Returns one row per fit, with ``features`` in descending order of importance and the mean era
    score as ``validation_score``. ``chosen`` flags the smallest set within ``slack`` of the full
    set's score, or the full set if no era can be scored.
    """
    schema = (
        "n_features int, features string, weakest_feature string, train_rmse double, "
        "validation_rmse double, validation_score double, chosen boolean"
    )
    labelled_df = common.load_labelled_features(Inputs(spark, input_dir), panel_dir)
    dataset = AggregatedDataset.from_rows(labelled_df)
    if set(dataset.splits) != set(SPLITS):
        return literal_frame(spark, [], schema)
    trials = list(run_backward_elimination(dataset, boosting))
    scores = _compute_mean_era_scores(
        [trial.model for trial in trials], select_split(labelled_df, VALIDATION)
    )
    chosen_step = find_last_within_tolerance(scores, slack)
    report = []
    for step, (trial, score) in enumerate(zip(trials, scores, strict=True)):
        features = [name for name, _ in get_feature_importances(trial.model)]
        rmses = [trial.rmse[split] for split in SPLITS]
        report.append(
            (
                len(features),
                " ".join(features),
                features[-1],
                *rmses,
                score,
                step == chosen_step,
            )
        )
    return literal_frame(spark, report, schema)


def find_last_within_tolerance(scores: Sequence[float | None], slack: float) -> int:
    """Return the index of the last non-null score at most ``slack`` below the first (0 if that is null)."""
    if scores[0] is None:
        return 0
    threshold = scores[0] - slack
    return max(
        step
        for step, score in enumerate(scores)
        if score is not None and score >= threshold
    )


def _compute_mean_era_scores(models: Sequence, df: DataFrame) -> list[float | None]:
    """Compute each model's mean era score on ``df``, scanning it once for all models."""
    prediction_cols = [f"prediction_{step}" for step in range(len(models))]
    for model, prediction_col in zip(models, prediction_cols, strict=True):
        df = predict_signal(model, df, prediction_col)
    # Ranking scans its input twice, so materialize to avoid running every model twice.
    df = materialize(df.select("ticker", "friday_date", "target", *prediction_cols))
    predictions = posexplode(array(*prediction_cols)).alias("step", "prediction")
    scores = era_scores(
        df.select("ticker", "friday_date", "target", predictions), by=["step"]
    )
    mean_scores = dict(scores.groupBy("step").agg(avg("score")).collect())
    return [mean_scores[step] for step in range(len(models))]
