"""Tune boosting rounds and tree depth, select features, and run walk-forward validation."""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from fridayrank.concurrency import run_concurrently
from fridayrank.models.boosting import (
    BoostingParams,
    AggregatedDataset,
    get_feature_importances,
    predict_signal,
    compute_rmse_by_round,
    compute_rmse_by_split,
    train_model,
    train_with_early_stopping,
    train_fixed_rounds,
)
from fridayrank.settings import TRAIN, VALIDATION

# Fraction of each fold's past dates held out for early stopping, taken from the most recent.
HOLDOUT_FRACTION = 0.2


class Trial(NamedTuple):
    """A fitted model and its RMSE on each split."""

    model: PipelineModel
    rmse: dict[str, float]


def compute_learning_curves(
    cells: AggregatedDataset, boosting: BoostingParams
) -> dict[str, list[float]]:
    """Compute each split's RMSE per round, with early stopping if there is a validation split."""
    if VALIDATION not in cells.splits:
        model = train_fixed_rounds(cells, boosting.max_rounds, boosting)
        return {TRAIN: compute_rmse_by_round(model, cells, TRAIN)}
    model, validation_rmse = train_with_early_stopping(cells, boosting)
    return {
        TRAIN: compute_rmse_by_round(model, cells, TRAIN),
        VALIDATION: validation_rmse,
    }


def run_depth_trials(
    cells: AggregatedDataset, depths: Sequence[int], boosting: BoostingParams
) -> dict[int, Trial]:
    """Train one model per tree depth concurrently on the same dataset."""
    trial_fns = [
        partial(_run_trial, cells, replace(boosting, max_depth=depth))
        for depth in depths
    ]
    return dict(
        zip(depths, run_concurrently(cells.frame.sparkSession, *trial_fns), strict=True)
    )


def run_backward_elimination(
    cells: AggregatedDataset, boosting: BoostingParams
) -> Iterator[Trial]:
    """Yield one trial per feature set, dropping the least important feature until one remains."""
    while True:
        trial = _run_trial(cells, boosting)
        yield trial
        if len(cells.features) == 1:
            return
        least_important, _ = get_feature_importances(trial.model)[-1]
        cells = cells.without(least_important)


def predict_walk_forward(
    df: DataFrame, n_blocks: int, boosting: BoostingParams
) -> list[DataFrame]:
    """Split dates into consecutive blocks and score each with a model trained on earlier blocks.

    Returns one DataFrame of predictions per ``fold``. The ``past_rows`` column holds the number of
    historical rows available to that fold's model.
    """
    date_col = col("friday_date")
    # Collects only one row per calendar date.
    row_counts = dict(df.groupBy(date_col).count().collect())
    block_by_date = {
        date: n_blocks * index // len(row_counts)
        for index, date in enumerate(sorted(row_counts))
    }

    def predict_fold(fold: int) -> DataFrame:
        past_dates = [date for date, block in block_by_date.items() if block < fold]
        test_dates = [date for date, block in block_by_date.items() if block == fold]
        history_df = _assign_holdout_split(
            df.where(date_col <= past_dates[-1]), past_dates
        )
        model = train_model(AggregatedDataset.from_rows(history_df), boosting)
        n_past_rows = lit(sum(row_counts[date] for date in past_dates)).cast("bigint")
        scored_df = predict_signal(
            model, df.where(date_col.between(test_dates[0], test_dates[-1]))
        )
        return scored_df.withColumns({"fold": lit(fold), "past_rows": n_past_rows})

    folds = sorted(set(block_by_date.values()) - {0})
    return run_concurrently(
        df.sparkSession, *[partial(predict_fold, fold) for fold in folds]
    )


def _assign_holdout_split(df: DataFrame, dates: Sequence[int]) -> DataFrame:
    """Hold out the latest dates for validation, or split by ticker hash if there is only one."""
    if len(dates) > 1:
        is_held_out = (
            col("friday_date") >= dates[-max(round(len(dates) * HOLDOUT_FRACTION), 1)]
        )
    else:
        bucket = pmod(xxhash64("ticker"), lit(100))
        is_held_out = bucket > max(
            df.agg(F.min(bucket)).first()[0], 99 - 100 * HOLDOUT_FRACTION
        )
    return df.withColumn("data_type", when(is_held_out, VALIDATION).otherwise(TRAIN))


def _run_trial(cells: AggregatedDataset, boosting: BoostingParams) -> Trial:
    model = train_model(cells, boosting)
    return Trial(model, compute_rmse_by_split(model, cells))
