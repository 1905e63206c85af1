"""Join features and predictions to the published labels."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from fridayrank.functions.dates import get_live_friday, parse_yyyymmdd, to_yyyymmdd
from fridayrank.functions.numbers import finite_or_null, is_finite
from fridayrank.operators.joins import join_large
from fridayrank.operators.panel import (
    drop_incomplete,
    filter_fridays,
    is_complete,
    select_split,
)
from fridayrank.settings import ERA_SIZE_THRESHOLD, SPLITS
from fridayrank.storage.scratch import materialize

LABEL_KEY = ("ticker", "friday_date")


def deduplicate_labels(targets: DataFrame) -> DataFrame:
    """Return one row per ticker and date, replacing non-finite targets with null.

    Rows that share a key are exact duplicates. Grouping by the key alone lets the next join reuse
    the shuffle.
    """
    return targets.groupBy(*LABEL_KEY).agg(
        F.max("data_type").alias("data_type"),
        F.max(finite_or_null(col("target"))).alias("target"),
    )


def get_non_null_labels(targets: DataFrame) -> DataFrame:
    """Return the deduplicated labels that have a finite target, regardless of ``data_type``."""
    return deduplicate_labels(targets.where(is_finite(col("target"))))


def get_train_validation_labels(targets: DataFrame) -> DataFrame:
    """Return the deduplicated train and validation labels that have a finite target."""
    return get_non_null_labels(select_split(targets, *SPLITS))


def validate_label_dates(targets: DataFrame) -> None:
    """Raise if any ``friday_date`` is invalid, since that label would silently fail to join."""
    targets.agg(F.max(parse_yyyymmdd(col("friday_date")))).first()


def join_targets(
    features: DataFrame, labels: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``friday_date``, ``data_type`` and ``target`` from deduplicated labels to daily rows."""
    keyed_features = features.withColumn("friday_date", to_yyyymmdd(col("trade_date")))
    return join_large(keyed_features, labels, LABEL_KEY, how).select(
        *keyed_features.columns, "data_type", "target"
    )


def filter_to_eras(features: DataFrame, weekly_df: DataFrame) -> DataFrame:
    """Keep the daily rows that match a ``friday_date`` in ``weekly_df``, regardless of weekday."""
    # Safe to broadcast: one row per calendar date, regardless of the number of tickers.
    eras = broadcast(weekly_df.select(col("friday_date").alias("_era")).distinct())
    return features.join(
        eras, to_yyyymmdd(col("trade_date")) == col("_era"), "left_semi"
    )


def filter_large_eras(df: DataFrame, threshold: int = ERA_SIZE_THRESHOLD) -> DataFrame:
    """Keep the dates that have more than ``threshold`` rows. ``df`` is read twice."""
    large_eras = df.groupBy("trade_date").count().where(col("count") > threshold)
    # Safe to broadcast: one row per calendar date, regardless of the number of tickers.
    return df.join(broadcast(large_eras), "trade_date", "left_semi").select(df.columns)


def build_training_set(
    features: DataFrame, targets: DataFrame, threshold: int = ERA_SIZE_THRESHOLD
) -> DataFrame:
    """Return the complete, labelled Friday rows of large eras, regardless of ``data_type``."""
    validate_label_dates(targets)
    labelled = join_targets(filter_fridays(features), get_non_null_labels(targets))
    return filter_large_eras(materialize(drop_incomplete(labelled)), threshold)


def build_training_and_live_sets(
    friday_features: DataFrame, targets: DataFrame, run_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``select_model_inputs`` into a training set and live rows.

    The training set matches ``build_training_set``. Both results read one materialized table.
    """
    validate_label_dates(targets)
    joined = join_targets(friday_features, get_non_null_labels(targets), "left")
    is_labelled = col("complete") & is_complete(joined, ["data_type", "target"])
    is_live = col("trade_date") == get_live_friday(run_date)
    eligible_rows = materialize(joined.where(is_labelled | is_live))
    return filter_large_eras(eligible_rows.where(is_labelled)), eligible_rows.where(
        is_live
    ).select(friday_features.columns)
