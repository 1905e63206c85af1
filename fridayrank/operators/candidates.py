"""Rank, score and compare predictions from multiple candidate models."""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    collect_list,
    count,
    first,
    greatest,
    lit,
    sqrt,
    struct,
    unix_date,
)

from fridayrank.functions.dates import get_live_friday, parse_yyyymmdd, to_yyyymmdd
from fridayrank.functions.numbers import is_finite, round_score, safe_ratio
from fridayrank.operators.joins import join_large
from fridayrank.operators.labels import LABEL_KEY, get_train_validation_labels
from fridayrank.operators.panel import (
    select_first_n,
    select_last_n,
    select_split,
    union_panels,
)
from fridayrank.operators.ranking import add_percentile_rank, with_position
from fridayrank.operators.scoring import era_scores
from fridayrank.settings import LIVE, VALIDATION

MODEL_ERA_KEY = ("friday_date", "model_name")
MODEL_SPLIT_KEY = ("model_name", "data_type")

_SUM_COLUMNS = ("n", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab")
_SUMS_SCHEMA = "model_a string, model_b string, friday_date int, " + ", ".join(
    f"{name} double" for name in _SUM_COLUMNS
)


def get_finite_scores(scores: DataFrame) -> DataFrame:
    """Return the distinct predictions that have a finite ``raw_score``."""
    return scores.where(is_finite(F.col("raw_score"))).distinct()


def add_candidate_signals(distinct_scores: DataFrame) -> DataFrame:
    """Add ``signal``, the percentile rank of the score within its model and date."""
    return add_percentile_rank(distinct_scores, "raw_score", by=MODEL_ERA_KEY)


def build_model_submissions(
    scores: DataFrame, targets: DataFrame, run_date: date
) -> DataFrame:
    """Return each model's validation and live predictions, with ``signal`` ranked per date.

    A prediction for the live Friday that already has a validation label is submitted as both.
    """
    finite_scores = get_finite_scores(scores)
    validation_keys = select_split(targets, VALIDATION).select(*LABEL_KEY)
    validation = join_large(finite_scores, validation_keys, LABEL_KEY, "left_semi")
    live = finite_scores.where(
        F.col("friday_date") == to_yyyymmdd(get_live_friday(run_date))
    )
    submissions = union_panels(
        validation.withColumn("data_type", lit(VALIDATION)),
        live.withColumn("data_type", lit(LIVE)),
    )
    tiebreakers = ["ticker", F.col("data_type") == LIVE]
    return add_percentile_rank(
        submissions, "raw_score", by=MODEL_ERA_KEY, ties=tiebreakers
    )


def compute_candidate_era_scores(scores: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each model's score for every train and validation era."""
    labelled_scores = join_large(
        get_finite_scores(scores), get_train_validation_labels(targets), LABEL_KEY
    )
    return era_scores(labelled_scores, "raw_score", by=MODEL_SPLIT_KEY)


def select_top_and_bottom_n(scores: DataFrame, n: int) -> DataFrame:
    """Select each model's top and bottom ``n`` scores per date, with ``side`` and ``place``."""
    finite_scores = get_finite_scores(scores)
    order_cols = ["raw_score", "ticker"]
    return union_panels(
        select_last_n(finite_scores, order_cols, n, MODEL_ERA_KEY).withColumn(
            "side", lit("top")
        ),
        select_first_n(finite_scores, order_cols, n, MODEL_ERA_KEY).withColumn(
            "side", lit("bottom")
        ),
    )


def compute_turnover(signals: DataFrame) -> DataFrame:
    """Compute ticker and signal turnover per model and date against exactly one week earlier."""
    abs_change = F.abs(
        F.col("signal") - _lag_one_week("signal", "model_name", "ticker")
    )
    weekly_stats = (
        signals.withColumn("day", unix_date(parse_yyyymmdd(F.col("friday_date"))))
        .withColumn("change", abs_change)
        .groupBy("model_name", "friday_date", "day")
        .agg(
            count("*").alias("n_tickers"),
            count("change").alias("n_common"),
            avg("change").alias("mean_abs_change"),
        )
    )
    previous_n_tickers = _lag_one_week("n_tickers", "model_name")
    n_dropped = coalesce(previous_n_tickers - F.col("n_common"), lit(0)).alias(
        "n_dropped"
    )
    return weekly_stats.select(
        "model_name",
        "friday_date",
        "n_tickers",
        "n_common",
        n_dropped,
        "mean_abs_change",
    )


def compute_pairwise_correlations(scores: DataFrame) -> DataFrame:
    """Compute the rank correlation of each model pair per date, over their common tickers.

    To avoid generating a row per ticker and model pair, each batch is pivoted into a
    ticker-by-model matrix, and matrix products give the partial sums for every pair.
    """
    # Positions give the same correlation as percentile ranks, and integer sums are exact.
    ranked = with_position(
        get_finite_scores(scores), ["raw_score", "ticker"], MODEL_ERA_KEY
    )
    ticker_ranks = (
        ranked.groupBy(*LABEL_KEY)
        .agg(collect_list(struct("model_name", "position")).alias("ranks"))
        .select("friday_date", "ranks.model_name", "ranks.position")
    )
    sums = (
        ticker_ranks.sortWithinPartitions("friday_date")
        .mapInPandas(_compute_pairwise_sums, _SUMS_SCHEMA)
        .groupBy("model_a", "model_b", "friday_date")
        .agg(*[F.sum(name).alias(name) for name in _SUM_COLUMNS])
    )
    n, sum_a, sum_b, sum_aa, sum_bb, sum_ab = (F.col(name) for name in _SUM_COLUMNS)
    covariance = n * sum_ab - sum_a * sum_b
    variance_product = (n * sum_aa - sum_a * sum_a) * (n * sum_bb - sum_b * sum_b)
    # Sums above 2**53 lose precision; clamp the denominator to keep the result within [-1, 1].
    correlation = safe_ratio(
        covariance, sqrt(greatest(variance_product, covariance * covariance))
    )
    return sums.select(
        "model_a",
        "model_b",
        "friday_date",
        n.cast("bigint").alias("n_common"),
        round_score(correlation).alias("correlation"),
    )


def _compute_pairwise_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for friday_date, tickers in batch.groupby("friday_date"):
            row_indices = np.repeat(
                np.arange(len(tickers)), tickers["position"].map(len)
            )
            col_indices, models = pd.factorize(
                np.concatenate(tickers["model_name"].values), sort=True
            )
            ranks = np.zeros((len(tickers), len(models)))
            ranks[row_indices, col_indices] = np.concatenate(tickers["position"].values)
            has_rank = (ranks > 0).astype(float)
            n_common = has_rank.T @ has_rank
            sums = ranks.T @ has_rank
            sums_of_squares = (ranks**2).T @ has_rank
            a, b = np.nonzero(np.triu(n_common, 1))
            matrices = (
                n_common,
                sums,
                sums.T,
                sums_of_squares,
                sums_of_squares.T,
                ranks.T @ ranks,
            )
            yield pd.DataFrame(
                {"model_a": models[a], "model_b": models[b], "friday_date": friday_date}
                | {
                    name: matrix[a, b]
                    for name, matrix in zip(_SUM_COLUMNS, matrices, strict=True)
                }
            )


def _lag_one_week(col: str, *by: str) -> Column:
    return first(col).over(Window.partitionBy(*by).orderBy("day").rangeBetween(-7, -7))
