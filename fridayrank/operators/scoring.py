"""Score predictions per era and summarise the scores.

A score table has one row per group and date, so group size is bounded by the number of dates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, median, stddev_samp, when

from fridayrank.functions.numbers import safe_ratio, score_sign
from fridayrank.operators.indicators import add_rolling_mean
from fridayrank.operators.ranking import SortOrder, compute_rank_correlation
from fridayrank.settings import ROLLING_ERAS

BY_SPLIT = ("data_type",)


def era_scores(
    df: DataFrame,
    prediction: str = "prediction",
    *,
    by: Sequence[str] = BY_SPLIT,
    ties: SortOrder = ("ticker",),
) -> DataFrame:
    """Correlate the raw target with the prediction's rank, per group and ``friday_date``.

    Only the prediction is ranked, so this is not Spearman's correlation.
    """
    scores = compute_rank_correlation(
        df, [prediction, *ties], "target", ["friday_date", *by]
    )
    return scores.select(*by, "friday_date", "n_rows", "score")


def hit_rate(score: Column) -> Column:
    """Aggregate to the fraction of positive scores. Zero and null scores count as misses."""
    return safe_ratio(count_if(score_sign(score) == 1), count("*"))


def summarize_scores(scores: DataFrame, by: Sequence[str] = BY_SPLIT) -> DataFrame:
    """Compute the era count, mean, exact median, standard deviation and hit rate per group."""
    return scores.groupBy(*by).agg(
        count("*").alias("n_eras"),
        avg("score").alias("mean_score"),
        median("score").alias("median_score"),
        stddev_samp("score").alias("std_score"),
        hit_rate(col("score")).alias("hit_rate"),
    )


def add_pseudo_sharpe(summary: DataFrame) -> DataFrame:
    """Add the mean and median scores divided by the standard deviation, not annualised."""
    return summary.withColumns(
        {
            "mean_sharpe": safe_ratio(col("mean_score"), col("std_score")),
            "median_sharpe": safe_ratio(col("median_score"), col("std_score")),
        }
    )


def build_evaluation_report(
    scores: DataFrame, by: Sequence[str] = BY_SPLIT
) -> DataFrame:
    """Return the era count and the six evaluation metrics per group."""
    return add_pseudo_sharpe(summarize_scores(scores, by)).select(
        *by,
        "n_eras",
        "mean_score",
        "median_score",
        "std_score",
        "mean_sharpe",
        "median_sharpe",
        "hit_rate",
    )


def add_rolling_era_score(
    scores: DataFrame, n: int = ROLLING_ERAS, by: Sequence[str] = BY_SPLIT
) -> DataFrame:
    """Add ``rolling_score``, the mean of the last ``n`` scores; null unless all are present."""
    return add_rolling_mean(
        scores, "score", n, by=by, order="friday_date", output="rolling_score"
    )


def add_cumulative_era_score(
    scores: DataFrame, by: Sequence[str] = BY_SPLIT
) -> DataFrame:
    """Add ``cumulative_score``, a running sum that is null for unscored eras but does not reset."""
    running_sum = F.sum("score").over(Window.partitionBy(*by).orderBy("friday_date"))
    return scores.withColumn(
        "cumulative_score", when(col("score").isNotNull(), running_sum)
    )


def build_score_curves(scores: DataFrame, by: Sequence[str] = BY_SPLIT) -> DataFrame:
    """Return each era's score with its rolling mean and running sum."""
    return add_cumulative_era_score(
        add_rolling_era_score(scores.drop("n_rows"), by=by), by
    )
