"""Format ranked rows as submissions, blend submissions, and validate them before upload."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    size,
    when,
)

from fridayrank.functions.dates import get_live_friday, to_yyyymmdd
from fridayrank.functions.numbers import cast_output, is_finite, round_score
from fridayrank.operators.ranking import add_percentile_rank
from fridayrank.settings import LIVE, VALIDATION

VALIDATION_ERRORS = ("missing_scores", "out_of_range", "unknown_tickers")


def union_validation_live(labelled: DataFrame, live: DataFrame) -> DataFrame:
    """Union labelled and live rows. Live rows get nulls for the label columns."""
    return labelled.unionByName(live, allowMissingColumns=True)


def fill_live_defaults(df: DataFrame, run_date: date) -> DataFrame:
    """Default a missing ``friday_date`` to the live Friday and ``data_type`` to ``live``."""
    defaults = {
        "friday_date": to_yyyymmdd(get_live_friday(run_date)),
        "data_type": lit(LIVE),
    }
    return df.withColumns(
        {
            name: coalesce(name, default) if name in df.columns else default
            for name, default in defaults.items()
        }
    )


def project_submission(df: DataFrame, ticker_col: str = "ticker") -> DataFrame:
    """Select the four submission columns, aliasing the ticker as ``ticker_col``."""
    return df.select(
        col("ticker").alias(ticker_col),
        cast_output("friday_date", "int"),
        "data_type",
        cast_output("signal", "double"),
    )


def price_signal(predictions: DataFrame) -> DataFrame:
    """Rank the validation and live predictions of each date together, excluding train rows."""
    rows = predictions.where(col("data_type").isin(VALIDATION, LIVE))
    rows = rows.select("ticker", "friday_date", "data_type", "prediction")
    tiebreakers = ["ticker", col("data_type") == LIVE]
    return project_submission(add_percentile_rank(rows, "prediction", ties=tiebreakers))


def blend_submissions(price: DataFrame, trend: DataFrame) -> DataFrame:
    """Rank each ticker by the mean of its price and trend signals, or by whichever is present."""
    signals = price.withColumnRenamed("signal", "price_signal").unionByName(
        trend.withColumnRenamed("signal", "trend_signal"), allowMissingColumns=True
    )
    data_type = when(bool_or(col("data_type") == LIVE), LIVE).otherwise(VALIDATION)
    means = signals.groupBy("ticker", "friday_date").agg(
        data_type.alias("data_type"),
        avg("price_signal").alias("price_signal"),
        avg("trend_signal").alias("trend_signal"),
    )
    mean_signal = (col("price_signal") + col("trend_signal")) / 2
    blended_signal = round_score(coalesce(mean_signal, "price_signal", "trend_signal"))
    return add_percentile_rank(means.withColumn("signal", blended_signal), "signal")


def flag_validation_errors(scores: DataFrame, universe: DataFrame) -> DataFrame:
    """Deduplicate predictions, adding a row count (``copies``) and an error array (``faults``)."""
    eligible = universe.select(col("bloomberg_ticker").alias("ticker")).distinct()
    deduplicated = (
        scores.groupBy(*scores.columns)
        .agg(count("*").alias("copies"))
        .join(eligible.withColumn("_eligible", lit(True)), "ticker", "left")
    )
    score = col("raw_score")
    conditions = (
        ~is_finite(score),
        is_finite(score) & ((score <= 0) | (score > 1)),
        col("_eligible").isNull(),
    )
    errors = [
        when(condition, name)
        for name, condition in zip(VALIDATION_ERRORS, conditions, strict=True)
    ]
    return deduplicated.select(
        *scores.columns, "copies", array_compact(array(*errors)).alias("faults")
    )


def build_validation_report(flagged: DataFrame, universe: DataFrame) -> DataFrame:
    """Count each validation error and the uncovered eligible tickers per model and date."""
    report = flagged.groupBy("model_name", "friday_date").agg(
        F.sum("copies").alias("n_rows"),
        F.sum(col("copies") - 1).alias("repeated_rows"),
        *[
            count_if(array_contains("faults", name)).alias(name)
            for name in VALIDATION_ERRORS
        ],
        count_if(size("faults") == 0).alias("valid_rows"),
    )
    n_eligible = universe.agg(count_distinct("bloomberg_ticker")).scalar()
    return report.withColumn("uncovered_tickers", n_eligible - col("valid_rows"))
