"""Jobs that compute single-pass, bounded-error approximations using mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from fridayrank.operators.candidates import MODEL_ERA_KEY, get_finite_scores
from fridayrank.operators.logs import filter_priced_rows
from fridayrank.operators.quantiles import approx_quantiles
from fridayrank.operators.ranking import add_approx_percentile_rank
from fridayrank.operators.summaries import estimate_coverage
from fridayrank.plans.registry import job
from fridayrank.plans.series import price_changes, price_rsi
from fridayrank.settings import QUINTILES
from fridayrank.sources.inputs import Inputs

RETURN_PERCENTILES = (1, 5, 50, 95, 99)


@job
def approx_rsi_quintile_edges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the four RSI quintile edges for each date."""
    probabilities = {edge_no: edge_no / QUINTILES for edge_no in range(1, QUINTILES)}
    rsi_df = price_rsi(spark, input_dir)
    return approx_quantiles(
        rsi_df, "rsi", "trade_date", probabilities, label="edge_no", output="edge"
    )


@job
def approx_return_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns per year to bound plausible moves."""
    probabilities = {pct: pct / 100 for pct in RETURN_PERCENTILES}
    returns = price_changes(spark, input_dir).withColumn(
        "trade_year", year("trade_date")
    )
    return approx_quantiles(
        returns,
        "day_return",
        "trade_year",
        probabilities,
        label="pct",
        output="return_at",
    )


@job
def approx_signal_ranks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert each model's predictions to percentile ranks per date, accurate to within 0.01."""
    scores = get_finite_scores(Inputs(spark, input_dir)["candidate_scores"])
    ranked = add_approx_percentile_rank(scores, "raw_score", MODEL_ERA_KEY)
    return ranked.select("model_name", "friday_date", "ticker", "raw_score", "signal")


@job
def approx_symbol_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate how many symbols and symbol-days have prices per month, per year and overall."""
    return estimate_coverage(filter_priced_rows(Inputs(spark, input_dir)["prices_raw"]))
