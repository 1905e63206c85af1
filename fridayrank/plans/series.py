"""Time series jobs that run per symbol in the price log or per topic in the trend log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fridayrank.operators import trends
from fridayrank.operators.indicators import (
    BY_SYMBOL,
    TRAILING,
    add_price_delta,
    rsi,
    add_sma,
    compute_wilder_rsi,
)
from fridayrank.operators.logs import get_latest_trends
from fridayrank.operators.panel import (
    select_first_n,
    select_last_n,
    sort_panel,
    union_panels,
)
from fridayrank.operators.point_in_time import (
    get_prices_as_of_fridays,
    compute_point_in_time_rsi,
)
from fridayrank.operators.quantiles import add_quantile_buckets
from fridayrank.plans import common
from fridayrank.plans.registry import job
from fridayrank.sources.inputs import Inputs
from fridayrank.storage.scratch import materialize, resolve_output_folder
from fridayrank.storage.table import Table


@job
def price_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each symbol's gain, loss and return relative to its previous price."""
    return add_price_delta(
        common.load_all_prices(Inputs(spark, input_dir)), by=BY_SYMBOL
    )


@job
def price_rsi(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the 14-period relative strength index (RSI) for every symbol and date."""
    return rsi(common.load_all_prices(Inputs(spark, input_dir)), by=BY_SYMBOL)


@job
def smoothed_rsi(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute Wilder's RSI, which is recursively smoothed over each symbol's full history."""
    return compute_wilder_rsi(
        common.load_all_prices(Inputs(spark, input_dir)), by=BY_SYMBOL
    )


@job
def price_moving_averages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the trailing 10-row moving average and the full-history variant the model uses."""
    prices = common.load_all_prices(Inputs(spark, input_dir))
    trailing_sma_df = add_sma(
        prices, mode=TRAILING, by=BY_SYMBOL, output="sma_trailing"
    )
    return add_sma(trailing_sma_df, by=BY_SYMBOL, output="sma_whole")


@job
def rsi_quintiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each symbol's RSI to a quintile (0 to 4) within each date."""
    bucketed = add_quantile_buckets(
        materialize(price_rsi(spark, input_dir).drop("price")), ["rsi"]
    )
    return bucketed.select("yahoo", "trade_date", "rsi", "rsi_quintile")


@job
def friday_asof_prices(
    spark: SparkSession, input_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Return each symbol's close as of every Friday, forward-filling gaps of up to two weeks."""
    return get_prices_as_of_fridays(
        common.load_all_prices(Inputs(spark, input_dir)), run_date
    )


@job
def point_in_time_rsi(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each Friday's point-in-time RSI, as known that weekend, with its revised value."""
    return compute_point_in_time_rsi(Inputs(spark, input_dir)["prices_raw"])


@job
def latest_rows_per_symbol(
    spark: SparkSession, input_dir: str, *, n: int = 5
) -> DataFrame:
    """Return the latest ``n`` prices per symbol, where ``recency`` 1 is the most recent."""
    latest = select_last_n(
        common.load_all_prices(Inputs(spark, input_dir)), ["trade_date"], n, BY_SYMBOL
    )
    return latest.select("yahoo", col("place").alias("recency"), "trade_date", "price")


@job
def sorted_panel_ends(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None, n: int = 5
) -> DataFrame:
    """Write all prices to ``sorted_prices`` in date order; return the first and last ``n`` rows."""
    sort_cols = ["trade_date", "yahoo"]
    prices = common.load_all_prices(Inputs(spark, input_dir)).select(
        *sort_cols, "price"
    )
    table = Table(spark, f"{resolve_output_folder(spark, output_dir)}/sorted_prices")
    panel = table.replace(sort_panel(prices, "yahoo"))
    rank = col("place").cast("bigint")
    head = select_first_n(panel, sort_cols, n).withColumn("row_no", rank)
    tail = select_last_n(panel, sort_cols, n).withColumn(
        "row_no", panel.count() + 1 - rank
    )
    return union_panels(head, tail.where(col("row_no") > n)).select(
        "row_no", *panel.columns
    )


@job
def trend_deviation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each topic's weekly deviation from its 13-week mean interest over all history."""
    weekly_trends = get_latest_trends(Inputs(spark, input_dir)["trends_raw"])
    return trends.add_trend_deviation(weekly_trends.drop("fetched_at"))
