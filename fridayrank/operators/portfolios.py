"""Backtest a model's signals: long the top quintile, short the bottom one, rebalance weekly."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    datediff,
    greatest,
    lead,
    lit,
    when,
)

from fridayrank.functions.dates import parse_yyyymmdd
from fridayrank.operators.joins import join_skewed, join_large
from fridayrank.operators.symbols import build_lookup

LONG_THRESHOLD = 0.8
SHORT_THRESHOLD = 0.2
HOLDING_DAYS = 7


def compute_weekly_returns(friday_prices: DataFrame) -> DataFrame:
    """Compute each symbol's ``week_return`` to the next Friday, where both prices are positive."""
    window = Window.partitionBy("yahoo").orderBy("friday_date")
    friday = parse_yyyymmdd(col("friday_date"))
    price = col("price")
    has_next_week = datediff(lead(friday).over(window), friday) == HOLDING_DAYS
    week_return = when(has_next_week, lead(price).over(window) / price - 1).alias(
        "week_return"
    )
    returns = friday_prices.where(price > 0).select("yahoo", "friday_date", week_return)
    return returns.where(col("week_return").isNotNull())


def compute_long_short_returns(
    signals: DataFrame, ticker_map: DataFrame, returns: DataFrame
) -> DataFrame:
    """Compute leg sizes, mean leg returns and the spread for each model and date with both legs.

    Positions are assigned to legs before returns are joined; those without a return are dropped.
    """
    is_long = col("signal") > LONG_THRESHOLD
    is_short = col("signal") <= SHORT_THRESHOLD
    symbols = build_lookup(ticker_map, "to_vendor").withColumnRenamed(
        "bloomberg_ticker", "ticker"
    )
    positions = join_skewed(signals.where(is_long | is_short), symbols, "ticker")
    leg_stats = (
        join_large(positions, returns, ["yahoo", "friday_date"])
        .groupBy("model_name", "friday_date")
        .agg(
            count_if(is_long).alias("n_long"),
            count_if(is_short).alias("n_short"),
            avg(when(is_long, col("week_return"))).alias("long_return"),
            avg(when(is_short, col("week_return"))).alias("short_return"),
        )
    )
    two_sided = leg_stats.where((col("n_long") > 0) & (col("n_short") > 0))
    return two_sided.withColumn(
        "spread_return", col("long_return") - col("short_return")
    )


def with_drawdown(spreads: DataFrame) -> DataFrame:
    """Add each model's uncompounded cumulative return and drawdown, flooring the peak at 0."""
    window = Window.partitionBy("model_name").orderBy("friday_date")
    return_col = "cumulative_return"
    cumulative = spreads.withColumn(return_col, F.sum("spread_return").over(window))
    peak = greatest(F.max(return_col).over(window), lit(0.0))
    return cumulative.withColumn("drawdown", peak - col(return_col))
