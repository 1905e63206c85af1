"""Point-in-time prices and RSI as of each Friday.

Both operators replace a range join with an equality key: each price is exploded to the few Fridays
in its validity interval, so no Friday is ever compared with a symbol's full history.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    dense_rank,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    max_by,
    row_number,
    sequence,
    when,
)

from fridayrank.functions.dates import (
    get_live_friday,
    next_friday,
    to_yyyymmdd,
    utc_date,
)
from fridayrank.functions.numbers import split_gain_loss, relative_strength_index
from fridayrank.operators.indicators import BY_SYMBOL, rsi
from fridayrank.operators.joins import join_large
from fridayrank.operators.logs import PRICE_KEY, filter_priced_rows
from fridayrank.operators.panel import filter_fridays
from fridayrank.settings import RSI_INTERVAL

MAX_AGE_DAYS = 14


def get_prices_as_of_fridays(
    prices: DataFrame, run_date: date, max_age_days: int = MAX_AGE_DAYS
) -> DataFrame:
    """Return each symbol's latest non-stale price as of every Friday through the live Friday."""
    trade_date = col("trade_date")
    friday = col("friday")
    next_trade_date = lead(trade_date).over(
        Window.partitionBy("yahoo").orderBy(trade_date)
    )
    valid_to = least(
        next_trade_date - 1, trade_date + max_age_days, get_live_friday(run_date)
    )
    as_of_prices = prices.withColumn("valid_to", valid_to).withColumn(
        "friday", _explode_fridays(next_friday(trade_date), col("valid_to"))
    )
    return as_of_prices.select(
        "yahoo",
        to_yyyymmdd(friday).alias("friday_date"),
        trade_date,
        "price",
        datediff(friday, trade_date).alias("age_days"),
    )


def compute_point_in_time_rsi(
    price_log: DataFrame, interval: int = RSI_INTERVAL
) -> DataFrame:
    """Compute ``price_known``, ``rsi_known`` and ``rsi_final`` per symbol and Friday with a price.

    The ``*_known`` values use only downloads from before the following Sunday, 00:00 UTC.
    """
    versions = _build_weekly_price_versions(price_log)
    latest_prices = versions.where(col("replaced_on").isNull()).select(
        *PRICE_KEY, "price"
    )
    final_rsi = filter_fridays(
        rsi(latest_prices, interval, by=BY_SYMBOL, output="rsi_final")
    )
    return join_large(
        final_rsi, _compute_as_of_rsi(versions, interval), PRICE_KEY, "left"
    ).select(*PRICE_KEY, "price_known", "rsi_known", "rsi_final")


def _build_weekly_price_versions(price_log: DataFrame) -> DataFrame:
    """Build each date's price versions, valid from Friday ``known_on`` until ``replaced_on``."""
    # A Saturday download still counts toward the preceding Friday.
    effective_fetch_date = date_sub(utc_date(col("fetched_at")), 1)
    known_on = next_friday(greatest(effective_fetch_date, "trade_date")).alias(
        "known_on"
    )
    versions = (
        filter_priced_rows(price_log)
        .groupBy(*PRICE_KEY, known_on)
        .agg(max_by("adj_close", "fetched_at").alias("price"))
    )
    version_window = Window.partitionBy("yahoo").orderBy("trade_date", "known_on")
    is_superseded = lead("trade_date").over(version_window) == col("trade_date")
    is_first_version = (
        ~lag("trade_date").over(version_window).eqNullSafe(col("trade_date"))
    )
    return versions.withColumns(
        {
            "replaced_on": when(is_superseded, lead("known_on").over(version_window)),
            "first_known_on": when(is_first_version, col("known_on")),
        }
    )


def _compute_as_of_rsi(versions: DataFrame, interval: int) -> DataFrame:
    symbol_window = Window.partitionBy("yahoo")
    ranked = versions.withColumn(
        "day_no", dense_rank().over(symbol_window.orderBy("trade_date"))
    )
    # A price expires once enough of the dates right after it are known to fill a lookback window.
    lookahead_window = symbol_window.orderBy("day_no").rangeBetween(1, interval + 1)
    expires_on = when(
        count("first_known_on").over(lookahead_window) == interval + 1,
        F.max("first_known_on").over(lookahead_window),
    )
    valid_to = least(
        date_sub(least("replaced_on", expires_on), 1),
        F.max("trade_date").over(symbol_window),
    )
    as_of_prices = ranked.withColumn("valid_to", valid_to).select(
        *PRICE_KEY,
        "price",
        _explode_fridays(col("known_on"), col("valid_to")).alias("friday")
    )

    recency_window = Window.partitionBy("yahoo", "friday").orderBy(desc("trade_date"))
    price_changes = as_of_prices.withColumns(
        {
            "recency": row_number().over(recency_window),
            "delta": col("price") - lead("price").over(recency_window),
        }
    ).where(col("recency") <= interval)
    gain, loss = split_gain_loss(col("delta"))
    rsi_value = relative_strength_index(F.sum(gain) / interval, F.sum(loss) / interval)
    friday_rsi = price_changes.groupBy("yahoo", "friday").agg(
        F.max(when(col("trade_date") == col("friday"), col("price"))).alias(
            "price_known"
        ),
        when(count("delta") == interval, rsi_value).alias("rsi_known"),
    )
    return friday_rsi.dropna(subset="price_known").withColumnRenamed(
        "friday", "trade_date"
    )


def _explode_fridays(first_friday: Column, end: Column) -> Column:
    """Generate one row per Friday from ``first_friday`` through the date ``end``, inclusive."""
    return explode(
        when(first_friday <= end, sequence(first_friday, end, expr("INTERVAL 7 DAYS")))
    )
