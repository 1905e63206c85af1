"""Build the daily feature panel and this week's live rows from current prices."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, lead, lit, size, when

from fridayrank.functions.dates import is_friday, get_live_friday
from fridayrank.operators.indicators import WHOLE_HISTORY
from fridayrank.operators.joins import materialize_lookup
from fridayrank.operators.packs import is_packed, short_rows, unpack
from fridayrank.operators.panel import (
    filter_dates,
    drop_incomplete,
    filter_fridays,
    filter_history,
    is_complete,
    normalize_panel,
)
from fridayrank.operators.quantiles import compute_quantile_cuts
from fridayrank.operators.series import (
    select_daily_indicators,
    compute_indicator_chunks,
    compute_lagged_quintiles,
)
from fridayrank.operators.symbols import map_universe_to_vendor, map_vendor_to_canonical
from fridayrank.settings import FEATURES, HISTORY_START, INDICATORS
from fridayrank.storage.scratch import materialize

# Skew threshold: the maximum number of symbol histories per ticker to process in a single task.
MAX_SYMBOLS_PER_TICKER = 100


def build_price_snapshot(
    prices: DataFrame,
    universe: DataFrame,
    ticker_map: DataFrame,
    start: date = HISTORY_START,
) -> DataFrame:
    """Return the current prices of eligible symbols as ``trade_date, ticker, price``.

    Each symbol is mapped back to its canonical ticker. The ticker may be null, and multiple
    symbols may map to the same one. Packed input produces packed output.
    """
    symbols = map_universe_to_vendor(universe, ticker_map).select("yahoo").distinct()
    ticker_lookup = materialize_lookup(map_vendor_to_canonical(symbols, ticker_map))
    if is_packed(prices):
        packed_df = _filter_packs_since(prices, start).join(ticker_lookup, "yahoo")
        return packed_df.select(
            "trade_date", col("bloomberg_ticker").alias("ticker"), "price"
        )
    mapped_prices = filter_history(prices, start).join(ticker_lookup, "yahoo")
    return normalize_panel(mapped_prices, "trade_date", "bloomberg_ticker", "adj_close")


def deduplicate_ticker_prices(snapshot: DataFrame, ticker_map: DataFrame) -> DataFrame:
    """Return one row per non-null ticker and date, keeping the highest price across symbols.

    Downstream windows partition by ticker, and this step shares their shuffle. That is only safe
    when no ticker has many symbols; skewed input is pre-aggregated instead.
    """
    valid_prices = drop_incomplete(snapshot, ["ticker"])
    if _has_skewed_ticker(ticker_map):
        return _aggregate_max_prices(valid_prices)
    ticker_window = Window.partitionBy("ticker").orderBy("trade_date", "price")
    is_highest = ~lead("trade_date").over(ticker_window).eqNullSafe(col("trade_date"))
    max_prices = valid_prices.withColumn("is_highest", is_highest).where("is_highest")
    return max_prices.select("ticker", "trade_date", "price")


def build_price_features(
    snapshot: DataFrame, ticker_map: DataFrame, sma_mode: str = WHOLE_HISTORY
) -> DataFrame:
    """Build the feature panel: two indicators per ticker, their quintiles per date, and lags.

    Features are computed over all days, before any label or weekday filter. The snapshot may be
    packed.
    """
    return _build_panel(snapshot, ticker_map, sma_mode, lit(True))


def build_friday_features(
    snapshot: DataFrame, ticker_map: DataFrame, sma_mode: str = WHOLE_HISTORY
) -> DataFrame:
    """Build the ``select_model_inputs`` result without generating rows for other weekdays."""
    return select_model_inputs(
        _build_panel(snapshot, ticker_map, sma_mode, is_friday(col("trade_date")))
    )


def select_model_inputs(panel: DataFrame) -> DataFrame:
    """Select the key and feature columns of Friday rows with no missing features.

    ``complete`` flags rows whose other columns were also populated, which training requires.
    """
    return _select_friday_features(panel.withColumn("complete", is_complete(panel)))


def select_live_rows(features: DataFrame, run_date: date) -> DataFrame:
    """Select the rows dated exactly on the live Friday that have no missing features."""
    return drop_incomplete(filter_dates(features, get_live_friday(run_date)), FEATURES)


def _filter_packs_since(packed_df: DataFrame, start: date) -> DataFrame:
    dates = col("trade_date")
    n_before_start = size(F.filter(dates, lambda day: day < start))

    def trim_array(name: str) -> Column:
        trimmed = F.slice(name, n_before_start + 1, size(dates))
        return when(dates[0] < start, trimmed).otherwise(col(name))

    return packed_df.where(element_at(dates, -1) >= start).select(
        "yahoo",
        trim_array("trade_date").alias("trade_date"),
        trim_array("adj_close").alias("price"),
    )


def _has_skewed_ticker(ticker_map: DataFrame) -> bool:
    symbol_counts = (
        drop_incomplete(ticker_map, ["bloomberg_ticker"])
        .groupBy("bloomberg_ticker")
        .count()
    )
    return not symbol_counts.where(col("count") > MAX_SYMBOLS_PER_TICKER).isEmpty()


def _aggregate_max_prices(prices: DataFrame) -> DataFrame:
    return prices.groupBy("ticker", "trade_date").agg(F.max("price").alias("price"))


def _build_panel(
    snapshot: DataFrame, ticker_map: DataFrame, sma_mode: str, output_filter: Column
) -> DataFrame:
    valid_prices = drop_incomplete(snapshot, ["ticker", "trade_date"])
    prices = (
        _aggregate_max_prices(unpack(valid_prices))
        if _has_skewed_ticker(ticker_map)
        else valid_prices
    )
    with short_rows(prices.sparkSession):
        indicator_chunks = materialize(compute_indicator_chunks(prices, sma_mode))
    quantile_cuts = compute_quantile_cuts(
        select_daily_indicators(indicator_chunks), INDICATORS
    )
    return compute_lagged_quintiles(indicator_chunks, quantile_cuts, output_filter)


def _select_friday_features(panel: DataFrame) -> DataFrame:
    friday_rows = drop_incomplete(filter_fridays(panel), FEATURES)
    return friday_rows.select("ticker", "trade_date", *FEATURES, "complete")
