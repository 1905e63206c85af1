"""Shared loading and preparation steps that jobs run on an input directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from fridayrank.operators.features import (
    build_friday_features,
    select_model_inputs,
    build_price_features,
    build_price_snapshot,
)
from fridayrank.operators.indicators import TRAILING
from fridayrank.operators.labels import build_training_set
from fridayrank.operators.logs import (
    current_prices,
    get_latest_trends,
    get_symbol_prices,
)
from fridayrank.operators.panel import union_panels
from fridayrank.operators.summaries import count_distinct_values, count_rows_by_stage
from fridayrank.operators.symbols import map_universe_to_vendor
from fridayrank.operators.trends import (
    join_search_terms,
    filter_recent_weeks,
    join_term_deviations,
    compute_weekly_deviations,
)
from fridayrank.settings import DENIED_SEARCH_WORDS
from fridayrank.sources.inputs import Inputs
from fridayrank.storage.table import Table


def load_all_prices(inputs: Inputs) -> DataFrame:
    """Load current prices for every symbol in the price log, regardless of eligibility."""
    return get_symbol_prices(inputs["prices_raw"])


def load_price_snapshot(inputs: Inputs, *, packed: bool = False) -> DataFrame:
    """Load current prices for eligible symbols, mapped to canonical tickers."""
    prices = current_prices(inputs["prices_raw"], packed=packed)
    return build_price_snapshot(prices, inputs.universe, inputs.ticker_map)


def load_feature_panel(inputs: Inputs, panel_dir: str | None = None) -> DataFrame:
    """Read the daily feature panel from ``panel_dir`` if set, or build it from the price log."""
    if panel_dir:
        return Table(inputs.spark, panel_dir).read()
    return build_price_features(
        load_price_snapshot(inputs, packed=True), inputs.ticker_map
    )


def build_trailing_panel(inputs: Inputs) -> DataFrame:
    """Build the daily feature panel using a trailing moving average."""
    return build_price_features(
        load_price_snapshot(inputs, packed=True), inputs.ticker_map, TRAILING
    )


def load_training_rows(inputs: Inputs, panel_dir: str | None = None) -> DataFrame:
    """Load complete, labelled Friday rows from eras that meet the minimum size."""
    return build_training_set(load_feature_panel(inputs, panel_dir), inputs.targets)


def load_model_inputs(inputs: Inputs, panel_dir: str | None = None) -> DataFrame:
    """Load model inputs from the panel at ``panel_dir`` if set, otherwise from the price log."""
    if panel_dir:
        return select_model_inputs(load_feature_panel(inputs, panel_dir))
    return build_friday_features(
        load_price_snapshot(inputs, packed=True), inputs.ticker_map
    )


def load_labelled_features(inputs: Inputs, panel_dir: str | None = None) -> DataFrame:
    """Load the same rows as ``load_training_rows``, with only key, feature and label columns."""
    return build_training_set(
        load_model_inputs(inputs, panel_dir).where("complete"), inputs.targets
    )


def stage_counts(
    inputs: Inputs, prices: DataFrame, training: DataFrame, live: DataFrame
) -> DataFrame:
    """Return the count ``n`` remaining at each ``stage`` of the price pipeline."""
    return union_panels(
        count_rows_by_stage(
            universe_rows=inputs.universe,
            map_rows=inputs.ticker_map,
            mapped_tickers=map_universe_to_vendor(inputs.universe, inputs.ticker_map),
        ),
        count_distinct_values(prices, tickers_with_prices="ticker"),
        count_distinct_values(training, eras="trade_date"),
        count_rows_by_stage(live_rows=live),
    )


def load_search_terms(
    inputs: Inputs, denied_words: Sequence[str] = DENIED_SEARCH_WORDS
) -> DataFrame:
    """Load the search terms to track, excluding denylisted ones."""
    denylist = inputs["search_denylist"]
    return join_search_terms(
        inputs.short_tickers, inputs.search_list, denylist, denied_words
    )


def load_trend_weeks(inputs: Inputs, run_date: date) -> DataFrame:
    """Load the latest value per topic and week for the twelve months through ``run_date``."""
    return get_latest_trends(filter_recent_weeks(inputs["trends_raw"], run_date))


def compute_series_deviations(
    inputs: Inputs, run_date: date, denied_words: Sequence[str] = DENIED_SEARCH_WORDS
) -> DataFrame:
    """Compute the weekly deviations per search term that the trend submission ranks."""
    topic_deviations = compute_weekly_deviations(load_trend_weeks(inputs, run_date))
    return join_term_deviations(
        load_search_terms(inputs, denied_words), topic_deviations
    )
