"""Jobs that audit input data quality and report where rows are dropped."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
    year,
)

from fridayrank.functions.dates import (
    FRIDAY,
    get_live_friday,
    parse_yyyymmdd,
    weekday_index,
)
from fridayrank.functions.numbers import cast_output
from fridayrank.operators.features import (
    build_friday_features,
    deduplicate_ticker_prices,
)
from fridayrank.operators.indicators import TRAILING, add_sma
from fridayrank.operators.joins import join_skewed
from fridayrank.operators.labels import (
    deduplicate_labels,
    filter_to_eras,
    join_targets,
    get_non_null_labels,
    build_training_and_live_sets,
)
from fridayrank.operators.logs import compute_feed_quality
from fridayrank.operators.panel import is_complete
from fridayrank.operators.quantiles import add_quantile_buckets
from fridayrank.operators.summaries import value_counts
from fridayrank.operators.symbols import build_lookup
from fridayrank.operators.trends import compute_series_health
from fridayrank.plans import common
from fridayrank.plans.registry import job
from fridayrank.settings import ERA_SIZE_THRESHOLD, FEATURES, TRAIN, VALIDATION
from fridayrank.sources.inputs import Inputs
from fridayrank.storage.scratch import materialize


@job
def price_feed_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audit the price log per symbol for duplicates, missing values, revisions, delays and gaps."""
    return compute_feed_quality(Inputs(spark, input_dir)["prices_raw"])


@job
def trend_series_health(
    spark: SparkSession, input_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Find the search series that are missing, too short, incomplete, stale or mostly zero."""
    inputs = Inputs(spark, input_dir)
    weeks = common.load_trend_weeks(inputs, run_date)
    return compute_series_health(common.load_search_terms(inputs), weeks, run_date)


@job
def target_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count how often each label value occurs, overall and per split, most frequent first."""
    return value_counts(
        get_non_null_labels(Inputs(spark, input_dir).targets),
        "target",
        train_rows=col("data_type") == TRAIN,
        validation_rows=col("data_type") == VALIDATION,
    )


@job
def coverage_counts(
    spark: SparkSession, input_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Report the counts at each stage of the price job, from the universe to the live rows."""
    inputs = Inputs(spark, input_dir)
    prices = materialize(common.load_price_snapshot(inputs))
    friday_features = build_friday_features(prices, inputs.ticker_map)
    training, live = build_training_and_live_sets(
        friday_features, inputs.targets, run_date
    )
    return common.stage_counts(inputs, prices, training, live)


@job
def era_sizes(
    spark: SparkSession, input_dir: str, *, panel_dir: str | None = None
) -> DataFrame:
    """Report per label date the row count after each step, and whether the era is kept."""
    inputs = Inputs(spark, input_dir)
    panel = filter_to_eras(common.load_feature_panel(inputs, panel_dir), inputs.targets)
    completeness = panel.select(
        "ticker", "trade_date", is_complete(panel).alias("complete")
    )
    joined = join_targets(completeness, deduplicate_labels(inputs.targets), "right")
    weekday = weekday_index(parse_yyyymmdd(col("friday_date")))
    era_counts = joined.groupBy("friday_date").agg(
        weekday.alias("weekday_no"),
        count("*").alias("label_rows"),
        count("trade_date").alias("matched_rows"),
        count_if(col("complete") & is_complete(joined)).alias("complete_rows"),
    )
    is_valid_era = (col("weekday_no") == FRIDAY) & (
        col("complete_rows") > ERA_SIZE_THRESHOLD
    )
    return era_counts.withColumn("kept", is_valid_era)


@job
def universe_dropout_reasons(
    spark: SparkSession,
    input_dir: str,
    *,
    panel_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Report whether each eligible ticker gets a live price signal, or why it was dropped."""
    inputs = Inputs(spark, input_dir)
    panel = common.load_feature_panel(inputs, panel_dir)
    is_live_friday = col("trade_date") == get_live_friday(run_date)
    ticker_stats = panel.groupBy(col("ticker").alias("bloomberg_ticker")).agg(
        F.max("trade_date").alias("last_date"),
        bool_or(is_live_friday).alias("has_friday"),
        bool_or(is_live_friday & is_complete(panel, FEATURES)).alias("is_live"),
    )
    vendor_lookup = build_lookup(inputs.ticker_map, "to_vendor").withColumn(
        "is_mapped", lit(True)
    )
    reverse_lookup = build_lookup(inputs.ticker_map, "from_vendor").withColumnRenamed(
        "bloomberg_ticker", "owner"
    )
    tickers = (
        inputs.universe.distinct()
        .join(vendor_lookup, "bloomberg_ticker", "left")
        .join(ticker_stats, "bloomberg_ticker", "left")
    )
    outcome = (
        when(col("is_live"), "live")
        .when(col("is_mapped").isNull(), "unmapped")
        .when(col("yahoo").isNull(), "no_symbol")
        .when(~col("owner").eqNullSafe(col("bloomberg_ticker")), "reassigned")
        .when(col("last_date").isNull(), "no_prices")
        .when(~col("has_friday"), "no_friday_price")
        .otherwise("incomplete_features")
    )
    return join_skewed(tickers, reverse_lookup, "yahoo", "left").select(
        "bloomberg_ticker", "yahoo", outcome.alias("outcome"), "last_date"
    )


@job
def lookahead_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure per year how often look-ahead bias moves a ticker to another quintile.

    Cross-tabulates the quintile of the whole-history level with that of the trailing average.
    """
    inputs = Inputs(spark, input_dir)
    prices = deduplicate_ticker_prices(
        common.load_price_snapshot(inputs), inputs.ticker_map
    )
    levels = add_sma(
        add_sma(prices, output="whole"), mode=TRAILING, output="trailing"
    ).drop("price")
    group_cols = [
        year("trade_date").alias("trade_year"),
        cast_output("whole_quintile", "int"),
        cast_output("trailing_quintile", "int"),
    ]
    counts = (
        add_quantile_buckets(materialize(levels), ["whole", "trailing"])
        .dropna(subset=["whole_quintile", "trailing_quintile"])
        .groupBy(*group_cols)
        .agg(count("*").alias("n_rows"), count_distinct("ticker").alias("n_tickers"))
    )
    year_total = F.sum("n_rows").over(Window.partitionBy("trade_year"))
    return counts.withColumn("row_share", col("n_rows") / year_total)
