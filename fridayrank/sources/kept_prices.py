"""Load prices incrementally, so a weekly run downloads little more than one week of data.

``price_refresh`` fetches recent prices and rescaled histories, but can't detect an isolated
correction to an old price. Each symbol therefore also gets a *review*, a full refresh of its
history, once per cycle. Cycles are staggered by symbol to spread reviews about evenly over runs.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, floor, lit, md5, substring, unix_date, when

from fridayrank.operators.joins import join_skewed
from fridayrank.operators.logs import current_prices, filter_priced_rows
from fridayrank.settings import HISTORY_START, SYMBOLS_PER_REQUEST
from fridayrank.sources.price_refresh import CONTINUED, refresh_prices
from fridayrank.sources.price_vendor import PriceSource, ingest_prices
from fridayrank.storage.scratch import materialize

STORED_PRICES_SCHEMA = "yahoo string, trade_date date, adj_close double, fetched_at timestamp, run_date date"
REVIEWED = "reviewed"


@dataclass(frozen=True)
class RefreshPolicy:
    """The vendor request budget for keeping stored prices accurate.

    At the latest, a correction is picked up by the first run ``review_days`` after it. A failed
    batch is bisected using up to ``extra_calls`` calls; 20 calls isolate one symbol in 1,000.
    """

    review_days: int = 91
    batch_size: int = SYMBOLS_PER_REQUEST
    extra_calls: int = 20

    def __post_init__(self) -> None:
        if self.review_days < 1 or self.batch_size < 1 or self.extra_calls < 0:
            raise ValueError(
                "review_days and batch_size must be at least 1, and extra_calls 0"
            )


DEFAULT_REFRESH_POLICY = RefreshPolicy()


def download_increment(
    symbols: DataFrame,
    stored_prices: DataFrame,
    fetch: PriceSource,
    run_date: date,
    policy: RefreshPolicy = DEFAULT_REFRESH_POLICY,
) -> DataFrame:
    """Fetch full histories (tagged ``reviewed``) for due symbols; use ``refresh_prices`` for the rest.

    Every action on the result refetches the full histories, so write it out before using it.
    """
    requested = symbols.select("yahoo")
    due_symbols = materialize(
        find_symbols_due_for_review(stored_prices, run_date, policy.review_days)
    )
    options = {"batch_size": policy.batch_size, "extra_calls": policy.extra_calls}
    refreshed_df = refresh_prices(
        requested.join(due_symbols, "yahoo", "left_anti"),
        stored_prices,
        fetch,
        run_date,
        **options
    )
    reviewed_df = ingest_prices(
        requested.join(due_symbols, "yahoo", "left_semi"), fetch, **options
    )
    return refreshed_df.unionByName(
        reviewed_df.drop("batch_no").withColumn("reason", lit(REVIEWED))
    )


def find_symbols_due_for_review(
    stored_prices: DataFrame, run_date: date, review_days: int
) -> DataFrame:
    """Return the symbols with a price stored before their current review cycle began.

    A symbol therefore stays due across skipped runs and failed calls until its history is fetched.
    """
    offset = conv(substring(md5("yahoo"), 1, 7), 16, 10).cast("long")

    def get_cycle_no(day: Column) -> Column:
        return floor((unix_date(day) + offset) / review_days)

    oldest_runs = stored_prices.groupBy("yahoo").agg(F.min("run_date").alias("oldest"))
    return oldest_runs.where(
        get_cycle_no(col("oldest")) < get_cycle_no(lit(run_date))
    ).select("yahoo")


def merge_increment(
    stored_prices: DataFrame, increment: DataFrame, run_date: date
) -> DataFrame:
    """Merge the increment into the stored prices, overwriting each symbol's fetched date range.

    A full history replaces all dates, so a price withdrawn by the vendor is deleted rather than
    left with a stale adjustment. Symbols whose call failed or returned no prices are unchanged.
    Stored rows are only joined to a lookup with one row per symbol, and are never aggregated.
    """
    start_date = when(col("reason") == CONTINUED, col("trade_date")).otherwise(
        HISTORY_START
    )
    cutoffs = (
        filter_priced_rows(increment)
        .groupBy("yahoo")
        .agg(F.min(start_date).alias("since"))
    )
    is_retained = col("since").isNull() | (col("trade_date") < col("since"))
    retained_prices = (
        join_skewed(stored_prices, cutoffs, "yahoo", "left")
        .where(is_retained)
        .drop("since")
    )
    # Partition by symbol: its row count is bounded by the calendar, and co-located rows take far less space.
    fetched_prices = current_prices(increment.repartition("yahoo"))
    return retained_prices.unionByName(
        fetched_prices.withColumn("run_date", lit(run_date))
    )
