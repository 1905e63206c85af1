"""Find where the vendor rescaled a symbol's past prices, and repair what that left behind.

After a split or a dividend the vendor multiplies all earlier adjusted closes by one factor. A
download that covers only part of the history, or lacks some dates, leaves the other stored prices
on the old scale, which indicators read as jumps.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    explode,
    get,
    lag,
    last,
    lit,
    product,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from fridayrank.functions.dates import utc_date
from fridayrank.functions.numbers import safe_ratio
from fridayrank.operators.joins import join_skewed
from fridayrank.operators.logs import PRICE_KEY, filter_priced_rows, with_previous_row

# Ratios this close to the factor agree with it, and a factor this close to 1 is no restatement.
RATIO_TOLERANCE = 0.001
MIN_MATCHING_RATIOS = 5
# A price is judged against so many positive prices on either side, and may be so many times off.
MEDIAN_NEIGHBOURS = 5
SPIKE_FACTOR = 10

OK = "ok"
RESCALED = "rescaled"
SPIKE = "spike"
NONPOSITIVE = "nonpositive"

# A daily download brings a close on its trading day or on the day after.
_FRESH_AGE_DAYS = (0, 1)


def detect_restatements(
    log: DataFrame,
    *,
    tolerance: float = RATIO_TOLERANCE,
    min_agreeing: int = MIN_MATCHING_RATIOS,
) -> DataFrame:
    """The downloads, each a ``yahoo`` and ``fetched_at``, that rescaled known prices alike.

    Each positive price is compared with the last one fetched before it for the same date.
    ``factor`` is the lower median of a download's ``n_compared`` ratios, and the ``n_agreeing``
    ones run from ``first_date`` to ``last_date``. A download has at most one ratio per calendar
    day, so its ratios fit one array.
    """
    prices = _filter_symbols_with_long_downloads(
        filter_priced_rows(log).where(col("adj_close") > 0), min_agreeing
    )
    revised = with_previous_row(
        prices.select(*PRICE_KEY, "fetched_at", "adj_close"), PRICE_KEY
    )
    ratio = (col("adj_close") / col("previous.adj_close")).alias("ratio")
    downloads = (
        revised.where(col("previous").isNotNull())
        .groupBy("yahoo", "fetched_at")
        .agg(collect_list(struct(ratio, "trade_date")).alias("compared"))
        .where(size("compared") >= min_agreeing)
        # As a plain column the median would be inlined below, and be found anew for every ratio.
        .withColumn("factor", explode(array(_lower_median(col("compared.ratio")))))
        .where(F.abs(col("factor") - 1) > tolerance)
    )

    def agrees(row: Column) -> Column:
        return F.abs(safe_ratio(row["ratio"], col("factor")) - 1) <= tolerance

    dated = downloads.withColumn("agreeing", F.filter("compared", agrees)["trade_date"])
    return dated.select(
        "yahoo",
        "fetched_at",
        "factor",
        size("compared").cast("long").alias("n_compared"),
        size("agreeing").cast("long").alias("n_agreeing"),
        array_min("agreeing").alias("first_date"),
        array_max("agreeing").alias("last_date"),
    ).where(col("n_agreeing") >= min_agreeing)


def apply_missed_restatements(prices: DataFrame, found: DataFrame) -> DataFrame:
    """Each current price with its ``scaled`` value, and the ``n_factors`` that made it.

    A price missed a restatement if it was fetched before it and is not newer than the last date
    that the restatement is known to cover. The result is partitioned by symbol.
    """
    missed = [
        col("yahoo") == col("restated"),
        col("fetched_at") < col("restated_at"),
        col("trade_date") <= col("last_date"),
    ]
    factors = found.select("yahoo", "fetched_at", "last_date", "factor")
    factors = factors.withColumnsRenamed(
        {"yahoo": "restated", "fetched_at": "restated_at"}
    )
    scaled = col("adj_close") * coalesce(product("factor"), lit(1.0))
    return (
        join_skewed(prices.repartition("yahoo"), factors, missed, "left")
        .groupBy(*PRICE_KEY, "adj_close")
        .agg(scaled.alias("scaled"), count("factor").alias("n_factors"))
    )


def repair_prices(
    prices: DataFrame,
    found: DataFrame,
    *,
    neighbours: int = MEDIAN_NEIGHBOURS,
    spike_factor: float = SPIKE_FACTOR,
) -> DataFrame:
    """Each current price with its ``local_median``, its ``verdict`` and a ``clean_price``.

    ``found`` holds the ``restatements``. A price that is not positive, or is a spike against the
    scaled prices around it, gives way to the symbol's last sound one, or to null before any.
    """
    scaled = col("scaled")
    median = col("local_median")
    positive = col("adj_close") > 0
    around = Window.partitionBy("yahoo", positive).orderBy("trade_date")
    offsets = range(-neighbours, neighbours + 1)
    nearby = array_compact(
        array(*[lag("scaled", offset).over(around) for offset in offsets])
    )
    verdict = (
        when(~positive, NONPOSITIVE)
        .when(
            (scaled > spike_factor * median) | (median > spike_factor * scaled), SPIKE
        )
        .when(col("n_factors") > 0, RESCALED)
        .otherwise(OK)
    )
    sound = when(col("verdict").isin(OK, RESCALED), scaled)
    so_far = Window.partitionBy("yahoo").orderBy("trade_date")
    # One shuffle by symbol serves the join and both windows; a symbol has one row per date by now.
    return (
        apply_missed_restatements(prices, found)
        .withColumn("nearby", nearby)
        .withColumn("local_median", when(positive, _lower_median(col("nearby"))))
        .withColumn("verdict", verdict)
        .withColumn("clean_price", last(sound, ignorenulls=True).over(so_far))
        .select(*PRICE_KEY, "adj_close", "local_median", "verdict", "clean_price")
    )


def _filter_symbols_with_long_downloads(prices: DataFrame, n_dates: int) -> DataFrame:
    """All rows of the symbols that may have a download of ``n_dates`` dates or more.

    Only so many of a download's dates can be fresh, so the older ones give it away, and the daily
    closes need not be shuffled to find it.
    """
    n_older = n_dates - len(_FRESH_AGE_DAYS)
    if n_older < 1:
        return prices
    age = datediff(utc_date(col("fetched_at")), "trade_date")
    older = prices.where(age.isNull() | ~age.isin(*_FRESH_AGE_DAYS))
    downloads = (
        older.groupBy("yahoo", "fetched_at").count().where(col("count") >= n_older)
    )
    return join_skewed(
        prices, downloads.select("yahoo").distinct(), "yahoo", "left_semi"
    )


def _lower_median(values: Column) -> Column:
    return get(sort_array(values), shiftright(size(values) - 1, 1))
