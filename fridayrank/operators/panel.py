"""Filter, sort and union panels: tables with one row per date and ticker."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, monotonically_increasing_id

from fridayrank.functions.dates import is_friday
from fridayrank.functions.numbers import finite_or_null, is_finite


def normalize_panel(
    df: DataFrame, day: str, ticker_col: str, price_col: str
) -> DataFrame:
    """Rename and cast source columns to the price panel schema: ``trade_date, ticker, price``."""
    return df.select(
        col(day).cast("date").alias("trade_date"),
        col(ticker_col).cast("string").alias("ticker"),
        finite_or_null(col(price_col).cast("double")).alias("price"),
    )


def filter_history(
    df: DataFrame,
    start: date | Column,
    end: date | Column | None = None,
    *,
    day: str = "trade_date",
) -> DataFrame:
    """Keep the rows dated from ``start`` through ``end``, inclusive."""
    filtered = df.where(col(day) >= start)
    return filtered if end is None else filtered.where(col(day) <= end)


def is_complete(df: DataFrame, subset: Sequence[str] | None = None) -> Column:
    """Check that a row has no null or non-finite value in ``subset`` (default: all columns)."""
    dtypes = dict(df.dtypes)
    conditions = [
        (
            is_finite(col(name))
            if dtypes[name] in ("float", "double")
            else col(name).isNotNull()
        )
        for name in subset or df.columns
    ]
    return reduce(lambda left, right: left & right, conditions)


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop the rows with a null or non-finite value in ``subset`` (default: all columns)."""
    return df.where(is_complete(df, subset))


def filter_fridays(df: DataFrame) -> DataFrame:
    """Keep the rows dated on a Friday."""
    return df.where(is_friday(col("trade_date")))


def select_split(df: DataFrame, *data_types: str) -> DataFrame:
    """Keep the rows whose ``data_type`` exactly matches one of the given values."""
    return df.where(col("data_type").isin(*data_types))


def filter_dates(df: DataFrame, *dates: date | Column) -> DataFrame:
    """Keep the rows for the given dates."""
    return df.where(col("trade_date").isin(*dates))


def filter_ticker(df: DataFrame, ticker: str) -> DataFrame:
    """Keep the rows for one ticker. Matching is case- and whitespace-sensitive."""
    return df.where(col("ticker") == ticker)


def select_features(
    df: DataFrame,
    patterns: Sequence[str] = ("lag", "diff"),
    *,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the ``keep`` columns, followed by those whose name contains any of the patterns."""
    feature_cols = [
        name for name in df.columns if any(pattern in name for pattern in patterns)
    ]
    return df.select(*keep, *feature_cols)


def sort_panel(df: DataFrame, key: str = "ticker") -> DataFrame:
    """Sort by date, then by ``key``."""
    return df.orderBy("trade_date", key)


def select_first_n(
    df: DataFrame, order_by: Sequence[str], n: int = 5, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows, overall or per group, with a 1-based row number in ``place``."""
    return _select_top_n(df, [asc(name) for name in order_by], n, by)


def select_last_n(
    df: DataFrame, order_by: Sequence[str], n: int = 5, by: Sequence[str] = ()
) -> DataFrame:
    """Return the last ``n`` rows, overall or per group, with ``place`` counted from the end."""
    return _select_top_n(df, [desc(name) for name in order_by], n, by)


def union_panels(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def _select_top_n(
    df: DataFrame, order_by: Sequence[Column], n: int, by: Sequence[str]
) -> DataFrame:
    # In both branches, Spark applies the limit in every task before the shuffle.
    if not by:
        top_rows = (
            df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
        )
        return top_rows.withColumn(
            "place", (monotonically_increasing_id() + 1).cast("int")
        )
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= n)
