"""Counts and distributions for profiling tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    count,
    count_if,
    desc,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    posexplode,
    sequence,
    size,
    transform,
    trunc,
    when,
    xxhash64,
)

from fridayrank.functions.dates import format_date
from fridayrank.operators.panel import union_panels
from fridayrank.operators.ranking import with_position
from fridayrank.storage.scratch import materialize

# 2**14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def count_rows_by_stage(**stages: DataFrame) -> DataFrame:
    """Return one row per named ``stage`` with its exact row count ``n``."""
    counts = [
        df.select(lit(stage).alias("stage"), count("*").alias("n"))
        for stage, df in stages.items()
    ]
    return union_panels(*counts)


def count_distinct_values(df: DataFrame, **cols: str) -> DataFrame:
    """Return the exact distinct count ``n`` of each named ``stage``'s column, including null."""
    return count_rows_by_stage(
        **{stage: df.select(col).distinct() for stage, col in cols.items()}
    )


def value_counts(df: DataFrame, col: str, **conditions: Column) -> DataFrame:
    """Count the occurrences of each non-null value, overall and under each named condition.

    ``place`` 1 is the most frequent value; ties are broken by ascending value.
    """
    counts = (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(
            count("*").alias("n_rows"),
            *[
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ],
        )
    )
    ranked = with_position(counts, [desc("n_rows"), col])
    total = ranked.agg(F.sum("n_rows")).scalar()
    return ranked.select(
        F.col("position").cast("int").alias("place"),
        *counts.columns,
        (F.col("n_rows") / total).alias("row_share"),
    )


def compute_signal_histogram(
    df: DataFrame, col: str, bins: Mapping[str, int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute equal-width histograms of ``col`` per group and ``data_type``, including empty bins.

    ``bins`` maps each data type to its number of bins. They span the group's range, which is
    padded by 0.5 on each side if it is a single value. The last bin includes its upper edge.
    ``df`` is scanned several times, so it should be materialized.
    """
    group_cols = [*by, "data_type"]
    frequencies = df.groupBy(*group_cols, col).agg(count("*").alias("n_rows"))
    padding = when(F.min(col) == F.max(col), 0.5).otherwise(0.0)
    n_bins = map_from_arrays(lit(list(bins)), lit(list(bins.values())))[
        F.col("data_type")
    ]
    ranges = df.groupBy(*group_cols).agg(
        (F.min(col) - padding).alias("low"), (F.max(col) + padding).alias("high")
    )
    width = (F.col("high") - F.col("low")) / n_bins
    edges = transform(sequence(lit(0), n_bins - 1), lambda i: F.col("low") + i * width)
    bin_edges = ranges.select(*group_cols, edges.alias("edges"), "high")
    # Without groups there is one row per data type; otherwise materialize so Spark knows the size.
    bin_edges = materialize(bin_edges) if by else bin_edges

    # Comparing with the output edges, rather than dividing, keeps counts and edges consistent.
    bin_no = size(F.filter("edges", lambda edge: edge <= F.col(col))) - 1
    counts = (
        frequencies.join(bin_edges if by else broadcast(bin_edges), group_cols)
        .groupBy(*group_cols, bin_no.alias("bin_no"))
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    all_bins = bin_edges.select("*", posexplode("edges").alias("bin_no", "lower_edge"))
    return all_bins.join(counts, [*group_cols, "bin_no"], "left").select(
        *group_cols,
        "bin_no",
        "lower_edge",
        coalesce(get("edges", F.col("bin_no") + 1), "high").alias("upper_edge"),
        coalesce("n_rows", lit(0)).alias("n_rows"),
    )


def estimate_coverage(prices: DataFrame) -> DataFrame:
    """Count rows and estimate distinct symbols and symbol-days per month, per year and overall.

    A single scan builds monthly HyperLogLog sketches, which are merged for the years and the total.
    """
    monthly_sketches = prices.groupBy(trunc("trade_date", "month").alias("month")).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(xxhash64("yahoo"), _SKETCH_BITS).alias("symbols"),
        hll_sketch_agg(xxhash64("yahoo", "trade_date"), _SKETCH_BITS).alias(
            "symbol_days"
        ),
    )
    month = F.col("month")
    periods = array(
        format_date(month, "yyyy-MM"), format_date(month, "yyyy"), lit("all")
    )
    return (
        monthly_sketches.withColumn("period_name", explode(periods))
        .groupBy("period_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("symbols")).alias("approx_symbols"),
            hll_sketch_estimate(hll_union_agg("symbol_days")).alias(
                "approx_symbol_days"
            ),
        )
    )
