"""Distributed ranking within groups of any size.

A window partitioned by date would sort each date's tickers in one task. Instead, rows are
range-partitioned by both the group and sort keys, so a large group spans consecutive partitions
that are sorted in parallel. A row's position is its row number within its group and partition,
plus the number of the group's rows in earlier partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    element_at,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
    sqrt,
    var_pop,
    when,
)

from fridayrank.functions.numbers import is_finite, round_score, safe_ratio
from fridayrank.operators.joins import join_skewed, materialize_lookup
from fridayrank.storage.scratch import materialize

SortOrder = Sequence[str | Column]


def with_position(
    df: DataFrame, order_by: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    ``order_by`` must break all ties between distinct rows of a group.
    """
    if not by:
        return with_position(df.withColumn("_all", lit(0)), order_by, ["_all"]).drop(
            "_all"
        )
    sorted_df = materialize(_range_partition_and_sort(df, order_by, by))
    keys = [*by, "_slice"]
    partition_stats = sorted_df.groupBy(*keys).agg(
        count("*").alias("_n"), F.min("_row").alias("_first")
    )
    offsets = _with_partition_offsets(partition_stats, by).select(
        *[F.col(key).alias(f"_key_{key}") for key in keys],
        (F.col("_before") + 1 - F.col("_first")).alias("_shift"),
        "group_size",
    )
    join_condition = [F.col(key).eqNullSafe(F.col(f"_key_{key}")) for key in keys]
    return sorted_df.join(materialize_lookup(offsets), join_condition, "left").select(
        *df.columns, (F.col("_row") + F.col("_shift")).alias("position"), "group_size"
    )


def add_percentile_rank(
    df: DataFrame,
    col: str,
    *,
    by: Sequence[str] = ("friday_date",),
    ties: SortOrder = ("ticker",),
    output: str = "signal",
) -> DataFrame:
    """Add the ascending percentile rank of ``col`` per group: 1/n to n/n, with no tied ranks.

    Rows without a finite value get a null rank and are excluded from the group size.
    """
    flagged = df.withColumn("_ranked", is_finite(F.col(col)))
    ranked = with_position(flagged, [col, *ties], [*by, "_ranked"])
    rank = when(F.col("_ranked"), F.col("position") / F.col("group_size"))
    return ranked.withColumn(output, rank).drop("_ranked", "position", "group_size")


def compute_rank_correlation(
    df: DataFrame, order_by: SortOrder, value_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute the Pearson correlation of ``value_col`` with the rank by ``order_by``, per group.

    Returns ``n_rows`` and ``score``, which is null for a single row or a constant value. Moments
    are aggregated within each sorted partition, so ranks are never materialized or shuffled.
    """
    partition_stats = (
        _range_partition_and_sort(df, order_by, by)
        .groupBy(*by, "_slice")
        .agg(
            count("*").alias("_n"),
            avg(value_col).alias("_mean"),
            var_pop(value_col).alias("_variance"),
            covar_pop("_row", value_col).alias("_covariance"),
            F.min(value_col).alias("_low"),
            F.max(value_col).alias("_high"),
        )
    )
    n, group_size = F.col("_n"), F.col("group_size")
    group_mean = F.sum(n * F.col("_mean")).over(Window.partitionBy(*by)) / group_size
    centred = _with_partition_offsets(partition_stats, by).withColumns(
        {
            "_value_gap": F.col("_mean") - group_mean,
            "_position_gap": F.col("_before") + (n - group_size) / 2,
        }
    )
    value_deviation = F.col("_value_gap")
    rank_deviation = F.col("_position_gap")
    n_total = F.sum(n).cast("double")
    sum_products = F.sum(n * (F.col("_covariance") + value_deviation * rank_deviation))
    value_sum_squares = F.sum(
        n * (F.col("_variance") + value_deviation * value_deviation)
    )
    rank_sum_squares = n_total * (n_total * n_total - 1) / 12
    score = round_score(
        safe_ratio(sum_products, sqrt(value_sum_squares * rank_sum_squares))
    )
    return centred.groupBy(*by).agg(
        F.sum(n).alias("n_rows"),
        when(F.min("_low") < F.max("_high"), score).alias("score"),
    )


def add_approx_percentile_rank(
    df: DataFrame, col: str, by: Sequence[str], *, bits: int = 8, output: str = "signal"
) -> DataFrame:
    """Add an approximate percentile rank in (0, 1] with ``2**bits`` steps, without sorting groups.

    Each group is summarised by a quantile sketch, and each row is ranked by binary search over
    the quantiles. The error is less than two steps, and equal values get the same rank.
    """
    n_steps = 2**bits
    probabilities = [step / n_steps for step in range(1, n_steps + 1)]
    quantiles = df.groupBy(*by).agg(
        percentile_approx(col, probabilities, 4 * n_steps).alias("_grid")
    )
    ranked = join_skewed(df, quantiles, list(by), "left").withColumn("_step", lit(1))
    for bit in reversed(range(bits)):
        next_step = F.col("_step") + 2**bit
        can_advance = element_at("_grid", next_step) <= F.col(col)
        ranked = ranked.withColumn(
            "_step", when(can_advance, next_step).otherwise(F.col("_step"))
        )
    return ranked.select(*df.columns, (F.col("_step") / n_steps).alias(output))


def _range_partition_and_sort(
    df: DataFrame, order_by: SortOrder, by: Sequence[str]
) -> DataFrame:
    """Range-partition and sort, adding the partition ID ``_slice`` and local row index ``_row``.

    The range bounds are fixed before any task runs and each partition is fully sorted, so row
    numbering is deterministic across task retries.
    """
    sort_keys = [*by, *order_by]
    # The low 33 bits of a monotonically increasing ID hold the row index within the partition.
    row_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return sorted_df.withColumns({"_slice": spark_partition_id(), "_row": row_index})


def _with_partition_offsets(partition_stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each partition's row offset within its group, ``_before``, and the ``group_size``.

    The input has at most one row per group and partition.
    """
    window = Window.partitionBy(*by)
    offset = F.sum("_n").over(window.orderBy("_slice")) - F.col("_n")
    return partition_stats.withColumns(
        {"_before": offset, "group_size": F.sum("_n").over(window)}
    )
