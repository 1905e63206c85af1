"""Cross-sectional quantiles per date."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    collect_list,
    count,
    exists,
    explode,
    floor,
    get,
    lit,
    log1p,
    map_from_arrays,
    percentile_approx,
    posexplode,
    row_number,
    signum,
    sort_array,
    when,
)

from fridayrank.operators.edge_bins import find_boundary_bins, select_values_in_bins
from fridayrank.operators.packs import is_packed
from fridayrank.operators.ranking import with_position
from fridayrank.settings import QUINTILES
from fridayrank.storage.scratch import materialize

# Maximum number of rows per date to sort in a single task.
MAX_ARRAY_ROWS = 50_000
SKETCH_ACCURACY = 2000

# Each bin is 0.4% wide, so a few hundred thousand bins cover the full range of doubles.
_BINS_PER_LOG_UNIT = 256


def add_quantile_buckets(
    df: DataFrame,
    cols: Sequence[str],
    q: int = QUINTILES,
    *,
    date: str = "trade_date",
    max_array_rows: int = MAX_ARRAY_ROWS,
) -> DataFrame:
    """Add ``<col>_quintile``: the exact 0-based quantile bucket of each value within its date.

    Bucket boundaries are the linearly interpolated quantiles, and buckets are closed on the
    right. Duplicate boundaries are merged, so equal values always share a bucket. The bucket is
    null for a null value and for a date with only one distinct value.

    ``df`` is scanned several times, so it should be materialized.
    """
    cuts = compute_quantile_cuts(df, cols, q, date=date, max_array_rows=max_array_rows)
    buckets = [_assign_bucket(col, q).alias(f"{col}_quintile") for col in cols]
    # Safe to broadcast: one row per calendar date, regardless of the number of tickers.
    return df.join(broadcast(cuts), date, "left").select(*df.columns, *buckets)


def compute_quantile_cuts(
    df: DataFrame,
    cols: Sequence[str],
    q: int = QUINTILES,
    *,
    date: str = "trade_date",
    max_array_rows: int = MAX_ARRAY_ROWS,
) -> DataFrame:
    """Compute the ``<col>_cuts`` arrays per date. A value's bucket is the number of cuts below it.

    Rows are first counted per date. Small dates are sorted as arrays, and large ones use a
    distributed sort. For packed input, only the values near a quantile boundary are sorted, and
    ``max_array_rows`` applies to those.
    """
    if is_packed(df, date):
        indexed_values = _select_packed_boundary_values(
            df, cols, q, date, max_array_rows
        )
        return _compute_cuts_from_indexed_values(indexed_values, cols, q, date)
    counts = df.groupBy(date).count()
    large_dates = [
        row[date]
        for row in counts.where(F.col("count") > max_array_rows).dropna().collect()
    ]
    is_large_date = F.col(date).isin(large_dates)
    cuts = _compute_cuts_from_arrays(df.where(~is_large_date), cols, q, date)
    if large_dates:
        cuts = cuts.unionByName(
            _compute_cuts_from_positions(df.where(is_large_date), cols, q, date)
        )
    return cuts


def approx_quantiles(
    df: DataFrame,
    col: str,
    by: str,
    probabilities: Mapping[int, float],
    *,
    label: str,
    output: str,
) -> DataFrame:
    """Approximate quantiles of ``col``: one row per group and quantile label, with ``n_values``.

    The rank error is at most ``1 / SKETCH_ACCURACY``. Sketches are mergeable, so no sort is needed.
    """
    sketches = (
        df.where(F.col(col).isNotNull())
        .groupBy(by)
        .agg(
            count("*").alias("n_values"),
            percentile_approx(col, list(probabilities.values()), SKETCH_ACCURACY).alias(
                "_values"
            ),
        )
    )
    labelled = explode(map_from_arrays(lit(list(probabilities)), "_values")).alias(
        label, output
    )
    return sketches.select(by, "n_values", labelled).select(
        by, label, "n_values", output
    )


def _compute_cuts_from_arrays(
    df: DataFrame, cols: Sequence[str], q: int, date: str
) -> DataFrame:
    arrays = df.groupBy(date).agg(
        *[sort_array(collect_list(col)).alias(col) for col in cols]
    )
    cuts = [
        _cuts(partial(get, col), F.size(col), q).alias(f"{col}_cuts") for col in cols
    ]
    return arrays.select(date, *cuts)


def _compute_cuts_from_positions(
    df: DataFrame, cols: Sequence[str], q: int, date: str
) -> DataFrame:
    values = df.select(
        date, posexplode(array(*cols)).alias("_column", "_value")
    ).dropna()
    return _compute_cuts_from_indexed_values(
        _select_boundary_values(values, [date, "_column"], q), cols, q, date
    )


def _compute_cuts_from_indexed_values(
    indexed_values: DataFrame, cols: Sequence[str], q: int, date: str
) -> DataFrame:
    def get_value_at(col_index: int, index: Column) -> Column:
        is_match = (F.col("_column") == col_index) & (F.col("_index") == index)
        return F.max(when(is_match, F.col("_value")))

    cuts = [
        _cuts(partial(get_value_at, col_index), F.col("_size"), q).alias(f"{col}_cuts")
        for col_index, col in enumerate(cols)
    ]
    return indexed_values.groupBy(date).agg(*cuts)


def _select_boundary_values(values: DataFrame, by: Sequence[str], q: int) -> DataFrame:
    """Select the values near each boundary, with their sorted ``_index`` and group ``_size``.

    A log-scale histogram identifies the bins that contain a quantile boundary. Only their values,
    usually a few per cent, are ranked; the result is exact even if all values fall in one bin.
    """
    value, bin_keys = F.col("_value"), [*by, "_bin"]
    signed_log = signum(value) * log1p(F.abs(value))
    binned = values.withColumn("_bin", floor(signed_log * _BINS_PER_LOG_UNIT))
    group_window = Window.partitionBy(*by)
    n = F.col("count")
    offset = F.col("_before")
    bins = (
        binned.groupBy(*bin_keys)
        .count()
        .withColumn("_before", F.sum(n).over(group_window.orderBy("_bin")) - n)
        .withColumn("_size", F.sum(n).over(group_window))
    )
    indices = array(*chain.from_iterable(_get_interpolation_indices(F.col("_size"), q)))
    boundary_bins = bins.where(
        exists(indices, lambda index: index.between(offset, offset + n - 1))
    )
    # Safe to broadcast: at most two bins per boundary, column and calendar date.
    candidates = binned.join(broadcast(boundary_bins), bin_keys)
    # Materialize first: ranking samples its input, which would otherwise recompute the binning.
    ranked = with_position(materialize(candidates), ["_value"], bin_keys)
    return ranked.withColumn("_index", offset + F.col("position") - 1)


def _select_packed_boundary_values(
    packed_df: DataFrame, cols: Sequence[str], q: int, date: str, max_rows: int
) -> DataFrame:
    """Packed variant of ``_select_boundary_values``.

    Uses distributed ranking if any bin has more than ``max_rows`` values.
    """
    bins = find_boundary_bins(packed_df, cols, q, date)
    values = select_values_in_bins(packed_df, cols, date, bins["_bin"].combine_chunks())
    if (bins["_n"].to_numpy() > max_rows).any():
        ranked = with_position(materialize(values), ["_value"], ["_bin"])
    else:
        bin_window = Window.partitionBy("_bin").orderBy("_value")
        ranked = values.withColumn("position", row_number().over(bin_window))
    joined = ranked.join(
        broadcast(packed_df.sparkSession.createDataFrame(bins)), "_bin"
    )
    return joined.withColumn("_index", F.col("_before") + F.col("position") - 1)


def _get_interpolation_indices(size: Column, q: int) -> list[tuple[Column, Column]]:
    """Return the lower and upper indices into the sorted values for boundaries 0 through ``q``."""
    last_index = size.cast("bigint") - 1
    return [(floor(last_index * i / q), ceil(last_index * i / q)) for i in range(q + 1)]


def _cuts(get_value_at: Callable[[Column], Column], size: Column, q: int) -> Column:
    """Build one date's cut points from its sorted values, with null for a duplicate boundary.

    An interpolated boundary lies between two adjacent values, so a value exceeds it if and only
    if it exceeds the lower one. Using the lower value as the cut avoids rounding errors.
    """
    index_pairs = _get_interpolation_indices(size, q)
    lower = [get_value_at(lower_index) for lower_index, _ in index_pairs]
    upper = [get_value_at(upper_index) for _, upper_index in index_pairs]
    cuts = [when(lower[i - 1] < upper[i], lower[i]) for i in range(1, q)]
    return when(lower[0] < lower[q], array(*cuts))


def _assign_bucket(col: str, q: int) -> Column:
    value, cuts = F.col(col), F.col(f"{col}_cuts")
    bucket = sum(when(value > cuts[index], 1).otherwise(0) for index in range(q - 1))
    return when(value.isNotNull() & cuts.isNotNull(), bucket).cast("float")
