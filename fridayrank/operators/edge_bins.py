"""Find the values near each date's quantile boundaries without exploding packed rows.

The first pass builds a log-scale histogram to locate the bins that contain a boundary, and the
second selects their values. ``_bin`` is a single integer that encodes the date, column index and
histogram level, from most to least significant.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fridayrank.operators.packs import (
    split_at_offsets,
    coalesce_batches,
    find_run_starts,
    unpack_batches,
)

# Approximate number of values that a task aggregates into each partial histogram.
VALUES_PER_HISTOGRAM = 1_000_000

# A double's sign, exponent and top seven mantissa bits, so a level is at most 0.8% wide.
_LEVEL_BITS = 19
_HISTOGRAM_SCHEMA = "group bigint, level array<int>, n array<int>"


def find_boundary_bins(
    packed_df: DataFrame, cols: Sequence[str], n_quantiles: int, date: str
) -> pa.Table:
    """Return each ``_bin`` that contains a quantile boundary.

    ``_n`` counts the values in the bin, ``_before`` those in lower bins, and ``_size`` all values
    for that date and column. The result has at most two bins per boundary, column and calendar
    date, regardless of the number of tickers.
    """

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        binned = (
            pa.record_batch({"bin": bins})
            for *_, bins in _bin_batches(batches, cols, date)
        )
        for batch in coalesce_batches(binned, VALUES_PER_HISTOGRAM):
            bins, counts = np.unique(batch["bin"].to_numpy(), return_counts=True)
            groups, levels = np.divmod(bins, 2**_LEVEL_BITS)
            group_starts = find_run_starts(groups)
            arrays = [
                split_at_offsets(group_starts, pa.array(values, pa.int32()))
                for values in (levels, counts)
            ]
            yield pa.record_batch(
                [groups[group_starts], *arrays], names=["group", "level", "n"]
            )

    def locate_boundaries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _select_boundary_bins(*_merge_histograms(batches), n_quantiles)

    histograms = packed_df.select(date, *cols).mapInArrow(
        build_histograms, _HISTOGRAM_SCHEMA
    )
    schema = "_bin bigint, _n bigint, _before bigint, _size bigint"
    return (
        histograms.repartition("group")
        .mapInArrow(locate_boundaries, schema)
        .toArrow()
        .combine_chunks()
    )


def select_values_in_bins(
    packed_df: DataFrame, cols: Sequence[str], date: str, selected_bins: pa.Array
) -> DataFrame:
    """Return one row per ``_value`` in the given bins, with its date, ``_column`` and ``_bin``."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for col_index, daily_values, bins in _bin_batches(batches, cols, date):
            matched = daily_values.append_column("_bin", pa.array(bins)).filter(
                pc.is_in(bins, selected_bins)
            )
            yield matched.append_column("_column", pa.repeat(col_index, len(matched)))

    schema = f"`{date}` date, _value double, _bin bigint, _column bigint"
    return packed_df.select(date, *cols).mapInArrow(filter_batches, schema)


def _bin_batches(
    batches: Iterable[pa.RecordBatch], cols: Sequence[str], date: str
) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Yield the column index, non-null rows and bins for each batch and column. NaN sorts last."""
    for batch in unpack_batches(batches):
        for col_index, name in enumerate(cols):
            daily_values = pa.record_batch(
                {date: batch[date], "_value": batch[name].cast(pa.float64())}
            )
            daily_values = daily_values.drop_null()
            values = daily_values["_value"].to_numpy()
            magnitudes = np.abs(values).view(np.int64) >> (64 - _LEVEL_BITS)
            levels = np.where(values < 0, -magnitudes, magnitudes) + 2 ** (
                _LEVEL_BITS - 1
            )
            groups = (
                daily_values[date].cast(pa.int32()).to_numpy().astype(np.int64)
                * len(cols)
                + col_index
            )
            yield col_index, daily_values, (groups << _LEVEL_BITS) + levels


def _merge_histograms(
    histograms: Iterable[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted bins and their total counts. Size is bounded only by dates and levels."""
    bins = totals = np.empty(0, np.int64)
    for batch in coalesce_batches(unpack_batches(histograms), VALUES_PER_HISTOGRAM):
        bins = np.append(
            bins, (batch["group"].to_numpy() << _LEVEL_BITS) + batch["level"].to_numpy()
        )
        sort_order = np.argsort(bins, kind="stable")
        bin_starts = find_run_starts(bins[sort_order])
        totals = np.add.reduceat(np.append(totals, batch["n"])[sort_order], bin_starts)
        bins = bins[sort_order[bin_starts]]
    return bins, totals


def _select_boundary_bins(
    bins: np.ndarray, counts: np.ndarray, n_quantiles: int
) -> pa.RecordBatch:
    group_starts = find_run_starts(bins >> _LEVEL_BITS)
    cum_counts = counts.cumsum()
    sizes = np.add.reduceat(counts, group_starts)
    offsets = (cum_counts - counts)[group_starts]
    scaled_ranks = np.outer(np.arange(n_quantiles + 1), sizes - 1)
    ranks = (
        np.vstack([scaled_ranks // n_quantiles, -(-scaled_ranks // n_quantiles)])
        + offsets
    )
    bin_indices = np.unique(np.searchsorted(cum_counts, ranks, "right"))
    group_indices = np.searchsorted(group_starts, bin_indices, "right") - 1
    return pa.record_batch(
        {
            "_bin": bins[bin_indices],
            "_n": counts[bin_indices],
            "_before": (cum_counts - counts)[bin_indices] - offsets[group_indices],
            "_size": sizes[group_indices],
        }
    )
