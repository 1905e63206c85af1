"""Prefilter the neighbours in a sorted pass using compact sketches, before fetching any vectors.

A sketch holds the signs of a vector's projections onto random hyperplane normals. The Hamming
distance between two sketches is binomial, with probability equal to the vectors' angle over pi.
This gives a distance threshold above which a match is extremely unlikely.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from fridayrank.llm.arrays import Ragged, mark_run_starts
from fridayrank.llm.tasks import Batches

CANDIDATE_SCHEMA = "node long, pass int, row long"

_TILE_ROWS = 256


def max_hamming_distance(bits: int, cosine: float, miss_rate: float) -> int:
    """Return the smallest distance exceeded at this cosine with probability <= ``miss_rate``."""
    flip_prob = math.acos(cosine) / math.pi
    tail_prob = 0.0
    for distance in range(bits, 0, -1):
        log_comb = math.log(math.comb(bits, distance))
        tail_prob += math.exp(
            log_comb
            + distance * math.log(flip_prob)
            + (bits - distance) * math.log1p(-flip_prob)
        )
        if tail_prob > miss_rate:
            return distance
    return 0


def screen(window: int, differing: int, batches: Batches) -> Batches:
    """Filter a sorted partition of ``node, pass, sketch`` to rows that may match in their window.

    ``differing`` is the maximum Hamming distance, and ``row`` is each row's index in the partition.
    The first and last windows are always kept, since their neighbours are in other partitions.
    So is the first row of each pass, because positions are counted from it.
    """
    pending, keep_mask, rows_seen = [], np.zeros(0, bool), 0
    for batch in filter(len, batches):
        row_numbers = np.arange(rows_seen, rows_seen + len(batch))
        rows_seen += len(batch)
        rows = pa.concat_batches(
            [*pending, batch.append_column("row", pa.array(row_numbers))]
        )
        keep_mask = np.append(keep_mask, row_numbers < window) | mark_run_starts(
            rows["pass"].to_numpy()
        )
        bits = np.unpackbits(Ragged.from_arrow(rows["sketch"]).values.view(np.uint8))
        signs = bits.reshape(len(rows), -1) * np.float32(2) - 1
        for pairs in iter_window_pairs(signs, signs.shape[1] - 2 * differing, window):
            keep_mask[pairs] = True
        num_ready = max(len(rows) - window, 0)
        yield rows[:num_ready].drop_columns("sketch").filter(keep_mask[:num_ready])
        pending, keep_mask = [rows[num_ready:]], keep_mask[num_ready:]
    yield from (rows.drop_columns("sketch") for rows in pending)


def iter_window_pairs(
    matrix: np.ndarray, threshold: float, window: int
) -> Iterator[np.ndarray]:
    """Yield, per tile, row pairs ``a < b`` within ``window`` with dot product >= ``threshold``."""
    for start in range(0, len(matrix), _TILE_ROWS):
        extended_tile = matrix[start : start + _TILE_ROWS + window]
        a, b = pairs = (
            start
            + np.argwhere(extended_tile[:_TILE_ROWS] @ extended_tile.T >= threshold).T
        )
        yield pairs[:, (a < b) & (b - a <= window)]
