"""Answer-level skipping: derive a set's overlaps from those of a highly similar set.

Only one *anchor* of a family is compared with the candidates in full. With ``d(S)`` denoting the
symmetric difference between a set ``S`` and the anchor ``A``,

    |S & X| = |A & X| - |A - S| + |d(S) & d(X)|

so the cost of each additional member depends only on its difference from the anchor.
"""

import numpy as np

from fridayrank.llm.arrays import KeySet, Ragged

_MAX_CELLS_PER_BATCH = 1 << 21


def compute_intersection_sizes(hosts: Ragged, guests: Ragged) -> np.ndarray:
    """Return the intersection size of every host-guest pair. Exact even for dissimilar sets."""
    median_idx = np.argsort(hosts.sizes)[len(hosts) // 2]
    anchor = KeySet(
        hosts.values[hosts.offsets[median_idx] : hosts.offsets[median_idx + 1]]
    )
    guest_shared, guest_added = _diff_against_anchor(anchor, guests)
    if len(hosts) == 1:
        return guest_shared.sizes[None, :]
    host_shared, host_added = _diff_against_anchor(anchor, hosts)
    overlaps = (
        guest_shared.sizes[None, :] - (len(anchor.keys) - host_shared.sizes)[:, None]
    )

    host_counts = np.bincount(host_shared.values, minlength=len(anchor.keys))
    dropped = np.flatnonzero(host_counts < len(hosts))
    added = np.intersect1d(host_added.values, guest_added.values)
    overlaps += _count_agreements(host_shared, guest_shared, dropped, present=False)
    overlaps += _count_agreements(host_added, guest_added, added, present=True)
    return overlaps


def _diff_against_anchor(anchor: KeySet, sets: Ragged) -> tuple[Ragged, Ragged]:
    """Split each set into shared shingles (as anchor indices) and shingles not in the anchor."""
    positions, anchor_indices = anchor.find(sets.values)
    is_new = np.ones(len(sets.values), bool)
    is_new[positions] = False
    return Ragged(anchor_indices, np.searchsorted(positions, sets.offsets)), sets.where(
        is_new
    )


def _count_agreements(
    left: Ragged, right: Ragged, values: np.ndarray, present: bool
) -> np.ndarray:
    """For each pair of rows, count the ``values`` in both (if ``present``) or in neither."""

    def build_indicators(rows: Ragged, columns: KeySet) -> np.ndarray:
        matrix = np.full((len(rows), len(columns.keys)), not present, np.float32)
        positions, column_indices = columns.find(rows.values)
        matrix[
            np.searchsorted(rows.offsets, positions, side="right") - 1, column_indices
        ] = present
        return matrix

    counts = np.zeros((len(left), len(right)), np.int64)
    batch_size = max(1, _MAX_CELLS_PER_BATCH // max(counts.shape))
    for start in range(0, len(values), batch_size):
        columns = KeySet(values[start : start + batch_size])
        counts += (
            build_indicators(left, columns) @ build_indicators(right, columns).T
        ).astype(np.int64)
    return counts
