"""Top-level partitioning shared by query and data cover trees, used to prune distant tree pairs.

Centres are selected from a sample by farthest-first traversal (Gonzalez, 1985), so they cover the
sample and are well separated. Each vector is assigned to the *region* of its nearest centre. If a
region's vectors are within distance ``b`` of its centre ``r``, their scores for a query ``q`` are
bounded by ``dot(q, r) +/- b * norm(q)``. Poor centres loosen the bounds but never invalidate them.
"""

from dataclasses import dataclass

import numpy as np

from fridayrank.llm.cover_tree import DISTANCE_TOLERANCE, inner_products
from fridayrank.llm.vectors import pad_to_width

# Integer scores saturate at this limit, so scores beyond it may tie.
_INT64_LIMIT = 2.0**63


def choose_centres(sample: np.ndarray, max_centres: int) -> np.ndarray:
    """Select 1 to ``max_centres`` sample rows, ordered so that nearby centres are adjacent."""
    points = sample.astype(np.float64) if len(sample) else np.zeros((1, 0))
    sq_norms = np.vecdot(points, points)
    selected = []
    sq_dists = np.full(len(points), np.inf)
    while len(selected) < max_centres and sq_dists.max() > 0:
        selected.append(farthest := int(sq_dists.argmax()))
        sq_dists = np.fmin(
            sq_dists, sq_norms + sq_norms[farthest] - 2 * (points @ points[farthest])
        )
        sq_dists[farthest] = 0

    centres = points[selected]
    sq_norms = sq_norms[selected]
    order, unvisited = [0], np.arange(1, len(centres))
    while len(unvisited):
        nearest = (sq_norms - 2 * (centres @ centres[order[-1]]))[unvisited].argmin()
        order.append(unvisited[nearest])
        unvisited = np.delete(unvisited, nearest)
    return centres[order]


def find_nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's region index and its distance to that region's centre."""
    points = pad_to_width(points.astype(np.float64), centres.shape[1])
    centres = pad_to_width(centres, points.shape[1])
    regions = (np.vecdot(centres, centres) - 2 * (points @ centres.T)).argmin(axis=1)
    return regions, np.linalg.norm(points - centres[regions], axis=1)


@dataclass(frozen=True)
class BoundingBalls:
    """Bounding balls around the centres of the given ``regions``."""

    regions: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    def assured_scores(self, queries: np.ndarray) -> np.ndarray:
        """Return the highest per-ball score lower bound for each query."""
        centre_scores, margins = self._scores(queries)
        lower_bounds = np.fmax.reduce(centre_scores - margins, axis=1, initial=-np.inf)
        return np.minimum(lower_bounds, _INT64_LIMIT)

    def may_reach(self, queries: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return a mask of (query, ball) pairs whose upper bound is not below the threshold."""
        centre_scores, margins = self._scores(queries)
        return ~(
            np.maximum(centre_scores + margins, -_INT64_LIMIT) < thresholds[:, None]
        )

    def _scores(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        queries = queries.astype(np.float64)
        radii = self.radii + DISTANCE_TOLERANCE * (
            self.radii + np.linalg.norm(self.centres, axis=1)
        )
        margins = np.outer(np.linalg.norm(queries, axis=1), radii)
        return inner_products(queries, self.centres), margins
