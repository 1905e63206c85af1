"""Cover trees and dual-tree maximum inner product search.

The bound follows Curtin and Ram, "Dual-tree fast exact max-kernel search" (2014). If queries lie
within ``a`` of the point ``q`` and data within ``b`` of ``r``, their inner products are at most
``dot(q, r) + a|r| + b|q| + ab``.
"""

from dataclasses import dataclass, fields
from io import BytesIO

import numpy as np

from fridayrank.llm.arrays import concat_ranges

# Ratio of a node's radius to the covering radius of its children.
EXPANSION = 1.3
# Nodes up to this size are scored with one matrix product instead of being split.
LEAF_POINTS = 32
# Bounding fewer points than this costs as much as scoring them, so such children share a leaf.
_MIN_CHILD_POINTS = 4
_INITIAL_BATCH_POINTS = 256
_MAX_SCORES_PER_BATCH = 1 << 20
# Relative tolerance added to bounds, well above their floating-point rounding error.
DISTANCE_TOLERANCE = 1e-9
_INT64_INFO = np.iinfo(np.int64)


@dataclass(frozen=True)
class CoverTree:
    """Array-backed cover tree: points in tree order, plus each node's ball, point and child ranges.

    A node's centre is a point and is also the centre of its first child. The children's balls
    cover the node's points, and their centres lie outside each other's balls. Node 0 is the root.
    """

    ids: np.ndarray
    points: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    start: np.ndarray
    size: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> "CoverTree":
        coords = points.astype(np.float64)
        order = np.arange(len(ids))
        queue, nodes = [(0, 0, len(ids), True)], []
        for centre, start, size, splittable in queue:
            members = order[start : start + size]
            radius = _euclidean_distances(coords[members], coords[centre]).max()
            first_child = len(queue)
            if splittable and size > LEAF_POINTS and 0 < radius < np.inf:
                position = start
                for child_centre, group, is_ball in _build_greedy_cover(
                    coords, members, centre, radius
                ):
                    order[position : position + len(group)] = group
                    queue.append((child_centre, position, len(group), is_ball))
                    position += len(group)
            nodes.append(
                (centre, radius, start, size, first_child, len(queue) - first_child)
            )
        centres, *node_arrays = map(np.array, zip(*nodes, strict=True))
        return cls(ids[order], points[order], np.argsort(order)[centres], *node_arrays)

    def to_bytes(self) -> bytes:
        stream = BytesIO()
        for field in fields(self):
            np.save(stream, getattr(self, field.name))
        return stream.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "CoverTree":
        stream = BytesIO(data)
        return cls(*(np.load(stream) for _ in fields(cls)))

    def rows(self, node: int) -> slice:
        return slice(self.start[node], self.start[node] + self.size[node])


def _euclidean_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    deltas = points - centre
    return np.sqrt(np.einsum("ij,ij->i", deltas, deltas))


def _build_greedy_cover(
    coords: np.ndarray, members: np.ndarray, centre: int, radius: float
) -> list[tuple[int, np.ndarray, bool]]:
    """Cover a node greedily, returning ``(centre, point indices, is single ball)`` per child."""
    balls, small_groups = [], []
    uncovered, next_centre = members.copy(), centre
    while len(uncovered):
        inside = (
            _euclidean_distances(coords[uncovered], coords[next_centre])
            <= radius / EXPANSION
        )
        if inside.sum() >= _MIN_CHILD_POINTS:
            balls.append((next_centre, uncovered[inside], True))
        else:
            small_groups.append(uncovered[inside])
        uncovered = uncovered[~inside]
        next_centre = uncovered[0] if len(uncovered) else None
    return balls + (
        [(centre, np.concatenate(small_groups), False)] if small_groups else []
    )


class DualTreeSearch:
    """Track the top ``k`` data points for each point in a query tree.

    Data trees are searched sequentially, and scores from earlier trees prune later ones.
    ``pairs_scored`` counts the pairs that were not pruned.
    """

    def __init__(self, queries: CoverTree, k: int, skip_own_id: bool):
        self.queries = queries
        self._k = k
        self._skip_own_id = skip_own_id
        self._lowest = _INT64_INFO.min if queries.points.dtype.kind == "i" else -np.inf
        self.scores = np.full((len(queries.ids), k), self._lowest)
        self.ids = np.zeros((len(queries.ids), k), np.int64)
        self.found = np.zeros((len(queries.ids), k), bool)
        self.pairs_scored = 0
        self._active = np.ones(len(queries.ids), bool)

    def search(self, data: CoverTree, active: np.ndarray | bool = True) -> None:
        """Traverse both trees together, always expanding the nodes with the larger radius.

        Only ``active`` queries are searched; the others are known to have no results in this tree.
        """
        queries = self.queries
        self._active[:] = active
        stack = [(0, np.zeros(1, np.int64))]
        while stack:
            node, nodes = stack.pop()
            if not self._active[queries.rows(node)].any():
                continue
            if not queries.children[node]:
                self._search_leaf(node, data, nodes)
                continue
            nodes = self._promising(node, data, nodes)
            larger = (data.children[nodes] > 0) & (
                data.radius[nodes] > queries.radius[node]
            )
            if larger.any():
                stack.append(
                    (
                        node,
                        np.append(
                            nodes[~larger], _get_child_indices(data, nodes[larger])
                        ),
                    )
                )
            elif len(nodes):
                stack += [
                    (child, nodes)
                    for child in _get_child_indices(queries, np.array([node]))
                ]

    def _search_leaf(self, node: int, data: CoverTree, nodes: np.ndarray) -> None:
        """Expand data nodes in best-first order, so that early scores prune the remaining nodes."""
        rows = self._active_rows(node)
        budget = _INITIAL_BATCH_POINTS
        batch_size = max(1, _MAX_SCORES_PER_BATCH // len(rows))
        while len(nodes := self._promising(node, data, nodes)):
            count = 1 + np.searchsorted(np.cumsum(data.size[nodes]), budget)
            leaves = nodes[:count][data.children[nodes[:count]] == 0]
            point_indices = concat_ranges(data.start[leaves], data.size[leaves])
            point_indices = point_indices[np.argsort(data.ids[point_indices])]
            for start in range(0, len(point_indices), batch_size):
                batch = point_indices[start : start + batch_size]
                self._offer(rows, data.ids[batch], data.points[batch])
            nodes = np.append(nodes[count:], _get_child_indices(data, nodes[:count]))
            budget += 3 * len(point_indices)

    def _promising(self, node: int, data: CoverTree, nodes: np.ndarray) -> np.ndarray:
        """Return data nodes whose bound reaches the query node's lowest kth score, best first."""
        query = self.queries.points[self.queries.centre[[node]]].astype(np.float64)
        centres = data.points[data.centre[nodes]].astype(np.float64)
        norm = np.linalg.norm(query)
        norms = np.linalg.norm(centres, axis=1)
        scale = (norm + self.queries.radius[node]) * (norms + data.radius[nodes])
        bounds = (
            inner_products(query, centres)[0]
            + scale * (1 + DISTANCE_TOLERANCE)
            - norm * norms
        )
        threshold = self.scores[self._active_rows(node), -1].min()
        candidates = np.flatnonzero(~(np.maximum(bounds, self._lowest) < threshold))
        return nodes[candidates[np.argsort(-bounds[candidates])]]

    def _active_rows(self, node: int) -> np.ndarray:
        return self.queries.start[node] + np.flatnonzero(
            self._active[self.queries.rows(node)]
        )

    def _offer(self, rows: np.ndarray, ids: np.ndarray, points: np.ndarray) -> None:
        """Score ``points``, which must be sorted by id, and update each query's top ``k``."""
        k = self._k
        scores = inner_products(self.queries.points[rows], points)
        self.pairs_scored += scores.size
        allowed = np.ones(scores.shape, bool)
        if self._skip_own_id:
            allowed = self.queries.ids[rows, None] != ids
            scores[~allowed] = self._lowest
        cutoff = self.scores[rows, -1:]
        if len(ids) > k:
            cutoff = np.maximum(cutoff, np.partition(scores, -k, axis=1)[:, [-k]])
        ties = allowed & (scores == cutoff)
        new_rows, columns = np.nonzero(
            (scores > cutoff) | (ties & (ties.cumsum(axis=1) <= k))
        )

        occupied = self.found[rows]
        query_indices = np.append(np.nonzero(occupied)[0], new_rows)
        all_scores = np.append(self.scores[rows][occupied], scores[new_rows, columns])
        all_ids = np.append(self.ids[rows][occupied], ids[columns])
        order = np.lexsort((~all_ids, all_scores, ~query_indices))[::-1]
        ranks = concat_ranges(0, np.bincount(query_indices))
        top_k, ranks = order[ranks < k], ranks[ranks < k]
        slots = (rows[query_indices[top_k]], ranks)
        self.scores[slots], self.ids[slots] = all_scores[top_k], all_ids[top_k]
        self.found[slots] = True


def _get_child_indices(tree: CoverTree, nodes: np.ndarray) -> np.ndarray:
    return concat_ranges(tree.first_child[nodes], tree.children[nodes])


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise inner products of rows. Integer results are exact and clipped to int64."""
    n_dims = min(left.shape[1], right.shape[1])
    left, right = left[:, :n_dims], right[:, :n_dims]
    a = left.astype(np.float64, copy=False)
    b = right.astype(np.float64, copy=False)
    if left.dtype.kind != "i":
        return a @ b.T
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * n_dims < 2**53:
        return (a @ b.T).astype(np.int64)
    exact = left.astype(object) @ right.astype(object).T
    return np.clip(exact, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
