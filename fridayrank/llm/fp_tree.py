"""An FP-tree of documents (Han, Pei and Yin, 2000), searched by branch and bound.

Each document is a path of its terms in descending corpus frequency, so documents with the same
common terms share a prefix. Paths are compressed so that every internal node branches. Each stores
its subtree's maximum count per term and minimum length norm. Scores increase with the counts and
decrease with the norm, so these values give an upper bound on every score in the subtree.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from fridayrank.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    concat_ranges,
    mark_run_starts,
)


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, so that scores and ties are deterministic across machines and plans."""

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent from 0 to 100"
            )

    def weights(self, doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
        """Return each term's inverse document frequency (IDF), scaled by 1,000."""
        return np.floor(1000 * np.log((2 * n_docs + 2) / (2 * doc_freqs + 1))).astype(
            np.int64
        )

    def norm(self, length: int, n_docs: int, total_length: int) -> int:
        """Return a document's length norm, which is 100 at the mean length."""
        return 100 - self.b_percent + self.b_percent * length * n_docs // total_length

    def gains(self, counts: np.ndarray, norm: int) -> np.ndarray:
        """Return the saturated term frequencies, on a scale of 0 to 1,000,000."""
        return 1_000_000_000 * counts // (1000 * counts + self.k1_tenths * norm)


@dataclass(frozen=True, slots=True)
class Node:
    """An internal node or a document leaf. ``terms`` holds ascending ids, most frequent first."""

    terms: np.ndarray
    counts: np.ndarray
    norm: int
    doc_id: int | None = None
    children: Sequence["Node"] = ()


def build_tree(documents: Sequence[Node]) -> Node:
    """Build the tree and return its root. Sorting by path makes each subtree contiguous."""
    sorted_docs = sorted(
        documents, key=lambda document: document.terms.astype(">u4").tobytes()
    )
    prefix_lengths = [
        *(_common_prefix_length(a.terms, b.terms) for a, b in pairwise(sorted_docs)),
        -1,
    ]
    # The depth and children of each unfinished internal node on the current path.
    stack: list[tuple[int, list[Node]]] = [(-1, [])]
    for node, depth in zip(sorted_docs, prefix_lengths, strict=True):
        while stack[-1][0] > depth:
            node = _build_internal_node([*stack.pop()[1], node])
        if stack[-1][0] < depth:
            stack.append((depth, []))
        stack[-1][1].append(node)
    return node


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    length = min(len(a), len(b))
    (mismatches,) = (a[:length] != b[:length]).nonzero()
    return int(mismatches[0]) if len(mismatches) else length


def _build_internal_node(children: list[Node]) -> Node:
    terms = np.concatenate([child.terms for child in children])
    order = terms.argsort(kind="stable")
    (starts,) = mark_run_starts(terms[order]).nonzero()
    counts = np.concatenate([child.counts for child in children])
    maxima = np.maximum.reduceat(counts[order], starts)
    return Node(
        terms[order[starts]],
        maxima,
        min(child.norm for child in children),
        None,
        children,
    )


@dataclass(frozen=True)
class Items:
    """A batch of numbered queries, each with at least one term. Repeated terms' weights are summed."""

    numbers: np.ndarray
    terms: Ragged
    weights: np.ndarray

    def only(self, rows: np.ndarray) -> "Items":
        sizes = self.terms.sizes[rows]
        indices = concat_ranges(self.terms.offsets[rows], sizes)
        terms = Ragged(self.terms.values[indices], sizes_to_offsets(sizes))
        return Items(self.numbers[rows], terms, self.weights[indices])


class TreeSearch:
    """Track the top ``k`` documents per query. Scores from earlier trees prune later ones.

    ``pairs_scored`` counts the query-document pairs that were not pruned.
    """

    def __init__(self, queries: Items, n_terms: int, k: int, scoring: Bm25):
        self._items = queries
        self._k = k
        self._scoring = scoring
        self._best: dict[int, list[tuple[int, int]]] = {
            n: [] for n in queries.numbers.tolist()
        }
        # Minimum score to enter each query's top k. Ties go to the smaller document id.
        self._needed = np.ones(queries.numbers.max(initial=-1) + 1, np.int64)
        self._gains = np.zeros(n_terms, np.int64)
        self.pairs_scored = 0

    def search(self, root: Node) -> None:
        """Search depth first for all queries at once, pruning each where its bound is too low."""
        stack = [(root, self._items)]
        while stack:
            node, queries = stack.pop()
            bounds = self._bounds(node, queries)
            (active_rows,) = (bounds >= self._needed[queries.numbers]).nonzero()
            if not node.children:
                self.pairs_scored += len(bounds)
                for row in active_rows.tolist():
                    self._offer(
                        int(queries.numbers[row]), int(bounds[row]), node.doc_id
                    )
            elif len(active_rows):
                queries = (
                    queries
                    if len(active_rows) == len(bounds)
                    else queries.only(active_rows)
                )
                stack += [(child, queries) for child in reversed(node.children)]

    def results(self) -> Iterator[tuple[int, int, int]]:
        """Yield ``(query_id, doc_id, score)`` for each query's top documents."""
        for query_id, heap in self._best.items():
            yield from ((query_id, -negated_id, score) for score, negated_id in heap)

    def _bounds(self, node: Node, queries: Items) -> np.ndarray:
        """Return each query's score upper bound for the subtree. For a leaf, the bound is exact."""
        self._gains[node.terms] = self._scoring.gains(node.counts, node.norm)
        term_scores = self._gains.take(queries.terms.values) * queries.weights
        self._gains[node.terms] = 0
        return np.add.reduceat(term_scores, queries.terms.offsets[:-1])

    def _offer(self, query_id: int, score: int, doc_id: int) -> None:
        heap = self._best[query_id]
        (heapq.heappush if len(heap) < self._k else heapq.heappushpop)(
            heap, (score, -doc_id)
        )
        if len(heap) == self._k:
            self._needed[query_id] = heap[0][0]
