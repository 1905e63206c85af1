"""Global shingle ordering, prefix filter bounds and family keys for shingle sets."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fridayrank.llm.arrays import KeySet, Ragged
from fridayrank.llm.words import SHINGLE_WORDS, hash_text_shingles

# The top bits of a token hold its frequency tier, so that sorting puts rare shingles first.
_TIER_BITS = np.uint64(4)
_HASH_BITS = np.uint64(64) - _TIER_BITS


@dataclass(frozen=True)
class Similarity:
    """Match criteria: two sets are linked if their Jaccard similarity is at least ``percent``."""

    percent: int = 75
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if not 1 <= self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and shingle_words at least 1"
            )

    def overlap_needed(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        return -(-self.percent * size // 100)

    def meetings_needed(self, smaller_size: np.ndarray) -> np.ndarray:
        """Return the number of posting lists a pair must co-occur in to be a candidate.

        The standard prefix filter requires one. Each extra co-occurrence extends the prefixes by
        one token, and requiring several prunes pairs that share only a phrase.
        """
        return np.minimum(2 + smaller_size // 40, self.smallest_partner(smaller_size))

    def reach(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the prefix length that covers all required co-occurrences with a linked set."""
        min_cooccurrences = self.meetings_needed(np.minimum(size, other_size))
        return size - self.overlap_needed(size, other_size) + min_cooccurrences

    def probe_length(self, size: np.ndarray) -> np.ndarray:
        """Return an upper bound on ``reach`` against any set of equal or smaller size."""
        return size - self.smallest_partner(size) + self.meetings_needed(size)

    def index_length(self, size: np.ndarray) -> np.ndarray:
        """Return an upper bound on ``reach`` against any set of equal or larger size."""
        return self.reach(size, size)


class ShingleOrder:
    """Orders shingles by frequency tier, rarest first, with a factor of four between tiers.

    Any fixed order gives the same links. This one keeps boilerplate out of the prefixes.
    """

    def __init__(self, frequent: np.ndarray, counts: np.ndarray):
        self._frequent = KeySet(frequent)
        tiers = np.log2(counts[np.argsort(frequent)]) // 2
        self._tiers = (
            np.minimum(tiers, 2**_TIER_BITS - 1).astype(np.uint64) << _HASH_BITS
        )

    def sets(
        self, texts: pa.Array, similarity: Similarity, *extra_orders: "ShingleOrder"
    ) -> Ragged:
        """Return each text's distinct shingle tokens. ``extra_orders`` add frequent shingles."""
        shingles = hash_text_shingles(texts, similarity.shingle_words)
        tokens = shingles.values >> _TIER_BITS
        for order in (self, *extra_orders):
            positions, key_indices = order._frequent.find(shingles.values)
            tokens[positions] |= order._tiers[key_indices]
        return Ragged(tokens, shingles.offsets).distinct()

    def row_sets(self, rows: pa.RecordBatch, similarity: Similarity) -> Ragged:
        """Apply ``sets`` to ``text``, with extra counts from the optional ``frequent`` column."""
        if "frequent" not in rows.column_names:
            return self.sets(rows["text"], similarity)
        shingles, counts = (
            field.to_numpy() for field in rows["frequent"].flatten().flatten()
        )
        unique_shingles, first_idx = np.unique(
            shingles.view(np.uint64), return_index=True
        )
        return self.sets(
            rows["text"], similarity, ShingleOrder(unique_shingles, counts[first_idx])
        )


def frequency_lower_bound(tokens: np.ndarray) -> np.ndarray:
    """Return a lower bound on each token's document frequency."""
    return 4 ** (tokens >> _HASH_BITS).astype(np.int64)


def compute_family_keys(sets: Ragged, similarity: Similarity) -> np.ndarray:
    """Return a key per set that identical sets always share and highly similar sets usually do.

    The key is the smallest token of the tier in which the set's indexed prefix ends, or 0 for an
    empty set. For most texts this is a MinHash of their rare shingles. In a large near-duplicate
    group it comes from the shared text rather than a document's own edits. Family assignment does
    not affect which links are found.
    """
    keys = np.zeros(len(sets), np.uint64)
    index_lengths = similarity.index_length(sets.sizes).tolist()
    for row, (tokens, length) in enumerate(zip(sets, index_lengths, strict=True)):
        if length:
            keys[row] = tokens[
                tokens.searchsorted(tokens[length - 1] >> _HASH_BITS << _HASH_BITS)
            ]
    return keys.view(np.int64)
