"""Document fingerprints using one-permutation MinHash.

Each shingle is hashed once and assigned to one bin, which keeps its minimum hash (Li, Owen and
Zhang, 2012). An empty bin copies the first filled bin in its own random probe sequence
(optimal densification; Shrivastava, 2017). Only the lowest bits of each bin are stored, and the
similarity estimate is corrected for random collisions (Li and König, 2010).
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    bit_count,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    when,
    zip_with,
)

from fridayrank.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    map_texts,
    matrix_to_arrow,
    mix64,
)
from fridayrank.llm.words import SHINGLE_WORDS, hash_text_shingles

_EMPTY_BIN = np.uint64(2**64 - 1)
_MAX_PROBES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class MinHasher:
    """Compute MinHash fingerprints, which are comparable only if built with the same parameters.

    A default fingerprint takes 128 bytes and estimates Jaccard similarity to within about 0.03.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and bins * bits a multiple of 64"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the packed fingerprint of a whole text as ``array<long>``, without a shuffle.

        Texts with equal shingle sets get equal fingerprints. Null, empty and whitespace-only
        texts get all zeros. A text shorter than ``shingle_words`` is treated as one shingle.
        """

        @arrow_udf("array<long>")
        def fingerprints(texts: pa.Array) -> pa.Array:
            return map_texts(self._fingerprints, texts)

        return fingerprints(text)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity from two fingerprints: 0 to 1, and 1 if they are equal."""
        lsb_mask = sum(1 << bit for bit in range(0, 64, self.bits))
        lsb_mask = int.from_bytes(lsb_mask.to_bytes(8), signed=True)

        def count_diffs(a: Column, b: Column) -> Column:
            shifted = [
                shiftrightunsigned(a.bitwiseXOR(b), bit) for bit in range(self.bits)
            ]
            return bit_count(
                reduce(lambda x, y: x.bitwiseOR(y), shifted).bitwiseAND(lsb_mask)
            )

        n_diffs = aggregate(
            zip_with(left, right, count_diffs), lit(0), lambda a, b: a + b
        )
        collision_prob = 2.0**-self.bits
        estimate = (1 - n_diffs / self.bins - collision_prob) / (1 - collision_prob)
        return when(estimate < 0, 0.0).otherwise(estimate)

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        hashes = hash_text_shingles(texts, self.shingle_words)
        minima = self._densify(self._bin_minima(hashes))
        # Salt each bin so that bins densified from the same value collide independently.
        # Otherwise the collision correction would not hold for short texts.
        salted = mix64(minima + np.arange(self.bins, dtype=np.uint64) * GOLDEN_RATIO_64)
        low_bits = salted & np.uint64((1 << self.bits) - 1)
        low_bits[hashes.sizes == 0] = 0
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        lanes = low_bits.reshape(len(texts), self.bins // len(shifts), len(shifts))
        return matrix_to_arrow(
            np.bitwise_or.reduce(lanes << shifts, axis=2).view(np.int64)
        )

    def _bin_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) * np.uint64(self.bins) >> np.uint64(32)).view(
            np.int64
        )

    def _bin_minima(self, hashes: Ragged) -> np.ndarray:
        minima = np.full(len(hashes) * self.bins, _EMPTY_BIN)
        flat_indices = hashes.owners * self.bins + self._bin_of(hashes.values)
        np.minimum.at(minima, flat_indices, hashes.values)
        return minima.reshape(len(hashes), self.bins)

    def _densify(self, minima: np.ndarray) -> np.ndarray:
        """Fill the empty bins. The probes depend on the bin and the attempt, never on the text."""
        filled = minima != _EMPTY_BIN
        rows, bins = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
        seeds = np.arange(self.bins, dtype=np.uint64)[:, None] << np.uint64(32)
        attempt = 1
        while len(rows):
            n_attempts = max(1, min(attempt, _MAX_PROBES_PER_BATCH // len(rows)))
            attempts = np.arange(attempt, attempt + n_attempts, dtype=np.uint64)
            probes = self._bin_of(mix64(seeds + attempts))[bins]
            source_bins = probes[
                np.arange(len(rows)), filled[rows[:, None], probes].argmax(axis=1)
            ]
            found = filled[rows, source_bins]
            minima[rows[found], bins[found]] = minima[rows[found], source_bins[found]]
            rows = rows[~found]
            bins = bins[~found]
            attempt = attempt + n_attempts
        return minima


def fingerprint_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    digits = transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0"))
    return lower(array_join(digits, ""))
