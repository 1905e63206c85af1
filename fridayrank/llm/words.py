"""Vectorized 64-bit hashing of words and word shingles, avoiding a Python call per word."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from fridayrank.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)

SHINGLE_WORDS = 5
WHITESPACE = b" \t\n\v\f\r"

_SPACE_BYTE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
# Words longer than this are rare enough to hash individually.
_LONG_WORD_BYTES = 48


def build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps ``separators`` to spaces."""
    return bytes(
        _SPACE_BYTE if byte in separators else byte for byte in range(256)
    ).lower()


_WHITESPACE_TRANSLATION_TABLE = build_translation_table(WHITESPACE)
PUNCTUATION_TRANSLATION_TABLE = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty strings."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts in a shared buffer. ``offsets`` groups the spans by text."""

    buffer: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, table: bytes = _WHITESPACE_TRANSLATION_TABLE
    ) -> "Words":
        encoded = encode_utf8(texts)
        # Pad the buffer so that an 8-byte read from any position in a word stays in bounds.
        buffer = b" ".join([b"", *encoded, b" " * 8]).translate(table)
        is_word_byte = np.frombuffer(buffer, np.uint8) != _SPACE_BYTE
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = edges[0::2] + 1
        text_starts = sizes_to_offsets([len(text) + 1 for text in encoded]) + 1
        return cls(
            buffer,
            starts,
            edges[1::2] - edges[0::2],
            np.searchsorted(starts, text_starts),
        )

    def hashes(self) -> Ragged:
        """Return the hash of each word, grouped by text."""
        lengths, chunks = self.lengths, self._eights()
        first_chunks = chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_chunks + lengths.view(np.uint64) * GOLDEN_RATIO_64)
        active = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[active] - offset
            chunk = (
                chunks[self.starts[active] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[active] = mix64(hashes[active] ^ chunk)
            active = active[remaining > 8]
        for index in active:
            start = self.starts[index]
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.buffer[start : start + lengths[index]]
            )
        return Ragged(hashes, self.offsets)

    def hashes_with_stems(self, prefix_lengths: Sequence[int]) -> np.ndarray:
        """Return one row per word: the word hash followed by one hash per prefix length.

        Prefix lengths are in bytes, up to seven. Words shorter than a prefix use the word hash.
        """
        term_hashes = np.repeat(
            self.hashes().values[:, None], 1 + len(prefix_lengths), axis=1
        )
        first_chunks = self._eights()[self.starts]
        for column, length in enumerate(prefix_lengths, 1):
            indices = np.flatnonzero(self.lengths >= length)
            term_hashes[indices, column] = mix64(
                first_chunks[indices] | ~_LOW_BYTE_MASKS[length]
            )
        return term_hashes

    def _eights(self) -> np.ndarray:
        """View the buffer as overlapping little-endian uint64 values, one per byte offset."""
        return np.ndarray(len(self.buffer) - 7, "<u8", self.buffer, strides=(1,))


def hash_shingles(word_hashes: Ragged, width: int = SHINGLE_WORDS) -> Ragged:
    """Hash each text's shingles of ``width`` words, preserving order and duplicates.

    A text with fewer than ``width`` words produces a single shingle, or none if it has no words.
    """
    word_counts = word_hashes.sizes
    # Zero-pad each text so that sliding windows don't cross text boundaries.
    padded = np.insert(word_hashes.values, np.repeat(word_hashes.offsets[1:], width), 0)
    starts = word_hashes.offsets[:-1] + width * np.arange(len(word_hashes))
    window_sums = np.zeros(max(len(padded) - width, 0), np.uint64)
    multipliers = mix64(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for shift, multiplier in enumerate(multipliers):
        window_sums += padded[shift : shift + len(window_sums)] * multiplier
    counts = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    return Ragged(
        mix64(window_sums[concat_ranges(starts, counts)]), sizes_to_offsets(counts)
    )


def hash_text_shingles(texts: pa.Array, width: int = SHINGLE_WORDS) -> Ragged:
    """Tokenize texts on ASCII whitespace, lowercase A-Z and hash the word shingles."""
    return hash_shingles(Words.of(texts).hashes(), width)
