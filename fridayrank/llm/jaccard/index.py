"""Index-level skipping: find the families that co-occur in the posting lists of prefix tokens.

Each posting list is split into blocks by set size, and each block is sorted by the token's
position in the set. A probe skips the blocks that fail the size filter, and stops scanning a
block at the first position from which the required overlap can no longer be reached.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

from fridayrank.llm.arrays import Ragged, portions, concat_ranges, mark_run_starts
from fridayrank.llm.jaccard.prefixes import Similarity, compute_family_keys

# A posting list is identified by its bucket and the low 32 bits of its token. A collision merges
# the lists of unrelated sets, which only adds a spurious co-occurrence.
ENTRY_DTYPE = np.dtype(
    [("token", "<u4"), ("family", "<i8"), ("size", "<u4"), ("position", "<u4")]
)
_MAX_COOCCURRENCES_PER_BATCH = 1 << 19


def build_prefix_entries(
    sets: Ragged, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray]:
    """Return the posting list entries for the sets' prefixes, and each entry's 64-bit token."""
    lengths = similarity.probe_length(sets.sizes)
    tokens = sets.values[concat_ranges(sets.offsets[:-1], lengths)]
    entries = np.empty(len(tokens), ENTRY_DTYPE)
    entries["token"] = tokens.astype(np.uint32)
    entries["family"] = np.repeat(compute_family_keys(sets, similarity), lengths)
    entries["size"] = np.repeat(sets.sizes, lengths)
    entries["position"] = concat_ranges(0, lengths)
    return entries, tokens


def is_indexed(entries: np.ndarray, similarity: Similarity) -> np.ndarray:
    """Return a mask of the entries in the indexed prefix. The rest are used only as probes."""
    return entries["position"] < similarity.index_length(
        entries["size"].astype(np.int64)
    )


def pack_buckets(
    entries: np.ndarray, tokens: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Serialize the entries into one compressed, columnar blob per bucket."""
    bucket_ids = ((tokens >> np.uint64(32)) % np.uint64(n_buckets)).astype(np.int32)
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(mark_run_starts(bucket_ids[order]))
    compressor = zstandard.ZstdCompressor(level=1)
    packed = [
        compressor.compress(
            b"".join(part[name].tobytes() for name in ENTRY_DTYPE.names)
        )
        for part in Ragged(entries[order], np.append(starts, len(order)))
    ]
    columns = {
        "bucket": bucket_ids[order[starts]],
        "entries": pa.array(packed, pa.binary()),
    }
    return pa.record_batch(columns)


def unpack_entries(packed: pa.Array) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    parts = []
    for blob in packed:
        raw = decompressor.decompress(blob.as_buffer())
        part = np.empty(len(raw) // ENTRY_DTYPE.itemsize, ENTRY_DTYPE)
        for name, (dtype, offset) in ENTRY_DTYPE.fields.items():
            part[name] = np.frombuffer(raw, dtype, len(part), offset * len(part))
        parts.append(part)
    return np.concatenate(parts)


def find_earliest_entries(entries: np.ndarray, *extra_keys: np.ndarray) -> np.ndarray:
    """Return the index of the earliest entry per (token, family, size), sorted by those keys.

    The earliest entry passes every filter that a later one passes, so a family with many
    duplicates needs no other entries.
    """
    keys = [entries["size"], entries["family"], entries["token"], *extra_keys]
    order = np.lexsort([entries["position"], *keys])
    return order[mark_run_starts(*(key[order] for key in keys))]


def has_shared_token(entries: np.ndarray) -> np.ndarray:
    """Return a mask of the entries that share a token. Most posting lists have a single entry."""
    order = np.argsort(entries["token"])
    starts = mark_run_starts(entries["token"][order])
    is_shared = np.empty(len(entries), bool)
    is_shared[order] = ~(starts & np.roll(starts, -1))
    return is_shared


def count_family_cooccurrences(
    entries: np.ndarray, similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Yield the observed and required co-occurrence counts for family pairs ``a < b``."""
    probes = entries[has_shared_token(entries)]
    probes = probes[find_earliest_entries(probes)]
    is_new_family = mark_run_starts(
        probes["token"], probes["family"]
    ) & ~mark_run_starts(probes["token"])
    probes = probes[np.isin(probes["token"], probes["token"][is_new_family])]
    index = probes[is_indexed(probes, similarity)]
    index = index[np.lexsort([index["position"], index["size"], index["token"]])]
    for probe_idx, match_idx in _iter_candidate_pairs(probes, index, similarity):
        left = probes["family"][probe_idx]
        right = index["family"][match_idx]
        required = similarity.meetings_needed(index["size"][match_idx].astype(np.int64))
        pairs = pa.table(
            {
                "a": np.minimum(left, right),
                "b": np.maximum(left, right),
                "needed": required,
            }
        )
        pair_counts = (
            pairs.filter(left != right)
            .group_by(["a", "b"], use_threads=False)
            .aggregate([("needed", "count"), ("needed", "min")])
            .rename_columns({"needed_count": "meetings", "needed_min": "needed"})
        )
        yield from pair_counts.select(["a", "b", "meetings", "needed"]).to_batches()


def _iter_candidate_pairs(
    probes: np.ndarray, index: np.ndarray, similarity: Similarity
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (probe, index entry) pairs that pass the size and position filters."""
    is_block_start = mark_run_starts(index["token"], index["size"])
    block_starts = np.flatnonzero(is_block_start)
    block_keys = _pack_pair_key(
        index["token"][block_starts], index["size"][block_starts]
    )
    entry_keys = _pack_pair_key(np.cumsum(is_block_start) - 1, index["position"])

    sizes = probes["size"].astype(np.int64)
    first_block = block_keys.searchsorted(
        _pack_pair_key(probes["token"], similarity.smallest_partner(sizes))
    )
    n_blocks = (
        block_keys.searchsorted(_pack_pair_key(probes["token"], sizes), side="right")
        - first_block
    )
    for batch in portions(n_blocks, _MAX_COOCCURRENCES_PER_BATCH):
        probe_idx = np.repeat(np.arange(batch.start, batch.stop), n_blocks[batch])
        block_idx = concat_ranges(first_block[batch], n_blocks[batch])
        probe_size = sizes[probe_idx]
        indexed_size = index["size"][block_starts[block_idx]].astype(np.int64)
        stops = entry_keys.searchsorted(
            _pack_pair_key(block_idx, similarity.reach(indexed_size, probe_size))
        )
        in_prefix = probes["position"][probe_idx] < similarity.reach(
            probe_size, indexed_size
        )
        n_matches = np.where(in_prefix, stops - block_starts[block_idx], 0)
        for sub_batch in portions(n_matches, _MAX_COOCCURRENCES_PER_BATCH):
            match_idx = concat_ranges(
                block_starts[block_idx[sub_batch]], n_matches[sub_batch]
            )
            yield np.repeat(probe_idx[sub_batch], n_matches[sub_batch]), match_idx


def _pack_pair_key(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    return major.astype(np.uint64) << np.uint64(32) | minor.astype(np.uint64)
