import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from fridayrank.llm.arrays import KeySet, portions, iter_sorted_groups
from fridayrank.llm.words import hash_text_shingles

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "É",
    "é",
    "\0",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\xa0",
    "long" * 3,
    "x" * 47,
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
)


@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_hashes_are_equal_iff_shingles_are_equal(texts, shingle_size):
    pairs = set()
    hashes_per_text = hash_text_shingles(pa.array(texts, pa.string()), shingle_size)
    for text, hashes in zip(texts, hashes_per_text, strict=True):
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        pairs |= set(
            zip(
                [tuple(words[n : n + shingle_size]) for n in starts],
                hashes,
                strict=True,
            )
        )
    assert (
        len(pairs)
        == len({shingle for shingle, _ in pairs})
        == len({h for _, h in pairs})
    )


@given(st.lists(st.integers(0, 30)), st.integers(1, 20))
def test_chunks_cover_all_rows_and_split_at_weight_limit(weights, limit):
    chunks = [
        weights[row_slice] for row_slice in portions(np.array(weights, int), limit)
    ]
    assert sum(chunks, []) == weights
    assert all(sum(chunk[:-1]) < limit for chunk in chunks)


@given(st.lists(st.integers(0, 5000)), st.lists(st.integers(0, 5000)))
def test_key_set_lookup_matches_numpy_isin(keys, other_keys):
    key_set = KeySet(np.array(keys, np.uint64))
    lookup_keys = np.array(other_keys + keys, np.uint64)
    match_indices, slots = key_set.find(lookup_keys)
    assert match_indices.tolist() == np.flatnonzero(np.isin(lookup_keys, keys)).tolist()
    assert (key_set.keys[slots] == lookup_keys[match_indices]).all()


def test_sorted_groups_can_span_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 3, 3])]
    groups = [
        group["key"].to_pylist() for group in iter_sorted_groups(iter(batches), ["key"])
    ]
    assert groups == [[1], [2, 2, 2], [3, 3]]
