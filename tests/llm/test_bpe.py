import hashlib
import os
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fridayrank.llm.bpe import BacktrackingEncoder, WordTokenizer
from fridayrank.llm.jobs import (
    TOKENIZER_FILE,
    load_tokenizer,
    read_table,
    token_digests,
)
from tests.compare import assert_rows_equal
from tests.llm.made_up import DOCS_SCHEMA

TEXT_FRAGMENTS = [
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "'s",
        "'LL",
        "don't",
        "12",
        "!?",
        "the",
    ],
    *[
        "ΟΔΟΣ",
        "İ",
        "ẞ",
        "e\N{COMBINING ACUTE ACCENT}",
        "\N{COMBINING DIAERESIS}",
        "中文",
        "🙂",
        "½",
    ],
    *[
        " ",
        "\n",
        "\r",
        "\v",
        "\x1c",
        "\x85",
        "\xa0",
        "\N{LINE SEPARATOR}",
        "\N{EN QUAD}",
        "\0",
    ],
    # Characters whose properties differ between Unicode versions.
    *map(chr, (0x558, 0x898, 0x1C89, 0xA7CB, 0x3D000)),
]


@pytest.fixture(scope="module")
def ours():
    return load_tokenizer()


@pytest.fixture(scope="module")
def theirs():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


def apply_reference_merges(alphabet_size, merges, word):
    """Run standard BPE, applying the leftmost lowest-rank merge until no merge applies."""
    tokens = list(map(ord, word))
    while candidates := [
        (merges.index(p), n) for n, p in enumerate(pairwise(tokens)) if p in merges
    ]:
        rank, pos = min(candidates)
        tokens[pos : pos + 2] = [alphabet_size + rank]
    return tokens


@given(st.integers(0, 10**6), st.lists(st.text("\0\1\2", max_size=30), max_size=10))
def test_backtracking_encoder_matches_reference_bpe(seed, texts):
    rng, merges = Random(seed), []
    while len(merges) < 25:
        pair = tuple(rng.randrange(rng.choice([3, 3 + len(merges)])) for _ in range(2))
        merges += [pair] * (pair not in merges)
    encoder = BacktrackingEncoder(3, merges)
    assert list(map(encoder.encode, texts)) == [
        apply_reference_merges(3, merges, text) for text in texts
    ]


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join)
    )
)
def test_encode_and_decode_match_huggingface(ours, theirs, texts):
    expected = [
        encoding.ids
        for encoding in theirs.encode_batch(texts, add_special_tokens=False)
    ]
    ids = ours.encode_batch(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    decoded = theirs.decode_batch(expected, skip_special_tokens=False)
    assert ours.decode_batch(ids[1:]).to_pylist() == decoded[1:]


def test_encode_matches_huggingface_on_first_two_unicode_planes(ours, theirs):
    text = " ".join(
        f"a{chr(code)}!" for code in (*range(0xD800), *range(0xE000, 0x20000))
    )
    (ids,) = ours.encode_batch(pa.array([text])).to_pylist()
    assert ids == theirs.encode(text, add_special_tokens=False).ids


def test_column_functions_handle_nulls_and_unknown_ids(frame, ours):
    docs = frame([(0, None), (1, "Hello")], DOCS_SCHEMA).withColumn(
        "ids", ours.encode("text")
    )
    assert_rows_equal(
        docs.select("doc_id", ours.decode("ids")), [(0, ""), (1, "hello</w>")]
    )
    ids_df = frame([(None,), ([None, -5, 0, 10**9, 49407],)], "ids array<int>")
    assert_rows_equal(ids_df.select(ours.decode("ids")), [("",), ("! <|endoftext|>",)])


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="word ends"):
        WordTokenizer.from_file(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.mark.parametrize("corpus", ["sample_dir", "odd_corpus"])
def test_token_digests_match_huggingface(spark, theirs, request, corpus):
    input_dir = request.getfixturevalue(corpus)
    expected = []
    for row in read_table(spark, input_dir, "documents").collect():
        ids = theirs.encode(row.text or "", add_special_tokens=False).ids
        contents = (
            np.array(ids, "<u4"),
            theirs.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (row.doc_id, len(ids), *(hashlib.sha256(c).hexdigest() for c in contents))
        )
    assert_rows_equal(token_digests(spark, input_dir), expected)
