"""Byte-pair encoding (BPE) with a backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is
*compatible*: the pair's concatenated text encodes to those two tokens (Berglund and van der Merwe,
2023). The merges therefore don't need to be replayed. The encoder takes the longest token at the
current position, found in a single Aho-Corasick pass, and falls back to shorter tokens until one
is compatible with the previous token. Dead-end positions are never revisited, so encoding time
is linear in the word length.
"""

import json
import math
import re
import struct
import unicodedata
from collections.abc import Sequence
from functools import cached_property
from itertools import groupby
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Regex, normalizers, pre_tokenizers

from fridayrank.llm.arrays import Ragged, map_texts

# Size limit for the per-task word and token-pair caches. A full cache is cleared.
MAX_CACHE_ENTRIES = 300_000
_MAX_CACHED_WORD_LENGTH = 64
# Within a slice of this size, each distinct whitespace-delimited segment is encoded only once.
_ENCODE_SLICE_BYTES = 4 << 20

# In the encoder, a byte's symbol id is its value, plus this offset if it ends a word.
_WORD_END = 256
_NUM_BASE_SYMBOLS = 2 * _WORD_END
_NO_TOKEN = -1

_SUPPORTED_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


class BacktrackingEncoder:
    """BPE encoder in which symbol ``s`` is token ``s`` and merge ``i`` is token ``symbols + i``."""

    def __init__(self, symbols: int, merges: Sequence[tuple[int, int]]):
        self._symbols = symbols
        self._parts = [None] * symbols + list(merges)
        self._merged = {pair: token for token, pair in enumerate(merges, symbols)}
        self._compatibility: dict[tuple[int, int], bool] = {}

        texts = [chr(symbol) for symbol in range(symbols)]
        reachable = [True] * symbols
        for token, (left, right) in enumerate(merges, symbols):
            texts.append(texts[left] + texts[right])
            is_reachable = (
                reachable[left]
                and reachable[right]
                and self._stay_apart(left, right, token)
            )
            reachable.append(is_reachable)
        self._lengths = [len(text) for text in texts]
        vocab = {text: token for token, text in enumerate(texts) if reachable[token]}

        self._shorter = [_NO_TOKEN] * len(texts)
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for text, token in vocab.items():
            prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
            self._shorter[token] = next(
                (vocab[p] for p in prefixes if p in vocab), _NO_TOKEN
            )
            self._matcher.add_word(text, token)
        self._matcher.make_automaton()

    def encode(self, word: str) -> list[int]:
        lengths, word_length = self._lengths, len(word)
        longest_match = [_NO_TOKEN] * (word_length + 1)
        # Matches are ordered by end index, so the last match for each start is the longest.
        for end_index, token in self._matcher.iter(word):
            longest_match[end_index + 1 - lengths[token]] = token

        tokens: list[int] = []
        dead_ends: set[int] = set()
        position, token = 0, longest_match[0]
        while position < word_length:
            if token == _NO_TOKEN:
                dead_ends.add(position)
                token = tokens.pop()
                position -= lengths[token]
            elif position + lengths[token] not in dead_ends and (
                not tokens or self.compatible(tokens[-1], token)
            ):
                tokens.append(token)
                position += lengths[token]
                token = longest_match[position]
                continue
            token = self._shorter[token]
        return tokens

    def compatible(self, left: int, right: int) -> bool:
        """Return whether two tokens can be adjacent. Results are memoized."""
        result = self._compatibility.get((left, right))
        if result is None:
            if len(self._compatibility) >= MAX_CACHE_ENTRIES:
                self._compatibility.clear()
            result = self._compatibility[left, right] = self._stay_apart(
                left, right, math.inf
            )
        return result

    def _stay_apart(self, left: int, right: int, rank_limit: float) -> bool:
        """Undo boundary merges in reverse, checking that no cross-boundary merge has priority."""
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if left < self._symbols and right < self._symbols:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins a tie.
                rank_limit = right + 1
                right = self._parts[right][0]
        return False


class WordTokenizer:
    """A byte-level BPE tokenizer with end-of-word suffixes, defined in ``tokenizers`` JSON format.

    Texts are split on special tokens, NFC-normalized, lowercased and split into words by the
    configured pattern, which must drop whitespace. Configs that require other steps are rejected.
    """

    def __init__(self, config: dict):
        _check_supported(config)
        model = config["model"]
        base_tokens = _build_byte_alphabet()
        base_tokens += [token + model["end_of_word_suffix"] for token in base_tokens]
        internal_ids = {token: token_id for token_id, token in enumerate(base_tokens)}
        self._merges = []
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if (
                left not in internal_ids
                or right not in internal_ids
                or left + right in internal_ids
            ):
                raise ValueError(
                    f"Each merge must make a new token of earlier ones: {merge}"
                )
            self._merges.append((internal_ids[left], internal_ids[right]))
            internal_ids[left + right] = len(internal_ids)
        self._ids = [model["vocab"][token] for token in internal_ids]

        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_patterns = sorted(map(re.escape, self._specials), key=len, reverse=True)
        self._special_pattern = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        word_pattern = config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._word_or_break = regex.compile(f"\n|{word_pattern}")
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._splitter = pre_tokenizers.Split(
            Regex(word_pattern), "removed", invert=True
        )
        self._known_words: dict[str, bytes] = {}

        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._specials).items()
        }
        # An Arrow string array serves as the offset table: one buffer of tokens, indexed by id.
        self._spellings = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )

    @classmethod
    def from_file(cls, path: str | Path) -> "WordTokenizer":
        """Load a tokenizer from a JSON file on the driver. Executors don't need the file."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode(self, text: Column | str) -> Column:
        """Encode text as ``array<int>`` token ids. Null, empty or blank text gives ``[]``."""

        @arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return self.encode_batch(texts)

        return encode(make_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to space-separated token strings, skipping null and unknown ids."""

        @arrow_udf("string")
        def decode(id_lists: pa.Array) -> pa.Array:
            return self.decode_batch(id_lists)

        return decode(ids)

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Encode an Arrow array of texts from within a task."""
        return map_texts(self._encode_portion, texts, _ENCODE_SLICE_BYTES)

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        """Decode an Arrow array of id lists from within a task. Null lists become empty strings."""
        ids = id_lists.values.fill_null(_NO_TOKEN).to_numpy()
        offsets = id_lists.offsets.to_numpy()
        ids = Ragged(ids[offsets[0] : offsets[-1]], offsets - offsets[0])
        in_vocab = np.append(
            self._spellings.is_valid().to_numpy(zero_copy_only=False), False
        )
        ids = ids.where(in_vocab[np.clip(ids.values, _NO_TOKEN, len(self._spellings))])
        tokens = self._spellings.take(ids.values)
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens), " ")

    @cached_property
    def _encoder(self) -> BacktrackingEncoder:
        return BacktrackingEncoder(_NUM_BASE_SYMBOLS, self._merges)

    def _encode_portion(self, texts: pa.Array) -> pa.Array:
        segments = pc.ascii_split_whitespace(texts.fill_null(""))
        dict_encoded = segments.flatten().dictionary_encode()
        ids = self._encode_runs(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(segments.offsets), ids.values)

    def _encode_runs(self, segments: pa.Array) -> pa.ListArray:
        """Return the token ids of each segment, processing them as one newline-delimited text."""
        text = "\n".join([*segments.to_numpy(zero_copy_only=False), ""])
        cache, encoded = self._known_words, []
        for index, part in enumerate(self._special_pattern.split(text)):
            if index % 2:
                encoded.append(_pack_ids([self._specials[part]]))
                continue
            encoded += [
                cache.get(word) or self._encode_word(word) for word in self._words(part)
            ]
        ids = np.frombuffer(b"".join(encoded), "<i4")
        line_ends = np.flatnonzero(ids == _NO_TOKEN)
        return Ragged(ids, np.append(0, line_ends)).where(ids != _NO_TOKEN).to_arrow()

    def _words(self, text: str) -> list[str]:
        """Normalize the text and split it into words and line breaks.

        Python and the tokenizers library support different Unicode versions. They agree on
        Unicode 3.2 characters, so only lines with newer characters go through the library's slower
        normalizer and pre-tokenizer.
        """
        newer_chars = {
            c for c in set(text) if unicodedata.ucd_3_2_0.category(c) == "Cn"
        }
        chunks = re.split("(\n)", text) if newer_chars else [text]
        words = []
        for use_fast_path, group in groupby(chunks, key=newer_chars.isdisjoint):
            part = "".join(group)
            if use_fast_path:
                # The library lowercases per character, so sigma never takes its word-final form.
                normalized = (
                    unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                )
                words += self._word_or_break.findall(normalized)
            else:
                spans = self._splitter.pre_tokenize_str(
                    self._normalizer.normalize_str(part)
                )
                words += [word for word, _ in spans]
        return words

    def _encode_word(self, word: str) -> bytes:
        if word == "\n":
            ids = [_NO_TOKEN]
        else:
            word_bytes = word.encode()
            tokens = self._encoder.encode(
                word_bytes[:-1].decode("latin-1") + chr(word_bytes[-1] + _WORD_END)
            )
            ids = [self._ids[token] for token in tokens]
        if len(self._known_words) >= MAX_CACHE_ENTRIES:
            self._known_words.clear()
        packed = _pack_ids(ids)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._known_words[word] = packed
        return packed


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}i", *ids)


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its own character if visible, else to the next unused one from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    is_visible = [chr(byte).isprintable() and chr(byte) != " " for byte in range(256)]
    return [
        chr(byte) if is_visible[byte] else next(fallback_chars) for byte in range(256)
    ]


def _check_supported(config: dict) -> None:
    model = config["model"]
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    is_supported = (
        model["type"] == "BPE"
        and model.get("end_of_word_suffix")
        and not any(model.get(option) for option in model_options)
        and (config["normalizer"] or {}).get("normalizers") == _SUPPORTED_NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and (steps[0]["behavior"], steps[0]["invert"]) == ("Removed", True)
        and not (steps[1]["add_prefix_space"] or steps[1]["use_regex"])
        and not any(
            token[key] for token in config["added_tokens"] for key in token_options
        )
        and config["decoder"] is None
    )
    if not is_supported:
        raise ValueError("Only lower-casing byte-level BPE with word ends is supported")
