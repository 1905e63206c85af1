"""Tokenize text into normalized words and compute an exact word-level diff against a template."""

import re
import zlib
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Canonical forms of spelling variants and of the verbs used in one-line notices.
EQUIVALENT_WORDS = {
    "licence": "license",
    "licenced": "licensed",
    "released": "licensed",
    "distributed": "licensed",
    "published": "licensed",
    "available": "licensed",
    "noderivs": "noderivatives",
    "https": "http",
}
# A phrase matched by a named group is normalized to the words in that group's name.
_WORD = re.compile(
    r"""(?P<under>under\W+the\W+terms(?:\W+and\W+conditions)?\W+of\b)
    |(?P<or_later>or\W+(?:at\W+your\W+option\W+)?(?:any\W+)?(?:later|newer|higher)(?:\W+version)?\b
        |(?<=\d)\+)
    |(?P<noncommercial>non-commercial\b)|(?P<noninfringement>non-infringement\b)
    |(?P<spdx_license_identifier>spdx-license-identifier\b)
    |(?P<version>v(?=\.?\ ?\d))
    |[al]?gpl(?=v\d)|\d+(?:\.\d+)+|[^\W_]+""",
    re.IGNORECASE | re.VERBOSE,
)
_SPDX_TAG = "spdx_license_identifier"
_SENTENCE_END = re.compile(r"""[.!?]["')]*\s|\n[^\n]*\n""")

# The words a template expects at one position, and the words found in the text instead.
Difference = tuple[list[str], list[str]]


@dataclass(frozen=True)
class Wording:
    """A ``text`` tokenized into ``words``, with their character ``spans`` and 32-bit hashes."""

    text: str
    words: list[str]
    spans: list[tuple[int, int]]
    codes: np.ndarray

    @classmethod
    def of(cls, text: str) -> "Wording":
        """Tokenize ``text``, lowercasing words and dropping punctuation.

        Each additional license in an SPDX expression gets its own tag.
        """
        words, spans, spdx_line_end = [], [], 0
        for match in _WORD.finditer(text):
            word = match.lastgroup or match[0].lower()
            if word == _SPDX_TAG and match.start() >= spdx_line_end:
                spdx_line_end = text.find("\n", match.end()) % (len(text) + 1)
            elif match.start() < spdx_line_end and match[0] in ("OR", "AND"):
                word = _SPDX_TAG
            parts = EQUIVALENT_WORDS.get(word, word).split("_")
            words += parts
            spans += [match.span()] * len(parts)
        return cls(
            text, words, spans, np.array([zlib.crc32(w.encode()) for w in words], "<u4")
        )

    def gap_before(self, pos: int) -> str:
        return self.text[self.spans[pos - 1][1] : self.spans[pos][0]]

    def sentences(self, start: int, end: int) -> list[list[str]]:
        """Split a range of words at sentence-ending punctuation and blank lines."""
        boundaries = (
            pos
            for pos in range(start + 1, end)
            if _SENTENCE_END.search(self.gap_before(pos))
        )
        return [
            self.words[first:stop]
            for first, stop in pairwise([start, *boundaries, end])
        ]


class Alignment(NamedTuple):
    """A template aligned to a ``span`` of words; ``matched`` holds the matching text positions."""

    span: range
    matched: list[int]
    differences: list[Difference]

    @property
    def core(self) -> range:
        """The span without leading or trailing mismatches, which may belong to another notice."""
        return range(self.matched[0], self.matched[-1] + 1)


def align(
    template: Wording, text: Wording, block: range, max_edits: int
) -> Alignment | None:
    """Find the first span in a block with the minimum word edit distance to the template.

    Uses approximate string matching (Sellers, 1980). If the template's leading or trailing words
    differ, the span includes the same number of text words in their place.
    """
    mismatches = template.codes[:, None] != text.codes[block.start : block.stop]
    positions = np.arange(len(block) + 1)
    distances = np.zeros((len(mismatches) + 1, len(positions)), np.int32)
    for prev_row, row, substitution_costs in zip(
        distances, distances[1:], mismatches, strict=False
    ):
        row[:] = prev_row + 1
        np.minimum(row[1:], prev_row[:-1] + substitution_costs, out=row[1:])
        row[:] = np.minimum.accumulate(row - positions) + positions
    end = int(distances[-1].argmin())
    if distances[-1, end] > max_edits:
        return None
    while end < len(block) and distances[-1, end + 1] == distances[-1, end] > 0:
        end += 1

    i, j, matched_pairs = len(mismatches), end, []
    while i:
        if j and distances[i, j] == distances[i - 1, j - 1] + mismatches[i - 1, j - 1]:
            i, j = i - 1, j - 1
            if not mismatches[i, j]:
                matched_pairs.insert(0, (i, block.start + j))
        elif distances[i, j] == distances[i - 1, j] + 1:
            i -= 1
        else:
            j -= 1
    span = range(block.start + j, block.start + end)
    gaps = (
        (template.words[i + 1 : next_i], text.words[j + 1 : next_j])
        for (i, j), (next_i, next_j) in pairwise(
            [(-1, span.start - 1), *matched_pairs, (len(mismatches), span.stop)]
        )
    )
    return Alignment(span, [j for _, j in matched_pairs], list(filter(any, gaps)))
