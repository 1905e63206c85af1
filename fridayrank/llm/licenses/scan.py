"""Detect license notices by extracting candidate blocks and ranking templates by compression."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_sort, arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from fridayrank.llm.licenses.templates import ALL_RIGHTS_RESERVED, TEMPLATES
from fridayrank.llm.licenses.terms import (
    is_equivalent_wording,
    find_qualifying_passages,
)
from fridayrank.llm.licenses.wording import EQUIVALENT_WORDS, Alignment, Wording, align

# A word with one of these prefixes marks the surrounding text as a candidate block.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "permission",
    "redistribut",
    "reserved",
    "commons",
    "unencumbered",
)
# The SPDX value for a license that could not be identified.
UNKNOWN_LICENSE = "NOASSERTION"

FINDINGS_TYPE = pa.list_(
    pa.struct(
        [
            ("license", pa.string()),
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("saved_bytes", pa.int32()),
            ("confirmed", pa.bool_()),
            (
                "differences",
                pa.list_(pa.struct({"expected": pa.string(), "found": pa.string()})),
            ),
        ]
    )
)

# Maximum fraction of a template's words that may differ in a finding.
_MAX_EDIT_RATIO = 0.25
# Words common to one-line notices, regardless of the license they name.
_BOILERPLATE_WORDS = frozenset(
    {"licensed", "under", "the", "license", "version", "spdx", "identifier"}
)
# Words are compressed as four-byte hashes, so they have equal weight and only shared wording
# compresses. A match must span two words, since single words also match unrelated prose.
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY2,
    "min_match": 6,
    "search_log": 5,
}
# Zstandard stores input uncompressed below a minimum gain. Zero padding guarantees that gain.
_PADDING_BYTES = 64


@dataclass(frozen=True)
class _Template:
    license: str
    wording: Wording
    counts: Counter[str]
    compressor: zstandard.ZstdCompressor

    @property
    def slack(self) -> int:
        """Maximum number of word edits allowed in a finding."""
        return int(_MAX_EDIT_RATIO * len(self.wording.words))

    def may_be_among(self, word_counts: Counter[str]) -> bool:
        """Return whether enough words overlap for a match. Each missing word costs one edit."""
        overlap = sum(
            min(self.counts[w], word_counts[w])
            for w in self.counts.keys() & word_counts.keys()
        )
        return overlap >= len(self.wording.words) - self.slack


@dataclass(frozen=True)
class _Match:
    license: str
    saved_bytes: int
    alignment: Alignment

    @property
    def is_faithful(self) -> bool:
        return all(
            is_equivalent_wording(*difference)
            for difference in self.alignment.differences
        )

    def is_part_of(self, other: "_Match") -> bool:
        """Return whether ``other`` overlaps and, despite its edits, matches clearly more words."""
        positions = set(self.alignment.matched)
        other_positions = other.alignment.matched
        return (
            not positions.isdisjoint(other.alignment.core)
            and len(other_positions) > len(positions) + 2
        )


class LicenseScanner:
    """Match ``(license, wording)`` templates against text, ignoring case and punctuation.

    Templates are ranked by compression savings, with ties going to the one listed first.
    """

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        cues: Sequence[str] = LICENSE_KEYWORDS,
    ):
        self._cues = tuple(keyword.lower() for keyword in cues)
        self._wordings = [
            (license_id, Wording.of(text)) for license_id, text in templates
        ]
        self._margin = max(
            self._reach(license_id, wording.words)
            for license_id, wording in self._wordings
        )
        self._stride = 2 * max(len(wording.words) for _, wording in self._wordings)

    def findings(self, text: Column | str) -> Column:
        """Return a ``FINDINGS_TYPE`` column of all notices in a text, in order, without a shuffle.

        ``start`` and ``end`` are zero-based character offsets. A notice is ``confirmed`` if its
        wording is equivalent to the template and no surrounding passage negates, restricts or
        extends it. Such passages are included in ``differences``. Null or empty text has no
        findings.
        """
        synonyms = [
            word
            for word, canonical in EQUIVALENT_WORDS.items()
            if canonical.startswith(self._cues)
        ]
        keyword_pattern = "|".join(map(re.escape, [*self._cues, *synonyms]))

        @arrow_udf(from_arrow_type(FINDINGS_TYPE))
        def license_findings(texts: pa.Array) -> pa.Array:
            has_keyword = pc.match_substring_regex(
                texts, keyword_pattern, ignore_case=True
            ).to_pylist()
            results = [
                self.scan(texts[row].as_py()) if hit else []
                for row, hit in enumerate(has_keyword)
            ]
            return pa.array(results, FINDINGS_TYPE)

        return license_findings(make_valid_utf8(text))

    def scan(self, text: str) -> list[dict]:
        """Return the license findings for a single text."""
        wording = Wording.of(text)
        matches = [
            m
            for region in self._stretches(wording)
            for m in self._walk(wording, region)
        ]
        match_spans = [
            range(0),
            *(m.alignment.core for m in matches),
            range(len(wording.words), 0),
        ]
        findings = (
            _build_finding(wording, match, range(prev_span.stop, next_span.start))
            for prev_span, match, next_span in zip(
                match_spans, matches, match_spans[2:], strict=False
            )
        )
        return [finding for finding in findings if finding["license"]]

    def _reach(self, license_id: str, words: list[str]) -> int:
        """Return the maximum distance of a template word from a keyword, allowing for edits."""
        keyword_positions = self._cue_places(words)
        if not keyword_positions:
            raise ValueError(
                f"A wording of {license_id} holds none of the cues {self._cues}"
            )
        max_distance = max(
            min(abs(i - pos) for pos in keyword_positions) for i in range(len(words))
        )
        return max_distance + int(_MAX_EDIT_RATIO * len(words))

    def _cue_places(self, words: list[str]) -> list[int]:
        return [pos for pos, word in enumerate(words) if word.startswith(self._cues)]

    def _stretches(self, text: Wording) -> list[range]:
        regions: list[range] = []
        for keyword_pos in self._cue_places(text.words):
            start = max(keyword_pos - self._margin, 0)
            if regions and start <= regions[-1].stop:
                start = regions.pop().start
            regions.append(
                range(start, min(keyword_pos + self._margin + 1, len(text.words)))
            )
        return regions

    def _walk(self, text: Wording, region: range) -> Iterator[_Match]:
        """Scan a long region in overlapping blocks.

        A match that starts in the first half of a block is fully contained in that block.
        """
        while len(region) > 2 * self._stride:
            midpoint = next_start = region[self._stride]
            for match in self._matches(text, region[: 2 * self._stride]):
                if match.alignment.core.start < midpoint:
                    next_start = max(next_start, match.alignment.core.stop)
                    yield match
            region = range(next_start, region.stop)
        yield from self._matches(text, region)

    def _matches(self, text: Wording, block: range) -> list[_Match]:
        """Find the best match in a block, then repeat on the remaining text on either side."""
        matches, blocks = [], [block]
        for block in blocks:
            if best_match := self._winner(text, block):
                match_span = best_match.alignment.core
                matches.append(best_match)
                blocks += [
                    range(block.start, match_span.start),
                    range(match_span.stop, block.stop),
                ]
        return sorted(matches, key=lambda match: match.alignment.core.start)

    def _winner(self, text: Wording, block: range) -> _Match | None:
        """Return the top-ranked match with equivalent wording, or else the top fuzzy match."""
        word_counts = Counter(text.words[block.start : block.stop])
        if not any(template.may_be_among(word_counts) for template in self._templates):
            return None
        scored_templates = zip(self._savings(text, block), self._templates, strict=True)
        rejected = []
        for saved_bytes, template in sorted(
            scored_templates, key=itemgetter(0), reverse=True
        ):
            if template.may_be_among(word_counts) and (
                alignment := align(template.wording, text, block, template.slack)
            ):
                match = _Match(template.license, saved_bytes, alignment)
                if match.is_faithful and not any(map(match.is_part_of, rejected)):
                    return match
                rejected.append(match)
        return rejected[0] if rejected else None

    def _savings(self, text: Wording, block: range) -> list[int]:
        """Return the bytes saved by compressing the block with each template as the dictionary."""
        data = text.codes[block.start : block.stop].tobytes() + bytes(
            _PADDING_BYTES + len(block)
        )
        baseline_size = len(self._plain.compress(data))
        return [
            baseline_size - len(template.compressor.compress(data))
            for template in self._templates
        ]

    @cached_property
    def _plain(self) -> zstandard.ZstdCompressor:
        return _build_compressor(None)

    @cached_property
    def _templates(self) -> list[_Template]:
        """Build the templates lazily in each task, because compressors can't be pickled."""
        return [
            _Template(
                license_id, wording, Counter(wording.words), _build_compressor(wording)
            )
            for license_id, wording in self._wordings
        ]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    *,
    cues: Sequence[str] = LICENSE_KEYWORDS,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace the columns ``findings`` and ``licenses`` (sorted, confirmed license IDs)."""
    confirmed_licenses = F.filter("findings", lambda finding: finding["confirmed"])[
        "license"
    ]
    scanned_df = docs.withColumn(
        "findings", LicenseScanner(templates, cues).findings(text_col)
    )
    return scanned_df.withColumn(
        "licenses", array_sort(array_distinct(confirmed_licenses))
    )


def _build_compressor(template: Wording | None) -> zstandard.ZstdCompressor:
    # Zstandard does not index the last eight bytes of a dictionary.
    dictionary = template and zstandard.ZstdCompressionDict(
        template.codes.tobytes() + b"\xff" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _build_finding(text: Wording, match: _Match, context_span: range) -> dict:
    """Convert a match to a finding. A boilerplate-only match gets no specific license."""
    span, matched, differences = match.alignment
    license_id = match.license
    matched_words = {text.words[pos] for pos in matched}
    if matched_words <= _BOILERPLATE_WORDS:
        license_id = UNKNOWN_LICENSE if "license" in matched_words else None
    # "All rights reserved" grants nothing, so surrounding text cannot restrict it further.
    qualifiers = (
        []
        if license_id == ALL_RIGHTS_RESERVED
        else find_qualifying_passages(text, match.alignment.core, context_span)
    )
    differences = [*differences, *(([], passage) for passage in qualifiers)]
    return {
        "license": license_id,
        "start": text.spans[span.start][0],
        "end": text.spans[span.stop - 1][1],
        "saved_bytes": match.saved_bytes,
        "confirmed": match.is_faithful and not qualifiers,
        "differences": [tuple(map(" ".join, difference)) for difference in differences],
    }
