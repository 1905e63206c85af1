"""Rules for deciding whether edits or surrounding text change the terms of a license notice.

Within a notice, every difference is significant unless it is known to be harmless. Surrounding
text is arbitrary, so it only matters if it negates, restricts or extends the notice.
"""

import re

from fridayrank.llm.licenses.wording import Wording

# Words that may be added or omitted, and pairs of interchangeable words.
OPTIONAL_WORDS = frozenset({"the", "gnu", "version"})
SYNONYMS = (
    {"person", "individual"},
    {"shall", "must"},
    {"it", "them"},
    {"file", "project"},
)
# Template placeholders for the rights holder and the work, which a notice may replace with names.
PLACEHOLDERS = frozenset("author authors holder holders contributors program".split())
_PLACEHOLDER_PHRASES = PLACEHOLDERS | {"the", "this", "its", "copyright", "and", "or"}

# Words that negate a notice when they appear just before it.
NEGATION_WORDS = frozenset(
    "not never neither nor none nothing cannot isn aren wasn longer formerly previously".split()
)
# A sentence restricts usage if it contains a word from each of the next two sets.
RESTRICTION_WORDS = frozenset(
    "no not never neither cannot only solely except excluding unless must prohibited forbidden"
    " restricted requires require".split()
)
USAGE_WORDS = frozenset(
    "use used uses usage sell sold selling sale resale commercial commercially noncommercial"
    " distribute distribution redistribute redistributed redistribution modify modified"
    " advertising purposes training".split()
)
# Words that qualify a notice when they follow it in the same sentence.
QUALIFIER_WORDS = RESTRICTION_WORDS - {"no"} | frozenset(
    "but if until provided subject exception clause additional modified noncommercial".split()
)

_LIST_MARKER_PATTERN = re.compile(r"\d\d?|[a-d]|i{1,3}")
_MAX_NAME_WORDS = 8
# Context sizes in words: before and after a notice in its own sentence, and in nearby sentences.
_LEAD_WORDS = 6
_TAIL_WORDS = 12
_NEARBY_WORDS = 60


def is_equivalent_wording(expected: list[str], found: list[str]) -> bool:
    """Return whether replacing ``expected`` with ``found`` preserves the license terms."""
    expected, found = (
        [w for w in words if w not in OPTIONAL_WORDS] for words in (expected, found)
    )
    if not expected:
        return not found or (
            len(found) == 1 and bool(_LIST_MARKER_PATTERN.fullmatch(found[0]))
        )
    if PLACEHOLDERS.intersection(expected) and _PLACEHOLDER_PHRASES.issuperset(
        expected
    ):
        return len(found) <= _MAX_NAME_WORDS and (
            RESTRICTION_WORDS | QUALIFIER_WORDS
        ).isdisjoint(found)
    if len(expected) == len(found) == 1:
        pair = {word.removesuffix(".0") for word in expected + found}
        return len(pair) == 1 or pair in SYNONYMS
    return False


def find_qualifying_passages(
    text: Wording, notice_span: range, context_span: range
) -> list[list[str]]:
    """Return the surrounding passages that change a notice's terms.

    ``context_span`` extends to the adjacent notices and bounds the search.
    """
    *preceding, prefix = text.sentences(
        max(notice_span.start - _NEARBY_WORDS, context_span.start),
        notice_span.start + 1,
    )
    suffix, *following = text.sentences(
        notice_span.stop - 1, min(notice_span.stop + _NEARBY_WORDS, context_span.stop)
    )
    prefix, suffix = prefix[:-1], suffix[1:]
    passages = []
    if NEGATION_WORDS.intersection(prefix[-_LEAD_WORDS:]) or _restricts_usage(prefix):
        passages.append(prefix)
    # Detect a longer license name, a choice of versions or licenses, or an additional term.
    has_continuation = suffix and (
        text.gap_before(notice_span.stop) == "-" or suffix[0] in ("or", "with")
    )
    if (
        has_continuation
        or QUALIFIER_WORDS.intersection(suffix[:_TAIL_WORDS])
        or _restricts_usage(suffix)
    ):
        passages.append(suffix)
    return passages + list(filter(_restricts_usage, preceding + following))


def _restricts_usage(sentence: list[str]) -> bool:
    return bool(
        RESTRICTION_WORDS.intersection(sentence) and USAGE_WORDS.intersection(sentence)
    )
