"""Find personal data in text and replace it with pseudonyms.

A digit sequence next to a year or an amount can be parsed in several ways. The text is therefore
split at every position where a value may start, and each candidate match is validated. Only valid
matches consume characters, so an invalid match never hides another that starts inside it.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_remove,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    sqrt,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from fridayrank.llm.pseudonyms.kinds import PREFILTER_PATTERN, KINDS, Kind
from fridayrank.llm.pseudonyms.network import Permute, feistel, let

# A match must not start inside a word or a dotted number.
_START_BOUNDARY = r"(?<![A-Za-z0-9])(?<!\d\.)"
# Maximum lookbehind available to a pattern, in characters.
_LOOK_BACK = 2
# Matches at the same position differ in length by fewer characters than this.
_LOOK_AHEAD = 48
# A low-confidence match contains fewer candidate start positions than this.
_MAX_INNER_STARTS = 8


def pseudonymized(
    text: Column | str, key: str, kinds: Sequence[Kind] = KINDS
) -> Column:
    """Return a struct of the pseudonymized ``text`` and the kind of each value ``replaced``.

    Everything outside valid matches is unchanged, and only variable-width dates can change the
    text's length. When valid matches overlap, the first takes precedence unless it is
    low-confidence and a later one is not. Texts are never truncated. A null text stays null, with
    nothing replaced.
    """
    if not key:
        raise ValueError("The key must not be empty")
    text = col(text) if isinstance(text, str) else text
    combined_pattern = "|".join(pattern for kind in kinds for pattern in kind.shapes)
    start_pattern = (
        f"{_START_BOUNDARY}(?=((?:{combined_pattern})(?s:.){{0,{_LOOK_AHEAD}}}))"
    )
    padding = lit(" " * _LOOK_BACK)

    def attach_matches(pieces: Column) -> Column:
        def find_match(lookahead: Column, index: Column) -> Column:
            context = concat(
                right(concat(padding, pieces[index]), lit(_LOOK_BACK)), lookahead
            )
            return let(
                context,
                lambda context: _first_valid_match(
                    context, kinds, partial(feistel, key)
                ),
            )

        lookaheads = regexp_extract_all(concat(padding, text), lit(start_pattern), 1)
        matches = concat(array(lit(None)), transform(lookaheads, find_match))
        return zip_with(
            pieces, matches, lambda piece, match: _struct(text=piece, reading=match)
        )

    def strip_padding(result: Column) -> Column:
        new_text = substr(result["text"], lit(_LOOK_BACK + 1))
        return when(
            size(result["kinds"]) > 0, _struct(text=new_text, replaced=result["kinds"])
        )

    pieces = let(
        let(split(concat(padding, text), start_pattern), attach_matches),
        _drop_superseded_matches,
    )
    rewritten = when(
        text.rlike(PREFILTER_PATTERN), let(let(pieces, _concat_segments), strip_padding)
    )
    return coalesce(rewritten, _struct(text=text, replaced=_empty_kinds_array()))


def pseudonymize(
    docs: DataFrame, key: str, kinds: Sequence[Kind] = KINDS, *, text_col: str = "text"
) -> DataFrame:
    """Pseudonymize ``text_col`` in each row, and add or overwrite the ``replaced`` column."""
    result_df = docs.withColumn("replaced", pseudonymized(text_col, key, kinds))
    result = col("replaced")
    return result_df.withColumns(
        {text_col: result["text"], "replaced": result["replaced"]}
    )


def _first_valid_match(
    context: Column, kinds: Sequence[Kind], permute: Permute
) -> Column:
    """Return the first valid match at a position as a ``kind, length, sure, pseudonym`` struct."""

    def match_kind(kind: Kind) -> Column:
        def build_match(value: Column) -> Column:
            is_confident = ~value.rlike(kind.doubtful) if kind.doubtful else lit(True)
            metadata = {
                "kind": lit(kind.name),
                "length": length(value),
                "sure": is_confident,
            }
            return _struct(**metadata, pseudonym=kind.pseudonym(value, permute))

        patterns = (f"^(?s:.){{{_LOOK_BACK}}}({pattern})" for pattern in kind.shapes)
        values = array_remove(
            array(*(regexp_extract(context, p, 1) for p in patterns)), ""
        )
        valid_matches = F.filter(
            transform(values, build_match), lambda match: match["pseudonym"].isNotNull()
        )
        return get(valid_matches, 0)

    return coalesce(*map(match_kind, kinds))


def _drop_superseded_matches(pieces: Column) -> Column:
    """Drop each low-confidence match that has a high-confidence match starting inside it."""

    def scan_for_overlap(remaining: Column, piece: Column) -> Column:
        is_superseded = (remaining > 0) & piece["reading"]["sure"]
        return when(is_superseded, None).otherwise(remaining - length(piece["text"]))

    def resolve_overlap(piece: Column, index: Column) -> Column:
        match = piece["reading"]
        remaining = aggregate(
            F.slice(pieces, index + 1, _MAX_INNER_STARTS),
            match["length"],
            scan_for_overlap,
        )
        should_keep = match["sure"] | remaining.isNotNull()
        return _struct(text=piece["text"], reading=when(should_keep, match))

    return transform(pieces, resolve_overlap)


def _concat_segments(pieces: Column) -> Column:
    """Concatenate the pieces into the rewritten ``text`` and collect the replaced ``kinds``.

    ``covered`` counts the characters that the last match has yet to consume. Each append copies
    the accumulator, so pieces are concatenated in groups first. This avoids quadratic time on
    long texts with many matches.
    """

    def init_accumulator(skip_chars: Column) -> Column:
        return _struct(text=lit(""), kinds=_empty_kinds_array(), covered=skip_chars)

    def append_piece(acc: Column, piece: Column) -> Column:
        match = when(acc["covered"] == 0, piece["reading"])
        skip_chars = coalesce(match["length"], acc["covered"])
        suffix = substr(piece["text"], skip_chars + 1)
        return _struct(
            text=concat_ws("", acc["text"], match["pseudonym"], suffix),
            kinds=concat(acc["kinds"], array_compact(array(match["kind"]))),
            covered=greatest(skip_chars - length(piece["text"]), lit(0)),
        )

    def append_group(acc: Column, start: Column) -> Column:
        def merge_group(group_acc: Column) -> Column:
            merged = {
                name: concat(acc[name], group_acc[name]) for name in ("text", "kinds")
            }
            return _struct(**merged, covered=group_acc["covered"])

        group = F.slice(pieces, start, group_size)
        return aggregate(
            group, init_accumulator(acc["covered"]), append_piece, merge_group
        )

    group_size = ceil(sqrt(size(pieces))).cast("int")
    group_starts = sequence(lit(1), size(pieces), group_size)
    return aggregate(group_starts, init_accumulator(lit(0)), append_group)


def _empty_kinds_array() -> Column:
    return array().cast("array<string>")


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
