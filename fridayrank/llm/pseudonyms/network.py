"""A keyed Feistel permutation, with helpers to apply it to the letters and digits of a value."""

import hashlib
from collections.abc import Callable
from functools import cache
from itertools import groupby
from unicodedata import ucd_3_2_0

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat_ws,
    conv,
    decode,
    format_string,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

ROUNDS = 10

# (symbols, radices, tweak) -> permuted symbols
Permute = Callable[[Column, Column, Column], Column]

_ALPHANUMERIC_CLASS = r"\p{L}\p{M}\p{Nd}"
_MIN_ALPHABET_SIZE = 6
_LETTER_CODE_POINT_LIMIT = 0x30000


def feistel(key: str, symbols: Column, radices: Column, tweak: Column) -> Column:
    """Apply a keyed, tweakable permutation over all arrays with ``0 <= symbols[i] < radices[i]``.

    The two halves are the even and odd indices. Each round adds a keyed SHA-256 of one half to
    the symbols of the other, modulo their radices.
    """
    key_digest = lit(hashlib.sha256(key.encode()).hexdigest())

    def keyed_hash(*parts: Column) -> Column:
        return sha2(concat_ws("|", key_digest, *parts), 256)

    def apply_round(radices: Column, state: Column, round_index: Column) -> Column:
        fixed_half = F.filter(state, lambda _, i: (i + round_index) % 2 == 1)

        def shift_symbol(digest: Column, symbol: Column, index: Column) -> Column:
            shift = conv(substring(keyed_hash(digest, index), 1, 15), 16, 10).cast(
                "long"
            )
            shifted = ((symbol + shift) % radices[index]).cast("int")
            return when((index + round_index) % 2 == 0, shifted).otherwise(symbol)

        return let(
            keyed_hash(
                tweak, size(state), round_index, fixed_half.cast("array<string>")
            ),
            lambda digest: transform(
                state, lambda symbol, i: shift_symbol(digest, symbol, i)
            ),
        )

    return let(
        radices,
        lambda radices: aggregate(
            sequence(lit(0), lit(ROUNDS - 1)),
            symbols.cast("array<int>"),
            lambda state, round_index: apply_round(radices, state, round_index),
        ),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return transform(array(value), body)[0]


def extract_symbols(value: Column) -> Column:
    """Return only the letters and digits of a value."""
    return regexp_replace(value, f"[^{_ALPHANUMERIC_CLASS}]", "")


def split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("."), 0)


def permute_symbols(symbols: Column, permute: Permute, tweak: Column) -> Column:
    """Permute letters and digits, keeping each within its code point range from ``alphabets``."""
    starts = _array_literal([alphabet.start for alphabet in alphabets()])
    sizes = _array_literal([len(alphabet) for alphabet in alphabets()])

    def encode_symbol(code_point: Column) -> Column:
        def encode_in_alphabet(index: Column) -> Column:
            in_alphabet = code_point < starts[index] + sizes[index]
            start = when(in_alphabet, starts[index]).otherwise(code_point)
            radix = when(in_alphabet, sizes[index]).otherwise(1)
            return struct(
                start.alias("first"),
                radix.alias("radix"),
                (code_point - start).alias("at"),
            )

        return let(
            size(F.filter(starts, lambda start: start <= code_point)) - 1,
            encode_in_alphabet,
        )

    def decode_symbol(start: Column, symbol: Column) -> Column:
        return decode(unhex(format_string("%08x", start + symbol)), "UTF-32")

    def permute_and_decode(encoded: Column) -> Column:
        permuted = permute(encoded["at"], encoded["radix"], tweak)
        return array_join(zip_with(encoded["first"], permuted, decode_symbol), "")

    code_points = transform(
        split_characters(symbols), lambda character: F.ascii(character)
    )
    return let(transform(code_points, encode_symbol), permute_and_decode)


def replace_symbols(value: Column, symbols: Column) -> Column:
    """Replace a value's letters and digits with ``symbols``. Return null if ``symbols`` is null."""
    separators = split(value, f"[{_ALPHANUMERIC_CLASS}]")
    parts = zip_with(
        separators,
        split_characters(symbols),
        lambda sep, symbol: concat_ws("", sep, symbol),
    )
    return array_join(parts, "")


@cache
def alphabets() -> list[range]:
    """Return the contiguous code point ranges of each Unicode letter, mark or digit category.

    Adjacent short ranges are merged, for example where uppercase and lowercase letters alternate.
    Pinned to Unicode 3.2 so that upgrades never change a pseudonym. Newer letters are unchanged.
    """
    ranges, mergeable_end = [], None
    for category, group in groupby(
        range(_LETTER_CODE_POINT_LIMIT), lambda n: ucd_3_2_0.category(chr(n))
    ):
        if category.startswith(("L", "M", "Nd")):
            code_points = list(group)
            is_short = len(code_points) < _MIN_ALPHABET_SIZE
            start = (
                ranges.pop().start
                if is_short and code_points[0] == mergeable_end
                else code_points[0]
            )
            ranges.append(range(start, code_points[-1] + 1))
            mergeable_end = ranges[-1].stop if is_short else None
    return ranges


def _array_literal(numbers: list[int]) -> Column:
    """Build a large constant array from a single string literal that Spark constant-folds."""
    return split(lit(" ".join(map(str, numbers))), " ").cast("array<int>")
