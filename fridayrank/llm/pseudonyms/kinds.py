"""Supported kinds of personal data, with their patterns, validation and pseudonymization rules."""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    forall,
    format_string,
    instr,
    left,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from fridayrank.llm.pseudonyms import dates
from fridayrank.llm.pseudonyms.network import (
    Permute,
    split_characters,
    let,
    replace_symbols,
    permute_symbols,
    extract_symbols,
)

# Every supported value contains a match for this pattern, so most texts skip the full search.
PREFILTER_PATTERN = "[0-9@]|A[KS]IA"
# Country codes from the IBAN registry, keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

_BASE_36 = string.digits + string.ascii_uppercase
# A match must not end inside a word or a dotted number.
_END_BOUNDARY = r"(?![A-Za-z0-9]|\.\d)"
_SECRET_LABEL = (
    r"""A[KS]IA|(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
)
# Leading digits of bank-issued cards. These do not overlap with plausible years.
_BANK_CARD_PREFIX = "[3-6]|2[2-7]"
# Thai, Lao, Chinese, Japanese and Korean, in which an address may follow a word without a space.
_UNSPACED_SCRIPTS = r"฀-໿぀-힣"
_LETTER = rf"[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPTS}]]"
_EMAIL_LOCAL_PART = rf"(?<!{_LETTER})[0-9{_LETTER}][0-9{_LETTER}._%+-]{{0,63}}+|[\p{{L}}&&[{_UNSPACED_SCRIPTS}]]{{1,16}}+"
_EMAIL_DOMAIN = (
    r"(?:[\p{L}\p{M}0-9-]{1,63}\.){1,8}(?:[A-Za-z]{2,24}|[\p{L}\p{M}]{2,24})"
)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``shapes`` holds one regex per supported format, and they are tried in order. ``pseudonym``
    returns null for an invalid value. A value that matches ``doubtful`` is a low-confidence match,
    since it could just be a sequence of ordinary numbers.
    """

    name: str
    shapes: Sequence[str]
    pseudonym: Callable[[Column, Permute], Column]
    doubtful: str | None = None


def _permute_after_prefix(
    pattern: str, value: Column, permute: Permute, tweak: str
) -> Column:
    """Preserve the prefix that matches ``pattern`` and permute the rest of the value."""
    suffix = regexp_replace(value, f"^(?:{pattern})", "")
    permuted = permute_symbols(extract_symbols(suffix), permute, lit(tweak))
    return concat(
        regexp_extract(value, f"^(?:{pattern})", 0), replace_symbols(suffix, permuted)
    )


def _append_luhn_digit(digits: Column) -> Column:
    weighted = transform(
        split_characters(reverse(digits)),
        lambda digit, i: digit.cast("int") * (2 - i % 2),
    )
    total = aggregate(
        weighted, lit(0), lambda acc, x: acc + when(x > 9, x - 9).otherwise(x)
    )
    return concat(digits, pmod(-total, lit(10)).cast("string"))


def _pseudonymize_card(value: Column, permute: Permute) -> Column:
    """Pseudonymize a card number, keeping the industry digit and recomputing the check digit."""

    def build_pseudonym(digits: Column) -> Column:
        industry = left(digits, lit(1))
        account = digits.substr(lit(2), F.length(digits) - 2)
        permuted = permute_symbols(account, permute, concat(lit("card"), industry))
        is_valid = _append_luhn_digit(concat(industry, account)) == digits
        return when(is_valid, let(concat(industry, permuted), _append_luhn_digit))

    return replace_symbols(value, let(extract_symbols(value), build_pseudonym))


def _build_iban(country: Column, account: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        number = instr(lit(_BASE_36), character) - 1
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    remainder = aggregate(
        split_characters(concat(account, country, lit("00"))), lit(0), update_mod97
    )
    return concat(country, format_string("%02d", 98 - remainder), account)


def _pseudonymize_iban(value: Column, permute: Permute) -> Column:
    """Pseudonymize an IBAN, keeping the country code and recomputing the check digits."""

    def build_pseudonym(iban: Column) -> Column:
        country = left(iban, lit(2))
        account = substr(iban, lit(5))
        permuted = permute_symbols(account, permute, concat(lit("iban"), country))
        new_iban = let(permuted, lambda new_account: _build_iban(country, new_account))
        return when(_build_iban(country, account) == iban, new_iban)

    return replace_symbols(value, let(extract_symbols(value), build_pseudonym))


def _pseudonymize_ssn(value: Column, permute: Permute) -> Column:
    """Pseudonymize an SSN. The area must be 1-899 except 666, and the group and serial nonzero."""
    area, group, serial = (split(value, "[ -]")[part].cast("int") for part in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    symbols = array(area - when(area > 666, 2).otherwise(1), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + when(permuted[0] >= 665, 2).otherwise(1)
        return replace_symbols(
            value,
            format_string("%03d%02d%04d", new_area, permuted[1] + 1, permuted[2] + 1),
        )

    return when(
        is_valid, let(permute(symbols, lit([898, 99, 9999]), lit("ssn")), format_ssn)
    )


def _pseudonymize_ip_address(value: Column, permute: Permute) -> Column:
    """Pseudonymize an IPv4 address, keeping each octet's digit count and any leading zero."""

    def get_lower_bound(octet: Column) -> Column:
        is_unpadded_multidigit = (F.length(octet) > 1) & ~octet.startswith("0")
        return when(
            is_unpadded_multidigit, F.pow(10, F.length(octet) - 1).cast("int")
        ).otherwise(0)

    def get_radix(octet: Column) -> Column:
        return (
            when(get_lower_bound(octet) == 100, 156)
            .when(get_lower_bound(octet) == 10, 90)
            .when(F.length(octet) == 3, 100)
            .otherwise(10)
        )

    def format_octet(octet: Column, symbol: Column) -> Column:
        return lpad(
            (get_lower_bound(octet) + symbol).cast("string"), F.length(octet), "0"
        )

    def build_pseudonym(octets: Column) -> Column:
        symbols = transform(
            octets, lambda octet: octet.cast("int") - get_lower_bound(octet)
        )
        permuted = permute(symbols, transform(octets, get_radix), lit("ipv4"))
        is_valid = forall(octets, lambda octet: octet.cast("int") <= 255)
        return when(is_valid, array_join(zip_with(octets, permuted, format_octet), "."))

    return let(split(value, r"\."), build_pseudonym)


def _pseudonymize_phone(value: Column, permute: Permute) -> Column:
    """Pseudonymize a phone number, keeping the country code if it can be separated.

    The national number then gets the same pseudonym with or without the country code.
    """
    is_valid = F.length(extract_symbols(value)).between(8, 15)
    return when(
        is_valid,
        _permute_after_prefix(r"\+\d{1,3}(?!\d)|\+[17]", value, permute, "phone"),
    )


def _pseudonymize_email(value: Column, permute: Permute) -> Column:
    """Pseudonymize an email address, keeping the domain and the case of each letter."""
    local_part = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    permuted = permute_symbols(
        extract_symbols(local_part), permute, concat(lit("@"), lower(domain))
    )
    return concat(replace_symbols(local_part, permuted), lit("@"), domain)


def _pseudonymize_secret(value: Column, permute: Permute) -> Column:
    """Pseudonymize a secret, keeping its label or key prefix.

    A labelled value without any digits is treated as an ordinary word.
    """
    return when(
        value.rlike(r"\d|^A[KS]IA"),
        _permute_after_prefix(_SECRET_LABEL, value, permute, "secret"),
    )


def _build_spaced_iban_pattern(length: int, countries: str) -> str:
    num_groups, remainder = divmod(length - 4, 4)
    last_group = f" [A-Z0-9]{{{remainder}}}" if remainder else ""
    return rf"(?:{countries.replace(' ', '|')})\d\d(?: [A-Z0-9]{{4}}){{{num_groups}}}{last_group}"


def _words(*patterns: str) -> list[str]:
    return [f"(?:{pattern}){_END_BOUNDARY}" for pattern in patterns]


def _add_number_boundaries(*patterns: str) -> list[str]:
    """Add boundaries that also prevent matches inside a longer hyphenated number."""
    return _words(*(rf"(?=[\d(+])(?<!\d-)(?:{pattern})(?!-\d)" for pattern in patterns))


_SPACED_IBAN = "|".join(
    _build_spaced_iban_pattern(*entry) for entry in IBAN_COUNTRIES.items()
)

# In priority order for valid matches at the same position. Kinds of unbounded length come first.
KINDS = (
    Kind(
        "email",
        _words(rf"(?=[^ @]{{1,64}}+@)(?:{_EMAIL_LOCAL_PART})@{_EMAIL_DOMAIN}"),
        _pseudonymize_email,
    ),
    Kind(
        "secret",
        _words(
            rf"A[KS]IA[A-Z0-9]{{16}}|(?!A[KS]IA)(?:{_SECRET_LABEL})[A-Za-z0-9_+/-]{{8,}}+"
        ),
        _pseudonymize_secret,
    ),
    Kind(
        "iban",
        _words(
            rf"(?=[A-Z]{{2}}\d\d)(?:[A-Z0-9]{{15,34}}|{_SPACED_IBAN})",
            r"[A-Z]{2}\d\d [A-Z0-9]{4}(?: \d{4}){2,6}(?: \d{1,3})?",
        ),
        _pseudonymize_iban,
    ),
    Kind("ipv4", _words(r"(?:\d{1,3}\.){3}\d{1,3}"), _pseudonymize_ip_address),
    Kind(
        "date",
        [rf"(?=[0-9A-S])(?:{dates.DATE_PATTERN})(?:(?=T\d\d)|{_END_BOUNDARY})"],
        dates.date_pseudonym,
    ),
    Kind(
        "ssn",
        _add_number_boundaries(r"\d{3}(?:-\d\d-| \d\d )\d{4}"),
        _pseudonymize_ssn,
        doubtful=" ",
    ),
    Kind(
        "card",
        _add_number_boundaries(
            r"\d{4}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
            rf"(?={_BANK_CARD_PREFIX})(?:\d{{4}}[ -]){{3,4}}\d{{3}}",
        ),
        _pseudonymize_card,
        doubtful=f"^(?!{_BANK_CARD_PREFIX})",
    ),
    Kind(
        "phone",
        _add_number_boundaries(
            r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}-|\d{3}[.-]\d{3}\.)\d{4}"
            r"|\+1(?: ?\d{3}){2} ?\d{4}|(?:[2-9]\d\d ){2}\d{4}"
            r"|\+[2-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){6,12}(?!:\d)",
            r"\+[2-9]\d{0,2} ?\(\d{1,4}\)(?:[ .-]?\d){6,8}",
        ),
        _pseudonymize_phone,
        doubtful=r"^\d{3} ",
    ),
)
