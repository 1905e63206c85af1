"""Scalar, pure-Python reference implementations of the validators and the Feistel network.

Each pseudonymizer returns a pseudonym, or None for an invalid value. All values are synthetic.
"""

import hashlib
import re
import string
from calendar import monthrange
from datetime import date
from random import Random

from fridayrank.llm.pseudonyms.kinds import IBAN_COUNTRIES

SECRET_KEY = "first key"
ALPHABETS = (string.digits, string.ascii_uppercase, string.ascii_lowercase)


def sha256(*parts):
    return hashlib.sha256("|".join(map(str, parts)).encode()).hexdigest()


def feistel(symbols, radices, tweak):
    secret, state = sha256(SECRET_KEY), list(symbols)
    for round_index in range(10):
        digest = sha256(
            secret, tweak, len(state), round_index, *state[1 - round_index % 2 :: 2]
        )
        for pos in range(round_index % 2, len(state), 2):
            state[pos] += int(sha256(secret, digest, pos)[:15], 16)
            state[pos] %= radices[pos]
    return state


def strip_non_alphanumeric(value):
    return re.sub("[^A-Za-z0-9]", "", value)


def replace_alphanumeric(value, symbols):
    replacements = iter(symbols)
    return re.sub("[A-Za-z0-9]", lambda _: next(replacements), value)


def encrypt_alphanumeric(value, tweak):
    alphabets = [
        next(alphabet for alphabet in ALPHABETS if symbol in alphabet)
        for symbol in strip_non_alphanumeric(value)
    ]
    symbols = feistel(
        map(str.index, alphabets, strip_non_alphanumeric(value)),
        list(map(len, alphabets)),
        tweak,
    )
    return replace_alphanumeric(value, map(str.__getitem__, alphabets, symbols))


def append_luhn_digit(digits):
    weighted = (
        int(digit) * (2 - pos % 2) for pos, digit in enumerate(reversed(digits))
    )
    return digits + str(-sum(sum(divmod(number, 10)) for number in weighted) % 10)


def build_iban(country, account):
    number = int("".join(str(int(symbol, 36)) for symbol in f"{account}{country}00"))
    return f"{country}{98 - number % 97:02d}{account}"


def card(value):
    digits = strip_non_alphanumeric(value)
    encrypted = append_luhn_digit(
        digits[0] + encrypt_alphanumeric(digits[1:-1], f"card{digits[0]}")
    )
    return (
        replace_alphanumeric(value, encrypted)
        if append_luhn_digit(digits[:-1]) == digits
        else None
    )


def iban(value):
    country = value[:2]
    account = strip_non_alphanumeric(value)[4:]
    encrypted = build_iban(country, encrypt_alphanumeric(account, f"iban{country}"))
    return (
        replace_alphanumeric(value, encrypted)
        if build_iban(country, account) == strip_non_alphanumeric(value)
        else None
    )


def ssn(value):
    valid_areas = [area for area in range(1, 900) if area != 666]
    area, group, serial = map(int, re.split("[ -]", value))
    if area not in valid_areas or not group or not serial:
        return None
    encrypted = feistel(
        [valid_areas.index(area), group - 1, serial - 1], [898, 99, 9999], "ssn"
    )
    return replace_alphanumeric(
        value,
        f"{valid_areas[encrypted[0]]:03d}{encrypted[1] + 1:02d}{encrypted[2] + 1:04d}",
    )


def ipv4(value):
    octets = list(map(int, value.split(".")))
    if max(octets) > 255:
        return None
    ranges = [
        (range(10), range(10, 100), range(100, 256))[len(str(n)) - 1] for n in octets
    ]
    symbols = feistel(map(range.index, ranges, octets), list(map(len, ranges)), "ipv4")
    return ".".join(
        str(octet_range[symbol])
        for octet_range, symbol in zip(ranges, symbols, strict=True)
    )


def iso_date(value):
    year, month, day = map(int, value.split("-"))
    if not (
        1900 <= year < 2100
        and 1 <= month <= 12
        and 1 <= day <= monthrange(year, month)[1]
    ):
        return None
    low, high = sorted((month, day))
    radix, offset = (
        (19, day - 13) if day > 12 else (1, 0) if low == high else (11, high - low - 1)
    )
    symbols = [year - 1900, low - 1, offset]
    while True:
        symbols = feistel(symbols, [200, 12, radix], "date")
        year, low = 1900 + symbols[0], symbols[1] + 1
        high = {19: 13, 1: low, 11: low + 1}[radix] + symbols[2]
        if high <= (monthrange(year, low)[1] if day > 12 else 12):
            return date(year, *sorted((low, high), reverse=month > day)).isoformat()


def phone(value):
    country_code = re.match(r"(\+\d+)?", value)[0]
    return country_code + encrypt_alphanumeric(
        value.removeprefix(country_code), "phone"
    )


def email(value):
    local_part, domain = value.split("@")
    return f"{encrypt_alphanumeric(local_part, f'@{domain.lower()}')}@{domain}"


def generate_valid_identifiers(rng: Random):
    """Return (pseudonymizer, valid identifier) pairs covering several formats."""

    def random_digits(count):
        return "".join(rng.choices(string.digits, k=count))

    def format_groups_of_four(value):
        return " ".join(re.findall(".{1,4}", value))

    iban_length, countries = rng.choice(list(IBAN_COUNTRIES.items()))
    account = "".join(rng.choices(string.digits + "ABC", k=iban_length - 4))
    card_number = append_luhn_digit(rng.choice("456") + random_digits(14))
    ssn_parts = [
        f"{rng.randint(1, limit):0{len(str(limit))}d}" for limit in (665, 99, 9999)
    ]
    return [
        (card, card_number),
        (card, format_groups_of_four(card_number)),
        (
            iban,
            format_groups_of_four(build_iban(rng.choice(countries.split()), account)),
        ),
        (ssn, rng.choice(" -").join(ssn_parts)),
        (ipv4, ".".join(str(rng.randrange(256)) for _ in range(4))),
        (iso_date, date.fromordinal(rng.randrange(700_000, 760_000)).isoformat()),
        (phone, rng.choice(" -.").join(["202", "555", random_digits(4)])),
        (phone, f"+44 20 7946 {random_digits(4)}"),
        (email, f"Jo.doe{random_digits(3)}@example.com"),
    ]
