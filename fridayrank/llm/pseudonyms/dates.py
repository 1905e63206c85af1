"""Pseudonymize dates with a one-to-one mapping that is consistent across formats.

``05/03/1990`` is in May or in March, depending on the locale. Ambiguous dates are therefore
permuted only among themselves, and swapping the day and month of the input swaps them in its
pseudonym. The output is then correct under either interpretation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    coalesce,
    concat,
    dayofmonth,
    greatest,
    last_day,
    least,
    left,
    length,
    lit,
    lpad,
    make_date,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)

from fridayrank.llm.pseudonyms.network import Permute, let

_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]
_MONTH_NAME_PATTERN = f"(?:{'|'.join(_MONTHS + _SHORT_MONTHS)})"
_FIELD_PATTERN = "[A-Za-z0-9]+"
# Dates are permuted within these years.
_FIRST_YEAR, _YEARS = 1900, 200
# Cycle-walking limit. Each step yields a valid date with probability at least 1/2.
_MAX_STEPS = 80

DATE_PATTERN = "|".join(
    [
        r"\d{4}(?:-\d\d-|/\d\d/|\.\d\d\.)\d\d",
        r"\d\d?(?:/\d\d?/|\.\d\d?\.)\d{4}",
        r"(?<!\d-)\d\d-\d\d-\d{4}(?!-\d)",
        rf"\d\d?(?: {_MONTH_NAME_PATTERN} |-{_MONTH_NAME_PATTERN}-)\d{{4}}",
        rf"{_MONTH_NAME_PATTERN} \d\d?,? \d{{4}}",
    ]
)


def date_pseudonym(value: Column, permute: Permute) -> Column:
    """Pseudonymize a date, preserving its field order, separators, month format and padding."""

    def parse_field(field: Column) -> Column:
        month_number = array_position(lit(_SHORT_MONTHS), left(field, lit(3))).cast(
            "int"
        )
        return coalesce(field.try_cast("int"), month_number)

    def format_field(field: Column, new_value: Column) -> Column:
        month_name = lit(_MONTHS)[new_value - 1]
        digits = new_value.cast("string")
        is_unpadded = value.rlike(r"\b\d\b") | (
            value.rlike("[a-z]") & ~value.rlike(r"\b0")
        )
        return (
            when(field.isin(_MONTHS), month_name)
            .when(field.isin(_SHORT_MONTHS), left(month_name, lit(3)))
            .when(is_unpadded, digits)
            .otherwise(lpad(digits, length(field), "0"))
        )

    def build_pseudonym(numbers: Column) -> Column:
        # The date part held by each field: 0 = year, 1 = month, 2 = day.
        field_order = (
            when(value.rlike(r"^\d{4}"), lit([0, 1, 2]))
            .when((numbers[0] > 12) | value.rlike(r"^\d+.[A-Z]"), lit([2, 1, 0]))
            .otherwise(lit([1, 2, 0]))
        )

        def format_date(new_date: Column) -> Column:
            new_fields = zip_with(
                fields,
                field_order,
                lambda field, part: format_field(field, new_date[part]),
            )
            separators = split(value, _FIELD_PATTERN)
            return array_join(
                zip_with(separators, new_fields, lambda a, b: concat(a, b)), ""
            )

        def pseudonymize_if_valid(day: Column) -> Column:
            is_valid = day[0].between(
                _FIRST_YEAR, _FIRST_YEAR + _YEARS - 1
            ) & _is_valid_date(day)
            return when(is_valid, let(_permute_date(day, permute), format_date))

        sorted_parts = sort_array(
            zip_with(field_order, numbers, lambda part, n: array(part, n))
        )
        return let(transform(sorted_parts, lambda pair: pair[1]), pseudonymize_if_valid)

    fields = regexp_extract_all(value, lit(_FIELD_PATTERN), 0)
    return let(transform(fields, parse_field), build_pseudonym)


def _permute_date(date_parts: Column, permute: Permute) -> Column:
    """Map a valid ``[year, month, day]`` to its pseudonym.

    Dates are permuted within three classes: day above 12, day equal to month, and ambiguous dates.
    Ambiguous dates are encoded as the smaller of month and day plus the gap to the larger. A result
    that is not a valid date in its class is permuted again (cycle walking; Black and Rogaway,
    2002), which keeps the mapping one-to-one.
    """
    year = date_parts[0]
    month = date_parts[1]
    day = date_parts[2]
    is_after_12th, gap = day > 12, F.abs(day - month)
    radix = when(is_after_12th, 19).when(gap == 0, 1).otherwise(11)
    last_symbol = when(is_after_12th, day - 13).otherwise(greatest(gap - 1, lit(0)))

    def decode_date(symbols: Column) -> Column:
        new_year = symbols[0] + _FIRST_YEAR
        low = symbols[1] + 1
        high = (
            when(is_after_12th, 13).when(gap == 0, low).otherwise(low + 1) + symbols[2]
        )
        return when(month <= day, array(new_year, low, high)).otherwise(
            array(new_year, high, low)
        )

    def cycle_walk_step(symbols: Column, steps_taken: Column) -> Column:
        in_class = is_after_12th | (gap == 0) | (symbols[1] + symbols[2] < 11)
        is_done = (
            (steps_taken > 0) & in_class & let(decode_date(symbols), _is_valid_date)
        )
        radices = array(lit(_YEARS), lit(12), radix)
        return when(is_done, symbols).otherwise(permute(symbols, radices, lit("date")))

    encoded = array(year - _FIRST_YEAR, least(month, day) - 1, last_symbol).cast(
        "array<int>"
    )
    return aggregate(
        sequence(lit(0), lit(_MAX_STEPS)), encoded, cycle_walk_step, decode_date
    )


def _is_valid_date(day: Column) -> Column:
    days_in_month = dayofmonth(last_day(make_date(day[0], day[1], lit(1))))
    return when(day[1].between(1, 12), day[2].between(1, days_in_month)).otherwise(
        False
    )
