"""Column expressions for parsing CSV text.

``from_csv`` requires a single schema for all rows and hides field count mismatches, so it can't
validate lines from files with different headers.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED = r' *+"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'(?:{_QUOTED}|(?! *+"))[^,]*+'


def split_lines(text: Column) -> Column:
    """Strip the byte order mark and split the text on LF or CRLF line endings."""
    return split(regexp_replace(text, "\\A\N{BYTE ORDER MARK}", ""), "\r?\n")


def split_fields(line: Column) -> Column:
    """Split a line into raw fields, keeping quotes. Return null if a quote is unterminated."""
    is_well_formed = line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(is_well_formed, fields)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a raw field and unescape doubled quotes."""
    stripped = regexp_replace(field, r'\A *+"([^"]*+(?:""[^"]*+)*+)"', "$1")
    is_quoted = ltrim(field).startswith('"')
    return when(is_quoted, replace(stripped, lit('""'), lit('"'))).otherwise(field)
