"""Strict parsing of strings into numbers and timestamps.

Spark's casts are too lenient for raw files and forms: they accept ``1d`` as a double and ``2018``
as a timestamp. Here a regex validates the format; the cast only checks range and date validity.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"[+-]?[0-9]++"

# Accepted format for each type. No pattern backtracks, so matching very long strings stays cheap.
PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}

ASCII_WHITE_SPACE = " \t\n\r\x0b\x0c"
# In a quoted CSV field, commas are literal and quotes are escaped by doubling.
QUOTED_FIELD = r'"(?:[^"]++|"")*+"'


def matches_fully(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches ``pattern``, allowing no extra trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if it is empty."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(F.when(field.like('"%"'), unquoted).otherwise(field), F.lit(""))


def parse_as_type(text: Column, data_type: str) -> Column:
    """Parse a string as ``data_type``, returning null if it is invalid."""
    return F.when(matches_fully(text, PATTERNS[data_type]), text.try_cast(data_type))


def parse_form_field(text: Column, data_type: str) -> Column:
    """Parse a form field, allowing whitespace around numbers and NaN or infinity for doubles."""
    if data_type == "string":
        return text
    trimmed = F.btrim(text, F.lit(ASCII_WHITE_SPACE))
    parsed = parse_as_type(trimmed, data_type)
    if data_type != "double":
        return parsed
    return F.coalesce(
        parsed,
        F.when(matches_fully(trimmed, "(?i)[+-]?nan"), float("nan")),
        F.when(
            matches_fully(trimmed, "(?i)[+-]?inf(?:inity)?"), trimmed.try_cast("double")
        ),
    )
