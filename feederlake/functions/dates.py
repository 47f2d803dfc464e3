"""Date and time parsing that returns null for invalid input and ignores the session time zone.

All timestamps in the tables are ``timestamp_ntz`` values in UTC.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from feederlake.functions.text import literal, quoted

ISO_DATE_FORMAT = "yyyy-MM-dd"
# Format identifier for ISO dates that may omit leading zeros, the day or the month.
LENIENT_ISO_DATE_FORMAT = "yyyy[-M[-d]]"

_FIELD_REGEXES = {
    "yyyy": r"(?!0000)\d{4}",
    "MM": r"\d\d",
    "dd": r"\d\d",
    "HH": r"\d\d",
    "mm": r"\d\d",
    "ss": r"\d\d",
    "M": r"\d\d?",
    "d": r"\d\d?",
    "X": r"(?:Z|[+-]\d\d(?:\d\d)?)",
}
_LENIENT_ISO_DATE_REGEX = r"(?s)^(?!0000)\d{4}(?:-\d\d?(?:-\d\d?(?:[ T].*)?)?)?\z"


def date_format_to_regex(pattern: str) -> str:
    """Convert a date pattern to an anchored regex that matches only strings in that format."""
    if pattern == LENIENT_ISO_DATE_FORMAT:
        return _LENIENT_ISO_DATE_REGEX
    tokens = [match.group() for match in re.finditer(r"([A-Za-z])\1*|.", pattern)]
    unsupported = [
        token for token in tokens if token.isalpha() and token not in _FIELD_REGEXES
    ]
    if unsupported:
        raise ValueError(f"Unsupported fields {unsupported} in date format {pattern!r}")
    return (
        "^"
        + "".join(_FIELD_REGEXES.get(token, re.escape(token)) for token in tokens)
        + r"\z"
    )


def timestamp_from_micros_sql(micros: str) -> str:
    """Return SQL that converts epoch microseconds to a UTC timestamp."""
    return f"timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def to_epoch_micros(timestamp_col: str) -> Column:
    """Convert a UTC timestamp column to epoch microseconds."""
    return F.unix_micros(
        F.concat(F.col(timestamp_col).cast("string"), F.lit("Z")).cast("timestamp")
    )


def parse_datetime_sql(name: str, pattern: str) -> str:
    """Return SQL to parse column ``name``: a date for ISO date patterns, else a UTC timestamp."""
    col_sql = quoted(name)
    regex = literal(date_format_to_regex(pattern))
    if pattern in (LENIENT_ISO_DATE_FORMAT, ISO_DATE_FORMAT):
        input_sql = (
            f"trim({col_sql})" if pattern == LENIENT_ISO_DATE_FORMAT else col_sql
        )
        return f"IF({input_sql} RLIKE {regex}, try_cast({input_sql} AS date), NULL)"
    zoned_sql, pattern = (
        (col_sql, pattern)
        if pattern.endswith("X")
        else (f"{col_sql} || 'Z'", pattern + "X")
    )
    timestamp_sql = f"try_to_timestamp(IF({col_sql} RLIKE {regex}, {zoned_sql}, NULL), {literal(pattern)})"
    return timestamp_from_micros_sql(f"unix_micros({timestamp_sql})")


def parse_timestamp(name: str, pattern: str) -> Column:
    """Parse a string column as a UTC timestamp, requiring an exact match of the pattern.

    If the pattern ends in ``X``, the parsed offset is applied; otherwise the input is taken as UTC.
    """
    return F.expr(f"CAST({parse_datetime_sql(name, pattern)} AS timestamp_ntz)")


def parse_date(name: str, pattern: str = ISO_DATE_FORMAT) -> Column:
    """Parse a string column as a UTC date, requiring an exact match of the pattern.

    :data:`LENIENT_ISO_DATE_FORMAT` also accepts surrounding spaces and ignores a trailing time.
    """
    return F.expr(f"CAST({parse_datetime_sql(name, pattern)} AS date)")


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def to_month_index(date_col: Column | str) -> Column:
    """Return the number of months since year zero, for calendar month arithmetic."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def from_month_index(month_index: Column) -> Column:
    """Return the first day of the month for an index from :func:`to_month_index`."""
    return F.make_date(F.floor(month_index / 12), month_index % 12 + 1, F.lit(1))
