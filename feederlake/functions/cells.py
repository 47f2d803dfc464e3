"""Strict parsers that convert strings to typed values, returning null for invalid input.

A plain cast is too lenient for source data: it accepts ``1.5d`` and ``Infinity`` as numbers,
``2026`` as a date and ``y`` as a boolean. Each parser therefore validates the format first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feederlake.functions.text import quoted

_INTEGER_REGEX = r"[+-]?\d++"
_DECIMAL_REGEX = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_DATE_REGEX = r"(?!0000)\d{4}-\d\d-\d\d"

# Types that a column can be declared with, and the regex that values of each must match.
TYPE_REGEXES = {
    "int": _INTEGER_REGEX,
    "bigint": _INTEGER_REGEX,
    "double": f"{_DECIMAL_REGEX}|NaN",
    "date": _DATE_REGEX,
    "timestamp_ntz": rf"{_DATE_REGEX}(?:[ T]\d\d:\d\d:\d\d)?",
    "boolean": "(?i:true|false)",
}
CELL_TYPES = ("string", *TYPE_REGEXES)

# Candidate types for undeclared columns, narrowest first. Inference treats NaN as a string.
INFERRED_TYPES = ("bigint", "double", "date", "boolean")
_INFERRED_TYPE_REGEXES = {**TYPE_REGEXES, "double": _DECIMAL_REGEX}


def _safe_cast_sql(name: str, regex: str, data_type: str) -> str:
    col_sql = quoted(name)
    cast_sql = f"try_cast({col_sql} AS {data_type})"
    is_valid = rf"{col_sql} RLIKE r'^ *+(?:{regex}) *+\z'"
    if data_type == "double":
        # Only a number with an exponent or with hundreds of digits can overflow.
        cannot_overflow = (
            f"octet_length({col_sql}) < 300 AND NOT contains(lower({col_sql}), 'e')"
        )
        is_valid += f" AND ({cannot_overflow} OR abs({cast_sql}) != double('Infinity'))"
    return f"IF({is_valid}, {cast_sql}, NULL)"


def parse_cell_sql(name: str, data_type: str, declared: bool = True) -> str:
    """Return the SQL for :func:`parse_cell`, for a declared or an inferred type."""
    if data_type == "string":
        return quoted(name)
    regexes = TYPE_REGEXES if declared else _INFERRED_TYPE_REGEXES
    return _safe_cast_sql(name, regexes[data_type], data_type)


def parse_cell(name: str, data_type: str) -> Column:
    """Parse string column ``name`` as one of :data:`CELL_TYPES`, ignoring surrounding spaces."""
    return F.expr(parse_cell_sql(name, data_type))


def get_unparseable_text(name: str, data_type: str) -> Column:
    """Return the raw value of column ``name`` if it is non-blank and fails to parse, else null."""
    col_sql = quoted(name)
    return F.expr(
        f"IF(trim({col_sql}) != '' AND {parse_cell_sql(name, data_type)} IS NULL, {col_sql}, NULL)"
    )


def decimal_text(name: str) -> Column:
    """Parse string column ``name`` as a finite double; ``NaN`` and ``Infinity`` become null."""
    return F.expr(_safe_cast_sql(name, _DECIMAL_REGEX, "double"))


def narrowest_type(name: str) -> Column:
    """Return an aggregate expression that infers the type of string column ``name``.

    The result is the first of bigint, double, date and boolean that parses every non-blank value.
    It falls back to ``string`` if none does, or if there are no non-blank values.
    """
    non_blank_filter = f"FILTER (WHERE trim({quoted(name)}) != '')"
    when_clauses = " ".join(
        f"WHEN every({parse_cell_sql(name, dtype, declared=False)} IS NOT NULL) {non_blank_filter} THEN '{dtype}'"
        for dtype in INFERRED_TYPES
    )
    return F.expr(f"CASE {when_clauses} ELSE 'string' END")
