"""Blank checks and SQL quoting. Only the space character counts as padding, as in Spark's trim."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column | str) -> Column:
    """Return true for null, empty or space-only strings. Never returns null."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def has_text(text: Column | str) -> Column:
    """Return the negation of :func:`is_blank`. Never returns null."""
    return F.coalesce(F.trim(text), F.lit("")) != ""


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally.

    Spark still substitutes ``${...}`` variables in SQL strings, so pass column names from source
    files only to the Column API.
    """
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote a value as a Spark SQL string literal, escaping ``${...}`` to prevent substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
        + "'"
    )
