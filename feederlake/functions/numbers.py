"""Predicates and aggregates for measurements that may be null, NaN or infinite.

Spark orders NaN above infinity, so a single comparison with infinity excludes both.
"""

import math

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

# Megawatt values are compared at watt precision.
MW_DECIMALS = 6


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is null, NaN or infinite. Never returns null."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def is_positive(value: Column | str) -> Column:
    """Return true if the value is finite and greater than zero. Never returns null."""
    value = _to_column(value)
    return value.isNotNull() & (value > 0) & (value < math.inf)


def finite(value: Column | str) -> Column:
    """Return the value if it is finite, else null."""
    return F.when(is_finite(value), _to_column(value))


def positive_or_null(value: Column | str) -> Column:
    """Return the value if it is finite and greater than zero, else null."""
    return F.when(is_positive(value), _to_column(value))


def or_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum the value over rows that match the condition, returning zero if none match."""
    return or_zero(F.sum(F.when(condition, _to_column(value))))


def share_of_group_total(value: str, *keys: str) -> Column:
    """Return each row's share of its group total. Meant for aggregates with few rows per group."""
    return F.try_divide(value, F.sum(value).over(Window.partitionBy(*keys)))
