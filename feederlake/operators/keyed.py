"""Per-key deduplication, filtering and change tracking."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def key_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys``, which should be listed from coarsest to finest.

    The keys are reversed because Spark sorts fastest when the first column has high cardinality.
    """
    return Window.partitionBy(*reversed(keys))


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark plans a filtered row number as a window group limit on both sides of the shuffle. Each
    input partition sends at most ``n`` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(key_window(keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire first row in ``order``. Null keys compare equal."""
    return top_n_per_key(df, keys, order, 1, "_position").drop("_position")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], sequence_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest sequence. Nulls rank lowest."""
    return first_per_key(df, keys, [F.desc(name) for name in sequence_cols])


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> Column:
    """Build a null-safe equality join condition on columns that have the same name on both sides."""
    return reduce(and_, (left[name].eqNullSafe(right[name]) for name in columns))


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str = "semi"
) -> DataFrame:
    """Keep rows whose key is in ``keys_df`` (null-safe), or the other rows with ``anti``."""
    aliased_keys_df = keys_df.select(
        *(F.col(key).alias(f"_listed_{key}") for key in keys)
    )
    return df.join(
        aliased_keys_df,
        [F.col(key).eqNullSafe(F.col(f"_listed_{key}")) for key in keys],
        how,
    )


def build_date_filter(df: DataFrame, date_col: str) -> Column:
    """Build a predicate matching the distinct dates in a column, which are few enough to collect.

    Unlike a join, a list of literals is pushed down to the Parquet scan and skips files for other
    dates.
    """
    dates = [row[0] for row in df.select(date_col).distinct().collect()]
    predicate = F.col(date_col).isin([value for value in dates if value is not None])
    return predicate | F.isnull(date_col) if None in dates else predicate


def with_previous_state(
    states: DataFrame, keys: Sequence[str], date_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Compare each daily state of a key with its previous state.

    Adds ``previous``, a struct of the tracked columns that is null for the first state, and
    ``changed``, true for the first state and whenever a tracked value differs. Null equals null
    and NaN equals NaN. ``states`` must have one row per key and date, so the number of dates
    bounds the size of each window partition.
    """
    current = F.struct(*tracked_cols)
    previous = F.lag(current).over(key_window(keys).orderBy(date_col))
    lagged_df = states.withColumn("previous", previous)
    return lagged_df.withColumn("changed", ~current.eqNullSafe(F.col("previous")))


def build_scd2_versions(
    states: DataFrame, keys: Sequence[str], date_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse consecutive equal daily states into slowly changing dimension (SCD) type 2 versions.

    ``valid_to`` is exclusive, and null for the current version.
    """
    window = key_window(keys).orderBy(date_col)
    valid_to = F.lead(date_col).over(window)
    changes_df = with_previous_state(states, keys, date_col, tracked_cols).filter(
        "changed"
    )
    return changes_df.select(
        *keys,
        F.row_number().over(window).alias("version_no"),
        *tracked_cols,
        F.col(date_col).alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )
