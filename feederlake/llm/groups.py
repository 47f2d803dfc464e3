"""Join group aggregates back onto their rows, for high-cardinality keys with heavy skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each salt is one bit in a long bitmask, which keeps the aggregate in Spark's fixed-width hash map.
_NUM_SALTS = 64


def join_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    aggregates: Sequence[Column] = (),
    then: Callable[[DataFrame], DataFrame] = lambda groups: groups,
    how: str = "inner",
) -> DataFrame:
    """Aggregate by ``keys``, apply ``then`` to filter or extend the groups, and join them back.

    Groups are partially aggregated before the shuffle. For the join, rows are salted by
    ``salt_cols`` and each group's result is replicated only for the salts that occur in it. Both
    sides then have their own shuffle, so adaptive query execution can split a hot key further.
    The input is scanned twice.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(_NUM_SALTS)).cast("int")
    )
    salt_bitmask = F.expr("bit_or(shiftleft(1L, _salt))").alias("_salts")
    replicated_groups = (
        then(salted.groupBy(*keys).agg(salt_bitmask, *aggregates))
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1))))
        .filter("bit_get(_salts, _salt) = 1")
        .drop("_salts")
    )
    return salted.join(replicated_groups, [*keys, "_salt"], how).drop("_salt")
