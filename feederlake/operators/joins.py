"""Skew-resistant joins that spread hot keys across multiple tasks."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feederlake.operators.ordered import running_max, assign_range_slices

# A dimension is replicated for every salt, group aggregates only for the salts in that group.
MIN_DIMENSION_SALTS = 8
NUM_GROUP_SALTS = 1024

# Keys are broadcast as 64-bit hashes, so this many take 8 MB regardless of key length.
MAX_BROADCAST_KEYS = 1_000_000


def _with_salt(df: DataFrame, spread_by: Sequence[str], num_salts: int) -> DataFrame:
    return df.withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), F.lit(num_salts)).cast("int")
    )


def salted_join(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a fact table to a much smaller dimension, salting on the facts' ``spread_by`` columns.

    Salting splits hot keys directly. It also forces a separate shuffle of the dimension, which
    adaptive query execution needs to split a key further: its skew join optimization does not
    apply when one side comes straight from an aggregate or window on the join keys.

    The number of salts grows with the square root of the shuffle partition count, balancing each
    task's share of a hot key against the cost of replicating the dimension.
    """
    num_partitions = int(fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = max(math.isqrt(num_partitions), MIN_DIMENSION_SALTS)
    replicated_df = dimension_df.selectExpr(
        "*", f"explode(sequence(0, {num_salts - 1})) AS _salt"
    )
    salted_df = _with_salt(fact_df, spread_by, num_salts)
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def salted_join_large(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Left join facts to a lookup table that is too large to replicate for every salt.

    ``lookup_df`` must have one row per key. Each row is replicated only for the salts that occur
    in its matching facts. ``fact_df`` is scanned twice.
    """
    salted_df = _with_salt(fact_df, spread_by, NUM_GROUP_SALTS)
    replicated_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], "left").drop("_salt")


def prune_to_keys(
    df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    limit: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Drop most rows whose key is absent from a small batch, without a shuffle.

    Rows with a matching key are always kept, including null keys. If the batch has more than
    ``limit`` rows, the broadcast is skipped and ``df`` is returned unchanged.
    """
    if not batch_df.select().offset(limit).isEmpty():
        return df
    key_hashes = F.broadcast(batch_df.select(F.xxhash64(*keys).alias("_hash")))
    return df.join(key_hashes, F.xxhash64(*keys) == F.col("_hash"), "semi")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    aggregates: Sequence[Column],
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to every row, like a window but without sending a group to one task.

    Groups with a null key, and those that fail the aggregate condition ``having``, are dropped.
    The input is scanned twice, so it should be materialized.
    """
    salted_df = _with_salt(df, spread_by, NUM_GROUP_SALTS)
    group_salts = (
        F.collect_set("_salt")
        if having is None
        else F.when(having, F.collect_set("_salt"))
    )
    aggregated_df = salted_df.groupBy(*keys).agg(
        *aggregates, group_salts.alias("_salt")
    )
    replicated_df = aggregated_df.withColumn("_salt", F.explode("_salt"))
    return salted_df.join(replicated_df, [*keys, "_salt"]).drop("_salt")


def join_as_of(
    events: DataFrame,
    records: DataFrame,
    keys: Sequence[str],
    event_time: str,
    record_time: str,
    fields: Sequence[str],
) -> DataFrame:
    """Join each event to the latest record for its key as of the event time.

    Adds ``record``, a struct of ``fields``, or null if there is no match. The fields also order
    the records, so list the sequence columns first. Both sides are unioned into one timeline and
    the latest record is forward-filled, which avoids pairing an event with every record of its key.
    """
    record_rows = (
        records.dropna(subset=[*keys, record_time])
        .groupBy(*keys, F.col(record_time).alias("_time"))
        .agg(F.max(F.struct(*fields)).alias("_record"))
    )
    event_rows = events.select(
        *keys,
        F.col(event_time).alias("_time"),
        F.xxhash64(*events.columns).alias("_turn"),
        F.struct(*events.columns).alias("_event"),
    )
    # The _turn tiebreaker is null for records, so they sort first, and lets tied events span slices.
    order = ["_time", "_turn"]
    timeline = assign_range_slices(
        record_rows.unionByName(event_rows, allowMissingColumns=True), keys, order
    )
    filled_df = running_max(timeline, keys, order, F.col("_record"), "record")
    return filled_df.filter(F.isnotnull("_turn")).select("_event.*", "record")
