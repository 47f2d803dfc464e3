"""Generalized suffix array and longest common prefix (LCP) construction using DataFrames.

Suffixes are sorted by prefix doubling (Manber and Myers, 1993): the ranks of two adjacent prefixes
determine the rank of the prefix of twice their length. Following Dementiev et al. (2008) for
external memory, each pass doubles twice per sort, and fully ranked sequences skip later passes.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feederlake.llm.groups import join_group_aggregates
from feederlake.operators.ordered import SLICE_COLUMN, running_max
from feederlake.storage.scratch import materialize_and_release_shuffles

DOUBLINGS_PER_PASS = 2
_PART_COLUMNS = [f"part{number}" for number in range(2**DOUBLINGS_PER_PASS)]


class _DoublingLevel(NamedTuple):
    """Result of one pass: per position, the ranks of the next few blocks of ``width`` symbols."""

    width: int
    prefixes: DataFrame

    @property
    def reach(self) -> int:
        return self.width * len(_PART_COLUMNS)


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Sort all suffixes and compute the LCP of each with its predecessor.

    ``symbols`` must be materialized and have ``symbol``, a unique ``position`` that is consecutive
    within a sequence, and the sequence's exclusive ``end`` and ``length``. The result has
    ``position``, an ascending ``order``, ``lcp`` and the range partition id in ``SLICE_COLUMN``.
    """
    levels = _run_prefix_doubling(symbols)
    fully_ranked = [
        level.prefixes.filter(F.col("length") <= level.reach).select(
            "position", "end", "symbol", "ranks"
        )
        for level in levels
    ]
    # Each pass refines the previous one, so sorting by the ranks of all passes gives the full order.
    ordered = _assign_ordered_ids(
        reduce(DataFrame.union, fully_ranked), ["ranks", "position"], "order"
    )
    suffixes = materialize_and_release_shuffles(
        ordered.withColumn(SLICE_COLUMN, F.spark_partition_id()), "suffixes"
    )
    return _compute_lcp(_with_previous_row(suffixes), levels)


def find_lcp_intervals(suffixes: DataFrame, depths: Sequence[int]) -> DataFrame:
    """Replicate a materialized suffix array for each ``depth`` and assign LCP interval ids.

    An ``interval`` contains all suffixes that share the same first ``depth`` symbols.
    """
    exploded = suffixes.withColumn("depth", F.explode(F.lit(sorted(set(depths)))))
    interval_start = F.when(F.col("lcp") < F.col("depth"), F.col("order"))
    return running_max(exploded, ["depth"], ["order"], interval_start, "interval")


def _assign_ordered_ids(
    df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Assign increasing ids in key order. With unique keys, ids are stable across task retries."""
    sorted_df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return sorted_df.withColumn(output_col, F.monotonically_increasing_id())


def _run_prefix_doubling(symbols: DataFrame) -> list[_DoublingLevel]:
    max_length = symbols.agg(F.max("length")).first()[0] or 0
    sequence_window = Window.partitionBy("end").orderBy("position")
    active = symbols.selectExpr(
        "*", "symbol AS rank", "CAST(array() AS array<long>) AS ranks"
    )
    levels, width = [], 1
    while not levels or width < max_length:
        parts = [
            F.lead("rank", i * width).over(sequence_window).alias(name)
            for i, name in enumerate(_PART_COLUMNS)
        ]
        # Sort only distinct prefixes, so that frequent ones do not cause skew.
        ranked = join_group_aggregates(
            active.withColumn("prefix", F.struct(*parts)).drop("rank"),
            ["prefix"],
            ["position"],
            then=lambda distinct_prefixes: _assign_ordered_ids(
                distinct_prefixes, ["prefix"], "rank"
            ),
        )
        ranked = ranked.withColumn("ranks", F.concat("ranks", F.array("rank")))
        levels.append(
            _DoublingLevel(width, materialize_and_release_shuffles(ranked, "prefixes"))
        )
        width = levels[-1].reach
        active = levels[-1].prefixes.filter(F.col("length") > width)
    return levels


def _with_previous_row(suffixes: DataFrame) -> DataFrame:
    """Add the preceding row as ``previous``, broadcasting one boundary row per range partition."""
    row = F.struct("order", "position", "end", "symbol", "ranks")
    last_rows = suffixes.groupBy(SLICE_COLUMN).agg(F.max(row).alias("last"))
    boundary_rows = last_rows.select(
        SLICE_COLUMN, F.lag("last").over(Window.orderBy(SLICE_COLUMN)).alias("bridge")
    )
    num_partitions = int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        suffixes.repartitionById(num_partitions, SLICE_COLUMN)
        .withColumn(
            "previous",
            F.lag(row).over(Window.partitionBy(SLICE_COLUMN).orderBy("order")),
        )
        .join(F.broadcast(boundary_rows), SLICE_COLUMN, "left")
        .withColumn("previous", F.coalesce("previous", "bridge"))
    )


def _compute_lcp(
    adjacent_suffixes: DataFrame, levels: Sequence[_DoublingLevel]
) -> DataFrame:
    """Compute the LCP of each pair of adjacent suffixes.

    Most pairs match either fully or not at all and are resolved directly. The rest are compared
    at each doubling level, from widest to narrowest.
    """
    last_common_pass = "least(size(ranks), size(previous.ranks)) - 1"
    pairs = adjacent_suffixes.selectExpr(
        SLICE_COLUMN,
        "order",
        "position",
        "previous.position AS other",
        "least(end - position, previous.end - previous.position) AS most",
        f"""CASE WHEN NOT symbol <=> previous.symbol THEN 0
                 WHEN ranks[{last_common_pass}] = previous.ranks[{last_common_pass}] THEN most END AS lcp""",
    )
    partial_matches = pairs.filter(F.isnull("lcp")).withColumn(
        "lcp", F.lit(0).cast("long")
    )
    first_mismatch_cases = " ".join(
        f"WHEN (ours.{part} = theirs.{part}) IS NOT TRUE THEN {index}"
        for index, part in enumerate(_PART_COLUMNS)
    )
    for width, prefixes in reversed(levels):
        for start_col, alias in (("position", "ours"), ("other", "theirs")):
            prefix_lookup = prefixes.selectExpr("position AS at", f"prefix AS {alias}")
            partial_matches = partial_matches.withColumn(
                "at", F.expr(f"{start_col} + lcp")
            ).join(prefix_lookup, "at", "left")
        extended_lcp = f"least(most, lcp + {width}L * CASE {first_mismatch_cases} ELSE {len(_PART_COLUMNS)} END)"
        partial_matches = partial_matches.withColumn(
            "lcp", F.expr(extended_lcp)
        ).select(*pairs.columns)
    return (
        pairs.dropna(subset="lcp")
        .union(partial_matches)
        .select(SLICE_COLUMN, "order", "position", "lcp")
    )
