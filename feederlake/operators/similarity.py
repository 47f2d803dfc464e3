"""Exact edit-distance self-join that avoids an all-pairs comparison within large blocks.

If two strings are within k edits and the shorter one is split into k + 1 segments, at least one
segment appears unchanged in the longer one, near its original offset (Li et al., "Pass-Join",
2011). Strings are therefore indexed into buckets by segment, and probe the buckets of the segments
they could contain. Real addresses share whole segments, such as the town, so a bucket can still be
oversized. Two strings remain within k edits once their shared segment is removed, so oversized
buckets are split recursively in the same way. No candidate is ever discarded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feederlake.operators.conform import union_all
from feederlake.operators.joins import salted_join_large
from feederlake.storage.scratch import materialize

# Comparing a string with this many others costs about as much as another round of splitting.
MAX_BUCKET_SIZE = 32
# Approximate number of strings per salt value on the larger side of a skewed bucket.
_SHARE = 10_000


def find_similar_pairs(
    df: DataFrame,
    block_cols: Sequence[str],
    id_col: str,
    text_col: str,
    max_edits: int,
    bucket_limit: int = MAX_BUCKET_SIZE,
    distinct: bool = True,
) -> DataFrame:
    """Return ``left_id`` and ``right_id`` for all pairs in a block within ``max_edits`` edits.

    Pairs are deduplicated by default. With ``distinct=False`` they may repeat, but are not
    shuffled, so the caller can reduce them first. Deduplicate identical strings within each block
    beforehand: they all match one another and cannot be split into separate buckets.
    """
    entries = df.select(
        F.xxhash64(*block_cols).alias("bucket"),
        F.struct(*block_cols).alias("block"),
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.col(text_col).alias("rest"),
        F.lit(True).alias("filed"),
        F.lit(True).alias("probing"),
        F.lit(None).cast("int").alias("surplus"),
    )
    pair_dfs = []
    while True:
        bucket_stats = _compute_bucket_stats(entries, max_edits, bucket_limit)
        entries_with_stats = salted_join_large(
            entries, bucket_stats, ["bucket"], ["id"]
        )
        entries = materialize(
            entries_with_stats.filter("crowded IS NOT NULL"), "buckets"
        )
        pair_dfs.append(_verify_candidates(entries.filter("NOT crowded"), max_edits))
        oversized_df = entries.filter("crowded")
        if oversized_df.isEmpty():
            return union_all(pair_dfs).distinct() if distinct else union_all(pair_dfs)
        entries = materialize(
            _split_oversized_buckets(oversized_df, max_edits), "segments"
        )


def _common_prefix_length(left: str, right: str) -> Column:
    char_matches = F.zip_with(
        F.split(left, ""), F.split(right, ""), lambda a, b: a.eqNullSafe(b)
    )
    return F.array_position(F.array_append(char_matches, False), False).cast("int") - 1


def _compute_bucket_stats(
    entries: DataFrame, max_edits: int, bucket_limit: int
) -> DataFrame:
    """Return one row of statistics for each bucket that can produce a pair.

    Each row has an oversized flag (``crowded``), the salt count for each join side and, for
    oversized buckets, the lengths of the common prefix and suffix.
    """
    buckets = entries.groupBy("bucket").agg(
        F.count_if("filed").alias("filed_count"),
        F.count_if("probing").alias("probing_count"),
        (F.min("id") != F.max("id")).alias("mixed"),
        F.max(F.when(F.col("filed"), F.length("rest"))).alias("longest_filed"),
        F.min(F.length("rest")).alias("shortest"),
        F.min("rest").alias("first"),
        F.max("rest").alias("last"),
        F.min(F.reverse("rest")).alias("first_reversed"),
        F.max(F.reverse("rest")).alias("last_reversed"),
    )
    min_side_count = F.least("filed_count", "probing_count")
    # Remainders of up to max_edits characters cannot be split, but the alphabet bounds their count.
    is_oversized = (min_side_count > bucket_limit) & (
        F.col("longest_filed") > max_edits
    )
    prefix_length = F.least(_common_prefix_length("first", "last"), "shortest")
    suffix_length = F.least(
        _common_prefix_length("first_reversed", "last_reversed"),
        F.col("shortest") - prefix_length,
    )
    return buckets.filter(F.col("mixed") & (min_side_count > 0)).select(
        "bucket",
        is_oversized.alias("crowded"),
        F.when(is_oversized, prefix_length).alias("prefix"),
        F.when(is_oversized, suffix_length).alias("suffix"),
        F.ceil(F.col("filed_count") / _SHARE).alias("filed_share"),
        F.ceil(F.col("probing_count") / _SHARE).alias("probing_share"),
    )


def _verify_candidates(entries: DataFrame, max_edits: int) -> DataFrame:
    """Compare each full probe string with its bucket's indexed strings of equal or lower length."""

    def salt_side(side: str, other_side: str) -> DataFrame:
        """Salt one side of the join and replicate its rows for every salt of the other side."""
        return (
            entries.filter(side)
            .withColumn(f"{side}_share", F.expr(f"pmod(xxhash64(id), {side}_share)"))
            .withColumn(
                f"{other_side}_share",
                F.expr(f"explode(sequence(0, {other_side}_share - 1))"),
            )
        )

    index_df = salt_side("filed", "probing").alias("a")
    probe_df = salt_side("probing", "filed").alias("b")
    join_condition = F.expr(f"""a.bucket = b.bucket AND a.block = b.block
        AND a.filed_share = b.filed_share AND a.probing_share = b.probing_share
        AND (length(a.text), a.id) < (length(b.text), b.id)
        AND levenshtein(a.text, b.text, {max_edits}) >= 0""")
    return index_df.join(probe_df, join_condition).selectExpr(
        "a.id AS left_id", "b.id AS right_id"
    )


def _segment_splits(max_edits: int) -> Column:
    """Enumerate the ways to extract one segment from a string, for indexing and for probing.

    A probe string is ``surplus`` characters longer than the indexed string, and contains its
    segment at an offset of ``shift``. At least one unchanged segment has no more edits on either
    side than there are segments on that side, which bounds the shifts.
    """
    segments = range(max_edits + 1)
    splits = [(True, segment, 0, 0) for segment in segments] + [
        (False, segment, length_diff, shift)
        for segment in segments
        for length_diff in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    splits_sql = ", ".join(str(split) for split in splits)
    schema = "array<struct<filed: boolean, segment: int, surplus: int, shift: int>>"
    return F.expr(f"array({splits_sql})").cast(schema)


def _split_oversized_buckets(oversized_df: DataFrame, max_edits: int) -> DataFrame:
    """Strip each bucket's common prefix and suffix, then assign its entries to smaller buckets."""
    num_segments = max_edits + 1
    stripped_text = F.expr("substr(rest, prefix + 1, length(rest) - prefix - suffix)")
    splits = (
        oversized_df.withColumn("rest", stripped_text)
        .withColumn("cut", F.explode(_segment_splits(max_edits)))
        .filter(
            "IF(cut.filed, filed, probing AND coalesce(surplus = cut.surplus, true))"
        )
        .selectExpr(
            "*",
            "length(rest) - cut.surplus AS filed_length",
            f"int(filed_length * cut.segment DIV {num_segments}) AS filed_start",
            f"int(filed_length * (cut.segment + 1) DIV {num_segments}) - filed_start AS width",
            "filed_start + cut.shift AS start",
        )
        .filter("filed_length >= 0 AND start >= 0 AND start + width <= length(rest)")
    )
    return splits.selectExpr(
        "xxhash64(bucket, filed_length, cut.segment, substr(rest, start + 1, width)) AS bucket",
        "block",
        "id",
        "text",
        "left(rest, start) || substr(rest, start + width + 1) AS rest",
        "cut.filed AS filed",
        "NOT cut.filed AS probing",
        "cut.surplus AS surplus",
    )
