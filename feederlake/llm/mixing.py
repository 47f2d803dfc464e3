"""Mix sources to target weights, producing shards that behave like slices of a global shuffle.

Each source's documents are concatenated in random order and split into blocks of words. A tree of
multivariate hypergeometric draws recursively splits the exact per-source block quotas until each
shard has a block count and an offset into the permutation of every source. Each shard then samples
and shuffles its blocks independently.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from feederlake.llm.arrays import mix64, concat_ranges
from feederlake.llm.documents import (
    document_key,
    let,
    split_words_with_whitespace,
    split_words,
)
from feederlake.operators.ordered import SLICE_COLUMN, running_sum, assign_range_slices
from feederlake.storage.scratch import materialize_and_release_shuffles

_LEVELS_PER_SHUFFLE = 6
_SWAP_ROUNDS = 32
_DRAWS_SCHEMA = "shard long, turn long, source_key long, block long, words long"


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return a materialized table of ``doc``, ``source`` and ``size`` (whitespace-split words).

    Null and empty texts have size 0 and are never sampled. Texts are not truncated. A null source
    is treated as a regular source, and ids may be null. Rows are deduplicated on id, source and
    text. Other columns are ignored, and empty input produces empty output.
    """
    size = F.size(split_words("text")).cast("long").alias("size")
    sizes = docs.select(document_key("source").alias("doc"), "source", size)
    return materialize_and_release_shuffles(sizes.distinct(), "sizes")


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Allocate a budget of ``total_share`` times the total word count across sources by weight.

    Returns ``source``, ``source_size`` and ``target``. ``weights`` has ``source`` and ``weight``
    columns; a source without a positive weight gets a target of 0. Each target is capped at
    ``max_epochs`` times the source size. The excess is redistributed by weight, and is dropped
    only once every source has reached its cap.
    """
    source_weights = weights.groupBy(F.col("source").alias("weighted")).agg(
        F.max("weight").alias("weight")
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.join(
        source_weights, F.expr("source <=> weighted"), "left"
    ).select(
        "source",
        "source_size",
        F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"),
        (F.col("source_size") * float(max_epochs)).alias("most"),
    )
    sources = materialize_and_release_shuffles(sources, "sources")
    words_per_weight = 0.0
    while True:
        is_capped = F.col("most") <= F.col("weight") * words_per_weight
        remaining_budget = F.sum(
            F.col("source_size") * total_share
            - F.when(is_capped, F.col("most")).otherwise(0)
        )
        (next_rate,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()
        if next_rate is None or next_rate <= words_per_weight:
            break
        words_per_weight = next_rate
    target = F.least("most", F.col("weight") * words_per_weight).alias("target")
    return sources.select("source", "source_size", target)


def plan_mixture(
    sizes: DataFrame,
    targets: DataFrame,
    block_words: int = 2048,
    shard_blocks: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Plan which document segments go into each shard of the mixture, and in what order.

    Returns ``shard``, ``position``, ``doc``, ``size``, ``start`` and ``end``. A segment is the part
    of a document that falls in one sampled block. Each source contributes exactly its target
    rounded down to whole words, no word repeats until its source is exhausted, and shard sizes
    differ by at most one block. The plan is deterministic given the data and the seed.
    """
    source_key = F.xxhash64("source").alias("source_key")
    quotas = targets.where("target >= 1").select(
        source_key, "source_size", F.floor("target").alias("quota")
    )
    # Materialize, or Spark estimates this to be as small as the quotas and broadcasts it.
    sampled_blocks = materialize_and_release_shuffles(
        _sample_blocks(quotas, block_words, shard_blocks, seed), "draws"
    )

    order_by = [F.xxhash64(F.lit(seed), "doc"), "doc"]
    documents = sizes.where("size > 0").select(source_key, "doc", "size")
    sliced = assign_range_slices(documents, ["source_key"], order_by)
    with_offsets = running_sum(
        sliced, ["source_key"], order_by, F.col("size"), "through"
    ).drop(SLICE_COLUMN)
    block_range_sql = (
        f"sequence((through - size) DIV {block_words}, (through - 1) DIV {block_words})"
    )
    return (
        with_offsets.withColumn("block", F.explode(F.expr(block_range_sql)))
        .join(sampled_blocks, ["source_key", "block"])
        .withColumn("lead", F.expr(f"through - size - block * {block_words}"))
        .selectExpr(
            "int(shard) AS shard",
            f"turn * {block_words} + greatest(lead, 0) AS position",
            "doc",
            "size",
            "int(greatest(-lead, 0)) AS start",
            "int(least(words - lead, size)) AS end",
        )
        .where("start < end")
    )


def assemble_mixture(docs: DataFrame, segments: DataFrame) -> DataFrame:
    """Extract the text of each segment, partitioned by shard and sorted by position for writing.

    Returns ``shard``, ``position``, ``doc_id``, ``source``, ``first_word``, ``n_words``, ``text``.
    """
    segment = F.struct("shard", "position", "start", F.expr("end - start AS n_words"))
    segments_by_doc = segments.groupBy("doc").agg(
        F.collect_list(segment).alias("pieces"),
        F.expr("bool_and(end - start = size) AS whole"),
    )
    texts = docs.select(document_key("source").alias("doc"), "source", "text")
    sliced_texts = let(
        split_words_with_whitespace("text"),
        lambda words: F.transform(
            "pieces",
            lambda seg: F.array_join(
                F.slice(words, seg["start"] + 1, seg["n_words"]), ""
            ),
        ),
    )
    full_texts = F.array_repeat("text", F.size("pieces"))
    mixture = (
        texts.join(segments_by_doc, "doc")
        .dropDuplicates(["doc"])
        .withColumn("texts", F.when(F.col("whole"), full_texts).otherwise(sliced_texts))
        .selectExpr(
            "doc.id AS doc_id",
            "source",
            "inline(arrays_zip(pieces, texts)) AS (piece, text)",
        )
        .selectExpr(
            "piece.shard",
            "piece.position",
            "doc_id",
            "source",
            "piece.start AS first_word",
            "piece.n_words",
            "text",
        )
    )
    partitioned = mixture.repartitionById(_get_shuffle_partitions(mixture), "shard")
    return partitioned.sortWithinPartitions("shard", "position")


def sample_multivariate_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Return the per-category counts of ``sample_size`` items drawn without replacement.

    Items are independently added to or removed from the sample until it has the requested size.
    Every step treats all items equally, so the distribution is exact. Unlike NumPy's
    implementation, this is not limited to a billion items.
    """
    sampled = np.zeros_like(counts)
    while shortfall := sample_size - sampled.sum():
        pool = counts - sampled if shortfall > 0 else sampled
        sampled += np.sign(shortfall) * rng.binomial(pool, abs(shortfall) / pool.sum())
    return sampled


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` given by its key.

    Uses the swap-or-not shuffle (Hoang et al., 2012), which needs no permutation table.
    """
    for _ in range(_SWAP_ROUNDS):
        keys = mix64(keys + 1)
        partners = ((keys >> 1).astype(np.int64) - indices) % sizes
        should_swap = mix64(keys ^ np.maximum(indices, partners).astype(np.uint64)) & 1
        indices = np.where(should_swap, partners, indices)
    return indices


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _sample_blocks(
    quotas: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return each sampled ``block``, its ``words`` used, and its order (``turn``) in ``shard``."""

    def count_blocks(words_sql: str) -> Column:
        return F.expr(f"({words_sql} + {block_words - 1}) DIV {block_words}")

    full_epoch_blocks = F.expr("quota DIV source_size") * count_blocks("source_size")
    quotas = quotas.withColumn(
        "count", full_epoch_blocks + count_blocks("quota % source_size")
    )
    total_blocks = quotas.agg(F.sum("count")).first()[0] or 0
    n_shards = max(math.ceil(total_blocks / shard_blocks), 1)

    def split_recursively(node: pd.DataFrame, levels: int) -> Iterator[pd.DataFrame]:
        """Split a tree node, which has one row per source for ``shard`` through ``last_shard``."""
        first = int(node["shard"].iat[0])
        last = int(node["last_shard"].iat[0])
        if first == last or not levels:
            yield node
            return
        middle = (first + last + 1) // 2
        left_capacity = (
            total_blocks * middle // n_shards - total_blocks * first // n_shards
        )
        rng = np.random.default_rng([seed, first, last])
        left_counts = sample_multivariate_hypergeometric(
            rng, node["count"].to_numpy(), left_capacity
        )
        left = node.assign(last_shard=middle - 1, count=left_counts)
        right = node.assign(
            shard=middle,
            count=node["count"] - left_counts,
            skip=node["skip"] + left_counts,
        )
        for child in (left, right):
            yield from split_recursively(child[child["count"] > 0], levels - 1)

    def split_node(node: pd.DataFrame) -> pd.DataFrame:
        return pd.concat(
            split_recursively(node.sort_values("source_key"), _LEVELS_PER_SHUFFLE)
        )

    def sample_leaf(leaf: pd.DataFrame) -> pd.DataFrame:
        return _sample_shard(leaf.sort_values("source_key"), block_words, seed)

    def group_by_shard(nodes: DataFrame) -> GroupedData:
        # Nodes are tiny but expensive to process, so AQE must not coalesce their partitions.
        return nodes.repartition(
            min(n_shards, _get_shuffle_partitions(nodes)), "shard"
        ).groupBy("shard")

    nodes = quotas.selectExpr(
        "*", "0L AS skip", "0L AS shard", f"{n_shards - 1}L AS last_shard"
    )
    for _ in range(0, (n_shards - 1).bit_length(), _LEVELS_PER_SHUFFLE):
        nodes = group_by_shard(nodes).applyInPandas(split_node, nodes.schema)
    return group_by_shard(nodes).applyInPandas(sample_leaf, _DRAWS_SCHEMA)


def _sample_shard(leaf: pd.DataFrame, block_words: int, seed: int) -> pd.DataFrame:
    """Sample ``count`` blocks per source, after the ``skip`` blocks assigned to earlier shards."""
    counts = leaf["count"].to_numpy()
    shard = int(leaf["shard"].iat[0])
    source_key, source_size, quota = (
        np.repeat(leaf[name].to_numpy(), counts)
        for name in ("source_key", "source_size", "quota")
    )
    epoch, step = np.divmod(
        concat_ranges(leaf["skip"].to_numpy(), counts), -(-source_size // block_words)
    )
    # A source's trailing partial block comes last in every epoch, which simplifies word counting.
    n_full_blocks = source_size // block_words
    keys = mix64(mix64(source_key.astype(np.uint64) + seed) + epoch.astype(np.uint64))
    remaining_words = (
        np.minimum(source_size, quota - epoch * source_size) - step * block_words
    )
    return pd.DataFrame(
        {
            "shard": shard,
            "turn": np.random.default_rng([seed, shard, shard]).permutation(len(step)),
            "source_key": source_key,
            "block": np.where(
                step < n_full_blocks,
                permute_indices(step, np.maximum(n_full_blocks, 1), keys),
                step,
            ),
            "words": np.minimum(remaining_words, block_words),
        }
    )
