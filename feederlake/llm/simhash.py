"""Near-duplicate detection using SimHash, with candidate pairs pruned by pivot distance tables.

By the triangle inequality, if two fingerprints differ in at most k bits, their Hamming distances
to any pivot differ by at most k. A table of distances to many pivots therefore prunes nearly all
other pairs, and only the remaining candidates are compared exactly.

Pivot distances concentrate around 32, which makes them too skewed to use as partition keys.
Fingerprints are partitioned into cells instead: an oversized cell is split on k + 1 disjoint
subsets of its unmasked bits, and two fingerprints within k bits must agree on at least one subset.
Neither step produces false negatives.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feederlake.llm.arrays import mix64
from feederlake.llm.documents import (
    ascii_lower,
    select_keyed_texts,
    shingle_text,
    split_words,
    word_ngrams,
)
from feederlake.llm.groups import join_group_aggregates
from feederlake.operators.components import connected_components, merge_roots
from feederlake.operators.joins import salted_join
from feederlake.storage.scratch import materialize_and_release_shuffles


def compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, the bitwise majority of the shingles' XXH64 hashes.

    The fingerprint is a long, and ties give a zero bit. Text is split on whitespace with ASCII
    letters lowercased, and every occurrence of a shingle counts. A text with fewer than
    ``shingle_words`` words forms one shingle; null or blank text has fingerprint zero.
    """
    words = select_keyed_texts(docs).select(
        "doc", split_words(ascii_lower("text")).alias("words")
    )
    shingle = F.col("shingle")
    hashes = words.select(
        "doc",
        F.explode_outer(word_ngrams(F.col("words"), shingle_words)).alias("shingle"),
    ).select(
        "doc",
        F.when(shingle.isNull(), 0)
        .otherwise(F.xxhash64(shingle_text(shingle, shingle_words)))
        .alias("hash"),
    )
    # Each sum packs the counts for two bit positions into its low and high 32 bits.
    vote_exprs = [
        f"sum(shiftright(hash, {bit}) & {2**32 + 1}L) AS votes{bit}"
        for bit in range(32)
    ]
    majority_expr = " | ".join(
        f"shiftleft(bigint(2 * (shiftright(votes{bit % 32}, {bit // 32 * 32}) & {2**32 - 1}L)"
        f" > shingles), {bit})"
        for bit in range(64)
    )
    votes = hashes.groupBy("doc").agg(
        F.count("*").alias("shingles"), *map(F.expr, vote_exprs)
    )
    return votes.selectExpr("doc.id AS doc_id", f"{majority_expr} AS fingerprint")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the component's smallest id.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    Fingerprints are deduplicated before the search, so exact copies do not increase its cost.

    Null and empty texts have fingerprint zero and so form one group. Texts are not truncated.
    Duplicate rows produce one row; an id with several texts produces a row for each and merges
    their groups. Rows with a null id add no edges and have a null component. Other columns are
    ignored. Empty input gives empty output.
    """
    fingerprints = materialize_and_release_shuffles(
        compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    with_ids = fingerprints.dropna(subset="doc_id")
    nodes = materialize_and_release_shuffles(
        with_ids.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "classes"
    )
    components = connected_components(
        find_near_duplicate_edges(nodes, max_distance), "one", "other"
    )
    labelled = join_group_aggregates(
        fingerprints,
        ["fingerprint"],
        ["doc_id"],
        [F.min("doc_id").alias("node")],
        then=lambda groups: groups.join(components, "node", "left"),
    )
    component = F.when(F.isnotnull("doc_id"), F.coalesce("component", "node"))
    return labelled.select("doc_id", "fingerprint", component.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`.

    Ties on that id are broken arbitrarily but deterministically. Rows with a null id are kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_ids = materialize_and_release_shuffles(
        groups.filter("doc_id != component_id").select("doc_id"), "later-copies"
    )
    rows = docs.dropna(subset="doc_id").select("doc_id", F.struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64(F.to_json("row")))
    )
    deduplicated = (
        rows.join(duplicate_ids, "doc_id", "anti")
        .withColumn("turn", row_number)
        .filter("turn = 1")
    )
    return deduplicated.select("row.*").union(docs.filter(F.isnull("doc_id")))


def find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int, pivots: int = 24, cell_size: int = 1024
) -> DataFrame:
    """Return edges (``one``, ``other``) that connect all nodes within ``max_distance`` bits.

    ``nodes`` has one row per distinct ``fingerprint``, with its ``node`` id. Each cell yields a
    spanning forest, so the edge count scales with the number of nodes rather than matching pairs.
    """
    if not 0 <= max_distance < cell_size.bit_length():
        raise ValueError(
            "max_distance must be at least 0, and cell_size at least 2**max_distance"
        )
    pivot_fingerprints = mix64(np.arange(1, pivots + 1, dtype=np.uint64))

    def find_partition_edges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_cell(batches):
            yield _find_edges_within_cells(batch, pivot_fingerprints, max_distance)

    cells = _partition_into_cells(nodes, max_distance, cell_size)
    sorted_cells = cells.repartition("cell").sortWithinPartitions("cell", "fingerprint")
    node_type = nodes.schema["node"].dataType.simpleString()
    return sorted_cells.mapInArrow(
        find_partition_edges, f"one {node_type}, other {node_type}"
    )


def _partition_into_cells(
    nodes: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Replicate fingerprints into bounded-size cells so that every matching pair shares a cell."""
    zero = F.lit(0).cast("long")
    pending = nodes.select(
        "node", "fingerprint", zero.alias("cell"), zero.alias("mask")
    )
    finished = []
    while True:
        oversized = (
            pending.groupBy("cell", "mask").count().filter(F.col("count") > cell_size)
        )
        split_masks = materialize_and_release_shuffles(
            oversized.select("cell", _refine_masks(max_distance + 1).alias("masks")),
            "full",
        )
        if split_masks.isEmpty():
            return reduce(DataFrame.unionByName, finished, pending.drop("mask"))
        with_masks = materialize_and_release_shuffles(
            salted_join(pending.drop("mask"), split_masks, ["cell"], ["fingerprint"]),
            "cells",
        )
        finished.append(with_masks.filter(F.isnull("masks")).drop("masks"))
        pending = with_masks.select(
            "node", "fingerprint", "cell", F.explode("masks").alias("mask")
        ).withColumn("cell", F.expr("xxhash64(cell, mask, fingerprint & mask)"))


def _refine_masks(num_parts: int) -> Column:
    """Extend ``mask``, a cell's shared bits, with each of ``num_parts`` subsets of the rest."""
    return F.expr(f"""
        transform(sequence(0, {num_parts - 1}), part -> aggregate(
            filter(filter(sequence(0, 63), bit -> bit_get(mask, bit) = 0),
                   (bit, turn) -> turn % {num_parts} = part),
            mask, (finer, bit) -> finer | shiftleft(1L, bit)))""")


def _rebatch_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by cell so that no cell spans two batches."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        cell_ids = rows["cell"].to_numpy()
        last_cell_start = np.searchsorted(cell_ids, cell_ids[-1])
        yield rows.slice(0, last_cell_start)
        carryover = [rows.slice(last_cell_start)]
    yield from carryover


def _find_edges_within_cells(
    batch: pa.RecordBatch, pivots: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    cell_ids = batch["cell"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
    order = np.lexsort((np.bitwise_count(fingerprints ^ pivots[0]), cell_ids))
    cell_ids = cell_ids[order]
    fingerprints = fingerprints[order]
    nodes = batch["node"].take(order)
    first_distances, *other_distances = np.bitwise_count(
        pivots[:, None] ^ fingerprints
    ).astype(np.int8)

    # Rows are sorted by distance to the first pivot, so each scans forward only while in range.
    roots = np.arange(len(fingerprints))
    active = np.arange(len(fingerprints))
    offset = 0
    while len(active):
        offset += 1
        left = active[active + offset < len(fingerprints)]
        in_range = (
            first_distances[left + offset] - first_distances[left] <= max_distance
        )
        active = left = left[in_range & (cell_ids[left + offset] == cell_ids[left])]
        for distances in other_distances:
            left = left[
                np.abs(distances[left + offset] - distances[left]) <= max_distance
            ]
        left = left[
            np.bitwise_count(fingerprints[left + offset] ^ fingerprints[left])
            <= max_distance
        ]
        roots = merge_roots(roots, left, left + offset)
    non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
    return pa.record_batch(
        {"one": nodes.take(non_roots), "other": nodes.take(roots[non_roots])}
    )
