"""Near-duplicate paragraph detection using MinHash LSH banding.

Exact duplicates are first grouped into equivalence classes. Classes that collide in a band are
verified by exact Jaccard similarity without enumerating every pair in the bucket: each member is
compared with the bucket's leader, and only those that do not match it are compared with the other
members, in tiles of bounded size.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feederlake.llm.arrays import (
    SpanHasher,
    split_batches_by_text_size,
    to_list_array,
    tokenize_lowercase,
    mix64,
    concat_ranges,
)
from feederlake.llm.groups import join_group_aggregates
from feederlake.operators.components import connected_components
from feederlake.storage.scratch import materialize_and_release_shuffles

_EDGES_SCHEMA = "one long, other long"


def tune_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the most selective ``(bands, rows)`` that reaches ``recall`` at ``threshold``."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if 1 - (1 - threshold**rows) ** bands >= recall:
                return bands, rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


def find_duplicate_paragraphs(
    texts: DataFrame,
    min_words: int,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.995,
    max_hashes: int = 64,
    tile_size: int = 256,
) -> DataFrame:
    """Find the exact and near-duplicate paragraphs to remove.

    ``texts`` has ``doc`` and ``text`` columns. Returns ``doc``, the word offsets ``start`` and
    ``end``, and ``first_seen_in``. A paragraph is a line of at least ``min_words`` words. Similar
    paragraphs are clustered into connected components, and only the first occurrence in the
    document with the lowest id is kept. Pairs at the threshold are detected with probability
    ``recall``, and more similar pairs with higher probability. ``tile_size`` bounds the work per
    task without affecting recall. A paragraph shorter than a shingle matches only exact duplicates.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    similarity = Fraction(str(threshold))
    bands, rows = tune_bands(threshold, recall, max_hashes)
    paragraphs = materialize_and_release_shuffles(
        _compute_sketches(texts, min_words, shingle_words, bands, rows), "paragraphs"
    )
    shingled = paragraphs.filter(F.col("end") - F.col("start") >= shingle_words)
    members = materialize_and_release_shuffles(
        _find_bucket_collisions(shingled, bands), "collisions"
    )
    shingle_sets = materialize_and_release_shuffles(
        _build_shingle_sets(texts, paragraphs, members, shingle_words), "shingle-sets"
    )
    members = _split_oversized_buckets(members, shingle_sets, similarity, tile_size)
    with_leaders = materialize_and_release_shuffles(
        _compare_with_leaders(members, shingle_sets, similarity), "leaders"
    )
    leader_edges = with_leaders.filter("settled").selectExpr(
        "class AS one", "leader AS other"
    )
    # Materialize, or each connected components task would keep a second Python worker alive.
    edges = materialize_and_release_shuffles(
        leader_edges.union(
            _compare_the_rest(with_leaders, shingle_sets, similarity, tile_size)
        ),
        "links",
    )

    components = connected_components(edges, "one", "other").toDF("class", "component")
    occurrences = paragraphs.drop("buckets")
    class_min_ids = (
        occurrences.groupBy("class")
        .agg(F.min("doc.id").alias("id"))
        .join(components, "class")
    )
    component_min_ids = join_group_aggregates(
        class_min_ids, ["component"], ["class"], [F.min("id").alias("earliest")]
    )
    duplicates = join_group_aggregates(
        occurrences,
        ["class"],
        ["doc"],
        [F.min("doc.id").alias("first"), F.count("*").alias("copies")],
        then=lambda classes: classes.join(
            component_min_ids.drop("id"), "class", "left"
        ).filter("copies > 1 OR component IS NOT NULL"),
    )
    first_seen_in = F.coalesce("earliest", "first").alias("first_seen_in")
    doc_cluster_window = Window.partitionBy("doc", F.coalesce("component", "class"))
    first_start = F.min("start").over(doc_cluster_window).alias("opening")
    return (
        duplicates.select("doc", "start", "end", first_seen_in, first_start)
        .filter("doc.id > first_seen_in OR start > opening")
        .drop("opening")
    )


def _compute_sketches(
    texts: DataFrame, min_words: int, shingle_words: int, bands: int, rows: int
) -> DataFrame:
    """Compute each paragraph's word offsets, ``class`` (content hash) and LSH bucket per band."""
    multipliers = (mix64(np.arange(1, bands * rows + 1, dtype=np.uint64)) | 1).reshape(
        bands, rows
    )

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            lines = pc.split_pattern(batch["text"], "\n")
            words, sizes = tokenize_lowercase(lines.flatten())
            starts = np.cumsum(sizes) - sizes
            doc_indices = pc.list_parent_indices(lines).to_numpy()
            offsets = starts - starts[lines.offsets.to_numpy()[doc_indices]]
            is_paragraph = sizes >= min_words
            starts = starts[is_paragraph]
            offsets = offsets[is_paragraph]
            sizes = sizes[is_paragraph]
            hasher = SpanHasher(words)
            shingle_counts = np.maximum(sizes - shingle_words + 1, 1)
            shingle_starts = concat_ranges(starts, shingle_counts)
            widths = np.repeat(np.minimum(sizes, shingle_words), shingle_counts)
            shingles = hasher(shingle_starts, shingle_starts + widths).view(np.uint64)
            buckets = np.zeros((len(starts), bands), np.uint64)
            for (band, _), multiplier in np.ndenumerate(multipliers):
                min_hashes = np.minimum.reduceat(
                    shingles * multiplier, np.cumsum(shingle_counts) - shingle_counts
                )
                buckets[:, band] = mix64(buckets[:, band] + min_hashes)
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(doc_indices[is_paragraph]),
                    "start": offsets.astype(np.int32),
                    "end": (offsets + sizes).astype(np.int32),
                    "class": hasher(starts, starts + sizes),
                    "buckets": to_list_array(
                        buckets.ravel().view(np.int64), np.full(len(starts), bands)
                    ),
                }
            )

    doc_type = texts.schema["doc"].dataType.simpleString()
    return texts.mapInArrow(
        sketch_batches,
        f"doc {doc_type}, start int, end int, class long, buckets array<long>",
    )


def _find_bucket_collisions(paragraphs: DataFrame, bands: int) -> DataFrame:
    """Return ``class``, ``bucket`` and the ``members`` count for buckets with multiple classes."""
    band_buckets = [
        F.min(F.col("buckets")[band]).alias(f"band{band}") for band in range(bands)
    ]
    classes = paragraphs.groupBy("class").agg(*band_buckets)
    return join_group_aggregates(
        classes.select(
            "class", F.explode(F.array(*classes.columns[1:])).alias("bucket")
        ),
        ["bucket"],
        ["class"],
        [F.count("*").alias("members")],
        then=lambda buckets: buckets.filter("members > 1"),
    )


def _build_shingle_sets(
    texts: DataFrame, paragraphs: DataFrame, members: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the distinct ``shingles`` and the number of ``copies`` of each colliding class."""
    span = F.struct("class", "copies", "place.start", "place.end")
    spans_by_doc = (
        paragraphs.groupBy("class")
        .agg(
            F.min(F.struct("doc", "start", "end")).alias("place"),
            F.count("*").alias("copies"),
        )
        .join(members, "class", "semi")
        .groupBy("place.doc")
        .agg(F.collect_list(span).alias("wanted"))
    )

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            words, sizes = tokenize_lowercase(batch["text"])
            classes, copies, start, end = batch["wanted"].flatten().flatten()
            doc_starts = (np.cumsum(sizes) - sizes)[
                pc.list_parent_indices(batch["wanted"]).to_numpy()
            ]
            shingle_counts = end.to_numpy() - start.to_numpy() - shingle_words + 1
            shingle_starts = concat_ranges(
                doc_starts + start.to_numpy(), shingle_counts
            )
            shingles = to_list_array(
                SpanHasher(words)(shingle_starts, shingle_starts + shingle_words),
                shingle_counts,
            )
            yield pa.record_batch(
                {"class": classes, "copies": copies, "shingles": shingles}
            )

    sets = texts.join(spans_by_doc, "doc").mapInArrow(
        shingle_batches, "class long, copies long, shingles array<long>"
    )
    return sets.withColumn("shingles", F.array_distinct("shingles")).dropDuplicates(
        ["class"]
    )


def _meets_jaccard_threshold(
    intersection_size: Column, union_size: Column, similarity: Fraction
) -> Column:
    numerator, denominator = similarity.as_integer_ratio()
    return (
        intersection_size.cast("long") * denominator
        >= union_size.cast("long") * numerator
    )


def _split_oversized_buckets(
    members: DataFrame, sets: DataFrame, similarity: Fraction, limit: int
) -> DataFrame:
    """Rebucket the members of oversized buckets by their rarest shingles (prefix filtering).

    Buckets become oversized when paragraphs share a passage or are loose variants of one text.
    Two similar sets must share one of their rarest shingles, and the number of rarer shingles
    before it gives an upper bound on their similarity. This keeps every similar pair together and
    separates most others. ``centrality`` measures how close a rebucketed member is to the centroid
    of all rebucketed members.
    """
    oversized = members.filter(F.col("members") > limit)
    within_limit = members.filter(F.col("members") <= limit).selectExpr(
        "bucket", "class", "0D AS centrality"
    )
    if oversized.isEmpty():
        return within_limit
    affected_sets = sets.join(oversized, "class", "semi")
    shingles = affected_sets.selectExpr("class", "explode(shingles) AS bucket")
    ranked_shingles = (
        join_group_aggregates(
            shingles, ["bucket"], ["class"], [F.count("*").alias("frequency")]
        )
        .groupBy("class")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "bucket"))).alias(
                "ordered"
            ),
            F.expr("count(*) AS size"),
            F.expr("sum(frequency) / sqrt(count(*)) AS centrality"),
        )
        .selectExpr(
            "class",
            "size",
            "centrality",
            "posexplode(ordered.bucket) AS (rarer, bucket)",
        )
    )
    max_overlap = F.expr("size - rarer")
    prefixes = join_group_aggregates(
        materialize_and_release_shuffles(
            ranked_shingles.filter(
                _meets_jaccard_threshold(max_overlap, F.col("size"), similarity)
            ),
            "prefixes",
        ),
        ["bucket"],
        ["class"],
        [F.min("size").alias("least_size"), F.count("*").alias("members")],
        then=lambda buckets: buckets.filter("members > 1"),
    )
    candidates = prefixes.filter(
        _meets_jaccard_threshold(max_overlap, F.expr("rarer + least_size"), similarity)
    )
    return materialize_and_release_shuffles(
        within_limit.union(candidates.select(*within_limit.columns)), "buckets"
    )


def _compare_with_leaders(
    members: DataFrame, sets: DataFrame, similarity: Fraction
) -> DataFrame:
    """Compare each member with its bucket's ``leader``, the most representative class.

    ``settled`` is true for members that meet the similarity threshold against their leader.
    """
    with_leaders = join_group_aggregates(
        members.join(sets.select("class", "copies"), "class"),
        ["bucket"],
        ["class"],
        [F.max(F.struct("centrality", "copies", "class"))["class"].alias("leader")],
    )
    pairs = with_leaders.groupBy("class", "leader").agg(
        F.collect_list("bucket").alias("buckets")
    )
    leader_sets = sets.selectExpr("class AS leader", "shingles AS theirs")
    pairs_with_shingles = join_group_aggregates(
        materialize_and_release_shuffles(pairs, "leader-pairs"),
        ["leader"],
        ["class"],
        then=lambda df: df.join(leader_sets, "leader"),
    ).join(sets, "class")
    overlap = F.size(F.array_intersect("shingles", "theirs"))
    is_similar = _meets_jaccard_threshold(
        overlap, F.size("shingles") + F.size("theirs") - overlap, similarity
    )
    verified = pairs_with_shingles.select(
        "class", "leader", "buckets", is_similar.alias("settled")
    )
    return verified.withColumn("bucket", F.explode("buckets")).drop("buckets")


def _compare_the_rest(
    led: DataFrame, sets: DataFrame, similarity: Fraction, tile_size: int
) -> DataFrame:
    """Return edges from members that did not match their leader to similar bucket members."""
    members = join_group_aggregates(
        led.filter("class != leader"),
        ["bucket"],
        ["class"],
        [F.count("*").alias("members"), F.count_if(~F.col("settled")).alias("seekers")],
        then=lambda buckets: buckets.filter("members > 1 AND seekers > 0"),
    )
    # Each tile pairs a subset of the unmatched members (``seekers``) with a subset of all members.
    n_rows_sql, n_cols_sql = (
        f"int(ceil({name} / {tile_size}))" for name in ("seekers", "members")
    )
    tile_assignment_sql = f"""inline(concat(
        transform(sequence(0, {n_rows_sql} - 1), n -> named_struct(
            'tile', xxhash64(bucket, n, int(pmod(class, {n_cols_sql}))), 'seeks', false)),
        transform(if(settled, array(), sequence(0, {n_cols_sql} - 1)), n -> named_struct(
            'tile', xxhash64(bucket, int(pmod(class, {n_rows_sql})), n), 'seeks', true))))"""
    tiles = members.join(sets, "class").selectExpr(
        tile_assignment_sql, "class", "shingles"
    )

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = (
            [column.to_numpy(False) for column in batch.columns] for batch in batches
        )
        records = (
            record for columns in arrays for record in zip(*columns, strict=True)
        )
        for _, tile in groupby(records, itemgetter(0)):
            if edges := list(_find_tile_edges(list(tile), similarity)):
                yield pa.record_batch(list(np.array(edges).T), names=["one", "other"])

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
        "tile", "seeks", "class"
    )
    return sorted_tiles.mapInArrow(find_edges, _EDGES_SCHEMA)


def _find_tile_edges(
    tile: list[tuple], similarity: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the similar (unmatched member, member) pairs, using union-find.

    Each shingle set is encoded as an integer bitset, with one bit for every shingle that occurs in
    at least two classes.
    """
    sets = {class_id: shingles for _, _, class_id, shingles in tile}
    _, codes, counts = np.unique(np.concatenate(list(sets.values())), False, True, True)
    bit_positions = np.cumsum(counts > 1)
    bitsets = {}
    parent = {}
    for class_id, shingles in sets.items():
        class_codes, codes = np.split(codes, [len(shingles)])
        shared_bits = bit_positions[class_codes[counts[class_codes] > 1]]
        if len(shared_bits) >= math.ceil(similarity * len(class_codes)):
            bitsets[class_id] = int.from_bytes(
                np.packbits(np.bincount(shared_bits)), "little"
            )
            parent[class_id] = class_id

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    size_weight = similarity.numerator
    overlap_weight = similarity.numerator + similarity.denominator
    unmatched, members = (
        [
            (class_id, bitsets[class_id], len(s))
            for _, is_unmatched, class_id, s in tile
            if is_unmatched == side and class_id in bitsets
        ]
        for side in (True, False)
    )
    for left_id, left_bits, left_size in unmatched:
        for right_id, right_bits, right_size in members:
            is_similar = (left_bits & right_bits).bit_count() * overlap_weight >= (
                left_size + right_size
            ) * size_weight
            if is_similar and find_root(left_id) != find_root(right_id):
                parent[find_root(left_id)] = find_root(right_id)
                yield left_id, right_id
