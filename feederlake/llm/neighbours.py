"""Approximate nearest neighbour search by cosine similarity, using multi-probe p-stable LSH.

Each hash table buckets unit vectors by quantizing several Gaussian projections into slots (Datar
et al., 2004). A query also probes the buckets that are one slot away in some projections, most
likely first (Lv et al., 2007). Candidates from all tables are merged and reranked by exact cosine
similarity.

The number of probes is calibrated empirically: an exact search on a sample of the queries provides
the ground truth, and the probe count is increased until it reaches the target recall. If that takes
too many probes, the number of projections is reduced, which makes the buckets larger.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from feederlake.llm.arrays import to_list_array, concat_ranges, find_run_bounds
from feederlake.operators.joins import salted_join
from feederlake.storage.scratch import materialize_and_release_shuffles

logger = logging.getLogger(__name__)

# Slot width per projection, and the resulting collision probability for unrelated unit vectors.
_BUCKET_WIDTH = 4.0
_RANDOM_COLLISION_PROBABILITY = 0.72
_MIN_PROJECTIONS = 8
_PROBE_BATCH_SIZE = 2**19


@dataclass(frozen=True)
class HashTables:
    """LSH hash functions, derived deterministically from the seed and the vector dimension."""

    tables: int
    projections: int
    seed: int = 0

    def probe(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """Return the keys of the most likely buckets, indexed by vector, table and probe.

        The first probe is the vector's own bucket. Perturbing a projection by one slot costs the
        squared distance to that slot's boundary. Costs are additive, so keeping only the cheapest
        ``probes`` candidates after each projection still finds the cheapest overall.
        """
        rng = np.random.default_rng([self.seed, vectors.shape[1]])
        shape = (self.tables, self.projections)
        directions = rng.normal(size=(vectors.shape[1], *shape)) / _BUCKET_WIDTH
        unit_vectors = vectors / _row_norms(vectors)[:, None]
        projected = np.tensordot(unit_vectors, directions, 1) + rng.random(shape)
        strides = rng.integers(2**62, size=shape)
        table_offsets = rng.integers(2**62, size=self.tables)
        keys = (
            (np.floor(projected).astype(np.int64) * strides).sum(2) + table_offsets
        )[..., None]
        costs = np.zeros(keys.shape)
        for i in range(self.projections if probes > 1 else 0):
            fraction = projected[..., i, None] % 1
            stride = strides[:, i, None]
            costs = np.dstack([costs, costs + fraction**2, costs + (1 - fraction) ** 2])
            cheapest = np.argsort(costs, kind="stable")[..., :probes]
            costs = np.take_along_axis(costs, cheapest, 2)
            keys = np.take_along_axis(
                np.dstack([keys, keys - stride, keys + stride]), cheapest, 2
            )
        return keys


# With no projections, all vectors of the same dimension share a bucket, so the search is exact.
_SINGLE_BUCKET_INDEX = HashTables(tables=1, projections=0)


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    recall: float = 0.96,
    tables: int = 12,
    bucket_rows: int = 256,
    sample_queries: int = 200,
    max_probes: int = 2048,
    tile_values: int = 2**20,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and the cosine ``score``. Both inputs have an integer
    ``vec_id`` and an ``embedding``. Every vector is indexed. A query never matches its own id, and
    ties are broken by the lowest id. The probe count is calibrated to reach ``recall`` on at most
    ``sample_queries`` queries. If ``max_probes`` is not enough, the number of projections is
    reduced until it is. Queries with fewer than ``k`` results fall back to exact search. Each task
    holds about ``tile_values`` values per side, regardless of bucket skew.

    Rows with a null id are dropped, as are vectors that are null, all zero, or contain null or
    non-finite values. Vectors of different dimensions are not compared. A duplicate id is returned
    once, with its best score. Other columns are ignored, and the result is empty if either input
    is empty.
    """
    queries, vectors = _filter_valid_vectors(queries), _filter_valid_vectors(vectors)
    n_buckets = max(vectors.count() / bucket_rows, 1)
    projections = max(
        math.ceil(math.log(n_buckets, 1 / _RANDOM_COLLISION_PROBABILITY)),
        _MIN_PROJECTIONS,
    )
    index = HashTables(tables, projections, seed)

    def search_exact(query_subset: DataFrame) -> DataFrame:
        return _search(query_subset, vectors, _SINGLE_BUCKET_INDEX, 1, k, tile_values)

    sample = materialize_and_release_shuffles(
        queries.orderBy(F.xxhash64("id"), "vector").limit(sample_queries), "sample"
    )
    ground_truth = _collect_sample_vectors(
        sample, _top_k_per_query(search_exact(sample), k), vectors
    )
    # The loop terminates because an index with no projections has perfect recall.
    while (
        probes := _calibrate_probes(index, ground_truth, recall, max_probes)
    ) is None:
        index = HashTables(tables, index.projections * 3 // 4, seed)
        logger.warning(
            "%d probes miss a recall of %s; trying %s", max_probes, recall, index
        )
    neighbours = materialize_and_release_shuffles(
        _top_k_per_query(_search(queries, vectors, index, probes, k, tile_values), k),
        "neighbours",
    )
    complete_ids = neighbours.filter(F.col("rank") == k).selectExpr("query_id AS id")
    incomplete_queries = materialize_and_release_shuffles(
        queries.join(complete_ids, "id", "anti"), "short-queries"
    )
    return (
        neighbours
        if incomplete_queries.isEmpty()
        else _top_k_per_query(
            neighbours.drop("rank").union(search_exact(incomplete_queries)), k
        )
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite_sql = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    return rows.selectExpr("bigint(vec_id) AS id", "embedding AS vector").filter(
        f"id IS NOT NULL AND {is_finite_sql} AND exists(vector, x -> x != 0)"
    )


def _top_k_per_query(pairs: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    deduplicated = pairs.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(rank_window).alias("rank")
    return deduplicated.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _collect_sample_vectors(
    sample: DataFrame, ground_truth: DataFrame, vectors: DataFrame
) -> list[Row]:
    """Collect each sampled ``query`` vector together with its true ``neighbours``' vectors."""
    true_pairs = ground_truth.join(
        F.broadcast(sample.toDF("query_id", "query")), "query_id"
    )
    return (
        vectors.join(
            F.broadcast(true_pairs),
            F.expr("id = vec_id AND size(vector) = size(query)"),
        )
        .groupBy("query_id", "vec_id", "query")
        .agg(F.min("vector").alias("vector"))
        .groupBy("query")
        .agg(F.collect_list("vector").alias("neighbours"))
        .collect()
    )


def _calibrate_probes(
    index: HashTables, ground_truth: list[Row], recall: float, max_probes: int
) -> int | None:
    """Return the fewest probes per table that reach ``recall``, or None if over ``max_probes``."""
    samples = [
        (
            _rescale_vectors([row.query]),
            index.probe(_rescale_vectors(row.neighbours), 1),
        )
        for row in ground_truth
    ]
    probes = 1
    while samples:
        probes = min(probes * 4, max_probes)
        hits = np.vstack(
            [(index.probe(query, probes) == keys).any(1) for query, keys in samples]
        )
        recall_curve = np.maximum.accumulate(hits, 1).mean(0)
        if recall_curve[-1] >= recall:
            cutoff_idx = int(np.argmax(recall_curve >= recall))
            logger.info(
                "%d probes reach a recall of %.3f",
                cutoff_idx + 1,
                recall_curve[cutoff_idx],
            )
            return cutoff_idx + 1
        if probes == max_probes:
            return None
    return probes


def _search(
    queries: DataFrame,
    vectors: DataFrame,
    index: HashTables,
    probes: int,
    k: int,
    tile_values: int,
) -> DataFrame:
    """Return each query's top ``k`` candidates from every tile it probes.

    Buckets are hash-partitioned into cells by key. A cell with too many vectors or queries is
    split into a grid of tiles, each pairing one subset of the vectors with one of the queries.
    """
    total_values = vectors.agg(F.sum(F.size("vector"))).first()[0] or 1
    n_cells = math.ceil(total_values * index.tables / (0.75 * tile_values))
    vector_cells = materialize_and_release_shuffles(
        _replicate_to_cells(vectors, index, 1, n_cells), "buckets"
    )
    query_cells = materialize_and_release_shuffles(
        _replicate_to_cells(queries, index, probes, n_cells), "probes"
    )

    def count_splits(df: DataFrame, output_col: str) -> DataFrame:
        cell_size = F.sum(F.size("vector") + F.size("keys"))
        return df.groupBy("cell").agg(F.ceil(cell_size / tile_values).alias(output_col))

    grids = materialize_and_release_shuffles(
        count_splits(vector_cells, "rows").join(
            count_splits(query_cells, "columns"), "cell"
        ),
        "tiles",
    )

    def group_by_tile(df: DataFrame, split_col: str, replicate_col: str):
        return (
            salted_join(df, grids, ["cell"], ["id"], "inner")
            .withColumn(split_col, F.pmod(F.xxhash64("cell", "id"), F.col(split_col)))
            .withColumn(
                replicate_col, F.expr(f"explode(sequence(0, {replicate_col} - 1))")
            )
            .groupBy("cell", "rows", "columns", "length")
        )

    def rerank(query_rows: pa.Table, rows: pa.Table) -> pa.Table:
        return _rerank(query_rows, rows, k)

    tiles = group_by_tile(query_cells, "columns", "rows").cogroup(
        group_by_tile(vector_cells, "rows", "columns")
    )
    return tiles.applyInArrow(rerank, "query_id long, vec_id long, score double")


def _replicate_to_cells(
    rows: DataFrame, index: HashTables, probes: int, n_cells: int
) -> DataFrame:
    """Replicate each vector to every ``cell`` it probes, with its bucket ``keys`` in that cell."""

    def replicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches_by_dimension(
            batches, max(_PROBE_BATCH_SIZE // (index.tables * probes), 1)
        ):
            keys = index.probe(_to_matrix(batch["vector"]), probes).reshape(
                len(batch), -1
            )
            row_indices = np.repeat(np.arange(len(batch)), keys.shape[1])
            keys = np.take_along_axis(
                keys, np.argsort(keys % n_cells, kind="stable"), 1
            ).ravel()
            cells = keys % n_cells
            run_starts, run_ends = find_run_bounds(row_indices, cells)
            replicas = batch.take(row_indices[run_starts]).append_column(
                "cell", pa.array(cells[run_starts])
            )
            yield replicas.append_column(
                "keys", to_list_array(keys, run_ends - run_starts)
            )

    rows = rows.withColumn("length", F.size("vector"))
    vector_type = rows.schema["vector"].dataType.simpleString()
    return rows.mapInArrow(
        replicate_batches,
        f"id long, vector {vector_type}, length int, cell long, keys array<long>",
    )


def _split_batches_by_dimension(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dimension in pc.unique(batch["length"]):
            group = batch.filter(pc.equal(batch["length"], dimension))
            for start in range(0, len(group), max_rows):
                yield group.slice(start, max_rows)


def _rerank(query_rows: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` rows by exact cosine among the tile's buckets it probes."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(query_rows) and len(rows):
        rows = rows.sort_by("id")
        ids = rows["id"].to_numpy()
        matrix = _to_matrix(rows["vector"])
        keys = pc.list_flatten(rows["keys"]).to_numpy()
        key_order = np.argsort(keys)
        keys = keys[key_order]
        row_indices = pc.list_parent_indices(rows["keys"]).to_numpy()[key_order]
        norms = _row_norms(matrix)
        queries = _to_matrix(query_rows["vector"])
        columns = (
            query_rows["id"].to_numpy(),
            queries,
            _row_norms(queries),
            query_rows["keys"].to_numpy(),
        )
        for query_id, query, query_norm, probe_keys in zip(*columns, strict=True):
            lo = np.searchsorted(keys, probe_keys)
            hi = np.searchsorted(keys, probe_keys, "right")
            candidates = np.flatnonzero(
                np.bincount(row_indices[concat_ranges(lo, hi - lo)])
            )
            candidates = candidates[ids[candidates] != query_id]
            # Unlike matmul, einsum sums every row in the same order, so equal vectors tie exactly.
            scores = np.einsum("ij,j->i", matrix[candidates], query) / (
                norms[candidates] * query_norm
            )
            run_starts, _ = find_run_bounds(ids[candidates])
            candidate_ids = ids[candidates[run_starts]]
            scores = np.maximum.reduceat(scores, run_starts)
            top_k = _top_k_indices(scores, k)
            results.append(
                (np.full(len(top_k), query_id), candidate_ids[top_k], scores[top_k])
            )
    columns = [np.concatenate(parts) for parts in zip(*results, strict=True)]
    return pa.table(columns, names=["query_id", "vec_id", "score"])


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by the lowest index."""
    threshold = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    candidates = np.flatnonzero(scores >= threshold)
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return _rescale_vectors(
        pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
    )


def _rescale_vectors(vectors: np.typing.ArrayLike) -> np.ndarray:
    """Cast to float64 and scale by a power of two, preserving cosines and avoiding overflow."""
    vectors = np.asarray(vectors, float)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])


def _row_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
