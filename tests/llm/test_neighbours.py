import math

import numpy as np
import pytest

from feederlake.llm import jobs, neighbours
from feederlake.llm.neighbours import HashTables, find_nearest_neighbours
from tests.support import assert_rows

SCHEMA = "vec_id long, embedding array<double>"


def test_probes_are_distinct_and_ordered_by_hit_rate():
    rng = np.random.default_rng(1)
    index = HashTables(tables=4, projections=6)
    queries = rng.normal(size=(500, 16))
    probes = index.probe(queries, 64)
    assert (index.probe(queries, 8) == probes[..., :8]).all()
    assert all(len(set(keys)) == 64 for keys in probes[:, 0])
    neighbour_buckets = index.probe(queries + 0.7 * rng.normal(size=queries.shape), 1)
    hit_rates = (probes == neighbour_buckets).mean((0, 1))
    group_rates = [group.mean() for group in np.split(hit_rates, [1, 4, 16])]
    assert group_rates == sorted(group_rates, reverse=True)


def test_meets_recall_with_unsampled_queries_and_skewed_bucket(spark):
    matrix = np.random.default_rng(2).normal(size=(3000, 24))
    matrix[2000:] = matrix[0]
    vectors = spark.createDataFrame(enumerate(matrix.tolist()), SCHEMA)
    queries = vectors.filter("vec_id < 300 OR vec_id = 2500")
    result_df = find_nearest_neighbours(
        queries, vectors, bucket_rows=32, sample_queries=60, tile_values=2**15
    )

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    similarities = (unit_vectors @ unit_vectors.T).round(12) - 9 * np.eye(
        len(unit_vectors)
    )
    neighbours_by_query: dict[int, list[int]] = {}
    for query, rank, neighbour, score in sorted(result_df.collect()):
        neighbours_by_query.setdefault(query, []).append(neighbour)
        assert rank == len(neighbours_by_query[query]) and score == pytest.approx(
            similarities[query, neighbour]
        )
    assert len(neighbours_by_query) == 301 and {
        len(ids) for ids in neighbours_by_query.values()
    } == {5}
    assert neighbours_by_query[2500] == [0, 2000, 2001, 2002, 2003]
    ground_truth = np.argsort(-similarities, kind="stable")[:, :5]
    assert (
        np.mean(
            [
                np.isin(ground_truth[query], ids).mean()
                for query, ids in neighbours_by_query.items()
            ]
        )
        >= 0.9
    )


@pytest.mark.parametrize("recall, max_probes", [(0.1, 4), (1.0, 1)])
def test_handles_edge_case_vectors_and_fewer_than_k_candidates(
    spark, recall, max_probes
):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [3e200, 4e200]),
        (2, [3e200, 4e200]),
        (3, [-1e-300, 0.0]),
    ]
    valid_rows += [
        (4, [2.0, 0.0]),
        (5, [0.5, 0.0]),
        (5, [0.0, 1.0]),
        (6, [1.0, 0.0, 0.0]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_embeddings, 10), (None, [1.0, 0.0])]
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "0 AS id", "0 AS cell", "0 AS rank"
    )
    queries = vectors.filter("(vec_id BETWEEN 2 AND 5) IS NOT TRUE")
    result_df = find_nearest_neighbours(
        queries, vectors, recall=recall, tables=1, max_probes=max_probes
    )
    assert_rows(
        result_df, [(1, 1, 4, 1.0), (1, 2, 5, 1.0), (1, 3, 2, 0.6), (1, 4, 3, -1.0)]
    )


def test_job_meets_target_recall_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = jobs.read_table(spark, data_dir, "embeddings").collect()
    ids = np.array([row.vec_id for row in rows])
    matrix = np.array([row.embedding for row in rows])
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    query_indices = np.flatnonzero(ids % 50 == 0)
    ground_truth = {
        (ids[i], vec_id)
        for i in query_indices
        for vec_id in ids[np.argsort(-unit_vectors @ unit_vectors[i])[1:6]]
    }
    results = (
        jobs.approximate_neighbours(spark, data_dir)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(results) == len(ground_truth)
    assert len(ground_truth.intersection(results)) >= 0.9 * len(ground_truth)


def test_low_probe_limit_uses_larger_buckets_instead_of_full_scan(spark, monkeypatch):
    search_calls = []
    original_search = neighbours._search

    def search_spy(queries, vectors, index, *args):
        search_calls.append((queries.count(), index.projections > 0))
        return original_search(queries, vectors, index, *args)

    monkeypatch.setattr(neighbours, "_search", search_spy)
    matrix = np.random.default_rng(3).normal(size=(600, 24))
    vectors = spark.createDataFrame(enumerate(matrix.tolist()), SCHEMA)
    results = find_nearest_neighbours(
        vectors, vectors, sample_queries=60, max_probes=1
    ).collect()
    assert search_calls == [(60, False), (600, True)]
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    ground_truth = np.argsort(-unit_vectors @ unit_vectors.T)[:, 1:6]
    assert (
        sum(row.vec_id in ground_truth[row.query_id] for row in results)
        >= 0.9 * ground_truth.size
    )
