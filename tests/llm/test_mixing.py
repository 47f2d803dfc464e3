import math
from collections import Counter

import numpy as np
import pytest

from feederlake.llm import jobs, mixing
from tests.llm.support import make_documents, edge_case_rows, random_text, split_words
from tests.support import assert_rows


def test_hypergeometric_samples_match_exact_distribution():
    rng = np.random.default_rng(0)
    counts = np.array([5, 3, 0, 2])
    frequencies = Counter(
        tuple(mixing.sample_multivariate_hypergeometric(rng, counts, 4))
        for _ in range(10_000)
    )
    for sample, frequency in frequencies.items():
        probability = math.prod(map(math.comb, counts, sample)) / math.comb(10, 4)
        assert sum(sample) == 4 and frequency / 10_000 == pytest.approx(
            probability, abs=0.015
        )
    large_sample = mixing.sample_multivariate_hypergeometric(
        rng, np.array([3 * 10**12, 10**12]), 10**12
    )
    assert large_sample.sum() == 10**12 and large_sample[1] == pytest.approx(
        2.5e11, rel=1e-4
    )


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_keyed_permutations_are_bijective(size):
    indices = np.arange(size)
    permuted = mixing.permute_indices(
        indices, np.full(size, size), np.full(size, 9, np.uint64)
    )
    assert sorted(permuted) == list(indices)
    assert (permuted == indices).sum() < 8


def test_redistributes_excess_budget_from_capped_sources(spark):
    word_counts = {"a": 10, "B": 100, "b": 0, "é": 60, None: 230}
    rows = [
        (n, "w " * size, source) for n, (source, size) in enumerate(word_counts.items())
    ]
    # Sources B, a, b, é, null get weights 3, 1, 2, 3, 1, and the total budget is 600 words.
    assert_rows(
        jobs.compute_mixture_targets(
            mixing.compute_document_sizes(make_documents(spark, rows))
        ),
        [
            ("B", 100, 200.0),
            ("a", 10, 20.0),
            ("b", 0, 0.0),
            ("é", 60, 120.0),
            (None, 230, 260.0),
        ],
    )


def test_shards_meet_exact_quotas_with_disjoint_blocks(spark):
    rows = [
        (n, f" {random_text(n, n % 50)}\n", "abcd"[n % 7 % 4]) for n in range(300)
    ] + edge_case_rows()
    docs = make_documents(spark, rows)
    sizes = mixing.compute_document_sizes(docs)
    weights = spark.createDataFrame(
        [("a", 5), ("b", 1), ("c", 3), (None, 1)], "source string, weight int"
    )
    targets = mixing.compute_source_targets(sizes, weights, 0.27, 2)
    plan = mixing.plan_mixture(sizes, targets, block_words=16, shard_blocks=8)
    chunks = plan.collect()

    assembled = mixing.assemble_mixture(docs, plan).collect()
    assert len(assembled) == len(chunks) == len({(c.shard, c.position) for c in chunks})
    sampled_words = Counter()
    for chunk in assembled:
        word_slice = slice(chunk.first_word, chunk.first_word + chunk.n_words)
        assert split_words(chunk.text) in [
            split_words(r[1])[word_slice] for r in rows if r[0] == chunk.doc_id
        ]
        sampled_words[chunk.source] += chunk.n_words
    targets_by_source = {row.source: row for row in targets.collect()}
    assert sampled_words == {
        source: int(row.target)
        for source, row in targets_by_source.items()
        if source != "d"
    }
    assert targets_by_source["a"].target == 2 * targets_by_source["a"].source_size

    sample_counts = Counter(
        (c.doc, word) for c in chunks for word in range(c.start, c.end)
    )
    for doc, source, size in sizes.collect():
        epochs = (
            targets_by_source[source].target / targets_by_source[source].source_size
        )
        assert {sample_counts[doc, word] for word in range(size)} <= {
            math.floor(epochs),
            math.ceil(epochs),
        }
    blocks_per_shard = Counter(
        shard for shard, _ in {(c.shard, c.position // 16) for c in chunks}
    )
    assert len(blocks_per_shard) > 64 and set(blocks_per_shard.values()) <= {7, 8}
    first_half = [
        c for c in assembled if c.source == "a" and c.shard < len(blocks_per_shard) / 2
    ]
    assert sum(c.n_words for c in first_half) == pytest.approx(
        sampled_words["a"] / 2, rel=0.2
    )

    repartitioned_plan = mixing.plan_mixture(
        sizes.repartition(5), targets, block_words=16, shard_blocks=8
    )
    assert_rows(repartitioned_plan, chunks)


def test_job_covers_every_document_and_meets_targets(spark, sample_dir):
    rows = jobs.source_mixing(spark, sample_dir).collect()
    docs = jobs.read_table(spark, sample_dir, "documents").collect()
    assert_rows(
        [row[:2] for row in rows],
        [(doc.doc_id, len(split_words(doc.text))) for doc in docs],
    )
    assert all(0 <= row.taken <= 2 * row.size for row in rows)
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    for source, target in targets.items():
        assert sum(row.taken for row in rows if row.source == source) == int(target)
