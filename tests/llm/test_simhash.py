import random
from itertools import combinations

import pytest
import xxhash

from feederlake.llm import jobs, simhash
from tests.llm.support import (
    ascii_lower,
    assert_extras_pass_through,
    make_documents,
    connected_components,
    edge_case_rows,
    random_text,
    sliding_windows,
    split_words,
)
from tests.support import assert_rows


def fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = sliding_windows(words, 3) or [words] * bool(words)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(
    fingerprints: set[tuple[int, int]], max_distance: int = 3
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    ]
    return connected_components(dict(fingerprints), edges)


def test_near_duplicate_groups_match_brute_force(spark, spread_out):
    base = random_text("base", 900)
    texts = [
        base,
        base.upper(),
        base + " ka",
        "ka " + base,
        "One",
        "ONE two",
        "one\vtwo",
        "É",
        "é",
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    fingerprints = {(doc_id, fingerprint(text)) for doc_id, text in rows}
    expected = brute_force_components(
        {pair for pair in fingerprints if pair[0] is not None}
    )
    assert (
        expected[2] == 0
        and expected[6] == 5
        and expected[8] == 8
        and expected[9002] == 9000
    )

    actual = simhash.find_near_duplicate_groups(make_documents(spark, rows)).collect()
    assert_rows(
        [(doc_id, bits % 2**64, component) for doc_id, bits, component in actual],
        [(doc_id, bits, expected.get(doc_id)) for doc_id, bits in fingerprints],
    )


@pytest.mark.parametrize("max_distance, cell_size", [(3, 32), (2, 1024)])
def test_edges_preserve_components_in_skewed_cells(spark, max_distance, cell_size):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), 5)) for _ in range(500)
    )
    fingerprints = set(
        enumerate({(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks})
    )
    fingerprints_df = spark.createDataFrame(fingerprints, "node long, fingerprint long")

    edges = simhash.find_near_duplicate_edges(
        fingerprints_df, max_distance, cell_size=cell_size
    ).collect()
    expected = brute_force_components(fingerprints, max_distance)
    assert 10 < len(set(expected.values())) < len(fingerprints) - 50
    assert connected_components(dict(fingerprints), edges) == expected


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        *((n, random_text("copy", 80)) for n in range(5, 300)),
        (1, random_text("own", 80)),
        *edge_case_rows(),
    ]
    deduplicated = simhash.drop_near_duplicates(make_documents(spark, rows)).collect()
    assert_extras_pass_through(deduplicated)
    assert_rows(
        [[row.doc_id] for row in deduplicated],
        zip([1, 5, 9000, 9003, 9010, 9011, None, None, None]),
    )


def test_job_matches_brute_force_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = jobs.read_table(spark, data_dir, "documents").collect()
    fingerprints = {(row.doc_id, fingerprint(row.text)) for row in rows}
    components = brute_force_components(fingerprints)
    expected = [
        (doc_id, f"{bits:016x}", components[doc_id]) for doc_id, bits in fingerprints
    ]
    assert_rows(jobs.simhash_near_dedup(spark, data_dir), expected)
