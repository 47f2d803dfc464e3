import hashlib
import math
import random
import re

import pytest

from feederlake.llm import jobs
from feederlake.llm.contamination import decontaminate
from tests.llm.support import (
    VOCABULARY,
    ascii_lower,
    assert_extras_pass_through,
    assert_no_python_udfs,
    make_documents,
    edge_case_rows,
    get_executed_plan,
    span_positions,
    random_text,
    sliding_windows,
)
from tests.support import assert_rows


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_exact_matches(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    """Return (doc_id, n_words, n_hit, item_ids) per document by brute-force n-gram lookup."""
    items_by_ngram: dict[tuple, set] = {}
    for item_id, text in items:
        for ngram in sliding_windows(tokenize(text), min(len(tokenize(text)), 10) or 1):
            items_by_ngram.setdefault(ngram, set()).add(item_id)
    widths, result = set(map(len, items_by_ngram)), []
    for doc_id, text in rows:
        words = tokenize(text)
        matches = [
            (start, w)
            for n in widths
            for start, w in enumerate(sliding_windows(words, n))
            if w in items_by_ngram
        ]
        hit_positions = {
            start + k for start, ngram in matches for k in range(len(ngram))
        }
        item_ids = sorted(
            {item for _, ngram in matches for item in items_by_ngram[ngram]} - {None}
        )
        result.append((doc_id, len(words), len(hit_positions), item_ids))
    return result


@pytest.mark.parametrize("max_broadcast", [0, 10_000])
def test_exact_ngram_overlap_matches_brute_force(spark, stored_plans, max_broadcast):
    small_vocab = VOCABULARY[:2]
    long_item = random_text("item", 25)
    items = [(n, random_text(("item", n), 11, small_vocab)) for n in range(5)]
    items += [
        (5, long_item),
        (6, long_item),
        (6, "Éa 7"),
        (7, "solo"),
        (8, random_text("seven", 7)),
    ]
    items += [(9, None), (10, "?!"), (None, "nameless item here"), (11, "ha " * 12)]
    texts = [random_text(n, 60, small_vocab) for n in range(40)]
    texts += [
        long_item.replace(" ", "_,\n"),
        " ".join(long_item.split()[3:12]),
        "SOLO",
        "ha " * 30,
    ]
    texts += [
        "x Éa-7",
        "x éa 7",
        f"x {random_text('seven', 7)}",
        "A nameless item here.",
        "ha " * 9,
    ]
    rows = [
        *enumerate(texts),
        (None, long_item),
        (70, long_item),
        (70, long_item),
        *edge_case_rows(),
    ]

    benchmark = spark.createDataFrame(items, "item_id long, text string")
    result_df = decontaminate(
        make_documents(spark, rows), benchmark, 10, 5, 1.0, True, max_broadcast
    )
    assert_no_python_udfs([*stored_plans, get_executed_plan(result_df)])
    results = result_df.collect()
    assert_extras_pass_through(results)
    assert all(row.contaminated == (row.n_hit > 0) for row in results)
    actual = [(row.doc_id, row.n_words, row.n_hit, row.item_ids) for row in results]
    assert_rows(actual, find_exact_matches(rows, items))


def test_partial_containment_matches_brute_force(spark):
    rng = random.Random(5)
    items = [(n, random_text(("item", n), 20 + 9 * n)) for n in range(4)]
    rows, expected = [], {}
    for doc_id in range(80):
        words = rng.choice(items)[1].split()[rng.choice([0, 0, 3, 9]) :]
        for i in rng.sample(range(len(words)), rng.randint(0, 4)):
            words[i] = "other"
        words = [
            *random_text(doc_id, doc_id % 3 * 30).split(),
            *words,
            *random_text(-doc_id, doc_id % 2 * 30).split(),
        ]
        rows.append((doc_id, " ".join(words)))
        expected[doc_id] = set()
        for _, item in items:
            item_shingles = set(sliding_windows(item.split(), 3))
            width = min(len(item.split()), len(words))
            for start, window in enumerate(sliding_windows(words, width)):
                if len(item_shingles & set(sliding_windows(window, 3))) >= math.ceil(
                    0.75 * len(item_shingles)
                ):
                    expected[doc_id] |= set(range(start, start + width))

    benchmark = spark.createDataFrame(items, "item_id long, text string")
    result_df = decontaminate(
        make_documents(spark, rows), benchmark, shingle_words=3, containment=0.75
    )
    assert 20 < sum(map(bool, expected.values())) < 70
    assert {
        row.doc_id: span_positions(row.hit_spans) for row in result_df.collect()
    } == expected


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = (
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    items = jobs.read_table(spark, sample_dir, "benchmark").collect()

    def hash_item_ids(item_ids: list[int]) -> str:
        return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()

    expected = [
        (doc_id, n_words, n_hit, len(item_ids), hash_item_ids(item_ids), n_hit > 0)
        for doc_id, n_words, n_hit, item_ids in find_exact_matches(rows, items)
    ]
    assert any(row[-1] for row in expected)
    assert_rows(jobs.benchmark_decontamination(spark, sample_dir), expected)
