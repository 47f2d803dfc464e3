import math
from collections import Counter

import pytest

from feederlake.llm.backoff import PUNCTUATION, score_documents
from tests.llm.support import (
    VOCABULARY,
    make_documents,
    edge_case_rows,
    random_text,
    sliding_windows,
    split_words,
)
from tests.support import assert_rows


def brute_force_scores(rows: list[tuple], order: int) -> list[tuple]:
    tokenized = [
        [word.lower().strip(PUNCTUATION) for word in split_words(text)]
        for _, text in rows
    ]
    ngram_counts = [
        Counter(g for n in range(order) for g in sliding_windows(words, n + 1))
        for words in tokenized
    ]
    corpus_counts = Counter()
    n_words = sum(map(len, tokenized))
    expected = []
    for doc_counts in ngram_counts:
        corpus_counts.update(doc_counts)
    for (doc_id, _), words, doc_counts in zip(
        rows, tokenized, ngram_counts, strict=True
    ):
        score, matches = 0.0, [0] * (order + 1)
        for end in range(1, len(words) + 1):
            ngram = tuple(words[max(end - order, 0) : end])
            backoff_factor = 1.0
            while ngram and corpus_counts[ngram] == doc_counts[ngram]:
                ngram = ngram[1:]
                backoff_factor = backoff_factor * 0.4
            count = corpus_counts[ngram] - doc_counts[ngram] or 1
            context_count = (
                corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]]
                or n_words - len(words)
                or 1
            )
            score += math.log10(backoff_factor * count / context_count)
            matches[len(ngram)] += 1
        perplexity = 10 ** (-score / len(words)) if words else None
        expected.append((doc_id, len(words), score, matches, perplexity))
    return expected


@pytest.mark.parametrize("order, block_bytes", [(1, 2**20), (3, 4000), (4, 30_000)])
def test_scores_match_brute_force_for_any_block_size(spark, order, block_bytes):
    rows = [(n, random_text(n, n % 90, VOCABULARY[: 4 + n % 40])) for n in range(150)]
    rows += [(200, 'KA, Lo. "MI" ...'), (201, "DÜ BÉ"), *edge_case_rows()]
    scores = score_documents(
        make_documents(spark, rows), order, block_bytes=block_bytes
    )
    assert_rows(scores, brute_force_scores(rows, order))


def test_ngram_counts_come_only_from_reference_corpus(spark):
    corpus = [(n, random_text(n, 60, VOCABULARY[:20])) for n in range(30)]
    rows = [
        *((n, random_text(-n, 40, VOCABULARY[:25])) for n in range(10)),
        corpus[0],
        corpus[0],
    ]
    scores = score_documents(
        make_documents(spark, rows), 3, 0.4, 2000, corpus=make_documents(spark, corpus)
    )
    assert_rows(scores, [brute_force_scores([row, *corpus], 3)[0] for row in rows])


def test_score_matches_hand_computed_example(spark):
    docs = make_documents(spark, [(1, "a b c d x"), (2, "a b c"), (3, "c d a b")])
    (result,) = score_documents(docs).filter("doc_id = 1").collect()
    # P(a) = 2/7, P(b | a) = 2/2, P(c | a b) = 1/2, P(d | c) = 1/2; x occurs in no other document.
    expected = 2 / 7 * 1 * (1 / 2) * (0.4 * 1 / 2) * (0.4**3 / 7)
    assert result.log10_score == pytest.approx(math.log10(expected))
    assert result.matches == [1, 1, 2, 1]
