import random
from collections import Counter
from itertools import combinations

import pytest

from feederlake.llm import paragraphs
from feederlake.llm.documents import select_keyed_texts
from feederlake.llm.paragraphs import find_duplicate_paragraphs, tune_bands
from feederlake.llm.passages import find_duplicate_passages
from feederlake.llm.substrings import remove_repeated_substrings
from tests.llm.support import (
    assert_extras_pass_through,
    make_documents,
    connected_components,
    edge_case_rows,
    random_text,
    sliding_windows,
    split_words,
)
from tests.support import assert_rows


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = rng.choice(["", f"edit{rng.random()}"])
    return " ".join(words)


def test_tune_bands_maximizes_rows_per_band_at_target_recall():
    assert tune_bands(0.8, 0.995, 64) == (11, 4)
    assert tune_bands(0.8, 0.995, 70) == (14, 5)
    with pytest.raises(ValueError):
        tune_bands(0.1, 0.999, 8)


@pytest.mark.parametrize("tile_size", [4, 256])
def test_paragraph_components_match_brute_force(spark, tile_size):
    rng = random.Random(3)
    texts = [random_text(n, 110) for n in range(4)] + [random_text("short", 29)] * 2
    for _ in range(120):
        texts.append(apply_random_edits(rng.choice(texts), rng.randint(0, 3), rng))
    texts += [
        f"{random_text(n, 15)} {random_text('passage', 60)}" for n in range(100, 130)
    ]
    rng.shuffle(texts)
    long_paragraphs = {
        n: text.split() for n, text in enumerate(texts) if len(text.split()) >= 30
    }
    shingle_sets = {
        n: set(sliding_windows(words, 5)) for n, words in long_paragraphs.items()
    }
    pairs = combinations(shingle_sets.items(), 2)
    components = connected_components(
        shingle_sets,
        [(a, b) for (a, x), (b, y) in pairs if 5 * len(x & y) >= 4 * len(x | y)],
    )

    docs_df = make_documents(
        spark, [(n, f"two words\n{text}") for n, text in enumerate(texts)]
    )
    spans_df = find_duplicate_paragraphs(
        select_keyed_texts(docs_df), 30, recall=0.999999, tile_size=tile_size
    )
    expected = [
        (n, 2, 2 + len(long_paragraphs[n]), components[n])
        for n in shingle_sets
        if components[n] < n
    ]
    assert 30 < len(expected) < 110
    assert_rows(spans_df.select("doc.id", "start", "end", "first_seen_in"), expected)


def test_skewed_buckets_of_large_cluster_are_resolved_via_original_paragraph(
    spark, monkeypatch
):
    words = random_text("original", 100).split()
    rng = random.Random(7)
    texts = []
    for n in range(1500):
        edit_positions = {rng.randrange(5, 45), rng.randrange(55, 95)}
        texts.append(
            " ".join(
                f"own{n}" if pos in edit_positions else w for pos, w in enumerate(words)
            )
        )

    unresolved_counts = []
    original_compare = paragraphs._compare_the_rest

    def compare_spy(bucketed_df, *args):
        unresolved_counts.extend(
            row[1]
            for row in bucketed_df.filter("NOT settled")
            .groupBy("bucket")
            .count()
            .collect()
        )
        return original_compare(bucketed_df, *args)

    monkeypatch.setattr(paragraphs, "_compare_the_rest", compare_spy)
    docs_df = make_documents(spark, enumerate([*texts, " ".join(words)]))
    spans_df = find_duplicate_paragraphs(
        select_keyed_texts(docs_df), 30, recall=0.999999
    )
    assert_rows(
        spans_df.select("doc.id", "first_seen_in"), [(n, 0) for n in range(1, 1501)]
    )
    assert max(unresolved_counts) <= 256


def test_duplicate_passages_cover_exactly_the_previously_seen_windows(spark):
    rng = random.Random(4)
    source_words = (random_text("source", 300) + " la" * 70).split()
    texts = []
    for n in range(60):
        start = rng.randrange(320)
        passage = source_words[start : start + rng.choice([49, 50, 51, 80, 200])]
        texts.append(
            " ".join(
                [random_text(n, n % 7), "\n".join(passage), random_text(-n, n % 5)]
            )
        )
    seen, expected = set(), set()
    for n, text in enumerate(texts):
        for pos, window in enumerate(sliding_windows(split_words(text), 50)):
            expected |= {(n, pos + k) for k in range(50) if window in seen}
            seen.add(window)

    spans = find_duplicate_passages(
        select_keyed_texts(make_documents(spark, enumerate(texts))), 50
    ).collect()
    assert {
        (span.doc.id, pos) for span in spans for pos in range(span.start, span.end)
    } == expected


def test_removes_later_duplicates_and_preserves_other_text(spark):
    paragraph = random_text("paragraph", 45)
    passage = random_text("passage", 51)
    before = random_text("before", 40)
    after = random_text("after", 40)
    original = (1, f"{paragraph}\n\n{random_text(1, 50)} {passage}")
    rows = [
        original,
        (2, original[1]),
        (3, f" title\n{paragraph.upper()} indeed\nend\n"),
        (4, f"{before} {passage}  {after}"),
    ]
    actual = remove_repeated_substrings(
        make_documents(spark, [*rows, *edge_case_rows()])
    ).collect()
    assert_extras_pass_through(actual)
    expected = [original, (2, ""), (3, "title\nend"), (4, f"{before}\n{after}")]
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        [*expected, *edge_case_rows()]
    )
    spans = {row.doc_id: row.removed_spans for row in actual if row.removed_words}
    assert spans == {2: [(0, 146, 1)], 3: [(1, 47, 1)], 4: [(40, 91, 1)]}


def test_deduplicates_short_paragraphs(spark):
    lines = [random_text(("line", n), n) for n in (1, 4, 5, 12, 29)]
    wrapped_lines = [random_text(("wrapped", n), 14) for n in range(3)]
    originals = {
        1: "\n".join(lines),
        2: "\n".join(wrapped_lines),
        3: f"{lines[1]} more",
    }
    duplicates = {
        4: originals[1],
        5: "\n".join(f"{line} too" for line in wrapped_lines),
        6: lines[0],
    }
    actual = remove_repeated_substrings(
        make_documents(spark, (originals | duplicates).items())
    ).collect()
    assert {row.doc_id: row.text for row in actual} == originals | dict.fromkeys(
        duplicates, ""
    )


def test_keeps_only_first_occurrence_within_a_document(spark):
    paragraph = random_text("paragraph", 35)
    passage = random_text("passage", 55)
    repetitive_doc = (1, f"{paragraph}\none\n{paragraph}\ntwo\n{paragraph} indeed")
    rows = [
        repetitive_doc,
        repetitive_doc,
        (2, f"start {passage} middle {passage} end"),
    ]
    actual = remove_repeated_substrings(make_documents(spark, rows)).collect()
    assert sorted((row.doc_id, row.text, row.removed_spans) for row in actual) == [
        *[(1, f"{paragraph}\none\ntwo", [(36, 71, 1), (72, 108, 1)])] * 2,
        (2, f"start {passage} middle\nend", [(57, 112, 2)]),
    ]
