import os
import random
from collections import Counter

import pytest

from feederlake.llm.lines import remove_repeated_lines
from feederlake.llm.suffixes import build_suffix_array
from tests.llm.support import (
    assert_extras_pass_through,
    assert_no_python_udfs,
    make_documents,
    edge_case_rows,
    get_executed_plan,
    span_positions,
    random_text,
)


def test_suffix_array_is_sorted_with_exact_lcp(spark, spread_out):
    rng = random.Random(2)
    base = rng.choices("ab", k=40)
    sequences = [
        base,
        base,
        base[:16],
        base[:4],
        [*base[:33], "c", *base],
        ["a"] * 70,
        ["b"],
    ]
    sequences += [rng.choices("abc", k=rng.randint(1, 20)) for _ in range(20)]
    rows, suffixes = [], []
    for sequence in sequences:
        end = len(rows) + len(sequence)
        rows += [
            (i, end, len(sequence), symbol)
            for i, symbol in enumerate(sequence, len(rows))
        ]
        suffixes += ["".join(sequence[i:]) for i in range(len(sequence))]

    symbols = spark.createDataFrame(
        rows, "position long, end long, length long, symbol string"
    )
    results = sorted(
        build_suffix_array(symbols).select("order", "position", "lcp").collect()
    )
    sorted_suffixes = sorted(suffixes)
    assert [suffixes[row.position] for row in results] == sorted_suffixes
    expected_lcp = [
        len(os.path.commonprefix(pair))
        for pair in zip(["", *sorted_suffixes], sorted_suffixes)
    ]
    assert [row.lcp for row in results] == expected_lcp


@pytest.mark.parametrize("min_lines", [1, 3])
def test_removed_lines_match_brute_force(spark, spread_out, min_lines):
    rng = random.Random(min_lines)
    common_lines = [
        "}",
        "a",
        "b",
        "c",
        random_text("long", 20),
        random_text("longer", 30),
    ]
    corpus = [
        [
            rng.choice([*common_lines, f"own {doc} {n}"])
            for n in range(rng.randint(1, 14))
        ]
        for doc in range(60)
    ]
    seen, expected = set(), {}
    for doc, lines in enumerate(corpus):
        expected[doc] = set()
        for i, line in enumerate(lines):
            for width in {min_lines, 1 if len(line) >= 50 else min_lines}:
                window = tuple(lines[i : i + width])
                if len(window) == width:
                    expected[doc] |= (
                        set(range(i, i + width)) if window in seen else set()
                    )
                    seen.add(window)

    docs = make_documents(spark, enumerate(map("\n".join, corpus)))
    results = remove_repeated_lines(docs, min_lines).collect()
    assert {row.doc_id: span_positions(row.removed_runs) for row in results} == expected
    for row in results:
        removed_positions = expected[row.doc_id]
        remaining_lines = [
            line
            for i, line in enumerate(corpus[row.doc_id])
            if i not in removed_positions
        ]
        assert (row.text, row.removed_lines) == (
            "\n".join(remaining_lines),
            len(removed_positions),
        )


def test_deduplicates_short_lines_between_unique_lines(spark):
    rows = [(n, f"head {n}\nShare this\nbody {n}\n-\nfoot {n}\n-") for n in range(3)]
    results = remove_repeated_lines(make_documents(spark, rows)).collect()
    assert {row.doc_id: row.text for row in results} == {
        0: "head 0\nShare this\nbody 0\n-\nfoot 0",
        1: "head 1\nbody 1\nfoot 1",
        2: "head 2\nbody 2\nfoot 2",
    }


@pytest.mark.parametrize(
    "options, second_text, second_runs",
    [
        ({}, "\nbody two", [(1, 3, 1), (4, 5, 1)]),
        ({"min_lines": 2}, "\nbody two\n}\n", [(1, 3, 1)]),
    ],
)
def test_handles_blank_lines_whitespace_and_edge_cases(
    spark, stored_plans, options, second_text, second_runs
):
    rows = [
        (1, "head\nmenu\n\nbody one\n}"),
        (2, "\n  head\r\n\n \nmenu\nbody two\n}\n"),
        (3, "head\nmenu\n\nbody one\n}"),
        (4, "x\nx\nx\nx"),
    ]
    docs = make_documents(spark, [*rows, *edge_case_rows()]).selectExpr(
        "*", "1 AS removed_runs"
    )
    result_df = remove_repeated_lines(docs, **options)
    assert_no_python_udfs([*stored_plans, get_executed_plan(result_df)])
    results = result_df.collect()
    assert_extras_pass_through(results)
    expected = [rows[0], (2, second_text), (3, ""), (4, "x")]
    assert Counter((row.doc_id, row.text) for row in results) == Counter(
        [*expected, *edge_case_rows()]
    )
    removed_runs = {
        row.doc_id: row.removed_runs for row in results if row.removed_lines
    }
    assert removed_runs == {2: second_runs, 3: [(0, 4, 1)], 4: [(1, 4, 4)]}
