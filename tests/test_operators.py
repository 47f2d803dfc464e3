"""Test each operator against a brute-force reference implementation on skewed data."""

import itertools
import random
import statistics
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from feederlake.operators.allocation import AMOUNT_TYPE, allocate_in_order
from feederlake.operators.components import connected_components
from feederlake.operators.conform import conform_to_schema, union_all
from feederlake.operators.expectations import (
    expect_or_drop,
    failed_rules,
    summarize_rule_failures,
)
from feederlake.operators.joins import (
    join_as_of,
    salted_join,
    salted_join_large,
    prune_to_keys,
    with_group_aggregates,
)
from feederlake.operators.keyed import (
    latest_per_key,
    build_date_filter,
    build_scd2_versions,
)
from feederlake.operators.ordered import (
    SLICE_COLUMN,
    exact_median,
    with_row_number,
    running_max,
    running_sum,
    assign_range_slices,
)
from feederlake.operators.similarity import find_similar_pairs
from feederlake.session import temporary_settings
from tests.support import NAN, assert_rows, day

pytestmark = pytest.mark.usefixtures("spread_out")

RULES = {"has_id": "id IS NOT NULL", "positive": "x > 0"}


def skewed_key(rng):
    return rng.choice(["hot"] * 6 + [None] * 3 + list("abcd"))


def group_by_key(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return groups


def test_conform_matches_by_name_and_pads_with_typed_nulls(spark):
    schema = {"id": "string", "a.b": "double", "day": "date"}
    first_df = spark.createDataFrame([(1.5, "x")], "`a.b` double, id string")
    second_df = spark.createDataFrame(
        [("y", "2"), ("y", "2"), ("z", "junk")], "code string, n string"
    )
    union_df = union_all(
        [
            conform_to_schema(first_df, schema),
            conform_to_schema(second_df, schema, {"id": "code", "a.b": "n"}),
        ]
    )
    assert dict(union_df.dtypes) == schema
    assert_rows(
        union_df,
        [("x", 1.5, None), ("y", 2.0, None), ("y", 2.0, None), ("z", None, None)],
    )


def test_latest_per_key_keeps_entire_row(spark):
    rows = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, None),
        ("a", 2, None, "x"),
        *[(None, 1, 1, "n")] * 2,
    ]
    df = spark.createDataFrame(rows, "key string, day int, line int, value string")
    assert_rows(latest_per_key(df, ["key"], ["day", "line"]), [rows[1], rows[3]])


def test_scd2_versions_treat_null_and_nan_as_values(spark):
    values = [None, None, NAN, NAN, 1.0, None]
    states_df = spark.createDataFrame(
        [("a", i, x) for i, x in enumerate(values)], "key string, day int, x double"
    )
    assert_rows(
        build_scd2_versions(states_df, ["key"], "day", ["x"]),
        [
            ("a", 1, None, 0, 2, False),
            ("a", 2, NAN, 2, 4, False),
            ("a", 3, 1.0, 4, 5, False),
            ("a", 4, None, 5, None, True),
        ],
    )


def test_date_filter_selects_dates_present_in_another_dataframe(spark):
    dates = [(day("2026-01-01"),), (day("2026-02-01"),), (None,)]
    df = spark.createDataFrame(dates, "day date")
    subset_df = spark.createDataFrame(dates[1:], "day date")
    assert_rows(df.filter(build_date_filter(subset_df, "day")), dates[1:])
    assert df.filter(build_date_filter(subset_df.limit(0), "day")).isEmpty()


def test_expectations_drop_invalid_rows_and_report_failed_rules(spark):
    df = spark.createDataFrame([("a", 1), ("b", None), (None, 0)], "id string, x int")
    observation = Observation()
    assert_rows(expect_or_drop(df, RULES, observation), [("a", 1)])
    assert observation.get == {"checked_rows": 3, "has_id": 1, "positive": 2}
    expected_failures = [("a", []), ("b", ["positive"]), (None, ["has_id", "positive"])]
    assert_rows(df.select("id", failed_rules(RULES)), expected_failures)
    assert_rows(
        summarize_rule_failures(df, RULES), [("has_id", 3, 1), ("positive", 3, 2)]
    )
    assert_rows(
        summarize_rule_failures(df.limit(0), RULES),
        [("has_id", 0, 0), ("positive", 0, 0)],
    )


def test_running_aggregates_carry_across_range_slices_of_hot_key(spark):
    rng = random.Random(1)
    rows = [
        (skewed_key(rng), i, rng.choice([None, *range(-5, 50)])) for i in range(600)
    ]
    df = spark.createDataFrame(rows, "key string, turn int, x int")
    sliced_df = assign_range_slices(df, ["key"], ["turn"])
    assert sliced_df.filter("key = 'hot'").select(SLICE_COLUMN).distinct().count() >= 3
    result_df = running_sum(sliced_df, ["key"], ["turn"], F.col("x"), "total")
    result_df = running_max(result_df, ["key"], ["turn"], F.col("x"), "greatest")
    expected = []
    for group in group_by_key(rows).values():
        for index, row in enumerate(group):
            values = [x for *_, x in group[: index + 1] if x is not None]
            expected.append(
                (*row, sum(values) if values else None, max(values, default=None))
            )
    assert_rows(result_df.drop(SLICE_COLUMN), expected)


def test_rows_are_numbered_without_gaps(spark):
    rng = random.Random(2)
    rows = [
        (skewed_key(rng), rng.choice([None, 1, 2, 2, 2]), name) for name in range(500)
    ]
    df = spark.createDataFrame(rows, "key string, size int, name int")
    expected = [
        (*row, rank)
        for group in group_by_key(rows).values()
        for rank, row in enumerate(sorted(group, key=lambda r: (-(r[1] or 0), r[2])), 1)
    ]
    assert_rows(
        with_row_number(df, ["key"], [F.desc_nulls_last("size"), "name"], "n"), expected
    )


def test_exact_median(spark):
    rng = random.Random(3)
    rows = [(skewed_key(rng), float(rng.randrange(200))) for _ in range(700)]
    rows += [
        ("one", 4.0),
        ("two", 1.0),
        ("two", 2.0),
        *[("tied", 3.0)] * 4,
        ("tied", 9.0),
    ]
    df = spark.createDataFrame(
        [*rows, ("one", None), ("none", None)], "key string, x double"
    )
    expected = [
        (k, statistics.median(x for _, x in group))
        for k, group in group_by_key(rows).items()
    ]
    assert_rows(exact_median(df, ["key"], "x", "median"), expected)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join(spark, how):
    rng = random.Random(4)
    rows = [(skewed_key(rng), rng.choice([None, *range(40)])) for _ in range(300)]
    fact_df = spark.createDataFrame(rows, "key string, n int")
    dimension_df = spark.createDataFrame(
        [("hot", 1), ("a", 2), (None, 3)], "key string, x int"
    )
    expected = fact_df.join(dimension_df, "key", how).collect()
    assert_rows(salted_join(fact_df, dimension_df, ["key"], ["n"], how), expected)


def largest_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed_rows():
    rng = random.Random(5)
    return [(rng.choice(["hot"] * 12 + [None, *"abc"]), n) for n in range(2000)]


def test_salted_join_large_spreads_hot_key_across_partitions(spark, skewed_rows):
    value_by_key = {"hot": 1, "a": 2, "unused": 3}
    fact_df = spark.createDataFrame(skewed_rows, "key string, id int")
    lookup_df = spark.createDataFrame(
        [*value_by_key.items(), (None, 4)], "key string, value int"
    )
    joined_df = salted_join_large(fact_df, lookup_df, ["key"], ["id"])
    assert_rows(joined_df, [(key, n, value_by_key.get(key)) for key, n in skewed_rows])
    assert largest_partition_share(joined_df) < 0.25


def test_group_aggregates_are_joined_to_each_row_without_partition_skew(
    spark, skewed_rows
):
    df = spark.createDataFrame([*skewed_rows, ("single", -1)], "key string, id int")
    result_df = with_group_aggregates(
        df, ["key"], ["id"], [F.max("id")], having=F.count("*") > 1
    )
    max_id_by_key = dict(skewed_rows)
    assert_rows(
        result_df, [(key, n, max_id_by_key[key]) for key, n in skewed_rows if key]
    )
    assert largest_partition_share(result_df) < 0.25


def test_row_numbering_spreads_hot_key_slices_across_partitions(spark, skewed_rows):
    df = spark.createDataFrame(skewed_rows, "key string, id int")
    numbered_df = with_row_number(df, ["key"], ["id"], "rank").filter("rank > 0")
    assert largest_partition_share(numbered_df) < 0.2


def test_table_is_pruned_only_when_batch_is_within_limit(spark):
    keys = [("a", 1), ("a", 2), (None, 1), ("b", None)]
    table_df = spark.createDataFrame(keys, "name string, n int")
    batch_df = spark.createDataFrame([("a", 1), (None, 1), ("c", 1)], table_df.schema)
    assert_rows(
        prune_to_keys(table_df, batch_df, table_df.columns, limit=3),
        [("a", 1), (None, 1)],
    )
    assert_rows(prune_to_keys(table_df, batch_df, table_df.columns, limit=2), keys)


def test_as_of_join_selects_highest_ranked_record_known_at_event_time(spark):
    rng = random.Random(5)
    events = [
        (skewed_key(rng), rng.choice([None, *range(30)]), n % 250) for n in range(300)
    ]
    records = [
        (skewed_key(rng), rng.randrange(5, 30), rng.randrange(999)) for _ in range(200)
    ]
    joined_df = join_as_of(
        spark.createDataFrame(events * 2, "key string, asked int, n int"),
        spark.createDataFrame(records * 2, "key string, known int, rank int"),
        ["key"],
        "asked",
        "known",
        ["rank"],
    )

    def max_rank_as_of(key, event_time):
        if key is None or event_time is None:
            return None
        return max(
            (
                r
                for k, record_time, r in records
                if k == key and record_time <= event_time
            ),
            default=None,
        )

    expected = [
        (key, event_time, n, max_rank_as_of(key, event_time))
        for key, event_time, n in events * 2
    ]
    assert_rows(joined_df.select("key", "asked", "n", "record.rank"), expected)


def brute_force_components(edges):
    components = {}
    for src, dst in edges:
        if None not in (src, dst) and src != dst:
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    return [(node, min(component)) for node, component in components.items()]


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_connected_components_on_path_star_and_random_graphs(spark, adaptive):
    rng = random.Random(6)
    shuffled_nodes = rng.sample([f"s{n}" for n in range(400)], 400)
    edges = [
        *itertools.pairwise(f"c{n:04d}" for n in range(400)),
        *itertools.pairwise(shuffled_nodes),
        *((f"leaf{n}", "zhub") for n in range(300)),
        *((f"r{rng.randrange(200)}", f"r{rng.randrange(200)}") for _ in range(130)),
        *[("\U0001f600", "￮"), ("alone", "alone"), ("half", None)] * 2,
    ]
    edges_df = spark.createDataFrame(edges, "one string, other string")
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    with temporary_settings(
        spark, {**small_batch_conf, "spark.sql.adaptive.enabled": adaptive}
    ):
        components_df = connected_components(
            edges_df, "one", "other", links_in_memory=50
        )
    assert_rows(components_df, brute_force_components(edges))


def test_connected_components_on_empty_graph(spark):
    edges_df = spark.createDataFrame([], "one bigint, other bigint")
    assert connected_components(edges_df, "one", "other").isEmpty()


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def add_typos(rng, text, num_edits):
    for _ in range(num_edits):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index]
            + rng.choice(["", "a", "b", "c"])
            + text[index + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize(("max_edits", "bucket_limit"), [(2, 3), (1, 3), (2, 1000)])
def test_similar_pairs_match_brute_force_regardless_of_bucket_splits(
    spark, max_edits, bucket_limit
):
    rng = random.Random(7)
    base_texts = ["".join(rng.choices("abc", k=rng.randrange(14))) for _ in range(25)]
    texts = {
        (n % 2, add_typos(rng, base, rng.randrange(4)))
        for n in range(8)
        for base in base_texts
    }
    texts |= {
        (2, f"{number}mainstreetoldtown") for number in rng.sample(range(1, 3000), 90)
    }
    texts |= {(None, "a" * length) for length in range(9)}
    rows = [(block, n, text) for n, (block, text) in enumerate(sorted(texts, key=repr))]
    df = spark.createDataFrame(rows, "block int, n int, text string")
    pairs = find_similar_pairs(
        df, ["block"], "n", "text", max_edits, bucket_limit
    ).collect()
    expected = [
        (left[1], right[1])
        for left, right in itertools.combinations(rows, 2)
        if left[0] == right[0] and edit_distance(left[2], right[2]) <= max_edits
    ]
    assert_rows(map(sorted, pairs), expected)


@pytest.mark.parametrize("short_queue", [0, 40, 1000])
def test_allocation_matches_sequential_greedy_allocation(spark, short_queue):
    rng = random.Random(8)
    sizes = [0, 1, 2, 3, 10, 25, 120, 700, 4000]
    requests = [
        (skewed_key(rng), n, Decimal(rng.choice(sizes)) / 1000) for n in range(400)
    ]
    # Each large request just exceeds the remaining budget, the worst case for granting by prefix.
    requests += [("near", n, Decimal(100 - n // 2 if n % 2 else 1)) for n in range(120)]
    budgets = {
        "hot": Decimal("9.5"),
        "a": Decimal(0),
        "b": Decimal(999),
        "near": Decimal(100),
    }
    allocated_df = allocate_in_order(
        spark.createDataFrame(requests, f"key string, n int, amount {AMOUNT_TYPE}"),
        spark.createDataFrame(
            list(budgets.items()), f"key string, budget {AMOUNT_TYPE}"
        ),
        ["key"],
        ["n"],
        short_queue,
    )
    expected = []
    for key, remaining in budgets.items():
        for rank, request in enumerate(group_by_key(requests)[key], 1):
            granted = request[2] <= remaining
            remaining -= request[2] * granted
            expected.append((*request, rank, granted, remaining))
    assert_rows(
        [
            (*row[:2], float(row[2]), *row[3:5], float(row[5]))
            for row in allocated_df.collect()
        ],
        [(*row[:2], float(row[2]), *row[3:5], float(row[5])) for row in expected],
    )
