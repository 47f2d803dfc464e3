"""Helpers for building and checking small test corpora. All text is synthetic."""

import itertools
import random
import re
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ka lo mi nu pe ra si to vu ze bé dü".split()
VOCABULARY = [
    "".join(parts)
    for n in (1, 2, 3)
    for parts in itertools.product(SYLLABLES, repeat=n)
]

# Names that collide with the operators' temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "doc line start end position words shingle block row turn size host _salt a.b".split()

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "lang": pa.string(),
    }
)


def random_text(
    seed: Hashable, n_words: int, vocabulary: Sequence[str] = VOCABULARY
) -> str:
    return " ".join(random.Random(repr(seed)).choices(vocabulary, k=n_words))


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return null, empty, blank and very long texts, null ids, and a duplicate row and id."""
    texts = [
        None,
        "",
        " \t\r\n\n ",
        "\n".join(random_text(("long", n), 300) for n in range(100)),
    ]
    duplicate_row = (first_id + 10, random_text("repeated", 70))
    duplicate_id_rows = [
        (doc_id, random_text((doc_id, n), 60))
        for doc_id in (None, first_id + 11)
        for n in (1, 2)
    ]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *duplicate_id_rows,
        (None, None),
    ]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source[, lang]]) rows and add CONFLICTING_COLUMNS."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    n_chars = F.length("text").cast("long").alias("n_chars")
    return (
        spark.createDataFrame(table).repartition(3).select("*", n_chars, *extra_columns)
    )


def assert_extras_pass_through(rows: Sequence) -> None:
    assert rows and all(
        row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS
    )


def assert_no_python_udfs(plans: Iterable[str]) -> None:
    assert not [
        node
        for plan in plans
        for node in re.findall(r"\w*(?:Python|Pandas|Arrow)\w*", plan)
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def sliding_windows(words: Sequence[str], width: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def span_positions(spans: Iterable) -> set[int]:
    return {position for span in spans for position in range(span.start, span.end)}


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
