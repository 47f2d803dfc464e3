"""Helpers for building small input tables and comparing results."""

import datetime
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from feederlake.sources.datasets import DATASETS, feed_schema
from feederlake.sources.feeds import BUILT_IN_FEEDS
from feederlake.storage.tables import Table

NAN = math.nan
INF = math.inf

TABLES = {
    **DATASETS,
    **{
        feed.table_name: {
            n: dtype for n, dtype in feed_schema(feed).items() if n != "file_id"
        }
        for feed in BUILT_IN_FEEDS
    },
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def moment(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty and omitted columns are null.

    ``at`` sets a row's ingestion timestamp. Record and file ids default to the row number.
    """
    assert set(tables) <= set(TABLES)
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        rows = []
        for row_number, row in enumerate(tables.get(name, ()), 1):
            assert set(row) <= {"at", *schema}
            ingested_at = moment(row.get("at", "2026-01-01"))
            timestamps = {"ingestion_timestamp": ingested_at, "arrived_at": ingested_at}
            ids = {"record_id": row_number, "file_id": row_number}
            rows.append(
                {**timestamps, **ids, "ingestion_date": ingested_at.date(), **row}
            )
        arrow_schema = pa.schema(
            (column, _ARROW_TYPES[dtype]) for column, dtype in schema.items()
        )
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run DuckDB SQL on a data directory and return the schema (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            if path.exists():
                connection.execute(
                    f"CREATE TABLE {name} AS FROM read_parquet('{files}')"
                )
        result = connection.sql(sql)
        types = [
            _DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match, including duplicates, ignoring order and float rounding errors."""
    actual_rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual_rows, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame matches the DuckDB result in column names, order, types and rows."""
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_rows(df, expected_rows)


def write_landing_file(
    landing_dir: Path, path: str, text: str, at: str = "2026-06-01"
) -> None:
    """Write a file to a landing directory, with ``at`` (UTC) as its modification time."""
    file = landing_dir / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(text.encode())
    mtime = moment(at).replace(tzinfo=datetime.UTC).timestamp()
    os.utime(file, (mtime, mtime))


def fail_next_commit(table: Table, after_publishing: bool = True) -> None:
    """Make the table's next commit fail once, just after or just before it becomes visible."""
    original_commit = table.commit_folder

    def failing_commit(*args, **kwargs) -> None:
        table.commit_folder = original_commit
        if after_publishing:
            original_commit(*args, **kwargs)
        raise RuntimeError("crash")

    table.commit_folder = failing_commit
