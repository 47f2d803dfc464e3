"""Test stateful jobs against their batch definitions across incremental runs and crashes."""

import shutil
from pathlib import Path

import pytest

from feederlake import jobs
from feederlake.definitions import get_sql_definition
from feederlake.operators.keyed import latest_per_key
from feederlake.plans.grid import open_grid
from feederlake.schemas import PROJECT_KEY
from feederlake.sources.datasets import read_dataset
from feederlake.storage.catalog import Catalog
from feederlake.storage.tables import KeyedTable, Table
from feederlake.streaming.flow import run_available_now
from feederlake.streaming.register import get_or_create_register_table, upsert_register
from tests.odd_data import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    day,
    fail_next_commit,
    moment,
    write_tables,
)

NUM_RUNS = 3


@pytest.fixture
def growing_data(tmp_path):
    """Yield the same data directory once per run, adding out-of-order rows to it each time."""
    tables = generate_edge_case_tables(seed=2)

    def write_batches():
        for run in range(NUM_RUNS):
            batch = {name: rows[run::NUM_RUNS] for name, rows in tables.items()}
            for file in Path(write_tables(tmp_path / f"part{run}", **batch)).iterdir():
                (tmp_path / "data" / file.name).mkdir(parents=True, exist_ok=True)
                shutil.copy(file, tmp_path / "data" / file.name / f"{run}.parquet")
            yield str(tmp_path / "data")

    return write_batches()


@pytest.mark.parametrize(
    "name",
    [
        "gold_circuit_der",
        "silver_circuits",
        "stream_der_counts",
        "stream_feed_quality_daily",
        "stream_planned_to_installed",
        "stream_segment_rollup",
    ],
)
def test_incremental_runs_with_late_data_and_crash_match_batch(
    spark, tmp_path, growing_data, monkeypatch, name
):
    job = getattr(jobs, name)
    catalog_dir = str(tmp_path / "catalog")
    original_commit = Table.commit_folder

    def commit_and_crash(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise RuntimeError("crash")

    for run, data_dir in enumerate(growing_data):
        if run == 1:
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="crash"
            ):
                patch.setattr(Table, "commit_folder", commit_and_crash)
                job(spark, data_dir, catalog_dir)
        assert_matches_sql(
            job(spark, data_dir, catalog_dir), data_dir, get_sql_definition(name)
        )


@pytest.mark.parametrize("name", ["stream_der_counts", "stream_segment_rollup"])
def test_aggregates_are_correct_when_tables_are_pruned_to_batch_keys(
    spark, tmp_path, growing_data, monkeypatch, name
):
    monkeypatch.setattr(KeyedTable, "MIN_BYTES_TO_PRUNE", 0)
    for data_dir in growing_data:
        totals_df = getattr(jobs, name)(spark, data_dir, str(tmp_path / "catalog"))
    assert_matches_sql(totals_df, data_dir, get_sql_definition(name))


def test_der_counts_drop_circuit_when_all_projects_are_reassigned(spark, tmp_path):
    catalog = Catalog(spark, str(tmp_path / "catalog"))
    feed = catalog.feed("utility2/install_der")
    for run, circuit_id in enumerate(["C1", "C2"]):
        row = {
            "der_id": "a",
            "der_interconnection_location": circuit_id,
            "record_id": run,
        }
        data_dir = write_tables(tmp_path / str(run), utility2_install_der=[row])
        catalog.bronze(feed).append(open_grid(spark, data_dir).bronze(feed))
        assert_rows(
            jobs.stream_der_counts(spark, catalog.root.path),
            [("2", circuit_id, 1, 0.0)],
        )


def test_every_request_is_screened_exactly_once(spark, tmp_path, growing_data):
    for data_dir in growing_data:
        screened_df = jobs.stream_request_screening(
            spark, data_dir, str(tmp_path / "catalog")
        )
    requests_df = open_grid(spark, data_dir).project_versions("planned_der")
    columns = ["utility_id", "record_id"]
    assert_rows(screened_df.select(*columns), requests_df.select(*columns).collect())


def test_change_feed_consumer_reconstructs_silver_table(spark, tmp_path, growing_data):
    catalog = Catalog(spark, str(tmp_path / "catalog"))
    change_feed = catalog.appended("silver/install_der_changes")
    sink = catalog.appended("received")
    for data_dir in growing_data:
        jobs.der_change_feed(spark, data_dir, catalog.root.path)
        stream_df = change_feed.stream().withColumnRenamed(
            "commit_version", "published"
        )
        run_available_now(stream_df, sink.checkpoint("feed"), sink.append)
    columns = [*PROJECT_KEY, "project_type", "nameplate_rating_mw", "circuit_id"]
    replica_df = latest_per_key(
        sink.read(), PROJECT_KEY, ["ingestion_date", "published"]
    )
    silver_df = open_grid(spark, data_dir).installed()
    assert_rows(replica_df.select(*columns), silver_df.select(*columns).collect())
    jobs.der_change_feed(spark, data_dir, catalog.root.path)
    assert change_feed.read().count() == sink.read().count()


def test_rebuilding_one_as_of_date_leaves_other_snapshots_unchanged(
    spark, tmp_path, odd_dir
):
    initial_df = jobs.circuit_mart_as_of(spark, odd_dir, str(tmp_path))
    rebuilt_df = jobs.circuit_mart_as_of(
        spark, odd_dir, str(tmp_path), [day("2025-12-31")]
    )
    assert_rows(rebuilt_df, initial_df.filter("as_of_date = '2025-12-31'").collect())
    get_snapshot = Catalog(spark, str(tmp_path)).snapshot
    assert get_snapshot("gold/circuit_as_of/2025-09-30").head().version == 1
    assert get_snapshot("gold/circuit_as_of/2025-12-31").head().version == 2


@pytest.mark.usefixtures("spread_out")
def test_late_register_records_are_ignored_and_counted_once(spark, tmp_path):
    records = sorted(
        generate_edge_case_tables(seed=3)["installations"],
        key=lambda row: row["record_id"],
    )
    catalog = Catalog(spark, str(tmp_path / "catalog"))
    source = catalog.appended("bronze/installations")
    target = get_or_create_register_table(catalog)
    for run, batch in enumerate(
        [records[:90], records[85:180], records[180:] + records[:5]]
    ):
        data_dir = write_tables(tmp_path / str(run), installations=batch)
        source.append(read_dataset(spark, data_dir, "installations"))
        if run == 1:
            fail_next_commit(target)
            with pytest.raises(Exception, match="crash"):
                upsert_register(source.stream(), target)
        result_df = upsert_register(source.stream(), target)

    expected = []
    for key in {row["installation_id"] for row in records} - {None, "", "  "}:
        versions = {
            (moment(r["at"]), r["record_id"]): r
            for r in records
            if r["installation_id"] == key
        }
        late_count = sum(
            any(t > timestamp and n < record_id for t, n in versions)
            for timestamp, record_id in versions
        )
        (timestamp, record_id), latest_record = max(versions.items())
        values = (latest_record["circuit_id"], latest_record["capacity_kw"])
        expected.append((key, record_id, *values, timestamp, len(versions), late_count))
    assert_rows(result_df, expected)
