"""Test that updates avoid per-file tasks and full-table broadcasts, using synthetic inputs."""

from contextlib import ExitStack

import pytest
from pyspark.sql import DataFrameWriter

from feederlake import session
from feederlake.plans import steps
from feederlake.plans.metrics import publish_metrics
from feederlake.plans.update import run_update
from feederlake.storage.catalog import Catalog
from feederlake.storage.files import Folder, create_file_stream_reader
from feederlake.storage.tables import KeyedTable
from feederlake.streaming.flow import run_available_now
from feederlake.streaming.ingest import ingest
from tests.rows import installed_der_row, circuit, planned_der_row
from tests.support import assert_rows, write_landing_file, write_tables

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@pytest.fixture
def untuned(spark):
    """Return a session without the library's streaming settings, as a caller would supply."""
    return spark.newSession()


@pytest.fixture
def plans_of(monkeypatch, capsys):
    """Return a helper that runs a step and captures the physical plan of each Parquet write."""
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_parquet(writer, path)

    def capture_plans(step, *args):
        capsys.readouterr()
        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", explain_and_write)
            step(*args)
        return capsys.readouterr().out

    return capture_plans


@pytest.fixture
def silver_catalog(spark, tmp_path):
    """Return a catalog with a populated silver layer."""
    data_dir = write_tables(
        tmp_path / "data",
        utility2_circuits=[circuit("C1", 4.0), circuit("C2", 5.0)],
        utility2_install_der=[installed_der_row("a", "C1", 1.0)],
        utility2_planned_der=[planned_der_row("b", "C1", 2.0)],
    )
    catalog = Catalog(spark, f"{tmp_path}/catalog", data_dir)
    run_update(catalog, marts=())
    steps.upsert_circuits(catalog)
    return catalog


@pytest.mark.parametrize("chosen", [None, 3])
def test_stream_caps_file_listing_tasks_on_start_and_resume(untuned, tmp_path, chosen):
    sc = untuned.sparkContext
    job_group_ids = []
    row_counts = []
    num_files = sc.defaultParallelism + 40
    if chosen:
        untuned.conf.set(LISTING_TASKS_SETTING, chosen)
    original_conf = untuned.conf.getAll

    def record_batch(batch_df, _):
        job_group_ids.append(sc.getLocalProperty("spark.jobGroup.id"))
        row_counts.append(batch_df.coalesce(1).count())

    for run_index in range(2):
        for file_index in range(num_files):
            write_landing_file(
                tmp_path, f"landing/{run_index}-{file_index}.csv", "line"
            )
        run_available_now(
            create_file_stream_reader(untuned).text(f"{tmp_path}/landing"),
            f"{tmp_path}/progress",
            record_batch,
        )
    tracker = sc.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id)
        for group_id in job_group_ids
        for job_id in tracker.getJobIdsForGroup(group_id)
    ]
    task_counts = [
        tracker.getStageInfo(stage_id).numTasks
        for job in jobs
        for stage_id in job.stageIds
    ]
    assert row_counts == [num_files, num_files]
    assert max(task_counts) == (chosen or sc.defaultParallelism)
    assert untuned.conf.getAll == original_conf


def test_listing_parallelism_stays_capped_until_last_stream_ends(untuned):
    with ExitStack() as second_stream_stack:
        with pytest.raises(RuntimeError), session.few_listing_tasks(untuned):
            second_stream_stack.enter_context(session.few_listing_tasks(untuned))
            raise RuntimeError("crash")
        assert (
            int(untuned.conf.get(LISTING_TASKS_SETTING))
            == untuned.sparkContext.defaultParallelism
        )
    assert untuned.conf.get(LISTING_TASKS_SETTING, None) is None


def test_project_counts_use_shuffle_join(silver_catalog, plans_of):
    plans = plans_of(steps.publish_circuits, silver_catalog)
    assert "Join" in plans and "Broadcast" not in plans
    columns = ["circuit_id", "installed_der_count", "planned_der_count"]
    assert_rows(
        silver_catalog.circuit.read().select(*columns),
        [("C1", 1, 1), ("C2", None, None)],
    )


def test_ingest_broadcasts_headers_not_data_lines(spark, tmp_path, plans_of):
    catalog = Catalog(spark, f"{tmp_path}/catalog")
    folder = "utility2/install_der"
    write_landing_file(tmp_path, f"landing/{folder}/a.csv", "der_id,meters\na,2\n")
    write_landing_file(tmp_path, f"landing/{folder}/b.csv", "\nmeters,der_id\n3,b\n")
    plans = plans_of(ingest, catalog, f"{tmp_path}/landing")
    assert "BuildRight" in plans and "BuildLeft" not in plans
    bronze_df = catalog.bronze(catalog.feed(folder)).read()
    assert_rows(bronze_df.select("der_id", "meters"), [("a", 2), ("b", 3)])


def test_full_metrics_refresh_uses_shuffle_join(silver_catalog, plans_of):
    steps.publish_projects(silver_catalog)
    plans = plans_of(publish_metrics, silver_catalog)
    assert "Join" in plans and "Broadcast" not in plans
    metrics_df = silver_catalog.circuit_metrics.read().select(
        "circuit_id", "penetration", "planned_mw"
    )
    assert_rows(metrics_df, [("C1", 0.25, 2.0), ("C2", 0.0, 0.0)])


def test_circuit_upsert_uses_shuffle_join(silver_catalog, tmp_path, plans_of):
    write_landing_file(
        tmp_path, "landing/utility2/circuits/a.csv", "master_cdf,feeder_max_hc\nC1,7\n"
    )
    ingest(silver_catalog, f"{tmp_path}/landing")
    plans = plans_of(steps.upsert_circuits, silver_catalog)
    assert "Join" in plans and "Broadcast" not in plans
    scd_df = silver_catalog.circuits_scd.read().select(
        "circuit_id", "max_hosting_capacity_mw"
    )
    assert_rows(scd_df, [("C1", 7.0), ("C2", 5.0)])


def test_finding_and_reading_affected_groups_use_sort_merge_joins(
    spark, tmp_path, capsys
):
    table = KeyedTable(Folder(spark, f"{tmp_path}/table"), ["id"])
    for num_rows, group_expr in ((6, "id % 3"), (2, "7L"), (1, "8L")):
        table.put(spark.range(num_rows).selectExpr("id", f"{group_expr} AS circuit"))
    affected_groups_df = table.touched(["circuit"], after=2)
    group_rows_df = table.read_groups(spark.range(2, 8).toDF("circuit"))
    for df, expected in (
        (affected_groups_df, [(7,), (8,)]),
        (group_rows_df, [(1, 7), (2, 2), (5, 2)]),
    ):
        df.explain()
        semi_joins = [
            line for line in capsys.readouterr().out.splitlines() if "LeftSemi" in line
        ]
        assert semi_joins and all("SortMergeJoin" in join for join in semi_joins)
        assert_rows(df, expected)


def test_broadcast_pruning_applies_only_when_batch_is_small_relative_to_table(
    spark, tmp_path
):
    table = KeyedTable(Folder(spark, f"{tmp_path}/table"), ["id"])
    table.MIN_BYTES_TO_PRUNE = 0
    table.put(spark.range(100_000))
    assert table.narrow(table.read(), spark.range(100), ["id"]).count() == 100
    assert table.narrow(table.read(), spark.range(50_000), ["id"]).count() == 100_000


@pytest.mark.parametrize(("changed", "is_broadcast"), [(10, True), (40_000, False)])
def test_read_broadcasts_changed_keys_only_for_small_change_sets(
    spark, tmp_path, capsys, changed, is_broadcast
):
    table = KeyedTable(Folder(spark, f"{tmp_path}/table"), ["id"])
    table.put(spark.range(50_000).selectExpr("id", "'old' AS value"))
    table.put(spark.range(changed).selectExpr("id", "sha2(string(id), 256) AS value"))
    assert not table.is_compact()
    table.read().explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
    counts_df = table.read().selectExpr("count(*)", "count_if(value != 'old')")
    assert_rows(counts_df, [(50_000, changed)])
