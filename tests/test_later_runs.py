"""Tests for incremental runs against already populated tables. All deliveries are synthetic."""

import pytest

from feederlake import jobs
from feederlake.cli import main
from feederlake.definitions import get_sql_definition
from feederlake.plans.grid import StoredGrid
from feederlake.plans.update import run_update
from feederlake.plans.withdrawals import withdraw_files
from feederlake.storage.catalog import Catalog
from feederlake.storage.tables import KeyedTable, Table
from tests.rows import installed_der_row, circuit, planned_der_row
from tests.support import (
    assert_matches_sql,
    assert_rows,
    write_landing_file,
    fail_next_commit,
    write_tables,
)

CIRCUITS_HEADER = "master_cdf,feeder_max_hc\n"
SECTIONS_HEADER = "nyhcpv_csv_nfeeder,nyhcpv_csv_nsection,nyhcpv_csv_fmaxhc\n"
PROJECTS_HEADER = "der_id,der_interconnection_location,der_nameplate_rating\n"
PLANS_HEADER = "interconnection_queue_request_id,der_interconnection_location,der_nameplate_rating\n"


def test_overwritten_feed_refreshes_silver_even_if_file_is_smaller(spark, tmp_path):
    def refresh(*rows):
        data_dir = write_tables(tmp_path / "data", utility2_circuits=rows)
        silver_df = jobs.silver_circuits(spark, data_dir, str(tmp_path / "catalog"))
        file_size = (tmp_path / "data" / "utility2_circuits.parquet").stat().st_size
        return file_size, silver_df.select("circuit_id", "max_hosting_capacity_mw")

    old_size, _ = refresh(circuit("C1", 5.0, color=str(7**3000)))
    new_size, silver_df = refresh(
        circuit("C1", 5.0), circuit("C1", 7.0), circuit("C2", 1.0)
    )
    assert new_size < old_size
    assert_rows(silver_df, [("C1", 7.0), ("C2", 1.0)])


def test_overwritten_project_feed_refreshes_silver(spark, tmp_path):
    rows = [
        installed_der_row("a", "C", 1.0),
        installed_der_row("a", "C", 2.0),
        installed_der_row("b", "C", 3.0),
    ]
    for row_count in (1, 3, 3):
        data_dir = write_tables(
            tmp_path / "data", utility2_install_der=rows[:row_count]
        )
        silver_df = jobs.silver_install_der(spark, data_dir, str(tmp_path / "catalog"))
    assert_rows(
        silver_df.select("project_id", "nameplate_rating_mw"), [("a", 2.0), ("b", 3.0)]
    )


def test_late_arriving_row_retracts_redundant_change(spark, tmp_path):
    rows = [
        installed_der_row("a", "C", 1.0),
        installed_der_row("a", "C", 2.0, at="2026-03-01"),
    ]
    for late_rows in ([], [installed_der_row("a", "C", 2.0, at="2026-02-01")], []):
        rows += late_rows
        data_dir = write_tables(tmp_path / "data", utility2_install_der=rows)
        result_df = jobs.der_change_feed(spark, data_dir, str(tmp_path / "catalog"))
        assert_matches_sql(result_df, data_dir, get_sql_definition("der_change_feed"))
    change_feed = Catalog(spark, str(tmp_path / "catalog")).appended(
        "silver/install_der_changes"
    )
    new_changes_df = change_feed.changes(after=1).selectExpr(
        "month(ingestion_date)", "change_type"
    )
    assert_rows(new_changes_df, [(2, "update"), (3, "retract")])


def test_incremental_update_upserts_only_affected_circuits(
    spark, tmp_path, monkeypatch
):
    landing = tmp_path / "landing"
    catalog = Catalog(spark, str(tmp_path / "catalog"))
    write_landing_file(
        landing, "utility1/circuits/a.csv", SECTIONS_HEADER + "F1,s,1\nF2,s,1\n"
    )
    write_landing_file(
        landing,
        "utility2/circuits/a.csv",
        CIRCUITS_HEADER + "".join(f"C{n},4\n" for n in range(20)),
    )
    write_landing_file(
        landing,
        "utility2/install_der/a.csv",
        PROJECTS_HEADER + "moves,C1,1\nstays,C4,1\n",
    )
    run_update(catalog, str(landing))

    upserted_ids = {}
    original_upsert = KeyedTable.upsert

    def spy_upsert(table, df, *args, **kwargs):
        upserted_ids.setdefault(table, []).extend(
            row.circuit_id for row in df.collect()
        )
        original_upsert(table, df, *args, **kwargs)

    monkeypatch.setattr(KeyedTable, "upsert", spy_upsert)
    write_landing_file(landing, "utility1/circuits/b.csv", SECTIONS_HEADER + "F2,t,2\n")
    write_landing_file(
        landing,
        "utility2/circuits/b.csv",
        CIRCUITS_HEADER + "C3,5\nC4,\n",
        at="2026-07-01",
    )
    write_landing_file(
        landing,
        "utility2/install_der/b.csv",
        PROJECTS_HEADER + "moves,C2,2\n",
        at="2026-07-01",
    )
    run_update(catalog, str(landing))
    assert sorted(upserted_ids[catalog.circuits_scd]) == ["C3", "F2"]
    assert sorted(upserted_ids[catalog.circuit]) == ["C1", "C2", "C3", "F2"]
    assert_rows(
        catalog.circuit_metrics.changes(after=1).select(
            "circuit_id", "penetration", "headroom_mw"
        ),
        [("C1", 0.0, 4.0), ("C2", 0.5, 2.0), ("C3", 0.0, 5.0), ("F2", 0.0, 2.0)],
    )

    # C4 is retained despite the null capacity in its latest delivery, so its project is not orphaned.
    assert jobs.der_orphans(spark, catalog.root.path).isEmpty()
    assert catalog.circuit.read().groupBy().sum("installed_der_count").first()[0] == 2
    reconciliation_df = jobs.layer_reconciliation(spark, catalog.root.path).filter(
        "bronze_rows > 0"
    )
    expected = [("1", 3, 2, 2), ("2", 22, 20, 20), ("2", 3, 2, 2)]
    assert_rows(
        reconciliation_df.select(
            "utility_id", "bronze_rows", "silver_rows", "gold_rows"
        ),
        expected,
    )


def test_withdrawn_files_are_rolled_back_even_if_repair_is_interrupted(spark, tmp_path):
    landing = tmp_path / "landing"
    catalog = Catalog(spark, str(tmp_path / "catalog"))
    runs = [
        {
            "utility1/circuits/good1.csv": SECTIONS_HEADER + "F,s,1\n",
            "utility2/circuits/good1.csv": CIRCUITS_HEADER + "back,1\nhidden,2\n",
            "utility2/circuits/bad1.csv": CIRCUITS_HEADER + "hidden,9\n",
            "utility2/install_der/good1.csv": PROJECTS_HEADER + "p,back,1\n",
            "utility2/planned_der/good1.csv": PLANS_HEADER + "q,back,1\n",
        },
        {
            "utility1/circuits/bad2.csv": SECTIONS_HEADER + "F,s,9\nonly,s,9\n",
            "utility2/circuits/good2.csv": CIRCUITS_HEADER
            + "hidden,\nnever,3\nnever,\n",
            "utility2/circuits/bad2.csv": CIRCUITS_HEADER + "back,9\nnever,9\n",
            "utility2/install_der/bad2.csv": PROJECTS_HEADER
            + "p,hidden,9\nq,hidden,9\n",
            "utility2/planned_der/bad2.csv": PLANS_HEADER + ",hidden,9\n",
        },
    ]
    for month, files in enumerate(runs, 6):
        for hour, (path, text) in enumerate(files.items()):
            write_landing_file(landing, path, text, at=f"2026-0{month}-01 0{hour}:00")
        run_update(catalog, str(landing))

    grid = StoredGrid(catalog)
    files = grid.gather(
        catalog.feeds, lambda _, df: df.select("file_id", "source_file")
    )
    bad_files_df = files.filter("source_file LIKE 'bad%'")
    withdraw_files(catalog, bad_files_df)
    fail_next_commit(catalog.circuit_der, after_publishing=False)
    run_update(catalog, str(landing), retries=1)

    assert (
        grid.gather(catalog.feeds, lambda _, df: df.select("source_file")).count() == 8
    )
    count_columns = ["installed_der_count", "planned_der_count"]
    assert_rows(
        grid.circuit_mart().select(
            "circuit_id", "max_hosting_capacity_mw", *count_columns
        ),
        [("F", 1.0, None, None), ("back", 1.0, 1, 1), ("hidden", 2.0, None, None)],
    )
    projects_df = grid.projects().select("project_id", "der_status")
    assert_rows(projects_df, [("p", "INSTALLED"), ("q", "PLANNED")])
    headroom_df = catalog.circuit_metrics.read().select("circuit_id", "headroom_mw")
    assert_rows(headroom_df, [("F", 1.0), ("back", -1.0), ("hidden", 2.0)])

    versions_before = [table.head().version for table in catalog.all_tables().values()]
    main(
        ["withdraw", "--catalog", catalog.root.path, str(bad_files_df.first().file_id)]
    )
    assert [
        table.head().version for table in catalog.all_tables().values()
    ] == versions_before


def test_rule_counts_and_quarantine_are_consistent_after_crash_recovery(
    spark, tmp_path, monkeypatch
):
    valid_row = planned_der_row("a", "C", 1.0, "Planned", "06/01/2026")
    invalid_row = {
        **valid_row,
        "der_status": "planned",
        "der_nameplate_rating": 0.0,
        "record_id": 0,
    }
    rows = [
        invalid_row,
        invalid_row,
        valid_row,
        {**valid_row, "interconnection_queue_request_id": None},
    ]
    data_dir = write_tables(tmp_path / "data", utility2_planned_der=rows)
    catalog_path = str(tmp_path / "c")
    original_commit = Table.commit_folder

    def crash_after_rule_counts_commit(table, *args, **kwargs):
        original_commit(table, *args, **kwargs)
        if table.folder.path.endswith("planned_der_rule_counts"):
            raise RuntimeError("crash")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="crash"):
        patch.setattr(Table, "commit_folder", crash_after_rule_counts_commit)
        jobs.project_rules_quarantine(spark, data_dir, catalog_path)
    assert_rows(
        jobs.project_rules_quarantine(spark, data_dir, catalog_path).drop("table_name"),
        [
            (0, "a", "capacity_positive,status_allowed", 2, True),
            (4, None, "id_present", 1, False),
        ],
    )
    catalog = Catalog(spark, catalog_path)
    expected_failures = {
        "id_present": 1,
        "capacity_positive": 2,
        "status_allowed": 2,
        "date_valid": 0,
    }
    rule_counts_df = catalog.rule_counts("planned_der").read().drop("table_name")
    assert_rows(
        rule_counts_df,
        [(rule, 4 - failed, failed) for rule, failed in expected_failures.items()],
    )
    assert_rows(
        catalog.planned_der.read().select("project_id", "record_id"), [("a", 3)]
    )
