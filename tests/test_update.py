"""End-to-end update tests from landing files to gold, with hand-computed expected results."""

import pytest

from feederlake import jobs
from feederlake.cli import main
from feederlake.options import ModelOptions
from feederlake.plans.grid import StoredGrid
from feederlake.plans.steps import refresh_circuits
from feederlake.plans.update import run_update
from feederlake.sources.feeds import read_bundled_declaration
from feederlake.storage.catalog import Catalog
from tests.support import (
    assert_rows,
    write_landing_file,
    fail_next_commit,
    write_tables,
)

SECTIONS_HEADER = (
    "nyhcpv_csv_nfeeder,nyhcpv_csv_nsection,nyhcpv_csv_fmaxhc,shape_length\n"
)
JUNE_FILES = {
    "utility1/circuits": SECTIONS_HEADER
    + "F1,s1,4,10\n F1 ,s2,5,20\nF2,s3,,30\n,s4,9,40\n",
    "utility2/circuits": "master_cdf,feeder_max_hc\nC1,2\nC2,1\nC2,3\n",
    "utility1/install_der": "projectid,projectcircuitid,nameplaterating\nP1,F1,1\n,F1,1\n",
    "utility2/install_der": "der_id,der_interconnection_location\nD1,C1\nD2,C1\n",
    "utility1/planned_der": "projectid,projectcircuitid,projectstatus\nP2,F1,APPROVED\n",
    "utility2/planned_der": "interconnection_queue_request_id,der_status\n,Planned\n",
}
JUNE_CIRCUITS = [
    ("F1", 5.0, 30.0, 1, 1),
    ("C1", 2.0, None, 2, None),
    ("C2", 3.0, None, None, None),
]
JUNE_PROJECTS = [
    ("P1", "OPERATIONAL"),
    ("D1", "OPERATIONAL"),
    ("D2", "OPERATIONAL"),
    ("P2", "PIPELINE"),
    (None, "FUTURE"),
]
JUNE_ROW_COUNTS = [4, 2, 1, 3, 2, 1, 3, 3, 3, 2, 3, 5]


@pytest.fixture
def landing(tmp_path):
    for folder, text in JUNE_FILES.items():
        write_landing_file(tmp_path / "landing", f"{folder}/june.csv", text)
    return tmp_path / "landing"


@pytest.fixture
def catalog(spark, tmp_path):
    return Catalog(spark, str(tmp_path / "catalog"))


def circuits(catalog):
    measure_columns = ["max_hosting_capacity_mw", "shape_length"]
    count_columns = ["installed_der_count", "planned_der_count"]
    return catalog.circuit.read().select("circuit_id", *measure_columns, *count_columns)


def projects(catalog):
    return catalog.circuit_der.read().select("project_id", "der_category")


def get_table_versions(catalog):
    return {name: table.head().version for name, table in catalog.tables().items()}


def test_successive_updates(spark, catalog, landing):
    run_update(catalog, str(landing))
    assert_rows(circuits(catalog), JUNE_CIRCUITS)
    assert_rows(projects(catalog), JUNE_PROJECTS)
    quarantined_df = catalog.circuits_quarantine.read().select(
        "circuit_id", "failed_rules"
    )
    assert_rows(quarantined_df, [("F2", ["valid_capacity"])])

    versions_before = get_table_versions(catalog)
    run_update(catalog, str(landing))
    assert get_table_versions(catalog) == versions_before

    # Counts update even if only project files arrive: D2 changes circuit and P2 is installed.
    moved_csv = "der_interconnection_location,der_id\nC2,D2\n"
    write_landing_file(
        landing, "utility2/install_der/july.csv", moved_csv, at="2026-07-01"
    )
    write_landing_file(
        landing, "utility1/install_der/built.csv", "projectid,projectcircuitid\nP2,F1\n"
    )
    run_update(Catalog(spark, catalog.root.path), str(landing))
    recounted_rows = [("C1", 2.0, None, 1, None), ("C2", 3.0, None, 1, None)]
    assert_rows(circuits(catalog), [("F1", 5.0, 30.0, 2, 1), *recounted_rows])
    assert ("P2", "OPERATIONAL") in projects(catalog).collect()

    # Sections aggregate by ingestion date, and late or invalid rows (C1) overwrite nothing.
    write_landing_file(
        landing,
        "utility1/circuits/more.csv",
        SECTIONS_HEADER + "F1,s5,1,5\nF2,s6,7,1\n",
    )
    write_landing_file(
        landing,
        "utility1/circuits/march.csv",
        SECTIONS_HEADER + "F1,s1,99,1\n",
        at="2026-03-01",
    )
    write_landing_file(
        landing, "utility2/install_der/march.csv", "der_id\nD1\n", at="2026-03-01"
    )
    write_landing_file(
        landing, "utility2/circuits/july.csv", "master_cdf\nC1\n", at="2026-07-01"
    )
    run_update(catalog, str(landing))
    expected = [("F1", 5.0, 35.0, 2, 1), ("F2", 7.0, 31.0, None, None), *recounted_rows]
    assert_rows(circuits(catalog), expected)

    # A new ingestion date is aggregated separately, and rows for earlier dates are retained.
    write_landing_file(
        landing,
        "utility1/circuits/august.csv",
        SECTIONS_HEADER + "F2,s6,8,2\n",
        at="2026-08-01",
    )
    run_update(catalog, str(landing))
    daily_df = (
        catalog.circuits.read()
        .filter("utility_id = '1'")
        .select("max_hosting_capacity_mw")
    )
    assert_rows(daily_df, [(99.0,), (5.0,), (7.0,), (8.0,)])


@pytest.mark.parametrize(
    ("name", "after_publishing"),
    [
        ("bronze.utility1_circuits", True),
        ("silver.circuits", False),
        ("silver.circuits_scd", True),
        ("silver.install_der", False),
        ("gold.circuit", True),
        ("gold.circuit_der", True),
    ],
)
def test_retry_resumes_update_after_commit_failure(
    catalog, landing, caplog, name, after_publishing
):
    fail_next_commit(catalog.tables()[name], after_publishing)
    run_update(catalog, str(landing), retries=1)
    assert "resumes" in caplog.text
    assert_rows(circuits(catalog), JUNE_CIRCUITS)
    assert_rows(projects(catalog), JUNE_PROJECTS)
    assert [row.row_count for row in catalog.row_counts().collect()] == JUNE_ROW_COUNTS


def test_update_raises_when_retries_are_exhausted(catalog, tmp_path, caplog):
    with pytest.raises(FileNotFoundError):
        run_update(catalog, str(tmp_path / "missing"), retries=2)
    assert caplog.text.count("resumes") == 2


def test_registers_utility_in_existing_catalog(spark, catalog, landing):
    write_landing_file(
        landing, "utility3/circuits/a.csv", "Feeder_Code,Hosting_MW\nT1,6\n"
    )
    write_landing_file(landing, "utility3/install_der/a.csv", "site,feeder\nS1,T1\n")
    declaration = read_bundled_declaration("utility3")
    catalog.register_utility(declaration)
    run_update(catalog, str(landing))
    assert_rows(circuits(catalog), [*JUNE_CIRCUITS, ("T1", 6.0, None, None, None)])

    catalog.register_utility(declaration + """[feeds.install_der]
        columns = { site = "string", feeder = "string" }
        mapping = { project_id = "site", circuit_id = "feeder" }""")
    run_update(Catalog(spark, catalog.root.path), str(landing))
    assert_rows(circuits(catalog), [*JUNE_CIRCUITS, ("T1", 6.0, None, 1, None)])
    assert_rows(projects(catalog), [*JUNE_PROJECTS, ("S1", "OPERATIONAL")])


def test_catalog_rejects_incompatible_config_changes(spark, catalog, tmp_path):
    declaration = read_bundled_declaration("utility3")
    with pytest.raises(ValueError, match="already has the id"):
        catalog.register_utility(declaration.replace('"3"', '"2"'))
    catalog.register_utility(declaration)
    with pytest.raises(ValueError, match="declared differently"):
        catalog.register_utility(declaration.replace("dd.MM.yyyy", "MM.dd.yyyy"))
    refresh_circuits(catalog)
    with pytest.raises(ValueError, match="was filled with"):
        Catalog(spark, catalog.root.path, options=ModelOptions(dedupe_sections=True))
    with pytest.raises(ValueError, match="was filled with"):
        Catalog(spark, catalog.root.path, history_dir=str(tmp_path))


def test_update_rewrites_only_changed_circuits(catalog, tmp_path):
    landing = tmp_path / "deliveries"
    header = "master_cdf,feeder_max_hc\n"
    write_landing_file(
        landing, "utility2/circuits/a.csv", header + "same,NaN\nresized,1\ngains,1\n"
    )
    run_update(catalog, str(landing))
    write_landing_file(
        landing,
        "utility2/circuits/b.csv",
        header + "resized,2\n",
        at="2026-06-01 12:00",
    )
    write_landing_file(
        landing,
        "utility2/install_der/a.csv",
        "der_id,der_interconnection_location\np,gains\n",
    )
    run_update(catalog, str(landing))
    assert_rows(
        catalog.circuits_scd.changes(after=1).select("circuit_id"), [("resized",)]
    )
    assert_rows(
        catalog.circuit.changes(after=1).select("circuit_id"),
        [("resized",), ("gains",)],
    )

    uncompacted_df = catalog.circuit.read()
    assert not catalog.circuit.is_compact()
    main(["update", "--catalog", catalog.root.path, "--compact", "--retries", "0"])
    assert catalog.circuit.is_compact()
    assert_rows(catalog.circuit.read(), uncompacted_df.collect())


def test_refresh_counts_rows_dropped_by_expectations(spark, tmp_path):
    rows = [
        {"master_cdf": "C1", "feeder_max_hc": 0.0},
        {"master_cdf": "C2"},
        {"master_cdf": " "},
    ]
    data_dir = write_tables(tmp_path / "data", utility2_circuits=rows)
    catalog = Catalog(spark, str(tmp_path / "catalog"), data_dir)
    expected_counts = {"checked_rows": 2, "valid_circuit_id": 0, "valid_capacity": 1}
    assert refresh_circuits(catalog) == expected_counts
    assert refresh_circuits(catalog) == {}


def test_cli_updates_catalog_and_runs_reports(spark, tmp_path, landing, capsys):
    catalog_path = str(tmp_path / "catalog")
    output_path = str(tmp_path / "report")
    (tmp_path / "third.toml").write_text(read_bundled_declaration("utility3"))
    main(["register", str(tmp_path / "third.toml"), "--catalog", catalog_path])
    main(
        [
            "update",
            "--landing",
            str(landing),
            "--catalog",
            catalog_path,
            "--retries",
            "0",
        ]
    )
    assert "utility3_circuits" in capsys.readouterr().out
    main(["obsolete", "--catalog", catalog_path])
    assert "/commits/" not in capsys.readouterr().out

    main(["run", "der_penetration", "--data", catalog_path, "--output", output_path])
    penetration_df = spark.read.parquet(output_path).select("circuit_id", "penetration")
    assert_rows(penetration_df, [("F1", 0.2), ("C1", 0.0), ("C2", 0.0)])
    main(
        [
            "run",
            "stale_hosting_analyses",
            "--data",
            catalog_path,
            "--set",
            "as_of=2027-01-01",
        ]
    )
    with pytest.raises(SystemExit, match="takes as_of"):
        main(
            [
                "run",
                "stale_hosting_analyses",
                "--data",
                catalog_path,
                "--set",
                "asof=2027-01-01",
            ]
        )

    full_sample_df = jobs.qa_sample_by_circuit(spark, catalog_path, fraction=1.0)
    assert {"F1", "C1", "C2"} <= {row.circuit_id for row in full_sample_df.collect()}

    catalog = Catalog(spark, catalog_path)
    catalog.register_views()
    assert spark.sql("SELECT count(last_refreshed) FROM gold_circuit").first()[0] == 3
    assert "gold_transformation_timestamp" in spark.table("gold_circuit_der").columns
    assert (
        "silver_transformation_timestamp" in spark.table("silver_planned_der").columns
    )
    assert StoredGrid(catalog).circuit_candidates().count() == 4


def test_cli_accepts_options_file_and_runs_sql(spark, tmp_path, capsys):
    catalog_path = str(tmp_path / "catalog")
    landing = tmp_path / "landing"
    options_path = tmp_path / "o.toml"
    projects_csv = (
        "der_id,der_interconnection_location,der_nameplate_rating\na, C1 ,1\nb,C1,0\n"
    )
    write_landing_file(landing, "utility2/install_der/a.csv", projects_csv)
    write_landing_file(
        landing, "utility2/circuits/a.csv", "master_cdf,feeder_max_hc\nC1,5\n"
    )
    update_args = [
        "update",
        "--landing",
        str(landing),
        "--catalog",
        catalog_path,
        "--options",
        str(options_path),
    ]

    options_path.write_text("trim_circuits = true")
    with pytest.raises(SystemExit):
        main(update_args)
    assert "trim_circuits" in capsys.readouterr().err

    options_path.write_text(
        'trim_project_circuits = true\nproject_rules.install_der.rated = "nameplate_rating_mw > 0"'
    )
    main([*update_args, "--retries", "0"])
    query = (
        "SELECT project_id FROM gold_circuit JOIN gold_circuit_der USING (circuit_id)"
    )
    main(
        ["sql", query, "--catalog", catalog_path, "--output", str(tmp_path / "roster")]
    )
    assert_rows(spark.read.parquet(str(tmp_path / "roster")), [("a",)])


def test_cli_lists_all_jobs(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(jobs.__all__)
