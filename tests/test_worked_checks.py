"""Test the data quality checks on synthetic edge cases with hand-computed expected results."""

from feederlake import jobs
from feederlake.storage.catalog import Catalog
from tests.rows import (
    installed_der_row,
    circuit,
    feeder_row,
    installation_row,
    planned_der_row,
    project_row,
)
from tests.support import INF, NAN, assert_rows, day, moment, write_tables

JANUARY, FEBRUARY = "2026-01-01", "2026-02-01"


def test_circuit_expectation_metrics(run):
    result_df = run(
        jobs.circuit_expectation_metrics,
        utility1_circuits=[
            feeder_row("F"),
            feeder_row(" F", 0.0),
            feeder_row("F", at=FEBRUARY),
            feeder_row(" "),
        ],
        utility2_circuits=[
            circuit("A", 1.0),
            circuit("A"),
            circuit("B", NAN),
            circuit("C", -1.0),
        ],
    )
    id_rule_rows = [("1", "valid_circuit_id", 2, 0), ("2", "valid_circuit_id", 3, 0)]
    assert_rows(
        result_df,
        [*id_rule_rows, ("1", "valid_capacity", 1, 1), ("2", "valid_capacity", 2, 1)],
    )


def test_expectations_report(run):
    columns = ["circuit_id", "voltage_kv", "total_capacity_mva", "avg_load_mva"]
    loads = [
        ("", "0", "2", "2"),
        (None, "1e1", "2", "0"),
        ("a", "NaN", "0", "0"),
        ("b", "1", "2", "3"),
    ]
    result_df = run(
        jobs.expectations_report,
        circuit_loads=[dict(zip(columns, row, strict=True)) for row in loads],
        installations=[
            installation_row("a", " 5 ", "", "2024-02-29"),
            installation_row("b", "0", None, "2026-2-1"),
        ],
    )
    planned_project_rules = [
        "id_present",
        "capacity_positive",
        "status_allowed",
        "date_valid",
    ]
    assert_rows(
        result_df,
        [
            ("circuit_loads", "id_present", 4, 1, 0.25),
            ("circuit_loads", "voltage_positive", 4, 2, 0.5),
            ("circuit_loads", "capacity_positive", 4, 1, 0.25),
            ("circuit_loads", "utilization_in_range", 4, 2, 0.5),
            *(("planned_projects", rule, 0, 0, None) for rule in planned_project_rules),
            ("installations", "id_present", 2, 0, 0.0),
            ("installations", "capacity_positive", 2, 1, 0.5),
            ("installations", "date_valid", 2, 1, 0.5),
            ("installations", "location_present", 2, 1, 0.5),
        ],
    )


def test_duplicate_keys(run):
    result_df = run(
        jobs.duplicate_keys,
        circuit_loads=[
            {"circuit_id": circuit_id} for circuit_id in ("a", "A", "a ", None, None)
        ],
        planned_projects=[{"project_id": "", "at": FEBRUARY}, {"project_id": ""}],
        installations=[installation_row("a", record_id=7)] * 3,
    )
    first_seen = moment(JANUARY)
    last_seen = moment(FEBRUARY)
    expected = [
        ("planned_projects", "", 2, 2, first_seen, last_seen),
        ("installations", "a", 3, 1, first_seen, first_seen),
    ]
    assert_rows(result_df, expected)


def test_der_orphans_and_linked_projects(spark, tmp_path):
    circuit_by_project = {
        "fine": "C",
        "blank": " ",
        "padded": " C",
        "gone": "D ",
        "case": "c",
        "theirs": "F",
    }
    data_dir = write_tables(
        tmp_path / "data",
        utility1_circuits=[feeder_row("F", 1.0), feeder_row("F", at=FEBRUARY)],
        utility2_circuits=[circuit("C", 1.0), circuit("D", 1.0), circuit("D")],
        utility1_install_der=[project_row("also fine", "F")],
        utility2_install_der=[
            installed_der_row(*id_pair) for id_pair in circuit_by_project.items()
        ],
        utility2_planned_der=[planned_der_row(None, None)],
    )
    orphans_df = jobs.der_orphans(spark, data_dir, str(tmp_path / "catalog"))
    assert_rows(
        orphans_df.select("project_id", "der_status", "reason"),
        [
            ("blank", "INSTALLED", "BLANK"),
            ("padded", "INSTALLED", "PADDED"),
            ("gone", "INSTALLED", "CIRCUIT_DROPPED"),
            ("case", "INSTALLED", "UNKNOWN"),
            ("theirs", "INSTALLED", "UNKNOWN"),
            (None, "PLANNED", "BLANK"),
        ],
    )
    linked_df = (
        Catalog(spark, str(tmp_path / "catalog")).snapshot("silver/der_linked").read()
    )
    assert_rows(
        linked_df.select("project_id", "circuit_id"),
        [("fine", "C"), ("also fine", "F")],
    )


def test_layer_reconciliation_counts_and_warning(run, caplog):
    tables = {
        "utility1_circuits": [
            feeder_row("F", 1.0),
            *[feeder_row(" F", at=FEBRUARY)] * 7,
            feeder_row("G"),
            feeder_row(""),
        ],
        "utility2_circuits": [
            circuit("C", 1.0),
            circuit("D", 1.0),
            circuit("D"),
            circuit(None, 1.0),
        ],
        "utility2_install_der": [
            installed_der_row("a"),
            installed_der_row("b"),
            installed_der_row("b"),
            installed_der_row(" "),
        ],
        "utility2_planned_der": [
            planned_der_row("a"),
            planned_der_row("b", at=FEBRUARY),
            planned_der_row(None),
            planned_der_row(None),
            planned_der_row(" "),
        ],
    }
    assert_rows(
        run(jobs.layer_reconciliation, **tables),
        [
            ("1", "circuits", 10, 1, 1, 1, 0.1),
            ("1", "install_der", 0, 0, 0, 0, None),
            ("1", "planned_der", 0, 0, 0, 0, None),
            ("2", "circuits", 4, 1, 1, 1, 0.25),
            ("2", "install_der", 4, 1, 2, 1, 0.5),
            ("2", "planned_der", 5, 3, 4, 3, 0.8),
        ],
    )
    assert "silver circuits" not in caplog.text
    run(jobs.layer_reconciliation, utility1_circuits=[feeder_row("F", 1.0)] * 9)
    assert (
        "Utility 1 has 1 silver circuits for only 9 bronze section rows" in caplog.text
    )


def test_date_parse_failures(run):
    timestamps = [
        "2025/07/09 22:15:00-05",
        "2025/07/09 22:15:00Z",
        "2025/07/09 22:15:00",
        " ",
    ]
    result_df = run(
        jobs.date_parse_failures,
        utility2_circuits=[circuit("C", 1.0, timestamp) for timestamp in timestamps],
        utility1_planned_der=[
            {"inservicedate": d} for d in ("2026", " 2026-6-5 x", "2026-02-30")
        ],
        utility2_planned_der=[
            {"planned_installation_date": "6/5/2026", "at": FEBRUARY},
            {"planned_installation_date": "6/5/2026"},
            {"interconnection_queue_position": "06/05/2026 24:00"},
        ],
    )
    assert_rows(
        result_df.drop("table_name"),
        [
            ("hca_refresh_date", timestamps[2], 1, day(JANUARY)),
            ("inservicedate", "2026-02-30", 1, day(JANUARY)),
            ("planned_installation_date", "6/5/2026", 2, day(FEBRUARY)),
            ("interconnection_queue_position", "06/05/2026 24:00", 1, day(JANUARY)),
        ],
    )


def test_upsert_tie_conflicts(run):
    rows = [
        installed_der_row("tie", "C", 1.0, at="2026-01-01 09:00"),
        installed_der_row("tie", "C"),
        installed_der_row("tie", "C"),
    ]
    rows += [installed_der_row("resent", "C", NAN)] * 2 + [
        installed_der_row(" ", "C"),
        installed_der_row(" ", "D"),
    ]
    rows += [
        installed_der_row("settled", "C"),
        installed_der_row("settled", "D"),
        installed_der_row("settled", at=FEBRUARY),
    ]
    result_df = run(jobs.upsert_tie_conflicts, utility2_install_der=rows)
    assert_rows(result_df, [("utility2_install_der", "tie", day(JANUARY), 3, 2, 1)])


def test_feed_column_profile(run):
    values = [("a", 0.0), ("A", -0.0), (" ", NAN), ("", NAN), (None, None)]
    rows = [circuit(*row, at="2026-01-31") for row in values] + [
        circuit("a", at=FEBRUARY)
    ]
    profile_rows = (
        run(jobs.feed_column_profile, utility2_circuits=rows)
        .drop("table_name")
        .collect()
    )
    assert len(profile_rows) == 2 * 8
    assert_rows(
        [
            row
            for row in profile_rows
            if row.column_name in ("master_cdf", "feeder_max_hc")
        ],
        [
            ("master_cdf", day(JANUARY), 5, 1, 2, 4),
            ("feeder_max_hc", day(JANUARY), 5, 1, 0, 2),
            ("master_cdf", day(FEBRUARY), 1, 0, 0, 1),
            ("feeder_max_hc", day(FEBRUARY), 1, 1, 0, 0),
        ],
    )


def test_feeder_consistency_audit(run):
    rows = [
        feeder_row("F", 1.0),
        feeder_row(" F", NAN, at="2026-01-01 09:00"),
        feeder_row("F", NAN),
    ]
    rows += [
        feeder_row("G", 1.0, 13.2),
        feeder_row("G"),
        feeder_row("G", 2.0, at=FEBRUARY),
    ]
    result_df = run(jobs.feeder_consistency_audit, utility1_circuits=rows)
    assert_rows(result_df, [("F", day(JANUARY), 3, 2, 0, 2, 0, 0)])


def test_technology_breakdown_mismatch(run):
    result_df = run(
        jobs.technology_breakdown_mismatch,
        utility1_install_der=[
            project_row("on the edge", "F", 1.0, solarpv=1.001),
            project_row("over", "F", 1.0, solarpv=0.5, wind=0.501001, hydro=INF),
            project_row("no figures", "F", 1.0, solarpv=NAN),
            project_row("corrected", "F", 1.0, wind=9.0),
            project_row("corrected", "F", 1.0, wind=0.999),
        ],
        utility1_planned_der=[
            project_row("over", "F", -1.0, other=0.0),
            project_row("x", "F", wind=1.0),
        ],
    )
    expected = [
        ("INSTALLED", "over", 1.0, 1.001001, 0.001001),
        ("PLANNED", "over", -1.0, 0.0, 1.0),
    ]
    assert_rows(result_df, expected)


def test_duplicate_installation_clusters(run):
    def make_site_row(der_id, address, circuit_id="C", rating=1.0):
        return installed_der_row(
            der_id, circuit_id, rating, service_street_address=address
        )

    rows = [
        make_site_row("b", "100 Main Street"),
        make_site_row("a", "122 MAIN-street", " C"),
        make_site_row("c", "122 Main Stre"),
    ]
    rows += [
        make_site_row("three edits", "999 Main Street"),
        make_site_row("resized", "100 Main Street", rating=2.0),
    ]
    rows += [make_site_row(der_id, "1 Long Road") for der_id in "xy"] + [
        make_site_row(der_id, "10 Long Road") for der_id in "pq"
    ]
    result_df = run(jobs.duplicate_installation_clusters, utility2_install_der=rows)
    assert_rows(
        result_df,
        [*((der_id, "a", 3) for der_id in "abc"), ("p", "p", 2), ("q", "p", 2)],
    )


def test_validated_loads_are_stored_with_update_timestamp(spark, tmp_path):
    load_row = {
        "circuit_id": "C",
        "voltage_kv": "13",
        "total_capacity_mva": "2",
        "avg_load_mva": "0",
    }
    data_dir = write_tables(tmp_path / "data", circuit_loads=[load_row])
    assert (
        jobs.circuit_loads_validated(spark, data_dir, str(tmp_path / "catalog")).count()
        == 1
    )
    loads_df = (
        Catalog(spark, str(tmp_path / "catalog"))
        .snapshot("silver/circuit_loads")
        .read()
    )
    assert (
        loads_df.filter(
            "update_timestamp BETWEEN now() - INTERVAL 1 HOUR AND now()"
        ).count()
        == 1
    )
