"""Test validation rules and aggregates for readings and registers against hand-computed results."""

import pytest

from feederlake import jobs
from tests.support import assert_rows, day, write_tables

BLANKS = [None, "", "  "]
VALID_READING = {
    "circuit_id": "C1",
    "voltage_kv": "13.2",
    "total_length_km": "4",
    "total_capacity_mva": "20",
    "avg_load_mva": "5",
}
VALID_PLAN = {
    "circuit_id": "C1",
    "technology_type": "PV",
    "capacity_kw": "40",
    "planned_commission_date": "2026-09-01",
    "project_status": "Planned",
}
VALID_INSTALLATION = {
    "circuit_id": "C1",
    "technology_type": "PV",
    "capacity_kw": "40",
    "commission_date": "2025-09-01",
    "location": "North Substation",
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


def make_row_variants(base_row, id_column, overrides):
    """Return one row per override value, with ID `column=value` unless the ID is overridden."""
    return [
        {**base_row, id_column: f"{column}={value}", column: value}
        for column, values in overrides.items()
        for value in values
    ]


def assert_keeps_valid_rows(
    run, job, table, base_row, id_column, valid_values, invalid_values
):
    valid_rows = make_row_variants(base_row, id_column, valid_values)
    invalid_rows = make_row_variants(base_row, id_column, invalid_values)
    result_df = run(job, **{table: valid_rows + invalid_rows})
    assert_rows(result_df.select(id_column), [(row[id_column],) for row in valid_rows])


def test_segment_readings_roll_up_by_circuit(run):
    columns = [
        "circuit_id",
        "segment_id",
        "voltage_kv",
        "length_km",
        "capacity_mva",
        "load_mva",
    ]
    readings = [
        ("C1", "a", "12", "2.5", "8", "7"),
        ("C1", "", " 14 ", "1e0", "8", "n/a"),
        ("C1", None, "NaN", "-0.5", "8", "2"),
        ("C2", "b", "0", None, "Infinity", ""),
        (" ", "c", "1", "1", "1", "1"),
    ]
    rows = [dict(zip(columns, reading, strict=True)) for reading in readings]
    assert_rows(
        run(jobs.segment_load_rollup, segment_loads=rows),
        [("C1", 13.0, 3.0, 24.0, 4.5, 2), ("C2", 0.0, None, None, None, 1)],
    )


def test_readings_require_valid_id_voltage_capacity_and_load(run):
    valid_values = {"avg_load_mva": ["0", "25"], "total_length_km": ["-1", None]}
    invalid_values = {
        "circuit_id": BLANKS,
        "voltage_kv": ["0", "-22", None],
        "total_capacity_mva": ["0", "-25", "NaN"],
        "avg_load_mva": ["-9.5", None],
    }
    job = jobs.circuit_loads_validated
    assert_keeps_valid_rows(
        run,
        job,
        "circuit_loads",
        VALID_READING,
        "circuit_id",
        valid_values,
        invalid_values,
    )


def test_utilization_uses_latest_valid_reading_from_either_source(run):
    measurements = {"voltage_kv": "4", "capacity_mva": "10", "load_mva": "12"}
    utilization_df = run(
        jobs.circuit_utilization,
        segment_loads=[
            {"circuit_id": circuit_id, "at": "2026-02-01", **measurements}
            for circuit_id in ("C1", "S")
        ],
        circuit_loads=[
            {**VALID_READING, "avg_load_mva": "1"},
            {**VALID_READING, "at": "2026-02-01"},
            {**VALID_READING, "at": "2026-03-01", "voltage_kv": "0"},
        ],
    )
    assert_rows(
        utilization_df,
        [
            ("C1", "utility2", 20.0, 5.0, 25.0, True),
            ("S", "utility1", 10.0, 12.0, 120.0, False),
        ],
    )


def test_planned_projects_require_circuit_capacity_active_status_and_future_date(run):
    valid_values = {
        "project_status": ["Planned", "Approved"],
        "capacity_kw": ["0.5"],
        "planned_commission_date": ["2026-05-26"],
        "project_id": [""],
    }
    invalid_values = {
        "project_id": [None],
        "circuit_id": BLANKS,
        "capacity_kw": ["-1", "0", "ABC", "NaN"],
        "project_status": ["Cancelled", "Completed", "On Hold", "planned", None],
        "planned_commission_date": ["2026-05-25", "2026-13-45", "2027-1-1", None],
    }
    job = jobs.planned_projects_validated
    assert_keeps_valid_rows(
        run,
        job,
        "planned_projects",
        VALID_PLAN,
        "project_id",
        valid_values,
        invalid_values,
    )


def test_installations_require_id_capacity_location_and_plausible_date(run):
    valid_values = {
        "commission_date": ["1990-01-01", "2028-01-01"],
        "circuit_id": BLANKS,
    }
    invalid_values = {
        "installation_id": BLANKS,
        "location": BLANKS,
        "capacity_kw": ["-1", "0", "ABC", "Infinity"],
        "commission_date": ["2028-01-02", "2025-13-45", None],
    }
    job = jobs.installations_validated
    base_row = VALID_INSTALLATION
    assert_keeps_valid_rows(
        run,
        job,
        "installations",
        base_row,
        "installation_id",
        valid_values,
        invalid_values,
    )


def test_validation_uses_latest_record_and_configurable_dates(spark, tmp_path):
    def make_records(base_row, id_column):
        return [
            {
                **base_row,
                id_column: "resized",
                "capacity_kw": "55",
                "at": "2026-01-01 12:00",
            },
            {**base_row, id_column: "resized"},
            {**base_row, id_column: "spoiled"},
            {**base_row, id_column: "spoiled", "capacity_kw": "0"},
        ]

    data_dir = write_tables(
        tmp_path,
        planned_projects=make_records(VALID_PLAN, "project_id"),
        installations=make_records(VALID_INSTALLATION, "installation_id"),
    )
    for job in (jobs.planned_projects_validated, jobs.installations_validated):
        valid_df = job(spark, data_dir).select("technology_type", "capacity_kw")
        assert_rows(valid_df, [("Solar", 55.0)])
    assert jobs.planned_projects_validated(
        spark, data_dir, as_of=day("2026-09-01")
    ).isEmpty()
    assert jobs.installations_validated(
        spark, data_dir, reference_date=day("2020-01-01")
    ).isEmpty()


def test_capacity_totals(spark, tmp_path):
    systems = [
        ("C1", "PV", "100"),
        ("C1", "solar", "200"),
        ("C1", "BESS", "100"),
        ("C2", "PV", ""),
    ]
    rows = [
        {"circuit_id": c, "technology_type": t, "capacity_kw": kw}
        for c, t, kw in systems
    ]
    data_dir = write_tables(
        tmp_path,
        planned_projects=[
            {**VALID_PLAN, **r, "project_id": str(n)} for n, r in enumerate(rows)
        ],
        installations=[{**row, "installation_id": str(n)} for n, row in enumerate(rows)]
        * 2,
    )
    for job in (jobs.planned_capacity_by_circuit, jobs.installed_capacity_by_circuit):
        assert_rows(job(spark, data_dir), [("C1", 400.0, 3), ("C2", None, 1)])
    assert_rows(
        jobs.installed_capacity_by_technology(spark, data_dir),
        [("Solar", 300.0, 150.0, 3), ("Battery", 100.0, 100.0, 1)],
    )
    assert_rows(
        jobs.installed_capacity_by_circuit_technology(spark, data_dir),
        [("C1", "Solar", 2, 300.0, 0.75), ("C1", "Battery", 1, 100.0, 0.25)],
    )
