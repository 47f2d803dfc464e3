"""Tests for the bronze-to-silver and gold transformations, using hand-computed expected rows."""

import pytest

from feederlake.options import ModelOptions
from feederlake.plans.grid import Grid, open_grid
from tests.support import NAN, assert_rows, day, moment, write_tables


@pytest.fixture
def grid_of(spark, tmp_path):
    return lambda **tables: open_grid(spark, write_tables(tmp_path, **tables))


def with_options(grid, **options):
    return Grid(grid.bronze, options=ModelOptions(**options))


def section_row(feeder, name, capacity, at="2026-01-01", **extra_fields):
    base_fields = {"nyhcpv_csv_nfeeder": feeder, "nyhcpv_csv_nsection": name, "at": at}
    return {
        **base_fields,
        "nyhcpv_csv_fmaxhc": capacity,
        "shape_length": 10.0,
        **extra_fields,
    }


def test_aggregates_sections_by_feeder_and_day(grid_of):
    analysis_fields = {
        "nyhcpv_csv_fhcadate": moment("2025-05-01 23:00"),
        "nyhcpv_csv_fvoltage": 13.2,
    }
    grid = grid_of(
        utility1_circuits=[
            section_row("F1", "a", 2.0, nyhcpv_csv_fminhc=0.5, **analysis_fields),
            section_row(
                " F1", "b", 3.0, nyhcpv_csv_fminhc=0.1, nyhcpv_csv_fvoltage=4.8
            ),
            section_row("F1", "b", 1.0, at="2026-01-01 12:00"),
            section_row("F1", "a", None, at="2026-02-01"),
            *(section_row(blank_id, "c", 1.0) for blank_id in (None, "", "  ")),
        ]
    )
    expected_values = (13.2, 3.0, 0.1, day("2025-05-01"), "Utility 1", 30.0, 2)
    assert_rows(
        grid.circuits(), [("F1", "1", *expected_values, day("2026-01-01"), "VALID")]
    )
    deduped_df = with_options(grid, dedupe_sections=True).circuits()
    assert_rows(
        deduped_df.select("max_hosting_capacity_mw", "shape_length"), [(2.0, 20.0)]
    )


def test_circuit_level_feed_keeps_circuit_only_if_latest_row_is_valid(grid_of):
    grid = grid_of(
        utility1_circuits=[section_row("C1", "a", 9.0)],
        utility2_circuits=[
            {"master_cdf": "C1", "feeder_max_hc": 2.0, "at": "2026-02-01"},
            {"master_cdf": "C1 ", "feeder_max_hc": 1.0},
            {"master_cdf": "C2", "feeder_max_hc": 1.0},
            {"master_cdf": "C2"},
        ],
    )
    circuits_df = grid.circuits().select(
        "utility_id", "circuit_id", "max_hosting_capacity_mw"
    )
    assert_rows(circuits_df, [("1", "C1", 9.0), ("2", "C1", 2.0)])


def test_derives_cost_technology_breakdown_and_quality_flag_for_installed_projects(
    grid_of,
):
    technology_mix = {"solarpv": 0.0001, "wind": 0.0, "other": NAN}
    grid = grid_of(
        utility1_install_der=[
            {
                "projectid": "a",
                "nameplaterating": 1.0,
                "totalchargescesir": 5.0,
                **technology_mix,
            },
            {"projectid": "a ", "nameplaterating": NAN},
            {"projectid": " ", "nameplaterating": 1.0},
        ],
        utility2_install_der=[{"der_id": "a", "der_nameplate_rating": 0.0}],
    )
    columns = ["interconnection_cost", "technology_breakdown_json", "data_quality_flag"]
    assert_rows(
        grid.installed().select("project_id", *columns),
        [
            (
                "a",
                5.0,
                '{"solar_pv_mw":1.0E-4,"wind_mw":0.0,"other_mw":"NaN"}',
                "VALID",
            ),
            ("a ", 0.0, "{}", "VALID"),
            ("a", None, None, "INVALID"),
        ],
    )


def test_deduplicates_projects_by_latest_date_preferring_installed_on_ties(grid_of):
    grid = grid_of(
        utility1_install_der=[
            {"projectid": "same day"},
            {"projectid": "planned again"},
        ],
        utility1_planned_der=[
            {
                "projectid": "same day",
                "projectstatus": "APPROVED",
                "at": "2026-01-01 23:00",
            },
            {
                "projectid": "planned again",
                "projectstatus": "IN_PROGRESS",
                "at": "2026-01-02",
            },
            {"projectid": "other case", "projectstatus": "In Progress "},
            {"projectid": None},
            {"projectid": None},
        ],
    )
    common_rows = [
        ("same day", "OPERATIONAL"),
        ("planned again", "PIPELINE"),
        (None, "FUTURE"),
    ]
    columns = ["project_id", "der_category"]
    assert_rows(
        grid.projects().select(*columns), [*common_rows, ("other case", "FUTURE")]
    )
    case_insensitive_df = with_options(grid, categorise_any_case=True).projects()
    assert_rows(
        case_insensitive_df.select(*columns), [*common_rows, ("other case", "PIPELINE")]
    )
    rules = {"planned_der": {"approved": "project_status = 'APPROVED'"}}
    assert with_options(grid, project_rules=rules).planned().count() == 1


def test_project_counts_join_on_exact_ids_and_are_null_when_unmatched(grid_of):
    grid = grid_of(
        utility1_circuits=[section_row("F1", "a", 1.0), section_row("F2", "b", 1.0)],
        utility1_install_der=[
            {"projectid": "moved", "projectcircuitid": "F2"},
            {"projectid": "moved", "projectcircuitid": "F1"},
            {"projectid": "padded", "projectcircuitid": " F2"},
        ],
        utility1_planned_der=[{"projectid": "moved", "projectcircuitid": "F1"}],
        utility2_install_der=[
            {"der_id": "elsewhere", "der_interconnection_location": "F2"}
        ],
    )
    columns = ["circuit_id", "installed_der_count", "planned_der_count"]
    assert_rows(
        grid.circuit_mart().select(*columns), [("F1", 1, 1), ("F2", None, None)]
    )
    trimmed_df = with_options(grid, trim_project_circuits=True).circuit_mart()
    assert_rows(trimmed_df.select(*columns), [("F1", 1, 1), ("F2", 1, None)])
