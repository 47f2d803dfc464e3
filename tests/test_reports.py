"""Test data quality checks and reports on small synthetic inputs against hand-computed results."""

import pytest

from feederlake import jobs
from tests.support import NAN, assert_rows, day, write_tables


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, parameters=None, **tables):
        return job(spark, write_tables(tmp_path, **tables), **(parameters or {}))

    return run_job


def circuit(name, max_hc=5.0, min_hc=None):
    return {"master_cdf": name, "feeder_max_hc": max_hc, "feeder_min_hc": min_hc}


def installed(name, on="C1", mw=1.0, at="2026-01-01", **extra_fields):
    der_fields = {"der_interconnection_location": on, "der_nameplate_rating": mw}
    return {"der_id": name, "at": at, **der_fields, **extra_fields}


def plan_row(name, status="Planned", at="2026-01-01", on="C1", mw=1.0, **extra_fields):
    der_fields = {"der_interconnection_location": on, "der_nameplate_rating": mw}
    request_fields = {
        "interconnection_queue_request_id": name,
        "der_status": status,
        "at": at,
    }
    return {**request_fields, **der_fields, **extra_fields}


def section_row(name, feeder="F1", at="2026-01-01", **extra_fields):
    return {
        "nyhcpv_csv_nsection": name,
        "nyhcpv_csv_nfeeder": feeder,
        "at": at,
        **extra_fields,
    }


def test_siting_candidates_require_enough_headroom_after_active_projects(run):
    candidates_df = run(
        jobs.siting_candidates,
        {"required_mw": 2.0},
        utility2_circuits=[
            circuit("C1", 5.0, 4.0),
            circuit("C2", 3.0, 2.0),
            circuit("C3", 2.5),
            circuit("C4", 1.9),
            circuit("C5", NAN),
        ],
        utility2_install_der=[installed("a", mw=2.0)],
        utility2_planned_der=[
            plan_row("b"),
            plan_row("c", "Withdrawn", on="C2", mw=9.0),
        ],
    )
    assert_rows(
        candidates_df.select("circuit_id", "headroom_mw", "fits_anywhere"),
        [("C1", 2.0, False), ("C2", 3.0, True), ("C3", 2.5, None)],
    )


def test_malformed_circuit_ids_get_suggestions_from_same_utility(run):
    raw_circuit_ids = ["c1\t", "c1\t", "77", "C1", "F1", "other", " ", None]
    repairs_df = run(
        jobs.circuit_id_repairs,
        utility1_circuits=[section_row("s", nyhcpv_csv_fmaxhc=1.0)],
        utility2_circuits=[
            circuit("C1"),
            circuit("0077"),
            circuit("077"),
            circuit("0"),
        ],
        utility2_install_der=[
            installed(f"p{n}", circuit_id)
            for n, circuit_id in enumerate(raw_circuit_ids)
        ],
    )
    assert_rows(
        repairs_df, [("2", "c1\t", "C1", 1, 2, 2.0), ("2", "77", "0077", 2, 1, 1.0)]
    )


def test_detects_three_conflict_types_between_planned_and_installed_feeds(run):
    conflicts_df = run(
        jobs.project_state_conflicts,
        utility2_install_der=[
            installed(name) for name in ("fine", "revived", "resent")
        ],
        utility2_planned_der=[
            plan_row("fine", "Completed"),
            plan_row("missing", " completed"),
            plan_row("revived", "Cancelled"),
            plan_row("resent", at="2026-02-01"),
            plan_row("waiting"),
            plan_row(None, "Completed"),
        ],
    )
    assert dict(conflicts_df.select("project_id", "conflict").collect()) == {
        "missing": "COMPLETED_NOT_INSTALLED",
        "revived": "ABANDONED_BUT_INSTALLED",
        "resent": "LISTED_AS_PLANNED",
    }


def test_value_drift_detects_unit_change_and_skips_months_without_values(run):
    ratings_by_date = {
        "2026-01-01": [0.01, 0.02, 1.0, 1.5],
        "2026-02-01": [0.01, 1.0, 2.0, 0.5],
        "2026-03-01": [NAN, None],
        "2026-04-01": [10.0, 1000.0],
    }
    rows = [
        installed("p", mw=mw, at=date)
        for date, ratings in ratings_by_date.items()
        for mw in ratings
    ]
    assert_rows(
        run(jobs.feed_value_drift, utility2_install_der=rows).drop(
            "table_name", "column_name"
        ),
        [
            (day("2026-02-01"), day("2026-01-01"), 4, 0.25),
            (day("2026-04-01"), day("2026-02-01"), 2, 1.0),
        ],
    )


def test_same_day_duplicate_section_overstates_feeder_length(run):
    sections = [
        section_row("a", shape_length=10.0),
        section_row("a ", at="2026-01-01 12:00", shape_length=12.0),
        section_row("b", shape_length=5.0),
        section_row("a", at="2026-02-01", shape_length=12.0),
    ]
    assert_rows(
        run(jobs.redelivered_sections, utility1_circuits=sections),
        [("F1", day("2026-01-01"), 2, 1, 27.0, 17.0)],
    )


def test_queue_exit_curve_right_censors_open_projects(run):
    planned_rows = [
        *(plan_row(name) for name in ("built", "given up", "slow")),
        plan_row("built", "Completed", "2026-02-10"),
        plan_row("given up", "Withdrawn", "2026-04-01"),
        plan_row("young", at="2026-03-01"),
        plan_row("never open", "Completed"),
    ]
    assert_rows(
        run(jobs.queue_exit_curve, utility2_planned_der=planned_rows),
        [("2", 1, 4, 1, 0, 0.25, 0.0), ("2", 3, 2, 0, 1, 0.25, 0.375)],
    )


def test_feeders_are_grouped_transitively_by_shared_sections(run):
    section_feeder_pairs = [
        ("s1", "B"),
        ("s1", "C"),
        ("s2", "C"),
        ("s2", "A"),
        ("s3", "A"),
        (" ", "D"),
    ]
    groups_df = run(
        jobs.feeder_switching_groups,
        utility1_circuits=[section_row(*p) for p in section_feeder_pairs],
    )
    assert_rows(groups_df, [*((name, "A", 3, 3) for name in "ABC"), ("D", "D", 1, 0)])


def test_allocation_skips_oversized_request_and_grants_later_smaller_one(run):
    requests = [
        plan_row(f"r{n}", mw=mw, interconnection_queue_position=f"01/0{n}/2026 08:00")
        for n, mw in enumerate([2.5, 2.0, 1.5, 0.1], 1)
    ]
    allocation_df = run(
        jobs.queue_capacity_allocation,
        utility2_circuits=[circuit("C1")],
        utility2_install_der=[installed("a")],
        utility2_planned_der=requests,
    )
    assert_rows(
        allocation_df.select("queue_rank", "granted", "remaining_mw"),
        [(1, True, 1.5), (2, False, 1.5), (3, True, 0.0), (4, False, 0.0)],
    )
