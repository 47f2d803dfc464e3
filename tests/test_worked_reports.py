"""Edge-case tests for the report jobs, using synthetic rows and hand-calculated expected results."""

from feederlake import jobs
from tests.rows import (
    installed_der_row,
    circuit,
    feeder_row,
    installation_row,
    planned_der_row,
    project_row,
    section_row,
)
from tests.support import INF, NAN, assert_rows, day, moment

JANUARY, FEBRUARY, MARCH, APRIL = (f"2026-0{month}-01" for month in range(1, 5))


def test_technology_values(run):
    result_df = run(
        jobs.technology_values,
        utility2_install_der=[
            {"der_type": name} for name in ("pv", "pv", "pv ", "hydro", None)
        ],
        installations=[{"technology_type": name} for name in ("pv", "Hydro")],
    )
    unmapped_rows = [(name, name, False, 1, 1) for name in ("pv ", "hydro", None)]
    assert_rows(
        result_df,
        [("pv", "Solar", True, 3, 2), ("Hydro", "Hydro", True, 1, 1), *unmapped_rows],
    )


def test_planned_vs_installed(run):
    result_df = run(
        jobs.planned_vs_installed,
        utility2_install_der=[
            installed_der_row("a", "C", 2.0),
            installed_der_row("b", "C", 0.0),
            installed_der_row("c", " ", 1.0),
        ],
        utility2_planned_der=[
            planned_der_row("a", "C", 9.0),
            planned_der_row("d", "C", 1.0, "Completed"),
            planned_der_row("e", "C", 5.0, " withdrawn "),
            planned_der_row("f", "C ", 3.0),
        ],
    )
    assert_rows(
        result_df, [("2", "C", 1, 2.0, 1, 1.0, 0.5), ("2", "C ", 0, 0.0, 1, 3.0, None)]
    )


def test_technology_mix(run):
    mw_by_der_type = {"PV": 1.0, "solar": 2.0, None: 1.0, "Wind": INF}
    result_df = run(
        jobs.technology_mix,
        utility2_install_der=[
            installed_der_row(str(der_type), "C", mw, der_type)
            for der_type, mw in mw_by_der_type.items()
        ],
        utility2_planned_der=[
            planned_der_row(status, "C", 1.0, status, der_type="bess")
            for status in ("APPROVED", "Approved")
        ],
    )
    assert_rows(
        result_df.drop("utility_id"),
        [
            ("OPERATIONAL", "Solar", 2, 3.0, 0.75),
            ("OPERATIONAL", None, 1, 1.0, 0.25),
            ("PIPELINE", "Battery", 1, 1.0, 1.0),
            ("FUTURE", "Battery", 1, 1.0, 1.0),
        ],
    )


def test_technology_breakdown_mix(run):
    rows = [
        project_row("a", solarpv=1.0, wind=1.0),
        project_row("b", solarpv=2.0, wind=0.0, hydro=NAN),
    ]
    result_df = run(
        jobs.technology_breakdown_mix, utility1_install_der=[*rows, project_row("c")]
    )
    expected = [("solar_pv_mw", 2, 1, 3.0, 0.75), ("wind_mw", 1, 1, 1.0, 0.25)]
    assert_rows(result_df.drop("der_status"), expected)


def test_hosting_headroom(run):
    capacities = {"a": 0.099999, "b": 0.1, "c": 0.3, "d": 0.300001, "unknown": NAN}
    result_df = run(
        jobs.hosting_headroom,
        utility2_circuits=[
            *(circuit(*row) for row in capacities.items()),
            circuit("idle", 0.0),
        ],
        utility2_install_der=[
            installed_der_row(circuit_id, circuit_id, 0.1) for circuit_id in capacities
        ],
        utility2_planned_der=[
            *(
                planned_der_row(f"plan {circuit_id}", circuit_id, 0.2)
                for circuit_id in capacities
            ),
            planned_der_row("given up", "d", 1.0, "CANCELLED"),
            planned_der_row("padded", "d ", 1.0),
        ],
    )
    assert_rows(
        result_df.select("circuit_id", "headroom_mw", "assessment"),
        [
            ("a", -0.200001, "EXCEEDED"),
            ("b", -0.2, "OVERSUBSCRIBED"),
            ("c", 0.0, "FULL"),
            ("d", 0.000001, "AVAILABLE"),
            ("idle", 0.0, "FULL"),
        ],
    )


def test_der_by_region(run):
    mw_by_address = {
        "a 10001": 1.0,
        "b 10001-1234 ": 2.0,
        "c 10002": NAN,
        "d10001": 4.0,
        "e 99999": 8.0,
    }
    county_by_postal_code = {"10001": "East", "10002": "West"}
    result_df = run(
        jobs.der_by_region,
        utility2_install_der=[
            installed_der_row(address, "C", mw, service_street_address=address)
            for address, mw in mw_by_address.items()
        ],
        service_areas=[
            {"postal_code": postal_code, "county": county, "region_name": "N"}
            for postal_code, county in county_by_postal_code.items()
        ],
    )
    assert_rows(
        result_df,
        [
            ("county", "N", "East", 2, 3.0),
            ("county", "N", "West", 1, 0.0),
            ("county", "Unknown", "Unknown", 2, 12.0),
            ("region", "N", None, 3, 3.0),
            ("region", "Unknown", None, 2, 12.0),
            ("total", None, None, 5, 15.0),
        ],
    )


def test_installed_capacity_by_location(run):
    locations = [
        "École  Nord",
        "école nord ",
        "école nord ",
        "Ecole Nord",
        "ECOLE NORD",
        " ",
    ]
    rows = [
        installation_row(str(i), "2", location) for i, location in enumerate(locations)
    ]
    rows += [
        installation_row("lapsed", "5", "Sud"),
        installation_row("lapsed", "0", "Sud"),
    ]
    result_df = run(jobs.installed_capacity_by_location, installations=rows)
    expected = [
        ("école nord", "école nord ", 2, 3, 6.0),
        ("ecole nord", "ECOLE NORD", 2, 2, 4.0),
    ]
    assert_rows(result_df, expected)


def test_circuit_der_roster(run):
    mw_by_project = {"b": 1.0, "Z": 1.0, "a": INF, "big": 2.0, "minus": -1.0}
    result_df = run(
        jobs.circuit_der_roster,
        utility2_circuits=[circuit("C", 5.0), circuit("idle", 1.0)],
        utility2_install_der=[
            installed_der_row(project_id, "C", mw)
            for project_id, mw in mw_by_project.items()
        ],
        utility2_planned_der=[
            planned_der_row(None, "C", 1.0),
            planned_der_row("padded", " C", 9.0),
        ],
    )
    expected = enumerate(["big", "Z", "b", None, "minus", "a"], 1)
    assert_rows(result_df.select("size_rank", "project_id"), expected)


def test_feeder_bottleneck_sections(run):
    latest_sections = [
        ("b", 1.0),
        ("a", 1.0),
        ("c", 1.0),
        ("z", 5.0),
        (" z", 0.0),
        ("n", -1.0),
        (" ", 0.0),
    ]
    rows = [section_row("F", *row, at=FEBRUARY) for row in latest_sections] + [
        section_row("F", "old", 0.0)
    ]
    rows += [section_row("G", "a", 1.0), section_row("G", "a", NAN, at=FEBRUARY)]
    result_df = run(jobs.feeder_bottleneck_sections, utility1_circuits=rows)
    expected = [("F", 1, "z", 0.0), ("F", 2, "a", 1.0), ("F", 3, "b", 1.0)]
    assert_rows(result_df.drop("shape_length", "ingestion_date"), expected)


def test_interconnection_cost_summary(run):
    result_df = run(
        jobs.interconnection_cost_summary,
        utility1_install_der=[
            project_row(
                "a",
                "F",
                0.05,
                totalchargescesir=10.0,
                cesir_est=20.0,
                systemupgrade_est=NAN,
            ),
            project_row(
                "b", "F", 0.05, totalchargescesir=10.0, totalchargesconstruction=30.0
            ),
            project_row("c", "F", 1.0, totalchargesconstruction=7.0),
            project_row("free", "F", 1.0),
        ],
        utility2_install_der=[
            installed_der_row("d", "C", 1.25, interconnection_cost=5.0)
        ],
    )
    assert_rows(
        result_df,
        [
            ("1", "small", 2, 50.0, 500.0, 25.0, 1, 0.5),
            ("1", "medium", 1, 7.0, 7.0, 7.0, 0, None),
            ("2", "large", 1, 5.0, 4.0, 5.0, 0, None),
        ],
    )


def test_circuit_history_scd2(run):
    snapshots = [
        (NAN, "2026-05-01"),
        (NAN, JANUARY),
        (None, FEBRUARY),
        (7.0, MARCH),
        (NAN, MARCH),
    ]
    rows = [
        circuit("C", mw, at=ingested_at)
        for mw, ingested_at in [*snapshots, (2.0, APRIL)]
    ]
    result_df = run(jobs.circuit_history_scd2, utility2_circuits=rows)
    assert_rows(
        result_df.select(
            "version_no",
            "max_hosting_capacity_mw",
            "valid_from",
            "valid_to",
            "is_current",
        ),
        [
            (1, NAN, day(JANUARY), day(APRIL), False),
            (2, 2.0, day(APRIL), day("2026-05-01"), False),
            (3, NAN, day("2026-05-01"), None, True),
        ],
    )


def test_segment_delivery_diff(run):
    before = [
        ("F", "same", NAN),
        ("F", "resized", None),
        ("F", "moved", 1.0),
        ("G", "gone", 1.0),
    ]
    after = [
        ("F", "same", 3.0),
        ("F", " same", NAN),
        ("F", "resized", 1.0),
        ("G", "moved", 1.0),
    ]
    rows = [section_row(*row) for row in before] + [
        section_row(*row, at=MARCH) for row in after
    ]
    delivery_dates = day(MARCH), day(JANUARY)
    result_df = run(jobs.segment_delivery_diff, utility1_circuits=rows)
    assert_rows(
        result_df,
        [("F", *delivery_dates, 0, 1, 1, 1), ("G", *delivery_dates, 1, 1, 0, 0)],
    )


def test_hosting_capacity_trend(run):
    later_rows = [
        circuit("C", NAN, at=FEBRUARY),
        circuit("D", 4.0, at="2026-03-31"),
        circuit("D", 9.0, at=MARCH),
    ]
    result_df = run(
        jobs.hosting_capacity_trend,
        utility1_circuits=[feeder_row("F", 5.0), feeder_row("F", 1.0)],
        utility2_circuits=[
            circuit("C", 5.0),
            circuit("C", 1.0),
            circuit("D", 2.0),
            *later_rows,
        ],
    )
    first_month = day(JANUARY)
    assert_rows(
        result_df,
        [
            ("1", first_month, 1, 0, 5.0),
            ("2", first_month, 2, 0, 3.0),
            ("2", day(MARCH), 2, 1, 5.0),
        ],
    )


def test_project_status_transitions(run):
    status_history = [
        "Planned",
        " PLANNED",
        " ",
        "In Progress",
        "planned",
        "IN_PROGRESS",
    ]
    rows = [
        planned_der_row("a", der_status=status, at=f"2026-01-0{i}")
        for i, status in enumerate(status_history, 1)
    ]
    rows += [
        planned_der_row("b", der_status="On Hold"),
        planned_der_row("b", der_status="Planned"),
    ]
    result_df = run(jobs.project_status_transitions, utility2_planned_der=rows)
    expected = [
        ("PLANNED", "IN_PROGRESS", 2, 1, 2.0),
        ("IN_PROGRESS", "PLANNED", 1, 1, 1.0),
    ]
    assert_rows(result_df.drop("utility_id"), expected)


def test_schedule_slippage(run):
    planned_dates_by_project = {
        "returned": ["06/01/2026", "07/01/2026", "06/01/2026"],
        "earlier": ["06/01/2026", "soon", "05/30/2026"],
        "kept": ["06/01/2026", "06/01/2026", None],
    }
    rows = [
        planned_der_row(
            project_id, planned_installation_date=planned_date, at=ingested_at
        )
        for project_id, dates in planned_dates_by_project.items()
        for planned_date, ingested_at in zip(
            dates, (JANUARY, FEBRUARY, MARCH), strict=True
        )
    ]
    original_date = day("2026-06-01")
    assert_rows(
        run(jobs.schedule_slippage, utility2_planned_der=rows),
        [
            ("2", "returned", original_date, original_date, 0, 2),
            ("2", "earlier", original_date, day("2026-05-30"), -2, 1),
        ],
    )


def test_hosting_capacity_at_request(run):
    request_times = {
        "early": "12/31/2025 23:59",
        "just": "01/01/2026 00:00",
        "late": "03/01/2026 00:00",
    }
    result_df = run(
        jobs.hosting_capacity_at_request,
        utility2_circuits=[
            circuit("C", 2.0),
            circuit("C ", 1.0, at=FEBRUARY),
            circuit("C", NAN, at=MARCH),
        ],
        utility2_planned_der=[
            planned_der_row(
                project_id, " C", 2.0, interconnection_queue_position=requested_at
            )
            for project_id, requested_at in request_times.items()
        ],
    )
    assert_rows(
        result_df.select("project_id", "capacity_mw", "capacity_loaded_at", "fitted"),
        [
            ("early", None, None, None),
            ("just", 2.0, moment(JANUARY), True),
            ("late", 1.0, moment(FEBRUARY), False),
        ],
    )


def test_installed_capacity_growth(run):
    kw_by_install_date = {
        "2024-01-31": "1",
        "2024-12-01": "2",
        "2025-01-01": "4",
        "2028-01-02": "8",
    }
    rows = [
        installation_row(install_date, kw, "North", install_date, "pv")
        for install_date, kw in kw_by_install_date.items()
    ]
    assert_rows(
        run(jobs.installed_capacity_growth, installations=rows),
        [
            ("Solar", day("2024-01-01"), 1, 1.0, 1.0, 1.0),
            ("Solar", day("2024-12-01"), 1, 2.0, 3.0, 3.0),
            ("Solar", day("2025-01-01"), 1, 4.0, 7.0, 6.0),
        ],
    )


def test_planned_capacity_calendar(run):
    mw_by_planned_date = {
        "05/25/2026": 1.0,
        "05/26/2026": 2.0,
        "07/01/2026": 4.0,
        "someday": 8.0,
    }
    rows = [
        planned_der_row(planned_date, "C", mw, None, planned_date)
        for planned_date, mw in mw_by_planned_date.items()
    ]
    rows.append(planned_der_row("done", "C", 9.0, " completed", "05/01/2026"))
    result_df = run(jobs.planned_capacity_calendar, utility2_planned_der=rows)
    expected = [
        (day(APRIL), 2, 3.0, 1.0),
        (day("2026-07-01"), 1, 4.0, 0.0),
        (None, 1, 8.0, 0.0),
    ]
    assert_rows(result_df.drop("utility_id", "der_category"), expected)


def test_stale_hosting_analyses(run):
    refresh_times = {
        "fresh": "2025/05/24 23:00:00-05",
        "b": "2025/05/24 23:00:00Z",
        "a": "",
        "z": None,
    }
    result_df = run(
        jobs.stale_hosting_analyses,
        utility2_circuits=[
            circuit(circuit_id, 1.0, refreshed_at)
            for circuit_id, refreshed_at in refresh_times.items()
        ],
        utility2_planned_der=[
            planned_der_row("p", "z", 1.5),
            planned_der_row("q", "b", 9.0, "Completed"),
        ],
    )
    expected = [("z", None, 1, 1.5, 1), ("a", None, 0, 0.0, 2), ("b", 366, 0, 0.0, 3)]
    assert_rows(result_df.drop("utility_id", "hca_refresh_date"), expected)


def test_queue_capacity_allocation_handles_very_large_values(run):
    mw_by_project = {"a": 5e21, "b": 1.1e21, "c": 1e300, "d": 0.9e21, "e": 1.0}
    rows = [
        planned_der_row(project_id, "huge", mw)
        for project_id, mw in mw_by_project.items()
    ] + [planned_der_row("f", "small", 1e308)]
    circuits = [circuit("huge", 2e21), circuit("small", 2.0)]
    result_df = run(
        jobs.queue_capacity_allocation,
        utility2_circuits=circuits,
        utility2_planned_der=rows,
    )
    expected = [
        (False, 2e21),
        (True, 9e20),
        (False, 9e20),
        (True, 0.0),
        (False, 0.0),
        (False, 2.0),
    ]
    assert (
        result_df.orderBy("project_id").select("granted", "remaining_mw").collect()
        == expected
    )


def test_circuit_saturation_forecast_includes_far_future_projects(run):
    result_df = run(
        jobs.circuit_saturation_forecast,
        utility2_circuits=[circuit("C", 2.0)],
        utility2_planned_der=[planned_der_row("far", "C", 50.0, None, "12/31/2099")],
    )
    forecast_df = result_df.select("expected_queue_mw", "saturation_month", "basis")
    assert_rows(forecast_df, [(25.0, day("2099-12-01"), "QUEUE")])
