"""Test the physical plan properties that the jobs rely on to scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from feederlake import jobs
from feederlake.plans.grid import open_grid

pytestmark = pytest.mark.usefixtures("spread_out")

# These jobs materialize nothing, so the result's query plan covers all of their work.
REPORTS = [
    jobs.approx_heavy_circuits,
    jobs.approx_hosting_quantiles,
    jobs.bronze_header_drift,
    jobs.circuit_utilization,
    jobs.date_parse_failures,
    jobs.der_by_region,
    jobs.der_penetration,
    jobs.duplicate_keys,
    jobs.feed_column_profile,
    jobs.feed_value_drift,
    jobs.feeder_bottleneck_sections,
    jobs.feeder_consistency_audit,
    jobs.hosting_capacity_trend,
    jobs.hosting_headroom,
    jobs.installed_capacity_by_location,
    jobs.installed_capacity_growth,
    jobs.project_state_conflicts,
    jobs.project_status_transitions,
    jobs.queue_exit_curve,
    jobs.redelivered_sections,
    jobs.schedule_slippage,
    jobs.segment_delivery_diff,
    jobs.siting_candidates,
    jobs.technology_breakdown_mix,
    jobs.upsert_tie_conflicts,
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


@pytest.mark.parametrize("report", REPORTS)
def test_report_avoids_single_partition_cross_join_broadcast_and_python_udfs(
    spark, sample_dir, plan_of, report
):
    plan = plan_of(report(spark, sample_dir))
    assert not re.findall("SinglePartition|CartesianProduct|Broadcast|EvalPython", plan)


def test_projects_drop_old_versions_before_a_single_shuffle(spark, sample_dir, plan_of):
    operators = get_plan_operators(plan_of(open_grid(spark, sample_dir).projects()))
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_report_prunes_unused_columns(spark, sample_dir, plan_of):
    scanned_columns = get_scanned_columns(
        plan_of(jobs.hosting_headroom(spark, sample_dir))
    )
    assert {"nyhcpv_csv_fmaxhc", "nameplaterating"} <= scanned_columns
    assert not scanned_columns & {"nyhcpv_csv_fnotes", "nyhcpv_csv_nsection"}
    assert not scanned_columns & {"solarpv", "der_status_rationale"}


def test_single_utility_report_does_not_scan_other_utility(spark, sample_dir, plan_of):
    scanned_columns = get_scanned_columns(
        plan_of(jobs.der_by_region(spark, sample_dir))
    )
    assert "der_id" in scanned_columns
    assert "projectid" not in scanned_columns


def test_project_table_join_reuses_existing_partitioning(spark, sample_dir, plan_of):
    assert (
        get_plan_operators(
            plan_of(jobs.project_state_conflicts(spark, sample_dir))
        ).count("Exchange")
        == 2
    )


@pytest.mark.parametrize(
    ("job", "most_scans"),
    [
        (jobs.layer_reconciliation, 6),
        (jobs.circuit_saturation_forecast, 8),
        (jobs.saturation_trend_backtest, 14),
    ],
)
def test_scan_count_of_the_six_feeds_is_bounded(
    spark, sample_dir, plan_of, monkeypatch, job, most_scans
):
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        plans.append(plan_of(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    plans.append(plan_of(job(spark, sample_dir)))
    assert (
        6 <= len(re.findall(r"Location: .*/utility\d_", "".join(plans))) <= most_scans
    )
