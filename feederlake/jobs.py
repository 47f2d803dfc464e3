"""Registry of all jobs. Each takes a SparkSession and a data directory and returns a DataFrame."""

from feederlake.models.cancellation import project_cancellation_risk
from feederlake.models.clusters import circuit_clusters
from feederlake.models.costs import interconnection_cost_model
from feederlake.models.deliveries import queue_delivery_forecast
from feederlake.models.saturation import (
    circuit_saturation_forecast,
    saturation_trend_backtest,
)
from feederlake.plans.history import (
    circuit_history_scd2,
    circuit_mart_as_of,
    der_change_feed,
)
from feederlake.plans.layers import (
    gold_circuit,
    gold_circuit_der,
    silver_circuits,
    silver_circuits_scd,
    silver_install_der,
    silver_planned_der,
)
from feederlake.plans.replay import (
    bronze_ingest_all_feeds,
    bronze_ingest_inferred,
    bronze_ingest_segments,
    bronze_schema_evolution,
    files_to_circuit_mart,
    files_to_der_mart,
    gold_circuit_metrics,
    load_files_by_suffix,
    monthly_update,
    onboard_third_utility,
    onboard_third_utility_projects,
    withdraw_deliveries,
)
from feederlake.quality.deliveries import (
    bronze_header_drift,
    bronze_infer_extra_types,
    bronze_rescued_cells,
    resent_files,
)
from feederlake.quality.duplicates import duplicate_installation_clusters
from feederlake.quality.feeds import (
    date_parse_failures,
    feed_column_profile,
    feed_value_drift,
    feeder_consistency_audit,
    redelivered_sections,
    technology_breakdown_mismatch,
    upsert_tie_conflicts,
)
from feederlake.quality.integrity import (
    circuit_expectation_metrics,
    circuit_id_repairs,
    der_orphans,
    project_state_conflicts,
)
from feederlake.quality.quarantine import project_rules_quarantine
from feederlake.quality.reconciliation import layer_reconciliation
from feederlake.quality.sampling import qa_sample_by_circuit
from feederlake.registers.checks import duplicate_keys, expectations_report
from feederlake.registers.installations import (
    installations_validated,
    installed_capacity_by_circuit,
    installed_capacity_by_circuit_technology,
    installed_capacity_by_location,
    installed_capacity_by_technology,
    installed_capacity_growth,
)
from feederlake.registers.loads import (
    circuit_loads_validated,
    circuit_utilization,
    segment_load_rollup,
)
from feederlake.registers.planned import (
    planned_capacity_by_circuit,
    planned_projects_validated,
)
from feederlake.reports.capacity import (
    circuit_der_roster,
    der_penetration,
    hosting_headroom,
    planned_vs_installed,
    siting_candidates,
    stale_hosting_analyses,
)
from feederlake.reports.connections import connection_backlog, promise_reliability
from feederlake.reports.estimates import (
    approx_heavy_circuits,
    approx_hosting_quantiles,
    approx_section_coverage,
)
from feederlake.reports.installed import der_by_region, interconnection_cost_summary
from feederlake.reports.queue import (
    hosting_capacity_at_request,
    queue_capacity_allocation,
    queue_exit_curve,
)
from feederlake.reports.sections import (
    feeder_bottleneck_sections,
    feeder_switching_groups,
    segment_delivery_diff,
)
from feederlake.reports.technology import (
    technology_breakdown_mix,
    technology_mix,
    technology_values,
)
from feederlake.reports.timelines import (
    hosting_capacity_trend,
    planned_capacity_calendar,
    project_status_transitions,
    schedule_slippage,
)
from feederlake.streaming.monitors import (
    stream_feed_quality_daily,
    stream_request_screening,
)
from feederlake.streaming.summaries import (
    stream_der_counts,
    stream_planned_to_installed,
    stream_segment_rollup,
)

__all__ = [
    "approx_heavy_circuits",
    "approx_hosting_quantiles",
    "approx_section_coverage",
    "bronze_header_drift",
    "bronze_infer_extra_types",
    "bronze_ingest_all_feeds",
    "bronze_ingest_inferred",
    "bronze_ingest_segments",
    "bronze_rescued_cells",
    "bronze_schema_evolution",
    "circuit_clusters",
    "circuit_der_roster",
    "circuit_expectation_metrics",
    "circuit_history_scd2",
    "circuit_id_repairs",
    "circuit_loads_validated",
    "circuit_mart_as_of",
    "circuit_saturation_forecast",
    "circuit_utilization",
    "connection_backlog",
    "date_parse_failures",
    "der_by_region",
    "der_change_feed",
    "der_orphans",
    "der_penetration",
    "duplicate_installation_clusters",
    "duplicate_keys",
    "expectations_report",
    "feed_column_profile",
    "feed_value_drift",
    "feeder_bottleneck_sections",
    "feeder_consistency_audit",
    "feeder_switching_groups",
    "files_to_circuit_mart",
    "files_to_der_mart",
    "gold_circuit",
    "gold_circuit_der",
    "gold_circuit_metrics",
    "hosting_capacity_at_request",
    "hosting_capacity_trend",
    "hosting_headroom",
    "installations_validated",
    "installed_capacity_by_circuit",
    "installed_capacity_by_circuit_technology",
    "installed_capacity_by_location",
    "installed_capacity_by_technology",
    "installed_capacity_growth",
    "interconnection_cost_model",
    "interconnection_cost_summary",
    "layer_reconciliation",
    "load_files_by_suffix",
    "monthly_update",
    "onboard_third_utility",
    "onboard_third_utility_projects",
    "planned_capacity_by_circuit",
    "planned_capacity_calendar",
    "planned_projects_validated",
    "planned_vs_installed",
    "project_cancellation_risk",
    "project_rules_quarantine",
    "project_state_conflicts",
    "project_status_transitions",
    "promise_reliability",
    "qa_sample_by_circuit",
    "queue_capacity_allocation",
    "queue_delivery_forecast",
    "queue_exit_curve",
    "redelivered_sections",
    "resent_files",
    "saturation_trend_backtest",
    "schedule_slippage",
    "segment_delivery_diff",
    "segment_load_rollup",
    "silver_circuits",
    "silver_circuits_scd",
    "silver_install_der",
    "silver_planned_der",
    "siting_candidates",
    "stale_hosting_analyses",
    "stream_der_counts",
    "stream_feed_quality_daily",
    "stream_planned_to_installed",
    "stream_request_screening",
    "stream_segment_rollup",
    "technology_breakdown_mismatch",
    "technology_breakdown_mix",
    "technology_mix",
    "technology_values",
    "upsert_tie_conflicts",
    "withdraw_deliveries",
]
