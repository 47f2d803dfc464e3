"""Cross-layer checks for dropped rows and referential integrity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlake.functions.numbers import or_zero, positive_or_null
from feederlake.functions.projects import ABANDONED_STATUSES, COMPLETED, status_in
from feederlake.functions.text import has_text, is_blank
from feederlake.operators.joins import salted_join
from feederlake.plans import gold
from feederlake.plans.grid import open_grid
from feederlake.plans.silver import CIRCUIT_EXPECTATIONS
from feederlake.plans.steps import refresh_circuits
from feederlake.schemas import CIRCUIT_KEY, PROJECT_KEY, RATING
from feederlake.sources.feeds import CIRCUITS, filter_feeds
from feederlake.storage.catalog import Catalog
from feederlake.storage.scratch import materialize
from feederlake.storage.tables import overwrite_routed_tables


def circuit_expectation_metrics(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Refresh the silver circuits and count, per utility, the rows that pass and fail each rule.

    The failing rows are in ``silver.circuits_quarantine``, with the names of the rules.
    """
    catalog = Catalog.for_data(spark, data_dir, catalog_dir)
    refresh_circuits(catalog)
    all_circuits = catalog.circuits.read().unionByName(
        catalog.circuits_quarantine.read()
    )
    metrics = []
    for feed in filter_feeds(catalog.feeds, CIRCUITS):
        matches_utility = F.col("utility_id") == feed.utility_id
        for rule in CIRCUIT_EXPECTATIONS:
            failed = F.array_contains("failed_rules", rule)
            rule_metrics = F.struct(
                F.lit(feed.utility_id).alias("utility_id"),
                F.lit(rule).alias("expectation"),
                F.count_if(matches_utility & ~failed).alias("passed_rows"),
                F.count_if(matches_utility & failed).alias("failed_rows"),
            )
            metrics.append(rule_metrics)
    return all_circuits.agg(F.array(*metrics).alias("tallies")).select(
        F.inline("tallies")
    )


def der_orphans(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Write linked and orphaned projects to separate tables and return the orphans.

    An orphan matches no current circuit. Its reason is BLANK, PADDED (it would match once
    trimmed), CIRCUIT_DROPPED (the circuit was ingested but failed an expectation) or UNKNOWN.
    """
    grid = open_grid(spark, data_dir)
    source_circuits = grid.delivered_circuits().withColumnRenamed(
        "circuit_id", "trimmed_id"
    )
    columns = ["utility_id", "der_status", "project_id", "circuit_id"]
    projects = gold.union_with_status(grid.installed(), grid.planned()).select(
        *columns, F.trim("circuit_id").alias("trimmed_id")
    )
    is_current = F.col("is_current")
    reason = (
        F.when(is_blank("circuit_id"), "BLANK")
        .when(is_current.isNull(), "UNKNOWN")
        .when(~is_current, "CIRCUIT_DROPPED")
        .when(F.col("circuit_id") != F.col("trimmed_id"), "PADDED")
    )
    classified = salted_join(
        projects, source_circuits, ["utility_id", "trimmed_id"], ["project_id"]
    ).select(
        *columns,
        reason.alias("reason"),
        F.nvl2(reason, F.lit("no"), F.lit("yes")).alias("linked"),
    )
    catalog = Catalog.for_results(spark, data_dir, catalog_dir)
    linked_table = catalog.snapshot(
        "silver/der_linked", "Projects on a current circuit"
    )
    orphans_table = catalog.snapshot(
        "silver/der_orphans", "Projects that no circuit counts"
    )
    overwrite_routed_tables(
        classified, "linked", {"yes": linked_table, "no": orphans_table}
    )
    return orphans_table.read()


def circuit_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a matching circuit for each unknown circuit id in the project list.

    Matching ignores case, leading zeros, spaces, tabs and no-break spaces. If several circuits
    match, the lowest id by code point is suggested and ``candidate_count`` is greater than 1.
    """
    grid = open_grid(spark, data_dir)
    stripped_id = F.translate("circuit_id", " \t\N{NO-BREAK SPACE}", "")
    normalized_id = F.upper(F.regexp_replace(stripped_id, "^0+", "")).alias("loose_id")
    circuits = materialize(grid.circuits().select(*CIRCUIT_KEY), "circuit-ids")
    unmatched = (
        grid.projects()
        .groupBy(*CIRCUIT_KEY)
        .agg(
            F.count("*").alias("project_count"),
            or_zero(F.sum(positive_or_null(RATING))).alias("capacity_mw"),
        )
        .join(circuits, CIRCUIT_KEY, "anti")
    )
    suggestions = circuits.groupBy("utility_id", normalized_id).agg(
        F.min("circuit_id").alias("suggested_id"), F.count("*").alias("candidate_count")
    )
    return salted_join(
        unmatched.select("*", normalized_id).filter("loose_id != ''"),
        suggestions,
        ["utility_id", "loose_id"],
        spread_by=["circuit_id"],
        how="inner",
    ).select(
        *CIRCUIT_KEY, "suggested_id", "candidate_count", "project_count", "capacity_mw"
    )


def project_state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find projects whose state conflicts between a utility's planned and installed feeds.

    The conflict is COMPLETED_NOT_INSTALLED, ABANDONED_BUT_INSTALLED, or LISTED_AS_PLANNED when a
    planned record was ingested after the installed record and supersedes it in the project list.
    """
    grid = open_grid(spark, data_dir)
    installed = grid.installed().select(
        *PROJECT_KEY, F.col("ingestion_date").alias("installed_on")
    )
    planned_on = F.col("ingestion_date")
    installed_on = F.col("installed_on")
    conflict = (
        F.when(installed_on.isNull() & status_in(COMPLETED), "COMPLETED_NOT_INSTALLED")
        .when(
            installed_on.isNotNull() & status_in(ABANDONED_STATUSES),
            "ABANDONED_BUT_INSTALLED",
        )
        .when(planned_on > installed_on, "LISTED_AS_PLANNED")
    )
    return (
        grid.planned()
        .filter(has_text("project_id"))
        .join(installed, PROJECT_KEY, "left")
        .filter(conflict.isNotNull())
        .select(
            *PROJECT_KEY,
            conflict.alias("conflict"),
            "project_status",
            RATING,
            planned_on.alias("planned_on"),
            installed_on,
        )
    )
