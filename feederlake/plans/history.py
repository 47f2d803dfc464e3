"""History tables: SCD Type 2 circuits, the project change feed and point-in-time gold snapshots."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlake.operators.conform import union_all
from feederlake.operators.expectations import expect_or_drop
from feederlake.operators.keyed import (
    latest_per_key,
    build_scd2_versions,
    with_previous_state,
)
from feederlake.plans import gold
from feederlake.plans.grid import open_grid
from feederlake.plans.silver import CIRCUIT_EXPECTATIONS
from feederlake.schemas import (
    CIRCUIT_KEY,
    CIRCUIT_MEASURES,
    LOAD_ORDER,
    PROJECT_COUNTS,
    PROJECT_KEY,
)
from feederlake.sources.feeds import INSTALL_DER, PLANNED_DER
from feederlake.storage.catalog import Catalog
from feederlake.storage.tables import overwrite_routed_tables

QUARTER_ENDS = (
    datetime.date(2025, 9, 30),
    datetime.date(2025, 12, 31),
    datetime.date(2026, 3, 31),
)

PROJECT_DAY_KEY = [*PROJECT_KEY, "ingestion_date"]
_PUBLISHED_VALUE_COLUMNS = [
    "project_type",
    "nameplate_rating_mw",
    "circuit_id",
    "interconnection_cost",
]
_NOT_RETRACTED_PREDICATE = "change_type != 'retract'"


def circuit_history_scd2(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 audit history: one version per period of unchanged circuit measures."""
    states = expect_or_drop(
        open_grid(spark, data_dir).circuit_days(), CIRCUIT_EXPECTATIONS
    )
    history = build_scd2_versions(
        states, CIRCUIT_KEY, "ingestion_date", CIRCUIT_MEASURES
    )
    catalog = Catalog.for_results(spark, data_dir, catalog_dir)
    return catalog.snapshot(
        "silver/circuits_history", "Versions of every circuit"
    ).replace(history)


def der_change_feed(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Publish a daily change feed of installed project inserts and updates, skipping no-ops.

    Commits are append-only, so downstream consumers can read the table as a stream. Later runs
    append new changes and republish any day corrected by late-arriving data. A published change
    that turns out to be a no-op is republished as ``retract`` and excluded from the result.
    """
    installed_df = open_grid(spark, data_dir).project_versions(INSTALL_DER)
    states = latest_per_key(installed_df, PROJECT_DAY_KEY, LOAD_ORDER)
    daily_df = with_previous_state(
        states, PROJECT_KEY, "ingestion_date", _PUBLISHED_VALUE_COLUMNS
    ).select(
        *PROJECT_DAY_KEY,
        F.expr("IF(previous IS NULL, 'insert', 'update') AS change_type"),
        *_PUBLISHED_VALUE_COLUMNS,
        F.col("previous.nameplate_rating_mw").alias("previous_rating_mw"),
        F.col("previous.circuit_id").alias("previous_circuit_id"),
        "changed",
    )
    catalog = Catalog.for_results(spark, data_dir, catalog_dir)
    table = catalog.keyed(
        "silver/install_der_changes", PROJECT_DAY_KEY, "Daily project changes"
    )
    changes = daily_df.filter("changed").drop("changed")
    if table.exists():
        row_struct = F.struct(*changes.columns)
        published_df = (
            table.read()
            .filter(_NOT_RETRACTED_PREDICATE)
            .select(*PROJECT_DAY_KEY, row_struct.alias("published"))
        )
        changes = (
            daily_df.join(published_df, PROJECT_DAY_KEY, "full")
            .withColumn("change_type", F.expr("IF(changed, change_type, 'retract')"))
            .filter(F.coalesce(F.col("published") != row_struct, "changed"))
            .select(*changes.columns)
        )
    table.put(changes)
    return table.read().filter(_NOT_RETRACTED_PREDICATE)


def circuit_mart_as_of(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    as_of_dates: Sequence[datetime.date] = QUARTER_ENDS,
) -> DataFrame:
    """Backfill point-in-time snapshots of the gold circuit table for the given dates.

    Each date has its own snapshot table, so rebuilding one leaves the others untouched. Bronze is
    read once for all dates: a row is a candidate for every as-of date on or after its ingestion.
    """
    dates = sorted(set(as_of_dates))
    grid = open_grid(spark, data_dir)

    def get_latest_as_of(
        df: DataFrame, keys: list[str], order_by: list[str]
    ) -> DataFrame:
        exploded_df = df.withColumn("as_of_date", F.explode(F.lit(dates)))
        exploded_df = exploded_df.filter("ingestion_date <= as_of_date")
        return latest_per_key(exploded_df, ["as_of_date", *keys], order_by)

    # Section-level feeds fall back to the last valid day; circuit-level feeds do not.
    section_utility_ids = [feed.utility_id for feed in grid.feeds if feed.by_section]
    is_valid = F.col("data_quality_flag") == "VALID"
    daily_df = grid.circuit_days().filter(
        is_valid | ~F.col("utility_id").isin(section_utility_ids)
    )
    is_in_range = F.col("ingestion_date") <= dates[-1]
    circuits = get_latest_as_of(
        daily_df.filter(is_in_range), CIRCUIT_KEY, ["ingestion_date"]
    ).filter(is_valid)
    installed_df, planned_df = (
        get_latest_as_of(
            grid.project_versions(name).filter(is_in_range), PROJECT_KEY, LOAD_ORDER
        )
        for name in (INSTALL_DER, PLANNED_DER)
    )
    keys = ["as_of_date", *CIRCUIT_KEY]
    marts = gold.with_project_counts(circuits, installed_df, planned_df, keys).select(
        *keys,
        "max_hosting_capacity_mw",
        "num_segments",
        "ingestion_date",
        *PROJECT_COUNTS,
    )
    catalog = Catalog.for_results(spark, data_dir, catalog_dir)
    snapshots = {
        str(day): catalog.snapshot(f"gold/circuit_as_of/{day}") for day in dates
    }
    overwrite_routed_tables(
        marts.withColumn("snapshot", F.col("as_of_date")), "snapshot", snapshots
    )
    return union_all(table.read() for table in snapshots.values())
