"""Validation and capacity aggregates for the planned project register."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlake.functions.dates import parse_date
from feederlake.functions.text import has_text
from feederlake.options import DEFAULT_AS_OF
from feederlake.registers.entries import get_latest_entries
from feederlake.sources.datasets import read_dataset
from feederlake.storage.catalog import Catalog

# Statuses of active plans, matched exactly against the values in the register.
ACTIVE_STATUSES = ("Planned", "Approved")


def get_active_plans(register_df: DataFrame) -> DataFrame:
    """Return the plans whose latest entry has an active status and a circuit id."""
    latest = get_latest_entries(
        register_df.filter(F.isnotnull("project_id")), "project_id"
    )
    return latest.filter(
        F.col("project_status").isin(*ACTIVE_STATUSES) & has_text("circuit_id")
    )


def validate_plans(
    register_df: DataFrame, as_of: datetime.date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the active plans with a capacity and a commissioning date after ``as_of``."""
    return (
        get_active_plans(register_df)
        .withColumn("planned_commission_date", parse_date("planned_commission_date"))
        .filter(F.isnotnull("capacity_kw") & (F.col("planned_commission_date") > as_of))
        .drop("record_id")
    )


def planned_projects_validated(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    as_of: datetime.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write plans whose latest entry is active with a capacity, a circuit id and a future date."""
    valid_df = validate_plans(read_dataset(spark, data_dir, "planned_projects"), as_of)
    catalog = Catalog.for_results(spark, data_dir, catalog_dir)
    return catalog.snapshot(
        "silver/planned_projects", "Validated planned projects"
    ).replace(valid_df)


def planned_capacity_by_circuit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum active plan capacity per circuit. The count includes plans without a valid capacity."""
    plans = get_active_plans(read_dataset(spark, data_dir, "planned_projects"))
    return plans.groupBy("circuit_id").agg(
        F.sum("capacity_kw").alias("total_planned_capacity_kw"),
        F.count("*").alias("project_count"),
    )
