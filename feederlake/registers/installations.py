"""Validation and capacity aggregates for the installation register."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feederlake.functions.dates import to_month_index, truncate_to_month, parse_date
from feederlake.functions.numbers import share_of_group_total
from feederlake.functions.text import has_text
from feederlake.registers.entries import get_latest_entries
from feederlake.sources.datasets import read_dataset
from feederlake.storage.catalog import Catalog

REFERENCE_DATE = datetime.date(2026, 1, 1)
# Commissioning dates more than this many days after the reference date are treated as typos.
MAX_DAYS_AHEAD = 730


def get_latest_installations(register_df: DataFrame) -> DataFrame:
    """Return the latest entry for each installation with a non-blank id."""
    return get_latest_entries(
        register_df.filter(has_text("installation_id")), "installation_id"
    )


def validate_installations(
    register_df: DataFrame, reference_date: datetime.date = REFERENCE_DATE
) -> DataFrame:
    """Return the latest entries with a capacity, a location and a plausible commissioning date."""
    return (
        get_latest_installations(register_df)
        .withColumn("commission_date", parse_date("commission_date"))
        .withColumn(
            "days_from_reference", F.datediff("commission_date", F.lit(reference_date))
        )
        .filter(F.isnotnull("capacity_kw") & has_text("location"))
        .filter(F.col("days_from_reference") <= MAX_DAYS_AHEAD)
        .select(
            "installation_id",
            "circuit_id",
            "technology_type",
            "capacity_kw",
            "commission_date",
            "days_from_reference",
            "location",
            "ingestion_timestamp",
        )
    )


def _read_latest_installations(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_installations(read_dataset(spark, data_dir, "installations"))


def _installation_count() -> Column:
    return F.count("*").alias("installation_count")


def installations_validated(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    reference_date: datetime.date = REFERENCE_DATE,
) -> DataFrame:
    """Write installations whose latest entry has a capacity, a location and a plausible date."""
    valid_df = validate_installations(
        read_dataset(spark, data_dir, "installations"), reference_date
    )
    catalog = Catalog.for_results(spark, data_dir, catalog_dir)
    return catalog.snapshot(
        "silver/installations", "Validated installed systems"
    ).replace(valid_df)


def installed_capacity_by_circuit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum installed capacity per circuit. The count includes systems without a valid capacity."""
    return (
        _read_latest_installations(spark, data_dir)
        .filter(has_text("circuit_id"))
        .groupBy("circuit_id")
        .agg(
            F.sum("capacity_kw").alias("total_installed_capacity_kw"),
            _installation_count(),
        )
    )


def installed_capacity_by_technology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total capacity, mean capacity and installation count per technology."""
    return (
        _read_latest_installations(spark, data_dir)
        .groupBy("technology_type")
        .agg(
            F.sum("capacity_kw").alias("total_capacity_kw"),
            F.avg("capacity_kw").alias("avg_capacity_kw"),
            _installation_count(),
        )
    )


def installed_capacity_by_circuit_technology(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Sum installed capacity by circuit and technology, with its share of the circuit total."""
    return (
        _read_latest_installations(spark, data_dir)
        .filter(has_text("circuit_id") & F.isnotnull("capacity_kw"))
        .groupBy("circuit_id", "technology_type")
        .agg(_installation_count(), F.sum("capacity_kw").alias("total_capacity_kw"))
        .withColumn(
            "circuit_share", share_of_group_total("total_capacity_kw", "circuit_id")
        )
    )


def installed_capacity_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate installations by substation name, ignoring case and extra spaces.

    Each substation is reported under its most frequent spelling.
    """
    totals_by_spelling = (
        _read_latest_installations(spark, data_dir)
        .filter(has_text("location") & F.isnotnull("capacity_kw"))
        .groupBy("location")
        .agg(F.count("*").alias("uses"), F.sum("capacity_kw").alias("capacity_kw"))
    )
    location_key = F.lower(F.regexp_replace(F.trim("location"), " +", " "))
    return totals_by_spelling.groupBy(location_key.alias("location_key")).agg(
        F.min_by("location", F.struct(-F.col("uses"), "location")).alias(
            "location_name"
        ),
        F.count("*").alias("spelling_count"),
        F.sum("uses").alias("installation_count"),
        F.sum("capacity_kw").alias("total_capacity_kw"),
    )


def installed_capacity_growth(
    spark: SparkSession, data_dir: str, reference_date: datetime.date = REFERENCE_DATE
) -> DataFrame:
    """Compute monthly, cumulative and trailing 12-month commissioned capacity per technology."""
    monthly_totals = (
        validate_installations(
            read_dataset(spark, data_dir, "installations"), reference_date
        )
        .groupBy(
            "technology_type",
            truncate_to_month("commission_date").alias("commission_month"),
        )
        .agg(_installation_count(), F.sum("capacity_kw").alias("added_kw"))
    )
    running_window = Window.partitionBy("technology_type").orderBy(
        to_month_index("commission_month")
    )
    return monthly_totals.withColumns(
        {
            "cumulative_kw": F.sum("added_kw").over(running_window),
            "trailing_year_kw": F.sum("added_kw").over(
                running_window.rangeBetween(-11, 0)
            ),
        }
    )
