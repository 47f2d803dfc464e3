"""Silver-to-gold transformations: circuits with project counts, and the unified project list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feederlake.functions.projects import (
    INSTALLED,
    PLANNED,
    is_installed,
    normalize_status,
)
from feederlake.functions.text import has_text
from feederlake.options import ModelOptions
from feederlake.schemas import CIRCUIT_KEY, LOAD_ORDER

# Planned project statuses that are categorized as PIPELINE rather than FUTURE.
PIPELINE_STATUSES = ("APPROVED", "IN_PROGRESS")

# Deduplication order for projects: prefer the latest ingestion date, then installed over planned.
PROJECT_LIST_SEQUENCE = [LOAD_ORDER[0], "is_installed", *LOAD_ORDER[1:]]


def union_with_status(installed_df: DataFrame, planned_df: DataFrame) -> DataFrame:
    """Union both project tables, tagging rows with ``der_status``. Missing columns are null."""
    return installed_df.withColumn("der_status", F.lit(INSTALLED)).unionByName(
        planned_df.withColumn("der_status", F.lit(PLANNED)), allowMissingColumns=True
    )


def with_project_counts(
    circuits: DataFrame,
    installed_df: DataFrame,
    planned_df: DataFrame,
    keys: list[str] = CIRCUIT_KEY,
) -> DataFrame:
    """Add installed and planned project counts to each circuit, using null instead of 0.

    Both counts are computed in one aggregation before the join, so circuits with many projects
    do not skew it. ``circuits`` may be a streaming DataFrame.
    """
    projects = union_with_status(installed_df.select(*keys), planned_df.select(*keys))
    counts = (
        projects.filter(has_text("circuit_id"))
        .groupBy(*keys)
        .agg(
            F.nullifzero(F.count_if(is_installed()))
            .cast("int")
            .alias("installed_der_count"),
            F.nullifzero(F.count_if(~is_installed()))
            .cast("int")
            .alias("planned_der_count"),
        )
    )
    renamed_df = circuits.withColumnRenamed("data_source", "circuit_data_source")
    return renamed_df.join(counts, keys, "left")


def to_project_list_rows(
    installed_df: DataFrame, planned_df: DataFrame, options: ModelOptions
) -> DataFrame:
    """Convert batch or streaming silver project rows to gold project list rows.

    A project can appear more than once; deduplicate by :data:`PROJECT_LIST_SEQUENCE`.
    """
    status = (
        normalize_status() if options.categorise_any_case else F.col("project_status")
    )
    category = (
        F.when(is_installed(), "OPERATIONAL")
        .when(status.isin(*PIPELINE_STATUSES), "PIPELINE")
        .otherwise("FUTURE")
    )
    return (
        union_with_status(installed_df, planned_df)
        .drop("is_hybrid")
        .withColumns(
            {
                "der_category": category,
                "total_capacity_mw": F.col("nameplate_rating_mw"),
                "is_installed": is_installed(),
            }
        )
    )
