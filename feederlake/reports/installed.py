"""Regional totals and interconnection cost reports for installed projects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlake.functions.numbers import (
    finite,
    is_positive,
    or_zero,
    positive_or_null,
    sum_where,
)
from feederlake.functions.projects import size_band
from feederlake.operators.ordered import exact_median
from feederlake.plans.grid import open_grid
from feederlake.schemas import RATING
from feederlake.sources.datasets import read_dataset
from feederlake.storage.scratch import materialize

# Captures the five-digit ZIP code at the end of an address, allowing an optional ZIP+4 suffix.
_POSTAL_CODE_PATTERN = r" (\d{5})(?:-\d{4})?\z"


def der_by_region(
    spark: SparkSession, data_dir: str, utility_id: str = "2"
) -> DataFrame:
    """Roll up a utility's installed projects by county, by region and overall.

    Projects are located by the postal code in their service address. Those without a known
    postal code are grouped under ``Unknown``.
    """
    installed = (
        open_grid(spark, data_dir).installed().filter(F.col("utility_id") == utility_id)
    )
    postal_code = F.regexp_extract(F.trim("service_address"), _POSTAL_CODE_PATTERN, 1)
    postal_code_totals = installed.groupBy(postal_code.alias("postal_code")).agg(
        F.count("*").alias("project_count"),
        F.sum(positive_or_null(RATING)).alias("installed_mw"),
    )
    areas = read_dataset(spark, data_dir, "service_areas").filter("postal_code != ''")
    area_level = (
        F.when(F.grouping("region_name") == 1, "total")
        .when(F.grouping("county") == 1, "region")
        .otherwise("county")
    )
    return (
        postal_code_totals.join(areas, "postal_code", "left")
        .fillna("Unknown", ["region_name", "county"])
        .rollup("region_name", "county")
        .agg(
            area_level.alias("area_level"),
            F.sum("project_count").alias("project_count"),
            or_zero(F.sum("installed_mw")).alias("installed_mw"),
        )
        .select("area_level", "region_name", "county", "project_count", "installed_mw")
    )


def interconnection_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize billed interconnection costs against estimates by utility and project size."""
    cost = "interconnection_cost"
    group_keys = ["utility_id", "size_band"]
    estimate = or_zero(finite("cesir_estimate")) + or_zero(
        finite("system_upgrade_estimate")
    )
    billed = materialize(
        open_grid(spark, data_dir)
        .installed()
        .filter(is_positive(RATING) & is_positive(cost))
        .withColumns({"size_band": size_band(), "estimate": estimate})
        .select(*group_keys, RATING, cost, "estimate"),
        "billed-projects",
    )
    has_estimate = F.col("estimate") > 0
    cost_to_estimate = F.try_divide(
        sum_where(has_estimate, cost), sum_where(has_estimate, "estimate")
    )
    totals = billed.groupBy(*group_keys).agg(
        F.count("*").alias("project_count"),
        F.sum(cost).alias("total_cost"),
        (F.sum(cost) / F.sum(RATING)).alias("cost_per_mw"),
        F.count_if(has_estimate).alias("estimated_count"),
        cost_to_estimate.alias("cost_to_estimate"),
    )
    return totals.join(
        exact_median(billed, group_keys, cost, "median_cost"), group_keys
    ).select(
        *group_keys,
        "project_count",
        "total_cost",
        "cost_per_mw",
        "median_cost",
        "estimated_count",
        "cost_to_estimate",
    )
