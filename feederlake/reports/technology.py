"""Reports on installed and planned capacity by technology."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlake.functions.numbers import is_positive, share_of_group_total
from feederlake.functions.projects import KNOWN_TECHNOLOGIES, normalize_technology
from feederlake.operators.conform import union_all
from feederlake.plans.grid import open_grid
from feederlake.schemas import RATING
from feederlake.sources.datasets import read_dataset
from feederlake.sources.feeds import INSTALL_DER, PLANNED_DER, filter_feeds


def technology_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each technology's share of capacity per utility and planning category."""
    technology = normalize_technology("project_type").alias("technology")
    return (
        open_grid(spark, data_dir)
        .rated_projects()
        .groupBy("utility_id", "der_category", technology)
        .agg(F.count("*").alias("project_count"), F.sum(RATING).alias("capacity_mw"))
        .withColumn(
            "capacity_share",
            share_of_group_total("capacity_mw", "utility_id", "der_category"),
        )
    )


def technology_breakdown_mix(
    spark: SparkSession, data_dir: str, utility_id: str = "1"
) -> DataFrame:
    """Compute a utility's detailed technology mix, exploding hybrid projects into components."""
    breakdown = F.from_json("technology_breakdown_json", "map<string, double>")
    components = (
        open_grid(spark, data_dir)
        .projects()
        .filter(F.col("utility_id") == utility_id)
        .withColumn("parts", F.map_filter(breakdown, lambda _, mw: is_positive(mw)))
        .withColumn("is_hybrid", F.size("parts") > 1)
        .select(
            "der_status",
            "is_hybrid",
            F.explode_outer("parts").alias("technology", "mw"),
        )
        .filter(F.isnotnull("technology"))
    )
    return (
        components.groupBy("der_status", "technology")
        .agg(
            F.count("*").alias("project_count"),
            F.count_if("is_hybrid").alias("hybrid_count"),
            F.sum("mw").alias("capacity_mw"),
        )
        .withColumn("capacity_share", share_of_group_total("capacity_mw", "der_status"))
    )


def technology_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct raw technology values in the feeds and registers, flagging unmapped ones."""
    grid = open_grid(spark, data_dir)
    feed_values = grid.delivered(
        filter_feeds(grid.feeds, INSTALL_DER, PLANNED_DER), "project_type"
    )
    register_dfs = [
        read_dataset(spark, data_dir, name).select(F.lit(name), "technology_type")
        for name in ("planned_projects", "installations")
    ]
    raw_values = union_all(
        df.toDF("table_name", "raw_value")
        for df in [feed_values.select("table_name", "project_type"), *register_dfs]
    )
    value_counts = raw_values.groupBy("raw_value").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("table_name").cast("int").alias("table_count"),
    )
    standard_name = normalize_technology("raw_value")
    return value_counts.select(
        "raw_value",
        standard_name.alias("standard_name"),
        F.coalesce(standard_name.isin(*KNOWN_TECHNOLOGIES), F.lit(False)).alias(
            "is_known"
        ),
        "row_count",
        "table_count",
    )
