"""Approximate aggregates over the largest feeds. Each scans once and shuffles only sketches."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feederlake.functions.dates import truncate_to_month
from feederlake.functions.numbers import is_finite, is_positive
from feederlake.functions.text import has_text
from feederlake.plans.grid import open_grid
from feederlake.sources.feeds import (
    INSTALL_DER,
    PLANNED_DER,
    SECTION_FEED,
    filter_feeds,
)

# 2**14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p10_mw": 0.1, "p50_mw": 0.5, "p90_mw": 0.9}


def approx_section_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly and cumulative number of distinct sections."""
    sections = open_grid(spark, data_dir).delivered([SECTION_FEED], "section_id")
    monthly_sketches = (
        sections.filter(has_text("section_id"))
        .groupBy(truncate_to_month("ingestion_date").alias("load_month"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.trim("section_id"), DISTINCT_SKETCH_BITS).alias(
                "sketch"
            ),
        )
    )
    # An unpartitioned window is safe here because it merges only one sketch per month.
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("load_month"))
    return monthly_sketches.select(
        "load_month",
        "row_count",
        F.hll_sketch_estimate("sketch").alias("sections_in_month"),
        F.hll_sketch_estimate(cumulative_sketch).alias("sections_so_far"),
    )


def approx_hosting_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of section hosting capacity by month and voltage level."""
    voltage = "section_voltage_kv"
    capacity = "section_capacity_mw"
    sections = open_grid(spark, data_dir).delivered([SECTION_FEED], voltage, capacity)
    quantiles = F.percentile_approx(
        capacity, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        sections.filter(is_positive(voltage) & is_finite(capacity))
        .groupBy(
            truncate_to_month("ingestion_date").alias("load_month"),
            F.col(voltage).alias("voltage_kv"),
        )
        .agg(
            F.count("*").alias("row_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_heavy_circuits(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find circuit ids in at least ``share`` of a feed's rows, such as catch-all ids and hot keys.

    Ids with less than half that share are never reported. A frequent-items sketch with k counters
    has an error of at most 3.5 / k of the row count, which here is under a tenth of ``share``.
    """
    grid = open_grid(spark, data_dir)
    feeds = [SECTION_FEED, *filter_feeds(grid.feeds, INSTALL_DER, PLANNED_DER)]
    top_k_sql = f"approx_top_k(trim(circuit_id), {math.ceil(2 / share)}, {math.ceil(40 / share)})"
    return (
        grid.delivered(feeds, "circuit_id")
        .filter(has_text("circuit_id"))
        .groupBy("table_name")
        .agg(F.count("*").alias("rows"), F.expr(top_k_sql).alias("top"))
        .select(
            "table_name", "rows", F.inline("top").alias("circuit_id", "estimated_rows")
        )
        .filter(F.col("estimated_rows") >= 0.75 * share * F.col("rows"))
        .drop("rows")
    )
