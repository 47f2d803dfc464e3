"""Circuit capacity and load, from segment-level and circuit-level readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlake.functions.cells import decimal_text
from feederlake.functions.text import has_text
from feederlake.operators.expectations import expect_or_drop
from feederlake.operators.keyed import latest_per_key
from feederlake.sources.datasets import read_dataset
from feederlake.storage.catalog import Catalog

MEASURES = ["voltage_kv", "total_length_km", "total_capacity_mva", "avg_load_mva"]

# Round first so that floating-point error in a sum cannot affect the comparison with zero.
READING_RULES = {
    "voltage_positive": "round(voltage_kv, 6) > 0",
    "capacity_positive": "round(total_capacity_mva, 6) > 0",
    "load_not_negative": "round(avg_load_mva, 6) >= 0",
}


def roll_up_segments(
    segments: DataFrame, keys: Sequence[str] = ("circuit_id",)
) -> DataFrame:
    """Compute mean voltage and load, total length and capacity, and the reading count per key."""
    return (
        segments.filter(has_text("circuit_id"))
        .groupBy(*keys)
        .agg(
            F.avg(decimal_text("voltage_kv")).alias("voltage_kv"),
            F.sum(decimal_text("length_km")).alias("total_length_km"),
            F.sum(decimal_text("capacity_mva")).alias("total_capacity_mva"),
            F.avg(decimal_text("load_mva")).alias("avg_load_mva"),
            F.count("segment_id").alias("segment_count"),
        )
    )


def parse_circuit_readings(circuits: DataFrame) -> DataFrame:
    """Drop circuit-level readings with a blank id and parse the measures as numbers."""
    readings_with_id = circuits.filter(has_text("circuit_id"))
    return readings_with_id.withColumns({name: decimal_text(name) for name in MEASURES})


def get_latest_valid_readings(segments: DataFrame, circuits: DataFrame) -> DataFrame:
    """Return each circuit's latest valid reading, preferring circuit-level readings on ties."""
    rolled_up = roll_up_segments(segments, ["circuit_id", "ingestion_timestamp"])
    readings = rolled_up.withColumn("source_system", F.lit("utility1")).unionByName(
        parse_circuit_readings(circuits).withColumn("source_system", F.lit("utility2")),
        allowMissingColumns=True,
    )
    order_columns = ["ingestion_timestamp", "source_system", "record_id"]
    latest = latest_per_key(
        expect_or_drop(readings, READING_RULES), ["circuit_id"], order_columns
    )
    return latest.select(
        "circuit_id", *MEASURES, "source_system", "ingestion_timestamp"
    )


def _read_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    segments = read_dataset(spark, data_dir, "segment_loads")
    return get_latest_valid_readings(
        segments, read_dataset(spark, data_dir, "circuit_loads")
    )


def segment_load_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all segment readings by circuit, ignoring non-numeric values."""
    return roll_up_segments(read_dataset(spark, data_dir, "segment_loads"))


def circuit_loads_validated(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Write each circuit's latest reading with positive voltage and capacity and load >= 0."""
    readings = _read_latest_readings(spark, data_dir).withColumn(
        "update_timestamp", F.current_timestamp()
    )
    catalog = Catalog.for_results(spark, data_dir, catalog_dir)
    table = catalog.snapshot(
        "silver/circuit_loads", "Latest valid capacity and load per circuit"
    )
    return table.replace(readings).drop("update_timestamp")


def circuit_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each circuit's load as a percentage of its capacity and flag overloaded circuits."""
    utilization = F.col("avg_load_mva") / F.col("total_capacity_mva") * 100
    return _read_latest_readings(spark, data_dir).select(
        "circuit_id",
        "source_system",
        "total_capacity_mva",
        "avg_load_mva",
        utilization.alias("utilization_pct"),
        (F.round(utilization, 6) <= 100).alias("within_range"),
    )
