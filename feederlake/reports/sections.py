"""Reports on utility 1's line sections, which the circuit tables aggregate to circuit level."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feederlake.functions.numbers import is_finite, or_zero, sum_where
from feederlake.operators.components import connected_components
from feederlake.operators.joins import with_group_aggregates
from feederlake.operators.keyed import (
    key_window,
    latest_per_key,
    top_n_per_key,
    with_previous_state,
)
from feederlake.plans import silver
from feederlake.plans.grid import open_grid
from feederlake.schemas import LOAD_ORDER
from feederlake.sources.feeds import SECTION_FEED
from feederlake.storage.scratch import materialize

_SECTION_KEY = ["circuit_id", "section_id"]


def _read_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.to_section_rows(
        SECTION_FEED, open_grid(spark, data_dir).bronze(SECTION_FEED)
    )


def feeder_bottleneck_sections(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the sections with the lowest hosting capacity in each feeder's latest delivery.

    Ranking by ingestion date first and then filtering the top N rows finds the latest delivery
    without a second scan of the sections or a join on the feeder.
    """
    capacity = F.col("section_capacity_mw")
    sections = latest_per_key(
        _read_sections(spark, data_dir), _SECTION_KEY, LOAD_ORDER
    ).withColumn(
        "hosting_capacity_mw", F.when(is_finite(capacity) & (capacity >= 0), capacity)
    )
    order = [
        F.desc("ingestion_date"),
        F.asc_nulls_last("hosting_capacity_mw"),
        "section_id",
    ]
    return (
        top_n_per_key(sections, ["circuit_id"], order, count, "bottleneck_rank")
        .withColumn(
            "latest", F.max("ingestion_date").over(Window.partitionBy("circuit_id"))
        )
        .filter("ingestion_date = latest AND hosting_capacity_mw IS NOT NULL")
        .select(
            "circuit_id",
            "bottleneck_rank",
            "section_id",
            "hosting_capacity_mw",
            "shape_length",
            "ingestion_date",
        )
    )


def segment_delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the added, removed, changed and unchanged sections in each delivery of a feeder.

    Each section is compared with its own previous version. Combined with the row counts of the two
    deliveries, this gives all four counts without a self-join.
    """
    date_col = "ingestion_date"
    snapshots = latest_per_key(
        _read_sections(spark, data_dir), [*_SECTION_KEY, date_col], LOAD_ORDER
    )
    tracked_cols = ["section_capacity_mw", "section_voltage_kv", "shape_length"]
    change_counts = (
        with_previous_state(snapshots, _SECTION_KEY, date_col, tracked_cols)
        .withColumn(
            "last_seen",
            F.lag(date_col).over(key_window(_SECTION_KEY).orderBy(date_col)),
        )
        .groupBy("circuit_id", date_col, "last_seen", "changed")
        .count()
    )
    date_window = Window.partitionBy("circuit_id").orderBy(F.unix_date(date_col))
    preceding_window = date_window.rangeBetween(Window.unboundedPreceding, -1)
    in_previous_delivery = F.col("last_seen") == F.col("previous_date")
    deliveries = (
        change_counts.withColumn(
            "previous_date", F.max(date_col).over(preceding_window)
        )
        .groupBy("circuit_id", date_col, "previous_date")
        .agg(
            F.sum("count").alias("size"),
            sum_where(in_previous_delivery, "count").alias("kept"),
            sum_where(in_previous_delivery & F.col("changed"), "count").alias(
                "changed"
            ),
        )
    )
    return deliveries.select(
        "circuit_id",
        date_col,
        "previous_date",
        F.expr("size - kept AS added"),
        (F.lag("size").over(date_window) - F.col("kept")).alias("removed"),
        "changed",
        F.expr("kept - changed AS unchanged"),
    ).filter(F.isnotnull("previous_date"))


def feeder_switching_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group feeders into connected components based on the sections they have shared.

    A section's owner is the minimum circuit ID it has ever appeared on, and its other feeders get
    an edge to that owner only. A section on many feeders thus yields a star graph, not a clique.
    """
    rows = silver.circuit_rows(
        SECTION_FEED, open_grid(spark, data_dir).bronze(SECTION_FEED)
    )
    section_id = F.expr("nullif(trim(section_id), '') AS section_id")
    circuit_sections = materialize(
        rows.select("circuit_id", section_id).distinct(), "placements"
    )
    owner = F.min("circuit_id").alias("owner")
    shared_sections = with_group_aggregates(
        circuit_sections,
        ["section_id"],
        ["circuit_id"],
        [owner],
        having=F.count("*") > 1,
    )
    edges = (
        shared_sections.filter("circuit_id != owner")
        .groupBy("circuit_id", "owner")
        .count()
    )
    edges = materialize(edges, "feeder-links")
    components = connected_components(edges, "circuit_id", "owner").toDF(
        "circuit_id", "group_id"
    )
    non_owned_counts = edges.groupBy("circuit_id").agg(F.sum("count").alias("borrowed"))
    circuits = materialize(
        circuit_sections.groupBy("circuit_id")
        .agg(F.count("section_id").alias("sections"))
        .join(components, "circuit_id", "left")
        .join(non_owned_counts, "circuit_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "circuit_id")),
        "feeders",
    )
    owned_count = F.col("sections") - or_zero("borrowed")
    size_aggs = [
        F.count("*").alias("group_circuits"),
        F.sum(owned_count).alias("group_sections"),
    ]
    return with_group_aggregates(
        circuits, ["group_id"], ["circuit_id"], size_aggs
    ).select("circuit_id", "group_id", "group_circuits", "group_sections")
