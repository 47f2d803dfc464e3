"""Reports on how capacities, statuses and planned installation dates change over time.

Rows are first deduplicated to at most one per key and day, so the size of every window partition
is bounded by the date range.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feederlake.functions.dates import truncate_to_month
from feederlake.functions.numbers import is_finite, sum_where
from feederlake.functions.projects import is_pending, normalize_status
from feederlake.functions.text import has_text
from feederlake.operators.keyed import key_window, latest_per_key, with_previous_state
from feederlake.options import DEFAULT_AS_OF
from feederlake.plans import silver
from feederlake.plans.grid import open_grid
from feederlake.schemas import CAPACITY, CIRCUIT_KEY, LOAD_ORDER, PROJECT_KEY, RATING
from feederlake.sources.feeds import CIRCUITS, PLANNED_DER, Feed, filter_feeds


def _compute_daily_changes(versions: DataFrame, tracked_col: str) -> DataFrame:
    """Compare each project's latest value per ingestion date with its previous daily snapshot."""
    versions_with_id = versions.filter(has_text("project_id"))
    snapshots = latest_per_key(
        versions_with_id, [*PROJECT_KEY, "ingestion_date"], LOAD_ORDER
    )
    return with_previous_state(snapshots, PROJECT_KEY, "ingestion_date", [tracked_col])


def project_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count planned projects' status transitions and average the days spent in the prior status."""
    versions = open_grid(spark, data_dir).project_versions(PLANNED_DER)
    statuses = versions.filter(has_text("project_status")).withColumn(
        "to_status", normalize_status()
    )
    previous_date = F.lag("ingestion_date").over(
        key_window(PROJECT_KEY).orderBy("ingestion_date")
    )
    transitions = (
        _compute_daily_changes(statuses, "to_status")
        .filter("changed")
        .withColumn("days", F.datediff("ingestion_date", previous_date))
        .filter(F.isnotnull("previous"))
        .withColumn("from_status", F.col("previous.to_status"))
    )
    return transitions.groupBy("utility_id", "from_status", "to_status").agg(
        F.count("*").alias("transition_count"),
        F.count_distinct("project_id").alias("project_count"),
        F.avg("days").alias("avg_days"),
    )


def schedule_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and by how many days each project's planned installation date changed."""
    date_col = "planned_installation_date"
    versions = open_grid(spark, data_dir).project_versions(PLANNED_DER)
    first = F.min_by(date_col, "ingestion_date")
    last = F.max_by(date_col, "ingestion_date")
    return (
        _compute_daily_changes(versions.filter(F.isnotnull(date_col)), date_col)
        .groupBy(*PROJECT_KEY)
        .agg(
            first.alias("first_promised"),
            last.alias("last_promised"),
            F.datediff(last, first).alias("slip_days"),
            (F.count_if("changed") - 1).alias("change_count"),
        )
        .filter("change_count > 0")
    )


def planned_capacity_calendar(
    spark: SparkSession, data_dir: str, as_of: datetime.date = DEFAULT_AS_OF
) -> DataFrame:
    """Report the pending capacity due in each quarter and how much of it is overdue."""
    due_date = F.col("planned_installation_date")
    return (
        open_grid(spark, data_dir)
        .rated_projects()
        .filter(is_pending())
        .groupBy(
            "utility_id",
            "der_category",
            F.trunc(due_date, "quarter").alias("due_quarter"),
        )
        .agg(
            F.count("*").alias("project_count"),
            F.sum(RATING).alias("planned_mw"),
            sum_where(due_date <= as_of, RATING).alias("overdue_mw"),
        )
    )


def hosting_capacity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each utility's hosting capacity by month, forward-filling circuits with no delivery.

    A value is valid from its month until the circuit's next value. Circuits are aggregated by
    validity interval before the intervals are exploded into months, which avoids generating a row
    per circuit and month.
    """

    def get_month_end_values(feed: Feed, bronze: DataFrame) -> DataFrame:
        rows = silver.circuit_rows(feed, bronze).filter(is_finite(CAPACITY))
        if feed.by_section:
            rows = rows.groupBy(*silver.DELIVERY_KEY).agg(
                F.max(CAPACITY).alias(CAPACITY)
            )
        order_cols = [name for name in LOAD_ORDER if name in rows.columns]
        monthly = rows.withColumn("since", truncate_to_month("ingestion_date"))
        latest = latest_per_key(monthly, [*CIRCUIT_KEY, "since"], order_cols)
        return latest.select(*CIRCUIT_KEY, "since", CAPACITY)

    grid = open_grid(spark, data_dir)
    next_start_month = F.lead("since").over(
        Window.partitionBy(*CIRCUIT_KEY).orderBy("since")
    )
    intervals = (
        grid.gather(filter_feeds(grid.feeds, CIRCUITS), get_month_end_values)
        .withColumn("until", F.add_months(next_start_month, -1))
        .groupBy("utility_id", "since", "until")
        .agg(F.count("*").alias("circuits"), F.sum(CAPACITY).alias("hosting_mw"))
    )
    last_month = F.max("since").over(Window.partitionBy("utility_id"))
    return (
        intervals.withColumn("until", F.coalesce("until", last_month))
        .withColumn(
            "load_month", F.expr("explode(sequence(since, until, INTERVAL 1 MONTH))")
        )
        .groupBy("utility_id", "load_month")
        .agg(
            F.sum("circuits").alias("circuit_count"),
            sum_where(F.expr("since < load_month"), "circuits").alias("carried_count"),
            F.sum("hosting_mw").alias("total_hosting_mw"),
        )
        .filter("carried_count < circuit_count")
    )
