"""Interconnection queue reports: point-in-time capacity, capacity allocation and exit rates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feederlake.functions.dates import to_month_index
from feederlake.functions.numbers import MW_DECIMALS, finite, is_finite, sum_where
from feederlake.functions.projects import (
    ABANDONED_STATUSES,
    COMPLETED,
    is_installed,
    status_in,
)
from feederlake.functions.text import has_text
from feederlake.operators.allocation import (
    AMOUNT_TYPE,
    allocate_in_order,
    amount_as_double,
    to_decimal_amount,
    get_unit_exponent,
)
from feederlake.operators.joins import join_as_of, salted_join
from feederlake.plans import silver
from feederlake.plans.grid import open_grid
from feederlake.schemas import CAPACITY, CIRCUIT_KEY, LOAD_ORDER, PROJECT_KEY, RATING
from feederlake.sources.feeds import CIRCUITS, PLANNED_DER, filter_feeds
from feederlake.storage.scratch import materialize


def hosting_capacity_at_request(
    spark: SparkSession, data_dir: str, utility_id: str = "2"
) -> DataFrame:
    """Check whether each request fit within its circuit's hosting capacity as of filing time."""
    grid = open_grid(spark, data_dir)
    utility_filter = F.col("utility_id") == utility_id
    requests = (
        grid.planned()
        .filter(utility_filter & has_text("project_id") & F.isnotnull("queue_position"))
        .select(
            "project_id",
            F.trim("circuit_id").alias("circuit_id"),
            "queue_position",
            RATING,
        )
    )
    capacity_history = grid.gather(
        filter_feeds(grid.feeds, CIRCUITS), silver.circuit_rows
    )
    matched = join_as_of(
        requests,
        capacity_history.filter(utility_filter & is_finite(CAPACITY)),
        ["circuit_id"],
        event_time="queue_position",
        record_time="ingestion_timestamp",
        fields=[*LOAD_ORDER, CAPACITY],
    )
    record = F.col("record")
    return matched.select(
        *requests.columns,
        record[CAPACITY].alias("capacity_mw"),
        record["ingestion_timestamp"].alias("capacity_loaded_at"),
        (finite(RATING) <= record[CAPACITY]).alias("fitted"),
    )


def queue_capacity_allocation(
    spark: SparkSession, data_dir: str, utility_id: str = "2"
) -> DataFrame:
    """Allocate each circuit's capacity, net of installed projects, to requests in queue order.

    A request that does not fit is skipped, so a later, smaller one can still be granted.
    """
    grid = open_grid(spark, data_dir)
    utility_filter = F.col("utility_id") == utility_id
    active_projects = grid.rated_projects().filter(
        utility_filter & has_text("project_id") & ~status_in(ABANDONED_STATUSES)
    )
    circuits = grid.circuits().filter(utility_filter & is_finite(CAPACITY))
    capacities = circuits.select(
        *CIRCUIT_KEY, CAPACITY, get_unit_exponent(CAPACITY).alias("unit")
    )
    unit_exponent = F.col("unit")
    projects = materialize(
        salted_join(
            active_projects, capacities, CIRCUIT_KEY, ["project_id"], "inner"
        ).select(
            *CIRCUIT_KEY,
            "der_status",
            F.isnull("queue_position").alias("undated"),
            "queue_position",
            "project_id",
            F.round(RATING, MW_DECIMALS).alias("requested_mw"),
            unit_exponent,
            to_decimal_amount(RATING, unit_exponent).alias("amount"),
            to_decimal_amount(CAPACITY, unit_exponent).alias("capacity"),
        ),
        "queue-projects",
    )
    headroom = F.greatest(
        F.max("capacity") - sum_where(is_installed(), "amount"), F.lit(0)
    )
    allocated = allocate_in_order(
        projects.filter(~is_installed()).drop("der_status", "capacity"),
        projects.groupBy(*CIRCUIT_KEY).agg(headroom.cast(AMOUNT_TYPE).alias("budget")),
        CIRCUIT_KEY,
        order=["undated", "queue_position", "project_id"],
    )
    return allocated.select(
        "project_id",
        "circuit_id",
        "queue_rank",
        "requested_mw",
        "granted",
        amount_as_double("remaining", unit_exponent).alias("remaining_mw"),
    )


def queue_exit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative shares of planned projects completed and abandoned by months waited.

    Averaging only over closed projects would ignore the slow ones, so this uses the Aalen-Johansen
    estimator, with open projects right-censored at their utility's latest delivery. A project exits
    on the first date it is reported completed or abandoned. Projects that were never reported open
    before that date are excluded.
    """
    ingestion_date = F.col("ingestion_date")
    project_dates = (
        open_grid(spark, data_dir)
        .project_versions(PLANNED_DER)
        .filter(has_text("project_id"))
        .groupBy(*PROJECT_KEY)
        .agg(
            F.min(ingestion_date).alias("entered"),
            F.min(
                F.when(status_in(COMPLETED + ABANDONED_STATUSES), ingestion_date)
            ).alias("ended"),
            F.min(F.when(status_in(COMPLETED), ingestion_date)).alias("completed"),
            F.max(ingestion_date).alias("last_seen"),
        )
    )
    # This leaves a few rows per entry and exit month pair, regardless of the number of projects.
    cohorts = project_dates.groupBy(
        "utility_id",
        to_month_index("entered").alias("first_month"),
        to_month_index("ended").alias("last_month"),
        F.expr("IF(ended IS NULL, NULL, ended <=> completed) AS built"),
        F.expr("ended <=> entered AS never_open"),
    ).agg(F.count("*").alias("plans"), F.max("last_seen").alias("last_seen"))
    utility_window = Window.partitionBy("utility_id")
    end_month = F.coalesce(
        "last_month", to_month_index(F.max("last_seen").over(utility_window))
    )
    counts_by_duration = (
        cohorts.withColumn("months_waited", end_month - F.col("first_month"))
        .filter("NOT never_open")
        .groupBy("utility_id", "months_waited")
        .agg(
            F.sum("plans").alias("plans"),
            sum_where(F.col("built"), "plans").alias("completed"),
            sum_where(~F.col("built"), "plans").alias("abandoned"),
        )
    )
    cumulative_window = utility_window.orderBy("months_waited")
    preceding_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    survival_rate = F.expr("1 - (completed + abandoned) / waiting")
    return (
        counts_by_duration.withColumn(
            "waiting",
            F.sum("plans").over(utility_window.orderBy(F.desc("months_waited"))),
        )
        .withColumn(
            "open_share",
            F.coalesce(F.product(survival_rate).over(preceding_window), F.lit(1.0)),
        )
        .select(
            "utility_id",
            "months_waited",
            "waiting",
            "completed",
            "abandoned",
            F.sum(F.expr("open_share * completed / waiting"))
            .over(cumulative_window)
            .alias("completed_share"),
            F.sum(F.expr("open_share * abandoned / waiting"))
            .over(cumulative_window)
            .alias("abandoned_share"),
        )
    )
