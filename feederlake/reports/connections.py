"""Backlog and on-time performance reports from the connection request history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feederlake.functions.numbers import (
    MW_DECIMALS,
    is_positive,
    or_zero,
    positive_or_null,
)
from feederlake.functions.projects import size_band
from feederlake.operators.ordered import exact_median
from feederlake.sources.datasets import read_dataset
from feederlake.storage.scratch import materialize


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated requests that have a request date and add their ``closed_on`` date.

    The connection date takes precedence over the withdrawal date, and ``closed_on`` is clamped
    to be no earlier than ``requested_on``.
    """
    end_date = F.coalesce("connected_on", "withdrawn_on")
    requests = read_dataset(spark, data_dir, "connection_history").dropna(
        subset="requested_on"
    )
    closed_on = F.when(end_date.isNotNull(), F.greatest(end_date, "requested_on"))
    return requests.distinct().withColumn("closed_on", closed_on)


def connection_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests opened and closed per utility and month, with the month-end backlog."""
    events = read_requests(spark, data_dir).select(
        "utility_id",
        or_zero(positive_or_null("rating_mw")).alias("mw"),
        F.expr("""stack(2, requested_on, 'requested', 1,
            closed_on, IF(connected_on IS NULL, 'withdrawn', 'connected'), -1) AS (day, event, step)
        """),
    )
    count_columns = {
        f"{name}_count": name for name in ("requested", "connected", "withdrawn")
    }
    monthly_totals = (
        events.dropna(subset="day")
        .groupBy("utility_id", F.trunc("day", "month").alias("month"))
        .agg(
            *(
                F.count_if(F.col("event") == event).alias(name)
                for name, event in count_columns.items()
            ),
            F.expr("sum(step) AS net_count"),
            F.expr("sum(step * mw) AS net_mw"),
        )
    )
    running_window = Window.partitionBy("utility_id").orderBy("month")
    return monthly_totals.select(
        "utility_id",
        "month",
        *count_columns,
        F.sum("net_count").over(running_window).alias("open_count"),
        F.round(F.sum("net_mw").over(running_window), MW_DECIMALS).alias("open_mw"),
    )


def promise_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the on-time connection rate and median delay by utility and project size."""
    group_keys = ["utility_id", "size_band"]
    delay = F.datediff("connected_on", "promised_on").alias("delay")
    delays = read_requests(spark, data_dir).filter(
        is_positive("rating_mw") & delay.isNotNull()
    )
    delays = delays.select(
        "utility_id", size_band("rating_mw").alias("size_band"), delay
    )
    delays = materialize(delays, "delays")
    on_time_rates = delays.groupBy(*group_keys).agg(
        F.expr("count(*) AS connected_count"),
        F.expr("avg(int(delay <= 0)) AS on_time_share"),
    )
    return on_time_rates.join(
        exact_median(delays, group_keys, "delay", "median_delay_days"), group_keys
    )
