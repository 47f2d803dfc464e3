"""Forecast the month in which a circuit runs out of hosting capacity.

Two projections start from the utility's latest delivery month. The trend projection extrapolates
the rate at which new installations were reported on the circuit. The queue projection adds each
pending project in its promised month, discounted by the utility's build rate. The queue is the
known part of future growth, not an addition to it, so the earlier saturation month is used.
"""

import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feederlake.functions.dates import to_month_index, from_month_index
from feederlake.functions.numbers import (
    MW_DECIMALS,
    is_finite,
    is_positive,
    or_zero,
    sum_where,
)
from feederlake.functions.projects import is_installed, is_pending
from feederlake.models.cancellation import outcome
from feederlake.plans import gold, silver
from feederlake.plans.grid import Grid, open_grid
from feederlake.reports.capacity import add_project_totals
from feederlake.schemas import CAPACITY, CIRCUIT_KEY, PROJECT_KEY, RATING
from feederlake.sources.feeds import CIRCUITS, INSTALL_DER, PLANNED_DER, filter_feeds
from feederlake.storage.scratch import materialize

# Default lead time for a planned project with a missing or unparseable date.
UNDATED_LEAD_MONTHS = 12
# One large project is a poor predictor of the next, so a circuit's mean project size is shrunk
# toward its utility's. The two have equal weight once the circuit has this many new projects.
PRIOR_PROJECTS = 50

HOLDOUT_START_DATE = datetime.date(2026, 1, 1)

# A utility's first month is not growth: it is the initial load of all earlier installations.
_GROWTH_PREDICATE = "first_seen > first_month"


def _build_project_lifecycles(grid: Grid) -> DataFrame:
    """Materialize one row per project id with all forecast inputs, computed in a single pass."""

    def read_validated_rows(feed_name: str) -> DataFrame:
        transform = partial(silver.judged_project_rows, options=grid.options)
        return grid.gather(filter_feeds(grid.feeds, feed_name), transform)

    def latest_where(condition: Column, *fields: str) -> Column:
        return F.max(F.when(condition, F.struct(*gold.PROJECT_LIST_SEQUENCE, *fields)))

    project_rows = gold.to_project_list_rows(
        read_validated_rows(INSTALL_DER), read_validated_rows(PLANNED_DER), grid.options
    )
    is_admitted = F.col("admitted")
    ingestion_date = F.col("ingestion_date")
    plan_fields = ["der_status", "project_status", "planned_installation_date"]
    lifecycles = project_rows.groupBy(*reversed(PROJECT_KEY)).agg(
        F.min(F.when(is_installed(), ingestion_date)).alias("first_day"),
        F.max(ingestion_date).alias("last_day"),
        to_month_index(
            F.min(F.when(is_admitted & is_installed(), ingestion_date))
        ).alias("first_seen"),
        latest_where(is_admitted & is_installed(), "circuit_id", RATING).alias(
            "installed"
        ),
        latest_where(is_admitted & ~is_installed(), "project_status").alias("planned"),
        latest_where(is_admitted, "circuit_id", RATING, *plan_fields).alias("listed"),
    )
    return materialize(lifecycles, "project-lives")


def _build_utility_calendars(grid: Grid, lifecycles: DataFrame) -> DataFrame:
    """Return each utility's first month with installed rows and latest month with any rows."""
    circuit_dates = grid.delivered(filter_feeds(grid.feeds, CIRCUITS))
    delivery_dates = lifecycles.unionByName(
        circuit_dates.withColumnRenamed("ingestion_date", "last_day"), True
    )
    return delivery_dates.groupBy("utility_id").agg(
        to_month_index(F.min("first_day")).alias("first_month"),
        to_month_index(F.max("last_day")).alias("this_month"),
    )


def _estimate_build_rates(lifecycles: DataFrame) -> DataFrame:
    """Estimate each utility's share of closed plans that were built, with Laplace smoothing."""
    built_count = F.count_if(outcome() == 0)
    build_rate = (built_count + 1) / (F.count(outcome()) + 2)
    plans = lifecycles.select("utility_id", "planned.project_status")
    return plans.groupBy("utility_id").agg(build_rate.alias("build_rate"))


def _aggregate_monthly_additions(lifecycles: DataFrame) -> DataFrame:
    """Count rated installed ``projects`` and sum their ``mw`` by circuit and ``first_seen``."""
    return (
        lifecycles.select("utility_id", "first_seen", "installed.*")
        .filter(is_positive(RATING))
        .groupBy(*CIRCUIT_KEY, "first_seen")
        .agg(F.count("*").alias("projects"), F.sum(RATING).alias("mw"))
    )


def _build_utility_stats(
    grid: Grid, lifecycles: DataFrame, additions: DataFrame
) -> DataFrame:
    """Return each utility's month range, ``build_rate`` and ``typical_mw`` of a new project."""
    calendars = _build_utility_calendars(grid, lifecycles)
    monthly_totals = additions.groupBy("utility_id", "first_seen").agg(
        F.sum("projects").alias("projects"), F.sum("mw").alias("mw")
    )
    is_growth = F.expr(_GROWTH_PREDICATE)
    typical_mw = F.try_divide(
        sum_where(is_growth, "mw"), sum_where(is_growth, "projects")
    )
    return (
        calendars.join(monthly_totals, "utility_id", "left")
        .groupBy(*calendars.columns)
        .agg(typical_mw.alias("typical_mw"))
        .join(_estimate_build_rates(lifecycles), "utility_id", "left")
    )


def _estimate_installed_growth(
    additions: DataFrame, utility_stats: DataFrame
) -> DataFrame:
    """Return each circuit's installed capacity and growth (projects per month times mean size)."""
    new_projects, new_mw = (
        sum_where(F.expr(_GROWTH_PREDICATE), name) for name in ("projects", "mw")
    )
    smoothed_size = (new_mw + PRIOR_PROJECTS * F.max("typical_mw")) / (
        new_projects + PRIOR_PROJECTS
    )
    projects_per_month = F.try_divide(
        new_projects, F.max(F.expr("this_month - first_month"))
    )
    return (
        additions.join(utility_stats, "utility_id")
        .groupBy(*CIRCUIT_KEY)
        .agg(
            F.sum("mw").alias("installed_mw"),
            (projects_per_month * smoothed_size).alias("growth"),
        )
    )


def _estimate_queue_capacity(
    lifecycles: DataFrame, utility_stats: DataFrame
) -> DataFrame:
    """Return each circuit's cumulative ``expected`` capacity from pending plans by ``months``."""
    promised_lead_months = to_month_index("planned_installation_date") - F.col(
        "this_month"
    )
    lead_months = F.greatest(
        F.coalesce(promised_lead_months, F.lit(UNDATED_LEAD_MONTHS)), F.lit(1)
    )
    running_window = Window.partitionBy(*CIRCUIT_KEY).orderBy("months")
    return (
        lifecycles.select("utility_id", "listed.*")
        .filter(is_positive(RATING) & is_pending())
        .join(utility_stats, "utility_id")
        .groupBy(*CIRCUIT_KEY, lead_months.alias("months"))
        .agg(F.sum(F.col(RATING) * F.col("build_rate")).alias("due"))
        .select(
            *CIRCUIT_KEY, "months", F.sum("due").over(running_window).alias("expected")
        )
    )


def forecast_saturation(grid: Grid) -> DataFrame:
    """Forecast the saturation month of each circuit with a finite capacity, one row per circuit.

    ``basis`` records what determines ``saturation_month``: SATURATED if the circuit is already
    full, QUEUE or TREND for the projection that fills it first, or NONE if neither does by the
    maximum supported year, 9999.
    """
    lifecycles = _build_project_lifecycles(grid)
    additions = _aggregate_monthly_additions(lifecycles)
    # Safe to broadcast: one row per declared utility.
    utility_stats = F.broadcast(
        materialize(_build_utility_stats(grid, lifecycles, additions), "utilities")
    )
    circuits = (
        grid.circuits()
        .filter(is_finite(CAPACITY))
        .join(utility_stats, "utility_id")
        .join(_estimate_installed_growth(additions, utility_stats), CIRCUIT_KEY, "left")
        .select(
            *CIRCUIT_KEY,
            CAPACITY,
            F.round(F.col(CAPACITY) - or_zero("installed_mw"), MW_DECIMALS).alias(
                "headroom_mw"
            ),
            or_zero("growth").alias("monthly_growth_mw"),
            "this_month",
        )
    )
    projections = (
        circuits.join(
            _estimate_queue_capacity(lifecycles, utility_stats), CIRCUIT_KEY, "left"
        )
        .groupBy(*circuits.columns)
        .agg(
            or_zero(F.max("expected")).alias("expected_queue_mw"),
            F.expr(
                "min(months) FILTER (WHERE round(expected - headroom_mw, 9) >= 0) AS by_queue"
            ),
        )
    )
    fractional_months = F.round(
        F.try_divide("headroom_mw", "monthly_growth_mw"), MW_DECIMALS
    )
    is_in_date_range = F.col("this_month") + fractional_months <= to_month_index(
        F.lit(datetime.date.max)
    )
    trend_months = F.when(is_in_date_range, F.ceil(fractional_months))
    is_saturated = F.col("headroom_mw") <= 0
    months_left = (
        F.when(is_saturated, 0).otherwise(F.least(trend_months, "by_queue")).cast("int")
    )
    basis = (
        F.when(is_saturated, "SATURATED")
        .when(months_left == F.col("by_queue"), "QUEUE")
        .when(months_left.isNotNull(), "TREND")
        .otherwise("NONE")
    )
    return projections.select(
        *CIRCUIT_KEY,
        CAPACITY,
        "headroom_mw",
        "monthly_growth_mw",
        "expected_queue_mw",
        months_left.alias("months_left"),
        from_month_index(F.col("this_month") + months_left).alias("saturation_month"),
        basis.alias("basis"),
    )


def circuit_saturation_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast when each circuit runs out of hosting capacity, from its history and its queue."""
    return forecast_saturation(open_grid(spark, data_dir))


def saturation_trend_backtest(
    spark: SparkSession,
    data_dir: str,
    hold_out_from: datetime.date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Backtest the trend projection on held-out months to show planners how reliable it is.

    The forecast excludes the month of ``hold_out_from`` and all later months. ``rmse_mw`` is its
    error in the capacity added per circuit during the holdout period. It should beat two
    baselines: ``no_growth_rmse_mw``, which predicts zero growth, and ``average_rmse_mw``, which
    predicts the utility's average trend for every circuit.
    """
    grid = open_grid(spark, data_dir)
    start_date = hold_out_from.replace(day=1)
    start_month = to_month_index(F.lit(start_date))
    lifecycles = _build_project_lifecycles(grid)
    holdout_periods = _build_utility_calendars(grid, lifecycles).select(
        "utility_id", (F.col("this_month") - start_month + 1).alias("held_out_months")
    )
    circuits = add_project_totals(
        forecast_saturation(grid.before(start_date)),
        _aggregate_monthly_additions(lifecycles).filter(
            F.col("first_seen") >= start_month
        ),
        actual=F.sum("mw"),
    )
    # Safe to broadcast: holdout_periods has one row per declared utility.
    return (
        circuits.join(
            F.broadcast(holdout_periods.filter("held_out_months > 0")), "utility_id"
        )
        .withColumn("predicted", F.expr("monthly_growth_mw * held_out_months"))
        .groupBy("utility_id", "held_out_months")
        .agg(
            F.count("*").alias("circuit_count"),
            F.sum("predicted").alias("predicted_mw"),
            F.sum("actual").alias("actual_mw"),
            F.expr("sqrt(avg(pow(predicted - actual, 2))) AS rmse_mw"),
            F.expr("sqrt(avg(pow(actual, 2))) AS no_growth_rmse_mw"),
            F.expr(
                "sqrt(var_pop(actual) + pow(avg(predicted - actual), 2)) AS average_rmse_mw"
            ),
        )
    )
