"""Reports on installed, planned and remaining hosting capacity per circuit.

Projects are aggregated per circuit before joining to the circuits to avoid skew from hot keys.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlake.functions.numbers import (
    MW_DECIMALS,
    finite,
    is_finite,
    is_positive,
    or_zero,
    sum_where,
)
from feederlake.functions.projects import (
    ABANDONED_STATUSES,
    is_installed,
    is_pending,
    status_in,
)
from feederlake.functions.text import has_text
from feederlake.operators.joins import salted_join
from feederlake.operators.ordered import with_row_number
from feederlake.options import DEFAULT_AS_OF
from feederlake.plans.grid import open_grid
from feederlake.schemas import CAPACITY, CIRCUIT_KEY, RATING

MAX_ANALYSIS_AGE_DAYS = 365


def add_project_totals(
    circuits: DataFrame, projects: DataFrame, **totals: Column
) -> DataFrame:
    """Join project aggregates onto each circuit, using zero for circuits without projects."""
    aggregates = [total.alias(name) for name, total in totals.items()]
    joined = circuits.join(
        projects.groupBy(*CIRCUIT_KEY).agg(*aggregates), CIRCUIT_KEY, "left"
    )
    return joined.withColumns({name: or_zero(name) for name in totals})


def penetration_ratio(installed_column: str) -> Column:
    """Divide installed by hosting capacity; null unless hosting capacity is finite and positive."""
    return F.when(is_positive(CAPACITY), F.col(installed_column) / F.col(CAPACITY))


def claimed_capacity_aggregates() -> dict[str, Column]:
    """Return the installed and planned MW aggregates to apply to rated, non-abandoned projects."""
    return {
        "installed_mw": sum_where(is_installed(), RATING),
        "planned_mw": sum_where(~is_installed(), RATING),
    }


def headroom_columns() -> dict[str, Column]:
    """Return the headroom and assessment columns, which are null unless hosting capacity is finite.

    Requires the columns from :func:`claimed_capacity_aggregates`.
    """
    remaining_after_installed = finite(CAPACITY) - F.col("installed_mw")
    headroom = F.round(remaining_after_installed - F.col("planned_mw"), MW_DECIMALS)
    assessment = (
        F.when(F.round(remaining_after_installed, MW_DECIMALS) < 0, "EXCEEDED")
        .when(headroom < 0, "OVERSUBSCRIBED")
        .when(headroom == 0, "FULL")
        .when(headroom > 0, "AVAILABLE")
    )
    return {"headroom_mw": headroom, "assessment": assessment}


def der_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of installed capacity to hosting capacity for each circuit."""
    grid = open_grid(spark, data_dir)
    return add_project_totals(
        grid.circuits().select(*CIRCUIT_KEY, CAPACITY),
        grid.installed().filter(is_positive(RATING)),
        project_count=F.count("*"),
        installed_mw=F.sum(RATING),
    ).withColumn("penetration", penetration_ratio("installed_mw"))


def planned_vs_installed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned and installed capacity for each circuit referenced by a project."""
    projects = open_grid(spark, data_dir).rated_projects()
    return (
        projects.filter(has_text("circuit_id") & ~status_in(ABANDONED_STATUSES))
        .groupBy(*CIRCUIT_KEY)
        .agg(
            F.count_if(is_installed()).alias("installed_count"),
            sum_where(is_installed(), RATING).alias("installed_mw"),
            F.count_if(~is_installed()).alias("planned_count"),
            sum_where(~is_installed(), RATING).alias("planned_mw"),
        )
        .withColumn("planned_ratio", F.try_divide("planned_mw", "installed_mw"))
    )


def hosting_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and classify each circuit's headroom after installed and planned projects.

    A circuit is EXCEEDED by installed projects alone, OVERSUBSCRIBED once planned projects are
    included, exactly FULL, or AVAILABLE.
    """
    grid = open_grid(spark, data_dir)
    circuits = add_project_totals(
        grid.circuits().filter(is_finite(CAPACITY)).select(*CIRCUIT_KEY, CAPACITY),
        grid.rated_projects().filter(~status_in(ABANDONED_STATUSES)),
        **claimed_capacity_aggregates(),
    )
    return circuits.withColumns(headroom_columns())


def siting_candidates(
    spark: SparkSession, data_dir: str, required_mw: float = 1.0
) -> DataFrame:
    """List the circuits with enough headroom for a new project of ``required_mw``.

    Headroom is the maximum hosting capacity minus installed and planned capacity.
    ``fits_anywhere`` indicates whether the project also fits at the minimum hosting capacity.
    """
    grid = open_grid(spark, data_dir)
    circuits = add_project_totals(
        grid.circuits(),
        grid.rated_projects().filter(~status_in(ABANDONED_STATUSES)),
        taken=F.sum(RATING),
    )
    max_headroom, min_headroom = (
        F.round(finite(capacity) - F.col("taken"), MW_DECIMALS)
        for capacity in (CAPACITY, "min_hosting_capacity_mw")
    )
    return circuits.filter(max_headroom >= required_mw).select(
        *CIRCUIT_KEY,
        "voltage_kv",
        "hca_refresh_date",
        max_headroom.alias("headroom_mw"),
        (min_headroom >= required_mw).alias("fits_anywhere"),
    )


def circuit_der_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each circuit's projects with its voltage and capacity, ranked by descending rating."""
    grid = open_grid(spark, data_dir)
    project_columns = ["der_status", "der_category", RATING]
    circuit_columns = ["voltage_kv", CAPACITY]
    joined = salted_join(
        grid.projects().select(*CIRCUIT_KEY, "project_id", *project_columns),
        grid.circuits().select(*CIRCUIT_KEY, *circuit_columns),
        CIRCUIT_KEY,
        spread_by=["project_id"],
        how="inner",
    )
    size_order = [finite(RATING).desc_nulls_last(), F.asc_nulls_last("project_id")]
    ranked = with_row_number(joined, CIRCUIT_KEY, size_order, "size_rank")
    return ranked.select(
        *CIRCUIT_KEY, "project_id", "size_rank", *project_columns, *circuit_columns
    )


def stale_hosting_analyses(
    spark: SparkSession, data_dir: str, as_of: datetime.date = DEFAULT_AS_OF
) -> DataFrame:
    """Rank circuits with an undated or stale hosting analysis by their pending project capacity."""
    grid = open_grid(spark, data_dir)
    age_days = F.datediff(F.lit(as_of), "hca_refresh_date")
    stale = add_project_totals(
        grid.circuits()
        .filter(age_days.isNull() | (age_days > MAX_ANALYSIS_AGE_DAYS))
        .select(*CIRCUIT_KEY, "hca_refresh_date", age_days.alias("age_days")),
        grid.rated_projects().filter(is_pending()),
        waiting_count=F.count("*"),
        waiting_mw=F.round(F.sum(RATING), MW_DECIMALS),
    )
    return with_row_number(
        stale, ["utility_id"], [F.desc("waiting_mw"), "circuit_id"], "study_rank"
    )
