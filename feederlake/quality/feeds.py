"""Data quality checks on bronze feeds for issues that silver would mask or silently resolve."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feederlake.functions.dates import truncate_to_month
from feederlake.functions.numbers import (
    MW_DECIMALS,
    finite,
    is_finite,
    or_zero,
    share_of_group_total,
    sum_where,
)
from feederlake.functions.projects import INSTALLED, PLANNED
from feederlake.functions.text import has_text, quoted
from feederlake.operators.conform import union_all
from feederlake.operators.keyed import latest_per_key
from feederlake.plans import silver
from feederlake.plans.grid import open_grid
from feederlake.schemas import LOAD_ORDER
from feederlake.sources.feeds import (
    INSTALL_DER,
    PLANNED_DER,
    SECTION_FEED,
    Feed,
    filter_feeds,
)

# Maximum allowed difference between the technology breakdown total and the nameplate rating, in MW.
BREAKDOWN_TOLERANCE_MW = 0.001


def date_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date strings that silver parses to null, so that utilities can correct them.

    Every column that a feed definition parses is checked with the same expression silver uses.
    """
    grid = open_grid(spark, data_dir)
    failures = union_all(
        grid.bronze(feed)
        .filter(has_text(quoted(column)) & feed.field(field).isNull())
        .select(
            F.lit(feed.table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(quoted(column)).alias("raw_text"),
            "ingestion_date",
        )
        for feed in grid.feeds
        for field, column in feed.parsed_columns().items()
    )
    return failures.groupBy("table_name", "column_name", "raw_text").agg(
        F.count("*").alias("row_count"), F.max("ingestion_date").alias("last_seen")
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, nulls, empty strings and distinct values for every source column per month.

    Comparing months reveals columns that became empty or constant in a delivery.
    """

    def build_stack_args(position: int, name: str, data_type: str) -> str:
        if data_type in ("double", "int"):
            return f"{position}, string(NULL), double({quoted(name)})"
        return f"{position}, string({quoted(name)}), double(NULL)"

    def profile_feed(feed: Feed, bronze: DataFrame) -> DataFrame:
        stack_args = ", ".join(
            build_stack_args(i, *column)
            for i, column in enumerate(feed.columns.items())
        )
        stack_expr = F.expr(
            f"stack({len(feed.columns)}, {stack_args}) AS (position, text, number)"
        )
        value_counts = (
            bronze.select(truncate_to_month("ingestion_date").alias("load_month"), "*")
            .select("load_month", stack_expr)
            .groupBy("position", "load_month", "text", "number")
            .count()
        )
        is_null = F.isnull("text") & F.isnull("number")
        return value_counts.groupBy(
            F.lit(feed.table_name).alias("table_name"),
            F.get(F.lit(list(feed.columns)), F.col("position")).alias("column_name"),
            "load_month",
        ).agg(
            F.sum("count").alias("row_count"),
            sum_where(is_null, "count").alias("null_count"),
            sum_where(F.trim("text") == "", "count").alias("empty_count"),
            F.count_if(~is_null).alias("distinct_count"),
        )

    grid = open_grid(spark, data_dir)
    return grid.gather(grid.feeds, profile_feed)


def feed_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric column's distribution drift since its previous load month.

    Finite values are binned by sign and order of magnitude. ``distance`` is the total variation
    distance between the two histograms: near 0 for a stable column, near 1 if a utility has
    switched from MW to kW.
    """

    def unpivot_numeric_columns(feed: Feed, bronze: DataFrame) -> DataFrame:
        numeric_columns = [
            quoted(name) for name, dtype in feed.columns.items() if dtype == "double"
        ]
        month = truncate_to_month("ingestion_date").alias("load_month")
        id_columns = [F.lit(feed.table_name).alias("table_name"), month]
        return bronze.unpivot(id_columns, numeric_columns, "column_name", "number")

    grid = open_grid(spark, data_dir)
    feeds = [feed for feed in grid.feeds if "double" in feed.columns.values()]
    column_key = ["table_name", "column_name"]
    # Window size is bounded by the month count and the ~630 orders of magnitude that doubles span.
    histogram = (
        grid.gather(feeds, unpivot_numeric_columns)
        .filter(is_finite("number"))
        .withColumn("sign", F.sign("number").cast("int"))
        .withColumn("magnitude", F.floor(F.log10(F.abs("number")) + 0.5))
        .groupBy(*column_key, "load_month", "sign", "magnitude")
        .count()
    )
    month_window = Window.partitionBy(*column_key).orderBy(F.unix_date("load_month"))
    previous_month = F.max("load_month").over(
        month_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    bin_window = Window.partitionBy(*column_key, "sign", "magnitude").orderBy(
        "load_month"
    )
    in_previous_month = F.lag("load_month").over(bin_window) == F.col("previous_month")
    return (
        histogram.withColumn("previous_month", previous_month)
        .withColumn("share", share_of_group_total("count", *column_key, "load_month"))
        .withColumn(
            "kept",
            F.when(
                in_previous_month, F.least("share", F.lag("share").over(bin_window))
            ),
        )
        .groupBy(*column_key, "load_month", "previous_month")
        .agg(
            F.sum("count").alias("value_count"),
            F.greatest(1 - or_zero(F.sum("kept")), F.lit(0.0)).alias("distance"),
        )
        .filter(F.isnotnull("previous_month"))
    )


def redelivered_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries where same-day duplicate sections inflate the circuit length in silver.

    ``summed_length`` sums all rows; ``single_length`` sums only the latest row per section.
    """
    rows = silver.to_section_rows(
        SECTION_FEED, open_grid(spark, data_dir).bronze(SECTION_FEED)
    )
    length = finite("shape_length").alias("length")
    sections = rows.groupBy("section_id", "circuit_id", "ingestion_date").agg(
        F.count("*").alias("copies"),
        F.sum(length).alias("summed"),
        F.max(F.struct(*LOAD_ORDER, length)).alias("newest"),
    )
    deliveries = sections.groupBy("circuit_id", "ingestion_date").agg(
        F.count("*").alias("section_count"),
        F.expr("count_if(copies > 1) AS repeated_sections"),
        F.sum("summed").alias("summed_length"),
        F.sum("newest.length").alias("single_length"),
    )
    return deliveries.filter("repeated_sections > 0")


def feeder_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries whose sections have conflicting feeder-level values.

    The rollup takes the max or min of these values, which would mask the conflict.
    """
    audited_columns = {
        "voltage_values": "voltage_kv",
        "max_capacity_values": "max_hosting_capacity_mw",
        "min_capacity_values": "min_hosting_capacity_mw",
        "analysis_time_values": "hca_refresh_date",
    }
    distinct_columns = {"load_count": "ingestion_timestamp", **audited_columns}
    delivery_key = ["circuit_id", "ingestion_date"]
    rows = silver.circuit_rows(
        SECTION_FEED, open_grid(spark, data_dir).bronze(SECTION_FEED)
    )
    # Spark replicates the input for each distinct count, so pre-aggregate the sections first.
    variants = rows.groupBy(*delivery_key, *distinct_columns.values()).count()
    delivery_counts = variants.groupBy(*delivery_key).agg(
        F.sum("count").alias("row_count"),
        *(
            F.count_distinct(column).alias(name)
            for name, column in distinct_columns.items()
        ),
    )
    return delivery_counts.filter(F.greatest(*audited_columns) > 1)


def technology_breakdown_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find projects whose per-technology capacities do not sum to their nameplate rating."""

    def with_breakdown_total(feed: Feed, bronze: DataFrame) -> DataFrame:
        capacities = [
            finite(quoted(name))
            for name in feed.sources_of("technology_breakdown_json")
        ]
        total = F.when(
            F.coalesce(*capacities).isNotNull(), reduce(add, map(or_zero, capacities))
        )
        return bronze.select(
            F.lit(feed.table_name).alias("table_name"),
            F.lit(INSTALLED if feed.name == INSTALL_DER else PLANNED).alias(
                "der_status"
            ),
            feed.field("project_id"),
            feed.field("nameplate_rating_mw"),
            total.alias("breakdown_mw"),
            *LOAD_ORDER,
        )

    grid = open_grid(spark, data_dir)
    feeds = [
        feed for feed in grid.feeds if feed.sources_of("technology_breakdown_json")
    ]
    rows = grid.gather(feeds, with_breakdown_total).filter(has_text("project_id"))
    difference = F.round(
        F.col("breakdown_mw") - F.col("nameplate_rating_mw"), MW_DECIMALS
    )
    return (
        latest_per_key(rows, ["table_name", "project_id"], LOAD_ORDER)
        .select("der_status", "project_id", "nameplate_rating_mw", "breakdown_mw")
        .withColumn("difference_mw", difference)
        .filter(
            is_finite("nameplate_rating_mw")
            & (F.abs("difference_mw") > BREAKDOWN_TOLERANCE_MW)
        )
    )


def upsert_tie_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find projects with conflicting rows on their latest date and report the winning record.

    These rows tie on ingestion date, so load time and line position act as tiebreakers.
    """
    project_key = ["table_name", "project_id"]

    def aggregate_variants(feed: Feed, bronze: DataFrame) -> DataFrame:
        key_columns = [
            F.lit(feed.table_name).alias("table_name"),
            feed.field("project_id"),
        ]
        return (
            bronze.filter(has_text(feed.field("project_id")))
            .groupBy("ingestion_date", *map(quoted, feed.columns))
            .agg(
                F.count("*").alias("_rows"),
                F.max(F.struct(*LOAD_ORDER)).alias("_newest"),
            )
            .select(*key_columns, "ingestion_date", "_rows", "_newest")
        )

    grid = open_grid(spark, data_dir)
    daily_counts = (
        grid.gather(
            filter_feeds(grid.feeds, INSTALL_DER, PLANNED_DER), aggregate_variants
        )
        .groupBy(*project_key, "ingestion_date")
        .agg(
            F.sum("_rows").alias("row_count"),
            F.count("*").alias("variant_count"),
            F.max("_newest")["record_id"].alias("winning_record_id"),
        )
    )
    return latest_per_key(daily_counts, project_key, ["ingestion_date"]).filter(
        "variant_count > 1"
    )
