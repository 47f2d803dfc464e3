"""Streaming monitors for incoming project rows: feed data quality and initial request screening."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlake.functions.numbers import is_positive
from feederlake.functions.text import is_blank
from feederlake.operators.conform import get_schema
from feederlake.operators.joins import salted_join
from feederlake.plans.grid import select_raw_fields, open_grid
from feederlake.schemas import CIRCUIT_KEY
from feederlake.sources.feeds import INSTALL_DER, PLANNED_DER, Feed, filter_feeds
from feederlake.storage.catalog import Catalog
from feederlake.storage.scratch import materialize
from feederlake.streaming.flow import run_available_now, union_feed_streams

# A stream keeps one state store per shuffle partition, and daily aggregates need very few.
_SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


def _select_project_fields(feed: Feed, bronze: DataFrame) -> DataFrame:
    return select_raw_fields(
        feed, bronze, "project_id", "circuit_id", "nameplate_rating_mw"
    )


def compute_daily_quality(projects_df: DataFrame) -> DataFrame:
    """Count total and invalid rows per table and load day. Supports batch and streaming input."""
    blank_id = is_blank("project_id")
    blank_circuit = is_blank("circuit_id")
    bad_rating = ~is_positive("nameplate_rating_mw")
    return projects_df.groupBy(
        "table_name", F.to_date("ingestion_timestamp").alias("load_day")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(blank_id).alias("blank_id_rows"),
        F.count_if(blank_circuit).alias("blank_circuit_rows"),
        F.count_if(bad_rating).alias("bad_rating_rows"),
        (F.count_if(blank_id | blank_circuit | bad_rating) / F.count("*")).alias(
            "bad_share"
        ),
    )


def stream_feed_quality_daily(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each project feed's daily row count and invalid row ratio.

    The state is one row per feed and day, so no watermark is needed and no late row is dropped.
    """
    catalog = Catalog.for_data(spark, data_dir, catalog_dir)
    table = catalog.keyed(
        "gold/feed_quality", ["table_name", "load_day"], "Daily feed health"
    )
    feeds = filter_feeds(catalog.feeds, INSTALL_DER, PLANNED_DER)
    for cohort, projects_df in union_feed_streams(
        catalog, feeds, _select_project_fields
    ).items():
        metrics_df = compute_daily_quality(projects_df)
        table.create(get_schema(metrics_df))
        # A replayed batch must run to rebuild its state. Its rows are totals, so put is idempotent.
        checkpoint = table.checkpoint(cohort)
        run_available_now(
            metrics_df,
            checkpoint,
            lambda df, _: table.put(df),
            "update",
            _SMALL_STATE_SETTINGS,
        )
    return table.read()


def screen_requests(requests_df: DataFrame, circuits_df: DataFrame) -> DataFrame:
    """Compare each request's rating with its circuit's hosting capacity (batch or streaming)."""
    rating = F.col("nameplate_rating_mw")
    max_capacity = F.col("max_hosting_capacity_mw")
    min_capacity = F.col("min_hosting_capacity_mw")
    capacity_df = circuits_df.select(
        *CIRCUIT_KEY, max_capacity, min_capacity, F.lit(True).alias("found")
    )
    screening = (
        F.when(F.isnull("found"), "NO_CIRCUIT")
        .when(~is_positive(rating), "NO_RATING")
        .when(rating > max_capacity, "EXCEEDS")
        .when((rating <= min_capacity) & ~F.isnan(min_capacity), "FITS")
        .otherwise("NEEDS_STUDY")
    )
    trimmed_df = requests_df.withColumn("circuit_id", F.trim("circuit_id"))
    return salted_join(
        trimmed_df, capacity_df, CIRCUIT_KEY, spread_by=["record_id"]
    ).select(
        "utility_id",
        "record_id",
        "project_id",
        "circuit_id",
        rating,
        max_capacity,
        screening.alias("screening"),
    )


def stream_request_screening(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Screen each new planned DER row against its circuit and append the result exactly once."""
    catalog = Catalog.for_data(spark, data_dir, catalog_dir)
    table = catalog.appended(
        "gold/request_screening", "One verdict per delivered planned row"
    )
    capacity_cols = ["max_hosting_capacity_mw", "min_hosting_capacity_mw"]
    # Materialize the circuits once so all batches share one snapshot without recomputing it.
    circuits_df = (
        open_grid(spark, data_dir).circuits().select(*CIRCUIT_KEY, *capacity_cols)
    )
    circuits_df = materialize(circuits_df, "screening-circuits")
    feeds = filter_feeds(catalog.feeds, PLANNED_DER)
    for cohort, requests_df in union_feed_streams(
        catalog, feeds, _select_project_fields
    ).items():
        screened_df = screen_requests(requests_df, circuits_df)
        table.create(get_schema(screened_df))
        run_available_now(screened_df, table.checkpoint(cohort), table.append)
    return table.read()
