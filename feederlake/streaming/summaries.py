"""Incrementally maintained aggregates over streams in which rows can correct earlier rows.

A streaming aggregate cannot retract a row, and a watermark would drop rows that arrive months
late. Each job therefore upserts one row per key into a detail table, and after each micro-batch
re-aggregates only the affected groups.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlake.functions.numbers import MW_DECIMALS, finite, or_zero, positive_or_null
from feederlake.functions.text import has_text
from feederlake.operators.conform import get_schema
from feederlake.plans import silver
from feederlake.plans.grid import select_raw_fields
from feederlake.schemas import CIRCUIT_KEY, LOAD_ORDER, PROJECT_KEY
from feederlake.sources.feeds import (
    INSTALL_DER,
    PLANNED_DER,
    SECTION_FEED,
    Feed,
    filter_feeds,
)
from feederlake.storage.catalog import Catalog
from feederlake.storage.scratch import materialize
from feederlake.storage.tables import KeyedTable, Progress
from feederlake.streaming.flow import run_available_now, union_feed_streams

Summarise = Callable[[DataFrame], DataFrame]


def refresh_summary(
    detail: KeyedTable, summary: KeyedTable, summarise: Summarise
) -> None:
    """Recompute the summary rows for groups whose detail rows changed since the last refresh.

    If detail rows can move between groups, their previous groups are recomputed too. A group
    that becomes empty keeps a row with null aggregates.
    """
    progress = {"detail": detail.head().version}
    if summary.has_applied(progress):
        return
    last_applied_version = summary.position("detail")
    if not last_applied_version:
        summary.put(summarise(detail.read()), progress)
        return
    changed_keys = detail.touched(summary.keys, after=last_applied_version)
    group_key_can_change = not set(summary.keys) <= set(detail.keys)
    if group_key_can_change:
        changed_keys = materialize(changed_keys.distinct(), "touched-groups")
    aggregates = summarise(detail.narrow(detail.read(), changed_keys, summary.keys))
    join_type = "left" if group_key_can_change else "inner"
    summary.put(
        changed_keys.distinct().join(aggregates, summary.keys, join_type), progress
    )


def _maintain_summary(
    streams: dict[str, DataFrame],
    detail: KeyedTable,
    summary: KeyedTable,
    summarise: Summarise,
    keep_oldest: bool = False,
) -> DataFrame:
    sequence_columns = [name for name in LOAD_ORDER if name not in detail.keys]

    def process_batch(batch: DataFrame, progress: Progress) -> None:
        detail.upsert(batch, sequence_columns, progress, keep_oldest)
        refresh_summary(detail, summary, summarise)

    for cohort, stream in streams.items():
        detail.create(get_schema(stream))
        summary.create(get_schema(summarise(stream)))
        run_available_now(stream, detail.checkpoint(cohort), process_batch)
    return summary.read()


def _select_rows_with_project_id(
    feed: Feed, bronze: DataFrame, fields: Sequence[str]
) -> DataFrame:
    df = select_raw_fields(feed, bronze, "project_id", *fields).drop("table_name")
    return df.filter(has_text("project_id"))


def stream_segment_rollup(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Aggregate sections to one row per circuit and day, using each section's latest row.

    A feeder delivered twice in a day is not double-counted, and a correction can lower a maximum.
    """

    def prepare(feed: Feed, bronze: DataFrame) -> DataFrame:
        unused = (
            "data_source",
            "hca_refresh_date",
            "section_voltage_kv",
            "section_capacity_mw",
        )
        return silver.to_section_rows(feed, bronze).drop(*unused)

    def aggregate_sections(sections: DataFrame) -> DataFrame:
        return sections.groupBy(*silver.DELIVERY_KEY).agg(
            F.count("*").alias("num_segments"), *silver.section_aggregates(finite)
        )

    catalog = Catalog.for_data(spark, data_dir, catalog_dir)
    return _maintain_summary(
        union_feed_streams(catalog, [SECTION_FEED], prepare),
        catalog.keyed(
            "silver/sections", silver.SECTION_KEY, "Newest row per section and day"
        ),
        catalog.keyed(
            "silver/section_rollup", silver.DELIVERY_KEY, "Circuits by delivery day"
        ),
        aggregate_sections,
    ).drop("utility_id")


def stream_der_counts(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Maintain installed project count and capacity per circuit as projects change or move."""

    def prepare(feed: Feed, bronze: DataFrame) -> DataFrame:
        return _select_rows_with_project_id(
            feed, bronze, ["circuit_id", "nameplate_rating_mw"]
        )

    def aggregate_by_circuit(projects: DataFrame) -> DataFrame:
        installed_mw = or_zero(F.sum(positive_or_null("nameplate_rating_mw")))
        return (
            projects.filter(has_text("circuit_id"))
            .groupBy(*CIRCUIT_KEY)
            .agg(
                F.count("*").alias("installed_der_count"),
                F.round(installed_mw, MW_DECIMALS).alias("installed_mw"),
            )
        )

    catalog = Catalog.for_data(spark, data_dir, catalog_dir)
    return _maintain_summary(
        union_feed_streams(catalog, filter_feeds(catalog.feeds, INSTALL_DER), prepare),
        catalog.keyed(
            "silver/project_circuits", PROJECT_KEY, "Where each project is installed"
        ),
        catalog.keyed(
            "gold/circuit_der_totals", CIRCUIT_KEY, "Installed projects per circuit"
        ),
        aggregate_by_circuit,
    ).filter(F.isnotnull("installed_der_count"))


def stream_planned_to_installed(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Match planned and installed projects, returning the first reported date and rating of each.

    The two records can arrive in either order and any time apart. A late-arriving row that is
    older than the stored one corrects the match.
    """

    def prepare(feed: Feed, bronze: DataFrame) -> DataFrame:
        df = _select_rows_with_project_id(feed, bronze, ["nameplate_rating_mw"])
        return df.withColumn("built", F.lit(feed.name == INSTALL_DER))

    def match_planned_to_installed(earliest_records: DataFrame) -> DataFrame:
        pivoted = earliest_records.groupBy(*PROJECT_KEY).agg(
            F.expr("max(ingestion_date) FILTER (WHERE NOT built) AS first_planned"),
            F.expr("max(ingestion_date) FILTER (WHERE built) AS first_installed"),
            F.expr("max(nameplate_rating_mw) FILTER (WHERE NOT built) AS planned_mw"),
            F.expr("max(nameplate_rating_mw) FILTER (WHERE built) AS installed_mw"),
        )
        return pivoted.dropna(subset=["first_planned", "first_installed"]).select(
            *PROJECT_KEY,
            "first_planned",
            "first_installed",
            F.datediff("first_installed", "first_planned").alias("lead_days"),
            "planned_mw",
            "installed_mw",
        )

    catalog = Catalog.for_data(spark, data_dir, catalog_dir)
    return _maintain_summary(
        union_feed_streams(
            catalog, filter_feeds(catalog.feeds, INSTALL_DER, PLANNED_DER), prepare
        ),
        catalog.keyed(
            "silver/first_sightings", [*PROJECT_KEY, "built"], "Oldest row per side"
        ),
        catalog.keyed("gold/built_plans", PROJECT_KEY, "Plans that were installed"),
        match_planned_to_installed,
        keep_oldest=True,
    )
