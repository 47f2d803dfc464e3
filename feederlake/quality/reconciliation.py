"""Row count reconciliation for each feed across the bronze, silver and gold layers."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlake.functions.projects import is_installed
from feederlake.functions.text import has_text, is_blank
from feederlake.operators.conform import union_all
from feederlake.plans.grid import Grid, StoredGrid, open_grid
from feederlake.schemas import CAPACITY, CIRCUIT_KEY, LOAD_ORDER, PROJECT_KEY
from feederlake.sources.feeds import (
    CIRCUITS,
    INSTALL_DER,
    PLANNED_DER,
    Feed,
    filter_feeds,
)
from feederlake.storage.scratch import materialize

log = logging.getLogger(__name__)

# Maximum expected ratio of silver circuits to bronze rows after rolling up sections.
MAX_ROLLUP_SHARE = 0.1

_COUNT_COLUMNS = ("bronze_rows", "blank_key_rows", "silver_rows", "gold_rows")


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's rows in bronze, silver and gold, and warn if sections were not rolled up.

    Each table is read once. For a catalog, the stored tables are counted. For a data directory,
    the silver and gold counts are derived per key from the source rows.
    """
    grid = open_grid(spark, data_dir)
    zero_counts = [
        spark.range(1).select(_build_count_struct(feed.name, feed.utility_id))
        for feed in grid.feeds
    ]
    layer_counts = (
        _count_stored(grid) if isinstance(grid, StoredGrid) else _count_derived(grid)
    )
    report = materialize(
        union_all([*zero_counts, *layer_counts])
        .groupBy("tally.utility_id", "tally.feed")
        .agg(*(F.sum(f"tally.{name}").alias(name) for name in _COUNT_COLUMNS))
        .withColumn("silver_share", F.try_divide("silver_rows", "bronze_rows")),
        "reconciliation",
    )
    section_feeds = {
        (feed.utility_id, feed.name) for feed in grid.feeds if feed.by_section
    }
    for row in report.filter(F.col("silver_share") > MAX_ROLLUP_SHARE).collect():
        if (row.utility_id, row.feed) in section_feeds:
            log.warning(
                "Utility %s has %d silver circuits for only %d bronze section rows",
                row.utility_id,
                row.silver_rows,
                row.bronze_rows,
            )
    return report


def _build_count_struct(
    feed: Column | str, utility_id: str | None = None, **counts: Column | int
) -> Column:
    """Build a struct of one row's contribution to a feed's counts, defaulting to its utility."""
    return F.struct(
        (F.lit(utility_id) if utility_id else F.col("utility_id")).alias("utility_id"),
        F.lit(feed).alias("feed"),
        *(
            F.lit(counts.get(name, 0)).cast("long").alias(name)
            for name in _COUNT_COLUMNS
        ),
    ).alias("tally")


def _count_stored(grid: StoredGrid) -> list[DataFrame]:
    def count_bronze(feed: Feed, df: DataFrame) -> DataFrame:
        is_blank_key = is_blank(feed.field(feed.key_field))
        return df.select(
            _build_count_struct(
                feed.name, feed.utility_id, bronze_rows=1, blank_key_rows=is_blank_key
            )
        )

    project_feed = F.when(is_installed(), INSTALL_DER).otherwise(PLANNED_DER)
    return [
        grid.gather(grid.feeds, count_bronze),
        grid.circuits().select(_build_count_struct(CIRCUITS, silver_rows=1)),
        grid.installed().select(_build_count_struct(INSTALL_DER, silver_rows=1)),
        grid.planned().select(_build_count_struct(PLANNED_DER, silver_rows=1)),
        grid.circuit_mart().select(_build_count_struct(CIRCUITS, gold_rows=1)),
        grid.projects().select(_build_count_struct(project_feed, gold_rows=1)),
    ]


def _count_derived(grid: Grid) -> list[DataFrame]:
    def build_key_counts(
        feed: str, key: str, row_count: Column, in_silver: Column, in_gold: Column
    ) -> Column:
        blank_count = F.when(is_blank(key), row_count)
        return _build_count_struct(
            feed,
            **dict(
                zip(
                    _COUNT_COLUMNS,
                    (row_count, blank_count, in_silver, in_gold),
                    strict=True,
                )
            ),
        )

    def count_circuits(feed: Feed) -> DataFrame:
        # Section feeds need a capacity on any day; circuit-level feeds need one in the latest row.
        sort_key = F.struct(*([] if feed.by_section else LOAD_ORDER), CAPACITY)
        is_current = has_text("circuit_id") & F.max(sort_key)[CAPACITY].isNotNull()
        df = grid.delivered([feed], "circuit_id", CAPACITY)
        by_circuit = df.withColumn("circuit_id", F.trim("circuit_id")).groupBy(
            *reversed(CIRCUIT_KEY)
        )
        return by_circuit.agg(
            build_key_counts(
                CIRCUITS, "circuit_id", F.count("*"), is_current, is_current
            )
        )

    feed_names = (INSTALL_DER, PLANNED_DER)
    installed_on, planned_on = (
        F.when(F.col("table_name").endswith(name), F.col("ingestion_date"))
        for name in feed_names
    )
    has_installed = has_text("project_id") & (F.count(installed_on) > 0)
    has_planned = F.count(planned_on) > 0
    installed_is_latest = has_installed & F.coalesce(
        F.max(installed_on) >= F.max(planned_on), F.lit(True)
    )
    project_counts = F.array(
        build_key_counts(
            INSTALL_DER,
            "project_id",
            F.count(installed_on),
            has_installed,
            installed_is_latest,
        ),
        build_key_counts(
            PLANNED_DER,
            "project_id",
            F.count(planned_on),
            has_planned,
            has_planned & ~installed_is_latest,
        ),
    )
    by_project = grid.delivered(
        filter_feeds(grid.feeds, *feed_names), "project_id"
    ).groupBy(*PROJECT_KEY)
    return [
        *(
            count_circuits(feed).select("tally")
            for feed in filter_feeds(grid.feeds, CIRCUITS)
        ),
        by_project.agg(project_counts.alias("both")).select(
            F.explode("both").alias("tally")
        ),
    ]
