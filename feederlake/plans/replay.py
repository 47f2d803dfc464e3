"""Jobs that rebuild tables by replaying the delivery archive (the ``landing_files`` table).

Archived files are restored to a landing folder and go through the same pipeline as new files.
The ``landing`` and ``catalog`` folders are created under ``work_dir``, which defaults to a shared
temporary folder that is deleted when the application exits.
"""

import datetime
import logging
from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlake.functions.cells import INFERRED_TYPES, parse_cell
from feederlake.functions.numbers import or_zero
from feederlake.functions.text import has_text, quoted
from feederlake.operators.conform import conform_to_schema, union_all
from feederlake.options import ModelOptions
from feederlake.plans.grid import StoredGrid
from feederlake.plans.steps import upsert_circuits
from feederlake.plans.update import run_update
from feederlake.plans.withdrawals import withdraw_files
from feederlake.quality.deliveries import bronze_header_drift, resent_files
from feederlake.schemas import GOLD_CIRCUIT_METRICS
from feederlake.sources.archive import ARCHIVE, restore_deliveries
from feederlake.sources.datasets import INSTALLATION_COLUMNS, read_dataset
from feederlake.sources.extracts import read_extracts
from feederlake.sources.feeds import (
    CIRCUITS,
    INSTALL_DER,
    PLANNED_DER,
    read_bundled_declaration,
    filter_feeds,
)
from feederlake.sources.landing import delivery_folder
from feederlake.storage.catalog import Catalog
from feederlake.storage.scratch import create_temp_folder
from feederlake.streaming.ingest import get_evolved_columns, ingest, stored_name

log = logging.getLogger(__name__)

# UTC dates or timestamps at which a new run starts when the archive is replayed in multiple runs.
RUN_STARTS = (datetime.date(2026, 7, 1),)
NIGHT_RUN_STARTS = (datetime.datetime(2026, 7, 1, 2),)

# Columns that utility 2 added to its installed projects feed, with their data types.
ADDED_INSTALL_COLUMNS = {"meter_count": "bigint", "installer_name": "string"}


class Replay:
    """Holds the source archive, landing folder and target catalog for a replay."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        work_dir: str | None,
        adopt_feeds: bool = False,
        options: ModelOptions | None = None,
    ):
        work_dir = work_dir or create_temp_folder(spark, "replay").path
        self.archive = read_dataset(spark, data_dir, ARCHIVE)
        self.landing_dir = f"{work_dir}/landing"
        history_dir = data_dir if adopt_feeds else None
        self.catalog = Catalog(spark, f"{work_dir}/catalog", history_dir, options)
        self.declared_folders = [feed.folder for feed in self.catalog.feeds]

    def restore(self, *folders: str) -> None:
        """Restore the files in the given ``utility/feed`` folders, or all files by default."""
        restore_deliveries(self.files_in(*folders), self.landing_dir)

    def restore_by_run(
        self, run_starts: Sequence[datetime.date], *folders: str
    ) -> Iterator[int]:
        """Restore files in batches split at ``run_starts``, yielding the run index after each."""
        files = self.files_in(*folders)
        arrived_at = F.col("arrived_at")
        boundaries = [
            F.lit(start.isoformat()).cast("timestamp_ntz")
            for start in sorted(run_starts)
        ]
        for run_index, (start, end) in enumerate(pairwise([None, *boundaries, None])):
            remaining_df = files if start is None else files.filter(arrived_at >= start)
            restore_deliveries(
                remaining_df if end is None else remaining_df.filter(arrived_at < end),
                self.landing_dir,
            )
            yield run_index

    def files_in(self, *folders: str) -> DataFrame:
        """Return the archived files in the given ``utility/feed`` folders, or all by default."""
        return (
            self.archive.filter(delivery_folder().isin(*folders))
            if folders
            else self.archive
        )


def bronze_ingest_all_feeds(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest every declared feed into bronze and return the load status of each file.

    Row counts come from the stored tables. Files from undeclared feeds are marked SKIPPED.
    """
    replay = Replay(spark, data_dir, work_dir)
    catalog = replay.catalog
    replay.restore()
    ingest(catalog, replay.landing_dir)
    bronze_df = union_all(
        catalog.bronze(feed).read().select("file_id") for feed in catalog.feeds
    )
    destination = F.coalesce(
        *(
            F.when(
                delivery_folder() == f.folder,
                F.lit([f.table_name, f.utility_id, f.name]),
            )
            for f in catalog.feeds
        )
    )
    files = replay.archive.select("file_id", destination.alias("destination"))
    return files.join(bronze_df.groupBy("file_id").count(), "file_id", "left").select(
        "file_id",
        F.expr("IF(destination IS NULL, 'SKIPPED', 'LOADED') AS status"),
        F.expr("destination[0] AS bronze_table"),
        F.expr("destination[1] AS utility_id"),
        F.expr("destination[2] AS data_type"),
        or_zero("count").alias("rows_loaded"),
    )


def bronze_ingest_segments(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest utility 1's line sections, whose headers vary between files, as typed rows."""
    replay = Replay(spark, data_dir, work_dir)
    feed = replay.catalog.feed("utility1/circuits")
    replay.restore(feed.folder)
    ingest(replay.catalog, replay.landing_dir)
    metadata_cols = [
        "utility_id",
        "data_type",
        "source_file",
        "ingestion_timestamp",
        "ingestion_date",
    ]
    return replay.catalog.bronze(feed).read().select(*feed.columns, *metadata_cols)


def bronze_schema_evolution(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_starts: Sequence[datetime.date] = RUN_STARTS,
) -> DataFrame:
    """Ingest utility 2's installed projects over multiple runs, with schema evolution.

    Any new header column is added to the table as a string. Of the added columns, the meter count
    and installer name are returned; they are null for rows that predate them.
    """
    replay = Replay(
        spark, data_dir, work_dir, options=ModelOptions(infer_column_types=False)
    )
    feed = replay.catalog.feed("utility2/install_der")
    for _ in replay.restore_by_run(run_starts, feed.folder):
        ingest(replay.catalog, replay.landing_dir)
    added_schema = dict.fromkeys(ADDED_INSTALL_COLUMNS, "string")
    bronze_df = replay.catalog.bronze(feed).read()
    return conform_to_schema(
        bronze_df, {"source_file": "string", **feed.columns, **added_schema}
    ).withColumns(
        {
            name: parse_cell(name, data_type)
            for name, data_type in ADDED_INSTALL_COLUMNS.items()
        }
    )


def bronze_ingest_inferred(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_starts: Sequence[datetime.datetime] = NIGHT_RUN_STARTS,
) -> DataFrame:
    """Ingest all feeds over multiple runs and return the undeclared columns, one row per cell.

    An undeclared column keeps the type inferred in the run where it first appeared. Later values
    that do not match that type are returned as ``rescued_text``.
    """
    replay = Replay(spark, data_dir, work_dir)
    for _ in replay.restore_by_run(run_starts, *replay.declared_folders):
        ingest(replay.catalog, replay.landing_dir)
    value_schema = {
        f"{data_type}_value": data_type for data_type in (*INFERRED_TYPES, "string")
    }
    metadata_schema = {
        "file_id": "bigint",
        "column_name": "string",
        "stored_type": "string",
    }
    cell_dfs = [
        conform_to_schema(
            spark.range(0),
            {**metadata_schema, **value_schema, "rescued_text": "string"},
        )
    ]

    def build_cell_struct(name: str, data_type: str) -> Column:
        stored_col = F.col(quoted(stored_name(name)))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("stored_type"),
            *(
                F.lit(stored_col if field_type == data_type else None)
                .cast(field_type)
                .alias(field_name)
                for field_name, field_type in value_schema.items()
            ),
            F.col("rescued_cells")[F.lit(name)].alias("rescued_text"),
        )

    for table in map(replay.catalog.bronze, replay.catalog.feeds):
        if cell_structs := [
            build_cell_struct(*column) for column in get_evolved_columns(table).items()
        ]:
            rescued_map = F.from_json("rescued_cells", "map<string, string>")
            bronze_df = table.read().withColumn("rescued_cells", rescued_map)
            cell_dfs.append(
                bronze_df.select("file_id", F.inline(F.array(*cell_structs)))
            )
    cell_text = F.coalesce(
        *(F.col(name).cast("string") for name in value_schema), "rescued_text"
    )
    return union_all(cell_dfs).filter(has_text(cell_text))


def files_to_circuit_mart(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the gold circuit table from scratch, using only the delivered files."""
    replay = Replay(spark, data_dir, work_dir)
    replay.restore(*replay.declared_folders)
    run_update(replay.catalog, replay.landing_dir, marts=("circuit",))
    return StoredGrid(replay.catalog).circuit_mart()


def files_to_der_mart(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_starts: Sequence[datetime.date] = RUN_STARTS,
) -> DataFrame:
    """Build the gold project list incrementally, reading only newly delivered files in each run."""
    replay = Replay(spark, data_dir, work_dir)
    folders = [
        feed.folder
        for feed in filter_feeds(replay.catalog.feeds, INSTALL_DER, PLANNED_DER)
    ]
    for _ in replay.restore_by_run(run_starts, *folders):
        run_update(replay.catalog, replay.landing_dir, marts=("circuit_der",))
    return StoredGrid(replay.catalog).projects()


def monthly_update(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Seed the layers from the feed tables, apply the delivered files and return gold circuits.

    Upserts never delete, so a circuit whose new delivery is invalid keeps its last valid values.
    """
    return StoredGrid(
        _update_populated_layers(spark, data_dir, work_dir).catalog
    ).circuit_mart()


def gold_circuit_metrics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the monthly update and return each circuit's penetration, headroom and utilization."""
    catalog = _update_populated_layers(spark, data_dir, work_dir).catalog
    return catalog.circuit_metrics.read().select(*GOLD_CIRCUIT_METRICS)


def withdraw_deliveries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the monthly update, then roll back duplicate files and files with missing columns.

    Returns the gold circuits as they would be if those files had never been delivered.
    """
    replay = _update_populated_layers(spark, data_dir, work_dir)
    duplicate_files = resent_files(spark, data_dir).filter(
        delivery_folder().isin(replay.declared_folders)
    )
    incomplete_files = bronze_header_drift(spark, data_dir).filter(
        "missing_columns != ''"
    )
    withdraw_files(
        replay.catalog,
        duplicate_files.select("file_id").union(incomplete_files.select("file_id")),
    )
    run_update(replay.catalog, replay.landing_dir)
    return StoredGrid(replay.catalog).circuit_mart()


def _update_populated_layers(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> Replay:
    replay = Replay(spark, data_dir, work_dir, adopt_feeds=True)
    run_update(replay.catalog)
    replay.restore(*replay.declared_folders)
    run_update(replay.catalog, replay.landing_dir)
    return replay


def onboard_third_utility(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Register utility 3 and load its previously skipped files into the common circuit table."""
    replay = Replay(spark, data_dir, work_dir)
    (feed,) = replay.catalog.register_utility(read_bundled_declaration("utility3"))
    restore_deliveries(
        replay.archive.filter(F.col("utility") == feed.utility), replay.landing_dir
    )
    ingest(replay.catalog, replay.landing_dir, [CIRCUITS])
    upsert_circuits(replay.catalog)
    circuits = StoredGrid(replay.catalog).circuits()
    return circuits.filter(F.col("utility_id") == feed.utility_id).select(
        "utility_id",
        "circuit_id",
        "voltage_kv",
        "max_hosting_capacity_mw",
        "hca_refresh_date",
        "data_source",
        "num_segments",
        "ingestion_date",
    )


def onboard_third_utility_projects(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Register utility 3's installed projects and publish them to gold, converting kW to MW."""
    replay = Replay(spark, data_dir, work_dir)
    (feed,) = replay.catalog.register_utility(
        read_bundled_declaration("utility3_projects")
    )
    replay.restore(feed.folder)
    run_update(replay.catalog, replay.landing_dir, marts=("circuit_der",))
    projects = StoredGrid(replay.catalog).projects()
    return projects.filter(F.col("utility_id") == feed.utility_id).select(
        "utility_id",
        *feed.mapping,
        "der_category",
        "data_quality_flag",
        "ingestion_date",
    )


def load_files_by_suffix(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the manually created installation extracts as CSV or JSON, based on file extension.

    Unsupported file types and malformed JSON files are recorded in ``bronze.refused_files`` and
    logged as errors.
    """
    replay = Replay(spark, data_dir, work_dir)
    files = replay.files_in("shared/installations")
    restore_deliveries(files, replay.landing_dir)
    extracts = read_extracts(spark, replay.landing_dir, INSTALLATION_COLUMNS)
    # Spark's file sources skip empty files, so look those up in the archive.
    empty_files = files.filter(
        "content = '' AND NOT endswith(lower(file_name), '.csv')"
    ).selectExpr(
        "file_id", "file_name AS source_file", "file_name || ' is empty' AS error"
    )
    table = replay.catalog.snapshot(
        "bronze/refused_files", "Extracts that cannot be loaded"
    )
    rejected_files = table.replace(extracts.refused.unionByName(empty_files))
    for row in rejected_files.toLocalIterator():
        log.error("Refused: %s", row.error)
    if rejected_count := rejected_files.count():
        log.error(
            "Refused %d files in all; they are listed in %s",
            rejected_count,
            table.folder.path,
        )
    return extracts.rows.drop("source_file")
