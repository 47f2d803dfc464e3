"""Folder-based catalog of tables in the bronze, silver and gold layers."""

import json
from collections.abc import Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlake.operators.conform import union_all
from feederlake.options import ModelOptions
from feederlake.schemas import BRONZE_METADATA, CIRCUIT_KEY, PROJECT_KEY
from feederlake.sources.datasets import dataset_path, read_feed, stream_feed
from feederlake.sources.feeds import (
    BUILT_IN_FEEDS,
    INSTALL_DER,
    PLANNED_DER,
    Feed,
    parse_declaration,
)
from feederlake.storage.files import Folder, supports_atomic_rename
from feederlake.storage.scratch import create_temp_folder
from feederlake.storage.tables import (
    VERSION_COLUMN,
    AppendTable,
    KeyedTable,
    Progress,
    SnapshotTable,
    Table,
)

LAYERS = ("bronze", "silver", "gold")
WITHDRAWN_FILES_TABLE = "bronze.withdrawn_files"


class BronzeTable(AppendTable):
    """A feed's bronze table: historical rows from ``history_dir``, if any, plus ingested rows.

    Rows from the files listed in ``withdrawn_files`` are excluded.
    """

    def __init__(
        self,
        folder: Folder,
        feed: Feed,
        history_dir: str | None,
        withdrawn_files: Table,
    ):
        super().__init__(
            folder, f"Every record that {feed.label} delivered as {feed.name}"
        )
        self.feed = feed
        self._history_dir = history_dir
        self._withdrawn = withdrawn_files
        path = history_dir and dataset_path(history_dir, feed.table_name)
        self.adopted = Folder(self.spark, path) if path else None
        self.create({**feed.columns, **BRONZE_METADATA})

    def read(self) -> DataFrame:
        return self.with_versions().drop(VERSION_COLUMN)

    def with_versions(self) -> DataFrame:
        """Return all rows with their ``commit_version``, which is null for historical rows."""
        return self._with_history(self.changes(), read_feed)

    def changes(self, after: int = 0) -> DataFrame:
        return self._in_force(super().changes(after))

    def stream(self) -> DataFrame:
        return self._with_history(self._in_force(super().stream()), stream_feed)

    def adopted_since(self, epoch_millis: int) -> DataFrame:
        """Return historical rows from files modified after ``epoch_millis``."""
        history_df = read_feed(self.spark, self._history_dir, self.feed)
        return history_df.filter(
            F.unix_millis("_metadata.file_modification_time") > epoch_millis
        )

    def withdrawn_rows(self, after: int) -> DataFrame:
        """Return rows from files withdrawn after the given version of the withdrawn files table."""
        return super().changes().join(self._withdrawn.changes(after), "file_id", "semi")

    def extent(self) -> Progress:
        """Return the source offsets. At least one changes whenever the table's rows change."""
        name = self.feed.table_name
        offsets = {name: self.head().version}
        if self.adopted:
            offsets[f"{name}:adopted"] = self.adopted.fingerprint()
        if self._withdrawn.exists():
            offsets[WITHDRAWN_FILES_TABLE] = self._withdrawn.head().version
        return offsets

    def tag(self, df: DataFrame) -> DataFrame:
        """Add the ``utility_id`` and ``data_type`` columns that identify this feed."""
        return df.withColumns(
            {
                "utility_id": F.lit(self.feed.utility_id),
                "data_type": F.lit(self.feed.name),
            }
        )

    def _in_force(self, ingested_df: DataFrame) -> DataFrame:
        if not self._withdrawn.exists():
            return ingested_df
        withdrawn_df = self._withdrawn.read()
        return ingested_df.join(
            withdrawn_df, ingested_df["file_id"] == withdrawn_df["file_id"], "anti"
        )

    def _with_history(self, ingested_df: DataFrame, read_history) -> DataFrame:
        if self._history_dir is None:
            return ingested_df
        history_df = self.tag(read_history(self.spark, self._history_dir, self.feed))
        return ingested_df.unionByName(history_df, allowMissingColumns=True)


class Catalog:
    """Open the catalog in a folder, creating the folder and its layers if they are missing.

    ``history_dir`` is a data folder whose six feed tables are referenced in place, without
    copying, as the initial rows of the bronze layer. Both it and ``options`` are persisted in the
    catalog. Neither can change once feeds are loaded, since the stored rows depend on them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        history_dir: str | None = None,
        options: ModelOptions | None = None,
    ):
        if not supports_atomic_rename(spark, path):
            raise ValueError(
                f"{path} is in a store without the atomic renames that tables need"
            )
        self.spark = spark
        self.root = Folder(spark, path)
        for layer in LAYERS:
            (self.root / layer).create()
        self.feeds = [*BUILT_IN_FEEDS, *self._registered_feeds()]
        history_dir = history_dir and Folder(spark, history_dir).qualified()
        self.history_dir = self._settle("history", history_dir)
        resolved_options = self._settle(
            "options", options and asdict(options), asdict(ModelOptions())
        )
        self.options = ModelOptions(**resolved_options)
        self._bronze: dict[str, BronzeTable] = {}

        self.column_types = self.snapshot(
            "bronze/column_types", "Types of undeclared columns"
        )
        self.withdrawn = self.appended(
            "bronze/withdrawn_files", "Files that were taken back"
        )
        self.circuits = self.snapshot(
            "silver/circuits", "Validated circuits of all utilities"
        )
        self.circuits_quarantine = self.snapshot(
            "silver/circuits_quarantine",
            "Dropped circuits and the rules that they failed",
        )
        self.circuits_scd = self.keyed(
            "silver/circuits_scd", CIRCUIT_KEY, "Current circuits"
        )
        self.install_der = self._projects("silver/install_der", "Installed projects")
        self.planned_der = self._projects("silver/planned_der", "Planned projects")
        self.circuit = self.keyed(
            "gold/circuit", CIRCUIT_KEY, "Circuits with project counts"
        )
        self.circuit_der = self._projects(
            "gold/circuit_der", "All projects, categorised"
        )
        self.circuit_metrics = self.keyed(
            "gold/circuit_metrics", CIRCUIT_KEY, "Use of circuits"
        )

    @staticmethod
    def is_at(spark: SparkSession, path: str) -> bool:
        return all((Folder(spark, path) / layer).exists() for layer in LAYERS)

    @classmethod
    def for_data(
        cls,
        spark: SparkSession,
        data_dir: str,
        path: str | None,
        options: ModelOptions | None = None,
    ) -> "Catalog":
        """Return the catalog that stores the tables for a job over ``data_dir``.

        If ``data_dir`` is a catalog, it is used directly. Otherwise it becomes the ``history_dir``
        of a catalog at ``path`` or, for a one-off run, in a shared temporary folder that is
        deleted when the application ends.
        """
        if not cls.is_at(spark, data_dir):
            return cls(
                spark,
                path or create_temp_folder(spark, "catalog").path,
                data_dir,
                options,
            )
        if path not in (None, data_dir):
            raise ValueError(
                f"{data_dir} is a catalog and cannot be adopted by another"
            )
        return cls(spark, data_dir, options=options)

    @classmethod
    def for_results(
        cls, spark: SparkSession, data_dir: str, path: str | None
    ) -> "Catalog":
        """Like :meth:`for_data`, but output-only, for a job that reads ``data_dir`` directly."""
        if path is None and cls.is_at(spark, data_dir):
            path = data_dir
        return cls(spark, path or create_temp_folder(spark, "catalog").path)

    def appended(self, name: str, comment: str = "") -> AppendTable:
        return AppendTable(self.root / name, comment)

    def snapshot(self, name: str, comment: str = "") -> SnapshotTable:
        return SnapshotTable(self.root / name, comment)

    def keyed(self, name: str, keys: Sequence[str], comment: str = "") -> KeyedTable:
        return KeyedTable(self.root / name, keys, comment)

    def bronze(self, feed: Feed) -> BronzeTable:
        """Return a feed's bronze table, creating it if it does not exist."""
        if feed.table_name not in self._bronze:
            history_dir = self.history_dir if feed in BUILT_IN_FEEDS else None
            folder = self.root / "bronze" / feed.table_name
            self._bronze[feed.table_name] = BronzeTable(
                folder, feed, history_dir, self.withdrawn
            )
        return self._bronze[feed.table_name]

    def quarantine(self, feed_name: str) -> AppendTable:
        """Return the table of installed or planned project rows that failed validation."""
        return self.appended(
            f"silver/{feed_name}_quarantine", "Dropped rows and their failures"
        )

    def rule_counts(self, feed_name: str) -> AppendTable:
        """Return the table of per-batch pass and fail counts for each project validation rule."""
        return self.appended(
            f"silver/{feed_name}_rule_counts", "Rows judged by each rule"
        )

    def unreadable_files(self, feed: Feed) -> AppendTable:
        """Return the table of a feed's files that failed to decompress, with their errors."""
        return self.appended(
            f"bronze/{feed.table_name}_unreadable", "Files that were not loaded"
        )

    def feed(self, folder: str) -> Feed:
        """Look up a feed by its ``utility/feed`` landing folder."""
        for feed in self.feeds:
            if feed.folder == folder:
                return feed
        raise KeyError(f"No schema is declared for {folder}")

    def register_utility(self, declaration: str) -> list[Feed]:
        """Persist a TOML declaration so that the current and all later updates load its feeds.

        A declaration can be re-registered with additional feeds, but existing feeds cannot change.
        """
        declared_feeds = parse_declaration(declaration)
        new_feeds = [feed for feed in declared_feeds if feed not in self.feeds]
        for feed in new_feeds:
            for existing in self.feeds:
                if existing.folder == feed.folder:
                    raise ValueError(
                        f"Feed {feed.folder} is already declared differently"
                    )
                if (existing.utility == feed.utility) != (
                    existing.utility_id == feed.utility_id
                ):
                    raise ValueError(
                        f"{existing.utility} already has the id {existing.utility_id}"
                    )
        if new_feeds:
            registry = self.root / "utilities"
            entry = (
                registry / f"{len(registry.subfolders()):04d}-{new_feeds[0].utility}"
            )
            entry.create_with("declaration.toml", declaration)
            self.feeds.extend(new_feeds)
        return declared_feeds

    def tables(self) -> dict[str, Table]:
        """Return the core bronze, silver and gold tables, keyed by ``layer.name``."""
        return {
            **{f"bronze.{feed.table_name}": self.bronze(feed) for feed in self.feeds},
            "silver.circuits": self.circuits,
            "silver.circuits_scd": self.circuits_scd,
            "silver.install_der": self.install_der,
            "silver.planned_der": self.planned_der,
            "gold.circuit": self.circuit,
            "gold.circuit_der": self.circuit_der,
        }

    def all_tables(self) -> dict[str, Table]:
        """Return :meth:`tables` plus the auxiliary tables, omitting any that do not exist."""
        tables = {
            **self.tables(),
            WITHDRAWN_FILES_TABLE: self.withdrawn,
            "silver.circuits_quarantine": self.circuits_quarantine,
            "gold.circuit_metrics": self.circuit_metrics,
        }
        for feed in self.feeds:
            tables[f"bronze.{feed.table_name}_unreadable"] = self.unreadable_files(feed)
        for name in (INSTALL_DER, PLANNED_DER):
            tables[f"silver.{name}_quarantine"] = self.quarantine(name)
            tables[f"silver.{name}_rule_counts"] = self.rule_counts(name)
        return {name: table for name, table in tables.items() if table.exists()}

    def row_counts(self) -> DataFrame:
        """Return the ``layer``, ``table_name`` and ``row_count`` of each of :meth:`tables`."""

        def count_rows(layer: str, name: str, table: Table) -> DataFrame:
            return table.read().agg(F.lit(layer), F.lit(name), F.count("*"))

        count_dfs = (
            count_rows(*name.split("."), table) for name, table in self.tables().items()
        )
        return union_all(
            df.toDF("layer", "table_name", "row_count") for df in count_dfs
        )

    def compact(self) -> None:
        """Compact the keyed tables so that readers do not have to merge recent changes on read."""
        for table in self.all_tables().values():
            if isinstance(table, KeyedTable) and not table.is_compact():
                table.compact()

    def obsolete_folders(self) -> list[Folder]:
        """Return obsolete table folders, which are safe to delete after a successful update."""
        return [
            folder
            for table in self.all_tables().values()
            for folder in table.obsolete_folders()
        ]

    def register_views(self) -> None:
        """Register each table's current snapshot as a temporary view, such as ``gold_circuit``."""
        for name, table in self.all_tables().items():
            table.read().createOrReplaceTempView(name.replace(".", "_"))

    def _projects(self, name: str, comment: str) -> KeyedTable:
        """Return a project table that tracks ``circuit_id``, as projects can change circuits."""
        return KeyedTable(
            self.root / name, PROJECT_KEY, comment, followed=["circuit_id"]
        )

    def _settle(self, name: str, value: Any, default: Any = None) -> Any:
        """Resolve a setting, persisting ``value`` if none is stored and no feed is loaded yet."""
        folder = self.root / "settings" / name
        stored = (
            json.loads(folder.read_text("value.json")) if folder.exists() else default
        )
        if value is None or value == stored:
            return stored
        loaded_tables = set((self.root / "bronze").subfolders()) & {
            f.table_name for f in self.feeds
        }
        if folder.exists() or loaded_tables:
            raise ValueError(
                f"The catalog at {self.root.path} was filled with {name} {stored}"
            )
        folder.create_with("value.json", json.dumps(value))
        return value

    def _registered_feeds(self) -> list[Feed]:
        registry = self.root / "utilities"
        declarations = [
            (registry / name).read_text("declaration.toml")
            for name in registry.subfolders()
        ]
        feeds = {
            feed.folder: feed
            for text in declarations
            for feed in parse_declaration(text)
        }
        return list(feeds.values())
