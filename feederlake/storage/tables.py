"""Append-only, snapshot and keyed tables stored as plain Parquet folders.

Spark writes each batch to a new staging folder, which is then published as
``commits/commit_version=N`` with a single rename. Nothing is overwritten or deleted, so readers
never see a partial write, and the same folders serve as the table's change feed. Each commit
records its source offsets, so a batch replayed after a crash is detected and skipped.

Like streaming checkpoints, this requires atomic folder renames and one writer per table at a time.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feederlake.operators.conform import Schema, to_ddl, get_schema
from feederlake.operators.joins import MAX_BROADCAST_KEYS, prune_to_keys
from feederlake.operators.keyed import (
    first_per_key,
    filter_by_keys,
    key_window,
    latest_per_key,
    build_date_filter,
    null_safe_join_condition,
    top_n_per_key,
)
from feederlake.storage.files import Folder, create_file_stream_reader

# The last processed offset of each source: a batch ID for a stream, a version for a table, or a
# fingerprint for externally written files.
Progress = Mapping[str, int | str]

VERSION_COLUMN = "commit_version"
_COMMIT_MARKER = "_commit.json"


@dataclass(frozen=True)
class Commit:
    """Table metadata as of one version. Version 0 is the empty table."""

    version: int
    schema: Schema
    progress: Progress = field(default_factory=dict)
    properties: Mapping[str, object] = field(default_factory=dict)


def _read_commit(folder: Folder) -> Commit:
    return Commit(**json.loads(folder.read_text(_COMMIT_MARKER)))


def _previous_column_name(column: str) -> str:
    return f"_former_{column}"


def _dedup_sort_order(sequence_cols: Sequence[str], keep_oldest: bool) -> list[Column]:
    return [(F.asc if keep_oldest else F.desc)(name) for name in sequence_cols]


def _date_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    return [name for name in columns if get_schema(df)[name] == "date"]


class Table:
    """A table's commit log. Subclasses define how commits combine into the current rows."""

    def __init__(self, folder: Folder, comment: str = ""):
        self.spark = folder.spark
        self.folder = folder
        self.comment = comment
        self._commits = folder / "commits"
        self._last_seen: Commit | None = None

    def read(self) -> DataFrame:
        """Return the rows as of the latest commit. Later commits do not affect the result."""
        raise NotImplementedError

    def exists(self) -> bool:
        return self._last_seen is not None or self._commit_at(0).exists()

    def head(self) -> Commit:
        """Return the latest commit, listing commits only if the cached one is missing or stale."""
        if (
            self._last_seen is None
            or self._commit_at(self._last_seen.version + 1).exists()
        ):
            name = self._commits.last_name(f"{VERSION_COLUMN}=*")
            if name is None:
                raise FileNotFoundError(f"No table at {self.folder.path}")
            self._last_seen = _read_commit(self._commits / name)
        return self._last_seen

    def create(self, schema: Schema) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            data_schema = {
                name: dtype for name, dtype in schema.items() if name != VERSION_COLUMN
            }
            self._publish(
                self.new_staging_folder(),
                Commit(0, data_schema, {}, {"comment": self.comment}),
            )

    def position(self, source: str) -> int | str | None:
        """Return the last committed offset for a source, or None if it has never been read."""
        return self.head().progress.get(source) if self.exists() else None

    def has_applied(self, progress: Progress | None) -> bool:
        """Return whether the table has already processed its sources up to these offsets."""
        if not progress or not self.exists():
            return False
        committed = self.head().progress
        return all(
            (
                committed.get(source) == offset
                if isinstance(offset, str)
                else committed.get(source, -1) >= offset
            )
            for source, offset in progress.items()
        )

    def checkpoint(self, flow_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this table."""
        return (self.folder / "checkpoints" / flow_name).path

    def changes(self, after: int = 0) -> DataFrame:
        """Return the rows committed after the given version, with their ``commit_version``."""
        head = self.head()
        return self._scan(head, range(after + 1, head.version + 1))

    def stream(self) -> DataFrame:
        """Return the rows of all commits as a stream, with their ``commit_version``."""
        schema = to_ddl({**self.head().schema, VERSION_COLUMN: "bigint"})
        return (
            create_file_stream_reader(self.spark)
            .schema(schema)
            .parquet(self._commits.path)
        )

    def obsolete_folders(self) -> list[Folder]:
        """Return the folders that are safe to delete, provided no job is using the table."""
        staging_root = self.folder / "staging"
        return [staging_root / name for name in staging_root.subfolders()]

    def new_staging_folder(self) -> Folder:
        return self.folder / "staging" / uuid.uuid4().hex

    def commit_folder(
        self,
        staging_folder: Folder,
        schema: Schema,
        progress: Progress | None = None,
        **properties: object,
    ) -> None:
        """Publish a folder of staged Parquet files as the next commit."""
        self.create(schema)
        head = self.head()
        commit = Commit(
            head.version + 1,
            self._next_schema(head.schema, schema),
            {**head.progress, **(progress or {})},
            {**head.properties, **properties},
        )
        self._publish(staging_folder, commit)

    def _write(
        self, rows: DataFrame, progress: Progress | None, **properties: object
    ) -> None:
        if not self.has_applied(progress):
            rows = rows.drop(VERSION_COLUMN)
            staging_folder = self.new_staging_folder()
            rows.write.parquet(staging_folder.path)
            self.commit_folder(staging_folder, get_schema(rows), progress, **properties)

    def _next_schema(self, current: Schema, incoming: Schema) -> Schema:
        """Merge the schemas. New columns are null in older rows; type changes are rejected."""
        mismatched_cols = [
            name
            for name, dtype in incoming.items()
            if current.get(name, dtype) != dtype
        ]
        if mismatched_cols:
            raise TypeError(
                f"Columns {mismatched_cols} of {self.folder.path} cannot change their type"
            )
        return {**current, **incoming}

    def _commit_at(self, version: int) -> Folder:
        return self._commits / f"{VERSION_COLUMN}={version:010d}"

    def _publish(self, staging_folder: Folder, commit: Commit) -> None:
        staging_folder.write_text(_COMMIT_MARKER, json.dumps(asdict(commit)))
        staging_folder.rename_to(self._commit_at(commit.version))
        self._last_seen = commit

    def _scan(self, head: Commit, versions: Sequence[int]) -> DataFrame:
        reader = self.spark.read.schema(
            to_ddl({**head.schema, VERSION_COLUMN: "bigint"})
        )
        paths = [
            self._commit_at(version).path for version in versions or [head.version]
        ]
        df = reader.option("basePath", self._commits.path).parquet(*paths)
        return df if versions else df.limit(0)


class AppendTable(Table):
    """An append-only table."""

    def append(self, rows: DataFrame, progress: Progress | None = None) -> None:
        """Append the rows, unless ``progress`` shows that they were already committed."""
        self._write(rows, progress)

    def read(self) -> DataFrame:
        return self.changes().drop(VERSION_COLUMN)


class SnapshotTable(Table):
    """A table that is fully replaced by each commit. Its stream includes every snapshot."""

    def replace(self, rows: DataFrame, progress: Progress | None = None) -> DataFrame:
        """Replace the table's contents with the rows and return the stored snapshot."""
        self._write(rows, progress)
        return self.read()

    def read(self) -> DataFrame:
        head = self.head()
        return self._scan(head, [head.version]).drop(VERSION_COLUMN)

    def obsolete_folders(self) -> list[Folder]:
        """Also include superseded snapshots. Downstream streams must have finished reading them."""
        old_snapshots = map(self._commit_at, range(1, self.head().version))
        return [*super().obsolete_folders(), *filter(Folder.exists, old_snapshots)]

    def _next_schema(self, current: Schema, incoming: Schema) -> Schema:
        return incoming


class KeyedTable(Table):
    """A merge-on-read table with one row per key. Null is a valid key, and upserts never delete.

    A commit contains only inserted or updated rows, so write cost is proportional to the change
    and the table's stream is its change feed. Reads merge these delta commits into the latest
    base snapshot, and the table is compacted once they reach a significant fraction of its size.

    With each row, an upsert stores the previous values of the ``followed`` columns. These are
    hidden from readers and let :meth:`touched` avoid scanning the earlier table version.
    """

    # Delta commits totaling less than this add little read overhead.
    MIN_BYTES_TO_COMPACT = 2**23
    MAX_COMMITS_TO_COMPACT = 32
    # Below this size, shuffling all stored keys is cheaper than two extra scans of the batch.
    MIN_BYTES_TO_PRUNE = 2**27
    # Broadcast rows only if they are tiny, or a small fraction of the table they are joined to.
    TINY_BYTES = 2**20
    MAX_BROADCAST_SHARE = 1 / 32
    BYTES_PER_BROADCAST_KEY = 32

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        comment: str = "",
        followed: Sequence[str] = (),
    ):
        super().__init__(folder, comment)
        self.keys = list(keys)
        self.followed = list(followed)

    def put(
        self, rows: DataFrame, progress: Progress | None = None, **properties: object
    ) -> None:
        """Insert or replace rows unconditionally. The rows must not contain duplicate keys."""
        self._write(rows, progress, **properties)
        if self._needs_compaction(self.head()):
            self.compact()

    def upsert(
        self,
        rows: DataFrame,
        sequence_cols: Sequence[str],
        progress: Progress | None = None,
        keep_oldest: bool = False,
        tracked: Sequence[str] = (),
    ) -> None:
        """Keep the row with the highest sequence for each key (slowly changing dimension type 1).

        A row whose sequence does not supersede the stored one is ignored, so late rows, duplicates
        and batch boundaries do not affect the result. Only the key, sequence, followed and tracked
        columns of stored rows are read, and they are compared with new rows in a single shuffle.

        For a source that resends all its rows in sequence order, pass the ``tracked`` columns: a
        row that changes none of them is also ignored, which keeps it out of the change feed.
        """
        self.create(get_schema(rows))
        head = self.head()
        if head.version == 0:
            self.put(
                first_per_key(
                    rows, self.keys, _dedup_sort_order(sequence_cols, keep_oldest)
                ),
                progress,
            )
            return
        with ExitStack() as cleanup:
            if self._is_worth_pruning() or _date_columns(rows, self.keys):
                # Cache the batch: pruning scans it again, and it may be expensive to recompute.
                rows = rows.select("*").persist()
                cleanup.callback(rows.unpersist)
            changes_df = self._winners(head, rows, sequence_cols, keep_oldest, tracked)
            self.put(
                changes_df,
                progress,
                noted=dict.fromkeys(self.followed, head.version + 1),
            )

    def restate(self, rows: DataFrame, progress: Progress | None = None) -> None:
        """Replace the table's contents with a new base snapshot, bypassing the change feed."""
        head = self.head()
        staging_folder = self.new_staging_folder()
        rows.write.parquet(self._copy_in(staging_folder).path)
        self.commit_folder(
            staging_folder, get_schema(rows), progress, compacted=head.version + 1
        )

    def touched(self, group_cols: Sequence[str], after: int) -> DataFrame:
        """Return old and new ``group_cols`` of rows changed after a version, with duplicates."""
        head = self.head()
        changes_df = self.changes(after)
        non_key_cols = [name for name in group_cols if name not in self.keys]
        if not non_key_cols or after in (0, head.version):
            return changes_df.select(*group_cols)
        versions = range(after + 1, head.version + 1)
        if all(self._has_notes(version, non_key_cols) for version in versions):
            previous_schema = {
                _previous_column_name(name): head.schema[name] for name in non_key_cols
            }
            with_previous_df = self._scan(
                replace(head, schema={**head.schema, **previous_schema}), versions
            )
            previous_cols = (
                F.col(_previous_column_name(c) if c in non_key_cols else c).alias(c)
                for c in group_cols
            )
            return with_previous_df.select(
                F.inline(F.array(F.struct(*group_cols), F.struct(*previous_cols)))
            )
        previous_df = self.narrow(self.read(version=after), changes_df, self.keys).hint(
            "merge"
        )
        replaced_df = filter_by_keys(previous_df, changes_df, self.keys)
        return changes_df.select(*group_cols).union(replaced_df.select(*group_cols))

    def read_groups(self, groups_df: DataFrame) -> DataFrame:
        """Return current rows matching ``groups_df``, a materialized DataFrame, on its columns."""
        pruned_df = self.narrow(self.read(), groups_df, groups_df.columns)
        return filter_by_keys(pruned_df, groups_df.hint("merge"), groups_df.columns)

    def read(self, version: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as of an earlier version."""
        head = self.head()
        if version is not None:
            head = replace(_read_commit(self._commit_at(version)), schema=head.schema)
        base_df = self._base(head)
        num_deltas = len(self._recent_versions(head))
        if not num_deltas:
            return base_df
        delta_df = self._recent(head)
        if self._recent_bytes(head) > self._worth_a_broadcast(
            self._base_folder(head).size()
        ):
            base_df = base_df.hint("merge")
        unchanged_df = base_df.join(
            delta_df, null_safe_join_condition(base_df, delta_df, self.keys), "anti"
        )
        latest_df = (
            delta_df
            if num_deltas == 1
            else latest_per_key(delta_df, self.keys, [VERSION_COLUMN])
        )
        return unchanged_df.unionByName(latest_df.drop(VERSION_COLUMN))

    def narrow(
        self, stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Prune rows of this table that cannot match the batch on ``keys`` (best effort).

        If a key is a date column, data for all other dates is skipped at read time. Pruning also
        avoids shuffling a large table for a small batch. The result is small, or not much larger
        than the batch, so prefer a sort-merge join to a broadcast join when joining the two.
        """
        for date_col in _date_columns(batch_df, keys):
            stored_df = stored_df.filter(build_date_filter(batch_df, date_col))
        if not self._is_worth_pruning():
            return stored_df
        base_bytes = self._base_folder(self.head()).size()
        max_keys = self._worth_a_broadcast(base_bytes) // self.BYTES_PER_BROADCAST_KEY
        return prune_to_keys(
            stored_df, batch_df, keys, min(max_keys, MAX_BROADCAST_KEYS)
        )

    def is_compact(self) -> bool:
        """Return whether a read is a plain scan, with no delta commits to merge."""
        return not self._recent_versions(self.head())

    def compact(self) -> None:
        """Write the current rows as a new base snapshot."""
        self.restate(self.read())

    def obsolete_folders(self) -> list[Folder]:
        """Also include all but the last two compacted snapshots; only time travel needs them."""
        commit_folders = map(self._commit_at, range(1, self.head().version + 1))
        snapshots = list(filter(Folder.exists, map(self._copy_in, commit_folders)))
        return [*super().obsolete_folders(), *snapshots[:-2]]

    def _winners(
        self,
        head: Commit,
        rows: DataFrame,
        sequence_cols: Sequence[str],
        keep_oldest: bool,
        tracked: Sequence[str],
    ) -> DataFrame:
        """Return the rows an upsert inserts or updates, with previous ``followed`` values."""
        stored_df = (
            self._base(head)
            .withColumn(VERSION_COLUMN, F.lit(0))
            .unionByName(self._recent(head))
        )
        required_cols = dict.fromkeys(
            [*self.keys, *sequence_cols, *self.followed, *tracked]
        )
        existing_df = self.narrow(stored_df, rows, self.keys)
        existing_df = existing_df.select(
            *required_cols, F.col(VERSION_COLUMN).alias("_stored")
        )
        # Per key, sort the current row first, then its older versions, then the top incoming row.
        sort_order = [F.desc("_stored"), *_dedup_sort_order(sequence_cols, keep_oldest)]
        max_stored_versions = 1 + len(self._recent_versions(head))
        combined_df = rows.unionByName(existing_df, allowMissingColumns=True)
        ranked_df = top_n_per_key(
            combined_df, self.keys, sort_order, max_stored_versions + 1, "_place"
        )

        preceding = (
            key_window(self.keys)
            .orderBy(*sort_order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        is_insert = F.col("_place") == 1
        row_seq = F.struct(*sequence_cols)
        is_update = (
            row_seq < F.min(row_seq).over(preceding)
            if keep_oldest
            else row_seq > F.max(row_seq).over(preceding)
        )
        if tracked:
            is_update &= F.struct(*tracked) != F.first(F.struct(*tracked)).over(
                preceding
            )
        previous_values = {
            _previous_column_name(name): F.when(is_insert, F.col(name)).otherwise(
                F.first(name).over(preceding)
            )
            for name in self.followed
        }
        should_write = F.isnull("_stored") & (is_insert | is_update)
        flagged_df = ranked_df.withColumns({**previous_values, "_wins": should_write})
        return flagged_df.filter("_wins").drop("_stored", "_place", "_wins")

    def _has_notes(self, version: int, columns: Sequence[str]) -> bool:
        """Return whether a commit stores previous values for these columns or has no changes."""
        properties = _read_commit(self._commit_at(version)).properties
        has_previous = (
            properties.get("noted", {}).get(name) == version for name in columns
        )
        return properties.get("compacted") == version or all(has_previous)

    def _next_schema(self, current: Schema, incoming: Schema) -> Schema:
        previous_cols = set(map(_previous_column_name, self.followed))
        return super()._next_schema(
            current, {k: v for k, v in incoming.items() if k not in previous_cols}
        )

    @staticmethod
    def _copy_in(commit_folder: Folder) -> Folder:
        return commit_folder / "_compacted" / "rows"

    def _base_folder(self, head: Commit) -> Folder:
        if "compacted" in head.properties:
            return self._copy_in(self._commit_at(head.properties["compacted"]))
        return self._commit_at(min(head.version, 1))

    def _base(self, head: Commit) -> DataFrame:
        return self.spark.read.schema(to_ddl(head.schema)).parquet(
            self._base_folder(head).path
        )

    @staticmethod
    def _recent_versions(head: Commit) -> range:
        return range(head.properties.get("compacted", 1) + 1, head.version + 1)

    def _recent(self, head: Commit) -> DataFrame:
        return self._scan(head, self._recent_versions(head))

    def _recent_bytes(self, head: Commit) -> int:
        return sum(
            self._commit_at(version).size() for version in self._recent_versions(head)
        )

    def _is_worth_pruning(self) -> bool:
        return self._base_folder(self.head()).size() >= self.MIN_BYTES_TO_PRUNE

    def _worth_a_broadcast(self, base_bytes: int) -> int:
        """Return the maximum bytes to broadcast to avoid shuffling a table of this size."""
        return max(int(base_bytes * self.MAX_BROADCAST_SHARE), self.TINY_BYTES)

    def _needs_compaction(self, head: Commit) -> bool:
        if len(self._recent_versions(head)) >= self.MAX_COMMITS_TO_COMPACT:
            return True
        delta_bytes = self._recent_bytes(head)
        is_large = delta_bytes >= self.MIN_BYTES_TO_COMPACT
        return is_large and 8 * delta_bytes >= self._base_folder(head).size()


def overwrite_routed_tables(
    rows: DataFrame,
    route_col: str,
    targets: Mapping[str, SnapshotTable],
    progress: Progress | None = None,
    **properties: object,
) -> None:
    """Overwrite several tables in a single pass over the rows, committing in the given order.

    ``route_col`` holds the key in ``targets`` of each row's destination table and is not stored.
    """
    staging_folder = next(iter(targets.values())).new_staging_folder()
    rows.write.partitionBy(route_col).parquet(staging_folder.path)
    schema = get_schema(rows.drop(route_col))
    for route_value, table in targets.items():
        table.commit_folder(
            staging_folder / f"{route_col}={route_value}",
            schema,
            progress,
            **properties,
        )
