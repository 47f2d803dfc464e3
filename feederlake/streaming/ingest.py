"""Exactly-once ingestion of newly landed CSV files into bronze tables, matching columns by name."""

import logging
import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feederlake.functions.cells import parse_cell_sql, narrowest_type
from feederlake.functions.text import literal
from feederlake.operators.conform import Schema
from feederlake.schemas import BRONZE_METADATA
from feederlake.session import run_concurrently
from feederlake.sources.delimited import (
    CsvBatch,
    add_line_ids,
    read_csv_folder,
    read_lines,
)
from feederlake.sources.feeds import FIELDS, Feed, filter_feeds
from feederlake.sources.landing import discover_feeds, delivery_folder
from feederlake.sources.packed import (
    is_compressed,
    list_compressed_files,
    decompress_lines,
)
from feederlake.storage.catalog import BronzeTable, Catalog
from feederlake.storage.files import Folder, batch_bytes, create_file_stream_reader
from feederlake.storage.tables import VERSION_COLUMN, Progress
from feederlake.streaming.flow import run_available_now

log = logging.getLogger(__name__)

_ESCAPE_PREFIX = "delivered_"
_RESERVED_NAME_PATTERN = re.compile(
    f"({_ESCAPE_PREFIX})*({'|'.join([*BRONZE_METADATA, VERSION_COLUMN, '_metadata'])})"
)


def ingest(
    catalog: Catalog, landing_dir: str, feed_names: Sequence[str] = tuple(FIELDS)
) -> None:
    """Append the records of all new files to the bronze tables, loading feeds concurrently.

    Unknown header names are added as new columns. Values that cannot be parsed as their type, or
    that belong to columns beyond the column limit, are kept as text in ``rescued_cells``.
    Undeclared folders log a warning and files that cannot be decompressed log an error; neither
    blocks the other files.
    """
    feeds = filter_feeds(
        discover_feeds(catalog.spark, landing_dir, catalog.feeds), *feed_names
    )
    loaders = (
        _FeedLoader(catalog, feed, f"{landing_dir}/{feed.folder}") for feed in feeds
    )
    run_concurrently(catalog.spark, [loader.run for loader in loaders])


def stored_name(header_name: str) -> str:
    """Return a header's bronze column name, prefixed if it would collide with a metadata column."""
    return (
        _ESCAPE_PREFIX + header_name
        if _RESERVED_NAME_PATTERN.fullmatch(header_name)
        else header_name
    )


def get_evolved_columns(table: BronzeTable) -> Schema:
    """Return the header names and types of bronze columns added through schema evolution."""
    return {
        (
            name.removeprefix(_ESCAPE_PREFIX)
            if _RESERVED_NAME_PATTERN.fullmatch(name)
            else name
        ): data_type
        for name, data_type in table.head().schema.items()
        if name not in table.feed.columns and name not in BRONZE_METADATA
    }


class _FeedLoader:
    """Loads one feed's landing folder into its bronze table."""

    def __init__(self, catalog: Catalog, feed: Feed, folder: str):
        self.catalog = catalog
        self.feed = feed
        self.folder = folder
        self.spark = catalog.spark
        self.table = catalog.bronze(feed)

    def run(self) -> None:
        lines_df = read_lines(
            create_file_stream_reader(self.spark), self.folder, only=~is_compressed()
        )
        run_available_now(lines_df, self.table.checkpoint("landing"), self._load)
        if self._has_packed_files:
            files_df = list_compressed_files(
                create_file_stream_reader(self.spark), self.folder
            )
            run_available_now(
                files_df, self.table.checkpoint("landing-packed"), self._load_packed
            )

    @cached_property
    def _has_packed_files(self) -> bool:
        return bool(list_compressed_files(self.spark.read, self.folder).inputFiles())

    def _load(self, lines_df: DataFrame, progress: Progress) -> None:
        if self.table.has_applied(progress):
            return
        declared_schema = self.feed.columns
        evolved_schema = get_evolved_columns(self.table)
        with CsvBatch(
            add_line_ids(lines_df), known=[*declared_schema, *evolved_schema]
        ) as batch:
            extra_cols = [name for name in batch.names() if name not in declared_schema]
            types = {
                **self._new_types(
                    batch, [c for c in extra_cols if c not in evolved_schema]
                ),
                **evolved_schema,
            }
            parsed_df = _parse_records(
                batch, declared_schema, {c: types.get(c, "string") for c in extra_cols}
            )
            self.table.append(self.table.tag(parsed_df), progress)

    def _load_packed(self, files_df: DataFrame, progress: Progress) -> None:
        lines_df = decompress_lines(files_df)
        error_table = self.catalog.unreadable_files(self.feed)
        error_table.append(
            lines_df.filter("error IS NOT NULL").select("file_path", "error"), progress
        )
        for row in error_table.changes(
            after=error_table.head().version - 1
        ).toLocalIterator():
            log.error("Cannot unpack %s: %s", row.file_path, row.error)
        self._load(lines_df, progress)

    def _new_types(self, batch: CsvBatch, new_cols: Sequence[str]) -> Schema:
        """Look up the types of new columns in the catalog, falling back to type inference."""
        types = {}
        if new_cols and self.catalog.column_types.exists():
            condition = (delivery_folder() == self.feed.folder) & F.col(
                "column_name"
            ).isin(new_cols)
            catalog_types_df = self.catalog.column_types.read().filter(condition)
            types = dict(
                catalog_types_df.select("column_name", "inferred_type").collect()
            )
        cols_to_infer = {
            f"text_{i}": name for i, name in enumerate(new_cols) if name not in types
        }
        if cols_to_infer and self.catalog.options.infer_column_types:
            # A run may span several batches. No earlier file has these columns, so all can be read.
            exceeds_batch_size = Folder(self.spark, self.folder).size() > batch_bytes(
                self.spark
            )
            if exceeds_batch_size or self._has_packed_files:
                batch = read_csv_folder(self.spark, self.folder)
            inferred_types = (
                batch.records(cols_to_infer)
                .agg(*map(narrowest_type, cols_to_infer))
                .first()
            )
            types.update(zip(cols_to_infer.values(), inferred_types, strict=True))
        return types


def _parse_records(
    batch: CsvBatch, declared_schema: Schema, evolved_schema: Schema
) -> DataFrame:
    """Parse the batch into one typed column per header, plus lineage columns and rescued cells.

    Columns use positional aliases until the final rename, so header names are never parsed as SQL.
    """
    types = {**declared_schema, **evolved_schema}
    cols_by_index = dict(enumerate(types))
    value_exprs = [
        f"{parse_cell_sql(f'text_{i}', types[name], name in declared_schema)} AS value_{i}"
        for i, name in cols_by_index.items()
    ]
    non_string_cols = {
        i: name for i, name in cols_by_index.items() if types[name] != "string"
    }
    malformed_exprs = [
        f"IF(value_{i} IS NULL AND trim(text_{i}) != '', text_{i}, NULL) AS misfit_{i}"
        for i in non_string_cols
    ]
    rescued_map = f"map({', '.join(f'{literal(name)}, misfit_{i}' for i, name in non_string_cols.items())})"
    has_rescued = (
        " OR ".join(f"misfit_{i} IS NOT NULL" for i in non_string_cols) or "false"
    )
    overflow_col = "others" if batch.has_more_names() else None
    if overflow_col:
        rescued_map = f"map_concat({rescued_map}, {overflow_col})"
        has_rescued += (
            f" OR exists(map_values({overflow_col}), cell -> cell IS NOT NULL)"
        )
    non_null_map = f"map_filter({rescued_map}, (name, cell) -> cell IS NOT NULL)"
    parsed_df = (
        batch.records(
            {f"text_{i}": name for i, name in cols_by_index.items()}, overflow_col
        )
        .selectExpr("*", *value_exprs)
        .selectExpr("*", *malformed_exprs)
        .selectExpr(
            *(f"value_{i}" for i in cols_by_index),
            "source_file",
            "date(arrived_at) AS ingestion_date",
            "arrived_at AS ingestion_timestamp",
            "file_id",
            "record_id",
            f"IF({has_rescued}, to_json({non_null_map}), NULL) AS rescued_cells",
        )
    )
    return parsed_df.toDF(*map(stored_name, types), *parsed_df.columns[len(types) :])
