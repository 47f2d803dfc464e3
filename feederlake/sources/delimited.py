"""Read CSV files by header name, allowing each file to have a different header.

Spark's CSV source applies one schema to all files by position, which silently misaligns columns
when a utility reorders them. This module reads files as lines, which also lets large files be
split across tasks, and joins each line to the column positions of its own file.

Supported dialect: UTF-8 with an optional byte order mark; LF or CRLF line endings; blank lines
ignored; cells optionally double-quoted, with quotes escaped by doubling; no multiline cells;
empty cells read as null. Header names are trimmed and matched case-insensitively. If a name is
duplicated, the first occurrence is used.
"""

import math
from collections.abc import Collection, Mapping
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from feederlake.functions.text import literal, quoted
from feederlake.sources.landing import FILE_METADATA_COLUMNS, file_metadata_sql
from feederlake.sources.packed import (
    is_compressed,
    list_compressed_files,
    decompress_lines,
)
from feederlake.storage.scratch import materialize

# Spark cannot plan arbitrarily wide schemas. Columns beyond this limit go in a map keyed by name.
MAX_COLUMNS = 500
# Files read as a single string are distributed across tasks in chunks of about this many characters.
CHUNK_LENGTH = 2**18
# Files read line by line are grouped into chunks of at most this many lines.
CHUNK_LINES = 1000
# Small files are coalesced until a task has this many bytes, to limit the number of output files.
MIN_TASK_BYTES = 2**20

# Matches one cell and its trailing comma, capturing the cell without its enclosing quotes. The
# possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_CELL_PATTERN = r'\G"?((?<=")(?:[^"]++|"")*+(?=",)|[^,]*+)"?,'
_HEADER_PREFIX_PATTERN = r"\A\x{FEFF}?(?: *+\r?\n)*+"
_FILE_SPLIT_KEY = ["file_path", "part_start"]
_NON_BLANK_LINE_SQL = "ltrim(line) != ''"


def split_sql(line: str) -> str:
    """Return SQL that splits a line into an array of cells. Inner quotes remain escaped."""
    regex_split = f"regexp_extract_all({line} || ',', {literal(_CELL_PATTERN)}, 1)"
    return f"""IF(contains({line}, '"'), {regex_split}, split({line}, ','))"""


def unquote_sql(cell: str) -> str:
    """Return SQL that unescapes the doubled quotes in a cell from :func:`split_sql`."""
    return f"""replace({cell}, '""', '"')"""


def _header_sql(line: str) -> str:
    return f"transform({split_sql(line)}, cell -> lower(trim({unquote_sql('cell')})))"


def split_contents(files_df: DataFrame, chunk_length: int = CHUNK_LENGTH) -> DataFrame:
    """Replace each file's ``content`` with its ``header`` names and chunks of data ``lines``.

    Every file produces at least one row. Chunks are repartitioned by ``file_id`` and position, so
    that a very large file is parsed in parallel across all tasks.
    """
    other_columns = [quoted(name) for name in files_df.columns if name != "content"]
    chunk_regex = rf"{_HEADER_PREFIX_PATTERN}[^\n]*+|(?s).{{1,{chunk_length}}}+[^\n]*+"
    trim_regex = rf"{_HEADER_PREFIX_PATTERN}|\r\z"
    return (
        files_df.selectExpr(
            *other_columns,
            f"regexp_extract_all(content, {literal(chunk_regex)}, 0) AS pieces",
        )
        .selectExpr(
            "*", f"regexp_replace(pieces[0], {literal(trim_regex)}, '') AS first"
        )
        .selectExpr("*", f"{_header_sql('first')} AS header")
        .selectExpr(
            *other_columns, "header", "posexplode_outer(slice(pieces, 2, size(pieces)))"
        )
        .repartition("file_id", "pos")
        .selectExpr(
            *other_columns,
            "header",
            r"filter(split(coalesce(col, ''), r'\r?\n|\r\z'), line -> trim(line) != '') AS lines",
        )
    )


def read_lines(
    reader: DataFrameReader | DataStreamReader, path: str, only: Column | None = None
) -> DataFrame:
    """Read the files in a folder as lines, with each line's file and input split metadata.

    ``only`` is a predicate on file metadata; files that do not match are not opened.
    """
    text_df = (
        reader.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    )
    # Slice bytes to avoid counting the characters in every line.
    drop_last_byte = "string(substr(binary(value), 1, octet_length(value) - 1))"
    return (text_df if only is None else text_df.filter(only)).selectExpr(
        rf"IF(endswith(value, '\r'), {drop_last_byte}, value) AS line",
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_modification_time AS modified",
        "_metadata.file_block_start AS part_start",
        "_metadata.file_block_length AS part_length",
    )


def add_line_ids(lines_df: DataFrame) -> DataFrame:
    """Add a ``line_id`` that increases monotonically within each input split.

    A micro-batch has fixed partitions, so its IDs are stable when recomputed. A batch read may be
    partitioned differently after the cluster changes, so its result must be materialized.
    """
    return lines_df.withColumn("line_id", F.monotonically_increasing_id())


def _find_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its metadata, ``header`` and that line's ``header_id``, if any."""
    metadata_exprs = file_metadata_sql("file_path", "array_max(modified)")
    return (
        lines_df.groupBy("file_path", "file_size")
        .agg(
            F.expr(f"min(line_id) FILTER (WHERE {_NON_BLANK_LINE_SQL}) AS header_id"),
            F.expr(
                f"min_by(line, line_id) FILTER (WHERE {_NON_BLANK_LINE_SQL}) AS first"
            ),
            F.expr("max(part_length) AS split_length"),
            # The set has one element; collect_set makes Spark use hash instead of sort aggregation.
            F.expr("collect_set(modified) AS modified"),
        )
        .selectExpr(
            "file_path",
            *(f"{expr} AS {name}" for name, expr in metadata_exprs.items()),
            "sequence(0, file_size - 1, split_length) AS starts",
            f"size(starts) - 1 + split_length / {MIN_TASK_BYTES} AS tasks",
            "header_id",
            f"{_header_sql('first')} AS header",
        )
    )


class _HeaderSummary(NamedTuple):
    """Header names and task count aggregated over all files in a batch."""

    names: list[str]
    has_more_names: bool
    tasks: int


class CsvBatch:
    """Parse CSV records from a batch of complete files, given their lines with line IDs.

    Use as a context manager to cache the headers and avoid rescanning the files. ``known`` lists
    the header names that already have a column.
    """

    def __init__(self, lines_df: DataFrame, known: Collection[str] = ()):
        self._lines, self._known = lines_df, set(known)
        self._files = self._cached = _find_headers(lines_df.filter("part_start = 0"))

    def __enter__(self) -> "CsvBatch":
        self._cached.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._cached.unpersist()

    @cached_property
    def _outline(self) -> _HeaderSummary:
        totals, *name_stats = self._tally_names()
        # Scan all splits only if some file's first split is blank, so its header comes later.
        if totals and totals.headless:
            self._files = _find_headers(self._lines)
            totals, *name_stats = self._tally_names()
        max_new_columns = max(MAX_COLUMNS - len(self._known), 0)
        new_names = [row.name for row in name_stats if not row.known and row.files][
            :max_new_columns
        ]
        names = sorted([*(row.name for row in name_stats if row.known), *new_names])
        return _HeaderSummary(
            names,
            len(name_stats) > len(names),
            math.ceil(totals.tasks) if totals else 1,
        )

    def _tally_names(self) -> list:
        """Collect header statistics: a totals row, known names, then the most frequent new names."""
        header_name = F.explode(
            F.array_union(F.coalesce("header", F.array()), F.lit([""]))
        )
        stats_df = (
            self._files.withColumn("name", header_name)
            .groupBy("name", F.col("name").isin(*self._known).alias("known"))
            .agg(
                F.expr("sum(tasks) AS tasks"),
                F.expr(f"count_if(size(header) <= {MAX_COLUMNS}) AS files"),
                F.expr("bool_or(header IS NULL AND size(starts) > 1) AS headless"),
            )
            .orderBy(F.col("name") != "", F.desc("known"), F.desc("files"), "name")
        )
        return stats_df.take(max(MAX_COLUMNS, len(self._known)) + 2) or [None]

    def names(self) -> list[str]:
        """Return the sorted header names that get their own column.

        Includes the known names in the batch, plus new names up to a total of :data:`MAX_COLUMNS`.
        A file that exceeds the limit on its own contributes no new names.
        """
        return self._outline.names

    def has_more_names(self) -> bool:
        """Return whether any header contains a name that is not in :meth:`names`."""
        return self._outline.has_more_names

    def records(
        self, columns: Mapping[str, str], extras_column: str | None = None
    ) -> DataFrame:
        """Return one row per record. ``columns`` maps output string columns to header names.

        Rows also include file metadata and a ``record_id`` that increases within each file. If
        given, ``extras_column`` holds the remaining cells as a map keyed by header name.
        """
        header_names = f"array({', '.join(map(literal, columns.values()))})"
        positions = f"transform({header_names}, name -> int(array_position(header, name)) - 1) AS places"

        def cell_sql(index: str) -> str:
            cell = f"get(cells, {index})"
            return f"IF({cell} = '', NULL, {unquote_sql(cell)})"

        value_exprs = [
            f"{cell_sql(f'get(places, {i})')} AS {quoted(c)}"
            for i, c in enumerate(columns)
        ]
        file_exprs = [positions]
        if extras_column:
            file_exprs.append(
                f"array_except(array_remove(header, ''), {header_names}) AS more"
            )
            file_exprs.append(
                "transform(more, name -> int(array_position(header, name)) - 1) AS at"
            )
            value_exprs.append(
                f"map_from_arrays(more, transform(at, n -> {cell_sql('n')})) AS {extras_column}"
            )
        # IDs in later splits start from the byte offset, scaled to leave room for any task's lines.
        record_id = f"IF(part_start = 0, line_id - header_id, part_start * {2**20} + row_in_task)"
        return (
            self._with_files(self._lines.coalesce(self._outline.tasks), *file_exprs)
            # Without the coalesce, Spark could optimize the left join into an inner join.
            .filter("line_id != coalesce(header_id, line_id)")
            .selectExpr(
                "*",
                f"{split_sql('line')} AS cells",
                f"line_id % {2**33} AS row_in_task",
            )
            .selectExpr(
                *FILE_METADATA_COLUMNS, f"{record_id} AS record_id", *value_exprs
            )
        )

    def pieces(self) -> DataFrame:
        """Return chunks in the :func:`split_contents` format, with file metadata and ``file_path``."""
        return (
            self._with_files(self._lines.coalesce(self._outline.tasks))
            .groupBy(
                "file_path",
                *FILE_METADATA_COLUMNS,
                "header",
                F.expr(f"line_id DIV {CHUNK_LINES}"),
            )
            .agg(
                F.expr(
                    "collect_list(line) FILTER (WHERE line_id != header_id) AS lines"
                )
            )
            .select("file_path", *FILE_METADATA_COLUMNS, "header", "lines")
        )

    def _with_files(self, lines_df: DataFrame, *file_exprs: str) -> DataFrame:
        # One row per input split: Spark broadcasts this side if small, and the join key cannot skew.
        splits_df = self._files.selectExpr("*", *file_exprs).withColumn(
            "part_start", F.explode("starts")
        )
        # Every line matches a split. The left join only prevents Spark from broadcasting the lines.
        return lines_df.filter(_NON_BLANK_LINE_SQL).join(
            splits_df, _FILE_SPLIT_KEY, "left"
        )


def read_csv_folder(
    spark: SparkSession, path: str, only: Column | None = None
) -> CsvBatch:
    """Read all files under a folder as a single non-streaming batch. See :func:`read_lines`."""
    file_filter = F.lit(True) if only is None else only
    lines_df = read_lines(spark.read, path, file_filter & ~is_compressed())
    compressed_df = list_compressed_files(spark.read, path, file_filter)
    if compressed_df.inputFiles():
        lines_df = lines_df.unionByName(decompress_lines(compressed_df).drop("error"))
    return CsvBatch(materialize(add_line_ids(lines_df), "lines"))
