"""Data quality checks that run on delivered files before ingestion.

Each check takes either a data directory containing the ``landing_files`` archive or the landing
directory itself. Results identify files by ``file_id``; ``with_names`` adds folder and file names.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlake.functions.cells import narrowest_type, get_unparseable_text
from feederlake.functions.text import has_text
from feederlake.operators.joins import with_group_aggregates
from feederlake.sources.archive import read_csv_chunks, read_deliveries
from feederlake.sources.delimited import split_sql, unquote_sql
from feederlake.sources.feeds import BUILT_IN_FEEDS, Feed
from feederlake.sources.landing import delivery_folder
from feederlake.storage.catalog import Catalog
from feederlake.storage.scratch import materialize

_FILE_KEY = ["utility", "feed", "file_name"]


def _read_declared_files(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> DataFrame:
    """Read the feeds' files as chunks with ``header``, ``lines`` and a ``declared`` type map."""
    schemas = {feed.folder: feed.columns for feed in feeds}
    schema_map = F.from_json(
        F.lit(json.dumps(schemas)), "map<string, map<string, string>>"
    )
    chunks = read_csv_chunks(spark, data_dir, schemas)
    return chunks.withColumn("declared", schema_map[delivery_folder()])


def _explode_cells(chunks: DataFrame, column_filter: str) -> DataFrame:
    """Return one row per record and header column that matches ``column_filter``.

    The filter is a SQL predicate on ``name``. A file with no records yields one null ``cell`` for
    each matching column.
    """
    names_sql = (
        f"filter(array_distinct(header), name -> name != '' AND {column_filter})"
    )
    metadata_sql = """struct(
        name AS column_name,
        int(array_position(header, name)) - 1 AS place,
        declared[name] AS declared_type
    )"""
    return (
        chunks.selectExpr(
            "*", f"transform({names_sql}, name -> {metadata_sql}) AS columns"
        )
        .selectExpr("*", "explode_outer(IF(size(columns) > 0, lines, NULL)) AS line")
        .selectExpr("*", f"{split_sql('line')} AS cells")
        .selectExpr("file_id", *_FILE_KEY, "cells", "inline_outer(columns)")
        .filter("column_name IS NOT NULL")
        .selectExpr("*", f"{unquote_sql('get(cells, place)')} AS cell")
    )


def bronze_header_drift(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    with_names: bool = False,
) -> DataFrame:
    """Report schema drift per file: missing, extra and reordered columns, and ragged records.

    If ``catalog_dir`` is given, files from the utilities registered there are also checked.
    """

    def format_names(names: Column) -> Column:
        return F.array_join(F.sort_array(F.array_remove(names, "")), ",")

    feeds = Catalog(spark, catalog_dir).feeds if catalog_dir else BUILT_IN_FEEDS
    declared = F.map_keys("declared")
    header = F.col("header")
    is_reordered = F.array_intersect(header, declared) != F.array_intersect(
        declared, header
    )
    field_count_diff_sql = (
        f"transform(lines, line -> size({split_sql('line')}) - size(header)) AS surplus"
    )
    return (
        _read_declared_files(spark, data_dir, feeds)
        .selectExpr("*", field_count_diff_sql)
        .groupBy(
            "file_id",
            *_FILE_KEY,
            format_names(F.array_except(declared, header)).alias("missing_columns"),
            format_names(F.array_except(header, declared)).alias("extra_columns"),
            is_reordered.alias("reordered"),
        )
        .agg(
            F.expr("sum(size(surplus)) AS record_count"),
            F.expr("sum(size(filter(surplus, cells -> cells < 0))) AS short_records"),
            F.expr("sum(size(filter(surplus, cells -> cells > 0))) AS long_records"),
        )
        .drop(*([] if with_names else _FILE_KEY))
    )


def bronze_rescued_cells(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    with_names: bool = False,
) -> DataFrame:
    """Store the raw values that cannot be parsed as their declared type and so load as null."""
    catalog = Catalog.for_results(spark, data_dir, catalog_dir)
    chunks = _read_declared_files(spark, data_dir, catalog.feeds)
    dtypes = sorted(
        {dtype for feed in catalog.feeds for dtype in feed.columns.values()}
        - {"string"}
    )
    declared_type = F.col("declared_type")
    parse_failures = [
        F.when(declared_type == dtype, get_unparseable_text("cell", dtype))
        for dtype in dtypes
    ]
    rescued = (
        _explode_cells(chunks, "declared[name] != 'string'")
        .filter(F.coalesce(*parse_failures).isNotNull())
        .groupBy(
            "file_id",
            *_FILE_KEY,
            "column_name",
            F.col("cell").alias("raw_text"),
            F.replace(declared_type, F.lit("_ntz")).alias("declared_type"),
        )
        .agg(F.count("*").alias("cell_count"))
    )
    stored = catalog.snapshot(
        "bronze/rescued_cells", "Unreadable values by file"
    ).replace(rescued)
    return stored if with_names else stored.drop(*_FILE_KEY)


def bronze_infer_extra_types(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Infer the narrowest type that fits all values of each undeclared column.

    The types are stored in the catalog and applied when later loads add those columns.
    """
    catalog = Catalog.for_results(spark, data_dir, catalog_dir)
    chunks = _read_declared_files(spark, data_dir, catalog.feeds)
    inferred = (
        _explode_cells(chunks, "declared[name] IS NULL")
        .groupBy("utility", "feed", "column_name")
        .agg(
            narrowest_type("cell").alias("inferred_type"),
            F.count_distinct("file_id").alias("file_count"),
            F.count_if(has_text("cell")).alias("value_count"),
        )
    )
    return catalog.column_types.replace(inferred)


def resent_files(
    spark: SparkSession, data_dir: str, with_names: bool = False
) -> DataFrame:
    """Find duplicates of an earlier file in the same folder, which would double-count sections.

    Files are compared by SHA-256 digest, so their contents are read once and never shuffled.
    """
    files = read_deliveries(spark, data_dir).filter("content != ''")
    dedup_key = ["digest", "utility", "feed"]
    arrival_order = ["arrived_at", "file_id", "file_name"]
    digests = files.withColumn("digest", F.sha2("content", 256))
    digests = materialize(digests.select(*dedup_key, *arrival_order), "digests")
    original = F.min(F.struct(*arrival_order)).alias("original")
    name_columns = (
        ["file_name", "original.file_name AS original_file_name"] if with_names else []
    )
    return (
        with_group_aggregates(
            digests, dedup_key, ["file_id"], [original], having=F.count("*") > 1
        )
        .filter(F.struct(*arrival_order) != F.col("original"))
        .selectExpr(
            "file_id",
            "utility",
            "feed",
            "original.file_id AS original_file_id",
            "date(arrived_at) = date(original.arrived_at) AS same_day",
            *name_columns,
        )
    )
