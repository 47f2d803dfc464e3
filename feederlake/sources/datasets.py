"""Readers for the input tables in a data folder, each a Parquet file or folder ``NAME.parquet``.

All schemas are explicit, so opening a table does not trigger a schema inference job.
"""

from pyspark.sql import DataFrame, SparkSession

from feederlake.operators.conform import Schema, to_ddl
from feederlake.schemas import LINEAGE
from feederlake.sources.feeds import Feed
from feederlake.storage.files import create_file_stream_reader

# Columns that define the load order of the string-typed extracts.
EXTRACT_ORDER = ["ingestion_timestamp", "record_id"]

INSTALLATION_COLUMNS = (
    "installation_id",
    "circuit_id",
    "technology_type",
    "capacity_kw",
    "commission_date",
    "location",
)


def _build_extract_schema(*columns: str) -> Schema:
    string_fields = dict.fromkeys(columns, "string")
    return {
        "record_id": "bigint",
        **string_fields,
        "ingestion_timestamp": "timestamp_ntz",
    }


DATASETS = {
    "segment_loads": _build_extract_schema(
        "circuit_id",
        "segment_id",
        "voltage_kv",
        "length_km",
        "capacity_mva",
        "load_mva",
    ),
    "circuit_loads": _build_extract_schema(
        "circuit_id",
        "voltage_kv",
        "total_length_km",
        "total_capacity_mva",
        "avg_load_mva",
    ),
    "planned_projects": _build_extract_schema(
        "project_id",
        "circuit_id",
        "technology_type",
        "capacity_kw",
        "planned_commission_date",
        "project_status",
    ),
    "installations": _build_extract_schema(*INSTALLATION_COLUMNS),
    "service_areas": dict.fromkeys(
        ("postal_code", "town", "county", "region_name"), "string"
    ),
    "connection_history": {
        "record_id": "bigint",
        **dict.fromkeys(("utility_id", "circuit_id", "project_type"), "string"),
        "rating_mw": "double",
        **dict.fromkeys(
            ("requested_on", "promised_on", "connected_on", "withdrawn_on"), "date"
        ),
    },
    "landing_files": {
        "file_id": "bigint",
        "utility": "string",
        "feed": "string",
        "file_name": "string",
        "arrived_at": "timestamp_ntz",
        "content": "string",
    },
}


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of :data:`DATASETS`."""
    return spark.read.schema(to_ddl(DATASETS[name])).parquet(
        dataset_path(data_dir, name)
    )


def feed_schema(feed: Feed) -> Schema:
    return {**feed.columns, **LINEAGE}


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's previously ingested rows."""
    path = dataset_path(data_dir, feed.table_name)
    return spark.read.schema(to_ddl(feed_schema(feed))).parquet(path)


def stream_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Like :func:`read_feed`, but return a stream that also picks up newly added files."""
    # A file stream source rejects a path to a single file but accepts a glob that matches one.
    pattern = dataset_path(data_dir, "{" + feed.table_name + "}")
    return (
        create_file_stream_reader(spark)
        .schema(to_ddl(feed_schema(feed)))
        .parquet(pattern)
    )
