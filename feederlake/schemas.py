"""The common data model: keys, load order and the columns of the silver and gold tables."""

CIRCUIT_KEY = ["utility_id", "circuit_id"]
PROJECT_KEY = ["utility_id", "project_id"]

# The two measure columns that most reports compare.
CAPACITY = "max_hosting_capacity_mw"
RATING = "nameplate_rating_mw"

# Lineage columns of a bronze row. Sorted ascending, they define the load order, which determines
# the latest version of a key. A row loaded from a file has that file's ID and its line position
# as record_id; a row imported from an existing table has no file_id and sorts first on timestamp
# ties.
LINEAGE = {
    "ingestion_date": "date",
    "ingestion_timestamp": "timestamp_ntz",
    "file_id": "bigint",
    "record_id": "bigint",
}
LOAD_ORDER = list(LINEAGE)

# Metadata columns that a bronze table stores alongside the source columns.
BRONZE_METADATA = {
    "utility_id": "string",
    "data_type": "string",
    "source_file": "string",
    **LINEAGE,
    "rescued_cells": "string",
}

# The target fields that each kind of feed can map its columns to.
CIRCUIT_FIELDS = {
    "circuit_id": "string",
    "voltage_kv": "double",
    "max_hosting_capacity_mw": "double",
    "min_hosting_capacity_mw": "double",
    "hca_refresh_date": "timestamp_ntz",
    "shape_length": "double",
    "section_id": "string",
    "section_voltage_kv": "double",
    "section_capacity_mw": "double",
}
PROJECT_FIELDS = {
    "project_id": "string",
    "project_type": "string",
    "nameplate_rating_mw": "double",
    "circuit_id": "string",
}
INSTALLED_FIELDS = {
    **PROJECT_FIELDS,
    "interconnection_cost": "double",
    "cesir_estimate": "double",
    "system_upgrade_estimate": "double",
    "service_address": "string",
    "is_hybrid": "string",
    "technology_breakdown_json": "string",
}
PLANNED_FIELDS = {
    **PROJECT_FIELDS,
    "project_status": "string",
    "planned_installation_date": "date",
    "completion_date": "string",
    "is_hybrid": "string",
    "technology_breakdown_json": "string",
    "queue_position": "timestamp_ntz",
    "inverter_nameplate_rating_mw": "double",
    "total_mw_for_substation": "double",
    "status_rationale": "string",
}

# The published columns of each table. Stored rows also include a sequence and an audit timestamp.
CIRCUIT_MEASURES = [
    "voltage_kv",
    "max_hosting_capacity_mw",
    "min_hosting_capacity_mw",
    "hca_refresh_date",
]
SILVER_CIRCUITS = [
    "circuit_id",
    "utility_id",
    *CIRCUIT_MEASURES,
    "data_source",
    "shape_length",
    "num_segments",
    "ingestion_date",
    "data_quality_flag",
]
_PROJECT_METADATA_COLUMNS = [
    "data_source",
    "utility_id",
    "ingestion_date",
    "data_quality_flag",
]
SILVER_INSTALL_DER = [*INSTALLED_FIELDS, *_PROJECT_METADATA_COLUMNS]
SILVER_PLANNED_DER = [*PLANNED_FIELDS, *_PROJECT_METADATA_COLUMNS]
PROJECT_COUNTS = ["installed_der_count", "planned_der_count"]
GOLD_CIRCUIT = [
    *CIRCUIT_KEY,
    *CIRCUIT_MEASURES,
    "circuit_data_source",
    "shape_length",
    "num_segments",
    "data_quality_flag",
    "ingestion_date",
    *PROJECT_COUNTS,
]
GOLD_CIRCUIT_METRICS = [
    *CIRCUIT_KEY,
    CAPACITY,
    "penetration",
    "installed_mw",
    "planned_mw",
    "planned_ratio",
    "headroom_mw",
    "assessment",
    "utilization_pct",
]
GOLD_CIRCUIT_DER = [
    *PROJECT_FIELDS,
    "utility_id",
    "data_source",
    "ingestion_date",
    "interconnection_cost",
    "cesir_estimate",
    "system_upgrade_estimate",
    "service_address",
    "technology_breakdown_json",
    "data_quality_flag",
    "project_status",
    "planned_installation_date",
    "completion_date",
    "queue_position",
    "inverter_nameplate_rating_mw",
    "total_mw_for_substation",
    "status_rationale",
    "der_status",
    "der_category",
    "total_capacity_mw",
]
