"""Data quality metrics for the raw readings and registers, computed before any filtering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlake.functions.cells import decimal_text
from feederlake.functions.dates import parse_date
from feederlake.operators.conform import union_all
from feederlake.operators.expectations import summarize_rule_failures
from feederlake.registers.loads import MEASURES
from feederlake.registers.planned import ACTIVE_STATUSES
from feederlake.sources.datasets import read_dataset

PRIMARY_KEYS = {
    "circuit_loads": "circuit_id",
    "planned_projects": "project_id",
    "installations": "installation_id",
}

# The documented quality rules, evaluated after numeric and date columns are parsed.
RULES = {
    "circuit_loads": {
        "id_present": "circuit_id IS NOT NULL",
        "voltage_positive": "voltage_kv > 0",
        "capacity_positive": "total_capacity_mva > 0",
        "utilization_in_range": "try_divide(avg_load_mva, total_capacity_mva) BETWEEN 0 AND 1",
    },
    "planned_projects": {
        "id_present": "project_id IS NOT NULL",
        "capacity_positive": "capacity_kw > 0",
        "status_allowed": f"project_status IN {ACTIVE_STATUSES}",
        "date_valid": "planned_commission_date IS NOT NULL",
    },
    "installations": {
        "id_present": "installation_id IS NOT NULL",
        "capacity_positive": "capacity_kw > 0",
        "date_valid": "commission_date IS NOT NULL",
        "location_present": "location IS NOT NULL",
    },
}

_PARSERS = {
    **dict.fromkeys([*MEASURES, "capacity_kw"], decimal_text),
    **dict.fromkeys(["commission_date", "planned_commission_date"], parse_date),
}


def expectations_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each documented rule, in one pass over each table."""

    def check_table(table: str) -> DataFrame:
        df = read_dataset(spark, data_dir, table)
        parsed_columns = {
            name: _PARSERS[name](name) for name in df.columns if name in _PARSERS
        }
        summary = summarize_rule_failures(df.withColumns(parsed_columns), RULES[table])
        return summary.select(F.lit(table).alias("table_name"), "*")

    report = union_all(map(check_table, RULES))
    return report.withColumn(
        "failed_share", F.try_divide("failed_rows", "checked_rows")
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every primary key value with more than one row.

    A ``record_count`` of 1 indicates repeated copies of one record rather than multiple versions.
    """
    keys = union_all(
        read_dataset(spark, data_dir, table).select(
            F.lit(table).alias("table_name"),
            F.col(key).alias("key_value"),
            "record_id",
            "ingestion_timestamp",
        )
        for table, key in PRIMARY_KEYS.items()
    )
    return (
        keys.filter(F.isnotnull("key_value"))
        .groupBy("table_name", "key_value")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("record_id").alias("record_count"),
            F.min("ingestion_timestamp").alias("first_seen"),
            F.max("ingestion_timestamp").alias("last_seen"),
        )
        .filter("row_count > 1")
    )
