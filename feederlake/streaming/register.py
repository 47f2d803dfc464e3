"""Streaming upserts into the installation register, with counts of late-arriving versions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feederlake.functions.numbers import or_zero
from feederlake.functions.text import has_text
from feederlake.operators.joins import salted_join_large
from feederlake.operators.ordered import running_max, assign_range_slices
from feederlake.storage.catalog import Catalog
from feederlake.storage.tables import KeyedTable, Progress
from feederlake.streaming.flow import run_available_now

KEY = ["installation_id"]
SCHEMA = {
    "installation_id": "string",
    "record_id": "bigint",
    "circuit_id": "string",
    "capacity_kw": "string",
    "ingestion_timestamp": "timestamp_ntz",
    "version_count": "bigint",
    "late_count": "bigint",
    "last_record_id": "bigint",
}
# The sequence columns come first, so the maximum struct is the latest entry.
_ENTRY_COLUMNS = ["ingestion_timestamp", "record_id", "circuit_id", "capacity_kw"]


def get_or_create_register_table(catalog: Catalog) -> KeyedTable:
    """Return the keyed table of current register entries, creating it if missing."""
    table = catalog.keyed(
        "silver/installation_register", KEY, "Newest entry per installation"
    )
    table.create(SCHEMA)
    return table


def upsert_register(entries_df: DataFrame, table: KeyedTable) -> DataFrame:
    """Upsert all available register entries from a stream and return the table's current rows.

    An entry is late if one with a lower record_id has a later timestamp; it is counted but not
    applied. Batches must arrive in record_id order, as in the register's log. The last record_id
    seen for each installation is then enough to detect duplicates of any age.
    """
    run_available_now(
        entries_df, table.checkpoint("entries"), partial(_apply_batch, table)
    )
    return table.read().drop("last_record_id")


def _apply_batch(table: KeyedTable, batch: DataFrame, progress: Progress) -> None:
    if table.has_applied(progress):
        return
    entries_df = batch.filter(has_text("installation_id")).select(*KEY, *_ENTRY_COLUMNS)
    stored_df = table.narrow(table.read(), entries_df, KEY).select(
        *KEY,
        F.struct(*_ENTRY_COLUMNS).alias("stored"),
        "version_count",
        "late_count",
        "last_record_id"
    )
    new_entries_df = salted_join_large(
        entries_df.distinct(), stored_df, KEY, spread_by=["record_id"]
    ).filter("last_record_id IS NULL OR record_id > last_record_id")
    ingestion_ts = F.col("ingestion_timestamp")
    ordered_df = assign_range_slices(new_entries_df, KEY, ["record_id"])
    ordered_df = running_max(
        ordered_df, KEY, ["record_id"], ingestion_ts, "newest_so_far"
    )
    is_late = ingestion_ts < F.greatest("newest_so_far", "stored.ingestion_timestamp")
    merged_df = ordered_df.groupBy(*KEY).agg(
        F.max(F.greatest(F.struct(*_ENTRY_COLUMNS), "stored")).alias("newest"),
        (or_zero(F.max("version_count")) + F.count("*")).alias("version_count"),
        (or_zero(F.max("late_count")) + F.count_if(is_late)).alias("late_count"),
        F.max("record_id").alias("last_record_id"),
    )
    table.put(merged_df.select("*", "newest.*").select(*SCHEMA), progress)
