"""Withdraw bad files and repair downstream tables as if the files had never been delivered.

An upsert cannot delete a key or restore an older row, so the affected keys are recomputed from
bronze and each keyed table is restated with the result. Each table tracks which withdrawals it
has applied, so the next update completes an interrupted repair.
"""

from functools import cache, partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feederlake.functions.text import quoted
from feederlake.operators.conform import union_all
from feederlake.operators.expectations import expect_or_drop
from feederlake.operators.keyed import filter_by_keys, latest_per_key
from feederlake.plans import gold, silver, steps
from feederlake.plans.grid import StoredGrid
from feederlake.schemas import CIRCUIT_KEY, LOAD_ORDER, PROJECT_KEY, SILVER_CIRCUITS
from feederlake.session import run_concurrently
from feederlake.sources.feeds import (
    CIRCUITS,
    FIELDS,
    INSTALL_DER,
    PLANNED_DER,
    Feed,
    filter_feeds,
)
from feederlake.storage.catalog import WITHDRAWN_FILES_TABLE, Catalog
from feederlake.storage.scratch import materialize
from feederlake.storage.tables import VERSION_COLUMN, KeyedTable


def withdraw_files(catalog: Catalog, files: DataFrame) -> None:
    """Atomically and permanently exclude the rows of every listed ``file_id`` from bronze.

    The next update repairs silver and gold. Withdrawing the same file again is a no-op.
    """
    new_file_ids = files.select("file_id").dropna().distinct()
    if catalog.withdrawn.exists():
        new_file_ids = new_file_ids.join(catalog.withdrawn.read(), "file_id", "anti")
    new_file_ids = materialize(new_file_ids, "withdrawn")
    if not new_file_ids.isEmpty():
        catalog.withdrawn.append(new_file_ids)


def needs_repair(catalog: Catalog, table: KeyedTable) -> bool:
    """Return whether the table exists and has unapplied withdrawals."""
    if not (catalog.withdrawn.exists() and table.exists()):
        return False
    return not table.has_applied(
        {WITHDRAWN_FILES_TABLE: catalog.withdrawn.head().version}
    )


def repair_after_withdrawals(catalog: Catalog) -> None:
    """Repair the keyed silver and gold tables that have unapplied withdrawals."""
    if not catalog.withdrawn.exists():
        return
    progress = {WITHDRAWN_FILES_TABLE: catalog.withdrawn.head().version}
    # Silver and gold need the same keys, unless an earlier repair was interrupted between them.
    get_affected_keys = cache(partial(_affected, catalog))

    def repair(table: KeyedTable, catch_up, rebuild, *feed_names: str) -> None:
        if needs_repair(catalog, table):
            # Drain the change feed first so pending withdrawn rows cannot arrive after the repair.
            if catch_up:
                catch_up(catalog)
            keys = (
                get_affected_keys(name, table.position(WITHDRAWN_FILES_TABLE) or 0)
                for name in feed_names
            )
            table.restate(rebuild(catalog, table, *keys), progress)

    rebuild_installed, rebuild_planned = (
        partial(_rebuild_latest_projects, name) for name in (INSTALL_DER, PLANNED_DER)
    )
    silver_layer = [
        (
            catalog.circuits_scd,
            steps.upsert_circuits,
            _rebuild_current_circuits,
            CIRCUITS,
        ),
        (catalog.install_der, steps.upsert_installed, rebuild_installed, INSTALL_DER),
        (catalog.planned_der, steps.upsert_planned, rebuild_planned, PLANNED_DER),
    ]
    gold_layer = [
        (catalog.circuit, None, _rebuild_circuit_counts),
        (
            catalog.circuit_der,
            steps.publish_projects,
            _rebuild_project_list,
            INSTALL_DER,
            PLANNED_DER,
        ),
    ]
    for layer in (silver_layer, gold_layer):
        run_concurrently(
            catalog.spark, [partial(repair, *repair_args) for repair_args in layer]
        )


def _affected(catalog: Catalog, feed_name: str, after: int) -> DataFrame:
    """Return the keys of rows withdrawn since version ``after`` of the withdrawn files table."""
    key_columns = CIRCUIT_KEY if feed_name == CIRCUITS else PROJECT_KEY
    key_dfs = []
    for feed in filter_feeds(catalog.feeds, feed_name):
        to_model = (
            partial(silver.circuit_rows, feed)
            if feed.name == CIRCUITS
            else feed.to_model
        )
        key_dfs.append(
            to_model(catalog.bronze(feed).withdrawn_rows(after)).select(*key_columns)
        )
    return materialize(union_all(key_dfs).distinct(), "affected-keys")


def _replace_rows_for_keys(
    keys: DataFrame, table: KeyedTable, rows: DataFrame
) -> DataFrame:
    return filter_by_keys(table.read(), keys, table.keys, "anti").unionByName(rows)


def _rebuild_latest_projects(
    feed_name: str, catalog: Catalog, table: KeyedTable, keys: DataFrame
) -> DataFrame:
    versions = filter_by_keys(
        StoredGrid(catalog).project_versions(feed_name), keys, PROJECT_KEY
    )
    latest = latest_per_key(versions, PROJECT_KEY, LOAD_ORDER)
    return _replace_rows_for_keys(
        keys,
        table,
        latest.withColumn(steps.SILVER_TIMESTAMP_COLUMN, F.current_timestamp()),
    )


def _rebuild_project_list(
    catalog: Catalog, table: KeyedTable, *keys_by_feed: DataFrame
) -> DataFrame:
    keys = union_all(keys_by_feed)
    silver_rows = (
        source.read_groups(keys)
        for source in steps.get_project_tables(catalog).values()
    )
    gold_rows = steps.to_gold_projects(catalog, *silver_rows)
    latest = latest_per_key(gold_rows, PROJECT_KEY, gold.PROJECT_LIST_SEQUENCE)
    return _replace_rows_for_keys(keys, table, latest)


def _rebuild_circuit_counts(catalog: Catalog, _: KeyedTable) -> DataFrame:
    """Recompute project counts for all circuits and reuse them to publish pending changes."""
    inputs = (
        source.read()
        for source in (
            catalog.circuits_scd,
            *steps.get_project_tables(catalog).values(),
        )
    )
    circuit_counts = materialize(
        steps.counted_circuits(catalog, *inputs), "counted-circuits"
    )
    steps.publish_circuits(catalog, circuit_counts)
    return circuit_counts


def _rebuild_current_circuits(
    catalog: Catalog, table: KeyedTable, keys: DataFrame
) -> DataFrame:
    candidate_dfs = []
    for feed in filter_feeds(catalog.feeds, CIRCUITS):
        utility_keys = keys.filter(F.col("utility_id") == feed.utility_id)
        if feed.by_section:
            candidates = filter_by_keys(
                catalog.circuits.read(), utility_keys, CIRCUIT_KEY
            )
        else:
            bronze_rows = _get_upsert_candidates(catalog, feed, utility_keys)
            candidates = silver.circuit_candidates(feed, bronze_rows, catalog.options)
        candidate_dfs.append(candidates.select(*SILVER_CIRCUITS))
    latest = latest_per_key(union_all(candidate_dfs), CIRCUIT_KEY, ["ingestion_date"])
    refresh_no = F.lit(catalog.circuits.head().version).cast("bigint")
    audit_columns = {
        steps.SILVER_TIMESTAMP_COLUMN: F.current_timestamp(),
        "refresh_no": refresh_no,
    }
    return _replace_rows_for_keys(keys, table, latest.withColumns(audit_columns))


def _get_upsert_candidates(catalog: Catalog, feed: Feed, keys: DataFrame) -> DataFrame:
    """Return the valid circuit-level bronze rows that were the latest as of some refresh.

    Only these rows could have been upserted. The latest stays current even if invalid rows follow.
    """
    table_name = feed.table_name
    end_versions = sorted(
        {
            offsets[table_name]
            for offsets in steps.refreshes(catalog)
            if table_name in offsets
        }
    )
    refresh_index = F.size(
        F.filter(F.lit(end_versions), lambda end: end < F.col(VERSION_COLUMN))
    ).alias("refresh")
    rows = (
        catalog.bronze(feed)
        .with_versions()
        .select(
            *(feed.field(field) for field in FIELDS[CIRCUITS]),
            *LOAD_ORDER,
            refresh_index,
            F.struct(*map(quoted, feed.columns), *LOAD_ORDER).alias("bronze"),
        )
    )
    rows = filter_by_keys(
        rows.withColumn("circuit_id", F.trim("circuit_id")), keys, ["circuit_id"]
    )
    running_window = Window.partitionBy("circuit_id").orderBy("refresh")
    load_order = F.struct(*LOAD_ORDER)
    latest_per_refresh = (
        latest_per_key(rows, ["refresh", "circuit_id"], LOAD_ORDER)
        .withColumn("was_newest", load_order == F.max(load_order).over(running_window))
        .filter("was_newest")
    )
    return expect_or_drop(latest_per_refresh, silver.CIRCUIT_EXPECTATIONS).select(
        "bronze.*"
    )
