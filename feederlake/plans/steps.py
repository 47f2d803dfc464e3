"""Pipeline steps that incrementally update the silver and gold tables."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from feederlake import schemas
from feederlake.operators.conform import get_schema, union_all
from feederlake.operators.expectations import observe_failures, failed_rules
from feederlake.operators.keyed import filter_by_keys, latest_per_key, build_date_filter
from feederlake.plans import gold, silver
from feederlake.plans.grid import StoredGrid
from feederlake.schemas import CIRCUIT_KEY
from feederlake.sources.feeds import (
    CIRCUITS,
    INSTALL_DER,
    PLANNED_DER,
    Feed,
    filter_feeds,
)
from feederlake.storage.catalog import WITHDRAWN_FILES_TABLE, Catalog
from feederlake.storage.scratch import materialize
from feederlake.storage.tables import (
    VERSION_COLUMN,
    KeyedTable,
    Progress,
    overwrite_routed_tables,
)
from feederlake.streaming.flow import (
    run_available_now,
    union_feed_streams,
    upsert_stream,
)

log = logging.getLogger(__name__)

SILVER_TIMESTAMP_COLUMN = "silver_transformation_timestamp"

# Break date ties by the latest refresh, since a late-arriving file may have added sections.
_CIRCUIT_SEQUENCE = ["ingestion_date", "refresh_no"]


def refresh_circuits(catalog: Catalog) -> dict[str, int]:
    """Replace ``silver.circuits`` and its quarantine if a circuit feed has changed.

    ``is_new`` marks the rows that the snapshot before did not have. Returns ``checked_rows`` and
    the failures of each expectation, or nothing if up to date.
    """
    table = catalog.circuits
    feed_offsets = [
        (feed, catalog.bronze(feed).extent())
        for feed in filter_feeds(catalog.feeds, CIRCUITS)
    ]
    progress = {
        source: offset
        for _, offsets in feed_offsets
        for source, offset in offsets.items()
    }
    if table.has_applied(progress):
        return {}
    rules = silver.CIRCUIT_EXPECTATIONS
    observation = Observation()
    candidates = union_all(
        _get_current_candidates(catalog, feed, offsets)
        for feed, offsets in feed_offsets
    )
    validated = (
        observe_failures(candidates, rules, observation)
        .withColumns(
            {
                SILVER_TIMESTAMP_COLUMN: F.current_timestamp(),
                "failed_rules": failed_rules(rules),
            }
        )
        .withColumn("verdict", F.expr("IF(size(failed_rules) = 0, 'passed', 'failed')"))
    )
    targets = {"failed": catalog.circuits_quarantine, "passed": table}
    overwrite_routed_tables(
        validated,
        "verdict",
        targets,
        progress,
        refreshes=[*refreshes(catalog), progress],
    )
    log.info("Refreshed silver.circuits: %s", observation.get)
    return observation.get


def refreshes(catalog: Catalog) -> list[Progress]:
    """How far each refresh of ``silver.circuits`` so far had read the bronze tables."""
    table = catalog.circuits
    return table.head().properties.get("refreshes", []) if table.exists() else []


def _get_current_candidates(
    catalog: Catalog, feed: Feed, offsets: Progress
) -> DataFrame:
    """Return a feed's candidate rows, reusing the stored rows for unchanged dates."""
    bronze = catalog.bronze(feed)
    last_offset = catalog.circuits.position(feed.table_name)
    build_candidates = partial(silver.circuit_candidates, feed, options=catalog.options)
    if last_offset is None:
        return build_candidates(bronze.read()).withColumn("is_new", F.lit(True))
    is_changed_day = _build_changed_days_filter(catalog, feed, offsets, last_offset)
    previous = (
        StoredGrid(catalog)
        .circuit_candidates()
        .filter(F.col("utility_id") == feed.utility_id)
    )
    row_struct = F.struct(*schemas.SILVER_CIRCUITS)
    previous_structs = previous.filter(is_changed_day).select(row_struct.alias("old"))
    current = (
        build_candidates(bronze.read().filter(is_changed_day))
        .join(previous_structs.hint("merge"), row_struct == F.col("old"), "left")
        .select(*schemas.SILVER_CIRCUITS, F.isnull("old").alias("is_new"))
        .union(previous.filter(~is_changed_day).withColumn("is_new", F.lit(False)))
    )
    return (
        current
        if feed.by_section
        else latest_per_key(current, CIRCUIT_KEY, ["ingestion_date"])
    )


def _build_changed_days_filter(
    catalog: Catalog, feed: Feed, offsets: Progress, seen: int
) -> Column:
    """Build a predicate for the dates whose candidates may have changed since the last refresh."""
    table = catalog.circuits
    bronze = catalog.bronze(feed)
    date_column = "ingestion_date"
    changed_sources = {
        source
        for source, offset in offsets.items()
        if not table.has_applied({source: offset})
    }
    # Sections affect only their own date. A withdrawn circuit-level row can fall back to any date.
    incremental_sources = (
        {feed.table_name, WITHDRAWN_FILES_TABLE}
        if feed.by_section
        else {feed.table_name}
    )
    if not changed_sources <= incremental_sources:
        return F.lit(True)
    dates = bronze.changes(seen).select(date_column)
    if WITHDRAWN_FILES_TABLE in changed_sources:
        dates = dates.union(
            bronze.withdrawn_rows(table.position(WITHDRAWN_FILES_TABLE) or 0).select(
                date_column
            )
        )
    return build_date_filter(dates, date_column)


def upsert_circuits(catalog: Catalog) -> None:
    """Refresh ``silver.circuits`` and stream its new rows into ``silver.circuits_scd``."""
    refresh_circuits(catalog)
    rows = catalog.circuits.stream().filter("is_new")
    upsert_stream(
        rows.select(
            *schemas.SILVER_CIRCUITS,
            SILVER_TIMESTAMP_COLUMN,
            F.col(VERSION_COLUMN).alias("refresh_no"),
        ),
        catalog.circuits_scd,
        _CIRCUIT_SEQUENCE,
        "circuits",
        tracked=schemas.SILVER_CIRCUITS,
    )


def upsert_installed(catalog: Catalog) -> None:
    """Stream new bronze rows into ``silver.install_der``."""
    _upsert_projects(catalog, INSTALL_DER, catalog.install_der)


def upsert_planned(catalog: Catalog) -> None:
    """Stream new bronze rows into ``silver.planned_der``."""
    _upsert_projects(catalog, PLANNED_DER, catalog.planned_der)


def _upsert_projects(catalog: Catalog, feed_name: str, table: KeyedTable) -> None:
    feeds = filter_feeds(catalog.feeds, feed_name)
    rules_by_table = {
        feed.table_name: list(silver.project_rules(feed, catalog.options))
        for feed in feeds
    }

    def validate(feed: Feed, bronze: DataFrame) -> DataFrame:
        rows = silver.judged_project_rows(feed, bronze, catalog.options)
        return rows.withColumn("table_name", F.lit(feed.table_name))

    def to_silver(validated: DataFrame) -> DataFrame:
        rows = silver.filter_accepted_rows(validated).drop("table_name")
        return rows.withColumn(SILVER_TIMESTAMP_COLUMN, F.current_timestamp())

    def process_batch(validated: DataFrame, progress: Progress) -> None:
        if any(rules_by_table.values()):
            catalog.quarantine(feed_name).append(
                validated.filter("size(failed_rules) > 0"), progress
            )
            catalog.rule_counts(feed_name).append(
                _count_by_rule(validated, rules_by_table), progress
            )
        table.upsert(
            to_silver(validated), schemas.LOAD_ORDER, {**progress, **modified_times}
        )

    # A file stream processes each path only once, so it would miss overwritten adopted files.
    modified_times = {}
    for bronze in (
        bronze_table
        for bronze_table in map(catalog.bronze, feeds)
        if bronze_table.adopted
    ):
        source = f"{bronze.feed.table_name}:written"
        last_processed, modified_times[source] = (
            table.position(source),
            bronze.adopted.last_modified(),
        )
        if last_processed is not None and last_processed < modified_times[source]:
            rows = to_silver(
                validate(bronze.feed, bronze.adopted_since(last_processed))
            )
            table.upsert(rows, schemas.LOAD_ORDER, {source: modified_times[source]})
    for checkpoint_name, stream in union_feed_streams(catalog, feeds, validate).items():
        table.create(get_schema(to_silver(stream)))
        if any(rules_by_table.values()):
            catalog.quarantine(feed_name).create(get_schema(stream))
        run_available_now(stream, table.checkpoint(checkpoint_name), process_batch)


def _count_by_rule(
    validated: DataFrame, rules_by_table: Mapping[str, list[str]]
) -> DataFrame:
    applicable_rules = F.coalesce(
        *(F.when(F.col("table_name") == t, F.lit(r)) for t, r in rules_by_table.items())
    )
    failed_flag = F.array_contains("failed_rules", F.col("rule_name")).cast("long")
    return (
        validated.groupBy("table_name", "failed_rules")
        .count()
        .withColumn("rule_name", F.explode(applicable_rules))
        .groupBy("table_name", "rule_name")
        .agg(
            F.sum(F.col("count") * (1 - failed_flag)).alias("passed_rows"),
            F.sum(F.col("count") * failed_flag).alias("failed_rows"),
        )
    )


def to_gold_projects(
    catalog: Catalog, installed: DataFrame, planned: DataFrame
) -> DataFrame:
    """Silver project rows, batch or streaming, as ``gold.circuit_der`` stores them."""
    return gold.to_project_list_rows(installed, planned, catalog.options).select(
        *dict.fromkeys([*schemas.GOLD_CIRCUIT_DER, *gold.PROJECT_LIST_SEQUENCE]),
        F.current_timestamp().alias("gold_transformation_timestamp"),
    )


def publish_projects(catalog: Catalog) -> None:
    """Stream the inserts and updates of both silver project tables into ``gold.circuit_der``."""
    rows = to_gold_projects(
        catalog, catalog.install_der.stream(), catalog.planned_der.stream()
    )
    upsert_stream(rows, catalog.circuit_der, gold.PROJECT_LIST_SEQUENCE, "projects")


def get_project_tables(catalog: Catalog) -> dict[str, KeyedTable]:
    return {
        "silver.install_der": catalog.install_der,
        "silver.planned_der": catalog.planned_der,
    }


def get_table_versions(tables: Mapping[str, KeyedTable]) -> dict[str, int]:
    return {name: table.head().version for name, table in tables.items()}


def touched_circuits(
    target: KeyedTable, sources: Mapping[str, KeyedTable]
) -> DataFrame:
    """Return the old and new circuit keys of source rows changed since ``target`` last read."""
    last_offsets = {name: target.position(name) or 0 for name in sources}
    return union_all(
        table.touched(CIRCUIT_KEY, last_offsets[name])
        for name, table in sources.items()
    )


def filter_circuits_and_projects(
    keys: DataFrame, circuits: KeyedTable, *project_tables: KeyedTable
) -> list[DataFrame]:
    """Return the circuits matching the stored ``keys``, then a superset of each table's projects.

    Projects are aggregated before the join to circuits, which drops the totals of other circuits.
    An exact filter would shuffle every project and send all rows for a circuit to a single task.
    """
    prefiltered = (
        table.narrow(table.read(), keys, CIRCUIT_KEY) for table in project_tables
    )
    return [circuits.read_groups(keys), *prefiltered]


def counted_circuits(
    catalog: Catalog, circuits: DataFrame, *projects: DataFrame
) -> DataFrame:
    """Circuits with their installed and planned projects counted, as ``gold.circuit`` has them."""
    count_version = sum(get_table_versions(get_project_tables(catalog)).values())
    # The counts have about as many rows as the circuits, so a broadcast join would save little.
    return gold.with_project_counts(circuits.hint("merge"), *projects).select(
        *schemas.GOLD_CIRCUIT,
        "refresh_no",
        F.lit(count_version).cast("bigint").alias("count_no"),
        F.current_timestamp().alias("last_refreshed"),
    )


def publish_circuits(catalog: Catalog, counted: DataFrame | None = None) -> None:
    """Stream changed circuits, joined to the static project tables, into ``gold.circuit``.

    Projects also come and go on circuits that got no delivery. Those circuits are counted again
    along with the ones from the stream, and no others. Only rows that differ are written. A caller
    that has just ``counted`` all circuits can pass them, and no project is counted twice.
    """
    table = catalog.circuit
    project_tables = get_project_tables(catalog)
    project_versions = get_table_versions(project_tables)

    def recompute_counts(keys: DataFrame) -> DataFrame:
        if counted is not None:
            return filter_by_keys(counted, keys.hint("merge"), CIRCUIT_KEY)
        keys = materialize(keys, "touched-circuits")
        inputs = filter_circuits_and_projects(
            keys, catalog.circuits_scd, *project_tables.values()
        )
        return counted_circuits(catalog, *inputs)

    def upsert_batch(changed: DataFrame, progress: Progress) -> None:
        if table.exists() and table.head().version:
            keys = touched_circuits(table, project_tables).union(
                changed.select(*CIRCUIT_KEY)
            )
            rows = recompute_counts(keys.distinct())
        else:
            rows = counted_circuits(
                catalog, changed, *(source.read() for source in project_tables.values())
            )
        table.upsert(
            rows,
            [*_CIRCUIT_SEQUENCE, "count_no"],
            {**progress, **project_versions},
            tracked=schemas.GOLD_CIRCUIT,
        )

    run_available_now(
        catalog.circuits_scd.stream(), table.checkpoint("circuits"), upsert_batch
    )
    if not table.has_applied(project_versions):
        upsert_batch(catalog.circuits_scd.read().limit(0), {})
