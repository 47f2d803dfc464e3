"""Gold table of per-circuit utilization, DER penetration and headroom metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feederlake.functions.numbers import is_positive
from feederlake.functions.projects import ABANDONED_STATUSES, status_in
from feederlake.operators.conform import conform_to_schema
from feederlake.plans.steps import (
    filter_circuits_and_projects,
    touched_circuits,
    get_table_versions,
)
from feederlake.registers.loads import circuit_utilization
from feederlake.reports.capacity import (
    claimed_capacity_aggregates,
    headroom_columns,
    penetration_ratio,
    add_project_totals,
)
from feederlake.schemas import CIRCUIT_KEY, GOLD_CIRCUIT_METRICS, RATING
from feederlake.sources.datasets import dataset_path
from feederlake.storage.catalog import WITHDRAWN_FILES_TABLE, Catalog
from feederlake.storage.files import Folder
from feederlake.storage.scratch import materialize
from feederlake.storage.tables import SnapshotTable

_LOAD_READING_TABLES = ("segment_loads", "circuit_loads")
_UTILIZATION_SCHEMA = {
    "utility_id": "string",
    "circuit_id": "string",
    "utilization_pct": "double",
}


def circuit_metrics(
    circuits: DataFrame,
    installed_df: DataFrame,
    projects: DataFrame,
    utilization: DataFrame,
) -> DataFrame:
    """Combine the capacity report metrics into one row per circuit.

    Every join input has about one row per circuit, so use sort-merge joins instead of broadcasts.
    """
    active_df = projects.filter(is_positive(RATING) & ~status_in(ABANDONED_STATUSES))
    rated_df = installed_df.filter(is_positive(RATING))
    installed_totals = add_project_totals(
        circuits.hint("merge"), rated_df, built_mw=F.sum(RATING)
    )
    ratios = {
        "penetration": penetration_ratio("built_mw"),
        "planned_ratio": F.try_divide("planned_mw", "installed_mw"),
    }
    return (
        add_project_totals(
            installed_totals.hint("merge"), active_df, **claimed_capacity_aggregates()
        )
        .join(utilization.hint("merge"), CIRCUIT_KEY, "left")
        .withColumns({**ratios, **headroom_columns()})
        .select(*GOLD_CIRCUIT_METRICS, F.current_timestamp().alias("last_refreshed"))
    )


def publish_metrics(catalog: Catalog) -> None:
    """Bring ``gold.circuit_metrics`` up to date with the tables that it is made from.

    Only circuits that changed, or whose projects did, are worked out again. New load readings
    and withdrawn files can affect any circuit, and have the table rebuilt.
    """
    table = catalog.circuit_metrics
    utilization = _refresh_utilization(catalog)
    sources = {
        "silver.circuits_scd": catalog.circuits_scd,
        "silver.install_der": catalog.install_der,
        "gold.circuit_der": catalog.circuit_der,
    }
    full_refresh_versions = {
        "silver.circuit_utilization": utilization.head().version,
        WITHDRAWN_FILES_TABLE: catalog.circuits_scd.position(WITHDRAWN_FILES_TABLE)
        or 0,
    }
    source_versions = {**get_table_versions(sources), **full_refresh_versions}
    if not table.has_applied(full_refresh_versions):
        metrics_df = circuit_metrics(
            *(source.read() for source in sources.values()), utilization.read()
        )
        (table.restate if table.exists() else table.put)(metrics_df, source_versions)
    elif not table.has_applied(source_versions):
        changed_keys = materialize(
            touched_circuits(table, sources).distinct(), "touched-circuits"
        )
        inputs = filter_circuits_and_projects(changed_keys, *sources.values())
        table.put(circuit_metrics(*inputs, utilization.read()), source_versions)


def _refresh_utilization(catalog: Catalog) -> SnapshotTable:
    """Refresh circuit utilization if load readings exist alongside the source feed tables."""
    table = catalog.snapshot(
        "silver/circuit_utilization", "Load as a share of capacity"
    )
    table.create(_UTILIZATION_SCHEMA)
    data_dir = catalog.history_dir or catalog.root.path
    reading_folders = {
        name: Folder(catalog.spark, dataset_path(data_dir, name))
        for name in _LOAD_READING_TABLES
    }
    if all(folder.exists() for folder in reading_folders.values()):
        source_system = F.col("source_system")
        utility_id = F.coalesce(
            *(F.when(source_system == f.utility, f.utility_id) for f in catalog.feeds)
        )
        utilization_df = circuit_utilization(catalog.spark, data_dir).withColumn(
            "utility_id", utility_id
        )
        fingerprints = {
            name: folder.fingerprint() for name, folder in reading_folders.items()
        }
        table.replace(
            conform_to_schema(utilization_df, _UTILIZATION_SCHEMA), fingerprints
        )
    return table
