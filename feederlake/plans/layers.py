"""Jobs that each refresh one silver or gold table from the ingested feeds and return it.

Given the ``catalog_dir`` of a previous run, a job resumes incrementally and reads only new data.
"""

from pyspark.sql import DataFrame, SparkSession

from feederlake import schemas
from feederlake.plans import steps, update
from feederlake.plans.grid import StoredGrid
from feederlake.storage.catalog import Catalog


def silver_circuits(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Roll sections up to circuits and write the circuits of all utilities in a common schema.

    Circuits without a hosting capacity are counted and quarantined.
    """
    catalog = Catalog.for_data(spark, data_dir, catalog_dir)
    steps.refresh_circuits(catalog)
    return catalog.circuits.read().select(*schemas.SILVER_CIRCUITS)


def silver_circuits_scd(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid record for each circuit (SCD Type 1)."""
    catalog = Catalog.for_data(spark, data_dir, catalog_dir)
    steps.upsert_circuits(catalog)
    return StoredGrid(catalog).circuits()


def silver_install_der(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Upsert each installed project's latest record in a common schema, flagging bad ratings."""
    catalog = Catalog.for_data(spark, data_dir, catalog_dir)
    steps.upsert_installed(catalog)
    return StoredGrid(catalog).installed()


def silver_planned_der(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Upsert each planned project's latest record in a common schema, parsing its dates."""
    catalog = Catalog.for_data(spark, data_dir, catalog_dir)
    steps.upsert_planned(catalog)
    return StoredGrid(catalog).planned()


def gold_circuit(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Publish every current circuit with its hosting capacity and its project counts."""
    catalog = Catalog.for_data(spark, data_dir, catalog_dir)
    update.run_update(catalog, marts=("circuit",))
    return StoredGrid(catalog).circuit_mart()


def gold_circuit_der(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Publish each project's latest record, categorized as OPERATIONAL, PIPELINE or FUTURE."""
    catalog = Catalog.for_data(spark, data_dir, catalog_dir)
    update.run_update(catalog, marts=("circuit_der",))
    return StoredGrid(catalog).projects()
