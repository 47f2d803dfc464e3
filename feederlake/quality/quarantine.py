"""Enforce the documented quality rules on the project feeds and report quarantined rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlake.functions.text import has_text
from feederlake.operators.conform import union_all
from feederlake.operators.joins import salted_join_large
from feederlake.options import ModelOptions
from feederlake.plans.steps import upsert_installed, upsert_planned
from feederlake.schemas import LOAD_ORDER, PROJECT_KEY
from feederlake.session import run_concurrently
from feederlake.sources.feeds import INSTALL_DER, PLANNED_DER
from feederlake.storage.catalog import Catalog

_VALID_RATING_SQL = (
    "nameplate_rating_mw > 0 AND nameplate_rating_mw < double('Infinity')"
)

DOCUMENTED_PROJECT_RULES = {
    PLANNED_DER: {
        "id_present": "project_id IS NOT NULL",
        "capacity_positive": _VALID_RATING_SQL,
        "status_allowed": "project_status IN ('Planned', 'Approved')",
        "date_valid": "planned_installation_date IS NOT NULL",
    },
    INSTALL_DER: {
        "id_present": "trim(project_id) != ''",
        "capacity_positive": _VALID_RATING_SQL,
    },
    "utility2_install_der": {"location_present": "service_address IS NOT NULL"},
}


def review_quarantine(quarantine_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Return one row per quarantined record, ``resolved`` if its project's latest row is valid.

    ``silver_df`` holds the latest valid row for each project.
    """
    load_order = F.struct(*LOAD_ORDER)
    failures_by_project = quarantine_df.filter(has_text("project_id")).groupBy(
        *PROJECT_KEY
    )
    resolution_status = (
        failures_by_project.agg(F.max(load_order).alias("last_drop"))
        .join(silver_df, PROJECT_KEY)
        .select(*PROJECT_KEY, (load_order > F.col("last_drop")).alias("resolved"))
    )
    records = quarantine_df.groupBy(
        "table_name", "file_id", "record_id", *PROJECT_KEY, "failed_rules"
    )
    return salted_join_large(
        records.count(), resolution_status, PROJECT_KEY, ["record_id"]
    ).select(
        "table_name",
        "record_id",
        "project_id",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        F.col("count").alias("row_count"),
        F.coalesce("resolved", F.lit(False)).alias("resolved"),
    )


def project_rules_quarantine(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Upsert rows that pass the documented rules into silver and list the quarantined records.

    The catalog also stores the full quarantined rows and the pass and fail counts for each rule.
    """
    options = ModelOptions(project_rules=DOCUMENTED_PROJECT_RULES)
    catalog = Catalog.for_data(spark, data_dir, catalog_dir, options)
    run_concurrently(
        spark, [partial(step, catalog) for step in (upsert_installed, upsert_planned)]
    )
    tables = {INSTALL_DER: catalog.install_der, PLANNED_DER: catalog.planned_der}
    return union_all(
        review_quarantine(catalog.quarantine(name).read(), table.read())
        for name, table in tables.items()
    )
