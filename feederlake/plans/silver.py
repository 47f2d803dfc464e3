"""Bronze-to-silver transformations that conform all utilities' circuits and projects."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feederlake.functions.text import has_text
from feederlake.operators.expectations import Rules, failed_rules
from feederlake.operators.keyed import latest_per_key
from feederlake.options import ModelOptions
from feederlake.schemas import CIRCUIT_KEY, LOAD_ORDER, SILVER_CIRCUITS
from feederlake.sources.feeds import INSTALL_DER, Feed

CIRCUIT_EXPECTATIONS = {
    "valid_circuit_id": "circuit_id IS NOT NULL",
    "valid_capacity": "max_hosting_capacity_mw IS NOT NULL",
}
# Projects that fail this check are flagged, not dropped. Spark treats NaN as greater than zero.
VALID_PROJECT_PREDICATE = "project_id IS NOT NULL AND nameplate_rating_mw > 0"

DELIVERY_KEY = [*CIRCUIT_KEY, "ingestion_date"]
SECTION_KEY = [*DELIVERY_KEY, "section_id"]


def _with_quality_flag(rows: DataFrame, predicate: str) -> DataFrame:
    return rows.withColumn(
        "data_quality_flag", F.expr(f"IF({predicate}, 'VALID', 'INVALID')")
    )


def circuit_rows(feed: Feed, bronze: DataFrame) -> DataFrame:
    """Map a circuit feed to the model schema, trimming circuit IDs and dropping blank ones."""
    rows = feed.to_model(bronze).withColumn("circuit_id", F.trim("circuit_id"))
    return rows.filter("circuit_id != ''")


def to_section_rows(feed: Feed, bronze: DataFrame) -> DataFrame:
    """Like :func:`circuit_rows`, but also trim section IDs and drop blank ones."""
    rows = circuit_rows(feed, bronze).withColumn("section_id", F.trim("section_id"))
    return rows.filter("section_id != ''")


def section_aggregates(measure: Callable[[str], Column] = F.col) -> list[Column]:
    """Return the aggregate expressions that roll section measures up to circuit level."""
    return [
        F.sum(measure("shape_length")).alias("shape_length"),
        F.max(measure("voltage_kv")).alias("voltage_kv"),
        F.max(measure("max_hosting_capacity_mw")).alias("max_hosting_capacity_mw"),
        F.min(measure("min_hosting_capacity_mw")).alias("min_hosting_capacity_mw"),
    ]


def _aggregate_to_circuits(
    feed: Feed, bronze: DataFrame, options: ModelOptions, dedup_key: Sequence[str]
) -> DataFrame:
    rows = circuit_rows(feed, bronze)
    if feed.by_section:
        if options.dedupe_sections:
            rows = latest_per_key(rows, SECTION_KEY, LOAD_ORDER)
        # The distinct count makes Spark aggregate by section first, reducing skew on large feeders.
        circuits = rows.groupBy(*DELIVERY_KEY, "data_source").agg(
            *section_aggregates(),
            F.max("hca_refresh_date").alias("hca_refresh_date"),
            F.count_distinct("section_id").alias("num_segments"),
        )
    else:
        latest = latest_per_key(rows, dedup_key, LOAD_ORDER)
        circuits = latest.withColumn("num_segments", F.expr("1L"))
    typed = circuits.withColumn("hca_refresh_date", F.to_date("hca_refresh_date"))
    return _with_quality_flag(
        typed, " AND ".join(CIRCUIT_EXPECTATIONS.values())
    ).select(*SILVER_CIRCUITS)


def circuit_candidates(
    feed: Feed, bronze: DataFrame, options: ModelOptions
) -> DataFrame:
    """Return a feed's rows for the silver circuit table, before expectations are enforced.

    Section-level feeds yield one row per circuit and ingestion date. Circuit-level feeds yield only
    each circuit's latest row, with no fallback to an older row if it fails an expectation.
    """
    return _aggregate_to_circuits(feed, bronze, options, CIRCUIT_KEY)


def daily_circuit_states(
    feed: Feed, bronze: DataFrame, options: ModelOptions
) -> DataFrame:
    """Like :func:`circuit_candidates`, but return one row per circuit and day for every feed."""
    return _aggregate_to_circuits(feed, bronze, options, DELIVERY_KEY)


def project_rules(feed: Feed, options: ModelOptions) -> Rules:
    """Merge the validation rules configured for a feed's type with those for its table."""
    configured_rules = options.project_rules
    return {
        **configured_rules.get(feed.name, {}),
        **configured_rules.get(feed.table_name, {}),
    }


def judged_project_rows(
    feed: Feed, bronze: DataFrame, options: ModelOptions
) -> DataFrame:
    """Map batch or streaming project rows to silver, adding a quality flag and ``failed_rules``.

    ``admitted`` marks the rows to write to the silver table. Installed projects require an ID.
    Planned projects without one are accepted because they still reserve capacity.
    """
    rows = feed.to_model(bronze)
    rules = project_rules(feed, options)
    if options.trim_project_circuits:
        rows = rows.withColumn("circuit_id", F.trim("circuit_id"))
    is_accepted = has_text("project_id") if feed.name == INSTALL_DER else F.lit(True)
    for predicate in rules.values():
        is_accepted &= F.expr(f"({predicate}) IS TRUE")
    validation_columns = {
        "failed_rules": F.sort_array(failed_rules(rules)),
        "admitted": is_accepted,
    }
    return _with_quality_flag(rows, VALID_PROJECT_PREDICATE).withColumns(
        validation_columns
    )


def filter_accepted_rows(validated: DataFrame) -> DataFrame:
    """Keep the accepted rows from :func:`judged_project_rows` and drop the validation columns."""
    return validated.filter("admitted").drop("failed_rules", "admitted")


def project_rows(feed: Feed, bronze: DataFrame, options: ModelOptions) -> DataFrame:
    """Return every accepted version of a feed's projects as silver rows (batch or streaming)."""
    return filter_accepted_rows(judged_project_rows(feed, bronze, options))
