"""Deduplication and normalization shared by the planned project and installation registers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feederlake.functions.cells import decimal_text
from feederlake.functions.projects import normalize_technology
from feederlake.operators.keyed import latest_per_key
from feederlake.sources.datasets import EXTRACT_ORDER


def get_latest_entries(register_df: DataFrame, id_column: str) -> DataFrame:
    """Return the latest entry per id, with a normalized technology and a positive or null capacity.

    Validation runs after deduplication, so an older version never replaces an invalid latest one.
    """
    capacity = decimal_text("capacity_kw")
    return latest_per_key(register_df, [id_column], EXTRACT_ORDER).withColumns(
        {
            "technology_type": normalize_technology("technology_type"),
            "capacity_kw": F.when(
                capacity > 0, F.expr("try_cast(capacity_kw AS double)")
            ),
        }
    )
