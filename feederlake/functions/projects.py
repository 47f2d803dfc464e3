"""Constants and column expressions for energy project technologies, statuses and size bands."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical technology names and their uppercase aliases.
TECHNOLOGY_ALIASES = {
    "Solar": ("SOLAR", "PV"),
    "Wind": ("WIND",),
    "Battery": ("BATTERY", "BESS"),
}
KNOWN_TECHNOLOGIES = ("Solar", "Wind", "Battery", "Hydro", "Other")

# Values of der_status.
INSTALLED = "INSTALLED"
PLANNED = "PLANNED"

# Terminal statuses, in uppercase: the planned project is no longer waiting for capacity.
ABANDONED_STATUSES = ("CANCELLED", "WITHDRAWN")
COMPLETED = ("COMPLETED",)

# Inclusive upper bounds of the size bands, in MW.
SMALL_THRESHOLD_MW = 0.05
MEDIUM_THRESHOLD_MW = 1.0


def normalize_technology(name: Column | str) -> Column:
    """Map known aliases to their canonical name, ignoring case. Other values are unchanged."""
    upper_name = F.upper(name)
    canonical_names = [
        F.when(upper_name.isin(*aliases), technology)
        for technology, aliases in TECHNOLOGY_ALIASES.items()
    ]
    return F.coalesce(*canonical_names, name)


def normalize_status() -> Column:
    """Trim and uppercase ``project_status``, replacing spaces with underscores."""
    return F.translate(F.upper(F.trim("project_status")), " ", "_")


def status_in(statuses: Sequence[str]) -> Column:
    """Return true if trimmed, uppercased ``project_status`` is in ``statuses``; false for null."""
    return F.coalesce(F.upper(F.trim("project_status")).isin(*statuses), F.lit(False))


def is_installed() -> Column:
    """Return true for installed projects."""
    return F.col("der_status") == INSTALLED


def is_pending() -> Column:
    """Return true for planned projects that are neither abandoned nor completed."""
    return ~is_installed() & ~status_in(ABANDONED_STATUSES + COMPLETED)


def size_band(rating_mw: str = "nameplate_rating_mw") -> Column:
    """Classify a positive rating as ``small``, ``medium`` or ``large``."""
    rating = F.col(rating_mw)
    return (
        F.when(rating <= SMALL_THRESHOLD_MW, "small")
        .when(rating <= MEDIUM_THRESHOLD_MW, "medium")
        .otherwise("large")
    )
