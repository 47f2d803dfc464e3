"""Configuration options for building the tables."""

import datetime
from collections.abc import Mapping
from dataclasses import dataclass, field

# Default reference date that reports use to classify records as future, overdue or stale.
DEFAULT_AS_OF = datetime.date(2026, 5, 25)


@dataclass(frozen=True)
class ModelOptions:
    """Data cleaning options. By default, declared columns are used exactly as delivered.

    Attributes:
        infer_column_types: Infer the narrowest type for an undeclared column from its values in
            the run where it first appears, instead of storing it as a string.
        dedupe_sections: Deduplicate sections when a feeder is delivered twice in a day, instead
            of summing both lengths.
        trim_project_circuits: Trim whitespace from project circuit IDs so that padded IDs join to
            their circuit.
        categorise_any_case: Normalize statuses before categorizing, so that ``Approved`` and
            ``In Progress`` map to PIPELINE like ``APPROVED`` and ``IN_PROGRESS``.
        project_rules: Named SQL predicates over the silver columns, keyed by ``install_der``,
            ``planned_der`` or a single feed's table, such as ``utility2_install_der``. Incoming
            rows that fail a rule are counted and quarantined instead of being upserted.
    """

    infer_column_types: bool = True
    dedupe_sections: bool = False
    trim_project_circuits: bool = False
    categorise_any_case: bool = False
    project_rules: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
