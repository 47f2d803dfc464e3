"""Feed declarations: each utility's source schemas and their mapping to the common model.

Each utility is declared in a TOML file; see ``utilities/``. A mapping entry populates one model
field using one of five rule types::

    circuit_id = "feeder_code"                                # copy a column
    queue_position = { column = "filed", format = "MM/dd/yyyy HH:mm" }
    nameplate_rating_mw = { column = "size_kw", divide_by = 1000 }
    interconnection_cost = { sum = ["study", "works"] }       # nulls count as 0
    technology_breakdown_json = { json = { wind_mw = "wind" } }
"""

import re
import tomllib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from importlib import resources
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feederlake import schemas
from feederlake.functions.cells import CELL_TYPES
from feederlake.functions.dates import date_format_to_regex, parse_datetime_sql
from feederlake.functions.text import literal, quoted
from feederlake.operators.conform import Schema, conform_to_schema

CIRCUITS = "circuits"
INSTALL_DER = "install_der"
PLANNED_DER = "planned_der"

FIELDS = {
    CIRCUITS: schemas.CIRCUIT_FIELDS,
    INSTALL_DER: schemas.INSTALLED_FIELDS,
    PLANNED_DER: schemas.PLANNED_FIELDS,
}

MappingRule = str | Mapping[str, Any]


@dataclass(frozen=True)
class Feed:
    """A source dataset from one utility, delivered to the landing folder ``utility/name``.

    A circuit feed with ``section`` grain has one row per line section rather than per circuit.
    Feeds in the same ``cohort`` are read as a single stream.
    """

    utility: str
    utility_id: str
    label: str
    name: str
    columns: Schema
    mapping: Mapping[str, MappingRule]
    cohort: str
    grain: str = "record"

    def __post_init__(self) -> None:
        errors = list(self._problems())
        if errors:
            raise ValueError(
                f"Feed {self.folder} is declared wrongly: {'; '.join(errors)}"
            )

    @property
    def folder(self) -> str:
        return f"{self.utility}/{self.name}"

    @property
    def table_name(self) -> str:
        return f"{self.utility}_{self.name}"

    @property
    def key_field(self) -> str:
        return "circuit_id" if self.name == CIRCUITS else "project_id"

    @property
    def by_section(self) -> bool:
        return self.grain == "section"

    def field(self, name: str) -> Column:
        """Return the expression that derives a model field from a bronze row."""
        expr = _rule_sql(self.mapping[name]) if name in self.mapping else "NULL"
        return F.expr(f"try_cast({expr} AS {FIELDS[self.name][name]}) AS {name}")

    def sources_of(self, name: str) -> list[str]:
        """Return the source columns of a model field, or an empty list if it is unmapped."""
        return _get_source_columns(self.mapping[name]) if name in self.mapping else []

    def parsed_columns(self) -> dict[str, str]:
        """Map each field that is parsed from a date string to its source column."""
        rules = {
            name: rule
            for name, rule in self.mapping.items()
            if not isinstance(rule, str)
        }
        return {
            name: rule["column"] for name, rule in rules.items() if "format" in rule
        }

    def to_model(self, bronze_df: DataFrame) -> DataFrame:
        """Map batch or streaming bronze rows to the model schema without dropping any rows."""
        constants = {"utility_id": self.utility_id, "data_source": self.label}
        schema = {
            **FIELDS[self.name],
            **dict.fromkeys(constants, "string"),
            **schemas.LINEAGE,
        }
        source_exprs = {
            **{name: _rule_sql(rule) for name, rule in self.mapping.items()},
            **{name: literal(value) for name, value in constants.items()},
            **{name: name for name in schemas.LINEAGE},
        }
        return conform_to_schema(bronze_df, schema, source_exprs)

    def _problems(self) -> Iterable[str]:
        if not re.fullmatch(r"[a-z][a-z0-9_]*", self.utility):
            yield "a utility's name consists of lower-case letters, digits and underscores"
        if self.name not in FIELDS:
            yield f"the feed must be one of {sorted(FIELDS)}"
            return
        if self.grain not in ("record", "section"):
            yield f"unknown grain {self.grain!r}"
        for name, data_type in self.columns.items():
            if data_type not in CELL_TYPES:
                yield f"column {name} has the unknown type {data_type!r}"
            if name != name.strip().lower() or name in schemas.BRONZE_METADATA:
                yield f"column name {name!r} is reserved, padded or not in lower case"
        required = [self.key_field, *(["section_id"] if self.by_section else [])]
        yield from (
            f"{name} is not mapped" for name in required if name not in self.mapping
        )
        for name, rule in self.mapping.items():
            if name not in FIELDS[self.name]:
                yield f"the model has no field {name}"
            for source in _get_source_columns(rule):
                if source not in self.columns:
                    yield f"{name} is mapped from the undeclared column {source}"


def _get_source_columns(rule: MappingRule) -> list[str]:
    match rule:
        case str(column):
            return [column]
        case {"column": column, "format": pattern} if date_format_to_regex(pattern):
            return [column]
        case {"column": column, "divide_by": int(divisor) | float(divisor)} if (
            divisor > 0
        ):
            return [column]
        case {"sum": [*columns]}:
            return columns
        case {"json": {**entries}}:
            return list(entries.values())
    raise ValueError(f"Cannot understand the mapping {rule!r}")


def _rule_sql(rule: MappingRule) -> str:
    if isinstance(rule, str):
        return quoted(rule)
    if "format" in rule:
        return parse_datetime_sql(rule["column"], rule["format"])
    if "divide_by" in rule:
        return f"try_cast({quoted(rule['column'])} AS double) / {rule['divide_by']}"
    if "sum" in rule:
        return " + ".join(f"coalesce({quoted(name)}, 0)" for name in rule["sum"])
    entries = ", ".join(
        f"{quoted(name)} AS {quoted(key)}" for key, name in rule["json"].items()
    )
    return f"to_json(struct({entries}), map('ignoreNullFields', 'true'))"


def parse_declaration(text: str, cohort: str | None = None) -> list[Feed]:
    """Parse a utility's TOML declaration into feeds. Raise ValueError if it is invalid."""
    config = tomllib.loads(text)
    try:
        utility = {key: str(config[key]) for key in ("utility", "utility_id", "label")}
        return [
            Feed(
                **utility,
                name=name,
                cohort=cohort or f"{utility['utility']}_{name}",
                **feed_config,
            )
            for name, feed_config in config["feeds"].items()
        ]
    except (KeyError, TypeError) as error:
        raise ValueError(
            f"The declaration has a missing or unknown entry: {error}"
        ) from error


def read_bundled_declaration(utility: str) -> str:
    """Return the TOML text of a declaration that ships with the package."""
    return (resources.files(__package__) / "utilities" / f"{utility}.toml").read_text(
        "utf-8"
    )


def filter_feeds(feeds: Iterable[Feed], *names: str) -> list[Feed]:
    """Return the feeds with the given names."""
    return [feed for feed in feeds if feed.name in names]


BUILT_IN_FEEDS = tuple(
    feed
    for utility in ("utility1", "utility2")
    for feed in parse_declaration(read_bundled_declaration(utility), cohort="built_in")
)

# Utility 1's circuits feed, which is the source for the line section reports.
(SECTION_FEED,) = (feed for feed in BUILT_IN_FEEDS if feed.by_section)
