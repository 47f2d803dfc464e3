"""Reference SQL, in the DuckDB dialect, that defines each job's output from the input tables.

Definitions are stored in a ``sql`` directory next to each job's code. They are meant as
documentation and for validating results on a sample, not for running at scale. ``{{name}}``
includes another definition.
"""

import re
from importlib import resources


def expand_includes(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named SQL definition."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"\n{get_sql_definition(match[1])}\n", sql
    )


def get_sql_definition(name: str) -> str:
    """Return a job's SQL with includes expanded, or raise KeyError if it has no definition."""
    for package in resources.files(__package__).iterdir():
        sql_file = package / "sql" / f"{name}.sql"
        if package.is_dir() and sql_file.is_file():
            return expand_includes(sql_file.read_text("utf-8"))
    raise KeyError(f"No SQL definition is named {name}")
