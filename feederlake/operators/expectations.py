"""Named data quality rules: flag, drop and count the rows that fail them.

A rule is a SQL predicate. A null result counts as a failure.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

Rules = Mapping[str, str]


def _violates(predicate: str) -> Column:
    return F.expr(f"({predicate}) IS NOT TRUE")


def _failure_count_columns(rules: Rules) -> list[Column]:
    failure_counts = [
        F.count_if(_violates(predicate)).alias(name)
        for name, predicate in rules.items()
    ]
    return [F.count("*").alias("checked_rows"), *failure_counts]


def failed_rules(rules: Rules) -> Column:
    """Return an array column with the names of the rules that each row fails."""
    failed_names = [
        F.when(_violates(predicate), name) for name, predicate in rules.items()
    ]
    return F.array_compact(F.array(*failed_names).cast("array<string>"))


def observe_failures(
    df: DataFrame, rules: Rules, observation: Observation | str
) -> DataFrame:
    """Collect ``checked_rows`` and per-rule failure counts as metrics, without an extra scan.

    Pass an ``Observation`` for a batch query or a name for a streaming query. Streaming counts
    appear in the observed metrics of the query's progress reports.
    """
    return df.observe(observation, *_failure_count_columns(rules))


def expect_or_drop(
    df: DataFrame, rules: Rules, observation: Observation | str | None = None
) -> DataFrame:
    """Keep the rows that pass every rule, optionally recording failure counts."""
    if observation is not None:
        df = observe_failures(df, rules, observation)
    for predicate in rules.values():
        df = df.filter(predicate)
    return df


def summarize_rule_failures(df: DataFrame, rules: Rules) -> DataFrame:
    """Return rule_name, checked_rows and failed_rows for each rule, even for empty input."""
    totals = df.agg(*_failure_count_columns(rules))
    counts_by_rule = totals.unpivot(
        "checked_rows", list(rules), "rule_name", "failed_rows"
    )
    return counts_by_rule.select("rule_name", "checked_rows", "failed_rows")
