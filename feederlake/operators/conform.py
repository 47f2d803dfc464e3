"""Conform DataFrames with different schemas to a single target schema."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from feederlake.functions.text import quoted

# Ordered mapping of column names to SQL types.
Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def get_schema(df: DataFrame) -> Schema:
    return dict(df.dtypes)


def conform_to_schema(
    df: DataFrame, schema: Schema, source_exprs: Mapping[str, str] | None = None
) -> DataFrame:
    """Select and cast columns to match a target schema.

    ``source_exprs`` maps each target column to a SQL expression and defaults to the input columns
    of the same name. Target columns without a source are filled with typed nulls.
    """
    if source_exprs is None:
        source_exprs = {name: quoted(name) for name in df.columns}
    return df.selectExpr(
        *(
            f"try_cast({source_exprs.get(name, 'NULL')} AS {data_type}) AS {quoted(name)}"
            for name, data_type in schema.items()
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union batch or streaming DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
