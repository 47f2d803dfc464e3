"""Load manually prepared extracts as CSV or JSON, based on each file's extension."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlake.functions.text import quoted
from feederlake.operators.conform import to_ddl
from feederlake.sources.delimited import read_csv_folder
from feederlake.sources.landing import file_metadata_sql

SUFFIXES = (".csv", ".json")
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_FILE_KEY = ["file_id", "source_file"]


@dataclass(frozen=True)
class Extracts:
    """``rows`` holds the records as strings; ``refused`` has an ``error`` per rejected file."""

    rows: DataFrame
    refused: DataFrame


def read_extracts(spark: SparkSession, path: str, columns: Sequence[str]) -> Extracts:
    """Read a folder of CSV files and JSON arrays of objects. Invalid files do not fail the read.

    CSV headers match case-insensitively and JSON keys match exactly. A JSON file must contain
    exactly one complete array of objects, so a truncated file produces no rows.
    """
    metadata = {name: F.expr(expr) for name, expr in file_metadata_sql().items()}
    is_csv, is_json = (
        F.lower(metadata["source_file"]).endswith(suffix) for suffix in SUFFIXES
    )
    file_columns = [metadata[name].alias(name) for name in _FILE_KEY]

    column_to_header = {name: name.lower() for name in columns}
    csv_df = read_csv_folder(spark, path, only=is_csv).records(column_to_header)

    text_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True).filter(
        is_json
    )
    parsed_df = _parse_documents(text_df.select(*file_columns, "value"), columns)

    files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    unsupported_df = files_df.filter(~is_csv & ~is_json).select(*file_columns)

    def add_format(df: DataFrame, file_format: str) -> DataFrame:
        return df.select(
            *_FILE_KEY, F.lit(file_format).alias("file_format"), *map(quoted, columns)
        )

    def build_errors(df: DataFrame, message: str) -> DataFrame:
        return df.select(
            *_FILE_KEY, F.format_string(message, "source_file").alias("error")
        )

    json_df = parsed_df.select(*_FILE_KEY, F.inline("objects"))
    return Extracts(
        rows=add_format(csv_df, "csv").unionByName(add_format(json_df, "json")),
        refused=build_errors(
            unsupported_df, "%s is neither a .csv nor a .json file"
        ).unionByName(
            build_errors(
                parsed_df.filter("objects IS NULL"),
                "%s is not a valid JSON array of objects",
            )
        ),
    )


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read one CSV or JSON extract with all columns as strings. Other formats raise ValueError."""
    if path.lower().endswith(".json"):
        return spark.read.json(
            path, multiLine=True, primitivesAsString=True, mode="FAILFAST"
        )
    if path.lower().endswith(".csv"):
        return spark.read.csv(path, header=True, escape='"')
    raise ValueError(f"{path} is neither a .csv nor a .json file")


def _parse_documents(text_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each file's ``value`` into ``objects``, or null if it is not a JSON array of objects.

    Spark's parser accepts a single object as an array and ignores trailing content. Wrapping the
    document in an outer array that must end with a random sentinel detects both cases.
    """
    sentinel = uuid.uuid4().hex
    suffix = F.lit(f",{json.dumps([{columns[0]: sentinel}])}]")
    wrapped = F.concat(F.lit("["), F.regexp_replace("value", r"^\x{FEFF}", ""), suffix)
    schema = f"array<array<struct<{to_ddl(dict.fromkeys(columns, 'string'))}>>>"
    has_sentinel = f"get(get(parsed, 1), 0).{quoted(columns[0])} = '{sentinel}'"
    is_valid = f"size(parsed) = 2 AND {has_sentinel} AND forall(items, item -> item IS NOT NULL)"
    return (
        text_df.withColumn("parsed", F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS))
        .withColumn("items", F.get("parsed", 0))
        .withColumn("objects", F.expr(f"IF({is_valid}, items, NULL)"))
    )
