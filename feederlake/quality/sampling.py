"""Deterministic sampling for test runs that keeps all rows of each sampled circuit."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlake.plans.grid import open_grid
from feederlake.schemas import CIRCUIT_KEY
from feederlake.session import run_concurrently
from feederlake.sources.datasets import dataset_path
from feederlake.sources.feeds import (
    BUILT_IN_FEEDS,
    CIRCUITS,
    INSTALL_DER,
    PLANNED_DER,
    Feed,
)
from feederlake.storage.catalog import Catalog
from feederlake.storage.scratch import new_scratch_path

_NUM_HASH_BUCKETS = 1_000_000
_ROW_COUNT_COLUMNS = {
    CIRCUITS: "circuit_rows",
    INSTALL_DER: "installed_rows",
    PLANNED_DER: "planned_rows",
}


def _is_sampled(feed: Feed, fraction: float, seed: int) -> Column:
    circuit_id = F.trim(feed.field("circuit_id"))
    bucket = F.pmod(
        F.xxhash64(F.lit(seed), F.lit(feed.utility_id), circuit_id),
        F.lit(_NUM_HASH_BUCKETS),
    )
    return (circuit_id != "") & (bucket < fraction * _NUM_HASH_BUCKETS)


def qa_sample_by_circuit(
    spark: SparkSession,
    data_dir: str,
    sample_dir: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Copy all rows for a fraction of the circuits to a new data directory and return row counts.

    Circuits are sampled by a hash of their key, so the sample is reproducible and consistent
    across the six tables without a join. It can be passed to any job as ``data_dir``.
    """
    sample_dir = sample_dir or new_scratch_path(spark, "sample").path

    def read_feed(feed: Feed) -> DataFrame:
        if Catalog.is_at(spark, data_dir):
            return open_grid(spark, data_dir).bronze(feed)
        return spark.read.parquet(dataset_path(data_dir, feed.table_name))

    def write_sample(feed: Feed) -> None:
        sample_df = read_feed(feed).filter(_is_sampled(feed, fraction, seed))
        sample_df.write.parquet(dataset_path(sample_dir, feed.table_name))

    def select_circuit_keys(feed: Feed, df: DataFrame) -> DataFrame:
        return df.select(
            F.lit(feed.utility_id).alias("utility_id"),
            F.trim(feed.field("circuit_id")).alias("circuit_id"),
            F.lit(feed.name).alias("feed"),
        )

    run_concurrently(spark, [partial(write_sample, feed) for feed in BUILT_IN_FEEDS])
    sampled = open_grid(spark, sample_dir).gather(BUILT_IN_FEEDS, select_circuit_keys)
    return sampled.groupBy(*CIRCUIT_KEY).agg(
        *(
            F.count_if(F.col("feed") == feed).alias(name)
            for feed, name in _ROW_COUNT_COLUMNS.items()
        )
    )
