"""Helpers to create and configure a Spark session and run independent jobs concurrently."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Default settings for streaming queries, applied unless the caller has already set them.
STREAM_SETTINGS = {
    # Every stream clones its session, and an isolated clone recompiles all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # The JVM does not JIT-compile methods above this size, which casting a wide feed would exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Input files are often tiny. Packing more into each task also writes fewer, larger files.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
# On a local disk, the default manager spawns several shell commands per checkpoint file.
LOCAL_STREAM_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

MAX_CONCURRENT_JOBS = 8

_STREAM_START_LOCK = threading.Lock()
_LISTING_BLOCKS: Counter[SparkSession] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. Results do not depend on them."""
    builder = SparkSession.builder.appName("feederlake")
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
    for name, value in _missing_stream_settings(spark).items():
        spark.conf.set(name, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def temporary_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within the context and restore them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def start_stream(
    spark: SparkSession, writer: DataStreamWriter, settings: Mapping[str, str]
) -> StreamingQuery:
    """Start a streaming query with the given settings, plus defaults for unset stream settings.

    A stream clones its session on startup, so the caller's session is modified only during startup.
    """
    with _STREAM_START_LOCK:
        with temporary_settings(spark, {**_missing_stream_settings(spark), **settings}):
            return writer.start()


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Limit file listing parallelism to one task per core, unless the caller has configured it.

    By default, Spark launches one task per file in a batch just to get its size. A file source
    reads this setting from the caller's session on every batch, not from the stream's clone. The
    override is therefore reference-counted and stays set until the last concurrent context exits.
    """
    with _STREAM_START_LOCK:
        is_managed = (
            spark in _LISTING_BLOCKS
            or spark.conf.get(LISTING_TASKS_SETTING, None) is None
        )
        if is_managed:
            spark.conf.set(
                LISTING_TASKS_SETTING, str(spark.sparkContext.defaultParallelism)
            )
            _LISTING_BLOCKS[spark] += 1
    try:
        yield
    finally:
        if is_managed:
            with _STREAM_START_LOCK:
                _LISTING_BLOCKS[spark] -= 1
                if not _LISTING_BLOCKS[spark]:
                    del _LISTING_BLOCKS[spark]
                    spark.conf.unset(LISTING_TASKS_SETTING)


def _missing_stream_settings(spark: SparkSession) -> dict[str, str]:
    defaults = {
        **STREAM_SETTINGS,
        **(LOCAL_STREAM_SETTINGS if is_local(spark) else {}),
        LISTING_TASKS_SETTING: str(spark.sparkContext.defaultParallelism),
    }
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], object]]
) -> None:
    """Run independent steps concurrently, wait for all of them, then raise the first failure."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    for future in futures:
        future.result()
