"""Helpers for running streams over all available data in replay-safe micro-batches."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from feederlake.operators.conform import get_schema, union_all
from feederlake.session import few_listing_tasks, start_stream
from feederlake.sources.feeds import Feed
from feederlake.storage.catalog import Catalog
from feederlake.storage.tables import KeyedTable, Progress

BatchHandler = Callable[[DataFrame, Progress], None]


def run_available_now(
    stream_df: DataFrame,
    checkpoint_location: str,
    handler: BatchHandler,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> None:
    """Pass every currently available micro-batch to ``handler``, then stop.

    Spark replays the last batch after a crash. The progress passed with each batch lets a table
    detect this. It includes the query ID, so a new checkpoint is not mistaken for a replay.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, {f"stream:{query_id}": batch_id})

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
    )
    with few_listing_tasks(stream_df.sparkSession):
        query = start_stream(stream_df.sparkSession, writer, settings or {})
        try:
            query.awaitTermination()
        finally:
            if query.isActive:
                query.stop()


def upsert_stream(
    stream_df: DataFrame,
    table: KeyedTable,
    sequence_cols: Sequence[str],
    flow_name: str,
    tracked: Sequence[str] = (),
) -> None:
    """Upsert a stream into a keyed table, created if missing. ``flow_name`` names the checkpoint."""

    def upsert_batch(batch_df: DataFrame, progress: Progress) -> None:
        table.upsert(batch_df, sequence_cols, progress, tracked=tracked)

    table.create(get_schema(stream_df))
    run_available_now(stream_df, table.checkpoint(flow_name), upsert_batch)


def union_feed_streams(
    catalog: Catalog,
    feeds: Sequence[Feed],
    transform: Callable[[Feed, DataFrame], DataFrame],
) -> dict[str, DataFrame]:
    """Union the feeds' bronze streams, returning one stream per cohort.

    A checkpoint is tied to its list of sources. A feed that is added later forms its own cohort,
    so that it neither breaks nor replays the streams that are already running.
    """
    streams_by_cohort: dict[str, list[DataFrame]] = {}
    for feed in feeds:
        streams_by_cohort.setdefault(feed.cohort, []).append(
            transform(feed, catalog.bronze(feed).stream())
        )
    return {cohort: union_all(streams) for cohort, streams in streams_by_cohort.items()}
