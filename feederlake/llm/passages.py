"""Exact duplicate passage detection within paragraphs that otherwise differ.

Each sliding window of words is fingerprinted with a single MinHash value, its anchor. Adjacent
windows usually share an anchor, so a document reduces to a few spans (Schleimer et al.,
"Winnowing", 2003), and identical windows always collide. A span that appears in full in an earlier
document is marked as a duplicate immediately. Individual windows are compared only where colliding
spans differ, which happens at passage boundaries. Duplicates within a document are detected locally
by the task that reads it.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feederlake.llm.arrays import (
    SpanHasher,
    split_batches_by_text_size,
    tokenize_lowercase,
    mix64,
    concat_ranges,
    find_run_bounds,
)
from feederlake.llm.groups import join_group_aggregates
from feederlake.storage.scratch import materialize_and_release_shuffles


def find_duplicate_passages(texts: DataFrame, window_words: int) -> DataFrame:
    """Find the duplicate spans of text to remove.

    ``texts`` has ``doc`` and ``text`` columns. Returns ``doc``, the word offsets ``start`` and
    ``end``, and ``first_seen_in``. The spans cover exactly the windows of ``window_words`` words
    that also occur in a document with a lower id, or start earlier in the same document.
    """
    anchor_spans = materialize_and_release_shuffles(
        _find_anchor_spans(texts, window_words), "anchors"
    )
    colliding = join_group_aggregates(
        anchor_spans.where("NOT echo").drop("echo"),
        ["anchor"],
        ["doc.id"],
        [F.expr("min(doc.id) < max(doc.id) AS shared")],
        then=lambda anchors: anchors.where("shared").drop("shared"),
    )
    colliding = materialize_and_release_shuffles(colliding, "colliding-anchors")
    spans = materialize_and_release_shuffles(
        _with_first_seen_in(colliding, ["anchor", "content"]), "stretches"
    )
    first_occurrences = spans.where("doc.id = first_seen_in")
    boundary_spans = join_group_aggregates(
        first_occurrences,
        ["anchor"],
        ["doc.id"],
        [F.expr("min(content) < max(content) AS differs")],
        then=lambda anchors: anchors.where("differs"),
    )
    spans_by_doc = boundary_spans.groupBy("doc").agg(
        F.collect_set(F.struct("start", "end")).alias("wanted")
    )
    windows = materialize_and_release_shuffles(
        _hash_windows(texts.join(spans_by_doc, "doc"), window_words), "windows"
    )
    duplicate_windows = join_group_aggregates(
        windows,
        ["content"],
        ["doc.id"],
        [F.min("doc.id").alias("first_seen_in"), F.max("doc.id").alias("last_seen_in")],
        then=lambda contents: contents.where("first_seen_in < last_seen_in"),
    ).withColumn("end", F.col("start") + window_words)
    columns = ["doc", "start", "end", "first_seen_in"]
    cross_doc_spans = spans.select(columns).union(duplicate_windows.select(columns))
    within_doc_duplicates = anchor_spans.where("echo").withColumn(
        "first_seen_in", F.col("doc.id")
    )
    return cross_doc_spans.where("doc.id > first_seen_in").union(
        within_doc_duplicates.select(columns)
    )


def _with_first_seen_in(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return join_group_aggregates(
        df, keys, ["doc.id"], [F.min("doc.id").alias("first_seen_in")]
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_anchor_spans(texts: DataFrame, window_words: int) -> DataFrame:
    """Return the word offsets and ``content`` hash of each run of windows sharing an ``anchor``.

    Additional rows flagged as ``echo`` are runs of windows seen earlier in the same document.
    """
    # Long enough to avoid chance collisions, and short enough for an anchor to span many windows.
    shingle_words = max(window_words // 3, 1)

    def winnow_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            words, sizes = tokenize_lowercase(batch["text"])
            hasher = SpanHasher(words)
            doc_starts = np.cumsum(sizes) - sizes
            shingle_starts = np.arange(len(words) - shingle_words + 1)
            shingles = hasher(shingle_starts, shingle_starts + shingle_words)
            window_counts = np.maximum(sizes - window_words + 1, 0)
            window_starts, doc_indices = concat_ranges(
                doc_starts, window_counts
            ), np.repeat(np.arange(len(sizes)), window_counts)
            anchors = _sliding_minimum(shingles, window_words - shingle_words + 1)[
                window_starts
            ]
            window_hashes = hasher(window_starts, window_starts + window_words).view(
                np.uint64
            )
            is_duplicate = pd.Index(
                window_hashes + mix64(doc_indices.astype(np.uint64))
            ).duplicated()
            anchor_runs, flag_runs = (
                np.array(find_run_bounds(doc_indices, key))
                for key in (anchors, is_duplicate)
            )
            run_starts, run_ends = np.hstack(
                [anchor_runs, flag_runs[:, is_duplicate[flag_runs[0]]]]
            )
            starts, ends, doc_indices = (
                window_starts[run_starts],
                window_starts[run_ends - 1] + window_words,
                doc_indices[run_starts],
            )
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(doc_indices),
                    "start": (starts - doc_starts[doc_indices]).astype(np.int32),
                    "end": (ends - doc_starts[doc_indices]).astype(np.int32),
                    "anchor": anchors[run_starts],
                    "content": hasher(starts, ends),
                    "echo": np.arange(len(run_starts)) >= anchor_runs.shape[1],
                }
            )

    doc_type = texts.schema["doc"].dataType.simpleString()
    return texts.mapInArrow(
        winnow_batches,
        f"doc {doc_type}, start int, end int, anchor long, content long, echo boolean",
    )


def _hash_windows(texts: DataFrame, window_words: int) -> DataFrame:
    """Return the word offset and ``content`` hash of every window in the ``wanted`` spans."""

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            words, sizes = tokenize_lowercase(batch["text"])
            start, end = (
                bound.to_numpy() for bound in batch["wanted"].flatten().flatten()
            )
            window_counts = end - start - window_words + 1
            doc_indices = np.repeat(
                pc.list_parent_indices(batch["wanted"]).to_numpy(), window_counts
            )
            offsets = concat_ranges(start, window_counts)
            window_starts = (np.cumsum(sizes) - sizes)[doc_indices] + offsets
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(doc_indices),
                    "start": offsets.astype(np.int32),
                    "content": SpanHasher(words)(
                        window_starts, window_starts + window_words
                    ),
                }
            )

    doc_type = texts.schema["doc"].dataType.simpleString()
    return texts.mapInArrow(hash_batches, f"doc {doc_type}, start int, content long")
