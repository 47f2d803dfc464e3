"""Substring deduplication: remove text that already occurred earlier in the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feederlake.llm.documents import (
    WHITESPACE_CHARS,
    annotate_documents,
    select_keyed_texts,
    split_words_with_whitespace,
)
from feederlake.llm.paragraphs import find_duplicate_paragraphs
from feederlake.llm.passages import find_duplicate_passages
from feederlake.llm.spans import total_span_length, merge_spans, slices_outside_spans
from feederlake.storage.scratch import materialize_and_release_shuffles


def remove_repeated_substrings(
    docs: DataFrame,
    paragraph_words: int = 1,
    passage_words: int | None = 50,
    **lsh_options: float
) -> DataFrame:
    """Remove paragraphs and passages seen earlier in the same document or one with a smaller id.

    Near-duplicate paragraphs of at least ``paragraph_words`` words are removed; ``lsh_options``
    are passed to :func:`find_duplicate_paragraphs`. Paragraph matching misses passages embedded in
    an otherwise different paragraph, so exact repeats of ``passage_words`` words are also removed,
    unless it is None. Words are split on whitespace and compared case-insensitively by 64-bit hash.

    Every row is returned with its updated ``text``, ``removed_words`` and ``removed_spans``. Each
    span has ``start`` and ``end`` word offsets and ``first_seen_in``, the smallest id containing
    the text. The remaining segments are joined with line breaks to avoid forming new sentences.

    Null, empty and blank texts and rows with a null id are unchanged; a full duplicate becomes
    empty. Input texts are not truncated. Rows that share an id are not deduplicated against each
    other. Other columns pass through unless they share a name with an output column. Empty input
    gives empty output.
    """
    texts = select_keyed_texts(docs.dropna(subset=["doc_id", "text"]))
    texts = texts.withColumn("text", F.make_valid_utf8("text"))
    spans = find_duplicate_paragraphs(texts, paragraph_words, **lsh_options)
    if passage_words:
        spans = spans.union(find_duplicate_passages(texts, passage_words))
    merged = merge_spans(
        spans, "removed_spans", F.min("first_seen_in").alias("first_seen_in")
    )

    removed_spans = F.col("removed_spans")
    remaining_segments = F.transform(
        slices_outside_spans(split_words_with_whitespace("text"), removed_spans),
        lambda words: F.btrim(F.array_join(words, ""), F.lit(WHITESPACE_CHARS)),
    )
    deduplicated_text = F.array_join(remaining_segments, "\n")
    return (
        annotate_documents(docs, materialize_and_release_shuffles(merged, "substrings"))
        .withColumn(
            "text",
            F.when(removed_spans.isNull(), F.col("text")).otherwise(deduplicated_text),
        )
        .withColumn("removed_spans", F.coalesce(removed_spans, F.array()))
        .withColumn("removed_words", total_span_length(removed_spans))
    )
