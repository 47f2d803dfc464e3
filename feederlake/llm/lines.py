"""Deduplicate runs of lines using a suffix array over line hashes, keeping first occurrences."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feederlake.llm.documents import (
    WHITESPACE_CHARS,
    annotate_documents,
    select_keyed_texts,
)
from feederlake.llm.groups import join_group_aggregates
from feederlake.llm.spans import total_span_length, merge_spans, slices_outside_spans
from feederlake.llm.suffixes import find_lcp_intervals, build_suffix_array
from feederlake.storage.scratch import materialize_and_release_shuffles

# Blank lines stay attached to the preceding line, so they neither break a run nor form one.
_LINE_BREAK_REGEX = r"\n(?=[ \t\x0B\f\r]*+\S)"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 50
) -> DataFrame:
    """Remove each run of lines that also starts earlier, ordered by ``doc_id`` and line number.

    By default every duplicate line is removed, regardless of length. With a larger ``min_lines``,
    lines shorter than ``min_chars``, such as closing braces in code, are kept unless they are part
    of a repeated run of at least ``min_lines`` lines. Lines are compared after trimming
    whitespace. Runs may repeat within a document, and the first occurrence of each line is kept.

    Returns every input row with its updated ``text``, ``removed_lines`` and ``removed_runs``. The
    last lists the maximal removed runs, each with its ``start`` and ``end`` line and
    ``first_seen_in``, the minimum id of a document containing an original. Blank lines count as
    part of the preceding line.

    Null, empty and blank texts are returned unchanged; a fully duplicated text becomes empty.
    Texts are not truncated. Duplicate rows count as one document and are not deduplicated against
    each other. Null ids sort first, and different texts with the same id are ordered by hash.
    Other columns pass through unless they share a name with an output column. Empty input yields
    no rows.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    lines = materialize_and_release_shuffles(
        _find_repeated_lines(docs), "repeated-lines"
    )
    line_positions = lines.select("position", "doc", "line", "chars")
    suffixes = materialize_and_release_shuffles(
        build_suffix_array(lines).join(line_positions, "position"), "common-prefixes"
    )
    intervals = find_lcp_intervals(suffixes, [1, min_lines]).filter(
        (F.col("depth") == min_lines) | (F.col("chars") >= min_chars)
    )
    occurrences = join_group_aggregates(
        intervals,
        ["depth", "interval"],
        ["position"],
        [
            F.expr("min(lcp) FILTER (WHERE lcp >= depth) AS shared"),
            F.expr("min(position) AS original"),
            F.expr("min(doc.id) AS first_seen_in"),
        ],
        then=lambda groups: groups.dropna(subset="shared"),
    )
    duplicate_runs = occurrences.filter("position > original").selectExpr(
        "doc",
        "line AS start",
        f"int(line + if(shared >= {min_lines}, shared, 1)) AS end",
        "first_seen_in",
    )
    merged_runs = merge_spans(
        duplicate_runs, "removed_runs", F.min("first_seen_in").alias("first_seen_in")
    )

    removed_runs = F.col("removed_runs")
    deduplicated_text = F.array_join(
        F.flatten(
            slices_outside_spans(F.split("text", _LINE_BREAK_REGEX), removed_runs)
        ),
        "\n",
    )
    return (
        annotate_documents(
            docs, materialize_and_release_shuffles(merged_runs, "line-runs")
        )
        .withColumn(
            "text",
            F.when(removed_runs.isNull(), F.col("text")).otherwise(deduplicated_text),
        )
        .withColumn("removed_runs", F.coalesce(removed_runs, F.array()))
        .withColumn("removed_lines", total_span_length(removed_runs))
    )


def _find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return lines that occur more than once, as sequences with positions in corpus order.

    A repeated run cannot span a unique line, so unique lines only act as sequence boundaries.
    """
    trimmed_content = F.btrim("content", F.lit(WHITESPACE_CHARS))
    lines = (
        select_keyed_texts(docs)
        .select(
            "doc",
            F.posexplode(F.split("text", _LINE_BREAK_REGEX)).alias("line", "content"),
        )
        .withColumn("content", trimmed_content)
        .selectExpr(
            "doc", "line", "unhex(md5(content)) AS symbol", "length(content) AS chars"
        )
    )
    repeated_lines = join_group_aggregates(
        materialize_and_release_shuffles(lines, "lines").filter("chars > 0"),
        ["symbol"],
        ["doc", "line"],
        [F.count("*").alias("copies")],
        then=lambda groups: groups.filter("copies > 1").drop("copies"),
    )
    doc_window = Window.partitionBy("doc").orderBy("line")
    sequence_window = Window.partitionBy("doc", "skipped")
    return (
        repeated_lines.repartitionByRange("doc")
        .distinct()
        .withColumn("skipped", F.col("line") - F.row_number().over(doc_window))
        .withColumns(
            {
                "length": F.count("*").over(sequence_window),
                "last": F.max("line").over(sequence_window),
            }
        )
        .sortWithinPartitions("doc", "line")
        .withColumn("position", F.monotonically_increasing_id())
        .withColumn("end", F.expr("position + last - line + 1"))
        .drop("skipped", "last")
    )
