"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

A pattern is a benchmark item, or a window of one, represented as a set of word shingles. A
document span missing at most m of them must contain one of the pattern's m + 1 rarest shingles,
so only those are joined. Length and positional filters (Xiao et al., 2008) prune the candidates,
and the remainder are verified exactly against every span of the pattern's size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feederlake.llm.documents import (
    annotate_documents,
    ascii_lower,
    select_keyed_texts,
    shingle_text,
    split_words,
    word_ngrams,
)
from feederlake.llm.groups import join_group_aggregates
from feederlake.llm.spans import total_span_length, merge_spans
from feederlake.operators.joins import salted_join, prune_to_keys
from feederlake.storage.scratch import materialize_and_release_shuffles

# All ASCII characters except digits and lowercase letters.
_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"

# Broadcast up to this many benchmark shingle hashes. Larger sets rely on a salted shuffle join.
MAX_BROADCAST_SHINGLES = 4_000_000


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int | None = None,
    shingle_words: int = 5,
    containment: float = 0.8,
    verbatim: bool = False,
    max_broadcast_shingles: int = MAX_BROADCAST_SHINGLES,
) -> DataFrame:
    """Flag document spans that contain at least a ``containment`` fraction of a pattern's shingles.

    ``benchmark`` has ``item_id`` and ``text`` columns. Patterns are whole items, or all their
    sliding windows of ``window_words`` words. An item shorter than a window or a shingle forms a
    single window or shingle. With ``verbatim``, a span must also match the pattern word for word.
    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased.

    Returns every input row with ``n_words``, ``hit_spans`` (merged, as word offsets), ``n_hit``,
    the sorted ``item_ids`` and ``contaminated``.

    Null and empty texts have no words, in either input. Texts are not truncated. Duplicate rows
    and rows with a null id are flagged like any other. Item ids are deduplicated; an item with a
    null id still counts as contamination but is not listed. Other columns pass through unless they
    share a name with an output column. Empty ``docs`` yields no rows, and an empty ``benchmark``
    flags no documents.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    item_patterns = materialize_and_release_shuffles(
        _build_patterns(benchmark, window_words, shingle_words, containment), "patterns"
    )
    patterns = item_patterns.drop("item_id").distinct()
    widths, max_pattern_length = item_patterns.agg(
        F.collect_set("width"), F.max(F.size("shingles"))
    ).first()
    vocabulary = item_patterns.select(F.explode("shingles").alias("shingle")).distinct()
    shingles = _explode_document_shingles(docs, widths or [shingle_words])
    candidate_shingles = prune_to_keys(
        shingles, vocabulary, ["shingle"], max_broadcast_shingles
    )
    hits = materialize_and_release_shuffles(
        salted_join(candidate_shingles, vocabulary, ["shingle"], ["doc", "at"], "semi"),
        "shingle-hits",
    )

    matches = _verify_candidate_windows(hits, patterns, max_pattern_length or 1)
    matches = materialize_and_release_shuffles(
        matches.filter("verbatim") if verbatim else matches, "overlaps"
    )
    matched_items = salted_join(
        matches.select("doc", "pattern").distinct(),
        item_patterns.select("pattern", "item_id"),
        ["pattern"],
        ["doc"],
    )
    item_ids_by_doc = matched_items.groupBy("doc").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    spans = merge_spans(matches.select("doc", "start", "end").distinct(), "hit_spans")
    word_count = F.size(_words()).cast("long")
    return (
        annotate_documents(
            docs.withColumn("n_words", word_count), spans.join(item_ids_by_doc, "doc")
        )
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("hit_spans", "item_ids")}
        )
        .withColumns(
            {
                "n_hit": total_span_length("hit_spans"),
                "contaminated": F.size("hit_spans") > 0,
            }
        )
    )


def _words() -> Column:
    return split_words(ascii_lower("text"), _SEPARATORS).alias("words")


def _build_patterns(
    benchmark: DataFrame,
    window_words: int | None,
    shingle_words: int,
    containment: float,
) -> DataFrame:
    """Build each item's patterns: ``shingles`` of ``width`` words and the ``needed`` overlap."""
    items = benchmark.select("item_id", _words()).filter("size(words) > 0")
    if window_words:
        starts_sql = f"sequence(1, greatest(size(words) - {window_words} + 1, 1))"
        windows_sql = (
            f"transform({starts_sql}, start -> slice(words, start, {window_words}))"
        )
        items = items.selectExpr(
            "item_id", f"explode(array_distinct({windows_sql})) AS words"
        )
    return items.selectExpr(
        "item_id",
        "unhex(sha2(array_join(words, ' '), 224)) AS pattern",
        f"least(size(words), {shingle_words}) AS width",
        """transform(sequence(1, size(words) - width + 1),
                     start -> array_join(slice(words, start, width), ' ')) AS shingles""",
        f"int(ceil(size(array_distinct(shingles)) * {containment}BD)) AS needed",
    )


def _explode_document_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Emit every ``shingle`` of each ``width``, with its word offset ``at`` and ``n_shingles``."""
    words = select_keyed_texts(docs).select("doc", _words())
    max_width, min_width = max(widths), min(widths)
    # Pad so that narrower shingles can also start at the last words, in one pass over the text.
    padding = F.array_repeat(F.lit(""), max_width - min_width)
    padded = words.select(
        "doc",
        F.size("words").alias("n_words"),
        F.concat("words", padding).alias("words"),
    )
    ngrams = padded.select(
        "doc",
        "n_words",
        F.posexplode(word_ngrams(F.col("words"), max_width)).alias("at", "tuple"),
    )
    shingle = F.coalesce(
        *(
            F.when(F.col("width") == width, shingle_text(F.col("tuple"), width))
            for width in widths
        )
    )
    return (
        ngrams.withColumn("width", F.explode(F.lit(widths)))
        .withColumns({"n_shingles": F.expr("n_words - width + 1"), "shingle": shingle})
        .filter("at < n_shingles")
        .drop("n_words", "tuple")
    )


def _select_prefix_shingles(patterns: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Select each pattern's rarest shingles, at least one of which must occur in any match."""
    pattern_shingles = patterns.select(
        "pattern", "needed", F.explode(F.array_distinct("shingles")).alias("shingle")
    )
    with_frequency = salted_join(
        pattern_shingles, frequencies, ["shingle"], ["pattern"]
    ).fillna(0, "frequency")
    sorted_by_frequency = with_frequency.groupBy("pattern", "needed").agg(
        F.sort_array(F.collect_list(F.struct("frequency", "shingle"))).alias("ordered")
    )
    prefix_sql = "inline(slice(ordered, 1, size(ordered) - needed + 1))"
    return sorted_by_frequency.selectExpr("pattern", "needed", prefix_sql).filter(
        "frequency > 0"
    )


def _verify_candidate_windows(
    hits: DataFrame, patterns: DataFrame, max_pattern_length: int
) -> DataFrame:
    """Return ``doc``, ``pattern``, ``start``, ``end`` and ``verbatim`` for every matching span.

    Documents are split into tiles the size of the longest pattern. Each candidate is verified
    against the hits in three adjacent tiles, so array sizes do not grow with document length.
    """
    frequencies = hits.groupBy("shingle").agg(F.count("*").alias("frequency"))
    tiled_hits = hits.withColumn("tile", F.expr(f"at DIV {max_pattern_length}"))
    candidates = (
        salted_join(
            tiled_hits,
            _select_prefix_shingles(patterns, frequencies),
            ["shingle"],
            ["doc", "at"],
            "inner",
        )
        .filter("n_shingles >= needed")
        .groupBy("doc", "width", "tile", "n_shingles", "pattern")
        .agg(F.collect_set(F.struct("at", "frequency")).alias("probes"))
    )
    nearby_hits = (
        join_group_aggregates(
            tiled_hits, ["shingle"], ["doc", "at"], [F.count("*").alias("frequency")]
        )
        .withColumn("tile", F.expr("explode(sequence(tile - 1, tile + 1))"))
        .groupBy("doc", "width", "tile")
        .agg(
            F.sort_array(F.collect_set(F.struct("at", "frequency", "shingle"))).alias(
                "nearby"
            )
        )
    )
    # Prune probes: all shingles of a match lie within one pattern length of its rarest shingle
    # and are at least as frequent.
    pruned_probes_sql = """filter(probes, probe -> needed <= size(filter(nearby, hit ->
        abs(hit.at - probe.at) < size(shingles) AND hit.frequency >= probe.frequency)))"""
    starts_sql = f"""array_distinct(flatten(transform({pruned_probes_sql}, probe -> sequence(
        greatest(0, probe.at - size(shingles) + 1),
        least(probe.at, greatest(0, n_shingles - size(shingles)))))))"""
    window_shingles_sql = "filter(nearby, hit -> hit.at >= start AND hit.at < start + size(shingles)).shingle"
    return (
        salted_join(
            candidates, patterns.drop("width"), ["pattern"], ["doc", "tile"], "inner"
        )
        .join(nearby_hits, ["doc", "width", "tile"])
        .withColumn("start", F.explode(F.expr(starts_sql)))
        .withColumn("inside", F.expr(window_shingles_sql))
        .filter("size(array_intersect(inside, shingles)) >= needed")
        .selectExpr(
            "doc",
            "pattern",
            "start",
            "least(start + size(shingles), n_shingles) + width - 1 AS end",
            "inside = shingles AS verbatim",
        )
    )
