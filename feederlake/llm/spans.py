"""Half-open spans of lines or words in a document: ``start`` is inclusive, ``end`` exclusive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feederlake.llm.documents import let


def merge_spans(spans: DataFrame, output_col: str, *aggs: Column) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted array per ``doc``, in ``output_col``.

    ``aggs`` are computed over each group of merged spans. The array size is bounded by the number
    of lines or words in the document.
    """
    window = Window.partitionBy("doc").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_span = F.coalesce(F.col("start") > previous_max_end, F.lit(True))
    merged = (
        spans.withColumn("_opening", F.when(starts_new_span, F.col("start")))
        .withColumn("_opening", F.max("_opening").over(window))
        .groupBy("doc", F.col("_opening").alias("start"))
        .agg(F.max("end").alias("end"), *aggs)
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct(*merged.columns[1:])))
    return merged.groupBy("doc").agg(sorted_spans.alias(output_col))


def total_span_length(spans: Column | str) -> Column:
    """Return the number of lines or words covered by an array of merged spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def slices_outside_spans(elements: Column, spans: Column) -> Column:
    """Return the non-empty slices of an array before, between and after the merged spans."""

    def slice_gaps(array: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(array))
        return F.zip_with(
            starts, ends, lambda start, end: F.slice(array, start + 1, end - start)
        )

    return F.filter(let(elements, slice_gaps), lambda segment: F.size(segment) > 0)
