"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage processes the full output of the previous one. Its result is written as Parquet to the
shared checkpoint directory and read back, so losing an executor never recomputes an earlier
stage. All stages but the last return the ``documents`` columns and drop any others. Empty input
gives empty output; see the operators' docstrings for how nulls and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlake.llm import jobs, mixing
from feederlake.llm.documents import has_words
from feederlake.llm.lines import remove_repeated_lines
from feederlake.llm.simhash import drop_near_duplicates
from feederlake.storage.scratch import materialize_and_release_shuffles

OUTPUT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier: junk, toxic, null or blank text."""
    classified_df = jobs.with_quality(
        docs.select(OUTPUT_COLUMNS), jobs.read_table(spark, sf_dir, "labels")
    )
    return classified_df.filter("keep").select(OUTPUT_COLUMNS)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each line's first occurrence, recompute ``n_chars``, and drop documents this empties."""
    deduplicated_df = remove_repeated_lines(docs.select(OUTPUT_COLUMNS))
    filtered_df = deduplicated_df.filter(
        (F.size("removed_runs") == 0) | has_words("text")
    )
    return filtered_df.withColumn("n_chars", F.length("text").cast("long")).select(
        OUTPUT_COLUMNS
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, from each group of near or exact duplicates."""
    return drop_near_duplicates(
        docs.select(OUTPUT_COLUMNS), shingle_words=3, max_distance=3
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text. Documents with null or empty text are kept."""
    benchmark_df = jobs.read_table(spark, sf_dir, "benchmark")
    flagged_df = jobs.with_benchmark_hits(docs.select(OUTPUT_COLUMNS), benchmark_df)
    return flagged_df.filter("NOT contaminated").select(OUTPUT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample sources by weight, returning one row per text chunk with its shard and position."""
    sizes_df = mixing.compute_document_sizes(docs)
    return mixing.assemble_mixture(
        docs, mixing.plan_mixture(sizes_df, jobs.compute_mixture_targets(sizes_df))
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a data directory."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_release_shuffles(stage(spark, docs, sf_dir), name)
    return docs
