"""Jobs that run each corpus operator with production settings on the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlake.llm import backoff, classifier, contamination, mixing, quality, simhash
from feederlake.llm.licenses import scan_licenses
from feederlake.llm.lines import remove_repeated_lines
from feederlake.llm.neighbours import find_nearest_neighbours
from feederlake.llm.pii import pseudonymise
from feederlake.llm.substrings import remove_repeated_substrings
from feederlake.operators.joins import salted_join
from feederlake.operators.ordered import with_row_number

logger = logging.getLogger(__name__)

PSEUDONYM_SECRET_CONF_KEY = "spark.feederlake.pseudonymSecret"
DEMO_PSEUDONYM_KEY = "public key for trial runs"

SOURCE_WEIGHTS = [3, 1, 2]
MIXTURE_SHARE = 1.5
MAX_EPOCHS = 2
BENCHMARK_WINDOW_WORDS = 10
QUERY_ID_STEP = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train junk and toxicity models on the labels, then classify all documents.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    defect_labels = labels.selectExpr(
        "doc_id", "quality = 0 AS junk", "toxic = 1 AS toxic"
    )
    return quality.classify_documents(
        docs,
        classifier.train_defect_models(docs, defect_labels),
        F.col("source"),
        F.col("lang"),
    )


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Flag spans that match ten consecutive words of a benchmark item, or a whole shorter item."""
    return contamination.decontaminate(
        docs, benchmark, BENCHMARK_WINDOW_WORDS, containment=1.0, verbatim=True
    )


def compute_mixture_targets(sizes: DataFrame) -> DataFrame:
    """Compute source targets, cycling through the weights 3, 1, 2 in name order with nulls last."""
    sources = with_row_number(
        sizes.select("source").distinct(), [], [F.asc_nulls_last("source")], "n"
    )
    weight = F.lit(SOURCE_WEIGHTS)[(F.col("n") - 1) % len(SOURCE_WEIGHTS)]
    weights = sources.withColumn("weight", weight)
    return mixing.compute_source_targets(sizes, weights, MIXTURE_SHARE, MAX_EPOCHS)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by its text and site, and flag whether to keep it."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source", "lang"
    )
    classified = with_quality(docs, read_table(spark, data_dir, "labels"))
    detail_cols = classified.drop(*docs.columns, "keep", "quality").columns
    return classified.select("doc_id", "keep", "quality", *detail_cols)


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that already occur earlier in the corpus from each document."""
    return remove_repeated_lines(_read_texts(spark, data_dir))


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram language model of the corpus."""
    return backoff.score_documents(_read_texts(spark, data_dir))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that already occur earlier in the corpus from each document."""
    return remove_repeated_substrings(_read_texts(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences declared in each document and the strictest of their terms."""
    return scan_licenses(_read_texts(spark, data_dir)).drop("text")


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and credentials in each document with pseudonyms."""
    key = spark.conf.get(PSEUDONYM_SECRET_CONF_KEY, DEMO_PSEUDONYM_KEY)
    if key == DEMO_PSEUDONYM_KEY:
        logger.warning(
            "Anyone can reverse these pseudonyms: set %s", PSEUDONYM_SECRET_CONF_KEY
        )
    return pseudonymise(_read_texts(spark, data_dir), key)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources according to their weights and count the words each document contributes."""
    sizes = mixing.compute_document_sizes(read_table(spark, data_dir, "documents"))
    targets = compute_mixture_targets(sizes)
    sampled_word_counts = (
        mixing.plan_mixture(sizes, targets)
        .groupBy("doc")
        .agg(F.expr("sum(end - start) AS n"))
    )
    null_safe_dfs = (
        df.withColumn("source", F.struct("source")) for df in (sizes, targets)
    )
    return (
        salted_join(*null_safe_dfs, ["source"], ["doc"])
        .join(sampled_word_counts, "doc", "left")
        .selectExpr(
            "doc.id AS doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(n, 0) AS taken",
            "source.source",
        )
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th vector, searching all vectors."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), vectors
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark text, and hash the matched item ids."""
    annotated = with_benchmark_hits(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return annotated.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
