"""Shared helpers for keying documents, tokenising text and joining results back to documents.

Ids should be unique and non-null, but no operator relies on that. Intermediate rows are keyed by
``doc``, a struct of the id and a hash of the text. Rows with the same id and text are one document
and all receive its result; rows that share only an id are separate documents.
"""

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = r"\x20\x09-\x0D"
WHITESPACE_CHARS = " \t\n\v\f\r"


def document_key(*extra_key_cols: Column | str) -> Column:
    """Build a row's document key. ``extra_key_cols`` are other columns its result depends on."""
    return F.struct(
        F.col("doc_id").alias("id"), F.xxhash64("text", *extra_key_cols).alias("digest")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc`` and ``text``, so input columns cannot collide with intermediate ones."""
    return docs.select(document_key().alias("doc"), "text")


def annotate_documents(
    docs: DataFrame, results: DataFrame, *extra_key_cols: Column | str
) -> DataFrame:
    """Left-join ``results``, which must have at most one row per ``doc``, onto the documents.

    Result columns replace columns of the same name and are null for unmatched documents.
    """
    join_key = f"_doc_{uuid.uuid4().hex}"
    results = results.withColumnRenamed("doc", join_key)
    result_cols = [name for name in results.columns if name != join_key]
    keyed_docs = docs.withColumn(join_key, document_key(*extra_key_cols)).drop(
        *result_cols
    )
    return keyed_docs.join(results, join_key, "left").drop(join_key)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if ``body`` uses it repeatedly in higher-order functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def has_words(text: Column | str) -> Column:
    """Return whether the text contains a non-whitespace character. False for null."""
    return F.coalesce(F.rlike(text, F.lit(f"[^{WHITESPACE}]")), F.lit(False))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A to Z only. Pure ASCII text skips the slower ``translate`` call."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def split_words(text: Column | str, separators: str = WHITESPACE) -> Column:
    """Split on ``separators``, the body of a regex character class. Null yields an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{separators}]+"), "")


def word_ngrams(words: Column, width: int) -> Column:
    """Return all ``width``-word n-grams as structs; shorter input yields one null-padded n-gram.

    Exploding zipped slices supports whole-stage codegen, which a higher-order function would not.
    """
    n_ngrams = F.greatest(F.size(words) - width + 1, F.lit(1))
    return F.arrays_zip(
        *(F.slice(words, i + 1, n_ngrams).alias(f"word{i}") for i in range(width))
    )


def shingle_text(ngram: Column, width: int) -> Column:
    """Join the first ``width`` words of a :func:`word_ngrams` element with spaces."""
    return F.concat_ws(" ", *(ngram[f"word{i}"] for i in range(width)))


def split_words_with_whitespace(text: Column | str) -> Column:
    """Split non-blank text into words, keeping whitespace so they concatenate to the original."""
    whitespace_regex = f"[{WHITESPACE}]*+"
    return F.regexp_extract_all(
        text, F.lit(f"{whitespace_regex}[^{WHITESPACE}]++{whitespace_regex}"), 0
    )
