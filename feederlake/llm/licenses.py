"""Detect licences by sentence matching (German et al., 2010), without a shuffle.

Sentences are normalised and mapped to the identifiers of known licence sentences. The sequence of
identifiers is then matched against ordered rules. This distinguishes licences that differ by a
single clause and avoids reporting licences that are only mentioned.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feederlake.llm.documents import let
from feederlake.llm.license_rules import (
    CUE_KEYWORDS,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
    LicenseTerms,
)

UNKNOWN = "?"

# A sentence ends at terminal punctuation followed by whitespace, or at a blank line. Single line
# breaks are treated as wrapping, and periods in "v. 2.0" or after a clause number are ignored.
_SENTENCE_END_REGEX = r"(?<!\bv|\bver|\binc|\n\W{0,8}\d)[.!?]\s|\n[^\p{L}\p{N}\n]*+\n"


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Sequence[Sequence[tuple[str, str]]] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = LICENSE_RULES,
    cues: Sequence[str] = CUE_KEYWORDS,
) -> DataFrame:
    """Add ``license_sentences``, the ``licenses`` they match, and the resulting ``license_terms``.

    Both arrays are in text order, and licences use SPDX identifiers. ``license_terms`` holds the
    strictest terms of any detected licence, or null. A standalone "all rights reserved" sets the
    terms only if no licence is granted. See :mod:`feederlake.llm.license_rules` for the other
    arguments.

    Null and empty texts yield empty arrays. Texts are not truncated. Rows are processed
    independently, so duplicate rows and null ids need no special handling. Other columns pass
    through unless they share a name with an output column. Empty input yields no rows.
    """
    sentence_ids = F.col("license_sentences")
    licenses = F.col("licenses")
    return (
        docs.withColumn(
            "license_sentences",
            _identify_sentences(F.col("text"), sentence_patterns, cues),
        )
        .withColumn("licenses", _apply_license_rules(sentence_ids, rules))
        .withColumn("license_terms", _get_strictest_terms(licenses, rules))
        .withColumn("license_sentences", F.array_remove(sentence_ids, UNKNOWN))
    )


def _identify_sentences(
    text: Column,
    sentence_patterns: Sequence[Sequence[tuple[str, str]]],
    cues: Sequence[str],
) -> Column:
    """Return the identifiers of a text's sentences in order, including unknown sentences."""

    def has_cue(lower_text: Column) -> Column:
        return F.exists(F.lit(list(cues)), lambda cue: lower_text.contains(cue))

    def normalise(sentence: Column) -> Column:
        padded = F.concat(F.lit(" "), sentence, F.lit(" "))
        cleaned = F.regexp_replace(padded, r"[^\p{L}\p{N}]+", " ")
        return F.replace(cleaned, F.lit("licenc"), F.lit("licens"))

    def match_patterns(normalised: Column) -> Column:
        group_matches = (
            F.coalesce(
                *(
                    F.when(normalised.rlike(_with_word_boundaries(p)), name)
                    for name, p in group
                )
            )
            for group in sentence_patterns
        )
        return let(
            F.array_compact(F.array(*group_matches)),
            lambda names: F.when(F.size(names) > 0, names).otherwise(F.lit([UNKNOWN])),
        )

    def tag_sentence(sentence: Column) -> Column:
        matched_ids = let(normalise(sentence), match_patterns)
        return F.when(has_cue(sentence), matched_ids).otherwise(F.lit([UNKNOWN]))

    def tag_text(lower_text: Column) -> Column:
        sentences = F.filter(
            F.split(lower_text, _SENTENCE_END_REGEX), lambda part: part.rlike(r"\p{L}")
        )
        sentence_ids = F.flatten(F.transform(sentences, tag_sentence))
        return F.when(has_cue(lower_text), sentence_ids).otherwise(F.array())

    return let(F.lower(text), tag_text)


def _with_word_boundaries(pattern: str) -> str:
    return f"(?<!\\S)(?:{pattern})(?= )"


def _apply_license_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Replace each rule's sentences with its licence, in rule order, and return the licences."""

    def build_rule_regex(rule: LicenseRule) -> str:
        return "".join(
            f"(?: {re.escape(name.rstrip('?'))}(?= )){'?' * name.endswith('?')}"
            for name in rule.sentences.split()
        )

    rewrites = F.arrays_zip(
        F.lit([build_rule_regex(rule) for rule in rules]).alias("sequence"),
        F.lit([f" <{rule.license}>" for rule in rules]).alias("license"),
    )
    rewritten = F.aggregate(
        rewrites,
        F.concat(F.lit(" "), F.array_join(sentence_ids, " "), F.lit(" ")),
        lambda acc, rule: F.regexp_replace(acc, rule["sequence"], rule["license"]),
    )
    license_ids = F.array_distinct(F.regexp_extract_all(rewritten, F.lit("<([^>]+)>")))
    return F.when(
        F.exists(sentence_ids, lambda name: name != UNKNOWN), license_ids
    ).otherwise(F.array())


def _get_strictest_terms(licenses: Column, rules: Sequence[LicenseRule]) -> Column:
    granted_terms = [
        terms for terms in reversed(LicenseTerms) if terms != LicenseTerms.RESERVED
    ]
    cases = []
    for terms in (*granted_terms, LicenseTerms.RESERVED):
        if license_ids := [rule.license for rule in rules if rule.terms == terms]:
            cases.append(
                F.when(F.arrays_overlap(licenses, F.lit(license_ids)), terms.value)
            )
    return F.coalesce(*cases, F.lit(None).cast("string"))
