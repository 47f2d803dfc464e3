"""Format-preserving pseudonymisation of PII, with no shuffle or lookup table."""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feederlake.llm.documents import let
from feederlake.llm.feistel import permute
from feederlake.llm.pii_formats import (
    PiiFormat,
    get_builtin_formats,
    matches,
    replace_matches,
)


def pseudonymise(
    docs: DataFrame,
    key: str,
    formats: Sequence[PiiFormat] | None = None,
    inverse: bool = False,
) -> DataFrame:
    """Replace each valid PII value in ``text`` using a keyed, format-preserving permutation.

    The default formats cover card, account, social security and phone numbers, IPv4 addresses,
    dates, email addresses and credentials. For a given key, the mapping is one-to-one and
    deterministic across documents and runs. Pseudonyms pass the same validation as the original
    values. Candidates that fail validation, such as a wrong check digit, are left unchanged.
    ``pii`` lists the ``kind`` and ``pseudonym`` of each replacement, and ``n_pii`` counts them.

    With ``inverse``, the same key restores the original values; only the zero-padding of days and
    months may differ. Treat the key as a secret, along with query plans, which expose its digest.

    Null and empty texts are unchanged and get an empty list. Texts are not truncated. Rows are
    processed independently, so duplicate rows and null ids need no special handling. Other columns
    pass through unless they share a name with an output column. Empty input gives empty output.
    """
    if not key:
        raise ValueError("Pseudonyms need a key")
    formats = formats or get_builtin_formats()
    key_digest = hashlib.sha256(key.encode()).hexdigest()
    # A match must not be adjacent to a letter or digit, except for a date followed by its time.
    alternatives = "|".join(f"(?:{fmt.pattern})" for fmt in formats)
    candidate_regex = (
        rf"(?<![\p{{L}}\p{{N}}])(?:{alternatives})(?:(?![\p{{L}}\p{{N}}])|(?=T\d\d:))"
    )

    def build_replacement(token: Column) -> Column:
        matching_indices = (
            F.when(
                token.rlike(f"^(?:{fmt.pattern})$"), F.when(fmt.is_valid(token), index)
            )
            for index, fmt in enumerate(formats)
        )
        return let(
            F.coalesce(*matching_indices),
            lambda i: _pseudonymise_token(token, i, formats, key_digest, inverse),
        )

    pii = F.col("pii")
    pseudonymised_text = F.when(
        F.size(pii) > 0,
        replace_matches(F.col("text"), candidate_regex, pii["pseudonym"]),
    )
    return (
        docs.withColumn(
            "pii",
            F.transform(matches(F.col("text"), candidate_regex), build_replacement),
        )
        .withColumns(
            {
                "text": pseudonymised_text.otherwise(F.col("text")),
                "pii": F.coalesce(
                    F.filter(pii, lambda entry: entry["kind"].isNotNull()), F.array()
                ),
            }
        )
        .withColumn("n_pii", F.size(pii))
    )


def _pseudonymise_token(
    token: Column,
    format_index: Column,
    formats: Sequence[PiiFormat],
    key_digest: str,
    inverse: bool,
) -> Column:
    """Return a token's ``kind`` and ``pseudonym``. A null ``format_index`` leaves it unchanged."""

    def dispatch_on_format(build_expr: Callable[[PiiFormat], Column]) -> Column:
        return F.coalesce(
            *(
                F.when(format_index == i, build_expr(fmt))
                for i, fmt in enumerate(formats)
            )
        )

    def extract_label(fmt: PiiFormat) -> Column:
        return (
            F.regexp_extract(token, f"^(?:{fmt.label})", 0) if fmt.label else F.lit("")
        )

    def strip_label(fmt: PiiFormat) -> Column:
        return F.regexp_replace(token, f"^(?:{fmt.label})", "") if fmt.label else token

    kind = dispatch_on_format(lambda fmt: F.lit(fmt.kind))
    digits = dispatch_on_format(lambda fmt: fmt.encode(strip_label(fmt)))
    pseudonym = let(
        permute(digits, F.concat(F.lit(key_digest), kind), inverse),
        lambda permuted: dispatch_on_format(
            lambda fmt: F.concat(
                extract_label(fmt), fmt.decode(strip_label(fmt), permuted)
            )
        ),
    )
    result = F.when(format_index.isNull(), token).otherwise(pseudonym)
    return F.struct(kind.alias("kind"), result.alias("pseudonym"))
