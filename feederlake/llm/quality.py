"""Document quality classification that combines text scores with site-level priors.

One logistic model per labelled defect scores each text. This evidence is then aggregated by path
and host. Empirical Bayes estimates the between-host and between-path variance from the aggregates,
and shrinks each path towards its host and each host towards the corpus mean accordingly. A
document's prior is the leave-one-out estimate from the other documents on its site.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feederlake.llm.classifier import DefectModel, predict_defect_probabilities
from feederlake.llm.documents import annotate_documents, document_key, has_words
from feederlake.llm.groups import join_group_aggregates
from feederlake.storage.scratch import materialize_and_release_shuffles

# Minimum and maximum prior strength, as an equivalent number of documents.
_PRIOR_STRENGTH_BOUNDS = (1.0, 1e9)
_MIN_PROBABILITY = 1e-9


def parse_url_levels(url: Column | str) -> tuple[Column, Column]:
    """Return a URL's host without ``www.`` and its first directory, or nulls if it is malformed."""
    host, path = (F.try_parse_url(url, F.lit(part)) for part in ("HOST", "PATH"))
    return F.regexp_replace(F.lower(host), r"^www\.", ""), F.regexp_extract(
        path, "^/([^/]*)/", 1
    )


def classify_documents(
    docs: DataFrame,
    models: Sequence[DefectModel],
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Add each model's ``NAME_probability``, and the columns from :func:`pool_by_site`.

    ``evidence`` is the probability that a document has no defects, based on its text alone.
    ``keep`` is true if ``quality``, which also includes the site prior, meets the threshold.

    Null and blank texts get ``keep`` false and null scores, and are excluded from site statistics.
    Texts are not truncated. A null host or path is treated as a regular group. Duplicate rows are
    counted once and get the same result, with or without an id. Other columns pass through unless
    they share a name with an output column. Empty input gives empty output.
    """
    site = F.to_json(F.struct(host.alias("host"), path.alias("path")))
    texts = docs.select(
        document_key(site).alias("doc"),
        F.xxhash64(host).alias("host"),
        F.xxhash64(path).alias("path"),
        "text",
    )
    predictions = predict_defect_probabilities(texts.filter(has_words("text")), models)
    no_defect_probability, base_rate = F.lit(1.0), 1.0
    for model in models:
        no_defect_probability *= 1 - F.col(f"{model.name}_probability")
        base_rate *= 1 - model.base_rate
    evidence = materialize_and_release_shuffles(
        predictions.withColumn("evidence", no_defect_probability).distinct(), "evidence"
    )
    pooled = pool_by_site(evidence, base_rate).drop("host", "path")
    keep = F.coalesce(F.col("quality") >= threshold, F.lit(False))
    return annotate_documents(docs, pooled, site).withColumn("keep", keep)


def pool_by_site(evidence: DataFrame, base_rate: float) -> DataFrame:
    """Add ``host_quality``, ``path_quality``, and each document's ``prior`` and ``quality``.

    The input must be materialized and have ``doc``, ``host``, ``path`` and ``evidence``, the
    probability that the document is good given a class prior of ``base_rate``. To avoid double
    counting, the prior of each document and each path excludes its own evidence.
    """
    path_aggs = [
        F.count("*").cast("double").alias("n"),
        F.sum("evidence").alias("total"),
        F.sum(F.pow("evidence", 2)).alias("squares"),
    ]
    path_stats = materialize_and_release_shuffles(
        evidence.groupBy("host", "path").agg(*path_aggs), "sites"
    )
    corpus_mean, host_strength, path_strength = _estimate_hyperparameters(path_stats)

    # Bound each path's weight: even a large path carries limited information about its siblings.
    weighted = path_stats.withColumn(
        "weight", _combine_precisions(F.col("n"), path_strength)
    )
    weighted = weighted.withColumn("mass", F.expr("weight * total / n"))
    host_aggs = [
        (F.sum("weight") + host_strength).alias("host_weight"),
        (F.sum("mass") + host_strength * corpus_mean).alias("host_mass"),
    ]
    prior_strength = _combine_precisions(F.expr("host_weight - weight"), path_strength)
    prior_mass = prior_strength * F.expr("(host_mass - mass) / (host_weight - weight)")
    posteriors = join_group_aggregates(weighted, ["host"], ["path"], host_aggs).select(
        "host",
        "path",
        F.expr("host_mass / host_weight AS host_quality"),
        (F.col("n") + prior_strength).alias("path_weight"),
        (F.col("total") + prior_mass).alias("path_mass"),
    )
    with_posteriors = join_group_aggregates(
        evidence,
        ["host", "path"],
        ["doc"],
        then=lambda sites: sites.join(posteriors, ["host", "path"]),
    )
    log_odds = (
        _logit(F.col("evidence")) - _logit(F.lit(base_rate)) + _logit(F.col("prior"))
    )
    return (
        with_posteriors.withColumn("path_quality", F.expr("path_mass / path_weight"))
        .withColumn("prior", F.expr("(path_mass - evidence) / (path_weight - 1)"))
        .withColumn("quality", 1 / (1 + F.exp(-log_odds)))
        .drop("path_weight", "path_mass")
    )


def _combine_precisions(weight: Column, strength: float) -> Column:
    """Return an estimate's precision after adding the variance of one more hierarchy level."""
    return weight * strength / (weight + strength)


def _logit(probability: Column) -> Column:
    p_positive = probability
    p_negative = 1 - probability
    epsilon = F.lit(_MIN_PROBABILITY)
    return F.log(F.greatest(p_positive, epsilon) / F.greatest(p_negative, epsilon))


def _estimate_hyperparameters(path_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the corpus mean and the host and path prior strengths.

    Each strength is the within-path variance divided by that level's variance component. Both are
    method-of-moments estimates from an unbalanced nested ANOVA.
    """
    host_stats = path_stats.groupBy("host").agg(
        *(F.sum(name).alias(name) for name in ("n", "total", "squares")),
        F.expr("count(*) AS n_paths"),
        F.expr("sum(total * total / n) AS path_fit"),
        F.expr("sum(n * n) AS path_pairs"),
    )
    sums = host_stats.selectExpr(
        *(f"sum({name}) AS {name}" for name in host_stats.columns[1:]),
        "count(*) AS n_hosts",
        "sum(total * total / n) AS host_fit",
        "sum(n * n) AS host_pairs",
        "sum(path_pairs / n) AS path_size",
    ).first()
    if not sums.n:
        return 0.5, _PRIOR_STRENGTH_BOUNDS[1], _PRIOR_STRENGTH_BOUNDS[1]

    def estimate_variance(sum_of_squares: float, dof: float) -> float:
        return max(sum_of_squares / dof, 0.0) if dof > 0.5 else 0.0

    within_variance = estimate_variance(
        sums.squares - sums.path_fit, sums.n - sums.n_paths
    )
    path_variance = estimate_variance(
        sums.path_fit - sums.host_fit - (sums.n_paths - sums.n_hosts) * within_variance,
        sums.n - sums.path_size,
    )
    noise = (sums.n_hosts - 1) * within_variance + (
        sums.path_size - sums.path_pairs / sums.n
    ) * path_variance
    host_variance = estimate_variance(
        sums.host_fit - sums.total**2 / sums.n - noise,
        sums.n - sums.host_pairs / sums.n,
    )

    def to_prior_strength(between_variance: float) -> float:
        lower, upper = _PRIOR_STRENGTH_BOUNDS
        return (
            min(max(within_variance / between_variance, lower), upper)
            if between_variance
            else upper
        )

    return (
        sums.total / sums.n,
        to_prior_strength(host_variance),
        to_prior_strength(path_variance),
    )
