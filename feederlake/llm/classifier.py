"""Logistic regression models that detect labelled defects from text shape and cue words."""

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feederlake.llm.documents import let, split_words
from feederlake.storage.scratch import materialize_and_release_shuffles

# Character classes used for ratio features: uppercase, digits, symbols and sentence terminators.
_CHARACTER_CLASSES = (r"\p{Lu}", r"[0-9]", r"[!#$%&*+<=>@^_|~\\{}]", r"[.?](?!\S)")
# Added to the character count so that a single capital cannot skew the ratios of a short text.
_SMOOTHING = 20
# A cue must have at least this lift in defective texts and pass a G-test at the 0.1% level.
_MIN_LIFT = 4
_MIN_G_STATISTIC = 10.83
# Bottom-k sketch size: texts whose k smallest word hashes match are treated as near duplicates.
_SKETCH_SIZE = 4
# Stemming strips a suffix of up to this many letters, which pools a word's rare inflections.
_MAX_SUFFIX_LENGTH = 4
_MIN_STEM_LENGTH = 3


@dataclass(frozen=True)
class DefectModel:
    """Linear model of a defect's log-odds over shape features, cue words and stems."""

    name: str
    base_rate: float = 0.0
    intercept: float = -np.inf
    shape_weights: Sequence[float] = ()
    cue_weights: dict[str, float] = field(default_factory=dict)

    def probability(self, shape: Column, vocabulary: Column) -> Column:
        log_odds = sum(
            (shape[i] * w for i, w in enumerate(self.shape_weights)), F.lit(0.0)
        )
        if self.cue_weights:
            weights = F.from_json(
                F.lit(json.dumps(self.cue_weights)), "map<string,double>"
            )
            cues = _match_cues(vocabulary, self.cue_weights)
            log_odds = F.aggregate(
                cues, log_odds, lambda acc, word: acc + weights[word]
            )
        return 1 / (1 + F.exp(-(log_odds + self.intercept)))


def train_defect_models(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_cues: int = 1024,
    l2_penalty: float = 0.1,
) -> list[DefectModel]:
    """Train one model per boolean column of ``labels`` other than ``doc_id``; true is defective.

    At most ``max_rows`` labelled documents are sampled by id hash, and the models are fitted on
    the driver. Near-duplicate texts are deduplicated first, so that the vocabulary of a large
    duplicate cluster is not selected as cues.

    Null labels, null texts and labels without a matching document are ignored. Conflicting labels
    resolve to defective. A defect with no positive examples is never predicted.
    """
    label_cols = labels.drop("doc_id").columns
    doc_labels = labels.groupBy("doc_id").agg(
        F.array(*map(F.max, label_cols)).alias("faulty")
    )
    texts = docs.select("doc_id", "text")
    sampled_labels = (
        doc_labels.join(texts, "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    features = _with_features(
        texts.dropna().join(F.broadcast(sampled_labels), "doc_id")
    )
    sketch = F.slice(
        F.sort_array(F.transform("vocabulary", lambda w: F.xxhash64(w))),
        1,
        _SKETCH_SIZE,
    )
    dedup_window = Window.partitionBy(sketch, "faulty").orderBy("doc_id", "shape")
    sample = features.withColumn("turn", F.row_number().over(dedup_window)).filter(
        "turn = 1"
    )
    sample = materialize_and_release_shuffles(sample, "training-sample")
    return [
        _fit_model(
            name,
            sample.withColumn("faulty", F.col("faulty")[i]),
            max_rows,
            max_cues,
            l2_penalty,
        )
        for i, name in enumerate(label_cols)
    ]


def predict_defect_probabilities(
    texts: DataFrame, models: Sequence[DefectModel]
) -> DataFrame:
    """Replace ``text`` with one ``NAME_probability`` column per model."""
    features = F.col("shape"), F.col("vocabulary")
    scores = {
        f"{model.name}_probability": model.probability(*features) for model in models
    }
    return _with_features(texts).withColumns(scores).drop("shape", "vocabulary")


def _with_features(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``vocabulary`` (distinct words) and ``shape`` (numeric features)."""
    n_chars = F.length("text") + _SMOOTHING
    n_words = F.size("words") + 2
    n_distinct = F.size("vocabulary") + 2
    shape = F.array(
        F.log(n_words),
        F.log(n_chars / n_words),
        F.log(n_distinct) / F.log(n_words),
        n_distinct / n_words,
        *(
            F.sqrt(F.regexp_count("text", F.lit(pattern)) / n_chars)
            for pattern in _CHARACTER_CLASSES
        ),
    )
    return (
        texts.withColumn("words", split_words(F.lower("text"), r"^\p{L}\p{M}"))
        .withColumn("vocabulary", F.array_distinct("words"))
        .withColumn("shape", shape)
        .drop("text", "words")
    )


def _with_stems(words: Column) -> Column:
    """Return the words plus their stems, with a hyphen replacing the suffix. Stems may repeat."""

    def build_stems(suffix_length: int) -> Column:
        stemmable_words = F.filter(
            words, lambda word: F.length(word) >= _MIN_STEM_LENGTH + suffix_length
        )
        return F.transform(
            stemmable_words,
            lambda word: F.concat(
                F.left(word, F.length(word) - suffix_length), F.lit("-")
            ),
        )

    return F.concat(words, *map(build_stems, range(1, _MAX_SUFFIX_LENGTH + 1)))


def _match_cues(vocabulary: Column, cues: Sequence[str]) -> Column:
    """Return the cues present in a text. Only words sharing a prefix with a cue can match."""
    prefixes = sorted({cue[:_MIN_STEM_LENGTH] for cue in cues})
    candidates = F.filter(
        vocabulary, lambda word: word.substr(1, _MIN_STEM_LENGTH).isin(*prefixes)
    )
    return F.array_distinct(
        F.filter(let(candidates, _with_stems), lambda word: word.isin(*cues))
    )


def _select_cues(
    sample: DataFrame, n_positive: int, n_negative: int, max_cues: int
) -> list[str]:
    """Select the most significant defect-indicating words and stems, up to ``max_cues`` of each."""
    terms = F.array_distinct(_with_stems(F.col("vocabulary")))
    counts = sample.select(F.explode(terms).alias("word"), "faulty").groupBy("word")
    counts = counts.agg(
        F.count_if("faulty").alias("bad"), F.count_if(~F.col("faulty")).alias("ok")
    )
    pos_count, neg_count = F.col("bad"), F.col("ok")

    def log_likelihood(pos: Column, neg: Column) -> Column:
        return sum(
            F.when(n > 0, n * F.log(n / (pos + neg))).otherwise(0) for n in (pos, neg)
        )

    g_stat = 2 * (
        log_likelihood(pos_count, neg_count)
        + log_likelihood(n_positive - pos_count, n_negative - neg_count)
        - log_likelihood(F.lit(n_positive), F.lit(n_negative))
    )
    significant = counts.filter(
        (pos_count * n_negative >= _MIN_LIFT * neg_count * n_positive)
        & (g_stat >= _MIN_G_STATISTIC)
    )
    term_type_window = Window.partitionBy(F.col("word").endswith("-")).orderBy(
        g_stat.desc(), "word"
    )
    ranked = significant.select(
        "word", F.row_number().over(term_type_window).alias("rank")
    )
    return sorted(
        row.word for row in ranked.filter(F.col("rank") <= max_cues).collect()
    )


def _fit_model(
    name: str, sample: DataFrame, max_rows: int, max_cues: int, l2_penalty: float
) -> DefectModel:
    sample = sample.dropna(subset="faulty")
    n_positive, n_negative = sample.selectExpr(
        "count_if(faulty)", "count_if(NOT faulty)"
    ).first()
    if not n_positive:
        return DefectModel(name)
    cues = _select_cues(sample, n_positive, n_negative, max_cues)
    matched_cues = _match_cues(F.col("vocabulary"), cues).alias("cues")
    training_df = sample.select("doc_id", "shape", "faulty", matched_cues)
    rows = training_df.orderBy(*training_df.columns).limit(max_rows).collect()

    shape_features = np.array([row.shape for row in rows])
    mean = shape_features.mean(0)
    std = np.maximum(shape_features.std(0), 0.05)
    dense = np.column_stack([np.ones(len(rows)), (shape_features - mean) / std])
    cue_index = {word: i for i, word in enumerate(cues)}
    nonzero_indices = [
        (i, cue_index[word]) for i, row in enumerate(rows) for word in row.cues
    ]
    design = _DesignMatrix(
        dense, *np.array(nonzero_indices, int).reshape(-1, 2).T, len(cues)
    )
    weights = _fit_logistic_regression(
        design, np.array([row.faulty for row in rows], float), l2_penalty
    )

    shape_weights = weights[1 : dense.shape[1]] / std
    return DefectModel(
        name,
        (n_positive + 0.5) / (n_positive + n_negative + 1),
        float(weights[0] - shape_weights @ mean),
        shape_weights.tolist(),
        dict(zip(cues, weights[dense.shape[1] :].tolist(), strict=True)),
    )


@dataclass(frozen=True)
class _DesignMatrix:
    """A few dense columns followed by many sparse binary columns in coordinate (COO) format."""

    dense: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    n_sparse: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        dense_weights, sparse_weights = np.split(weights, [self.dense.shape[1]])
        return self.dense @ dense_weights + np.bincount(
            self.rows, sparse_weights[self.columns], len(self.dense)
        )

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        sparse = np.bincount(self.columns, values[self.rows], self.n_sparse)
        return np.concatenate([values @ self.dense, sparse])


def _fit_logistic_regression(
    design: _DesignMatrix, labels: np.ndarray, l2_penalty: float, n_steps: int = 2000
) -> np.ndarray:
    """Minimise the L2-regularised log loss with Nesterov accelerated gradient descent.

    Step sizes come from a diagonal bound on the curvature, so there is no learning rate to tune.
    """
    abs_design = _DesignMatrix(
        np.abs(design.dense), design.rows, design.columns, design.n_sparse
    )
    weights = prev_weights = np.zeros(design.dense.shape[1] + design.n_sparse)
    curvature = (
        abs_design.transposed_times(abs_design.times(np.ones_like(weights))) / 4
        + l2_penalty
    )
    for step in range(n_steps):
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
        errors = (1 + np.tanh(design.times(lookahead) / 2)) / 2 - labels
        gradient = design.transposed_times(errors) + l2_penalty * lookahead
        prev_weights = weights
        weights = lookahead - gradient / curvature
    return weights
