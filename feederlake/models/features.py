"""Feature engineering for the project models: utility, technology and size."""

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.linalg import Vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feederlake.functions.projects import (
    MEDIUM_THRESHOLD_MW,
    SMALL_THRESHOLD_MW,
    size_band,
    normalize_technology,
)
from feederlake.schemas import RATING

# Feature hashing needs no vocabulary, so any category, even an unseen one, fits a fixed width.
FEATURE_SLOT_COUNTS = {"utility": 64, "technology": 256, "size": 3}


def _get_slot_indices() -> dict[str, Column]:
    rating = F.col(RATING)
    technology = F.upper(normalize_technology(F.trim("project_type")))
    return {
        "utility": F.pmod(F.hash("utility_id"), F.lit(FEATURE_SLOT_COUNTS["utility"])),
        "technology": F.pmod(
            F.hash(technology), F.lit(FEATURE_SLOT_COUNTS["technology"])
        ),
        "size": (rating > SMALL_THRESHOLD_MW).cast("int")
        + (rating > MEDIUM_THRESHOLD_MW).cast("int"),
    }


def aggregate_similar_projects(
    projects: DataFrame, label: Column, *extra_keys: str
) -> DataFrame:
    """Aggregate projects by utility, type and similar size into a ``count`` and mean ``label``.

    Model training then scans a small weighted table, regardless of the number of projects.
    """
    size_buckets = [
        size_band().alias("size_band"),
        F.round(F.log(RATING), 1).alias("size_step"),
    ]
    geometric_mean = F.exp(F.avg(F.log(RATING)))
    return projects.groupBy(
        "utility_id", "project_type", *extra_keys, *size_buckets
    ).agg(
        F.count("*").alias("count"),
        F.avg(label).alias("label"),
        # Clamp the mean so that a rounding error cannot move it into another size band.
        F.greatest(F.least(geometric_mean, F.max(RATING)), F.min(RATING)).alias(RATING),
    )


def with_features(projects: DataFrame) -> DataFrame:
    """Add the ``features`` vector: the log of the positive rating, then one-hot categoricals."""
    slot_cols = [
        slot.alias(
            f"{feature}_slot",
            metadata={"ml_attr": {"type": "nominal", "num_vals": width}},
        )
        for (feature, width), slot in zip(
            FEATURE_SLOT_COUNTS.items(), _get_slot_indices().values(), strict=True
        )
    ]
    indexed_df = projects.select("*", F.log(RATING).alias("log_rating"), *slot_cols)
    encoder = OneHotEncoder(
        inputCols=[f"{feature}_slot" for feature in FEATURE_SLOT_COUNTS],
        outputCols=list(FEATURE_SLOT_COUNTS),
        dropLast=False,
    )
    assembler = VectorAssembler(
        inputCols=["log_rating", *FEATURE_SLOT_COUNTS], outputCol="features"
    )
    return assembler.transform(encoder.fit(indexed_df).transform(indexed_df))


def linear_score(intercept: float, coefficients: Vector) -> Column:
    """Express a linear model fitted on :func:`with_features` as a column, building no vectors."""
    slope, *weights = coefficients.toArray().tolist()
    score = intercept + slope * F.log(RATING)
    for feature, slot in _get_slot_indices().items():
        feature_weights, weights = (
            weights[: FEATURE_SLOT_COUNTS[feature]],
            weights[FEATURE_SLOT_COUNTS[feature] :],
        )
        score += F.get(
            F.expr(f"array({', '.join(f'{weight!r}D' for weight in feature_weights)})"),
            slot,
        )
    return score
