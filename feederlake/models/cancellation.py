"""Predict the cancellation risk of planned projects."""

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlake.functions.numbers import is_positive
from feederlake.functions.projects import ABANDONED_STATUSES, COMPLETED, status_in
from feederlake.functions.text import has_text
from feederlake.models.features import (
    aggregate_similar_projects,
    linear_score,
    with_features,
)
from feederlake.plans.grid import open_grid
from feederlake.schemas import PROJECT_KEY, RATING
from feederlake.storage.scratch import materialize

TRAIN_CUTOFF_DATE = datetime.date(2026, 2, 1)

# The L2 penalty corresponds to a Gaussian prior with a standard deviation of about 0.25 on each
# feature's log-odds coefficient.
PRIOR_PRECISION = 16
MAX_ITERATIONS = 25


def outcome() -> Column:
    """Return the label: 1 for an abandoned project, 0 for a completed one, null if still open."""
    return F.when(status_in(ABANDONED_STATUSES), 1).when(status_in(COMPLETED), 0)


def score_plans(planned: DataFrame, train_before: datetime.date) -> DataFrame:
    """Fit a logistic regression on closed projects ingested before the cutoff; score the rest."""
    is_training = outcome().isNotNull() & (F.col("ingestion_date") < train_before)
    projects = materialize(
        planned.filter(has_text("project_id") & is_positive(RATING)).select(
            *PROJECT_KEY,
            "project_type",
            RATING,
            outcome().alias("outcome"),
            is_training.alias("is_training"),
        ),
        "risk-plans",
    )
    train_df = projects.filter("is_training")
    scoring_df = projects.filter("NOT is_training")
    num_examples, cancellation_rate = train_df.agg(
        F.count("*"), F.avg("outcome")
    ).first()
    if num_examples and 0 < cancellation_rate < 1:
        model = LogisticRegression(
            weightCol="count",
            standardization=False,
            regParam=PRIOR_PRECISION / num_examples,
            maxIter=MAX_ITERATIONS,
        ).fit(
            with_features(
                aggregate_similar_projects(train_df, F.col("outcome"), "outcome")
            )
        )
        risk = 1 / (1 + F.exp(-linear_score(model.intercept, model.coefficients)))
    else:
        risk = F.lit(cancellation_rate).cast("double")
    return scoring_df.select(*PROJECT_KEY, "outcome", risk.alias("risk"))


def project_cancellation_risk(
    spark: SparkSession, data_dir: str, train_before: datetime.date = TRAIN_CUTOFF_DATE
) -> DataFrame:
    """Predict each planned project's cancellation probability, to discount its claimed capacity."""
    return score_plans(open_grid(spark, data_dir).planned(), train_before)
