"""Predict project interconnection costs."""

import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlake.functions.numbers import is_positive, positive_or_null
from feederlake.models.features import (
    aggregate_similar_projects,
    linear_score,
    with_features,
)
from feederlake.plans.grid import open_grid
from feederlake.schemas import PROJECT_KEY, RATING
from feederlake.storage.scratch import materialize

TRAIN_BEFORE = datetime.date(2026, 3, 1)

# Ridge penalty: the coefficient of a feature seen in only this many projects is shrunk by half.
PRIOR_PROJECTS = 3
# Clip the log cost so that predictions for extreme ratings stay finite and positive.
_MAX_LOG_COST = 700.0


def predict_costs(installed: DataFrame, train_before: datetime.date) -> DataFrame:
    """Fit a ridge regression of log cost on billed projects before the cutoff; predict the rest."""
    is_training = is_positive("interconnection_cost") & (
        F.col("ingestion_date") < train_before
    )
    projects = materialize(
        installed.filter(is_positive(RATING)).select(
            *PROJECT_KEY,
            "project_type",
            RATING,
            positive_or_null("interconnection_cost").alias("actual_cost"),
            is_training.alias("is_training"),
        ),
        "cost-projects",
    )
    train_df = projects.filter("is_training")
    scoring_df = projects.filter("NOT is_training")
    num_examples = train_df.count()
    if num_examples:
        model = LinearRegression(
            solver="normal",
            weightCol="count",
            standardization=False,
            regParam=PRIOR_PROJECTS / num_examples,
        ).fit(with_features(aggregate_similar_projects(train_df, F.log("actual_cost"))))
        log_cost = linear_score(model.intercept, model.coefficients)
        cost = F.exp(
            F.greatest(F.least(log_cost, F.lit(_MAX_LOG_COST)), F.lit(-_MAX_LOG_COST))
        )
    else:
        cost = F.lit(None).cast("double")
    return scoring_df.select(*PROJECT_KEY, "actual_cost", cost.alias("predicted_cost"))


def interconnection_cost_model(
    spark: SparkSession, data_dir: str, train_before: datetime.date = TRAIN_BEFORE
) -> DataFrame:
    """Train on historical interconnection costs and predict them for recent or unbilled projects."""
    return predict_costs(open_grid(spark, data_dir).installed(), train_before)
