"""Forecast how much queued capacity will actually be connected within a year.

Most promised dates slip, and many requests are withdrawn. Each open request is therefore weighted
by the historical connection rate of similar requests (same utility, size band and age band),
measured at quarterly snapshots over the preceding years.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feederlake.functions.numbers import is_positive, sum_where
from feederlake.functions.projects import size_band
from feederlake.functions.text import has_text
from feederlake.reports.connections import read_requests
from feederlake.schemas import CIRCUIT_KEY
from feederlake.storage.scratch import materialize

FORECAST_START_DATE = datetime.date(2025, 6, 1)
# Training snapshots, in months before the forecast date. Each has a full year of outcomes.
LOOKBACK_MONTHS = list(range(12, 49, 3))
# Age bands are six months wide; the last band holds all requests aged three years or more.
AGE_BAND_DAYS, LAST_AGE_BAND = 183, 6
# Prior strength: at this sample size, a stratum's rate and its utility's rate have equal weight.
PRIOR_REQUESTS = 20

_STRATUM_KEY = ["utility_id", "size_band", "age_band"]


def _get_open_requests(requests: DataFrame, as_of_date: Column) -> DataFrame:
    """Return requests open at the start of a date, flagged ``built`` if connected within a year."""
    age_band = F.floor(F.datediff(as_of_date, "requested_on") / AGE_BAND_DAYS)
    was_open = (F.col("requested_on") < as_of_date) & F.coalesce(
        F.col("closed_on") >= as_of_date, F.lit(True)
    )
    # Exclude requests already withdrawn by that date, even if the project was connected later.
    was_open &= F.coalesce(F.col("withdrawn_on") >= as_of_date, F.lit(True))
    return requests.filter(was_open).withColumns(
        {
            "size_band": size_band("rating_mw"),
            "age_band": F.least(age_band, F.lit(LAST_AGE_BAND)),
            "built": F.col("connected_on") < F.add_months(as_of_date, 12),
        }
    )


def queue_delivery_forecast(
    spark: SparkSession,
    data_dir: str,
    forecast_from: datetime.date = FORECAST_START_DATE,
) -> DataFrame:
    """Forecast the queued capacity that will be connected on each circuit in the next year.

    ``expected_mw`` uses only data known before ``forecast_from``. For comparison, the result also
    includes the capacity promised for that year or earlier and the capacity actually connected
    during it.
    """
    rated_requests = read_requests(spark, data_dir).filter(is_positive("rating_mw"))
    requests = materialize(rated_requests, "requests")
    start_date = F.lit(forecast_from)
    snapshot_dates = F.array(
        *(F.add_months(start_date, -months) for months in LOOKBACK_MONTHS)
    )
    snapshots = _get_open_requests(
        requests.withColumn("day", F.explode(snapshot_dates)), F.col("day")
    )
    utility_window = Window.partitionBy("utility_id")
    rates = (
        snapshots.groupBy(*_STRATUM_KEY)
        .agg(F.count("*").alias("cases"), F.count_if("built").alias("successes"))
        .withColumn(
            "overall",
            F.sum("successes").over(utility_window)
            / F.sum("cases").over(utility_window),
        )
    )
    smoothed_rate = f"(successes + {PRIOR_REQUESTS} * overall) / (cases + {PRIOR_REQUESTS}) AS chance"
    is_promised = F.col("promised_on") < F.add_months(start_date, 12)
    open_totals = (
        _get_open_requests(requests.filter(has_text("circuit_id")), start_date)
        .groupBy("circuit_id", *_STRATUM_KEY)
        .agg(
            F.count("*").alias("open_count"),
            F.sum("rating_mw").alias("open_mw"),
            sum_where(is_promised, "rating_mw").alias("promised_mw"),
            sum_where(F.col("built"), "rating_mw").alias("connected_mw"),
        )
    )
    # Safe to broadcast: rates has at most one row per utility, size band and age band.
    return (
        open_totals.join(
            F.broadcast(rates.selectExpr(*_STRATUM_KEY, smoothed_rate)),
            _STRATUM_KEY,
            "left",
        )
        .join(
            F.broadcast(rates.select("utility_id", "overall").distinct()),
            "utility_id",
            "left",
        )
        .groupBy(*CIRCUIT_KEY)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("open_count", "open_mw", "promised_mw")
            ),
            F.expr("sum(open_mw * coalesce(chance, overall)) AS expected_mw"),
            F.sum("connected_mw").alias("connected_mw"),
        )
    )
