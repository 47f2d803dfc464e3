"""Test model accuracy on held-out data and verify results against hand-calculated cases."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from feederlake import jobs
from feederlake.definitions import expand_includes
from feederlake.models import cancellation, costs
from feederlake.models.clusters import FEATURE_COLUMNS, cluster_circuits
from feederlake.plans.grid import open_grid
from tests.support import NAN, assert_rows, day, run_sql, write_tables

KEY = ["utility_id", "project_id"]
VALID_RATING_SQL = "isfinite(nameplate_rating_mw) AND nameplate_rating_mw > 0"


def table(data_dir, sql):
    columns, rows = run_sql(data_dir, expand_includes(sql))
    return pd.DataFrame(rows, columns=[name for name, _ in columns])


def join_with_expected(expected, result, join_keys):
    joined = expected.merge(
        pd.DataFrame(result.collect(), columns=result.columns), on=join_keys
    )
    assert len(joined) == len(expected) == result.count()
    return joined


def load_project_costs(data_dir):
    return table(
        data_dir,
        """SELECT utility_id, project_id, ln(nameplate_rating_mw) AS size,
            if(isfinite(interconnection_cost) AND interconnection_cost > 0, interconnection_cost,
               NULL) AS cost, cost IS NOT NULL AND ingestion_date < '2026-03-01' AS training
        FROM ({{silver_install_der}}) WHERE """ + VALID_RATING_SQL,
    )


def load_plan_outcomes(data_dir):
    return table(
        data_dir,
        """SELECT utility_id, project_id,
            (nameplate_rating_mw > 0.05)::INT + (nameplate_rating_mw > 1)::INT AS band,
            CASE upper(trim(project_status, ' ')) WHEN 'CANCELLED' THEN 1 WHEN 'WITHDRAWN' THEN 1
                 WHEN 'COMPLETED' THEN 0 END AS ended,
            ended IS NOT NULL AND ingestion_date < '2026-02-01' AS training
        FROM ({{silver_planned_der}}) WHERE trim(project_id, ' ') <> '' AND """
        + VALID_RATING_SQL,
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_cost_model_outperforms_rating_only_regression_on_holdout(
    spark, data_root, scale
):
    data_dir = str(data_root / scale)
    projects = load_project_costs(data_dir)
    training = projects[projects.training]
    result = jobs.interconnection_cost_model(spark, data_dir)
    held_out = join_with_expected(projects[~projects.training], result, KEY).dropna(
        subset="cost"
    )
    baseline = np.polyval(
        np.polyfit(training["size"], np.log(training.cost), 1), held_out["size"]
    )
    log_cost = np.log(held_out.cost)
    assert (held_out.actual_cost == held_out.cost).all()
    assert np.mean((np.log(held_out.predicted_cost) - log_cost) ** 2) < np.mean(
        (baseline - log_cost) ** 2
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_cancellation_risk_is_comparable_to_size_band_baseline_on_holdout(
    spark, data_root, scale
):
    data_dir = str(data_root / scale)
    plans = load_plan_outcomes(data_dir)
    result = jobs.project_cancellation_risk(spark, data_dir)
    held_out = join_with_expected(plans[~plans.training], result, KEY).dropna(
        subset="ended"
    )
    baseline = held_out.band.map(plans[plans.training].groupby("band").ended.mean())
    assert (held_out.outcome == held_out.ended).all()
    brier_scores = [
        np.mean((risk - held_out.ended) ** 2) for risk in (held_out.risk, baseline)
    ]
    assert brier_scores[0] <= brier_scores[1] + 0.015


def test_edge_case_projects_get_valid_predictions(spark, odd_dir):
    projects = load_project_costs(odd_dir)
    plans = load_plan_outcomes(odd_dir)
    result = jobs.interconnection_cost_model(spark, odd_dir)
    predicted = join_with_expected(
        projects[~projects.training], result, KEY
    ).predicted_cost
    assert (np.isfinite(predicted) & (predicted > 0)).all()
    scored = join_with_expected(
        plans[~plans.training], jobs.project_cancellation_risk(spark, odd_dir), KEY
    )
    assert scored.risk.between(0, 1).all()


def test_holdout_labels_do_not_leak_into_predictions(spark, sample_dir):
    grid = open_grid(spark, sample_dir)

    def assert_no_leakage(predict, df, cutoff, label_col, replacement):
        masked_label = F.when(F.col("ingestion_date") >= cutoff, replacement).otherwise(
            F.col(label_col)
        )
        original_df, masked_df = (
            predict(input_df, cutoff)
            for input_df in (df, df.withColumn(label_col, masked_label))
        )
        columns = [*KEY, original_df.columns[-1]]
        assert_rows(original_df.select(*columns), masked_df.select(*columns).collect())

    assert_no_leakage(
        costs.predict_costs,
        grid.installed(),
        costs.TRAIN_BEFORE,
        "interconnection_cost",
        1.0,
    )
    cutoff = cancellation.TRAIN_CUTOFF_DATE
    assert_no_leakage(
        cancellation.score_plans, grid.planned(), cutoff, "project_status", "Cancelled"
    )


@pytest.mark.parametrize(
    ("examples", "cost", "risk"), [(0, None, None), (1, 50.0, 1.0)]
)
def test_models_handle_zero_or_one_training_row(spark, tmp_path, examples, cost, risk):
    training_rows = [
        {"projectid": "old", "nameplaterating": 1.0, "at": "2025-06-01"}
    ] * examples
    held_out_rows = [{"projectid": "new", "nameplaterating": 2.0, "at": "2026-05-01"}]
    data_dir = write_tables(
        tmp_path,
        utility1_install_der=[
            {**row, "totalchargescesir": 50.0} for row in training_rows
        ]
        + held_out_rows,
        utility1_planned_der=[
            {**row, "projectstatus": "Withdrawn"} for row in training_rows
        ]
        + held_out_rows,
    )
    assert_rows(
        jobs.interconnection_cost_model(spark, data_dir), [("1", "new", None, cost)]
    )
    assert_rows(
        jobs.project_cancellation_risk(spark, data_dir), [("1", "new", None, risk)]
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_clusters_converge_with_lower_inertia_than_capacity_bands(
    spark, data_root, scale
):
    data_dir = str(data_root / scale)
    circuits = table(data_dir, "{{gold_circuit}}").fillna({"installed_der_count": 0})
    is_valid = (
        np.isfinite(circuits[FEATURE_COLUMNS]) & (circuits[FEATURE_COLUMNS] >= 0)
    ).all(axis=1)
    join_keys = ["utility_id", "circuit_id"]
    circuits = join_with_expected(
        circuits[is_valid], jobs.circuit_clusters(spark, data_dir), join_keys
    )
    circuits = circuits.sort_values(["max_hosting_capacity_mw", *join_keys])
    log_features = np.log1p(circuits[FEATURE_COLUMNS].to_numpy(float))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)

    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == cluster_id].mean(axis=0) for cluster_id in range(6)]
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        return squared_distances[np.arange(len(points)), labels], squared_distances.min(
            axis=1
        )

    assert set(circuits.cluster_no) == set(range(6))
    assigned_dist, nearest_dist = compute_squared_distances(
        circuits.cluster_no.to_numpy()
    )
    assert np.mean(assigned_dist <= nearest_dist) >= 0.95
    assert (
        assigned_dist.mean()
        <= compute_squared_distances(np.arange(len(points)) * 6 // len(points))[
            0
        ].mean()
    )


@pytest.mark.parametrize(
    ("capacities", "clusters"),
    [([], []), ([2.0] * 3, [0] * 3), ([9.0, 1.0, 9.0, NAN, -1.0, None], [1, 0, 1])],
)
def test_clustering_handles_fewer_distinct_points_than_clusters(
    spark, capacities, clusters
):
    schema = "utility_id string, circuit_id string, " + ", ".join(
        f"{name} double" for name in FEATURE_COLUMNS
    )
    rows = [
        ("1", str(i), 13.2, capacity, 0.1, 0.0) for i, capacity in enumerate(capacities)
    ]
    result = cluster_circuits(spark.createDataFrame(rows, schema), clusters=6, seed=0)
    assert_rows(
        result, [("1", str(i), cluster_id) for i, cluster_id in enumerate(clusters)]
    )


def test_saturation_forecast_classifies_trend_queue_saturated_and_none(spark, tmp_path):
    def project(
        id_column, project_id, circuit_id, rating, ingestion_date, **extra_fields
    ):
        der_fields = {
            "der_interconnection_location": circuit_id,
            "der_nameplate_rating": rating,
        }
        return {
            id_column: project_id,
            "at": ingestion_date,
            **der_fields,
            **extra_fields,
        }

    def plan(*args, **extra_fields):
        return project(
            "interconnection_queue_request_id", *args, "2026-05-01", **extra_fields
        )

    capacities = {
        "growing": 10.0,
        "queued": 3.0,
        "full": 1.0,
        "idle": 5.0,
        "unknown": NAN,
    }
    data_dir = write_tables(
        tmp_path,
        utility2_circuits=[
            {"master_cdf": c, "feeder_max_hc": mw} for c, mw in capacities.items()
        ],
        utility2_install_der=[
            project("der_id", "before", "growing", 3.0, "2026-01-01"),
            project("der_id", "before", "growing", 3.0, "2026-04-01"),
            project("der_id", "since", "growing", 2.0, "2026-03-01"),
            project("der_id", "unrated", "growing", NAN, "2026-03-01"),
            project("der_id", "large", "full", 1.5, "2026-01-01"),
        ],
        utility2_planned_der=[
            plan("overdue", "queued", 2.0, planned_installation_date="01/01/2026"),
            plan("autumn", "queued", 4.0, planned_installation_date="10/15/2026"),
            plan("undated", "queued", 8.0),
            plan("given up", "idle", 99.0, der_status="Cancelled"),
            plan("done", "idle", 99.0, der_status="Completed"),
        ],
    )
    assert_rows(
        jobs.circuit_saturation_forecast(spark, data_dir).drop("utility_id"),
        [
            ("growing", 10.0, 5.0, 0.5, 0.0, 10, day("2027-03-01"), "TREND"),
            ("queued", 3.0, 3.0, 0.0, 7.0, 5, day("2026-10-01"), "QUEUE"),
            ("full", 1.0, -0.5, 0.0, 0.0, 0, day("2026-05-01"), "SATURATED"),
            ("idle", 5.0, 5.0, 0.0, 0.0, None, None, "NONE"),
        ],
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_trend_outperforms_no_growth_and_average_baselines_in_backtest(
    spark, data_root, scale
):
    scores = jobs.saturation_trend_backtest(spark, str(data_root / scale)).collect()
    assert len(scores) == 2
    assert all(score.rmse_mw < score.no_growth_rmse_mw for score in scores)
    assert all(score.rmse_mw < score.average_rmse_mw for score in scores)
    total_predicted_mw = sum(score.predicted_mw for score in scores)
    assert total_predicted_mw == pytest.approx(
        sum(score.actual_mw for score in scores), rel=0.3
    )
