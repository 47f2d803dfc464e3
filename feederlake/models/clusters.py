"""Cluster circuits into a few types, so that planners can study a representative of each."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlake.functions.numbers import is_finite
from feederlake.plans.grid import open_grid
from feederlake.reports.capacity import add_project_totals
from feederlake.schemas import CAPACITY, CIRCUIT_KEY
from feederlake.storage.scratch import materialize

FEATURE_COLUMNS = ["voltage_kv", CAPACITY, "shape_length", "installed_der_count"]

MAX_ITERATIONS = 50
# Convergence threshold for centroid movement, in standard deviations. It is small because a single
# extreme outlier inflates the standard deviation and compresses all other scaled values.
TOLERANCE = 0.001


def cluster_circuits(circuits: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Run k-means on the log-transformed, standardized :data:`FEATURE_COLUMNS`.

    Circuits with a null, non-finite or negative feature are excluded. Clusters are numbered by
    ascending hosting capacity, so that the labels stay comparable from month to month.
    """
    for name in FEATURE_COLUMNS:
        circuits = circuits.filter(is_finite(name) & (F.col(name) >= 0))
    log_features = circuits.select(
        *CIRCUIT_KEY, *(F.log1p(name).alias(name) for name in FEATURE_COLUMNS)
    )
    log_features = materialize(log_features, "circuit-features")

    feature_stats = log_features.agg(
        *(
            F.struct(F.avg(c), F.stddev_pop(c), F.min(c) < F.max(c)).alias(c)
            for c in FEATURE_COLUMNS
        )
    ).first()
    scaled = {
        name: (F.col(name) - mean) / stddev
        for name, (mean, stddev, has_variance) in feature_stats.asDict().items()
        if has_variance and stddev
    }
    if not scaled:
        return log_features.select(*CIRCUIT_KEY, F.lit(0).alias("cluster_no"))

    features_df = log_features.withColumn(
        "features", array_to_vector(F.array(*scaled.values()))
    )
    model = KMeans(k=clusters, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE).fit(
        features_df
    )
    sort_axis = list(scaled).index(CAPACITY) if CAPACITY in scaled else 0
    centroids = model.clusterCenters()
    sorted_clusters = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][sort_axis]
    )
    cluster_no = F.array_position(F.lit(sorted_clusters), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *CIRCUIT_KEY, cluster_no.cast("int").alias("cluster_no")
    )


def circuit_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster circuits by voltage, capacity, length and number of installed projects."""
    grid = open_grid(spark, data_dir)
    circuits = add_project_totals(
        grid.circuits(), grid.installed(), installed_der_count=F.count("*")
    )
    return cluster_circuits(circuits, clusters, seed)
