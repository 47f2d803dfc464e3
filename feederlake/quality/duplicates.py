"""Detect duplicate site registrations, which inflate installed capacity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlake.functions.numbers import is_positive
from feederlake.functions.text import has_text
from feederlake.operators.components import connected_components
from feederlake.operators.joins import salted_join_large, with_group_aggregates
from feederlake.operators.similarity import find_similar_pairs
from feederlake.plans.grid import open_grid
from feederlake.storage.scratch import materialize

MAX_ADDRESS_EDITS = 2
# Shorter addresses are too ambiguous to identify a site.
MIN_ADDRESS_LENGTH = 10

_BLOCKING_KEY = ["circuit_id", "nameplate_rating_mw"]
_EXACT_MATCH_KEY = [*_BLOCKING_KEY, "address_key"]


def cluster_sites(
    installed: DataFrame, max_edits: int = MAX_ADDRESS_EDITS
) -> DataFrame:
    """Cluster one utility's projects by exact circuit and rating and fuzzy address match.

    Matching is transitive. Returns the members of every cluster of two or more projects, with the
    cluster's ID (its minimum project ID) and size.
    """
    address_key = F.lower(F.regexp_replace("service_address", "[^A-Za-z0-9]+", ""))
    sites = (
        installed.filter(has_text("circuit_id") & is_positive("nameplate_rating_mw"))
        .withColumns({"circuit_id": F.trim("circuit_id"), "address_key": address_key})
        .filter(F.length("address_key") >= MIN_ADDRESS_LENGTH)
    )
    sites = materialize(sites.select("project_id", *_EXACT_MATCH_KEY), "sites")

    # Collapse exact duplicates to their minimum ID first to avoid comparing them pairwise.
    distinct_sites = sites.groupBy(*_EXACT_MATCH_KEY).agg(
        F.min("project_id").alias("node"), F.count("*").alias("copies")
    )
    distinct_sites = materialize(distinct_sites, "spellings")
    # Pairs are reduced to a spanning forest within the task that generates them.
    pairs = find_similar_pairs(
        distinct_sites, _BLOCKING_KEY, "node", "address_key", max_edits, distinct=False
    )
    clustered = (
        distinct_sites.join(
            connected_components(pairs, "left_id", "right_id"), "node", "left"
        )
        .filter("component IS NOT NULL OR copies > 1")
        .withColumn("cluster_id", F.coalesce("component", "node"))
    )
    cluster_size = F.sum("copies").alias("cluster_size")
    with_sizes = with_group_aggregates(
        materialize(clustered, "clusters"), ["cluster_id"], ["node"], [cluster_size]
    )
    members = salted_join_large(
        sites, with_sizes, _EXACT_MATCH_KEY, ["project_id"]
    ).dropna(subset="node")
    return members.select("project_id", "cluster_id", "cluster_size")


def duplicate_installation_clusters(
    spark: SparkSession, data_dir: str, utility_id: str = "2"
) -> DataFrame:
    """Find sites that a utility registered under multiple IDs with near-duplicate addresses."""
    installed = open_grid(spark, data_dir).installed()
    return cluster_sites(installed.filter(F.col("utility_id") == utility_id))
