"""Connected components of a graph given as an edge list.

Iterations alternate the two steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). Neither step adds edges, and the number of iterations is logarithmic in the path
length. The small-star step is extended to merge all nodes connected within a partition.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feederlake.operators.joins import salted_join_large
from feederlake.storage.scratch import materialize

MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(
    edges: DataFrame,
    src_col: str,
    dst_col: str,
    links_in_memory: int = MAX_EDGES_IN_MEMORY,
) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest node id in that component.

    Every node with an edge to another node appears once. Each task buffers about
    ``links_in_memory`` edges at a time, regardless of component size.
    """
    parent_edges = edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("parent"),
    )
    while True:
        # Contract before the shuffle so that even a high-degree node gets one edge from each task.
        edges_by_node = _contract_partitions(parent_edges, links_in_memory).repartition(
            "node"
        )
        parent_edges = materialize(
            _contract_partitions(edges_by_node, links_in_memory), "links"
        )
        if _is_star_forest(parent_edges):
            break
        parent_edges = _apply_pointer_jumping(parent_edges)
    roots = parent_edges.select(F.col("parent").alias("node"), "parent").distinct()
    return parent_edges.unionByName(roots).withColumnRenamed("parent", "component")


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge index pairs in a union-find forest where each index points to its set's minimum."""
    while (roots[src] != roots[dst]).any():
        src, dst = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches)
    node_ids = pc.unique(
        pa.chunked_array(table["node"].chunks + table["parent"].chunks)
    ).sort()
    src, dst = (pc.index_in(column, node_ids).to_numpy() for column in table.columns)
    roots = merge_roots(np.arange(len(node_ids)), src, dst)
    child_indices = np.flatnonzero(roots != np.arange(len(node_ids)))
    return pa.record_batch(
        [node_ids.take(child_indices), node_ids.take(roots[child_indices])],
        schema=table.schema,
    )


def _contract_partitions(edges: DataFrame, links_in_memory: int) -> DataFrame:
    """Point each node at the smallest node reachable within its partition."""

    def contract_batches(batches):
        buffer, num_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            num_rows += batch.num_rows
            if num_rows >= links_in_memory:
                # Carry over the last node: its other edges could be split off in every iteration.
                stars = _contract_to_stars(buffer)
                yield stars[:-1]
                buffer, num_rows = [stars[-1:]], 1
        if num_rows:
            yield _contract_to_stars(buffer)

    # Sorting on both columns keeps a node's edges together and makes task retries deterministic.
    return edges.sortWithinPartitions("node", "parent").mapInArrow(
        contract_batches, edges.schema
    )


def _apply_pointer_jumping(edges: DataFrame) -> DataFrame:
    grandparents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    return salted_join_large(
        edges, grandparents, ["parent"], spread_by=["node"]
    ).select("node", F.coalesce("grandparent", "parent").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (name, is_child)"
    )
    degrees = endpoints.groupBy("name").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.filter("is_child AND n > 1").isEmpty()
