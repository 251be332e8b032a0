"""Connected components of a graph."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canlake.operators.joins import salted_join
from canlake.workspace import checkpoint_and_aggregate, materialize

# This many edges use a few dozen megabytes and take about a second to process in one task.
EDGES_PER_TASK = 250_000
STEPS_PER_JOB = 2


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given edges (`a`, `b`), map each `node` to the minimum node of its `component`, omitting that root node's row.

    Nodes can be of any orderable Spark type. The graph is contracted by alternating large-star and small-star
    steps (Kiveris et al., 2014); the number of steps is logarithmic in component size. High-degree nodes are salted.
    Once the edge count fits in a single task, the same steps run without a shuffle.
    """
    fingerprint = F.struct(
        F.count("*").alias("edges"), F.bit_xor(F.xxhash64("node", "component"))
    )
    links, state = checkpoint_and_aggregate(_orient_edges(edges, "a", "b"), fingerprint)
    previous_state = None
    while state["edges"] and state != previous_state:
        if state["edges"] <= edges_per_task:
            links = links.coalesce(1)
            for _ in range(STEPS_PER_JOB):
                links = _small_star(
                    _large_star(links, _with_min_by_window), _with_min_by_window
                )
        else:
            # A checkpoint would preserve Spark's size estimate, whose digit count doubles with every self-join.
            links = _small_star(
                materialize(_large_star(links, _with_min_by_join), "stars"),
                _with_min_by_join,
            )
        previous_state = state
        links, state = checkpoint_and_aggregate(links.distinct(), fingerprint)
    return links


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Map nodes 0 to `num_nodes` - 1 to their component's minimum node in memory, given edges from `src` to `dst`."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _large_star(
    links: DataFrame, with_min_neighbour: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edge = F.struct(
        F.col("component").alias("node"), F.col("node").alias("component")
    )
    neighbours = with_min_neighbour(
        links.select(F.inline(F.array(F.struct("node", "component"), reversed_edge)))
    )
    larger_neighbours = neighbours.filter(F.col("component") > F.col("node"))
    return larger_neighbours.select(
        F.col("component").alias("node"), F.least("node", "least").alias("component")
    )


def _small_star(
    links: DataFrame, with_min_neighbour: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    relinked_node = F.when(
        F.col("component") == F.col("least"), F.col("node")
    ).otherwise(F.col("component"))
    return with_min_neighbour(links).select(
        relinked_node.alias("node"), F.col("least").alias("component")
    )


def _with_min_by_join(links: DataFrame) -> DataFrame:
    return salted_join(
        links, links.groupBy("node").agg(F.min("component").alias("least")), ["node"]
    )


def _with_min_by_window(links: DataFrame) -> DataFrame:
    return links.withColumn(
        "least", F.min("component").over(Window.partitionBy("node"))
    )


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    non_loop_edges = edges.filter(F.col(src_col) != F.col(dst_col))
    return non_loop_edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("component"),
    )
