"""Distributed connected components for graphs too large for a single machine.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is an aggregation and a join,
so high-degree nodes are partially aggregated before the shuffle and their skewed partitions are split in the join.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, posexplode, when

from showledger.llm.corpus import checkpointed


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a `node` to a smaller `root`.

    The smallest node itself has no output row. The number of iterations is logarithmic in the component size.
    """
    edges_df = checkpointed(edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = checkpointed(_link_to_min_neighbour(_shortcut_roots(edges_df)))
    return edges_df


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges in place to the task-local union-find `roots`, which maps each node index to its component's smallest."""
    while len(left):
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return checkpointed(edges_df.groupBy("node").agg(F.min("root").alias("smallest")))


def _shortcut_roots(edges_df: DataFrame) -> DataFrame:
    next_hop_df = _find_min_neighbours(edges_df).withColumnRenamed("node", "root")
    return edges_df.join(next_hop_df, "root", "left").select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _link_to_min_neighbour(edges_df: DataFrame) -> DataFrame:
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    joined_df = edges_df.join(_find_min_neighbours(edges_df), "node")
    return joined_df.select(
        source_node.alias("node"), col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a root appears in exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("root", "node")).alias("has_root", "end")
    )
    return (
        endpoints_df.groupBy("end")
        .agg(expr("max(has_root) = 1 and count(*) > 1").alias("open"))
        .filter("open")
        .isEmpty()
    )
