"""In-memory and distributed connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, greatest, least, when

from lapsecast.operators.small import is_broadcastable
from lapsecast.session import materialize


def find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each of `size` nodes, given edges from `left` to `right`."""
    roots = np.arange(size)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given (`node`, `other`) edges, map each non-root `node` to its `root`, the smallest node in its component.

    Each iteration links every node to its smallest neighbour, reattaches its other smaller neighbours to that one,
    and applies pointer jumping, so even long chains converge quickly. Each iteration is materialized in the shared
    folder. High-degree nodes are aggregated map-side, and are on the join side that adaptive execution splits for skew.
    """
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "parent"
    )
    edges = input_edges.filter(col("node") != col("other")).select(*endpoints)
    # Each iteration maps edges one to one, so the initial edge count bounds the size of every table below.
    can_broadcast = is_broadcastable(edges)
    converged = False
    parallelism = input_edges.sparkSession.sparkContext.defaultParallelism
    while not converged:
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
        lookup = (
            broadcast(min_parents.coalesce(parallelism))
            if can_broadcast
            else materialize(min_parents)
        )
        grandparents = lookup.select(
            col("node").alias("least"), col("least").alias("above")
        )
        joined = edges.join(lookup, "node").join(grandparents, "least", "left")
        is_extra_parent = col("parent") != col("least")
        edges = materialize(
            joined.select(
                when(is_extra_parent, col("parent"))
                .otherwise(col("node"))
                .alias("node"),
                coalesce("above", "least").alias("parent"),
                (is_extra_parent | col("above").isNotNull()).alias("moved"),
            )
        )
        converged = edges.filter("moved").isEmpty()
    return edges.groupBy("node").agg(F.min("parent").alias("root"))
