"""Vectorized scoring for a saved Spark ML random forest, evaluating one tree at a time over a batch of rows.

Spark ML runs each row through all the trees, which far exceed the CPU cache, so it is memory-bound. A single tree fits
in cache. Votes are summed in the same order as in Spark ML, so the probabilities are bit-for-bit identical.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from lapsecast.shipping import ship_library


@dataclass(frozen=True)
class ForestNodes:
    """The nodes of all trees as flat arrays. Each tree starts at its offset in `roots` and has up to `depth` splits per path.

    Each node has a split `feature`, a `threshold` at or below which a value goes left, its left and right `children`,
    and the per-class `votes` it contributes as a leaf. Both child pointers of a leaf refer to the leaf itself.
    """

    roots: np.ndarray
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    votes: np.ndarray

    @classmethod
    def read(cls, spark: SparkSession, path: str, depth: int) -> "ForestNodes | None":
        """Read a saved binary classification forest from `path`, or return None if it has categorical splits."""
        nodes_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
        table = nodes_df.selectExpr(
            "treeID",
            "id",
            "IF(leftChild < 0, id, leftChild) AS left",
            "IF(rightChild < 0, id, rightChild) AS right",
            "greatest(split.featureIndex, 0) AS feature",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
            "split.numCategories >= 0 AS on_categories",
            "impurityStats[0] AS active",
            "impurityStats[1] AS dropouts",
        ).toArrow()
        sorted_table = table.sort_by([("treeID", "ascending"), ("id", "ascending")])
        nodes = {
            name: sorted_table[name].to_numpy() for name in sorted_table.column_names
        }
        if nodes["on_categories"].any():
            return None
        roots = np.flatnonzero(nodes["id"] == 0)
        children = (
            np.column_stack([nodes["left"], nodes["right"]])
            + roots[nodes["treeID"], None]
        )
        weights = np.column_stack([nodes["active"], nodes["dropouts"]])
        totals = weights.sum(axis=1, keepdims=True)
        votes = np.divide(
            weights, totals, out=np.zeros_like(weights), where=totals != 0
        )
        return cls(roots, depth, nodes["feature"], nodes["threshold"], children, votes)

    def _probabilities(self, vectors: pa.Array) -> pa.Array:
        values = vectors.values.to_numpy(zero_copy_only=False)
        row_offsets = vectors.offsets.to_numpy()[:-1]
        votes = np.zeros((len(vectors), 2))
        for root in self.roots:
            node_idx = np.full(len(vectors), root)
            for _ in range(self.depth):
                goes_left = values.take(
                    row_offsets + self.feature.take(node_idx)
                ) <= self.threshold.take(node_idx)
                node_idx = self.children.take(2 * node_idx + ~goes_left)
            votes += self.votes.take(node_idx, axis=0)
        return pa.array(votes[:, 1] / votes.sum(axis=1))

    def probability(self, spark: SparkSession, features_col: str) -> Column:
        """Return the dropout probability computed from the Spark ML vector column `features_col`."""
        ship_library(spark)

        @arrow_udf("double")
        def probability(vectors: pa.Array) -> pa.Array:
            return self._probabilities(vectors)

        return probability(vector_to_array(features_col))
