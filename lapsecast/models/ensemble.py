"""Scoring, node inspection and persistence for a fitted additive tree ensemble."""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from lapsecast.models.trees import Tree
from lapsecast.operators.small import create_local_df
from lapsecast.shipping import ship_library
from lapsecast.storage.files import HadoopFileSystem

TREES_FILE = "trees.json"

_NODE_SCHEMA = """tree_no int, node_id int, feature string, split double, gain double, gradient_sum double,
                  hessian_sum double, leaf_value double"""


def to_feature_vector(features: Sequence[str]) -> Column:
    """Combine the feature columns into a single array of doubles."""
    return expr(f"array({', '.join(f'double(`{name}`)' for name in features)})")


def to_feature_major_array(vectors: pa.Array, n_features: int) -> np.ndarray:
    """Transpose a batch of `to_feature_vector` values to one row per feature.

    Nulls become NaN, which never compares less than a split threshold.
    """
    return np.ascontiguousarray(
        vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_features).T
    )


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble of trees whose leaf values sum to the dropout log-odds, with its ordered input features."""

    features: tuple[str, ...]
    trees: tuple[Tree, ...]

    def score(self, matrix: DataFrame) -> DataFrame:
        """Add an unrounded dropout `probability` column to `matrix`.

        Spark cannot compile thousands of nested conditions, so the trees are traversed in NumPy, batch by batch.
        """
        ship_library(matrix.sparkSession)

        @arrow_udf("double")
        def probability(vectors: pa.Array) -> pa.Array:
            feature_values = to_feature_major_array(vectors, len(self.features))
            log_odds = sum(
                tree.value.take(tree.leaves_of(feature_values)) for tree in self.trees
            )
            return pa.array(1 / (1 + np.exp(-log_odds)))

        return matrix.withColumn(
            "probability", probability(to_feature_vector(self.features))
        )

    def splits_of(self, feature: str) -> list[float]:
        """Return the split thresholds for `feature`. Scores depend only on which thresholds its value is less than."""
        feature_indices = [i for i, name in enumerate(self.features) if name == feature]
        return [
            split
            for tree in self.trees
            for split in tree.split[np.isin(tree.feature, feature_indices)].tolist()
        ]

    @property
    def importances(self) -> dict[str, float]:
        """Each feature's mean gain per split, normalized to sum to 1. Unused features get 0."""
        split_features, gains = (
            np.concatenate([getattr(tree, name) for tree in self.trees])
            for name in ("feature", "gain")
        )
        total_gains, split_counts = (
            np.bincount(split_features + 1, weights, len(self.features) + 1)[1:]
            for weights in (gains, None)
        )
        mean_gains = total_gains / split_counts.clip(1)
        return dict(zip(self.features, (mean_gains / (mean_gains.sum() or 1)).tolist()))

    def _visits(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(self.trees), len(self.trees[0].feature)), np.int64)
        for batch in batches:
            feature_values = to_feature_major_array(batch[0], len(self.features))
            counts += [
                np.bincount(tree.leaves_of(feature_values), minlength=counts.shape[1])
                for tree in self.trees
            ]
        for node in range(counts.shape[1] - 1, 1, -1):
            counts[:, node // 2] += counts[:, node]
        tree_idx, node_ids = np.array(np.nonzero(counts), np.int32)
        yield pa.record_batch(
            {
                "tree_no": tree_idx + 1,
                "node_id": node_ids,
                "n_students": counts[tree_idx, node_ids],
            }
        )

    def _described(self, tree: Tree, node: int) -> dict:
        sums = dict(zip(("gradient_sum", "hessian_sum"), tree.sums[node]))
        if tree.feature[node] < 0:
            return sums | {"leaf_value": tree.value[node]}
        return sums | {
            "feature": self.features[tree.feature[node]],
            "split": tree.split[node],
            "gain": tree.gain[node],
        }

    def nodes(self, matrix: DataFrame) -> DataFrame:
        """Return one row per tree node, with its split or leaf value and the `n_students` in `matrix` that reach it."""
        spark = matrix.sparkSession
        join_keys = ["tree_no", "node_id"]
        ship_library(spark)
        rows = [
            {"tree_no": tree_no, "node_id": node, **self._described(tree, node)}
            for tree_no, tree in enumerate(self.trees, start=1)
            for node in tree.nodes().tolist()
        ]
        vectors = matrix.select(to_feature_vector(self.features).alias("vector"))
        partition_counts = vectors.mapInArrow(
            self._visits, "tree_no int, node_id int, n_students bigint"
        )
        node_counts = partition_counts.groupBy(*join_keys).agg(
            F.sum("n_students").alias("n_students")
        )
        return (
            create_local_df(spark, rows, _NODE_SCHEMA)
            .join(node_counts, join_keys, "left")
            .fillna({"n_students": 0})
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees and the feature list as JSON, which round-trips doubles exactly."""
        fs = HadoopFileSystem(spark, path)
        trees = [
            {name: values.tolist() for name, values in asdict(tree).items()}
            for tree in self.trees
        ]
        fs.write_json(f"{path}/{TREES_FILE}", trees)
        fs.write_json(f"{path}/features.json", self.features)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeEnsemble":
        """Load the model that `save` wrote to `path`."""
        features, trees = (
            HadoopFileSystem(spark, path).read_json(f"{path}/{name}")
            for name in ("features.json", TREES_FILE)
        )
        tree_arrays = [
            {name: np.array(values) for name, values in tree.items()} for tree in trees
        ]
        return cls(tuple(features), tuple(Tree(**tree) for tree in tree_arrays))
