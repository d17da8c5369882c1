"""Shared classifier utilities: bounded sampling of labelled documents, an optimiser, and model serialization."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from lapsecast.llm.arrays import HashSet
from lapsecast.llm.tasks import sanitized_text
from lapsecast.operators.small import create_local_df
from lapsecast.session import materialize
from lapsecast.storage.files import HadoopFileSystem


@dataclass(frozen=True)
class TextModel:
    """A fitted classifier, consisting of a hashed vocabulary (`terms`) and weights (`parameters`)."""

    terms: HashSet
    parameters: dict[str, np.ndarray]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file on any file system that Spark can access."""
        weights = {name: values.tolist() for name, values in self.parameters.items()}
        HadoopFileSystem(spark, path).write_json(
            path, {"terms": self.terms.hashes.tolist(), "parameters": weights}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        payload = HadoopFileSystem(spark, path).read_json(path)
        weights = {
            name: np.array(values) for name, values in payload["parameters"].items()
        }
        return cls(HashSet(np.array(payload["terms"], np.uint64)), weights)


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text bytes of a training sample, split evenly between the two labels."""

    documents: int
    text_bytes: int


def build_labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> DataFrame:
    """Materialize a sample of distinct, full texts: `doc_id`, `text`, `label`, and a `weight` that restores the prior.

    Sampling is stratified by label and ordered by a hash of the id, so it does not depend on partitioning and a rare
    label retains a larger share of its examples. Null ids and labels other than 0 and 1 are ignored. An id with both
    labels is treated as 1, and an id with several texts uses the lexicographically smallest. A text that exceeds the
    byte limit is excluded from the sample but is still scored in full.
    """
    int_label = col(label_col).cast("int")
    doc_labels = (
        labels.filter(int_label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(int_label).alias("label"))
    )
    labelled_ids = materialize(
        docs.select("doc_id").join(doc_labels, "doc_id").distinct()
    )
    label_counts = dict(labelled_ids.groupBy("label").count().collect())

    id_hash = xxhash64("doc_id").alias("draw")
    strata = [
        labelled_ids.filter(col("label") == label)
        .orderBy(id_hash)
        .limit(limits.documents // 2)
        for label in (0, 1)
    ]
    texts = docs.select("doc_id", sanitized_text().alias("text")).join(
        broadcast(strata[0].union(strata[1])), "doc_id"
    )
    sampled_docs = materialize(
        texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )

    doc_stats = sampled_docs.select(
        id_hash, "doc_id", "label", octet_length("text"), xxhash64("text")
    ).collect()
    selected_ids = ({}, {})
    remaining_bytes = [limits.text_bytes // 2] * 2
    for _, doc_id, label, size, text_hash in sorted(doc_stats):
        if size <= remaining_bytes[label] and text_hash not in selected_ids[label]:
            selected_ids[label][text_hash] = doc_id
            remaining_bytes[label] -= size

    class_weights = {
        label: label_counts[label] / len(ids)
        for label, ids in enumerate(selected_ids)
        if ids
    }
    weight_rows = [
        {"doc_id": doc_id, "weight": class_weights[label] / min(class_weights.values())}
        for label, ids in enumerate(selected_ids)
        for doc_id in ids.values()
    ]
    weights = create_local_df(
        docs.sparkSession,
        weight_rows,
        sampled_docs.select("doc_id", lit(1.0).alias("weight")).schema,
    )
    return sampled_docs.join(broadcast(weights), "doc_id")


def collect_sample(sample: DataFrame) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Collect a sample's texts, labels and weights to the driver in a deterministic shuffled order."""
    table = sample.toArrow()
    order = np.random.default_rng(0).permutation(np.argsort(table["doc_id"].to_numpy()))
    texts, labels, weights = (
        table[name].take(order).combine_chunks() for name in ("text", "label", "weight")
    )
    return texts, labels.to_numpy(), weights.to_numpy()


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the arrays in `parameters` in place."""

    def __init__(
        self,
        parameters: dict[str, np.ndarray],
        momentum: float = 0.9,
        memory: float = 0.99,
    ):
        self._parameters = parameters
        self._momentum = momentum
        self._memory = memory
        self._steps = 0
        self._means = {name: np.zeros_like(value) for name, value in parameters.items()}
        self._squares = {
            name: np.zeros_like(value) for name, value in parameters.items()
        }

    def step(self, gradients: dict[str, np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - self._memory**self._steps) ** 0.5 / (
            1 - self._momentum**self._steps
        )
        for name, gradient in gradients.items():
            self._means[name] += (1 - self._momentum) * (gradient - self._means[name])
            self._squares[name] += (1 - self._memory) * (
                gradient**2 - self._squares[name]
            )
            self._parameters[name] -= (
                learning_rate
                * self._means[name]
                / (np.sqrt(self._squares[name]) + 1e-8)
            )
