"""Decision stump ensembles that are stored inline in the model registry and summed on the log-odds scale."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lapsecast.features.catalogue import FEATURES
from lapsecast.functions.compiling import isolate_codegen
from lapsecast.functions.numbers import sigmoid


class Stump(NamedTuple):
    """A single-split tree that contributes `below` when the feature is less than `split`, and `above` otherwise."""

    feature: str
    split: float
    below: float
    above: float


def _pairwise_sum_sql(terms: list[str]) -> str:
    """Build a SQL sum of `terms`, added pairwise to keep the expression tree shallow."""
    mid = len(terms) // 2
    return (
        f"({_pairwise_sum_sql(terms[:mid])} + {_pairwise_sum_sql(terms[mid:])})"
        if mid
        else terms[0]
    )


@dataclass(frozen=True)
class StumpModel:
    """A stump ensemble that is evaluated as a single column expression."""

    intercept: float
    stumps: tuple[Stump, ...]
    importances: Mapping[str, float]

    @classmethod
    def from_version(cls, version: Mapping) -> "StumpModel":
        """Build a model from a registry row.

        Stumps with a null field or an unknown feature are skipped. If a feature has duplicate importances, the first
        is used.
        """
        stumps = [
            Stump(**entry)
            for entry in version["stumps"]
            if entry and None not in entry.values()
        ]
        importance_entries = [
            entry for entry in reversed(version["importances"]) if entry
        ]
        importances = {
            entry["feature"]: entry["importance"] or 0.0 for entry in importance_entries
        }
        return cls(
            version["intercept"],
            tuple(stump for stump in stumps if stump.feature in FEATURES),
            importances,
        )

    def splits_of(self, feature: str) -> list[float]:
        """Return the split thresholds for `feature`, which affects the score only through these comparisons."""
        return [stump.split for stump in self.stumps if stump.feature == feature]

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add the unrounded dropout `probability` to each row of the feature matrix."""
        terms = [
            f"IF({feature} < {split!r}D, {below!r}D, {above!r}D)"
            for feature, split, below, above in self.stumps
        ]
        log_odds = expr(_pairwise_sum_sql([f"{self.intercept!r}D", *terms]))
        return features_df.withColumn("probability", isolate_codegen(sigmoid(log_odds)))
