"""A compact, mergeable summary of key frequencies for detecting heavy hitters.

Implements the Misra-Gries summary with the merge algorithm of Agarwal et al. (2012). Each task builds Spark's
frequent-items sketch, so only sketches are shuffled regardless of key cardinality. Keys that can overload a task but
make up a tiny fraction of the table fall below the error bound of any compact summary; use
`find_frequent_key_candidates` to detect those.
"""

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, struct

# Maximum number of keys in a summary. The summary's error is at most 2 * n_rows / CAPACITY.
CAPACITY = 8192

# This gives Spark's sketch 8 * CAPACITY slots. It overcounts by at most 3.5 * n_rows / slots and omits only keys with
# counts below twice that, so it is accurate to within n_rows / CAPACITY for both reported and omitted keys.
_MAX_TRACKED_KEYS = 6 * CAPACITY

# Per-task sketches are merged in this many groups so that no single task has to read them all.
_MERGE_GROUPS = 64

# Expected sample count for a key exactly at the threshold. A key becomes a candidate at half this count.
# By the Chernoff bound, the probability that a key at the threshold falls short is below exp(-39).
SAMPLED_ROWS_PER_THRESHOLD = 256


@dataclass(frozen=True)
class FrequentKeys:
    """Key frequencies over `n_rows` rows. A true count exceeds its entry in `counts` (0 if absent) by 0 to `error`."""

    n_rows: int
    error: int
    counts: Mapping[int, int]

    @classmethod
    def of(cls, df: DataFrame, key: Column) -> "FrequentKeys":
        """Build a summary in one pass that reads only `key`, a non-null long. The bounds hold for any row order."""
        keys_df = df.select(
            key.alias("key"), (spark_partition_id() % _MERGE_GROUPS).alias("group")
        )
        sketches_df = keys_df.groupBy("group").agg(
            F.count("*").alias("n_rows"),
            expr(f"approx_top_k(key, {2 * CAPACITY}, {_MAX_TRACKED_KEYS}) AS top"),
        )
        with_error_df = sketches_df.withColumn("error", expr(f"n_rows div {CAPACITY}"))
        pruned_df = with_error_df.withColumn(
            "top", expr("filter(top, entry -> entry.count > error)")
        )
        return cls.merged(
            cls(
                n_rows,
                error,
                {key: estimate - error for key, estimate in zip(keys, estimates)},
            )
            for n_rows, error, keys, estimates in pruned_df.select(
                "n_rows", "error", "top.item", "top.count"
            ).collect()
        )

    @classmethod
    def merged(cls, parts: Iterable["FrequentKeys"]) -> "FrequentKeys":
        """Merge partial summaries into one. The same error bound holds after any number of merges."""
        n_rows, error, counts = 0, 0, Counter()
        for part in parts:
            n_rows = n_rows + part.n_rows
            error = error + part.error
            counts.update(part.counts)
        decrement = (
            sorted(counts.values())[-CAPACITY - 1] if len(counts) > CAPACITY else 0
        )
        return cls(
            n_rows,
            error + decrement,
            {
                key: count - decrement
                for key, count in sorted(counts.items())
                if count > decrement
            },
        )

    def may_exceed(self, threshold: float) -> dict[int, int]:
        """Map each key that may exceed `threshold` rows to an upper bound on its count, with no false negatives."""
        if threshold < self.error:
            raise ValueError(
                f"The summary cannot tell which keys exceed {threshold} rows: its error is {self.error}"
            )
        return {
            key: count + self.error
            for key, count in self.counts.items()
            if count + self.error > threshold
        }

    def to_json(self) -> dict:
        """Return the summary as a JSON-serializable dict for storage in a manifest."""
        return {
            "n_rows": self.n_rows,
            "error": self.error,
            "counts": {str(key): n for key, n in self.counts.items()},
        }

    @classmethod
    def from_json(cls, data: Mapping) -> "FrequentKeys":
        """Deserialize a summary from the output of `to_json`."""
        return cls(
            data["n_rows"],
            data["error"],
            {int(key): count for key, count in data["counts"].items()},
        )


def find_frequent_key_candidates(keys: DataFrame, threshold: int) -> DataFrame:
    """Return the distinct rows of `keys` that may occur more than `threshold` times.

    `threshold` must be at least `SAMPLED_ROWS_PER_THRESHOLD`. Only a Bernoulli sample at the rate
    `SAMPLED_ROWS_PER_THRESHOLD / threshold` is shuffled, so accuracy does not depend on table size or row order. A key
    above the threshold is missed with probability about 1e-17, and one at a quarter of it is almost never returned.
    """
    sampled_df = keys.sample(
        fraction=SAMPLED_ROWS_PER_THRESHOLD / threshold, seed=0
    ).select(struct("*").alias("key"))
    return (
        sampled_df.groupBy("key")
        .count()
        .filter(col("count") >= SAMPLED_ROWS_PER_THRESHOLD // 2)
        .select("key.*")
    )
