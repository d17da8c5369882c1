"""Detection of hot keys, which have too many rows for one task, and skew-resistant joins."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from lapsecast.operators.frequent import (
    SAMPLED_ROWS_PER_THRESHOLD,
    FrequentKeys,
    find_frequent_key_candidates,
)
from lapsecast.operators.reshape import temp_column_name
from lapsecast.operators.small import broadcast_if_small, create_local_df
from lapsecast.session import materialize

HOT_KEY_ROWS_SETTING = "spark.lapsecast.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Above this limit, hot keys are materialized and shuffle-joined, and adaptive execution splits the skewed partitions.
MAX_BROADCAST_KEYS = 100_000

_MIN_SCAN_SPLIT_BYTES = 4 * 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and does not trigger a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _is_auto_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work; larger scans have enough splits."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key)
        if estimate_size_bytes(df) < num_cores * _MIN_SCAN_SPLIT_BYTES
        else df
    )


class KeySkewStats(StrEnum):
    """A table's key skew level. When it is known in advance, hot-key detection can be skipped."""

    UNKNOWN = "unknown"
    ORDINARY = "ordinary"
    HOT = "hot"
    CROWDED = "crowded"


@dataclass(frozen=True)
class HotKeys:
    """The values of `keys`, including null, that have too many rows; `crowded` if any single sub-partition does too.

    `table` holds the key columns followed by a non-null flag, all under unique temporary names.
    """

    keys: Sequence[str]
    table: DataFrame
    crowded: bool

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        join_conditions = [
            col(key).eqNullSafe(col(name))
            for key, name in zip(self.keys, self.table.columns)
        ]
        return df.join(self.table, join_conditions, how)

    def union(self, other: "HotKeys") -> "HotKeys":
        """Combine the hot keys of two tables with the same key columns. The result is only valid for `split`."""
        return HotKeys(
            self.keys, self.table.union(other.table), self.crowded or other.crowded
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into (non-hot rows, hot rows)."""
        return self._joined(df, "left_anti"), self._joined(df, "left_semi")

    def with_column(self, df: DataFrame, name: str, hot_value: Column) -> DataFrame:
        """Add a column that is `hot_value` for hot keys and 0 otherwise."""
        value = when(col(self.table.columns[-1]).isNotNull(), hot_value).otherwise(0)
        return (
            self._joined(df, "left").withColumn(name, value).drop(*self.table.columns)
        )


def _key_as_long(df: DataFrame, keys: Sequence[str]) -> Column:
    """Encode the key as a long: the key itself for a single bigint column, otherwise a hash."""
    is_long = len(keys) == 1 and dict(df.dtypes).get(keys[0]) == "bigint"
    return coalesce(keys[0], lit(-(2**63))) if is_long else xxhash64(*keys)


def sketch_keys(df: DataFrame, keys: Sequence[str]) -> FrequentKeys:
    """Build the frequent-keys sketch used by `find_hot_keys`. A single bigint key is stored unhashed."""
    return FrequentKeys.of(df, _key_as_long(df, keys))


def _filter_hot_key_candidates(
    df: DataFrame, keys: Sequence[str], sketch: FrequentKeys, row_threshold: int
) -> DataFrame | None:
    """Return the rows whose keys may be hot, or None if none can be. Rescans the keys if the sketch is too coarse."""
    encoded_key = _key_as_long(df, keys)
    candidate_col = temp_column_name("suspect")
    if sketch.error <= row_threshold:
        candidates = [
            {candidate_col: value} for value in sketch.may_exceed(row_threshold)
        ]
        candidate_keys_df = (
            broadcast(
                create_local_df(df.sparkSession, candidates, f"{candidate_col} bigint")
            )
            if candidates
            else None
        )
    elif row_threshold >= SAMPLED_ROWS_PER_THRESHOLD:
        frequent_keys_df = materialize(
            find_frequent_key_candidates(
                df.select(encoded_key.alias(candidate_col)), row_threshold
            )
        )
        candidate_keys_df = (
            None if frequent_keys_df.isEmpty() else broadcast_if_small(frequent_keys_df)
        )
    else:
        return df
    return (
        None
        if candidate_keys_df is None
        else df.join(candidate_keys_df, encoded_key == col(candidate_col), "left_semi")
    )


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    subpartition: Column | None = None,
    sketch: FrequentKeys | None = None,
) -> HotKeys | None:
    """The keys with more rows than `spark.lapsecast.hotKeyRows`, if there are any.

    A `sketch_keys` pass, which a stored `sketch` spares, rules most keys out and usually all. Only the others are
    counted, also by the expression by which the caller would `part` them. The answer only steers how work is split,
    never what it returns.
    """
    row_threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    candidates_df = _filter_hot_key_candidates(
        df, keys, sketch or sketch_keys(df, keys), row_threshold
    )
    if candidates_df is None:
        return None
    key_aliases = [temp_column_name(f"hot_{key}") for key in keys]
    crowded_col = temp_column_name("crowded")
    aliased_keys = [col(key).alias(name) for key, name in zip(keys, key_aliases)]
    hot_keys_df = (
        candidates_df.groupBy(
            *aliased_keys, *([] if subpartition is None else [subpartition])
        )
        .count()
        .groupBy(*key_aliases)
        .agg(
            F.sum("count").alias("total"),
            (F.max("count") > row_threshold).alias(crowded_col),
        )
        .filter(col("total") > row_threshold)
        .drop("total")
    )
    collected_keys = [
        row.asDict() for row in hot_keys_df.limit(MAX_BROADCAST_KEYS + 1).collect()
    ]
    if not collected_keys:
        return None
    if len(collected_keys) > MAX_BROADCAST_KEYS:
        materialized_df = materialize(hot_keys_df)
        return HotKeys(
            keys, materialized_df, not materialized_df.filter(crowded_col).isEmpty()
        )
    broadcast_df = broadcast(
        create_local_df(df.sparkSession, collected_keys, hot_keys_df.schema)
    )
    return HotKeys(keys, broadcast_df, any(row[crowded_col] for row in collected_keys))


def split_by_hot_keys(
    df: DataFrame, keys: Sequence[str], subpartition: Column | None = None
) -> tuple[DataFrame, DataFrame | None, HotKeys | None]:
    """Return (non-hot rows, hot rows, hot keys); the last two are None if `find_hot_keys` finds nothing.

    The candidate rows are materialized, so later uses of the hot rows don't rescan the input.
    """
    row_threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    sketch = sketch_keys(df, keys)
    candidates_df = _filter_hot_key_candidates(df, keys, sketch, row_threshold)
    search_df = df if candidates_df is None else materialize(candidates_df)
    hot_keys = find_hot_keys(search_df, keys, subpartition, sketch)
    return (
        (hot_keys.split(df)[0], hot_keys.split(search_df)[1], hot_keys)
        if hot_keys
        else (df, None, None)
    )


def lookup_join(
    facts_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `facts_df`, whose join keys may be skewed, to a `lookup_df` with one or a few rows per key.

    A lookup table under the auto-broadcast threshold is left to the planner. Otherwise, hot-key fact rows are salted
    by source partition ID, which also spreads exact duplicates, and the lookup rows for those keys are replicated
    for every salt. Adaptive execution cannot handle this skew when the lookup table is itself an aggregate.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the table's repeated rows")
    hot_keys = None if _is_auto_broadcast(lookup_df) else find_hot_keys(facts_df, on)
    if hot_keys is None:
        return facts_df.join(lookup_df, list(on), how)
    salt_col = temp_column_name("salt")
    num_salts = lit(int(facts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    salted_df = hot_keys.with_column(
        facts_df, salt_col, pmod(spark_partition_id(), num_salts)
    )
    replicated_df = hot_keys.with_column(lookup_df, salt_col, num_salts - 1).withColumn(
        salt_col, explode(sequence(lit(0), salt_col))
    )
    return salted_df.join(replicated_df, [*on, salt_col], how).drop(salt_col)
