"""Assign rows to shards with jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no hash ring or lookup table is needed. When shards
are appended, rows move only to the new shards, and only as many move as are needed to keep the shards balanced.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from lapsecast.operators.reshape import temp_column_name
from lapsecast.operators.small import broadcast_if_small
from lapsecast.shipping import ship_library
from lapsecast.storage.files import HadoopFileSystem

# The multiplier of the algorithm's 64-bit linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard ID for each unsigned 64-bit key: its last pseudo-random jump target below `num_shards`."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        keys = keys * _MULTIPLIER + np.uint64(1)
        targets = (shard_ids[active_indices] + 1.0) * (2.0**31 / ((keys >> 33) + 1))
        in_range = targets < num_shards
        active_indices = active_indices[in_range]
        keys = keys[in_range]
        shard_ids[active_indices] = targets[in_range]
    return shard_ids


def _stable_hash(key: str) -> Column:
    """Hash the key as a string so that widening its type does not change shard assignments."""
    return xxhash64(col(key).cast("string"))


def with_shard(
    df: DataFrame, num_shards: int, key: str = "doc_id", name: str = "shard"
) -> DataFrame:
    """Add or replace column `name` with the zero-based shard ID. Equal keys, including nulls, share a shard."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    ship_library(df.sparkSession)

    @arrow_udf("int")
    def assign_shard(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    return df.withColumn(name, assign_shard(_stable_hash(key)))


@dataclass(frozen=True)
class ShardSet:
    """A sharded dataset directory: Parquet files under `rows/shard=N`, a file `manifest`, and `layout.json`.

    A set created by `grow` stores only the appended shards and reads the rest from the directory of its `base`.
    """

    spark: SparkSession
    path: str
    shards: int
    key: str
    schema: StructType
    base: "ShardSet | None" = None

    @classmethod
    def write(
        cls, df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
    ) -> "ShardSet":
        """Write all rows, including duplicates, to a new directory, replacing any `shard` or `slot` column.

        Rows are sorted by key hash within each shard, so a sequential read gives a reproducible pseudo-random order.
        Rows with the same key are adjacent, in unspecified order. Each shard is range-partitioned into files
        according to its size, so no task has to hold a whole shard or all rows of a hot key. Empty shards have no files.
        """
        return cls._write(df, path, num_shards, key, None)

    @classmethod
    def _write(
        cls,
        df: DataFrame,
        path: str,
        num_shards: int,
        key: str,
        base: "ShardSet | None",
    ) -> "ShardSet":
        spark = df.sparkSession
        salt_col = temp_column_name("origin")
        sharded_df = with_shard(df.drop("shard", "slot"), num_shards, key)
        sort_keys = ["shard", _stable_hash(key), key]
        partitioned_df = (
            sharded_df.withColumn(salt_col, spark_partition_id())
            .repartitionByRange(*sort_keys, salt_col)
            .drop(salt_col)
        )
        partitioned_df.sortWithinPartitions(*sort_keys).write.partitionBy(
            "shard"
        ).parquet(f"{path}/rows")

        shard_set = cls(spark, path, num_shards, key, sharded_df.schema, base)
        shard_set._describe_files().write.parquet(f"{path}/manifest")
        layout = {
            "shards": num_shards,
            "key": key,
            "schema": sharded_df.schema.jsonValue(),
            "base": base and base.path,
        }
        HadoopFileSystem(spark, path).write_json(f"{path}/layout.json", layout)
        return shard_set

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "ShardSet":
        """Open a shard set whose write has completed."""
        layout = HadoopFileSystem(spark, path).read_json(f"{path}/layout.json")
        base = cls.open(spark, layout["base"]) if layout.get("base") else None
        return cls(
            spark,
            path,
            layout["shards"],
            layout["key"],
            StructType.fromJson(layout["schema"]),
            base,
        )

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/rows")

    def _describe_files(self) -> DataFrame:
        """Build the manifest from the committed files, so that task retries cannot leave gaps in slot numbers."""
        stored_df = self._stored()
        sort_key = struct(_stable_hash(self.key), self.key)
        file_stats_df = stored_df.groupBy(
            "shard", stored_df.metadataColumn("_metadata")["file_name"].alias("file")
        ).agg(
            count("*").alias("rows"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
        )
        cumulative_rows = F.sum("rows").over(
            Window.partitionBy("shard").orderBy("first", "last", "file")
        )
        return file_stats_df.select(
            "shard", "file", "rows", (cumulative_rows - col("rows")).alias("first_slot")
        )

    def manifest(self) -> DataFrame:
        """Return the row count (`rows`) and `first_slot` for each `shard` and `file` in this directory."""
        return self.spark.read.parquet(f"{self.path}/manifest")

    def _slotted(self) -> DataFrame:
        stored_df = self._stored()
        position_col = temp_column_name("position")
        entry_col = temp_column_name("entry")
        metadata = stored_df.metadataColumn("_metadata")
        indexed_df = stored_df.withColumn(
            position_col, struct(metadata["file_name"], metadata["row_index"])
        )
        indexed_df = indexed_df.withColumn(
            position_col, col(position_col).cast("struct<file string, row long>")
        )
        manifest_df = broadcast_if_small(
            self.manifest().select(struct("*").alias(entry_col))
        )
        position = col(position_col)
        entry = col(entry_col)
        joined_df = indexed_df.join(
            manifest_df,
            (col("shard") == entry["shard"]) & (position["file"] == entry["file"]),
        )
        return joined_df.withColumn("slot", entry["first_slot"] + position["row"]).drop(
            position_col, entry_col
        )

    def _current(self, read_rows: Callable[["ShardSet"], DataFrame]) -> DataFrame:
        """Union the rows in this directory with the base rows that were not reassigned to the appended shards."""
        if self.base is None:
            return read_rows(self)
        new_shard_col = temp_column_name("home")
        base_df = with_shard(
            self.base._current(read_rows), self.shards, self.key, new_shard_col
        )
        return (
            base_df.filter(col(new_shard_col) < self.base.shards)
            .drop(new_shard_col)
            .union(read_rows(self))
        )

    def read(self) -> DataFrame:
        """Return all rows with their `shard` and `slot` (zero-based index in the shard). Only `grow` leaves gaps."""
        return self._current(ShardSet._slotted)

    def moving_rows(self, num_shards: int, name: str = "grown_shard") -> DataFrame:
        """Return the rows that growing to `num_shards` would reassign, with the new shard ID in column `name`."""
        if num_shards < self.shards:
            raise ValueError("Shards can only be appended")
        return with_shard(
            self._current(ShardSet._stored), num_shards, self.key, name
        ).filter(col(name) >= self.shards)

    def grow(self, path: str, num_shards: int) -> "ShardSet":
        """Grow to `num_shards` shards, shuffling and writing only the reassigned rows to a new directory.

        All other rows keep their file, shard and slot, so reader offsets stay valid, and this set is not modified.
        Vacated slots stay empty until the new set is compacted by passing its rows to `write`.
        """
        new_shard_col = temp_column_name("home")
        return self._write(
            self.moving_rows(num_shards, new_shard_col).drop(new_shard_col),
            path,
            num_shards,
            self.key,
            self,
        )
