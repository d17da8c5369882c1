"""Parquet tables written in atomic batches, supporting a single writer and any number of readers.

Each batch is a snapshot named by its id, so partially written batches are invisible to readers and replayed
batches are skipped. This gives restarted jobs and streams exactly-once writes.
"""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    expr,
    lit,
    pmod,
    raise_error,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from lapsecast.operators.ordering import latest_per_key
from lapsecast.operators.skew import lookup_join
from lapsecast.operators.small import create_local_df
from lapsecast.session import parallel_map, new_scratch_path, scratch_scope
from lapsecast.storage.snapshots import SnapshotDraft, Snapshot, SnapshotStore

# Read on the first write to a bucketed table; the bucket count is fixed after that.
BUCKETS_SETTING = "spark.lapsecast.tableBuckets"
DEFAULT_BUCKETS = 32

# In a clustered table, a point lookup opens one row group and decodes one of its pages.
ROW_GROUP_ROWS_SETTING = "spark.lapsecast.rowGroupRows"
DEFAULT_ROW_GROUP_ROWS = 32_768
_PAGES_PER_ROW_GROUP = 32


class ClusteringSpec(NamedTuple):
    """A layout that sorts rows by `order` across files and uses small row groups for min/max data skipping.

    Where ranges overlap, such as between batches, a Bloom filter on the `sought` column prunes row groups that do not
    contain the lookup value. The last column in `order` must have no heavily repeated values.
    """

    order: Sequence[str]
    sought: str

    def parquet_options(self, spark: SparkSession) -> dict[str, object]:
        """Return the Parquet writer options for this layout."""
        rows_per_group = int(
            spark.conf.get(ROW_GROUP_ROWS_SETTING, str(DEFAULT_ROW_GROUP_ROWS))
        )
        return {
            "parquet.block.row.count.limit": rows_per_group,
            "parquet.page.row.count.limit": max(
                rows_per_group // _PAGES_PER_ROW_GROUP, 1
            ),
            f"parquet.bloom.filter.enabled#{self.sought}": True,
            "parquet.bloom.filter.adaptive.enabled": True,
            "parquet.bloom.filter.max.bytes": max(2 * rows_per_group, 1024),
        }


def write_with_metrics(
    df: DataFrame,
    path: str,
    metrics: Mapping[str, Column],
    partition_by: str | None = None,
    clustering: ClusteringSpec | None = None,
) -> dict[str, object]:
    """Write `df` as Parquet and return aggregate metrics, observed during the write to avoid a second scan.

    With `clustering`, range partitioning samples the input, so `df` should be cheap to read twice.
    """
    observation, options = Observation(), {}
    sort_cols = [
        *filter(None, [partition_by]),
        *(clustering.order if clustering else ()),
    ]
    if clustering:
        df = df.repartitionByRange(*sort_cols)
    elif partition_by:
        # Rebalancing writes few files per partition value while splitting skewed values across tasks.
        df = df.hint("rebalance", partition_by)
    if metrics:
        df = df.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    if clustering:
        df, options = df.sortWithinPartitions(*sort_cols), clustering.parquet_options(
            df.sparkSession
        )
    df.write.options(**options).parquet(path, partitionBy=partition_by)
    return observation.get if metrics else {}


class AppendOnlyTable:
    """A table whose rows are immutable once written."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        partition_by: str | None = None,
        clustering: ClusteringSpec | None = None,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self.clustering = clustering
        self.batches = SnapshotStore(spark, root, "batch")

    def append(
        self,
        df: DataFrame,
        batch_id: str | None = None,
        metrics: Mapping[str, Column] | None = None,
        notes: Mapping[str, object] | None = None,
    ) -> Snapshot:
        """Append `df` as one batch unless `batch_id` is already committed; `metrics` and `notes` go in its manifest."""
        if existing_batch := self.find(batch_id):
            return existing_batch
        draft = self.draft(df, batch_id or uuid.uuid4().hex, metrics or {})
        draft.manifest |= notes or {}
        return self.batches.commit(draft)

    def find(self, batch_id: str | None) -> Snapshot | None:
        """Return the committed batch with this id, if any."""
        return self.batches.find(batch_id) if batch_id else None

    def draft(
        self, df: DataFrame, batch_id: str, metrics: Mapping[str, Column]
    ) -> SnapshotDraft:
        """Write a batch that stays invisible to readers until it is committed."""
        draft = self.batches.begin(batch_id)
        draft.manifest = self._write(
            df.select(*self.schema.names).to(self.schema), draft.path, metrics
        )
        return draft

    def _write(
        self, df: DataFrame, path: str, metrics: Mapping[str, Column]
    ) -> dict[str, object]:
        return write_with_metrics(df, path, metrics, self.partition_by, self.clustering)

    def read(
        self, batches: Sequence[Snapshot] | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the given batches, defaulting to all currently committed ones. Later appends are not visible.

        The `where` predicate may also reference the `batch` partition column.
        """
        paths = [
            batch.path for batch in (self.batches.all() if batches is None else batches)
        ]
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        path_cols = [
            StructField("batch", StringType()),
            StructField("attempt", StringType()),
        ]
        reader = self.spark.read.schema(
            StructType(self.schema.fields + path_cols)
        ).option("basePath", self.batches.root)
        return (
            reader.parquet(*paths)
            .filter(lit(True) if where is None else where)
            .select(*self.schema.names)
        )


def _to_manifest_value(value: int | date) -> int | str:
    """Serialize a number, date or timestamp for a manifest, preserving sort order."""
    return value.isoformat() if isinstance(value, date) else value


class Journal(AppendOnlyTable):
    """An append-only table with sequentially numbered batches, so readers can skip old ones.

    Each manifest stores a high-water mark under `high_water` for each of the `marks`: its maximum over all batches
    so far.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        partition_by: str | None = None,
        marks: Mapping[str, Column] | None = None,
        clustering: ClusteringSpec | None = None,
    ):
        super().__init__(spark, root, schema, partition_by, clustering)
        self._marks = marks or {}

    @staticmethod
    def id_of(batch: Snapshot) -> str:
        """Return the id a batch was appended with, without its sequence number prefix."""
        return batch.name.partition("-")[2]

    def find(self, batch_id: str | None) -> Snapshot | None:
        return super().find(batch_id and f"{'?' * 10}-{batch_id}")

    def state(self) -> dict:
        """Return the latest manifest, or the initial state if there are no batches."""
        latest_batch = self.batches.find()
        return (
            latest_batch.manifest
            if latest_batch
            else {"n_batches": 0, "high_water": {}}
        )

    def high_water(self) -> dict[str, int | str]:
        """Return the current high-water marks, omitting any that have never had a non-null value."""
        return self.state()["high_water"]

    def draft(
        self, df: DataFrame, batch_id: str, metrics: Mapping[str, Column]
    ) -> SnapshotDraft:
        prev_state = self.state()
        max_metrics = {
            f"greatest_{name}": F.max(mark) for name, mark in self._marks.items()
        }
        draft = super().draft(
            df, f"{prev_state['n_batches']:010d}-{batch_id}", {**metrics, **max_metrics}
        )
        high_water = dict(prev_state["high_water"])
        for name in self._marks:
            if (
                batch_max := _to_manifest_value(draft.manifest.pop(f"greatest_{name}"))
            ) is not None:
                high_water[name] = max(batch_max, high_water.get(name, batch_max))
        draft.manifest |= {
            "n_batches": prev_state["n_batches"] + 1,
            "high_water": high_water,
        }
        return draft

    def reaching(self, mark: str, value: int | date | None) -> list[Snapshot]:
        """Return the batches whose high-water mark for `mark` is at least `value`, newest first.

        Older batches have no rows at or above `value`. A null `value` matches no batches.
        """

        def has_reached(batch: Snapshot) -> bool:
            high_water = batch.manifest["high_water"].get(mark)
            return None not in (high_water, value) and high_water >= _to_manifest_value(
                value
            )

        return list(takewhile(has_reached, self.batches.newest_first()))


class DatasetJournal(Journal):
    """A journal of a few large datasets, whose names in the `partition_by` column contain only word characters.

    Spark's partitioned writer would sort each task's rows by dataset name, buffering much of a dataset in memory.
    Instead, each batch is staged as is and each dataset is copied to its partition directory without a shuffle or sort.
    """

    def _write(
        self, df: DataFrame, path: str, metrics: Mapping[str, Column]
    ) -> dict[str, object]:
        column = self.partition_by
        name = col(self.partition_by)
        valid_name = when(name.rlike(r"\A\w+\z"), name).otherwise(
            raise_error(f"A {column} must be a plain word")
        )
        dataset_names = concat_ws(" ", collect_set(valid_name))
        with scratch_scope(self.spark):
            staging_path = new_scratch_path(self.spark, "batch")
            metric_values = write_with_metrics(
                df, staging_path, {**metrics, "_datasets": dataset_names}
            )
            staged_df = self.spark.read.schema(self.schema).parquet(staging_path)

            def copy_dataset(dataset: str) -> None:
                staged_df.filter(name == dataset).drop(column).write.parquet(
                    f"{path}/{column}={dataset}"
                )

            parallel_map(
                self.spark, copy_dataset, metric_values.pop("_datasets").split()
            )
        # Ensure the batch directory exists even when the batch is empty.
        create_local_df(self.spark, [], self.schema).write.parquet(
            path, mode="ignore", partitionBy=column
        )
        return metric_values


class UpsertTable:
    """A merge-on-read table with one row per key.

    An upsert writes only its input rows. Reads deduplicate by key, keeping the row that ranks highest by the SQL
    expressions in `precedence`, with ties going to the latest write. If `bucket_by` is set to one of the keys, rows are
    hash-bucketed on it and lookups scan only the matching buckets. A bucket that spans `REWRITE_EVERY` batches is
    compacted by the next upsert. The latest manifest lists the active batches.
    """

    REWRITE_EVERY = 16

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        bucket_by: str | None = None,
    ):
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.columns = schema.names
        self.keys = list(keys)
        self.precedence = list(precedence)
        self.bucket_by = bucket_by
        storage_schema = (
            StructType(list(schema.fields))
            .add("upsert_no", "long")
            .add("bucket", "integer")
        )
        self._log = Journal(
            spark, root, storage_schema, "bucket" if bucket_by else None
        )

    def holds(self, batch_id: str | None) -> bool:
        """Return whether an upsert with this id has been committed."""
        return self._log.find(batch_id) is not None

    def last_batch_id(self) -> str | None:
        """Return the id of the last committed upsert, if any."""
        latest_batch = self._log.batches.find()
        return Journal.id_of(latest_batch) if latest_batch else None

    def upsert(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Insert or update rows from `df`, which must have unique keys. An already committed `batch_id` is skipped."""
        if self.holds(batch_id):
            return
        state = self._log.state()
        active_batches = self._batches_in_use(state)
        upsert_no = lit(state["n_batches"]).cast("long")
        df = df.select(
            *self.columns,
            upsert_no.alias("upsert_no"),
            self._bucket(len(active_batches)),
        )
        to_compact = [
            bucket
            for bucket, names in enumerate(active_batches)
            if len(names) >= self.REWRITE_EVERY
        ]
        if to_compact:
            df = self._winners(self._stored(active_batches, to_compact).unionByName(df))
        draft = self._log.draft(df, batch_id or uuid.uuid4().hex, {})

        bucket_dirs = self._log.batches.files.glob(f"{draft.path}/bucket=*")
        for bucket in (
            [int(bucket_dir.rpartition("=")[2]) for bucket_dir in bucket_dirs]
            if self.bucket_by
            else [0]
        ):
            active_batches[bucket] = (
                [draft.name]
                if bucket in to_compact
                else [*active_batches[bucket], draft.name]
            )
        draft.manifest["in_use"] = active_batches
        self._log.batches.commit(draft)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current table. `only` holds distinct values of some key columns to filter on before merging."""
        active_batches = self._batches_in_use(self._log.state())
        buckets = range(len(active_batches))
        if only is not None and self.bucket_by in only.columns:
            buckets = [
                row["bucket"]
                for row in only.select(self._bucket(len(active_batches)))
                .distinct()
                .collect()
            ]
        df = self._stored(active_batches, buckets)
        if only is not None:
            df = lookup_join(df, only, only.columns, "left_semi")
        is_compacted = all(len(active_batches[bucket]) <= 1 for bucket in buckets)
        return (df if is_compacted else self._winners(df)).select(*self.columns)

    def _batches_in_use(self, state: Mapping) -> list[list[str]]:
        """Return the names of the active batches for each bucket."""
        n_buckets = (
            int(self._log.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
            if self.bucket_by
            else 1
        )
        return list(state.get("in_use", [[]] * n_buckets))

    def _bucket(self, buckets: int) -> Column:
        key_hash = (
            xxhash64(col(self.bucket_by).cast("string")) if self.bucket_by else lit(0)
        )
        return pmod(key_hash, lit(buckets)).cast("int").alias("bucket")

    def _stored(
        self, active_batches: list[list[str]], buckets: Iterable[int]
    ) -> DataFrame:
        partitions = [
            (name, bucket) for bucket in buckets for name in active_batches[bucket]
        ]
        batches = [
            self._log.batches.get(name)
            for name in sorted({name for name, _ in partitions})
        ]
        predicate = concat_ws("/", "batch", "bucket").isin(
            [f"{name}/{bucket}" for name, bucket in partitions]
        )
        return self._log.read(batches, predicate if self.bucket_by else None)

    def _winners(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, [*map(expr, self.precedence), "upsert_no"])
