"""Snapshot the raw data under a run stamp so that every downstream step of a run reads the same rows.

The snapshot shuffles by user once, so downstream steps don't each have to. All six datasets share the same bucketing
under `users=ordinary`. A user who is a hot key in any dataset would skew a bucket, so all of that user's rows are
stored separately under `users=hot`, in unbucketed files that any number of tasks can read.
"""

import math
from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    monotonically_increasing_id,
)

from lapsecast.functions.times import start_of_day, epoch_minute
from lapsecast.operators.frequent import FrequentKeys
from lapsecast.operators.reshape import union_all
from lapsecast.operators.skew import HotKeys, KeySkewStats, find_hot_keys, sketch_keys
from lapsecast.operators.small import create_local_df
from lapsecast.session import parallel_map
from lapsecast.sources.datasets import ACTIVITY_SOURCES, ContentTotals, RawData
from lapsecast.storage.buckets import BucketSpec
from lapsecast.storage.fingerprints import content_digest
from lapsecast.storage.snapshots import Snapshot, SnapshotStore
from lapsecast.storage.tables import write_with_metrics

TIME_COLUMNS = {
    "students": "account_created",
    **{name: source.time for name, source in ACTIVITY_SOURCES.items()},
}

# Target rows per bucket, summed across all datasets. A single task builds the features for each bucket.
BUCKET_ROWS_SETTING = "spark.lapsecast.bucketRows"
DEFAULT_BUCKET_ROWS = 4_000_000

HEAVY_HITTER_SHARE = 0.005

# Datasets that are sorted by time to compute score trends.
_ORDERED_DATASETS = ("quizzes", "writing")


def _choose_buckets(spark: SparkSession, n_rows: int) -> BucketSpec:
    required_buckets = math.ceil(
        n_rows / int(spark.conf.get(BUCKET_ROWS_SETTING, str(DEFAULT_BUCKET_ROWS)))
    )
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return BucketSpec(
        "user_id",
        min(max(required_buckets, spark.sparkContext.defaultParallelism), max_buckets),
    )


def _find_hot_users(
    raw: RawData, sketches: Mapping[str, FrequentKeys]
) -> HotKeys | None:
    def find_dataset_hot_keys(name: str) -> HotKeys | None:
        if name not in _ORDERED_DATASETS:
            hot_keys = find_hot_keys(
                raw.activity[name], ["user_id"], sketch=sketches[name]
            )
            return hot_keys and replace(hot_keys, crowded=False)
        # Rows with a null timestamp are never sorted, so spread them out to keep them from looking like one hot minute.
        minute = coalesce(
            epoch_minute(col(TIME_COLUMNS[name])), monotonically_increasing_id() % 2**16
        )
        return find_hot_keys(raw.activity[name], ["user_id"], minute, sketches[name])

    hot_key_sets = list(
        filter(
            None,
            parallel_map(
                raw.students.sparkSession, find_dataset_hot_keys, ACTIVITY_SOURCES
            ),
        )
    )
    return reduce(HotKeys.union, hot_key_sets) if hot_key_sets else None


def write_raw_snapshot(
    raw: RawData, store: SnapshotStore, name: str, with_digests: bool = False
) -> Snapshot:
    """Publish the six datasets as Parquet and the content totals as JSON. Dates are stored as midnight timestamps.

    The manifest records the storage layout, each dataset's schema and row count, a frequent-users sketch for each
    activity dataset and, if `with_digests` is set, a content digest for each dataset.
    """
    spark = store.spark
    sketch_list = parallel_map(
        spark, lambda df: sketch_keys(df, ["user_id"]), raw.activity.values()
    )
    sketches = dict(zip(ACTIVITY_SOURCES, sketch_list))
    hot_keys = _find_hot_users(raw, sketches)
    buckets = _choose_buckets(spark, sum(sketch.n_rows for sketch in sketch_list))
    datasets = raw.datasets | {
        "streaks": raw.streaks.withColumn(
            "activity_date", start_of_day(col("activity_date"))
        )
    }
    draft = store.begin(name)

    def write_dataset(dataset: str) -> dict:
        df = datasets[dataset]
        path = f"{draft.path}/{dataset}.parquet"
        metrics = {"n_rows": count("*")} | (
            {"digest": content_digest(df)} if with_digests else {}
        )
        ordinary_df, hot_df = hot_keys.split(df) if hot_keys else (df, None)
        write_results = [buckets.write(ordinary_df, f"{path}/users=ordinary", metrics)]
        if hot_keys:
            write_results.append(
                write_with_metrics(hot_df, f"{path}/users=hot", metrics)
            )
        totals = {
            metric: sum(int(result[metric]) for result in write_results)
            for metric in metrics
        }
        return {"schema": df.schema.toNullable().toDDL(), **totals}

    dataset_metadata = dict(zip(datasets, parallel_map(spark, write_dataset, datasets)))
    store.files.write_json(f"{draft.path}/content_counts.json", raw.content._asdict())
    draft.manifest = {
        "datasets": dataset_metadata,
        "content": raw.content._asdict(),
        "buckets": buckets.count,
        "hot_load": hot_keys
        and (KeySkewStats.CROWDED if hot_keys.crowded else KeySkewStats.HOT),
        "frequent_users": {
            dataset: sketch.to_json() for dataset, sketch in sketches.items()
        },
    }
    return store.commit(draft)


def read_raw_snapshot(spark: SparkSession, snapshot: Snapshot) -> RawData:
    """Read a snapshot's raw data using the schemas and bucket count recorded in its manifest."""
    metadata = snapshot.manifest["datasets"]
    buckets = BucketSpec("user_id", snapshot.manifest["buckets"])
    content = ContentTotals(
        **snapshot.files.read_json(f"{snapshot.path}/content_counts.json")
    )

    def read_ordinary(name: str) -> DataFrame:
        return buckets.read(
            spark,
            f"{snapshot.path}/{name}.parquet/users=ordinary",
            metadata[name]["schema"],
        )

    def read_hot(name: str) -> DataFrame:
        return spark.read.schema(metadata[name]["schema"]).parquet(
            f"{snapshot.path}/{name}.parquet/users=hot"
        )

    ordinary_dfs = dict(zip(metadata, parallel_map(spark, read_ordinary, metadata)))
    ordinary = RawData(content=content, load=KeySkewStats.ORDINARY, **ordinary_dfs)
    if not snapshot.manifest["hot_load"]:
        return ordinary
    hot = replace(
        ordinary,
        load=KeySkewStats(snapshot.manifest["hot_load"]),
        **{name: read_hot(name) for name in metadata},
    )
    combined_dfs = {
        name: df.union(hot.datasets[name]) for name, df in ordinary_dfs.items()
    }
    return RawData(content=content, parts=(ordinary, hot), **combined_dfs)


def find_heavy_accounts(
    spark: SparkSession, snapshot: Snapshot, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the accounts with at least `min_share` of each activity dataset's `n_rows`, reading only the manifest.

    `estimated_rows` never underestimates, and overestimates by at most 1/4,096 of the dataset's row count. Accounts
    below the threshold by less than that margin may therefore appear as false positives.
    """
    sketches = {
        name: FrequentKeys.from_json(payload)
        for name, payload in snapshot.manifest["frequent_users"].items()
    }
    rows = [
        {
            "dataset": name,
            "user_id": user_id,
            "estimated_rows": estimate,
            "n_rows": sketch.n_rows,
        }
        for name, sketch in sketches.items()
        for user_id, estimate in sketch.may_exceed(
            max(math.ceil(round(min_share * sketch.n_rows, 6)) - 1, 0)
        ).items()
    ]
    return create_local_df(
        spark,
        rows,
        "dataset string, user_id bigint, estimated_rows bigint, n_rows bigint",
    )


def summarize_raw_data(raw: RawData) -> DataFrame:
    """Return the row, distinct user and null timestamp counts and the time range of each dataset, even if empty."""
    events_df = union_all(
        df.selectExpr(
            f"'{name}' AS dataset",
            "user_id",
            f"CAST({TIME_COLUMNS[name]} AS timestamp_ntz) AS at",
        )
        for name, df in raw.datasets.items()
    ).withColumn("present", lit(True))
    names_df = create_local_df(
        raw.students.sparkSession,
        [{"dataset": name} for name in raw.datasets],
        "dataset string",
    )
    return (
        union_all([events_df, names_df])
        .groupBy("dataset")
        .agg(
            count("present").alias("n_rows"),
            count_distinct("user_id").alias("n_users"),
            expr("count_if(present AND at IS NULL) AS n_null_times"),
            F.min("at").alias("first_time"),
            F.max("at").alias("last_time"),
        )
    )
