"""Helpers for SparkSession setup, shared scratch storage and concurrent job submission."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 16

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression costs more than most small queries do.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Feature plans are wide, so reuse their generated classes across jobs instead of recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state never expires, so keep it on disk and upload only the changelog for each micro-batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Key of a Spark local property, inherited by `parallel_map` worker threads.
_SCRATCH_SCOPE = "lapsecast.scratchScope"

_folder_lock = threading.Lock()


def get_spark(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's defaults. Omit `master` when using spark-submit."""
    builder = SparkSession.builder.appName("lapsecast").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@cache
def _create_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="lapsecast-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder that lasts as long
    as this process.
    """
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
        if not folder:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
                )
            folder = _create_temp_folder().name
        if not checkpoint_dir:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    parent = spark.sparkContext.getLocalProperty(_SCRATCH_SCOPE) or get_shared_folder(
        spark
    )
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Put the block's scratch tables in a new folder, and delete only that folder on exit."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCRATCH_SCOPE)
    folder = new_scratch_path(spark, "scope")
    sc.setLocalProperty(_SCRATCH_SCOPE, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_SCOPE, outer_scope)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
            path, True
        )


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder, preserving its partitions and their row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `df` to Parquet in the shared folder and read it back, giving the planner accurate size statistics."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def parallel_map(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Map `func` over `items` in a thread pool so Spark can overlap their stages. Results are in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run zero-argument callables concurrently with `parallel_map` and return their results in order."""
    return parallel_map(spark, lambda job: job(), jobs)
