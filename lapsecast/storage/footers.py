"""Compute statistics for a partitioned Parquet table from its file footers, without scanning any rows."""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lapsecast.operators.small import collect_bounded
from lapsecast.storage.files import HadoopFileSystem

# Aggregate pushdown to footers requires the DataSource V2 Parquet reader, which is disabled by default.
_FOOTER_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}

# Timestamps are stored as epoch millis or micros. This threshold is the year 5138 in millis and 1973 in micros.
_MIN_EPOCH_MICROS = 10**14


class PartitionStats(NamedTuple):
    """Row count and min/max timestamp for one value of the partition column."""

    partition: str
    n_rows: int
    first: datetime
    last: datetime


def _create_footer_session(spark: SparkSession) -> SparkSession:
    """Create a separate session with aggregate pushdown enabled, leaving the reader settings of `spark` unchanged.

    The config of `spark` is copied because it may hold the storage credentials.
    """
    session = spark.newSession()
    inherited_conf = spark.conf.getAll.items() - session.conf.getAll.items()
    for key, value in (dict(inherited_conf) | _FOOTER_SETTINGS).items():
        session.conf.set(key, value)
    return session


def read_footer_aggregates(
    spark: SparkSession, path: str, partition_column: str, time_column: str
) -> DataFrame:
    """Return the row count and the min and max of `time_column` per partition.

    Timestamps are read as raw epoch values because Spark pushes down min/max for numbers but not for timestamps.
    """
    df = (
        _create_footer_session(spark)
        .read.schema(f"{time_column} bigint, {partition_column} string")
        .parquet(path)
    )
    return df.groupBy(partition_column).agg(
        count("*"), F.min(time_column), F.max(time_column)
    )


def _epoch_to_datetime(stored: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(
        microseconds=stored * (1000 if stored < _MIN_EPOCH_MICROS else 1)
    )


def read_partition_stats(
    spark: SparkSession, path: str, partition_column: str, time_column: str, limit: int
) -> list[PartitionStats] | None:
    """Return per-partition statistics for a table with at most `limit` partitions.

    `time_column` must be non-null and later than 1973. Returns None if the footers can't provide the statistics:
    either the table is not partitioned by `partition_column`, or `time_column` is timezone-aware, in which case Spark
    writes no statistics for it.
    """
    if not HadoopFileSystem(spark, path).glob(f"{path}/{partition_column}=*"):
        return None
    if dict(spark.read.parquet(path).dtypes)[time_column] != "timestamp_ntz":
        return None
    rows = collect_bounded(
        read_footer_aggregates(spark, path, partition_column, time_column),
        limit,
        f"values of {partition_column}",
    )
    return [
        PartitionStats(value, n_rows, *map(_epoch_to_datetime, bounds))
        for value, n_rows, *bounds in map(dict.values, rows)
    ]
