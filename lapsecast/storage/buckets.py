"""Parquet tables bucketed by a key, so that aggregations and joins on that key avoid a shuffle.

Spark only gets bucketing metadata from its catalog. Each call therefore registers the directory as an external table
under a unique name and drops it immediately afterwards. Dropping the table does not affect the data files.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lapsecast.storage.files import HadoopFileSystem


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.lapsecast_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class BucketSpec(NamedTuple):
    """A layout of `count` buckets by `key`. A single task reads each bucket, so the data must not contain hot keys."""

    key: str
    count: int

    def write(
        self, df: DataFrame, path: str, metrics: Mapping[str, Column]
    ) -> dict[str, object]:
        """Write one sorted file per bucket to a new directory and return the `metrics` observed during the write."""
        spark = df.sparkSession
        observation = Observation()
        aggregates = [metric.alias(name) for name, metric in metrics.items()]
        writer = (
            df.repartition(self.count, self.key).observe(observation, *aggregates).write
        )
        with _temp_table_name(spark) as table_name:
            bucketed_writer = writer.bucketBy(self.count, self.key).sortBy(self.key)
            bucketed_writer.saveAsTable(
                table_name, "parquet", path=HadoopFileSystem(spark, path).absolute(path)
            )
        return observation.get

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Read a directory that was written with this bucket spec."""
        bucket_clause = f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.count:d} BUCKETS"
        with _temp_table_name(spark) as table_name:
            sql_args = {"path": HadoopFileSystem(spark, path).absolute(path)}
            spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_clause} LOCATION :path",
                sql_args,
            )
            return spark.table(table_name)
