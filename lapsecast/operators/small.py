"""Helpers for creating, collecting and broadcasting small DataFrames."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

MAX_BROADCAST_ROWS = 500_000

# Limit on the total size of string, binary and collection columns; the row limit bounds the fixed-width ones.
MAX_BROADCAST_BYTES = 64 * 2**20


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from dicts via Arrow, so reading it needs no Python worker and Spark knows its size."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[dict]:
    """Collect all rows as dicts. Raises ValueError instead of truncating if there are more than `limit`."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return [row.asDict(recursive=True) for row in rows]


def _is_variable_width(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return any(_is_variable_width(field.dataType) for field in kind)
    return isinstance(kind, StringType | BinaryType | ArrayType | MapType)


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether a materialized DataFrame, and so any no larger than it, fits the broadcast row and byte limits."""
    if df.count() > MAX_BROADCAST_ROWS:
        return False
    renamed_df = df.toDF(*[f"column_{i}" for i in range(len(df.columns))])
    variable_width_cols = [
        field.name for field in renamed_df.schema if _is_variable_width(field.dataType)
    ]
    if not variable_width_cols:
        return True
    n_bytes = renamed_df.agg(
        F.sum(octet_length(struct(*variable_width_cols).cast("string")))
    ).first()[0]
    return (n_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` passes `is_broadcastable`; otherwise leave it to be shuffled in joins."""
    return broadcast(df) if is_broadcastable(df) else df
