"""Helpers for running this package's Arrow kernels inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    length,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from lapsecast.llm.arrays import is_run_start
from lapsecast.operators.reshape import temp_column_name
from lapsecast.shipping import ship_library

# Kernels use tens of bytes of memory per byte of text; at this size most of the working set fits in the CPU cache.
SLICE_SIZE = 2**19

# Cap batches by bytes: the JVM and Python hold several copies of each, and a batch of 10,000 documents is large.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "3m"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Kernel = Callable[[pa.Array], pa.StructArray]
BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def sanitized_text() -> Column:
    """Return the `text` column as kernel input, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def row_key() -> Column:
    """Return a null-safe key that is equal only for duplicate documents and sorts by ID, with null IDs last."""
    return struct(
        isnull("doc_id").alias("anonymous"),
        "doc_id",
        xxhash64(sanitized_text()).alias("text_hash"),
    )


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield slices of whole strings or lists, each at most `size` bytes or elements excluding its first value."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    starts = np.flatnonzero(
        is_run_start(np.cumsum(lengths.fill_null(0).to_numpy()) // size)
    )
    for start, stop in pairwise([*starts, len(values)]):
        yield values[start:stop]


def iter_row_slices(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Yield slices of each batch, split at the boundaries that `iter_slices` chooses for `column`."""
    for batch in batches:
        start = 0
        for column_slice in iter_slices(batch[column], size):
            yield batch.slice(start, len(column_slice))
            start += len(column_slice)


def _prepare_session(spark: SparkSession) -> None:
    ship_library(spark)
    spark.conf.set(
        _BATCH_BYTES_SETTING, spark.conf.get(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query in the block finishes, instead of waiting for garbage collection.

    Use this for queries whose results are materialized, since their shuffle output is never reread. An explicit
    session setting takes precedence; otherwise the setting is unset again on exit.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def map_batches(df: DataFrame, work: BatchTransform, schema: str) -> DataFrame:
    """Run this package's code with `mapInArrow`. `work` is broadcast, so the caller must bound its size."""
    _prepare_session(df.sparkSession)
    broadcast_transform = df.sparkSession.sparkContext.broadcast(work)
    return df.mapInArrow(lambda batches: broadcast_transform.value(batches), schema)


def with_kernel_struct(
    df: DataFrame,
    name: str,
    kernel: Kernel,
    schema: str,
    source: Column | None = None,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add a struct column with the given `schema` by applying `kernel` to slices of `source` (by default, the text).

    Only the input column is sent to Python. A default Arrow batch byte limit is set if the session has none
    configured. The kernel is broadcast, so the caller must bound its size.
    """
    _prepare_session(df.sparkSession)
    broadcast_kernel = df.sparkSession.sparkContext.broadcast(kernel)

    @arrow_udf(StructType.fromDDL(schema))
    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(broadcast_kernel.value, iter_slices(batch, slice_size))

    # Mark the UDF nondeterministic so that the optimizer does not evaluate it again for a filter on its result.
    kernel_udf = run_kernel.asNondeterministic()
    return df.withColumn(
        name, kernel_udf(sanitized_text() if source is None else source)
    )


def with_kernel_columns(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    source: Column | None = None,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply `with_kernel_struct` and flatten the struct into top-level columns, replacing any of the same name."""
    result_col = temp_column_name("result")
    result_df = with_kernel_struct(df, result_col, kernel, schema, source, slice_size)
    field_names = result_df.schema[result_col].dataType.names
    return result_df.withColumns(
        {name: col(result_col)[name] for name in field_names}
    ).drop(result_col)


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and recompute `n_chars` if present."""
    updated_df = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated_df
    return updated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
