"""Base classes for streaming jobs: file sources, checkpoints stored next to the result, and exactly-once batches.

No job sets a watermark, because activity can arrive weeks late and must still be counted. State therefore never
expires, and is kept small by storing little per key.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lapsecast.session import scratch_scope
from lapsecast.sources.schemas import TABLE_SCHEMAS
from lapsecast.storage.tables import UpsertTable

# Caps the input size of a micro-batch, and therefore of its tasks, when processing a backlog after an outage.
DEFAULT_BATCH_LIMIT = {"maxBytesPerTrigger": str(16 * 2**30)}


def read_stream(
    spark: SparkSession, table: str, path: str, **rate_limit: str | int
) -> DataFrame:
    """Stream the Parquet files that arrive in `path`, using the declared schema of the source `table`."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .options(**(rate_limit or DEFAULT_BATCH_LIMIT))
        .parquet(path)
    )


class StreamJob(ABC):
    """A streaming job that maintains a result under `root` and resumes from the checkpoint there on restart.

    It takes one input stream per table in `sources`, in the same order.
    """

    sources: tuple[str, ...]
    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def transform(self, stream: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `store`."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        """Write one micro-batch. Must be idempotent, as a restart may replay the batch with the same id."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last committed batch."""

    def streams_in(self, input_dir: str) -> list[DataFrame]:
        """Return one stream per source table, reading the Parquet files that arrive in `<input_dir>/<table>`."""
        return [
            read_stream(self.spark, table, f"{input_dir}/{table}")
            for table in self.sources
        ]

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Return the configured stream writer; the caller sets the trigger and calls `start()`."""

        def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
            with scratch_scope(self.spark):
                self.store(batch_df, f"stream{epoch_id:010d}")

        return (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .foreachBatch(process_batch)
        )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data in as many micro-batches as needed, then stop."""
        self.writer(*streams).trigger(availableNow=True).start().awaitTermination()


class AggregateJob(StreamJob):
    """A stateful aggregation whose updated rows are upserted into a table by `keys`."""

    output_mode = "update"
    schema: str
    keys: list[str]

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = UpsertTable(spark, f"{self.root}/result", self.schema, self.keys)

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        if self.table.holds(batch_id):
            # The batch is already written, but Spark commits its state store only if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
