"""Incremental loads of activity data into stored tables. Each is idempotent and safe to retry if interrupted."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit

from lapsecast.dates import run_stamp
from lapsecast.functions.times import instant
from lapsecast.operators.ordering import latest_per_key
from lapsecast.operators.small import create_local_df
from lapsecast.sources.schemas import TABLE_SCHEMAS
from lapsecast.storage.tables import AppendOnlyTable, UpsertTable


class StudyDaysTable:
    """An append-only table with one row per user and activity date."""

    SCHEMA = "user_id bigint, activity_date date, loaded_at timestamp_ntz, batch_no int"
    KEYS = ["user_id", "activity_date"]

    def __init__(self, spark: SparkSession, root: str):
        self._table = AppendOnlyTable(spark, root, self.SCHEMA)

    def insert_new(self, streaks: DataFrame, batch_no: int) -> None:
        """Insert keys that are not yet in the table, each with its earliest `loaded_at`. Null dates are skipped."""
        dated_df = streaks.filter(col("activity_date").isNotNull())
        deduped_df = dated_df.groupBy(*self.KEYS).agg(
            F.min("loaded_at").alias("loaded_at")
        )
        # Rows older than the batch's earliest date cannot match its keys, so prune them at the scan.
        existing_df = self.read().filter(
            col("activity_date") >= dated_df.agg(F.min("activity_date")).scalar()
        )
        self._table.append(
            deduped_df.join(existing_df, self.KEYS, "left_anti").withColumn(
                "batch_no", lit(batch_no)
            )
        )

    def read(self) -> DataFrame:
        """Return all rows, each with the number of the batch that inserted it."""
        return self._table.read()


class WordStatesTable:
    """A table with the latest state per user and word, regardless of arrival order."""

    SCHEMA = """user_id bigint, vocabulary_id bigint, status string, attempts bigint, correct_attempts bigint,
                last_seen timestamp_ntz, loaded_at timestamp_ntz"""
    KEYS = ["user_id", "vocabulary_id"]
    PRECEDENCE = ["last_seen", "attempts", "loaded_at", "correct_attempts", "status"]

    def __init__(self, spark: SparkSession, root: str):
        self._table = UpsertTable(
            spark, root, self.SCHEMA, self.KEYS, self.PRECEDENCE, bucket_by="user_id"
        )

    def merge(self, words: DataFrame, batch_id: str | None = None) -> None:
        """Upsert word states. An older state never overwrites a newer one."""
        updates_df = words.filter(col("vocabulary_id").isNotNull()).select(
            *self._table.columns
        )
        self._table.upsert(
            latest_per_key(updates_df, self.KEYS, self.PRECEDENCE), batch_id
        )

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current state per user and word, optionally filtered to the distinct users in `only`."""
        return self._table.read(only)


class ListeningHistoryTable:
    """Listening events, ingested incrementally with `listened_at` as the high-water mark.

    The watermark keeps loads cheap by pruning the source scan, but it drops rows with a null `listened_at` and
    late-arriving rows at or before the watermark. `loss_report` counts both.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._table = AppendOnlyTable(spark, root, TABLE_SCHEMAS["audio_progress"])

    def watermark(self) -> datetime | None:
        """Return the maximum stored `listened_at`, read from the manifest of the latest non-empty load."""
        watermarks = (
            batch.manifest["newest"] for batch in self._table.batches.newest_first()
        )
        return next(
            (datetime.fromisoformat(value) for value in watermarks if value), None
        )

    def load(self, audio: DataFrame, load_at: datetime) -> None:
        """Append the rows that had arrived by `load_at` and are newer than the watermark."""
        watermark = self.watermark()
        is_new = (
            col("listened_at") > instant(watermark)
            if watermark
            else col("listened_at").isNotNull()
        )
        metrics = {
            "n_appended": count("*"),
            "n_listened": count_if("listened"),
            "newest": F.max("listened_at"),
        }
        new_df = audio.filter((col("loaded_at") <= instant(load_at)) & is_new)
        self._table.append(new_df, run_stamp(load_at), metrics, {"load_at": load_at})

    def read(self) -> DataFrame:
        """Return all ingested rows."""
        return self._table.read()

    def loss_report(self, audio: DataFrame) -> DataFrame:
        """Return one row per load with its appended counts, resulting table state and cumulative dropped rows."""
        manifests = [batch.manifest for batch in self._table.batches.all()]
        arrival_filters = [
            col("loaded_at") <= instant(datetime.fromisoformat(manifest["load_at"]))
            for manifest in manifests
        ]
        is_undated = col("listened_at").isNull()
        count_exprs = [
            array(count_if(has_arrived), count_if(has_arrived & is_undated))
            for has_arrived in arrival_filters
        ]
        report_rows, n_target, watermark = [], 0, None
        for manifest, (n_arrived, n_undated) in zip(
            manifests, audio.agg(*count_exprs).first() if manifests else ()
        ):
            n_target += manifest["n_appended"]
            watermark = (
                datetime.fromisoformat(manifest["newest"])
                if manifest["newest"]
                else watermark
            )
            state = {
                "load_at": datetime.fromisoformat(manifest["load_at"]),
                "n_target": n_target,
                "watermark": watermark,
            }
            report_rows.append(
                manifest
                | state
                | {"n_undated": n_undated, "n_missed": n_arrived - n_undated - n_target}
            )
        schema = """load_at timestamp_ntz, n_appended bigint, n_listened bigint, n_target bigint,
                    watermark timestamp_ntz, n_undated bigint, n_missed bigint"""
        return create_local_df(audio.sparkSession, report_rows, schema)
