"""Predefined queries over source tables stored in a folder of Parquet files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsecast.dates import (
    CUTOFF,
    NOW,
    midnight_days_before,
    run_stamp,
    weekly_timestamps,
)
from lapsecast.functions.times import clock_text, instant, start_of_day, parse_iso_utc
from lapsecast.session import new_scratch_path
from lapsecast.sources.datasets import (
    ACTIVITY_SOURCES,
    activity_dataset,
    select_cohort,
    count_content,
    extract_folder,
    build_roster,
    filter_student_accounts,
)
from lapsecast.sources.loads import (
    ListeningHistoryTable,
    StudyDaysTable,
    WordStatesTable,
)
from lapsecast.sources.purge import purge_deleted_accounts
from lapsecast.sources.raw_snapshots import (
    HEAVY_HITTER_SHARE,
    summarize_raw_data,
    find_heavy_accounts,
    read_raw_snapshot,
    write_raw_snapshot,
)
from lapsecast.sources.validation import validate_sources, count_visibility_at_cutoff
from lapsecast.sources.warehouse import Warehouse, read_table, read_tables
from lapsecast.storage.workspace import Workspace


def student_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every student account with its current subscription."""
    return build_roster(*read_tables(spark, data_dir, "dim_users", "subscriptions"))


def eligible_cohort(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the students eligible for training: those whose accounts were created before the cutoff."""
    return select_cohort(
        filter_student_accounts(read_table(spark, data_dir, "dim_users")), cutoff
    )


def scan_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study days used by feature jobs."""
    return activity_dataset(Warehouse.in_folder(spark, data_dir), "streaks")


def scan_quizzes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quiz attempts used by feature jobs."""
    return activity_dataset(Warehouse.in_folder(spark, data_dir), "quizzes")


def scan_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word states used by feature jobs."""
    return activity_dataset(Warehouse.in_folder(spark, data_dir), "words")


def scan_writing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the writing submissions used by feature jobs, without the `original_text` column."""
    return activity_dataset(Warehouse.in_folder(spark, data_dir), "writing")


def scan_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listening events used by feature jobs, filtered to completed recordings."""
    return activity_dataset(Warehouse.in_folder(spark, data_dir), "audio")


def content_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the available words, recordings, prompts and sections: the denominators of the coverage features."""
    return count_content(read_table(spark, data_dir, "course_content"))


def extract_raw_snapshot(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Write a run's raw snapshot, read it back and summarize its contents."""
    snapshot = write_raw_snapshot(
        extract_folder(spark, data_dir), Workspace.scratch(spark).raw, run_stamp(now)
    )
    return summarize_raw_data(read_raw_snapshot(spark, snapshot))


def approx_heavy_accounts(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    share: float = HEAVY_HITTER_SHARE,
) -> DataFrame:
    """Find the heavy-hitter accounts in each activity dataset, using the summaries of a run's raw snapshot."""
    snapshot = write_raw_snapshot(
        extract_folder(spark, data_dir), Workspace.scratch(spark).raw, run_stamp(now)
    )
    return find_heavy_accounts(spark, snapshot, share)


def source_validation(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Quarantine invalid activity rows and count them per table and rule."""
    quarantine = Workspace.scratch(spark).reports("source_quarantine")
    return validate_sources(
        Warehouse.in_folder(spark, data_dir), quarantine, run_stamp(now)
    )


def point_in_time_activity(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Count each student's activity rows that are visible to a model as of the cutoff, and those excluded."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    users, *_ = warehouse.open_all(
        ["dim_users", *[source.table for source in ACTIVITY_SOURCES.values()]]
    )
    activity = {name: activity_dataset(warehouse, name) for name in ACTIVITY_SOURCES}
    return count_visibility_at_cutoff(filter_student_accounts(users), activity, cutoff)


def normalize_request_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize clients' ISO 8601 timestamps to timezone-naive UTC so they can be compared with cutoffs."""
    sent_utc = col("sent_utc")
    return (
        read_table(spark, data_dir, "api_requests")
        .select("request_id", parse_iso_utc(col("sent_at")).alias("sent_utc"))
        .withColumns(
            {"sent_day": start_of_day(sent_utc), "time_of_day": clock_text(sent_utc)}
        )
    )


def _split_into_load_batches(df: DataFrame, now: datetime) -> list[DataFrame]:
    loaded_at = col("loaded_at")
    two_weeks_ago = instant(midnight_days_before(now, 14))
    one_week_ago = instant(midnight_days_before(now, 7))
    return [
        df.filter(loaded_at < two_weeks_ago),
        df.filter((loaded_at >= two_weeks_ago) & (loaded_at < one_week_ago)),
        df.filter(loaded_at >= one_week_ago),
    ]


def study_days_insert_new(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the study-day table after a backfill, two weekly loads and a retry of the last load."""
    target = StudyDaysTable(spark, new_scratch_path(spark, "study-days"))
    batches = _split_into_load_batches(
        read_table(spark, data_dir, "study_streaks"), now
    )
    for batch_no in (1, 2, 3, 3):
        target.insert_new(batches[batch_no - 1], batch_no)
    return target.read()


def word_progress_upsert(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the word-state table after a backfill, two weekly upserts and a replay of the backfill."""
    target = WordStatesTable(spark, new_scratch_path(spark, "word-states"))
    batches = _split_into_load_batches(
        read_table(spark, data_dir, "word_progress"), now
    )
    for batch in [*batches, batches[0]]:
        target.merge(batch)
    return target.read()


def audio_watermark_load(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Run four weekly high-water-mark loads of listening events up to `now` and report the dropped rows."""
    audio = read_table(spark, data_dir, "audio_progress")
    target = ListeningHistoryTable(spark, new_scratch_path(spark, "listening"))
    for load_at in weekly_timestamps(midnight_days_before(now, 21), 4):
        target.load(audio, load_at)
    return target.loss_report(audio)


def deleted_account_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the nine personal-data tables without the rows of deleted accounts, and report the removed row counts."""
    return purge_deleted_accounts(
        Warehouse.in_folder(spark, data_dir), new_scratch_path(spark, "purged")
    )
