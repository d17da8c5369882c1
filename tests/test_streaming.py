from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lapsecast.models.registry import ServingModel
from lapsecast.models.stumps import Stump, StumpModel
from lapsecast.serving.log import PredictionLog
from lapsecast.serving.published import PublishedRuns
from lapsecast.session import get_shared_folder
from lapsecast.streaming.practice import QuizWindowsJob, WordMasteryJob
from lapsecast.streaming.scores import LiveScores
from lapsecast.streaming.servings import (
    LogIngestionJob,
    LookupServingJob,
    OutcomeMatchingJob,
)
from lapsecast.streaming.study_days import (
    ActivityFeaturesJob,
    DailyActiveUsersJob,
    InactivityAlertsJob,
)
from tests.support import (
    CUTOFF,
    session_settings,
    make_student,
    make_study_days,
    table,
    make_warehouse,
)


@pytest.fixture
def root(tmp_path):
    return f"{tmp_path}/job"


@pytest.fixture
def deliver(spark, tmp_path):
    """Yield a helper that appends rows to a job's source tables, processes all available data and returns the result."""

    def append_and_run(job, **tables):
        for name, rows in tables.items():
            table(spark, name, rows).coalesce(1).write.parquet(
                f"{tmp_path}/{name}", mode="append"
            )
        job.catch_up(*job.streams_in(str(tmp_path)))
        return job.result()

    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield append_and_run


def collect_sorted_rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def with_crash_after_write(job):
    """Patch the job to fail after writing a micro-batch but before committing it to the checkpoint."""
    original_store = job.store

    def store_then_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise InterruptedError

    job.store = store_then_fail
    return job


def served(log_id, days_before_cutoff):
    string_fields = dict.fromkeys(
        ("risk_level", "model_version", "source", "endpoint"), "x"
    )
    logged_at = CUTOFF - timedelta(days_before_cutoff)
    return {
        "log_id": log_id,
        "user_id": 1,
        "logged_at": logged_at,
        "dropout_probability": 0.5,
        **string_fields,
    }


def test_user_is_counted_once_per_day_and_as_on_time_if_any_record_is(
    spark, root, deliver
):
    late_rows = make_study_days(1, 3, 3) + make_study_days(2, 3)
    with pytest.raises(StreamingQueryException):
        deliver(
            with_crash_after_write(DailyActiveUsersJob(spark, root)),
            study_streaks=late_rows,
        )
    on_time_rows = [late_rows[0] | {"loaded_at": CUTOFF - timedelta(1)}]
    assert deliver(
        DailyActiveUsersJob(spark, root), study_streaks=on_time_rows
    ).collect() == [(date(2025, 6, 19), 2, 1, 1)]
    assert "RocksDBStateStoreProvider" in Path(root, "checkpoint/offsets/0").read_text()


def test_late_arriving_study_day_fills_streak_gap(spark, root, deliver):
    job = ActivityFeaturesJob(spark, root, CUTOFF)
    initial_df = deliver(
        job, study_streaks=make_study_days(1, 1, 3, 4) + make_study_days(2, 0)
    )
    assert collect_sorted_rows(
        initial_df, "user_id", "current_streak", "longest_streak"
    ) == [(1, 1, 2)]
    assert collect_sorted_rows(
        deliver(job, study_streaks=make_study_days(1, 2, 3)),
        "current_streak",
        "total_active_days",
    ) == [(4, 4)]
    next_day_job = ActivityFeaturesJob(spark, root, CUTOFF + timedelta(1))
    assert collect_sorted_rows(next_day_job.result(), "user_id", "current_streak") == [
        (1, 0),
        (2, 1),
    ]


def test_inactivity_alert_is_raised_closed_and_retracted(spark, root, deliver):
    job = InactivityAlertsJob(spark, root, CUTOFF)
    alert_cols = ("alert_date", "returned_on", "silent_days")
    initial_rows = make_study_days(1, 12) + make_study_days(2, 7)
    assert collect_sorted_rows(
        deliver(job, study_streaks=initial_rows), *alert_cols
    ) == [(date(2025, 6, 18), None, 11)]
    assert collect_sorted_rows(
        deliver(job, study_streaks=make_study_days(1, 2)), *alert_cols
    ) == [(date(2025, 6, 18), date(2025, 6, 20), 9)]
    assert deliver(job, study_streaks=make_study_days(1, 5)).isEmpty()
    next_day_df = deliver(
        InactivityAlertsJob(spark, root, CUTOFF + timedelta(1)),
        study_streaks=make_study_days(3, 9),
    )
    assert collect_sorted_rows(next_day_df, "user_id", "silent_days") == [
        (2, 7),
        (3, 9),
    ]


def test_quiz_attempt_is_counted_once_per_sliding_window(spark, root, deliver):
    monday = datetime(2025, 6, 16)
    attempt = {
        "attempt_id": 1,
        "user_id": 1,
        "score": 5,
        "total_questions": 10,
        "completed_at": monday,
    }
    unscored_attempt = attempt | {
        "attempt_id": 2,
        "score": None,
        "completed_at": monday - timedelta(microseconds=1),
    }
    job = QuizWindowsJob(spark, root)
    deliver(job, quiz_attempts=[attempt, attempt])
    assert sorted(
        deliver(job, quiz_attempts=[attempt, unscored_attempt])
        .drop("user_id")
        .collect()
    ) == [
        (monday - timedelta(14), 1, 0, 0.0),
        (monday - timedelta(7), 2, 1, 0.5),
        (monday, 1, 1, 0.5),
    ]


def test_word_mastery_counts_only_latest_state_per_word(spark, root, deliver):
    def make_word_state(vocabulary_id, status, days_before_cutoff):
        return {
            "user_id": 1,
            "vocabulary_id": vocabulary_id,
            "status": status,
            "last_seen": CUTOFF - timedelta(days_before_cutoff),
        }

    with pytest.raises(StreamingQueryException):
        initial_rows = [make_word_state(1, "learning", 5), make_word_state(2, "new", 1)]
        deliver(
            with_crash_after_write(WordMasteryJob(spark, root)),
            word_progress=initial_rows,
        )
    totals_df = deliver(
        WordMasteryJob(spark, root),
        word_progress=[
            make_word_state(1, "mastered", 2),
            make_word_state(2, "learning", 9),
        ],
    )
    assert totals_df.collect() == [(1, 2, 1, 0, 0.5, 0.0)]


def test_single_user_batch_reads_one_bucket_and_cleans_up_scratch_tables(
    spark, root, deliver
):
    job = WordMasteryJob(spark, root)
    shared_dir = Path(get_shared_folder(spark))
    deliver(
        job,
        word_progress=[
            {"user_id": user_id, "vocabulary_id": 1} for user_id in range(50)
        ],
    )
    bucket = (
        spark.read.parquet(f"{root}/states").filter("user_id = 7").first()["bucket"]
    )
    other_bucket_files = [
        path
        for path in Path(root).glob("states/*/*/*/*.parquet")
        if path.parent.name != f"bucket={bucket}"
    ]
    for path in other_bucket_files:
        path.write_text("damaged on purpose, so that reading this file would fail")
    entries_before = set(shared_dir.iterdir())
    totals_df = deliver(job, word_progress=[{"user_id": 7, "vocabulary_id": 2}])
    assert collect_sorted_rows(totals_df, "user_id", "n_words") == [
        (user_id, 1 + (user_id == 7)) for user_id in range(50)
    ]
    assert len(other_bucket_files) > 10 and set(shared_dir.iterdir()) == entries_before


def test_log_ingestion_is_idempotent_on_batch_replay(spark, root, deliver):
    with pytest.raises(StreamingQueryException):
        deliver(
            with_crash_after_write(LogIngestionJob(spark, root)),
            prediction_log=[served(1, 9), served(2, 9)],
        )
    assert collect_sorted_rows(
        deliver(LogIngestionJob(spark, root), prediction_log=[served(3, 30)]), "log_id"
    ) == [(1,), (2,), (3,)]


def test_outcomes_are_matched_regardless_of_stream_arrival_order(spark, root, deliver):
    job = OutcomeMatchingJob(spark, root, now=CUTOFF)
    outcome_cols = ("log_id", "first_active_date", "outcome")
    initial_df = deliver(
        job,
        prediction_log=[served(1, 30), served(2, 20)],
        study_streaks=make_study_days(1, 15, 7),
    )
    assert collect_sorted_rows(initial_df, *outcome_cols) == [
        (1, None, "dropout"),
        (2, date(2025, 6, 7), "active"),
    ]
    deliver(job, prediction_log=[served(3, 7)], study_streaks=[])
    assert collect_sorted_rows(
        deliver(job, prediction_log=[], study_streaks=make_study_days(1, 24, 14)),
        *outcome_cols,
    ) == [
        (1, date(2025, 5, 29), "active"),
        (2, date(2025, 6, 7), "active"),
        (3, date(2025, 6, 15), "pending"),
    ]


def test_lookups_pick_up_runs_published_after_job_start(spark, root, deliver):
    snapshot_rows = []
    prediction_log = PredictionLog(spark, f"{root}-log")
    job = LookupServingJob(
        spark,
        root,
        lambda requests_df: PublishedRuns.in_table(
            table(spark, "prediction_snapshots", snapshot_rows), requests_df, "v1"
        ),
        prediction_log,
    )
    request = {
        "request_id": 1,
        "requested_at": CUTOFF,
        "endpoint": "/predict/dropout-risk",
        "user_id": 1,
    }
    assert deliver(job, api_requests=[request]).isEmpty()
    record_json = '{"dropout_probability": 0.9, "risk_level": "high"}'
    snapshot_rows.append(
        {
            "run_stamp": "r",
            "written_at": CUTOFF,
            "user_id": 1,
            "record_json": record_json,
        }
    )
    later_requests = [
        request | {"request_id": 2},
        request | {"request_id": 3, "user_id": 2},
    ]
    assert deliver(job, api_requests=later_requests).collect() == [
        (2, CUTOFF, 1, "r", 0.9, "high")
    ]
    assert collect_sorted_rows(
        prediction_log.read(), "log_id", "user_id", "model_version", "source"
    ) == [(1, 1, "v1", "cache")]


def test_live_scores_cover_all_users_and_upsert_only_affected_users(
    spark, root, deliver
):
    warehouse = make_warehouse(spark, dim_users=[make_student(1), make_student(2)])
    serving_model = ServingModel(
        "v1", StumpModel(0.0, (Stump("days_since_last_activity", 7.0, -2.0, 2.0),), {})
    )
    empty_sources = dict.fromkeys(LiveScores.sources, [])

    def collect_scores(cutoff, **new_rows):
        job = LiveScores(warehouse, root, serving_model, cutoff)
        return collect_sorted_rows(
            deliver(job, **empty_sources | new_rows),
            "user_id",
            "days_since_last_activity",
            "risk_level",
        )

    assert collect_scores(
        CUTOFF, study_streaks=make_study_days(1, 6) + make_study_days(9, 1)
    ) == [(1, 6, "low"), (2, 999, "high")]
    assert collect_sorted_rows(
        spark.read.parquet(f"{root}/result"), "upsert_no", "user_id"
    ) == [(0, 1), (0, 2), (1, 1)]
    assert collect_scores(CUTOFF + timedelta(1)) == [(1, 7, "high"), (2, 999, "high")]


def test_live_scores_history_writes_each_dataset_with_multiple_tasks(spark, root):
    job = LiveScores(
        make_warehouse(spark), root, ServingModel("v1", StumpModel(0.0, (), {})), CUTOFF
    )
    input_df = spark.range(40, numPartitions=4).selectExpr(
        "id AS user_id", "IF(id % 2 = 0, 'words', 'audio') AS dataset"
    )
    batch_df = job.history.read().unionByName(input_df, allowMissingColumns=True)
    job.history.append(batch_df.limit(0))
    assert job.history.read().isEmpty()
    job.history.append(batch_df)
    assert collect_sorted_rows(
        job.history.read(), "user_id", "dataset"
    ) == collect_sorted_rows(input_df, "user_id", "dataset")
    assert sum("dataset=words" in path for path in job.history.read().inputFiles()) > 1


def test_live_scores_resume_keeps_cutoff_unless_explicitly_advanced(spark, root):
    warehouse = make_warehouse(spark)
    serving_model = ServingModel("v1", StumpModel(0.0, (), {}))
    resume_args = [(0, False), (1, False), (2, True), (3, False)]
    jobs = [
        LiveScores.resume(
            warehouse, root, serving_model, CUTOFF + timedelta(days), advance_cutoff
        )
        for days, advance_cutoff in resume_args
    ]
    assert [(job.cutoff - CUTOFF).days for job in jobs] == [0, 0, 2, 2]
