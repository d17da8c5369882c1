from datetime import datetime, timedelta

from pyspark.sql.functions import explode, lit

from lapsecast.features.catalogue import FEATURES
from lapsecast.features.matrix import features_as_of
from lapsecast.features.spans import build_feature_spans
from lapsecast.operators.small import create_local_df
from tests.support import assert_same_rows, make_raw_data, make_student, make_study_days

DAY = datetime(2025, 6, 22)


def timestamp_at(hour, days=0):
    return DAY + timedelta(days=days, hours=hour)


def test_spans_compactly_reproduce_point_in_time_features(spark):
    """Features change at each of the first hours; cutoffs fall on, just before and just after each hour boundary."""
    quiz = {"user_id": 1, "score": 3, "total_questions": 5}
    quiz_times = (
        timestamp_at(1),
        timestamp_at(2, -7),
        timestamp_at(3, -14),
        timestamp_at(0, -7) - timedelta(microseconds=1),
    )
    raw = make_raw_data(
        spark,
        dim_users=[
            make_student(
                1, created_at=timestamp_at(4, -30), trial_ends_at=timestamp_at(5)
            ),
            make_student(2, created_at=timestamp_at(6)),
        ],
        subscriptions=[
            {
                "subscription_id": 1,
                "user_id": 1,
                "status": "canceled",
                "current_period_end": timestamp_at(7, 3),
            }
        ],
        study_streaks=make_study_days(1, 7, 1, 0, -1),
        quiz_attempts=[
            quiz | {"attempt_id": i, "completed_at": time}
            for i, time in enumerate(quiz_times)
        ],
        word_progress=[
            {
                "user_id": 1,
                "vocabulary_id": 1,
                "status": "mastered",
                "last_seen": timestamp_at(8),
            }
        ],
        writing_submissions=[
            {
                "submission_id": 1,
                "user_id": 2,
                "score": 7,
                "submitted_at": timestamp_at(9),
            }
        ],
        audio_progress=[
            {
                "user_id": user,
                "audio_id": 1,
                "listened": True,
                "listened_at": timestamp_at(10),
            }
            for user in (2, 9)
        ],
    )
    times = [
        timestamp_at(hour) + timedelta(microseconds=offset)
        for hour in (*range(40), 200)
        for offset in (-1, 0, 1)
    ][1:]
    cutoff_rows = [{"cutoff": time, "cutoff_no": i} for i, time in enumerate(times)]
    cutoffs_df = create_local_df(
        spark, cutoff_rows, "cutoff timestamp_ntz, cutoff_no long"
    )

    spans = build_feature_spans(raw, cutoffs_df).collect()
    expanded_rows = [
        (span["user_id"], cutoff_no, *[span[name] for name in FEATURES])
        for span in spans
        for cutoff_no in range(span["first_no"], span["end_no"])
    ]
    user_cutoffs_df = cutoffs_df.withColumn(
        "user_id", explode(lit([1, 2]).cast("array<long>"))
    )
    expected_df = features_as_of(raw, user_cutoffs_df, keep=["cutoff_no"]).select(
        "user_id", "cutoff_no", *FEATURES
    )
    assert_same_rows(expanded_rows, expected_df.collect())
    assert len(spans) < len(expanded_rows) / 6


def test_day_counters_end_spans_only_at_split_thresholds_and_events_between_cutoffs_are_counted(
    spark,
):
    raw = make_raw_data(
        spark,
        dim_users=[make_student(1, created_at=timestamp_at(4.5, -30))],
        subscriptions=[
            {
                "subscription_id": 1,
                "user_id": 1,
                "status": "active",
                "current_period_end": timestamp_at(7.5, 9),
            }
        ],
        audio_progress=[
            {
                "user_id": 1,
                "audio_id": 1,
                "listened": True,
                "listened_at": timestamp_at(10, 1),
            }
        ],
    )
    times = [timestamp_at(hour, days) for days in (0, 2) for hour in range(1, 11)]
    cutoff_rows = [{"cutoff": time, "cutoff_no": i} for i, time in enumerate(times)]
    cutoffs_df = create_local_df(
        spark, cutoff_rows, "cutoff timestamp_ntz, cutoff_no long"
    )
    splits = {"account_age_days": [7.0, 31.5], "days_until_sub_expires": [9.0]}
    spans_df = build_feature_spans(raw, cutoffs_df, splits).select(
        "first_no", "end_no", *splits, "audio_listened_count"
    )
    assert sorted(spans_df.collect()) == [
        (0, 7, 29, 9, 0),
        (7, 10, 30, 8, 0),
        (10, 14, 31, 7, 1),
        (14, 20, 32, 7, 1),
    ]
