from datetime import date, timedelta

import pytest
from pyspark.sql.functions import to_date

from lapsecast.engagement.streaks import build_engagement_panel
from lapsecast.features.catalogue import FEATURES, LABEL
from lapsecast.features.matrix import (
    build_feature_matrices,
    feature_matrix,
    features_as_of,
)
from lapsecast.operators.small import create_local_df
from tests.support import (
    CUTOFF,
    assert_same_rows,
    collect_by_key,
    make_raw_data,
    make_student,
    make_study_days,
)

NOON = CUTOFF + timedelta(hours=12)

# Each case is (study days as days before the cutoff date, expected values at midnight, expected values at noon).
ACTIVITY_CASES = {
    "days from the cut-off on are unseen": (
        [1, 2, 3, 0, -1, -2],
        {
            "total_active_days": 3,
            "active_days_last_7": 3,
            "days_since_last_activity": 1,
        },
        {"total_active_days": 4},
    ),
    "never studied": (
        [],
        {"days_since_last_activity": 999, "total_active_days": 0, LABEL: 1},
        {"longest_streak": 0},
    ),
    "silent after the cut-off": ([10, 5], {LABEL: 1}, {LABEL: 1}),
    "returns within the window": ([10, 5, -3], {LABEL: 0}, {LABEL: 0}),
    "only on the cut-off's day": (
        [0],
        {LABEL: 0},
        {LABEL: 1, "days_since_last_activity": 0, "current_streak": 0},
    ),
    "only a week later": ([-7], {LABEL: 1}, {LABEL: 0}),
    "only long ago": (
        [60, 50],
        {"activity_trend": 0, "active_days_last_30": 0},
        {"total_active_days": 2},
    ),
    "only lately": ([1, 2, 3, 4, 5], {"activity_trend": 1}, {"current_streak": 5}),
    "two runs and a repeat": (
        [1, 2, 5, 6, 7, 7],
        {"longest_streak": 3, "current_streak": 2, "avg_gap_between_sessions": 1.5},
        {"total_active_days": 5},
    ),
    "idle yesterday": ([2, 3], {"current_streak": 0}, {"current_streak": 0}),
    "today is not part of the current streak": (
        [0, 1, 2],
        {},
        {"longest_streak": 3, "current_streak": 2},
    ),
    "the edge of the week": (
        [7, 8],
        {"active_days_last_7": 1},
        {"active_days_last_7": 0},
    ),
    "a long streak": (
        range(100),
        {"current_streak": 99, "active_days_last_30": 30},
        {"active_days_last_30": 30},
    ),
}
PRACTISING, LAPSED, NEWCOMER = 101, 102, 103


def hours_before_cutoff(hours):
    return CUTOFF - timedelta(hours=hours)


@pytest.fixture(scope="module")
def raw(spark):
    base_row = {"user_id": PRACTISING, "loaded_at": CUTOFF}
    quizzes = [
        (2, 10, 500, "a"),
        (4, 10, 168, "a"),
        (None, 10, 100, ""),
        (9, 10, 1, None),
        (0, 10, 0, "b"),
    ]
    words = [
        (1, "mastered", 4, 3),
        (1, "mastered", 4, None),
        (None, "learning", 2, 2),
        (2, "Mastered", None, 1),
    ]
    listens = [(1, True, 5), (1, True, 6), (2, False, 5), (None, True, 5), (3, True, 0)]
    return make_raw_data(
        spark,
        dim_users=[
            *[make_student(user_id) for user_id in range(len(ACTIVITY_CASES))],
            make_student(PRACTISING, trial_ends_at=hours_before_cutoff(1)),
            make_student(LAPSED, trial_ends_at=hours_before_cutoff(1)),
            make_student(NEWCOMER, age_days=0),
            make_student(104, created_at=None),
        ],
        subscriptions=[
            {
                "subscription_id": 1,
                "user_id": PRACTISING,
                "status": "trialing",
                "cancel_at_period_end": True,
            },
            {
                "subscription_id": 2,
                "user_id": LAPSED,
                "current_period_end": hours_before_cutoff(30),
            },
        ],
        study_streaks=[
            row
            for n, case in enumerate(ACTIVITY_CASES.values())
            for row in make_study_days(n, *case[0])
        ],
        quiz_attempts=[
            base_row
            | {"attempt_id": -i, "score": score, "total_questions": total}
            | {"completed_at": hours_before_cutoff(age_hours), "quiz_mode": mode}
            for i, (score, total, age_hours, mode) in enumerate(quizzes)
        ],
        word_progress=[
            base_row
            | {
                "vocabulary_id": vocabulary_id,
                "status": status,
                "last_seen": hours_before_cutoff(1),
            }
            | {"attempts": attempts, "correct_attempts": correct_attempts}
            for vocabulary_id, status, attempts, correct_attempts in words
        ],
        writing_submissions=[
            base_row
            | {
                "submission_id": submission_id,
                "score": score,
                "submitted_at": hours_before_cutoff(5),
            }
            for submission_id, score in ((3, 8), (1, 2), (2, None))
        ],
        audio_progress=[
            base_row
            | {
                "audio_id": audio_id,
                "listened": listened,
                "listened_at": hours_before_cutoff(age_hours),
            }
            for audio_id, listened, age_hours in listens
        ],
        course_content=[
            {"content_id": content_id, "kind": "audio"} for content_id in range(4)
        ],
    )


@pytest.fixture(scope="module")
def at_midnight(raw):
    return collect_by_key(feature_matrix(raw, CUTOFF, window_days=7), "user_id")


@pytest.fixture(scope="module")
def at_noon(raw):
    return collect_by_key(feature_matrix(raw, NOON, window_days=7), "user_id")


def assert_row_contains(row, **expected):
    assert {name: row[name] for name in expected} == pytest.approx(expected)


@pytest.mark.parametrize("case", ACTIVITY_CASES)
def test_activity_features_and_label(at_midnight, at_noon, case):
    user_id = list(ACTIVITY_CASES).index(case)
    _, expected_at_midnight, expected_at_noon = ACTIVITY_CASES[case]
    assert_row_contains(at_midnight[user_id], **expected_at_midnight)
    assert_row_contains(at_noon[user_id], **expected_at_noon)


def test_matrix_has_32_features_and_no_nulls(at_midnight):
    assert len(FEATURES) == 32
    for row in at_midnight.values():
        assert list(row) == ["user_id", *FEATURES, LABEL] and None not in row.values()


def test_matrix_includes_only_accounts_created_before_cutoff(at_midnight, at_noon):
    assert set(at_noon) - set(at_midnight) == {NEWCOMER} and 104 not in at_noon


def test_quiz_trend_uses_attempt_order_and_skips_null_scores(at_midnight):
    row = at_midnight[PRACTISING]
    assert_row_contains(
        row,
        total_quizzes=3,
        avg_quiz_score_pct=0.5,
        quiz_score_trend=0.35,
        distinct_quiz_modes=2,
    )
    assert_row_contains(
        row, quizzes_last_7_days=3, quizzes_last_14_days=3, distinct_sections_quizzed=0
    )
    assert_row_contains(
        at_midnight[LAPSED], total_quizzes=0, avg_quiz_score_pct=0, quiz_score_trend=0
    )


def test_word_rows_are_not_deduplicated_and_empty_catalogue_size_defaults_to_one(
    at_midnight,
):
    row = at_midnight[PRACTISING]
    assert_row_contains(
        row,
        words_attempted=3,
        words_mastered=2,
        words_learning=1,
        avg_accuracy=0.6,
        vocab_coverage=3,
    )


def test_submission_ties_break_by_id_and_only_completed_audio_is_counted(at_midnight):
    assert_row_contains(
        at_midnight[PRACTISING],
        total_writing_submissions=2,
        avg_writing_score=5,
        writing_score_trend=6,
    )
    assert_row_contains(
        at_midnight[PRACTISING], audio_listened_count=1, audio_completion_rate=0.25
    )


def test_account_features(at_midnight):
    assert_row_contains(
        at_midnight[PRACTISING],
        has_subscription=1,
        is_trial_expired=0,
        is_subscription_cancelling=1,
    )
    assert_row_contains(
        at_midnight[LAPSED],
        has_subscription=0,
        is_trial_expired=1,
        days_until_sub_expires=-2,
    )
    assert_row_contains(
        at_midnight[0],
        account_age_days=60,
        is_trial_expired=0,
        days_until_sub_expires=-1,
    )


def test_per_user_cutoffs_match_shared_cutoffs(spark, raw):
    pairs = [
        {"user_id": user_id, "cutoff": cutoff}
        for user_id in range(110)
        for cutoff in (CUTOFF, NOON)
    ]
    user_cutoffs_df = create_local_df(
        spark, pairs, "user_id bigint, cutoff timestamp_ntz"
    )
    assert_same_rows(
        features_as_of(raw, user_cutoffs_df).collect(),
        build_feature_matrices(raw, [CUTOFF, NOON]).collect(),
    )


def test_multi_month_engagement_panel_matches_feature_matrices(raw):
    cutoffs = [CUTOFF + timedelta(days) for days in range(-70, 10)]
    panel_df = build_engagement_panel(
        raw.students, raw.streaks, cutoffs[0].date(), cutoffs[-1].date()
    )
    matrices_df = build_feature_matrices(raw, cutoffs).withColumn(
        "as_of_date", to_date("cutoff")
    )
    assert_same_rows(
        panel_df.collect(), matrices_df.select(*panel_df.columns).collect()
    )
