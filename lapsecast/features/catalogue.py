"""The names, order and types of the 32 features. Models depend on this order; add new features at the end."""

FEATURE_GROUPS = {
    "activity": {
        "days_since_last_activity": "bigint",
        "total_active_days": "bigint",
        "active_days_last_7": "bigint",
        "active_days_last_14": "bigint",
        "active_days_last_30": "bigint",
        "longest_streak": "bigint",
        "current_streak": "bigint",
        "avg_gap_between_sessions": "double",
        "activity_trend": "double",
    },
    "quiz": {
        "total_quizzes": "bigint",
        "avg_quiz_score_pct": "double",
        "quiz_score_trend": "double",
        "distinct_quiz_modes": "bigint",
        "distinct_sections_quizzed": "bigint",
        "quizzes_last_7_days": "bigint",
        "quizzes_last_14_days": "bigint",
    },
    "vocabulary": {
        "words_attempted": "bigint",
        "words_mastered": "bigint",
        "words_learning": "bigint",
        "mastery_rate": "double",
        "avg_accuracy": "double",
        "vocab_coverage": "double",
    },
    "writing": {
        "total_writing_submissions": "bigint",
        "avg_writing_score": "double",
        "writing_score_trend": "double",
    },
    "audio": {
        "audio_listened_count": "bigint",
        "audio_completion_rate": "double",
    },
    "account": {
        "account_age_days": "bigint",
        "is_trial_expired": "int",
        "has_subscription": "int",
        "is_subscription_cancelling": "int",
        "days_until_sub_expires": "bigint",
    },
}

FEATURE_TYPES = {
    name: data_type
    for group in FEATURE_GROUPS.values()
    for name, data_type in group.items()
}
FEATURES = tuple(FEATURE_TYPES)
FEATURE_TO_GROUP = {
    name: group for group, names in FEATURE_GROUPS.items() for name in names
}
FEATURE_TO_POSITION = {
    name: position for position, name in enumerate(FEATURES, start=1)
}

LABEL = "is_dropout"

# Sentinel value of `days_since_last_activity` for students with no study days.
NEVER_ACTIVE = 999

MATRIX_SCHEMA = ", ".join(
    [
        "user_id bigint",
        *[f"{name} {data_type}" for name, data_type in FEATURE_TYPES.items()],
    ]
)
LABELLED_MATRIX_SCHEMA = f"{MATRIX_SCHEMA}, {LABEL} int"
