"""Declared schemas of the source tables. Timestamps are timezone-naive UTC."""

TABLE_SCHEMAS = {
    "dim_users": """
        user_id bigint, user_name string, email string, role string,
        created_at timestamp_ntz, trial_ends_at timestamp_ntz""",
    "subscriptions": """
        subscription_id bigint, user_id bigint, stripe_price_id string, status string,
        current_period_start timestamp_ntz, current_period_end timestamp_ntz, cancel_at_period_end boolean""",
    "study_streaks": """
        user_id bigint, activity_date date, loaded_at timestamp_ntz""",
    "quiz_attempts": """
        attempt_id bigint, user_id bigint, section_id bigint, quiz_mode string, score bigint,
        total_questions bigint, completed_at timestamp_ntz, score_pct double, performance_tier string,
        loaded_at timestamp_ntz""",
    "word_progress": """
        user_id bigint, vocabulary_id bigint, status string, attempts bigint, correct_attempts bigint,
        last_seen timestamp_ntz, accuracy_rate double, loaded_at timestamp_ntz""",
    "writing_submissions": """
        submission_id bigint, user_id bigint, prompt_id bigint, original_text string, score bigint,
        submitted_at timestamp_ntz, word_count bigint, loaded_at timestamp_ntz""",
    "audio_progress": """
        user_id bigint, audio_id bigint, listened boolean, listened_at timestamp_ntz, loaded_at timestamp_ntz""",
    "course_content": """
        content_id bigint, kind string, section_id bigint, title string""",
    "prediction_log": """
        log_id bigint, logged_at timestamp_ntz, user_id bigint, dropout_probability double, risk_level string,
        model_version string, source string, endpoint string, days_since_last_activity bigint,
        has_subscription boolean""",
    "prediction_snapshots": """
        run_stamp string, written_at timestamp_ntz, user_id bigint, record_json string""",
    "api_requests": """
        request_id bigint, requested_at timestamp_ntz, endpoint string, user_id bigint, risk_level string,
        page_limit bigint, fresh boolean, sent_at string""",
    "model_versions": """
        version bigint, model_version string, run_id string, registered_at timestamp_ntz, cv_f1_mean double,
        intercept double, stumps array<struct<feature string, split double, below double, above double>>,
        importances array<struct<feature string, importance double>>""",
}
