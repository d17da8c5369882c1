"""Independent DuckDB SQL reference implementations of the source queries, run over views named after the tables."""

STUDENT_ROSTER = """
SELECT u.user_id, u.user_name AS name, u.email, u.created_at AS account_created, u.trial_ends_at,
       s.status AS subscription_status, s.stripe_price_id, s.current_period_end AS subscription_expires,
       s.cancel_at_period_end
FROM dim_users u
LEFT JOIN (
    SELECT * FROM subscriptions
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY current_period_start DESC NULLS LAST, subscription_id DESC) = 1
) s USING (user_id)
WHERE u.role = 'student'
"""

ELIGIBLE_STUDENTS = """
SELECT user_id, user_name AS name, email, created_at AS account_created, trial_ends_at
FROM dim_users
WHERE role = 'student' AND created_at < '2025-06-22'
"""

STREAKS_DATASET = "SELECT * FROM study_streaks"
QUIZZES_DATASET = "SELECT * RENAME (quiz_mode AS mode) FROM quiz_attempts"
WORDS_DATASET = "SELECT * FROM word_progress"
WRITING_DATASET = "SELECT * EXCLUDE (original_text) FROM writing_submissions"
AUDIO_DATASET = "SELECT * FROM audio_progress WHERE listened"

CONTENT_COUNTS = """
SELECT count(*) FILTER (kind = 'vocabulary') AS total_vocabulary, count(*) FILTER (kind = 'audio') AS total_audio,
       count(*) FILTER (kind = 'prompt') AS total_prompts, count(*) FILTER (kind = 'section') AS total_sections
FROM course_content
"""

TIMED_ACTIVITY = """
SELECT 'streaks' AS dataset, user_id, activity_date::TIMESTAMP AS happened, loaded_at FROM study_streaks
UNION ALL SELECT 'quizzes', user_id, completed_at, loaded_at FROM quiz_attempts
UNION ALL SELECT 'words', user_id, last_seen, loaded_at FROM word_progress
UNION ALL SELECT 'writing', user_id, submitted_at, loaded_at FROM writing_submissions
UNION ALL SELECT 'audio', user_id, listened_at, loaded_at FROM audio_progress WHERE listened
"""

RAW_SNAPSHOT_SUMMARY = f"""
WITH stored AS (
    {TIMED_ACTIVITY}
    UNION ALL SELECT 'students', user_id, created_at, NULL FROM dim_users WHERE role = 'student'
)
SELECT dataset, count(user_id) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(user_id) - count(happened) AS n_null_times, min(happened) AS first_time, max(happened) AS last_time
FROM (VALUES ('students'), ('streaks'), ('quizzes'), ('words'), ('writing'), ('audio')) names(dataset)
LEFT JOIN stored USING (dataset)
GROUP BY dataset
"""

EXACT_ACCOUNT_ROWS = f"""
SELECT dataset, user_id, count(*) AS account_rows, (sum(count(*)) OVER (PARTITION BY dataset))::BIGINT AS n_rows
FROM ({TIMED_ACTIVITY})
GROUP BY dataset, user_id
"""

VISIBLE_ACTIVITY = f"""
SELECT user_id, dataset,
       count(*) FILTER (happened < cutoff) AS n_visible,
       count(*) FILTER (happened >= cutoff) AS n_held_back,
       count(*) FILTER (happened IS NULL) AS n_undated,
       count(*) FILTER (happened < cutoff AND loaded_at > cutoff) AS n_loaded_late,
       max(happened) FILTER (happened < cutoff) AS last_visible_at
FROM ({TIMED_ACTIVITY})
JOIN (SELECT *, TIMESTAMP '2025-06-22' AS cutoff FROM dim_users) USING (user_id)
WHERE role = 'student' AND created_at < cutoff
GROUP BY user_id, dataset
"""

_UNKNOWN_USER = "user_id NOT IN (SELECT user_id FROM dim_users)"
_UNKNOWN_CONTENT = (
    "{0} IS NOT NULL AND {0} NOT IN (SELECT content_id FROM course_content)"
)
_VALIDATION_RULES = {
    "study_streaks": {"null_time": "activity_date IS NULL"},
    "quiz_attempts": {
        "null_time": "completed_at IS NULL",
        "unknown_content": _UNKNOWN_CONTENT.format("section_id"),
        "out_of_range": "total_questions < 1 OR score < 0 OR score > total_questions",
    },
    "word_progress": {
        "null_time": "last_seen IS NULL",
        "unknown_content": _UNKNOWN_CONTENT.format("vocabulary_id"),
        "out_of_range": "attempts < 0 OR correct_attempts < 0 OR correct_attempts > attempts",
    },
    "writing_submissions": {
        "null_time": "submitted_at IS NULL",
        "unknown_content": _UNKNOWN_CONTENT.format("prompt_id"),
        "out_of_range": "score < 1 OR score > 10",
    },
    "audio_progress": {
        "null_time": "listened AND listened_at IS NULL",
        "unknown_content": _UNKNOWN_CONTENT.format("audio_id"),
    },
}

SOURCE_VIOLATION_COUNTS = "\nUNION ALL\n".join(
    [
        f"""SELECT '{table}' AS table_name, '{rule}' AS rule, (SELECT count(*) FROM {table}) AS n_rows,
                   (SELECT count(*) FROM {table} WHERE {condition}) AS n_failed"""
        for table, rules in _VALIDATION_RULES.items()
        for rule, condition in (rules | {"unknown_user": _UNKNOWN_USER}).items()
    ]
    + [f"""SELECT '{table}', 'repeated_row', count(*),
                   count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))
            FROM {table}""" for table in _VALIDATION_RULES]
)

REQUEST_TIMES_IN_UTC = """
WITH parts AS (
    SELECT request_id,
           regexp_extract(
               sent_at,
               '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:T([0-9]{2}):([0-9]{2}):([0-9]{2})(?:Z|([+-])([0-9]{2}):([0-9]{2}))?)?$',
               ['day', 'h', 'm', 's', 'sign', 'zone_h', 'zone_m']) AS part
    FROM api_requests
), numbers AS (
    SELECT request_id, try_cast(part.day AS DATE) AS sent_date, if(part.sign = '-', -1, 1) AS direction,
           coalesce(try_cast(part.h AS INT), 0) AS h, coalesce(try_cast(part.m AS INT), 0) AS m,
           coalesce(try_cast(part.s AS INT), 0) AS s, coalesce(try_cast(part.zone_h AS INT), 0) AS zone_h,
           coalesce(try_cast(part.zone_m AS INT), 0) AS zone_m
    FROM parts
), instants AS (
    SELECT request_id,
           CASE WHEN h < 24 AND m < 60 AND s < 60 AND zone_m < 60 AND zone_h * 60 + zone_m <= 18 * 60
                THEN sent_date + to_seconds(h * 3600 + m * 60 + s - direction * (zone_h * 3600 + zone_m * 60))
           END AS sent_utc
    FROM numbers
)
SELECT request_id, sent_utc, sent_utc::DATE::TIMESTAMP AS sent_day, strftime(sent_utc, '%H:%M:%S') AS time_of_day
FROM instants
"""

DISTINCT_STUDY_DAYS = """
SELECT user_id, activity_date, min(loaded_at) AS loaded_at,
       CASE WHEN min(loaded_at) < '2025-06-16' THEN 1 WHEN min(loaded_at) < '2025-06-23' THEN 2 ELSE 3 END AS batch_no
FROM study_streaks
WHERE activity_date IS NOT NULL
GROUP BY user_id, activity_date
"""

LATEST_WORD_STATES = """
SELECT user_id, vocabulary_id, status, attempts, correct_attempts, last_seen, loaded_at
FROM word_progress
WHERE vocabulary_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, vocabulary_id
    ORDER BY last_seen DESC NULLS LAST, attempts DESC NULLS LAST, loaded_at DESC,
             correct_attempts DESC NULLS LAST, status DESC NULLS LAST) = 1
"""

WATERMARK_LOSSES = """
WITH marks AS (
    SELECT load_at, (SELECT max(listened_at) FROM audio_progress WHERE loaded_at <= load_at) AS watermark
    FROM generate_series(TIMESTAMP '2025-06-09', TIMESTAMP '2025-06-30', INTERVAL 7 DAY) loads(load_at)
), loads AS (
    SELECT *, coalesce(lag(watermark) OVER (ORDER BY load_at), TIMESTAMP '-infinity') AS mark_before FROM marks
), counted AS (
    SELECT load_at, watermark, count(listened_at) AS n_dated, count(user_id) - count(listened_at) AS n_undated,
           count(*) FILTER (listened_at > mark_before) AS n_appended,
           count(*) FILTER (listened_at > mark_before AND listened) AS n_listened
    FROM loads LEFT JOIN audio_progress ON loaded_at <= load_at
    GROUP BY load_at, watermark
)
SELECT load_at, n_appended, n_listened, (sum(n_appended) OVER so_far)::BIGINT AS n_target, watermark, n_undated,
       (n_dated - sum(n_appended) OVER so_far)::BIGINT AS n_missed
FROM counted
WINDOW so_far AS (ORDER BY load_at)
"""

PURGE_COUNTS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, count(*) AS n_before, count(*) FILTER (gone) AS n_removed,
       count(DISTINCT user_id) FILTER (gone) AS n_users_removed, count(*) FILTER (NOT gone) AS n_after,
       count(DISTINCT user_id) FILTER (NOT gone) AS n_users_after
FROM (SELECT user_id, user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM dim_users) AS gone FROM {table})
"""
    for table in (
        *(
            "subscriptions",
            "study_streaks",
            "quiz_attempts",
            "word_progress",
            "writing_submissions",
            "audio_progress",
        ),
        *("prediction_log", "prediction_snapshots", "api_requests"),
    )
)
