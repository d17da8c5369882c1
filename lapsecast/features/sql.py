"""Independent reference implementations of the feature queries in DuckDB SQL, over views named after the tables.

These queries join each (student, cutoff) pair to all of that student's rows, which is simple but only suitable for
small datasets.
"""

from lapsecast.features.catalogue import FEATURE_GROUPS, FEATURES
from lapsecast.sources.sql import STUDENT_ROSTER, TIMED_ACTIVITY


def matrix_sql_for_pairs(probes: str) -> str:
    """Return SQL for cutoff, user_id, the features and the 7-day label, given a query of distinct (user_id, cutoff) pairs."""
    return f"""
WITH spine AS (
    SELECT * FROM ({probes}) JOIN ({STUDENT_ROSTER}) USING (user_id) WHERE account_created < cutoff
), study_days AS (
    SELECT *, day - (row_number() OVER in_order)::INT AS island, day - lag(day) OVER in_order AS gap
    FROM (SELECT DISTINCT user_id, cutoff, activity_date AS day
          FROM spine JOIN study_streaks USING (user_id) WHERE activity_date < cutoff)
    WINDOW in_order AS (PARTITION BY user_id, cutoff ORDER BY day)
), activity AS (
    SELECT user_id, cutoff, cutoff::DATE - max(day) AS idle, count(*) AS n,
           count(*) FILTER (day >= cutoff - INTERVAL 7 DAY) AS n7,
           count(*) FILTER (day >= cutoff - INTERVAL 14 DAY) AS n14,
           count(*) FILTER (day >= cutoff - INTERVAL 30 DAY) AS n30,
           max(streak) AS longest, max(streak) FILTER (day = cutoff::DATE - 1) AS latest, avg(gap) AS gap
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id, cutoff, island ORDER BY day) AS streak FROM study_days)
    GROUP BY user_id, cutoff
), attempts AS (
    SELECT cutoff, q.*, CASE WHEN total_questions > 0 THEN score / total_questions ELSE 0 END AS fraction
    FROM spine JOIN quiz_attempts q USING (user_id) WHERE completed_at < cutoff
), quizzes AS (
    SELECT user_id, cutoff, count(score) AS n, avg(fraction) AS mean,
           CASE WHEN count(fraction) > 1 THEN regr_slope(fraction, place) END AS slope,
           count(DISTINCT quiz_mode) AS modes, count(DISTINCT section_id) AS sections,
           count(*) FILTER (completed_at >= cutoff - INTERVAL 7 DAY) AS n7,
           count(*) FILTER (completed_at >= cutoff - INTERVAL 14 DAY) AS n14
    FROM (SELECT *, row_number() OVER (
              PARTITION BY user_id, cutoff, fraction IS NULL ORDER BY completed_at, attempt_id) AS place
          FROM attempts)
    GROUP BY user_id, cutoff
), words AS (
    SELECT user_id, cutoff, count(vocabulary_id) AS n, count(*) FILTER (status = 'mastered') AS mastered,
           count(*) FILTER (status = 'learning') AS learning,
           CASE WHEN sum(attempts) > 0 THEN sum(correct_attempts) / sum(attempts) END AS accuracy
    FROM spine JOIN word_progress USING (user_id) WHERE last_seen < cutoff
    GROUP BY user_id, cutoff
), writing AS (
    SELECT user_id, cutoff, count(*) AS n, avg(score) AS mean,
           CASE WHEN count(*) > 1 THEN regr_slope(score, place) END AS slope
    FROM (SELECT user_id, cutoff, score,
                 row_number() OVER (PARTITION BY user_id, cutoff ORDER BY submitted_at, submission_id) AS place
          FROM spine JOIN writing_submissions USING (user_id) WHERE submitted_at < cutoff AND score IS NOT NULL)
    GROUP BY user_id, cutoff
), audio AS (
    SELECT user_id, cutoff, count(DISTINCT audio_id) AS n
    FROM spine JOIN audio_progress USING (user_id) WHERE listened AND listened_at < cutoff
    GROUP BY user_id, cutoff
), returned AS (
    SELECT DISTINCT user_id, cutoff, 0 AS is_dropout
    FROM spine JOIN study_streaks USING (user_id)
    WHERE activity_date >= cutoff AND activity_date < cutoff + INTERVAL 7 DAY
)
SELECT cutoff, user_id,
       coalesce(a.idle, 999) AS days_since_last_activity,
       coalesce(a.n, 0) AS total_active_days,
       coalesce(a.n7, 0) AS active_days_last_7,
       coalesce(a.n14, 0) AS active_days_last_14,
       coalesce(a.n30, 0) AS active_days_last_30,
       coalesce(a.longest, 0) AS longest_streak,
       coalesce(a.latest, 0) AS current_streak,
       coalesce(a.gap, 0) AS avg_gap_between_sessions,
       CASE WHEN a.n30 > 0 THEN a.n7 / a.n30 ELSE 0 END AS activity_trend,
       coalesce(q.n, 0) AS total_quizzes,
       coalesce(q.mean, 0) AS avg_quiz_score_pct,
       CASE WHEN abs(q.slope) >= 1e-12 THEN q.slope ELSE 0 END AS quiz_score_trend,
       coalesce(q.modes, 0) AS distinct_quiz_modes,
       coalesce(q.sections, 0) AS distinct_sections_quizzed,
       coalesce(q.n7, 0) AS quizzes_last_7_days,
       coalesce(q.n14, 0) AS quizzes_last_14_days,
       coalesce(v.n, 0) AS words_attempted,
       coalesce(v.mastered, 0) AS words_mastered,
       coalesce(v.learning, 0) AS words_learning,
       CASE WHEN v.n > 0 THEN v.mastered / v.n ELSE 0 END AS mastery_rate,
       coalesce(v.accuracy, 0) AS avg_accuracy,
       coalesce(v.n, 0) / (SELECT greatest(count(*), 1) FROM course_content WHERE kind = 'vocabulary')
           AS vocab_coverage,
       coalesce(w.n, 0) AS total_writing_submissions,
       coalesce(w.mean, 0) AS avg_writing_score,
       CASE WHEN abs(w.slope) >= 1e-12 THEN w.slope ELSE 0 END AS writing_score_trend,
       coalesce(l.n, 0) AS audio_listened_count,
       coalesce(l.n, 0) / (SELECT greatest(count(*), 1) FROM course_content WHERE kind = 'audio')
           AS audio_completion_rate,
       floor(date_diff('microsecond', account_created, cutoff) / 86400000000)::BIGINT AS account_age_days,
       CASE WHEN subscription_status IN ('active', 'trialing') THEN 0 WHEN trial_ends_at < cutoff THEN 1 ELSE 0 END
           AS is_trial_expired,
       CASE WHEN subscription_status IN ('active', 'trialing') THEN 1 ELSE 0 END AS has_subscription,
       CASE WHEN cancel_at_period_end THEN 1 ELSE 0 END AS is_subscription_cancelling,
       coalesce(floor(date_diff('microsecond', cutoff, subscription_expires) / 86400000000), -1)::BIGINT
           AS days_until_sub_expires,
       coalesce(r.is_dropout, 1) AS is_dropout
FROM spine
LEFT JOIN activity a USING (user_id, cutoff)
LEFT JOIN quizzes q USING (user_id, cutoff)
LEFT JOIN words v USING (user_id, cutoff)
LEFT JOIN writing w USING (user_id, cutoff)
LEFT JOIN audio l USING (user_id, cutoff)
LEFT JOIN returned r USING (user_id, cutoff)
"""


def matrix_sql_at_cutoffs(*cutoffs: str) -> str:
    """Return `matrix_sql_for_pairs` for all students at each of the cutoffs."""
    return matrix_sql_for_pairs(
        f"SELECT user_id, unnest({list(cutoffs)}::TIMESTAMP[]) AS cutoff FROM dim_users"
    )


def unpivot_features_sql(matrix_sql: str, id_columns: str) -> str:
    """Return SQL that unpivots a matrix query to one row per student and feature: `id_columns`, feature and value."""
    values_sql = ", ".join(f"{name}::DOUBLE" for name in FEATURES)
    return f"SELECT {id_columns}, unnest({list(FEATURES)}) AS feature, unnest([{values_sql}]) AS value FROM ({matrix_sql})"


TRAINING_MATRIX = (
    f"SELECT * EXCLUDE (cutoff) FROM ({matrix_sql_at_cutoffs('2025-06-22')})"
)


def _feature_group_sql(group_name: str) -> str:
    return f"SELECT user_id, {', '.join(FEATURE_GROUPS[group_name])} FROM ({TRAINING_MATRIX})"


ACTIVITY_FEATURES = _feature_group_sql("activity")
QUIZ_FEATURES = _feature_group_sql("quiz")
VOCABULARY_FEATURES = _feature_group_sql("vocabulary")
WRITING_FEATURES = _feature_group_sql("writing")
AUDIO_FEATURES = _feature_group_sql("audio")
ACCOUNT_FEATURES = _feature_group_sql("account")

FORWARD_LABEL = f"SELECT user_id, is_dropout FROM ({TRAINING_MATRIX})"

MIDDAY_VECTORS = f"""
SELECT user_id, [{", ".join(f"{name}::DOUBLE" for name in FEATURES)}] AS features
FROM ({matrix_sql_at_cutoffs("2025-06-24 10:00:00")})
"""

_WEEKLY_CUTOFFS = """
SELECT user_id, unnest(generate_series(TIMESTAMP '2025-05-05', TIMESTAMP '2025-06-23', INTERVAL 7 DAY)) AS cutoff
FROM dim_users
"""

WEEKLY_MATRICES = f"SELECT cutoff::DATE AS cutoff_date, * EXCLUDE (cutoff) FROM ({matrix_sql_for_pairs(_WEEKLY_CUTOFFS)})"

REFRESHED_MATRIX = f"""
SELECT user_id,
       user_id IN (SELECT user_id FROM ({TIMED_ACTIVITY}) WHERE loaded_at > '2025-06-22' AND happened < '2025-06-22')
           AS refreshed,
       (SELECT coalesce(DATE '2025-06-22' - max(activity_date), 999) FROM study_streaks s
        WHERE s.user_id = m.user_id AND activity_date < '2025-06-22' AND loaded_at <= '2025-06-22')
           AS old_days_since_last_activity,
       (SELECT count(score) FROM quiz_attempts q
        WHERE q.user_id = m.user_id AND completed_at < '2025-06-22' AND loaded_at <= '2025-06-22')
           AS old_total_quizzes,
       m.* EXCLUDE (user_id, is_dropout)
FROM ({TRAINING_MATRIX}) m
"""

SINGLE_FEATURE_RANKING = f"""
WITH labelled AS (
    SELECT feature, round(value, 9) AS value, unnest(['forward', 'same_time']) AS label_kind,
           unnest([is_dropout, silent]) AS y
    FROM ({unpivot_features_sql(TRAINING_MATRIX, "is_dropout, (days_since_last_activity >= 7)::INT AS silent")})
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature, label_kind ORDER BY value)
              + (count(*) OVER (PARTITION BY feature, label_kind, value) - 1) / 2 AS mid_rank
    FROM labelled
)
SELECT feature, label_kind, count(*) FILTER (y = 1) AS n_positive, count(*) FILTER (y = 0) AS n_negative,
       (sum(mid_rank * y) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS roc_auc,
       greatest(roc_auc, 1 - roc_auc) AS strength,
       coalesce(roc_auc IN (0, 1), false) AS leaks
FROM ranked
GROUP BY feature, label_kind
"""
