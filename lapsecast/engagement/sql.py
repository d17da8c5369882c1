"""Independent DuckDB SQL reference implementations of the engagement queries, over views named after the tables."""

from lapsecast.features.sql import matrix_sql_for_pairs

DAILY_ACTIVE_USERS = """
SELECT (row_number() OVER (ORDER BY activity_date DESC NULLS LAST))::INT AS day_rank, activity_date,
       count(DISTINCT user_id) AS n_users
FROM study_streaks
GROUP BY activity_date
"""

EXACT_TRAILING_USERS = """
SELECT d.activity_date, count(*) FILTER (s.activity_date = d.activity_date) AS n_rows,
       count(DISTINCT user_id) FILTER (s.activity_date = d.activity_date) AS users_1d,
       count(DISTINCT user_id) FILTER (s.activity_date > d.activity_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d
FROM (SELECT DISTINCT activity_date FROM study_streaks) d
JOIN study_streaks s ON s.activity_date BETWEEN d.activity_date - 29 AND d.activity_date
GROUP BY d.activity_date
"""

STUDY_RUNS = """
WITH days AS (
    SELECT *, activity_date - (row_number() OVER (PARTITION BY user_id ORDER BY activity_date))::INT AS island
    FROM (SELECT DISTINCT user_id, activity_date FROM study_streaks WHERE activity_date IS NOT NULL)
), runs AS (
    SELECT user_id, min(activity_date) AS start_date, max(activity_date) AS end_date, count(*)::INT AS length_days
    FROM days GROUP BY user_id, island
)
SELECT *, (row_number() OVER in_order)::INT AS run_no,
       (start_date - lag(end_date) OVER in_order - 1)::INT AS idle_days_before,
       row_number() OVER (PARTITION BY user_id ORDER BY length_days DESC, start_date) = 1 AS is_longest
FROM runs
WINDOW in_order AS (PARTITION BY user_id ORDER BY start_date)
"""

_JUNE_DAILY_CUTOFFS = """
SELECT user_id, unnest(generate_series(TIMESTAMP '2025-06-01', TIMESTAMP '2025-06-30', INTERVAL 1 DAY)) AS cutoff
FROM dim_users
"""

ENGAGEMENT_PANEL = f"""
SELECT cutoff::DATE AS as_of_date, user_id, active_days_last_7, active_days_last_14, active_days_last_30,
       activity_trend, current_streak
FROM ({matrix_sql_for_pairs(_JUNE_DAILY_CUTOFFS)})
"""

CUTOFF_EVALUATION = """
WITH days AS (
    SELECT day::DATE AS day, count(DISTINCT user_id) AS users
    FROM generate_series(DATE '2025-01-01', DATE '2025-07-06', INTERVAL 1 DAY) calendar(day)
    LEFT JOIN study_streaks ON activity_date = day::DATE
    GROUP BY 1
), measured AS (
    SELECT c.day AS cutoff_date,
           (SELECT count(*) FROM dim_users WHERE role = 'student' AND created_at < c.day) AS n_students,
           (SELECT count(DISTINCT user_id) FROM dim_users JOIN study_streaks USING (user_id)
            WHERE role = 'student' AND created_at < c.day AND activity_date BETWEEN c.day AND c.day + 6) AS n_active,
           (SELECT min(users) FROM days d WHERE d.day BETWEEN c.day AND c.day + 6) AS min_daily_users,
           (SELECT avg(users) FROM days d WHERE d.day BETWEEN c.day - 7 AND c.day - 1) AS prior_daily_users,
           coalesce(c.day + 6 <= (SELECT max(activity_date) FROM study_streaks), false) AS observed
    FROM days c
    WHERE c.day BETWEEN '2025-01-08' AND '2025-06-30'
)
SELECT cutoff_date, n_students, n_students - n_active AS n_dropouts,
       n_dropouts / nullif(n_students, 0) AS dropout_rate, min_daily_users, prior_daily_users, observed,
       observed AND min_daily_users > 0 AND 2 * min_daily_users >= prior_daily_users
           AND n_dropouts > 0 AND n_active > 0 AS usable
FROM measured
"""

LABEL_CORRECTIONS = """
WITH grid AS (
    SELECT cutoff::DATE AS cutoff_date, unnest([0, 1, 3, 7]) AS wait_days
    FROM generate_series(DATE '2025-01-06', DATE '2025-06-02', INTERVAL 7 DAY) mondays(cutoff)
), students AS (
    SELECT cutoff_date, wait_days, u.user_id, min(s.loaded_at) AS known_at
    FROM grid
    LEFT JOIN dim_users u ON role = 'student' AND created_at < cutoff_date
    LEFT JOIN study_streaks s ON s.user_id = u.user_id AND activity_date BETWEEN cutoff_date AND cutoff_date + 6
    GROUP BY ALL
)
SELECT cutoff_date, wait_days, count(user_id) AS n_students, n_students - count(known_at) AS n_dropouts_final,
       n_students - count(*) FILTER (known_at <= cutoff_date + 7 + wait_days) AS n_dropouts_then,
       n_dropouts_then - n_dropouts_final AS n_changed, n_changed / greatest(n_students, 1) AS changed_share
FROM students
GROUP BY cutoff_date, wait_days
"""
