"""Independent DuckDB SQL reference queries for the jobs that do not train a model."""

from lapsecast.features.sql import matrix_sql_for_pairs
from lapsecast.models.sql import PROMOTION_HISTORY
from lapsecast.monitoring.sql import metrics_sql, outcomes_sql
from lapsecast.scoring.sql import (
    CURRENT_MATRIX,
    PREDICTION_RECORDS,
    risk_factors_sql,
    scores_sql,
)
from lapsecast.serving.sql import CACHED_SERVINGS, LIVE_SERVINGS, appended_log_sql

PUBLISHED_PREDICTIONS = f"""
SELECT user_id, name, email, dropout_probability, risk_level, risk_rank, factor_feature AS top_factors,
       days_since_last_activity, total_quizzes, words_mastered, current_streak, has_subscription, recommendation,
       total_students, generated_at
FROM ({PREDICTION_RECORDS})
"""

SCORES_AFTER_ROLLBACK = f"""
WITH known AS MATERIALIZED ({CURRENT_MATRIX}), stages AS MATERIALIZED (
    SELECT model_versions.*, stage FROM model_versions JOIN ({PROMOTION_HISTORY}) USING (version) WHERE promoted
), replaced AS (
    FROM stages WHERE stage = 'Production'
), restored AS (
    FROM stages ORDER BY stage = 'Archived' DESC, version DESC LIMIT 1
), top AS (
    SELECT user_id, list(feature ORDER BY factor_rank) AS features
    FROM ({risk_factors_sql("FROM known", "FROM restored")}) WHERE is_top GROUP BY user_id
)
SELECT user_id, n.dropout_probability, n.risk_level,
       row_number() OVER (ORDER BY n.dropout_probability DESC, user_id) AS risk_rank,
       coalesce(features, []) AS top_factors, o.dropout_probability AS previous_probability,
       o.risk_level AS previous_level, o.version AS replaced_version, n.version AS restored_version,
       (SELECT max(version) + 1 FROM model_versions) AS new_version
FROM ({scores_sql("FROM known", "FROM restored")}) n
JOIN ({scores_sql("FROM known", "FROM replaced")}) o USING (user_id)
LEFT JOIN top USING (user_id)
"""

ACCURACY_AFTER_SERVING = f"""
WITH whole_log AS MATERIALIZED ({appended_log_sql(f"{CACHED_SERVINGS} UNION ALL {LIVE_SERVINGS}")}), volumes AS (
    SELECT model_version, source, count(*) AS n_logged, count(*) - count(log_id) AS n_new FROM whole_log GROUP BY ALL
)
SELECT volumes.*, coalesce(n_predictions, 0) AS n_matured,
       coalesce(COLUMNS('^(tp|fp|fn|tn|accuracy|precision|recall|f1)$'), 0) AS '\\1', roc_auc
FROM volumes
LEFT JOIN ({metrics_sql(outcomes_sql(3, "FROM whole_log"), "model_version, source")}) USING (model_version, source)
"""

_DAILY_VERSIONS = """
SELECT cutoff, version
FROM generate_series(TIMESTAMP '2025-05-01 10:00', TIMESTAMP '2025-06-29 10:00', INTERVAL 1 DAY) days(cutoff)
JOIN model_versions ON registered_at <= cutoff
QUALIFY row_number() OVER (
    PARTITION BY cutoff ORDER BY cv_f1_mean DESC NULLS LAST, if(cv_f1_mean IS NULL, -version, version)) = 1
"""

_DAILY_MATRICES = matrix_sql_for_pairs(
    f"SELECT user_id, cutoff FROM dim_users, ({_DAILY_VERSIONS})"
)
_SERVING_VERSIONS = (
    f"FROM model_versions WHERE version IN (SELECT version FROM ({_DAILY_VERSIONS}))"
)

DAILY_REPLAY = f"""
WITH scores AS MATERIALIZED (
    SELECT cutoff::DATE AS run_date, version, model_version, dropout_probability, risk_level, (NOT EXISTS (
        FROM study_streaks s WHERE s.user_id = r.user_id AND activity_date - cutoff::DATE BETWEEN 1 AND 7
    ))::INT AS actual_dropout
    FROM ({scores_sql(_DAILY_MATRICES, _SERVING_VERSIONS)}) r JOIN ({_DAILY_VERSIONS}) USING (cutoff, version)
)
SELECT days.*, tp, fp, fn, tn, f1, roc_auc
FROM (SELECT run_date, version, count(*) AS n_students, count(*) FILTER (risk_level = 'high') AS high_risk_count,
             count(*) FILTER (risk_level = 'medium') AS medium_risk_count,
             count(*) FILTER (risk_level = 'low') AS low_risk_count, avg(dropout_probability) AS mean_probability
      FROM scores GROUP BY ALL) days
LEFT JOIN ({metrics_sql("FROM scores WHERE run_date <= '2025-06-22'", "run_date")}) USING (run_date)
"""
