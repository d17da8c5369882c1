"""Independent DuckDB reference SQL for the scoring queries, run against views named after the tables."""

from lapsecast.features.sql import unpivot_features_sql, matrix_sql_at_cutoffs
from lapsecast.models.sql import CHAMPION
from lapsecast.scoring.rules import GENERAL_ADVICE, RULES, URGENT_PREFIX

CURRENT_MATRIX = matrix_sql_at_cutoffs("2025-06-30")


def scores_sql(matrix_sql: str, versions_sql: str = CHAMPION) -> str:
    """The rows of a matrix query once per model version, with the unrounded `p`, dropout_probability and risk_level."""
    return f"""
WITH matrix AS MATERIALIZED ({matrix_sql}), models AS ({versions_sql}), terms AS (
    SELECT version, cutoff, user_id, sum(CASE WHEN value < split THEN below ELSE above END) AS total
    FROM ({unpivot_features_sql("FROM matrix", "cutoff, user_id")})
    JOIN (SELECT version, unnest(stumps, recursive := true) FROM models) USING (feature)
    WHERE split IS NOT NULL AND below IS NOT NULL AND above IS NOT NULL
    GROUP BY ALL
)
SELECT matrix.*, version, model_version, 1 / (1 + exp(-intercept - coalesce(total, 0))) AS p,
       printf('%.4f', p)::DOUBLE AS dropout_probability,
       CASE WHEN p >= 0.7 THEN 'high' WHEN p >= 0.4 THEN 'medium' ELSE 'low' END AS risk_level
FROM matrix JOIN models ON true LEFT JOIN terms USING (version, cutoff, user_id)
"""


def _sql_string_literal(value: str | None) -> str:
    return "NULL" if value is None else f"$${value}$$"


CHAMPION_SCORES = f"""
SELECT user_id, dropout_probability, risk_level,
       row_number() OVER (ORDER BY dropout_probability DESC, user_id) AS risk_rank, model_version
FROM ({scores_sql(CURRENT_MATRIX)})
"""


def risk_factors_sql(matrix_sql: str, version_sql: str = CHAMPION) -> str:
    """Build SQL for the triggered rules per cutoff and user_id, weighted by one model version's feature importances."""
    return f"""
WITH limits(rule_no, feature, direction, threshold) AS (VALUES
    (1, 'days_since_last_activity', 1, 3::DOUBLE), (2, 'active_days_last_7', -1, 3), (3, 'active_days_last_14', -1, 5),
    (4, 'current_streak', -1, 3), (5, 'avg_gap_between_sessions', 1, 3), (6, 'activity_trend', -1, 0.3),
    (7, 'total_quizzes', -1, 5), (8, 'avg_quiz_score_pct', -1, 0.6), (9, 'words_mastered', -1, 10),
    (10, 'mastery_rate', -1, 0.3), (11, 'total_writing_submissions', -1, 2), (12, 'is_trial_expired', 1, 0),
    (13, 'has_subscription', -1, 1)
), weights AS (
    SELECT DISTINCT ON (entry.feature) entry.feature, entry.importance
    FROM (SELECT unnest(importances) AS entry, generate_subscripts(importances, 1) AS place FROM ({version_sql}))
    ORDER BY entry.feature, place
), broken AS (
    SELECT cutoff, user_id, feature, value, threshold, rule_no,
           printf('%.4f', abs(value - threshold) / greatest(threshold, 1) * coalesce(importance, 0))::DOUBLE AS severity
    FROM (SELECT * REPLACE (printf('%.9f', value)::DOUBLE AS value) FROM ({unpivot_features_sql(matrix_sql, "cutoff, user_id")}))
    JOIN limits USING (feature) LEFT JOIN weights USING (feature)
    WHERE sign(value - threshold) = direction
)
SELECT * EXCLUDE (rule_no),
       (row_number() OVER (PARTITION BY cutoff, user_id ORDER BY severity DESC, rule_no))::INT AS factor_rank,
       factor_rank <= 5 AS is_top
FROM broken
"""


def _factor_messages_sql(matrix_sql: str) -> str:
    return f"""
WITH templates(feature, template) AS (
    VALUES {", ".join(f"('{rule.feature}', {_sql_string_literal(rule.message)})" for rule in RULES)}
), scaled AS (
    SELECT *, round(value * 1e9)::HUGEINT AS billionths,
           if(feature = 'avg_gap_between_sessions', 100000000, 10000000) AS unit,
           billionths // unit + (2 * (billionths % unit) + billionths // unit % 2 > unit)::INT AS units
    FROM ({risk_factors_sql(matrix_sql)}) WHERE is_top
)
SELECT *, CASE WHEN feature IN ('activity_trend', 'avg_quiz_score_pct', 'mastery_rate') THEN units || '%'
               WHEN feature = 'avg_gap_between_sessions' THEN (units // 10) || '.' || (units % 10)
               WHEN feature NOT IN ('is_trial_expired', 'has_subscription') THEN value::BIGINT::VARCHAR END AS shown,
       replace(template, '{{}}', coalesce(shown, '')) AS message
FROM scaled JOIN templates USING (feature)
"""


def _recommendations_sql(matrix_sql: str) -> str:
    advice_by_key = GENERAL_ADVICE | {rule.feature: rule.advice for rule in RULES}
    return f"""
WITH sentences(advice, sentence) AS (
    VALUES {", ".join(f"('{key}', {_sql_string_literal(text)})" for key, text in advice_by_key.items())}
), advised AS (
    SELECT cutoff, user_id, risk_level, feature AS top_factor,
           CASE WHEN risk_level = 'low' THEN 'engaged' WHEN feature IS NULL THEN 'monitor'
                WHEN feature IN ('active_days_last_14', 'mastery_rate', 'total_writing_submissions') THEN 'generic'
                ELSE feature END AS advice,
           risk_level = 'high' AND feature IS NOT NULL AS urgent
    FROM ({scores_sql(matrix_sql)}) LEFT JOIN (FROM ({risk_factors_sql(matrix_sql)}) WHERE factor_rank = 1) USING (cutoff, user_id)
)
SELECT advised.*, if(urgent, {_sql_string_literal(URGENT_PREFIX)}, '') || sentence AS recommendation
FROM advised JOIN sentences USING (advice)
"""


def records_for(matrix_sql: str) -> str:
    """Build SQL for the full prediction record of each feature row, using its cutoff as `generated_at`."""
    return f"""
WITH known AS MATERIALIZED ({matrix_sql}), top AS (
    SELECT cutoff, user_id, list(feature ORDER BY factor_rank) AS features,
           list(printf('%.2f', value)::DOUBLE ORDER BY factor_rank) AS amounts,
           list(threshold ORDER BY factor_rank) AS thresholds, list(severity ORDER BY factor_rank) AS severities,
           list(message ORDER BY factor_rank) AS messages
    FROM ({_factor_messages_sql("FROM known")})
    GROUP BY cutoff, user_id
)
SELECT user_id, user_name AS name, email, dropout_probability, s.risk_level,
       row_number() OVER (PARTITION BY cutoff ORDER BY dropout_probability DESC, user_id) AS risk_rank,
       days_since_last_activity, total_quizzes, words_mastered, current_streak,
       has_subscription = 1 AS has_subscription, recommendation,
       count(*) OVER (PARTITION BY cutoff) AS total_students, cutoff AS generated_at,
       coalesce(features, []) AS factor_feature, coalesce(amounts, []) AS factor_value,
       coalesce(thresholds, []) AS factor_threshold, coalesce(severities, []) AS factor_severity,
       coalesce(messages, []) AS factor_message
FROM ({scores_sql("FROM known")}) s
JOIN dim_users USING (user_id)
JOIN ({_recommendations_sql("FROM known")}) USING (cutoff, user_id)
LEFT JOIN top USING (cutoff, user_id)
"""


RISK_FACTORS = f"SELECT * EXCLUDE (cutoff) FROM ({risk_factors_sql(CURRENT_MATRIX)})"
FACTOR_MESSAGES = f"SELECT user_id, factor_rank, feature, shown, message FROM ({_factor_messages_sql(CURRENT_MATRIX)})"
RECOMMENDATIONS = (
    f"SELECT * EXCLUDE (cutoff) FROM ({_recommendations_sql(CURRENT_MATRIX)})"
)
PREDICTION_RECORDS = records_for(CURRENT_MATRIX)

VERSIONS_AGAINST_CHAMPION = f"""
WITH scores AS MATERIALIZED (
    SELECT version, version = (SELECT version FROM ({CHAMPION})) AS is_champion, user_id, p, risk_level
    FROM ({scores_sql(CURRENT_MATRIX, "FROM model_versions")})
)
SELECT s.version, s.is_champion, count(*) FILTER (s.risk_level = 'high') AS high_risk_count,
       count(*) FILTER (s.risk_level = 'medium') AS medium_risk_count,
       count(*) FILTER (s.risk_level = 'low') AS low_risk_count, avg(s.p) AS mean_probability,
       count(*) FILTER (s.risk_level != c.risk_level) AS n_band_changed,
       count(*) FILTER (s.risk_level = 'high' AND c.risk_level != 'high') AS n_newly_high,
       avg(abs(s.p - c.p)) AS mean_abs_difference
FROM scores s JOIN scores c ON c.user_id = s.user_id AND c.is_champion
GROUP BY ALL
"""
