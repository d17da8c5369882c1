"""Independent DuckDB reference SQL for the serving queries, run against views named after the source tables."""

from lapsecast.features.sql import matrix_sql_at_cutoffs, matrix_sql_for_pairs
from lapsecast.models.sql import CHAMPION
from lapsecast.scoring.sql import risk_factors_sql, records_for, scores_sql

_JSON_TYPES = {
    "VARCHAR": ["VARCHAR"],
    "BOOLEAN": ["BOOLEAN"],
    "BIGINT": ["BIGINT", "UBIGINT"],
    "DOUBLE": ["BIGINT", "UBIGINT", "DOUBLE"],
}


def _json_field_sql(path: str, sql_type: str, json_expr: str = "record") -> str:
    return f"CASE WHEN json_type({json_expr}, '$.{path}') IN {_JSON_TYPES[sql_type]} THEN ({json_expr}->>'$.{path}')::{sql_type} END"


PARSED_RECORDS = f"""
SELECT run_stamp, user_id, coalesce(json_type(record) = 'OBJECT', false) AS readable,
       {_json_field_sql("name", "VARCHAR")} AS name, {_json_field_sql("email", "VARCHAR")} AS email,
       {_json_field_sql("dropout_probability", "DOUBLE")} AS dropout_probability,
       {_json_field_sql("risk_level", "VARCHAR")} AS risk_level,
       CASE WHEN json_type(record, '$.top_risk_factors') = 'ARRAY'
            THEN json_extract(record, '$.top_risk_factors[*]') END AS factors,
       {_json_field_sql("days_since_last_activity", "BIGINT")} AS days_since_last_activity,
       {_json_field_sql("total_quizzes", "BIGINT")} AS total_quizzes, {_json_field_sql("words_mastered", "BIGINT")} AS words_mastered,
       {_json_field_sql("current_streak", "BIGINT")} AS current_streak,
       {_json_field_sql("has_subscription", "BOOLEAN")} AS has_subscription,
       {_json_field_sql("recommendation", "VARCHAR")} AS recommendation,
       dropout_probability IS NOT NULL AND risk_level IS NOT NULL AS usable
FROM (SELECT *, CASE WHEN json_valid(record_json) THEN record_json END AS record FROM prediction_snapshots)
"""

USABLE_RECORDS = f"FROM ({PARSED_RECORDS}) WHERE usable"

VALIDATED_RECORDS = f"""
WITH judged AS (
    SELECT *, CASE WHEN NOT readable THEN 'unreadable'
                   WHEN NOT usable OR name || email || recommendation IS NULL OR has_subscription IS NULL
                        OR days_since_last_activity + total_quizzes + words_mastered + current_streak IS NULL
                        OR factors IS NULL OR len(list_filter(factors, lambda f:
                            {_json_field_sql("feature", "VARCHAR", "f")} || {_json_field_sql("message", "VARCHAR", "f")} IS NULL
                            OR {_json_field_sql("value", "DOUBLE", "f")} + {_json_field_sql("threshold", "DOUBLE", "f")}
                               + {_json_field_sql("severity", "DOUBLE", "f")} IS NULL)) > 0
                   THEN 'bad_field' END AS problem
    FROM ({PARSED_RECORDS})
)
SELECT run_stamp, user_id, judged.problem, sound.name, sound.dropout_probability, sound.risk_level,
       len(sound.factors)::INT AS n_factors, sound.factors[1]->>'feature' AS top_factor
FROM judged LEFT JOIN (FROM judged WHERE problem IS NULL) sound USING (run_stamp, user_id)
"""

RUN_SUMMARIES = f"""
WITH records AS ({PARSED_RECORDS}), mentions AS (
    SELECT run_stamp, {_json_field_sql("feature", "VARCHAR", "factor")} AS feature,
           row_number() OVER (ORDER BY dropout_probability DESC, user_id, place) AS met
    FROM (SELECT *, unnest(factors) AS factor, generate_subscripts(factors, 1) AS place
          FROM records WHERE usable AND risk_level IN ('high', 'medium'))
), common AS (
    SELECT run_stamp, list(feature ORDER BY n DESC, met)[:10] AS features, list(n ORDER BY n DESC, met)[:10] AS counts
    FROM (SELECT run_stamp, feature, count(*) AS n, min(met) AS met
          FROM mentions WHERE feature IS NOT NULL GROUP BY ALL)
    GROUP BY run_stamp
)
SELECT run_stamp, run_stamp = (SELECT max(run_stamp) FROM records) AS is_latest,
       count(*) FILTER (usable) AS total_students, count(*) FILTER (NOT usable) AS n_unusable,
       count(*) FILTER (usable AND risk_level = 'high') AS high_risk_count,
       count(*) FILTER (usable AND risk_level = 'medium') AS medium_risk_count,
       count(*) FILTER (usable AND risk_level = 'low') AS low_risk_count,
       coalesce(round(avg(dropout_probability) FILTER (usable), 4), 0) AS avg_dropout_probability,
       coalesce(any_value(features), []) AS top_factors, coalesce(any_value(counts), []) AS top_factor_counts
FROM records LEFT JOIN common USING (run_stamp)
GROUP BY run_stamp
"""

TOP_RISK_PER_BAND = f"""
SELECT risk_level,
       (row_number() OVER (PARTITION BY risk_level ORDER BY dropout_probability DESC, user_id))::INT AS band_rank,
       user_id, dropout_probability, name, email, days_since_last_activity,
       {_json_field_sql("message", "VARCHAR", "factors[1]")} AS top_message
FROM ({USABLE_RECORDS})
WHERE run_stamp = (SELECT max(run_stamp) FROM prediction_snapshots) AND risk_level IN ('high', 'medium', 'low')
QUALIFY band_rank <= 100
"""

BAND_TRANSITIONS = f"""
WITH pairs AS (
    SELECT run_stamp, lag(run_stamp) OVER (ORDER BY run_stamp) AS previous_stamp
    FROM (SELECT DISTINCT run_stamp FROM prediction_snapshots) QUALIFY previous_stamp IS NOT NULL
), levels AS (
    SELECT run_stamp AS stamp, user_id, dropout_probability AS p,
           if(risk_level IN ('high', 'medium', 'low'), risk_level, 'other') AS level
    FROM ({USABLE_RECORDS})
)
SELECT run_stamp, coalesce(earlier.level, 'absent') AS from_level, coalesce(later.level, 'absent') AS to_level,
       previous_stamp, count(*) AS n_students, avg(earlier.p) AS mean_from, avg(later.p) AS mean_to
FROM (FROM pairs JOIN levels ON stamp = previous_stamp) earlier
FULL JOIN (FROM pairs JOIN levels ON stamp = run_stamp) later USING (run_stamp, previous_stamp, user_id)
GROUP BY ALL
"""


def _routed_requests_sql(requests_query: str) -> str:
    return f"""
WITH runs AS (SELECT run_stamp, max(written_at) AS run_time FROM prediction_snapshots GROUP BY run_stamp)
SELECT *, CASE WHEN fresh THEN 'forced' WHEN run_stamp IS NULL THEN 'no_snapshot'
               WHEN requested_at > run_time + INTERVAL 1440 MINUTE THEN 'stale' ELSE 'cache' END AS reason
FROM (SELECT *, (SELECT max(run_stamp) FROM runs WHERE run_time <= requested_at) AS run_stamp FROM ({requests_query}))
LEFT JOIN runs USING (run_stamp)
"""


HOURLY_ROUTES = f"""
SELECT date_trunc('hour', requested_at) AS hour_start, reason, count(*) AS n_requests,
       max(date_diff('microsecond', run_time, requested_at)) // 1000000 AS max_age_seconds
FROM ({_routed_requests_sql("FROM api_requests")})
WHERE endpoint IN ('/predictions', '/summary', '/predictions/{{user_id}}', '/predict/dropout-risk')
GROUP BY ALL
"""

LOOKUP_ANSWERS = f"""
SELECT request_id, q.user_id,
       CASE WHEN q.user_id IS NULL THEN 'invalid' WHEN reason != 'cache' THEN 'live'
            WHEN usable THEN 'found' ELSE 'not_found' END AS outcome,
       CASE WHEN outcome LIKE '%found' THEN q.run_stamp END AS run_stamp, r.dropout_probability, r.risk_level
FROM ({_routed_requests_sql("FROM api_requests")}) q
LEFT JOIN ({USABLE_RECORDS}) r ON reason = 'cache' AND r.run_stamp = q.run_stamp AND r.user_id = q.user_id
WHERE endpoint IN ('/predictions/{{user_id}}', '/predict/dropout-risk')
"""

_PAGE_ENTRIES = f"""
SELECT q.request_id, q.requested_at, q.outcome, CASE WHEN outcome = 'cache' THEN q.run_stamp END AS run_stamp,
       r.user_id, r.dropout_probability, r.risk_level, r.days_since_last_activity, r.has_subscription, r.name,
       row_number() OVER (PARTITION BY request_id ORDER BY r.dropout_probability DESC, r.user_id) AS place
FROM (SELECT *, CASE WHEN page_limit NOT BETWEEN 1 AND 500 THEN 'invalid' WHEN reason != 'cache' THEN 'live'
                     ELSE 'cache' END AS outcome
      FROM ({_routed_requests_sql("FROM api_requests WHERE endpoint = '/predictions'")})) q
LEFT JOIN ({USABLE_RECORDS}) r
    ON outcome = 'cache' AND r.run_stamp = q.run_stamp AND coalesce(q.risk_level, '') IN ('', r.risk_level)
QUALIFY outcome != 'cache' OR place <= coalesce(page_limit, 100)
"""

PAGE_ANSWERS = f"""
SELECT request_id, outcome, run_stamp,
       if(outcome = 'cache', list_filter(list(user_id ORDER BY place), lambda id: id IS NOT NULL), NULL) AS user_ids,
       if(outcome = 'cache', count(user_id), NULL) AS total_students,
       if(outcome = 'cache', count(*) FILTER (risk_level = 'high'), NULL) AS high_risk_count,
       if(outcome = 'cache', count(*) FILTER (risk_level = 'medium'), NULL) AS medium_risk_count,
       if(outcome = 'cache', count(*) FILTER (risk_level = 'low'), NULL) AS low_risk_count
FROM ({_PAGE_ENTRIES})
GROUP BY request_id, outcome, run_stamp
"""

SUMMARY_ANSWERS = f"""
SELECT request_id, if(reason = 'cache', 'cache', 'live') AS outcome, s.* EXCLUDE (is_latest)
FROM ({_routed_requests_sql("FROM api_requests WHERE endpoint = '/summary'")}) q
LEFT JOIN ({RUN_SUMMARIES}) s ON reason = 'cache' AND s.run_stamp = q.run_stamp
"""


def _page_list_sql(column: str) -> str:
    return f"if(outcome = 'cache', coalesce(list({column} ORDER BY place) FILTER (user_id IS NOT NULL), []), NULL)"


CACHED_ANSWERS = f"""
SELECT request_id, 'page' AS kind, outcome, run_stamp, user_ids, probabilities, risk_levels, names,
       total_students, high_risk_count, medium_risk_count, low_risk_count
FROM ({PAGE_ANSWERS}) JOIN (
    SELECT request_id, {_page_list_sql("dropout_probability")} AS probabilities, {_page_list_sql("risk_level")} AS risk_levels,
           {_page_list_sql("name")} AS names
    FROM ({_PAGE_ENTRIES}) GROUP BY request_id, outcome
) USING (request_id)
UNION ALL BY NAME
SELECT request_id, 'lookup' AS kind, outcome, run_stamp, if(usable, [user_id], NULL) AS user_ids,
       if(usable, [r.dropout_probability], NULL) AS probabilities, if(usable, [r.risk_level], NULL) AS risk_levels,
       if(usable, [name], NULL) AS names
FROM ({LOOKUP_ANSWERS}) LEFT JOIN ({USABLE_RECORDS}) r USING (run_stamp, user_id)
UNION ALL BY NAME
SELECT 'summary' AS kind, * EXCLUDE (n_unusable) FROM ({SUMMARY_ANSWERS})
"""

RUN_CATALOG = """
WITH runs AS (
    SELECT run_stamp, count(*) AS n_records, min(written_at) AS first_written_at, max(written_at) AS run_time
    FROM prediction_snapshots GROUP BY run_stamp
)
SELECT * EXCLUDE (outdone), if(outdone <= run_time, NULL, run_time + INTERVAL 1440 MINUTE) AS fresh_until,
       if(outdone <= run_time, NULL, outdone) AS replaced_at
FROM (SELECT *, (SELECT min(run_time) FROM runs later WHERE later.run_stamp > runs.run_stamp) AS outdone FROM runs)
"""

AUDIT_TRAILS = """
SELECT * EXCLUDE (streak), min(logged_at) OVER (PARTITION BY user_id, risk_level, streak) AS level_since
FROM (
    SELECT *, row_number() OVER newest_first AS history_rank,
           lead(dropout_probability) OVER newest_first AS previous_probability,
           lead(risk_level) OVER newest_first AS previous_level,
           lead(model_version) OVER newest_first AS previous_version,
           row_number() OVER newest_first
           - row_number() OVER (PARTITION BY user_id, risk_level ORDER BY logged_at DESC, log_id DESC) AS streak
    FROM prediction_log WINDOW newest_first AS (PARTITION BY user_id ORDER BY logged_at DESC, log_id DESC)
)
"""

RISKIEST_STUDENT_HISTORY = """
SELECT * FROM prediction_log
WHERE user_id = (
    SELECT user_id FROM prediction_log ORDER BY logged_at::DATE DESC, dropout_probability DESC, user_id LIMIT 1)
"""

_LIVE_LOOKUPS = f"""
SELECT request_id, user_id, requested_at AS cutoff
FROM api_requests WHERE request_id IN (SELECT request_id FROM ({LOOKUP_ANSWERS}) WHERE outcome = 'live')
"""

_LOOKUP_MATRIX = matrix_sql_for_pairs(
    f"SELECT DISTINCT user_id, cutoff FROM ({_LIVE_LOOKUPS})"
)

LIVE_LOOKUP_SCORES = f"""
SELECT request_id, user_id, risk_level IS NOT NULL AS found, dropout_probability, risk_level,
       days_since_last_activity, total_quizzes, words_mastered, current_streak
FROM ({_LIVE_LOOKUPS}) LEFT JOIN ({scores_sql(_LOOKUP_MATRIX)}) USING (user_id, cutoff)
"""


def _factor_list_sql(field_name: str, sql_type: str) -> str:
    return f"list_transform(factors, lambda f: {_json_field_sql(field_name, sql_type, 'f')})"


_DETAIL_COLUMNS = "days_since_last_activity, total_quizzes, words_mastered, current_streak, has_subscription, recommendation"

LOOKUP_RECORDS = f"""
SELECT request_id, user_id, if(outcome = 'invalid', NULL, 'cache') AS source, outcome = 'found' AS found,
       name, email, r.dropout_probability, r.risk_level,
       {_factor_list_sql("feature", "VARCHAR")} AS top_factors, {_factor_list_sql("value", "DOUBLE")} AS factor_values,
       {_factor_list_sql("threshold", "DOUBLE")} AS factor_thresholds,
       {_factor_list_sql("severity", "DOUBLE")} AS factor_severities,
       {_factor_list_sql("message", "VARCHAR")} AS factor_messages, {_DETAIL_COLUMNS}
FROM ({LOOKUP_ANSWERS}) LEFT JOIN ({USABLE_RECORDS}) r USING (run_stamp, user_id) WHERE outcome != 'live'
UNION ALL
SELECT request_id, q.user_id, 'live', risk_level IS NOT NULL, name, email, dropout_probability, risk_level,
       factor_feature, factor_value, factor_threshold, factor_severity, factor_message, {_DETAIL_COLUMNS}
FROM ({_LIVE_LOOKUPS}) q LEFT JOIN ({records_for(_LOOKUP_MATRIX)}) r ON r.user_id = q.user_id AND generated_at = cutoff
"""


def _live_requests_sql(condition: str) -> str:
    routed_query = _routed_requests_sql(f"FROM api_requests WHERE {condition}")
    return f"SELECT *, requested_at AS cutoff FROM ({routed_query}) WHERE reason != 'cache'"


def _all_users_matrix_sql(requests_query: str) -> str:
    return matrix_sql_for_pairs(
        f"SELECT DISTINCT u.user_id, cutoff FROM ({requests_query}), dim_users u"
    )


_LIVE_PAGES = _live_requests_sql(
    "endpoint = '/predictions' AND coalesce(page_limit, 100) BETWEEN 1 AND 500"
)

_LIVE_PAGE_ENTRIES = f"""
SELECT request_id, s.*,
       row_number() OVER (PARTITION BY request_id ORDER BY dropout_probability DESC, s.user_id) AS place
FROM ({_LIVE_PAGES}) q
JOIN ({scores_sql(_all_users_matrix_sql(_LIVE_PAGES))}) s
    ON s.cutoff = q.cutoff AND coalesce(q.risk_level, '') IN ('', s.risk_level)
QUALIFY place <= coalesce(page_limit, 100)
"""

LIVE_PAGE_ANSWERS = f"""
SELECT request_id, q.cutoff AS cutoff_at, (SELECT model_version FROM ({CHAMPION})) AS model_version,
       coalesce(list(e.user_id ORDER BY place) FILTER (place > 0), []) AS user_ids,
       coalesce(list(dropout_probability ORDER BY place) FILTER (place > 0), []) AS probabilities,
       count(place) AS total_students, count(*) FILTER (e.risk_level = 'high') AS high_risk_count,
       count(*) FILTER (e.risk_level = 'medium') AS medium_risk_count,
       count(*) FILTER (e.risk_level = 'low') AS low_risk_count
FROM ({_LIVE_PAGES}) q LEFT JOIN ({_LIVE_PAGE_ENTRIES}) e USING (request_id)
GROUP BY request_id, q.cutoff
"""

_LIVE_SUMMARIES = _live_requests_sql("endpoint = '/summary'")

LIVE_SUMMARY_ANSWERS = f"""
WITH known AS MATERIALIZED ({_all_users_matrix_sql(_LIVE_SUMMARIES)}), scores AS ({scores_sql("FROM known")}), mentions AS (
    SELECT cutoff, feature, row_number() OVER (ORDER BY dropout_probability DESC, user_id, factor_rank) AS met
    FROM scores JOIN ({risk_factors_sql("FROM known")}) USING (cutoff, user_id) WHERE is_top AND risk_level != 'low'
), common AS (
    SELECT cutoff, list(feature ORDER BY n DESC, met)[:10] AS features, list(n ORDER BY n DESC, met)[:10] AS counts
    FROM (SELECT cutoff, feature, count(*) AS n, min(met) AS met FROM mentions GROUP BY ALL)
    GROUP BY cutoff
)
SELECT request_id, cutoff AS cutoff_at, count(s.user_id) AS total_students,
       count(*) FILTER (s.risk_level = 'high') AS high_risk_count,
       count(*) FILTER (s.risk_level = 'medium') AS medium_risk_count,
       count(*) FILTER (s.risk_level = 'low') AS low_risk_count,
       coalesce(round_even(avg(round(dropout_probability * 10000)), 0) / 10000, 0) AS avg_dropout_probability,
       coalesce(any_value(features), []) AS top_factors, coalesce(any_value(counts), []) AS top_factor_counts
FROM ({_LIVE_SUMMARIES}) LEFT JOIN scores s USING (cutoff) LEFT JOIN common USING (cutoff)
GROUP BY request_id, cutoff
"""

_SAMPLE_REQUEST_TIMES = ("2025-06-30 00:00:00", "2025-06-30 12:00:00")

FRESH_OR_RESCORED = f"""
WITH servings AS ({_routed_requests_sql(f"SELECT unnest({list(_SAMPLE_REQUEST_TIMES)}::TIMESTAMP[]) AS requested_at, false AS fresh")})
SELECT requested_at AS as_of, user_id, 'cache' AS source, run_stamp, dropout_probability, risk_level
FROM servings JOIN ({USABLE_RECORDS}) USING (run_stamp) WHERE reason = 'cache'
UNION ALL
SELECT requested_at, user_id, 'live', NULL, dropout_probability, risk_level
FROM servings JOIN ({scores_sql(matrix_sql_at_cutoffs(*_SAMPLE_REQUEST_TIMES))}) ON cutoff = requested_at WHERE reason != 'cache'
"""

CACHED_SERVINGS = f"""
SELECT requested_at AS logged_at, 'cache' AS source, '/predictions' AS endpoint, user_id, dropout_probability,
       risk_level, days_since_last_activity, has_subscription
FROM ({_PAGE_ENTRIES}) WHERE user_id IS NOT NULL
UNION ALL
SELECT requested_at, 'cache', '/predictions/{{user_id}}', r.user_id, r.dropout_probability,
       r.risk_level, days_since_last_activity, has_subscription
FROM ({LOOKUP_ANSWERS}) JOIN ({USABLE_RECORDS}) r USING (run_stamp, user_id) JOIN api_requests USING (request_id)
"""

LIVE_SERVINGS = f"""
SELECT cutoff AS logged_at, 'live' AS source, endpoint, user_id, dropout_probability,
       risk_level, days_since_last_activity, has_subscription = 1 AS has_subscription
FROM (SELECT *, '/predictions' AS endpoint FROM ({_LIVE_PAGE_ENTRIES})
      UNION ALL BY NAME
      SELECT *, '/predictions/{{user_id}}' AS endpoint
      FROM ({_LIVE_LOOKUPS}) JOIN ({scores_sql(_LOOKUP_MATRIX)}) USING (user_id, cutoff))
"""


def appended_log_sql(served_query: str) -> str:
    """Return SQL that unions the log with served predictions, which get the champion's version and a null log_id."""
    new_rows_query = f"SELECT *, (SELECT model_version FROM ({CHAMPION})) AS model_version FROM ({served_query})"
    return f"FROM prediction_log UNION ALL BY NAME {new_rows_query}"


def _log_volumes_sql(served_query: str, keys: str) -> str:
    return f"""
SELECT logged_at::DATE AS log_date, {keys}, count(*) AS n_rows, count(*) - count(log_id) AS n_new,
       count(DISTINCT user_id) AS n_users, count(*) FILTER (risk_level = 'high') AS n_high,
       avg(dropout_probability) AS mean_probability,
       coalesce(sum(days_since_last_activity), 0)::BIGINT AS sum_idle_days,
       count(*) FILTER (has_subscription) AS n_subscribed
FROM ({appended_log_sql(served_query)})
GROUP BY ALL
"""


LOG_AFTER_SERVING = f"SELECT * EXCLUDE (n_high) FROM ({_log_volumes_sql(CACHED_SERVINGS, 'endpoint, model_version')})"
LOG_AFTER_RESCORING = _log_volumes_sql(LIVE_SERVINGS, "source, endpoint, model_version")
