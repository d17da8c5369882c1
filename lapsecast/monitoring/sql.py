"""Independent DuckDB reference SQL for the monitoring queries, run against views named after the tables."""

from lapsecast.features.sql import (
    unpivot_features_sql,
    matrix_sql_at_cutoffs,
    matrix_sql_for_pairs,
)
from lapsecast.models.sql import CHAMPION


def outcomes_sql(window_days: int = 7, log_query: str = "FROM prediction_log") -> str:
    """Return SQL that labels the matured predictions in `log_query` with `actual_dropout`."""
    return f"""
SELECT *, (NOT EXISTS (
    FROM study_streaks s
    WHERE s.user_id = l.user_id AND activity_date >= logged_at::DATE AND activity_date < logged_at::DATE + {window_days}
))::INT AS actual_dropout
FROM ({log_query}) l
WHERE logged_at < TIMESTAMP '2025-06-30' - INTERVAL {window_days} DAY
"""


def metrics_sql(outcomes_query: str, keys: str, threshold: str = "0.5") -> str:
    """Return SQL for per-group confusion counts and metrics, with ROC AUC computed from the dropouts' rank sum."""
    return f"""
SELECT {keys}, count(*) AS n_predictions, count(DISTINCT model_version) AS n_model_versions,
       count(*) FILTER (flagged AND actual_dropout = 1) AS tp, count(*) FILTER (flagged AND actual_dropout = 0) AS fp,
       count(*) FILTER (NOT flagged AND actual_dropout = 1) AS fn, n_predictions - tp - fp - fn AS tn,
       avg(actual_dropout) AS actual_dropout_rate, avg(flagged::INT) AS predicted_dropout_rate,
       (tp + tn) / n_predictions AS accuracy, tp / greatest(tp + fp, 1) AS "precision",
       tp / greatest(tp + fn, 1) AS recall, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
       (sum(mid_rank * actual_dropout) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS roc_auc
FROM (SELECT *, dropout_probability >= {threshold} AS flagged,
             rank() OVER (PARTITION BY {keys} ORDER BY dropout_probability)
             + (count(*) OVER (PARTITION BY {keys}, dropout_probability) - 1) / 2 AS mid_rank
      FROM ({outcomes_query}))
GROUP BY {keys}
"""


_RATIO_COLUMNS = 'accuracy, "precision", recall, f1'
_OVERALL_METRICS = metrics_sql(
    f"SELECT *, true AS everyone FROM ({outcomes_sql()})", "everyone"
)

MATURED_PREDICTIONS = "SELECT * FROM prediction_log WHERE logged_at < '2025-06-23'"

PREDICTION_OUTCOMES = f"""
SELECT log_id, user_id, logged_at, dropout_probability, risk_level, model_version, actual_dropout FROM ({outcomes_sql()})
"""

REALIZED_ACCURACY = f"SELECT * EXCLUDE (everyone) FROM ({_OVERALL_METRICS})"

ACCURACY_BY_VERSION = f"""
SELECT model_version, n_predictions, actual_dropout_rate, predicted_dropout_rate, {_RATIO_COLUMNS}, roc_auc, cv_f1_mean,
       f1 - cv_f1_mean AS f1_gap
FROM ({metrics_sql(outcomes_sql(), "model_version")})
LEFT JOIN (SELECT DISTINCT ON (model_version) * FROM model_versions ORDER BY version DESC) USING (model_version)
"""

OUTCOME_RATES_BY_BAND = f"""
SELECT risk_level, count(*) AS n_predictions, count(DISTINCT user_id) AS n_users,
       count(*) FILTER (actual_dropout = 1) AS n_dropouts, n_dropouts / n_predictions AS actual_dropout_rate,
       avg(dropout_probability) AS mean_probability
FROM ({outcomes_sql()})
GROUP BY risk_level
"""

CONFUSION_BY_SOURCE = f"""
SELECT *, n_predictions / greatest(sum(n_predictions) OVER (PARTITION BY source, actual), 1) AS share_of_actual
FROM (SELECT source, unnest([1, 0, 1, 0]) AS actual, unnest([1, 1, 0, 0]) AS predicted,
             unnest([tp, fp, fn, tn]) AS n_predictions
      FROM ({metrics_sql(outcomes_sql(), "source")}))
"""

CLASS_REPORT = f"""
WITH classes AS (
    SELECT label, hits / greatest(named, 1) AS "precision", hits / greatest(support, 1) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1, support
    FROM (SELECT unnest(['active', 'dropout']) AS label, unnest([tn, tp]) AS hits,
                 unnest([tn + fn, tp + fp]) AS named, unnest([tn + fp, tp + fn]) AS support
          FROM (SELECT coalesce(max(COLUMNS('^(tp|fp|fn|tn)$')), 0) AS '\\1' FROM ({_OVERALL_METRICS})))
)
FROM classes
UNION ALL SELECT 'macro_avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM classes
UNION ALL SELECT 'weighted_avg', sum(COLUMNS('precision|recall|f1') * support) / greatest(sum(support), 1),
                 sum(support)::BIGINT FROM classes
"""

ROC_POINTS = f"""
SELECT DISTINCT dropout_probability AS threshold,
       (sum(actual_dropout) OVER from_the_top)::BIGINT AS tp, (sum(1 - actual_dropout) OVER from_the_top)::BIGINT AS fp,
       tp / nullif(sum(actual_dropout) OVER (), 0) AS tpr, fp / nullif(sum(1 - actual_dropout) OVER (), 0) AS fpr,
       tp / (tp + fp) AS "precision", (SELECT roc_auc FROM ({_OVERALL_METRICS})) AS roc_auc
FROM ({outcomes_sql()})
WINDOW from_the_top AS (ORDER BY dropout_probability DESC)
"""


def _threshold_metrics_sql(threshold_pcts_by_window: dict[int, list[int]]) -> str:
    sweep_query = " UNION ALL ".join(
        f"SELECT *, {window_days} AS window_days, unnest({threshold_pcts}) AS threshold_pct FROM ({outcomes_sql(window_days)})"
        for window_days, threshold_pcts in threshold_pcts_by_window.items()
    )
    return metrics_sql(sweep_query, "window_days, threshold_pct", "threshold_pct / 100")


THRESHOLD_SWEEP = f"""
SELECT *, row_number() OVER (PARTITION BY window_days ORDER BY f1 DESC, threshold_pct) = 1 AS is_best
FROM (SELECT window_days, threshold_pct, coalesce(COLUMNS('^(tp|fp|fn|tn|accuracy|precision|recall|f1)$'), 0) AS '\\1'
      FROM (SELECT unnest([3, 7, 14]) AS window_days, range::INT AS threshold_pct FROM range(5, 100, 5))
      LEFT JOIN ({_threshold_metrics_sql(dict.fromkeys((3, 7, 14), list(range(5, 100, 5))))})
      USING (window_days, threshold_pct))
"""

ACCURACY_RUN_METRICS = f"""
SELECT window_days, threshold_pct, metric, value, 'real_world_accuracy' AS purpose
FROM (UNPIVOT ({_threshold_metrics_sql({7: [50, 70], 14: [50]})})
      ON n_predictions, actual_dropout_rate, predicted_dropout_rate, {_RATIO_COLUMNS}, roc_auc INTO NAME metric VALUE value)
"""

_WEEKLY_BASES = f"""
SELECT *, date_trunc('week', logged_at)::DATE AS week_start, 'serving' AS basis FROM ({outcomes_sql()})
UNION ALL
SELECT *, date_trunc('week', logged_at)::DATE AS week_start, 'student' FROM ({outcomes_sql()})
QUALIFY row_number() OVER (PARTITION BY week_start, user_id ORDER BY logged_at DESC, log_id DESC) = 1
"""

WEEKLY_ACCURACY = f"""
SELECT week_start, basis, n_predictions, actual_dropout_rate, {_RATIO_COLUMNS}, roc_auc
FROM ({metrics_sql(_WEEKLY_BASES, "week_start, basis")})
"""

DECILE_LIFT = f"""
WITH deciles AS (
    SELECT decile::INT AS decile, count(*) AS n_predictions, count(*) FILTER (actual_dropout = 1) AS n_dropouts,
           min(dropout_probability) AS min_probability, avg(dropout_probability) AS mean_probability,
           n_dropouts / n_predictions AS actual_dropout_rate
    FROM (SELECT *, 10 * (row_number() OVER (ORDER BY dropout_probability DESC, log_id) - 1) // count(*) OVER () + 1
                    AS decile
          FROM ({outcomes_sql()}))
    GROUP BY decile
)
SELECT *, actual_dropout_rate / nullif(sum(n_dropouts) OVER () / sum(n_predictions) OVER (), 0) AS lift,
       sum(n_dropouts) OVER (ORDER BY decile) / nullif(sum(n_dropouts) OVER (), 0) AS captured_share
FROM deciles
"""

RECENCY_ERRORS = """
SELECT model_version, source, count(*) AS n_predictions, count(*) - count(reported) AS n_missing,
       count(*) FILTER (reported = truth) AS n_equal, count(*) FILTER (reported > truth) AS n_overstated,
       count(*) FILTER (reported < truth) AS n_understated,
       avg(abs(nullif(reported, 999) - nullif(truth, 999))) AS mean_abs_error
FROM (SELECT *, days_since_last_activity AS reported, coalesce(logged_at::DATE - began::DATE, 999) AS truth
      FROM prediction_log l
      ASOF LEFT JOIN (SELECT DISTINCT user_id, activity_date::TIMESTAMP AS began FROM study_streaks) s
          ON l.user_id = s.user_id AND logged_at > began)
GROUP BY model_version, source
"""


def _clamp_p_value_sql(p_value: str) -> str:
    return f"CASE WHEN {p_value} < 1e-300 THEN 0 ELSE least({p_value}, 1) END"


def _yates_chi_square_sql(a: str, b: str, c: str, d: str) -> str:
    total = f"({a} + {b} + {c} + {d})::DOUBLE"
    marginal_product = f"({a} + {b})::DOUBLE * ({c} + {d}) * ({a} + {c}) * ({b} + {d})"
    return f"coalesce({total} * greatest(abs({a} * {d} - {b} * {c}) - {total} / 2, 0) ** 2 / nullif({marginal_product}, 0), 0)"


# Craig's formula for the normal tail probability, integrated numerically with the midpoint rule.
_CHI_SQUARE_P_VALUE = _clamp_p_value_sql(
    "list_avg(list_transform(range(100000), lambda i: exp(-statistic / 2 / sin((i + 0.5) * pi() / 200000) ** 2)))"
)

_KS_P_VALUE = _clamp_p_value_sql(
    """
    CASE WHEN statistic ** 2 * n_ref * n_cur / (n_ref + n_cur) < 0.001 THEN 1
         ELSE 2 * list_sum(list_transform(range(1, 1000), lambda k:
             (-1) ** (k - 1) * exp(-2 * k * k * statistic ** 2 * n_ref * n_cur / (n_ref + n_cur)))) END"""
)


def _compare_samples_sql(samples_query: str, keys: str) -> str:
    """Return SQL for two samples' sizes, means, 0/1 counts and KS distance, from (keys, later, value, level) rows."""
    return f"""
SELECT {keys}, count(*) FILTER (NOT later) AS n_ref, count(*) FILTER (later) AS n_cur, max(gap) AS distance,
       avg(value) FILTER (NOT later) AS ref_mean, avg(value) FILTER (later) AS cur_mean,
       100 * (cur_mean - ref_mean) / (abs(ref_mean) + 1e-9) AS mean_delta_pct,
       count(*) FILTER (NOT later AND level = 0) AS a, count(*) FILTER (NOT later AND level = 1) AS b,
       count(*) FILTER (later AND level = 0) AS c, count(*) FILTER (later AND level = 1) AS d
FROM (SELECT *, abs(count(*) FILTER (later) OVER upto / count(*) FILTER (later) OVER whole
                    - count(*) FILTER (NOT later) OVER upto / count(*) FILTER (NOT later) OVER whole) AS gap
      FROM ({samples_query}) WINDOW whole AS (PARTITION BY {keys}), upto AS (PARTITION BY {keys} ORDER BY level))
GROUP BY {keys}
HAVING n_ref > 0 AND n_cur > 0
"""


def _compare_features_sql(baseline_cutoff: str, current_cutoff: str) -> str:
    values_query = unpivot_features_sql(
        matrix_sql_at_cutoffs(baseline_cutoff, current_cutoff),
        f"cutoff = '{current_cutoff}' AS later",
    )
    return _compare_samples_sql(
        f"SELECT *, round(value, 9) AS level FROM ({values_query})", "feature"
    )


def _drift_test_sql(comparison_query: str) -> str:
    return f"""
SELECT *, if(test = 'chi2', {_CHI_SQUARE_P_VALUE}, {_KS_P_VALUE}) AS p_value
FROM (SELECT *, if(a + b = n_ref, 'chi2', 'ks') AS test, if(test = 'chi2', {_yates_chi_square_sql(*"abcd")}, distance) AS statistic
      FROM ({comparison_query}))
"""


_FEATURE_DRIFT_TESTS = _drift_test_sql(
    _compare_features_sql("2025-06-22", "2025-06-30")
)

_CHAMPION_CUTOFF = f"(SELECT registered_at::DATE - 8 FROM ({CHAMPION}))"
_CHAMPION_SAMPLES = unpivot_features_sql(
    matrix_sql_for_pairs(
        f"SELECT user_id, unnest([{_CHAMPION_CUTOFF}, DATE '2025-06-30'])::TIMESTAMP AS cutoff FROM dim_users"
    ),
    "cutoff = '2025-06-30' AS later",
)

# The exact KS p-value sums lattice path probabilities. A path is at (i, j) after i baseline and j current values,
# and terminates when its ECDF difference reaches the observed statistic.
CHAMPION_DRIFT = f"""
WITH RECURSIVE tested AS MATERIALIZED (
    SELECT *, test = 'ks' AND greatest(n_ref, n_cur) <= 10000 AS is_exact
    FROM ({_drift_test_sql(_compare_samples_sql(f"SELECT *, round(value, 9) AS level FROM ({_CHAMPION_SAMPLES})", "feature"))})
), walks(feature, n, m, gap, i, j, share) AS (
    SELECT feature, n_ref, n_cur, round(distance * n_ref * n_cur)::BIGINT, 0, 0, 1::DOUBLE FROM tested WHERE is_exact
    UNION ALL
    SELECT feature, n, m, gap, i + step, j + 1 - step, sum(share * if(step = 1, n - i, m - j) / (n + m - i - j))
    FROM (SELECT *, unnest([0, 1]) AS step FROM walks WHERE abs(i * m - j * n) < gap)
    WHERE i + step <= n AND j + 1 - step <= m
    GROUP BY ALL
)
SELECT feature, {_CHAMPION_CUTOFF} AS baseline_date, n_ref, n_cur, test, statistic, is_exact,
       if(is_exact, {_clamp_p_value_sql("tail")}, tested.p_value) AS p_value, if(is_exact, tail, tested.p_value) < 0.01 AS drifted
FROM tested
LEFT JOIN (SELECT feature, sum(share) AS tail FROM walks WHERE abs(i * m - j * n) >= gap GROUP BY ALL) USING (feature)
"""

FEATURE_DRIFT = f"""
SELECT feature, test, statistic, p_value, p_value < 0.01 AS drifted, ref_mean, cur_mean, mean_delta_pct
FROM ({_FEATURE_DRIFT_TESTS})
"""

DRIFT_SUMMARY = f"""
SELECT threshold_pct, max(n_ref) AS n_ref_rows, max(n_cur) AS n_cur_rows,
       count(*) FILTER (p_value < threshold_pct / 100) AS n_drifted, n_drifted / 32 AS drift_rate,
       min(p_value) AS min_p_value, max(abs(mean_delta_pct)) AS max_abs_delta_pct,
       coalesce(list(feature ORDER BY printf('%.8e', p_value)::DOUBLE, feature)
                FILTER (p_value < threshold_pct / 100), [])
           AS drifted_features,
       n_drifted > 0 AS retrain
FROM (SELECT *, unnest([1, 5]) AS threshold_pct FROM ({_FEATURE_DRIFT_TESTS}))
GROUP BY threshold_pct
"""

EXACT_WEEKLY_FEATURE_DISTANCES = " UNION ALL ".join(
    f"""SELECT feature, DATE '{cutoff_date}' AS cutoff_date, n_ref, n_cur, ref_mean, cur_mean, distance
        FROM ({_compare_features_sql("2025-06-02", cutoff_date)})"""
    for cutoff_date in ("2025-06-09", "2025-06-16", "2025-06-23", "2025-06-30")
)

_WEEKLY_SAMPLES = """
SELECT measure, value, value AS level, unnest([true, false]) AS later,
       date_trunc('week', logged_at)::DATE + unnest([0, 7]) AS week_start
FROM (UNPIVOT prediction_log ON dropout_probability, days_since_last_activity INTO NAME measure VALUE value)
"""

WEEKLY_SCORE_DRIFT = f"""
SELECT measure, week_start, n_ref, n_cur, statistic, {_KS_P_VALUE} AS p_value, p_value < 0.01 AS drifted,
       ref_mean, cur_mean, mean_delta_pct
FROM (SELECT *, distance AS statistic FROM ({_compare_samples_sql(_WEEKLY_SAMPLES, "measure, week_start")}))
"""

WEEKLY_SUBSCRIPTION_DRIFT = f"""
WITH weeks AS (
    SELECT week_start, count(*) FILTER (has_subscription) AS n_true, count(*) FILTER (NOT has_subscription) AS n_false
    FROM (SELECT *, date_trunc('week', logged_at)::DATE AS week_start
          FROM prediction_log WHERE has_subscription IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY week_start, user_id ORDER BY logged_at DESC, log_id DESC) = 1)
    GROUP BY week_start
), pairs AS (
    SELECT cur.week_start, base.n_true AS ref_true, base.n_false AS ref_false, cur.n_true AS cur_true,
           cur.n_false AS cur_false, {_yates_chi_square_sql("ref_true", "ref_false", "cur_true", "cur_false")} AS statistic
    FROM weeks cur JOIN weeks base ON base.week_start + 7 = cur.week_start
)
SELECT *, {_CHI_SQUARE_P_VALUE} AS p_value, p_value < 0.01 AS drifted FROM pairs
"""

WARNING_LEAD_TIMES = """
WITH lapses AS (
    SELECT user_id, day AS last_active_date, lead(day) OVER (PARTITION BY user_id ORDER BY day) AS returned_on
    FROM (SELECT DISTINCT user_id, activity_date AS day FROM study_streaks WHERE activity_date < '2025-06-30')
    QUALIFY coalesce(returned_on, DATE '2025-06-30') - day > 7
)
SELECT s.*, count(log_id) AS n_served, count(*) FILTER (risk_level = 'high') AS n_warnings,
       min(logged_at) FILTER (risk_level = 'high') AS first_warned_at,
       (last_active_date + 1 - first_warned_at::DATE)::INT AS lead_days,
       CASE WHEN n_served = 0 THEN 'unserved' WHEN n_warnings = 0 THEN 'missed' WHEN lead_days > 0 THEN 'early'
            WHEN lead_days > -7 THEN 'in_window' ELSE 'late' END AS timing
FROM lapses s
LEFT JOIN prediction_log l ON l.user_id = s.user_id AND logged_at::DATE >= last_active_date - 6
                          AND logged_at::DATE < coalesce(returned_on, DATE '2025-06-30')
GROUP BY s.user_id, last_active_date, returned_on
"""
