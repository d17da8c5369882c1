from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from lapsecast.dates import NOW
from lapsecast.engagement.active_users import estimate_rolling_users
from lapsecast.engagement.queries import approx_active_users
from lapsecast.engagement.sql import EXACT_TRAILING_USERS
from lapsecast.features.queries import approx_feature_quantiles
from lapsecast.features.sql import TRAINING_MATRIX
from lapsecast.monitoring import queries, sql
from lapsecast.monitoring.accuracy import sweep_thresholds
from lapsecast.monitoring.calibration import fit_calibration
from lapsecast.monitoring.checks import check_accuracy, check_drift
from lapsecast.monitoring.lead_times import compute_lead_times
from lapsecast.monitoring.outcomes import outcomes, audit_recency
from lapsecast.monitoring.ranking import decile_lift, roc_points, rolling_auc
from lapsecast.storage.snapshots import SnapshotNotFoundError
from lapsecast.storage.workspace import Workspace
from tests import brute_force
from tests.support import (
    CUTOFF,
    assert_matches_sql,
    collect_by_key,
    make_raw_data,
    records,
    run_sql,
    make_study_days,
    table,
)


def sql_to_pandas(query, data_dir):
    columns, _, rows = run_sql(query, data_dir)
    return pd.DataFrame(rows, columns=columns)


def make_prediction_log(spark, *rows):
    defaults = {
        "user_id": 1,
        "dropout_probability": 0.5,
        "risk_level": "medium",
        "model_version": "v1",
        "source": "cache",
    }
    return table(
        spark,
        "prediction_log",
        [defaults | {"log_id": i} | row for i, row in enumerate(rows)],
    )


def test_outcome_window_covers_full_log_date_and_next_six_days(spark):
    times = [datetime(2025, 6, day, 23, 59) for day in (5, 6, 12, 13)] + [
        datetime(2025, 6, 23)
    ]
    log_df = make_prediction_log(
        spark,
        *[{"logged_at": time} for time in times],
        {"logged_at": times[1], "user_id": 2},
    )
    outcomes_df = outcomes(
        log_df, table(spark, "study_streaks", make_study_days(1, 10, 10)), NOW, 7
    )
    assert dict(outcomes_df.select("log_id", "actual_dropout").collect()) == {
        0: 1,
        1: 0,
        2: 0,
        3: 1,
        5: 1,
    }


def test_recency_counts_study_day_only_strictly_after_start_of_day(spark):
    logged_recencies = [
        (CUTOFF, 3),
        (CUTOFF + timedelta(microseconds=1), 0),
        (CUTOFF - timedelta(3), 999),
    ]
    log_df = make_prediction_log(
        spark,
        *[
            {"logged_at": time, "days_since_last_activity": days}
            for time, days in logged_recencies
        ],
    )
    (audit,) = records(
        audit_recency(log_df, table(spark, "study_streaks", make_study_days(1, 0, 3)))
    )
    assert (audit["n_equal"], audit["mean_abs_error"]) == (3, 0)


def test_threshold_sweep_includes_windows_without_predictions(spark):
    log_df = make_prediction_log(
        spark, {"logged_at": NOW - timedelta(4), "dropout_probability": 0.35}
    )
    sweep_df = sweep_thresholds(
        log_df, table(spark, "study_streaks", []), NOW, [3, 7], [30, 35, 40]
    )
    assert sorted(
        sweep_df.select("window_days", "threshold_pct", "tp", "fn", "is_best").collect()
    ) == [
        *[(3, 30, 1, 0, True), (3, 35, 1, 0, False), (3, 40, 0, 1, False)],
        *[(7, 30, 0, 0, True), (7, 35, 0, 0, False), (7, 40, 0, 0, False)],
    ]


def test_accuracy_check_records_only_non_null_metrics(spark):
    workspace = Workspace.scratch(spark)
    streaks_df = table(spark, "study_streaks", [])
    log_df = make_prediction_log(spark, {"logged_at": CUTOFF})
    assert all(
        report.isEmpty()
        for report in check_accuracy(log_df, streaks_df, workspace, CUTOFF)
    )
    assert (
        check_accuracy(log_df, streaks_df, workspace, NOW, record=False).by_band.count()
        == 1
    )
    assert workspace.runs.read().isEmpty()
    assert (
        check_accuracy(log_df, streaks_df, workspace, NOW).overall.first()["roc_auc"]
        is None
    )
    metrics = collect_by_key(workspace.runs.read(), "metric")
    assert metrics["f1"]["value"] == 1 and "roc_auc" not in metrics


def test_drift_check_requires_baseline(spark):
    with pytest.raises(SnapshotNotFoundError):
        check_drift(make_raw_data(spark), Workspace.scratch(spark), NOW)


def test_ranking_metrics_handle_no_dropouts_and_empty_input(spark):
    no_dropouts_df = spark.range(3).selectExpr(
        "id AS log_id", "0.5D AS dropout_probability", "0 AS actual_dropout"
    )
    deciles_df = decile_lift(no_dropouts_df).select("decile", "lift", "captured_share")
    assert deciles_df.collect() == [(decile, None, None) for decile in (1, 4, 7)]
    assert roc_points(no_dropouts_df).collect() == [(0.5, 0, 3, None, 1.0, 0.0, None)]
    assert (
        decile_lift(no_dropouts_df.limit(0)).isEmpty()
        and roc_points(no_dropouts_df.limit(0)).isEmpty()
    )


def test_run_history_has_no_duplicate_accuracy_runs(spark, awkward_dir):
    history_df = queries.run_metrics_append(spark, awkward_dir)
    assert_matches_sql(history_df.drop("run_id"), sql.ACCURACY_RUN_METRICS, awkward_dir)
    assert (
        len(
            collect_by_key(
                history_df.select("window_days", "threshold_pct", "run_id").distinct(),
                "run_id",
            )
        )
        == 3
    )


def assert_matches_exact_calibration(row, probabilities, labels):
    clipped = np.clip(probabilities, 0.0001, 0.9999)
    design_matrix = np.column_stack(
        [np.log(clipped / (1 - clipped)), np.ones(len(labels))]
    )
    coefs, objective = brute_force.fit_penalised_logistic(
        design_matrix, labels, np.ones(len(labels)), np.ones(2)
    )
    assert (row["n_predictions"], row["n_dropouts"]) == (len(labels), labels.sum())
    assert [row["slope"], row["intercept"]] == pytest.approx(coefs, abs=1e-6)
    assert row["log_loss_before"] == pytest.approx(
        -np.log(np.where(labels, clipped, 1 - clipped)).mean()
    )
    assert row["log_loss_after"] == pytest.approx(
        (objective(coefs) - coefs @ coefs / 2) / len(labels)
    )


def test_calibration_coefficients_match_exact_solution(spark, medium_dir):
    calibrations = collect_by_key(
        queries.calibration_by_version(spark, medium_dir), "model_version"
    )
    for version, group in sql_to_pandas(sql.PREDICTION_OUTCOMES, medium_dir).groupby(
        "model_version"
    ):
        assert_matches_exact_calibration(
            calibrations[version],
            group["dropout_probability"].values,
            group["actual_dropout"].values,
        )


def test_calibration_handles_extreme_probabilities_and_single_class(spark):
    df = spark.range(3).selectExpr(
        "'v' AS model", "id / 2 AS dropout_probability", "1 AS actual_dropout"
    )
    assert_matches_exact_calibration(
        fit_calibration(df, ["model"]).first(), np.array([0, 0.5, 1]), np.ones(3, int)
    )


def assert_rolling_auc_is_close(estimates, outcomes_pdf):
    log_dates = pd.to_datetime(outcomes_pdf["logged_at"]).dt.date
    assert sorted(row["log_date"] for row in estimates) == sorted(set(log_dates))
    for row in estimates:
        window_pdf = outcomes_pdf[
            (log_dates <= row["log_date"])
            & (log_dates > row["log_date"] - timedelta(28))
        ]
        labels = window_pdf["actual_dropout"]
        assert (row["n_predictions"], row["n_dropouts"]) == (
            len(window_pdf),
            labels.sum(),
        )
        exact_auc = (
            brute_force.auc(window_pdf["dropout_probability"], labels)
            if labels.nunique() == 2
            else None
        )
        assert row["roc_auc"] == pytest.approx(exact_auc, abs=0.005)


def test_rolling_auc_is_within_error_bound(spark, awkward_dir):
    estimates = records(queries.approx_rolling_auc(spark, awkward_dir))
    assert_rolling_auc_is_close(
        estimates, sql_to_pandas(sql.PREDICTION_OUTCOMES, awkward_dir)
    )


def test_rolling_auc_distinguishes_nearly_identical_scores(spark):
    near_ties_df = spark.range(3000).selectExpr(
        "TIMESTAMP_NTZ '2025-01-01 00:00:00' + IF(id = 0, 0, 1 + id % 2 * 20) * INTERVAL 1 DAY AS logged_at",
        "0.5D + id * 1e-12 AS dropout_probability",
        "int(pmod(hash(id), 3000) < id) AS actual_dropout",
    )
    assert_rolling_auc_is_close(
        records(rolling_auc(near_ties_df, 28)), pd.DataFrame(records(near_ties_df))
    )


def test_active_user_estimates_are_exact_at_low_cardinality(spark, awkward_dir):
    assert_matches_sql(
        approx_active_users(spark, awkward_dir), EXACT_TRAILING_USERS, awkward_dir
    )


def test_active_user_estimates_are_close_at_high_cardinality_and_ignore_duplicates(
    spark,
):
    activity_df = spark.range(400_000).selectExpr(
        "id AS user_id", "DATE '2025-01-01' + int(id % 10) AS activity_date"
    )
    duplicated_df = activity_df.union(activity_df).repartition(3)
    estimates, estimates_with_duplicates = (
        estimate_rolling_users(df).drop("n_rows").collect()
        for df in (activity_df, duplicated_df)
    )
    assert estimates == estimates_with_duplicates
    for day, row in enumerate(estimates, start=1):
        assert list(row[1:]) == pytest.approx(
            [40_000 * min(day, window) for window in (1, 7, 30)], rel=0.03
        )


def test_feature_percentiles_are_within_rank_error_bound(spark, medium_dir):
    matrix = sql_to_pandas(TRAINING_MATRIX, medium_dir)
    quantiles = collect_by_key(
        approx_feature_quantiles(spark, medium_dir),
        "feature",
        "is_dropout",
        "percentile",
    )
    assert len(quantiles) == 32 * 2 * 7
    for (feature, label, percentile), row in quantiles.items():
        values = matrix.loc[matrix["is_dropout"] == label, feature]
        assert (
            row["n_students"] == len(values) and np.isclose(values, row["value"]).any()
        )
        assert (values <= row["value"] + 1e-9).mean() >= percentile / 100 - 0.01
        assert (values < row["value"] - 1e-9).mean() <= percentile / 100 + 0.01


def test_approx_feature_drift_is_within_error_bound(spark, medium_dir):
    estimates = collect_by_key(
        queries.approx_feature_drift(spark, medium_dir), "feature", "cutoff_date"
    )
    exact_rows = run_sql(sql.EXACT_WEEKLY_FEATURE_DISTANCES, medium_dir)[2]
    assert len(estimates) == len(exact_rows) == 128
    for feature, cutoff_date, *sizes_and_means, distance in exact_rows:
        row = list(estimates[feature, cutoff_date].values())
        assert row[2:-1] == pytest.approx(sizes_and_means) and row[-1] == pytest.approx(
            distance, abs=0.014
        )


def test_rerun_with_late_arriving_data_is_recorded_and_retry_is_idempotent(spark):
    log_df = make_prediction_log(spark, {"logged_at": CUTOFF})
    workspace = Workspace.scratch(spark)
    for study_days in ([], make_study_days(1, -1), make_study_days(1, -1)):
        check_accuracy(
            log_df, table(spark, "study_streaks", study_days), workspace, NOW
        )
    assert sorted(
        row["value"] for row in workspace.runs.read().where("metric = 'f1'").collect()
    ) == [0, 1]


def test_lead_time_is_measured_from_first_inactive_day(spark):
    """All users become inactive after studying on 2 June; user 1 returns on 12 June."""
    warning_dates = {
        1: (6, 12),
        2: (5, 26),
        3: (5, 27),
        4: (6, 3),
        5: (6, 9),
        6: (6, 10),
    }
    high_risk_rows = [
        {
            "user_id": user,
            "logged_at": datetime(2025, *warning_dates[user]),
            "risk_level": "high",
        }
        for user in warning_dates
    ]
    log_df = make_prediction_log(
        spark, *high_risk_rows, {"user_id": 1, "logged_at": datetime(2025, 6, 11, 23)}
    )
    study_days = [
        day for user in warning_dates for day in make_study_days(user, 20, 20)
    ] + make_study_days(1, 10)
    lead_times_df = compute_lead_times(
        log_df, table(spark, "study_streaks", study_days), datetime(2025, 6, 14), 7
    )
    assert lead_times_df.orderBy("user_id").select("lead_days", "timing").collect() == [
        (None, "missed"),
        (None, "unserved"),
        (7, "early"),
        (0, "in_window"),
        (-6, "in_window"),
        (-7, "late"),
    ]
