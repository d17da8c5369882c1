"""Predefined monitoring queries over source tables stored in a directory of Parquet files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsecast.dates import (
    LABEL_WINDOW_DAYS,
    NOW,
    midnight_days_before,
    run_stamp,
    training_cutoff,
    weekly_timestamps,
)
from lapsecast.features.matrix import build_feature_matrices
from lapsecast.monitoring.accuracy import (
    DECISION_THRESHOLD,
    RATES,
    compute_accuracy_metrics,
    outcome_rates_by_band,
    compute_outcome_confusion,
    sweep_thresholds,
    expand_weekly_bases,
    with_cv_f1_gap,
)
from lapsecast.monitoring.calibration import fit_calibration
from lapsecast.monitoring.checks import (
    check_accuracy,
    check_champion_drift,
    check_drift,
    record_accuracy,
)
from lapsecast.monitoring.drift import (
    P_VALUE_THRESHOLD,
    REPORT_COLUMNS,
    drift_summary,
    estimate_feature_drift,
    weekly_distribution_drift,
    weekly_share_drift,
)
from lapsecast.monitoring.lead_times import compute_lead_times
from lapsecast.monitoring.outcomes import (
    OUTCOME_COLUMN,
    filter_matured,
    outcomes,
    audit_recency,
)
from lapsecast.monitoring.ranking import decile_lift, roc_points, rolling_auc
from lapsecast.operators.classification import (
    CONFUSION_COLUMNS,
    METRICS,
    unpivot_confusion_counts,
    per_class_report,
)
from lapsecast.sources.datasets import extract_folder
from lapsecast.sources.warehouse import read_table, read_tables
from lapsecast.storage.workspace import Workspace

SWEEP_WINDOWS = (3, 7, 14)
SWEEP_THRESHOLD_PERCENTS = range(5, 100, 5)

# Outcome window and decision threshold of each tracked accuracy run.
TRACKED_SETTINGS = ((7, 0.5), (14, 0.5), (7, 0.7))


def _read_log_and_streaks(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "prediction_log", "study_streaks")


def _load_outcomes(spark: SparkSession, data_dir: str, now: datetime) -> DataFrame:
    return outcomes(*_read_log_and_streaks(spark, data_dir), now, LABEL_WINDOW_DAYS)


def matured_predictions(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the logged predictions whose outcome window has elapsed."""
    return filter_matured(
        read_table(spark, data_dir, "prediction_log"), now, LABEL_WINDOW_DAYS
    )


def prediction_outcomes(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return each matured prediction with the student's actual outcome over the following week."""
    log_columns = (
        "log_id",
        "user_id",
        "logged_at",
        "dropout_probability",
        "risk_level",
        "model_version",
    )
    return _load_outcomes(spark, data_dir, now).select(*log_columns, OUTCOME_COLUMN)


def realized_accuracy(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    window_days: int = LABEL_WINDOW_DAYS,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Return overall accuracy metrics for matured predictions, or no rows if none have matured."""
    result = check_accuracy(
        *_read_log_and_streaks(spark, data_dir),
        Workspace.scratch(spark),
        now,
        window_days,
        threshold
    )
    return result.overall.select(
        "n_predictions", "n_model_versions", *CONFUSION_COLUMNS, *RATES, *METRICS
    )


def accuracy_by_version(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return each model version's metrics on its served predictions, along with its cross-validated F1."""
    metrics = compute_accuracy_metrics(
        _load_outcomes(spark, data_dir, now), ["model_version"]
    )
    version_metrics = metrics.select("model_version", "n_predictions", *RATES, *METRICS)
    return with_cv_f1_gap(
        version_metrics, read_table(spark, data_dir, "model_versions")
    )


def outcome_rate_by_band(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the actual dropout rate per risk band, to check that it increases with predicted risk."""
    return outcome_rates_by_band(_load_outcomes(spark, data_dir, now))


def confusion_matrix(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the confusion matrix per prediction source (cached or live), including zero-count cells."""
    return unpivot_confusion_counts(
        compute_outcome_confusion(_load_outcomes(spark, data_dir, now), ["source"]),
        ["source"],
    )


def class_report(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return per-class precision, recall, F1 and support for the served predictions, along with their averages."""
    return per_class_report(
        compute_outcome_confusion(_load_outcomes(spark, data_dir, now), []),
        "active",
        "dropout",
    )


def roc_curve(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the exact ROC curve and AUC of the served predictions."""
    return roc_points(_load_outcomes(spark, data_dir, now))


def risk_decile_lift(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return lift by risk decile and the share of dropouts that outreach to the top deciles would capture."""
    return decile_lift(_load_outcomes(spark, data_dir, now))


def approx_rolling_auc(
    spark: SparkSession, data_dir: str, now: datetime = NOW, days: int = 28
) -> DataFrame:
    """Return each day's approximate ROC AUC over a trailing window of `days` days (four weeks by default)."""
    return rolling_auc(_load_outcomes(spark, data_dir, now), days)


def calibration_by_version(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return each model version's calibration slope and intercept, fitted on actual outcomes."""
    return fit_calibration(_load_outcomes(spark, data_dir, now), ["model_version"])


def threshold_window_sweep(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return accuracy metrics for every combination of outcome window and decision threshold."""
    return sweep_thresholds(
        *_read_log_and_streaks(spark, data_dir),
        now,
        SWEEP_WINDOWS,
        SWEEP_THRESHOLD_PERCENTS
    )


def weekly_accuracy(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return weekly accuracy metrics, both per served prediction and per student.

    The per-student basis avoids overweighting students whose predictions are viewed frequently.
    """
    log, streaks = _read_log_and_streaks(spark, data_dir)
    outcomes_df = outcomes(
        expand_weekly_bases(filter_matured(log, now, LABEL_WINDOW_DAYS)),
        streaks,
        now,
        LABEL_WINDOW_DAYS,
    )
    keys = ["week_start", "basis"]
    return compute_accuracy_metrics(outcomes_df, keys).select(
        *keys, "n_predictions", "actual_dropout_rate", *METRICS
    )


def logged_recency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the recency reported by the service with its actual value at prediction time."""
    return audit_recency(*_read_log_and_streaks(spark, data_dir))


def warning_lead_times(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Classify the warning timing (early, in window, late or none) for each inactivity period of a week or more."""
    return compute_lead_times(
        *_read_log_and_streaks(spark, data_dir), now, LABEL_WINDOW_DAYS
    )


def run_metrics_append(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Record one accuracy run per tracked setting, retry the last one, and return the run history."""
    log, streaks = _read_log_and_streaks(spark, data_dir)
    runs = Workspace.scratch(spark).runs
    for window_days, threshold in (*TRACKED_SETTINGS, TRACKED_SETTINGS[-1]):
        overall_df = compute_accuracy_metrics(
            outcomes(log, streaks, now, window_days), [], threshold
        )
        record_accuracy(overall_df, runs, now, window_days, threshold)
    return runs.read().selectExpr(
        "int(params.window_days) AS window_days",
        "int(rint(100 * double(params.threshold))) AS threshold_pct",
        "metric",
        "value",
        "purpose",
        "run_id",
    )


def champion_drift_exact(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    threshold: float = P_VALUE_THRESHOLD,
) -> DataFrame:
    """Test each feature for drift since the champion model was trained, using exact p-values for small samples."""
    raw = extract_folder(spark, data_dir)
    versions = read_table(spark, data_dir, "model_versions")
    return check_champion_drift(
        raw, versions, Workspace.scratch(spark), now, threshold
    ).report.select(
        "feature",
        "baseline_date",
        "n_ref",
        "n_cur",
        "test",
        "statistic",
        "is_exact",
        "p_value",
        "drifted",
    )


def approx_feature_drift(
    spark: SparkSession, data_dir: str, now: datetime = NOW, weeks: int = 4
) -> DataFrame:
    """Estimate each feature's weekly Kolmogorov-Smirnov distance from a baseline taken `weeks` weeks ago."""
    baseline_cutoff, *later_cutoffs = weekly_timestamps(
        midnight_days_before(now, 7 * weeks), weeks + 1
    )
    return estimate_feature_drift(
        build_feature_matrices(
            extract_folder(spark, data_dir), [baseline_cutoff, *later_cutoffs]
        ),
        baseline_cutoff,
        later_cutoffs,
    )


def weekly_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the served probabilities and reported recency for week-over-week drift."""
    measures = ["dropout_probability", "days_since_last_activity"]
    return weekly_distribution_drift(
        read_table(spark, data_dir, "prediction_log"), measures
    )


def weekly_subscription_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the share of subscribers for week-over-week drift, for example after a campaign or a price change."""
    return weekly_share_drift(
        read_table(spark, data_dir, "prediction_log"), "has_subscription"
    )
