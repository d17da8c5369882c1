"""Scheduled drift and accuracy checks for the serving model. Each check saves a report and records a run."""

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, lit

from lapsecast.dates import LABEL_WINDOW_DAYS, run_stamp, training_cutoff
from lapsecast.features.matrix import feature_matrix
from lapsecast.features.store import read_features
from lapsecast.models.registry import get_champion_version
from lapsecast.monitoring.accuracy import (
    DECISION_THRESHOLD,
    RATES,
    compute_accuracy_metrics,
    outcome_rates_by_band,
)
from lapsecast.monitoring.drift import (
    P_VALUE_THRESHOLD,
    drift_summary,
    exact_feature_drift,
    feature_drift,
)
from lapsecast.monitoring.outcomes import OUTCOME_COLUMN, outcomes
from lapsecast.operators.classification import METRICS
from lapsecast.session import parallel_map, materialize, run_concurrently
from lapsecast.sources.datasets import RawData
from lapsecast.storage.runs import RunHistory
from lapsecast.storage.workspace import Workspace


class DriftCheckResult(NamedTuple):
    """The saved drift report (one row per feature) and its summary, which is None if there are no students."""

    report: DataFrame
    summary: dict | None


class AccuracyCheckResult(NamedTuple):
    """The saved accuracy reports, all of which are empty if no prediction has matured."""

    overall: DataFrame
    by_version: DataFrame
    by_band: DataFrame


def _write_and_reload_json(report: DataFrame, path: str) -> DataFrame:
    report.write.json(path, ignoreNullFields=False)
    return report.sparkSession.read.schema(report.schema).json(path)


def _save_drift_report(
    drift_df: DataFrame,
    report_type: str,
    workspace: Workspace,
    now: datetime,
    threshold: float,
    params: dict | None,
) -> DriftCheckResult:
    """Save the report under `report_type` and, if `params` is given, record a run with per-feature metrics."""
    with workspace.reports(report_type).publishing(run_stamp(now)) as staging:
        report = _write_and_reload_json(drift_df, staging.path)
    summary = drift_summary(report, [threshold]).first()
    if params and summary:
        summary_params = {
            name: summary[name] for name in ("threshold", "n_ref_rows", "n_cur_rows")
        }
        metrics = {
            name: summary[name]
            for name in ("n_drifted", "drift_rate", "min_p_value", "max_abs_delta_pct")
        }
        for row in report.collect():
            metrics |= {
                f"{row['feature']}.{name}": row[name]
                for name in ("statistic", "p_value")
            }
        workspace.runs.record(
            f"{report_type}_check", {"now": now, **params, **summary_params}, metrics
        )
    return DriftCheckResult(report, summary.asDict() if summary else None)


def check_drift(
    raw: RawData,
    workspace: Workspace,
    now: datetime,
    threshold: float = P_VALUE_THRESHOLD,
    baseline: str | None = None,
    record: bool = True,
) -> DriftCheckResult:
    """Test the current features for drift against the stored `baseline` snapshot, which defaults to the latest."""
    snapshot = workspace.features.get(baseline)
    drift_df = feature_drift(
        read_features(workspace.spark, snapshot), feature_matrix(raw, now), threshold
    )
    return _save_drift_report(
        drift_df,
        "drift",
        workspace,
        now,
        threshold,
        {"baseline": snapshot.name} if record else None,
    )


def check_champion_drift(
    raw: RawData,
    versions: DataFrame,
    workspace: Workspace,
    now: datetime,
    threshold: float = P_VALUE_THRESHOLD,
    record: bool = True,
) -> DriftCheckResult:
    """Test the current features for drift against the champion model's training features.

    The latest snapshot is refreshed daily, so it masks gradual drift away from an old champion. This check instead
    rebuilds the baseline at the training cutoff of the champion's registration date (its original registration date
    after a rollback). Small samples get exact p-values. Raises an error if `versions` has no champion.
    """
    original_version = champion = get_champion_version(versions)
    while original_version.get("restored_version") is not None:
        original_version = (
            versions.filter(col("version") == original_version["restored_version"])
            .first()
            .asDict()
        )
    cutoff = training_cutoff(original_version["registered_at"])
    matrices = parallel_map(
        workspace.spark, partial(feature_matrix, raw), [cutoff, now]
    )
    drift_df = exact_feature_drift(*matrices, threshold).withColumn(
        "baseline_date", lit(cutoff.date())
    )
    params = {"baseline": cutoff, "model_version": champion["model_version"]}
    return _save_drift_report(
        drift_df,
        "champion_drift",
        workspace,
        now,
        threshold,
        params if record else None,
    )


def record_accuracy(
    overall_df: DataFrame,
    runs: RunHistory,
    now: datetime,
    window_days: int,
    threshold: float,
) -> None:
    """Record the single row of overall accuracy metrics as a run. Does nothing if `overall_df` is empty."""
    row = overall_df.first()
    if row:
        params = {"now": now, "window_days": window_days, "threshold": threshold}
        metrics = {name: row[name] for name in ("n_predictions", *RATES, *METRICS)}
        runs.record("real_world_accuracy", params, metrics)


def check_accuracy(
    log: DataFrame,
    streaks: DataFrame,
    workspace: Workspace,
    now: datetime,
    window_days: int = LABEL_WINDOW_DAYS,
    threshold: float = DECISION_THRESHOLD,
    record: bool = True,
) -> AccuracyCheckResult:
    """Evaluate matured predictions overall, by model version and by risk band, joining to the study days only once."""
    required_columns = (
        "user_id",
        "dropout_probability",
        "risk_level",
        "model_version",
        OUTCOME_COLUMN,
    )
    outcomes_df = materialize(
        outcomes(log, streaks, now, window_days).select(*required_columns)
    )
    n_versions = outcomes_df.agg(count_distinct("model_version")).scalar()
    reports = {
        "overall": compute_accuracy_metrics(outcomes_df, [], threshold).withColumn(
            "n_model_versions", n_versions
        ),
        "by_version": compute_accuracy_metrics(
            outcomes_df, ["model_version"], threshold
        ),
        "by_band": outcome_rates_by_band(outcomes_df),
    }
    with workspace.reports("accuracy").publishing(run_stamp(now)) as staging:
        writes = [
            partial(_write_and_reload_json, report, f"{staging.path}/{name}")
            for name, report in reports.items()
        ]
        saved_reports = run_concurrently(workspace.spark, *writes)
    result = AccuracyCheckResult(*saved_reports)
    if record:
        record_accuracy(result.overall, workspace.runs, now, window_days, threshold)
    return result
