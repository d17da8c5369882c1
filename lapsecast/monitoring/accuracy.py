"""Accuracy metrics for served predictions: overall and by model, risk band, week, outcome window and threshold."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    max_by,
    row_number,
    when,
)

from lapsecast.functions.literals import typed_literal
from lapsecast.functions.times import week_start
from lapsecast.monitoring.outcomes import (
    OUTCOME_COLUMN,
    is_matured,
    filter_matured,
    with_days_until_return,
)
from lapsecast.operators.classification import (
    classification_metrics,
    confusion_counts,
    count_labels_by_score,
    with_ratio_metrics,
)
from lapsecast.operators.ordering import latest_per_key
from lapsecast.operators.reshape import union_all
from lapsecast.operators.small import create_local_df

DECISION_THRESHOLD = 0.5
RATES = ("actual_dropout_rate", "predicted_dropout_rate")


def compute_accuracy_metrics(
    outcomes: DataFrame, keys: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute `n_predictions`, confusion counts, dropout rates and classification metrics per non-empty group."""
    metrics = classification_metrics(
        outcomes, keys, "dropout_probability", OUTCOME_COLUMN, threshold
    )
    rates = dict(zip(RATES, (expr("(tp + fn) / n"), expr("(tp + fp) / n"))))
    return metrics.withColumns(rates).withColumnRenamed("n", "n_predictions")


def compute_outcome_confusion(
    outcomes: DataFrame, keys: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute only the confusion counts per group, which avoids ranking the scores."""
    return confusion_counts(
        outcomes, keys, col("dropout_probability") >= threshold, OUTCOME_COLUMN
    )


def with_cv_f1_gap(version_metrics: DataFrame, versions: DataFrame) -> DataFrame:
    """Add each model's cross-validated F1 and `f1_gap` (observed minus cross-validated), null if it is unregistered."""
    cv_scores = versions.groupBy("model_version").agg(
        max_by("cv_f1_mean", "version").alias("cv_f1_mean")
    )
    return version_metrics.join(cv_scores, "model_version", "left").withColumn(
        "f1_gap", expr("f1 - cv_f1_mean")
    )


def outcome_rates_by_band(outcomes: DataFrame) -> DataFrame:
    """Aggregate counts, the actual dropout rate and the mean predicted probability by logged risk band."""
    return outcomes.groupBy("risk_level").agg(
        count("*").alias("n_predictions"),
        count_distinct("user_id").alias("n_users"),
        F.sum(OUTCOME_COLUMN).alias("n_dropouts"),
        avg(OUTCOME_COLUMN).alias("actual_dropout_rate"),
        avg("dropout_probability").alias("mean_probability"),
    )


def expand_weekly_bases(log: DataFrame) -> DataFrame:
    """Return log rows by `week_start` and `basis`: all rows ('serving') and the latest per user and week ('student')."""
    week = week_start(col("logged_at")).alias("week_start")
    weekly_log = log.select(
        week, "log_id", "logged_at", "user_id", "dropout_probability"
    )
    latest_per_user = latest_per_key(
        weekly_log, ["week_start", "user_id"], ["logged_at", "log_id"]
    )
    return union_all(
        [
            weekly_log.withColumn("basis", lit("serving")),
            latest_per_user.withColumn("basis", lit("student")),
        ]
    )


def sweep_thresholds(
    log: DataFrame,
    streaks: DataFrame,
    now: datetime,
    windows: Sequence[int],
    threshold_pcts: Sequence[int],
) -> DataFrame:
    """Compute confusion counts and ratio metrics per outcome window and threshold, flagging each window's best F1.

    Each prediction is counted once per window, in the bucket of the highest threshold it meets. The counts for lower
    thresholds are then summed from this small pre-aggregate.
    """
    thresholds_desc = sorted(threshold_pcts, reverse=True)
    when_clauses = " ".join(
        f"WHEN dropout_probability >= {percent / 100!r}D THEN {percent}"
        for percent in thresholds_desc
    )
    matured_df = (
        with_days_until_return(
            filter_matured(log, now, min(windows)), streaks, max(windows)
        )
        .withColumn(
            "window_days",
            explode(
                array(*[when(is_matured(now, window), window) for window in windows])
            ),
        )
        .filter(col("window_days").isNotNull())
    )
    dropout_label = expr("IF(wait < window_days, 0, 1)")
    counts = count_labels_by_score(
        matured_df,
        ["window_days"],
        expr(f"CASE {when_clauses} ELSE -1 END"),
        dropout_label,
    )
    windows_df = create_local_df(
        log.sparkSession,
        [{"window_days": window} for window in windows],
        "window_days int",
    )
    confusion_df = (
        union_all([counts, windows_df])
        .withColumn(
            "threshold_pct", explode(typed_literal(list(threshold_pcts), "array<int>"))
        )
        .groupBy("window_days", "threshold_pct")
        .agg(
            expr("sum(IF(score >= threshold_pct, positives, 0)) AS tp"),
            expr("sum(IF(score >= threshold_pct, negatives, 0)) AS fp"),
            expr("sum(IF(score < threshold_pct, positives, 0)) AS fn"),
            expr("sum(IF(score < threshold_pct, negatives, 0)) AS tn"),
        )
    )
    f1_rank_window = Window.partitionBy("window_days").orderBy(
        desc("f1"), "threshold_pct"
    )
    return with_ratio_metrics(confusion_df).withColumn(
        "is_best", row_number().over(f1_rank_window) == 1
    )
