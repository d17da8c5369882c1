"""End-to-end jobs exposed as queries over a folder of Parquet source tables, each run in a fresh workspace."""

from dataclasses import asdict, replace
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from lapsecast.dates import LABEL_WINDOW_DAYS, NOW
from lapsecast.models.registry import get_champion_version
from lapsecast.monitoring.accuracy import DECISION_THRESHOLD, compute_accuracy_metrics
from lapsecast.monitoring.checks import record_accuracy
from lapsecast.monitoring.outcomes import OUTCOME_COLUMN, is_matured, outcomes
from lapsecast.operators.classification import CONFUSION_COLUMNS, METRICS
from lapsecast.operators.small import create_local_df
from lapsecast.plans.daily import score_and_publish, get_registry, run_daily
from lapsecast.plans.replay import ReplayResult
from lapsecast.plans.rollback import roll_back
from lapsecast.plans.serve import get_prediction_log, serve
from lapsecast.plans.stages import StageParams, StageResult, rebuild_stages
from lapsecast.scoring.predictions import read_predictions
from lapsecast.serving.published import ParsedRuns
from lapsecast.session import materialize, new_scratch_path
from lapsecast.sources.datasets import extract
from lapsecast.sources.warehouse import Warehouse
from lapsecast.storage.files import HadoopFileSystem
from lapsecast.storage.workspace import Workspace

REPLAY_DAYS = 60


def refresh_predictions(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Run the daily job without training and read each student's ranked, explained prediction from the snapshot."""
    snapshot = score_and_publish(
        Warehouse.in_folder(spark, data_dir), Workspace.scratch(spark), now
    )
    predictions_df = read_predictions(spark, snapshot).withColumnRenamed(
        "top_risk_factors", "top_factors"
    )
    return predictions_df.withColumn("top_factors", col("top_factors.feature"))


def rollback_and_rescore(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Roll back to the previous champion and return each student's newly published score with the replaced model's."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    workspace = Workspace.scratch(spark)
    registry = get_registry(workspace)
    registry.start_from(warehouse["model_versions"])
    target_version = registry.newest("stage = 'Archived'") or get_champion_version(
        registry.read()
    )
    new_version, _, comparison_df = roll_back(
        warehouse, workspace, target_version["run_id"], now, target_version["version"]
    )
    versions_by_role = {
        "replaced": new_version["incumbent_version"],
        "restored": new_version["restored_version"],
        "new": new_version["version"],
    }
    return comparison_df.select(
        *("user_id", "dropout_probability", "risk_level", "risk_rank"),
        col("top_risk_factors.feature").alias("top_factors"),
        *("previous_probability", "previous_level"),
        *[
            lit(version).cast("long").alias(f"{role}_version")
            for role, version in versions_by_role.items()
        ],
    )


def serve_and_measure(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    window_days: int = 3,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Serve every request, append the served predictions to the existing log, and evaluate that log against observed
    student outcomes by model version and source."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    workspace = Workspace.scratch(spark)
    prediction_log = get_prediction_log(workspace)
    group_cols = ["model_version", "source"]
    prediction_log.land(warehouse["prediction_log"])
    last_existing_id = prediction_log.last_log_id()
    champion_version = get_champion_version(warehouse["model_versions"])[
        "model_version"
    ]
    load_runs = partial(
        ParsedRuns.in_table,
        warehouse["prediction_snapshots"],
        model_version=champion_version,
    )
    serve(warehouse, workspace, load_runs)

    log_df = prediction_log.read()
    outcomes_df = outcomes(log_df, warehouse["study_streaks"], now, window_days)
    labeled_df = materialize(
        outcomes_df.select(*group_cols, "dropout_probability", OUTCOME_COLUMN)
    )
    record_accuracy(
        compute_accuracy_metrics(labeled_df, [], threshold),
        workspace.runs,
        now,
        window_days,
        threshold,
    )
    counts_df = log_df.groupBy(*group_cols).agg(
        count("*").alias("n_logged"),
        count_if(col("log_id") > last_existing_id).alias("n_new"),
        count_if(is_matured(now, window_days)).alias("n_matured"),
    )
    metrics_df = counts_df.join(
        compute_accuracy_metrics(labeled_df, group_cols, threshold).select(
            *group_cols, *CONFUSION_COLUMNS, *METRICS
        ),
        group_cols,
        "left",
    )
    return metrics_df.fillna(
        0, [name for name in (*CONFUSION_COLUMNS, *METRICS) if name != "roc_auc"]
    )


def production_replay(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Score all students for each past day (by default, the last two months) with the model in production that day.
    Returns each day's risk bands and, once its one-week label window has closed, its accuracy metrics.
    """
    date_range = first_day or now.date() - timedelta(
        REPLAY_DAYS
    ), last_day or now.date() - timedelta(1)
    warehouse = Warehouse.in_folder(spark, data_dir)
    replay = ReplayResult(spark, new_scratch_path(spark, "replay"))
    replay.run(extract(warehouse), warehouse["model_versions"], *date_range, now)
    return replay.report(warehouse["study_streaks"], *date_range, now)
