"""Predefined modelling queries over the source tables in a Parquet directory."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsecast.dates import (
    CUTOFF,
    LABEL_WINDOW_DAYS,
    NOW,
    midnight_days_before,
    run_stamp,
    training_cutoff,
    weekly_timestamps,
)
from lapsecast.features.catalogue import FEATURES, LABEL
from lapsecast.features.matrix import build_labels
from lapsecast.features.queries import forward_label, training_matrix
from lapsecast.models.backtests import (
    TEST_OFFSET_DAYS,
    TRAIN_OFFSET_DAYS,
    backtest,
    build_backtest_matrices,
    walk_forward,
)
from lapsecast.models.fitted import FittedModel, fit
from lapsecast.models.registry import Registry
from lapsecast.operators.reshape import union_all
from lapsecast.operators.small import create_local_df
from lapsecast.session import materialize, new_scratch_path
from lapsecast.sources.datasets import extract_folder, filter_student_accounts
from lapsecast.sources.warehouse import read_table, read_tables
from lapsecast.storage.workspace import Workspace

SWEEP_WINDOWS = (3, 7, 14)
SWEEP_OFFSET_DAYS = 22


def champion_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered model version's promotion decision and current stage."""
    registry = Registry(spark, new_scratch_path(spark, "registry"))
    registry.start_from(read_table(spark, data_dir, "model_versions"))
    return registry.read().select(
        "version",
        "cv_f1_mean",
        "incumbent_version",
        "incumbent_f1",
        "promoted",
        "stage",
    )
