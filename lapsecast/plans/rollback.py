"""Roll production back to an earlier model and republish predictions for all students."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lapsecast.features.matrix import feature_matrix
from lapsecast.models.registry import NoModelError, load_champion, load_version
from lapsecast.plans.daily import get_registry
from lapsecast.scoring.bands import with_risk_scores
from lapsecast.scoring.predictions import (
    CONTACT_COLUMNS,
    publish_records,
    read_predictions,
    build_prediction_records,
)
from lapsecast.session import materialize
from lapsecast.sources.datasets import extract
from lapsecast.sources.warehouse import Warehouse
from lapsecast.storage.snapshots import Snapshot
from lapsecast.storage.workspace import Workspace


class RollbackResult(NamedTuple):
    """The new registry row, the published snapshot, and its records with `previous_probability` and `previous_level`."""

    version: dict
    predictions: Snapshot
    comparison: DataFrame


def roll_back(
    warehouse: Warehouse,
    workspace: Workspace,
    run_id: str,
    now: datetime,
    version: int | None = None,
) -> RollbackResult:
    """Restore a training run's model as a new champion version and publish its predictions under the `now` timestamp.

    An unknown run raises an error without side effects. To resume an interrupted rollback, retry with the same `now`.
    """
    spark = workspace.spark
    registry = get_registry(workspace)
    if (
        not registry.exists()
        and warehouse["model_versions"].filter(col("run_id") == run_id).isEmpty()
    ):
        raise NoModelError(f"The warehouse holds no model of run {run_id}")
    registry.start_from(warehouse["model_versions"])
    new_version = registry.restore(run_id, now, version)
    champion = load_champion(registry.read())
    previous_champion = load_version(
        spark, registry.newest(col("version") == new_version["incumbent_version"])
    )

    matrix = materialize(feature_matrix(extract(warehouse), now, keep=CONTACT_COLUMNS))
    records = build_prediction_records(matrix, champion.model, now)
    snapshot = publish_records(
        records, champion.model_version, now, workspace.predictions
    )
    previous_scores = with_risk_scores(matrix, previous_champion.model).selectExpr(
        "user_id",
        "dropout_probability AS previous_probability",
        "risk_level AS previous_level",
    )
    return RollbackResult(
        new_version,
        snapshot,
        read_predictions(spark, snapshot).join(previous_scores, "user_id"),
    )
