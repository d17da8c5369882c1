"""The daily job, from the source tables to published predictions."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from lapsecast.dates import (
    LABEL_WINDOW_DAYS,
    require_closed_window,
    run_stamp,
    training_cutoff,
)
from lapsecast.features.store import cutoff_of, write_features
from lapsecast.models.learners import Learner, RegularizedBoosting
from lapsecast.models.registry import (
    NoModelError,
    Registry,
    ServingModel,
    load_champion,
)
from lapsecast.models.training import TrainingRun, train
from lapsecast.scoring.predictions import publish_predictions
from lapsecast.serving.prepared import prepare_published
from lapsecast.session import run_concurrently
from lapsecast.sources.datasets import extract
from lapsecast.sources.raw_snapshots import read_raw_snapshot, write_raw_snapshot
from lapsecast.sources.warehouse import Warehouse
from lapsecast.storage.snapshots import Snapshot
from lapsecast.storage.workspace import Workspace

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyRunResult:
    """Outputs of a daily run. `training` and `version` (the registry row) are None if their steps were skipped."""

    raw: Snapshot
    features: Snapshot
    training: TrainingRun | None
    version: dict | None
    predictions: Snapshot


def get_registry(workspace: Workspace) -> Registry:
    """Return the workspace's model registry."""
    return Registry(workspace.spark, workspace.path("registry"))


def load_model_versions(warehouse: Warehouse, workspace: Workspace) -> DataFrame:
    """Read the workspace's registry, falling back to the warehouse's `model_versions` if it doesn't exist yet."""
    registry = get_registry(workspace)
    return registry.read() if registry.exists() else warehouse["model_versions"]


def load_serving_model(warehouse: Warehouse, workspace: Workspace) -> ServingModel:
    """Load the champion, falling back to the latest trained model. Raises `NoModelError` if neither exists."""
    try:
        return load_champion(load_model_versions(warehouse, workspace))
    except NoModelError:
        model_snapshot = workspace.models.find()
        if model_snapshot is None:
            raise NoModelError(
                f"No model is registered and none was trained in {workspace.root}"
            ) from None
    logger.warning(
        "No champion is registered; scoring with the model trained in run %s",
        model_snapshot.name,
    )
    return ServingModel(
        f"unregistered {model_snapshot.name}",
        TrainingRun(model_snapshot).load_model(workspace.spark),
    )


def score_and_publish(
    warehouse: Warehouse, workspace: Workspace, now: datetime
) -> Snapshot:
    """Score every student directly from the warehouse and publish the predictions with their explanations."""
    spark = workspace.spark
    raw, serving_model = run_concurrently(
        spark,
        lambda: extract(warehouse),
        lambda: load_serving_model(warehouse, workspace),
    )
    return publish_predictions(raw, serving_model, now, workspace.predictions)


def run_daily(
    warehouse: Warehouse,
    workspace: Workspace,
    now: datetime,
    cutoff: datetime | None = None,
    window_days: int = LABEL_WINDOW_DAYS,
    learner: Learner = RegularizedBoosting(),
    skip_training: bool = False,
    skip_registration: bool = False,
) -> DailyRunResult:
    """Extract, build features, train, promote the better model, then score, publish and prepare the run for serving,
    all under the run stamp derived from `now`.

    To resume an interrupted run, call this again with the same `now`. A completed extract, feature matrix or
    model is reused, and recording the run and registering its model are idempotent.
    """
    stamp = run_stamp(now)
    cutoff = cutoff or training_cutoff(now, window_days)
    require_closed_window(cutoff, window_days, now)

    raw_snapshot = workspace.raw.find(stamp) or write_raw_snapshot(
        extract(warehouse), workspace.raw, stamp
    )
    raw = read_raw_snapshot(workspace.spark, raw_snapshot)
    features = workspace.features.find(stamp)
    feature_lineage = features and (
        features.manifest.get("extract"),
        cutoff_of(features),
        features.manifest["window_days"],
    )
    if feature_lineage != (raw_snapshot.path, cutoff, window_days):
        features = write_features(
            raw,
            cutoff,
            window_days,
            workspace.features,
            stamp,
            {"extract": raw_snapshot.path},
        )

    training = version = None
    if not skip_training:
        training = train(
            features, learner, now, workspace.models, stamp, workspace.runs
        )
    if training and not skip_registration:
        registry = get_registry(workspace)
        registry.start_from(warehouse["model_versions"])
        cv_f1 = training.validation.mean("f1")
        version = registry.register(
            training.run_id, training.snapshot.path, cv_f1, training.importances, now
        )
        logger.info(
            "Registered %s with F1 %.4f at stage %s",
            version["model_version"],
            cv_f1,
            version["stage"],
        )

    predictions = publish_predictions(
        raw, load_serving_model(warehouse, workspace), now, workspace.predictions
    )
    prepare_published(predictions, workspace.prepared)
    return DailyRunResult(raw_snapshot, features, training, version, predictions)
