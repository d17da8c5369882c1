"""Run extract, features and train as separate file-based stages, reusing outputs that are up to date.

Each stage publishes under a fixed name and reads only the previous stage's output. Manifests identify inputs by
content rather than by timestamp, so re-extracting unchanged tables does not invalidate downstream stages.
"""

from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import SparkSession

from lapsecast.dates import midnight_days_before, require_closed_window
from lapsecast.features.store import write_features
from lapsecast.models.learners import BoostedTrees, RegularizedBoosting, boosted_learner
from lapsecast.models.training import train
from lapsecast.sources.datasets import extract
from lapsecast.sources.raw_snapshots import read_raw_snapshot, write_raw_snapshot
from lapsecast.sources.warehouse import Warehouse
from lapsecast.storage.files import HadoopFileSystem
from lapsecast.storage.snapshots import Snapshot, SnapshotStore
from lapsecast.storage.workspace import Workspace


@dataclass(frozen=True)
class StageParams:
    """Pipeline parameters: the cutoff offset in days before now, the label window and the model hyperparameters."""

    cutoff_offset_days: int = 22
    window_days: int = 3
    model: RegularizedBoosting | BoostedTrees = RegularizedBoosting()

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "StageParams":
        """Load parameters from a JSON file, using defaults for missing fields."""
        config = HadoopFileSystem(spark, path).read_json(path)
        return cls(**config | {"model": boosted_learner(**config.get("model", {}))})


class StageResult(NamedTuple):
    """A stage's output snapshot and whether the stage ran or was skipped."""

    output: Snapshot
    executed: bool


def _get_stage_folder(workspace: Workspace) -> SnapshotStore:
    return SnapshotStore(workspace.spark, workspace.path("stages"), "stage")


def run_extract_stage(warehouse: Warehouse, workspace: Workspace) -> StageResult:
    """Snapshot the source tables. Never skipped, because detecting changes requires reading the warehouse."""
    return StageResult(
        write_raw_snapshot(
            extract(warehouse),
            _get_stage_folder(workspace),
            "extract",
            with_digests=True,
        ),
        executed=True,
    )


def features_stage(
    workspace: Workspace, params: StageParams, now: datetime
) -> StageResult:
    """Build the feature matrix, unless the extracted content, cutoff and label window are unchanged."""
    store = _get_stage_folder(workspace)
    extract_snapshot = store.get("extract")
    cutoff = midnight_days_before(now, params.cutoff_offset_days)
    require_closed_window(cutoff, params.window_days, now)
    extract_fingerprint = {
        name: extract_snapshot.manifest[name] for name in ("datasets", "content")
    }
    cache_key = {
        "extract": extract_fingerprint,
        "cutoff": cutoff.isoformat(),
        "window_days": params.window_days,
    }
    existing_snapshot = store.find("features")
    if existing_snapshot and existing_snapshot.manifest["built_from"] == cache_key:
        return StageResult(existing_snapshot, executed=False)
    raw = read_raw_snapshot(workspace.spark, extract_snapshot)
    features_snapshot = write_features(
        raw, cutoff, params.window_days, store, "features", {"built_from": cache_key}
    )
    return StageResult(features_snapshot, executed=True)


def train_stage(
    workspace: Workspace, params: StageParams, now: datetime
) -> StageResult:
    """Train the model, unless the feature matrix and hyperparameters are unchanged."""
    store = _get_stage_folder(workspace)
    existing_snapshot = store.find("train")
    model_snapshot = train(
        store.get("features"), params.model, now, store, "train", workspace.runs
    ).snapshot
    return StageResult(model_snapshot, executed=model_snapshot != existing_snapshot)


def rebuild_stages(
    warehouse: Warehouse,
    workspace: Workspace,
    params: StageParams,
    now: datetime,
    until: str = "train",
) -> list[StageResult]:
    """Bring the stages up to date in order, stopping after `until`."""
    results = [run_extract_stage(warehouse, workspace)]
    for stage in (features_stage, train_stage):
        if results[-1].output.name != until:
            results.append(stage(workspace, params, now))
    return results
