import shutil
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from lapsecast.dates import NOW
from lapsecast.models.registry import NoModelError
from lapsecast.plans import daily, rollback, serve
from lapsecast.plans.stages import StageParams, run_extract_stage, features_stage
from lapsecast.sources.warehouse import Warehouse
from lapsecast.storage.snapshots import SnapshotStore
from lapsecast.storage.workspace import Workspace
from tests.support import (
    collect_by_key,
    model_version,
    records,
    make_student,
    table,
    make_warehouse,
)


def warehouse_with_model_versions(spark, data_dir, *versions):
    base_warehouse = Warehouse.in_folder(spark, data_dir)
    return Warehouse(
        spark,
        lambda name: (
            table(spark, name, versions)
            if name == "model_versions"
            else base_warehouse[name]
        ),
    )


def stop(*_):
    raise InterruptedError


def test_rollback_promotes_model_regardless_of_f1_and_registers_it_once(
    spark, small_dir, monkeypatch
):
    versions = model_version(1, cv_f1_mean=0.5, intercept=-2.0), model_version(
        2, cv_f1_mean=0.9, intercept=2.0
    )
    warehouse = warehouse_with_model_versions(spark, small_dir, *versions)
    workspace = Workspace.scratch(spark)
    registry = daily.get_registry(workspace)
    with pytest.raises(NoModelError, match="unknown"):
        rollback.roll_back(warehouse, workspace, "unknown", NOW)
    assert not registry.exists()
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(rollback, "extract", stop)
        rollback.roll_back(warehouse, workspace, "1", NOW)

    comparison_df = rollback.roll_back(warehouse, workspace, "1", NOW).comparison
    assert comparison_df.select(
        "previous_level", "risk_level"
    ).distinct().collect() == [("high", "low")]
    assert dict(registry.read().select("version", "stage").collect()) == {
        1: "Archived",
        2: "Archived",
        3: "Production",
    }
    assert daily.load_serving_model(warehouse, workspace).model.intercept == -2
    challenger = registry.register("next", "somewhere", 0.6, {}, NOW)
    assert (
        challenger["incumbent_version"],
        challenger["incumbent_f1"],
        challenger["stage"],
    ) == (3, 0.5, "Production")


def test_restarted_serving_job_handles_and_logs_each_request_exactly_once(
    spark, monkeypatch
):
    def make_warehouse_with_requests(*request_ids):
        base_request = {
            "requested_at": NOW,
            "endpoint": "/predict/dropout-risk",
            "user_id": 1,
        }
        requests = [
            base_request | {"request_id": request_id} for request_id in request_ids
        ]
        return make_warehouse(
            spark,
            dim_users=[make_student(1)],
            model_versions=[model_version(1)],
            api_requests=requests,
        )

    workspace = Workspace.scratch(spark)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(serve, "servings_of", stop)
        serve.serve(make_warehouse_with_requests(5), workspace)
    assert serve.serve(make_warehouse_with_requests(5), workspace) is None
    late_batch = serve.serve(make_warehouse_with_requests(4, 5), workspace)
    assert list(
        collect_by_key(
            serve.read_responses(workspace, late_batch, "lookups"), "request_id"
        )
    ) == [4]
    assert sorted(
        serve.get_prediction_log(workspace).read().select("log_id", "source").collect()
    ) == [(1, "live"), (2, "live")]


def test_features_stage_reruns_on_content_change_and_ignores_uncommitted_output(
    spark, small_dir, tmp_path, monkeypatch
):
    tables_dir = shutil.copytree(
        small_dir, tmp_path / "tables", copy_function=shutil.copyfile
    )
    streaks = pq.read_table(tables_dir / "study_streaks.parquet")
    workspace = Workspace.scratch(spark)
    params = StageParams()

    def stage_executes_after_load(rows, stage_params=params):
        pq.write_table(rows, tables_dir / "study_streaks.parquet")
        run_extract_stage(Warehouse.in_folder(spark, str(tables_dir)), workspace)
        return features_stage(workspace, stage_params, NOW).executed

    assert [
        stage_executes_after_load(rows)
        for rows in (streaks, streaks[::-1], streaks[1:])
    ] == [True, False, True]
    longer_window_params = replace(params, window_days=7)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(SnapshotStore, "commit", stop)
        features_stage(workspace, longer_window_params, NOW)
    assert features_stage(workspace, longer_window_params, NOW).executed
