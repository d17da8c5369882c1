import json
from datetime import timedelta

import pytest

from lapsecast.cli import main
from lapsecast.dates import NOW
from lapsecast.plans.serve import get_prediction_log
from lapsecast.scoring.predictions import read_predictions
from lapsecast.sources.schemas import TABLE_SCHEMAS
from lapsecast.storage.snapshots import SnapshotNotFoundError
from lapsecast.storage.workspace import Workspace
from tests.support import (
    CUTOFF,
    collect_by_key,
    model_version,
    make_student,
    make_study_days,
    table,
)

SINGLE_TREE_ARGS = ("--trees", "1", "--depth", "2")


@pytest.fixture
def run(spark, medium_dir, tmp_path):
    def run_cli(*command):
        path_args = ["--tables", medium_dir, "--workspace", str(tmp_path)]
        return main([*command, *path_args, "--now", "2025-06-30T02:00+02:00"], spark)

    return run_cli


def test_cli_runs_features_drift_and_publishing_end_to_end(
    spark, run, tmp_path, capsys
):
    assert run("features") == 0
    assert run("drift", "--fail-on-drift") == 1
    assert run("drift", "--fail-on-drift", "--threshold", "0", "--no-record") == 0
    assert run("refresh") == 0
    assert "account_age_days" in capsys.readouterr().out
    workspace = Workspace(spark, str(tmp_path))
    assert (
        collect_by_key(workspace.runs.read(), "metric")["n_drifted"]["params"][
            "baseline"
        ]
        == "20250630_000000"
    )

    top_risk_user_id = read_predictions(
        spark, workspace.predictions.get("20250630_000000")
    ).first()["user_id"]
    request = {
        "request_id": 1,
        "requested_at": NOW,
        "endpoint": "/predict/dropout-risk",
        "user_id": top_risk_user_id,
    }
    table(spark, "api_requests", [request]).write.parquet(
        f"{tmp_path}/inbox/api_requests"
    )
    assert run("stream", "student_lookups", "--inbox", f"{tmp_path}/inbox") == 0
    assert "holds 1 rows" in capsys.readouterr().out
    for filter_args in (["--limit", "1"], ["--user-ids", str(top_risk_user_id)]):
        assert (
            run("predictions", *filter_args) == 0
            and str(top_risk_user_id) in capsys.readouterr().out
        )


def test_cached_and_live_predictions_are_evaluated_per_model_version(
    spark, tmp_path, capsys
):
    requests = [
        ("/predictions", None, 1),
        ("/predictions", None, 30),
        ("/predict/dropout-risk", 2, 31),
    ]
    requests += [("/summary", None, 32)]
    old_log_row = {
        "logged_at": CUTOFF,
        "user_id": 9,
        "dropout_probability": 0.5,
        "risk_level": "medium",
    }
    tables = {
        "dim_users": [make_student(1), make_student(2)],
        "study_streaks": make_study_days(1, -2),
        "model_versions": [
            model_version(1, intercept=-2.0),
            model_version(2, cv_f1_mean=0.9, intercept=2.0),
        ],
        "prediction_log": [
            old_log_row | {"log_id": i, "model_version": f"older {i}"}
            for i in range(120)
        ],
        "api_requests": [
            {
                "request_id": hour,
                "endpoint": endpoint,
                "user_id": user,
                "requested_at": CUTOFF + timedelta(hours=hour),
            }
            for endpoint, user, hour in requests
        ],
    }
    for name, rows in tables.items():
        table(spark, name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    common_args = [
        "--tables",
        str(tmp_path),
        "--workspace",
        f"{tmp_path}/work",
        "--absent",
        *TABLE_SCHEMAS.keys() - tables,
    ]
    for step, command in enumerate(
        (["refresh"], ["rollback", "1"], ["serve"], ["accuracy"])
    ):
        assert (
            main(
                [*command, "--now", str(CUTOFF + timedelta(4 * step)), *common_args],
                spark,
            )
            == 0
        )

    log = get_prediction_log(Workspace(spark, f"{tmp_path}/work"))
    counts_df = log.read().groupBy("source", "model_version", "risk_level").count()
    assert sorted(counts_df.collect()) == [
        ("cache", "v2", "high", 2),
        ("live", "dropout v3", "low", 3),
    ]
    output_rows = [
        [cell.strip() for cell in line.split("|")[1:3]]
        for line in capsys.readouterr().out.splitlines()
    ]
    assert all(
        row in output_rows
        for row in (["v2", "2"], ["dropout v3", "3"], ["summaries", "live"])
    )
    assert all([f"older {i}", "1"] in output_rows for i in range(120))


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        (["extract"], "quizzes"),
        (
            ["replay", "--first-day", "2025-06-21", "--last-day", "2025-06-23"],
            "Scored 3 days",
        ),
        (["drift", "--champion"], "is_exact"),
        (["history", "--user-id", "1"], "logged_at"),
        (["train", "--spark-ml", "--min-leaf-rows", "5", *SINGLE_TREE_ARGS], "cv_mean"),
        (["purge"], "n_users_removed"),
        (["validate"], "unknown_content"),
        (["backfill", "--first-cutoff", "2025-06-02", "--weeks", "2"], "Built 2 of 2"),
        (["accuracy", "--window-days", "14", "--threshold", "0.7"], "local-file"),
        (
            [
                "train",
                "--cutoff",
                "2025-06-01",
                "--window-days",
                "3",
                *SINGLE_TREE_ARGS,
            ],
            "cv_mean",
        ),
        (["backtest", "--train-offset-days", "28", *SINGLE_TREE_ARGS], "roc_auc"),
        (["sweep", "--windows", "5", *SINGLE_TREE_ARGS], "cv_f1_mean"),
        (
            ["daily", "--absent", "subscriptions", "model_versions", *SINGLE_TREE_ARGS],
            "with dropout v1",
        ),
    ],
    ids=lambda value: value[0] if isinstance(value, list) else "",
)
def test_command_succeeds_and_prints_expected_output(run, capsys, command, printed):
    assert run(*command) == 0
    assert printed in capsys.readouterr().out


def test_stages_run_individually_from_params_file(run, tmp_path, capsys):
    params_path = tmp_path / "params.json"
    params_path.write_text(json.dumps({"window_days": 7}))
    for downstream_command in (["stage", "features"], ["stage", "train"], ["compare"]):
        with pytest.raises(SnapshotNotFoundError):
            run(*downstream_command)
    for stage in ("extract", "features", "features"):
        run("stage", stage, "--params", str(params_path))
    assert capsys.readouterr().out.splitlines() == [
        "extract: executed",
        "features: executed",
        "features: up to date",
    ]
