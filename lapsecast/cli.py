"""Command-line interface. Each command reads from the warehouse, writes to the workspace, and prints a short report."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from lapsecast.dates import (
    LABEL_WINDOW_DAYS,
    midnight_days_before,
    require_closed_window,
    run_stamp,
    training_cutoff,
    weekly_timestamps,
)
from lapsecast.features.store import FeatureHistory, write_features
from lapsecast.models.backtests import TEST_OFFSET_DAYS, TRAIN_OFFSET_DAYS, backtest
from lapsecast.models.experiments import compare_learners, sweep_label_windows
from lapsecast.models.learners import (
    BoostedTrees,
    Learner,
    Logistic,
    RandomForest,
    RegularizedBoosting,
)
from lapsecast.models.training import train
from lapsecast.monitoring.accuracy import DECISION_THRESHOLD
from lapsecast.monitoring.checks import (
    check_accuracy,
    check_champion_drift,
    check_drift,
)
from lapsecast.monitoring.drift import P_VALUE_THRESHOLD
from lapsecast.operators.reshape import union_all
from lapsecast.plans.daily import (
    load_model_versions,
    score_and_publish,
    run_daily,
    load_serving_model,
)
from lapsecast.plans.replay import ReplayResult
from lapsecast.plans.rollback import roll_back
from lapsecast.plans.serve import (
    REQUEST_HANDLERS,
    get_prediction_log,
    read_responses,
    get_run_source,
    serve,
)
from lapsecast.plans.stages import (
    StageParams,
    run_extract_stage,
    features_stage,
    rebuild_stages,
    train_stage,
)
from lapsecast.serving.prepared import PreparedRuns, prepare_published
from lapsecast.serving.requests import DEFAULT_PAGE_SIZE
from lapsecast.session import get_spark, scratch_scope
from lapsecast.sources.datasets import extract
from lapsecast.sources.purge import purge_deleted_accounts
from lapsecast.sources.raw_snapshots import (
    summarize_raw_data,
    find_heavy_accounts,
    read_raw_snapshot,
    write_raw_snapshot,
)
from lapsecast.sources.validation import validate_sources
from lapsecast.sources.warehouse import Warehouse
from lapsecast.storage.snapshots import Snapshot
from lapsecast.storage.workspace import Workspace
from lapsecast.streaming.practice import QuizWindowsJob, WordMasteryJob
from lapsecast.streaming.scores import LiveScores
from lapsecast.streaming.servings import (
    LogIngestionJob,
    LookupServingJob,
    OutcomeMatchingJob,
)
from lapsecast.streaming.study_days import (
    ActivityFeaturesJob,
    DailyActiveUsersJob,
    InactivityAlertsJob,
)

_MODEL_SETTINGS = {
    field.name: field.type
    for learner_cls in (RegularizedBoosting, BoostedTrees)
    for field in fields(learner_cls)
}

# Streaming job factories. Each takes the job's root directory, the parsed arguments, the warehouse and the workspace.
_STREAMING_JOBS = {
    "daily_active_users": lambda root, args, warehouse, workspace: DailyActiveUsersJob(
        workspace.spark, root
    ),
    "activity_features": lambda root, args, warehouse, workspace: ActivityFeaturesJob(
        workspace.spark, root, args.now
    ),
    "silence_alerts": lambda root, args, warehouse, workspace: InactivityAlertsJob(
        workspace.spark, root, args.now
    ),
    "quiz_windows": lambda root, args, warehouse, workspace: QuizWindowsJob(
        workspace.spark, root
    ),
    "word_mastery": lambda root, args, warehouse, workspace: WordMasteryJob(
        workspace.spark, root
    ),
    "prediction_log": lambda root, args, warehouse, workspace: LogIngestionJob(
        workspace.spark, root
    ),
    "prediction_outcomes": lambda root, args, warehouse, workspace: OutcomeMatchingJob(
        workspace.spark, root, args.now
    ),
    "live_scores": lambda root, args, warehouse, workspace: LiveScores.resume(
        warehouse,
        root,
        load_serving_model(warehouse, workspace),
        args.now,
        args.move_cutoff,
    ),
    "student_lookups": lambda root, args, warehouse, workspace: LookupServingJob(
        workspace.spark, root, get_run_source(workspace), get_prediction_log(workspace)
    ),
}


def _show_report(report: DataFrame) -> None:
    """Print all rows of a report. Reports are aggregated or paginated, so they are small."""
    report.show(report.count(), truncate=False)


def _prepare_and_show_run(workspace: Workspace, snapshot: Snapshot) -> None:
    """Prepare a newly published run for serving and print its summary."""
    print(f"Published {snapshot.path} with {snapshot.manifest['model_version']}")
    _show_report(
        workspace.spark.read.parquet(
            f"{prepare_published(snapshot, workspace.prepared).path}/summary"
        )
    )


def _learner(args: argparse.Namespace) -> Learner:
    overrides = {
        name: getattr(args, name)
        for name in _MODEL_SETTINGS
        if getattr(args, name) is not None
    }
    return (BoostedTrees if args.spark_ml else RegularizedBoosting)(**overrides)


def _daily(
    args: argparse.Namespace, warehouse: Warehouse, workspace: Workspace
) -> None:
    """Extract, build features, train, promote the better model, and publish predictions for all students."""
    skip_flags = {
        "skip_training": args.skip_training,
        "skip_registration": args.skip_registration,
    }
    run = run_daily(
        warehouse,
        workspace,
        args.now,
        args.cutoff,
        args.window_days,
        _learner(args),
        **skip_flags,
    )
    _prepare_and_show_run(workspace, run.predictions)


def _refresh(
    args: argparse.Namespace, warehouse: Warehouse, workspace: Workspace
) -> None:
    """Score all students with the current champion model and publish the predictions."""
    _prepare_and_show_run(workspace, score_and_publish(warehouse, workspace, args.now))


def _rollback(
    args: argparse.Namespace, warehouse: Warehouse, workspace: Workspace
) -> None:
    """Restore an earlier run's model as the champion and republish predictions for all students."""
    _prepare_and_show_run(
        workspace, roll_back(warehouse, workspace, args.run_id, args.now).predictions
    )


def _serve(
    args: argparse.Namespace, warehouse: Warehouse, workspace: Workspace
) -> None:
    """Serve pending requests from the published runs or by rescoring, and log every prediction served."""
    batch = serve(warehouse, workspace, since=args.since)
    print(f"Stored the answers in {batch.path}" if batch else "No request is waiting")
    if batch:
        responses = [
            read_responses(workspace, batch, kind).selectExpr(
                f"'{kind}' AS kind", "source"
            )
            for kind in REQUEST_HANDLERS
        ]
        _show_report(
            union_all(responses)
            .groupBy("kind", "source")
            .count()
            .orderBy("kind", "source")
        )


def _predictions(
    args: argparse.Namespace, warehouse: Warehouse, workspace: Workspace
) -> int:
    """Show the fresh run's summary and highest-risk students, or the full records of the given students."""
    fresh_run = PreparedRuns.fresh_at(workspace.prepared, args.now)
    if fresh_run is None:
        print(f"No run is fresh at {args.now}")
    elif args.user_ids:
        fresh_run.records(args.user_ids).show(
            len(args.user_ids), truncate=False, vertical=True
        )
    else:
        _show_report(fresh_run.summaries())
        _show_report(fresh_run.page(args.level, args.limit, ["name", "recommendation"]))
    return int(fresh_run is None)


def _history(
    args: argparse.Namespace, warehouse: Warehouse, workspace: Workspace
) -> None:
    """Show the latest served predictions, filtered by student, model version, or both."""
    get_prediction_log(workspace).history(args.user_id, args.model_version).show(
        args.limit, truncate=False
    )


def _replay(
    args: argparse.Namespace, warehouse: Warehouse, workspace: Workspace
) -> None:
    """Score all students on past dates with the model in production at the time, and evaluate the scores."""
    replay = ReplayResult(workspace.spark, workspace.path("replay"))
    period = (args.first_day, args.last_day, args.now)
    print(
        f"Scored {len(replay.run(extract(warehouse), load_model_versions(warehouse, workspace), *period))} days"
    )
    _show_report(replay.report(warehouse["study_streaks"], *period).orderBy("run_date"))


def _purge(
    args: argparse.Namespace, warehouse: Warehouse, workspace: Workspace
) -> None:
    """Write copies of the source tables that exclude the rows of deleted accounts."""
    _show_report(
        purge_deleted_accounts(
            warehouse, workspace.path(f"purged/{run_stamp(args.now)}")
        )
    )


def _extract(
    args: argparse.Namespace, warehouse: Warehouse, workspace: Workspace
) -> None:
    """Snapshot the source data under the run stamp and list the accounts that cause data skew."""
    snapshot = write_raw_snapshot(
        extract(warehouse), workspace.raw, run_stamp(args.now)
    )
    _show_report(summarize_raw_data(read_raw_snapshot(workspace.spark, snapshot)))
    _show_report(find_heavy_accounts(workspace.spark, snapshot))


def _validate(
    args: argparse.Namespace, warehouse: Warehouse, workspace: Workspace
) -> None:
    """Count and quarantine invalid activity rows."""
    _show_report(
        validate_sources(
            warehouse, workspace.reports("source_quarantine"), run_stamp(args.now)
        )
    )


def _run_features(
    args: argparse.Namespace, warehouse: Warehouse, workspace: Workspace
) -> Snapshot:
    stamp = args.stamp or run_stamp(args.now)
    cutoff = args.cutoff or training_cutoff(args.now, args.window_days)
    require_closed_window(cutoff, args.window_days, args.now)
    raw_snapshot = workspace.raw.find(stamp)
    raw = (
        read_raw_snapshot(workspace.spark, raw_snapshot)
        if raw_snapshot
        else extract(warehouse)
    )
    return write_features(raw, cutoff, args.window_days, workspace.features, stamp)


def _features(
    args: argparse.Namespace, warehouse: Warehouse, workspace: Workspace
) -> None:
    """Write the labelled feature matrix, using the run's raw snapshot if one exists."""
    manifest = _run_features(args, warehouse, workspace).manifest
    print(f"{manifest['n_students']} students, dropout rate {manifest['dropout_rate']}")


def _train(
    args: argparse.Namespace, warehouse: Warehouse, workspace: Workspace
) -> None:
    """Write the labelled feature matrix, then cross-validate, fit and save a model without registering it."""
    features = _run_features(args, warehouse, workspace)
    run = train(
        features,
        _learner(args),
        args.now,
        workspace.models,
        features.name,
        workspace.runs,
    )
    _show_report(run.splits(workspace.spark))


def _stage(
    args: argparse.Namespace, warehouse: Warehouse, workspace: Workspace
) -> None:
    """Run one or all stages of the rebuild pipeline, skipping stages whose inputs are unchanged."""
    params = (
        StageParams.read(workspace.spark, args.params) if args.params else StageParams()
    )
    stages = {
        "extract": lambda: [run_extract_stage(warehouse, workspace)],
        "features": lambda: [features_stage(workspace, params, args.now)],
        "train": lambda: [train_stage(workspace, params, args.now)],
        "all": lambda: rebuild_stages(warehouse, workspace, params, args.now),
    }
    for result in stages[args.stage]():
        print(
            f"{result.output.name}: {'executed' if result.executed else 'up to date'}"
        )


def _backfill(
    args: argparse.Namespace, warehouse: Warehouse, workspace: Workspace
) -> None:
    """Backfill labelled feature matrices for past weekly cutoffs, skipping those that already exist."""
    history = FeatureHistory(
        workspace.spark, workspace.path("feature_history"), args.window_days
    )
    backfilled = history.backfill(
        extract(warehouse), weekly_timestamps(args.first_cutoff, args.weeks), args.now
    )
    print(f"Built {len(backfilled)} of {args.weeks} cut-offs")


def _compare(
    args: argparse.Namespace, warehouse: Warehouse, workspace: Workspace
) -> None:
    """Cross-validate logistic regression, random forest and boosted trees on a stored feature snapshot."""
    _show_report(
        compare_learners(
            workspace, [Logistic(), RandomForest(), _learner(args)], args.stamp
        )
    )


def _backtest(
    args: argparse.Namespace, warehouse: Warehouse, workspace: Workspace
) -> None:
    """Train at one cutoff and test at a later one."""
    split_params = args.train_offset_days, args.test_offset_days, args.window_days
    _show_report(
        backtest(extract(warehouse), _learner(args), args.now, workspace, *split_params)
    )


def _sweep(
    args: argparse.Namespace, warehouse: Warehouse, workspace: Workspace
) -> None:
    """Compare several label window lengths on the same features."""
    cutoff = args.cutoff or midnight_days_before(args.now, max(args.windows) + 1)
    _show_report(
        sweep_label_windows(
            extract(warehouse),
            _learner(args),
            cutoff,
            args.windows,
            args.now,
            workspace,
        )
    )


def _drift(args: argparse.Namespace, warehouse: Warehouse, workspace: Workspace) -> int:
    """Check current features for drift against a stored feature snapshot or the champion's training data."""
    raw = extract(warehouse)
    check_kwargs = {
        "now": args.now,
        "threshold": args.threshold,
        "record": not args.no_record,
    }
    if args.champion:
        result = check_champion_drift(
            raw, load_model_versions(warehouse, workspace), workspace, **check_kwargs
        )
    else:
        result = check_drift(raw, workspace, baseline=args.stamp, **check_kwargs)
    _show_report(result.report.filter("drifted").orderBy("p_value", "feature"))
    return int(
        args.fail_on_drift and bool(result.summary) and result.summary["retrain"]
    )


def _accuracy(
    args: argparse.Namespace, warehouse: Warehouse, workspace: Workspace
) -> None:
    """Evaluate the predictions in the warehouse and workspace logs against actual outcomes."""
    warehouse_log, streaks = warehouse.open_all(["prediction_log", "study_streaks"])
    combined_log = warehouse_log.unionByName(
        get_prediction_log(workspace).read().drop("log_date")
    )
    check_args = args.now, args.window_days, args.threshold
    for report in check_accuracy(
        combined_log, streaks, workspace, *check_args, record=not args.no_record
    ):
        _show_report(report)


def _stream(
    args: argparse.Namespace, warehouse: Warehouse, workspace: Workspace
) -> None:
    """Run a streaming job until all available input files are processed, then stop."""
    job = _STREAMING_JOBS[args.job](
        workspace.path(f"streams/{args.job}"), args, warehouse, workspace
    )
    job.catch_up(*job.streams_in(args.inbox))
    print(f"{job.root} holds {job.result().count()} rows")


def _utc(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def _make_option_parser(*names: str, **kwargs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(*names, **kwargs)
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    common = _make_option_parser(
        "--workspace",
        required=True,
        help="folder on shared storage for everything the jobs write",
    )
    source_group = common.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--tables", help="folder with the source tables as NAME.parquet"
    )
    source_group.add_argument(
        "--database", help="catalog database with the source tables"
    )
    common.add_argument(
        "--absent",
        nargs="+",
        default=[],
        metavar="TABLE",
        help="source tables to read as empty",
    )
    common.add_argument(
        "--now",
        type=_utc,
        default=datetime.now(UTC).isoformat(timespec="seconds"),
        help="ISO time",
    )

    window = _make_option_parser(
        "--window-days",
        type=int,
        default=LABEL_WINDOW_DAYS,
        help="silent days that make a dropout",
    )
    cutoff = _make_option_parser(
        "--cutoff",
        type=_utc,
        help="features see what is before it (default: the latest with a label)",
    )
    output_stamp = _make_option_parser(
        "--stamp", help="run stamp to write (default: that of --now)"
    )
    input_stamp = _make_option_parser(
        "--stamp", help="feature snapshot to read (default: the latest)"
    )
    no_record = _make_option_parser(
        "--no-record", action="store_true", help="leave the run history alone"
    )
    limit = _make_option_parser(
        "--limit", type=int, default=DEFAULT_PAGE_SIZE, help="rows to show"
    )
    model_options = [
        _make_option_parser(
            "--spark-ml",
            action="store_true",
            help="use Spark ML's boosted trees, which have no penalties",
        ),
        *[
            _make_option_parser(f"--{name.replace('_', '-')}", type=arg_type)
            for name, arg_type in _MODEL_SETTINGS.items()
        ],
    ]
    commands: dict[Callable, list[argparse.ArgumentParser]] = {
        _daily: [
            cutoff,
            window,
            _make_option_parser(
                "--skip-training",
                action="store_true",
                help="score with the current model",
            ),
            _make_option_parser(
                "--skip-registration",
                action="store_true",
                help="train, but leave the registry alone",
            ),
            *model_options,
        ],
        _refresh: [],
        _rollback: [
            _make_option_parser(
                "run_id", help="the training run whose model is to serve again"
            )
        ],
        _serve: [
            _make_option_parser(
                "--since",
                type=_utc,
                default=datetime.min,
                help="leave older requests and answers unread",
            )
        ],
        _predictions: [
            _make_option_parser(
                "--user-ids", type=int, nargs="+", help="students whose records to show"
            ),
            _make_option_parser(
                "--level", default="", help="risk level of the page (default: all)"
            ),
            limit,
        ],
        _history: [
            _make_option_parser("--user-id", type=int),
            _make_option_parser("--model-version"),
            limit,
        ],
        _replay: [
            _make_option_parser(
                f"--{bound}-day", type=date.fromisoformat, required=True
            )
            for bound in ("first", "last")
        ],
        _purge: [],
        _extract: [],
        _validate: [],
        _features: [cutoff, window, output_stamp],
        _train: [cutoff, window, output_stamp, *model_options],
        _stage: [
            _make_option_parser(
                "stage", choices=["extract", "features", "train", "all"]
            ),
            _make_option_parser(
                "--params",
                help="JSON file with cutoff_offset_days, window_days and model",
            ),
        ],
        _backfill: [
            _make_option_parser("--first-cutoff", type=_utc, required=True),
            _make_option_parser("--weeks", type=int, default=8),
            window,
        ],
        _compare: [input_stamp, *model_options],
        _backtest: [
            _make_option_parser(
                "--train-offset-days", type=int, default=TRAIN_OFFSET_DAYS
            ),
            _make_option_parser(
                "--test-offset-days", type=int, default=TEST_OFFSET_DAYS
            ),
            window,
            *model_options,
        ],
        _sweep: [
            _make_option_parser("--windows", type=int, nargs="+", default=[3, 7, 14]),
            cutoff,
            *model_options,
        ],
        _drift: [
            _make_option_parser(
                "--threshold",
                type=float,
                default=P_VALUE_THRESHOLD,
                help="p-value below which a feature drifted",
            ),
            _make_option_parser(
                "--fail-on-drift",
                action="store_true",
                help="end with status 1 if any feature drifted",
            ),
            _make_option_parser(
                "--champion",
                action="store_true",
                help="compare with the champion's training data, exactly",
            ),
            input_stamp,
            no_record,
        ],
        _accuracy: [
            _make_option_parser(
                "--threshold",
                type=float,
                default=DECISION_THRESHOLD,
                help="probability that predicts a dropout",
            ),
            window,
            no_record,
        ],
        _stream: [
            _make_option_parser("job", choices=_STREAMING_JOBS),
            _make_option_parser(
                "--inbox",
                required=True,
                help="folder with one subfolder of arriving Parquet files per table",
            ),
            _make_option_parser(
                "--move-cutoff",
                action="store_true",
                help="move the stored cut-off of live_scores to --now",
            ),
        ],
    }
    parser = argparse.ArgumentParser(prog="lapsecast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in commands.items():
        name, summary = command.__name__.lstrip("_"), command.__doc__
        subparser = subparsers.add_parser(
            name, parents=[common, *options], help=summary, description=summary
        )
        subparser.set_defaults(command=command)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lapsecast").setLevel(logging.INFO)
    spark = spark or get_spark()
    warehouse = (
        Warehouse.in_folder(spark, args.tables)
        if args.tables
        else Warehouse.in_catalog(spark, args.database)
    )
    with scratch_scope(spark):
        return (
            args.command(
                args, warehouse.without(*args.absent), Workspace(spark, args.workspace)
            )
            or 0
        )
