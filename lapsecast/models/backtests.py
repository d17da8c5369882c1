"""Out-of-time backtests that evaluate models on a period after training, which cross-validation does not cover."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date

from lapsecast.dates import (
    LABEL_WINDOW_DAYS,
    midnight_days_before,
    require_closed_window,
)
from lapsecast.features.catalogue import FEATURES
from lapsecast.features.matrix import build_feature_matrices
from lapsecast.models.fitted import fit
from lapsecast.models.learners import Learner, TrainingProfile
from lapsecast.models.training import CELLS_SCHEMA, learner_params
from lapsecast.models.validation import (
    CrossValidation,
    fit_and_hold_out,
    measure,
    scores_of,
    with_folds,
)
from lapsecast.operators.classification import CONFUSION_COLUMNS, METRICS
from lapsecast.operators.small import create_local_df
from lapsecast.session import parallel_map, materialize
from lapsecast.sources.datasets import RawData
from lapsecast.storage.workspace import Workspace

TRAIN_OFFSET_DAYS = 21
TEST_OFFSET_DAYS = 14

# Exclusive upper bounds on the F1 drop from cross-validation to the holdout week. The first match sets the verdict.
F1_DROP_THRESHOLDS = {"clean": 0.02, "modest": 0.08, "large": float("inf")}


def classify_f1_drop(f1_drop: float) -> str:
    """Return the severity label for a drop in F1."""
    return next(
        name for name, threshold in F1_DROP_THRESHOLDS.items() if f1_drop < threshold
    )


def build_backtest_matrices(
    raw: RawData,
    cutoff_pairs: Iterable[tuple[datetime, datetime]],
    window_days: int,
    now: datetime,
) -> dict[datetime, DataFrame]:
    """Build the labelled feature matrix for every cutoff in the (train, test) pairs in a single pass.

    Raises if a training label window is still open at its test cutoff, or a test label window is still open at `now`.
    """
    cutoffs = set()
    for train_cutoff, test_cutoff in cutoff_pairs:
        require_closed_window(train_cutoff, window_days, test_cutoff)
        require_closed_window(test_cutoff, window_days, now)
        cutoffs |= {train_cutoff, test_cutoff}
    features_df = build_feature_matrices(raw, sorted(cutoffs), window_days)
    materialized_df = materialize(
        features_df.withColumn("cutoff", to_date("cutoff")), partition_by="cutoff"
    )
    return {
        cutoff: materialized_df.filter(col("cutoff") == cutoff.date()).drop("cutoff")
        for cutoff in cutoffs
    }


def backtest(
    raw: RawData,
    learner: Learner,
    now: datetime,
    workspace: Workspace,
    train_offset_days: int = TRAIN_OFFSET_DAYS,
    test_offset_days: int = TEST_OFFSET_DAYS,
    window_days: int = LABEL_WINDOW_DAYS,
) -> DataFrame:
    """Compare each cross-validated metric at the training cutoff with its holdout value at the later test cutoff."""
    spark = workspace.spark
    cutoffs = midnight_days_before(now, train_offset_days), midnight_days_before(
        now, test_offset_days
    )
    train_df, test_df = map(
        build_backtest_matrices(raw, [cutoffs], window_days, now).get, cutoffs
    )
    profile = TrainingProfile.of(train_df).require_both_classes()

    model, out_of_fold_scores = fit_and_hold_out(learner, with_folds(train_df))
    holdout, *fold_metrics = measure([scores_of(model, test_df), *out_of_fold_scores])
    validation = CrossValidation(fold_metrics)

    dataset_stats = {
        "n_train": profile.n_students,
        "n_test": holdout["n"],
        "train_dropout_rate": profile.dropout_rate,
        "test_dropout_rate": (holdout["tp"] + holdout["fn"]) / holdout["n"],
    }
    params = {
        "train_cutoff": cutoffs[0],
        "test_cutoff": cutoffs[1],
        "window_days": window_days,
        **dataset_stats,
    }
    holdout_metrics = {f"holdout_{metric}": holdout[metric] for metric in METRICS}
    metrics = validation.summary | holdout_metrics
    workspace.runs.record(
        "temporal_backtest", learner_params(learner, profile) | params, metrics
    )

    common_fields = dataset_stats | {
        column: holdout[column] for column in CONFUSION_COLUMNS
    }
    common_fields["verdict"] = classify_f1_drop(validation.mean("f1") - holdout["f1"])
    rows = [
        common_fields
        | {
            "metric": metric,
            "cv_mean": validation.mean(metric),
            "cv_std": validation.std(metric),
        }
        | {
            "holdout": holdout[metric],
            "delta": holdout[metric] - validation.mean(metric),
        }
        for metric in METRICS
    ]
    schema = f"""metric string, cv_mean double, cv_std double, holdout double, delta double, n_train bigint,
                 n_test bigint, train_dropout_rate double, test_dropout_rate double, {CELLS_SCHEMA}, verdict string"""
    return create_local_df(spark, rows, schema)


def walk_forward(
    raw: RawData,
    learner: Learner,
    test_cutoffs: Sequence[datetime],
    now: datetime,
    window_days: int = LABEL_WINDOW_DAYS,
) -> DataFrame:
    """Compare a 'retrained' model with a 'frozen' baseline at each midnight test cutoff.

    The retrained model is fitted one label window before each cutoff. The frozen model is the earliest of those.
    """
    spark = raw.students.sparkSession
    label_window = timedelta(days=window_days)
    trials = [
        (strategy, train_cutoff, test_cutoff)
        for test_cutoff in test_cutoffs
        for strategy, train_cutoff in (
            ("retrained", test_cutoff - label_window),
            ("frozen", min(test_cutoffs) - label_window),
        )
    ]
    matrices = build_backtest_matrices(
        raw, [trial[1:] for trial in trials], window_days, now
    )

    def fit_at_cutoff(cutoff: datetime) -> tuple:
        profile = TrainingProfile.of(matrices[cutoff], FEATURES).require_both_classes()
        return profile.n_students, fit(learner, matrices[cutoff], profile=profile)

    train_cutoffs = sorted({train_cutoff for _, train_cutoff, _ in trials})
    fits_by_cutoff = dict(
        zip(train_cutoffs, parallel_map(spark, fit_at_cutoff, train_cutoffs))
    )
    trial_metrics = measure(
        parallel_map(
            spark,
            lambda trial: scores_of(fits_by_cutoff[trial[1]][1], matrices[trial[2]]),
            trials,
        )
    )
    rows = [
        metrics
        | {
            "test_date": test_cutoff.date(),
            "strategy": strategy,
            "train_date": train_cutoff.date(),
        }
        | {
            "n_train": fits_by_cutoff[train_cutoff][0],
            "n_test": metrics["n"],
            "n_test_dropouts": metrics["tp"] + metrics["fn"],
        }
        for (strategy, train_cutoff, test_cutoff), metrics in zip(trials, trial_metrics)
    ]
    schema = f"""test_date date, strategy string, train_date date, n_train bigint, n_test bigint,
                 n_test_dropouts bigint, {CELLS_SCHEMA}, f1 double, roc_auc double"""
    return create_local_df(spark, rows, schema)
