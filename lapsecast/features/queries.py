"""Predefined feature queries over source tables stored in a directory of Parquet files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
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
from lapsecast.features.account import with_account_features
from lapsecast.features.activity import build_study_calendars, with_activity_features
from lapsecast.features.catalogue import FEATURE_GROUPS, FEATURES
from lapsecast.features.matrix import (
    build_spine_at_cutoff,
    feature_matrix,
    join_practice_features,
    build_labels,
    compute_practice_features,
)
from lapsecast.features.practice import PRACTICE_GROUPS
from lapsecast.features.profiles import (
    audit_label_leakage,
    compute_percentiles_by_label,
)
from lapsecast.functions.times import instant
from lapsecast.operators.point_in_time import totals_before
from lapsecast.session import new_scratch_path
from lapsecast.sources.datasets import (
    ACTIVITY_SOURCES,
    ContentTotals,
    collect_content_totals,
    extract_folder,
    build_roster,
    filter_student_accounts,
)
from lapsecast.sources.raw_snapshots import read_raw_snapshot, write_raw_snapshot
from lapsecast.sources.warehouse import read_table, read_tables
from lapsecast.storage.workspace import Workspace

MIDDAY_CUTOFF = datetime(2025, 6, 24, 10)
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def activity_features(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return each student's study recency, frequency, streak, gap and trend features."""
    users, streaks = read_tables(spark, data_dir, "dim_users", "study_streaks")
    spine = build_spine_at_cutoff(filter_student_accounts(users), cutoff).join(
        build_study_calendars(streaks, until=cutoff), "user_id", "left"
    )
    return with_activity_features(spine).select("user_id", *FEATURE_GROUPS["activity"])


def _build_practice_features(
    spark: SparkSession,
    data_dir: str,
    group_name: str,
    cutoff: datetime,
    content: ContentTotals | None = None,
) -> DataFrame:
    group = PRACTICE_GROUPS[group_name]
    source = ACTIVITY_SOURCES[group.dataset]
    users, activity_df = read_tables(spark, data_dir, "dim_users", source.table)
    features = compute_practice_features(
        group, totals_before(source.shape(activity_df), group.measures, cutoff), content
    )
    return join_practice_features(
        build_spine_at_cutoff(filter_student_accounts(users), cutoff),
        [features],
        ["user_id", *group.features],
    )


def quiz_features(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return each student's quiz counts, mean score, score trend and distinct mode and section counts."""
    return _build_practice_features(spark, data_dir, "quiz", cutoff)


def vocabulary_features(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return each student's vocabulary coverage, mastery and accuracy features."""
    content = collect_content_totals(read_table(spark, data_dir, "course_content"))
    return _build_practice_features(spark, data_dir, "vocabulary", cutoff, content)


def writing_features(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return each student's graded submission count, mean score and score trend."""
    return _build_practice_features(spark, data_dir, "writing", cutoff)


def audio_features(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return each student's number of completed recordings and the fraction of the catalogue they cover."""
    content = collect_content_totals(read_table(spark, data_dir, "course_content"))
    return _build_practice_features(spark, data_dir, "audio", cutoff, content)


def account_features(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return each student's account age, trial status and subscription status."""
    students = build_roster(*read_tables(spark, data_dir, "dim_users", "subscriptions"))
    return with_account_features(build_spine_at_cutoff(students, cutoff)).select(
        "user_id", *FEATURE_GROUPS["account"]
    )


def forward_label(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    window_days: int = LABEL_WINDOW_DAYS,
) -> DataFrame:
    """Return whether each student was inactive for the entire label window starting at the cutoff."""
    users, streaks = read_tables(spark, data_dir, "dim_users", "study_streaks")
    return build_labels(
        filter_student_accounts(users), streaks, [cutoff], window_days
    ).drop("cutoff")


def training_matrix(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    window_days: int = LABEL_WINDOW_DAYS,
) -> DataFrame:
    """Return each student's 32 features and label without persisting them."""
    return feature_matrix(extract_folder(spark, data_dir), cutoff, window_days)


def bucketed_feature_matrix(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Build the labelled matrix from the run's bucketed raw snapshot, as the daily job does."""
    snapshot = write_raw_snapshot(
        extract_folder(spark, data_dir), Workspace.scratch(spark).raw, run_stamp(now)
    )
    return feature_matrix(
        read_raw_snapshot(spark, snapshot), training_cutoff(now), LABEL_WINDOW_DAYS
    )


def inference_vectors(
    spark: SparkSession, data_dir: str, cutoff: datetime = MIDDAY_CUTOFF
) -> DataFrame:
    """Return each student's unlabelled feature vector, in model input order, as of any timestamp."""
    matrix = feature_matrix(extract_folder(spark, data_dir), cutoff)
    return matrix.selectExpr(
        "user_id", f"CAST(array({', '.join(FEATURES)}) AS array<double>) AS features"
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return approximate feature percentiles for dropouts and active students, for reviewing the healthy thresholds."""
    return compute_percentiles_by_label(
        training_matrix(spark, data_dir, cutoff), PERCENTILES
    )


def label_leakage_audit(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Measure each feature's univariate predictive power and flag features that leak the label."""
    return audit_label_leakage(
        training_matrix(spark, data_dir, cutoff), LABEL_WINDOW_DAYS
    )
