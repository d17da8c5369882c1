"""Predefined engagement queries over a directory of Parquet source tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lapsecast.dates import LABEL_WINDOW_DAYS, NOW, midnight_days_before
from lapsecast.engagement.active_users import estimate_rolling_users, count_daily_users
from lapsecast.engagement.label_quality import count_label_corrections, evaluate_cutoffs
from lapsecast.engagement.streaks import build_engagement_panel, compute_study_runs
from lapsecast.sources.datasets import filter_student_accounts
from lapsecast.sources.warehouse import read_table, read_tables

FIRST_MONDAY = date(2025, 1, 6)
FIRST_DAY_WITH_A_PRIOR_WEEK = date(2025, 1, 8)
WAIT_DAYS = (0, 1, 3, 7)


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active users per day, ranked newest first, to show where the data is dense enough to train on."""
    return count_daily_users(read_table(spark, data_dir, "study_streaks"))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users for every date in the history."""
    return estimate_rolling_users(read_table(spark, data_dir, "study_streaks"))


def streak_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's runs of consecutive study days, with the gap before each run."""
    return compute_study_runs(read_table(spark, data_dir, "study_streaks"))


def daily_engagement_panel(
    spark: SparkSession, data_dir: str, now: datetime = NOW, days: int = 30
) -> DataFrame:
    """Return each student's trailing activity, trend and streak at the start of each of the last `days` days.

    Use it to find students whose engagement is declining.
    """
    users, streaks = read_tables(spark, data_dir, "dim_users", "study_streaks")
    return build_engagement_panel(
        filter_student_accounts(users),
        streaks,
        midnight_days_before(now, days - 1).date(),
        now.date(),
    )


def cutoff_candidates(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_DAY_WITH_A_PRIOR_WEEK,
    now: datetime = NOW,
) -> DataFrame:
    """Evaluate each date as a training cutoff, reporting its dropout rate and whether its label window is complete."""
    users, streaks = read_tables(spark, data_dir, "dim_users", "study_streaks")
    return evaluate_cutoffs(
        filter_student_accounts(users),
        streaks,
        start_date,
        now.date(),
        LABEL_WINDOW_DAYS,
    )


def late_label_changes(
    spark: SparkSession, data_dir: str, start_date: date = FIRST_MONDAY, weeks: int = 22
) -> DataFrame:
    """Count incorrect labels caused by late-arriving study days, for several wait periods after the window closes."""
    users, streaks = read_tables(spark, data_dir, "dim_users", "study_streaks")
    return count_label_corrections(
        filter_student_accounts(users),
        streaks,
        start_date,
        weeks,
        WAIT_DAYS,
        LABEL_WINDOW_DAYS,
    )
