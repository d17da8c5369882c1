"""Recency, frequency and streak features, and the dropout label, computed from each user's study calendar.

Dates are treated as midnight timestamps. For a mid-day cutoff, the cutoff date therefore counts as history; for a
midnight cutoff, it is the first day of the label window.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lapsecast.features.catalogue import LABEL, NEVER_ACTIVE
from lapsecast.functions.numbers import ratio
from lapsecast.functions.times import epoch_day, last_epoch_day_before
from lapsecast.operators.calendars import (
    build_activity_calendars,
    days_until_active,
    with_consecutive_runs,
)

TRAILING_WINDOWS = (7, 14, 30)

# Input columns: `seen` (study days before the cutoff), `lately` (the tail of `seen`), `last_day` (the latest day `seen`
# can contain), `today` (the cutoff date) and `study_runs` (runs of consecutive days over the full calendar).
# The current streak is counted back from yesterday because today is incomplete.
_FEATURE_EXPRESSIONS = {
    "days_since_last_activity": f"bigint(coalesce(today - try_element_at(seen, -1), {NEVER_ACTIVE}))",
    "total_active_days": "bigint(size(seen))",
    **{
        f"active_days_last_{n}": f"bigint(size(filter(lately, day -> day > last_day - {n})))"
        for n in TRAILING_WINDOWS
    },
    "longest_streak": """coalesce(aggregate(study_runs, 0L, (best, run) ->
        greatest(best, least(run.last_day, last_day) - run.first_day + 1)), 0L)""",
    "current_streak": """coalesce(aggregate(study_runs, 0L, (streak, run) ->
        IF(run.last_day >= today - 1 AND run.first_day < today, today - run.first_day, streak)), 0L)""",
    "avg_gap_between_sessions": "IF(size(seen) > 1, (element_at(seen, -1) - seen[0]) / (size(seen) - 1), 0)",
}


def build_study_calendars(
    streaks: DataFrame, since: datetime | None = None, until: datetime | None = None
) -> DataFrame:
    """Aggregate study-day rows into (user_id, days). The bounds only serve to skip reading unneeded dates."""
    if since:
        streaks = streaks.filter(col("activity_date") >= since.date())
    if until:
        streaks = streaks.filter(
            col("activity_date") < until.date() + timedelta(days=1)
        )
    return build_activity_calendars(streaks, "user_id", "activity_date")


def with_study_runs(df: DataFrame) -> DataFrame:
    """Add `study_runs` from the `days` calendar if missing. Call before exploding by cutoff to compute them only once."""
    return (
        df
        if "study_runs" in df.columns
        else with_consecutive_runs(df).withColumnRenamed("runs", "study_runs")
    )


def with_activity_features(df: DataFrame) -> DataFrame:
    """Add the nine activity features to rows with a `cutoff` and a nullable `days` calendar."""
    cutoff = col("cutoff")
    max_window_days = max(TRAILING_WINDOWS)
    history_df = (
        df.withColumns(
            {"today": epoch_day(cutoff), "last_day": last_epoch_day_before(cutoff)}
        )
        .withColumn(
            "seen", expr("filter(coalesce(days, array()), day -> day <= last_day)")
        )
        .withColumn(
            "lately",
            expr(
                f"slice(seen, greatest(size(seen) - {max_window_days - 1}, 1), {max_window_days})"
            ),
        )
    )
    return (
        with_study_runs(history_df)
        .selectExpr(
            "*",
            *[
                f"{expression} AS {name}"
                for name, expression in _FEATURE_EXPRESSIONS.items()
            ],
        )
        .withColumn(
            "activity_trend", ratio("active_days_last_7", "active_days_last_30")
        )
        .drop("today", "last_day", "seen", "lately", "study_runs")
    )


def with_dropout_label(df: DataFrame, window_days: int) -> DataFrame:
    """Add the label: 1 if no date in `days` (taken at midnight) falls in the window starting at `cutoff`, else 0."""
    is_dropout = days_until_active("first_day", window_days).isNull().cast("int")
    window_start_df = df.withColumn(
        "first_day", last_epoch_day_before(col("cutoff")) + 1
    )
    return window_start_df.withColumn(LABEL, is_dropout).drop("first_day")
