"""Warning lead times: whether each actual lapse was flagged before it began, after it began, or not at all."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    struct,
    to_date,
    when,
)

from lapsecast.engagement.streaks import with_inactivity_periods
from lapsecast.features.activity import build_study_calendars
from lapsecast.functions.times import instant


def compute_lead_times(
    log: DataFrame, streaks: DataFrame, now: datetime, window_days: int
) -> DataFrame:
    """Compute the warning lead time for each inactivity period of at least `window_days`.

    Counts the predictions and 'high' risk warnings served from `window_days` before the period until its end.
    `lead_days` is the number of days from the first of those warnings to the first inactive day.

    Both tables are pre-aggregated to one row per user, with at most one array entry per day, to avoid join fan-out.
    """
    is_warning = col("risk_level") == "high"
    daily_stats = (
        log.filter(col("logged_at") < instant(now))
        .groupBy("user_id", to_date("logged_at").alias("day"))
        .agg(
            count("*").alias("served"),
            count_if(is_warning).alias("warnings"),
            F.min(when(is_warning, col("logged_at"))).alias("warned_at"),
        )
    )
    user_histories = daily_stats.groupBy("user_id").agg(
        collect_list(struct(*daily_stats.columns[1:])).alias("diary")
    )
    lapses = with_inactivity_periods(
        build_study_calendars(streaks, until=now), now, window_days
    ).select("user_id", "silences")
    entries_in_range_sql = f"""filter(coalesce(diary, array()), entry ->
        entry.day > date_sub(last_active_date, {window_days}) AND coalesce(entry.day < returned_on, true))"""
    timing_sql = f"""CASE WHEN n_served = 0 THEN 'unserved' WHEN n_warnings = 0 THEN 'missed'
                      WHEN lead_days > 0 THEN 'early' WHEN lead_days > -{window_days} THEN 'in_window'
                      ELSE 'late' END"""
    return (
        lapses.join(user_histories, "user_id", "left")
        .select("user_id", "diary", inline("silences"))
        .withColumn("around", expr(entries_in_range_sql))
        .selectExpr(
            *("user_id", "last_active_date", "returned_on"),
            "aggregate(around, 0L, (total, entry) -> total + entry.served) AS n_served",
            "aggregate(around, 0L, (total, entry) -> total + entry.warnings) AS n_warnings",
            "array_min(around.warned_at) AS first_warned_at",
        )
        .withColumn(
            "lead_days", expr("datediff(last_active_date, date(first_warned_at)) + 1")
        )
        .withColumn("timing", expr(timing_sql))
    )
