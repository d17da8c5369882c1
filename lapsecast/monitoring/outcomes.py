"""Join logged predictions to actual student outcomes.

Each log row is joined to its user's study calendar, which is a single row. This avoids join fan-out for users with
both many predictions and many active days.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from lapsecast.features.activity import build_study_calendars
from lapsecast.features.catalogue import NEVER_ACTIVE
from lapsecast.functions.times import epoch_day, instant, last_epoch_day_before
from lapsecast.operators.calendars import days_until_active
from lapsecast.operators.skew import lookup_join

OUTCOME_COLUMN = "actual_dropout"


def is_matured(now: datetime, window_days: int) -> Column:
    """Return a predicate that is true when a prediction's outcome window has elapsed by `now`."""
    return col("logged_at") < instant(now - timedelta(days=window_days))


def filter_matured(log: DataFrame, now: datetime, window_days: int) -> DataFrame:
    """Keep predictions whose outcome window has elapsed, pruning newer partitions if the log is partitioned by date."""
    if "log_date" in log.columns:
        log = log.filter(col("log_date") <= (now - timedelta(days=window_days)).date())
    return log.filter(is_matured(now, window_days))


def _get_log_time_range(log: DataFrame) -> tuple[datetime | None, datetime | None]:
    return tuple(log.agg(F.min("logged_at"), F.max("logged_at")).first())


def with_days_until_return(
    log: DataFrame, streaks: DataFrame, window_days: int
) -> DataFrame:
    """Add `wait`, the days from the log date to the first study day in the outcome window, or null if there is none.

    The window includes the whole log date. Only study days between the earliest prediction and the end of the latest
    prediction's window are read.
    """
    min_logged_at, max_logged_at = _get_log_time_range(log)
    calendars = build_study_calendars(
        streaks,
        min_logged_at,
        max_logged_at and max_logged_at + timedelta(window_days - 1),
    )
    joined_df = lookup_join(log, calendars, ["user_id"]).withColumn(
        "log_day", epoch_day(col("logged_at"))
    )
    return joined_df.withColumn("wait", days_until_active("log_day", window_days)).drop(
        "days", "log_day"
    )


def outcomes(
    log: DataFrame, streaks: DataFrame, now: datetime, window_days: int
) -> DataFrame:
    """Label every matured log row with `actual_dropout`, without deduplicating repeated predictions."""
    matured_df = with_days_until_return(
        filter_matured(log, now, window_days), streaks, window_days
    )
    return matured_df.selectExpr(
        "* EXCEPT (wait)", f"int(wait IS NULL) AS {OUTCOME_COLUMN}"
    )


def audit_recency(log: DataFrame, streaks: DataFrame) -> DataFrame:
    """Compare the logged recency with its actual value at prediction time, per model version and source."""
    logged_at = col("logged_at")
    comparison_df = (
        lookup_join(
            log.withColumn("last_day", last_epoch_day_before(logged_at)),
            build_study_calendars(streaks),
            ["user_id"],
        )
        .withColumn(
            "idle",
            epoch_day(logged_at)
            - expr("array_max(filter(days, day -> day <= last_day))"),
        )
        .withColumn("truth", expr(f"coalesce(idle, {NEVER_ACTIVE})"))
        .withColumnRenamed("days_since_last_activity", "reported")
    )
    return comparison_df.groupBy("model_version", "source").agg(
        count("*").alias("n_predictions"),
        expr("count_if(reported IS NULL) AS n_missing"),
        expr("count_if(reported = truth) AS n_equal"),
        expr("count_if(reported > truth) AS n_overstated"),
        expr("count_if(reported < truth) AS n_understated"),
        expr(
            f"avg(abs(reported - truth)) FILTER (WHERE {NEVER_ACTIVE} NOT IN (reported, truth)) AS mean_abs_error"
        ),
    )
