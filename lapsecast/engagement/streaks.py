"""Runs of consecutive study days, inactivity periods, and daily engagement metrics."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lapsecast.features.activity import TRAILING_WINDOWS, build_study_calendars
from lapsecast.functions.numbers import ratio
from lapsecast.functions.times import date_to_epoch_day
from lapsecast.operators.calendars import with_consecutive_runs

INACTIVITY_PERIOD_TYPE = (
    "struct<last_active_date date, alert_date date, returned_on date, silent_days int>"
)


def compute_study_runs(streaks: DataFrame) -> DataFrame:
    """Return one row per user and run of consecutive study days, with the gap before the run.

    `is_longest` flags each user's longest run, with ties broken by the earliest start date.
    """
    return (
        with_consecutive_runs(build_study_calendars(streaks))
        .withColumn(
            "lengths", expr("transform(runs, run -> run.last_day - run.first_day + 1)")
        )
        .withColumn("longest_no", expr("array_position(lengths, array_max(lengths))"))
        .selectExpr("user_id", "runs", "longest_no", "posexplode(runs) AS (index, run)")
        .selectExpr(
            "user_id",
            "date_from_unix_date(run.first_day) AS start_date",
            "date_from_unix_date(run.last_day) AS end_date",
            "run.last_day - run.first_day + 1 AS length_days",
            "index + 1 AS run_no",
            "run.first_day - get(runs, index - 1).last_day - 1 AS idle_days_before",
            "index + 1 = longest_no AS is_longest",
        )
    )


def with_inactivity_periods(
    calendars: DataFrame, now: datetime, window_days: int
) -> DataFrame:
    """Add `silences`, an array of inactivity periods of at least `window_days` full days, ended or ongoing at `now`."""
    today = date_to_epoch_day(now)
    past_calendars = calendars.withColumn(
        "past", expr(f"filter(days, day -> day < {today})")
    )
    gaps_expr = f"""zip_with(runs, slice(runs, 2, size(runs)), (run, following) -> named_struct(
        'last_active_date', date_from_unix_date(run.last_day),
        'alert_date', date_from_unix_date(run.last_day + {window_days + 1}),
        'returned_on', date_from_unix_date(following.first_day),
        'silent_days', coalesce(following.first_day, {today}) - run.last_day - 1))"""
    long_gaps_expr = f"filter({gaps_expr}, pause -> pause.silent_days >= {window_days})"
    return (
        with_consecutive_runs(past_calendars, "past")
        .withColumn("silences", expr(long_gaps_expr))
        .drop("past", "runs")
    )


def build_engagement_panel(
    students: DataFrame, streaks: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each student's trailing active days, trend and streak for each day from `start_date` to `end_date`.

    Metrics are as of the start of the day. Each calendar is scanned once per 32-day chunk to build a 64-bit bitmask
    of the chunk and the preceding month, with the latest day in the lowest bit. Each date then needs only a shift
    and a few bit counts instead of a full calendar scan.
    """
    start_day = date_to_epoch_day(start_date)
    end_day = date_to_epoch_day(end_date)
    lookback_days = max(TRAILING_WINDOWS)
    student_calendars = students.join(
        with_consecutive_runs(build_study_calendars(streaks)), "user_id", "left"
    )
    chunks = (
        student_calendars.selectExpr(
            "*", f"explode(sequence({start_day}, {end_day}, 32)) AS opening"
        )
        .selectExpr(
            "*",
            f"opening - {lookback_days} AS oldest",
            f"least(opening + 31, {end_day}) AS closing",
        )
        .selectExpr(
            "* EXCEPT (days, runs)",
            """aggregate(coalesce(days, array()), 0L, (mask, day) ->
                   IF(day BETWEEN oldest AND closing, mask | shiftleft(1L, closing - day), mask)) AS mask""",
            """aggregate(runs, 0, (length, run) ->
                   IF(run.first_day < oldest AND run.last_day >= oldest, oldest - run.first_day, length)) AS carried""",
        )
    )
    active_days_exprs = [
        f"bigint(bit_count(past & {2**n - 1}L)) AS active_days_last_{n}"
        for n in TRAILING_WINDOWS
    ]
    return (
        chunks.selectExpr("*", "explode(sequence(opening, closing)) AS today")
        .selectExpr(
            "*",
            "date_from_unix_date(today) AS as_of_date",
            "shiftright(mask, closing - today + 1) AS past",
        )
        .filter("account_created < CAST(as_of_date AS timestamp_ntz)")
        .selectExpr(
            "*", *active_days_exprs, "bit_count(past & ~(past + 1)) AS unbroken"
        )
        .select(
            "as_of_date",
            "user_id",
            *[f"active_days_last_{n}" for n in TRAILING_WINDOWS],
            ratio("active_days_last_7", "active_days_last_30").alias("activity_trend"),
            expr(
                "bigint(unbroken + IF(unbroken = today - oldest, carried, 0)) AS current_streak"
            ),
        )
    )
