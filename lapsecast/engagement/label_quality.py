"""Label quality reports: which dates are usable training cutoffs, and how late-arriving data changes labels.

Both reports aggregate students into deltas per date and take cumulative sums, so the cost is not multiplied
by the number of cutoffs, and their window functions process at most one row per day.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_from_unix_date, expr

from lapsecast.features.activity import build_study_calendars
from lapsecast.functions.numbers import ratio
from lapsecast.functions.times import epoch_day, date_to_epoch_day
from lapsecast.operators.reshape import union_all


def _first_eligible_cutoffs(students: DataFrame) -> DataFrame:
    """Return (user_id, eligible_from), where `eligible_from` is the epoch day after account creation."""
    dated_students = students.filter(col("account_created").isNotNull())
    return dated_students.select(
        "user_id", (epoch_day(col("account_created")) + 1).alias("eligible_from")
    )


def evaluate_cutoffs(
    students: DataFrame,
    streaks: DataFrame,
    start_date: date,
    end_date: date,
    window_days: int,
) -> DataFrame:
    """Return the dropout rate and label quality flags for each daily cutoff from `start_date` to `end_date`.

    A cutoff is `observed` if the data reaches the end of its label window. It is `usable` if, in addition, both
    classes are present and no day in the window falls below half the prior week's average users, as in an outage.
    """
    # A study day marks the student as active for every cutoff whose label window contains it. Each span skips the
    # cutoffs covered by the previous study day, so spans never overlap.
    active_spans_expr = f"""filter(
        transform(days, (day, i) -> named_struct(
            'since', greatest(day - {window_days - 1}, get(days, i - 1) + 1, eligible_from), 'until', day)),
        span -> span.until >= eligible_from)"""
    deltas_expr = """concat(
        transform(days, day -> named_struct('day', day, 'kind', 'users', 'change', 1)),
        transform(cleared, span -> named_struct('day', span.since, 'kind', 'active', 'change', 1)),
        transform(cleared, span -> named_struct('day', span.until + 1, 'kind', 'active', 'change', -1)),
        array(named_struct('day', eligible_from, 'kind', 'students', 'change', 1)))"""
    deltas = (
        build_study_calendars(streaks)
        .join(_first_eligible_cutoffs(students), "user_id", "full")
        .withColumn("days", expr("coalesce(days, array())"))
        .withColumn("cleared", expr(active_spans_expr))
        .selectExpr(f"inline({deltas_expr})")
        .filter(col("day").isNotNull())
    )
    date_spine = streaks.sparkSession.range(
        date_to_epoch_day(start_date) - 7,
        date_to_epoch_day(end_date) + window_days,
        numPartitions=1,
    )
    daily_totals = (
        union_all([deltas, date_spine.selectExpr("int(id) AS day")])
        .groupBy("day")
        .agg(
            *[
                expr(f"sum(IF(kind = '{kind}', change, 0)) AS {kind}")
                for kind in ("users", "active", "students")
            ]
        )
    )
    day_window = Window.orderBy("day")
    unbounded_window = day_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cutoff_stats = daily_totals.select(
        date_from_unix_date("day").alias("cutoff_date"),
        F.sum("students").over(day_window).alias("n_students"),
        F.sum(expr("students - active")).over(day_window).alias("n_dropouts"),
        F.min("users")
        .over(day_window.rangeBetween(0, window_days - 1))
        .alias("min_daily_users"),
        avg("users").over(day_window.rangeBetween(-7, -1)).alias("prior_daily_users"),
        (
            F.max(expr("IF(users > 0, day, NULL)")).over(unbounded_window)
            >= col("day") + window_days - 1
        )
        .eqNullSafe(True)
        .alias("observed"),
    )
    usable_expr = """observed AND min_daily_users > 0 AND min_daily_users >= prior_daily_users / 2
                AND n_dropouts > 0 AND n_dropouts < n_students"""
    return cutoff_stats.filter(col("cutoff_date").between(start_date, end_date)).select(
        "cutoff_date",
        "n_students",
        "n_dropouts",
        ratio("n_dropouts", "n_students", None).alias("dropout_rate"),
        "min_daily_users",
        "prior_daily_users",
        "observed",
        expr(usable_expr).alias("usable"),
    )


def count_label_corrections(
    students: DataFrame,
    streaks: DataFrame,
    start_date: date,
    weeks: int,
    wait_days: Sequence[int],
    window_days: int,
) -> DataFrame:
    """Count the students mislabelled as dropouts due to late-arriving data, per weekly cutoff and wait period."""
    start_day = date_to_epoch_day(start_date)
    # `week` is the zero-based cutoff index. A student is counted from the first cutoff after their sign-up.
    first_week_expr = f"greatest(ceil((eligible_from - {start_day}) / 7), 0)"
    cohorts = _first_eligible_cutoffs(students).selectExpr(
        "user_id", f"{first_week_expr} AS joins"
    )
    window_activity = (
        streaks.filter(
            col("activity_date").between(
                start_date, start_date + timedelta(7 * (weeks - 1) + window_days - 1)
            )
        )
        .withColumn("elapsed", epoch_day(col("activity_date")) - start_day)
        .withColumn(
            "week",
            expr(
                f"explode(sequence((elapsed - {window_days - 1}) div 7, elapsed div 7))"
            ),
        )
        .filter(
            f"week BETWEEN 0 AND {weeks - 1} AND elapsed - 7 * week < {window_days}"
        )
    )
    window_end_expr = f"CAST(date_from_unix_date(int({start_day + window_days} + 7 * week)) AS timestamp_ntz)"
    load_delays = (
        window_activity.groupBy("user_id", "week")
        .agg(F.min("loaded_at").alias("known_at"))
        .join(cohorts, "user_id")
        .filter("joins <= week")
        .selectExpr("week", f"known_at - {window_end_expr} AS delay")
    )
    week_spine = streaks.sparkSession.range(weeks, numPartitions=1).toDF("week")
    late_count_entries = ", ".join(
        f"{wait}, count_if(delay > INTERVAL {wait} DAYS)" for wait in wait_days
    )
    weekly_counts = (
        union_all(
            [
                load_delays,
                cohorts.selectExpr("joins AS week", "true AS joined"),
                week_spine,
            ]
        )
        .filter(col("week") < weeks)
        .groupBy("week")
        .agg(
            count("joined").alias("joined"),
            count("delay").alias("active"),
            expr(f"map({late_count_entries}) AS late"),
        )
        .withColumn("n_students", F.sum("joined").over(Window.orderBy("week")))
        .selectExpr("*", "explode(late) AS (wait_days, n_changed)")
    )
    return weekly_counts.selectExpr(
        f"date_from_unix_date(int({start_day} + 7 * week)) AS cutoff_date",
        "wait_days",
        "n_students",
        "n_students - active AS n_dropouts_final",
        "n_students - active + n_changed AS n_dropouts_then",
        "n_changed",
    ).withColumn("changed_share", ratio("n_changed", "n_students"))
