"""Compute features for a large number of cutoffs as validity spans, instead of once per student and cutoff.

A student's features only change at a few points each day: at midnight, when the account age increments, when the days
until subscription expiry decrement, and when one of their activity rows becomes visible or leaves a trailing window.
Each feature group is therefore computed only at the first cutoff after one of its change points, then forward-filled
until the next.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    last,
    lead,
    lit,
    struct,
    when,
)

from lapsecast.features.account import with_account_features
from lapsecast.features.activity import (
    build_study_calendars,
    with_activity_features,
    with_study_runs,
)
from lapsecast.features.catalogue import FEATURE_GROUPS, FEATURES
from lapsecast.features.matrix import (
    SharedTotals,
    join_practice_features,
    compute_practice_features,
)
from lapsecast.features.practice import PRACTICE_GROUPS
from lapsecast.functions.times import (
    epoch_day,
    instant,
    timestamp_array,
    last_epoch_day_before,
    start_of_day,
    epoch_minute,
)
from lapsecast.operators.intervals import BOUND_COLUMNS
from lapsecast.operators.ordering import running_sums
from lapsecast.operators.point_in_time import totals_before_probes
from lapsecast.operators.reshape import union_all
from lapsecast.operators.skew import lookup_join
from lapsecast.operators.small import create_local_df
from lapsecast.session import materialize, run_concurrently
from lapsecast.sources.datasets import RawData

# Features that change by one every day, at a student-specific time of day.
DAY_COUNTERS = ("account_age_days", "days_until_sub_expires")

Splits = Mapping[str, Sequence[float] | None]


def _just_after_days(timestamp: Column, days: int = 0) -> Column:
    return timestamp + lit(timedelta(days=days, microseconds=1))


def _cutoff_intervals(cutoffs: DataFrame) -> DataFrame:
    """Group cutoffs into periods with the same study history: at most two per day, midnight and the rest of the day."""
    cutoff = col("cutoff")
    return cutoffs.groupBy(
        start_of_day(cutoff).alias("day"),
        last_epoch_day_before(cutoff).alias("last_day"),
    ).agg(
        F.min(cutoff).alias("cutoff"),
        F.max(cutoff).alias("last_cutoff"),
        F.min("cutoff_no").alias("period_first_no"),
        (F.max("cutoff_no") + 1).alias("period_end_no"),
    )


def _crosses_split(upper: Column, splits: Sequence[float] | None) -> Column:
    """Return whether any split satisfies `upper` - 1 < split <= `upper`. Always true if the splits are unknown."""
    if splits is None:
        return lit(True)
    return upper.isin(
        sorted({math.ceil(split) for split in splits if abs(split) < 2**31})
    )


def _find_change_points(
    raw: RawData, days: Sequence[datetime], splits: Splits
) -> Iterator[DataFrame]:
    """Yield DataFrames of (user_id, group, at) for every point at which a feature group may change on `days`."""
    created_at = col("account_created")
    expires_at = col("subscription_expires")
    day = col("day")
    age_splits, expiry_splits = map(splits.get, DAY_COUNTERS)
    age_days = epoch_day(day) - epoch_day(created_at)
    days_left = epoch_day(expires_at) - epoch_day(day)
    age_change_at = when(
        _crosses_split(age_days, age_splits),
        day + (created_at - start_of_day(created_at)),
    )
    expiry_change_at = when(
        _crosses_split(days_left, expiry_splits),
        day + (expires_at - start_of_day(expires_at)),
    )

    def explode_changes(df: DataFrame, group: str, *timestamps: Column) -> DataFrame:
        return df.select(
            "user_id",
            lit(group).alias("group"),
            explode(array(*timestamps)).alias("at"),
        )

    student_days = raw.students.withColumn(
        "day", explode(timestamp_array(days).cast("array<timestamp_ntz>"))
    )
    yield explode_changes(
        student_days, "account", age_change_at, _just_after_days(expiry_change_at)
    )
    yield explode_changes(
        raw.students,
        "account",
        _just_after_days(created_at),
        _just_after_days(col("trial_ends_at")),
    )

    for group, (dataset, measures, _) in PRACTICE_GROUPS.items() if days else ():
        event_time, day_offsets = col(measures.time), (0, *measures.recent.values())
        in_range = event_time.between(
            instant(min(days) - timedelta(max(day_offsets))),
            instant(max(days) + timedelta(1)),
        )
        yield explode_changes(
            raw.activity[dataset].filter(in_range),
            group,
            *[_just_after_days(event_time, offset) for offset in day_offsets],
        )


def _map_changes_to_cutoffs(changes: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Return the distinct (user_id, group, cutoff_no, cutoff) of the first cutoff at or after each materialized change."""
    # That cutoff's `cutoff_no` equals the number of cutoffs strictly before the change.
    timeline = (
        changes.selectExpr("at", "0 AS is_cutoff")
        .distinct()
        .union(cutoffs.selectExpr("cutoff", "1"))
    )
    running_counts = running_sums(
        timeline,
        [],
        ["at", "is_cutoff"],
        {"cutoff_no": "is_cutoff"},
        epoch_minute(col("at")),
    )
    next_cutoffs = materialize(
        running_counts.filter("is_cutoff = 0").select("at", "cutoff_no")
    )
    change_cutoffs = (
        lookup_join(changes, next_cutoffs, ["at"])
        .select("user_id", "group", "cutoff_no")
        .distinct()
    )
    return materialize(
        lookup_join(
            change_cutoffs,
            cutoffs.select("cutoff_no", "cutoff"),
            ["cutoff_no"],
            "inner",
        )
    )


def build_feature_spans(
    raw: RawData,
    cutoffs: DataFrame,
    splits: Splits | None = None,
    shared_totals: SharedTotals | None = None,
) -> DataFrame:
    """Return user_id and the feature values valid for each span of cutoff numbers [`first_no`, `end_no`).

    `cutoffs` must hold each distinct `cutoff` with its zero-based chronological index `cutoff_no`. A student's spans do
    not overlap, and together cover every cutoff after their account was created. Each span lies within a period
    [`period_first_no`, `period_end_no`) of at most one day.

    Callers that only test whether one of the `DAY_COUNTERS` is below certain thresholds can pass those as its `splits`.
    That counter then ends a span only when it crosses a threshold, and takes its value from the span's first cutoff.

    If given, `shared_totals` is populated in the same pass over the practice datasets.
    """
    spark = cutoffs.sparkSession
    periods = _cutoff_intervals(cutoffs)
    period_rows = [period.asDict() for period in periods.collect()]
    earliest = min((period["cutoff"] for period in period_rows), default=datetime.max)
    min_cutoff = instant(earliest)
    max_cutoff = instant(
        max((period["last_cutoff"] for period in period_rows), default=datetime.max)
    )
    changes = union_all(
        _find_change_points(
            raw, sorted({period["day"] for period in period_rows}), splits or {}
        )
    )
    change_cutoffs = _map_changes_to_cutoffs(
        materialize(
            changes.filter((col("at") > min_cutoff) & (col("at") <= max_cutoff))
        ),
        cutoffs,
    )
    student_ids = raw.students.select("user_id").distinct()

    def build_activity_states() -> DataFrame:
        bound_cols = "period_first_no", "period_end_no"
        period_starts = broadcast(
            create_local_df(spark, period_rows, periods.schema).select(
                "cutoff", *bound_cols
            )
        )
        calendars = student_ids.join(
            with_study_runs(build_study_calendars(raw.streaks)), "user_id", "left"
        )
        state = struct(*bound_cols, *FEATURE_GROUPS["activity"]).alias("activity")
        features_df = with_activity_features(calendars.crossJoin(period_starts))
        return features_df.select(
            "user_id", "cutoff", col("period_first_no").alias("first_no"), state
        )

    def build_practice_states(name: str) -> DataFrame:
        group = PRACTICE_GROUPS[name]
        change_probes = change_cutoffs.filter(col("group") == name).select(
            "user_id", "cutoff"
        )
        probes = student_ids.withColumn("cutoff", min_cutoff).union(change_probes)
        if shared_totals:
            totals = shared_totals.take_with(raw, group, probes, earliest)
        else:
            totals = totals_before_probes(
                raw.activity[group.dataset], group.measures, probes, earliest
            )
        state = struct(*group.features).alias(name)
        return compute_practice_features(group, totals, raw.content).select(
            "user_id", "cutoff", state
        )

    states = run_concurrently(
        spark,
        build_activity_states,
        *[partial(build_practice_states, name) for name in PRACTICE_GROUPS],
    )
    timeline = union_all(
        [
            *states,
            change_cutoffs.selectExpr("user_id", "cutoff", "cutoff_no AS first_no"),
        ]
    )

    # Within a cutoff, rows with a non-null `first_no` sort last, and only the final one produces a non-empty span.
    group_names = ["activity", *PRACTICE_GROUPS]
    user_window = Window.partitionBy("user_id").orderBy("cutoff", "first_no")
    forward_fill_window = user_window.rowsBetween(Window.unboundedPreceding, 0)
    spans = (
        timeline.withColumns(
            {
                name: last(name, ignorenulls=True).over(forward_fill_window)
                for name in group_names
            }
        )
        .filter("first_no IS NOT NULL")
        .select("user_id", "cutoff", "first_no", *[f"{name}.*" for name in group_names])
        .withColumn(
            "end_no", coalesce(lead("first_no").over(user_window), "period_end_no")
        )
        .filter("first_no < end_no")
    )
    student_spans = spans.join(raw.students, "user_id").filter(
        "account_created < cutoff"
    )
    return join_practice_features(
        with_account_features(student_spans), [], ["user_id", *BOUND_COLUMNS, *FEATURES]
    )
