"""Exact daily active user counts and sketch-based estimates over rolling windows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc_nulls_last,
    row_number,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
)

# Sketches retain 2^14 hashes: counts are exact up to that many users, with a 0.8% standard error above it.
SKETCH_BITS = 14


def count_daily_users(streaks: DataFrame) -> DataFrame:
    """Count distinct users per date and rank the dates in descending order, nulls last."""
    daily_counts = streaks.groupBy("activity_date").agg(
        count_distinct("user_id").alias("n_users")
    )
    # The unpartitioned window is safe because it sorts only one row per calendar day.
    date_desc_window = Window.orderBy(desc_nulls_last("activity_date"))
    return daily_counts.select(
        row_number().over(date_desc_window).alias("day_rank"),
        "activity_date",
        "n_users",
    )


def estimate_rolling_users(
    streaks: DataFrame, windows: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Return each date's row count and `users_<n>d`, the estimated distinct users in the n days ending on that date.

    Each day is pre-aggregated into a theta sketch before the shuffle, and the windows merge sketches, so no user ids
    are shuffled. A theta sketch depends only on the set of users, not on row order or duplicates.
    """
    daily_sketches = (
        streaks.filter(col("activity_date").isNotNull())
        .groupBy("activity_date")
        .agg(
            count("*").alias("n_rows"),
            theta_sketch_agg("user_id", SKETCH_BITS).alias("sketch"),
        )
    )
    day_window = Window.orderBy(unix_date("activity_date"))
    merged_sketch = theta_union_agg("sketch", SKETCH_BITS)
    estimates = [
        theta_sketch_estimate(
            merged_sketch.over(day_window.rangeBetween(1 - n, 0))
        ).alias(f"users_{n}d")
        for n in windows
    ]
    return daily_sketches.select("activity_date", "n_rows", *estimates)
