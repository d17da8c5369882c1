"""Activity calendars: one row per key with a sorted array of the distinct epoch days on which it was active.

The array holds at most one element per day of history regardless of the key's row count, and days are deduplicated
before the shuffle. Streaks, gaps and time windows can then be computed within a single row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, sort_array

from lapsecast.functions.times import epoch_day


def build_activity_calendars(df: DataFrame, key_col: str, date_col: str) -> DataFrame:
    """Return (`key_col`, days) for each key with a non-null date. Also works as a stateful streaming aggregation."""
    dated_df = df.filter(col(date_col).isNotNull())
    return dated_df.groupBy(key_col).agg(
        sort_array(collect_set(epoch_day(col(date_col)))).alias("days")
    )


def with_consecutive_runs(df: DataFrame, days_col: str = "days") -> DataFrame:
    """Add a `runs` column with the first and last day of each run of consecutive days in `days_col`."""
    # Do not reference an array column inside these lambdas. Predicate pushdown would inline the array's expression,
    # which would then be re-evaluated for every element.
    run_starts = f"array_except({days_col}, transform({days_col}, day -> day + 1))"
    run_ends = f"array_except({days_col}, transform({days_col}, day -> day - 1))"
    runs = f"zip_with({run_starts}, {run_ends}, (a, b) -> named_struct('first_day', a, 'last_day', b))"
    return df.withColumn("runs", expr(runs))


def days_until_active(
    first_day_col: str, length: int, days_col: str = "days"
) -> Column:
    """Return the days from `first_day_col` to the next active day, or null if there is none in a `length`-day window."""
    # One array_contains per day supports code generation, whereas a higher-order function over the array does not.
    when_clauses = " ".join(
        f"WHEN array_contains({days_col}, {first_day_col} + {offset}) THEN {offset}"
        for offset in range(length)
    )
    return expr(f"CASE {when_clauses} END")
