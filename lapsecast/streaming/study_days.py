"""Streaming jobs over study days. Per-user state is the full study calendar, so late data is simply merged into it."""

from abc import abstractmethod
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    expr,
    inline,
    lit,
)

from lapsecast.dates import LABEL_WINDOW_DAYS
from lapsecast.engagement.streaks import INACTIVITY_PERIOD_TYPE, with_inactivity_periods
from lapsecast.features.activity import build_study_calendars, with_activity_features
from lapsecast.features.catalogue import FEATURE_GROUPS
from lapsecast.functions.times import instant, start_of_day
from lapsecast.streaming.jobs import AggregateJob

# A study day counts as on time if it is loaded by the end of the following day.
LATE_THRESHOLD_HOURS = 48


class DailyActiveUsersJob(AggregateJob):
    """Counts distinct users per day, and how many of them were reported late."""

    sources = ("study_streaks",)
    schema = "activity_date date, n_users bigint, n_on_time bigint, n_late bigint"
    keys = ["activity_date"]

    def transform(self, streaks: DataFrame) -> DataFrame:
        # Each row emits False (the user was active) and, if it was on time, also True. Deduplicating and counting
        # the flags separately avoids a retraction when an on-time row is processed after a late one.
        on_time = col("loaded_at") <= start_of_day(col("activity_date")) + expr(
            f"INTERVAL {LATE_THRESHOLD_HOURS} HOURS"
        )
        on_time_flags = array_distinct(array(lit(False), on_time))
        return (
            streaks.filter(col("activity_date").isNotNull())
            .select("activity_date", "user_id", explode(on_time_flags).alias("on_time"))
            .dropDuplicates()
            .groupBy("activity_date")
            .agg(
                count_if(~col("on_time")).alias("n_users"),
                count_if("on_time").alias("n_on_time"),
            )
            .withColumn("n_late", expr("n_users - n_on_time"))
        )


class CalendarJob(AggregateJob):
    """Stores each user's study calendar and the columns derived from it as of `cutoff`.

    Inactive users produce no input rows. After a restart with a later cutoff, their stale rows are therefore
    recomputed from the stored calendars at read time.
    """

    sources = ("study_streaks",)
    calendar_schema = "user_id bigint, days array<int>, cutoff timestamp_ntz"
    keys = ["user_id"]

    def __init__(self, spark: SparkSession, root: str, cutoff: datetime):
        super().__init__(spark, root)
        self.cutoff = cutoff

    @abstractmethod
    def derive(self, calendars: DataFrame) -> DataFrame:
        """Add the job-specific derived columns to (user_id, days, cutoff)."""

    def transform(self, streaks: DataFrame) -> DataFrame:
        return self.derive(
            build_study_calendars(streaks).withColumn("cutoff", instant(self.cutoff))
        )

    def current_rows(self) -> DataFrame:
        """Return every user's row as of the job's cutoff, recomputing stale rows."""
        stored_df = self.table.read()
        cutoff = instant(self.cutoff)
        stale_df = stored_df.filter(col("cutoff") != cutoff).select(
            "user_id", "days", cutoff.alias("cutoff")
        )
        return stored_df.filter(col("cutoff") == cutoff).unionByName(
            self.derive(stale_df)
        )


class ActivityFeaturesJob(CalendarJob):
    """Computes the nine activity features for every user who studied before the cutoff."""

    features = FEATURE_GROUPS["activity"]
    schema = ", ".join(
        [
            CalendarJob.calendar_schema,
            *[f"{name} {dtype}" for name, dtype in features.items()],
        ]
    )

    def derive(self, calendars: DataFrame) -> DataFrame:
        return with_activity_features(calendars)

    def result(self) -> DataFrame:
        return (
            self.current_rows()
            .filter("total_active_days > 0")
            .select("user_id", *self.features)
        )


class InactivityAlertsJob(CalendarJob):
    """Emits an alert for every long inactivity period.

    A user's alerts are overwritten together, which also closes or retracts existing alerts.
    """

    schema = f"{CalendarJob.calendar_schema}, silences array<{INACTIVITY_PERIOD_TYPE}>"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        cutoff: datetime,
        window_days: int = LABEL_WINDOW_DAYS,
    ):
        super().__init__(spark, root, cutoff)
        self.window_days = window_days

    def derive(self, calendars: DataFrame) -> DataFrame:
        return with_inactivity_periods(calendars, self.cutoff, self.window_days)

    def result(self) -> DataFrame:
        return self.current_rows().select("user_id", inline("silences"))
