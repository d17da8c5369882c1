"""Match each request to the run that was current at request time and check that run's freshness."""

from bisect import bisect_right
from collections.abc import Iterable
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from lapsecast.functions.times import (
    epoch_day,
    date_to_epoch_day,
    elapsed_seconds,
    hour_start,
    instant,
)
from lapsecast.operators.small import collect_bounded, create_local_df
from lapsecast.storage.footers import read_partition_stats

MAX_AGE_MINUTES = 1440

# The run list is metadata-sized, like a file listing. This limit covers more than ten years of hourly runs.
MAX_RUNS = 100_000


class Run(NamedTuple):
    """A published run and the time it became available."""

    run_time: datetime
    run_stamp: str


def list_published_runs(
    snapshots: DataFrame, time_range: tuple[datetime, datetime] | None = None
) -> list[Run]:
    """List runs with their last write time, optionally only those that can be current within `time_range`."""
    run_times = snapshots.groupBy("run_stamp").agg(
        F.max("written_at").alias("run_time")
    )
    if time_range:
        # Runs written before the range collapse into one group, since only their highest stamp matters.
        start, end = map(instant, time_range)
        candidates = run_times.filter(col("run_time") <= end).groupBy(
            greatest("run_time", start)
        )
        run_times = candidates.agg(
            F.max(struct("run_stamp", "run_time")).alias("run")
        ).select("run.*")
    return [
        Run(**run) for run in collect_bounded(run_times, MAX_RUNS, "published runs")
    ]


def read_runs_from_footers(spark: SparkSession, path: str) -> list[Run] | None:
    """List published runs from Parquet footers only. Return None unless the table is partitioned by run_stamp."""
    partition_stats = read_partition_stats(
        spark, path, "run_stamp", "written_at", MAX_RUNS
    )
    return partition_stats and [
        Run(stats.last, stats.partition) for stats in partition_stats
    ]


class RunTimeline:
    """Resolves the current run at any timestamp: the run with the highest stamp among those already written.

    A run stays fresh for `max_age_minutes`, inclusive; a limit of 0 or less disables serving from published runs.
    """

    def __init__(self, runs: Iterable[Run], max_age_minutes: int = MAX_AGE_MINUTES):
        self.max_age_minutes = max_age_minutes
        self._runs: list[Run] = []
        for run in sorted(runs):
            if not self._runs or run.run_stamp > self._runs[-1].run_stamp:
                self._runs.append(run)

    @classmethod
    def of(
        cls, snapshots: DataFrame, max_age_minutes: int = MAX_AGE_MINUTES
    ) -> "RunTimeline":
        """Build a timeline from a table of published records."""
        return cls(list_published_runs(snapshots), max_age_minutes)

    def fresh_run(self, now: datetime) -> str | None:
        """Return the stamp of the current run at `now`, or None if there is no fresh run."""
        n_written = self._written_by(now)
        if not n_written or self.max_age_minutes <= 0:
            return None
        run = self._runs[n_written - 1]
        return (
            run.run_stamp
            if now - run.run_time <= timedelta(minutes=self.max_age_minutes)
            else None
        )

    def stamps_between(self, start: datetime, end: datetime) -> list[str]:
        """Return the stamps of the runs that are current at any point from `start` to `end`, inclusive."""
        return [
            run.run_stamp
            for run in self._runs[
                max(self._written_by(start) - 1, 0) : self._written_by(end)
            ]
        ]

    def terms(self) -> dict[str, tuple[datetime, datetime | None]]:
        """Map the stamp of each run that was ever current to its (fresh_until, replaced_at) timestamps."""
        replacement_times = [*[run.run_time for run in self._runs[1:]], None]
        max_age = timedelta(minutes=self.max_age_minutes)
        return {
            run.run_stamp: (run.run_time + max_age, replaced_at)
            for run, replaced_at in zip(self._runs, replacement_times)
        }

    def _written_by(self, now: datetime) -> int:
        return bisect_right(self._runs, now, key=lambda run: run.run_time)

    def route(self, requests: DataFrame) -> DataFrame:
        """Add the run_stamp and run_time of the run current at request time, and the routing `reason`.

        The reason is 'forced', 'no_snapshot' or 'stale' when rescoring is needed, else 'cache'. Each run's validity
        interval is bucketed by day, turning the as-of join into an equi-join with one or two candidates per request.
        """
        last_day = date_to_epoch_day(self._runs[-1].run_time) if self._runs else 0
        day_buckets = [
            run._asdict() | {"replaced_at": replaced_at, "day": day}
            for run, replaced_at in zip(
                self._runs, [*[run.run_time for run in self._runs[1:]], None]
            )
            for day in range(
                date_to_epoch_day(run.run_time),
                date_to_epoch_day(replaced_at or run.run_time) + 1,
            )
        ]
        schema = "run_stamp string, run_time timestamp_ntz, replaced_at timestamp_ntz, day int"
        join_condition = (
            least(epoch_day(col("requested_at")), lit(last_day)) == col("day")
        ) & expr(
            "run_time <= requested_at AND (replaced_at IS NULL OR requested_at < replaced_at)"
        )
        is_stale = expr(
            f"requested_at - run_time > INTERVAL {self.max_age_minutes:d} MINUTES"
        )
        reason = (
            when(col("fresh"), "forced")
            .when(col("run_stamp").isNull(), "no_snapshot")
            .when(is_stale | (self.max_age_minutes <= 0), "stale")
            .otherwise("cache")
        )
        # This table is bounded by `MAX_RUNS` and the number of days. Broadcasting it avoids skew on busy days.
        joined = requests.join(
            broadcast(create_local_df(requests.sparkSession, day_buckets, schema)),
            join_condition,
            "left",
        )
        return joined.withColumn("reason", reason).drop("day", "replaced_at")


def build_run_catalog(
    spark: SparkSession, path: str, max_age_minutes: int = MAX_AGE_MINUTES
) -> DataFrame:
    """Return one row per run from the Parquet footers of a table partitioned by run_stamp: record count, write
    times, `fresh_until` and `replaced_at`. The last two are null for a run that was never current.
    """
    partition_stats = read_partition_stats(
        spark, path, "run_stamp", "written_at", MAX_RUNS
    )
    if (
        partition_stats is None
        and not spark.read.schema("run_stamp string").parquet(path).isEmpty()
    ):
        raise ValueError(
            f"{path} must be partitioned by run_stamp and hold written_at without a zone"
        )
    validity_by_run = RunTimeline(
        [Run(stats.last, stats.partition) for stats in partition_stats or []],
        max_age_minutes,
    ).terms()
    timestamp_columns = ("first_written_at", "run_time", "fresh_until", "replaced_at")
    rows = [
        dict(
            zip(
                ("run_stamp", "n_records", *timestamp_columns),
                (*stats, *validity_by_run.get(stats.partition, ())),
            )
        )
        for stats in partition_stats or []
    ]
    schema = ", ".join(
        [
            "run_stamp string",
            "n_records bigint",
            *[f"{name} timestamp_ntz" for name in timestamp_columns],
        ]
    )
    return create_local_df(spark, rows, schema)


def summarize_hourly_routes(routed_requests: DataFrame) -> DataFrame:
    """Return the request count and maximum run age per hour and routing reason."""
    run_age = elapsed_seconds(col("run_time"), col("requested_at"))
    return routed_requests.groupBy(
        hour_start(col("requested_at")).alias("hour_start"), "reason"
    ).agg(count("*").alias("n_requests"), F.max(run_age).alias("max_age_seconds"))
