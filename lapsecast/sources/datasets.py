"""Extract the six datasets and the content totals used for feature engineering from the source tables."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsecast.functions.times import instant
from lapsecast.operators.ordering import latest_per_key
from lapsecast.operators.reshape import union_all
from lapsecast.operators.skew import KeySkewStats, lookup_join
from lapsecast.session import parallel_map, materialize, run_concurrently
from lapsecast.sources.warehouse import Warehouse


class ActivitySource(NamedTuple):
    """The source table, event-time column and transformation of an activity dataset."""

    table: str
    time: str
    shape: Callable[[DataFrame], DataFrame] = lambda df: df


ACTIVITY_SOURCES = {
    "streaks": ActivitySource("study_streaks", "activity_date"),
    "quizzes": ActivitySource(
        "quiz_attempts",
        "completed_at",
        lambda df: df.withColumnRenamed("quiz_mode", "mode"),
    ),
    "words": ActivitySource("word_progress", "last_seen"),
    "writing": ActivitySource(
        "writing_submissions", "submitted_at", lambda df: df.drop("original_text")
    ),
    "audio": ActivitySource(
        "audio_progress", "listened_at", lambda df: df.filter("listened")
    ),
}

CONTENT_KINDS = {
    "total_vocabulary": "vocabulary",
    "total_audio": "audio",
    "total_prompts": "prompt",
    "total_sections": "section",
}


class ContentTotals(NamedTuple):
    """Counts of course content by kind."""

    total_vocabulary: int
    total_audio: int
    total_prompts: int
    total_sections: int


@dataclass(frozen=True)
class RawData:
    """Raw inputs for feature engineering, still including duplicates, null timestamps and unknown users.

    Data read from a snapshot also exposes the same rows as `parts`, partitioned by user, each with known key skew
    statistics in `load`.
    """

    students: DataFrame
    streaks: DataFrame
    quizzes: DataFrame
    words: DataFrame
    writing: DataFrame
    audio: DataFrame
    content: ContentTotals
    load: KeySkewStats = KeySkewStats.UNKNOWN
    parts: tuple["RawData", ...] = ()

    @property
    def activity(self) -> dict[str, DataFrame]:
        """The five activity datasets by name."""
        return {name: getattr(self, name) for name in ACTIVITY_SOURCES}

    @property
    def datasets(self) -> dict[str, DataFrame]:
        """All six datasets by name."""
        return {"students": self.students, **self.activity}

    def per_part(self, transform: Callable[["RawData"], DataFrame]) -> DataFrame:
        """Plan `transform` separately for each part and union the results. It must treat users independently."""
        return union_all(map(transform, self.parts or [self]))

    def where_activity(self, condition: Column) -> "RawData":
        """Filter the activity datasets by `condition`, leaving `students` unchanged."""
        parts = tuple(part.where_activity(condition) for part in self.parts)
        return replace(
            self,
            parts=parts,
            **{name: df.filter(condition) for name, df in self.activity.items()},
        )

    def for_users(self, users: DataFrame) -> "RawData":
        """Filter every dataset to the user IDs in `users`, which may contain duplicates."""
        user_ids = materialize(users.select("user_id").distinct())
        filtered = {
            name: lookup_join(df, user_ids, ["user_id"], "left_semi")
            for name, df in self.datasets.items()
        }
        return replace(self, parts=(), **filtered)


def filter_student_accounts(users: DataFrame) -> DataFrame:
    """Return the accounts whose role is exactly 'student'."""
    return users.filter("role = 'student'").selectExpr(
        "user_id",
        "user_name AS name",
        "email",
        "created_at AS account_created",
        "trial_ends_at",
    )


def build_roster(users: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return one row per student with their latest subscription by period start, breaking ties by highest ID."""
    latest_subscriptions = latest_per_key(
        subscriptions, ["user_id"], ["current_period_start", "subscription_id"]
    ).selectExpr(
        "user_id",
        "status AS subscription_status",
        "stripe_price_id",
        "current_period_end AS subscription_expires",
        "cancel_at_period_end",
    )
    return filter_student_accounts(users).join(latest_subscriptions, "user_id", "left")


def select_cohort(students: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the students whose accounts were created strictly before `cutoff`."""
    return students.filter(col("account_created") < instant(cutoff))


def count_content(content: DataFrame) -> DataFrame:
    """Return a single row with the number of words, recordings, prompts and sections."""
    return content.selectExpr(
        *[
            f"count_if(kind = '{kind}') AS {name}"
            for name, kind in CONTENT_KINDS.items()
        ]
    )


def collect_content_totals(content: DataFrame) -> ContentTotals:
    """Collect the four content counts to the driver."""
    return ContentTotals(*count_content(content).first())


def activity_dataset(warehouse: Warehouse, name: str) -> DataFrame:
    """Read the named dataset in `ACTIVITY_SOURCES` and apply its transformation."""
    return ACTIVITY_SOURCES[name].shape(warehouse[ACTIVITY_SOURCES[name].table])


def extract(warehouse: Warehouse) -> RawData:
    """Return the raw data as lazy DataFrames over the warehouse. Only the content totals are computed eagerly."""
    students, content, activity = run_concurrently(
        warehouse.spark,
        lambda: build_roster(*warehouse.open_all(["dim_users", "subscriptions"])),
        lambda: collect_content_totals(warehouse["course_content"]),
        lambda: parallel_map(
            warehouse.spark, partial(activity_dataset, warehouse), ACTIVITY_SOURCES
        ),
    )
    return RawData(
        students=students, content=content, **dict(zip(ACTIVITY_SOURCES, activity))
    )


def extract_folder(spark: SparkSession, folder: str) -> RawData:
    """Run `extract` on the Parquet tables in `folder`."""
    return extract(Warehouse.in_folder(spark, folder))
