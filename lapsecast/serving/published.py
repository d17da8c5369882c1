"""Load only the published runs visible to a set of requests, regardless of how long the run history is."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lapsecast.functions.literals import typed_literal
from lapsecast.operators.small import create_local_df
from lapsecast.serving.dashboard import (
    validate_records,
    summarize_runs,
    summarize_validated_records,
)
from lapsecast.serving.freshness import (
    MAX_AGE_MINUTES,
    Run,
    RunTimeline,
    list_published_runs,
)
from lapsecast.serving.log import LOGGED_FIELDS
from lapsecast.serving.records import usable_records
from lapsecast.serving.requests import build_max_size_pages, route_lookups
from lapsecast.session import materialize
from lapsecast.storage.snapshots import Snapshot, SnapshotStore

_LINES_SCHEMA = "value string, run_stamp string, attempt string"


def get_request_time_range(requests: DataFrame) -> tuple[datetime, datetime]:
    """Return the earliest and latest request times. With no requests, both are `datetime.min`, before any run."""
    start_time, end_time = requests.agg(
        F.min("requested_at"), F.max("requested_at")
    ).first()
    return start_time or datetime.min, end_time or datetime.min


def list_visible_runs(
    store: SnapshotStore, start_time: datetime, end_time: datetime
) -> dict[Run, Snapshot]:
    """Return the runs that can be current between `start_time` and `end_time`, reading only the newest manifests."""
    visible_runs = {}
    for snapshot in store.newest_first():
        run = Run(
            datetime.fromisoformat(snapshot.manifest["generated_at"]), snapshot.name
        )
        if run.run_time <= end_time:
            visible_runs[run] = snapshot
        if run.run_time <= start_time:
            break
    return visible_runs


@dataclass(frozen=True)
class ServingRuns(ABC):
    """Base class for a set of runs that serve requests, with their timeline and the model version of each run."""

    timeline: RunTimeline
    model_versions: Mapping[str, str | None]

    @abstractmethod
    def records_for(self, requests: DataFrame, fields: Iterable[str]) -> DataFrame:
        """Return run_stamp, user_id, probability, risk level and `fields` for at least the requested usable records."""

    @abstractmethod
    def page_lists(self, fields: Iterable[str]) -> DataFrame:
        """Return the output of `build_max_size_pages` for each run_stamp, with `fields` in each entry."""

    @abstractmethod
    def summaries(self) -> DataFrame:
        """Return the summary for each run_stamp."""

    def model_version(self) -> Column:
        """Return a column that maps each row's `run_stamp` to its model version."""
        return typed_literal(dict(self.model_versions), "map<string, string>")[
            col("run_stamp")
        ]


@dataclass(frozen=True)
class PublishedRuns(ServingRuns):
    """Published runs as raw (run_stamp, user_id, record_json) rows. The JSON is parsed again on every use."""

    snapshots: DataFrame

    @classmethod
    def in_table(
        cls,
        snapshots: DataFrame,
        requests: DataFrame,
        model_version: str | None = None,
        max_age_minutes: int = MAX_AGE_MINUTES,
        runs: Sequence[Run] | None = None,
    ) -> "PublishedRuns":
        """Load runs from a table like `prediction_snapshots`. It has no model column, so all runs get `model_version`.

        If `runs` is not provided, they are discovered by scanning the table.
        """
        time_range = get_request_time_range(requests)
        timeline = RunTimeline(
            runs or list_published_runs(snapshots, time_range), max_age_minutes
        )
        run_stamps = timeline.stamps_between(*time_range)
        return cls(
            timeline,
            dict.fromkeys(run_stamps, model_version),
            snapshots.filter(col("run_stamp").isin(run_stamps)),
        )

    @classmethod
    def in_folder(
        cls,
        store: SnapshotStore,
        requests: DataFrame,
        max_age_minutes: int = MAX_AGE_MINUTES,
    ) -> "PublishedRuns":
        """Load runs from the daily job's output store. Run times and model versions come from the newest manifests."""
        visible_runs = list_visible_runs(store, *get_request_time_range(requests))
        reader = store.spark.read.schema(_LINES_SCHEMA).option("basePath", store.root)
        paths = [snapshot.path for snapshot in visible_runs.values()]
        lines_df = (
            reader.text(paths)
            if paths
            else create_local_df(store.spark, [], _LINES_SCHEMA)
        )
        user_id_sql = (
            "try_cast(get_json_object(value, '$.user_id') AS bigint) AS user_id"
        )
        model_versions = {
            snapshot.name: snapshot.manifest["model_version"]
            for snapshot in visible_runs.values()
        }
        snapshots = lines_df.selectExpr(
            "run_stamp", user_id_sql, "value AS record_json"
        )
        return cls(
            RunTimeline(visible_runs, max_age_minutes), model_versions, snapshots
        )

    def looked_up_by(self, requests: DataFrame) -> DataFrame:
        """Filter the snapshots to the rows needed by lookup requests, to avoid parsing unrelated records."""
        join_keys = ["run_stamp", "user_id"]
        requested_keys_df = (
            route_lookups(requests, self.timeline)
            .filter("outcome = 'cache'")
            .select(*join_keys)
            .distinct()
        )
        return self.snapshots.join(requested_keys_df, join_keys, "left_semi")

    def records_for(self, requests: DataFrame, fields: Iterable[str]) -> DataFrame:
        return usable_records(self.looked_up_by(requests), *fields)

    def page_lists(self, fields: Iterable[str]) -> DataFrame:
        return build_max_size_pages(
            usable_records(self.snapshots, *fields), "run_stamp"
        )

    def summaries(self) -> DataFrame:
        return summarize_runs(self.snapshots)


class ParsedRuns(PublishedRuns):
    """Published runs that are parsed and materialized once, for jobs that need summaries and pages of logged fields."""

    @cached_property
    def _judged(self) -> DataFrame:
        return materialize(validate_records(self.snapshots, *LOGGED_FIELDS))

    def page_lists(self, fields: Iterable[str]) -> DataFrame:
        fields = dict.fromkeys(["dropout_probability", "risk_level", *fields])
        if not set(fields) <= set(LOGGED_FIELDS):
            return super().page_lists(fields)
        return build_max_size_pages(
            self._judged.filter("usable").select("run_stamp", "user_id", *fields),
            "run_stamp",
        )

    def summaries(self) -> DataFrame:
        return summarize_validated_records(self._judged)


# A callable that loads the runs visible to the given requests.
RunSource = Callable[[DataFrame], ServingRuns]
