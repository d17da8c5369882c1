"""Runs that are parsed, ranked and aggregated once, so that serving them requires only reads.

A prepared run is an atomically committed snapshot. Its manifest holds the run time and model version, and it contains
three tables:

- `records`: the usable records as typed rows, clustered by user, so that a lookup decodes about one Parquet page;
- `pages`: the maximum-size page for each risk level, of which every smaller page is a prefix;
- `summary`: a single row of summary statistics.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, inline, lit, try_sum

from lapsecast.operators.reshape import union_all
from lapsecast.operators.small import create_local_df
from lapsecast.scoring.bands import PROBABILITY_DECIMALS
from lapsecast.scoring.predictions import read_predictions
from lapsecast.serving.dashboard import aggregate_factor_counts, build_risk_summaries
from lapsecast.serving.freshness import (
    MAX_AGE_MINUTES,
    Run,
    RunTimeline,
    list_published_runs,
)
from lapsecast.serving.log import LOGGED_FIELDS
from lapsecast.serving.published import (
    ServingRuns,
    get_request_time_range,
    list_visible_runs,
)
from lapsecast.serving.records import (
    FACTOR_FIELDS,
    RECORD_FIELDS,
    is_usable,
    parse_records,
)
from lapsecast.serving.requests import (
    DEFAULT_PAGE_SIZE,
    MAX_PAGE_SIZE,
    build_max_size_pages,
)
from lapsecast.session import parallel_map, materialize, run_concurrently
from lapsecast.storage.snapshots import Snapshot, SnapshotStore
from lapsecast.storage.tables import ClusteringSpec, write_with_metrics

# Maximum number of user IDs to push down as an IN filter. More would hit most row groups anyway, so use a semi join.
MAX_NAMED_STUDENTS = 1000

_USER_CLUSTERING = ClusteringSpec(["user_id"], sought="user_id")
_FACTORS_TYPE = f"array<struct<{', '.join(f'{name} {data_type}' for name, data_type in FACTOR_FIELDS.items())}>>"
_SUMMARY_SCHEMA = """
    run_stamp string, total_students bigint, n_unusable bigint, high_risk_count bigint, medium_risk_count bigint,
    low_risk_count bigint, avg_dropout_probability double, top_factors array<string>, top_factor_counts array<bigint>"""


def _record_schema(fields: Iterable[str]) -> str:
    field_types = RECORD_FIELDS | {"top_risk_factors": _FACTORS_TYPE}
    field_names = dict.fromkeys(["dropout_probability", "risk_level", *fields])
    return ", ".join(
        ["user_id bigint", *[f"{name} {field_types[name]}" for name in field_names]]
    )


def _mean_probability(usable: DataFrame) -> float:
    """Return the rounded mean probability, using decimal arithmetic so that exact ties round half to even."""
    decimal_probability = col("dropout_probability").try_cast("decimal(28, 20)")
    stats_df = usable.agg(
        count("*"),
        count(decimal_probability),
        try_sum(decimal_probability),
        avg("dropout_probability"),
    )
    n_records, n_decimals, total, approx_mean = stats_df.first()
    is_exact = total is not None and n_decimals == n_records
    return float(
        round(
            Fraction(total) / n_records if is_exact else approx_mean or 0.0,
            PROBABILITY_DECIMALS,
        )
    )


def _summary(records: DataFrame, stamp: str) -> DataFrame:
    # The placeholder row counts as neither usable nor unusable, so an empty run still gets an all-zero summary.
    placeholder_df = create_local_df(
        records.sparkSession, [{"run_stamp": stamp}], "run_stamp string"
    )
    validated_df = records.withColumns(
        {"usable": is_usable(), "factors": col("top_risk_factors.feature")}
    )
    mean = lit(_mean_probability(records.filter(is_usable())))
    return build_risk_summaries(
        aggregate_factor_counts(union_all([validated_df, placeholder_df]), "run_stamp"),
        "run_stamp",
        mean,
    )


def prepare_run(
    records: DataFrame,
    run: Run,
    store: SnapshotStore,
    model_version: str | None = None,
    source: str | None = None,
) -> Snapshot:
    """Prepare one run from a materialized table of user_id and `RECORD_FIELDS`, including unusable records.

    Preparing a run again replaces it for subsequent readers without affecting other runs or files in use.
    """
    run_df = records.select(
        lit(run.run_stamp).alias("run_stamp"), "user_id", *RECORD_FIELDS
    )
    usable_df = run_df.filter(is_usable())
    draft = store.begin(run.run_stamp)
    run_concurrently(
        store.spark,
        lambda: write_with_metrics(
            usable_df, f"{draft.path}/records", {}, clustering=_USER_CLUSTERING
        ),
        lambda: build_max_size_pages(usable_df, "run_stamp").write.parquet(
            f"{draft.path}/pages"
        ),
        lambda: _summary(run_df, run.run_stamp).write.parquet(f"{draft.path}/summary"),
    )
    draft.manifest = {
        "generated_at": run.run_time,
        "model_version": model_version,
        "source": source,
    }
    return store.commit(draft)


def prepare_table(
    snapshots: DataFrame,
    store: SnapshotStore,
    runs: Sequence[Run] | None = None,
    model_version: str | None = None,
) -> list[Snapshot]:
    """Prepare `runs` (default: all) from a table like `prediction_snapshots`, scanning and parsing records once."""
    runs = list_published_runs(snapshots) if runs is None else runs
    selected_df = snapshots.filter(
        col("run_stamp").isin([run.run_stamp for run in runs])
    )
    parsed_df = materialize(
        parse_records(selected_df).select("user_id", *RECORD_FIELDS, "run_stamp"),
        "run_stamp",
    )

    def prepare(run: Run) -> Snapshot:
        return prepare_run(
            parsed_df.filter(col("run_stamp") == run.run_stamp),
            run,
            store,
            model_version,
        )

    return parallel_map(store.spark, prepare, runs)


def prepare_published(published: Snapshot, store: SnapshotStore) -> Snapshot:
    """Prepare a run published by the daily job, unless it was already prepared from the same source path."""
    prepared = store.find(published.name)
    manifest = published.manifest
    if prepared and prepared.manifest["source"] == published.path:
        return prepared
    records = materialize(read_predictions(store.spark, published))
    run = Run(datetime.fromisoformat(manifest["generated_at"]), published.name)
    return prepare_run(records, run, store, manifest["model_version"], published.path)


@dataclass(frozen=True)
class PreparedRuns(ServingRuns):
    """A set of prepared runs. Loading them reads only their manifests."""

    spark: SparkSession
    paths: Sequence[str]

    @classmethod
    def _of(
        cls, spark: SparkSession, runs: dict[Run, Snapshot], max_age_minutes: int
    ) -> "PreparedRuns":
        model_versions = {
            snapshot.name: snapshot.manifest["model_version"]
            for snapshot in runs.values()
        }
        return cls(
            RunTimeline(runs, max_age_minutes),
            model_versions,
            spark,
            [snapshot.path for snapshot in runs.values()],
        )

    @classmethod
    def in_folder(
        cls,
        store: SnapshotStore,
        requests: DataFrame,
        max_age_minutes: int = MAX_AGE_MINUTES,
        published: SnapshotStore | None = None,
    ) -> "PreparedRuns":
        """Load the runs visible to the requests. If `published` is given, use its runs and prepare them as needed."""
        runs = list_visible_runs(published or store, *get_request_time_range(requests))
        if published:
            prepared = parallel_map(
                store.spark,
                lambda snapshot: prepare_published(snapshot, store),
                runs.values(),
            )
            runs = dict(zip(runs, prepared))
        return cls._of(store.spark, runs, max_age_minutes)

    @classmethod
    def fresh_at(
        cls, store: SnapshotStore, now: datetime, max_age_minutes: int = MAX_AGE_MINUTES
    ) -> "PreparedRuns | None":
        """Load the run that is current at `now`, or return None if it is stale or missing."""
        current = cls._of(
            store.spark, list_visible_runs(store, now, now), max_age_minutes
        )
        return current if current.timeline.fresh_run(now) else None

    def _read(self, table: str, schema: str) -> DataFrame:
        if not self.paths:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{path}/{table}" for path in self.paths]
        )

    def records(
        self,
        user_ids: Sequence[int] | None = None,
        fields: Iterable[str] = RECORD_FIELDS,
    ) -> DataFrame:
        """Return the usable records, optionally filtered to a short list of `user_ids`."""
        records_df = self._read(
            "records", f"run_stamp string, {_record_schema(fields)}"
        )
        if user_ids is None:
            return records_df
        return records_df.filter(
            f"user_id IN ({', '.join(f'{user_id:d}L' for user_id in user_ids) or 'NULL'})"
        )

    def records_for(self, requests: DataFrame, fields: Iterable[str]) -> DataFrame:
        requested_users_df = requests.select("user_id").dropna().distinct()
        user_ids = [
            row["user_id"] for row in requested_users_df.take(MAX_NAMED_STUDENTS + 1)
        ]
        if len(user_ids) <= MAX_NAMED_STUDENTS:
            return self.records(user_ids, fields)
        return self.records(None, fields).join(
            requested_users_df, "user_id", "left_semi"
        )

    def page_lists(self, fields: Iterable[str] = LOGGED_FIELDS) -> DataFrame:
        entries_type = f"array<struct<safety double, {_record_schema(fields)}>>"
        return self._read(
            "pages", f"run_stamp string, level string, entries {entries_type}"
        )

    def page(
        self,
        level: str = "",
        size: int = DEFAULT_PAGE_SIZE,
        fields: Iterable[str] = RECORD_FIELDS,
    ) -> DataFrame:
        """Return the top `size` records by descending risk, optionally filtered to one risk `level`."""
        if not 1 <= size <= MAX_PAGE_SIZE:
            raise ValueError(f"A page holds 1 to {MAX_PAGE_SIZE} students, not {size}")
        pages_df = self.page_lists(fields).filter(col("level") == level)
        return pages_df.select("run_stamp", inline(F.slice("entries", 1, size))).drop(
            "safety"
        )

    def summaries(self) -> DataFrame:
        return self._read("summary", _SUMMARY_SCHEMA)
