"""Incremental updates of student risk scores as activity arrives, replacing a full daily recompute."""

from collections.abc import Sequence
from datetime import datetime
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from lapsecast.dates import run_stamp
from lapsecast.features.store import touched_users
from lapsecast.features.summaries import (
    MEASURES,
    split_by_dataset,
    build_matrix_from_summaries,
    update_summaries,
)
from lapsecast.functions.times import instant
from lapsecast.models.registry import ServingModel
from lapsecast.operators.reshape import union_all
from lapsecast.operators.skew import lookup_join
from lapsecast.operators.small import create_local_df
from lapsecast.scoring.bands import with_risk_scores
from lapsecast.scoring.predictions import HEADLINE_FEATURES
from lapsecast.session import materialize, scratch_scope
from lapsecast.sources.datasets import (
    ACTIVITY_SOURCES,
    select_cohort,
    collect_content_totals,
    build_roster,
)
from lapsecast.sources.schemas import TABLE_SCHEMAS
from lapsecast.sources.warehouse import Warehouse
from lapsecast.storage.snapshots import Snapshot, SnapshotStore
from lapsecast.storage.tables import DatasetJournal, UpsertTable
from lapsecast.streaming.jobs import StreamJob

# Time columns of the datasets with a score trend, where a late row shifts the positions of previously ingested rows.
_SERIES_TIME_COLUMNS = {
    name: measures.time for name, measures in MEASURES.items() if measures.series
}


class LiveScores(StreamJob):
    """Rescores the students affected by each micro-batch of the five activity streams.

    Each batch is appended to a history table and merged into per-user summaries, which are then scored. History is
    reread only back to the batch's earliest quiz or text; a full scan happens only after a restart with a new cutoff.
    """

    sources = tuple(source.table for source in ACTIVITY_SOURCES.values())
    columns = ("user_id", "dropout_probability", "risk_level", *HEADLINE_FEATURES)
    schema = f"""user_id bigint, dropout_probability double, risk_level string,
                 {", ".join(f"{name} bigint" for name in HEADLINE_FEATURES)}, basis string"""

    def __init__(
        self,
        warehouse: Warehouse,
        root: str,
        serving_model: ServingModel,
        cutoff: datetime,
    ):
        """Read accounts, subscriptions and content from `warehouse` as of job start."""
        spark = warehouse.spark
        super().__init__(spark, root)
        users, subscriptions, content = warehouse.open_all(
            ["dim_users", "subscriptions", "course_content"]
        )
        self.students = select_cohort(build_roster(users, subscriptions), cutoff)
        self.content = collect_content_totals(content)
        self.model = serving_model.model
        self.cutoff = cutoff
        self.basis = f"{serving_model.model_version} at {cutoff}"

        empty_df = self.transform(
            *[
                create_local_df(spark, [], TABLE_SCHEMAS[table])
                for table in self.sources
            ]
        )
        empty_datasets = split_by_dataset(empty_df)
        summary_schema = update_summaries(
            empty_df.select("user_id", "dataset"),
            empty_datasets,
            empty_datasets,
            cutoff,
        ).schema
        summary_root = f"{self.root}/summaries/{run_stamp(cutoff)}"
        time_cols = {
            name: col(time_col) for name, time_col in _SERIES_TIME_COLUMNS.items()
        }
        self.history = DatasetJournal(
            spark,
            f"{self.root}/history",
            empty_df.schema.toNullable(),
            "dataset",
            time_cols,
        )
        summary_keys = ["user_id", "dataset"]
        self.summaries = UpsertTable(
            spark,
            summary_root,
            summary_schema.toNullable(),
            summary_keys,
            bucket_by="user_id",
        )
        self.scores = UpsertTable(
            spark, f"{self.root}/result", self.schema, ["user_id"], bucket_by="user_id"
        )

    @classmethod
    def resume(
        cls,
        warehouse: Warehouse,
        root: str,
        serving_model: ServingModel,
        now: datetime,
        move_cutoff: bool = False,
    ) -> "LiveScores":
        """Create the job with its persisted cutoff, which is set to `now` on the first run or with `move_cutoff`."""
        settings = SnapshotStore(warehouse.spark, f"{root}/settings", "name")
        if move_cutoff or not settings.find():
            with settings.publishing("cutoff") as draft:
                draft.manifest["cutoff"] = now
        return cls(
            warehouse,
            root,
            serving_model,
            datetime.fromisoformat(settings.get().manifest["cutoff"]),
        )

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Backfill missing scores for this model and cutoff (all students on the first run), then return the writer."""
        with scratch_scope(self.spark):
            self._take_in_landed_batches()
            unscored = materialize(
                self.students.select("user_id").join(
                    self.result(), "user_id", "left_anti"
                )
            )
            if not unscored.isEmpty():
                self._score(unscored, self.summaries.read(only=unscored))
        return super().writer(*streams)

    def transform(self, *streams: DataFrame) -> DataFrame:
        return union_all(
            source.shape(stream).withColumn("dataset", lit(name))
            for (name, source), stream in zip(
                ACTIVITY_SOURCES.items(), streams, strict=True
            )
        )

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        self.history.append(
            batch_df,
            batch_id,
            {name: F.min(time_col) for name, time_col in _SERIES_TIME_COLUMNS.items()},
        )
        self._take_in_landed_batches()

    def result(self) -> DataFrame:
        return (
            self.scores.read().filter(col("basis") == self.basis).select(*self.columns)
        )

    def _take_in_landed_batches(self) -> None:
        last_merged_id = self.summaries.last_batch_id() or ""
        pending = list(
            takewhile(
                lambda batch: batch.name > last_merged_id,
                self.history.batches.newest_first(),
            )
        )
        if not pending:
            return
        new_data = split_by_dataset(self.history.read(pending))
        affected_users = materialize(touched_users(new_data, self.cutoff).distinct())
        prior_data = split_by_dataset(self.history.read([]))
        for name, time_col in _SERIES_TIME_COLUMNS.items():
            since = self._earliest(pending, name)
            merged_batches = [
                batch
                for batch in self.history.reaching(name, since)
                if batch not in pending
            ]
            overlap_df = split_by_dataset(self.history.read(merged_batches))[
                name
            ].filter(col(time_col) >= instant(since))
            prior_data[name] = lookup_join(
                overlap_df, affected_users, ["user_id"], "left_semi"
            )
        summaries = materialize(
            update_summaries(
                self.summaries.read(only=affected_users),
                new_data,
                prior_data,
                self.cutoff,
            )
        )
        # Commit the summaries last: that marks the batches as processed, and every earlier step is safe to retry.
        self._score(affected_users, summaries)
        self.summaries.upsert(summaries, pending[0].name)

    def _earliest(self, batches: Sequence[Snapshot], dataset: str) -> datetime:
        min_timestamps = [batch.manifest[dataset] for batch in batches]
        return min(
            (datetime.fromisoformat(ts) for ts in min_timestamps if ts),
            default=self.cutoff,
        )

    def _score(self, users: DataFrame, summaries: DataFrame) -> None:
        students = self.students.join(users, "user_id", "left_semi")
        feature_matrix = build_matrix_from_summaries(
            students, summaries, self.content, self.cutoff
        )
        self.scores.upsert(
            with_risk_scores(feature_matrix, self.model).withColumn(
                "basis", lit(self.basis)
            )
        )
