"""Model registry that tracks model versions and which one is in production."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    expr,
    isnull,
    lag,
    max_by,
    when,
)

from lapsecast.functions.times import instant, timestamp_array
from lapsecast.models.fitted import TrainedModel, load_model
from lapsecast.models.stumps import StumpModel
from lapsecast.operators.reshape import union_all
from lapsecast.operators.small import create_local_df
from lapsecast.sources.schemas import TABLE_SCHEMAS
from lapsecast.storage.snapshots import SnapshotStore

Model = TrainedModel | StumpModel

MODEL_NAME = "dropout"

# A version stores its model inline as stumps or references a saved model's path. Rollbacks record their source version.
VERSION_SCHEMA = (
    f"{TABLE_SCHEMAS['model_versions']}, model_path string, restored_version bigint"
)
REGISTRY_SCHEMA = f"{VERSION_SCHEMA}, incumbent_version bigint, incumbent_f1 double, promoted boolean, stage string"


class NoModelError(LookupError):
    """Raised when no model is available for scoring."""


class ServingModel(NamedTuple):
    """A model and the version label used to log its predictions."""

    model_version: str
    model: Model


def with_promotion_status(versions: DataFrame) -> DataFrame:
    """Add each version's incumbent at registration, whether it was `promoted`, and its current `stage`.

    A version is promoted if it is a rollback, there is no incumbent, the incumbent has no F1, or its own F1 is
    strictly greater. The incumbent's F1 is therefore the running maximum since the last rollback, which window
    functions can compute. The windows process only one row per trained model.
    """
    version_window = Window.orderBy("version")
    preceding_window = version_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_promoted = F.max(expr("IF(promoted, version, NULL)"))
    stage = when(col("version") == last_promoted.over(full_window), "Production").when(
        col("promoted"), "Archived"
    )
    promotion_condition = "restored_version IS NOT NULL OR incumbent_f1 IS NULL OR coalesce(cv_f1_mean > incumbent_f1, false)"
    return (
        union_all(
            [create_local_df(versions.sparkSession, [], VERSION_SCHEMA), versions]
        )
        .withColumn("rollbacks", count("restored_version").over(version_window))
        .withColumn(
            "best_f1", F.max("cv_f1_mean").over(version_window.partitionBy("rollbacks"))
        )
        .withColumn("incumbent_f1", lag("best_f1").over(version_window))
        .withColumn("promoted", expr(promotion_condition))
        .drop("rollbacks", "best_f1")
        .withColumns(
            {
                "incumbent_version": last_promoted.over(preceding_window),
                "stage": stage.otherwise("None"),
            }
        )
    )


def get_champion_version(versions: DataFrame) -> dict:
    """Return the production version or, if there is no `stage` column, the earliest version with the best F1."""
    if "stage" in versions.columns:
        versions = versions.filter("stage = 'Production'")
    champion = versions.orderBy(desc_nulls_last("cv_f1_mean"), "version").first()
    if champion is None:
        raise NoModelError("The registry holds no model")
    return champion.asDict(recursive=True)


def get_production_versions_at(
    versions: DataFrame, timestamps: Sequence[datetime]
) -> dict[datetime, int]:
    """Return the production version as of each timestamp, in chronological order.

    Matches `with_promotion_status` applied to the versions registered by then: the earliest version with the best F1
    since the last rollback, or the latest if none has an F1. Timestamps before the first registration are omitted.
    """
    if not timestamps:
        return {}
    versions_as_of = (
        union_all(
            [create_local_df(versions.sparkSession, [], VERSION_SCHEMA), versions]
        )
        .withColumn("at", explode(timestamp_array(timestamps)))
        .filter("registered_at <= at")
        .withColumn(
            "rollbacks",
            count("restored_version").over(Window.partitionBy("at").orderBy("version")),
        )
    )
    sort_key = expr(
        "struct(rollbacks, cv_f1_mean, IF(cv_f1_mean IS NULL, version, ~version))"
    )
    return dict(
        sorted(versions_as_of.groupBy("at").agg(max_by("version", sort_key)).collect())
    )


def load_version(spark: SparkSession, version: Mapping) -> ServingModel:
    """Load the serving model for a registry row."""
    path = version.get("model_path")
    model = load_model(spark, path) if path else StumpModel.from_version(version)
    return ServingModel(version["model_version"], model)


def load_champion(versions: DataFrame) -> ServingModel:
    """Load the serving model for the champion version."""
    return load_version(versions.sparkSession, get_champion_version(versions))


class Registry:
    """A persistent model registry. Each change publishes a full snapshot, so readers always see exactly one champion."""

    _NAME = "current"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._states = SnapshotStore(spark, root, "state")

    def exists(self) -> bool:
        """Return whether a snapshot has been published."""
        return self._states.find() is not None

    def read(self) -> DataFrame:
        """Return all versions with their promotion decision and stage."""
        snapshot = self._states.find()
        if snapshot is None:
            return create_local_df(self.spark, [], REGISTRY_SCHEMA)
        return self.spark.read.schema(REGISTRY_SCHEMA).parquet(snapshot.path)

    def start_from(self, versions: DataFrame) -> None:
        """Initialize the registry from a table of inline model versions, unless it already exists."""
        if not self.exists():
            self._publish(versions)

    def register(
        self,
        run_id: str,
        model_path: str,
        cv_f1_mean: float,
        importances: Mapping[str, float],
        now: datetime,
    ) -> dict:
        """Add a run's model as the next version, promote it if it qualifies, and return its row. Idempotent per run."""
        entry = {
            "run_id": run_id,
            "cv_f1_mean": cv_f1_mean,
            "intercept": 0.0,
            "stumps": [],
            "importances": [
                {"feature": name, "importance": importance}
                for name, importance in importances.items()
            ],
            "model_path": model_path,
        }
        return self.newest(
            (col("run_id") == run_id) & isnull("restored_version")
        ) or self._add(entry, now)

    def restore(self, run_id: str, now: datetime, version: int | None = None) -> dict:
        """Roll back to a run's model by re-registering it and promoting it regardless of F1, and return its row.

        Use `version` to select one if the run has several. Repeating the same rollback with the same `now` is a no-op.
        """
        matches_run = col("run_id") == run_id
        source_row = self.newest(
            matches_run
            if version is None
            else matches_run & (col("version") == version)
        )
        if source_row is None:
            raise NoModelError(f"The registry holds no model of run {run_id}")
        is_active_rollback = matches_run & expr(
            "stage = 'Production' AND restored_version IS NOT NULL"
        )
        existing_row = self.newest(
            is_active_rollback & (col("registered_at") == instant(now))
        )
        return existing_row or self._add(
            source_row | {"restored_version": source_row["version"]}, now
        )

    def newest(self, condition: Column | str = "true") -> dict | None:
        """Return the latest version matching `condition`, or None if there is no match."""
        row = self.read().filter(condition).orderBy(desc("version")).first()
        return row.asDict(recursive=True) if row else None

    def _add(self, entry: dict, now: datetime) -> dict:
        versions = self.read()
        next_version = (versions.agg(F.max("version")).first()[0] or 0) + 1
        version_fields = {
            "version": next_version,
            "model_version": f"{MODEL_NAME} v{next_version}",
            "registered_at": now,
        }
        new_version_df = create_local_df(
            self.spark, [entry | version_fields], VERSION_SCHEMA
        )
        self._publish(
            versions.select(*new_version_df.columns).unionByName(new_version_df)
        )
        return self.newest()

    def _publish(self, versions: DataFrame) -> None:
        with self._states.publishing(self._NAME) as staging:
            with_promotion_status(versions).write.parquet(staging.path)
