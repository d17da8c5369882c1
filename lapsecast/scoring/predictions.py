"""Build ranked, explained predictions for all students and publish them as JSON snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from lapsecast.dates import run_stamp
from lapsecast.features.matrix import feature_matrix
from lapsecast.functions.times import instant
from lapsecast.models.registry import Model, ServingModel
from lapsecast.operators.ordering import assign_global_ranks
from lapsecast.scoring.bands import risk_sort_order, with_risk_scores
from lapsecast.scoring.explain import (
    published_factors,
    with_recommendation,
    with_risk_factors,
)
from lapsecast.scoring.rules import RULES
from lapsecast.sources.datasets import RawData
from lapsecast.storage.snapshots import Snapshot, SnapshotStore

# Features displayed alongside each score.
HEADLINE_FEATURES = (
    "days_since_last_activity",
    "total_quizzes",
    "words_mastered",
    "current_streak",
)
CONTACT_COLUMNS = ("name", "email")

PREDICTION_SCHEMA = """
    user_id bigint, name string, email string, dropout_probability double, risk_level string, risk_rank bigint,
    top_risk_factors array<struct<feature string, value double, threshold double, severity double, message string>>,
    days_since_last_activity bigint, total_quizzes bigint, words_mastered bigint, current_streak bigint,
    has_subscription boolean, recommendation string, total_students bigint, generated_at timestamp_ntz"""

_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
    "mode": "FAILFAST",
}


def with_explanation(scored_df: DataFrame, model: Model) -> DataFrame:
    """Add `top_risk_factors` and the recommendation to scored features, and convert `has_subscription` to boolean."""
    output_columns = {
        "top_risk_factors": published_factors(),
        "has_subscription": col("has_subscription") == 1,
    }
    return with_recommendation(
        with_risk_factors(scored_df, model.importances)
    ).withColumns(output_columns)


def build_prediction_records(
    matrix: DataFrame, model: Model, now: datetime
) -> DataFrame:
    """Build one `PREDICTION_SCHEMA` record per row of `matrix`, which holds features as of `now` and `CONTACT_COLUMNS`."""
    explanation_features = dict.fromkeys(
        [*HEADLINE_FEATURES, "has_subscription", *[rule.feature for rule in RULES]]
    )
    scored_df = with_risk_scores(matrix, model).selectExpr(
        "user_id",
        *CONTACT_COLUMNS,
        "dropout_probability",
        "risk_level",
        *explanation_features
    )
    # Build the explanation strings after the sort to keep them out of the shuffle.
    ranked_df, total_students = assign_global_ranks(
        scored_df, risk_sort_order(), "risk_rank"
    )
    metadata_columns = {
        "total_students": lit(total_students).cast("long"),
        "generated_at": instant(now),
    }
    records = with_explanation(ranked_df, model).withColumns(metadata_columns)
    return records.selectExpr(*StructType.fromDDL(PREDICTION_SCHEMA).names)


def predict_all(raw: RawData, model: Model, now: datetime) -> DataFrame:
    """Return one `PREDICTION_SCHEMA` record per student, using features as of `now`."""
    return build_prediction_records(
        feature_matrix(raw, now, keep=CONTACT_COLUMNS), model, now
    )


def publish_records(
    records: DataFrame, model_version: str, now: datetime, store: SnapshotStore
) -> Snapshot:
    """Publish records as a JSON Lines snapshot named after the `now` timestamp."""
    draft = store.begin(run_stamp(now))
    records.write.options(**_JSON_OPTIONS).json(draft.path)
    draft.manifest = {"generated_at": now, "model_version": model_version}
    return store.commit(draft)


def publish_predictions(
    raw: RawData, serving_model: ServingModel, now: datetime, store: SnapshotStore
) -> Snapshot:
    """Score all students and publish the records in descending order of risk."""
    return publish_records(
        predict_all(raw, serving_model.model, now),
        serving_model.model_version,
        now,
        store,
    )


def read_predictions(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Read the prediction records from a published snapshot."""
    return (
        spark.read.schema(PREDICTION_SCHEMA)
        .options(**_JSON_OPTIONS)
        .json(snapshot.path)
    )
