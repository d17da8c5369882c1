"""Audit log with one row per served prediction, retained for evaluation against actual outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    raise_error,
    to_date,
)

from lapsecast.operators.ordering import assign_row_numbers
from lapsecast.serving.requests import LOOKUP_ENDPOINT, PAGE_ENDPOINT
from lapsecast.sources.schemas import TABLE_SCHEMAS
from lapsecast.storage.tables import ClusteringSpec, Journal

# Prediction record fields stored in the log.
LOGGED_FIELDS = (
    "dropout_probability",
    "risk_level",
    "days_since_last_activity",
    "has_subscription",
)
REQUIRED_COLUMNS = (
    "log_id",
    "logged_at",
    "user_id",
    "dropout_probability",
    "risk_level",
    "model_version",
    "source",
    "endpoint",
)

# A daily partition has few model versions, so each version is contiguous and a user spans one short range per version.
_VERSION_USER_CLUSTERING = ClusteringSpec(
    ("model_version", "user_id", "log_id"), sought="user_id"
)


class PredictionLog:
    """An append-only table partitioned by log date and clustered by model version and user. Created on first write."""

    def __init__(self, spark: SparkSession, root: str):
        schema = f"{TABLE_SCHEMAS['prediction_log']}, log_date date"
        self._table = Journal(
            spark,
            root,
            schema,
            "log_date",
            {"log_id": col("log_id")},
            _VERSION_USER_CLUSTERING,
        )

    def last_log_id(self) -> int:
        """Return the log_id high-water mark from the latest batch's manifest, or 0 if the log is empty."""
        return self._table.high_water().get("log_id", 0)

    def holds(self, batch_id: str | None) -> bool:
        """Return whether a batch with this ID has already been logged."""
        return self._table.find(batch_id) is not None

    def land(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Append rows that already have a log_id. A null in a required column fails the whole batch."""
        if df.isEmpty():
            return
        not_null_checks = {
            name: coalesce(
                name, raise_error(f"The prediction log refuses a null {name}")
            )
            for name in REQUIRED_COLUMNS
        }
        with_log_date = df.withColumns(not_null_checks).withColumn(
            "log_date", to_date("logged_at")
        )
        self._table.append(with_log_date, batch_id)

    def append(self, predictions: DataFrame, batch_id: str | None = None) -> None:
        """Append served predictions with new log IDs. Null recency defaults to 0 and null subscription to false."""
        if self.holds(batch_id):
            return
        filled = predictions.fillna(
            {"days_since_last_activity": 0, "has_subscription": False}
        )
        rows, _ = assign_row_numbers(filled, "log_id", start=self.last_log_id() + 1)
        self.land(rows, batch_id)

    def read(self) -> DataFrame:
        """Read the full log, including `log_date`; filtering on that column enables partition pruning."""
        return self._table.read()

    def history(
        self, user_id: int | None = None, model_version: str | None = None
    ) -> DataFrame:
        """Return rows filtered by user, model version or both, newest first. Data skipping avoids most of the log."""
        rows = self.read().drop("log_date")
        for name, value in (("user_id", user_id), ("model_version", model_version)):
            rows = rows if value is None else rows.filter(col(name) == value)
        return rows.orderBy(desc("logged_at"), desc("log_id"))


def servings_of(lookups: DataFrame, pages: DataFrame) -> DataFrame:
    """Flatten responses into one `PredictionLog.append` row per student served. Requires source and model_version."""
    log_columns = (
        col("requested_at").alias("logged_at"),
        "user_id",
        *LOGGED_FIELDS,
        "model_version",
        "source",
    )
    lookup_rows = lookups.filter("risk_level IS NOT NULL").select(
        *log_columns, lit(LOOKUP_ENDPOINT).alias("endpoint")
    )
    page_rows = pages.select("requested_at", "model_version", "source", inline("page"))
    return lookup_rows.union(page_rows.select(*log_columns, lit(PAGE_ENDPOINT)))


def daily_band_volumes(log: DataFrame) -> DataFrame:
    """Aggregate per log date, model version and band: prediction count, distinct IDs and users, mean probability."""
    return log.groupBy("log_date", "model_version", "risk_level").agg(
        count("*").alias("n_predictions"),
        count_distinct("log_id").alias("n_log_ids"),
        count_distinct("user_id").alias("n_users"),
        avg("dropout_probability").alias("mean_probability"),
    )
