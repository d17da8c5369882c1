"""Streaming jobs over API requests and served predictions."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, to_date, when

from lapsecast.dates import LABEL_WINDOW_DAYS
from lapsecast.monitoring.outcomes import is_matured, with_days_until_return
from lapsecast.operators.ordering import latest_per_key
from lapsecast.operators.reshape import union_all
from lapsecast.serving.log import LOGGED_FIELDS, PredictionLog
from lapsecast.serving.published import RunSource
from lapsecast.serving.requests import LOOKUP_ENDPOINT, answer_lookups
from lapsecast.storage.tables import AppendOnlyTable, Journal, UpsertTable
from lapsecast.streaming.jobs import StreamJob


class LogIngestionJob(StreamJob):
    """Ingests served predictions, unchanged and exactly once, into a date-partitioned prediction log."""

    sources = ("prediction_log",)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.log = PredictionLog(spark, f"{self.root}/log")

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        self.log.land(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.log.read()


class LookupServingJob(StreamJob):
    """Serves single-student lookups from the published runs and logs each served prediction exactly once.

    `runs` is called for every batch to pick up newly published runs. Only the records that the batch could request
    are read. Served predictions are also appended to `audit_log`, if provided, for later evaluation.
    """

    sources = ("api_requests",)
    columns = (
        "request_id",
        "logged_at",
        "user_id",
        "run_stamp",
        "dropout_probability",
        "risk_level",
    )
    schema = """request_id bigint, logged_at timestamp_ntz, user_id bigint, run_stamp string, model_version string,
                dropout_probability double, risk_level string, days_since_last_activity bigint,
                has_subscription boolean"""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        runs: RunSource,
        audit_log: PredictionLog | None = None,
    ):
        super().__init__(spark, root)
        self.runs = runs
        self.audit_log = audit_log
        self.served = AppendOnlyTable(spark, f"{self.root}/served", self.schema)

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        published_runs = self.runs(batch_df)
        records = published_runs.records_for(batch_df, LOGGED_FIELDS)
        found_df = answer_lookups(batch_df, records, published_runs.timeline).filter(
            "outcome = 'found'"
        )
        provenance_cols = {
            "logged_at": F.col("requested_at"),
            "model_version": published_runs.model_version(),
        }
        committed_batch = self.served.append(
            found_df.withColumns(provenance_cols), batch_id
        )
        if self.audit_log:
            audit_cols = {"source": lit("cache"), "endpoint": lit(LOOKUP_ENDPOINT)}
            self.audit_log.append(
                self.served.read([committed_batch]).withColumns(audit_cols), batch_id
            )

    def result(self) -> DataFrame:
        return self.served.read().select(*self.columns)


class OutcomeMatchingJob(StreamJob):
    """Joins served predictions to study days, regardless of which stream arrives first.

    Each batch joins its new predictions to all study days so far, and the stored predictions to its new study days.
    The table keeps the earliest match per prediction, so a late-arriving study day corrects a previous outcome.
    """

    sources = ("prediction_log", "study_streaks")
    arrivals_schema = "log_id bigint, user_id bigint, logged_at timestamp_ntz, activity_date date, kind string"
    schema = "log_id bigint, user_id bigint, logged_at timestamp_ntz, first_active_date date, outcome string"
    earliest_match = "-unix_date(first_active_date)"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        now: datetime,
        window_days: int = LABEL_WINDOW_DAYS,
    ):
        super().__init__(spark, root)
        self.now = now
        self.window_days = window_days
        self._dates = {
            "prediction": to_date("logged_at"),
            "day": F.col("activity_date"),
        }
        self.arrivals = Journal(
            spark, f"{self.root}/arrivals", self.arrivals_schema, "kind", self._dates
        )
        self.outcomes = UpsertTable(
            spark, f"{self.root}/result", self.schema, ["log_id"], [self.earliest_match]
        )

    def transform(self, prediction_log: DataFrame, streaks: DataFrame) -> DataFrame:
        predictions = prediction_log.selectExpr(
            "log_id", "user_id", "logged_at", "'prediction' AS kind"
        )
        days = streaks.filter("activity_date IS NOT NULL").selectExpr(
            "user_id", "activity_date", "'day' AS kind"
        )
        return union_all([predictions, days])

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        snapshot = self.arrivals.append(
            batch_df, batch_id, {kind: F.min(col) for kind, col in self._dates.items()}
        )
        min_dates = {
            kind: date.fromisoformat(snapshot.manifest[kind] or str(date.max))
            for kind in self._dates
        }
        new_df = self.arrivals.read([snapshot])
        new_prediction_matches = self._matched(
            new_df, self._since("day", min_dates["prediction"])
        )
        new_day_matches = self._matched(
            self._since("prediction", min_dates["day"] - timedelta(self.window_days)),
            new_df,
        )
        updates = union_all(
            [new_prediction_matches, new_day_matches.filter("outcome = 'active'")]
        )
        self.outcomes.upsert(
            latest_per_key(updates, ["log_id"], [expr(self.earliest_match)]), batch_id
        )

    def result(self) -> DataFrame:
        """Return each prediction's outcome, or 'pending' until its label window has elapsed.

        The pending status is derived at read time, so stored rows need no rewrite as time passes.
        """
        outcome = when(
            is_matured(self.now, self.window_days), F.col("outcome")
        ).otherwise("pending")
        return self.outcomes.read().select(
            "log_id", "user_id", "first_active_date", outcome.alias("outcome")
        )

    def _since(self, kind: str, start_date: date) -> DataFrame:
        """Read rows of `kind` from `start_date` on. Older rows cannot match, so earlier batches are pruned."""
        return self.arrivals.read(self.arrivals.reaching(kind, start_date)).filter(
            self._dates[kind] >= start_date
        )

    def _matched(self, predictions: DataFrame, days: DataFrame) -> DataFrame:
        served = predictions.filter("kind = 'prediction'").select(
            "log_id", "user_id", "logged_at"
        )
        return with_days_until_return(
            served, days.filter("kind = 'day'"), self.window_days
        ).selectExpr(
            *served.columns,
            "date_add(to_date(logged_at), wait) AS first_active_date",
            "IF(wait IS NULL, 'dropout', 'active') AS outcome",
        )
