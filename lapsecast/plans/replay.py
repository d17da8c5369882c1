"""Backtest the daily scoring job, using the model version that was in production on each day.

The prediction log only covers students whose predictions were requested. A replay scores all students, so it
evaluates the models on their full target population.
"""

from collections import defaultdict
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, to_date

from lapsecast.dates import LABEL_WINDOW_DAYS
from lapsecast.features.activity import build_study_calendars
from lapsecast.features.matrix import (
    AggregatedHistory,
    build_feature_matrices,
    checkpoint_history,
)
from lapsecast.functions.times import epoch_day
from lapsecast.models.registry import load_version, get_production_versions_at
from lapsecast.monitoring.accuracy import DECISION_THRESHOLD
from lapsecast.operators.calendars import days_until_active
from lapsecast.operators.classification import CONFUSION_COLUMNS, classification_metrics
from lapsecast.scoring.bands import band_count_exprs, with_risk_scores
from lapsecast.session import parallel_map
from lapsecast.sources.datasets import RawData
from lapsecast.storage.tables import AppendOnlyTable

# Time of day that the daily job uses as its feature cutoff.
RUN_TIME = time(10)

_SCORE_SCHEMA = "run_date date, version bigint, user_id bigint, dropout_probability double, risk_level string"


class ReplayResult:
    """Table of replayed student scores and their model versions, partitioned by run date."""

    # Each pass produces one row per student per day and is committed atomically.
    DAYS_PER_PASS = 16
    # Number of passes that share one scan of the activity data. Limits the cutoffs each row is bucketed against.
    PASSES_PER_READ = 8

    def __init__(self, spark: SparkSession, root: str):
        self._table = AppendOnlyTable(spark, root, _SCORE_SCHEMA, "run_date")

    def finished(self) -> set[date]:
        """Return the run dates that have already been committed."""
        return {
            date.fromisoformat(day)
            for batch in self._table.batches.all()
            for day in batch.manifest["days"]
        }

    def run(
        self,
        raw: RawData,
        versions: DataFrame,
        first_day: date,
        last_day: date,
        now: datetime,
    ) -> list[date]:
        """Backfill the missing days that had a production model and return their dates. Completed days are skipped.

        Scoring is point-in-time: each day uses only the versions registered and activity timestamped by its cutoff.
        """
        if datetime.combine(last_day, RUN_TIME) > now:
            raise ValueError(f"The run of {last_day} has not happened by {now}")
        missing_days = {
            first_day + timedelta(offset)
            for offset in range((last_day - first_day).days + 1)
        } - self.finished()
        cutoffs_by_version = defaultdict(list)
        for cutoff, version in get_production_versions_at(
            versions, [datetime.combine(day, RUN_TIME) for day in missing_days]
        ).items():
            cutoffs_by_version[version].append(cutoff)

        def score_and_append(
            history: AggregatedHistory | None, job: tuple[int, Sequence[datetime]]
        ) -> list[date]:
            version, cutoffs = job
            version_row = (
                versions.filter(col("version") == version)
                .first()
                .asDict(recursive=True)
            )
            matrices = build_feature_matrices(raw, cutoffs, history=history)
            scored_df = with_risk_scores(
                matrices, load_version(self._table.spark, version_row).model
            )
            output_df = scored_df.withColumns(
                {"run_date": to_date("cutoff"), "version": lit(version)}
            )
            run_dates = [cutoff.date() for cutoff in cutoffs]
            self._table.append(output_df, notes={"days": run_dates})
            return run_dates

        passes = [
            (version, chunk)
            for version, version_cutoffs in cutoffs_by_version.items()
            for chunk in batched(version_cutoffs, self.DAYS_PER_PASS)
        ]
        dates_by_pass = []
        for pass_group in batched(passes, self.PASSES_PER_READ):
            cutoffs = [cutoff for _, chunk in pass_group for cutoff in chunk]
            history = checkpoint_history(raw, cutoffs) if len(pass_group) > 1 else None
            dates_by_pass += parallel_map(
                self._table.spark, partial(score_and_append, history), pass_group
            )
        return sorted(day for run_dates in dates_by_pass for day in run_dates)

    def scores(self) -> DataFrame:
        """Return all stored scores."""
        return self._table.read()

    def report(
        self,
        streaks: DataFrame,
        first_day: date,
        last_day: date,
        now: datetime,
        window_days: int = LABEL_WINDOW_DAYS,
        threshold: float = DECISION_THRESHOLD,
    ) -> DataFrame:
        """Return the model version, risk band counts, mean probability and classification metrics per run date.

        A student is labeled a dropout if they were inactive for the `window_days` days after the run date. The
        confusion matrix counts, F1 and ROC AUC are null until that label window has closed.
        """
        scores = self.scores().filter(col("run_date").between(first_day, last_day))
        summary_df = scores.groupBy("run_date", "version").agg(
            count("*").alias("n_students"),
            *band_count_exprs(),
            avg("dropout_probability").alias("mean_probability"),
        )
        since, until = (
            datetime.combine(day, time())
            for day in (first_day, last_day + timedelta(window_days))
        )
        labeled_df = (
            scores.filter(col("run_date") < now.date() - timedelta(window_days))
            .join(build_study_calendars(streaks, since, until), "user_id", "left")
            .withColumn("next_day", epoch_day(col("run_date")) + 1)
            .withColumn(
                "silent",
                days_until_active("next_day", window_days).isNull().cast("int"),
            )
        )
        metrics_df = classification_metrics(
            labeled_df, ["run_date"], "dropout_probability", "silent", threshold
        )
        return summary_df.join(
            metrics_df.select("run_date", *CONFUSION_COLUMNS, "f1", "roc_auc"),
            "run_date",
            "left",
        )
