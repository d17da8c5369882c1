"""Streaming jobs over quiz attempts and word states."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, window

from lapsecast.features.practice import QUIZ_FRACTION
from lapsecast.functions.numbers import ratio
from lapsecast.session import materialize
from lapsecast.sources.loads import WordStatesTable
from lapsecast.storage.tables import UpsertTable
from lapsecast.streaming.jobs import AggregateJob, StreamJob


class QuizWindowsJob(AggregateJob):
    """Per-user quiz counts and mean score over deduplicated attempts, in 14-day sliding windows starting on Mondays."""

    sources = ("quiz_attempts",)
    schema = "user_id bigint, window_start timestamp_ntz, n_quizzes bigint, n_scored bigint, avg_score_fraction double"
    keys = ["user_id", "window_start"]

    def transform(self, attempts: DataFrame) -> DataFrame:
        # Windows are aligned to 1970-01-01, a Thursday, so a 4-day offset makes them start on Mondays.
        sliding_window = window("completed_at", "14 days", "7 days", startTime="4 days")
        return (
            attempts.filter(col("completed_at").isNotNull())
            .selectExpr(
                "attempt_id",
                "user_id",
                "completed_at",
                "score",
                f"{QUIZ_FRACTION} AS fraction",
            )
            .dropDuplicates(["attempt_id"])
            .groupBy("user_id", sliding_window)
            .agg(
                count("*").alias("n_quizzes"),
                count("score").alias("n_scored"),
                expr("coalesce(avg(fraction), 0) AS avg_score_fraction"),
            )
            .withColumn("window_start", col("window.start"))
        )


class WordMasteryJob(StreamJob):
    """Per-user vocabulary totals over the latest state of each word.

    A newer state replaces an older one, and streaming aggregations do not support retractions. States are therefore
    merged into a table, from which the totals are recomputed for the users affected by each batch.
    """

    sources = ("word_progress",)
    schema = """user_id bigint, n_words bigint, n_mastered bigint, n_learning bigint,
                mastery_rate double, accuracy double"""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.states = WordStatesTable(spark, f"{self.root}/states")
        self.totals = UpsertTable(
            spark, f"{self.root}/result", self.schema, ["user_id"], bucket_by="user_id"
        )

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        self.states.merge(batch_df, batch_id)
        affected_users = materialize(batch_df.select("user_id").distinct())
        totals = (
            self.states.read(only=affected_users)
            .groupBy("user_id")
            .agg(
                count("*").alias("n_words"),
                expr("count_if(status = 'mastered') AS n_mastered"),
                expr("count_if(status = 'learning') AS n_learning"),
                ratio(
                    expr("coalesce(sum(correct_attempts), 0)"), F.sum("attempts")
                ).alias("accuracy"),
            )
        )
        self.totals.upsert(
            totals.withColumn("mastery_rate", ratio("n_mastered", "n_words")), batch_id
        )

    def result(self) -> DataFrame:
        return self.totals.read()
