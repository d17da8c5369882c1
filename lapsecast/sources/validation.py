"""Data quality checks on the activity tables, covering issues that would distort features."""

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    sha2,
    unhex,
    when,
)

from lapsecast.functions.times import instant
from lapsecast.operators.reshape import union_all
from lapsecast.operators.skew import lookup_join
from lapsecast.operators.small import broadcast_if_small, create_local_df
from lapsecast.session import parallel_map, materialize
from lapsecast.sources.datasets import ACTIVITY_SOURCES, select_cohort
from lapsecast.sources.warehouse import Warehouse
from lapsecast.storage.snapshots import SnapshotStore
from lapsecast.storage.tables import write_with_metrics


class TableChecks(NamedTuple):
    """A table's SQL predicates for invalid rows, its foreign key to course content, and its long text column."""

    null_time: str
    content_column: str | None = None
    out_of_range: str | None = None
    long_text: str | None = None


TABLE_CHECKS = {
    "study_streaks": TableChecks("activity_date IS NULL"),
    "quiz_attempts": TableChecks(
        "completed_at IS NULL",
        "section_id",
        "total_questions < 1 OR score < 0 OR score > total_questions",
    ),
    "word_progress": TableChecks(
        "last_seen IS NULL",
        "vocabulary_id",
        "attempts < 0 OR correct_attempts < 0 OR correct_attempts > attempts",
    ),
    "writing_submissions": TableChecks(
        "submitted_at IS NULL",
        "prompt_id",
        "score NOT BETWEEN 1 AND 10",
        long_text="original_text",
    ),
    "audio_progress": TableChecks("listened AND listened_at IS NULL", "audio_id"),
}


def _build_rule_conditions(checks: TableChecks) -> dict[str, str]:
    conditions = {
        "null_time": checks.null_time,
        "unknown_user": "known_user IS NULL",
        "repeated_row": "copies > 1",
        "unknown_content": checks.content_column
        and f"{checks.content_column} IS NOT NULL AND known_content IS NULL",
        "out_of_range": checks.out_of_range,
    }
    return {rule: condition for rule, condition in conditions.items() if condition}


def _judged(
    df: DataFrame, checks: TableChecks, users: DataFrame, content: DataFrame
) -> DataFrame:
    joined_df = df
    if checks.content_column:
        content_keys_df = content.selectExpr(
            f"content_id AS {checks.content_column}", "true AS known_content"
        )
        joined_df = lookup_join(joined_df, content_keys_df, [checks.content_column])
    joined_df = lookup_join(
        joined_df, users.selectExpr("user_id", "true AS known_user"), ["user_id"]
    )
    rules_sql = ", ".join(
        f"IF({condition}, '{rule}', NULL)"
        for rule, condition in _build_rule_conditions(checks).items()
    )
    return (
        joined_df.groupBy(*joined_df.columns)
        .agg(count("*").alias("copies"))
        .filter(
            " OR ".join(
                f"({condition})"
                for condition in _build_rule_conditions(checks).values()
            )
        )
        .selectExpr(
            *df.columns, "copies", f"array_compact(array({rules_sql})) AS rules"
        )
    )


def find_invalid_rows(
    df: DataFrame, checks: TableChecks, users: DataFrame, content: DataFrame
) -> DataFrame:
    """Return each distinct invalid row with its occurrence count (`copies`) and the `rules` it violates.

    The long text column is replaced by its hash during the joins and aggregation, then joined back for invalid rows
    only. The text of valid rows is not shuffled unless the invalid rows' hashes are too large to broadcast.
    """
    text_column = checks.long_text
    if not text_column:
        return _judged(df, checks, users, content)
    hashed_df = df.withColumn("digest", unhex(sha2(text_column, 256)))
    invalid_df = materialize(
        _judged(hashed_df.drop(text_column), checks, users, content)
    )
    invalid_digests_df = broadcast_if_small(invalid_df.select("digest").distinct())
    texts_df = (
        hashed_df.select("digest", text_column)
        .join(invalid_digests_df, "digest", "left_semi")
        .distinct()
    )
    return lookup_join(invalid_df, texts_df, ["digest"]).select(
        *df.columns, "copies", "rules"
    )


def validate_sources(
    warehouse: Warehouse, quarantine: SnapshotStore, name: str
) -> DataFrame:
    """Quarantine each table's invalid rows in snapshot `name` and return the violation counts per table and rule."""
    users, content, *_ = warehouse.open_all(
        ["dim_users", "course_content", *TABLE_CHECKS]
    )

    def validate_table(table: str) -> list[dict]:
        df = warehouse[table]
        metrics = {
            rule: F.sum(
                when(
                    array_contains("rules", rule),
                    col("copies") - int(rule == "repeated_row"),
                )
            )
            for rule in _build_rule_conditions(TABLE_CHECKS[table])
        }
        counts = write_with_metrics(
            find_invalid_rows(df, TABLE_CHECKS[table], users, content),
            f"{draft.path}/{table}",
            metrics,
        )
        summary = {"table_name": table, "n_rows": df.count()}
        return [
            summary | {"rule": rule, "n_failed": counts[rule] or 0} for rule in metrics
        ]

    with quarantine.publishing(name) as draft:
        report = [
            row
            for rows in parallel_map(warehouse.spark, validate_table, TABLE_CHECKS)
            for row in rows
        ]
        draft.manifest["report"] = report
    return create_local_df(
        warehouse.spark,
        report,
        "table_name string, rule string, n_rows bigint, n_failed bigint",
    )


def count_visibility_at_cutoff(
    students: DataFrame, activity: Mapping[str, DataFrame], cutoff: datetime
) -> DataFrame:
    """Count rows per student and dataset that are visible to a model at `cutoff`, held back, or missing a timestamp.

    Late-arriving rows (event time before the cutoff, loaded after it) are also counted: they are available to
    training but were not available to live scoring.
    """
    events_df = union_all(
        df.selectExpr(
            "user_id",
            f"'{name}' AS dataset",
            f"CAST({ACTIVITY_SOURCES[name].time} AS timestamp_ntz) AS at",
            "loaded_at",
        )
        for name, df in activity.items()
    )
    is_visible = col("at") < instant(cutoff)
    counts_df = events_df.groupBy("user_id", "dataset").agg(
        count_if(is_visible).alias("n_visible"),
        count_if(~is_visible).alias("n_held_back"),
        count_if(col("at").isNull()).alias("n_undated"),
        count_if(is_visible & (col("loaded_at") > instant(cutoff))).alias(
            "n_loaded_late"
        ),
        F.max(when(is_visible, col("at"))).alias("last_visible_at"),
    )
    return counts_df.join(select_cohort(students, cutoff), "user_id", "left_semi")
