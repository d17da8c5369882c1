"""Activity summaries: one compact row per user and dataset, used to derive the features at a cutoff.

Summaries are updated incrementally without rereading a user's history, so a streaming job can keep features current.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, sort_array

from lapsecast.features.matrix import assemble_features, build_spine_at_cutoff
from lapsecast.features.practice import PRACTICE_GROUPS
from lapsecast.operators.point_in_time import (
    AggregationSpec,
    merge_summary_deltas,
    compute_summary_deltas,
    totals_of_summaries,
)
from lapsecast.operators.reshape import union_all
from lapsecast.session import parallel_map
from lapsecast.sources.datasets import ContentTotals

MEASURES = {
    "streaks": AggregationSpec(
        key="user_id",
        time="activity_date",
        distinct={"days": "unix_date(activity_date)"},
    ),
    **{group.dataset: group.measures for group in PRACTICE_GROUPS.values()},
}


def split_by_dataset(df: DataFrame) -> dict[str, DataFrame]:
    """Split `df` into one DataFrame per dataset, using its `dataset` column."""
    return {name: df.filter(f"dataset = '{name}'") for name in MEASURES}


def update_summaries(
    summaries: DataFrame,
    new_rows: Mapping[str, DataFrame],
    history: Mapping[str, DataFrame],
    cutoff: datetime,
) -> DataFrame:
    """Merge `new_rows` into `summaries`. `history` holds the existing rows that late-arriving rows may precede."""
    summaries_by_dataset = split_by_dataset(summaries)

    def update_dataset(name: str) -> DataFrame:
        deltas = compute_summary_deltas(
            new_rows[name], history[name], MEASURES[name], cutoff
        )
        return merge_summary_deltas(
            summaries_by_dataset[name], deltas, MEASURES[name]
        ).withColumn("dataset", lit(name))

    return union_all(parallel_map(summaries.sparkSession, update_dataset, MEASURES))


def build_matrix_from_summaries(
    students: DataFrame, summaries: DataFrame, content: ContentTotals, cutoff: datetime
) -> DataFrame:
    """Build the unlabelled feature matrix for `students`. `cutoff` must be the one the summaries were computed for."""
    summaries_by_dataset = split_by_dataset(summaries)
    active_days = summaries_by_dataset["streaks"].select(
        "user_id", sort_array("days").alias("days")
    )
    spine = build_spine_at_cutoff(students.join(active_days, "user_id", "left"), cutoff)
    return assemble_features(
        spine, ["user_id"], totals_of_summaries, summaries_by_dataset, content
    )
