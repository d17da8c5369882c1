"""Assembling the feature matrix: at one cut-off, at several, or at each student's own.

Every dataset is reduced to one row per student and cut-off before it is joined, so no join sees a skewed key.
Feature groups that a caller doesn't select are pruned from the plan. From a raw snapshot, whose datasets are bucketed
alike, the matrix of the ordinary students takes no shuffle at all, and planning it runs no job.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from lapsecast.features.account import with_account_features
from lapsecast.features.activity import (
    build_study_calendars,
    with_activity_features,
    with_dropout_label,
    with_study_runs,
)
from lapsecast.features.catalogue import FEATURE_TYPES, FEATURES, LABEL
from lapsecast.features.practice import PRACTICE_GROUPS, PracticeGroup
from lapsecast.functions.times import instant, timestamp_array
from lapsecast.operators.point_in_time import (
    AggregationSpec,
    PeriodTotals,
    first_cutoff,
    compute_period_totals,
    totals_before,
    totals_before_each,
    totals_before_probes,
)
from lapsecast.operators.reshape import union_all
from lapsecast.operators.skew import KeySkewStats, lookup_join
from lapsecast.session import checkpoint_frame, materialize, run_concurrently
from lapsecast.sources.datasets import ContentTotals, RawData, select_cohort


def build_spine_at_cutoff(students: DataFrame, cutoff: datetime) -> DataFrame:
    """The students who had an account by `cutoff`, with it as a column."""
    return select_cohort(students, cutoff).withColumn("cutoff", instant(cutoff))


def build_spine_at_cutoffs(
    students: DataFrame, cutoffs: Sequence[datetime]
) -> DataFrame:
    """One row per `cutoff` and student who had an account by then."""
    each = select_cohort(students, max(cutoffs)).withColumn(
        "cutoff", explode(timestamp_array(sorted(set(cutoffs))))
    )
    return each.filter("account_created < cutoff")


def compute_practice_features(
    group: PracticeGroup, totals: DataFrame, content: ContentTotals | None = None
) -> DataFrame:
    """A group's features from the `totals` of its measures, for the students who have any."""
    keys = [column for column in ("user_id", "cutoff") if column in totals.columns]
    counts = content._asdict() if content else {}
    return totals.selectExpr(
        *keys,
        *[f"{sql.format(**counts)} AS {name}" for name, sql in group.features.items()],
    )


def join_practice_features(
    spine: DataFrame, groups: Sequence[DataFrame], columns: Sequence[str]
) -> DataFrame:
    """The given columns of `spine` and its `practice_features`; a feature that is missing or undefined is 0."""
    for features in groups:
        spine = spine.join(
            features,
            [name for name in features.columns if name not in FEATURE_TYPES],
            "left",
        )
    filled = {
        name: f"{data_type}(coalesce({name}, 0)) AS {name}"
        for name, data_type in FEATURE_TYPES.items()
    }
    return spine.selectExpr(*[filled.get(name, name) for name in columns])


def assemble_features(
    spine: DataFrame,
    keys: Sequence[str],
    totals_of: Callable[[DataFrame, AggregationSpec], DataFrame],
    datasets: Mapping[str, DataFrame],
    content: ContentTotals,
    window_days: int | None = None,
) -> DataFrame:
    """`keys` and all features for `spine`, roster rows with a `cutoff` and a calendar `days`.

    `totals_of` evaluates a group's measures on its entry in `datasets`. With `window_days` the label is added.
    """

    def from_spine() -> DataFrame:
        described = with_activity_features(with_account_features(spine))
        return (
            described
            if window_days is None
            else with_dropout_label(described, window_days)
        )

    def from_practice(group: PracticeGroup) -> DataFrame:
        return compute_practice_features(
            group, totals_of(datasets[group.dataset], group.measures), content
        )

    # Planning a group may search its dataset for hot keys, so the groups are planned at the same time.
    planners = [partial(from_practice, group) for group in PRACTICE_GROUPS.values()]
    described, *groups = run_concurrently(spine.sparkSession, from_spine, *planners)
    return join_practice_features(
        described, groups, [*keys, *FEATURES, *([] if window_days is None else [LABEL])]
    )


def _join_calendars(
    raw: RawData, latest: datetime, window_days: int | None
) -> DataFrame:
    calendars = build_study_calendars(
        raw.streaks, until=latest + timedelta(window_days or 0)
    )
    return raw.students.join(calendars, "user_id", "left")


def feature_matrix(
    raw: RawData,
    cutoff: datetime,
    window_days: int | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """user_id and the 32 features from activity strictly before `cutoff`.

    With `window_days` the label is added too. `keep` names roster columns to carry along.
    """

    def of_part(part: RawData) -> DataFrame:
        spine = build_spine_at_cutoff(
            _join_calendars(part, cutoff, window_days), cutoff
        )
        totals_of = partial(totals_before, cutoff=cutoff, load=part.load)
        return assemble_features(
            spine,
            ["user_id", *keep],
            totals_of,
            part.activity,
            part.content,
            window_days,
        )

    return raw.per_part(of_part)


class AggregatedHistory(NamedTuple):
    """The raw data reduced for some cut-offs: the roster with its calendars, and each practice dataset's totals."""

    profiles: DataFrame
    totals: Mapping[str, PeriodTotals]


def checkpoint_history(raw: RawData, cutoffs: Sequence[datetime]) -> AggregatedHistory:
    """Reduce each dataset once, for several unlabelled `feature_matrices` that each take some of the `cutoffs`.

    The tables are checkpointed to keep their partitions. Packed into Parquet they would be read by a few tasks, each
    with too many rows to repeat for every cut-off.
    """

    def profiles_of(part: RawData) -> DataFrame:
        return with_study_runs(_join_calendars(part, max(cutoffs), None)).drop(
            "name", "email", "stripe_price_id"
        )

    def totals_of(group: PracticeGroup) -> tuple[str, PeriodTotals]:
        dataset, measures = group.dataset, group.measures
        totals = raw.per_part(
            lambda part: compute_period_totals(
                part.activity[dataset], measures, cutoffs, part.load
            )
        )
        # The planner does not see that these rows will be repeated, and would broadcast far more than its limit.
        return dataset, PeriodTotals(
            checkpoint_frame(totals).hint("merge"), frozenset(cutoffs)
        )

    jobs = [partial(totals_of, group) for group in PRACTICE_GROUPS.values()]
    profiles, *totals = run_concurrently(
        raw.students.sparkSession,
        lambda: checkpoint_frame(raw.per_part(profiles_of)),
        *jobs,
    )
    return AggregatedHistory(profiles, dict(totals))


def build_feature_matrices(
    raw: RawData,
    cutoffs: Sequence[datetime],
    window_days: int | None = None,
    history: AggregatedHistory | None = None,
) -> DataFrame:
    """The matrices of several cut-offs, told apart by `cutoff`, from one pass over each dataset or its `history`."""
    if history and window_days is not None:
        raise ValueError(
            "A stored history ends at its last cut-off, so it cannot give labels"
        )

    def matrices(
        profiles: DataFrame,
        datasets: Mapping[str, DataFrame | PeriodTotals],
        load: KeySkewStats,
    ) -> DataFrame:
        spine = build_spine_at_cutoffs(with_study_runs(profiles), cutoffs)
        totals_of = partial(totals_before_each, cutoffs=cutoffs, load=load)
        return assemble_features(
            spine, ["cutoff", "user_id"], totals_of, datasets, raw.content, window_days
        )

    def of_part(part: RawData) -> DataFrame:
        return matrices(
            _join_calendars(part, max(cutoffs), window_days), part.activity, part.load
        )

    return (
        matrices(history.profiles, history.totals, raw.load)
        if history
        else raw.per_part(of_part)
    )


class SharedTotals:
    """Each practice dataset's `totals` at some `probes`, taken on the way by a job that reads the datasets anyway."""

    def __init__(self, probes: DataFrame):
        self.probes = probes
        self._earliest = first_cutoff(probes)
        self.totals: dict[str, DataFrame] = {}

    def take_with(
        self, raw: RawData, group: PracticeGroup, own: DataFrame, earliest: datetime
    ) -> DataFrame:
        """Store a group's totals at the shared probes and at the job's `own`, from one pass, and return the latter."""
        both = union_all(
            [
                own.withColumn("shared", lit(False)),
                self.probes.withColumn("shared", lit(True)),
            ]
        )
        rows = raw.activity[group.dataset]
        start = min(earliest, self._earliest)
        stored = materialize(
            totals_before_probes(rows, group.measures, both, start, keep=["shared"])
        )
        self.totals[group.dataset] = stored.filter("shared")
        return stored.filter("NOT shared")


def features_as_of(
    raw: RawData,
    probes: DataFrame,
    keep: Sequence[str] = (),
    totals: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """The features for distinct (user_id, cutoff) pairs; pairs whose user wasn't a student by then get no row.

    `keep` names columns of the pairs or of the roster to carry along. For few students, pass `raw.for_users`.
    Given each practice dataset's `totals` at the pairs, those datasets are not read.
    """
    profiles = raw.students.join(build_study_calendars(raw.streaks), "user_id", "left")
    spine = lookup_join(probes, profiles, ["user_id"], "inner").filter(
        "account_created < cutoff"
    )
    keys = ["cutoff", "user_id", *keep]
    if totals:
        return assemble_features(
            spine, keys, lambda taken, _: taken, totals, raw.content
        )
    totals_of = partial(
        totals_before_probes, probes=probes, earliest=first_cutoff(probes)
    )
    return assemble_features(spine, keys, totals_of, raw.activity, raw.content)


def build_labels(
    students: DataFrame,
    streaks: DataFrame,
    cutoffs: Sequence[datetime],
    window_days: int,
) -> DataFrame:
    """(cutoff, user_id, label) alone, reading only the study days inside the label windows."""
    calendars = build_study_calendars(
        streaks, since=min(cutoffs), until=max(cutoffs) + timedelta(window_days)
    )
    spine = build_spine_at_cutoffs(students.join(calendars, "user_id", "left"), cutoffs)
    return with_dropout_label(spine, window_days).select("cutoff", "user_id", LABEL)
