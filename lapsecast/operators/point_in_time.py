"""Point-in-time aggregates per key, over the events strictly before a cutoff.

An `AggregationSpec` can be evaluated in three ways: as a grouped aggregate for cutoffs shared by all keys, as running
totals for per-key cutoffs, and incrementally as stored summaries. None of them needs a self-join or a join of events
to cutoffs, and sorting a hot key's rows is distributed across many tasks.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    greatest,
    lead,
    lit,
    nullifzero,
    posexplode_outer,
    size,
)

from lapsecast.functions.times import instant, timestamp_array, epoch_minute
from lapsecast.operators.ordering import running_sums, with_range_blocks
from lapsecast.operators.reshape import union_all
from lapsecast.operators.skew import (
    HotKeys,
    KeySkewStats,
    find_hot_keys,
    split_by_hot_keys,
)
from lapsecast.session import checkpoint_frame, materialize

# Slopes below this magnitude are floating-point noise on a constant series.
SLOPE_EPSILON = 1e-12

# Each row's contribution to a series. A row represents `copies` identical rows ending at the 1-based position `upto`.
_SERIES_AMOUNTS = {
    "series_count": "IF(value IS NULL, 0, copies)",
    "series_sum": "value * copies",
    "series_moment": "value * copies * (upto - (copies + 1) / 2)",
}
_POSITION_COUNTERS = {"upto": _SERIES_AMOUNTS["series_count"]}
_SERIES_ORDER = ("at", "tie_break")


@dataclass(frozen=True)
class SeriesSpec:
    """A SQL expression whose non-null values are ordered by time, then by the `tie_break` column."""

    value: str
    tie_break: str


@dataclass(frozen=True)
class AggregationSpec:
    """The aggregates to compute per `key` over the rows whose `time` is before the cutoff.

    Each mapping is keyed by output column name. `sums` maps it to a SQL expression to sum, `recent` to a lookback
    window in days over which rows are counted, and `distinct` to a column whose distinct non-null values are
    counted; these columns hold catalog codes, so their cardinality is bounded. A `series` produces `series_count`,
    `series_mean` and `series_slope`, the least-squares slope against the positions 0, 1, 2, ...
    Undefined outputs are null.
    """

    key: str
    time: str
    sums: Mapping[str, str] = field(default_factory=dict)
    recent: Mapping[str, int] = field(default_factory=dict)
    distinct: Mapping[str, str] = field(default_factory=dict)
    series: SeriesSpec | None = None


def _select_measure_inputs(
    events: DataFrame, measures: AggregationSpec, *extra: str
) -> DataFrame:
    inputs = {"at": measures.time, **measures.sums, **measures.distinct, "copies": "1L"}
    if measures.series:
        inputs |= {
            "value": f"double({measures.series.value})",
            "tie_break": measures.series.tie_break,
        }
    return events.selectExpr(
        measures.key, *extra, *[f"{expr} AS `{name}`" for name, expr in inputs.items()]
    )


def _event_minute() -> Column:
    return epoch_minute(col("at"))


def _aggregate_into_range_blocks(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    group_cols = [column for column in df.columns if column != "copies"]
    return with_range_blocks(
        df.groupBy(*group_cols).agg(F.sum("copies").alias("copies")), order_by, "block"
    )


def _in_blocks(
    df: DataFrame, hot_keys: HotKeys, order_by: Sequence[Column | str]
) -> tuple[DataFrame, Column]:
    """Return the hot-key rows and an expression that splits them along `order_by` into blocks one task can sort.

    One block per minute is usually enough. If a single minute also has too many rows, exact duplicates, which no
    sort key can separate, are collapsed into one row with a count, and the result is range-partitioned.
    """
    if not hot_keys.crowded:
        return df, _event_minute()
    return _aggregate_into_range_blocks(df, [*hot_keys.keys, *order_by]), col("block")


def with_series_blocks(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Add a `block` column to the rows of all keys; each non-hot key gets a single block."""
    if not hot_keys.crowded:
        return hot_keys.with_column(df, "block", _event_minute())
    non_hot_df, hot_df = hot_keys.split(df)
    return non_hot_df.withColumn("block", lit(0)).unionByName(
        _in_blocks(hot_df, hot_keys, _SERIES_ORDER)[0]
    )


def _split_skewed_series(
    df: DataFrame, key: str, load: KeySkewStats
) -> DataFrame | None:
    """Add a `block` column, or return None if no key needs splitting. Detects hot keys only if `load` is unknown."""
    if load == KeySkewStats.UNKNOWN:
        hot_keys = find_hot_keys(df, [key], _event_minute())
        return with_series_blocks(df, hot_keys) if hot_keys else None
    if load == KeySkewStats.CROWDED:
        return _aggregate_into_range_blocks(df, [key, *_SERIES_ORDER])
    return df.withColumn("block", _event_minute()) if load == KeySkewStats.HOT else None


def _amount_exprs(measures: AggregationSpec) -> dict[str, str]:
    """Return SQL expressions for each row's additive contribution to the totals at every later cutoff."""
    return {name: f"{name} * copies" for name in measures.sums} | (
        _SERIES_AMOUNTS if measures.series else {}
    )


def _with_running_counters(
    df: DataFrame, key: str, counters: Mapping[str, str]
) -> DataFrame:
    """Add the running sums of `counters`, in series order, to every row."""
    amounts = {name: F.expr(expr) for name, expr in counters.items()}
    subsets = [(df, None)]
    if hot_keys := find_hot_keys(df, [key], _event_minute()):
        non_hot_df, hot_df = hot_keys.split(df)
        subsets = [(non_hot_df, None), _in_blocks(hot_df, hot_keys, _SERIES_ORDER)]
    return union_all(
        running_sums(subset_df, [key], _SERIES_ORDER, amounts, block)
        for subset_df, block in subsets
    )


def _with_series_statistics(totals: DataFrame, measures: AggregationSpec) -> DataFrame:
    if not measures.series:
        return totals
    position_sum_of_squares = "series_count * (pow(series_count, 2) - 1) / 12"
    slope = f"try_divide(series_moment - series_sum * (series_count - 1) / 2, {position_sum_of_squares})"
    statistics = [
        "try_divide(series_sum, series_count) AS series_mean",
        f"IF(abs({slope}) < {SLOPE_EPSILON}, 0, {slope}) AS series_slope",
    ]
    return totals.selectExpr("* EXCEPT (series_sum, series_moment)", *statistics)


def _period_start(measures: AggregationSpec, cutoffs: Sequence[datetime]) -> Column:
    """Return the start of each row's period.

    Periods are bounded by the cutoffs and their lookback windows, so all rows in one count toward the same totals.
    """
    boundaries = {
        cutoff - timedelta(days)
        for cutoff in cutoffs
        for days in (0, *measures.recent.values())
    }
    starts = [
        f"TIMESTAMP_NTZ '{boundary}'" for boundary in sorted(boundaries, reverse=True)
    ]
    cases = " ".join(f"WHEN at >= {start} THEN {start}" for start in starts)
    return F.expr(f"CASE {cases} ELSE {starts[-1]} - INTERVAL 1 DAY END").alias("at")


def _with_amounts(
    df: DataFrame, measures: AggregationSpec, group_cols: Sequence[str]
) -> DataFrame:
    """Add the `_amount_exprs` columns. Positions count from each group's first value, so no cutoff affects them."""
    if measures.series:
        df = running_sums(
            df,
            group_cols,
            _SERIES_ORDER,
            {"upto": F.expr(_POSITION_COUNTERS["upto"])},
            None,
        )
    return df.withColumns(
        {name: F.expr(expr) for name, expr in _amount_exprs(measures).items()}
    )


def _aggregate_subtotals(
    amounts_df: DataFrame, measures: AggregationSpec, *group_cols: Column | str
) -> DataFrame:
    return amounts_df.groupBy(*group_cols).agg(
        F.sum("copies").alias("copies"),
        *map(F.expr, _sum_exprs(measures) + _collect_set_exprs(measures)),
    )


def _amounts_before_cutoffs(
    events: DataFrame,
    measures: AggregationSpec,
    cutoffs: Sequence[datetime],
    load: KeySkewStats,
) -> DataFrame:
    """Return rows whose amounts, `copies` and distinct values aggregate to each key's measures at the cutoffs.

    The slope does not need a global position for every row of a hot key. Each block is reduced to its count, sum
    and local moment, and the moment is then offset by the block's sum times the number of values in earlier blocks.
    """
    key = measures.key
    inputs_df = _select_measure_inputs(
        events.filter(col(measures.time) < instant(max(cutoffs))), measures
    )
    blocked_df = _split_skewed_series(inputs_df, key, load) if measures.series else None
    if blocked_df is None:
        return _with_amounts(inputs_df, measures, [key])

    block_amounts_df = _with_amounts(blocked_df, measures, [key, "block"])
    preceding_blocks = (
        Window.partitionBy(key)
        .orderBy("block")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    moment = col("series_moment") + coalesce(
        F.sum("series_count").over(preceding_blocks), lit(0)
    ) * col("series_sum")
    subtotals_df = _aggregate_subtotals(
        block_amounts_df, measures, key, "block", _period_start(measures, cutoffs)
    )
    subtotals_df = subtotals_df.withColumn("series_moment", moment)
    if not measures.distinct:
        return subtotals_df
    # Explode the per-block sets back into rows, so merging them never holds more than their union in memory.
    exploded_df = subtotals_df.select(
        "*", posexplode_outer(arrays_zip(*measures.distinct)).alias("place", "codes")
    )
    first_row_amounts = [
        f"IF(place > 0, NULL, {name}) AS {name}"
        for name in ("copies", *_amount_exprs(measures))
    ]
    return exploded_df.selectExpr(key, "at", "codes.*", *first_row_amounts)


def _sum_exprs(measures: AggregationSpec) -> list[str]:
    return [f"sum({name}) AS {name}" for name in _amount_exprs(measures)]


def _collect_set_exprs(measures: AggregationSpec) -> list[str]:
    return [f"collect_set({name}) AS {name}" for name in measures.distinct]


def _is_recent_sql(days: int) -> str:
    return f"at >= cutoff - INTERVAL {days:d} DAYS"


def _recent_count_exprs(measures: AggregationSpec) -> list[str]:
    return [
        f"sum(IF({_is_recent_sql(days)}, copies, 0)) AS {name}"
        for name, days in measures.recent.items()
    ]


def totals_before(
    events: DataFrame,
    measures: AggregationSpec,
    cutoff: datetime,
    load: KeySkewStats = KeySkewStats.UNKNOWN,
) -> DataFrame:
    """Return one row of aggregates for each key that has events before `cutoff`."""
    amounts_df = _amounts_before_cutoffs(events, measures, [cutoff], load).withColumn(
        "cutoff", instant(cutoff)
    )
    distinct_counts = [
        f"size(collect_set({name})) AS {name}" for name in measures.distinct
    ]
    totals = amounts_df.groupBy(measures.key).agg(
        *map(
            F.expr,
            _sum_exprs(measures) + _recent_count_exprs(measures) + distinct_counts,
        )
    )
    return _with_series_statistics(totals, measures)


@dataclass(frozen=True)
class PeriodTotals:
    """A `table` of per-key totals. Each row is valid for the `cutoffs` in the interval (`at`, `until`]."""

    table: DataFrame
    cutoffs: frozenset[datetime]


def compute_period_totals(
    events: DataFrame,
    measures: AggregationSpec,
    cutoffs: Sequence[datetime],
    load: KeySkewStats = KeySkewStats.UNKNOWN,
) -> DataFrame:
    """Build the `PeriodTotals` table, with a row only where a key's totals change.

    Events are pre-aggregated by key and period, so only a few rows per cutoff are sorted, even for a hot key.
    A period's rows are subtracted from a recent count when they fall out of its lookback window.
    """
    key = measures.key
    amounts_df = _amounts_before_cutoffs(events, measures, cutoffs, load)
    day_offsets = array(*map(lit, {0, *measures.recent.values()}))
    increments = [
        f"IF(age = 0, {name}, NULL) AS {name}"
        for name in [*_amount_exprs(measures), *measures.distinct]
    ]
    recent_deltas = [
        f"IF(age = 0, copies, 0) - IF(age = {days:d}, copies, 0) AS {name}"
        for name, days in measures.recent.items()
    ]
    time_window = Window.partitionBy(key).orderBy("at")
    running_window = time_window.rowsBetween(Window.unboundedPreceding, 0)
    sums = {
        name: F.sum(name).over(running_window)
        for name in [*_amount_exprs(measures), *measures.recent]
    }
    distinct_counts = {
        name: size(array_distinct(flatten(collect_list(name).over(running_window))))
        for name in measures.distinct
    }
    min_cutoff = instant(min(cutoffs))
    max_cutoff = instant(max(cutoffs))
    return (
        _aggregate_subtotals(
            amounts_df, measures, key, _period_start(measures, cutoffs)
        )
        .withColumn("age", explode(day_offsets))
        .selectExpr(key, "at + age * INTERVAL 1 DAY AS at", *increments, *recent_deltas)
        .filter(col("at") < max_cutoff)
        .withColumns(
            sums
            | distinct_counts
            | {"until": coalesce(lead("at").over(time_window), max_cutoff)}
        )
        .filter((col("at") < col("until")) & (col("until") >= min_cutoff))
    )


def totals_before_each(
    events: DataFrame | PeriodTotals,
    measures: AggregationSpec,
    cutoffs: Sequence[datetime],
    load: KeySkewStats = KeySkewStats.UNKNOWN,
) -> DataFrame:
    """Return one row of aggregates per key and `cutoff` for a short list of cutoffs.

    To share work across calls, pass a `PeriodTotals` that covers all of their cutoffs as `events`.
    """
    if not isinstance(events, PeriodTotals):
        events = PeriodTotals(
            compute_period_totals(events, measures, cutoffs, load), frozenset(cutoffs)
        )
    if missing := set(cutoffs) - events.cutoffs:
        raise ValueError(f"The period totals were not taken for {min(missing)}")
    totals = (
        events.table.withColumn(
            "cutoff", explode(timestamp_array(sorted(set(cutoffs))))
        )
        .filter("at < cutoff AND cutoff <= until")
        .select(
            measures.key,
            "cutoff",
            *_amount_exprs(measures),
            *measures.recent,
            *measures.distinct,
        )
    )
    return _with_series_statistics(totals, measures)


def _compact_history(df: DataFrame, key: str, start: datetime) -> DataFrame:
    """Sum additive amounts per key and timestamp, collapsing all rows before `start` into a single timestamp."""
    clamped_time = greatest(
        "at", instant(start) - lit(timedelta(microseconds=1))
    ).alias("at")
    sums = [
        F.sum(col(name) * col("copies")).alias(name)
        for name in df.drop(key, "at", "copies").columns
    ]
    return df.groupBy(key, clamped_time).agg(lit(1).alias("copies"), *sums)


def _with_first_occurrence_flags(df: DataFrame, measures: AggregationSpec) -> DataFrame:
    """Convert each distinct column to an additive amount that is 1 at the first occurrence of each value."""
    key = measures.key
    flag_dfs = [
        df.filter(col(name).isNotNull())
        .groupBy(key, name)
        .agg(F.min("at").alias("at"))
        .selectExpr(key, "at", f"1 AS {name}", "0 AS n_rows", "1L AS copies")
        for name in measures.distinct
    ]
    is_distinct_only = flag_dfs and not (_amount_exprs(measures) or measures.recent)
    return union_all(
        flag_dfs if is_distinct_only else [df.drop(*measures.distinct), *flag_dfs]
    )


def _running_totals_at_markers(
    timeline_df: DataFrame,
    measures: AggregationSpec,
    hot_keys: HotKeys | None = None,
    codes: Sequence[str] = (),
) -> DataFrame:
    """Return the running totals at each marker row in `timeline_df`. Markers sort before events at the same time.

    The distinct columns listed in `codes` still hold raw values; the rest come from `_with_first_occurrence_flags`.
    """
    key = measures.key
    order_by = [
        "at",
        asc_nulls_last("days_back"),
        *(["tie_break"] if measures.series else []),
    ]
    timeline_df, block = (
        _in_blocks(checkpoint_frame(timeline_df), hot_keys, order_by)
        if hot_keys
        else (timeline_df, None)
    )
    if measures.series:
        timeline_df = running_sums(
            timeline_df,
            [key],
            order_by,
            {"upto": F.expr(_POSITION_COUNTERS["upto"])},
            block,
        )
    amounts = _amount_exprs(measures) | {
        name: f"{name} * copies" for name in [*measures.distinct, "n_rows"]
    }
    additive_cols = {
        name: F.expr(expr) for name, expr in amounts.items() if name not in codes
    }
    running_window = (
        Window.partitionBy(key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    distinct_counts = {
        name: size(collect_set(name).over(running_window)).cast("long")
        for name in codes
    }
    totals = (
        running_sums(timeline_df, [key], order_by, additive_cols, block)
        .withColumns(distinct_counts)
        .filter("days_back IS NOT NULL")
    )
    return totals.withColumns({name: nullifzero(name) for name in codes})


def _iter_marker_totals(
    df: DataFrame, marks: DataFrame, measures: AggregationSpec, start: datetime
) -> Iterator[DataFrame]:
    """Yield the totals at the markers of non-hot keys, then at those of hot keys, if any.

    No marker precedes `start`, so without a series the history is compacted in one scan, and only the result is checked
    for hot keys and sorted. With a series, all rows are sorted, and non-hot keys count distinct values in that pass.
    """
    key = measures.key
    if measures.series:
        timeline_df = union_all([marks, df])
        codes = list(measures.distinct)
    else:
        compacted_df = _compact_history(
            _with_first_occurrence_flags(df, measures), key, start
        )
        timeline_df = materialize(union_all([marks, compacted_df]))
        codes = []
    non_hot_df, hot_df, hot_keys = split_by_hot_keys(
        timeline_df, [key], _event_minute()
    )
    yield _running_totals_at_markers(non_hot_df, measures, codes=codes)
    if hot_keys:
        yield _running_totals_at_markers(
            _with_first_occurrence_flags(hot_df, measures) if codes else hot_df,
            measures,
            hot_keys,
        )


def first_cutoff(probes: DataFrame) -> datetime:
    """Return the earliest `cutoff` in `probes`, or `datetime.max` if there is none."""
    return probes.agg(F.min("cutoff").cast("timestamp_ntz")).first()[0] or datetime.max


def totals_before_probes(
    events: DataFrame,
    measures: AggregationSpec,
    probes: DataFrame,
    earliest: datetime | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row of aggregates per row of `probes`, a DataFrame of distinct (key, cutoff) pairs of any size.

    Every measure is a running total: a distinct count increases at each value's first occurrence, and a recent count
    is the difference between two running row counts. The cost thus scales with events + probes, not events * probes.
    Pass `earliest`, which must not be later than any cutoff, to skip the `first_cutoff` query.
    `keep` lists extra probe columns to pass through; a pair may repeat with different values in these columns.
    """
    key = measures.key
    days_back = {0, *measures.recent.values()}
    inputs_df = _select_measure_inputs(
        events.filter(col(measures.time).isNotNull()), measures, "1 AS n_rows"
    )
    markers_df = probes.selectExpr(
        key,
        "cutoff",
        *keep,
        f"explode(array({', '.join(map(str, days_back))})) AS days_back",
    )
    markers_df = markers_df.selectExpr("*", "cutoff - days_back * INTERVAL 1 DAY AS at")
    start = (earliest or first_cutoff(probes)) - timedelta(max(days_back))
    totals = union_all(_iter_marker_totals(inputs_df, markers_df, measures, start))
    cumulative_cols = [*_amount_exprs(measures), *measures.distinct]
    values_at_cutoff = [
        f"max(IF(days_back = 0, {name}, NULL)) AS {name}" for name in cumulative_cols
    ]
    recent_counts = [
        f"sum(CASE days_back WHEN 0 THEN n_rows WHEN {days} THEN -n_rows END) AS {name}"
        for name, days in measures.recent.items()
    ]
    probe_totals_df = totals.groupBy(key, "cutoff", *keep).agg(
        *map(F.expr, values_at_cutoff + recent_counts)
    )
    return _with_series_statistics(probe_totals_df, measures)


def compute_summary_deltas(
    new_events: DataFrame,
    prior_events: DataFrame,
    measures: AggregationSpec,
    cutoff: datetime,
) -> DataFrame:
    """Compute the per-key deltas that `new_events` add to the summaries of previously processed events.

    A late-arriving value lands in the middle of its series and shifts the later positions. `prior_events` must thus
    hold all previous events from some time at or before the earliest new event; older ones are not needed.
    """
    is_before_cutoff = col(measures.time) < instant(cutoff)
    inputs_df = _select_measure_inputs(
        new_events.filter(is_before_cutoff), measures, "true AS is_new"
    )
    amounts = {
        name: f"IF(is_new, {expr}, NULL)"
        for name, expr in _amount_exprs(measures).items()
    }
    amounts |= {
        name: f"IF(is_new AND {_is_recent_sql(days)}, copies, 0)"
        for name, days in measures.recent.items()
    }
    if measures.series:
        count_expr = _SERIES_AMOUNTS["series_count"]
        moment_expr = _SERIES_AMOUNTS["series_moment"]
        inputs_df = inputs_df.unionByName(
            _select_measure_inputs(
                prior_events.filter(is_before_cutoff), measures, "false AS is_new"
            )
        )
        inputs_df = _with_running_counters(
            inputs_df,
            measures.key,
            _POSITION_COUNTERS | {"pushed_back": f"IF(is_new, {count_expr}, 0)"},
        )
        amounts["series_moment"] = (
            f"IF(is_new, {moment_expr}, value * copies * pushed_back)"
        )
        amounts["series_overlap"] = f"IF(is_new, 0, {count_expr})"
    sums = [f"sum({expr}) AS {name}" for name, expr in amounts.items()]
    return (
        inputs_df.withColumn("cutoff", instant(cutoff))
        .groupBy(measures.key)
        .agg(*map(F.expr, sums + _collect_set_exprs(measures)))
    )


def merge_summary_deltas(
    summaries: DataFrame, deltas: DataFrame, measures: AggregationSpec
) -> DataFrame:
    """Merge `compute_summary_deltas` output into `summaries`. A summary's size is independent of its event count."""
    merge_exprs = {
        name: f"sum({name})" for name in [*_amount_exprs(measures), *measures.recent]
    }
    merge_exprs |= {
        name: f"array_distinct(flatten(collect_list({name})))"
        for name in measures.distinct
    }
    if measures.series:
        # Delta positions start at the first row the delta saw, so offset them by the stored values before that row.
        position_offset = (
            "sum(IF(series_overlap IS NULL, series_count, -series_overlap))"
        )
        delta_sum = "sum(series_sum) FILTER (WHERE series_overlap IS NOT NULL)"
        merge_exprs[
            "series_moment"
        ] += f" + coalesce({position_offset} * {delta_sum}, 0)"
    aggregations = [F.expr(f"{expr} AS {name}") for name, expr in merge_exprs.items()]
    return union_all([summaries, deltas]).groupBy(measures.key).agg(*aggregations)


def totals_of_summaries(summaries: DataFrame, measures: AggregationSpec) -> DataFrame:
    """Convert `summaries` to the result `totals_before` would return for all the underlying events."""
    distinct_counts = [f"array_size({name}) AS {name}" for name in measures.distinct]
    totals = summaries.selectExpr(
        measures.key, *_amount_exprs(measures), *measures.recent, *distinct_counts
    )
    return _with_series_statistics(totals, measures)
