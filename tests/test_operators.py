import random
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from lapsecast.operators import point_in_time
from lapsecast.operators.classification import (
    classification_metrics,
    confusion_counts,
    unpivot_confusion_counts,
    per_class_report,
)
from lapsecast.operators.intervals import (
    BOUND_COLUMNS,
    filter_top_k_candidates,
    sum_covering_intervals,
    segment_nodes_for_position,
    segment_nodes_for_range,
)
from lapsecast.operators.ordering import (
    latest_per_key,
    assign_global_ranks,
    running_sums,
    top_per_group,
    value_block_id,
)
from lapsecast.operators.point_in_time import (
    AggregationSpec,
    SeriesSpec,
    merge_summary_deltas,
    compute_summary_deltas,
    totals_before,
    totals_before_each,
    totals_before_probes,
    totals_of_summaries,
)
from lapsecast.operators.skew import HOT_KEY_ROWS_SETTING, find_hot_keys, lookup_join
from lapsecast.operators.small import collect_bounded, create_local_df
from lapsecast.operators.two_sample import compare_samples, with_chi_square_or_ks_test
from lapsecast.session import checkpoint_frame
from tests import brute_force
from tests.support import (
    CUTOFF,
    assert_same_rows,
    collect_by_key,
    records,
    session_settings,
    with_read_counter,
)


def largest_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    return spark.range(3000, numPartitions=20).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


def test_finds_hot_keys_including_null(skewed, as_if_large):
    non_hot_df, hot_df = find_hot_keys(skewed, ["key"]).split(skewed)
    assert {row["key"] for row in hot_df.collect()} == {7, None}
    assert non_hot_df.count() + hot_df.count() == 3000
    assert find_hot_keys(skewed, ["id"]) is None


@pytest.mark.parametrize("max_broadcast_keys", [10**5, 10], ids=["broadcast", "stored"])
def test_splits_all_hot_keys_regardless_of_broadcast_limit(
    spark, as_if_large, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(
        "lapsecast.operators.skew.MAX_BROADCAST_KEYS", max_broadcast_keys
    )
    facts_df = spark.range(10_003).selectExpr("int(id div 4) AS key", "id")
    assert [
        part.count() for part in find_hot_keys(facts_df, ["key"]).split(facts_df)
    ] == [3, 10_000]
    lookup_df = spark.range(0, 2_600, 2).selectExpr("id AS key", "-id AS value")
    assert_same_rows(
        lookup_join(facts_df, lookup_df, ["key"]).collect(),
        facts_df.join(lookup_df, "key", "left").collect(),
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(0, 3000, 7).selectExpr("id AS key", "-id AS value")
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how).collect(),
        skewed.join(lookup_df, "key", how).collect(),
    )


def test_salting_avoids_column_name_collisions(spark, skewed, as_if_large):
    facts_df = skewed.withColumns(
        dict.fromkeys(["_salt", "_crowded", "_hot_key", "count", "total"], col("id"))
    )
    lookup_df = spark.range(0, 3000, 7).selectExpr("id AS key", "-id AS value")
    assert_same_rows(
        lookup_join(facts_df, lookup_df, ["key"]).collect(),
        facts_df.join(lookup_df, "key", "left").collect(),
    )


def test_salting_spreads_hot_key_across_partitions(spark, skewed, as_if_large):
    lookup_df = spark.range(3000).selectExpr("id + 0 AS key")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        assert largest_partition_share(skewed.join(lookup_df, "key", "left")) >= 1 / 3
        assert largest_partition_share(lookup_join(skewed, lookup_df, ["key"])) < 0.15


def test_value_block_ids_are_monotonic(spark):
    rng = random.Random(2)
    values = sorted(
        [0.0, 1.0]
        + [
            boundary + rng.gauss(0, 10**exponent)
            for boundary in (0, 1)
            for exponent in range(-12, 12)
        ]
    )
    df = create_local_df(spark, [{"x": value} for value in values], "x double")
    block_ids = [row[0] for row in df.select(value_block_id(col("x"))).collect()]
    assert block_ids == sorted(block_ids)
    assert len(set(block_ids)) > 40


def test_blockwise_running_sums_match_single_window(spark, as_if_large):
    df = spark.range(500).selectExpr(
        "id", "id % 2 AS key", "IF(id % 100 < 30, NULL, id % 11 - 4) AS amount"
    )
    results = [
        running_sums(df, ["key"], ["id"], {"sum": "amount"}, block)
        for block in (None, expr("id div 20"))
    ]
    assert_same_rows(
        *[result_df.select("id", "sum").collect() for result_df in results]
    )


def test_global_ranks_have_no_gaps_across_partitions(spark, as_if_large):
    df = spark.range(1000).selectExpr("id", "IF(id % 3 = 0, 5, id % 17) AS score")
    ranked_df, total = assign_global_ranks(df, [desc("score"), "id"], "place")
    sorted_rows = sorted(records(ranked_df), key=lambda row: (-row["score"], row["id"]))
    assert (total, [row["place"] for row in sorted_rows]) == (
        1000,
        list(range(1, 1001)),
    )
    assert largest_partition_share(ranked_df) < 0.5
    assert assign_global_ranks(df.filter("id < 0"), ["id"], "place")[1] == 0


def test_top_per_group_keeps_all_rows_of_small_groups(spark):
    df = spark.range(200).selectExpr("id", "id < 2 AS is_short")
    top_df = top_per_group(df, ["is_short"], [desc("id")], 3, "id", "place")
    assert {row["id"]: row["place"] for row in top_df.collect()} == {
        199: 1,
        198: 2,
        197: 3,
        1: 1,
        0: 2,
    }


def test_latest_per_key_keeps_one_full_row_and_orders_nulls_lowest(spark):
    rows = [
        {"k": 1, "t": None, "v": "a"},
        {"k": 1, "t": -5, "v": None},
        {"k": 2, "t": None, "v": "b"},
    ]
    latest_df = latest_per_key(
        create_local_df(spark, rows, "k int, t int, v string"), ["k"], ["t"]
    )
    assert collect_by_key(latest_df, "k") == {1: rows[1], 2: rows[2]}


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        collect_bounded(spark.range(3), 2, "rows")


EVENT_SCHEMA = "id int, key int, time timestamp_ntz, y int, kind string"
MEASURES = AggregationSpec(
    "key",
    "time",
    {"total": "y"},
    {"recent": 2},
    {"kinds": "kind"},
    SeriesSpec("y", "id"),
)
OUTPUTS = ("total", "recent", "kinds", "series_count", "series_mean", "series_slope")
PROBE_TIMES = [CUTOFF + timedelta(hours=hours) for hours in (-1, 0, 6, 48, 54, 400)]


@pytest.fixture(scope="module")
def events():
    """Return events with null and tied timestamps, null values, and 100 duplicates of one row."""
    rng = random.Random(3)
    rows = [
        {
            "id": event_id,
            "key": rng.choice([0, 0, 1, event_id]),
            "time": rng.choice(
                [None, *[CUTOFF + timedelta(hours=6 * step) for step in range(16)]]
            ),
            "y": rng.choice([None, *range(9)]),
            "kind": rng.choice([None, *"abcdefgh"]),
        }
        for event_id in range(200)
    ]
    return (
        rows
        + [
            {
                "id": 200,
                "key": 0,
                "time": CUTOFF + timedelta(hours=12),
                "y": 3,
                "kind": "z",
            }
        ]
        * 100
    )


def brute_force_totals(events, key, cutoff):
    prior_rows = [
        row
        for row in events
        if row["key"] == key and row["time"] and row["time"] < cutoff
    ]
    values = [
        row["y"]
        for row in sorted(prior_rows, key=lambda row: (row["time"], row["id"]))
        if row["y"] is not None
    ]
    return [
        sum(values),
        sum(row["time"] >= cutoff - timedelta(2) for row in prior_rows),
        len({row["kind"] for row in prior_rows} - {None}),
        len(values),
        np.mean(values) if values else 0,
        np.polyfit(range(len(values)), values, 1)[0] if len(values) > 1 else 0,
    ]


@pytest.fixture(
    params=[10**6, 150, 3], ids=["whole_keys", "split_by_minute", "split_by_range"]
)
def each_way_of_splitting(spark, request):
    settings = {
        HOT_KEY_ROWS_SETTING: str(request.param),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.mark.parametrize(
    "own_cutoffs", [False, True], ids=["shared_cutoffs", "own_cutoffs"]
)
def test_point_in_time_totals_match_brute_force(
    spark, events, each_way_of_splitting, own_cutoffs
):
    events_df = create_local_df(spark, events, EVENT_SCHEMA)
    probes = [
        {"key": key, "cutoff": cutoff}
        for key in {-1, *[row["key"] for row in events]}
        for cutoff in PROBE_TIMES
    ]
    if own_cutoffs:
        totals_df = totals_before_probes(
            events_df,
            MEASURES,
            create_local_df(spark, probes, "key int, cutoff timestamp_ntz"),
        )
    else:
        totals_df = totals_before_each(events_df, MEASURES, PROBE_TIMES)
    actual = collect_by_key(totals_df, "key", "cutoff")
    for probe in probes:
        row = actual.get((probe["key"], probe["cutoff"]), {})
        assert [row.get(name) or 0 for name in OUTPUTS] == pytest.approx(
            brute_force_totals(events, **probe), abs=1e-9
        )


@pytest.mark.parametrize("with_series", [False, True], ids=["plain", "series"])
def test_totals_at_late_probes_match_brute_force(
    spark, events, each_way_of_splitting, with_series
):
    """The earliest lookback window starts on an event timestamp, so rows fall before, on and after its boundary."""
    measures, outputs = (
        (MEASURES, OUTPUTS)
        if with_series
        else (replace(MEASURES, series=None), OUTPUTS[:3])
    )
    cutoffs = [CUTOFF + timedelta(hours=hours) for hours in (66, 75, 400)]
    probes = [
        {"key": key, "cutoff": cutoff}
        for key in {-1, *[row["key"] for row in events]}
        for cutoff in cutoffs
    ]
    probes_df = create_local_df(spark, probes, "key int, cutoff timestamp_ntz")
    actual = collect_by_key(
        totals_before_probes(
            create_local_df(spark, events, EVENT_SCHEMA), measures, probes_df
        ),
        "key",
        "cutoff",
    )
    for probe in probes:
        expected = brute_force_totals(events, **probe)[: len(outputs)]
        assert [
            actual[probe["key"], probe["cutoff"]][name] or 0 for name in outputs
        ] == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "measures, outputs, scans",
    [
        (MEASURES, OUTPUTS, 3),
        (replace(MEASURES, series=None, distinct={}), ("total", "recent"), 1),
        (AggregationSpec("key", "time", distinct=MEASURES.distinct), ("kinds",), 1),
    ],
    ids=["series", "sums", "distinct"],
)
def test_probe_totals_stay_within_scan_limit_with_hot_and_null_keys(
    spark, events, measures, outputs, scans
):
    rows = [*events, {"id": 201, "key": None, "time": CUTOFF, "y": 4, "kind": None}]
    events_df, read_counter = with_read_counter(
        create_local_df(spark, rows, EVENT_SCHEMA)
    )
    probes = [
        {"key": key, "cutoff": cutoff}
        for key in (None, -1, 0, 1)
        for cutoff in PROBE_TIMES[3:]
    ]
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "150"}):
        probes_df = create_local_df(spark, probes, "key int, cutoff timestamp_ntz")
        actual = collect_by_key(
            totals_before_probes(events_df, measures, probes_df), "key", "cutoff"
        )
    for probe in probes:
        row, expected = actual[probe["key"], probe["cutoff"]], dict(
            zip(OUTPUTS, brute_force_totals(rows, **probe))
        )
        assert [row[name] or 0 for name in outputs] == pytest.approx(
            [expected[name] for name in outputs], abs=1e-9
        )
        assert row.get("kinds") != 0, "without any value a distinct count is null"
    assert read_counter.value <= scans * len(rows)


@pytest.mark.parametrize(
    "measures", [MEASURES, replace(MEASURES, series=None)], ids=["series", "plain"]
)
def test_totals_are_empty_without_probes_and_null_without_events(
    spark, events, measures
):
    events_df = create_local_df(spark, events, EVENT_SCHEMA)
    probes_df = create_local_df(
        spark, [{"key": 0, "cutoff": CUTOFF}], "key int, cutoff timestamp_ntz"
    )
    assert totals_before_probes(events_df, measures, probes_df.limit(0)).isEmpty()
    assert totals_before_probes(events_df.limit(0), measures, probes_df).select(
        *OUTPUTS[:3]
    ).collect() == [(None,) * 3]


def test_history_before_all_probes_is_preaggregated_to_one_row_per_key(
    spark, monkeypatch
):
    sorted_row_counts = []

    def spy_running_sums(df, *args):
        sorted_row_counts.append(df.filter("days_back IS NULL").count())
        return running_sums(df, *args)

    monkeypatch.setattr(point_in_time, "running_sums", spy_running_sums)
    history_df = spark.range(1000).selectExpr(
        "id % 2 AS key",
        f"TIMESTAMP_NTZ '{CUTOFF}' - (id + 3) * INTERVAL 1 DAY AS time",
        "1 AS y",
        "id % 50 AS kind",
    )
    probes_df = create_local_df(
        spark,
        [{"key": key, "cutoff": CUTOFF} for key in (0, 1)],
        "key bigint, cutoff timestamp_ntz",
    )
    totals_df = totals_before_probes(
        history_df, replace(MEASURES, series=None), probes_df
    )
    assert totals_df.select("total", "recent", "kinds").collect() == [(500, 0, 25)] * 2
    assert sorted_row_counts == [2]


def test_duplicates_and_timestamp_skew_avoid_single_task_sort(
    spark, tmp_path, monkeypatch
):
    """Use default settings and a Parquet file that is tiny on disk because the duplicates compress so well."""
    n_distinct, n_rows = 100_000, 3_000_000
    df = spark.range(n_rows).selectExpr(
        f"least(id, {n_distinct}) AS id", "0 AS key", "'a' AS kind"
    )
    df.selectExpr(
        "*", "TIMESTAMP_NTZ '2025-06-01 09:41:07.5' AS time", "id % 7 AS y"
    ).write.parquet(f"{tmp_path}/t")
    max_sort_sizes = []

    def spy_running_sums(input_df, keys, *args):
        max_sort_sizes.append(
            input_df.groupBy(*keys).count().agg(F.max("count")).first()[0]
        )
        return running_sums(input_df, keys, *args)

    monkeypatch.setattr(point_in_time, "running_sums", spy_running_sums)
    totals = totals_before(
        spark.read.parquet(f"{tmp_path}/t"), MEASURES, CUTOFF
    ).first()
    slope = np.polyfit(
        np.arange(n_rows), np.minimum(np.arange(n_rows), n_distinct) % 7, 1
    )[0]
    assert (totals["series_count"], totals["series_slope"]) == (
        n_rows,
        pytest.approx(slope, rel=1e-6),
    )
    # AQE coalesces the 1 MB of distinct rows into one partition; without coalescing they stay range-partitioned.
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        totals_before(spark.read.parquet(f"{tmp_path}/t"), MEASURES, CUTOFF)
    assert max_sort_sizes[0] <= n_distinct + 1 and max_sort_sizes[1] < n_distinct / 4


def test_interval_shares_one_segment_node_only_with_covered_positions(spark):
    n_positions = 11
    bounds = [
        {"first": first, "end": end}
        for end in range(n_positions + 1)
        for first in range(end + 1)
    ]
    intervals_df = create_local_df(spark, bounds, "first long, end long").select(
        "*", segment_nodes_for_range("first", "end", n_positions)
    )
    nodes_by_position = dict(
        spark.range(n_positions)
        .select("id", segment_nodes_for_position("id", n_positions))
        .collect()
    )
    for first, end, nodes in intervals_df.collect():
        shared_counts = [
            sum(node in nodes_by_position[position] for node in nodes)
            for position in range(n_positions)
        ]
        assert shared_counts == [
            first <= position < end for position in range(n_positions)
        ]


def test_interval_sums_and_top_k_match_brute_force(spark):
    rng, rows = random.Random(3), []
    for rank in range(900):
        period = rng.choice([(0, 1), (1, 4), (4, 41)])
        bounds = *sorted(rng.sample(range(period[0], period[1] + 1), 2)), *period
        rows.append(
            dict(zip(BOUND_COLUMNS, bounds)) | {"key": rank % 2, "rank": rank // 3}
        )
    intervals_df = create_local_df(
        spark, rows, ", ".join(f"{name} long" for name in rows[0])
    )
    candidates = records(filter_top_k_candidates(intervals_df, ["key"], col("rank"), 4))
    sums = dict(
        sum_covering_intervals(
            intervals_df, {"total": col("rank")}, 42, "position"
        ).collect()
    )

    def get_ranks_at(pos, intervals, keys):
        return sorted(
            row["rank"]
            for row in intervals
            if row["first_no"] <= pos < row["end_no"] and row["key"] in keys
        )

    assert sums == {
        position: sum(get_ranks_at(position, rows, (0, 1))) for position in range(42)
    }
    assert all(
        get_ranks_at(pos, candidates, [key])[:4] == get_ranks_at(pos, rows, [key])[:4]
        for pos in range(42)
        for key in (0, 1)
    )
    assert len(candidates) < len(rows) / 3


def test_incremental_summaries_with_late_data_match_brute_force(
    spark, events, as_if_large
):
    rng = random.Random(5)
    cutoff = CUTOFF + timedelta(hours=80)
    events_by_arrival = sorted(
        events,
        key=lambda row: (row["time"] or cutoff) + timedelta(hours=rng.uniform(0, 30)),
    )
    summaries_df = create_local_df(spark, [], "key int")
    for start in range(0, len(events_by_arrival), 75):
        batch = events_by_arrival[start : start + 75]
        min_event_time = min(row["time"] for row in batch if row["time"])
        overlap = [
            row
            for row in events_by_arrival[:start]
            if row["time"] and row["time"] >= min_event_time
        ]
        batch_df, overlap_df = (
            create_local_df(spark, rows, EVENT_SCHEMA) for rows in (batch, overlap)
        )
        summaries_df = checkpoint_frame(
            merge_summary_deltas(
                summaries_df,
                compute_summary_deltas(batch_df, overlap_df, MEASURES, cutoff),
                MEASURES,
            )
        )
    totals = collect_by_key(totals_of_summaries(summaries_df, MEASURES), "key")
    for key in {row["key"] for row in events}:
        actual = [totals.get(key, {}).get(name) or 0 for name in OUTPUTS]
        assert actual == pytest.approx(
            brute_force_totals(events, key, cutoff), abs=1e-9
        )


def test_auc_is_exact_with_ties_and_null_with_one_class(spark):
    rng = random.Random(4)
    scores = [
        rng.choice([0.5, round(rng.random(), 2), 0.3 + rng.random() / 1e4])
        for _ in range(400)
    ]
    mixed = [(score, rng.randrange(2)) for score in scores]
    groups = {
        "mixed": mixed,
        "small": [(0.1, 0), (0.5, 0), (0.5, 1), (0.9, 1)],
        "one_class": [(0.2, 0), (0.4, 0)],
    }
    rows = [
        {"name": name, "p": p, "y": y}
        for name, pairs in groups.items()
        for p, y in pairs
    ]
    df = create_local_df(spark, rows, "name string, p double, y int")
    metrics = collect_by_key(classification_metrics(df, ["name"], "p", "y"), "name")
    assert metrics["mixed"]["roc_auc"] == pytest.approx(brute_force.auc(*zip(*mixed)))
    assert [metrics["small"][name] for name in ("roc_auc", "tp", "fp", "f1")] == [
        0.875,
        2,
        1,
        0.8,
    ]
    assert [
        metrics["one_class"][name] for name in ("roc_auc", "precision", "recall", "f1")
    ] == [None, 0, 0, 0]
    exclusive_metrics = classification_metrics(
        df.filter("name = 'small'"), [], "p", "y", inclusive=False
    ).first()
    assert (exclusive_metrics["tp"], exclusive_metrics["fp"]) == (1, 0)


def test_reports_are_all_zero_for_empty_predictions(spark):
    empty_df = create_local_df(spark, [], "p double, y int")
    confusion_df = confusion_counts(empty_df, [], col("p") > 0.5, "y")
    assert [row[2:] for row in unpivot_confusion_counts(confusion_df).collect()] == [
        (0, 0)
    ] * 4
    assert [
        row[1:] for row in per_class_report(confusion_df, "no", "yes").collect()
    ] == [(0, 0, 0, 0)] * 4
    assert classification_metrics(empty_df, [], "p", "y").isEmpty()


def test_baseline_sample_determines_chi_square_or_ks_test(spark):
    samples = {
        "shifted": ([1, 2, 3, 4], [3, 4, 5, 6]),
        "flag": ([1] * 30 + [0] * 70, [1] * 50 + [0] * 50 + [2] * 9),
        "constant": ([0, 0], [0, 0, None]),
        "noise": ([0.1 + 0.2, 2], [0.3, 2]),
    }
    rows = [
        {"name": name, "is_current": bool(sample_index), "value": value}
        for name, sample_pair in samples.items()
        for sample_index in (0, 1)
        for value in sample_pair[sample_index]
    ]
    df = create_local_df(spark, rows, "name string, is_current boolean, value double")
    results = collect_by_key(
        with_chi_square_or_ks_test(compare_samples(df, ["name"], places=9)), "name"
    )
    assert {
        name: (row["test"], round(row["statistic"], 4)) for name, row in results.items()
    } == {
        "shifted": ("ks", 0.5),
        "flag": ("chi2", 7.5208),
        "constant": ("chi2", 0),
        "noise": ("ks", 0),
    }
    assert results["constant"]["p_value"] == results["noise"]["p_value"] == 1
