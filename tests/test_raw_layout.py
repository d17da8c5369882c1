"""Tests for heavy-hitter sketches of user IDs and the bucketed snapshot layout derived from them."""

import re
from collections import Counter
from dataclasses import replace
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lapsecast.features.matrix import build_feature_matrices, feature_matrix
from lapsecast.features.sql import TRAINING_MATRIX
from lapsecast.functions.times import instant
from lapsecast.operators import frequent
from lapsecast.operators.frequent import (
    CAPACITY,
    FrequentKeys,
    find_frequent_key_candidates,
)
from lapsecast.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    KeySkewStats,
    find_hot_keys,
    sketch_keys,
)
from lapsecast.sources.datasets import extract_folder
from lapsecast.sources.queries import approx_heavy_accounts
from lapsecast.sources.raw_snapshots import (
    BUCKET_ROWS_SETTING,
    find_heavy_accounts,
    read_raw_snapshot,
    write_raw_snapshot,
)
from lapsecast.sources.sql import EXACT_ACCOUNT_ROWS
from lapsecast.storage.workspace import Workspace
from tests.support import (
    CUTOFF,
    assert_matches_sql,
    collect_by_key,
    jobs_started,
    make_raw_data,
    run_sql,
    session_settings,
)
from tests.test_plan_shapes import get_executed_plan

# Sketch of a trillion rows, with an error bound far above the per-task row limit.
COARSE_SKETCH = FrequentKeys(10**12, 10**12 // CAPACITY, {})


@pytest.fixture
def many_keys(spark):
    """Return far more keys than a sketch can track, with a third of the rows on key -1 and every 200th on key -2."""
    key_expr = (
        "CASE WHEN id % 200 = 0 THEN -2 WHEN id % 3 = 0 THEN -1 ELSE id END AS key"
    )
    return spark.range(1_200_000, numPartitions=5).selectExpr(key_expr)


def test_sketch_bounds_counts_when_keys_exceed_capacity(many_keys):
    sketch = FrequentKeys.of(many_keys, col("key"))
    assert (
        sketch.n_rows == 1_200_000 and 0 < sketch.error <= 2 * sketch.n_rows / CAPACITY
    )
    assert (
        set(sketch.counts) == {-1, -2}
        and FrequentKeys.from_json(sketch.to_json()) == sketch
    )
    for key, exact_count in ((-1, 398_000), (-2, 6_000)):
        assert sketch.counts[key] <= exact_count <= sketch.counts[key] + sketch.error
    with pytest.raises(ValueError, match="cannot tell"):
        sketch.may_exceed(sketch.error - 1)


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.integers(0, 20), max_size=40), max_size=12))
def test_repeated_merges_keep_sketch_size_and_error_bounded(batches):
    merged, exact_counts = FrequentKeys(0, 0, {}), Counter()
    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(frequent, "CAPACITY", 4)
        for batch in batches:
            merged = FrequentKeys.merged(
                [merged, FrequentKeys(len(batch), 0, Counter(batch))]
            )
            exact_counts.update(batch)
    assert (
        len(merged.counts) <= 4
        and merged.n_rows == exact_counts.total() >= 5 * merged.error
    )
    assert all(
        0 <= count - merged.counts.get(key, 0) <= merged.error
        for key, count in exact_counts.items()
    )


@pytest.mark.parametrize(
    "hot_rows, hot", [(6_000, {-1}), (5_999, {-1, -2}), (1, {-1, -2})]
)
@pytest.mark.parametrize("sketch", [None, COARSE_SKETCH])
def test_finds_all_keys_above_threshold_regardless_of_sketch_precision(
    spark, many_keys, sketch, hot_rows, hot
):
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: str(hot_rows)}):
        assert {
            row[0]
            for row in find_hot_keys(many_keys, ["key"], sketch=sketch).table.collect()
        } == hot


@pytest.mark.parametrize(
    "heavy_key", ["id div 5001", "id % 200"], ids=["in runs", "spread evenly"]
)
def test_candidates_include_keys_just_above_threshold_and_exclude_keys_far_below(
    spark, heavy_key
):
    df = spark.range(200 * 5001 + 300_000, numPartitions=7)
    keys_df = df.selectExpr(
        f"IF(id < 200 * 5001, nullif({heavy_key}, 0), -1 - id % 300) AS count"
    )
    assert {
        row[0] for row in find_frequent_key_candidates(keys_df, 5000).collect()
    } == {None, *range(1, 200)}


def test_candidate_search_can_rule_out_all_keys(many_keys):
    assert (
        find_hot_keys(many_keys.filter("key != -1"), ["key"], sketch=COARSE_SKETCH)
        is None
    )


def test_no_job_runs_when_sketch_rules_out_hot_keys(spark, many_keys):
    non_hot_df = many_keys.filter("key != -1")
    sketch = sketch_keys(non_hot_df, ["key"])
    with jobs_started(spark) as jobs:
        assert find_hot_keys(non_hot_df, ["key"], sketch=sketch) is None
    assert not jobs


@pytest.fixture(scope="module")
def snapshot(spark, medium_dir):
    """Write a snapshot with more buckets than shuffle partitions, where only the shared demo account is hot."""
    with session_settings(
        spark, {HOT_KEY_ROWS_SETTING: "2000", BUCKET_ROWS_SETTING: "3000"}
    ):
        return write_raw_snapshot(
            extract_folder(spark, medium_dir), Workspace.scratch(spark).raw, "run"
        )


def test_snapshot_isolates_hot_user_in_every_dataset_and_leaves_no_catalog_tables(
    spark, snapshot
):
    raw = read_raw_snapshot(spark, snapshot)
    ordinary_part, hot_part = raw.parts
    assert (ordinary_part.load, hot_part.load) == (
        KeySkewStats.ORDINARY,
        KeySkewStats.HOT,
    ) and not spark.catalog.listTables()
    (demo_user_id,) = collect_by_key(hot_part.students, "user_id")
    for name, df in raw.datasets.items():
        assert (
            ordinary_part.datasets[name]
            .filter(col("user_id") == demo_user_id)
            .isEmpty()
        )
        assert df.count() == snapshot.manifest["datasets"][name]["n_rows"]


def test_snapshot_feature_matrix_is_planned_without_jobs_and_shuffles_only_hot_users(
    spark, snapshot
):
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), jobs_started(spark) as jobs:
        raw = read_raw_snapshot(spark, snapshot)
        full_plan, ordinary_plan, hot_plan = (
            get_executed_plan(feature_matrix(part, CUTOFF, 7))
            for part in (raw, *raw.parts)
        )
    assert not jobs
    assert (
        "Exchange" not in ordinary_plan and ordinary_plan.count("Bucketed: true") == 6
    )
    assert full_plan.count("Exchange") == hot_plan.count("Exchange")
    assert (
        len(re.findall(r"Exchange hashpartitioning\(user_id#\d+L, block#", hot_plan))
        == 2
    )


def test_snapshot_feature_matrix_matches_source(spark, snapshot, medium_dir):
    raw = read_raw_snapshot(spark, snapshot)
    assert_matches_sql(feature_matrix(raw, CUTOFF, 7), TRAINING_MATRIX, medium_dir)
    assert_matches_sql(
        feature_matrix(replace(raw, parts=()), CUTOFF, 7), TRAINING_MATRIX, medium_dir
    )
    weekly_df = build_feature_matrices(raw, [CUTOFF - timedelta(7), CUTOFF], 7)
    assert_matches_sql(
        weekly_df.filter(col("cutoff") == instant(CUTOFF)).drop("cutoff"),
        TRAINING_MATRIX,
        medium_dir,
    )


def assert_heavy_accounts_within_bounds(heavy_accounts, data_dir):
    for dataset, user_id, exact_count, n_rows in run_sql(EXACT_ACCOUNT_ROWS, data_dir)[
        2
    ]:
        row = heavy_accounts.pop((dataset, user_id), None)
        assert exact_count >= 0.004 * n_rows if row else exact_count < 0.005 * n_rows
        assert not row or (
            row["n_rows"] == n_rows
            and 0 <= row["estimated_rows"] - exact_count <= n_rows / 4096
        )
    assert not heavy_accounts


def test_heavy_accounts_are_read_from_manifest_without_jobs(
    spark, snapshot, medium_dir
):
    with jobs_started(spark) as jobs:
        heavy_accounts = collect_by_key(
            find_heavy_accounts(spark, snapshot), "dataset", "user_id"
        )
    assert heavy_accounts and not jobs
    assert_heavy_accounts_within_bounds(heavy_accounts, medium_dir)


def test_heavy_account_counts_include_duplicates_and_null_timestamps(
    spark, awkward_dir
):
    assert_heavy_accounts_within_bounds(
        collect_by_key(approx_heavy_accounts(spark, awkward_dir), "dataset", "user_id"),
        awkward_dir,
    )


def test_per_minute_skew_counts_only_timestamped_rows_that_need_sorting(spark):
    def get_skew_level(completed_at):
        row = {
            "user_id": 1,
            "loaded_at": CUTOFF,
            "last_seen": CUTOFF,
            "completed_at": completed_at,
        }
        rows = [row | {"attempt_id": attempt_id} for attempt_id in range(40)]
        raw = make_raw_data(spark, quiz_attempts=rows, word_progress=rows)
        return write_raw_snapshot(raw, Workspace.scratch(spark).raw, "run").manifest[
            "hot_load"
        ]

    with session_settings(
        spark, {HOT_KEY_ROWS_SETTING: "39", "spark.sql.leafNodeDefaultParallelism": "2"}
    ):
        assert [get_skew_level(None), get_skew_level(CUTOFF)] == [
            KeySkewStats.HOT,
            KeySkewStats.CROWDED,
        ]
