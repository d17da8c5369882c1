"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
import time
from datetime import timedelta

import pytest

from lapsecast.engagement import queries as engagement
from lapsecast.engagement.streaks import with_inactivity_periods
from lapsecast.features import queries as features
from lapsecast.features.activity import build_study_calendars, with_activity_features
from lapsecast.features.catalogue import FEATURES
from lapsecast.features.matrix import build_feature_matrices
from lapsecast.functions.times import instant
from lapsecast.models.stumps import Stump, StumpModel
from lapsecast.monitoring import queries as monitoring
from lapsecast.operators.skew import HOT_KEY_ROWS_SETTING
from lapsecast.scoring import queries as scoring
from lapsecast.serving import queries as serving
from lapsecast.sources.datasets import extract_folder
from lapsecast.sources.validation import TABLE_CHECKS, find_invalid_rows
from lapsecast.sources.warehouse import read_tables
from tests.support import CUTOFF, session_settings, make_study_days, table

ROW_LEVEL_QUERIES = [
    features.training_matrix,
    engagement.streak_runs,
    engagement.daily_engagement_panel,
    scoring.recommendations,
    serving.student_lookups,
    serving.prediction_pages,
    serving.live_student_lookups,
    serving.student_lookup_records,
    monitoring.prediction_outcomes,
    monitoring.warning_lead_times,
    monitoring.weekly_accuracy,
]


def get_executed_plan(df):
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", ROW_LEVEL_QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_single_partition_cross_join_python_udf_or_unbounded_broadcast(
    spark, small_dir, query
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(query(spark, small_dir))
    assert not re.findall(
        "SinglePartition|CartesianProduct|NestedLoop|Python|InPandas", plan
    )
    assert all(
        "LocalTableScan" in child
        for child in re.findall(r"BroadcastExchange.*\n(.*)", plan)
    )


def test_training_matrix_scans_and_shuffles_each_table_once_with_cutoff_pushdown(
    spark, small_dir
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(features.training_matrix(spark, small_dir))
    assert plan.count("FileScan") == plan.count("Exchange") == 7
    for column in (
        "created_at",
        "activity_date",
        "completed_at",
        "last_seen",
        "submitted_at",
        "listened_at",
    ):
        assert f"LessThan({column}," in plan
    assert not re.findall("original_text|performance_tier|loaded_at|email", plan)


def find_file_scans(plan, table_name):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table_name}.parquet" in line
    ]


def test_score_trends_use_single_scan_with_hot_key(spark, medium_dir):
    with session_settings(
        spark,
        {HOT_KEY_ROWS_SETTING: "500", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        plan = get_executed_plan(features.quiz_features(spark, medium_dir))
    assert (
        "_hot_user_id" in plan
        and "Union" not in plan
        and len(find_file_scans(plan, "quiz_attempts")) == 1
    )


@pytest.mark.parametrize(
    "query",
    [serving.student_lookups, serving.prediction_pages, serving.summary_requests],
)
def test_requests_scan_only_visible_runs(spark, medium_dir, query):
    (scan,) = find_file_scans(
        get_executed_plan(query(spark, medium_dir)), "prediction_snapshots"
    )
    assert "In(run_stamp, [2025" in scan


def test_lookups_parse_only_requested_students(spark, small_dir):
    parse_input_plan = get_executed_plan(
        serving.student_lookups(spark, small_dir)
    ).partition("from_json")[2]
    assert "LeftSemi" in parse_input_plan and find_file_scans(
        parse_input_plan, "prediction_snapshots"
    )


def test_outcomes_push_down_study_date_range(spark, small_dir):
    (scan,) = find_file_scans(
        get_executed_plan(monitoring.prediction_outcomes(spark, small_dir)),
        "study_streaks",
    )
    assert (
        "GreaterThanOrEqual(activity_date,2025-04" in scan
        and "LessThan(activity_date,2025-06" in scan
    )


def test_validation_drops_text_of_valid_rows_before_shuffle(spark, small_dir):
    submissions_df, *reference_dfs = read_tables(
        spark, small_dir, "writing_submissions", "dim_users", "course_content"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            find_invalid_rows(
                submissions_df, TABLE_CHECKS["writing_submissions"], *reference_dfs
            )
        )
    (scan,) = find_file_scans(plan, "writing_submissions")
    assert re.search(
        "BroadcastHashJoin.*LeftSemi", plan.partition(scan)[0].rpartition("Exchange")[2]
    )


def test_unselected_feature_groups_are_not_computed(spark, small_dir):
    plan = get_executed_plan(
        features.training_matrix(spark, small_dir).select("user_id", "current_streak")
    )
    assert plan.count("FileScan") == 2


def test_filters_on_columns_derived_from_long_calendar_stay_fast(spark):
    """Predicate pushdown inlines column expressions, which takes hours here if one is inlined into a lambda."""
    calendars_df = build_study_calendars(
        table(spark, "study_streaks", make_study_days(1, *range(20, 8000, 2)))
    )
    start_time = time.monotonic()
    features_df = with_activity_features(
        calendars_df.withColumn("cutoff", instant(CUTOFF))
    )
    assert features_df.where("longest_streak = 1 AND current_streak = 0").count() == 1
    assert (
        with_inactivity_periods(calendars_df, CUTOFF, 7)
        .selectExpr("inline(silences)")
        .count()
        == 1
    )
    assert time.monotonic() - start_time < 60


def test_multi_day_scoring_avoids_per_cutoff_set_aggregation_and_fits_jit_method_limit(
    spark, small_dir, capsys
):
    model = StumpModel(
        0.0,
        tuple(
            Stump(name, split, -0.1, 0.1)
            for name in FEATURES
            for split in (0.5, 2.0, 9.0)
        ),
        {},
    )
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        scored_df = model.score(
            build_feature_matrices(
                extract_folder(spark, small_dir), [CUTOFF - timedelta(1), CUTOFF]
            )
        )
        scored_df.explain("codegen")
        assert not re.search(
            r"ObjectHashAggregate\(keys=\[user_id#\d+L, cutoff",
            get_executed_plan(scored_df),
        )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
