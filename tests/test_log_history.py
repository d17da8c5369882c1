import pytest
from pyspark.sql.functions import col

from lapsecast.operators.skew import HOT_KEY_ROWS_SETTING
from lapsecast.serving.history import build_audit_trails
from lapsecast.serving.log import PredictionLog
from lapsecast.serving.sql import AUDIT_TRAILS
from lapsecast.session import new_scratch_path
from tests.support import (
    assert_matches_sql,
    count_scanned_rows,
    session_settings,
    table,
)
from tests.test_plan_shapes import get_executed_plan

N_ROWS = 600_000


def make_servings(spark, start_id, end_id, users, seconds):
    """Generate a skewed prediction log.

    User 0 has a third of the rows, risk levels repeat in runs of varying length, and one row in 500 has a rare
    model version.
    """
    return spark.range(start_id, end_id).selectExpr(
        "id AS log_id",
        f"TIMESTAMP_NTZ '2025-06-01' + make_dt_interval(0, 0, 0, pmod(hash(id), {seconds})) AS logged_at",
        f"IF(id % 3 = 0, 0, pmod(xxhash64(id), {users})) AS user_id",
        "id % 10000 / 10000 AS dropout_probability",
        "elt(1 + greatest(pmod(hash(-id), 12) - 9, 0), 'high', 'High', 'low') AS risk_level",
        "IF(id % 500 = 1, 'rare', 'v' || id % 2) AS model_version",
        "'cache' AS source",
        "'/predictions' AS endpoint",
        "nullif(id % 5, 0) AS days_since_last_activity",
        "boolean(NULL) AS has_subscription",
    )


@pytest.fixture(scope="module")
def rows(spark):
    return make_servings(spark, 0, N_ROWS, users=20_000, seconds=2 * 86_400)


@pytest.fixture(scope="module")
def log(spark, rows):
    log = PredictionLog(spark, new_scratch_path(spark, "log"))
    log.land(rows.where(col("log_id") < N_ROWS * 0.7))
    log.land(rows.where(col("log_id") >= N_ROWS * 0.7))
    return log


@pytest.mark.parametrize(
    "wanted",
    [
        {"user_id": 777},
        {"model_version": "rare"},
        {"user_id": 0, "model_version": "rare"},
        {"model_version": "Rare"},
    ],
    ids=str,
)
def test_history_returns_matching_rows_newest_first_and_prunes_scan(log, rows, wanted):
    expected = rows.where(
        " AND ".join(f"{name} = {value!r}" for name, value in wanted.items())
    ).collect()
    assert log.history(**wanted).collect() == sorted(
        expected, key=lambda row: (row[1], row[0]), reverse=True
    )
    assert (
        count_scanned_rows(log.history(**wanted).limit(len(expected) + 1)) < N_ROWS / 20
    )


@pytest.mark.parametrize(
    "seconds, split",
    [(7200, "block#"), (1, "ExistingRDD")],
    ids=["by_minute", "by_range"],
)
def test_hot_key_audit_trail_is_split_into_blocks_and_matches_reference_sql(
    spark, tmp_path, seconds, split
):
    log_df = make_servings(spark, 0, 3000, users=100, seconds=seconds)
    log_df.toPandas().astype(
        {"days_since_last_activity": "Int64", "has_subscription": "boolean"}
    ).to_parquet(tmp_path / "prediction_log.parquet", coerce_timestamps="us")
    settings = {
        HOT_KEY_ROWS_SETTING: "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        trails_df = build_audit_trails(log_df)
        assert split in get_executed_plan(trails_df)
        assert_matches_sql(trails_df, AUDIT_TRAILS, tmp_path)


def test_empty_log_has_no_history(spark):
    log = PredictionLog(spark, new_scratch_path(spark, "log"))
    log.land(table(spark, "prediction_log", []))
    assert log.history(1).isEmpty() and build_audit_trails(log.read()).isEmpty()
