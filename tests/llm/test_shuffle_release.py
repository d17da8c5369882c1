"""Tests that shuffle files are cleaned up once the resulting DataFrame is materialized."""

from lapsecast.llm.tasks import _SHUFFLE_CLEANUP_SETTING, releasing_shuffles
from lapsecast.session import materialize
from tests.support import session_settings


def get_registered_shuffle_ids(spark):
    statuses = (
        spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().shuffleStatuses()
    )
    return set(statuses.keys().mkString(" ").split())


def test_releases_shuffles_and_restores_config_after_materializing(spark):
    initial_ids = get_registered_shuffle_ids(spark)
    with releasing_shuffles(spark):
        counts_df = materialize(
            spark.range(1000)
            .selectExpr("id % 7 AS key")
            .groupBy("key")
            .count()
            .repartition(2)
        )
    assert (
        get_registered_shuffle_ids(spark) <= initial_ids
        and spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None
    )
    assert sum(row["count"] for row in counts_df.collect()) == 1000


def test_does_not_override_explicit_session_config(spark):
    with session_settings(
        spark, {_SHUFFLE_CLEANUP_SETTING: "false"}
    ), releasing_shuffles(spark):
        assert spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "false"
