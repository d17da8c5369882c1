from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lapsecast.session import (
    checkpoint_frame,
    parallel_map,
    materialize,
    new_scratch_path,
    scratch_scope,
    get_shared_folder,
)
from lapsecast.storage.runs import RunHistory
from lapsecast.storage.snapshots import SnapshotNotFoundError, SnapshotStore
from lapsecast.storage.tables import AppendOnlyTable, Journal, UpsertTable
from tests.support import collect_by_key


def make_failing_df(spark):
    return spark.range(100, numPartitions=4).selectExpr(
        "id AS key", "IF(id < 99, id, raise_error('lost')) AS value"
    )


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "x").startswith(checkpoint_dir) and new_scratch_path(
        spark, "x"
    ) != new_scratch_path(spark, "x")
    assert (
        checkpoint_frame(spark.range(3)).count() == 3
        and checkpoint_dir in spark.sparkContext.getCheckpointDir()
    )


@pytest.mark.parametrize(
    "master",
    ["yarn", "spark://host:7077", "k8s://https://host", "local-cluster[2,1,1024]"],
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    shared_dir = Path(get_shared_folder(spark))
    existing_df = materialize(spark.range(2))
    entries_before = set(shared_dir.iterdir())
    with scratch_scope(spark):
        assert parallel_map(
            spark, lambda size: materialize(spark.range(size)).count(), [1, 3]
        ) == [1, 3]
    assert set(shared_dir.iterdir()) == entries_before and existing_df.count() == 2
    assert Path(new_scratch_path(spark, "later")).parent == shared_dir


def test_parallel_map_preserves_order_and_propagates_errors(spark):
    assert parallel_map(spark, lambda size: spark.range(size).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        parallel_map(spark, lambda size: 1 / size, [1, 0])


def test_get_defaults_to_latest_complete_snapshot_by_name(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    with pytest.raises(SnapshotNotFoundError, match="no complete snapshot"):
        store.get()
    for name in ("20250630_000000", "20250623_000000"):
        with store.publishing(name) as draft:
            draft.manifest["of"] = name
    with pytest.raises(OSError), store.publishing("20250701_000000") as draft:
        spark.range(3).write.parquet(draft.path)
        raise OSError
    assert store.get().manifest == {"of": "20250630_000000"}
    assert store.find("20250701_000000") is None


def test_republishing_replaces_only_that_snapshot_without_breaking_readers(
    spark, tmp_path
):
    store = SnapshotStore(spark, str(tmp_path))
    snapshot_dfs = []
    for name, size in (("a", 1), ("b", 2), ("b", 3)):
        with store.publishing(name) as draft:
            spark.range(size).write.parquet(draft.path)
        snapshot_dfs.append(spark.read.parquet(store.get(name).path))
    assert [spark.read.parquet(snapshot.path).count() for snapshot in store.all()] == [
        1,
        3,
    ]
    assert snapshot_dfs[1].count() == 2


@pytest.mark.parametrize("name", ["", "../up", "a/b", "a*", "_hidden"])
def test_invalid_snapshot_names_are_rejected(spark, tmp_path, name):
    with pytest.raises(ValueError, match="cannot name a snapshot"):
        SnapshotStore(spark, str(tmp_path)).begin(name)


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), "key bigint, value bigint")
    with pytest.raises(Exception, match="lost"):
        table.append(make_failing_df(spark), "first")
    assert table.read().isEmpty()
    for _ in range(2):
        batch = table.append(
            spark.range(5).selectExpr("id AS value", "id AS key"),
            "first",
            {"top": F.max("key")},
        )
    assert (table.read().count(), batch.manifest) == (5, {"top": 4})


def test_filter_on_partition_column_prunes_partitions(spark, tmp_path):
    table = AppendOnlyTable(
        spark, str(tmp_path), "day date, id bigint", partition_by="day"
    )
    for batch_id in ("1e999999999", "second"):
        table.append(
            spark.range(6).selectExpr(
                "id", "date_add(DATE '2025-01-01', int(id % 3)) AS day"
            ),
            batch_id,
        )
    filtered_df = table.read().filter(col("day") == date(2025, 1, 2))
    assert sorted(row["id"] for row in filtered_df.collect()) == [1, 1, 4, 4]
    assert (
        "PartitionFilters: [isnotnull(day"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_upserts_stay_consistent_across_compaction_retries_and_failures(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(UpsertTable, "REWRITE_EVERY", 3)
    table = UpsertTable(spark, str(tmp_path), "key bigint, value bigint", ["key"])
    expected = {}
    for i in range(5):
        table.upsert(
            spark.range(i, i + 2).selectExpr("id AS key", f"{-i}L AS value"), f"turn{i}"
        )
        expected |= {i: -i, i + 1: -i}
        assert dict(table.read().collect()) == expected
    table.upsert(spark.range(9).selectExpr("id AS key", "id AS value"), "turn0")
    with pytest.raises(Exception, match="lost"):
        table.upsert(make_failing_df(spark), "failed")
    assert dict(table.read().collect()) == expected
    assert all(table.holds(f"turn{i}") for i in range(5))
    assert (table.last_batch_id(), table.holds("failed")) == ("turn4", False)
    assert len({path.split("/")[-3] for path in table.read().inputFiles()}) == 2


def test_buckets_are_compacted_independently(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(UpsertTable, "REWRITE_EVERY", 2)
    table = UpsertTable(
        spark, str(tmp_path), "key bigint, value bigint", ["key"], bucket_by="key"
    )
    table.upsert(spark.range(100).selectExpr("id AS key", "0L AS value"))
    for i in range(1, 4):
        table.upsert(spark.range(7, 8).selectExpr("id AS key", f"{i}L AS value"))
        assert sorted(table.read().collect()) == [
            (key, i * (key == 7)) for key in range(100)
        ]
        assert len(list(tmp_path.glob(f"batch={i:010d}-*/*/bucket=*"))) == 1
    assert sorted(
        table.read(only=spark.range(7, 9).selectExpr("int(id) AS key")).collect()
    ) == [(7, 3), (8, 0)]


def test_journal_skips_batches_before_high_water_mark_reaches_value(spark, tmp_path):
    journal = Journal(spark, str(tmp_path), "id bigint", marks={"id": col("id")})
    for batch_id, end in (("z", 5), ("y", 20), ("x", 3), ("w", 0), ("y", 99)):
        journal.append(spark.range(end), batch_id)
    assert journal.high_water() == {"id": 19}
    assert [
        [*map(Journal.id_of, journal.reaching("id", value))] for value in (5, 20)
    ] == [["w", "x", "y"], []]


def test_run_history_records_changed_results_and_deduplicates_retries(spark, tmp_path):
    history = RunHistory(spark, str(tmp_path))
    assert history.read().isEmpty()
    first_id = history.record(
        "check", {"days": 7}, {"f1": 0.5, "auc": None, "odd": float("nan")}
    )
    assert history.record("check", {"days": 7}, {"f1": 0.5 + 1e-15}) == first_id
    assert (
        history.record("check", {"days": 7}, {"f1": 0.1}, run_id=first_id) == first_id
    )
    second_id = history.record("check", {"days": 14}, {"f1": 0.5})
    third_id = history.record("check", {"days": 7}, {"f1": 0.9})
    recorded = {
        run_id: (row["params"], row["value"])
        for run_id, row in collect_by_key(history.read(), "run_id").items()
    }
    assert recorded == {
        first_id: ({"days": "7"}, 0.5),
        second_id: ({"days": "14"}, 0.5),
        third_id: ({"days": "7"}, 0.9),
    }
