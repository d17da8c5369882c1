import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from lapsecast.llm.arrays import mix64
from lapsecast.llm.queries import document_shards
from lapsecast.llm.sharding import ShardSet, jump_hash, with_shard
from tests.llm.support import documents
from tests.support import collect_by_key, records, session_settings

KEYS = mix64(np.arange(100_000, dtype=np.uint64))


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row["shard"] for row in rows)
    positions = sorted((row["shard"], row["slot"]) for row in rows)
    assert positions == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


@pytest.mark.parametrize("shards", [1, 24, 10**9])
def test_vectorized_jump_hash_matches_reference(shards):
    assert jump_hash(KEYS[:500], shards).tolist() == [
        reference_jump_hash(key, shards) for key in KEYS[:500].tolist()
    ]


def test_shards_are_balanced_and_adding_a_shard_moves_minimal_keys():
    before = jump_hash(KEYS, 24)
    after = jump_hash(KEYS, 25)
    assert np.bincount(before) == pytest.approx(len(KEYS) / 24, rel=0.06)
    assert set(after[before != after]) == {24} and np.mean(
        before != after
    ) == pytest.approx(1 / 25, rel=0.06)


def test_slots_are_independent_of_partitioning_and_moving_rows_matches_resharding(
    spark, tmp_path, as_if_huge
):
    df = spark.range(500).withColumnRenamed("id", "doc_id")
    original = collect_by_key(ShardSet.write(df, f"{tmp_path}/a", 4).read(), "doc_id")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        ShardSet.write(df.selectExpr("int(doc_id)").repartition(5), f"{tmp_path}/b", 4)
    reopened = ShardSet.open(spark, f"{tmp_path}/b")
    assert collect_by_key(reopened.read(), "doc_id") == original
    assert_contiguous_slots(original.values())
    resharded = collect_by_key(ShardSet.write(df, f"{tmp_path}/c", 6).read(), "doc_id")
    moved = {
        key: row["shard"]
        for key, row in resharded.items()
        if row["shard"] != original[key]["shard"]
    }
    assert (
        dict(reopened.moving_rows(6).select("doc_id", "grown_shard").collect()) == moved
    )


def test_grow_writes_only_moved_rows_and_preserves_other_slots(spark, tmp_path):
    df = spark.range(600).selectExpr(
        "nullif(id, 7) AS doc_id", "string(id) AS grown_shard"
    )
    original = ShardSet.write(df, f"{tmp_path}/four", 4)
    original.grow(f"{tmp_path}/five", 5).grow(f"{tmp_path}/same", 5).grow(
        f"{tmp_path}/seven", 7
    )
    resharded = records(ShardSet.open(spark, f"{tmp_path}/seven").read())
    before = collect_by_key(original.read(), "doc_id")
    expected = collect_by_key(with_shard(df, 7), "doc_id")

    assert len(resharded) == len(before) == 600
    assert all(
        row == expected[row["doc_id"]] | {"slot": row["slot"]} for row in resharded
    )
    assert all(row == before[row["doc_id"]] for row in resharded if row["shard"] < 4)
    assert_contiguous_slots([row for row in resharded if row["shard"] >= 5])
    assert len(pq.read_table(f"{tmp_path}/seven/rows")) == sum(
        row["shard"] >= 5 for row in resharded
    )
    with pytest.raises(ValueError, match="appended"):
        original.grow(f"{tmp_path}/three", 3)


def test_skewed_null_key_maps_to_one_shard_but_is_split_across_tasks(
    spark, tmp_path, as_if_large
):
    df = spark.range(3_000, numPartitions=10).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id", "'x' AS slot"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        shard_set = ShardSet.write(df, str(tmp_path), 3)
    rows = records(shard_set.read())
    assert_contiguous_slots(rows)
    assert (
        len(rows) == 3_000
        and len({row["shard"] for row in rows if row["doc_id"] is None}) == 1
    )
    assert max(row["rows"] for row in shard_set.manifest().collect()) < 500


def test_report_matches_written_shards(spark, medium_dir, tmp_path):
    texts = [
        None,
        "",
        *pq.read_table(f"{medium_dir}/documents.parquet")["text"].to_pylist(),
    ]
    documents(spark, *texts).write.parquet(f"{tmp_path}/documents.parquet")
    report = collect_by_key(document_shards(spark, str(tmp_path)), "doc_id")
    assert_contiguous_slots(report.values())
    assert {row["shard"] for row in report.values()} == set(range(24))
    for doc_id, text in enumerate(texts):
        row, content = report[doc_id], (text or "").encode()
        assert (row["size"], row["text_crc32"], row["law"]) == (
            len(content) + 8,
            zlib.crc32(content),
            "key",
        )
        assert row["grown_shard"] in (row["shard"], 24)
