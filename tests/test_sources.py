from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from lapsecast.sources.datasets import ContentTotals, extract
from lapsecast.sources.loads import (
    ListeningHistoryTable,
    StudyDaysTable,
    WordStatesTable,
)
from lapsecast.sources.purge import purge_deleted_accounts, load_purged_warehouse
from lapsecast.sources.raw_snapshots import (
    summarize_raw_data,
    read_raw_snapshot,
    write_raw_snapshot,
)
from lapsecast.sources.validation import (
    TABLE_CHECKS,
    find_invalid_rows,
    validate_sources,
)
from lapsecast.sources.warehouse import Warehouse, conform_to_schema
from lapsecast.storage.snapshots import SnapshotStore
from tests.support import (
    CUTOFF,
    collect_by_key,
    make_raw_data,
    records,
    make_student,
    make_study_days,
    table,
    make_warehouse,
)


def june_datetime(day, hour=0):
    return datetime(2025, 6, day, hour)


def test_missing_column_raises_error(spark, tmp_path):
    table(spark, "study_streaks", make_study_days(1, 1)).drop(
        "loaded_at"
    ).write.parquet(f"{tmp_path}/study_streaks.parquet")
    with pytest.raises(ValueError, match="study_streaks lacks the columns loaded_at"):
        Warehouse.in_folder(spark, str(tmp_path))["study_streaks"]


def test_zoned_timestamps_and_dates_are_cast_to_utc_timestamp_ntz(spark):
    source_df = spark.sql(
        "SELECT TIMESTAMP '2025-11-02 10:30:00+01:00' AS a, DATE '2025-06-01' AS b, 1 AS c, 2 AS extra"
    )
    conformed_df = conform_to_schema(
        source_df, "c bigint, a timestamp_ntz, b timestamp_ntz", "A table"
    )
    assert records(conformed_df) == [
        {"c": 1, "a": datetime(2025, 11, 2, 9, 30), "b": june_datetime(1)}
    ]


def test_warehouse_reads_orc_files_and_catalog_tables(spark, tmp_path):
    df = table(spark, "study_streaks", make_study_days(1, 1))
    df.write.orc(f"{tmp_path}/study_streaks.orc")
    df.write.saveAsTable("default.study_streaks")
    for warehouse in (
        Warehouse.in_folder(spark, str(tmp_path), "orc"),
        Warehouse.in_catalog(spark, "default"),
    ):
        assert records(warehouse["study_streaks"]) == records(df)


def test_jdbc_read_is_partitioned_by_id_range(spark, monkeypatch):
    df = table(spark, "study_streaks", make_study_days(1, 1))
    partition_args = []

    def fake_jdbc(reader, url, source, *partitioning, properties):
        partition_args.append(partitioning)
        return (
            df.toDF(*map(str.upper, df.columns))
            if partitioning
            else spark.sql("SELECT 5, 90")
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    assert records(
        Warehouse.over_jdbc(spark, "jdbc:none", partitions=4)["study_streaks"]
    ) == records(df)
    assert partition_args[-1] == ("user_id", 5, 91, 4)


def test_current_subscription_is_selected_by_latest_start_then_highest_id(spark):
    subscriptions = [
        {
            "subscription_id": 1,
            "user_id": 1,
            "status": "active",
            "current_period_start": june_datetime(2),
        },
        {
            "subscription_id": 2,
            "user_id": 1,
            "stripe_price_id": "plan",
            "current_period_start": june_datetime(2),
        },
        {"subscription_id": 3, "user_id": 1, "status": "trialing"},
    ]
    users = [
        make_student(1),
        make_student(2, role="Student"),
        make_student(3, role=None),
    ]
    warehouse = make_warehouse(spark, dim_users=users, subscriptions=subscriptions)
    for source, expected_price_id in (
        (warehouse, "plan"),
        (warehouse.without("subscriptions"), None),
    ):
        students_df = extract(source).students.select(
            "user_id", "subscription_status", "stripe_price_id"
        )
        assert students_df.collect() == [(1, None, expected_price_id)]


def test_raw_snapshot_preserves_empty_datasets_and_is_idempotent(spark, tmp_path):
    content = [{"content_id": 1, "kind": "audio"}, {"content_id": 2, "kind": "Audio"}]
    raw = make_raw_data(
        spark,
        dim_users=[make_student(1)],
        study_streaks=make_study_days(9, 1, 1),
        course_content=content,
    )
    store = SnapshotStore(spark, str(tmp_path))
    first, second = (
        write_raw_snapshot(raw, store, "run", with_digests=True) for _ in range(2)
    )
    assert first.manifest == second.manifest and store.all() == [second]
    stored = read_raw_snapshot(spark, second)
    assert stored.content == ContentTotals(0, 1, 0, 0)
    assert [row["activity_date"] for row in stored.streaks.collect()] == [
        june_datetime(21),
        june_datetime(21),
    ]
    stats = {row[0]: row[1:] for row in summarize_raw_data(stored).collect()}
    assert (stats["streaks"], stats["audio"]) == (
        (2, 1, 0, june_datetime(21), june_datetime(21)),
        (0, 0, 0, None, None),
    )


def test_invalid_rows_are_quarantined_with_failed_rules(spark, tmp_path):
    valid_row = {
        "attempt_id": 1,
        "user_id": 1,
        "completed_at": june_datetime(1),
        "loaded_at": june_datetime(2),
    }
    invalid_row = {
        "attempt_id": 2,
        "user_id": 9,
        "section_id": 5,
        "score": 3,
        "total_questions": 2,
        "loaded_at": june_datetime(2),
    }
    store = SnapshotStore(spark, str(tmp_path))
    warehouse = make_warehouse(
        spark,
        dim_users=[make_student(1)],
        quiz_attempts=[valid_row, invalid_row, invalid_row, invalid_row],
    )
    report = validate_sources(warehouse, store, "run")
    failure_counts = {
        row["rule"]: row["n_failed"] for row in report.filter("n_failed > 0").collect()
    }
    assert report.count() == 22
    assert failure_counts == {
        "null_time": 3,
        "unknown_user": 3,
        "repeated_row": 2,
        "unknown_content": 3,
        "out_of_range": 3,
    }
    (quarantined,) = records(spark.read.parquet(f"{store.get().path}/quiz_attempts"))
    assert (
        quarantined["attempt_id"],
        quarantined["copies"],
        set(quarantined["rules"]),
    ) == (2, 3, set(failure_counts))


def test_study_days_load_is_insert_only_and_accepts_late_arriving_rows(spark, tmp_path):
    target = StudyDaysTable(spark, str(tmp_path))
    target.insert_new(
        table(
            spark,
            "study_streaks",
            make_study_days(1, 1, 1) + [{"user_id": 1, "loaded_at": CUTOFF}],
        ),
        1,
    )
    target.insert_new(table(spark, "study_streaks", []), 2)
    target.insert_new(table(spark, "study_streaks", make_study_days(1, 1, 21)), 3)
    batch_by_date = {
        day: row["batch_no"]
        for day, row in collect_by_key(target.read(), "activity_date").items()
    }
    assert batch_by_date == {date(2025, 6, 21): 1, date(2025, 6, 1): 3}


def test_word_state_upsert_ignores_stale_updates(spark, tmp_path):
    target = WordStatesTable(spark, str(tmp_path))
    for status, last_seen in (
        ("learning", june_datetime(2)),
        ("mastered", june_datetime(3)),
        ("new", june_datetime(1)),
        ("undated", None),
    ):
        state = {
            "user_id": 1,
            "vocabulary_id": 1,
            "status": status,
            "last_seen": last_seen,
            "loaded_at": CUTOFF,
        }
        target.merge(
            table(spark, "word_progress", [state, state | {"vocabulary_id": None}])
        )
    assert [row["status"] for row in target.read().collect()] == ["mastered"]


def test_watermark_is_persisted_and_dropped_rows_are_counted(spark, tmp_path):
    listens = [
        (june_datetime(2), june_datetime(2, 1)),
        (june_datetime(1), june_datetime(4)),
        (june_datetime(2), june_datetime(4)),
        (None, june_datetime(4)),
        (june_datetime(4), june_datetime(5)),
    ]
    rows = [
        {"user_id": 1, "listened_at": listened_at, "loaded_at": loaded_at}
        for listened_at, loaded_at in listens
    ]
    audio = table(spark, "audio_progress", rows)
    for load_at in (
        june_datetime(1),
        june_datetime(3),
        june_datetime(3),
        june_datetime(5),
        june_datetime(6),
    ):
        ListeningHistoryTable(spark, str(tmp_path)).load(audio, load_at)
    target = ListeningHistoryTable(spark, str(tmp_path))
    report = target.loss_report(audio).select(
        "n_appended", "n_target", "watermark", "n_undated", "n_missed"
    )
    assert report.collect() == [
        (0, 0, None, 0, 0),
        (1, 1, june_datetime(2), 0, 0),
        (1, 2, june_datetime(4), 1, 2),
        (0, 2, june_datetime(4), 1, 2),
    ]
    assert target.read().count() == 2


def test_quarantined_submissions_include_original_text(spark):
    valid_row = {
        "submission_id": 1,
        "user_id": 1,
        "original_text": "same",
        "score": 5,
        "submitted_at": CUTOFF,
    }
    invalid_rows = [
        valid_row | {"score": 0},
        valid_row | {"score": 0, "original_text": None},
        *[valid_row | {"original_text": "b"}] * 2,
    ]
    warehouse = make_warehouse(
        spark,
        dim_users=[make_student(1)],
        writing_submissions=[valid_row, *invalid_rows],
    )
    submissions_df, *reference_dfs = warehouse.open_all(
        ["writing_submissions", "dim_users", "course_content"]
    )
    invalid_by_text = collect_by_key(
        find_invalid_rows(
            submissions_df, TABLE_CHECKS["writing_submissions"], *reference_dfs
        ),
        "original_text",
    )
    failed_rules = {text: row["rules"] for text, row in invalid_by_text.items()}
    assert failed_rules == {
        "same": ["out_of_range"],
        None: ["out_of_range"],
        "b": ["repeated_row"],
    }


def test_interrupted_purge_can_be_retried_and_removes_deleted_users_from_all_files(
    spark, tmp_path, monkeypatch
):
    requests = [
        {"request_id": request_id, "user_id": user_id}
        for request_id, user_id in enumerate((1, 2, None))
    ]
    study_days = make_study_days(1, 1, 1) + make_study_days(2, 1, 1)
    source = make_warehouse(
        spark,
        dim_users=[{"user_id": 1}],
        study_streaks=study_days,
        api_requests=requests,
    )
    root = f"{tmp_path}/first"
    original_commit = SnapshotStore.commit
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(
            SnapshotStore,
            "commit",
            lambda store, draft: (
                1 / 0 if "api" in draft.name else original_commit(store, draft)
            ),
        )
        purge_deleted_accounts(source, root)
    assert [
        load_purged_warehouse(source, root)[name].count()
        for name in ("study_streaks", "api_requests")
    ] == [2, 3]

    report = collect_by_key(purge_deleted_accounts(source, root), "table_name")
    counts = [
        list(report[name].values())[1:] for name in ("study_streaks", "api_requests")
    ]
    assert counts == [[4, 2, 1, 2, 1], [3, 1, 1, 2, 1]]
    arrow_tables = [pq.ParquetFile(path).read() for path in tmp_path.rglob("*.parquet")]
    assert {
        user_id
        for arrow_table in arrow_tables
        for user_id in arrow_table["user_id"].to_pylist()
    } == {1, None}
    rerun_report = purge_deleted_accounts(
        load_purged_warehouse(source, root), f"{tmp_path}/second"
    )
    assert (
        rerun_report.count() == 9
        and rerun_report.filter("n_removed > 0 OR n_before != n_after").isEmpty()
    )
