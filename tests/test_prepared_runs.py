from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr

from lapsecast.serving import prepared, queries
from lapsecast.serving.desk import CachedRequestHandler, build_cached_responses
from lapsecast.serving.freshness import Run, list_published_runs, read_runs_from_footers
from lapsecast.serving.prepared import PreparedRuns, prepare_run, prepare_table
from lapsecast.serving.published import PublishedRuns
from lapsecast.serving.records import RECORD_FIELDS, parse_records
from lapsecast.serving.sql import CACHED_ANSWERS, LOOKUP_ANSWERS
from lapsecast.sources.warehouse import read_table, read_tables
from lapsecast.storage.footers import read_footer_aggregates
from lapsecast.storage.workspace import Workspace
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    jobs_started,
    count_scanned_rows,
    table,
)
from tests.test_plan_shapes import get_executed_plan
from tests.test_serving import WRITTEN_AT, text


def make_run_df(spark, run_stamp, *json_records, written_at=WRITTEN_AT):
    rows = [
        {"user_id": user_id, "record_json": record}
        for user_id, record in enumerate(json_records)
    ]
    return table(
        spark,
        "prediction_snapshots",
        [row | {"run_stamp": run_stamp, "written_at": written_at} for row in rows],
    )


def get_file_mtimes(snapshot):
    return {path: path.stat().st_mtime_ns for path in Path(snapshot.path).rglob("*")}


@pytest.fixture(scope="module")
def folder(spark, small_dir):
    store = Workspace.scratch(spark).prepared
    prepare_table(
        read_table(spark, small_dir, "prediction_snapshots"), store, model_version="v1"
    )
    return store


def test_prepared_and_published_runs_return_same_responses(spark, small_dir, folder):
    requests_df, snapshots_df = read_tables(
        spark, small_dir, "api_requests", "prediction_snapshots"
    )
    sources = PreparedRuns.in_folder(folder, requests_df), PublishedRuns.in_table(
        snapshots_df, requests_df, "v1"
    )
    for handler_method in (
        CachedRequestHandler.lookups,
        CachedRequestHandler.pages,
        CachedRequestHandler.summaries,
    ):
        assert_same_rows(
            *[
                handler_method(CachedRequestHandler(requests_df, runs)).collect()
                for runs in sources
            ]
        )


def test_response_plan_has_no_json_parsing_window_or_aggregation(
    spark, small_dir, folder
):
    requests_df = read_table(spark, small_dir, "api_requests")
    plan = get_executed_plan(
        build_cached_responses(requests_df, PreparedRuns.in_folder(folder, requests_df))
    )
    assert not [
        keyword
        for keyword in ("record_json", "from_json", "Window", "Aggregate")
        if keyword in plan
    ]


def test_repeated_preparation_and_batching_do_not_change_responses(
    spark, small_dir, folder, monkeypatch
):
    requests_df, snapshots_df = read_tables(
        spark, small_dir, "api_requests", "prediction_snapshots"
    )
    mtimes_before = {snapshot: get_file_mtimes(snapshot) for snapshot in folder.all()}
    (rerun_snapshot,) = prepare_table(
        snapshots_df, folder, [min(list_published_runs(snapshots_df))], "v1"
    )
    assert folder.all() == [rerun_snapshot, *list(mtimes_before)[1:]] and all(
        get_file_mtimes(snapshot) == mtimes
        for snapshot, mtimes in mtimes_before.items()
    )

    monkeypatch.setattr(prepared, "MAX_NAMED_STUDENTS", 5)
    is_early = col("requested_at") < "2025-06-28 15:00:00"
    request_batches = requests_df.filter(is_early), requests_df.filter(~is_early)
    response_batches = [
        build_cached_responses(batch_df, PreparedRuns.in_folder(folder, batch_df))
        for batch_df in request_batches
    ]
    assert_matches_sql(
        response_batches[0].union(response_batches[1]), CACHED_ANSWERS, small_dir
    )


def test_partially_prepared_run_is_not_visible(spark, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    store = Workspace.scratch(spark).prepared
    later_written_at = WRITTEN_AT + timedelta(hours=1)
    prepare_table(
        make_run_df(
            spark, "r1", text(dropout_probability=0.25), text(dropout_probability=0.5)
        ),
        store,
    )
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(prepared, "_summary", raise_interrupted)
        prepare_table(
            make_run_df(spark, "r2", text(), written_at=later_written_at), store
        )
    with jobs_started(spark) as jobs:
        fresh_runs = PreparedRuns.fresh_at(store, later_written_at)
    assert not jobs and fresh_runs.page(size=1).select(
        "run_stamp", "user_id"
    ).collect() == [("r1", 1)]
    assert [
        PreparedRuns.fresh_at(store, WRITTEN_AT + timedelta(minutes=age))
        for age in (-1, 1441)
    ] == [None, None]


def test_summary_mean_rounds_half_to_even_and_empty_run_has_zeros(spark):
    probabilities_by_run = {
        "down": (0.0002, 0.0003),
        "up": (0.0003, 0.0004),
        "huge": (1e30, 1e30),
        "none": ("n/a",),
    }
    run_dfs = [
        make_run_df(
            spark, run_stamp, *[text(dropout_probability=p) for p in probabilities]
        )
        for run_stamp, probabilities in probabilities_by_run.items()
    ]
    store = Workspace.scratch(spark).prepared
    snapshots = prepare_table(
        run_dfs[0].union(run_dfs[1]).union(run_dfs[2]).union(run_dfs[3]), store
    )
    snapshots.append(
        prepare_run(parse_records(run_dfs[0]).limit(0), Run(WRITTEN_AT, "empty"), store)
    )
    summaries = collect_by_key(
        spark.read.parquet(*[f"{snapshot.path}/summary" for snapshot in snapshots]),
        "run_stamp",
    )
    metrics = {
        run_stamp: (row["avg_dropout_probability"], row["n_unusable"])
        for run_stamp, row in summaries.items()
    }
    assert metrics == {
        "down": (0.0002, 0),
        "up": (0.0004, 0),
        "huge": (1e30, 0),
        "none": (0, 1),
        "empty": (0, 0),
    }


def test_point_lookup_scans_small_fraction_of_large_run(spark):
    n_rows = 200_000
    store = Workspace.scratch(spark).prepared
    record_df = parse_records(make_run_df(spark, "r", text())).select(*RECORD_FIELDS)
    replicated_df = record_df.selectExpr("*", f"explode(sequence(1L, {n_rows})) AS id")
    prepare_run(
        replicated_df.withColumn("user_id", expr(f"id * 7919 % {n_rows} * 2")),
        Run(WRITTEN_AT, "r"),
        store,
    )
    lookup_request = {
        "request_id": 1,
        "requested_at": WRITTEN_AT,
        "endpoint": "/predict/dropout-risk",
        "user_id": 123_456,
    }
    requests_df = table(spark, "api_requests", [lookup_request])
    runs = PreparedRuns.in_folder(store, requests_df)
    response_df = CachedRequestHandler(requests_df, runs).lookups()
    assert (
        response_df.first()["found"]
        and 0 < count_scanned_rows(response_df) < n_rows / 100
    )
    # A missing ID between two existing IDs passes min/max pruning, so only the Bloom filter can rule it out.
    assert count_scanned_rows(runs.records([123_457])) == 0


def test_reads_run_timestamps_from_footers_of_partitioned_table(
    spark, small_dir, tmp_path
):
    path = f"{tmp_path}/runs"
    snapshots_df = read_table(spark, small_dir, "prediction_snapshots")
    pq.write_to_dataset(
        pq.read_table(f"{small_dir}/prediction_snapshots.parquet"), path, ["run_stamp"]
    )
    # Deliberately corrupt every data page so that reading any of them would fail.
    for file in Path(path).rglob("*.parquet"):
        content = file.read_bytes()
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        file.write_bytes(
            content[:4].ljust(len(content) - footer_size, b"\xff")
            + content[-footer_size:]
        )
    conf_before = spark.conf.getAll
    assert sorted(read_runs_from_footers(spark, path)) == sorted(
        list_published_runs(snapshots_df)
    )
    assert "MAX(written_at)" in get_executed_plan(
        read_footer_aggregates(spark, path, "run_stamp", "written_at")
    )
    assert spark.conf.getAll == conf_before
    assert (
        read_runs_from_footers(spark, f"{small_dir}/prediction_snapshots.parquet")
        is None
    )


def test_lookups_are_unchanged_when_table_is_partitioned_by_run(
    spark, small_dir, tmp_path
):
    snapshots_table = pq.read_table(f"{small_dir}/prediction_snapshots.parquet")
    pq.write_to_dataset(
        snapshots_table,
        tmp_path / "prediction_snapshots.parquet",
        ["run_stamp"],
        coerce_timestamps="ms",
    )
    pq.write_table(
        pq.read_table(f"{small_dir}/api_requests.parquet"),
        tmp_path / "api_requests.parquet",
    )
    assert_matches_sql(
        queries.student_lookups(spark, str(tmp_path)), LOOKUP_ANSWERS, small_dir
    )
