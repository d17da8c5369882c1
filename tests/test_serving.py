import json
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from lapsecast.models.registry import ServingModel
from lapsecast.models.stumps import Stump, StumpModel
from lapsecast.serving.dashboard import (
    band_transitions,
    top_risk_per_band,
    summarize_runs_with_latest_flag,
)
from lapsecast.serving.desk import LiveDesk
from lapsecast.serving.freshness import Run, RunTimeline
from lapsecast.serving.live import serve_all_predictions
from lapsecast.serving.log import PredictionLog
from lapsecast.serving.published import PublishedRuns
from lapsecast.serving.records import (
    write_validated_records,
    usable_records,
    validate_records,
)
from lapsecast.serving.requests import (
    LOOKUP_ENDPOINT,
    answer_lookups,
    answer_pages,
    summarize_pages,
)
from lapsecast.storage.snapshots import SnapshotStore
from tests.support import (
    collect_by_key,
    make_raw_data,
    records,
    make_student,
    table,
    with_read_counter,
)

WRITTEN_AT = datetime(2025, 6, 26, 10)
FACTOR = {
    "feature": "a",
    "value": 1,
    "threshold": 0.5,
    "severity": 1e-05,
    "message": "m",
}
RECORD = {
    "name": "",
    "email": "",
    "dropout_probability": 0.5,
    "risk_level": "medium",
    "top_risk_factors": [FACTOR],
    "days_since_last_activity": 1,
    "total_quizzes": 2,
    "words_mastered": 3,
    "current_streak": 4,
    "has_subscription": True,
    "recommendation": "r",
}


def text(**overrides):
    return json.dumps(RECORD | overrides)


def published(spark, *runs):
    """Build a snapshot table of runs r0, r1, ..., written two days apart, each a list of JSON records for users 0, 1, ..."""
    rows = [
        {
            "run_stamp": f"r{run}",
            "written_at": WRITTEN_AT + timedelta(2 * run),
            "user_id": user_id,
            "record_json": record,
        }
        for run, json_records in enumerate(runs)
        for user_id, record in enumerate(json_records)
    ]
    return table(spark, "prediction_snapshots", rows)


def requests(spark, endpoint, *request_params):
    defaults = {"endpoint": endpoint, "requested_at": WRITTEN_AT}
    rows = [
        defaults | {"request_id": request_id} | params
        for request_id, params in enumerate(request_params)
    ]
    return table(spark, "api_requests", rows)


def collect_in_request_order(df, *columns):
    return [tuple(row) for row in df.orderBy("request_id").select(*columns).collect()]


# Synthetic records, some deliberately malformed, keyed by the expected validation problem.
RECORDS_BY_PROBLEM = {
    None: [
        text(),
        f" \n{text()} ",
        text(top_risk_factors=[], dropout_probability=1),
        text(
            extra={"risk_level": 1},
            damage="x",
            closed=False,
            top_risk_factors=[FACTOR | {"Value": "x"}],
        ),
        text().replace('"value": 1', '"value": 1, "z": 1, "z": 2'),
        text(total_quizzes=2**70, ends=True, listed=[]),
    ],
    "unreadable": [
        None,
        "",
        "null",
        "7",
        '"text"',
        f"[{text()}]",
        text()[:-1],
        text()[:130],
        text() + "}",
        text() + " junk",
        f"{text()},{text()}",
        text().replace('"', "'"),
        text(dropout_probability=float("nan")),
        text() + '],"x":[1',
        text() + '],"closed":true} junk',
        text() + ',{"ends":true}]} junk',
        text() + ",",
        f'{text()}],"listed":[{text()}',
        text() + ',{"a":"',
        text(extra="\t").replace("\\t", "\t"),
        text(extra=[float("inf")]),
        text(extra=1).replace("1}", "01}"),
        text(extra="\n").replace("\\n", "\\q"),
    ],
    "bad_field": [
        "{}",
        text(name=None),
        text(name=7),
        text(dropout_probability="0.5"),
        text(total_quizzes=2.5),
        text(total_quizzes=True),
        text(has_subscription=1),
        text().replace("email", "Email"),
        text(top_risk_factors=FACTOR),
        text(top_risk_factors="[]"),
        text(top_risk_factors=[FACTOR, None]),
        text(top_risk_factors=[FACTOR, "a"]),
        text(top_risk_factors=[FACTOR | {"value": "1"}]),
        text(top_risk_factors=[FACTOR | {"message": None}]),
        text().replace("severity", "Severity"),
        text().replace('"name": ""', '"name": [{"z": 1, "z": 2, "risk_level": 3}]'),
        text(total_quizzes="2"),
        text(has_subscription="true"),
        text(top_risk_factors=[json.dumps(FACTOR)]),
        text().replace("name", " name"),
    ],
}


def test_validation_enforces_strict_json_and_field_types(spark):
    cases = [
        (record, problem)
        for problem, json_records in RECORDS_BY_PROBLEM.items()
        for record in json_records
    ]
    validated = collect_by_key(
        validate_records(published(spark, [record for record, _ in cases])), "user_id"
    )
    assert [
        (record, validated[user_id]["problem"])
        for user_id, (record, _) in enumerate(cases)
    ] == cases
    assert {name: validated[0][name] for name in RECORD} == RECORD


def test_duplicate_json_key_keeps_last_value(spark):
    duplicate_key_json = text().replace('"value": 1', '"value": 1, "value": 2')
    row = validate_records(published(spark, [duplicate_key_json])).first()
    assert (row["problem"], row["top_risk_factors"][0]["value"]) == (None, 2)


def test_parsing_preserves_quotes_whitespace_and_escapes(spark):
    names = ['" a" ', ' \\" b\\', "\\", "7", "{}", "é\n🦜"]
    json_records = [
        text(name=name, top_risk_factors=[FACTOR | {"message": name}]) for name in names
    ]
    rows = (
        validate_records(
            published(spark, [*json_records, json_records[0].replace('\\"', "\\u0022")])
        )
        .orderBy("user_id")
        .collect()
    )
    messages = [row["top_risk_factors"][0]["message"] for row in rows]
    assert [row["name"] for row in rows] == messages == [*names, names[0]]


def test_summary_pages_and_lookups_agree_on_usable_records(spark):
    json_records = [record for group in RECORDS_BY_PROBLEM.values() for record in group]
    unusable_records = (
        "{}",
        text(dropout_probability="0.5"),
        *RECORDS_BY_PROBLEM["unreadable"],
    )
    usable_ids = [
        user_id
        for user_id, record in enumerate(json_records)
        if record not in unusable_records
    ]
    snapshots = published(spark, json_records)
    timeline = RunTimeline.of(snapshots)
    lookups_df = requests(
        spark,
        LOOKUP_ENDPOINT,
        *[{"user_id": user_id} for user_id in range(len(json_records))],
    )
    found_df = answer_lookups(
        lookups_df, usable_records(snapshots, *RECORD), timeline
    ).filter("outcome = 'found'")
    page = summarize_pages(
        answer_pages(
            requests(spark, "/predictions", {}), usable_records(snapshots), timeline
        )
    )
    assert (
        sorted(collect_by_key(found_df, "user_id"))
        == sorted(page.first()["user_ids"])
        == usable_ids
    )
    assert (
        sorted(collect_by_key(top_risk_per_band(snapshots, 100), "user_id"))
        == usable_ids
    )
    assert summarize_runs_with_latest_flag(snapshots).first()["total_students"] == len(
        usable_ids
    )


def test_runs_are_pruned_to_request_time_range(spark, monkeypatch):
    monkeypatch.setattr("lapsecast.serving.freshness.MAX_RUNS", 2)
    snapshots = published(spark, *[[text()]] * 6)
    requests_df = requests(
        spark,
        "/summary",
        *[{"requested_at": WRITTEN_AT + timedelta(days)} for days in (5, 7)],
    )
    assert sorted(
        collect_by_key(
            PublishedRuns.in_table(snapshots, requests_df).snapshots, "run_stamp"
        )
    ) == ["r2", "r3"]
    assert PublishedRuns.in_table(snapshots, requests_df.limit(0)).snapshots.isEmpty()


def test_live_pages_and_summaries_are_computed_as_of_request_time(spark):
    """The run is fresh until 10:00. Student 1 takes a quiz at noon, and student 3 signs up an hour later."""
    noon = datetime(2025, 6, 27, 12)
    microsecond = timedelta(microseconds=1)
    hour = timedelta(hours=1)
    quiz = {
        "attempt_id": 1,
        "user_id": 1,
        "score": 9,
        "total_questions": 10,
        "completed_at": noon,
    }
    raw = make_raw_data(
        spark,
        dim_users=[
            make_student(1),
            make_student(2),
            make_student(3, created_at=noon + hour),
        ],
        quiz_attempts=[quiz],
    )
    model = StumpModel(
        0.0, (Stump("total_quizzes", 1.0, 2.0, -1.0),), {"total_quizzes": 1.0}
    )
    times = [
        noon - 3 * hour,
        noon,
        noon + microsecond,
        noon + hour,
        noon + hour + microsecond,
    ]
    params = [{"requested_at": time} for time in times] + [
        {"requested_at": times[0], "fresh": True}
    ]
    params += [params[4] | {"risk_level": "medium"}, params[4] | {"page_limit": 2}]
    params += [{"requested_at": datetime(2020, 1, 1)}]
    requests_df = requests(spark, "/predictions", *params).union(
        requests(spark, "/summary", *params)
    )
    handler = LiveDesk(
        requests_df,
        PublishedRuns.in_table(published(spark, [text()]), requests_df),
        raw,
        ServingModel("v1", model),
    )

    pages = dict(handler.pages().select("request_id", "page.user_id").collect())
    assert pages == {
        1: [1, 2],
        2: [2, 1],
        3: [2, 1],
        4: [2, 3, 1],
        5: [1, 2],
        6: [],
        7: [2, 3],
        8: [],
    }
    summaries = collect_by_key(handler.summaries(), "request_id")
    metrics = (
        "total_students",
        "high_risk_count",
        "low_risk_count",
        "avg_dropout_probability",
    )
    # The probabilities are 0.8808 and 0.2689, so their mean is an exact rounding tie.
    expected = {
        1: [2, 2, 0, 0.8808],
        2: [2, 1, 1, 0.5748],
        4: [3, 2, 1, 0.6768],
        8: [0, 0, 0, 0],
    }
    assert {
        request_id: [summaries[request_id][name] for name in metrics]
        for request_id in expected
    } == expected
    assert summaries[4]["top_factors"][:2] == [
        "total_quizzes",
        "days_since_last_activity",
    ]
    assert (
        summaries[4]["top_factor_counts"],
        summaries[8]["top_factors"],
        set(summaries),
    ) == ([2] * 5, [], set(pages))


def test_lookups_rescored_with_pages_add_no_practice_table_scans(spark):
    """Cover lookups before, at and after the page request times, a duplicate, and inactive, unknown and null users."""
    noon = datetime(2025, 6, 27, 12)
    day = timedelta(1)
    times = [None, *[noon + days * day for days in (-30, -20, -7, 0, 0, 1)]]
    quiz = {
        "attempt_id": 1,
        "user_id": 1,
        "score": 3,
        "total_questions": 4,
        "section_id": 1,
    }
    raw = make_raw_data(
        spark,
        dim_users=[make_student(1), make_student(2)],
        quiz_attempts=[quiz | {"completed_at": time} for time in times],
        word_progress=[
            {"user_id": 1, "status": "mastered", "last_seen": time} for time in times
        ],
    )
    (quizzes, quiz_reads), (words, word_reads) = map(
        with_read_counter, (raw.quizzes, raw.words)
    )
    user_day_offsets = [(1, -25), (1, 0), (1, 0), (1, 2), (2, 0), (9, 0), (None, 0)]
    lookups = [
        {"user_id": user_id, "requested_at": noon + days * day}
        for user_id, days in user_day_offsets
    ]
    page_requests = requests(
        spark, "/predictions", {"requested_at": noon}, {"requested_at": noon + day}
    )
    requests_df = requests(spark, "/predictions/{user_id}", *lookups).union(
        page_requests
    )
    serving_model = ServingModel(
        "v1", StumpModel(0.0, (Stump("total_quizzes", 3.0, 2.0, -1.0),), {})
    )
    runs = PublishedRuns.in_table(published(spark), requests_df)
    handler = LiveDesk(
        requests_df, runs, replace(raw, quizzes=quizzes, words=words), serving_model
    ).rescored_jointly()

    responses_df = handler.lookups().select(
        "request_id", "found", "total_quizzes", "words_mastered", "risk_level"
    )
    assert sorted(responses_df.collect()) == [
        (0, True, 1, 1, "high"),
        (1, True, 3, 3, "low"),
        (2, True, 3, 3, "low"),
        (3, True, 6, 6, "low"),
        (4, True, 0, 0, "high"),
        (5, False, None, None, None),
    ]
    assert (
        handler.pages().select("page.user_id", "page.risk_level").collect()
        == [([2, 1], ["high", "low"])] * 2
    )
    # One scan detects changes and one aggregates totals; series data (quizzes) is also scanned for hot keys.
    assert (quiz_reads.value, word_reads.value) == (3 * len(times), 2 * len(times))
    assert (
        LiveDesk(page_requests, runs, raw, serving_model)
        .rescored_jointly()
        .joint_rescoring
        is None
    )


def test_live_responses_are_empty_without_requests(spark):
    requests_df = requests(spark, "/summary")
    serving_model = ServingModel("v1", StumpModel(0.0, (), {}))
    runs = PublishedRuns.in_table(published(spark), requests_df)
    handler = LiveDesk(
        requests_df,
        runs,
        make_raw_data(spark, dim_users=[make_student(1)]),
        serving_model,
    )
    assert (
        handler.pages().isEmpty()
        and handler.summaries().isEmpty()
        and handler.lookups().isEmpty()
    )


def test_invalid_records_are_quarantined_with_raw_json(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path), "check")
    write_validated_records(published(spark, [text(), "{"]), store, "today")
    path = store.get().path
    valid_df, quarantined_df = (
        spark.read.parquet(f"{path}/status={status}/run_stamp=r0")
        for status in ("sound", "quarantined")
    )
    assert valid_df.select("total_quizzes", "record_json").collect() == [(2, None)]
    assert quarantined_df.select("problem", "record_json").collect() == [
        ("unreadable", "{")
    ]


def test_request_routes_to_max_run_stamp_as_of_request_time(spark):
    microsecond = timedelta(microseconds=1)
    day = timedelta(1)
    runs = [
        Run(WRITTEN_AT, "b"),
        Run(WRITTEN_AT + 2 * day, "a"),
        Run(WRITTEN_AT + 5 * day, "c"),
        Run(WRITTEN_AT + 5 * day, "d"),
    ]
    expected = {
        -microsecond: (None, "no_snapshot"),
        0 * day: ("b", "cache"),
        day: ("b", "cache"),
        day + microsecond: ("b", "stale"),
        2 * day: ("b", "stale"),
        5 * day: ("d", "cache"),
        900 * day: ("d", "stale"),
    }
    requests_df = requests(
        spark,
        "/summary",
        *[{"requested_at": WRITTEN_AT + offset} for offset in expected],
    )
    timeline = RunTimeline(runs)
    assert collect_in_request_order(
        timeline.route(requests_df), "run_stamp", "reason"
    ) == list(expected.values())
    for offset, (stamp, reason) in expected.items():
        assert timeline.fresh_run(WRITTEN_AT + offset) == (
            stamp if reason == "cache" else None
        )
    assert timeline.stamps_between(WRITTEN_AT + day, WRITTEN_AT + 4 * day) == ["b"]
    for never_fresh in (RunTimeline(runs, max_age_minutes=0), RunTimeline([])):
        assert never_fresh.route(requests_df).filter(
            "reason = 'cache'"
        ).isEmpty() and not never_fresh.fresh_run(WRITTEN_AT)


def test_lookups_distinguish_outcomes_and_do_not_fall_back_to_older_runs(spark):
    snapshots = published(spark, [text(name=None)], [text(risk_level=None)])
    later_request = {"user_id": 0, "requested_at": WRITTEN_AT + timedelta(2)}
    requests_df = requests(
        spark,
        LOOKUP_ENDPOINT,
        {"fresh": True},
        {"user_id": 0, "fresh": True},
        {"user_id": 0},
        later_request,
    )
    responses_df = answer_lookups(
        requests_df, usable_records(snapshots), RunTimeline.of(snapshots)
    )
    assert collect_in_request_order(
        responses_df, "outcome", "run_stamp", "dropout_probability"
    ) == [
        ("invalid", None, None),
        ("live", None, None),
        ("found", "r0", 0.5),
        ("not_found", "r1", None),
    ]


def test_pages_are_filtered_ranked_limited_and_counted(spark):
    predictions = [
        (0.5, "medium"),
        (0.9, "high"),
        (0.9, "HIGH"),
        (0.5, ""),
        (0.1, "low"),
    ]
    snapshots = published(
        spark,
        [text(dropout_probability=p, risk_level=level) for p, level in predictions],
    )
    params = [
        {},
        {"risk_level": "", "page_limit": 2},
        {"risk_level": "HIGH"},
        {"risk_level": "none"},
    ]
    requests_df = requests(
        spark,
        "/predictions",
        *params,
        {"page_limit": 2**40},
        {"page_limit": -5, "fresh": True},
    )
    pages = summarize_pages(
        answer_pages(requests_df, usable_records(snapshots), RunTimeline.of(snapshots))
    )
    assert collect_in_request_order(
        pages, "outcome", "user_ids", "total_students", "high_risk_count"
    ) == [
        ("cache", [1, 2, 0, 3, 4], 5, 1),
        ("cache", [1, 2], 2, 1),
        ("cache", [2], 1, 0),
        ("cache", [], 0, 0),
        *[("invalid", None, None, None)] * 2,
    ]


def test_top_factor_ties_are_broken_by_first_occurrence(spark):
    def make_record_json(probability, *features, **overrides):
        factors = [{"feature": name} for name in features]
        return text(
            dropout_probability=probability, top_risk_factors=factors, **overrides
        )

    low_risk_record = make_record_json(0.1, "c", risk_level="low")
    run = [
        make_record_json(0.5, "a", "z"),
        make_record_json(0.6, "y", None, "b", "z"),
        low_risk_record,
    ]
    first, second = records(
        summarize_runs_with_latest_flag(published(spark, run, ["{"])).orderBy(
            "run_stamp"
        )
    )
    assert (first["top_factors"], first["top_factor_counts"]) == (
        ["z", "y", "b", "a"],
        [2, 1, 1, 1],
    )
    assert (
        first["total_students"],
        first["avg_dropout_probability"],
        first["is_latest"],
    ) == (3, 0.4, False)
    assert list(second.values()) == ["r1", True, 0, 1, 0, 0, 0, 0, [], []]


def test_dashboard_is_empty_before_first_run(spark):
    empty_df = published(spark)
    views = (
        summarize_runs_with_latest_flag(empty_df),
        top_risk_per_band(empty_df, 5),
        band_transitions(empty_df),
    )
    assert all(view.isEmpty() for view in views)


def test_forced_rescore_bypasses_cache(spark):
    snapshots = published(spark, [text()])

    def rescore(now):
        return spark.sql(
            "SELECT 7L AS user_id, 0.1D AS dropout_probability, 'low' AS risk_level"
        )

    for force, expected in ((False, (0, "cache", "r0")), (True, (7, "live", None))):
        served_df = serve_all_predictions(
            snapshots, RunTimeline.of(snapshots), rescore, WRITTEN_AT, force
        )
        assert served_df.select("user_id", "source", "run_stamp").collect() == [
            expected
        ]


def test_prediction_log_assigns_ids_fills_defaults_and_rejects_nulls(spark, tmp_path):
    string_fields = dict.fromkeys(
        ("risk_level", "model_version", "source", "endpoint"), "x"
    )
    entry = {
        "log_id": 40,
        "logged_at": WRITTEN_AT,
        "user_id": 1,
        "dropout_probability": 0.5,
        **string_fields,
    }
    existing_df = table(spark, "prediction_log", [entry])
    batch_df = existing_df.union(existing_df).drop("log_id")
    log = PredictionLog(spark, str(tmp_path))
    log.append(batch_df.limit(0))
    assert not any(tmp_path.iterdir())

    log.land(existing_df)
    for batch_id in ("first", "second", "first"):
        log.append(batch_df, batch_id)
    with pytest.raises(Exception, match="refuses a null source"):
        log.append(batch_df.withColumn("source", lit(None).cast("string")))
    logged_df = (
        log.read()
        .orderBy("log_id")
        .select("log_id", "days_since_last_activity", "has_subscription")
    )
    assert logged_df.collect() == [
        (40, None, None),
        *[(log_id, 0, False) for log_id in range(41, 45)],
    ]
    assert all("/log_date=2025-06-26/" in path for path in log.read().inputFiles())
