from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from lapsecast.features.matrix import (
    build_feature_matrices,
    feature_matrix,
    checkpoint_history,
)
from lapsecast.functions.times import instant
from lapsecast.models.registry import (
    VERSION_SCHEMA,
    get_production_versions_at,
    with_promotion_status,
)
from lapsecast.operators.small import create_local_df
from lapsecast.plans import replay as replaying
from lapsecast.plans.replay import ReplayResult
from tests.support import (
    CUTOFF,
    assert_same_rows,
    collect_by_key,
    model_version,
    make_raw_data,
    make_student,
    make_study_days,
    table,
    with_read_counter,
)


def day(offset):
    return CUTOFF.date() + timedelta(offset)


def test_point_in_time_production_version_matches_promotion_status(spark):
    scores = [None, None, 0.5, 0.5, None, 0.9, 0.2, 0.3, 0.1]
    rows = [
        model_version(n, cv_f1_mean=f1, registered_at=CUTOFF + timedelta(n))
        for n, f1 in enumerate(scores)
    ]
    rows[6]["restored_version"] = 2
    rows[2]["registered_at"] += timedelta(2)
    versions = create_local_df(spark, rows, VERSION_SCHEMA)
    times = [CUTOFF + timedelta(days) for days in range(-1, 9)]
    expected = {
        as_of: row["version"]
        for as_of in times
        for row in with_promotion_status(
            versions.filter(col("registered_at") <= instant(as_of))
        ).collect()
        if row["stage"] == "Production"
    }
    assert get_production_versions_at(versions, times) == expected and list(
        expected.values()
    ) == [0, 1, 1, 3, 2, 5, 6, 7, 7]


def test_resumed_replay_skips_completed_days_and_evaluates_only_complete_weeks(
    spark, tmp_path, monkeypatch
):
    students = [make_student(1), make_student(2), make_student(3, age_days=-2)]
    raw = make_raw_data(
        spark, dim_users=students, study_streaks=make_study_days(1, -1, -9)
    )
    better_version = model_version(
        2,
        cv_f1_mean=0.9,
        intercept=2.0,
        registered_at=CUTOFF + timedelta(days=2, hours=10),
    )
    versions = table(
        spark,
        "model_versions",
        [model_version(1, cv_f1_mean=0.5, intercept=-2.0), better_version],
    )
    replay = ReplayResult(spark, str(tmp_path))
    period = (day(-1), day(3), CUTOFF + timedelta(10))
    load_version = replaying.load_version

    def fail_on_second_version(session, version):
        if version["version"] == 2:
            raise InterruptedError
        return load_version(session, version)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(replaying, "load_version", fail_on_second_version)
        replay.run(raw, versions, *period)
    completed_files = set(replay.scores().inputFiles())
    assert (
        replay.run(raw, versions, *period) == [day(2), day(3)]
        and replay.run(raw, versions, *period) == []
    )
    assert completed_files < set(replay.scores().inputFiles())

    report = collect_by_key(replay.report(raw.streaks, *period), "run_date")
    columns = ("version", "n_students", "high_risk_count", "tp", "fp", "fn", "tn")
    assert {
        run_date: tuple(row[name] for name in columns)
        for run_date, row in report.items()
    } == {
        day(0): (1, 2, 0, 0, 0, 1, 1),
        day(1): (1, 2, 0, 0, 0, 2, 0),
        day(2): (2, 3, 3, 2, 1, 0, 0),
        day(3): (2, 3, 3, None, None, None, None),
    }
    with pytest.raises(ValueError, match="not happened"):
        replay.run(raw, versions, day(0), day(10), period[2])


def test_replay_passes_share_one_scan_of_activity_tables(spark, tmp_path):
    word_rows = [
        {"user_id": 1, "vocabulary_id": days, "last_seen": CUTOFF + timedelta(days)}
        for days in (-1, 17)
    ]
    raw = make_raw_data(
        spark,
        dim_users=[make_student(1)],
        word_progress=word_rows,
        study_streaks=make_study_days(1, 3),
    )
    (words, word_reads), (streaks, streak_reads) = map(
        with_read_counter, (raw.words, raw.streaks)
    )
    stump = {"feature": "words_attempted", "split": 1.5, "below": 9.0, "above": -9.0}
    versions = table(spark, "model_versions", [model_version(1, stumps=[stump])])
    replay = ReplayResult(spark, str(tmp_path))
    replay.run(
        replace(raw, words=words, streaks=streaks),
        versions,
        day(0),
        day(19),
        CUTOFF + timedelta(30),
    )
    assert [
        row["risk_level"] for row in replay.scores().orderBy("run_date").collect()
    ] == ["high"] * 17 + ["low"] * 3
    assert (word_reads.value, streak_reads.value) == (2, 1)


def test_checkpointed_history_matches_per_cutoff_matrices_with_null_duplicate_and_missing_rows(
    spark,
):
    """Quizzes fall on and just before each cutoff and each recent-window start; there are no writing submissions."""
    times = [
        None,
        *[
            CUTOFF + timedelta(days, microseconds=micros)
            for days in (-20, -14, -7, 0, 7)
            for micros in (-1, 0)
        ],
    ]
    quizzes = [
        {
            "attempt_id": n,
            "user_id": user_id,
            "score": n % 4 or None,
            "total_questions": 4,
            "completed_at": time,
        }
        | {"section_id": n % 3 or None}
        for user_id in (1, 9, None)
        for n, time in enumerate(times)
    ]
    raw = make_raw_data(
        spark,
        dim_users=[
            make_student(1),
            make_student(1),
            make_student(2),
            make_student(3, age_days=-2),
            make_student(None),
        ],
        quiz_attempts=quizzes + quizzes[:4],
        word_progress=[{"user_id": 1, "last_seen": time} for time in times],
        audio_progress=[
            {"user_id": 2, "audio_id": 1, "listened": True, "listened_at": time}
            for time in times
        ],
        study_streaks=make_study_days(1, 1, 1, 0, -1, -7, -8),
    )
    cutoffs = [CUTOFF + timedelta(days) for days in (-1, 0, 7, 30)]
    history = checkpoint_history(raw, cutoffs)
    expected = [
        (cutoff, *row)
        for cutoff in cutoffs[1:3]
        for row in feature_matrix(raw, cutoff).collect()
    ]
    assert_same_rows(
        build_feature_matrices(raw, cutoffs[1:3], history=history).collect(), expected
    )
    with pytest.raises(ValueError, match="not taken for"):
        build_feature_matrices(raw, [CUTOFF + timedelta(1)], history=history)
    with pytest.raises(ValueError, match="labels"):
        build_feature_matrices(raw, cutoffs, 7, history)
