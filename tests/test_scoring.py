import math

import pytest

from lapsecast.features.catalogue import FEATURES, MATRIX_SCHEMA
from lapsecast.models.registry import ServingModel, load_champion
from lapsecast.models.stumps import Stump, StumpModel
from lapsecast.operators.small import create_local_df
from lapsecast.scoring.bands import with_risk_scores
from lapsecast.scoring.explain import (
    published_factors,
    with_recommendation,
    with_risk_factors,
)
from lapsecast.scoring.predictions import publish_predictions, read_predictions
from lapsecast.scoring.rules import GENERAL_ADVICE, RULES, URGENT_PREFIX
from lapsecast.serving.published import PublishedRuns
from lapsecast.serving.records import validate_records
from lapsecast.storage.snapshots import SnapshotStore
from tests.support import (
    CUTOFF,
    collect_by_key,
    model_version,
    make_raw_data,
    records,
    make_student,
    table,
)

FEATURES_AT_THRESHOLDS = dict.fromkeys(FEATURES, 0) | {
    rule.feature: rule.threshold for rule in RULES
}


def make_feature_matrix(spark, *row_overrides):
    rows = [
        FEATURES_AT_THRESHOLDS | overrides | {"user_id": user_id}
        for user_id, overrides in enumerate(row_overrides)
    ]
    return create_local_df(spark, rows, MATRIX_SCHEMA)


@pytest.mark.parametrize(
    ("probability", "shown", "level"),
    [(0.39996, 0.4, "low"), (0.69996, 0.7, "medium"), (0.70001, 0.7, "high")],
)
def test_risk_level_is_assigned_before_rounding(spark, probability, shown, level):
    model = StumpModel(math.log(probability / (1 - probability)), (), {})
    scored = with_risk_scores(make_feature_matrix(spark, {}), model).first()
    assert (scored["dropout_probability"], scored["risk_level"]) == (shown, level)


def test_invalid_stumps_are_ignored_and_value_at_split_takes_upper_branch(spark):
    valid = {"feature": "current_streak", "split": 3.0, "below": 5.0, "above": -1.0}
    stumps = [
        valid,
        None,
        valid | {"below": None},
        valid | {"feature": "Current_Streak"},
        valid | {"feature": "1; --"},
    ]
    importances = [
        None,
        {"feature": "current_streak"},
        {"feature": "current_streak", "importance": 0.5},
    ]
    versions = [
        model_version(1),
        model_version(2, cv_f1_mean=0.1, stumps=stumps, importances=importances),
    ]
    champion = load_champion(
        table(spark, "model_versions", [*versions, model_version(3, cv_f1_mean=0.1)])
    )
    assert (champion.model_version, champion.model.importances) == (
        "v2",
        {"current_streak": 0.0},
    )
    assert champion.model.score(make_feature_matrix(spark, {})).first()[
        "probability"
    ] == pytest.approx(1 / (1 + math.e))


def test_risk_factors_use_strict_thresholds_and_sort_by_weighted_severity(spark):
    violations = {
        "days_since_last_activity": 9,
        "avg_quiz_score_pct": 0.3,
        "has_subscription": 0,
        "total_quizzes": 1,
    }
    matrix = make_feature_matrix(spark, {"avg_quiz_score_pct": 0.6 - 1e-15}, violations)
    healthy, at_risk = records(
        with_risk_factors(
            matrix, {"days_since_last_activity": 0.5, "avg_quiz_score_pct": 0.1}
        )
    )
    assert healthy["risk_factors"] == []
    assert [
        (factor["feature"], repr(factor["severity"]))
        for factor in at_risk["risk_factors"]
    ] == [
        ("days_since_last_activity", "1.0"),
        ("avg_quiz_score_pct", "0.03"),
        ("total_quizzes", "0.0"),
        ("has_subscription", "0.0"),
    ]


def test_message_values_are_rounded_half_to_even(spark):
    cases = [
        ("mastery_rate", 0.125, "12%"),
        ("mastery_rate", 0.135, "14%"),
        ("activity_trend", 0.0, "0%"),
        ("avg_gap_between_sessions", 3.25, "3.2"),
        ("avg_gap_between_sessions", 4.0, "4.0"),
        ("days_since_last_activity", 1999, "1999"),
    ]
    factors_df = with_risk_factors(
        make_feature_matrix(spark, *[{feature: value} for feature, value, _ in cases]),
        {},
    )
    templates = {rule.feature: rule.message for rule in RULES}
    messages = [
        row[0][0]["message"] for row in factors_df.select(published_factors()).collect()
    ]
    assert messages == [
        templates[feature].format(formatted) for feature, _, formatted in cases
    ]


def test_recommendation_depends_on_risk_level_then_top_factor(spark):
    matrix = make_feature_matrix(spark, {}, {"current_streak": 0}, {"mastery_rate": 0})
    levels_df = with_risk_factors(matrix, {}).selectExpr(
        "*", "explode(array('low', 'medium', 'high')) AS risk_level"
    )
    rows = records(with_recommendation(levels_df))
    assert [(row["advice"], row["urgent"]) for row in rows] == [
        *[("engaged", False), ("monitor", False), ("monitor", False)],
        *[("engaged", False), ("current_streak", False), ("current_streak", True)],
        *[("engaged", False), ("generic", False), ("generic", True)],
    ]
    assert all(
        row["recommendation"].startswith(URGENT_PREFIX) == row["urgent"] for row in rows
    )


def test_message_and_advice_texts_are_unique():
    texts = [
        *GENERAL_ADVICE.values(),
        *[text for rule in RULES for text in (rule.message, rule.advice) if text],
    ]
    assert len(set(texts)) == len(texts) == 3 + 13 + 10


def test_published_records_round_trip_and_can_be_served(spark, tmp_path):
    # Synthetic names that cover edge cases in the JSON round trip.
    names = [
        '"Quoted" \\ name',
        "",
        "  padded\t",
        "line\nbreak\r ",
        "名前 🎓",
        "NaN",
        None,
    ]
    users = [
        make_student(user_id, user_name=name, email="")
        for user_id, name in enumerate(names)
    ]
    model = StumpModel(
        0.0, (Stump("total_quizzes", 1.0, 2.0, 0.0),), {"total_quizzes": 1.0}
    )
    store = SnapshotStore(spark, str(tmp_path))
    snapshot = publish_predictions(
        make_raw_data(spark, dim_users=users), ServingModel("v1", model), CUTOFF, store
    )

    published = records(read_predictions(spark, snapshot).orderBy("risk_rank"))
    assert [row["name"] for row in published] == names
    assert {
        (row["total_students"], row["generated_at"], len(row["top_risk_factors"]))
        for row in published
    } == {(len(names), CUTOFF, 5)}
    runs = PublishedRuns.in_folder(
        store, table(spark, "api_requests", [{"requested_at": CUTOFF}])
    )
    served = collect_by_key(validate_records(runs.snapshots), "user_id")
    assert [served[user_id]["name"] for user_id in range(len(names))] == names
    assert served[0]["top_risk_factors"] == published[0]["top_risk_factors"]
