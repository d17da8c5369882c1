import json
import random
import re
from datetime import timedelta

import pytest

from lapsecast.models.stumps import Stump, StumpModel
from lapsecast.operators.small import create_local_df
from lapsecast.scoring.explain import top_factors, with_risk_factors, with_top_rules
from lapsecast.scoring.rules import RULES
from lapsecast.serving.log import LOGGED_FIELDS
from lapsecast.serving.published import ParsedRuns, PublishedRuns
from lapsecast.serving.requests import LOOKUP_ENDPOINT, PAGE_ENDPOINT
from lapsecast.session import materialize
from lapsecast.sources.schemas import TABLE_SCHEMAS
from tests.support import CUTOFF

RUNS = {"first": CUTOFF, "second": CUTOFF + timedelta(days=1)}


def capture_explain_output(df, capsys, mode="simple"):
    df.explain(mode)
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def snapshots(spark):
    def make_record_json(user_id):
        factors = [{"feature": rule.feature} for rule in RULES[user_id : user_id + 3]]
        level = ("high", "medium", "low")[user_id % 3]
        fields = {
            "name": f"Student {user_id}",
            "dropout_probability": user_id / 8,
            "risk_level": level,
        }
        return json.dumps(
            fields | {"days_since_last_activity": user_id, "top_risk_factors": factors}
        )

    # Synthetic records; the last student's JSON is deliberately truncated.
    json_records = [*map(make_record_json, range(6)), make_record_json(6)[:40]]
    rows = [
        {
            "run_stamp": stamp,
            "user_id": user_id,
            "written_at": written_at,
            "record_json": record_json,
        }
        for stamp, written_at in RUNS.items()
        for user_id, record_json in enumerate(json_records)
    ]
    return create_local_df(spark, rows, TABLE_SCHEMAS["prediction_snapshots"])


@pytest.fixture(scope="module")
def requests(spark):
    lookups = [
        (1, 1, False),
        (2, 30, False),
        (2, 31, False),
        (3, 2, True),
        (4, 60, False),
    ]
    request_specs = [(LOOKUP_ENDPOINT, *lookup) for lookup in lookups] + [
        (PAGE_ENDPOINT, 5, 3, False)
    ]
    rows = [
        dict(
            request_id=request_id,
            endpoint=endpoint,
            user_id=user_id,
            requested_at=CUTOFF + timedelta(hours=hour),
            fresh=fresh,
        )
        for request_id, (endpoint, user_id, hour, fresh) in enumerate(request_specs)
    ]
    return create_local_df(spark, rows, TABLE_SCHEMAS["api_requests"])


def test_lookups_parse_only_matching_records(snapshots, requests):
    records = PublishedRuns.in_table(snapshots, requests).records_for(
        requests, ["name"]
    )
    assert sorted(records.select("run_stamp", "name").collect()) == [
        ("first", "Student 1"),
        ("second", "Student 2"),
    ]


def test_pages_and_summaries_reuse_parsed_records(snapshots, requests, capsys):
    unparsed, parsed = (
        runs_cls.in_table(snapshots, requests)
        for runs_cls in (PublishedRuns, ParsedRuns)
    )
    pages = parsed.page_lists(LOGGED_FIELDS)
    summaries = parsed.summaries()
    assert pages.inputFiles() and set(pages.inputFiles()) == set(summaries.inputFiles())
    assert "from_json" not in capture_explain_output(
        pages, capsys
    ) + capture_explain_output(summaries, capsys)
    assert sorted(summaries.collect()) == sorted(unparsed.summaries().collect())
    assert summaries.select("total_students", "n_unusable").collect() == [(6, 1)] * 2
    for fields in (LOGGED_FIELDS, ["name"]):
        assert sorted(parsed.page_lists(fields).collect()) == sorted(
            unparsed.page_lists(fields).collect()
        )


def test_top_rules_match_top_factors(spark, capsys):
    rng = random.Random(1)
    edge_values = [None, float("nan"), float("inf"), 0.0, 999.0]
    rows = [{rule.feature: float(rule.threshold) for rule in RULES}, {}] + [
        {
            rule.feature: rng.choice(
                [*edge_values, rule.threshold + 1e-12, rng.uniform(0, 2)]
            )
            for rule in RULES
        }
        for _ in range(500)
    ]
    matrix = materialize(
        create_local_df(
            spark, rows, ", ".join(f"{rule.feature} double" for rule in RULES)
        )
    )
    importances = {rule.feature: index % 3 / 10 for index, rule in enumerate(RULES[1:])}
    top_rules_df = with_top_rules(matrix, importances)
    pairs = (
        with_risk_factors(top_rules_df, importances)
        .select("rules", top_factors()["rule"])
        .collect()
    )
    assert all(rules == expected for rules, expected in pairs)
    assert {0, 5} <= {len(rules) for rules, _ in pairs}
    assert (
        max(
            map(
                int,
                re.findall(
                    r"maxMethodCodeSize:(\d+)",
                    capture_explain_output(top_rules_df, capsys, "codegen"),
                ),
            )
        )
        < 8000
    )


def test_stump_sum_avoids_interpreted_higher_order_function(spark, capsys):
    model = StumpModel(0.0, (Stump("total_quizzes", 1.0, 0.0, 40.0),), {})
    scored_df = model.score(spark.range(2).toDF("total_quizzes"))
    assert [row["probability"] for row in scored_df.collect()] == [0.5, 1.0]
    assert not re.search(
        r"\(array\(\(.*total_quizzes.*lambdafunction",
        capture_explain_output(scored_df, capsys),
    )
