from datetime import timedelta

import pytest

from lapsecast.models.stumps import Stump, StumpModel
from lapsecast.operators.small import create_local_df
from lapsecast.serving import live
from lapsecast.serving.live import LiveRescorer
from tests.support import CUTOFF, collect_by_key, make_raw_data, make_student

STUDENTS, HOURS = 60, 24

# An account becomes high risk once it is 10 days old. Student 0 reaches that age at 9:30, all others at 6:30.
MODEL = StumpModel(
    0.0, (Stump("account_age_days", 10.0, -2.0, 2.0),), {"has_subscription": 1.0}
)


@pytest.fixture(scope="module")
def requests(spark):
    rows = [
        {"request_id": hour, "requested_at": CUTOFF + timedelta(hours=hour)}
        for hour in range(HOURS)
    ]
    df = create_local_df(spark, rows, "request_id long, requested_at timestamp_ntz")
    return df.selectExpr("*", "'high' AS level", "2 AS size")


@pytest.fixture(scope="module")
def rescoring(spark, requests):
    students = [
        make_student(user_id, age_days=10 - (6.5 if user_id else 9.5) / 24)
        for user_id in range(STUDENTS)
    ]
    return LiveRescorer(requests, make_raw_data(spark, dim_users=students), MODEL)


@pytest.fixture
def entering_the_tree(monkeypatch):
    """Record the row count of each DataFrame that ``LiveRescorer._in_nodes`` splits into tree nodes."""
    row_counts = []
    original_in_nodes = LiveRescorer._in_nodes

    def spy_in_nodes(self, spans):
        row_counts.append(spans.count())
        return original_in_nodes(self, spans)

    monkeypatch.setattr(LiveRescorer, "_in_nodes", spy_in_nodes)
    return row_counts


def test_summaries_count_all_students_but_rank_only_first_mention_candidates(
    rescoring, requests, entering_the_tree
):
    summaries = collect_by_key(rescoring.summaries(requests), "request_id")
    expected_high_risk = [0] * 7 + [STUDENTS - 1] * 3 + [STUDENTS] * 14
    assert [
        summaries[hour]["high_risk_count"] for hour in range(HOURS)
    ] == expected_high_risk
    assert {summary["total_students"] for summary in summaries.values()} == {STUDENTS}
    assert [summaries[hour]["avg_dropout_probability"] for hour in (0, 23)] == [
        0.1192,
        0.8808,
    ]
    assert (
        summaries[6]["top_factors"] == []
        and summaries[7]["top_factor_counts"] == [STUDENTS - 1] * 5
    )
    assert summaries[7]["top_factors"][:2] == [
        "has_subscription",
        "days_since_last_activity",
    ]
    assert sum(entering_the_tree) < STUDENTS / 5


def test_pages_rank_only_top_k_candidates(
    rescoring, requests, entering_the_tree, monkeypatch
):
    monkeypatch.setattr(live, "MAX_PAGE_SIZE", 2)
    pages = dict(
        rescoring.pages(requests).select("request_id", "page.user_id").collect()
    )
    assert [pages[hour] for hour in range(HOURS)] == [[]] * 7 + [[1, 2]] * 3 + [
        [0, 1]
    ] * 14
    assert sum(entering_the_tree) < STUDENTS / 5
