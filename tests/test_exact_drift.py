import math
from datetime import timedelta
from itertools import accumulate, combinations

import pytest

from lapsecast.functions.lattice import lattice_path_tail_probability
from lapsecast.models.registry import NoModelError, Registry
from lapsecast.monitoring.checks import check_champion_drift
from lapsecast.operators.small import create_local_df
from lapsecast.operators.two_sample import (
    compare_samples,
    with_exact_p_values,
    with_chi_square_or_ks_test,
)
from lapsecast.storage.workspace import Workspace
from tests.support import (
    CUTOFF,
    collect_by_key,
    model_version,
    make_raw_data,
    make_student,
    table,
)


@pytest.mark.parametrize("n, m", [(1, 1), (1, 6), (3, 3), (4, 7), (8, 6)])
def test_lattice_path_probability_matches_brute_force_enumeration(n, m):
    max_gaps = [
        max(map(abs, accumulate(m if i in positions else -n for i in range(n + m))))
        for positions in combinations(range(n + m), n)
    ]
    for gap in range(n * m + 1):
        assert lattice_path_tail_probability(gap, n, m) == pytest.approx(
            sum(max_gap >= gap for max_gap in max_gaps) / len(max_gaps)
        )


@pytest.mark.parametrize("steps", [40, 150, 1000])
def test_tail_probability_matches_closed_form_for_equal_sample_sizes(steps):
    n = 2000
    reflection_sum = sum(
        (-1) ** (k + 1) * math.comb(2 * n, n - k * steps)
        for k in range(1, n // steps + 1)
    )
    expected = 2 * reflection_sum / math.comb(2 * n, n)
    assert lattice_path_tail_probability(steps * n, n, n) == pytest.approx(
        expected, rel=1e-10, abs=0
    )


def test_exact_p_value_applies_only_to_small_non_binary_samples(spark, monkeypatch):
    monkeypatch.setattr("lapsecast.operators.two_sample.MAX_EXACT_SAMPLE", 3)
    samples = {
        "apart": ([2, 2, 3], [7, 8, 9]),
        "same": ([5, 6], [5, 6]),
        "large": ([2, 3, 4], [6, 7, 8, 9]),
        "binary": ([0, 0, 1], [1, 1, 1]),
    }
    rows = [
        {"name": name, "is_current": bool(sample_index), "value": float(value)}
        for name, sample_pair in samples.items()
        for sample_index, values in enumerate(sample_pair)
        for value in values
    ]
    comparison_df = compare_samples(
        create_local_df(spark, rows, "name string, is_current boolean, value double"),
        ["name"],
    )
    asymptotic_df = with_chi_square_or_ks_test(comparison_df)
    expected = {
        name: (False, row["p_value"])
        for name, row in collect_by_key(asymptotic_df, "name").items()
    }
    actual = {
        row["name"]: (row["is_exact"], row["p_value"])
        for row in with_exact_p_values(asymptotic_df).collect()
    }
    assert actual == expected | {"apart": (True, pytest.approx(0.1)), "same": (True, 1)}


def test_restored_champion_uses_original_baseline_and_check_is_recorded(spark):
    workspace = Workspace.scratch(spark)
    raw = make_raw_data(spark, dim_users=[make_student(user) for user in range(3)])
    registry = Registry(spark, workspace.path("registry"))
    registry.start_from(
        table(
            spark,
            "model_versions",
            [model_version(1), model_version(2, cv_f1_mean=0.9)],
        )
    )
    registry.restore("1", CUTOFF + timedelta(20))
    check = check_champion_drift(
        raw, registry.read(), workspace, CUTOFF + timedelta(30), threshold=0.2
    )
    age_row = collect_by_key(check.report, "feature")["account_age_days"]
    assert (age_row["baseline_date"], age_row["p_value"]) == (
        CUTOFF.date() - timedelta(8),
        pytest.approx(0.1),
    )
    assert check.summary["drifted_features"] == ["account_age_days"]
    params = collect_by_key(workspace.runs.read(), "metric")[
        "account_age_days.p_value"
    ]["params"]
    assert (params["model_version"], params["threshold"], params["n_ref_rows"]) == (
        "dropout v3",
        "0.2",
        "3",
    )


def test_missing_model_raises_and_empty_baseline_returns_empty_report(spark):
    workspace = Workspace.scratch(spark)
    raw = make_raw_data(spark, dim_users=[make_student(1, age_days=2)])
    with pytest.raises(NoModelError):
        check_champion_drift(raw, table(spark, "model_versions", []), workspace, CUTOFF)
    check = check_champion_drift(
        raw, table(spark, "model_versions", [model_version(1)]), workspace, CUTOFF
    )
    assert check.report.isEmpty() and check.summary is None
