"""These tests fit ensembles with few trees because Spark adds a fixed overhead per tree. `test_default_settings`
pins the production settings."""

import json
import subprocess
import sys
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from lapsecast.dates import NOW
from lapsecast.features.catalogue import LABEL
from lapsecast.features.sql import matrix_sql_at_cutoffs
from lapsecast.models import queries
from lapsecast.models.fitted import fit
from lapsecast.models.registry import (
    NoModelError,
    Registry,
    get_champion_version,
    with_promotion_status,
)
from tests import brute_force
from tests.support import CUTOFF, model_version, records, run_sql, table


def load_matrix_via_sql(data_dir, cutoff):
    columns, _, rows = run_sql(matrix_sql_at_cutoffs(str(cutoff)), data_dir)
    return pd.DataFrame(rows, columns=columns).set_index("user_id")


def recency_auc(matrix):
    return brute_force.auc(matrix["days_since_last_activity"], matrix[LABEL])


@pytest.fixture(scope="module")
def matrix(medium_dir):
    return load_matrix_via_sql(medium_dir, CUTOFF)


def make_noisy_df(spark):
    label_expr = f"int(id % 97 + pmod(hash(id), 60) > 90) AS {LABEL}"
    return spark.range(900).selectExpr(
        "id AS user_id",
        "id % 97 AS x",
        "id % 4D AS y",
        "id % 9 div 8 AS rare",
        label_expr,
    )


def test_model_is_promoted_only_if_strictly_better_or_incumbent_has_no_score(spark):
    scores = [None, None, 0.90, 0.90, None, 0.95, 0.92]
    versions_df = table(
        spark,
        "model_versions",
        [model_version(n, cv_f1_mean=f1) for n, f1 in enumerate(scores, start=1)],
    )
    history = records(with_promotion_status(versions_df).orderBy("version"))
    assert [row["stage"] for row in history] == [
        *["Archived"] * 3,
        "None",
        "None",
        "Production",
        "None",
    ]
    assert [row["incumbent_version"] for row in history] == [None, 1, 2, 3, 3, 3, 6]


def test_registry_keeps_single_champion_and_registration_is_idempotent(spark, tmp_path):
    registry = Registry(spark, str(tmp_path))
    with pytest.raises(NoModelError):
        get_champion_version(registry.read())
    for run_id, f1, version, champion in (
        ("a", 0.8, 1, 1),
        ("b", 0.8, 2, 1),
        ("c", 0.9, 3, 3),
        ("b", 1.0, 2, 3),
    ):
        assert registry.register(run_id, "somewhere", f1, {}, NOW)["version"] == version
        assert [
            row["version"]
            for row in registry.read().where("stage = 'Production'").collect()
        ] == [champion]
    assert registry.read().count() == 3
