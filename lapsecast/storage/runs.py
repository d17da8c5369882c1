"""History of training and evaluation runs, stored in long format with one row per run and metric."""

import hashlib
import json
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lapsecast.operators.small import create_local_df
from lapsecast.storage.tables import AppendOnlyTable

RUN_SCHEMA = "run_id string, purpose string, params map<string, string>, metric string, value double"


def make_run_id(purpose: str, params: Mapping[str, object]) -> str:
    """Return a deterministic ID from `purpose` and `params`, so that a restarted job can find its earlier output."""
    payload = json.dumps([purpose, params], sort_keys=True, default=str)
    return hashlib.sha256(payload.encode()).hexdigest()[:16]


class RunHistory:
    """An append-only log of runs. The table is created on the first write."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = AppendOnlyTable(spark, root, RUN_SCHEMA)

    def record(
        self,
        purpose: str,
        params: Mapping[str, object],
        metrics: Mapping[str, float | None],
        run_id: str | None = None,
    ) -> str:
        """Append a run's metrics, skipping None and NaN, and return its ID. Recording an existing ID is a no-op.

        The default ID is a hash of the purpose, parameters and metrics, rounded to ignore floating-point noise.
        Retries are therefore idempotent, while a rerun that yields different metrics on changed data adds a new run.
        """
        valid_metrics = {
            name: float(value)
            for name, value in metrics.items()
            if value is not None and not math.isnan(value)
        }
        rounded_metrics = {
            name: f"{value:.9g}" for name, value in valid_metrics.items()
        }
        run_id = run_id or make_run_id(
            purpose, {"params": dict(params), "findings": rounded_metrics}
        )
        run = {
            "run_id": run_id,
            "purpose": purpose,
            "params": {name: str(value) for name, value in params.items()},
        }
        rows = [
            run | {"metric": metric, "value": value}
            for metric, value in valid_metrics.items()
        ]
        self._table.append(
            create_local_df(self._table.spark, rows, self._table.schema).coalesce(1),
            run_id,
        )
        return run_id

    def read(self) -> DataFrame:
        """Return every recorded metric with the purpose and parameters of its run."""
        return self._table.read()
