"""Helpers for building small test tables and comparing results against reference SQL queries."""

import math
import uuid
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from lapsecast.operators.small import create_local_df
from lapsecast.sources.datasets import extract
from lapsecast.sources.schemas import TABLE_SCHEMAS
from lapsecast.sources.warehouse import Warehouse

CUTOFF = datetime(2025, 6, 22)

_SQL_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def jobs_started(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def count_scanned_rows(frame):
    """Execute `frame` and return the number of rows its Parquet scans read after data skipping."""
    with session_settings(frame.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        executed_df = frame.select("*")
        executed_df.collect()
        leaves = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(index) for index in range(leaves.size())]
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "parquet" in scan.nodeName()
    )


def with_read_counter(frame):
    """Return an instrumented `frame` and an accumulator that counts its rows every time a job reads them."""
    counter = frame.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return frame.coalesce(1).mapInArrow(count_rows, frame.schema), counter


def table(spark, name, rows):
    """Build a source table from dicts. Omitted columns are null."""
    return create_local_df(spark, rows, TABLE_SCHEMAS[name])


def make_warehouse(spark, **tables):
    """Build a warehouse from the given rows. Omitted tables are empty."""
    return Warehouse(spark, lambda name: table(spark, name, tables.get(name, [])))


def make_raw_data(spark, **tables):
    return extract(make_warehouse(spark, **tables))


def make_student(user_id, age_days=60, **columns):
    return {
        "user_id": user_id,
        "role": "student",
        "created_at": CUTOFF - timedelta(age_days),
    } | columns


def make_study_days(user_id, *days_before_cutoff):
    return [
        {
            "user_id": user_id,
            "activity_date": CUTOFF.date() - timedelta(days),
            "loaded_at": CUTOFF,
        }
        for days in days_before_cutoff
    ]


def model_version(version, **columns):
    required = {
        "model_version": f"v{version}",
        "run_id": str(version),
        "registered_at": CUTOFF,
    }
    return {
        "version": version,
        **required,
        "intercept": 0.0,
        "stumps": [],
        "importances": [],
    } | columns


def records(frame):
    return [row.asDict(recursive=True) for row in frame.collect()]


def collect_by_key(frame, *keys):
    """Collect `frame` into a dict keyed by the `keys` columns, which must uniquely identify each row."""
    rows = records(frame)
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} do not identify the rows"
    return rows_by_key


def run_sql(sql, data_dir):
    """Run a DuckDB query over the tables in `data_dir` and return its column names, Spark type names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(sql)
        return (
            result.columns,
            [_to_spark_type(str(sql_type)) for sql_type in result.types],
            result.fetchall(),
        )


def _to_spark_type(sql_type):
    if sql_type.endswith("[]"):
        return f"array<{_to_spark_type(sql_type[:-2])}>"
    return _SQL_TYPES.get(sql_type, sql_type.lower())


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def _sort_rows(rows):
    def floats_last_key(row):
        return repr([value for value in row if not isinstance(value, float)]), [
            v for v in row if isinstance(v, float)
        ]

    return sorted(map(tuple, rows), key=floats_last_key)


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert _values_match(
            actual_row, expected_row
        ), f"\nactual   {actual_row}\nexpected {expected_row}"


def assert_matches_sql(frame, sql, data_dir):
    columns, types, expected = run_sql(sql, data_dir)
    assert frame.dtypes == list(
        zip(columns, types)
    ), f"\nactual   {frame.dtypes}\nexpected {list(zip(columns, types))}"
    assert_same_rows(frame.collect(), expected)


_NON_NULLABLE_COLUMNS = {
    "user_id",
    "loaded_at",
    "subscription_id",
    "attempt_id",
    "submission_id",
    "content_id",
    "kind",
    "log_id",
    "logged_at",
    "dropout_probability",
    "risk_level",
    "model_version",
    "source",
    "endpoint",
    "run_stamp",
    "written_at",
    "request_id",
    "requested_at",
    "version",
    "run_id",
    "registered_at",
    "intercept",
    "stumps",
    "importances",
}
_ACTIVITY_TABLES = {
    "study_streaks",
    "quiz_attempts",
    "word_progress",
    "writing_submissions",
    "audio_progress",
}
_ID_COLUMN_BY_TABLE = {
    "quiz_attempts": "attempt_id",
    "writing_submissions": "submission_id",
}


def write_edge_case_tables(source_dir, target_dir: Path):
    """Copy the tables, injecting nulls, key skew (one student on a third of the rows) and duplicate rows."""
    rng = np.random.default_rng(7)
    users = (
        pq.read_table(f"{source_dir}/dim_users.parquet")
        .filter(pc.field("role") == "student")
        .sort_by("created_at")
    )
    hot_user_id = users["user_id"][0]
    for name in TABLE_SCHEMAS:
        rows = pq.read_table(f"{source_dir}/{name}.parquet")
        if name in _ID_COLUMN_BY_TABLE:
            # Rows sharing an ID must stay identical, so deduplicate first and add duplicates after modifying values.
            rows = rows.take(
                np.unique(rows[_ID_COLUMN_BY_TABLE[name]], return_index=True)[1]
            )
        protected_mask = (
            pc.equal(rows["user_id"], hot_user_id).to_numpy()
            if name == "dim_users"
            else np.False_
        )
        for index, column in enumerate(rows.column_names):
            if column not in _NON_NULLABLE_COLUMNS:
                with_nulls = pc.if_else(
                    (rng.random(len(rows)) < 0.08) & ~protected_mask, None, rows[column]
                )
                rows = rows.set_column(index, column, with_nulls)
            elif column == "user_id" and name in _ACTIVITY_TABLES | {
                "prediction_log",
                "api_requests",
            }:
                skewed_ids = pc.if_else(
                    rng.random(len(rows)) < 1 / 3, hot_user_id, rows[column]
                )
                rows = rows.set_column(index, column, skewed_ids)
        if name in _ACTIVITY_TABLES:
            duplicate_indices = np.repeat(
                rng.integers(len(rows), size=20), rng.integers(1, 30, size=20)
            )
            rows = pa.concat_tables([rows, rows.take(duplicate_indices)])
        pq.write_table(
            rows.take(rng.permutation(len(rows))), target_dir / f"{name}.parquet"
        )
