"""Predefined serving queries over the source tables in a directory of Parquet files."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
)

from lapsecast.dates import NOW, run_stamp
from lapsecast.features.matrix import feature_matrix
from lapsecast.models.registry import get_champion_version, load_champion
from lapsecast.operators.reshape import union_all
from lapsecast.scoring.bands import risk_sort_order, with_risk_scores
from lapsecast.scoring.predictions import HEADLINE_FEATURES
from lapsecast.serving.dashboard import (
    band_transitions,
    top_risk_per_band,
    summarize_runs_with_latest_flag,
    summarize_runs,
)
from lapsecast.serving.desk import (
    CachedRequestHandler,
    LiveDesk,
    build_cached_responses,
)
from lapsecast.serving.freshness import (
    MAX_AGE_MINUTES,
    Run,
    RunTimeline,
    summarize_hourly_routes,
    list_published_runs,
    build_run_catalog,
    read_runs_from_footers,
)
from lapsecast.serving.history import build_audit_trails
from lapsecast.serving.live import serve_all_predictions
from lapsecast.serving.log import LOGGED_FIELDS, PredictionLog, servings_of
from lapsecast.serving.prepared import PreparedRuns, prepare_table
from lapsecast.serving.published import PublishedRuns
from lapsecast.serving.records import write_validated_records, usable_records
from lapsecast.serving.requests import (
    DEFAULT_PAGE_SIZE,
    LOOKUP_ENDPOINTS,
    PAGE_ENDPOINT,
    PREDICTION_ENDPOINTS,
    SUMMARY_ENDPOINT,
    answer_lookups,
    answer_pages,
    answer_summaries,
    page_count_columns,
    summarize_pages,
)
from lapsecast.session import new_scratch_path, run_concurrently
from lapsecast.sources.datasets import extract_folder
from lapsecast.sources.warehouse import read_table, read_tables
from lapsecast.storage.snapshots import SnapshotStore
from lapsecast.storage.tables import write_with_metrics
from lapsecast.storage.workspace import Workspace


def read_prediction_snapshots(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Validate all published records, write the valid ones as typed rows, quarantine the rest, and return both."""
    store = SnapshotStore(
        spark, new_scratch_path(spark, "validated-records"), "validated_at"
    )
    return write_validated_records(
        read_table(spark, data_dir, "prediction_snapshots"), store, run_stamp(now)
    ).selectExpr(
        "run_stamp",
        "user_id",
        "problem",
        "name",
        "dropout_probability",
        "risk_level",
        "array_size(top_risk_factors) AS n_factors",
        "get(top_risk_factors, 0).feature AS top_factor",
    )


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each published run: student counts per band, mean probability and the most common risk factors."""
    return summarize_runs_with_latest_flag(
        read_table(spark, data_dir, "prediction_snapshots")
    )


def top_students_per_band(
    spark: SparkSession, data_dir: str, size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return the highest-risk students per band in the latest run, for the dashboard's three tabs."""
    return top_risk_per_band(read_table(spark, data_dir, "prediction_snapshots"), size)


def risk_band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return risk band transitions between consecutive runs, including students who were added or removed."""
    return band_transitions(read_table(spark, data_dir, "prediction_snapshots"))


def _list_runs(spark: SparkSession, data_dir: str) -> list[Run] | None:
    return read_runs_from_footers(spark, f"{data_dir}/prediction_snapshots.parquet")


def _load_requests_and_runs(
    spark: SparkSession, data_dir: str, *endpoints: str, **options
) -> tuple[DataFrame, PublishedRuns]:
    requests, snapshots = read_tables(
        spark, data_dir, "api_requests", "prediction_snapshots"
    )
    endpoint_requests = requests.filter(col("endpoint").isin(*endpoints))
    return endpoint_requests, PublishedRuns.in_table(
        snapshots, endpoint_requests, runs=_list_runs(spark, data_dir), **options
    )


def _create_live_handler(
    spark: SparkSession, data_dir: str, *endpoints: str
) -> LiveDesk:
    (requests, published), raw_data, champion = run_concurrently(
        spark,
        lambda: _load_requests_and_runs(spark, data_dir, *endpoints),
        lambda: extract_folder(spark, data_dir),
        lambda: load_champion(read_table(spark, data_dir, "model_versions")),
    )
    return LiveDesk(requests, published, raw_data, champion)


def snapshot_freshness(
    spark: SparkSession, data_dir: str, max_age_minutes: int = MAX_AGE_MINUTES
) -> DataFrame:
    """Return hourly counts of requests served from a fresh run and, by reason, of those that needed rescoring."""
    requests, published = _load_requests_and_runs(
        spark, data_dir, *PREDICTION_ENDPOINTS, max_age_minutes=max_age_minutes
    )
    return summarize_hourly_routes(published.timeline.route(requests))


def prediction_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each ranked page request from the run current at request time, with per-page band counts."""
    requests, published = _load_requests_and_runs(spark, data_dir, PAGE_ENDPOINT)
    return summarize_pages(
        answer_pages(requests, usable_records(published.snapshots), published.timeline)
    )


def summary_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each summary request from the run current at request time."""
    requests, published = _load_requests_and_runs(spark, data_dir, SUMMARY_ENDPOINT)
    return answer_summaries(
        requests, summarize_runs(published.snapshots), published.timeline
    ).drop("requested_at")


def student_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each single-student lookup from the run current at request time."""
    requests, published = _load_requests_and_runs(spark, data_dir, *LOOKUP_ENDPOINTS)
    responses_df = answer_lookups(
        requests, usable_records(published.looked_up_by(requests)), published.timeline
    )
    return responses_df.select(
        "request_id",
        "user_id",
        "outcome",
        "run_stamp",
        "dropout_probability",
        "risk_level",
    )


def prepared_run_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare each published run once, then serve all lookups, pages and summaries from the prepared runs only."""
    requests, snapshots = read_tables(
        spark, data_dir, "api_requests", "prediction_snapshots"
    )
    store = Workspace.scratch(spark).prepared
    prepare_table(snapshots, store, _list_runs(spark, data_dir))
    return build_cached_responses(requests, PreparedRuns.in_folder(store, requests))


def published_run_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive published records by run, and list each run's size, timestamps and serving period from file footers."""
    archive_path = new_scratch_path(spark, "run-archive")
    write_with_metrics(
        read_table(spark, data_dir, "prediction_snapshots"),
        archive_path,
        {},
        "run_stamp",
    )
    return build_run_catalog(spark, archive_path)


def live_student_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the lookups that had no fresh run, using point-in-time features as of each request."""
    responses_df = _create_live_handler(spark, data_dir, *LOOKUP_ENDPOINTS).lookups()
    return responses_df.select(
        "request_id",
        "user_id",
        "found",
        "dropout_probability",
        "risk_level",
        *HEADLINE_FEATURES,
    )


def student_lookup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full record for each lookup, cached or live, with one array column per risk factor field."""
    live_handler = _create_live_handler(spark, data_dir, *LOOKUP_ENDPOINTS)
    return union_all(
        [
            CachedRequestHandler(
                live_handler.requests, live_handler.published
            ).lookups(),
            live_handler.lookups(),
        ]
    ).selectExpr(
        *(
            "request_id",
            "user_id",
            "source",
            "found",
            "name",
            "email",
            "dropout_probability",
            "risk_level",
        ),
        "top_risk_factors.feature AS top_factors",
        "top_risk_factors.value AS factor_values",
        "top_risk_factors.threshold AS factor_thresholds",
        "top_risk_factors.severity AS factor_severities",
        "top_risk_factors.message AS factor_messages",
        *(*HEADLINE_FEATURES, "has_subscription", "recommendation"),
    )


def live_prediction_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the page requests that had no fresh run by ranking all students as of each request time."""
    pages = _create_live_handler(spark, data_dir, PAGE_ENDPOINT).pages()
    return pages.select(
        "request_id",
        col("requested_at").alias("cutoff_at"),
        "model_version",
        col("page.user_id").alias("user_ids"),
        col("page.dropout_probability").alias("probabilities"),
        *page_count_columns(),
    )


def live_summary_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the summary requests that had no fresh run by aggregating all students as of each request time."""
    summaries = _create_live_handler(spark, data_dir, SUMMARY_ENDPOINT).summaries()
    return summaries.withColumnRenamed("requested_at", "cutoff_at").drop(
        "n_unusable", "source", "model_version"
    )


def fresh_predictions(
    spark: SparkSession,
    data_dir: str,
    times: Sequence[datetime] = (NOW, NOW + timedelta(hours=12)),
    max_age_minutes: int = MAX_AGE_MINUTES,
    force_rescore: bool = False,
) -> DataFrame:
    """Return all students' predictions at each of `times`, from the latest run if fresh and otherwise by rescoring."""
    snapshots, model_versions = read_tables(
        spark, data_dir, "prediction_snapshots", "model_versions"
    )
    runs = _list_runs(spark, data_dir) or list_published_runs(
        snapshots, (min(times), max(times))
    )
    timeline = RunTimeline(runs, max_age_minutes)

    def rescore(now: datetime) -> DataFrame:
        return with_risk_scores(
            feature_matrix(extract_folder(spark, data_dir), now),
            load_champion(model_versions).model,
        )

    return union_all(
        serve_all_predictions(snapshots, timeline, rescore, now, force_rescore)
        for now in times
    )


def _create_prediction_log(spark: SparkSession, data_dir: str) -> PredictionLog:
    log = PredictionLog(spark, new_scratch_path(spark, "prediction-log"))
    log.land(read_table(spark, data_dir, "prediction_log"))
    return log


def prediction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log for reads by student and by model, and return each row with its user's prior history."""
    return build_audit_trails(
        _create_prediction_log(spark, data_dir).read().drop("log_date")
    )


def riskiest_student_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full prediction history of the student with the highest logged risk on the latest log date."""
    log = _create_prediction_log(spark, data_dir)
    highest_risk_row = (
        log.read()
        .orderBy(desc("log_date"), *risk_sort_order())
        .select("user_id")
        .first()
    )
    return log.history(highest_risk_row and highest_risk_row["user_id"])


def _append_and_summarize_log(
    spark: SparkSession, data_dir: str, served_predictions: DataFrame, *keys: str
) -> DataFrame:
    """Append the served predictions to a copy of the existing log, then aggregate the full log by `keys`."""
    log = _create_prediction_log(spark, data_dir)
    last_existing_id = log.last_log_id()
    log.append(served_predictions)
    return (
        log.read()
        .groupBy(*keys)
        .agg(
            count("*").alias("n_rows"),
            count_if(col("log_id") > last_existing_id).alias("n_new"),
            count_distinct("user_id").alias("n_users"),
            count_if(col("risk_level") == "high").alias("n_high"),
            avg("dropout_probability").alias("mean_probability"),
            F.sum(coalesce("days_since_last_activity", lit(0))).alias("sum_idle_days"),
            count_if("has_subscription").alias("n_subscribed"),
        )
    )


def prediction_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append predictions served from published runs to the log, and aggregate by date, endpoint and model."""
    champion_version = get_champion_version(
        read_table(spark, data_dir, "model_versions")
    )["model_version"]
    handler = CachedRequestHandler(
        *_load_requests_and_runs(
            spark,
            data_dir,
            PAGE_ENDPOINT,
            *LOOKUP_ENDPOINTS,
            model_version=champion_version,
        )
    )
    served_predictions = servings_of(handler.lookups(LOGGED_FIELDS), handler.pages())
    return _append_and_summarize_log(
        spark, data_dir, served_predictions, "log_date", "endpoint", "model_version"
    ).drop("n_high")


def live_prediction_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append predictions served by live rescoring to the log, and aggregate by date, source, endpoint and model."""
    handler = _create_live_handler(spark, data_dir, PAGE_ENDPOINT, *LOOKUP_ENDPOINTS)
    rescored = handler.rescored_jointly()
    served_predictions = servings_of(
        *run_concurrently(spark, rescored.lookups, rescored.pages)
    )
    return _append_and_summarize_log(
        spark,
        data_dir,
        served_predictions,
        "log_date",
        "source",
        "endpoint",
        "model_version",
    )
