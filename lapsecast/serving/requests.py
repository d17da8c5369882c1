"""Serve batches of API requests from the published runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from lapsecast.operators.ordering import top_per_group
from lapsecast.operators.skew import lookup_join
from lapsecast.scoring.bands import RISK_LEVELS, risk_sort_order
from lapsecast.serving.freshness import RunTimeline

PAGE_ENDPOINT = "/predictions"
SUMMARY_ENDPOINT = "/summary"
LOOKUP_ENDPOINT = "/predictions/{user_id}"
LOOKUP_ENDPOINTS = (LOOKUP_ENDPOINT, "/predict/dropout-risk")
PREDICTION_ENDPOINTS = (PAGE_ENDPOINT, SUMMARY_ENDPOINT, *LOOKUP_ENDPOINTS)

DEFAULT_PAGE_SIZE = 100
MAX_PAGE_SIZE = 500


def _route_endpoint_requests(
    requests: DataFrame,
    timeline: RunTimeline,
    endpoints: Sequence[str],
    is_invalid: Column,
) -> DataFrame:
    """Filter to `endpoints` and add an `outcome`: 'invalid', 'live' or 'cache'. Only 'cache' rows keep a run_stamp."""
    outcome = (
        when(is_invalid, "invalid")
        .when(col("reason") != "cache", "live")
        .otherwise("cache")
    )
    routed_df = timeline.route(
        requests.filter(col("endpoint").isin(*endpoints))
    ).withColumn("outcome", outcome)
    return routed_df.withColumn(
        "run_stamp", expr("IF(outcome = 'cache', run_stamp, NULL)")
    )


def route_lookups(requests: DataFrame, timeline: RunTimeline) -> DataFrame:
    """Return the single-student lookup requests with their routing outcome and assigned run."""
    routed_df = _route_endpoint_requests(
        requests, timeline, LOOKUP_ENDPOINTS, col("user_id").isNull()
    )
    return routed_df.select(
        "request_id", "requested_at", "user_id", "outcome", "run_stamp"
    )


def answer_lookups(
    requests: DataFrame, records: DataFrame, timeline: RunTimeline
) -> DataFrame:
    """Join each lookup request to its record. The outcome is 'invalid', 'live', 'not_found' or 'found'."""
    joined_df = lookup_join(
        route_lookups(requests, timeline), records, ["run_stamp", "user_id"]
    )
    outcome_sql = "CASE WHEN outcome != 'cache' THEN outcome WHEN risk_level IS NULL THEN 'not_found' ELSE 'found' END"
    return joined_df.withColumn("outcome", expr(outcome_sql))


def route_pages(requests: DataFrame, timeline: RunTimeline) -> DataFrame:
    """Return the page requests with their routing outcome, assigned run, `size` and `level` (empty for all levels)."""
    size = coalesce("page_limit", lit(DEFAULT_PAGE_SIZE))
    routed_df = _route_endpoint_requests(
        requests, timeline, [PAGE_ENDPOINT], ~size.between(1, MAX_PAGE_SIZE)
    )
    page_params = coalesce("risk_level", lit("")).alias("level"), size.try_cast(
        "int"
    ).alias("size")
    return routed_df.select(
        "request_id", "requested_at", "outcome", "run_stamp", *page_params
    )


def build_max_size_pages(records: DataFrame, group_col: str) -> DataFrame:
    """Build the maximum-size page per group and risk level as (`group_col`, level, entries), highest risk first."""
    other_cols = [
        column for column in records.columns if column not in (group_col, "user_id")
    ]
    exploded_df = records.withColumn(
        "level", expr("explode(array_distinct(array('', risk_level)))")
    )
    top_df = top_per_group(
        exploded_df,
        [group_col, "level"],
        risk_sort_order(),
        MAX_PAGE_SIZE,
        "user_id",
        "place",
    )
    entry = struct(
        (-col("dropout_probability")).alias("safety"), "user_id", *other_cols
    )
    return top_df.groupBy(group_col, "level").agg(
        sort_array(collect_list(entry)).alias("entries")
    )


def answer_pages(
    requests: DataFrame, records: DataFrame, timeline: RunTimeline
) -> DataFrame:
    """Return each page request with its outcome and, for 'cache', its `page`: an array of records, highest risk first.

    Every page is a prefix of a maximum-size page, so the records are ranked once regardless of the number of requests.
    """
    return slice_pages(requests, build_max_size_pages(records, "run_stamp"), timeline)


def slice_pages(
    requests: DataFrame, max_size_pages: DataFrame, timeline: RunTimeline
) -> DataFrame:
    """Serve page requests like `answer_pages`, by slicing each run's precomputed `build_max_size_pages` output."""
    joined_df = lookup_join(
        route_pages(requests, timeline), max_size_pages, ["run_stamp", "level"]
    )
    page_sql = "IF(outcome = 'cache', slice(coalesce(entries, array()), 1, size), NULL) AS page"
    return joined_df.selectExpr(
        "request_id", "requested_at", "outcome", "run_stamp", page_sql
    )


def route_summaries(requests: DataFrame, timeline: RunTimeline) -> DataFrame:
    """Return the summary requests with their routing outcome and assigned run."""
    routed_df = _route_endpoint_requests(
        requests, timeline, [SUMMARY_ENDPOINT], lit(False)
    )
    return routed_df.select("request_id", "requested_at", "outcome", "run_stamp")


def answer_summaries(
    requests: DataFrame, summaries: DataFrame, timeline: RunTimeline
) -> DataFrame:
    """Return each summary request with its outcome and, for 'cache', the `summaries` row of its assigned run."""
    routed_df = route_summaries(requests, timeline)
    return lookup_join(routed_df, summaries, ["run_stamp"]).select(
        *routed_df.columns, *summaries.drop("run_stamp").columns
    )


def page_count_columns() -> list[Column]:
    """Return columns that count the students in a `page`, in total and per risk band."""
    levels = col("page.risk_level")
    total = array_size(levels).cast("long")
    band_counts = [
        (total - array_size(array_remove(levels, band))).alias(f"{band}_risk_count")
        for band in RISK_LEVELS
    ]
    return [total.alias("total_students"), *band_counts]


def summarize_pages(pages: DataFrame) -> DataFrame:
    """Reduce each page response to its user IDs and risk band counts."""
    return pages.select(
        "request_id",
        "outcome",
        "run_stamp",
        col("page.user_id").alias("user_ids"),
        *page_count_columns(),
    )
