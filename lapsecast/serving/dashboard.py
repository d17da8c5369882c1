"""Dashboard aggregations over published prediction runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    row_number,
    when,
)

from lapsecast.functions.numbers import ratio, round_half_even
from lapsecast.operators.ordering import top_per_group
from lapsecast.operators.small import create_local_df
from lapsecast.scoring.bands import PROBABILITY_DECIMALS, RISK_LEVELS, risk_sort_order
from lapsecast.serving.freshness import list_published_runs
from lapsecast.serving.records import is_usable, parse_records, usable_records

MAX_COMMON_FACTORS = 10

_AT_RISK = "risk_level IN ('high', 'medium')"

# Count each record only once after the explode: under its first factor, or under the null feature if it has none.
_RECORD_COUNTS = {
    "total_students": "count_if(leads AND usable)",
    "n_unusable": "count_if(leads AND NOT usable)",
    **{
        f"{level}_risk_count": f"count_if(leads AND usable AND risk_level = '{level}')"
        for level in RISK_LEVELS
    },
}


def _get_latest_run_stamp(snapshots: DataFrame) -> str | None:
    return snapshots.select("run_stamp").distinct().agg(F.max("run_stamp")).first()[0]


def _sum_exprs() -> list[Column]:
    return [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in (*_RECORD_COUNTS, "probability_sum")
    ]


def aggregate_factor_counts(records: DataFrame, group_col: str) -> DataFrame:
    """Compute partial summary aggregates per `group_col` and feature. Requires `usable` and `factors` columns."""
    at_risk_factors = f"IF(usable AND {_AT_RISK}, factors, NULL)"
    exploded = records.selectExpr(
        "*", f"posexplode_outer({at_risk_factors}) AS (place, feature)"
    )
    return (
        exploded.withColumn("leads", expr("coalesce(place, 0) = 0"))
        .groupBy(group_col, "feature")
        .agg(
            *[
                expr(f"{count_sql} AS {name}")
                for name, count_sql in _RECORD_COUNTS.items()
            ],
            expr(
                "sum(dropout_probability) FILTER (WHERE leads AND usable) AS probability_sum"
            ),
            count("feature").alias("mentions"),
            expr("min(struct(-dropout_probability, user_id, place)) AS first_met"),
        )
    )


def build_risk_summaries(
    factor_counts: DataFrame, group_col: str, mean_probability: Column
) -> DataFrame:
    """Summarize each group: students per band, mean probability, and the most common high- and medium-risk factors.

    Ties in factor frequency are broken by first occurrence in the ranked records.
    """
    factor_rank = row_number().over(
        Window.partitionBy(group_col).orderBy(desc("mentions"), "first_met")
    )
    top_factors_sql = f"collect_list(struct(place, feature, mentions)) FILTER (WHERE place <= {MAX_COMMON_FACTORS} AND mentions > 0)"
    totals = (
        factor_counts.withColumn("place", factor_rank)
        .groupBy(group_col)
        .agg(*_sum_exprs(), expr(f"sort_array({top_factors_sql}) AS top"))
    )
    return totals.select(
        group_col,
        *_RECORD_COUNTS,
        mean_probability.alias("avg_dropout_probability"),
        col("top.feature").alias("top_factors"),
        col("top.mentions").alias("top_factor_counts"),
    )


def validate_records(snapshots: DataFrame, *fields: str) -> DataFrame:
    """Parse each record's probability, risk level and `fields`, adding a `usable` flag and, if at risk, `factors`."""
    fields = dict.fromkeys(["dropout_probability", "risk_level", *fields])
    parsed = parse_records(snapshots, [*fields, "top_risk_factors"], ["feature"])
    # Each factor is parsed separately, so skip records whose factors will not be counted.
    factors = expr(f"IF({_AT_RISK}, top_risk_factors.feature, NULL) AS factors")
    return parsed.select(
        "run_stamp", "user_id", *fields, is_usable().alias("usable"), factors
    )


def summarize_validated_records(records: DataFrame) -> DataFrame:
    """Summarize each run from the output of `validate_records`."""
    mean = round_half_even(
        ratio("probability_sum", "total_students"), PROBABILITY_DECIMALS
    )
    return build_risk_summaries(
        aggregate_factor_counts(records, "run_stamp"), "run_stamp", mean
    )


def summarize_runs(snapshots: DataFrame) -> DataFrame:
    """Summarize each published run, parsing its records only once."""
    return summarize_validated_records(validate_records(snapshots))


def summarize_runs_with_latest_flag(snapshots: DataFrame) -> DataFrame:
    """Return the output of `summarize_runs` with an `is_latest` flag."""
    summaries = summarize_runs(snapshots)
    is_latest = (col("run_stamp") == _get_latest_run_stamp(snapshots)).alias(
        "is_latest"
    )
    return summaries.select("run_stamp", is_latest, *summaries.columns[1:])


def top_risk_per_band(snapshots: DataFrame, size: int) -> DataFrame:
    """Return the `size` highest-risk students per band in the latest run, with their top factor's message."""
    latest = snapshots.filter(col("run_stamp") == _get_latest_run_stamp(snapshots))
    display_columns = ["name", "email", "days_since_last_activity"]
    records = (
        usable_records(
            latest, *display_columns, "top_risk_factors", factor_fields=["message"]
        )
        .filter(col("risk_level").isin(*RISK_LEVELS))
        .withColumn("top_message", expr("get(top_risk_factors, 0).message"))
    )
    top = top_per_group(
        records, ["risk_level"], risk_sort_order(), size, "user_id", "band_rank"
    )
    return top.select(
        "risk_level",
        "band_rank",
        "user_id",
        "dropout_probability",
        *display_columns,
        "top_message",
    )


def band_transitions(snapshots: DataFrame) -> DataFrame:
    """Count students per risk level transition between consecutive runs; 'absent' means no usable record."""
    stamps = sorted(run.run_stamp for run in list_published_runs(snapshots))
    pair_rows = [
        {
            "source_stamp": stamp,
            "previous_stamp": previous,
            "run_stamp": current,
            "is_later": stamp == current,
        }
        for previous, current in zip(stamps, stamps[1:])
        for stamp in (previous, current)
    ]
    schema = (
        "source_stamp string, previous_stamp string, run_stamp string, is_later boolean"
    )
    # Safe to broadcast: there are two rows per run, and `list_published_runs` caps the number of runs.
    run_pairs = broadcast(create_local_df(snapshots.sparkSession, pair_rows, schema))
    level = when(col("risk_level").isin(*RISK_LEVELS), col("risk_level")).otherwise(
        "other"
    )
    transitions = (
        usable_records(snapshots)
        .select(
            col("run_stamp").alias("source_stamp"),
            "user_id",
            "dropout_probability",
            level.alias("level"),
        )
        .join(run_pairs, "source_stamp")
        .groupBy("run_stamp", "previous_stamp", "user_id")
        .agg(
            expr(
                "coalesce(max(level) FILTER (WHERE NOT is_later), 'absent') AS from_level"
            ),
            expr("coalesce(max(level) FILTER (WHERE is_later), 'absent') AS to_level"),
            expr("max(dropout_probability) FILTER (WHERE NOT is_later) AS earlier"),
            expr("max(dropout_probability) FILTER (WHERE is_later) AS later"),
        )
    )
    return transitions.groupBy(
        "run_stamp", "from_level", "to_level", "previous_stamp"
    ).agg(
        count("*").alias("n_students"),
        avg("earlier").alias("mean_from"),
        avg("later").alias("mean_to"),
    )
