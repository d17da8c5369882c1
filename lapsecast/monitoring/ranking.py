"""Ranking metrics for served predictions: ROC curve, decile lift and rolling AUC."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    date_add,
    desc,
    explode,
    expr,
    lit,
    percentile_approx,
    sequence,
    to_date,
)

from lapsecast.functions.literals import typed_literal
from lapsecast.functions.numbers import ratio
from lapsecast.monitoring.outcomes import OUTCOME_COLUMN
from lapsecast.operators.classification import compute_roc_auc, count_labels_by_score
from lapsecast.operators.ordering import (
    assign_global_ranks,
    running_sums,
    value_block_id,
)
from lapsecast.session import checkpoint_frame

# Quantile count and accuracy of the sketch that summarises the scores per day and class. The error is at most
# 1/512 + 1/4000 for each class's CDF, and at most twice that (0.0044) for the AUC.
SKETCH_QUANTILES = 256
SKETCH_ACCURACY = 4000


def roc_points(outcomes: DataFrame) -> DataFrame:
    """Compute the exact ROC curve with one row per distinct probability, repeating the overall AUC on each row."""
    counts = checkpoint_frame(
        count_labels_by_score(outcomes, [], "dropout_probability", OUTCOME_COLUMN)
    )
    sum_columns = {"tp": "positives", "fp": "negatives"}
    curve = running_sums(
        counts,
        [],
        [desc("score")],
        sum_columns,
        -value_block_id(col("score")),
        totals=True,
    )
    return curve.select(
        col("score").alias("threshold"),
        "tp",
        "fp",
        ratio("tp", "tp_total", None).alias("tpr"),
        ratio("fp", "fp_total", None).alias("fpr"),
        expr("tp / (tp + fp) AS precision"),
        compute_roc_auc(counts, []).select("roc_auc").scalar().alias("roc_auc"),
    )


def decile_lift(outcomes: DataFrame) -> DataFrame:
    """Compute outcome statistics, lift and the cumulative share of dropouts captured for each decile.

    Deciles are assigned by descending probability, with ties broken by `log_id`.
    """
    sort_order = [desc("dropout_probability"), asc("log_id")]
    ranked_df, n_rows = assign_global_ranks(
        outcomes.select("log_id", "dropout_probability", OUTCOME_COLUMN),
        sort_order,
        "place",
        start=0,
    )
    deciles = ranked_df.groupBy(
        expr(f"int(10 * place div {max(n_rows, 1)}) + 1 AS decile")
    ).agg(
        count("*").alias("n_predictions"),
        F.sum(OUTCOME_COLUMN).alias("n_dropouts"),
        F.min("dropout_probability").alias("min_probability"),
        avg("dropout_probability").alias("mean_probability"),
        avg(OUTCOME_COLUMN).alias("actual_dropout_rate"),
    )
    cumulative_window = Window.orderBy("decile")
    total_dropouts = F.sum("n_dropouts").over(
        cumulative_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    return deciles.withColumns(
        {
            "lift": ratio(col("actual_dropout_rate") * n_rows, total_dropouts, None),
            "captured_share": ratio(
                F.sum("n_dropouts").over(cumulative_window), total_dropouts, None
            ),
        }
    )


def rolling_auc(outcomes: DataFrame, days: int) -> DataFrame:
    """Compute exact counts and an approximate ROC AUC for each log date over a trailing window of `days` days.

    Only the fixed-size daily quantile summaries are exploded into the overlapping windows, never the raw rows.
    """
    midpoints = typed_literal(
        [(i + 0.5) / SKETCH_QUANTILES for i in range(SKETCH_QUANTILES)], "array<double>"
    )
    daily_summaries = outcomes.groupBy(
        to_date("logged_at").alias("day"), OUTCOME_COLUMN
    ).agg(
        (count("*") / SKETCH_QUANTILES).alias("weight"),
        percentile_approx("dropout_probability", midpoints, SKETCH_ACCURACY).alias(
            "scores"
        ),
    )
    counts = (
        daily_summaries.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .withColumn("score", explode("scores"))
        .groupBy(date_add("day", "age").alias("log_date"), "score")
        .agg(
            expr(f"sum(weight * {OUTCOME_COLUMN}) AS positives"),
            expr(f"sum(weight * (1 - {OUTCOME_COLUMN})) AS negatives"),
            F.min("age").alias("age"),
        )
    )
    auc_by_date = compute_roc_auc(
        counts, ["log_date"], {"youngest": ("min", col("age"))}
    ).filter("youngest = 0")
    return auc_by_date.selectExpr(
        "log_date",
        "bigint(positives + negatives) AS n_predictions",
        "bigint(positives) AS n_dropouts",
        "roc_auc",
    )
