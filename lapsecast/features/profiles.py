"""Feature matrix profiling: summary statistics, percentiles and label leakage checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, expr, inline

from lapsecast.features.catalogue import FEATURES, LABEL, FEATURE_TO_POSITION
from lapsecast.functions.literals import typed_literal
from lapsecast.functions.numbers import comparable
from lapsecast.operators.classification import compute_roc_auc
from lapsecast.operators.reshape import unpivot_numeric


def compute_feature_stats(matrix: DataFrame) -> DataFrame:
    """Return one row per feature with its position, count, min, max, mean and population standard deviation."""
    stats_sql = ", ".join(
        f"""struct('{name}' AS feature, {position} AS position, count(*) AS n_students,
                   double(min({name})) AS min_value, double(max({name})) AS max_value,
                   avg({name}) AS mean_value, stddev_pop({name}) AS std_value)"""
        for name, position in FEATURE_TO_POSITION.items()
    )
    return matrix.selectExpr(f"array({stats_sql}) AS features").selectExpr(
        "inline(features)"
    )


def compute_feature_quantiles(
    matrix: DataFrame, group_col: str, probabilities: Sequence[float], accuracy: int
) -> DataFrame:
    """Return n_students, the exact mean and the `quantiles` at `probabilities`, per `group_col` value and feature.

    Quantiles come from mergeable sketches; each is an observed value with a rank error of at most n / `accuracy`.
    """
    probabilities_sql = (
        f"array({', '.join(f'{probability!r}D' for probability in probabilities)})"
    )
    stats_sql = ", ".join(
        f"""struct('{name}' AS feature, count(*) AS n_students, avg({name}) AS mean,
                   percentile_approx(double({name}), {probabilities_sql}, {accuracy:d}) AS quantiles)"""
        for name in FEATURES
    )
    return (
        matrix.groupBy(group_col)
        .agg(expr(f"array({stats_sql}) AS features"))
        .select(group_col, inline("features"))
    )


def compute_percentiles_by_label(
    matrix: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Return one row per feature, label and percentile, with a rank error of at most 0.2%."""
    quantiles_df = compute_feature_quantiles(
        matrix, LABEL, [percentile / 100 for percentile in percentiles], accuracy=500
    )
    percentile_pairs = arrays_zip(
        typed_literal(list(percentiles), "array<int>"), "quantiles"
    )
    exploded_df = quantiles_df.select(
        "feature",
        LABEL,
        "n_students",
        inline(percentile_pairs).alias("percentile", "value"),
    )
    return exploded_df.select("feature", LABEL, "percentile", "n_students", "value")


def audit_label_leakage(matrix: DataFrame, window_days: int) -> DataFrame:
    """Compute each feature's univariate ROC AUC against the real label and a deliberately leaky one.

    'forward' is the real label. 'same_time' marks students who have already been inactive for `window_days`; recency
    determines it by construction, so it serves as a positive control. `leaks` is true when a feature separates the
    two classes perfectly.
    """
    labelled_df = matrix.withColumn(
        "silent", (col("days_since_last_activity") >= window_days).cast("int")
    )
    counts_df = (
        unpivot_numeric(labelled_df, [LABEL, "silent"], FEATURES, "feature")
        .groupBy("feature", comparable("value").alias("score"))
        .agg(
            count("*").alias("n"),
            F.sum(LABEL).alias("forward"),
            F.sum("silent").alias("same_time"),
        )
        .unpivot(
            ["feature", "score", "n"],
            ["forward", "same_time"],
            "label_kind",
            "positives",
        )
        .withColumn("negatives", expr("n - positives"))
    )
    score_range_aggs = {
        f"{agg_name}_of_{class_col}": (
            agg_name,
            expr(f"IF({class_col} > 0, score, NULL)"),
        )
        for class_col in ("positives", "negatives")
        for agg_name in ("min", "max")
    }
    return compute_roc_auc(
        counts_df, ["feature", "label_kind"], score_range_aggs
    ).selectExpr(
        "feature",
        "label_kind",
        "positives AS n_positive",
        "negatives AS n_negative",
        "roc_auc",
        "greatest(roc_auc, 1 - roc_auc) AS strength",
        "coalesce(max_of_negatives < min_of_positives OR max_of_positives < min_of_negatives, false) AS leaks",
    )
