"""Exact binary classification metrics, computed for any number of groups in a single query plan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, stack, when

from lapsecast.functions.numbers import as_column, ratio
from lapsecast.operators.ordering import value_block_id

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")

# (numerator, denominator) of each metric, as SQL expressions over the confusion counts.
_RATIO_FORMULAS = {
    "accuracy": ("tp + tn", "tp + fp + fn + tn"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
}


def count_labels_by_score(
    df: DataFrame, keys: Sequence[str], score: Column | str, label: Column | str
) -> DataFrame:
    """Count rows labeled 1 and 0 at each distinct score, returning (keys, score, positives, negatives)."""
    label = as_column(label)
    return df.groupBy(*keys, as_column(score).alias("score")).agg(
        F.sum(label).alias("positives"), F.sum(1 - label).alias("negatives")
    )


def compute_roc_auc(
    counts_df: DataFrame,
    keys: Sequence[str],
    extra_aggs: Mapping[str, tuple[str, Column]] | None = None,
) -> DataFrame:
    """Return positives, negatives and `roc_auc` per group, given the output of `count_labels_by_score`.

    AUC is the fraction of (positive, negative) pairs that the scores rank correctly, with ties counting as half. It
    is null for single-class groups. Pairs within a block of adjacent scores are counted by that block's task, and
    pairs across blocks from the block totals, so no task sorts a whole group. `extra_aggs` adds aggregates that
    support two-stage aggregation, as name: ("sum", "min" or "max", column).
    """
    agg_specs = {
        "positives": ("sum", col("positives")),
        "negatives": ("sum", col("negatives")),
        **(extra_aggs or {}),
    }
    agg_exprs = [
        expr(f"{agg_func}({name}) AS {name}")
        for name, (agg_func, _) in agg_specs.items()
    ]
    agg_df = counts_df.select(
        *keys,
        "score",
        value_block_id(col("score")).alias("block"),
        expr("positives * (negatives / 2) AS wins"),
        *[column.alias(name) for name, (_, column) in agg_specs.items()],
    )
    for group_cols, order_col in (([*keys, "block"], "score"), (keys, "block")):
        preceding_window = (
            Window.partitionBy(*group_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        agg_df = (
            agg_df.withColumn(
                "negatives_below", F.sum("negatives").over(preceding_window)
            )
            .groupBy(*group_cols)
            .agg(
                expr(
                    "sum(wins + positives * double(coalesce(negatives_below, 0))) AS wins"
                ),
                *agg_exprs,
            )
        )
    auc = expr("try_divide(wins, double(positives) * negatives)")
    return (
        agg_df.filter(col("positives").isNotNull())
        .withColumn("roc_auc", auc)
        .drop("wins")
    )


def with_ratio_metrics(confusion_df: DataFrame) -> DataFrame:
    """Add accuracy and positive-class precision, recall and F1 to confusion counts. Undefined metrics are 0."""
    return confusion_df.withColumns(
        {
            name: ratio(expr(numerator), expr(denominator))
            for name, (numerator, denominator) in _RATIO_FORMULAS.items()
        }
    )


def classification_metrics(
    df: DataFrame,
    keys: Sequence[str],
    score_col: str,
    label_col: str,
    threshold: float = 0.5,
    inclusive: bool = True,
) -> DataFrame:
    """Return `n`, the confusion counts and all `METRICS` for each non-empty group.

    A row is predicted positive when its score exceeds `threshold`, or equals it if `inclusive`.
    """
    predicted = col("score") >= threshold if inclusive else col("score") > threshold
    predicted_positive_aggs = {
        "tp": ("sum", when(predicted, col("positives")).otherwise(0)),
        "fp": ("sum", when(predicted, col("negatives")).otherwise(0)),
    }
    auc_df = compute_roc_auc(
        count_labels_by_score(df, keys, score_col, label_col),
        keys,
        predicted_positive_aggs,
    )
    confusion_df = auc_df.selectExpr(
        *keys,
        "positives + negatives AS n",
        "tp",
        "fp",
        "positives - tp AS fn",
        "negatives - fp AS tn",
        "roc_auc",
    )
    return with_ratio_metrics(confusion_df).select(
        *keys, "n", *CONFUSION_COLUMNS, *METRICS
    )


def confusion_counts(
    df: DataFrame, keys: Sequence[str], predicted: Column, label_col: str
) -> DataFrame:
    """Return (keys, tp, fp, fn, tn) for a boolean prediction and a 0/1 label."""
    actual = col(label_col) == 1
    conditions = (
        predicted & actual,
        predicted & ~actual,
        ~predicted & actual,
        ~predicted & ~actual,
    )
    return df.groupBy(*keys).agg(
        *[
            count_if(condition).alias(name)
            for name, condition in zip(CONFUSION_COLUMNS, conditions)
        ]
    )


def unpivot_confusion_counts(
    confusion_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot confusion counts to four rows per group, including zero counts, each with its share of the actual class."""
    unpivoted_df = confusion_df.selectExpr(
        *keys,
        """stack(4, 0, 0, tn, tn + fp,
                    0, 1, fp, tn + fp,
                    1, 0, fn, fn + tp,
                    1, 1, tp, fn + tp) AS (actual, predicted, n_predictions, n_actual)""",
    )
    return unpivoted_df.withColumn(
        "share_of_actual", ratio("n_predictions", "n_actual")
    ).drop("n_actual")


def per_class_report(
    confusion_df: DataFrame, negative_label: str, positive_label: str
) -> DataFrame:
    """Return per-class precision, recall, F1 and support, plus macro and weighted averages, from one row of counts."""
    one_vs_rest_counts = stack(
        lit(2),
        lit(negative_label),
        *reversed(CONFUSION_COLUMNS),
        lit(positive_label),
        *CONFUSION_COLUMNS,
    ).alias("class", *CONFUSION_COLUMNS)
    class_metrics_df = with_ratio_metrics(
        confusion_df.select(one_vs_rest_counts)
    ).withColumn("support", expr("tp + fn"))
    label_weights_sql = "stack(3, class, 1L, 'macro_avg', 1L, 'weighted_avg', support) AS (label, weight)"
    weighted_df = class_metrics_df.selectExpr("*", label_weights_sql)
    weighted_means = [
        ratio(expr(f"sum({name} * weight)"), F.sum("weight")).alias(name)
        for name in ("precision", "recall", "f1")
    ]
    return weighted_df.groupBy("label").agg(
        *weighted_means, F.sum("support").alias("support")
    )
