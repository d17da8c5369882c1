"""Drift detection for student features and weekly prediction distributions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    expr,
    lit,
    struct,
    to_date,
    transform,
    when,
)

from lapsecast.features.catalogue import FEATURES
from lapsecast.features.profiles import compute_feature_quantiles
from lapsecast.functions.literals import typed_literal
from lapsecast.functions.numbers import COMPARISON_PLACES, comparable
from lapsecast.functions.significance import chi_square_p_value, yates_chi_square
from lapsecast.functions.times import instant, timestamp_array, week_start
from lapsecast.operators.ordering import latest_per_key
from lapsecast.operators.reshape import unpivot_numeric, union_all
from lapsecast.operators.two_sample import (
    compare_samples,
    with_ks_test,
    with_exact_p_values,
    with_chi_square_or_ks_test,
)

P_VALUE_THRESHOLD = 0.01

REPORT_COLUMNS = (
    "feature",
    "test",
    "statistic",
    "p_value",
    "drifted",
    "ref_mean",
    "cur_mean",
    "mean_delta_pct",
)

# Quantile count and accuracy of the sketch that summarises each feature. The error is at most 1/200 + 1/500 for
# each CDF, and therefore at most 0.014 for the Kolmogorov-Smirnov distance between two.
SKETCH_QUANTILES = 100
SKETCH_ACCURACY = 500


def _run_feature_drift_tests(baseline: DataFrame, current: DataFrame) -> DataFrame:
    combined_df = union_all(
        [
            baseline.withColumn("is_current", lit(False)),
            current.withColumn("is_current", lit(True)),
        ]
    )
    unpivoted_df = unpivot_numeric(combined_df, ["is_current"], FEATURES, "feature")
    return with_chi_square_or_ks_test(
        compare_samples(unpivoted_df, ["feature"], COMPARISON_PLACES)
    )


def feature_drift(
    baseline: DataFrame, current: DataFrame, threshold: float = P_VALUE_THRESHOLD
) -> DataFrame:
    """Test each feature for drift between two feature matrices and report the sample sizes.

    No multiple-testing correction is applied.
    """
    drift_df = _run_feature_drift_tests(baseline, current).withColumn(
        "drifted", col("p_value") < threshold
    )
    return drift_df.select(*REPORT_COLUMNS, "n_ref", "n_cur")


def exact_feature_drift(
    baseline: DataFrame, current: DataFrame, threshold: float = P_VALUE_THRESHOLD
) -> DataFrame:
    """Like `feature_drift`, but use exact p-values, flagged by `is_exact`, when both matrices are small.

    Returns no rows if either matrix is empty.
    """
    test_results = with_exact_p_values(
        _run_feature_drift_tests(baseline, current).filter("n_ref > 0 AND n_cur > 0")
    )
    drift_df = test_results.withColumn("drifted", col("p_value") < threshold)
    return drift_df.select(*REPORT_COLUMNS, "n_ref", "n_cur", "is_exact")


def drift_summary(report: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Summarise drift per p-value `threshold`, with the drifted features by ascending p-value and a `retrain` flag."""
    # Round the p-values so that those differing only by floating-point noise tie and sort by feature name.
    sort_key_sql = "struct(double(format_string('%.8e', p_value)) AS p_value, feature)"
    return (
        report.withColumn(
            "threshold", explode(typed_literal(list(thresholds), "array<double>"))
        )
        .withColumn("drifted", expr("p_value < threshold"))
        .groupBy("threshold")
        .agg(
            F.max("n_ref").alias("n_ref_rows"),
            F.max("n_cur").alias("n_cur_rows"),
            count_if("drifted").alias("n_drifted"),
            expr("count_if(drifted) / count(*) AS drift_rate"),
            F.min("p_value").alias("min_p_value"),
            F.max(F.abs("mean_delta_pct")).alias("max_abs_delta_pct"),
            expr(
                f"sort_array(collect_list({sort_key_sql}) FILTER (WHERE drifted)).feature AS drifted_features"
            ),
            bool_or("drifted").alias("retrain"),
        )
    )


def estimate_feature_drift(
    matrices: DataFrame, baseline_cutoff: datetime, later_cutoffs: Sequence[datetime]
) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov distance from the baseline for each feature and later cutoff.

    `matrices` is the output of `build_feature_matrices`. Sample sizes and means are exact. Only quantile summaries
    are shuffled, so comparing many weeks costs little more than building the matrices.
    """
    midpoints = [(i + 0.5) / SKETCH_QUANTILES for i in range(SKETCH_QUANTILES)]
    is_baseline = col("cutoff") == instant(baseline_cutoff)
    summary = struct("n_students", "mean", "quantiles")
    paired_summaries = (
        compute_feature_quantiles(matrices, "cutoff", midpoints, SKETCH_ACCURACY)
        .withColumn("quantiles", transform("quantiles", comparable))
        .withColumn(
            "compared_at",
            explode(
                when(is_baseline, timestamp_array(later_cutoffs)).otherwise(
                    array("cutoff")
                )
            ),
        )
        .groupBy("feature", to_date("compared_at").alias("cutoff_date"))
        .agg(
            F.max(when(is_baseline, summary)).alias("ref"),
            F.max(when(~is_baseline, summary)).alias("cur"),
        )
    )
    max_rank_diff_sql = """array_max(transform(
        array_union(ref.quantiles, cur.quantiles),
        level -> abs(size(filter(ref.quantiles, q -> q <= level)) - size(filter(cur.quantiles, q -> q <= level)))))"""
    return paired_summaries.selectExpr(
        "feature",
        "cutoff_date",
        "coalesce(ref.n_students, 0) AS n_ref",
        "coalesce(cur.n_students, 0) AS n_cur",
        "ref.mean AS ref_mean",
        "cur.mean AS cur_mean",
        f"{max_rank_diff_sql} / {SKETCH_QUANTILES} AS distance",
    )


def _expand_to_week_pairs(df: DataFrame) -> DataFrame:
    """Emit each row twice: as the current sample for its `week_start` and as the baseline for the following week."""
    exploded_df = df.withColumn("is_current", expr("explode(array(true, false))"))
    return exploded_df.withColumn(
        "week_start", expr("IF(is_current, week_start, date_add(week_start, 7))")
    )


def weekly_distribution_drift(
    log: DataFrame, measures: Sequence[str], threshold: float = P_VALUE_THRESHOLD
) -> DataFrame:
    """Run a Kolmogorov-Smirnov test on each numeric column in `measures` between consecutive calendar weeks."""
    weekly_log = log.withColumn("week_start", week_start(col("logged_at")))
    samples = _expand_to_week_pairs(
        unpivot_numeric(weekly_log, ["week_start"], measures, "measure")
    )
    sample_stats = compare_samples(samples, ["measure", "week_start"]).filter(
        "n_ref > 0 AND n_cur > 0"
    )
    drift_df = with_ks_test(sample_stats).withColumn(
        "drifted", col("p_value") < threshold
    )
    return drift_df.select(
        "measure", "week_start", "n_ref", "n_cur", *REPORT_COLUMNS[2:]
    )


def weekly_share_drift(
    log: DataFrame, flag_column: str, threshold: float = P_VALUE_THRESHOLD
) -> DataFrame:
    """Run a chi-square test on the share of users with `flag_column` set between consecutive calendar weeks.

    Uses each user's latest non-null value in each week.
    """
    non_null_df = log.filter(col(flag_column).isNotNull()).select(
        week_start(col("logged_at")).alias("week_start"),
        "user_id",
        "logged_at",
        "log_id",
        col(flag_column).alias("is_set"),
    )
    contingency_cells = {
        "ref_true": "NOT is_current AND is_set",
        "ref_false": "NOT is_current AND NOT is_set",
        "cur_true": "is_current AND is_set",
        "cur_false": "is_current AND NOT is_set",
    }
    return (
        _expand_to_week_pairs(
            latest_per_key(
                non_null_df, ["week_start", "user_id"], ["logged_at", "log_id"]
            )
        )
        .groupBy("week_start")
        .agg(
            *[
                expr(f"count_if({condition}) AS {name}")
                for name, condition in contingency_cells.items()
            ]
        )
        .filter("ref_true + ref_false > 0 AND cur_true + cur_false > 0")
        .withColumn("statistic", yates_chi_square(*map(col, contingency_cells)))
        .withColumn("p_value", chi_square_p_value(col("statistic")))
        .withColumn("drifted", col("p_value") < threshold)
    )
