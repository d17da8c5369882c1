"""Two-sample tests of a baseline against a current sample, for any number of variables in one query plan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from lapsecast.functions.lattice import exact_kolmogorov_p_value
from lapsecast.functions.numbers import percent_change, round_half_even
from lapsecast.functions.significance import (
    chi_square_p_value,
    kolmogorov_p_value,
    yates_chi_square,
)
from lapsecast.operators.ordering import running_sums, value_block_id
from lapsecast.session import checkpoint_frame
from lapsecast.shipping import ship_library

# If either sample is larger than this, the asymptotic distribution of the KS distance is used.
MAX_EXACT_SAMPLE = 10_000


def compare_samples(
    samples: DataFrame, keys: Sequence[str], places: int | None = None
) -> DataFrame:
    """Summarize both samples for each group of (keys, is_current, value) rows, ignoring null values.

    Returns the sample sizes `n_ref` and `n_cur`, the means and their percent change, the exact Kolmogorov-Smirnov
    `distance` (0 if a sample is empty), each sample's counts of zeros and ones, and `is_binary`: whether the baseline
    has only those values. If `places` is set, values are rounded to that many decimals, except for the means.
    """
    counts_df = (
        samples.filter(col("value").isNotNull())
        .groupBy(
            *keys,
            (
                col("value") if places is None else round_half_even("value", places)
            ).alias("level"),
        )
        .agg(
            F.expr("count_if(NOT is_current) AS ref"),
            F.expr("count_if(is_current) AS cur"),
            F.expr("sum(value) FILTER (WHERE NOT is_current) AS ref_sum"),
            F.expr("sum(value) FILTER (WHERE is_current) AS cur_sum"),
        )
    )
    running_sum_cols = {"ref_upto": "ref", "cur_upto": "cur"}
    cumulative_df = running_sums(
        checkpoint_frame(counts_df),
        keys,
        ["level"],
        running_sum_cols,
        value_block_id(col("level")),
        totals=True,
    )
    ecdf_diff = (
        "try_divide(ref_upto, ref_upto_total) - try_divide(cur_upto, cur_upto_total)"
    )
    agg_exprs = {
        "n_ref": "sum(ref)",
        "n_cur": "sum(cur)",
        "ref_mean": "try_divide(sum(ref_sum), sum(ref))",
        "cur_mean": "try_divide(sum(cur_sum), sum(cur))",
        "distance": f"coalesce(max(abs({ecdf_diff})), 0)",
        "is_binary": "bool_and(ref = 0 OR level IN (0, 1))",
        "ref_zeros": "sum(IF(level = 0, ref, 0))",
        "ref_ones": "sum(IF(level = 1, ref, 0))",
        "cur_zeros": "sum(IF(level = 0, cur, 0))",
        "cur_ones": "sum(IF(level = 1, cur, 0))",
    }
    summary_df = cumulative_df.groupBy(*keys).agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()]
    )
    return summary_df.withColumn(
        "mean_delta_pct", percent_change(col("ref_mean"), col("cur_mean"))
    )


def with_ks_test(comparison_df: DataFrame) -> DataFrame:
    """Add the Kolmogorov-Smirnov `statistic` and `p_value` to the output of `compare_samples`."""
    p_value = kolmogorov_p_value(col("distance"), col("n_ref"), col("n_cur"))
    return comparison_df.withColumns({"statistic": col("distance"), "p_value": p_value})


def with_chi_square_or_ks_test(comparison_df: DataFrame) -> DataFrame:
    """Add `test`, `statistic` and `p_value`: chi-square where the baseline is binary, else Kolmogorov-Smirnov."""
    is_binary = col("is_binary")
    chi_square = yates_chi_square(
        *map(col, ("ref_zeros", "ref_ones", "cur_zeros", "cur_ones"))
    )
    return (
        with_ks_test(comparison_df)
        .withColumn("test", when(is_binary, "chi2").otherwise("ks"))
        .withColumn(
            "statistic", when(is_binary, chi_square).otherwise(col("statistic"))
        )
        .withColumn(
            "p_value",
            when(is_binary, chi_square_p_value(col("statistic"))).otherwise(
                col("p_value")
            ),
        )
    )


def with_exact_p_values(results_df: DataFrame) -> DataFrame:
    """Use the exact `p_value` for small-sample KS tests from `with_chi_square_or_ks_test`, flagged by `is_exact`.

    Ties affect the result only through the distance. Each test is expensive, so rows are spread across all cores.
    """
    spark = results_df.sparkSession
    ship_library(spark)
    is_small = F.expr(
        f"test = 'ks' AND least(n_ref, n_cur) > 0 AND greatest(n_ref, n_cur) <= {MAX_EXACT_SAMPLE}"
    )
    exact_p_value = exact_kolmogorov_p_value(
        when(is_small, col("distance")), col("n_ref"), col("n_cur")
    )
    repartitioned_df = results_df.repartition(spark.sparkContext.defaultParallelism)
    return repartitioned_df.withColumns(
        {"is_exact": is_small, "p_value": coalesce(exact_p_value, "p_value")}
    )
