"""Logistic calibration to detect biased or overconfident model probabilities."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, floor

from lapsecast.monitoring.outcomes import OUTCOME_COLUMN

PROBABILITY_EPSILON = 0.0001

# Bin width for log-odds; each bin is represented by its mean. This caps a group at 370,000 rows, keeps all
# four-decimal probabilities in separate bins, and otherwise changes the mean loss by less than 1e-9.
LOG_ODDS_STEP = 1e-4


def fit_calibration(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit a calibration slope and intercept on the log-odds per group, and report the log loss before and after.

    The objective is the total log loss plus an L2 penalty of half the squared coefficients, so it has a unique
    minimum even with a single class. A slope below 1 indicates overconfidence and a non-zero intercept indicates
    bias. Spark aggregates each group into a histogram, and Newton's method runs only on that histogram.
    """
    keys = list(keys)
    histogram = (
        outcomes.withColumn(
            "p",
            expr(
                f"least(greatest(dropout_probability, {PROBABILITY_EPSILON}D), {1 - PROBABILITY_EPSILON}D)"
            ),
        )
        .withColumn("log_odds", expr("ln(p / (1 - p))"))
        .groupBy(
            *keys,
            col(OUTCOME_COLUMN).alias("y"),
            floor(col("log_odds") / LOG_ODDS_STEP).alias("step"),
        )
        .agg(count("*").alias("n"), avg("log_odds").alias("x"))
    )

    def fit_group(key: tuple, bins: pd.DataFrame) -> pd.DataFrame:
        n, y = bins["n"].to_numpy(), bins["y"].to_numpy()
        design = np.column_stack([bins["x"], np.ones(len(bins))])

        def loss(coef: np.ndarray) -> float:
            return n @ np.logaddexp(0, (1 - 2 * y) * (design @ coef))

        def objective(coef: np.ndarray) -> float:
            return loss(coef) + coef @ coef / 2

        coef = np.zeros(2)
        for _ in range(200):
            p = (1 + np.tanh(design @ coef / 2)) / 2
            step = np.linalg.solve(
                (design.T * (n * p * (1 - p))) @ design + np.eye(2),
                design.T @ (n * (p - y)) + coef,
            )
            while objective(coef - step) > objective(coef):
                step /= 2
            coef = coef - step
            if np.abs(step).max() < 1e-10:
                break
        losses = [loss(np.array([1.0, 0.0])) / n.sum(), loss(coef) / n.sum()]
        return pd.DataFrame([[*key, n.sum(), n @ y, *coef, *losses]])

    fit_ddl = "n_predictions bigint, n_dropouts bigint, slope double, intercept double"
    schema = f"{histogram.select(*keys).schema.toDDL()}, {fit_ddl}, log_loss_before double, log_loss_after double"
    return histogram.groupBy(*keys).applyInPandas(fit_group, schema)
