"""Map dropout probabilities to risk bands."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc, expr, when

from lapsecast.functions.numbers import round_half_even
from lapsecast.models.registry import Model

RISK_LEVELS = ("high", "medium", "low")

# Inclusive lower bounds on the probability for the high and medium bands.
HIGH_RISK_THRESHOLD = 0.7
MEDIUM_RISK_THRESHOLD = 0.4

PROBABILITY_DECIMALS = 4


def risk_level(probability: Column) -> Column:
    """Return the risk band for an unrounded probability."""
    return (
        when(probability >= HIGH_RISK_THRESHOLD, "high")
        .when(probability >= MEDIUM_RISK_THRESHOLD, "medium")
        .otherwise("low")
    )


def band_count_exprs() -> list[Column]:
    """Return a `<level>_risk_count` aggregate expression for each band in the `risk_level` column."""
    return [
        expr(f"count_if(risk_level = '{level}') AS {level}_risk_count")
        for level in RISK_LEVELS
    ]


def risk_sort_order() -> list[Column]:
    """Return the sort keys for ranking students: rounded probability descending, then user ID ascending."""
    return [desc("dropout_probability"), asc("user_id")]


def with_risk_scores(matrix: DataFrame, model: Model) -> DataFrame:
    """Add the model's rounded `dropout_probability` and the `risk_level` that it had before rounding."""
    probability = col("probability")
    risk_columns = {
        "dropout_probability": round_half_even(probability, PROBABILITY_DECIMALS),
        "risk_level": risk_level(probability),
    }
    return model.score(matrix).withColumns(risk_columns).drop("probability")
