"""Arithmetic with well-defined handling of nulls, zero denominators and rounding ties."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, rint, signum, when

# Feature values are compared at this precision to ignore floating-point noise caused by summation order.
COMPARISON_PLACES = 9


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def ratio(
    numerator: Column | str, denominator: Column | str, fill: float | None = 0.0
) -> Column:
    """Return the quotient if the denominator is positive, otherwise `fill`."""
    denominator = as_column(denominator)
    return when(denominator > 0, as_column(numerator) / denominator).otherwise(fill)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def round_half_even(value: Column | str, places: int) -> Column:
    """Round a double like Python's `round`: on its exact binary value, with ties to even. Supports up to 11 places.

    Spark's built-in rounding converts through a decimal string, which is slow and differs on values such as 0.265.
    """
    value = as_column(value)
    scale = 10.0**places
    scaled = value * scale
    # Scaling can turn a near-tie into a tie. Dekker's split recovers the product's error, whose sign breaks the tie.
    split_product = value * (2.0**27 + 1)
    high = split_product - (split_product - value)
    error = (high * scale - scaled) + (value - high) * scale
    return (
        rint(
            scaled
            + when(F.abs(scaled - rint(scaled)) == 0.5, signum(error) / 4).otherwise(
                0.0
            )
        )
        / scale
    )


def comparable(value: Column | str) -> Column:
    """Round a feature value to the precision at which rules and tests compare it."""
    return round_half_even(value, COMPARISON_PLACES)


def percent_change(before: Column, after: Column) -> Column:
    """Return the change as a percentage of `abs(before)`. The result is finite even when `before` is 0."""
    return 100 * (after - before) / (F.abs(before) + 1e-9)


def sigmoid(log_odds: Column) -> Column:
    """Convert natural log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))
