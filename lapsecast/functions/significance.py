"""Test statistics and their p-values as column expressions, accurate far into the tails."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, exp, expr, greatest, lit, sqrt, when

from lapsecast.functions.numbers import ratio

# Smaller p-values are reported as 0, because doubles lose precision as they approach underflow.
MIN_P_VALUE = 1e-300


def _descending_sequence(start: int) -> Column:
    return expr(f"sequence({start}, 1)")


def clamp_p_value(p_value: Column) -> Column:
    """Set p-values below `MIN_P_VALUE` to 0, and cap those that rounding error pushed above 1."""
    return when(p_value < MIN_P_VALUE, 0.0).when(p_value > 1, 1.0).otherwise(p_value)


def erfc(x: Column) -> Column:
    """Compute the complementary error function for x >= 0, by power series below 2 and continued fraction otherwise."""
    density = exp(-x * x) / math.sqrt(math.pi)
    series = aggregate(
        _descending_sequence(60), lit(1.0), lambda acc, n: 1 + acc * x * x / (n + 0.5)
    )
    continued_fraction = aggregate(
        _descending_sequence(120), x, lambda acc, n: x + n / 2 / acc
    )
    return when(x < 2, 1 - 2 * x * density * series).otherwise(
        density / continued_fraction
    )


def yates_chi_square(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Compute the Yates-corrected chi-square statistic of the table [[a, b], [c, d]], or 0 if a marginal total is 0."""
    a, b, c, d = (cell.cast("double") for cell in (a, b, c, d))
    total = a + b + c + d
    corrected_diff = greatest(F.abs(a * d - b * c) - total / 2, lit(0.0))
    return ratio(
        total * corrected_diff * corrected_diff, (a + b) * (c + d) * (a + c) * (b + d)
    )


def chi_square_p_value(statistic: Column) -> Column:
    """Return the upper-tail probability of the chi-square distribution with one degree of freedom."""
    return clamp_p_value(erfc(sqrt(statistic / 2)))


def kolmogorov_p_value(distance: Column, n: Column, m: Column) -> Column:
    """Return the asymptotic two-sided p-value of a Kolmogorov-Smirnov distance for sample sizes n and m."""
    z_squared = distance * distance * ratio(n.cast("double") * m, n + m)
    alternating_sum = aggregate(
        _descending_sequence(100),
        lit(0.0),
        lambda acc, k: exp(-2 * k * k * z_squared) - acc,
    )
    # The series converges too slowly near 0, where the p-value equals 1 to double precision.
    return when(z_squared < 0.025, 1.0).otherwise(clamp_p_value(2 * alternating_sum))
