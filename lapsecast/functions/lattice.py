"""Exact distribution of the two-sample Kolmogorov-Smirnov distance, by counting lattice paths (Hodges, 1958)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, rint

from lapsecast.functions.significance import clamp_p_value


def lattice_path_tail_probability(scaled_distance: int, n: int, m: int) -> float:
    """Return the probability that n and m untied values have a KS distance of at least `scaled_distance` / (n * m).

    Each interleaving of the samples is a path from (0, 0) to (n, m), and the distance at (i, j) is
    |i * m - j * n| / (n * m). The probability mass inside the band is propagated one diagonal at a time. Mass that
    leaves the band is added to the result, which avoids subtraction and preserves precision for tiny probabilities.
    """
    band_probs = np.ones(1)
    band_start = 0
    tail_prob = 0.0
    for step in range(n + m):
        i = np.arange(band_start, band_start + len(band_probs) + 1)
        next_probs = np.append(band_probs * (m - step + i[:-1]), 0.0)
        next_probs[1:] += band_probs * (n - i[:-1])
        next_probs /= n + m - step
        in_band = np.abs(i * (n + m) - (step + 1) * n) < scaled_distance
        tail_prob += next_probs[~in_band].sum()
        band_probs = next_probs[in_band]
        band_start = band_start + in_band.argmax()
        if not len(band_probs):
            break
    return float(tail_prob)


def exact_kolmogorov_p_value(distance: Column, n: Column, m: Column) -> Column:
    """Return the exact two-sided p-value of a KS distance for sample sizes n and m, or null if the distance is null.

    Each row takes up to n * m steps in a Python UDF, so this package must have been shipped to the executors.
    """

    @arrow_udf("double")
    def tail_probability_udf(
        scaled_distances: pa.Array, n_values: pa.Array, m_values: pa.Array
    ) -> pa.Array:
        rows = zip(
            scaled_distances.to_pylist(), n_values.to_pylist(), m_values.to_pylist()
        )
        return pa.array(
            [
                None if None in row else lattice_path_tail_probability(*row)
                for row in rows
            ],
            pa.float64(),
        )

    return clamp_p_value(
        tail_probability_udf(rint(distance * n * m).cast("long"), n, m)
    )
