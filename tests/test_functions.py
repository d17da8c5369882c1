import math
import random
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from lapsecast.dates import require_closed_window, run_stamp, training_cutoff
from lapsecast.functions import times
from lapsecast.functions.numbers import ratio, round_half_even
from lapsecast.functions.significance import (
    chi_square_p_value,
    erfc,
    kolmogorov_p_value,
    yates_chi_square,
)
from lapsecast.operators.small import create_local_df


def evaluate(spark, schema, rows, column_fn):
    """Apply `column_fn` to the columns of `rows` and return the results in row order."""
    names = [field.split()[0] for field in schema.split(", ")]
    df = create_local_df(spark, [dict(zip(names, row)) for row in rows], schema)
    return [row[0] for row in df.select(column_fn(*map(col, names))).collect()]


def test_ratio_is_zero_unless_denominator_is_positive(spark):
    assert evaluate(
        spark, "a int, b int", [(1, 4), (1, 0), (1, -1), (1, None)], ratio
    ) == [0.25, 0, 0, 0]


@pytest.mark.parametrize("places", [2, 4, 9])
def test_round_half_even_matches_python_round(spark, places):
    values = [
        numerator / denominator
        for numerator in range(-40, 160)
        for denominator in (3, 8, 200, 1000, 1024, 20000)
    ] + [1234.565]
    actual = evaluate(
        spark,
        "x double",
        [(value,) for value in values],
        lambda x: round_half_even(x, places),
    )
    assert actual == [round(value, places) for value in values]


def test_elapsed_days_are_floored_and_ignore_dst(spark):
    rng = random.Random(1)
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    deltas = [timedelta(hours=hours) for hours in (-30, -24, -6, 0, 12, 24)] + [
        timedelta(1, microseconds=-1)
    ]
    deltas += [timedelta(seconds=rng.uniform(-1e7, 1e7)) for _ in range(100)]
    pairs = [(dst_gap_time, dst_gap_time + delta) for delta in deltas]
    assert evaluate(
        spark, "a timestamp_ntz, b timestamp_ntz", pairs, times.elapsed_days
    ) == [d.days for d in deltas]


def test_truncation_ignores_dst(spark):
    def truncate(column_fn):
        return evaluate(
            spark, "t timestamp_ntz", [(datetime(2025, 3, 9, 2, 30, 5, 7),)], column_fn
        )[0]

    assert truncate(times.hour_start) == datetime(2025, 3, 9, 2)
    assert truncate(times.week_start) == date(2025, 3, 3)
    assert truncate(times.clock_text) == "02:30:05"


def test_only_supported_iso_formats_are_parsed(spark):
    valid_cases = {
        "2025-06-26": datetime(2025, 6, 26),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-06-26T10:00:00Z": datetime(2025, 6, 26, 10),
        "2025-06-26T00:10:00+05:45": datetime(2025, 6, 25, 18, 25),
        "2024-02-29T23:00:00-18:00": datetime(2024, 3, 1, 17),
    }
    # Synthetic edge cases that narrowly miss the supported formats.
    invalid_inputs = [
        None,
        "",
        "junk",
        "2025-02-30",
        "2025-13-01",
        "2025-06-26T24:00:00",
        "2025-06-26T10:00:60",
        " 2025-06-26",
        "2025-06-26\n",
        "2025-06-26t10:00:00",
        "2025-06-26 10:00:00",
        "2025-06-26T10:00",
        "2025-06-26T10:00:00.5",
        "2025-06-26T10:00:00z",
        "2025-06-26T10:00:00+18:01",
        "2025-06-26T10:00:00+0200",
        "2025-06-26T10:00:00+ab:cd",
        "2025-06-26Z",
        "0000-01-01",
        "٢٠٢٥-٠٦-٢٦",
    ]
    parsed = evaluate(
        spark,
        "text string",
        [(text,) for text in [*valid_cases, *invalid_inputs]],
        times.parse_iso_utc,
    )
    assert parsed == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_timezone_aware_literals_are_rejected(spark):
    with pytest.raises(ValueError, match="naive UTC"):
        times.instant(datetime(2025, 1, 1, tzinfo=UTC))


def test_erfc_is_accurate_in_extreme_tail(spark):
    points = [0.0, 1e-9, 0.5, 1.0, 1.999, 2.0, 3.0, 8.0, 26.0]
    actual = evaluate(spark, "x double", [(x,) for x in points], erfc)
    assert actual == pytest.approx([math.erfc(x) for x in points], rel=1e-12, abs=0)


def test_chi_square_with_continuity_correction(spark):
    tables = [
        (30, 70, 50, 50),
        (100, 0, 100, 0),
        (10, 10, 10, 11),
        (3 * 10**11, 10**11, 6 * 10**11, 2 * 10**11),
    ]
    statistics = evaluate(
        spark, "a bigint, b bigint, c bigint, d bigint", tables, yates_chi_square
    )
    assert statistics == [pytest.approx(7.5208, abs=1e-4), 0, 0, 0]
    p_values = evaluate(
        spark, "s double", [(statistics[0],), (0.0,), (1500.0,)], chi_square_p_value
    )
    assert p_values == [pytest.approx(0.0061, abs=1e-4), 1, 0]


def test_kolmogorov_p_value_matches_tabulated_values(spark):
    tabulated = {
        0.0: 1,
        0.16: 1,
        0.5: 0.9639452,
        1.0: 0.2699997,
        1.3580986: 0.05,
        1.6276236: 0.01,
        19.0: 0,
    }
    samples = [(z / 20, 800, 800) for z in tabulated]
    actual = evaluate(
        spark, "d double, n bigint, m bigint", samples, kolmogorov_p_value
    )
    assert actual == pytest.approx(list(tabulated.values()), abs=1e-7)


def test_training_cutoff_is_midnight_with_closed_label_window():
    now = datetime(2025, 6, 30, 10, 5, 7)
    assert (run_stamp(now), training_cutoff(now)) == (
        "20250630_100507",
        datetime(2025, 6, 22),
    )
    require_closed_window(now - timedelta(7), 7, now)
    with pytest.raises(ValueError, match="ends after"):
        require_closed_window(now - timedelta(7), 8, now)
