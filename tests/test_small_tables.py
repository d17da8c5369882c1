"""Tests for the row and byte limits that determine whether a DataFrame can be broadcast."""

import pytest

from lapsecast.operators import small
from lapsecast.operators.small import is_broadcastable


@pytest.fixture(autouse=True)
def low_limits(monkeypatch):
    monkeypatch.setattr(small, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(small, "MAX_BROADCAST_BYTES", 1000)


def test_fixed_width_rows_are_checked_by_row_count_only(spark):
    assert [is_broadcastable(spark.range(num_rows)) for num_rows in (0, 10, 11)] == [
        True,
        True,
        False,
    ]


@pytest.mark.parametrize(
    "value",
    [
        "repeat('x', {})",
        "unhex(repeat('ff', {}))",
        "struct(id, repeat('x', {}))",
        "array_repeat(id, {})",
    ],
)
def test_rows_exceeding_byte_limit_are_not_broadcastable(spark, value):
    small_df, large_df = (
        spark.range(10).selectExpr("id", f"{value.format(size)} AS `doc.id`")
        for size in (5, 200)
    )
    assert (
        is_broadcastable(small_df)
        and not is_broadcastable(large_df)
        and is_broadcastable(large_df.limit(0))
    )
