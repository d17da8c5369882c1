"""Helpers for unioning and unpivoting DataFrames."""

import uuid
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().int % 10**12}"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def unpivot_numeric(
    df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str], variable_col: str
) -> DataFrame:
    """Unpivot `value_cols` to long format, with each column's name in `variable_col` and its `value` as a double."""
    doubles_df = df.selectExpr(
        *id_cols, *[f"double({column}) AS {column}" for column in value_cols]
    )
    return doubles_df.unpivot(list(id_cols), None, variable_col, "value")
