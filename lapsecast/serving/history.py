"""Per-user audit trails from the prediction log: each prediction, its model version and the previous prediction."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    lag,
    row_number,
    struct,
)

from lapsecast.functions.times import epoch_minute
from lapsecast.operators.ordering import with_range_blocks
from lapsecast.operators.skew import find_hot_keys

_HISTORY_ORDER = ("logged_at", "log_id")
_PREVIOUS_COLUMNS = {
    "previous_probability": "dropout_probability",
    "previous_level": "risk_level",
    "previous_version": "model_version",
}


def _history_entry() -> Column:
    return struct(*_HISTORY_ORDER, *_PREVIOUS_COLUMNS.values())


def _with_local_history(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Add history columns computed within each window partition of a user's rows: the partition's `start` time, and
    each row's `history_rank`, `previous` entry and most recent risk level `change` time.
    """
    ordered_window = Window.partitionBy(*partition_cols).orderBy(*_HISTORY_ORDER)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_previous = df.withColumns(
        {
            "history_rank": count("*").over(full_window)
            - row_number().over(ordered_window)
            + 1,
            "previous": lag(_history_entry()).over(ordered_window),
            "start": first("logged_at").over(full_window),
        }
    )
    changed_at = expr("IF(risk_level != previous.risk_level, logged_at, NULL)")
    return with_previous.withColumn(
        "change",
        F.max(changed_at).over(
            ordered_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )


def _with_history_across_blocks(df: DataFrame) -> DataFrame:
    """Apply `_with_local_history` per ordered block, then merge per user, sorting only one summary row per block."""
    local_history = _with_local_history(df, "user_id", "block")
    ordered_window = Window.partitionBy("user_id").orderBy("block")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_boundaries = (
        local_history.groupBy("user_id", "block")
        .agg(
            count("*").alias("size"),
            F.min(_history_entry()).alias("oldest"),
            F.max(_history_entry()).alias("newest"),
            F.max("change").alias("change"),
        )
        .withColumn("before", lag("newest").over(ordered_window))
        .withColumn(
            "opening",
            expr("IF(oldest.risk_level = before.risk_level, NULL, oldest.logged_at)"),
        )
        .select(
            *("user_id", "block", "before"),
            (
                F.sum("size").over(full_window) - F.sum("size").over(ordered_window)
            ).alias("n_newer"),
            coalesce(
                "opening", F.max(coalesce("change", "opening")).over(preceding_window)
            ).alias("start"),
        )
    )
    adjusted_columns = {
        "history_rank": expr("history_rank + n_newer"),
        "previous": coalesce("previous", "before"),
    }
    joined = local_history.drop("start").join(block_boundaries, ["user_id", "block"])
    return joined.withColumns(adjusted_columns).drop("block", "before", "n_newer")


def build_audit_trails(log: DataFrame) -> DataFrame:
    """Add per-user history columns to every log row, ordering by logged_at and then log_id.

    `history_rank` is 1 for the newest row. The `previous_` columns come from the preceding row, and `level_since` is
    when the current streak of rows with this risk level began. To handle skew, a hot user's rows are sorted across
    multiple tasks: bucketed by minute, or range-partitioned if a single minute is also too large.
    """
    minute = epoch_minute(col("logged_at"))
    hot_keys = find_hot_keys(log, ["user_id"], minute)
    regular_rows, hot_rows = hot_keys.split(log) if hot_keys else (log, None)
    trails = _with_local_history(regular_rows, "user_id")
    if hot_keys and hot_keys.crowded:
        trails = trails.unionByName(
            _with_history_across_blocks(
                with_range_blocks(hot_rows, ["user_id", *_HISTORY_ORDER], "block")
            )
        )
    elif hot_keys:
        trails = trails.unionByName(
            _with_history_across_blocks(hot_rows.withColumn("block", minute))
        )
    previous_columns = [
        col("previous")[source].alias(name)
        for name, source in _PREVIOUS_COLUMNS.items()
    ]
    return trails.select(
        *log.columns,
        "history_rank",
        *previous_columns,
        coalesce("change", "start").alias("level_since"),
    )
