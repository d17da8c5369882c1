"""Aggregations over the intervals that cover each position, without a range join between intervals and positions.

Positions are the leaves of a segment tree. An interval decomposes into at most two nodes per level, and a position
belongs to one node per level, so they share exactly one node if the interval covers the position and none otherwise.
Aggregate the intervals per node, then merge the partial aggregates of each position's nodes.

Sums do not need the tree, and top-k queries only need to insert the few intervals that can reach the top k.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, sequence, when

from lapsecast.operators.ordering import running_sums
from lapsecast.operators.small import broadcast_if_small
from lapsecast.session import materialize

# Intervals are half-open, [first_no, end_no). Each lies within a single period, and periods do not overlap.
BOUND_COLUMNS = ("first_no", "end_no", "period_first_no", "period_end_no")

_BLOCKS_PER_PERIOD = 8
_POSITIONS_PER_TASK = 2**14


def _node_id_sql(level: int, index: str) -> str:
    return f"({index}) * 64 + {level}"


def segment_nodes_for_range(start_col: str, end_col: str, n_positions: int) -> Column:
    """Return the IDs of the nodes covering [`start_col`, `end_col`) in a tree of `n_positions` zero-based positions."""
    nodes = []
    for level in range(n_positions.bit_length() + 1):
        low = f"shiftright({start_col} + {2**level - 1}, {level})"
        high = f"shiftright({end_col}, {level})"
        for boundary, index in ((low, low), (high, f"{high} - 1")):
            nodes.append(
                f"IF({low} < {high} AND {boundary} % 2 = 1, {_node_id_sql(level, index)}, NULL)"
            )
    return expr(f"array_compact(array({', '.join(nodes)}))")


def segment_nodes_for_position(position_col: str, n_positions: int) -> Column:
    """Return the IDs of the segment tree nodes that contain `position_col`."""
    levels = range(n_positions.bit_length() + 1)
    return expr(
        f"array({', '.join(_node_id_sql(level, f'shiftright({position_col}, {level})') for level in levels)})"
    )


def sum_covering_intervals(
    intervals_df: DataFrame,
    amounts: Mapping[str, Column],
    n_positions: int,
    position_col: str,
) -> DataFrame:
    """Return one row per position, in `position_col`, with the integer `amounts` summed over the intervals covering it.

    Each amount is added at its interval's start and subtracted at its end, then prefix-summed. Nulls count as 0.
    """
    endpoints_df = intervals_df.selectExpr(
        "*", f"stack(2, first_no, 1L, end_no, -1L) AS ({position_col}, _sign)"
    )
    deltas_df = endpoints_df.groupBy(position_col).agg(
        *[F.sum(col("_sign") * amount).alias(name) for name, amount in amounts.items()]
    )
    dense_deltas_df = materialize(
        intervals_df.sparkSession.range(n_positions)
        .toDF(position_col)
        .join(deltas_df, position_col, "left")
        .fillna(0)
    )
    block = floor(col(position_col) / _POSITIONS_PER_TASK)
    return running_sums(
        dense_deltas_df, [], [position_col], {name: name for name in amounts}, block
    )


def _block(position_sql: str) -> Column:
    return expr(
        f"({position_sql} - period_first_no) * {_BLOCKS_PER_PERIOD} div (period_end_no - period_first_no)"
    )


def filter_top_k_candidates(
    intervals_df: DataFrame, keys: Sequence[str], rank: Column, size: int
) -> DataFrame:
    """Keep the intervals that may be in the top `size` for their `keys`, by ascending `rank`, at any position.

    Periods are split into blocks. An interval is pruned if every block it overlaps is fully covered by `size`
    better-ranked intervals, so the result may contain false positives but never loses a top-k entry. `intervals_df`
    must have `BOUND_COLUMNS` and is scanned twice.
    """
    group_cols = [*keys, "period_first_no"]
    ranked_df = intervals_df.withColumn("_rank", rank)

    def keep_top_k(df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols, *partition_cols).orderBy("_rank")
        )
        return df.withColumn("_place", row_number).filter(col("_place") <= size)

    first_full_block = when(
        expr("first_no > period_first_no"), _block("first_no - 1") + 1
    ).otherwise(0)
    covered_blocks_df = ranked_df.select(
        *group_cols,
        "_rank",
        first_full_block.alias("_low"),
        (_block("end_no") - 1).alias("_high"),
    )
    top_per_range_df = keep_top_k(
        covered_blocks_df.filter("_low <= _high"), "_low", "_high"
    )
    top_per_block_df = keep_top_k(
        top_per_range_df.withColumn("_block", explode(sequence("_low", "_high"))),
        "_block",
    )
    threshold_cols = [f"_bar_{block}" for block in range(_BLOCKS_PER_PERIOD)]
    threshold_aggs = [
        F.max(when(col("_block") == block, col("_rank"))).alias(name)
        for block, name in enumerate(threshold_cols)
    ]
    thresholds_df = materialize(
        top_per_block_df.filter(col("_place") == size)
        .groupBy(*group_cols)
        .agg(*threshold_aggs)
    )

    keep_conditions = [
        f"{block} BETWEEN _low AND _high AND coalesce(_rank <= {name}, true)"
        for block, name in enumerate(threshold_cols)
    ]
    overlapped_blocks_df = ranked_df.withColumns(
        {"_low": _block("first_no"), "_high": _block("end_no - 1")}
    )
    return (
        overlapped_blocks_df.join(broadcast_if_small(thresholds_df), group_cols, "left")
        .filter(" OR ".join(keep_conditions))
        .select(*intervals_df.columns)
    )
