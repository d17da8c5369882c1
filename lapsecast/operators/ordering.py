"""Ranking, running sums and top-k selection over groups too large to sort in one task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    log1p,
    max_by,
    monotonically_increasing_id,
    pmod,
    shiftright,
    signum,
    spark_partition_id,
    struct,
    xxhash64,
)

from lapsecast.functions.literals import typed_literal
from lapsecast.session import checkpoint_frame

# Number of low bits in which `monotonically_increasing_id` stores the row's offset within its partition.
_ROW_BITS = 33


def value_block_id(value: Column) -> Column:
    """Map a numeric value to an order-preserving block ID without scanning the data.

    Block width is 0.4% of the distance from 0 and from 1, so blocks are narrowest where ratios and probabilities
    concentrate. All finite doubles map to fewer than a million blocks, and [0, 1] to about ten thousand.
    """

    def log_bucket(distance: Column) -> Column:
        return floor(signum(distance) * log1p(F.abs(distance) * 1e9) * 256).cast(
            "double"
        )

    return log_bucket(value) + log_bucket(value - 1)


def with_range_blocks(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Range-partition rows into ordered blocks of roughly equal size, regardless of their distribution.

    Range boundaries are sampled, so the result is checkpointed to ensure that all consumers see the same blocks.
    """
    return checkpoint_frame(
        df.repartitionByRange(*order_by).withColumn(output_col, spark_partition_id())
    )


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column | str],
    block: Column | None,
    totals: bool = False,
) -> DataFrame:
    """Add a per-key cumulative sum, including the current row, under each name in `amounts`.

    `block` splits a key's rows into blocks and must be non-decreasing along `order_by`. Each block is summed by its
    own task, and only one subtotal per block is sorted; pass None if no key needs splitting. With both `block` and
    `totals`, rows also get the key's total as `<name>_total`. Keys and blocks must not be null.
    """

    def with_cumulative_sums(
        input_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        cumulative_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return input_df.withColumns(
            {
                name: F.sum(amount).over(cumulative_window)
                for name, amount in amounts.items()
            }
        )

    if block is None:
        return with_cumulative_sums(df, keys)

    block_keys = [*keys, "_block"]
    blocked_df = df.withColumn("_block", block)
    block_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets_df = (
        blocked_df.groupBy(*block_keys)
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(
            *block_keys,
            *[
                F.sum(name).over(preceding_window).alias(f"_{name}_carried")
                for name in amounts
            ],
            *[
                F.sum(name).over(full_window).alias(f"{name}_total")
                for name in amounts
                if totals
            ],
        )
    )
    return (
        with_cumulative_sums(blocked_df, block_keys)
        .join(block_offsets_df, block_keys, "left")
        .withColumns(
            {
                name: expr(
                    f"coalesce({name} + _{name}_carried, {name}, _{name}_carried)"
                )
                for name in amounts
            }
        )
        .drop("_block", *[f"_{name}_carried" for name in amounts])
    )


def assign_row_numbers(
    df: DataFrame, output_col: str, start: int = 1
) -> tuple[DataFrame, int]:
    """Assign consecutive row numbers in partition order, returning the numbered DataFrame and its row count.

    Rows are checkpointed with their offset within the partition, so task retries cannot change the numbering.
    Only one count per partition is collected to the driver.
    """
    checkpointed_df = checkpoint_frame(
        df.withColumn("_row", monotonically_increasing_id())
    )
    partition_id = shiftright("_row", _ROW_BITS).cast("int")
    partition_sizes = dict(checkpointed_df.groupBy(partition_id).count().collect())
    partition_offsets = list(
        accumulate(
            (
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0))
            ),
            initial=start,
        )
    )
    row_number = typed_literal(partition_offsets, "array<bigint>")[partition_id] + col(
        "_row"
    ).bitwiseAND((1 << _ROW_BITS) - 1)
    return checkpointed_df.withColumn(output_col, row_number).drop("_row"), sum(
        partition_sizes.values()
    )


def assign_global_ranks(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> tuple[DataFrame, int]:
    """Rank all rows with a range-partitioned sort and also return the row count. `order_by` must have no ties."""
    # Range partitioning samples the input in an extra pass, so checkpoint it first to avoid recomputation.
    return assign_row_numbers(
        checkpoint_frame(df)
        .repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by),
        output_col,
        start,
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    size: int,
    salt_col: str,
    rank_col: str,
) -> DataFrame:
    """Return the first `size` rows of each group by `order_by`, with a 1-based rank in `rank_col`.

    Each group is first salted by a hash of `salt_col`, so the final sort sees only the top rows of each salt bucket.
    """
    n_salt_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.withColumn("_heat", pmod(xxhash64(salt_col), lit(n_salt_buckets)))
    for partition_cols in ([*keys, "_heat"], keys):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        df = df.withColumn(rank_col, row_number).filter(col(rank_col) <= size)
    return df.drop("_heat")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest `order_by` per key, with nulls lowest. Partially aggregates before the shuffle."""
    value_cols = [column for column in df.columns if column not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*").select(*df.columns)
