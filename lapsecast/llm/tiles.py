"""Pairwise comparison within groups, with bounded task sizes and no shuffling of pairs.

A group too large for one task is split into parts. A tile pairs two parts of a group, or one part with itself, so
each pair of members is compared in exactly one tile. Pairs are generated only inside tasks, in bounded chunks.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least

from lapsecast.llm.arrays import counts_to_offsets, is_run_start, concat_ranges
from lapsecast.shipping import ship_library

_PAIRS_PER_CHUNK = 2**18


class Tiles:
    """A batch of complete tiles, stored as `rows` with tile start `offsets`. Each tile's rows are sorted by part."""

    def __init__(self, rows: pa.RecordBatch, is_tile_start: np.ndarray):
        self.rows = rows
        self.offsets = np.append(np.flatnonzero(is_tile_start), len(rows))
        is_high_part = self.column("part") == self.column("high")
        tile_ends = np.repeat(self.offsets[1:], np.diff(self.offsets))
        high_part_sizes = np.repeat(
            np.add.reduceat(is_high_part.astype(np.int64), self.offsets[:-1]),
            np.diff(self.offsets),
        )
        cross_part_starts = np.where(
            is_high_part, tile_ends, tile_ends - high_part_sizes
        )
        # Each row is paired with every row from this index to the end of its tile.
        self.first_partners = np.where(
            self.column("low") == self.column("high"),
            np.arange(len(rows)) + 1,
            cross_part_starts,
        )
        self._partner_counts = tile_ends - self.first_partners

    def column(self, name: str) -> np.ndarray:
        return self.rows[name].to_numpy()

    def split(self, row_costs: np.ndarray, limit: int) -> Iterator["Tiles"]:
        """Yield batches of whole tiles whose `row_costs` sum to at most `limit`, excluding each batch's last tile."""
        is_tile_start = np.isin(np.arange(len(self.rows)), self.offsets)
        batch_starts = self.offsets[:-1][
            is_run_start(counts_to_offsets(row_costs)[self.offsets[:-1]] // limit)
        ]
        for start, stop in pairwise([*batch_starts, len(self.rows)]):
            yield Tiles(self.rows[start:stop], is_tile_start[start:stop])

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the left and right row indices of all pairs in these tiles, in chunks."""
        counts = self._partner_counts
        for start, stop in pairwise(
            [
                *np.flatnonzero(is_run_start(np.cumsum(counts) // _PAIRS_PER_CHUNK)),
                len(counts),
            ]
        ):
            chunk_counts = counts[start:stop]
            yield np.repeat(np.arange(start, stop), chunk_counts), concat_ranges(
                self.first_partners[start:stop], chunk_counts
            )


TileTransform = Callable[[Tiles], Iterator[pa.RecordBatch]]


def _map_complete_tiles(
    batches: Iterator[pa.RecordBatch], keys: list[str], work: TileTransform
) -> Iterator[pa.RecordBatch]:
    def is_tile_start(rows: pa.RecordBatch) -> np.ndarray:
        return is_run_start(*[rows[key].to_numpy() for key in keys])

    pending_batches = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending_batches, batch])
        last_tile_start = np.flatnonzero(is_tile_start(rows))[-1]
        if last_tile_start:
            yield from work(
                Tiles(rows[:last_tile_start], is_tile_start(rows[:last_tile_start]))
            )
        pending_batches = [rows[last_tile_start:]]
    for rows in pending_batches:
        yield from work(Tiles(rows, is_tile_start(rows)))


def map_tiles(
    members_df: DataFrame, group_cols: Sequence[str], work: TileTransform, schema: str
) -> DataFrame:
    """Apply `work` to the tiles. Each input row assigns a `node` to the tile pairing its `part` with part `other`."""
    ship_library(members_df.sparkSession)
    keys = [*group_cols, "low", "high"]
    return (
        members_df.withColumns(
            {"low": least("part", "other"), "high": greatest("part", "other")}
        )
        .drop("other")
        .repartition(*keys)
        .sortWithinPartitions(*keys, "part", "node")
        .mapInArrow(partial(_map_complete_tiles, keys=keys, work=work), schema)
    )
