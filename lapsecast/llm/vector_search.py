"""Exact top-k inner product search using columnar branch-and-bound.

The corpus is partitioned into tiles and shuffled once, regardless of the number of queries. Each task holds one tile
in memory and streams the queries in batches. It transposes each chunk of candidates to one row per dimension and
accumulates their scores one block of dimensions at a time.
By Cauchy-Schwarz, the remaining dimensions add at most the product of the two vectors' remaining norms, so
candidates that can no longer reach a query's k-th best score are pruned and the arrays are compacted.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import IntegralType

from lapsecast.llm.arrays import is_run_start
from lapsecast.shipping import ship_library

# Per-task memory limits: the query batch size and the approximate number of corpus vector components.
QUERIES_PER_TASK = 4096
COMPONENTS_PER_TASK = 2**24

_QUERIES_PER_GROUP = 256
_CANDIDATES_PER_CHUNK = 2048
_DIMENSION_BLOCKS = 8

# A matrix product is much faster per pair than a gather, so switch to sparse pairs only below this density.
_SPARSE_DENSITY_THRESHOLD = 0.02

# Bounds are relaxed by this fraction of the product of the norms, which far exceeds double-precision rounding error.
_PRUNING_TOLERANCE = 1e-10


def is_finite_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite components."""
    return coalesce(
        forall(vector, lambda component: F.abs(component.cast("double")) < math.inf),
        lit(False),
    )


def _to_padded_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded or truncated to `width`."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    max_length = max(lengths.max(), width or 1)
    matrix = np.zeros((len(vectors), max_length), values.dtype)
    matrix[np.arange(max_length) < lengths[:, None]] = values
    return matrix[:, :width]


class ColumnarVectors:
    """Vectors in columnar layout, storing each dimension block's components and the norms from that block onward."""

    def __init__(
        self, ids: np.ndarray, rows: np.ndarray, dimension_blocks: list[np.ndarray]
    ):
        self.ids, self.rows = ids, rows
        self.blocks = [
            rows.T[dimensions].astype(np.float64) for dimensions in dimension_blocks
        ]
        squared_norms = [np.square(block).sum(axis=0) for block in self.blocks] + [
            np.zeros(len(ids))
        ]
        self.remaining = np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])


def prune_candidate_pairs(
    queries: ColumnarVectors, candidates: ColumnarVectors, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of the pairs whose score may reach the query's threshold."""
    thresholds = (
        thresholds
        - _PRUNING_TOLERANCE * queries.remaining[0] * candidates.remaining[0].max()
    )
    active_idx = np.arange(len(candidates.ids))
    partial_scores = np.zeros((len(queries.ids), len(active_idx)))
    block_iter = zip(
        queries.blocks,
        candidates.blocks,
        queries.remaining[1:],
        candidates.remaining[1:],
    )
    for query_block, candidate_block, query_norms, candidate_norms in block_iter:
        partial_scores += query_block.T @ candidate_block[:, active_idx]
        pair_mask = (
            partial_scores + np.outer(query_norms, candidate_norms[active_idx])
            >= thresholds[:, None]
        )
        candidate_mask = pair_mask.any(axis=0)
        if not candidate_mask.all():
            active_idx = active_idx[candidate_mask]
            partial_scores = partial_scores[:, candidate_mask]
            pair_mask = pair_mask[:, candidate_mask]
        if np.count_nonzero(pair_mask) <= _SPARSE_DENSITY_THRESHOLD * pair_mask.size:
            break

    query_idx, column_idx = np.nonzero(pair_mask)
    candidate_idx = active_idx[column_idx]
    partial_scores = partial_scores[query_idx, column_idx]
    for query_block, candidate_block, query_norms, candidate_norms in block_iter:
        partial_scores += np.einsum(
            "dp,dp->p", query_block[:, query_idx], candidate_block[:, candidate_idx]
        )
        pair_mask = (
            partial_scores + query_norms[query_idx] * candidate_norms[candidate_idx]
            >= thresholds[query_idx]
        )
        query_idx = query_idx[pair_mask]
        candidate_idx = candidate_idx[pair_mask]
        partial_scores = partial_scores[pair_mask]
    return query_idx, candidate_idx


def _compute_exact_scores(
    queries: ColumnarVectors,
    query_idx: np.ndarray,
    candidates: ColumnarVectors,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    left = queries.rows[query_idx]
    right = candidates.rows[candidate_idx]
    overflows = np.abs(np.einsum("pd,pd->p", left, right, dtype=np.float64)) >= 2.0**63
    if left.dtype.kind == "i" and overflows.any():
        ids = (
            queries.ids[query_idx[overflows][0]],
            candidates.ids[candidate_idx[overflows][0]],
        )
        raise OverflowError(
            f"The inner product of vec_id {ids[0]} and vec_id {ids[1]} does not fit 64 bits"
        )
    return (left * right).sum(axis=1)


class TopKAccumulator:
    """Track the top `k` candidates for each query in a group. Candidates must arrive in ascending id order."""

    def __init__(self, queries: ColumnarVectors, k: int, skip_own: bool):
        self.queries = queries
        self.k = k
        self.skip_own = skip_own
        self.needed = np.full(len(queries.ids), -np.inf)
        self.best = (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, queries.rows.dtype),
        )

    def consider(self, candidates: ColumnarVectors) -> None:
        pairs = np.stack(prune_candidate_pairs(self.queries, candidates, self.needed))
        if self.skip_own:
            pairs = pairs[:, self.queries.ids[pairs[0]] != candidates.ids[pairs[1]]]
        for query_idx, candidate_idx in np.array_split(
            pairs, 1 + pairs.size * candidates.rows.shape[1] // 2**21, axis=1
        ):
            scores = _compute_exact_scores(
                self.queries, query_idx, candidates, candidate_idx
            )
            self._admit(query_idx, candidates.ids[candidate_idx], scores)

    def _admit(self, *entries: np.ndarray) -> None:
        query_idx, ids, scores = map(np.concatenate, zip(self.best, entries))
        order = np.lexsort((ids, -scores, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k_idx = order[ranks < self.k]
        kth_idx = order[ranks == self.k - 1]
        self.best = query_idx[top_k_idx], ids[top_k_idx], scores[top_k_idx]
        # Later candidates lose ties, so the threshold for integer scores is 1 higher. This prunes duplicate vectors.
        self.needed[query_idx[kth_idx]] = scores[kth_idx] + float(
            scores.dtype.kind == "i"
        )

    def result(self) -> pa.RecordBatch:
        query_idx, ids, scores = self.best
        return pa.record_batch(
            {"query_id": self.queries.ids[query_idx], "vec_id": ids, "score": scores}
        )


def _runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        is_query = batch["is_query"].to_numpy(zero_copy_only=False)
        for start, stop in pairwise(
            [*np.flatnonzero(is_run_start(tiles, is_query)), len(batch)]
        ):
            yield tiles[start], is_query[start], batch[start:stop]


def _search_top_k(
    queries: pa.RecordBatch, corpus: list[pa.RecordBatch], k: int, skip_own: bool
) -> list[pa.RecordBatch]:
    ids = queries["id"].to_numpy()
    query_matrix = _to_padded_matrix(queries["vector"])
    dimensions_by_norm = np.argsort(
        -np.square(query_matrix, dtype=np.float64).sum(axis=0)
    )
    dimension_blocks = np.array_split(dimensions_by_norm, _DIMENSION_BLOCKS)
    split_points = range(_QUERIES_PER_GROUP, len(ids), _QUERIES_PER_GROUP)
    accumulators = [
        TopKAccumulator(ColumnarVectors(*group, dimension_blocks), k, skip_own)
        for group in zip(
            np.split(ids, split_points), np.split(query_matrix, split_points)
        )
    ]
    # Start with small chunks, since nothing can be pruned until a query has k scores.
    chunk_size = min(2 * k, _CANDIDATES_PER_CHUNK)
    for batch in corpus:
        while len(batch):
            chunk = batch[:chunk_size]
            batch = batch[chunk_size:]
            candidates = ColumnarVectors(
                chunk["id"].to_numpy(),
                _to_padded_matrix(chunk["vector"], query_matrix.shape[1]),
                dimension_blocks,
            )
            for accumulator in accumulators:
                accumulator.consider(candidates)
            chunk_size = min(2 * chunk_size, _CANDIDATES_PER_CHUNK)
    return [accumulator.result() for accumulator in accumulators]


def _search_tiles(
    batches: Iterator[pa.RecordBatch], k: int, skip_own: bool, block: int
) -> Iterator[pa.RecordBatch]:
    for _, runs in groupby(_runs(batches), itemgetter(0)):
        corpus = []
        for _, is_query, rows in runs:
            if not is_query:
                corpus.append(rows)
                continue
            for start in range(0, len(rows), block):
                yield from _search_top_k(rows.slice(start, block), corpus, k, skip_own)


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    skip_own: bool = True,
    queries_per_task: int = QUERIES_PER_TASK,
) -> DataFrame:
    """Return up to `k` matches per query by highest inner product, as `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need an integer `vec_id` and an `embedding`; other columns are ignored. If both embeddings are integer
    arrays, scores are exact longs and an overflow raises an error naming both ids. Otherwise scores are doubles.
    Ties are broken by the smaller id. With `skip_own`, corpus rows with the query's id are excluded. Rows with a null
    id, a null vector, or a null or non-finite component are dropped. Shorter vectors are treated as zero-padded.
    Duplicate corpus rows count as separate candidates. Queries are deduplicated by id, keeping the minimum vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = corpus.sparkSession
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, corpus)
    ]
    numeric_type = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        df = df.filter(col("vec_id").isNotNull() & is_finite_vector(col("embedding")))
        return df.selectExpr(
            "CAST(vec_id AS long) AS id",
            f"CAST(embedding AS array<{numeric_type}>) AS vector",
        )

    n_components = corpus.agg(F.sum(array_size("embedding") + 1)).first()[0] or 0
    n_tiles = max(
        math.ceil(n_components / COMPONENTS_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    distinct_queries = (
        select_valid_vectors(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    )
    replicated_queries = distinct_queries.withColumn(
        "tile", explode(sequence(lit(0), lit(n_tiles - 1)))
    )
    # Salt the hash with the input partition id so that even exact duplicates can spread across tiles.
    tiled_corpus = select_valid_vectors(corpus).withColumn(
        "tile", pmod(F.hash("id", "vector", spark_partition_id()), lit(n_tiles))
    )
    search_partition = partial(
        _search_tiles, k=k, skip_own=skip_own, block=queries_per_task
    )

    ship_library(spark)
    tile_top_k = (
        replicated_queries.withColumn("is_query", lit(True))
        .unionByName(tiled_corpus.withColumn("is_query", lit(False)))
        .repartitionById(n_tiles, "tile")
        .sortWithinPartitions("tile", "is_query", "id")
        .mapInArrow(
            search_partition, f"query_id long, vec_id long, score {numeric_type}"
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return tile_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
