"""Jaccard similarity self-join over word n-grams, with Bayesian pruning of candidate pairs.

1. Sketch every text in a single scan. All texts with an identical shingle set collapse into one node.
2. Treat nodes that share a MinHash band as candidates, and group neighbouring candidates together.
3. Compare each pair's MinHash values incrementally, pruning the pair as soon as it is too unlikely to reach the
   threshold. Compute the exact similarity only for the remaining pairs.
4. Emit each node's link count and a spanning forest from each task, then derive the clusters from the forests.

Step 3 first runs between each node and its group's centre, which resolves most pairs exactly in linear time:

- Jaccard distance is a metric, so all nodes within half the maximum distance of the centre are linked to each
  other. These nodes form the group's core and are never compared pairwise.
- Shingles that a node has but its centre lacks are counted across all candidates. Those unique to the node give an
  upper bound on its overlap with any other node, so pages that share only a template are filtered out before pairing.

The remaining pairs are processed in tiles: first by LSH bucket using only signatures, then, if not pruned, by blocks
of neighbours using the full texts. No caps are applied and pairs are never materialized as rows. Non-core members of
a group that are likely to be linked still need one comparison per pair, because link counts are exact.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from lapsecast.llm.arrays import (
    GOLDEN_RATIO_64,
    lists_from_segment_ids,
    counts_to_offsets,
    is_run_start,
    offsets_to_segment_ids,
)
from lapsecast.llm.components import connected_components, find_component_roots
from lapsecast.llm.minhash import SimilarityConfig, exact_jaccard
from lapsecast.llm.tasks import (
    SLICE_SIZE,
    row_key,
    iter_slices,
    sanitized_text,
    with_kernel_columns,
)
from lapsecast.llm.tiles import Tiles, map_tiles
from lapsecast.operators.reshape import temp_column_name, union_all
from lapsecast.operators.small import broadcast_if_small, is_broadcastable
from lapsecast.session import materialize

# The session's shuffle partition count is sized for full texts. Narrow per-document tables need fewer tasks and files.
_DOCUMENTS_PER_TASK = 20_000

# Node columns that a tile needs to prune candidate pairs.
_PRUNING_FIELDS = ("core", "size", "shareable", "signature")


@dataclass(frozen=True)
class BlockSizeConfig:
    """Target number of nodes and shingles per block. These sizes bound memory usage and do not affect results."""

    nodes: int = 768
    shingles: int = 500_000


def _deduplicate_band_pairs(
    bands: np.ndarray, bucket_band: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Keep pairs that share no band earlier than their bucket's, so that each pair is tested in only one bucket."""
    pending = np.stack([left, right])
    first_matches = []
    for band_index, values in enumerate(bands):
        is_shared = values[pending[0]] == values[pending[1]]
        if is_shared.any():
            matched = pending.compress(is_shared, axis=1)
            pending = pending.compress(~is_shared, axis=1)
            first_matches.append(
                matched.compress(bucket_band[matched[0]] == band_index, axis=1)
            )
    return np.concatenate([*first_matches, pending], axis=1)


def _signature_matrix(tiles: Tiles) -> np.ndarray:
    return tiles.rows["signature"].flatten().to_numpy().reshape(len(tiles.rows), -1)


def _iter_candidate_pairs(
    tiles: Tiles, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs that are not in the same core and have enough `shareable` shingles to reach the threshold."""
    core, size, shareable = map(tiles.column, ("core", "size", "shareable"))
    for left, right in tiles.pairs():
        max_overlap = np.minimum(shareable[left], shareable[right])
        is_candidate = (core[left] != core[right]) & (
            max_overlap / (size[left] + size[right] - max_overlap)
            >= similarity.threshold
        )
        yield left[is_candidate], right[is_candidate]


def _prune_buckets(
    tiles: Tiles, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Prune pairs by signature, and yield each `node` of a remaining pair with its partner's block as `other`."""
    signatures = _signature_matrix(tiles)
    bucket_band = tiles.column("band")
    bands = np.ascontiguousarray(signatures.T)
    blocks, block_indices = np.unique(tiles.column("block"), return_inverse=True)
    for pairs in _iter_candidate_pairs(tiles, similarity):
        left, right = similarity.plausible(
            signatures, *_deduplicate_band_pairs(bands, bucket_band, *pairs)
        )
        row_block_keys = np.sort(
            np.concatenate(
                [
                    left * len(blocks) + block_indices[right],
                    right * len(blocks) + block_indices[left],
                ]
            )
        )
        rows, partner_blocks = np.divmod(
            row_block_keys[is_run_start(row_block_keys)], len(blocks)
        )
        yield pa.record_batch(
            {"node": tiles.column("node")[rows], "other": blocks[partner_blocks]}
        )


class _Comparison:
    """A batch of tiles with the flattened `shingles` of their texts, delimited per text by `offsets`."""

    def __init__(self, tiles: Tiles, similarity: SimilarityConfig):
        self.tiles, self._similarity = tiles, similarity
        shingle_sets = [
            similarity.shingle_sets(texts) for texts in iter_slices(tiles.rows["text"])
        ]
        self.offsets = counts_to_offsets(
            np.concatenate([np.diff(offsets) for offsets, _ in shingle_sets])
        )
        self.shingles = np.concatenate([shingles for _, shingles in shingle_sets])

    @classmethod
    def over(
        cls, tiles: Tiles, similarity: SimilarityConfig
    ) -> Iterator["_Comparison"]:
        return (
            cls(batch, similarity)
            for batch in tiles.split(pc.binary_length(tiles.rows["text"]), SLICE_SIZE)
        )

    def verified(
        self, pairs: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pairs that pass Bayesian pruning and their exact similarities. `pairs` must be ordered by tile."""
        signatures = _signature_matrix(self.tiles)
        tile_offsets = self.tiles.offsets
        left, right = np.concatenate(
            [self._similarity.plausible(signatures, *batch) for batch in pairs], axis=1
        )
        jaccard = np.empty(len(left))
        for (start, stop), (pair_start, pair_stop) in zip(
            pairwise(tile_offsets), pairwise(np.searchsorted(left, tile_offsets))
        ):
            if pair_start < pair_stop:
                offsets = self.offsets[start : stop + 1]
                local_pairs = (
                    left[pair_start:pair_stop] - start,
                    right[pair_start:pair_stop] - start,
                )
                jaccard[pair_start:pair_stop] = exact_jaccard(
                    offsets - offsets[0],
                    self.shingles[offsets[0] : offsets[-1]],
                    *local_pairs,
                )
        return left, right, jaccard

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return candidate pairs that meet the threshold. Pruning again is cheaper than shuffling the pairs here."""
        left, right, jaccard = self.verified(
            _iter_candidate_pairs(self.tiles, self._similarity)
        )
        is_linked = jaccard >= self._similarity.threshold
        return left[is_linked], right[is_linked], jaccard[is_linked]


def _assign_to_cores(
    tiles: Tiles, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Compare each `node` with its centre (the tile's first row). `in_core` flags nodes within half the maximum
    distance, and `rest` holds the node's shingles that the centre lacks, or all shingles for the centre itself.
    """
    for comparison in _Comparison.over(tiles, similarity):
        batch = comparison.tiles
        _, member_rows, jaccard = comparison.verified(batch.pairs())
        nodes = batch.column("node")
        tile_ids = offsets_to_segment_ids(batch.offsets)
        row_ids = offsets_to_segment_ids(comparison.offsets)
        in_core = np.isin(
            np.arange(len(nodes)), member_rows[jaccard > (1 + similarity.threshold) / 2]
        )
        is_centre_shingle = (nodes == nodes[batch.offsets[tile_ids]])[row_ids]
        salted_shingles = (
            comparison.shingles + tile_ids[row_ids].view(np.uint64) * GOLDEN_RATIO_64
        )
        is_residual = is_centre_shingle | ~np.isin(
            salted_shingles, salted_shingles[is_centre_shingle]
        )
        residuals = lists_from_segment_ids(
            row_ids[is_residual],
            len(nodes),
            comparison.shingles[is_residual].view(np.int64),
        )
        yield pa.record_batch(
            {"node": nodes, "in_core": in_core, "rest": residuals}
        ).filter(batch.column("part") == 1)


def _count_links(
    tiles: Tiles, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield, per tile and `node`, the number of linked documents (`links`) and the local component root (`other`)."""
    for comparison in _Comparison.over(tiles, similarity):
        nodes = comparison.tiles.rows["node"]
        copies = comparison.tiles.column("copies")
        left, right, _ = comparison.links()
        link_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
            right, copies[left], len(nodes)
        )
        roots = nodes.take(find_component_roots(len(nodes), left, right))
        yield pa.record_batch(
            {"node": nodes, "other": roots, "links": link_counts.astype(np.int64)}
        ).filter(link_counts > 0)


def _list_links(tiles: Tiles, similarity: SimilarityConfig) -> Iterator[pa.RecordBatch]:
    for comparison in _Comparison.over(tiles, similarity):
        doc_ids, (left, right, jaccard) = (
            comparison.tiles.rows["node"].field("doc_id"),
            comparison.links(),
        )
        yield pa.record_batch(
            {
                "left_id": doc_ids.take(left),
                "right_id": doc_ids.take(right),
                "jaccard": jaccard,
            }
        )


class JaccardJoin:
    """Similarity self-join of `docs`, which must have `doc_id` and `text`. The constructor finds candidates eagerly.

    Two rows are linked if their full texts are similar, and a cluster (class) is a connected component of linked
    rows. Texts with no words, including nulls, are duplicates of each other and match nothing else. Every row counts
    as a document, even if its id is null or duplicated. Other columns are ignored. `docs` is scanned multiple times.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        part_size: BlockSizeConfig = BlockSizeConfig(),
    ):
        self._docs = docs
        self._similarity = similarity
        self._part_size = part_size
        keyed_docs = docs.select(row_key().alias("key"), "text")
        sketches = with_kernel_columns(
            keyed_docs,
            similarity.sketch,
            "digest binary, size long, signature array<long>",
        )
        self._sketches = materialize(sketches.drop("text"))
        self._key_type = self._sketches.schema["key"].dataType.simpleString()
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        self._tasks = max(
            parallelism, math.ceil(self._sketches.count() / _DOCUMENTS_PER_TASK)
        )
        sketch_aggs = [any_value(name).alias(name) for name in ("size", "signature")]
        nodes = self._sketches.groupBy("digest").agg(
            F.min("key").alias("key"), F.count("*").alias("copies"), *sketch_aggs
        )
        self._nodes = self._stored(
            nodes.withColumn("node", monotonically_increasing_id())
        )
        self._candidates = self._stored(
            self._screened(self._stored(self._in_buckets()))
        )

    def _stored(self, df: DataFrame) -> DataFrame:
        return materialize(df.coalesce(self._tasks))

    def _in_buckets(self) -> DataFrame:
        """Return nodes that share an LSH bucket, with those `buckets` and the minimum node across them as `leader`."""
        postings = self._nodes.select(
            "node", posexplode("signature").alias("band", "value")
        )
        bucket_stats = postings.groupBy("band", "value").agg(
            F.count("*").alias("nodes"), F.min("node").alias("least")
        )
        collisions = postings.join(
            broadcast_if_small(self._stored(bucket_stats.filter("nodes > 1"))),
            ["band", "value"],
        )
        node_buckets = collisions.groupBy("node").agg(
            collect_list(struct("band", "value", "nodes")).alias("buckets"),
            F.min("least").alias("leader"),
            F.sum("nodes").alias("centrality"),
        )
        return node_buckets.join(self._nodes.drop("digest"), "node")

    def _blocks_needed(self) -> Column:
        return ceil(
            greatest(
                F.count("*") / self._part_size.nodes,
                F.sum("size") / self._part_size.shingles,
            )
        )

    def _screened(self, candidates: DataFrame) -> DataFrame:
        """Keep candidates that could have a link, adding `in_core` and `shareable` (an upper bound on overlap)."""
        group_stats = candidates.groupBy("leader").agg(
            self._blocks_needed().alias("heats"),
            max_by("node", "centrality").alias("centre"),
        )
        with_centres = candidates.join(
            broadcast_if_small(self._stored(group_stats)), "leader"
        )
        # Hash each node into one of its group's partitions (`heats`), and replicate the centre to all of them.
        assignment_expr = """concat(array(named_struct('heat', pmod(xxhash64(node), heats), 'part', 1, 'other', 0)),
                          transform(IF(node = centre, sequence(0, heats - 1), array()),
                                    heat -> named_struct('heat', heat, 'part', 0, 'other', 1)))"""
        members = self._with_texts(
            with_centres.select("key", "node", "signature", "leader", "heats", "centre")
        )
        tile_rows = members.select(
            "node", "signature", "text", "leader", inline(expr(assignment_expr))
        )
        schema = "node long, in_core boolean, rest array<long>"
        core_assignments = materialize(
            self._map_tiles(tile_rows, ["leader", "heat"], _assign_to_cores, schema)
        )

        by_shingle = core_assignments.select(
            "node", explode("rest").alias("shingle")
        ).groupBy("shingle")
        unique_shingles = by_shingle.agg(
            F.count("*").alias("private"), F.min("node").alias("node")
        ).filter("private = 1")
        by_node = union_all([core_assignments.drop("rest"), unique_shingles]).groupBy(
            "node"
        )
        with_stats = with_centres.join(
            by_node.agg(
                F.max("in_core").alias("in_core"), F.count("private").alias("private")
            ),
            "node",
        )
        with_bounds = with_stats.withColumn(
            "shareable", expr("IF(node = centre, size, size - private)")
        )
        return with_bounds.filter(
            col("shareable") / col("size") >= self._similarity.threshold
        )

    def _in_blocks(self, candidates: DataFrame) -> DataFrame:
        """Assign each group's core and non-core nodes to a separate `block` each, or to several if they are large.

        Only members of the same core share a `core` value. They also get the core's aggregates in the `crowd` struct.
        """
        group_aggs = F.min("key").alias("least_key"), F.sum("copies").alias("copies")
        stats_struct = struct(self._blocks_needed().alias("blocks"), *group_aggs)
        group_stats = candidates.groupBy("leader", "in_core").agg(
            stats_struct.alias("crowd")
        )
        stats_lookup = broadcast_if_small(
            self._stored(group_stats.filter("crowd.blocks > 1 OR in_core"))
        )
        block_id = xxhash64("leader", "in_core", pmod(xxhash64("node"), "crowd.blocks"))
        core_id = expr("IF(in_core, centre, node)")
        return candidates.join(stats_lookup, ["leader", "in_core"], "left").withColumns(
            {"block": block_id, "core": core_id}
        )

    def _prune(self, candidates: DataFrame) -> DataFrame:
        """Return nodes with pairs left after pruning, with their block as `part` and partner blocks as `others`."""
        postings = candidates.select(
            "node", "block", "in_core", *_PRUNING_FIELDS, inline("buckets")
        )
        large_bucket_postings = postings.filter(col("nodes") > self._part_size.nodes)
        core_counts = large_bucket_postings.groupBy(
            "band", "value", expr("IF(in_core, core, NULL) AS core")
        ).count()
        large_buckets = core_counts.groupBy("band", "value").agg(
            F.sum("count").alias("left"),
            expr("max(struct(count, core)) FILTER (WHERE core IS NOT NULL) AS main"),
        )

        # A bucket's largest core (`main`) is assigned the last parts, which are paired only with the non-main parts.
        is_main = col("core") == col("main.core")
        main_count = coalesce("main.count", lit(0))
        non_main_count = coalesce("left", "nodes") - main_count
        non_main_parts, main_parts = (
            ceil(count / self._part_size.nodes)
            for count in (non_main_count, main_count)
        )
        node_hash = xxhash64("node")
        tile_rows = (
            postings.join(
                broadcast_if_small(self._stored(large_buckets)),
                ["band", "value"],
                "left",
            )
            .filter(non_main_parts > 0)
            .select(
                *("node", "block", *_PRUNING_FIELDS, "band", "value"),
                when(is_main, non_main_parts + pmod(node_hash, main_parts))
                .otherwise(pmod(node_hash, non_main_parts))
                .alias("part"),
                explode(
                    sequence(
                        lit(0),
                        non_main_parts + when(is_main, 0).otherwise(main_parts) - 1,
                    )
                ).alias("other"),
            )
        )
        node_block_pairs = self._map_tiles(
            tile_rows, ["band", "value"], _prune_buckets, "node long, other long"
        )
        partner_blocks = node_block_pairs.groupBy("node").agg(
            collect_set("other").alias("others")
        )
        return partner_blocks.join(
            candidates.selectExpr(
                "node", "key", "copies", *_PRUNING_FIELDS, "block AS part"
            ),
            "node",
        )

    def _with_texts(self, nodes: DataFrame) -> DataFrame:
        # Cast to the exact type of the materialized key so that deduplication and the join share one shuffle.
        texts = self._docs.select(
            row_key().cast(self._key_type).alias("key"), sanitized_text().alias("text")
        )
        if is_broadcastable(nodes):
            texts = texts.join(broadcast(nodes.select("key")), "key", "left_semi")
        return texts.dropDuplicates(["key"]).join(nodes, "key")

    def _map_tiles(
        self, tile_rows: DataFrame, group_cols: list[str], work: Callable, schema: str
    ) -> DataFrame:
        return map_tiles(
            tile_rows, group_cols, partial(work, similarity=self._similarity), schema
        )

    def _verify(self, candidates: DataFrame, work: Callable, schema: str) -> DataFrame:
        """Prune, then run `work` on the texts. Keys replace node ids so a cluster's minimum node is its minimum id."""
        remaining_nodes = self._with_texts(self._stored(self._prune(candidates)))
        tile_rows = remaining_nodes.selectExpr(
            "key AS node",
            "copies",
            "text",
            *_PRUNING_FIELDS,
            "part",
            "explode(others) AS other",
        )
        return self._map_tiles(tile_rows, [], work, schema)

    @cached_property
    def _classified(self) -> DataFrame:
        """Each row's `key`, the minimum keys among its exact duplicates and in its cluster, and `n_links`."""
        candidates = self._in_blocks(self._candidates)
        verified_edges = self._verify(
            candidates,
            _count_links,
            f"node {self._key_type}, other {self._key_type}, links long",
        )
        core_edges = candidates.filter("in_core").selectExpr(
            "key", "crowd.least_key", "crowd.copies - copies"
        )
        edges = materialize(verified_edges.union(core_edges))
        links_and_roots = union_all(
            [edges.drop("other"), connected_components(edges)]
        ).withColumnRenamed("node", "key")
        link_stats = links_and_roots.groupBy("key").agg(
            F.sum("links").alias("links"), F.min("root").alias("root")
        )
        node_clusters = self._nodes.join(link_stats, "key", "left").selectExpr(
            "digest",
            "key AS copy_key",
            "coalesce(root, key) AS class_key",
            "nvl(links, 0) + copies - 1 AS n_links",
        )
        linked_nodes = self._stored(node_clusters.filter("n_links > 0"))
        doc_clusters = self._sketches.join(
            broadcast_if_small(linked_nodes), "digest", "left"
        )
        min_key_cols = [
            coalesce(name, "key").alias(name) for name in ("copy_key", "class_key")
        ]
        return doc_clusters.select(
            "key", *min_key_cols, coalesce("n_links", lit(0)).alias("n_links")
        )

    def classes(self) -> DataFrame:
        """Return each row's `doc_id`, `class_id` (minimum id in its cluster), `n_links` (link count) and
        `representative_id` (minimum id with an identical shingle set)."""
        return self._classified.select(
            "key.doc_id",
            col("class_key.doc_id").alias("class_id"),
            "n_links",
            col("copy_key.doc_id").alias("representative_id"),
        )

    def pairs(self) -> DataFrame:
        """Return each link between representatives once, in arbitrary direction: `left_id`, `right_id`, `jaccard`.

        Unlike `classes`, the output is quadratic in the size of a group of near-duplicates.
        """
        id_type = self._docs.schema["doc_id"].dataType.simpleString()
        candidates_without_cores = self._in_blocks(
            self._candidates.withColumn("in_core", lit(False))
        )
        return self._verify(
            candidates_without_cores,
            _list_links,
            f"left_id {id_type}, right_id {id_type}, jaccard double",
        )

    def deduplicated(self) -> DataFrame:
        """Return the row with the minimum id in each cluster, unchanged. Null ids are kept only as a last resort."""
        key_col = temp_column_name("key")
        linked_rows = self._classified.filter("n_links > 0")
        key_counts = linked_rows.groupBy(
            col("key").alias(key_col), (col("key") == col("class_key")).alias("stays")
        ).count()
        duplicate_keys = self._stored(key_counts.filter("NOT stays OR count > 1"))
        keyed_docs = self._docs.withColumn(key_col, row_key())
        deduplicated_docs = keyed_docs.join(
            broadcast_if_small(duplicate_keys.select(key_col)), key_col, "left_anti"
        )
        keys_to_restore = duplicate_keys.filter("stays").select(key_col)
        if not keys_to_restore.isEmpty():
            deduplicated_docs = deduplicated_docs.union(
                keyed_docs.join(
                    broadcast_if_small(keys_to_restore), key_col, "left_semi"
                ).dropDuplicates([key_col])
            )
        return deduplicated_docs.drop(key_col)
