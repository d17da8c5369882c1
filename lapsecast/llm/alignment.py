"""Count token alignments between two tokenizers over a corpus, using an inverted index.

A single scan aligns the texts and partitions the documents into blocks. Each block stores compressed document bitmaps
for every linked pair of token ids. Corpus-wide counts are sums of the per-block popcounts, so a pair that occurs in
every document costs only one row per block. The counts are then joined back to each block's postings to score its
documents. Each text is encoded only once, and tokens and links are never exploded into rows.
"""

from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsecast.llm.arrays import is_run_start
from lapsecast.llm.bitmaps import BLOCK_DOCUMENTS, Bitmaps
from lapsecast.llm.tasks import map_batches, iter_row_slices, sanitized_text
from lapsecast.llm.token_groups import ID_BITS, Alignment, TokenizerPair
from lapsecast.operators.skew import lookup_join
from lapsecast.session import materialize

COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")

# Larger batches have a higher proportion of repeated words.
_BATCH_BYTES = 4 * 2**20

# A block is flushed once its bitmaps exceed this many non-zero bytes.
BLOCK_CELLS = 2_000_000


def _build_bitmaps(alignment: Alignment, first_slot: int) -> Bitmaps:
    """Build the inverted index of the links in consecutive documents, starting at `first_slot`."""
    postings = alignment.links.values.to_numpy().astype(np.int64) * BLOCK_DOCUMENTS
    postings += pc.list_parent_indices(alignment.links).to_numpy()
    postings.sort()
    run_starts = np.flatnonzero(is_run_start(postings))
    link_ids, slots = np.divmod(postings[run_starts], BLOCK_DOCUMENTS)
    counts = np.diff(run_starts, append=len(postings)) * alignment.weights[link_ids]

    # A pair that occurs with different weights still has multiple postings per document, so sum them.
    postings = alignment.pairs[link_ids] * BLOCK_DOCUMENTS + slots + first_slot
    order = np.argsort(postings, kind="stable")
    run_starts = np.flatnonzero(is_run_start(postings[order]))
    return Bitmaps.of(
        *np.divmod(postings[order[run_starts]], BLOCK_DOCUMENTS),
        np.add.reduceat(counts[order], run_starts),
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], tokenizers: TokenizerPair, block_cells: int
) -> Iterator[tuple[int, dict]]:
    """Yield (block id, columns) for each batch of a block's documents, and then for the block's postings."""

    def to_posting_columns(bitmaps: Bitmaps) -> dict:
        a_id, b_id = np.divmod(bitmaps.keys, 1 << ID_BITS)
        counts = {
            "n_documents": bitmaps.n_documents(),
            "n_links": bitmaps.n_occurrences(),
        }
        return {"a_id": a_id, "b_id": b_id, **counts, "planes": bitmaps.stored()}

    block_id, next_slot, buffered = 0, 0, []
    for batch in iter_row_slices(batches, "text", _BATCH_BYTES):
        for start in range(0, len(batch), BLOCK_DOCUMENTS):
            rows = batch.slice(start, BLOCK_DOCUMENTS)
            if (
                next_slot + len(rows) > BLOCK_DOCUMENTS
                or sum(len(part.cells) for part in buffered) > block_cells
            ):
                yield block_id, to_posting_columns(Bitmaps.union(buffered))
                block_id, next_slot, buffered = block_id + 1, 0, []
            alignment = tokenizers.align(rows["text"])
            slots = np.arange(next_slot, next_slot + len(rows))
            yield block_id, {
                "slot": slots,
                "doc_id": rows["doc_id"],
                **alignment.counts,
                "groups": alignment.groups,
            }
            buffered.append(_build_bitmaps(alignment, next_slot))
            next_slot += len(rows)
    if buffered:
        yield block_id, to_posting_columns(Bitmaps.union(buffered))


def _build_index_batches(
    batches: Iterator[pa.RecordBatch],
    tokenizers: TokenizerPair,
    block_cells: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Yield document rows and posting rows in one schema, with nulls in the columns that do not apply."""
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, columns in _iter_blocks(batches, tokenizers, block_cells):
        num_rows = len(columns["n_links"])
        null_columns = {field.name: pa.nulls(num_rows, field.type) for field in schema}
        yield pa.record_batch(
            null_columns
            | columns
            | {"block": np.full(num_rows, first_block_id + block_id)},
            schema,
        )


def _score_block(
    key: tuple[pa.Scalar], postings: pa.Table, weights: pa.Table
) -> pa.Table:
    """Sum each weight column over the links of each slot in a block, omitting slots whose sums are all zero."""
    weight_columns = [
        name for name in weights.column_names if name not in ("block", "a_id", "b_id")
    ]
    sums = np.zeros((len(weight_columns), BLOCK_DOCUMENTS), np.int64)
    weighted_postings = postings.join(
        weights, ["block", "a_id", "b_id"], join_type="inner", use_threads=False
    )
    for rows in iter_row_slices(weighted_postings.to_batches(), "planes", 2**21):
        bitmaps = Bitmaps.load(rows["planes"])
        sums += [bitmaps.scores(rows[name].to_numpy()) for name in weight_columns]
    slots = np.flatnonzero(sums.any(axis=0))
    return pa.table(
        {
            "block": np.full(len(slots), key[0].as_py()),
            "slot": slots,
            **dict(zip(weight_columns, sums[:, slots])),
        }
    )


class AlignmentIndex:
    """Inverted index of the links between two tokenizers' tokens. The constructor scans `docs` eagerly.

    `docs` needs `doc_id` and `text`; other columns are ignored. Every row counts as a document, including duplicates
    and rows with a null id. Each text is encoded with a leading space, treating special tokens as plain text. It is
    split into groups at the token boundaries both tokenizers share, and every A token is linked to every B token in
    its group. A text has no tokens if it is null or empty, or does not round-trip through both tokenizers.

    Each document's groups are serialized as `a1,a2|b1;a3|b2,b3`, which is several times larger than its text.
    `groups` is an optional expression on the `groups` column, such as a digest, to store instead of the full string.
    """

    def __init__(
        self,
        docs: DataFrame,
        tokenizers: TokenizerPair,
        groups: Column | None = None,
        block_cells: int = BLOCK_CELLS,
    ):
        id_type = docs.schema["doc_id"].dataType.simpleString()
        count_fields = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
        document_fields = f"slot long, doc_id {id_type}, {count_fields}, groups string"
        schema = f"block long, {document_fields}, a_id int, b_id int, n_documents long, planes binary"
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        build_index = partial(
            _build_index_batches,
            tokenizers=tokenizers,
            block_cells=block_cells,
            schema=arrow_schema,
        )
        index_rows = map_batches(
            docs.select("doc_id", sanitized_text().alias("text")), build_index, schema
        )
        index_df = materialize(
            index_rows if groups is None else index_rows.withColumn("groups", groups)
        )
        self._documents = index_df.where("slot IS NOT NULL").select(
            "block", "slot", "doc_id", *COUNT_COLUMNS, "groups"
        )
        self._postings = index_df.where("a_id IS NOT NULL")

    @cached_property
    def pairs(self) -> DataFrame:
        """One row per linked (`a_id`, `b_id`), with its document frequency `n_documents` and total count `n_links`.
        `is_best` marks each A id's pairs with the most documents, including ties. The vocabularies bound the size.
        """
        sums = [F.sum(name).alias(name) for name in ("n_documents", "n_links")]
        is_best = col("n_documents") == F.max("n_documents").over(
            Window.partitionBy("a_id")
        )
        return materialize(
            self._postings.groupBy("a_id", "b_id")
            .agg(*sums)
            .withColumn("is_best", is_best)
        )

    def weighted(self, weights: DataFrame) -> DataFrame:
        """Return each document's `doc_id`, `COUNT_COLUMNS` and `groups`, plus each weight summed over its links.

        `weights` has a unique key (`a_id`, `b_id`) and any integer weight columns. Unlisted pairs have weight 0.
        """
        weight_columns = weights.drop("a_id", "b_id").columns
        pair_keys = ["a_id", "b_id"]
        weights = weights.select(
            *pair_keys,
            *[
                coalesce(col(name).cast("long"), lit(0)).alias(name)
                for name in weight_columns
            ],
        )
        block_weights = lookup_join(
            self._postings.select("block", *pair_keys), weights, pair_keys, "inner"
        )
        # Only the keys go through the join above, so the bitmaps are shuffled just once, by block.
        planes = self._postings.select("block", *pair_keys, "planes").toDF(
            "block", *pair_keys, "planes"
        )
        schema = ", ".join(
            f"{name} long" for name in ("block", "slot", *weight_columns)
        )
        sums = (
            planes.groupBy("block")
            .cogroup(block_weights.groupBy("block"))
            .applyInArrow(_score_block, schema)
        )
        return (
            self._documents.join(sums, ["block", "slot"], "left")
            .fillna(0, weight_columns)
            .drop("block", "slot")
        )

    def scores(self) -> DataFrame:
        """Return `weighted` with `n_best` (count of `is_best` links) and `count_sum` (`n_documents` over all links)."""
        return self.weighted(
            self.pairs.selectExpr(
                "a_id", "b_id", "is_best AS n_best", "n_documents AS count_sum"
            )
        )

    def documents_with(self, a_id: int, b_id: int) -> DataFrame:
        """Return the `doc_id` of each document that links the two ids, with the occurrence count as `times`."""
        pair_df = self.pairs.where((col("a_id") == a_id) & (col("b_id") == b_id))
        return (
            self.weighted(pair_df.selectExpr("a_id", "b_id", "1 AS times"))
            .where("times > 0")
            .select("doc_id", "times")
        )
