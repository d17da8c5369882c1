"""Exact substring deduplication: find long repeated strings in a corpus and keep only their first occurrence.

The corpus's suffix array is partitioned by anchor, since suffixes that start with the same window share an anchor.

1. The first scan shuffles only anchor hashes, to find the pieces that share an anchor. Other text is never shuffled.
2. The second scan extracts those pieces. Identical pieces, however many, are deduplicated into one with a count.
3. Skewed anchors, which still have too many pieces, are split by lengthening them, down to single windows if needed.
4. Each task builds enhanced suffix arrays for complete anchor groups and scans them for maximal repeats.
5. The repeats are joined back to every location of their pieces.

Hashes only determine where a suffix is sorted. String equality is always checked on the bytes.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lapsecast.llm.anchors import MAX_WINDOWS, split_into_pieces
from lapsecast.llm.arrays import (
    strings_to_buffers,
    make_list_array,
    lists_from_segment_ids,
    counts_to_offsets,
    is_run_start,
    offsets_to_segment_ids,
    concat_ranges,
    buffers_to_strings,
    make_struct_array,
)
from lapsecast.llm.suffix_array import EnhancedSuffixArray
from lapsecast.llm.tasks import (
    map_batches,
    releasing_shuffles,
    row_key,
    iter_row_slices,
    sanitized_text,
    with_kernel_columns,
    replace_text,
)
from lapsecast.operators.reshape import temp_column_name
from lapsecast.operators.skew import lookup_join
from lapsecast.operators.small import broadcast_if_small, is_broadcastable
from lapsecast.session import materialize

# Maximum windows per piece in the first and the final round of splitting skewed anchors.
_FINER_CUTS = (8, 1)

# Expected number of sampled pieces for an anchor that is at the per-task limit of distinct pieces.
_COUNTED_PIECES = 64

_PIECES_PER_BATCH = 8192
_SPANS = "array<struct<start long, end long>>"


@dataclass(frozen=True)
class TaskSizeConfig:
    """Approximate per-task limits on the anchors and suffixes held at once, and on distinct pieces per anchor.

    These limits bound memory usage and never affect what is removed.
    """

    anchors: int = 500_000
    suffixes: int = 16_384
    pieces: int = 2_048


def _emit_anchor_postings(
    batches: Iterator[pa.RecordBatch], length: int, buckets: int, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield postings of anchors and their pieces, packed into one row per bucket.

    If an anchor repeats within the local buffer, its pieces are marked `settled` (known to be shared) and salted
    across all buckets. Only one of them stays unsalted, so a hot anchor does not skew its bucket.
    """

    def pack_postings(postings: list[np.ndarray]) -> pa.RecordBatch:
        anchor, text_hash, number = np.concatenate(postings, axis=1)
        order = np.argsort(anchor)
        is_duplicate, settled = np.empty((2, len(order)), bool)
        is_duplicate[order] = same_as_previous = ~is_run_start(anchor[order])
        settled[order] = same_as_previous | np.roll(same_as_previous, -1)
        bucket = (anchor + is_duplicate * text_hash) % buckets
        order = np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")
        bucket_starts = np.flatnonzero(is_run_start(bucket[order]))
        columns = {
            "anchor": anchor,
            "text_hash": text_hash,
            "number": number.astype(np.int32),
            "settled": settled,
        }
        list_columns = {
            name: make_list_array(np.append(bucket_starts, len(order)), values[order])
            for name, values in columns.items()
        }
        return pa.record_batch(
            {"bucket": bucket[order[bucket_starts]].astype(np.int32), **list_columns}
        )

    buffer, text_counts = [], Counter()
    for rows in iter_row_slices(batches, "text"):
        # Two copies of a text mark all its anchors as shared, and marks are keyed by text hash, so skip further copies.
        keep_mask = []
        for text_hash in rows["text_hash"].to_pylist():
            text_counts[text_hash] += 1
            keep_mask.append(text_counts[text_hash] <= 2)
        rows = rows.filter(keep_mask)
        pieces = split_into_pieces(rows["text"], length)
        buffer.append(
            np.stack(
                [
                    pieces.anchor,
                    rows["text_hash"].to_numpy()[pieces.text],
                    pieces.number,
                ]
            )
        )
        if sum(chunk.shape[1] for chunk in buffer) + len(text_counts) >= size:
            yield pack_postings(buffer)
            buffer, text_counts = [], Counter()
    if buffer:
        yield pack_postings(buffer)


def _find_shared_pieces(bucket: pa.Table) -> pa.Table:
    anchor, text_hash, number, settled = (
        pc.list_flatten(bucket[name]).to_numpy()
        for name in ("anchor", "text_hash", "number", "settled")
    )
    order = np.argsort(anchor)
    same_as_previous = ~is_run_start(anchor[order])
    shared_indices = np.sort(
        order[same_as_previous | np.roll(same_as_previous, -1) | settled[order]]
    )
    return pa.table(
        {"text_hash": text_hash[shared_indices], "number": number[shared_indices]}
    )


def _find_set_bits(bitmasks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the 64-bit mask and the bit position for every set bit, in order."""
    return np.divmod(
        np.flatnonzero(
            np.unpackbits(bitmasks.to_numpy().view(np.uint8), bitorder="little")
        ),
        64,
    )


def _extract_marked_pieces(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for rows in iter_row_slices(batches, "text"):
        pieces, marks = split_into_pieces(rows["text"], length), rows["marks"].flatten()
        mark_ids, bit_positions = _find_set_bits(marks.field("bits"))
        base_keys = (
            pc.list_parent_indices(rows["marks"]).to_numpy() << 32
            | marks.field("word").to_numpy() << 6
        )
        marked_indices = np.flatnonzero(
            np.isin(
                pieces.text << 32 | pieces.number,
                base_keys[mark_ids] + bit_positions,
                assume_unique=True,
            )
        )
        offsets, data = strings_to_buffers(rows["text"])
        for chunk in np.array_split(
            marked_indices, len(marked_indices) // _PIECES_PER_BATCH + 1
        ):
            text_ids, _, start, n_windows, anchor_offset, anchor = (
                column[chunk] for column in pieces
            )
            sizes = n_windows + length - 1
            content = buffers_to_strings(
                counts_to_offsets(sizes),
                data[concat_ranges(offsets[text_ids] + start, sizes)],
            ).view(pa.binary())
            location = make_struct_array(key=rows["key"].take(text_ids), start=start)
            yield pa.record_batch(
                {
                    "anchor": anchor,
                    "content": content,
                    "lead": anchor_offset.astype(np.int32),
                    "place": location,
                }
            )


def _occurrences(pieces: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Find the maximal repeats among distinct pieces, returning a row for each piece that a repeat occurs in."""
    index = EnhancedSuffixArray(pieces["content"], pieces["copies"].to_numpy(), length)
    repeats = index.maximal_repeats()
    sizes = repeats.high - repeats.low
    ranks = concat_ranges(repeats.low, sizes)
    bounds = counts_to_offsets(sizes)
    repeat_ids = offsets_to_segment_ids(bounds)
    piece_indices = index.piece[ranks]
    offset = index.offset[ranks]
    # An anchor's pieces are sorted by first location, and no window location belongs to more than one of them.
    earliest_piece, earliest_offset = np.divmod(
        np.minimum.reduceat(piece_indices * MAX_WINDOWS + offset, bounds[:-1]),
        MAX_WINDOWS,
    )
    first_location = pieces["first"].take(earliest_piece[repeat_ids])
    return pa.record_batch(
        {
            "piece": pieces["piece"].take(piece_indices),
            "offset": offset,
            "length": repeats.length[repeat_ids],
            "n_occurrences": np.add.reduceat(index.copies[ranks], bounds[:-1])[
                repeat_ids
            ],
            "origin": make_struct_array(
                key=first_location.field("key"),
                start=first_location.field("start").to_numpy()
                + earliest_offset[repeat_ids],
            ),
            "holds_origin": piece_indices == earliest_piece[repeat_ids],
        }
    )


def _scan_anchors(
    batches: Iterator[pa.RecordBatch], length: int, suffixes: int
) -> Iterator[pa.RecordBatch]:
    """Run `_occurrences` over pieces sorted by anchor, in chunks that never split an anchor group."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        anchor_starts = np.flatnonzero(is_run_start(rows["anchor"].to_numpy()))
        suffix_offsets = counts_to_offsets(
            pc.binary_length(rows["content"]).to_numpy() - length + 1
        )[anchor_starts]
        chunk_starts = anchor_starts[is_run_start(suffix_offsets // suffixes)]
        yield from (
            _occurrences(rows[start:stop], length)
            for start, stop in pairwise(chunk_starts)
        )
        pending = [rows[chunk_starts[-1] :]]
    yield from (_occurrences(rows, length) for rows in pending)


def _covered_spans(documents: pa.ListArray, length: int) -> pa.StructArray:
    """Merge each document's windows into maximal byte spans. Its pieces must be sorted by `start`."""
    pieces = documents.flatten()
    piece_indices, bit_positions = _find_set_bits(pieces.field("windows"))
    doc_indices = pc.list_parent_indices(documents).to_numpy()[piece_indices]
    starts = pieces.field("start").to_numpy()[piece_indices] + bit_positions
    is_span_start = is_run_start(doc_indices) | (np.diff(starts, prepend=0) > length)
    spans = make_struct_array(
        start=starts[is_span_start], end=starts[np.roll(is_span_start, -1)] + length
    )
    return make_struct_array(
        spans=lists_from_segment_ids(doc_indices[is_span_start], len(documents), spans)
    )


def _piece_id() -> Column:
    return xxhash64("anchor", "content")


def _join_sorted_lists(
    docs: DataFrame, materialized: DataFrame, key: str, output_col: str, how: str
) -> DataFrame:
    """Join narrow `materialized` rows as a sorted list per `key`. Broadcast them if small, to avoid shuffling text."""
    grouped = materialized.groupBy(key).agg(
        sort_array(collect_list(struct(*materialized.drop(key).columns))).alias(
            output_col
        )
    )
    return (
        docs.join(broadcast(grouped), key, how)
        if is_broadcastable(materialized)
        else lookup_join(docs, grouped, [key], how)
    )


def _remove_byte_spans(content: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(content).cast("long"))

    def extract_kept_parts(data: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    # Bind the content to a lambda argument so that it is evaluated once rather than once per span.
    parts = flatten(transform(array(content), extract_kept_parts))
    return when(F.size(spans) > 0, array_join(parts, "").cast("binary")).otherwise(
        content
    )


class RepeatIndex:
    """An index of the repeats of at least `length` bytes in `docs` (`doc_id`, `text`). The constructor scans eagerly.

    Texts are compared as UTF-8 bytes, null is treated as empty, and repeats never cross document boundaries.
    Occurrences are ordered by document id, then by start offset. Null ids sort last, and different texts with the same
    id are ordered by hash. Rows with the same id and text count as one document: neither is earlier, so both get
    the same result. Other columns are ignored. `docs` is read several times.
    """

    def __init__(
        self,
        docs: DataFrame,
        length: int = 100,
        task_size: TaskSizeConfig = TaskSizeConfig(),
    ):
        if length < 1:
            raise ValueError(f"A repeat needs at least one byte, not {length}")
        self._docs = docs
        self._length = length
        self._task_size = task_size
        self._texts = docs.select(
            row_key().alias("key"), sanitized_text().alias("text")
        ).select("*", "key.text_hash")
        self._place_type = f"struct<key {self._texts.schema['key'].dataType.simpleString()}, start long>"
        n_bytes = (
            docs.agg(F.sum(octet_length(col("text").cast("string")))).first()[0] or 0
        )
        # Winnowing selects about 2 / w of all positions, where w is the number of candidate positions per window.
        n_anchors = 2 * n_bytes / min(length / 2, MAX_WINDOWS)
        self._tasks = max(
            math.ceil(n_anchors / task_size.anchors),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        self._pieces = self._uncrowded(self._shared()).withColumn("piece", _piece_id())

    def _stored(self, df: DataFrame) -> DataFrame:
        """Materialize `df` with a file count based on corpus size, however many input or shuffle partitions there are.

        Shuffle files are released afterwards, so only one step's shuffle data is on disk at a time.
        """
        with releasing_shuffles(df.sparkSession):
            return materialize(df.coalesce(self._tasks))

    def _shared(self) -> DataFrame:
        """Return the pieces that share an `anchor`, with `content`, location (`place`) and anchor offset (`lead`)."""
        emit_postings = partial(
            _emit_anchor_postings,
            length=self._length,
            buckets=self._tasks,
            size=self._task_size.anchors,
        )
        schema = "bucket int, anchor array<long>, text_hash array<long>, number array<int>, settled array<boolean>"
        marks = (
            map_batches(self._texts.drop("key"), emit_postings, schema)
            .repartitionById(self._tasks, "bucket")
            .groupBy("bucket")
            .applyInArrow(_find_shared_pieces, "text_hash long, number int")
            .groupBy("text_hash", shiftright("number", 6).alias("word"))
            .agg(expr("bit_or(shiftleft(1L, number & 63)) AS bits"))
        )
        marked_texts = _join_sorted_lists(
            self._texts, self._stored(marks), "text_hash", "marks", "inner"
        )
        schema = f"anchor long, content binary, lead int, place {self._place_type}"
        return self._stored(
            map_batches(
                marked_texts,
                partial(_extract_marked_pieces, length=self._length),
                schema,
            )
        )

    def _uncrowded(self, pieces: DataFrame) -> DataFrame:
        """Split skewed anchors so that none far exceeds the per-task limit of distinct pieces, preserving all windows.

        This only affects load balancing, so skew is estimated from a hash-based sample of the distinct pieces.
        """
        sample_modulus = max(self._task_size.pieces // _COUNTED_PIECES, 1)
        for stride in _FINER_CUTS:
            sampled = (
                pieces.filter(_piece_id() % sample_modulus == 0)
                .select("anchor", _piece_id())
                .distinct()
            )
            skewed_anchors = (
                sampled.groupBy("anchor")
                .count()
                .filter(col("count") * sample_modulus > self._task_size.pieces)
            )
            skewed_anchors = self._stored(
                skewed_anchors.select("anchor", lit(True).alias("crowded"))
            )
            if skewed_anchors.isEmpty():
                break
            pieces = self._cut_finer(
                pieces.join(broadcast_if_small(skewed_anchors), "anchor", "left"),
                stride,
            )
        return pieces

    def _cut_finer(self, pieces: DataFrame, stride: int) -> DataFrame:
        """Split the windows of skewed (`crowded`) pieces into bands of width `stride` by distance from the anchor.

        The bytes common to all windows in a band become its new anchor, which still depends only on bytes inside a
        window. With a stride of 1 the anchor is the whole window, so each anchor has a single distinct piece.
        """
        bands_sql = f"sequence((lead - (length(content) - {self._length})) div {stride}, lead div {stride})"
        shared_start = expr(f"int(lead - band * {stride})")
        band_start = greatest(shared_start - (stride - 1), lit(0))
        shared_bytes = substring(
            "content", shared_start + 1, max(self._length - stride + 1, 0)
        )
        content = substring(
            "content", band_start + 1, shared_start - band_start + self._length
        )
        return pieces.withColumn(
            "band", expr(f"explode_outer(IF(crowded, {bands_sql}, NULL))")
        ).select(
            when(col("crowded"), xxhash64("anchor", "band", shared_bytes))
            .otherwise(col("anchor"))
            .alias("anchor"),
            coalesce(content, "content").alias("content"),
            (col("lead") - band_start).alias("lead"),
            col("place")
            .withField("start", col("place.start") + band_start)
            .alias("place"),
        )

    def _repeats(self) -> DataFrame:
        """Deduplicate the pieces and run `_occurrences` over all of them."""
        distinct_pieces = self._pieces.groupBy("anchor", "content").agg(
            count("*").alias("copies"), F.min("place").alias("first")
        )
        sorted_pieces = distinct_pieces.repartition("anchor").sortWithinPartitions(
            "anchor", "first"
        )
        scan = partial(
            _scan_anchors, length=self._length, suffixes=self._task_size.suffixes
        )
        schema = f"piece long, offset long, length long, n_occurrences long, origin {self._place_type}"
        pieces_with_ids = sorted_pieces.withColumn("piece", _piece_id())
        return map_batches(pieces_with_ids, scan, f"{schema}, holds_origin boolean")

    def groups(self) -> DataFrame:
        """Return one row per occurrence of each repeat: `doc_id`, `start`, the repeat's `length` and `n_occurrences`,
        and its first occurrence as `first_doc_id` and `first_start`. Duplicate rows are counted and listed separately.

        A repeat that spans several pieces is reassembled. If part of it also occurs elsewhere, giving a whole piece
        more occurrences, it is reported as overlapping segments, each with all of its own occurrences.
        """
        matches = lookup_join(
            self._pieces.select("piece", "place"),
            materialize(self._repeats()),
            ["piece"],
            "inner",
        )
        repeat_keys = ["origin", "length", "n_occurrences"]
        occurrences = materialize(
            matches.selectExpr(
                *repeat_keys, "place.key", "place.start + offset AS start"
            )
        )
        layout_hash = F.sum(
            xxhash64("key", expr("start - origin.start")).cast("decimal(28, 0)")
        ).alias("layout")
        # Segments of one repeat have the same layout hash and overlap by a window; all lie in its first document.
        window_spec = Window.partitionBy("origin.key", "layout").orderBy(
            "origin.start", desc("length")
        )
        end = expr("origin.start + length")
        prev_max_end = F.max(end).over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_chain_start = coalesce(
            col("origin.start") > prev_max_end - self._length + 1, lit(True)
        )
        merged_repeats = (
            occurrences.groupBy(*repeat_keys)
            .agg(layout_hash)
            .withColumn("opens", is_chain_start)
            .withColumn("chain", count_if("opens").over(window_spec))
            .groupBy("origin.key", "layout", "chain")
            .agg(F.min(struct(*repeat_keys)).alias("head"), F.max(end).alias("end"))
            .select("head.*", "end")
        )
        return lookup_join(
            occurrences, materialize(merged_repeats), repeat_keys, "inner"
        ).selectExpr(
            "origin.key.doc_id AS first_doc_id",
            "origin.start AS first_start",
            "end - origin.start AS length",
            *("n_occurrences", "key.doc_id", "start"),
        )

    def _removed(self) -> DataFrame:
        """Return (key, start, end) for each maximal byte span covered by occurrences other than a repeat's first."""
        window_mask_sql = f"shiftleft(shiftrightunsigned(-1L, int({63 + self._length} - length)), int(offset))"
        first_location = col("origin").withField("start", expr("origin.start - offset"))
        piece_masks = (
            self._repeats()
            .groupBy("piece")
            .agg(
                expr(f"bit_or({window_mask_sql}) AS repeated"),
                expr(f"bit_or(IF(holds_origin, 0L, {window_mask_sql})) AS borrowed"),
                F.max(when(col("holds_origin"), xxhash64(first_location))).alias(
                    "home"
                ),
            )
        )
        duplicate_windows = (
            lookup_join(
                self._pieces.select("piece", "place"),
                self._stored(piece_masks),
                ["piece"],
                "inner",
            )
            .selectExpr(
                "place.*", "IF(xxhash64(place) = home, borrowed, repeated) AS windows"
            )
            .filter("windows != 0")
            .groupBy("key")
            .agg(sort_array(collect_set(struct("start", "windows"))).alias("pieces"))
        )
        merge_windows = partial(_covered_spans, length=self._length)
        doc_spans = with_kernel_columns(
            duplicate_windows,
            merge_windows,
            f"spans {_SPANS}",
            col("pieces"),
            _PIECES_PER_BATCH,
        )
        return doc_spans.select("key", inline("spans"))

    def annotated(self) -> DataFrame:
        """Return every row with `removed`, the byte spans that duplicate earlier text, and `kept`, the remaining bytes.

        Existing columns with these names are replaced. A span boundary may fall inside a multi-byte character.
        """
        key_col = temp_column_name("key")
        spans_col = temp_column_name("spans")
        keyed = self._docs.withColumn(key_col, row_key())
        joined = _join_sorted_lists(
            keyed,
            self._stored(self._removed()).withColumnRenamed("key", key_col),
            key_col,
            spans_col,
            "left",
        )
        removed = coalesce(spans_col, array().cast(_SPANS))
        new_columns = {
            "removed": removed,
            "kept": _remove_byte_spans(sanitized_text().cast("binary"), removed),
        }
        return joined.withColumns(new_columns).drop(key_col, spans_col)


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every `length`-byte substring that also occurs earlier, preserving all rows and columns.

    Partially removed characters become U+FFFD, null texts stay null, and `n_chars` is recomputed.
    See `RepeatIndex` for how occurrences are ordered.
    """
    row_col = temp_column_name("row")
    annotated = RepeatIndex(
        docs.select("doc_id", "text", struct("*").alias(row_col)), length
    ).annotated()
    text = when(col("text").isNotNull(), make_valid_utf8(col("kept").cast("string")))
    return replace_text(
        annotated.select(f"{row_col}.*", text.alias(row_col)), col(row_col)
    ).drop(row_col)
