"""Detect and remove benchmark contamination in training texts.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window is a word n-gram of a
benchmark item, or the whole item if it has fewer than n words. The window hashes are broadcast, so texts are scanned
without a shuffle, and each hash match is verified word for word.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    struct,
    xxhash64,
)

from lapsecast.llm.arrays import (
    HashSet,
    lists_from_segment_ids,
    is_run_start,
    concat_ranges,
    make_struct_array,
)
from lapsecast.llm.spans import covered_length, merged, replace_spans
from lapsecast.llm.tasks import (
    sanitized_text,
    with_kernel_columns,
    with_kernel_struct,
    replace_text,
)
from lapsecast.llm.words import ALPHANUMERIC, Words
from lapsecast.operators.reshape import temp_column_name
from lapsecast.operators.skew import lookup_join
from lapsecast.session import materialize

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 64 * 2**20

_HITS_PER_CHECK = 2**14
_SPANS = "array<struct<start int, end int>>"


def _extract_windows(texts: pa.Array, longest: int) -> pa.StructArray:
    words = Words(texts, ALPHANUMERIC)
    widths = np.minimum(words.counts, longest).astype(np.int32)[words.owners]
    starts_by_width, windows = [], []
    for width, hashes in words.window_hashes(longest):
        starts = np.flatnonzero((widths == width) & (words.remaining >= width))
        starts_by_width.append(starts)
        windows.append(
            make_struct_array(
                hash=hashes[starts].view(np.int64),
                width=widths[starts],
                words=words.phrases(starts, width),
            )
        )
    text_ids = words.owners[np.concatenate(starts_by_width)]
    order = np.argsort(text_ids)
    return make_struct_array(
        windows=lists_from_segment_ids(
            text_ids[order], len(texts), pa.concat_arrays(windows).take(order)
        )
    )


class WindowScanner:
    """Scans texts for benchmark windows, given as a table with `hash`, `width`, `words` and `items` columns."""

    def __init__(self, windows: pa.Table):
        hashes = windows["hash"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        self.known = HashSet(hashes[order])
        self.phrases = windows["words"].combine_chunks().take(order)
        self.items = windows["items"].combine_chunks().take(order)
        self.widths = set(pc.unique(windows["width"]).to_pylist())

    def _verified(
        self, words: Words, starts: np.ndarray, hash_indices: np.ndarray, width: int
    ) -> np.ndarray:
        """Discard hash collisions and return the start word index, width and window index of each exact match."""
        hash_indices = np.unique(hash_indices)
        candidates = concat_ranges(
            hash_indices,
            np.searchsorted(self.known.hashes, self.known.hashes[hash_indices], "right")
            - hash_indices,
        )
        match_indices = (
            pc.index_in(words.phrases(starts, width), self.phrases.take(candidates))
            .fill_null(-1)
            .to_numpy()
        )
        return np.stack(
            [starts, np.full(len(starts), width), candidates[match_indices]]
        )[:, match_indices >= 0]

    def _occurrences(self, words: Words) -> np.ndarray:
        matches = [np.empty((3, 0), np.int64)]
        for width, hashes in words.window_hashes(max(self.widths, default=1)):
            if width in self.widths:
                hits = np.stack(self.known.find(hashes))
                hits = hits[:, words.remaining[hits[0]] >= width]
                for start in range(0, hits.shape[1], _HITS_PER_CHECK):
                    matches.append(
                        self._verified(
                            words, *hits[:, start : start + _HITS_PER_CHECK], width
                        )
                    )
        matches = np.concatenate(matches, axis=1)
        return matches[:, np.argsort(matches[0])]

    def _items(
        self, text_ids: np.ndarray, window_ids: np.ndarray, num_texts: int
    ) -> pa.ListArray:
        text_ids, window_ids = np.unique(np.stack([text_ids, window_ids]), axis=1)
        item_lists = self.items.take(window_ids)
        pairs = pa.table(
            {
                "owner": np.repeat(text_ids, item_lists.value_lengths()),
                "item": item_lists.flatten(),
            }
        )
        distinct_pairs = (
            pairs.group_by(["owner", "item"], use_threads=False)
            .aggregate([])
            .sort_by("owner")
        )
        return lists_from_segment_ids(
            distinct_pairs["owner"].to_numpy(),
            num_texts,
            distinct_pairs["item"].combine_chunks(),
        )

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words = Words(texts, ALPHANUMERIC)
        match_starts, widths, window_ids = self._occurrences(words)
        text_ids = words.owners[match_starts]
        running_max_end = np.maximum.accumulate(match_starts + widths)
        is_span_start = is_run_start(text_ids) | (
            match_starts >= np.roll(running_max_end, 1)
        )
        starts = match_starts[is_span_start].astype(np.int32)
        ends = running_max_end[np.roll(is_span_start, -1)].astype(np.int32)
        text_offsets = words.firsts[text_ids[is_span_start]].astype(np.int32)
        return make_struct_array(
            n_words=words.counts,
            word_spans=lists_from_segment_ids(
                text_ids[is_span_start],
                len(texts),
                make_struct_array(start=starts - text_offsets, end=ends - text_offsets),
            ),
            spans=lists_from_segment_ids(
                text_ids[is_span_start],
                len(texts),
                make_struct_array(**words.spans(starts, ends)),
            ),
            items=self._items(text_ids, window_ids, len(texts)),
        )


def _partition_windows(
    benchmark: DataFrame, window_words: int, max_bytes: int
) -> list[DataFrame]:
    """Hash-partition the distinct windows and their items into as few partitions as the broadcast limit allows."""
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    schema = "windows array<struct<hash long, width int, words string>>"
    item_windows = with_kernel_columns(
        benchmark, partial(_extract_windows, longest=window_words), schema
    )
    windows = materialize(item_windows.select("item_id", inline("windows")).distinct())
    id_bytes = coalesce(octet_length(col("item_id").cast("string")), lit(0))
    total_bytes = windows.agg(F.sum(octet_length("words") + id_bytes + 32)).first()[0]
    num_partitions = math.ceil((total_bytes or 1) / max_bytes)
    partition_id = pmod(xxhash64("hash", "item_id"), lit(num_partitions))
    items = collect_list("item_id").alias("items")
    return [
        windows.filter(partition_id == index)
        .groupBy("hash", "width", "words")
        .agg(items)
        for index in range(num_partitions)
    ]


def _with_window_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    match_column: str,
    window_words: int,
    max_bytes: int,
) -> DataFrame:
    """Add the `WindowScanner` result as the struct `match_column`. Its spans and items may contain duplicates."""
    item_id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"n_words long, word_spans {_SPANS}, spans {_SPANS}, items array<{item_id_type}>"

    def scan(df: DataFrame, windows: DataFrame) -> DataFrame:
        return with_kernel_struct(
            df, match_column, WindowScanner(windows.toArrow()), schema
        )

    *earlier_partitions, last_partition = _partition_windows(
        benchmark, window_words, max_bytes
    )
    if not earlier_partitions:
        return scan(docs, last_partition)

    join_key = temp_column_name("key")
    earlier_column = temp_column_name("earlier")
    matches = col(match_column)
    keyed_docs = docs.withColumn(join_key, sha2(sanitized_text(), 256))
    pass_results = [
        materialize(
            scan(keyed_docs, partition)
            .filter(size(matches["spans"]) > 0)
            .select(join_key, match_column)
            .distinct()
        )
        for partition in earlier_partitions
    ]
    matches_by_text = (
        reduce(DataFrame.union, pass_results)
        .groupBy(join_key)
        .agg(collect_list(match_column).alias(earlier_column))
    )
    all_matches = array_append(coalesce(earlier_column, array()), matches)
    flattened_fields = [
        flatten(all_matches[name]).alias(name)
        for name in ("word_spans", "spans", "items")
    ]
    scanned_docs = scan(
        lookup_join(keyed_docs, materialize(matches_by_text), [join_key]),
        last_partition,
    )
    return scanned_docs.withColumn(
        match_column, struct(matches["n_words"].alias("n_words"), *flattened_fields)
    ).drop(join_key, earlier_column)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add or replace `n_words`, `n_hit` (the number of words covered by a matching window), `spans` (the matched
    ranges in code points) and `items` (the sorted ids of the matched benchmark items). No rows are dropped.

    `benchmark` has `item_id` and `text`. If its windows exceed `max_broadcast_bytes`, the scan runs in several passes
    with the same result. Null and empty texts have no words, in either input. Rows that share an item id count as
    one item. An item with a null id still produces matches but is omitted from `items`.
    """
    match_column = temp_column_name("found")
    matches = col(match_column)
    report_columns = {
        "n_words": matches["n_words"],
        "n_hit": covered_length(matches["word_spans"]),
        "spans": merged(matches["spans"]),
        "items": array_sort(array_distinct(matches["items"])),
    }
    return (
        _with_window_matches(
            docs, benchmark, match_column, window_words, max_broadcast_bytes
        )
        .withColumns(report_columns)
        .drop(match_column)
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    max_hit_share: float = 0.0,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop documents whose fraction of matched words exceeds `max_hit_share`, and remove matched spans from the rest.

    The default drops every contaminated document, while a value of 1 only removes spans. Each span is replaced with a
    newline. All columns are preserved, and uncontaminated rows, including those with null text, are unchanged.
    """
    match_column = temp_column_name("found")
    matches = col(match_column)
    scanned_docs = _with_window_matches(
        docs, benchmark, match_column, window_words, max_broadcast_bytes
    )
    filtered_docs = scanned_docs.filter(
        covered_length(matches["word_spans"]) <= max_hit_share * matches["n_words"]
    )
    if max_hit_share > 0:
        filtered_docs = replace_text(
            filtered_docs, replace_spans(col("text"), matches["spans"], "\n")
        )
    return filtered_docs.drop(match_column)
