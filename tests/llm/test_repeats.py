import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from lapsecast.llm.anchors import MAX_WINDOWS, split_into_pieces
from lapsecast.llm.repeats import RepeatIndex, TaskSizeConfig, remove_repeats
from lapsecast.llm.suffix_array import EnhancedSuffixArray
from tests.llm.support import documents, prose
from tests.support import collect_by_key, records

TINY_TASKS = TaskSizeConfig(anchors=300, suffixes=40, pieces=2)


def find_substring_occurrences(texts, min_length):
    occurrences = defaultdict(list)
    for text_idx, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                occurrences[text[start:end]].append((text_idx, start))
    return occurrences


def brute_force_deduplicate(texts, length):
    seen, deduplicated = set(), []
    for content in ((text or "").encode() for text in texts):
        removed = set()
        for start in range(len(content) - length + 1):
            if content[start : start + length] in seen:
                removed.update(range(start, start + length))
            seen.add(content[start : start + length])
        deduplicated.append(
            bytes(byte for offset, byte in enumerate(content) if offset not in removed)
        )
    return deduplicated


@given(
    st.dictionaries(
        st.text("ab\0", min_size=3, max_size=12),
        st.integers(1, 2),
        min_size=1,
        max_size=6,
    )
)
def test_suffix_array_finds_exactly_the_maximal_repeats_with_all_occurrences(
    piece_counts,
):
    pieces = list(piece_counts)
    expanded_pieces = [piece for piece in pieces for _ in range(piece_counts[piece])]
    occurrences = find_substring_occurrences(expanded_pieces, 3)

    def is_maximal(string):
        extensions = [
            extended for char in "ab\0" for extended in (char + string, string + char)
        ]
        return all(
            len(occurrences.get(extended, [])) < len(occurrences[string])
            for extended in extensions
        )

    piece_matches = find_substring_occurrences(pieces, 3)
    expected = [
        (string, piece_matches[string])
        for string in occurrences
        if occurrences[string][1:] and is_maximal(string)
    ]
    index = EnhancedSuffixArray(
        pa.array(pieces), np.array(list(piece_counts.values())), 3
    )
    positions = list(zip(index.piece.tolist(), index.offset.tolist()))
    actual = [
        (
            pieces[index.piece[low]][index.offset[low] :][:length],
            sorted(positions[low:high]),
        )
        for length, low, high in zip(*index.maximal_repeats())
    ]
    assert sorted(actual) == sorted(expected)


@given(
    st.lists(st.text("abé", max_size=250), max_size=4),
    st.sampled_from([1, 2, 7, 20, 100]),
)
def test_pieces_cover_each_window_once_and_equal_windows_share_an_anchor(texts, length):
    anchors, windows = {}, []
    for text_idx, _, start, count, lead, anchor in zip(
        *split_into_pieces(pa.array(texts * 2, pa.string()), length)
    ):
        assert 1 <= count <= MAX_WINDOWS
        for offset in range(count):
            window = (texts * 2)[text_idx].encode()[start + offset :][:length]
            assert anchors.setdefault(window, (anchor, lead - offset)) == (
                anchor,
                lead - offset,
            )
            windows.append((text_idx, start + offset))
    sizes = [len(text.encode()) for text in texts * 2]
    assert windows == [
        (text_idx, start)
        for text_idx, size in enumerate(sizes)
        for start in range(size - length + 1)
    ]


def make_repetitive_corpus():
    """Build a corpus with exact and near duplicates, shared passages, character runs and a self-repeating text."""
    rng = random.Random(3)
    base = prose("base", 150)
    passage = prose("passage", 45)
    line = prose("line", 14)
    near_duplicates = [
        base[:pos] + "#" + base[pos + 1 :] for pos in rng.sample(range(len(base)), 8)
    ]
    overlapping = [
        f"{prose(seed, 20)} {passage if seed % 2 else line} {prose(-seed, 20)}"
        for seed in range(1, 30)
    ]
    runs = [
        "a" * 99,
        "a" * 100,
        "a" * 350,
        "ab" * 120,
        "é" * 130,
        prose("echo", 30) * 3,
    ]
    texts = [
        *[base] * 4,
        *near_duplicates,
        *overlapping,
        *runs,
        base[:99],
        base[:100],
        base[50:150],
        "",
        None,
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "length, task_size", [(100, TaskSizeConfig()), (100, TINY_TASKS), (5, TINY_TASKS)]
)
def test_deduplication_matches_brute_force(spark, request, length, task_size):
    if task_size == TINY_TASKS:
        request.getfixturevalue("as_if_huge")
    texts = make_repetitive_corpus()[: 60 if length == 100 else 8]
    rows = collect_by_key(
        RepeatIndex(
            documents(spark, *texts).repartition(3), length, task_size
        ).annotated(),
        "doc_id",
    )
    assert [
        rows[doc_id]["kept"] for doc_id in range(len(texts))
    ] == brute_force_deduplicate(texts, length)
    for row in rows.values():
        boundaries = [boundary for span in row["removed"] for boundary in span.values()]
        assert boundaries == sorted(set(boundaries))


def test_distinct_pieces_per_anchor_stay_within_task_limit(spark):
    index = RepeatIndex(
        documents(spark, *make_repetitive_corpus()), task_size=TINY_TASKS
    )
    piece_counts_df = index._pieces.groupBy("anchor").agg(
        count_distinct("content").alias("kinds")
    )
    assert piece_counts_df.agg(F.max("kinds")).first()[0] <= TINY_TASKS.pieces


def test_groups_return_full_length_repeats_with_all_occurrences(spark):
    long = prose("long", 400).encode()
    short = prose("short", 25).encode()
    texts = [
        b"0" + long + b"0",
        b"11" + short + b"1" + long + b"1",
        b"222" + long + b"2" + short + b"3" + short + b"4",
    ]
    groups = defaultdict(list)
    for row in records(
        RepeatIndex(documents(spark, *map(bytes.decode, texts))).groups()
    ):
        repeat = texts[row["first_doc_id"]][row["first_start"] :][: row["length"]]
        groups[repeat, row["n_occurrences"]].append((row["doc_id"], row["start"]))
    assert {repeat: sorted(positions) for repeat, positions in groups.items()} == {
        (long, 3): [(0, 1), (1, len(short) + 3), (2, 3)],
        (short, 3): [(1, 2), (2, len(long) + 4), (2, len(long) + len(short) + 5)],
    }


def test_each_group_lists_all_occurrences_of_its_substring(spark):
    texts = [(text or "").encode() for text in make_repetitive_corpus()]
    groups = defaultdict(set)
    for row in records(
        RepeatIndex(documents(spark, *map(bytes.decode, texts))).groups()
    ):
        groups[texts[row["first_doc_id"]][row["first_start"] :][: row["length"]]].add(
            (row["doc_id"], row["start"])
        )
    assert len(groups) > 20
    for substring, positions in groups.items():
        starts = (
            (doc_id, start)
            for doc_id, text in enumerate(texts)
            for start in range(len(text))
        )
        assert positions == {
            (doc_id, start)
            for doc_id, start in starts
            if texts[doc_id].startswith(substring, start)
        }


def test_handles_edge_case_rows_and_column_name_collisions(spark, either_size):
    text = prose("odd", 40)
    large_text = prose("huge", 60_000)
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (7, None),
        (8, ""),
        (9, large_text + large_text),
    ]
    colliding_columns = [
        "key",
        "kept",
        "removed",
        "start",
        "marks",
        "text_hash",
        "_salt",
        "_crowded",
    ]
    docs_df = documents(
        spark, *[{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    docs_df = docs_df.withColumns(dict.fromkeys(colliding_columns, lit("mine")))
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    result = records(deduplicated_df.orderBy("doc_id"))
    assert [row["text"] for row in result] == ["", text, text, None, "", large_text]
    assert [row["n_chars"] for row in result] == [
        0,
        len(text),
        len(text),
        None,
        0,
        len(large_text),
    ]
    assert {row[name] for row in result for name in colliding_columns} == {"mine"}


def test_empty_input_returns_no_rows(spark):
    index = RepeatIndex(documents(spark))
    assert index.annotated().count() == index.groups().count() == 0
