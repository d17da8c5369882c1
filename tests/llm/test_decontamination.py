import random
import re

import numpy as np
import pyarrow as pa
import pytest

from lapsecast.llm.decontamination import (
    WindowScanner,
    decontaminate,
    find_contamination,
)
from lapsecast.llm.words import ALPHANUMERIC, Words
from tests.llm.support import documents, make_df, prose
from tests.support import collect_by_key

ITEM_SCHEMA = "item_id long, text string"


def split_words(text):
    return [
        word.encode().lower()
        for word in re.findall("[0-9A-Za-z\x80-\U0010ffff]+", text or "")
    ]


def brute_force_overlap(text, items, window_words):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        width = min(len(item_words), window_words)
        windows = [
            item_words[start : start + width]
            for start in range(len(item_words) - width + 1)
            if width
        ]
        for start in (
            start
            for start in range(len(words))
            if words[start : start + width] in windows
        ):
            hit_positions.update(range(start, start + width))
            matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("max_bytes", [2**20, 600], ids=["one_pass", "several_passes"])
def test_contamination_matches_brute_force(spark, max_bytes):
    rng = random.Random(8)

    def make_random_text(n_words):
        return "".join(
            rng.choice(["a", "B", "b", "É", "é", "7"]) + rng.choice(" _,\n")
            for _ in range(n_words)
        )

    items = [(i % 10, make_random_text(rng.randint(2, 9))) for i in range(12)]
    items += [(None, "7 7"), (20, None), (21, "?!"), items[0]]
    texts = [None, "", *[make_random_text(rng.randint(1, 60)) for _ in range(150)]]
    result_df = find_contamination(
        documents(spark, *texts), make_df(spark, ITEM_SCHEMA, *items), 4, max_bytes
    )
    rows = collect_by_key(result_df, "doc_id")
    for doc_id, text in enumerate(texts):
        row = rows[doc_id]
        assert (row["n_words"], row["n_hit"], row["items"]) == brute_force_overlap(
            text, items, 4
        )
        assert (
            sum(
                len(split_words(text[span["start"] : span["end"]]))
                for span in row["spans"]
            )
            == row["n_hit"]
        )


def test_hash_collision_is_not_a_match():
    hashes = Words(pa.array(["one", "two", "two"]), ALPHANUMERIC).hashes.view(np.int64)
    colliding_windows = pa.table(
        {
            "hash": hashes,
            "width": [1] * 3,
            "words": ["six", "ten", "two"],
            "items": [[1], [2], [3]],
        }
    )
    assert WindowScanner(colliding_windows)(pa.array(["one", "two"])).field(
        "items"
    ).to_pylist() == [[], [3]]


def test_removes_documents_or_spans_based_on_overlap_ratio(spark):
    question = prose("question", 16)
    prefix = prose("before", 100_000)
    benchmark = make_df(spark, ITEM_SCHEMA, (1, question))
    first_half = " ".join(question.split()[:8])
    second_half = " ".join(question.split()[8:])
    docs = documents(
        spark,
        f"{prefix} ({question.replace('k', 'K')})!",
        question,
        first_half,
        second_half,
        None,
    )

    def run_decontaminate(max_ratio):
        return {
            key: row["text"]
            for key, row in collect_by_key(
                decontaminate(docs, benchmark, max_ratio), "doc_id"
            ).items()
        }

    clean_texts = {2: first_half, 3: second_half, 4: None}
    assert run_decontaminate(0) == clean_texts
    assert run_decontaminate(0.5) == clean_texts | {0: f"{prefix} (\n)!"}
    assert run_decontaminate(1) == clean_texts | {0: f"{prefix} (\n)!", 1: "\n"}
    assert decontaminate(docs, benchmark.limit(0)).count() == 5
