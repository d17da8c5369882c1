import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lapsecast.llm.jaccard_join import JaccardJoin, BlockSizeConfig
from lapsecast.llm.minhash import SimilarityConfig
from lapsecast.llm.queries import near_duplicate_classes
from lapsecast.llm.tiles import map_tiles
from tests.llm.support import documents, prose
from tests.support import collect_by_key


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    )


def brute_force_jaccard_join(texts, width=5, threshold=0.8):
    """Return all linked pairs with their Jaccard similarity, and each text's class, link count and representative."""
    sets = [shingles(text, width) for text in texts]
    links, classes = {}, list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        n_shared = len(sets[left] & sets[right])
        if (
            jaccard := n_shared / (len(sets[left]) + len(sets[right]) - n_shared)
        ) >= threshold:
            links[left, right] = jaccard
            low, high = sorted((classes[left], classes[right]))
            classes = [low if label == high else label for label in classes]
    rows = {
        n: (n, classes[n], sum(n in link for link in links), sets.index(sets[n]))
        for n in range(len(texts))
    }
    return links, rows


def as_tuples(classes):
    return {
        doc_id: tuple(row.values())
        for doc_id, row in collect_by_key(classes, "doc_id").items()
    }


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Return a shuffled corpus covering the main similarity patterns.

    It has a near-duplicate cluster, a transitive chain with dissimilar endpoints, texts sharing one passage,
    exact duplicates and short texts.
    """
    cluster = [
        apply_random_edits(prose("crowd", 150), seed, seed % 5) for seed in range(60)
    ]
    chain = [
        " ".join(prose("chain", 400).split()[start : start + 100])
        for start in range(0, 160, 8)
    ]
    overlapping = [
        f"{prose('passage', 60)} {prose(seed, 5 + seed)}" for seed in range(30)
    ]
    corpus = [
        *cluster,
        *chain,
        *overlapping,
        *[chain[3].upper().replace("É", "é")] * 4,
        "a b",
        "A\nb",
        "b a",
        "",
        " ",
        None,
    ]
    return random.Random(0).sample(corpus, len(corpus))


@pytest.mark.parametrize(
    "part_size", [BlockSizeConfig(), BlockSizeConfig(8, 900)], ids=["whole", "tiled"]
)
def test_classes_links_and_pairs_match_brute_force(spark, texts, part_size, request):
    if part_size.nodes < 60:
        request.getfixturevalue("as_if_huge")
    join = JaccardJoin(documents(spark, *texts), part_size=part_size)
    links, expected = brute_force_jaccard_join(texts)
    assert as_tuples(join.classes()) == expected
    representative_links = {
        pair: jaccard
        for pair, jaccard in links.items()
        if all(expected[n][3] == n for n in pair)
    }
    pairs = sorted((tuple(sorted(row[:2])), row[2]) for row in join.pairs().collect())
    assert pairs == sorted(representative_links.items())


def test_custom_shingle_width_and_threshold(spark, texts):
    classes = JaccardJoin(
        documents(spark, *texts), SimilarityConfig(shingle_words=2, threshold=0.55)
    ).classes()
    assert as_tuples(classes) == brute_force_jaccard_join(texts, 2, 0.55)[1]


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the input row count of each ``map_tiles`` comparison step, in planning order."""
    counts = []

    def spy_map_tiles(members, *args):
        counts.append(members.count())
        return map_tiles(members, *args)

    monkeypatch.setattr("lapsecast.llm.jaccard_join.map_tiles", spy_map_tiles)
    return counts


def test_pairs_pruned_by_posterior_are_not_verified(spark):
    texts = [apply_random_edits(prose("crowd", 150), seed, 1) for seed in range(40)]
    strict_config = SimilarityConfig()
    vars(strict_config)["_least_agreements"] = {108: 98}
    signatures = (
        strict_config.sketch(pa.array(texts))
        .field("signature")
        .flatten()
        .to_numpy()
        .reshape(len(texts), -1)
    )
    links = np.array(list(brute_force_jaccard_join(texts)[0]))
    candidates = set(zip(*strict_config.plausible(signatures, *links.T)))
    assert 0 < len(candidates) < len(links) / 2
    pairs = JaccardJoin(documents(spark, *texts), strict_config).pairs().collect()
    assert {tuple(sorted(row[:2])) for row in pairs} == candidates


@pytest.mark.parametrize("own_words", [14, 40])
def test_pages_sharing_only_a_template_skip_verification(spark, tile_rows, own_words):
    template, n_docs = prose("template", 100), 400
    texts = [
        f"{template} {' '.join(f'{page}x{word}' for word in range(own_words))}"
        for page in range(n_docs)
    ]
    assert (
        JaccardJoin(documents(spark, *texts), part_size=BlockSizeConfig(nodes=50))
        .classes()
        .filter("n_links > 0")
        .isEmpty()
    )
    centre_rows, bucket_rows, verified_rows = tile_rows
    # Only the few cluster centres have no overlap bound, so they may still be compared with each other.
    assert (
        centre_rows < 1.1 * n_docs
        and verified_rows < 10
        and (own_words < 40 or bucket_rows < n_docs)
    )


def test_dense_cluster_links_are_counted_without_pairwise_comparison(spark, tile_rows):
    template, n_docs = prose("template", 120), 3_000
    texts = [f"{template} {i % (n_docs - 1)}" for i in range(n_docs)] + [
        f"{template} {prose('tail', 20)}"
    ]
    classes = JaccardJoin(
        documents(spark, *texts), part_size=BlockSizeConfig(nodes=30)
    ).classes()
    assert classes.groupBy("class_id", "n_links").count().collect() == [
        (0, n_docs, n_docs + 1)
    ]
    centre_rows, bucket_rows, verified_rows = tile_rows
    assert (
        max(centre_rows, bucket_rows / SimilarityConfig().bands, verified_rows)
        < 1.1 * n_docs
    )


def test_near_duplicate_classes_query_matches_brute_force(spark, small_dir):
    texts = (
        pq.read_table(f"{small_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert (
        as_tuples(near_duplicate_classes(spark, small_dir))
        == brute_force_jaccard_join(texts)[1]
    )


def make_similar_pairs(n_shared, n_extra, n_pairs):
    word_lists = [
        [f"{n_shared}w{pair}x{i}" for i in range(n_shared + n_extra + 4)]
        for pair in range(n_pairs)
    ]
    return [
        " ".join(text)
        for words in word_lists
        for text in (words, words[: n_shared + 4])
    ]


def test_links_pairs_at_threshold_but_not_below(spark):
    texts = make_similar_pairs(80, 20, 300) + make_similar_pairs(79, 21, 300)
    linked_df = JaccardJoin(documents(spark, *texts)).classes().filter("n_links > 0")
    assert sorted(row["doc_id"] for row in linked_df.collect()) == list(range(600))


def test_posterior_prunes_dissimilar_pairs_and_keeps_similar_pairs():
    config = SimilarityConfig()
    assert config.posterior(1) == pytest.approx([0.2**2, 1 - 0.8**2])
    for n_shared, n_candidates in ((80, 2_000), (30, 0)):
        sketches = config.sketch(
            pa.array(make_similar_pairs(n_shared, 100 - n_shared, 2_000))
        )
        signatures = sketches.field("signature").flatten().to_numpy().reshape(4_000, -1)
        agreement = (
            signatures.view(np.uint16)[::2] == signatures.view(np.uint16)[1::2]
        ).mean(axis=1)
        jaccard = n_shared / 100
        assert (agreement.mean(), agreement.var()) == pytest.approx(
            (jaccard, jaccard * (1 - jaccard) / 108), rel=0.1
        )
        assert (
            len(
                config.plausible(
                    signatures, np.arange(0, 4_000, 2), np.arange(1, 4_000, 2)
                )[0]
            )
            == n_candidates
        )


def test_deduplication_keeps_one_row_per_class_with_duplicate_or_null_ids(
    spark, either_size
):
    first, second, third = (prose(seed, 200) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (9, apply_random_edits(first, 0, 1)),
        (None, first),
        (5, second),
        (None, third),
        (None, third),
    ]
    docs = documents(
        spark, *[{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    deduped_df = JaccardJoin(docs).deduplicated()
    assert deduped_df.columns == docs.columns
    assert {
        text: row["doc_id"] for text, row in collect_by_key(deduped_df, "text").items()
    } == {first: 5, second: 5, third: None}
