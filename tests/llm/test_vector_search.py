import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from lapsecast.llm.vector_search import (
    ColumnarVectors,
    prune_candidate_pairs,
    top_k_search,
)
from tests.llm.support import make_df
from tests.support import assert_same_rows


def make_vectors_df(spark, rows, element_type="long"):
    return make_df(
        spark,
        f"vec_id long, embedding array<{element_type}>, score string, tile string",
        *rows,
    )


def brute_force_top_k(queries, corpus, k):
    for query_id, query in queries:
        scored = sorted(
            (-np.dot(query, vector).item(), vec_id)
            for vec_id, vector in corpus
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], start=1)
        )


@pytest.mark.parametrize("element", ["long", "double"])
def test_search_matches_brute_force_with_ties_and_a_heavily_duplicated_vector(
    spark, either_size, element
):
    rng = np.random.default_rng(5)
    matrix = (
        rng.integers(-3, 4, (600, 20))
        if element == "long"
        else rng.normal(size=(600, 20))
    )
    matrix[::3] = matrix[0]
    corpus = list(zip(rng.permutation(600).tolist(), matrix.tolist()))
    result_df = top_k_search(
        make_vectors_df(spark, corpus[::10], element),
        make_vectors_df(spark, corpus, element),
        5,
        queries_per_task=25,
    )
    assert_same_rows(
        result_df.collect(), list(brute_force_top_k(corpus[::10], corpus, 5))
    )


def test_pruning_keeps_exactly_the_pairs_that_meet_the_score_threshold():
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(3000, 32)) * 0.8 ** np.arange(32)
    blocks = np.array_split(np.arange(32), 8)
    scores = vectors[:20] @ vectors.T
    thresholds = np.sort(scores)[:, -10]
    queries, candidates = (
        ColumnarVectors(np.arange(count), vectors[:count], blocks)
        for count in (20, 3000)
    )
    retained_pairs = prune_candidate_pairs(queries, candidates, thresholds)
    assert set(zip(*retained_pairs)) == set(
        zip(*np.nonzero(scores >= thresholds[:, None]))
    )


def test_integer_scores_are_exact_beyond_double_precision(spark):
    corpus_df = make_vectors_df(
        spark, [(0, [2**30, 1]), *[(vec_id, [2**30, vec_id]) for vec_id in range(1, 9)]]
    )
    assert top_k_search(corpus_df.filter("vec_id = 0"), corpus_df, 1).collect() == [
        (0, 1, 8, 2**60 + 8)
    ]


def test_skips_invalid_vectors_and_zero_pads_short_vectors(spark):
    invalid = [
        (2, None),
        (3, [1.0, None]),
        (4, [math.nan, 1.0]),
        (5, [math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    valid = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (6, [3.0]),
        (6, [3.0]),
        (7, []),
        (8, [-1.0, 0.0, 50.0]),
    ]
    corpus_df = make_vectors_df(spark, invalid + valid, "double")
    result_df = top_k_search(corpus_df.filter("vec_id < 6"), corpus_df, 10)
    assert sorted(result_df.collect()) == [
        (0, 1, 6, 3),
        (0, 2, 6, 3),
        (0, 3, 7, 0),
        (0, 4, 8, -1),
    ]
    assert (
        top_k_search(
            corpus_df.filter("vec_id = 8"), corpus_df, 1, skip_own=False
        ).first()["vec_id"]
        == 8
    )
    assert (
        top_k_search(corpus_df.limit(0), corpus_df, 3).isEmpty()
        and top_k_search(corpus_df, corpus_df.limit(0), 3).isEmpty()
    )


def test_corpus_is_not_replicated_per_query_block(spark):
    corpus_df = spark.range(500).selectExpr(
        "id AS vec_id", "array(id, 1L) AS embedding"
    )
    result_df = top_k_search(
        make_vectors_df(spark, [(vec_id, [1, vec_id]) for vec_id in range(40)]),
        corpus_df,
        1,
        queries_per_task=2,
    )
    plan = result_df._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan.partition("LocalRelation")[2] and {
        row["vec_id"] for row in result_df.collect()
    } == {499}


def test_overflow_error_includes_vector_ids(spark):
    corpus_df = make_vectors_df(spark, [(1, [2**40]), (2, [1]), (3, [2**41])])
    with pytest.raises(PythonException, match="vec_id 1 and vec_id 3"):
        top_k_search(corpus_df.filter("vec_id = 1"), corpus_df, 1).collect()
