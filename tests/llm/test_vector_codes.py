import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit, unhex

from lapsecast.llm.__main__ import main
from lapsecast.llm.hilbert import hilbert_keys
from lapsecast.llm.vector_codes import (
    Blocks,
    PageSizeConfig,
    ProductQuantizer,
    decode_vectors,
    encode_vectors,
    load_codebooks,
    save_codebooks,
)
from tests.llm.support import make_df
from tests.support import records

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_quantize(points, parts, entries, rounds):
    def assign_codes(codebooks):
        distances = ((subvectors[:, :, None] - codebooks[None]) ** 2).sum(axis=3)
        return distances.argmin(axis=2), distances.min(axis=2).sum(axis=1)

    subvectors = points.reshape(len(points), parts, -1)
    codebooks = subvectors[:entries].transpose(1, 0, 2).copy()
    for _ in range(rounds):
        codes, _ = assign_codes(codebooks)
        for subspace, code in product(range(parts), range(codebooks.shape[1])):
            if len(members := subvectors[codes[:, subspace] == code, subspace]):
                codebooks[subspace, code] = members.sum(axis=0) // len(members)
    return codebooks, *assign_codes(codebooks)


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_shortlists_prune_most_centroids_but_keep_the_nearest():
    points = np.random.default_rng(0).normal(0, 32, (16_384, 4)).astype(np.int64)
    blocks = Blocks.of(points, 32)
    centroids = points[:64]
    shortlists = blocks.shortlists(centroids)
    distances = ((blocks.points[:, None] - centroids) ** 2).sum(axis=2)
    assert shortlists.repeat(32, axis=0)[
        distances == distances.min(axis=1, keepdims=True)
    ].all()
    assert shortlists.mean() < 0.4


@pytest.mark.parametrize("spread", [2, 300], ids=["many_ties", "few_ties"])
@pytest.mark.parametrize(
    "page_size", [PageSizeConfig(), PageSizeConfig(components=600, block=3)]
)
def test_codes_match_brute_force(spark, spread, page_size):
    points = np.random.default_rng(spread).integers(-spread, spread, (700, 12))
    points[::3] = points[5]
    vectors_df = make_df(
        spark, SCHEMA, *enumerate(((points + 0.25) / 256).tolist())
    ).repartition(3)
    quantizer = ProductQuantizer(vectors_df, parts=4, page_size=page_size)
    codebooks, codes, errors = brute_force_quantize(
        points, parts=4, entries=10, rounds=3
    )
    assert (quantizer.train(entries=10, rounds=3) == codebooks).all()
    rows = records(
        decode_vectors(quantizer.encode(codebooks), codebooks).orderBy("vec_id")
    )
    assert [list(row["code"]) for row in rows] == codes.tolist()
    decoded = np.array([row["embedding"] for row in rows]) * 256
    assert (
        [row["error"] for row in rows]
        == errors.tolist()
        == ((decoded - points) ** 2).sum(axis=1).tolist()
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    invalid = [(0, None), (1, [1.0, None]), (2, [math.nan, 0.0]), (3, [math.inf, 0.0])]
    valid = [(None, [4.0, 4.0, 4.0]), (5, []), (6, [-0.5]), (6, [-0.5])]
    colliding_columns = dict.fromkeys(
        ["carried", "vector", "points", "code"], lit("mine")
    )
    quantizer = ProductQuantizer(
        make_df(spark, SCHEMA, *invalid, *valid).withColumns(colliding_columns),
        parts=2,
        scale=1,
    )
    codebooks = quantizer.train()
    assert codebooks.tolist() == [
        [[0, 0], [-1, 0], [-1, 0], [4, 4]],
        [[0, 0], [0, 0], [0, 0], [4, 0]],
    ]
    rows = records(quantizer.encode(codebooks).orderBy("vec_id"))
    encoded = [(row["vec_id"], row["code"].hex(), row["error"]) for row in rows]
    assert encoded == [
        (None, "0303", 0),
        (5, "0000", 0),
        (6, "0100", 0),
        (6, "0100", 0),
    ]
    assert {row[name] for row in rows for name in ("carried", "vector", "points")} == {
        "mine"
    }


def test_input_without_valid_vectors_returns_no_rows(spark):
    quantizer = ProductQuantizer(make_df(spark, SCHEMA, (1, None)))
    assert quantizer.encode(quantizer.train()).count() == 0


def test_out_of_range_component_raises_with_vector_id(spark):
    with pytest.raises(ValueError, match="vec_id 8 "):
        ProductQuantizer(make_df(spark, SCHEMA, (7, [1.0]), (8, [-1e30])))


def test_saved_codebooks_reproduce_codes_for_a_batch_of_only_short_vectors(
    spark, tmp_path
):
    short_rows = [(2, [0.5]), (3, [-1.0, 2.0]), (4, []), (5, None)]
    quantizer = ProductQuantizer(
        make_df(spark, SCHEMA, (1, [1.0, 2.0, 3.0, 4.0, 5.0]), *short_rows),
        parts=2,
        scale=4,
    )
    codebooks = quantizer.train(entries=3, rounds=1)
    path = f"{tmp_path}/codebooks.json"
    save_codebooks(spark, path, codebooks, scale=4)
    encoded_df = encode_vectors(
        make_df(spark, SCHEMA, *short_rows), *load_codebooks(spark, path)
    )
    assert (
        sorted(encoded_df.collect())
        == sorted(quantizer.encode(codebooks).collect())[1:]
    )


def test_rejects_codebooks_with_incompatible_shape(spark):
    vectors_df = make_df(spark, SCHEMA, (1, [1.0, 2.0, 3.0, 4.0]))
    quantizer = ProductQuantizer(vectors_df, parts=2)
    for shape, method in product(
        [(4, 3, 1), (2, 3, 1), (2, 0, 2), (2, 257, 2)],
        [quantizer.encode, quantizer.refined],
    ):
        with pytest.raises(ValueError, match="codebook"):
            method(np.zeros(shape, np.int64))
    with pytest.raises(ValueError, match="2 parts of 2 components"):
        encode_vectors(vectors_df, np.zeros((2, 3, 1), np.int64))


def test_cli_saves_codebooks_that_decode_its_output(spark, small_dir, tmp_path):
    main(["vector_codes", small_dir, f"{tmp_path}/codes"], spark)
    codebooks, scale = load_codebooks(spark, f"{tmp_path}/codes-codebooks.json")
    encoded_df = spark.read.parquet(f"{tmp_path}/codes").withColumn(
        "code", unhex("code")
    )
    originals = dict(
        spark.read.parquet(f"{small_dir}/embeddings.parquet")
        .select("vec_id", "embedding")
        .collect()
    )
    rows = records(decode_vectors(encoded_df, codebooks, scale))
    assert len(rows) == len(originals)
    for row in rows:
        residual = (
            np.floor(np.array(originals[row["vec_id"]]) * scale)
            - np.array(row["embedding"]) * scale
        )
        assert (residual**2).sum() == row["error"]
