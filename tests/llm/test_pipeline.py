"""Tests for the corpus pipeline and for edge-case input handling in every document operator and stage."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, create_map, expr, lit

import corpus_pipeline
from lapsecast.llm.decontamination import find_contamination
from lapsecast.llm.jaccard_join import JaccardJoin
from lapsecast.llm.piece_model import resolve_tokenizer_file
from lapsecast.llm.quality import fit_quality, score_quality
from lapsecast.llm.queries import PIECE_MODEL, read_table
from lapsecast.llm.secret_scan import scan_secrets
from lapsecast.llm.sharding import ShardSet
from lapsecast.llm.token_counts import count_tokens
from lapsecast.llm.toxicity import fit_toxicity, score_toxicity
from lapsecast.llm.url_filters import apply_url_rules
from lapsecast.session import new_scratch_path
from tests.llm.support import documents, make_df, prose
from tests.support import collect_by_key

# Fake credential used only in tests.
SECRET = "password=4be07a91c3d85f26e1"
CONFLICTING_COLUMNS = [
    "score",
    "label",
    "key",
    "node",
    "row",
    "shard",
    "items",
    "digest",
    "candidates",
    "n_tokens",
    "_metadata",
]
CONFLICTING_COLUMNS += ["_salt", "_crowded"]


def make_labels(docs):
    return docs.selectExpr(
        "doc_id",
        "int(doc_id % 2) AS quality",
        "int(doc_id % 2) AS toxic",
        "label",
        "text",
    )


ROW_PRESERVING_STAGES = {
    "secrets": scan_secrets,
    "quality": lambda docs: score_quality(docs, fit_quality(docs, make_labels(docs))),
    "toxicity": lambda docs: score_toxicity(
        docs, fit_toxicity(docs, make_labels(docs))
    ),
    "shards": lambda docs: ShardSet.write(
        docs, new_scratch_path(docs.sparkSession, "shards"), 3
    ).read(),
    "token_counts": lambda docs: count_tokens(
        docs, resolve_tokenizer_file(PIECE_MODEL)
    ),
    "contamination": lambda docs: find_contamination(
        docs, docs.withColumnRenamed("doc_id", "item_id")
    ),
    "classes": lambda docs: JaccardJoin(docs).classes(),
}


@pytest.fixture(scope="module")
def odd_documents(spark):
    null_row = {"doc_id": None, "text": None, "source": None, "n_chars": None}
    duplicate_row = {"doc_id": 7, "text": f"{prose(1)} {SECRET}"}
    docs = documents(
        spark,
        "",
        " \n",
        "\0🦜",
        prose(2, 30_000),
        "x" * 100_000,
        null_row,
        null_row,
        duplicate_row,
        duplicate_row,
    )
    invalid_utf8_df = docs.limit(1).withColumns(
        {"doc_id": lit(9), "text": expr("CAST(X'61FF62' AS string)")}
    )
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, lit("kept")) | {
        "odd.name": create_map(lit(1), lit(2))
    }
    return docs.union(invalid_utf8_df).withColumns(extra_columns)


@pytest.mark.parametrize(
    "operator", ROW_PRESERVING_STAGES.values(), ids=ROW_PRESERVING_STAGES
)
def test_operator_preserves_rows_on_edge_case_and_empty_input(odd_documents, operator):
    result = operator(odd_documents)
    empty_result = operator(odd_documents.limit(0))
    output_counts, input_counts = (
        Counter(row["doc_id"] for row in df.collect()) for df in (result, odd_documents)
    )
    assert output_counts == input_counts
    assert empty_result.isEmpty() and empty_result.dtypes == result.dtypes


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_preserves_columns_on_edge_case_and_empty_input(
    spark, small_dir, odd_documents, name, stage
):
    result, empty_result = (
        stage(spark, docs, small_dir)
        for docs in (odd_documents, odd_documents.limit(0))
    )
    assert empty_result.isEmpty() and empty_result.dtypes == result.dtypes
    assert result.dtypes == odd_documents.dtypes or stage is corpus_pipeline.encode
    rows = result.collect()
    assert {(row["score"], row["key"], row["row"]) for row in rows} == {("kept",) * 3}
    if stage is corpus_pipeline.keep_good_quality:
        assert all(row["text"].strip() for row in rows)
    else:
        assert len(rows) == (
            6 if stage is corpus_pipeline.keep_one_per_class else 10
        ), name


def test_large_data_paths_preserve_conflicting_columns_with_skewed_keys(
    spark, as_if_huge
):
    docs = documents(spark, *[f"{prose(1)} {SECRET}"] * 9, None).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("kept"))
    )
    benchmark = documents(spark, prose(2, 12)).withColumnRenamed("doc_id", "item_id")
    rules = make_df(spark, "rule string, verdict string", ("net/", "block"))
    for result in (
        corpus_pipeline.redact_credentials(spark, docs, ""),
        find_contamination(docs, benchmark, max_broadcast_bytes=150),
        apply_url_rules(
            docs.withColumn("url", lit("http://a.net/")), rules, max_broadcast_bytes=0
        ),
    ):
        assert [
            [row[name] for name in CONFLICTING_COLUMNS[-2:]] for row in result.collect()
        ] == [["kept"] * 2] * 10


def test_pipeline_drops_or_redacts_bad_documents_and_keeps_clean_ones(
    spark, medium_dir, tmp_path
):
    source_docs = pq.read_table(f"{medium_dir}/documents.parquet").to_pandas()
    labels = pq.read_table(f"{medium_dir}/labels.parquet").to_pandas()
    quality_docs = source_docs.merge(labels).query("quality == 1 and n_chars > 2000")
    digit_free_texts = [
        text
        for text in dict.fromkeys(quality_docs["text"])
        if not any(map(str.isdigit, text))
    ]
    clean, contaminated, with_secret, low_quality = (
        " ".join(text.split()[::-1]) for text in digit_free_texts[::10][:4]
    )
    question = pq.read_table(f"{medium_dir}/benchmark.parquet")["text"][0].as_py()
    injected_texts = [
        clean,
        clean,
        f"{clean} again",
        f"{contaminated} {question}",
        low_quality.upper().replace(" ", "!! "),
    ]
    injected_df = documents(
        spark, *injected_texts, f"{with_secret} {SECRET}"
    ).withColumn("doc_id", col("doc_id") + 10**6)
    read_table(spark, medium_dir, "documents").union(injected_df).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for name in ("labels", "benchmark"):
        read_table(spark, medium_dir, name).write.parquet(f"{tmp_path}/{name}.parquet")

    rows = collect_by_key(corpus_pipeline.run(spark, str(tmp_path)), "doc_id")
    retained_texts = {
        doc_id - 10**6: row["text"] for doc_id, row in rows.items() if doc_id >= 10**6
    }
    assert retained_texts == {0: clean, 5: f"{with_secret} password=[REDACTED]"}
    assert len(rows) > 0.7 * len(source_docs)
    assert all(
        row["parity"] and row["round_trip"] and row["n_chars"] == len(row["text"])
        for row in rows.values()
    )


def test_restarted_pipeline_skips_completed_stages(
    spark, small_dir, tmp_path, monkeypatch
):
    started_stages = []

    def make_stage(name):
        def run_stage(_, docs, __):
            started_stages.append(name)
            if started_stages == list("abcd"):
                raise InterruptedError
            return docs.withColumn("lang", concat("lang", lit(name)))

        return name, run_stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, "abcde")))
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, small_dir, str(tmp_path))
    assert (
        corpus_pipeline.run(spark, small_dir, str(tmp_path))
        .first()["lang"]
        .endswith("abcde")
    )
    assert started_stages == list("abcdde")
