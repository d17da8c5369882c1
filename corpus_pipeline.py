"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, secret redaction and tokenization.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the Parquet tables
`documents`, `labels` and `benchmark`. The tokenizer is read from `$TOKENIZER_DIR`.

Every stage processes full texts of any length, returns empty output for empty input, and preserves all columns,
including nulls and extra columns. Only the last stage adds columns, overwriting any with the same names.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT [--work FOLDER]
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from lapsecast.llm.decontamination import decontaminate
from lapsecast.llm.jaccard_join import JaccardJoin
from lapsecast.llm.piece_codec import encode_texts
from lapsecast.llm.piece_model import resolve_tokenizer_file
from lapsecast.llm.quality import drop_low_quality, fit_quality
from lapsecast.llm.queries import PIECE_MODEL, read_table
from lapsecast.llm.secret_scan import redact_secrets
from lapsecast.session import get_spark, new_scratch_path, scratch_scope
from lapsecast.storage.snapshots import SnapshotStore


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below 0.5 on a quality classifier trained on the labelled documents in `sf_dir`.

    Null, empty and blank texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    model = fit_quality(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, model)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each cluster (nulls last).

    Identical rows count as duplicates, and all null, empty and blank texts form a single cluster.
    """
    return JaccardJoin(docs).deduplicated()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark, since the text around a question often leaks its answer.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets except widely copied example values, and update `n_chars`.

    All rows are kept, null texts stay null, and all null sources count as one owner. A value's prevalence is measured
    on `docs` only, excluding documents dropped earlier, which can only make it less likely to count as an example.
    """
    return redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ids, verified and decoded back to text.

    All rows are kept; null and empty texts have no tokens.
    """
    return encode_texts(docs, resolve_tokenizer_file(PIECE_MODEL))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_per_class),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_credentials),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each stage's output as Parquet in `work`.

    Rerunning with the same `work` directory skips completed stages, so use a new one when the input tables change.
    By default, stage outputs are written to a scratch path in the shared directory.
    """
    stage_store = SnapshotStore(
        spark, work or new_scratch_path(spark, "pipeline"), "stage"
    )
    docs = read_table(spark, sf_dir, "documents")
    source_path = sf_dir
    for name, stage in STAGES:
        snapshot = stage_store.find(name)
        if snapshot is None or snapshot.manifest["source"] != source_path:
            with scratch_scope(spark), stage_store.publishing(name) as staged:
                stage(spark, docs, sf_dir).write.parquet(staged.path)
                staged.manifest = {"source": source_path}
        source_path = stage_store.get(name).path
        docs = spark.read.parquet(source_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder for the encoded documents")
    parser.add_argument(
        "--work",
        help="a folder that keeps each stage's result, so that a stopped run can resume",
    )
    options = parser.parse_args()
    session = get_spark()
    with scratch_scope(session):
        run(session, options.tables, options.work).write.parquet(options.output)
