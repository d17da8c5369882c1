import pytest

from lapsecast.llm import queries, sql
from lapsecast.llm.__main__ import main
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    queries.url_verdicts: sql.URL_VERDICTS,
    queries.nearest_vectors: sql.NEAREST_VECTORS,
    queries.benchmark_overlap: sql.BENCHMARK_OVERLAP,
    queries.repeated_strings: sql.REPEATED_STRINGS,
    queries.vector_codes: sql.VECTOR_CODES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, medium_dir, query):
    assert_matches_sql(query(spark, medium_dir), SQL_BY_QUERY[query], medium_dir)


def test_cli_writes_report(spark, small_dir, tmp_path):
    main(["benchmark_overlap", small_dir, f"{tmp_path}/report"], spark)
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/report"), sql.BENCHMARK_OVERLAP, small_dir
    )


def test_cli_writes_shards_next_to_report(spark, small_dir, tmp_path):
    main(["document_shards", small_dir, f"{tmp_path}/report"], spark)
    files = [
        str(path) for path in (tmp_path / "report-shards").rglob("shard=*/*.parquet")
    ]
    assert (
        spark.read.parquet(*files).count()
        == spark.read.parquet(f"{tmp_path}/report").count()
        > 0
    )


def test_cli_writes_documents_with_duplicate_substrings_removed(spark, tmp_path):
    passage = " ".join(map(str, range(60)))
    rows = [(1, f"({passage})", "web"), (2, f"[{passage}]", "books"), (3, None, "web")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    main(["documents_without_repeats", str(tmp_path), f"{tmp_path}/cleaned"], spark)
    assert sorted(spark.read.parquet(f"{tmp_path}/cleaned").collect()) == [
        rows[0],
        (2, "[]", "books"),
        rows[2],
    ]
