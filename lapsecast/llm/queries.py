"""Predefined reports on a folder of Parquet tables: `documents`, `labels`, `benchmark`, `pages` and `embeddings`."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    floor,
    inline,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from lapsecast.llm.alignment import COUNT_COLUMNS, AlignmentIndex
from lapsecast.llm.decontamination import find_contamination
from lapsecast.llm.jaccard_join import JaccardJoin
from lapsecast.llm.piece_codec import encode_texts
from lapsecast.llm.piece_model import resolve_tokenizer_file
from lapsecast.llm.quality import fit_quality, score_quality
from lapsecast.llm.repeats import RepeatIndex, remove_repeats
from lapsecast.llm.secret_scan import KNOWN_FORMAT_DETECTORS, LIVE, scan_secrets
from lapsecast.llm.sharding import ShardSet, with_shard
from lapsecast.llm.token_counts import count_tokens
from lapsecast.llm.token_groups import TokenizerPair
from lapsecast.llm.toxicity import fit_toxicity, score_toxicity
from lapsecast.llm.url_filters import ALLOW, BLOCK, apply_url_rules
from lapsecast.llm.vector_codes import ProductQuantizer, save_codebooks
from lapsecast.llm.vector_search import is_finite_vector, top_k_search
from lapsecast.operators.skew import lookup_join, repartition_if_small
from lapsecast.session import materialize, new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL_MODEL = "byte_bpe_50k.json"
URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(
    spark: SparkSession, folder: str, rules: dict[str, str] = URL_RULES
) -> DataFrame:
    """Return each page's host, path, longest matching rule, and whether it is allowed or blocked."""
    rule_structs = array(
        *[struct(lit(rule), lit(verdict)) for rule, verdict in rules.items()]
    )
    rules_df = spark.range(1, numPartitions=1).select(
        inline(rule_structs.cast("array<struct<rule string, verdict string>>"))
    )
    return apply_url_rules(
        read_table(spark, folder, "pages").select("page_id", "url"), rules_df
    ).drop("url")


def nearest_vectors(
    spark: SparkSession, folder: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Return the top `k` other vectors by inner product for each vector whose id is a multiple of `query_every`.

    Components are first scaled by 1024 and floored, so the scores are exact integers.
    """
    vectors = read_table(spark, folder, "embeddings").filter(
        is_finite_vector(col("embedding"))
    )
    quantised = transform(
        "embedding", lambda component: floor(component.cast("double") * 1024)
    )
    corpus = vectors.select("vec_id", quantised.alias("embedding"))
    return top_k_search(corpus.filter(col("vec_id") % query_every == 0), corpus, k)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per document, the secret count for each known format, a digest of those secrets' spans, all spans as
    `kind:start:end`, their verdicts in the same order, and how many look live. Each source is treated as an owner.

    A span covers the whole match, so the span of an assignment starts at the variable name.
    """

    def to_sortable_struct(secret: Column, index: Column) -> Column:
        fields = [secret[name].alias(name) for name in ("kind", "end", "verdict")]
        return struct(
            secret["match_start"].alias("start"), index.alias("index"), *fields
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    kinds = [detector.kind for detector in KNOWN_FORMAT_DETECTORS]
    scanned = scan_secrets(read_table(spark, folder, "documents"))
    return scanned.withColumn(
        "secrets", sort_array(transform("secrets", to_sortable_struct))
    ).select(
        "doc_id",
        *[size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        array_join("secrets.verdict", ",").alias("verdicts"),
        size(F.filter("secrets", lambda secret: secret["verdict"] == LIVE))
        .cast("long")
        .alias("n_live"),
    )


def _is_held_out(folds: int, fold: int) -> Column:
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % folds == fold, lit(False)
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, detail_col: str
) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, detail_col
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality. One of three folds is marked `held_out` and excluded from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_held_out(folds=3, fold=1)
    model = fit_quality(docs, read_table(spark, folder, "labels").filter(~held_out))
    return _select_predictions(score_quality(docs, model), held_out, "focus")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity. One of five folds is marked `held_out` and excluded from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_held_out(folds=5, fold=0)
    model = fit_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out))
    return _select_predictions(score_toxicity(docs, model), held_out, "offending")


def _read_texts_to_tokenize(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, folder, "documents").select("doc_id", "text"), "doc_id"
    )


def encoded_documents(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token ids, and whether they were verified and round-trip to the original text."""
    return encode_texts(
        _read_texts_to_tokenize(spark, folder),
        resolve_tokenizer_file(PIECE_MODEL, tokenizer_dir),
    ).drop("text")


def document_shards(
    spark: SparkSession, folder: str, shards: int = 24, path: str | None = None
) -> DataFrame:
    """Write the documents to shards, read them back, and report each one's location and its shard under `shards + 1`.
    `size` includes eight bytes for the id, and `law` records that shard assignment depends only on the key. If no
    `path` is given, the shards are written to a scratch directory."""
    shard_set = ShardSet.write(
        read_table(spark, folder, "documents"),
        path or new_scratch_path(spark, "shards"),
        shards,
    )
    content = coalesce("text", lit("")).cast("binary")
    report = shard_set.read().select(
        "doc_id",
        (F.length(content).cast("long") + 8).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
    )
    return with_shard(report, shards + 1, name="grown_shard")


def token_counts(
    spark: SparkSession,
    folder: str,
    limit: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context window of `limit` tokens."""
    counts = count_tokens(
        _read_texts_to_tokenize(spark, folder),
        resolve_tokenizer_file(PIECE_MODEL, tokenizer_dir),
    )
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word count, words overlapping the benchmark, and a count and digest of matched items."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(
            array_join(array_sort(col("items").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return JaccardJoin(read_table(spark, folder, "documents")).classes()


def repeated_strings(spark: SparkSession, folder: str, length: int = 100) -> DataFrame:
    """Report each document's size, the bytes and spans removed as repeats of `length`, and a digest of the rest."""
    annotated = RepeatIndex(
        read_table(spark, folder, "documents").select("doc_id", "text"), length
    ).annotated()
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return annotated.select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def documents_without_repeats(
    spark: SparkSession, folder: str, length: int = 100
) -> DataFrame:
    """Return the documents with all columns, removing every `length`-byte substring that also occurs earlier."""
    return remove_repeats(read_table(spark, folder, "documents"), length)


def token_alignments(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report, per document, the byte-level and SentencePiece token counts, alignment group and link counts, how
    frequent those links are in the corpus, and a digest of the groups (empty if there are no tokens).
    """
    tokenizers = TokenizerPair(
        *[
            resolve_tokenizer_file(name, tokenizer_dir)
            for name in (BYTE_LEVEL_MODEL, PIECE_MODEL)
        ]
    )
    digest = expr("IF(groups = '', '', sha2(groups, 256))")
    scores = AlignmentIndex(
        _read_texts_to_tokenize(spark, folder), tokenizers, digest
    ).scores()
    return scores.select(
        "doc_id",
        *COUNT_COLUMNS,
        "n_best",
        "count_sum",
        col("groups").alias("groups_sha256"),
    )


def vector_codes(
    spark: SparkSession, folder: str, path: str | None = None
) -> DataFrame:
    """Return each vector's 16-byte code, its squared error, the total error for its label, and a digest of the
    codebooks. Null labels form a single group. If `path` is given, the codebooks are saved there.
    """
    quantizer = ProductQuantizer(
        read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    )
    codebooks = quantizer.train()
    if path:
        save_codebooks(spark, path, codebooks)
    encoded = materialize(quantizer.encode(codebooks)).withColumn(
        "label", array("label")
    )
    label_errors = materialize(
        encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    return lookup_join(encoded, label_errors, ["label"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )
