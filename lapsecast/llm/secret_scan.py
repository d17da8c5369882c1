"""Detect credentials in text and use ownership counts to distinguish live secrets from copied examples.

Regex patterns only identify candidates. A value shared by many owners across many repositories was copied from a
tutorial or a test fixture, while a high-entropy value confined to its owner is probably still valid. Candidates are
therefore hashed, and the hashes are counted across the whole corpus.
"""

import hashlib
import math
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_list,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from lapsecast.llm.arrays import lists_from_segment_ids, make_struct_array
from lapsecast.llm.spans import replace_spans
from lapsecast.llm.tasks import sanitized_text, with_kernel_columns, replace_text
from lapsecast.operators.skew import lookup_join
from lapsecast.session import materialize

EXAMPLE = "example"
LIVE = "live"
PLACEHOLDER = "placeholder"


class Detector(NamedTuple):
    """A regex whose only capture group is the secret.

    Matches are leftmost and non-overlapping. Values shorter than `least_length` are dropped.
    """

    kind: str
    pattern: str
    least_length: int


KNOWN_FORMAT_DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    Detector("access", "(AKIA[A-Z0-9]+)", 18),
    Detector("hex", "([0-9a-f]{16,})", 16),
)

# Fallback for other long alphanumeric strings. The format is weak evidence, so only live matches are reported.
OPAQUE_TOKEN_DETECTOR = Detector("opaque", "([A-Za-z0-9+_-]{24,})", 24)

_DETECTORS = (*KNOWN_FORMAT_DETECTORS, OPAQUE_TOKEN_DETECTOR)
_MIXED_ALPHANUMERIC_PATTERN = re.compile("(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])")
_PLACEHOLDER_PATTERN = re.compile(
    "example|sample|dummy|changeme|placeholder|your|xxxx|123456", re.IGNORECASE
)
_MIN_ENTROPY_BITS_PER_CHAR = 2.5

_CANDIDATES_SCHEMA = """candidates array<struct<
    start int, end int, match_start int, kind string, digest string, looks_random boolean>>"""
_CANDIDATE_ARROW_TYPE = pa.struct(
    dict.fromkeys(("start", "end", "match_start"), pa.int32())
    | {"kind": pa.string(), "digest": pa.string(), "looks_random": pa.bool_()}
)


@dataclass(frozen=True)
class OwnershipConfig:
    """Ownership column names and the thresholds for classifying a value as an example.

    Without a `repository` column, each distinct text counts as one repository, attributed to its minimum owner
    value. This prevents mirrors of a page that leaks a key from getting that key classified as an example.
    """

    owner: str = "source"
    repository: str | None = None
    example_owners: int = 3
    example_repositories: int = 5


def _looks_random(value: str) -> bool:
    entropy = sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    ) / len(value)
    return entropy >= _MIN_ENTROPY_BITS_PER_CHAR and not _PLACEHOLDER_PATTERN.search(
        value
    )


def _find_text_candidates(text: str) -> list[tuple]:
    candidates = []
    matched_mask = np.zeros(len(text), bool)
    for detector in _DETECTORS:
        for match in re.finditer(detector.pattern, text, re.ASCII):
            value, (start, end) = match[1], match.span(1)
            if len(value) < detector.least_length:
                continue
            if detector is OPAQUE_TOKEN_DETECTOR and (
                matched_mask[start:end].any()
                or not _MIXED_ALPHANUMERIC_PATTERN.match(value)
            ):
                continue
            matched_mask[start:end] = True
            digest = hashlib.sha256(value.encode()).hexdigest()
            candidates.append(
                (start, end, match.start(), detector.kind, digest, _looks_random(value))
            )
    return sorted(candidates, key=lambda candidate: candidate[0])


def _find_candidates(texts: pa.Array) -> pa.StructArray:
    # Prefilter with one Arrow regex pass so that most texts skip the slower search for match positions.
    has_match = pc.match_substring_regex(
        texts, "|".join(detector.pattern for detector in _DETECTORS)
    )
    row_indices = pc.indices_nonzero(has_match).to_pylist()
    matches_per_row = [
        _find_text_candidates(texts[row_index].as_py()) for row_index in row_indices
    ]
    segment_ids = np.repeat(row_indices, [len(matches) for matches in matches_per_row])
    candidates = pa.array(
        [candidate for matches in matches_per_row for candidate in matches],
        _CANDIDATE_ARROW_TYPE,
    )
    return make_struct_array(
        candidates=lists_from_segment_ids(segment_ids, len(texts), candidates)
    )


def _scan_documents(
    docs: DataFrame, passthrough_col: Column, ownership: OwnershipConfig
) -> DataFrame:
    repository = (
        col(ownership.repository)
        if ownership.repository
        else xxhash64(sanitized_text())
    )
    ownership_cols = col(ownership.owner).alias("owner"), repository.alias("repository")
    input_df = docs.select(
        passthrough_col.alias("carried"),
        *ownership_cols,
        sanitized_text().alias("text")
    )
    return with_kernel_columns(
        input_df, _find_candidates, _CANDIDATES_SCHEMA, col("text")
    ).drop("text")


def _stored(scanned_df: DataFrame) -> DataFrame:
    """Add a surrogate row ID and materialize to keep it stable, since document IDs may be null or duplicated."""
    return materialize(scanned_df.withColumn("row", monotonically_increasing_id()))


def _count_owners_and_repositories(
    occurrences_df: DataFrame, ownership: OwnershipConfig
) -> DataFrame:
    """Count distinct owners and repositories per `digest`. Each step is partially aggregated before its shuffle."""
    if ownership.repository:
        repositories_df = occurrences_df.select(
            "digest", "owner", "repository"
        ).distinct()
    else:
        repositories_df = occurrences_df.groupBy("digest", "repository").agg(
            F.min("owner").alias("owner")
        )
    per_owner_df = repositories_df.groupBy("digest", "owner").count()
    return per_owner_df.groupBy("digest").agg(
        F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )


def _judged(materialized_df: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Classify the candidates and return `carried` and `secrets` for each materialized row that has any."""
    flagged_df = materialized_df.filter(size("candidates") > 0)
    occurrences_df = flagged_df.select(
        "row", "owner", "repository", posexplode("candidates")
    ).select("*", "col.*")
    counts_df = lookup_join(
        occurrences_df.drop("col"),
        materialize(_count_owners_and_repositories(occurrences_df, ownership)),
        ["digest"],
    )

    n_owners = col("n_owners")
    n_repositories = col("n_repositories")
    is_example = (n_owners >= ownership.example_owners) & (
        n_repositories >= ownership.example_repositories
    )
    verdict = (
        when(is_example, EXAMPLE).when(col("looks_random"), LIVE).otherwise(PLACEHOLDER)
    )
    secret = struct(
        "kind",
        "start",
        "end",
        "match_start",
        "digest",
        n_owners,
        n_repositories,
        verdict.alias("verdict"),
    )
    reported_secret = when(
        (col("kind") != OPAQUE_TOKEN_DETECTOR.kind) | (verdict == LIVE),
        struct("pos", secret.alias("secret")),
    )
    secrets_df = counts_df.groupBy("row").agg(
        array_sort(collect_list(reported_secret))["secret"].alias("secrets")
    )
    return flagged_df.join(secrets_df, "row").select("carried", "secrets")


def scan_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return each row's `doc_id` and `secrets`, with secrets sorted by start offset and then by detector order.

    Each secret has a `kind`, a `start` and exclusive `end` in code points, the SHA-256 `digest` of its value, the
    `n_owners` and `n_repositories` containing that value across `docs`, and a `verdict`: example if widely copied,
    otherwise live if it looks random, otherwise placeholder. Texts are read once and never shuffled or materialized.
    `start` is the offset of the value and `match_start` that of the full match (the name, for an assignment).

    Null and empty texts have no secrets. Null owners count as one owner, and an owner's null repositories as one
    repository. Rows with null or duplicate IDs each get their own result, and duplicate rows do not inflate counts.
    """
    materialized_df = _stored(_scan_documents(docs, col("doc_id"), ownership))
    classified_df = _judged(materialized_df, ownership)
    clean_df = materialized_df.filter(size("candidates") == 0).select(
        "carried", array().alias("secrets")
    )
    return classified_df.unionByName(clean_df).withColumnRenamed("carried", "doc_id")


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    verdicts: tuple[str, ...] = (LIVE, PLACEHOLDER),
    replacement: str = "[REDACTED]",
) -> DataFrame:
    """Redact secrets whose `scan_secrets` verdict is in `verdicts`, preserving all rows and columns.

    By default only examples are left intact, since a placeholder may be a real but weak password. Overlapping
    secrets are merged into one replacement, and null texts stay null. Texts are read twice so that only those with
    candidates are shuffled.
    """
    scanned_df = _scan_documents(docs, struct("*"), ownership)
    classified_df = _judged(
        _stored(scanned_df.filter(size("candidates") > 0)), ownership
    )
    secrets_to_redact = F.filter(
        "secrets", lambda secret: secret["verdict"].isin(*verdicts)
    )
    redacted_text = replace_spans(col("carried.text"), secrets_to_redact, replacement)
    redacted_df = classified_df.select(
        col("carried").withField("text", redacted_text).alias("carried")
    ).select("carried.*")
    return replace_text(redacted_df, col("text")).union(
        scanned_df.filter(size("candidates") == 0).select("carried.*")
    )
