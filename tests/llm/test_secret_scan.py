import hashlib
import random
import re

import pyarrow.parquet as pq

from lapsecast.llm.queries import secret_findings
from lapsecast.llm.secret_scan import (
    EXAMPLE,
    LIVE,
    PLACEHOLDER,
    OwnershipConfig,
    redact_secrets,
    scan_secrets,
)
from tests.llm.support import documents
from tests.support import collect_by_key

# Fake credentials for testing; none of them grants access to anything.
ACCESS_KEY = "AKIA" + "Q7RT2MZP4WXN8B5C"
HEX_KEY = "9f3a7c1e5b08d264"
OPAQUE_KEY = "zX7kQ2mV9pL4tR8nW3yJ6hG5"


def reference_secret_spans(text):
    patterns = {
        "assign": (
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            12,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 18),
        "hex": ("([0-9a-f]+)", 16),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_report_matches_reference_regexes(spark, medium_dir, tmp_path):
    fragments = [
        "Token",
        "secret",
        "API_KEY",
        "ſecret",
        "=",
        " = ",
        ':"',
        "'",
        "é🦜 ",
        "\n",
    ]
    fragments += ["AKIA", ACCESS_KEY, HEX_KEY, "x"]
    fuzzed_texts = [
        "".join(random.Random(seed).choices(fragments, k=30)) for seed in range(200)
    ]
    texts = [
        None,
        "",
        *fuzzed_texts,
        *pq.read_table(f"{medium_dir}/documents.parquet")["text"].to_pylist(),
    ]
    documents(spark, *texts).write.parquet(f"{tmp_path}/documents.parquet")
    report = collect_by_key(secret_findings(spark, str(tmp_path)), "doc_id")
    assert len(report) == len(texts)
    for doc_id, row in report.items():
        spans = reference_secret_spans(texts[doc_id])
        expected = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("opaque")
        ] == expected
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )


def test_assignment_span_starts_at_variable_name_and_precedes_nested_key_span(
    spark, tmp_path
):
    docs_df = documents(
        spark, f'🦜 Token = "{HEX_KEY}" apikey:{ACCESS_KEY} password=short'
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    (row,) = secret_findings(spark, str(tmp_path)).collect()
    assert row["spans"] == "assign:2:27,hex:11:27,assign:29:56,access:36:56"
    assert row["base_sha256"] == hashlib.sha256(row["spans"].encode()).hexdigest()


def make_corpus_with_owners(spark):
    """Build a corpus with keys shared by many owners, keys reused by a single owner, and a placeholder password."""
    owners = enumerate(("a", "a", "b", "c", None))
    shared = [
        {"text": f"use {ACCESS_KEY} or {OPAQUE_KEY}{'!' * page}", "source": owner}
        for page, owner in owners
    ]
    private = [
        {"text": f"é token: {HEX_KEY}, {OPAQUE_KEY[::-1]}!{'!' * page}", "source": "a"}
        for page in range(6)
    ]
    return documents(
        spark, *shared, *private, "password=changeme-please", "nothing here", None
    )


def test_ownership_distinguishes_example_from_live_credentials(spark, either_size):
    rows = collect_by_key(scan_secrets(make_corpus_with_owners(spark)), "doc_id")

    def summarize(doc_id):
        return [
            (hit["kind"], hit["n_owners"], hit["n_repositories"], hit["verdict"])
            for hit in rows[doc_id]["secrets"]
        ]

    assert summarize(0) == [("access", 4, 5, EXAMPLE)]
    assert summarize(5) == [(kind, 1, 6, LIVE) for kind in ("assign", "hex", "opaque")]
    assert summarize(11) == [("assign", 1, 1, PLACEHOLDER)]
    assert summarize(12) == summarize(13) == []
    assert (
        rows[5]["secrets"][0]["digest"] == hashlib.sha256(HEX_KEY.encode()).hexdigest()
    )


def test_secret_in_mirrored_pages_stays_live_unless_mirrors_are_configured_as_repositories(
    spark,
):
    docs_df = documents(
        spark, *[{"text": f"token: {HEX_KEY}", "source": source} for source in "aabbc"]
    )
    for ownership, expected in (
        (OwnershipConfig(), (1, 1, LIVE)),
        (OwnershipConfig(repository="doc_id"), (3, 5, EXAMPLE)),
    ):
        secrets_df = scan_secrets(docs_df, ownership).selectExpr("inline(secrets)")
        assert secrets_df.select(
            "n_owners", "n_repositories", "verdict"
        ).distinct().collect() == [expected]


def test_duplicate_rows_do_not_inflate_counts_and_ownership_columns_are_configurable(
    spark,
):
    docs_df = documents(
        spark,
        *[
            {"doc_id": None, "text": ACCESS_KEY, "source": source}
            for source in "aaabbb"
        ],
    )
    rows = scan_secrets(
        docs_df, OwnershipConfig(owner="lang", repository="source")
    ).collect()
    assert [
        (row["secrets"][0]["n_owners"], row["secrets"][0]["n_repositories"])
        for row in rows
    ] == [(1, 2)] * 6


def test_redacts_all_secrets_except_examples_and_updates_n_chars(spark):
    rows = collect_by_key(
        redact_secrets(make_corpus_with_owners(spark), replacement="#"), "doc_id"
    )
    assert [rows[doc_id]["text"] for doc_id in (0, 5, 11, 12, 13)] == [
        f"use {ACCESS_KEY} or {OPAQUE_KEY}",
        "é token: #, #!",
        "password=#",
        "nothing here",
        None,
    ]
    assert len(rows) == 14 and all(
        row["n_chars"] == len(row["text"] or "") for row in rows.values()
    )


def test_redacting_long_key_list_preserves_separators(spark):
    # The checksums are randomly generated test data.
    rng = random.Random(0)
    separator = "\ufeff🦜 é\n"
    listing = separator.join(f"{rng.getrandbits(128):032x}" for _ in range(40_000))
    (row,) = redact_secrets(
        documents(spark, separator + listing), replacement="#"
    ).collect()
    assert row["text"] == f"{separator}#" * 40_000
