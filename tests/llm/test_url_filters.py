import random
from fnmatch import fnmatchcase

import pytest

from lapsecast.llm.url_filters import (
    ALLOW,
    BLOCK,
    MAX_BROADCAST_BYTES,
    drop_blocked,
    index_rules,
    apply_url_rules,
)
from tests.llm.support import make_df
from tests.support import collect_by_key

RULE_SCHEMA = "rule string, verdict string"
PAGE_SCHEMA = "page_id long, url string"

parametrize_join_strategy = pytest.mark.parametrize(
    "bound", [MAX_BROADCAST_BYTES, -1], ids=["in_place", "joined"]
)


def collect_url_verdicts(spark, rules, urls, **options):
    pages_df = make_df(spark, PAGE_SCHEMA, *enumerate(urls))
    rows = collect_by_key(
        apply_url_rules(pages_df, make_df(spark, RULE_SCHEMA, *rules), **options),
        "page_id",
    )
    return [rows[page_id] for page_id in range(len(urls))]


@parametrize_join_strategy
def test_extracts_host_and_path_from_raw_url(spark, bound):
    expected = {
        "https://WWW.Example.NET/En/a?b=c#d": ("www.example.net", "/En/a"),
        "x://É.net:80?/p": ("É.net:80", ""),
        "a://b#://c/d": ("b", ""),
        "file:///a\nb": ("", "/a\nb"),
        "example.net/en/": ("", ""),
        "": ("", ""),
        None: ("", ""),
    }
    rows = collect_url_verdicts(spark, [], list(expected), max_broadcast_bytes=bound)
    assert [(row["host"], row["path"]) for row in rows] == list(expected.values())


@parametrize_join_strategy
def test_longest_rule_takes_precedence_and_allow_breaks_ties(spark, bound):
    rules = [
        ("net/", BLOCK),
        ("a.net/en/", ALLOW),
        ("b.net/x", BLOCK),
        ("net/x.y", ALLOW),
        ("net/", BLOCK),
    ]
    rules += [(None, BLOCK), ("", BLOCK), ("org/", None), ("org/", "maybe")]
    expected = {
        "x://m.a.net/en/1": ("a.net/en/", ALLOW),
        "x://ma.net/en/1": ("net/", BLOCK),
        "x://b.net/x.y": ("net/x.y", ALLOW),
        "x://b.net/x-y": ("b.net/x", BLOCK),
        "x://a.net": (None, BLOCK),
        "x://a.org/net/": (None, BLOCK),
        f"x://a.net/{'long/' * 50_000}": ("net/", BLOCK),
    }
    rows = collect_url_verdicts(
        spark, rules, list(expected), default=BLOCK, max_broadcast_bytes=bound
    )
    assert [(row["rule"], row["verdict"]) for row in rows] == list(expected.values())


@parametrize_join_strategy
def test_indexed_lookup_matches_brute_force(spark, either_size, bound):
    rng = random.Random(3)

    def join_random(parts, separator, max_parts):
        return separator.join(rng.choices(parts, k=rng.randint(1, max_parts)))

    literals = ["a", "ab", "b-c", "é"]
    globs = ["a", "ab", "b-c", "é", "*", "a*", "*c"]
    urls = [
        f"x://{join_random(literals, '.', 3)}/{join_random(literals, '/', 3)}"
        for _ in range(300)
    ]
    patterns = [
        (join_random(globs, ".", 3), f"/{join_random(globs, '/', 3)}")
        for _ in range(60)
    ] + [("", "/é"), ("ab.é", "")]
    for row in collect_url_verdicts(
        spark,
        [(host + path, BLOCK) for host, path in patterns],
        urls,
        max_broadcast_bytes=bound,
    ):
        matching_rules = [
            host + path
            for host, path in patterns
            if fnmatchcase(f".{row['host']}", f"*.{host or '*'}")
            and fnmatchcase(row["path"], f"{path}*")
        ]
        assert row["rule"] == min(
            matching_rules, key=lambda rule: (-len(rule), rule), default=None
        )


def test_multiple_wildcards_avoid_catastrophic_backtracking(spark):
    urls = [f"x://a.net/{'ab' * 50_000}{suffix}" for suffix in ("", "z")]
    assert [
        row["verdict"]
        for row in collect_url_verdicts(spark, [("net/*a*b*a*b*z", BLOCK)], urls)
    ] == [ALLOW, BLOCK]


def test_rule_is_indexed_by_its_rarest_literal_token(spark):
    token_counts_df = make_df(
        spark, "token string, urls long", ("com", 900), ("shop", 50), ("ads", 5)
    )
    expected = {
        "shop.com/ads/": "ads",
        "shop.com/ads": "shop",
        "ads*.com/": "com",
        "unseen.com": "unseen",
        "*/ads*": "",
    }
    index_df = index_rules(
        make_df(spark, RULE_SCHEMA, *[(rule, BLOCK) for rule in expected]),
        token_counts_df,
    )
    assert dict(index_df.select("rule", "token").collect()) == expected


def test_applies_thousands_of_rules_without_a_shuffle(spark):
    rules_df = spark.range(5_000).selectExpr(
        "concat('site', id, '.com/ads/') AS rule", f"'{BLOCK}' AS verdict"
    )
    pages_df = spark.range(8_000).selectExpr(
        "concat('x://www.site', id, '.com/ads/1') AS url", "'<p>' AS html"
    )
    allowed_df = drop_blocked(pages_df, rules_df)
    plan = allowed_df._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Exchange", "Join", "from_json"))
    assert allowed_df.count() == 3_000


@parametrize_join_strategy
def test_handles_duplicates_null_ids_column_name_collisions_and_empty_input(
    spark, bound
):
    rows = [(None, "x://a.net/", 1, 2, 3)] * 2 + [(1, "x://a.org/", 1, 2, 3)] * 2
    pages_df = make_df(spark, f"{PAGE_SCHEMA}, rule int, host int, token int", *rows)
    rules_df = make_df(spark, RULE_SCHEMA, ("net/", BLOCK))
    verdicts_df = apply_url_rules(pages_df, rules_df, ALLOW, bound)
    assert (
        sorted(verdicts_df.select("verdict", "token").collect())
        == [(ALLOW, 3)] * 2 + [(BLOCK, 3)] * 2
    )
    assert "Python" not in verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert (
        drop_blocked(pages_df, rules_df, ALLOW, bound)
        .select("page_id", "host")
        .collect()
        == [(1, "a.org")] * 2
    )
    assert apply_url_rules(pages_df.limit(0), rules_df, ALLOW, bound).isEmpty()
