"""Allow or block URLs by pattern rules, using only built-in DataFrame functions.

A rule has the form `host/path`. It matches URLs on that host or any subdomain whose path starts with the rule's path.
`*` matches any characters within the host or within the path. A rule without a host matches every host, and one
without a path matches every path.

Each rule is indexed by its rarest literal token, the one found in the fewest URLs. A URL is only tested against the
regexes of rules indexed by its own tokens, so the cost scales with candidate matches rather than URLs x rules.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    explode_outer,
    flatten,
    from_json,
    get,
    length,
    lit,
    min_by,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    sort_array,
    struct,
    substring_index,
    to_json,
    transform,
    translate,
    when,
)
from pyspark.sql.types import ArrayType

from lapsecast.operators.skew import lookup_join
from lapsecast.session import materialize

ALLOW, BLOCK = "allow", "block"

# About 20,000 typical rules, counting a fixed overhead per rule on top of its text. The index is a few times larger.
MAX_BROADCAST_BYTES = 2**20
_BYTES_PER_RULE = 32

# A token next to a wildcard or at the end of a path prefix may be part of a longer URL token, so it is not literal.
_TOKEN = "[A-Za-z0-9]+"
_LITERAL_TOKEN = f"(?<![A-Za-z0-9*]){_TOKEN}(?=[^A-Za-z0-9*])"

# Added to every URL's tokens, and used as the index key for rules with no literal token.
_CATCH_ALL_TOKEN = ""


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_host_and_path(url: Column) -> dict[str, Column]:
    """Extract the lowercased host (from the first `://` up to `/`, `?` or `#`) and the path (up to `?` or `#`)."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return {"host": _lower_ascii(host), "path": path}


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    return replace(
        regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0"),
        lit("*"),
        lit(wildcard_regex),
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each valid rule to a `regex`, with one row per literal `token` that could serve as its index key."""
    host = _lower_ascii(substring_index("rule", "/", 1))
    path = regexp_extract("rule", "(?s)/.*", 0)
    # Paths are prefix-matched, so the earliest match of each part is sufficient. Atomic groups prevent backtracking.
    path_regex = concat(lit("(?>"), _wildcard_to_regex(path, ")(?>.*?"), lit(")"))
    regex = concat(
        lit("(?s)^"),
        when(host == "", "[^/]*").otherwise(
            concat(lit(r"(?:[^/]*\.)?"), _wildcard_to_regex(host, "[^/]*"))
        ),
        when(path == "", r"(?:/|\z)").otherwise(path_regex),
    )
    literal_tokens = regexp_extract_all(
        concat(host, when(path == "", "/").otherwise(path)), lit(_LITERAL_TOKEN), 0
    )
    return rules.filter((col("rule") != "") & col("verdict").isin(ALLOW, BLOCK)).select(
        "rule",
        "verdict",
        regex.alias("regex"),
        explode_outer(literal_tokens).alias("token"),
    )


def index_rules(rules: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Return each distinct rule with its `regex` and its rarest `token`, according to `urls` in `token_counts`."""
    rarest_token = min_by(
        "token", struct(coalesce("urls", lit(0)), -length("token"), "token")
    )
    return (
        _compile_rules(rules)
        .join(token_counts, "token", "left")
        .groupBy("rule", "verdict", "regex")
        .agg(coalesce(rarest_token, lit(_CATCH_ALL_TOKEN)).alias("token"))
    )


def _url_tokens() -> Column:
    tokens = regexp_extract_all(concat("host", "path"), lit(_TOKEN), 0)
    return array_append(array_distinct(tokens), _CATCH_ALL_TOKEN)


def _count_urls_per_token(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy("token").agg(count("*").alias("urls"))


def _rule_match(entry: Column) -> Column:
    """Return a rank struct if the index entry's rule matches the row's URL, otherwise null. The lowest rank wins."""
    rank = struct(
        -length(entry["rule"]),
        entry["verdict"].alias("verdict"),
        entry["rule"].alias("rule"),
    )
    return when(rlike(concat("host", "path"), entry["regex"]), rank)


def _build_literal_lookup(index: DataFrame, slots: int) -> Callable[[Column], Column]:
    """Embed a small index in the query plan as a literal, and return a function that looks up a token's entries.

    Spark map lookups are linear scans, so the literal is a hash table: an array of `slots` buckets of entries.
    """

    def hash_to_slot(token: Column) -> Column:
        return pmod(F.hash(token), lit(slots))

    entries_by_slot = index.groupBy(hash_to_slot(col("token")).alias("id")).agg(
        collect_list(struct("*")).alias("entries")
    )
    all_slots = index.sparkSession.range(slots).join(entries_by_slot, "id", "left")
    slot = struct("id", coalesce("entries", array()).alias("entries"))
    (table_json,) = all_slots.agg(
        to_json(sort_array(collect_list(slot))["entries"])
    ).first()
    hash_table = from_json(lit(table_json), ArrayType(ArrayType(index.schema)))
    return lambda token: F.filter(
        get(hash_table, hash_to_slot(token)), lambda entry: entry["token"] == token
    )


def _match_rules_inline(
    parsed_df: DataFrame, rules: DataFrame, n_rules: int
) -> DataFrame:
    """Add the best match as `rule`, for rule sets small enough to broadcast. Only token counts are shuffled."""
    tokens = parsed_df.select(explode(_url_tokens()).alias("token"))
    matching_tokens = tokens.join(
        broadcast(_compile_rules(rules).select("token")), "token", "left_semi"
    )
    lookup_entries = _build_literal_lookup(
        index_rules(rules, _count_urls_per_token(matching_tokens)), slots=n_rules + 1
    )
    candidates = flatten(transform(_url_tokens(), lookup_entries))
    return parsed_df.withColumn("rule", array_min(transform(candidates, _rule_match)))


def _match_rules_by_join(parsed_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best match as `rule`, for rule sets of any size.

    Each distinct URL is evaluated once, and hot tokens and URLs are salted.
    """
    tokens = materialize(parsed_df.select("host", "path").distinct()).withColumn(
        "token", explode(_url_tokens())
    )
    index = materialize(index_rules(rules, materialize(_count_urls_per_token(tokens))))
    candidates = lookup_join(tokens, index, ["token"], "inner").withColumn(
        "rule", _rule_match(struct(*index.columns))
    )
    best_matches = (
        candidates.filter("rule IS NOT NULL")
        .groupBy("host", "path")
        .agg(F.min("rule").alias("rule"))
    )
    return lookup_join(parsed_df, materialize(best_matches), ["host", "path"]).select(
        parsed_df["*"], "rule"
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, the best matching `rule`, and the `verdict`.

    `rules` has the columns `rule` and `verdict` (allow or block), and may be of any size. Rule sets up to
    `max_broadcast_bytes` are evaluated without shuffling `pages`; larger ones use a join, with the same result.

    The longest matching rule wins. Ties go to allow rules, then to the first rule in lexicographic order. If no rule
    matches, `rule` is null and the verdict is `default`. A URL that is null or lacks `://` has an empty host and
    path. Rules that are null or empty, or have any other verdict, are ignored. All rows are preserved, including
    duplicates, as are all columns except existing ones named like the four output columns, which are replaced.
    """
    parsed_df = pages.drop("rule", "verdict").withColumns(
        parse_host_and_path(col("url"))
    )
    rules = rules.select("rule", "verdict")
    n_rules, size_bytes = rules.agg(
        count("rule"), F.sum(octet_length("rule") + _BYTES_PER_RULE)
    ).first()
    if (size_bytes or 0) <= max_broadcast_bytes:
        matched_df = _match_rules_inline(parsed_df, rules, n_rules)
    else:
        matched_df = _match_rules_by_join(parsed_df, rules)
    return matched_df.withColumns(
        {"rule": col("rule.rule"), "verdict": coalesce("rule.verdict", lit(default))}
    )


def drop_blocked(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows that `apply_url_rules` allows, including the columns it adds."""
    return apply_url_rules(pages, rules, default, max_broadcast_bytes).filter(
        col("verdict") == ALLOW
    )
