"""Independent DuckDB SQL reference implementations of selected corpus queries, over views named after the tables.

The queries use brute-force all-pairs comparisons, so they are simple but only suitable for small datasets.
"""

import string


def _lower_ascii(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


URL_VERDICTS = f"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES
    ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), located AS (
    SELECT page_id, {_lower_ascii("split_part(place, '/', 1)")} AS host, place[length(host) + 1:] AS path
    FROM (SELECT page_id, split_part(split_part(rest, '?', 1), '#', 1) AS place
          FROM (SELECT page_id, if(contains(url, '://'), url[strpos(url, '://') + 3:], '') AS rest FROM pages))
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""

_WORDS = rf"""regexp_extract_all({_lower_ascii("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""


def _ten_word_windows_sql(table: str, key: str) -> str:
    return f"""
SELECT {key}, place, word, n_words,
       string_agg(word, ' ') OVER (PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS phrase
FROM (SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
      FROM (SELECT {key}, {_WORDS} AS words FROM {table}))
"""


BENCHMARK_OVERLAP = f"""
WITH windows AS (
    SELECT *, least(n_words, 10) AS width FROM ({_ten_word_windows_sql("benchmark", "item_id")})
    WHERE place + width <= n_words + 1
), hits AS (
    SELECT doc_id, item_id, unnest(range(d.place, d.place + width)) AS place
    FROM ({_ten_word_windows_sql("documents", "doc_id")}) d
    JOIN windows w ON d.word = w.word AND starts_with(d.phrase || ' ', w.phrase || ' ')
), per_document AS (
    SELECT doc_id, count(DISTINCT place) AS hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len({_WORDS}) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM documents LEFT JOIN per_document USING (doc_id)
"""


REPEATED_STRINGS = """
WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(coalesce(text, '')) AS n_bytes FROM documents
), positions AS (
    SELECT doc_id, place, encode(digits)[2 * place + 1:2 * place + 200] AS ahead
    FROM (SELECT doc_id, digits, unnest(range(n_bytes)) AS place FROM texts)
), judged AS (
    SELECT doc_id, place, decode(ahead[1:2]) AS byte,
           octet_length(ahead) = 200 AND row_number() OVER (PARTITION BY ahead ORDER BY doc_id, place) > 1 AS repeats
    FROM positions
), covered AS (
    SELECT *, bool_or(repeats) OVER (so_far ROWS 99 PRECEDING) AS removed,
           bool_or(repeats) OVER (so_far ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM judged WINDOW so_far AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND follows_removed IS NOT true) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id, n_bytes
"""


def _nearest_centroids_sql(codebooks: str) -> str:
    return f"""
SELECT vec_id, part, entry, sum((value - centre) * (value - centre)) AS distance
FROM components JOIN {codebooks} USING (part, axis) GROUP BY vec_id, part, entry
QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
"""


def _update_centroids_sql(codebooks: str) -> str:
    return f"""
SELECT part, entry, axis, coalesce(mean, centre) AS centre
FROM {codebooks} LEFT JOIN (
    SELECT part, entry, axis, floor(sum(value) / count(*))::BIGINT AS mean
    FROM ({_nearest_centroids_sql(codebooks)}) JOIN components USING (vec_id, part) GROUP BY ALL
) USING (part, entry, axis)
"""


VECTOR_CODES = f"""
WITH kept AS (
    SELECT *, row_number() OVER (ORDER BY vec_id) - 1 AS place
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), components AS (
    SELECT vec_id, place, position // width AS part, position % width AS axis, floor(256 * x::DOUBLE)::BIGINT AS value
    FROM (SELECT *, unnest(embedding) AS x, unnest(range(len(embedding))) AS position, len(embedding) // 16 AS width
          FROM kept)
), initial AS (SELECT part, place AS entry, axis, value AS centre FROM components WHERE place < 64
), once AS ({_update_centroids_sql("initial")}), twice AS ({_update_centroids_sql("once")}), coded AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
    FROM ({_nearest_centroids_sql("twice")}) GROUP BY vec_id
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(centre, ',' ORDER BY part, entry, axis)) FROM twice) AS codebooks_sha256
FROM coded JOIN kept USING (vec_id)
"""
