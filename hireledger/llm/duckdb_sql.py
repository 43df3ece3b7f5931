"""Brute-force DuckDB reference implementations of two queries, used to verify results on small datasets."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NON_SPACE_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE
words AS (SELECT doc_id, {_NON_SPACE_WORDS} AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2))]) AS s
    FROM words WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
pairs AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common FROM shingles x JOIN shingles y USING (s) GROUP BY a, b
),
links AS (
    SELECT a, b FROM pairs JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.n + y.n - common)
),
reach (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = reached
)
SELECT doc_id, coalesce(min(n), 0) AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION = f"""
WITH
words AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS w FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS} AS w, least(len(w), 13) AS width FROM benchmark),
windows AS (
    SELECT item, unnest([array_to_string(w[i:i + width - 1], ' ') FOR i IN range(1, len(w) - width + 2)]) AS run
    FROM items WHERE width > 0
),
runs AS (
    SELECT doc_id, width, unnest(range(1, len(w) - width + 2)) AS place,
        unnest([array_to_string(w[i:i + width - 1], ' ') FOR i IN range(1, len(w) - width + 2)]) AS run
    FROM words JOIN (SELECT DISTINCT width FROM items WHERE width > 0) ON width <= len(w)
),
hits AS (SELECT doc_id, item, unnest(range(place, place + width)) AS word FROM runs JOIN windows USING (run)),
found AS (
    SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item)) AS listed FROM hits GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(listed), 0) AS n_items,
    sha256(coalesce(array_to_string(listed, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM words LEFT JOIN found USING (doc_id)
"""
