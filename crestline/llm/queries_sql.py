"""The corpus queries that DuckDB SQL can state, by their definitions rather than their methods."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_SPACED_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

EXACT_DUPLICATE_GROUPS = f"""
SELECT doc_id, max(doc_id) OVER alike AS keep_id, count(*) OVER alike AS group_size,
       doc_id = max(doc_id) OVER alike AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, {_LOWERED} AS content FROM documents)
WINDOW alike AS (PARTITION BY content)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))])
               AS shingle
    FROM (SELECT doc_id, {_SPACED_WORDS} AS w FROM documents) WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 80 * (x.size + y.size - common)
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY ALL
"""

BENCHMARK_CONTAMINATION = f"""
WITH
docs AS MATERIALIZED (SELECT doc_id, {_PLAIN_WORDS} AS w FROM documents),
windows AS MATERIALIZED (
    SELECT item_id::VARCHAR AS item_id, least(len(w), 10) AS size,
           unnest([array_to_string(w[i:i + 9], ' ') FOR i IN range(1, greatest(len(w) - 8, 2))])
               AS words
    FROM (SELECT item_id, {_PLAIN_WORDS} AS w FROM benchmark) WHERE len(w) > 0
),
places AS (
    SELECT doc_id, size, unnest(range(1, len(w) - size + 2)) AS start,
           unnest([array_to_string(w[i:i + size - 1], ' ') FOR i IN range(1, len(w) - size + 2)])
               AS words
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM docs)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
        FROM places JOIN windows USING (size, words))
    GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
