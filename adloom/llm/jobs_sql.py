"""DuckDB reference queries for the parts of the corpus job outputs expressible in SQL."""

_ASCII_LOWER = """
translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
_WHITESPACE_TOKEN_PATTERN = r"'[^\x20\x09-\x0D]+'"
_WORD_TOKEN_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

_NUMBERED_CTE = (
    "numbered AS MATERIALIZED (SELECT row_number() OVER () AS row, * FROM documents)"
)
_WORD_POSITIONS_SQL = (
    "SELECT row, generate_subscripts(w, 1) AS start, unnest(w) AS word FROM docs"
)

BENCHMARK_CONTAMINATION = f"""
WITH {_NUMBERED_CTE},
docs AS (SELECT row, doc_id, regexp_extract_all({_ASCII_LOWER}, {_WORD_TOKEN_PATTERN}) AS w FROM numbered),
items AS (
    SELECT item_id::VARCHAR AS item, regexp_extract_all({_ASCII_LOWER}, {_WORD_TOKEN_PATTERN}) AS w
    FROM benchmark
),
windows AS (
    SELECT item, least(len(w), 10) AS size,
           unnest([array_to_string(w[i:i + 9], ' ') FOR i IN range(1, greatest(len(w) - 8, 2))])
               AS words
    FROM items WHERE len(w) > 0
),
stretches AS (
    SELECT row, start, string_agg(word, ' ') OVER (
        PARTITION BY row, size ORDER BY start ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING
    ) AS words
    FROM ({_WORD_POSITIONS_SQL}), (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT row, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (
        SELECT row, item, unnest(range(start, start + size)) AS word
        FROM stretches JOIN windows USING (words)
    )
    GROUP BY row
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (row)
"""

# The leading columns of the quality report, which do not depend on the line rules.
TEXT_MEASURES = f"""
WITH {_NUMBERED_CTE},
docs AS (
    SELECT row, doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WHITESPACE_TOKEN_PATTERN}) AS w,
           [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, {_WHITESPACE_TOKEN_PATTERN})] AS lines
    FROM numbered
),
windows AS (
    SELECT row, start, string_agg(word, ' ') OVER five AS words
    FROM ({_WORD_POSITIONS_SQL})
    WINDOW five AS (PARTITION BY row ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
),
recurring AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY row, words) > 1),
repeats AS (
    SELECT row, count(DISTINCT word) AS n
    FROM (SELECT row, unnest(range(start, start + 5)) AS word FROM recurring) GROUP BY row
)
SELECT doc_id, len(w) AS n_words, coalesce(length(array_to_string(w, '')), 0) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM docs LEFT JOIN repeats USING (row)
"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE
docs AS (SELECT doc_id, regexp_extract_all({_ASCII_LOWER}, {_WHITESPACE_TOKEN_PATTERN}) AS w FROM documents),
sets AS MATERIALIZED (
    SELECT doc_id, if(len(w) = 0, [], list_distinct(
        [array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))])) AS shingles
    FROM docs
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reachable (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets
JOIN (SELECT doc_id, min(reached) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)
"""
