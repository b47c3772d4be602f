"""DuckDB SQL for the corpus queries whose result SQL can state. The tests compare the two."""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
    FROM numbered WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), postings AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM postings AS one JOIN postings AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT partner, origin FROM reachable JOIN links USING (doc_id) WHERE origin < partner
)
SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
FROM reachable LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH numbered AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM numbered
), boilerplate AS (
    SELECT source, content, true AS dropped
    FROM lines JOIN (SELECT source, count(*) AS site_pages FROM documents GROUP BY source) USING (source)
    WHERE content != ''
    GROUP BY source, content, site_pages
    HAVING count(DISTINCT doc_id) >= 3 AND count(DISTINCT doc_id) / site_pages > 0.02
), cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped_lines,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL), '') AS kept
    FROM lines LEFT JOIN boilerplate USING (source, content)
    GROUP BY doc_id
)
SELECT doc_id, source, kept AS text, coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped_lines, 0) AS n_dropped_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
