"""DuckDB SQL reference implementations of selected reports in ``queries``, used by the tests."""

_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

_ALPHANUMERIC_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_WORDS_SQL = rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+')"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item, {_ALPHANUMERIC_WORDS_SQL} AS words FROM benchmark
), windows AS (
    SELECT item, least(len(words), 10) AS size,
           unnest([array_to_string(words[i:i + 9], ' ')
                   FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM items WHERE len(words) > 0
), stretches AS (
    SELECT doc, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ')
                   FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM docs JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
), hits AS (
    SELECT doc, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS found
    FROM (SELECT doc, item, unnest(range(start, start + size)) AS word
          FROM stretches JOIN windows USING (phrase))
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(found), 0) AS n_items,
       sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
       found IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc)
"""

SIMILAR_DOCUMENT_GROUPS = f"""
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           list_distinct([array_to_string(words[i:i + 4], ' ')
                          FOR i IN range(1, greatest(len(words) - 3, 2)) IF len(words) > 0]) AS own
    FROM (SELECT doc_id, {_WHITESPACE_WORDS_SQL} AS words FROM documents)
), members AS MATERIALIZED (
    SELECT doc, len(own) AS size, unnest(own) AS shingle FROM docs
), links AS MATERIALIZED (
    SELECT a.doc AS src, b.doc AS dst FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc, b.doc, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reachable (doc, other_id) AS (
    SELECT doc, doc_id FROM docs
    UNION
    SELECT dst, other_id FROM reachable JOIN links ON doc = src
)
SELECT doc_id, len(own) AS n_shingles, component_id, doc_id = component_id AS kept
FROM docs JOIN (SELECT doc, min(other_id) AS component_id FROM reachable GROUP BY doc) USING (doc)
"""

# Assumes document IDs are unique.
TEXTS_WITHOUT_REPEATED_LINES = r"""
WITH lines AS MATERIALIZED (
    SELECT doc_id, line, (doc_id, number) AS place
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split (line, number)
), variants AS (
    SELECT place, line[:gap] AS head, line[gap + cut + 1:] AS tail
    FROM lines, unnest([0, 1]) AS cuts (cut), range(length(line) - cut + 1) AS gaps (gap)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), repeats AS (
    SELECT place FROM variants QUALIFY place > min(place) OVER (PARTITION BY md5(head), md5(tail))
)
SELECT doc_id,
       if(any_value(text) IS NOT NULL,
          coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_repeat), ''),
          NULL) AS text,
       count(*) FILTER (is_repeat) AS n_removed
FROM documents
LEFT JOIN (SELECT *, place IN (FROM repeats) AS is_repeat FROM lines) USING (doc_id)
GROUP BY doc_id
"""

ARCHIVED_PAGE_RECORDS = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           if(strlen(payload) >= 100, min(page_id) OVER (PARTITION BY html), page_id) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(original IS DISTINCT FROM page_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', original, NULL) AS refers_to
FROM payloads
"""
