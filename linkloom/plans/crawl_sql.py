"""DuckDB reference SQL for the ``crawl`` queries, except those that decompress page payloads."""

from linkloom.plans.common_sql import RESOLVED, canonical, host

_CANONICAL_LINES = canonical("canonical_url", "doc_urls", "url")

_DOCUMENTS = f"""{_CANONICAL_LINES},
documents AS (
    SELECT doc_id, canonical_url AS url, url AS raw_url FROM canonical_url_added
    WHERE canonical_url IS NOT NULL AND doc_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY doc_id)
)"""

_ON_ONE_LINE = r"[^\n\r\x85\x{2028}\x{2029}]*?"

CANONICALIZE_URLS = f"""
WITH {_CANONICAL_LINES}
SELECT line_no, doc_id, canonical_url, {host("canonical_url")} AS host FROM canonical_url_added"""

ATTACH_PAGE_URLS = f"""
WITH {_DOCUMENTS}
SELECT doc_id, fetched_at, url,
       CASE WHEN doc_id IS NULL THEN 'no_id' WHEN coalesce(payload, '') = '' THEN 'no_payload'
            WHEN url IS NULL THEN 'no_url' ELSE 'accepted' END AS status
FROM crawl_records LEFT JOIN documents USING (doc_id)"""

DUPLICATE_URL_GROUPS = f"""
WITH {_DOCUMENTS}
SELECT url, count(*) AS doc_count, min(doc_id) AS first_doc_id,
       count(DISTINCT raw_url) AS spellings
FROM documents GROUP BY url HAVING doc_count > 1"""

INDEX_PAGE_TABLE = f"""
WITH raw_anchors AS (
    SELECT *, if(anchor = '', NULL, regexp_extract(anchor, '"([^"]*)"$', 1)) AS href FROM (
        SELECT page_id, url AS page_url, unnest(
            [''] || regexp_extract_all(coalesce(html, ''), '<a{_ON_ONE_LINE}href="{_ON_ONE_LINE}"')
        ) AS anchor
        FROM pages
    )
),
{RESOLVED},
mentions AS (
    SELECT src_url AS url, NULL AS page_id FROM resolved WHERE src_url IS NOT NULL
    UNION ALL SELECT dst_url, page_id FROM links
)
SELECT row_number() OVER (ORDER BY url) - 1 AS vertex_id, url,
       bool_or(page_id IS NULL) AS is_crawled, count(DISTINCT page_id) AS linking_pages
FROM mentions GROUP BY url"""
