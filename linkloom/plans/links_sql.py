"""DuckDB reference SQL for the queries in ``links``."""

from linkloom.plans.common_sql import RESOLVED, host, on_site

RESOLVE_LINKS = (
    f"WITH {RESOLVED} SELECT fetch_id, src_url, href, dst_url, status FROM resolved"
)

FILTER_SITE_URLS = f"""
SELECT vertex_id, url, {host("url")} AS host,
       CASE WHEN host = 'site.example' THEN 'main'
            WHEN ends_with(host, '.site.example') THEN 'subdomain' ELSE 'lookalike' END AS relation
FROM url_index WHERE {on_site("url")}"""

ENCODE_EDGES = f"""
WITH {RESOLVED}, ids AS (SELECT * FROM url_index WHERE {on_site("url")})
SELECT a.vertex_id AS src, b.vertex_id AS dst, count(DISTINCT fetch_id) AS edge_count
FROM links JOIN ids a ON a.url = src_url JOIN ids b ON b.url = dst_url GROUP BY ALL"""

LINK_FUNNEL_REPORT = f"""
WITH {RESOLVED},
staged AS (
    SELECT coalesce({host("src_url")}, '') AS host,
           CASE WHEN status != 'ok' THEN status
                WHEN row_number() OVER (PARTITION BY fetch_id, src_url, dst_url) > 1 THEN 'repeated'
                WHEN {on_site("src_url")} AND {on_site("dst_url")} THEN 'on_site'
                ELSE 'off_site' END AS stage
    FROM resolved
)
SELECT host, count(*) AS anchors,
       count(*) FILTER (stage = 'bad_page') AS bad_page,
       count(*) FILTER (stage = 'mailto') AS mailto,
       count(*) FILTER (stage = 'invalid') AS invalid,
       count(*) FILTER (stage = 'repeated') AS repeated,
       count(*) FILTER (stage = 'off_site') AS off_site,
       count(*) FILTER (stage = 'on_site') AS on_site
FROM staged GROUP BY host"""

HOST_LINK_GRAPH = f"""
WITH {RESOLVED}
SELECT {host("src_url")} AS src_host, {host("dst_url")} AS dst_host, count(*) AS link_count,
       count(DISTINCT src_url) AS source_pages, count(DISTINCT dst_url) AS target_pages
FROM (SELECT DISTINCT src_url, dst_url FROM links) WHERE src_host != dst_host GROUP BY ALL"""

TOP_ANCHOR_TEXTS = rf"""
WITH {RESOLVED},
phrases AS (
    SELECT dst_url, trim(regexp_replace(lower(link_text), '[ \t\r\n]+', ' ', 'g'), ' ') AS phrase,
           count(DISTINCT src_url) AS linking_pages
    FROM links WHERE src_url != dst_url AND phrase != '' GROUP BY ALL
)
SELECT dst_url,
       row_number() OVER (PARTITION BY dst_url ORDER BY linking_pages DESC, phrase)::INT
           AS position,
       phrase, linking_pages
FROM phrases QUALIFY position <= 5"""
