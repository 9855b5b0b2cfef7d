"""DuckDB reference SQL for the final tables in ``streams``, computed in a single batch."""

from linkloom.plans.common_sql import RESOLVED, on_site
from linkloom.plans.crawl_sql import ATTACH_PAGE_URLS

STREAM_URL_DISCOVERY = f"""
WITH {RESOLVED}
SELECT dst_url AS url, batch_no AS first_batch_no, src_url AS referrer
FROM links WHERE dst_url NOT IN (SELECT url FROM url_index)
QUALIFY row_number() OVER (PARTITION BY dst_url ORDER BY batch_no, src_url) = 1"""

STREAM_DISCOVERY_LAG = f"""
WITH {RESOLVED},
sighted AS (
    SELECT dst_url AS url, min(found_at) AS first_found_at
    FROM links WHERE found_at IS NOT NULL AND {on_site("dst_url")} GROUP BY dst_url
),
fetches AS (SELECT * FROM ({ATTACH_PAGE_URLS}) WHERE status = 'accepted')
SELECT s.url, first_found_at, min(f.fetched_at) AS fetched_at,
       (epoch_us(min(f.fetched_at)) - epoch_us(first_found_at)) // 1000000 AS lag_seconds
FROM sighted s LEFT JOIN fetches f
  ON f.url = s.url AND f.fetched_at BETWEEN first_found_at AND first_found_at + INTERVAL 168 HOURS
GROUP BY s.url, first_found_at"""

STREAM_LINK_BURSTS = """
WITH first_days AS (
    SELECT src, dst, (min(seen_at) AT TIME ZONE 'UTC')::DATE AS link_day
    FROM link_edges WHERE src != dst AND seen_at IS NOT NULL GROUP BY src, dst
),
daily AS (SELECT dst, link_day, count(*) AS new_links FROM first_days GROUP BY ALL)
SELECT d.*, coalesce(sum(earlier.new_links), 0)::BIGINT AS previous_links
FROM daily d LEFT JOIN daily earlier
  ON earlier.dst = d.dst AND d.link_day - earlier.link_day BETWEEN 1 AND 7
GROUP BY d.dst, d.link_day, d.new_links HAVING d.new_links >= 5 AND d.new_links > previous_links"""
