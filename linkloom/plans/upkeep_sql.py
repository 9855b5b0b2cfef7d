"""DuckDB SQL equivalents of the ``upkeep`` queries, except those that decompress pages."""

from linkloom.plans.common_sql import GRAPH, SAVED_INITIAL_RANKS, on_site, rank_history

REFRESH_SAVED_RANKS = f"""
WITH RECURSIVE {GRAPH}, saved AS (FROM saved_scores), {rank_history(start=SAVED_INITIAL_RANKS)}
SELECT vertex_id, coalesce(r, rank_score) AS rank_score, authority_score, hub_score,
       CASE WHEN r IS NULL THEN 'kept' WHEN saved.vertex_id IS NULL THEN 'inserted'
            ELSE 'updated' END AS action
FROM saved FULL JOIN (FROM history WHERE step = 10) USING (vertex_id)"""

COMPACT_VERTEX_IDS = f"""
WITH {GRAPH},
ids AS (
    SELECT vertex_id, row_number() OVER (ORDER BY url) - 1 AS id
    FROM url_index SEMI JOIN vertices USING (vertex_id)
)
SELECT a.id AS src, b.id AS dst, e.src AS old_src, e.dst AS old_dst, count(*) AS edge_count
FROM edges e JOIN ids a ON a.vertex_id = e.src JOIN ids b ON b.vertex_id = e.dst GROUP BY ALL"""

AUDIT_GRAPH_TABLES = f"""
WITH {GRAPH}
SELECT 'null_end_rows' AS check_name, count(*) AS found
FROM link_edges WHERE src IS NULL OR dst IS NULL
UNION ALL SELECT 'repeated_edges', count(*) - count(DISTINCT (src, dst)) FROM edges
UNION ALL SELECT 'self_links', count(*) FROM edges WHERE src = dst
UNION ALL SELECT 'unindexed_vertices', count(*) FROM vertices ANTI JOIN url_index USING (vertex_id)
UNION ALL SELECT 'off_site_vertices', count(*)
FROM vertices JOIN url_index USING (vertex_id) WHERE NOT {on_site("url")}
UNION ALL SELECT 'unused_site_urls', count(*)
FROM url_index ANTI JOIN vertices USING (vertex_id) WHERE {on_site("url")}
UNION ALL SELECT 'unranked_vertices', count(*)
FROM vertices LEFT JOIN saved_scores USING (vertex_id) WHERE rank_score IS NULL
UNION ALL SELECT 'stale_scores', count(*) FROM saved_scores ANTI JOIN vertices USING (vertex_id)"""
