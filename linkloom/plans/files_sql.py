"""DuckDB reference SQL for the queries in ``files``, except those that decompress pages."""

from linkloom.plans.common_sql import (
    GRAPH,
    SAVED_INITIAL_RANKS,
    hits_scores,
    parsed_lines,
    rank_history,
)

_LISTED_GRAPH = """
edges AS (SELECT vertex_id AS src, unnest(neighbors) AS dst FROM lines),
vertices AS (SELECT vertex_id FROM lines UNION SELECT dst FROM edges)"""

_ADJACENCY = f"{parsed_lines('lines', 'adjacency_lines')}, {_LISTED_GRAPH}"

BUILD_REVERSE_GRAPH = f"""
WITH {_ADJACENCY}
SELECT vertex_id, coalesce(string_agg(src, ' ' ORDER BY src), 'HANG') AS neighbors,
       count(src) AS in_degree
FROM vertices LEFT JOIN edges ON vertex_id = dst GROUP BY vertex_id"""

BUILD_ADJACENCY = f"""
WITH {GRAPH}
SELECT vertex_id, coalesce(string_agg(dst, ' ' ORDER BY dst), 'HANG') AS neighbors
FROM vertices LEFT JOIN edges ON vertex_id = src GROUP BY vertex_id"""

ADJACENCY_TO_EDGES = f"""
WITH {_ADJACENCY} SELECT line_no, vertex_id AS src, unnest(neighbors) AS dst FROM lines"""

LOAD_STATE_FILES = f"""
WITH rank_lines AS (SELECT 'rank' AS kind, line_no, line_text FROM rank_state_lines),
side_lines AS (SELECT side AS kind, line_no, line_text FROM hub_authority_lines),
{parsed_lines("ranks", "rank_lines", score_field=2)},
{parsed_lines("sides", "side_lines", score_field=3)}
SELECT kind, line_no, vertex_id IS NOT NULL AS is_valid, vertex_id, score,
       len(neighbors) AS neighbor_count
FROM (FROM rank_lines UNION ALL FROM side_lines)
LEFT JOIN (FROM ranks UNION ALL FROM sides) USING (kind, line_no)"""

RANK_PAGES = f"""
WITH RECURSIVE {_ADJACENCY}, {rank_history()}
SELECT vertex_id, r AS rank_score, (SELECT count(*) FROM edges WHERE src = vertex_id) AS out_degree
FROM history WHERE step = 10"""

SCORE_HUBS_AUTHORITIES = f"""
WITH RECURSIVE {_ADJACENCY}, {hits_scores()} SELECT * EXCLUDE (part) FROM scores"""

RESUME_RANK_FROM_STATE = f"""
WITH RECURSIVE {parsed_lines("lines", "rank_state_lines", score_field=2)}, {_LISTED_GRAPH},
saved AS (SELECT vertex_id, max(score) AS rank_score FROM lines GROUP BY vertex_id),
{rank_history(start=SAVED_INITIAL_RANKS)}
SELECT vertex_id, arg_min(r, step) AS start_score, arg_max(r, step) AS rank_score
FROM history GROUP BY vertex_id"""

RESUME_HUBS_AUTHORITIES_FROM_STATE = f"""
WITH RECURSIVE {parsed_lines("both_sides", "hub_authority_lines", score_field=3)},
lines AS (SELECT * FROM both_sides WHERE side = 'hub'), {_LISTED_GRAPH},
saved AS (
    SELECT vertex_id, max(score) FILTER (side = 'authority') AS authority_score,
           max(score) FILTER (side = 'hub') AS hub_score
    FROM both_sides GROUP BY vertex_id
),
{hits_scores(saved="FROM saved")}
SELECT * EXCLUDE (part) FROM scores"""
