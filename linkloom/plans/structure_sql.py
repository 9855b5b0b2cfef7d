"""DuckDB reference SQL for the queries in ``structure`` that have a simple SQL equivalent."""

from linkloom.plans.common_sql import GRAPH, parsed_lines

_DEGREES = f"""{GRAPH},
degrees AS (
    SELECT vertex_id,
           (SELECT count(*) FROM edges WHERE src = vertex_id) AS out_degree,
           (SELECT count(*) FROM edges WHERE dst = vertex_id) AS in_degree,
           (SELECT count(DISTINCT dst) FROM edges WHERE src = vertex_id) AS distinct_targets,
           (SELECT count(DISTINCT src) FROM edges WHERE dst = vertex_id) AS distinct_sources
    FROM vertices
)"""

_DIRECTIONS = f"""{GRAPH},
forward AS (SELECT DISTINCT src, dst FROM edges WHERE src != dst),
backward AS (SELECT dst AS src, src AS dst FROM forward),
either_way AS (
    SELECT src, dst, count(*) = 2 AS is_mutual FROM (FROM forward UNION ALL FROM backward)
    GROUP BY ALL
),
front AS (SELECT vertex_id FROM url_index WHERE url = 'http://site.example')"""


def _transitive_closure(name: str, start: str, edges: str) -> str:
    return f"{name} AS (FROM {start} UNION SELECT dst FROM {name} JOIN {edges} ON src = vertex_id)"


VERTEX_DEGREES = f"WITH {_DEGREES} SELECT * FROM degrees"

DANGLING_VERTICES = f"""
WITH {_DEGREES}
SELECT vertex_id, url,
       CASE WHEN out_degree + in_degree = 0 THEN 'isolated' WHEN out_degree = 0 THEN 'dead_end'
            ELSE 'orphan' END AS kind
FROM degrees LEFT JOIN url_index USING (vertex_id) WHERE out_degree = 0 OR in_degree = 0"""

DEGREE_DISTRIBUTION = f"""
WITH {_DEGREES}
SELECT direction, degree, count(*) AS vertex_count,
       sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC)
           / (SELECT count(*) FROM vertices) AS tail_share
FROM (
    SELECT unnest(['in', 'out']) AS direction, unnest([in_degree, out_degree]) AS degree
    FROM degrees
)
GROUP BY direction, degree"""

BACKLINK_CHANGES = f"""
WITH {parsed_lines("lines", "adjacency_lines")},
old AS (SELECT DISTINCT vertex_id AS src, unnest(neighbors) AS dst, true AS was FROM lines),
new AS (SELECT DISTINCT src, dst, true AS now FROM link_edges)
SELECT dst AS vertex_id, count(*) FILTER (was IS NULL) AS gained,
       count(*) FILTER (now IS NULL) AS lost, count(*) FILTER (was AND now) AS kept
FROM old FULL JOIN new USING (src, dst) WHERE src != dst GROUP BY dst HAVING gained + lost > 0"""

LINK_EXCHANGE_SIGNALS = f"""
WITH {_DIRECTIONS},
down AS (SELECT src, dst FROM either_way WHERE src > dst),
corners AS (
    SELECT unnest([a.src, a.dst, b.dst]) AS corner FROM down a
    JOIN down b ON b.src = a.src JOIN down c ON c.src = a.dst AND c.dst = b.dst
)
SELECT *, triangle_count / nullif(neighbor_count * (neighbor_count - 1) / 2, 0) AS clustering
FROM (
    SELECT vertex_id, count(dst) AS neighbor_count, count(*) FILTER (is_mutual) AS mutual_count,
           (SELECT count(*) FROM corners WHERE corner = vertex_id) AS triangle_count
    FROM vertices LEFT JOIN either_way ON src = vertex_id GROUP BY vertex_id
)"""

COCITED_PAGES = f"""
WITH {_DIRECTIONS}, cited AS (SELECT *, count(*) OVER (PARTITION BY dst) AS sources FROM forward)
SELECT a.dst AS page_a, b.dst AS page_b, count(*) AS shared_sources,
       count(*) / (a.sources + b.sources - count(*)) AS jaccard
FROM cited a JOIN cited b ON a.src = b.src AND a.dst < b.dst
GROUP BY a.dst, b.dst, a.sources, b.sources HAVING count(*) >= 3"""

CLICK_DEPTH = f"""
WITH RECURSIVE {_DIRECTIONS},
reached(vertex_id, depth, parent_id) USING KEY (vertex_id) AS (
    SELECT vertex_id, 0, NULL::BIGINT FROM front
    UNION ALL
    SELECT dst, min(depth) + 1, min(src) FROM reached JOIN forward ON src = vertex_id
    WHERE dst NOT IN (SELECT vertex_id FROM recurring.reached) GROUP BY dst
)
SELECT * FROM vertices LEFT JOIN reached USING (vertex_id)"""

BOW_TIE_REGIONS = f"""
WITH RECURSIVE {_DIRECTIONS},
{_transitive_closure("from_front", "front", "forward")},
{_transitive_closure("to_front", "front", "backward")},
{_transitive_closure("joined", "front", "either_way")},
{_transitive_closure("from_in", "(FROM to_front EXCEPT FROM from_front)", "forward")},
{_transitive_closure("to_out", "(FROM from_front EXCEPT FROM to_front)", "backward")}
SELECT vertex_id, CASE
    WHEN vertex_id IN (FROM from_front INTERSECT FROM to_front) THEN 'core'
    WHEN vertex_id IN (FROM to_front) THEN 'in'
    WHEN vertex_id IN (FROM from_front) THEN 'out'
    WHEN vertex_id IN (FROM from_in INTERSECT FROM to_out) THEN 'tube'
    WHEN vertex_id IN (FROM joined) THEN 'tendril'
    ELSE 'disconnected' END AS region
FROM vertices"""
