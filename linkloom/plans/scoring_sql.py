"""DuckDB reference SQL for the queries in ``scoring``."""

from linkloom.plans.common_sql import (
    GRAPH,
    RESOLVED,
    SAVED_INITIAL_RANKS,
    hits_scores,
    host,
    round_to_nine_digits,
    rank_history,
)

_SAVED = "saved AS (FROM saved_scores)"

_STEP_CHANGES = """
changes AS (
    SELECT old.step, sum(if(old.dangling, old.r, 0)) AS dangling_mass,
           sum(abs(new.r - old.r)) AS total_change, max(abs(new.r - old.r)) AS max_change,
           sum(new.r) AS total_rank
    FROM history old JOIN history new ON new.vertex_id = old.vertex_id AND new.step = old.step + 1
    GROUP BY old.step
)"""


def _seeded_initial_ranks(seed_query: str) -> str:
    """Build SQL for each vertex's initial rank per ``part``, teleporting only to the part's seeds."""
    seeds = (
        f"(SELECT DISTINCT * FROM ({seed_query}) SEMI JOIN vertices USING (vertex_id))"
    )
    return f"""
    SELECT part, vertex_id, list_contains(picked, vertex_id)::INT / len(picked) AS jump, jump AS r
    FROM (SELECT part, list(vertex_id) AS picked FROM {seeds} WHERE part IS NOT NULL GROUP BY part),
         vertices"""


def _normalized_scores(name: str, scores: str, from_col: str, to_col: str) -> str:
    return f"""
{name} AS MATERIALIZED (
    SELECT {to_col} AS vertex_id, sum(score) / sqrt(sum(sum(score) ** 2) OVER ()) AS score
    FROM edges JOIN {scores} sent ON sent.vertex_id = {from_col} GROUP BY {to_col}
)"""


RANK_WITH_SNAPSHOTS = f"""
WITH RECURSIVE {GRAPH}, {rank_history()}
SELECT step - 1 AS iteration, vertex_id, r AS rank_score FROM history WHERE step > 0"""

HUBS_AUTHORITIES_WITH_SNAPSHOTS = f"""
WITH RECURSIVE {GRAPH}, {hits_scores()} SELECT * EXCLUDE (part) FROM scores"""

DANGLING_MASS = f"""
WITH RECURSIVE {GRAPH}, {_SAVED}, {rank_history(start=SAVED_INITIAL_RANKS, iterations=0)}
SELECT count(*) AS vertex_count, count(*) FILTER (dangling) AS dangling_count,
       coalesce(sum(r) FILTER (dangling), 0) AS dangling_mass, coalesce(sum(r), 0) AS total_mass
FROM history"""

RANK_STEP = f"""
WITH RECURSIVE {GRAPH}, {_SAVED}, {rank_history(start=SAVED_INITIAL_RANKS, iterations=1)},
received AS (
    SELECT dst AS vertex_id, sum(r * chance) AS incoming
    FROM history JOIN history_edges ON vertex_id = src WHERE step = 0 GROUP BY dst
)
SELECT vertex_id, arg_min(r, step) AS old_score, coalesce(max(incoming), 0) AS incoming,
       arg_max(r, step) AS rank_score
FROM history LEFT JOIN received USING (vertex_id) GROUP BY vertex_id"""

HUB_AUTHORITY_STEP = f"""
WITH RECURSIVE {GRAPH}, {hits_scores(saved="FROM saved_scores", iterations=1)}
SELECT * EXCLUDE (part) FROM scores"""

# Isolated vertices get the same initial rank as the others, but zero teleport probability.
_FIXED_COUNT_START = """
SELECT 0 AS part, vertex_id, 1 / 3286223 AS r,
       if(vertex_id IN (SELECT unnest([src, dst]) FROM edges), 1 / 3286223, 0) AS jump
FROM vertices"""

RANK_FIXED_VERTEX_COUNT = f"""
WITH RECURSIVE {GRAPH}, {rank_history(start=_FIXED_COUNT_START)}
SELECT vertex_id, r AS rank_score FROM history WHERE step = 10 AND jump > 0"""

# The L1 delta starts below 2 and is at most 0.85x the previous one, so 92 iterations always suffice.
RANK_UNTIL_CONVERGED = f"""
WITH RECURSIVE {GRAPH}, {rank_history(iterations=92)}, {_STEP_CHANGES}
SELECT vertex_id, r AS rank_score, step AS rounds FROM history
WHERE step = (SELECT min(step) + 1 FROM changes WHERE total_change < 1e-6)"""

RANK_ROUND_REPORT = f"""
WITH RECURSIVE {GRAPH}, {rank_history()}, {_STEP_CHANGES}
SELECT iteration::INT AS iteration, coalesce(COLUMNS('_'), 0)
FROM range(10) AS iterations(iteration) LEFT JOIN changes ON step = iteration"""

_HOST_START = """
SELECT host AS part, vertex_id, 1 / count(*) OVER (PARTITION BY host) AS jump, jump AS r
FROM vertices"""

RANK_EACH_SITE = f"""
WITH RECURSIVE {RESOLVED},
edges AS (
    SELECT DISTINCT src_url AS src, dst_url AS dst FROM links
    WHERE {host("src_url")} = {host("dst_url")}
),
vertices AS (
    SELECT src_url AS vertex_id, {host("src_url")} AS host
    FROM (SELECT src_url FROM resolved WHERE src_url IS NOT NULL UNION SELECT dst FROM edges)
),
{rank_history(start=_HOST_START)}
SELECT part AS host,
       row_number() OVER (PARTITION BY part ORDER BY {round_to_nine_digits("r")} DESC, vertex_id)::INT
           AS position,
       vertex_id AS url, r AS rank_score
FROM history WHERE step = 10 QUALIFY position <= 30"""

RANK_WITHOUT_NAVIGATION = f"""
WITH RECURSIVE {GRAPH},
menu AS (
    SELECT dst FROM edges GROUP BY dst
    HAVING 20 * count(DISTINCT src) > (SELECT count(DISTINCT src) FROM edges)
),
editorial AS (SELECT * FROM edges ANTI JOIN menu USING (dst)),
{rank_history(edges="editorial")}
SELECT vertex_id, vertex_id IN (FROM menu) AS is_navigation, r AS rank_score
FROM history WHERE step = 10"""

RANK_MERGED_URL_VARIANTS = rf"""
WITH RECURSIVE variants AS (
    SELECT vertex_id AS id,
           regexp_replace(rtrim(regexp_extract(url, '^[^?#]*'), '/'), '^http://www\.', 'http://')
               AS page
    FROM url_index WHERE vertex_id IN (SELECT unnest([src, dst]) FROM link_edges)
),
vertices AS (SELECT page AS vertex_id, count(*) AS variant_count FROM variants GROUP BY page),
edges AS (
    SELECT DISTINCT a.page AS src, b.page AS dst
    FROM link_edges e JOIN variants a ON a.id = e.src JOIN variants b ON b.id = e.dst
    WHERE a.page != b.page
),
{rank_history()}
SELECT vertex_id AS page_url, variant_count, r AS rank_score
FROM history JOIN vertices USING (vertex_id) WHERE step = 10"""

HOST_RANK = f"""
WITH RECURSIVE {RESOLVED},
hosts AS (
    SELECT {host("src_url")} AS src, {host("dst_url")} AS dst
    FROM (SELECT DISTINCT src_url, dst_url FROM links)
),
edges AS (SELECT * FROM hosts WHERE src != dst),
vertices AS (SELECT DISTINCT unnest([src, dst]) AS vertex_id FROM hosts),
{rank_history()}
SELECT vertex_id AS host, r AS rank_score FROM history WHERE step = 10"""

TOPIC_RANK = f"""
WITH RECURSIVE {GRAPH},
{rank_history(start=_seeded_initial_ranks("SELECT topic AS part, vertex_id FROM topic_pages"))}
SELECT part AS topic, vertex_id, r AS rank_score FROM history WHERE step = 10 AND r > 0"""

TRUST_AND_DISTRUST = f"""
WITH RECURSIVE {GRAPH},
backward AS (SELECT dst AS src, src AS dst FROM edges),
good AS (SELECT 0 AS part, vertex_id FROM topic_pages WHERE topic = 'trusted'),
spam AS (
    SELECT 0 AS part, vertex_id FROM spam_reviews GROUP BY vertex_id
    HAVING count(*) FILTER (is_spam) > count(*) FILTER (NOT is_spam)
),
{rank_history("trust", start=_seeded_initial_ranks("FROM good"))},
{rank_history("distrust", edges="backward", start=_seeded_initial_ranks("FROM spam"))}
SELECT vertex_id, coalesce(t.r, 0) AS trust_score, coalesce(d.r, 0) AS distrust_score
FROM vertices
LEFT JOIN (FROM trust WHERE step = 10) t USING (vertex_id)
LEFT JOIN (FROM distrust WHERE step = 10) d USING (vertex_id)"""

_SEQUENTIAL_STEPS = ",".join(
    _normalized_scores(f"authority{step + 1}", f"hub{step}", "src", "dst")
    + ","
    + _normalized_scores(f"hub{step + 1}", f"authority{step + 1}", "dst", "src")
    for step in range(10)
)

NORMALIZED_HUBS_AUTHORITIES = f"""
WITH {GRAPH}, hub0 AS (SELECT vertex_id, 1::DOUBLE AS score FROM vertices), {_SEQUENTIAL_STEPS}
SELECT vertex_id, coalesce(a.score, 0) AS authority_score, coalesce(h.score, 0) AS hub_score
FROM vertices LEFT JOIN authority10 a USING (vertex_id) LEFT JOIN hub10 h USING (vertex_id)"""

TOPIC_HUBS_AUTHORITIES = f"""
WITH RECURSIVE {GRAPH},
base AS (
    SELECT topic, vertex_id FROM topic_pages
    UNION SELECT topic, dst FROM topic_pages JOIN edges ON src = vertex_id
    UNION SELECT topic, src FROM topic_pages JOIN edges ON dst = vertex_id
),
subgraphs AS (
    SELECT a.topic AS part, src, dst FROM edges
    JOIN base a ON a.vertex_id = src JOIN base b ON b.vertex_id = dst AND b.topic = a.topic
),
{hits_scores(edges="FROM subgraphs")}
SELECT * RENAME (part AS topic) FROM scores"""
