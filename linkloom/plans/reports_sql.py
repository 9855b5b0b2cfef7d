"""DuckDB reference SQL for the queries in ``reports``."""

from linkloom.plans.common_sql import (
    GRAPH,
    host,
    round_to_nine_digits,
    on_site,
    rank_history,
    section,
)

_BY_METRIC = """
scores AS (
    SELECT * FROM (
        SELECT vertex_id, unnest(['rank', 'authority', 'hub']) AS metric,
               unnest([rank_score, authority_score, hub_score]) AS score
        FROM saved_scores
    ) WHERE score IS NOT NULL
)"""

TOP_PAGES = f"""
WITH {_BY_METRIC}
SELECT metric, row_number() OVER (PARTITION BY metric ORDER BY score DESC, url)::INT AS position,
       vertex_id, url, score
FROM scores JOIN url_index USING (vertex_id) QUALIFY position <= 30"""

RANK_POSITIONS = """
SELECT vertex_id, rank_score, rank() OVER best_first AS position,
       cume_dist() OVER (ORDER BY rank_score) AS percentile,
       sum(rank_score) OVER best_first / nullif(sum(rank_score) OVER (), 0) AS mass_share
FROM saved_scores WHERE rank_score IS NOT NULL WINDOW best_first AS (ORDER BY rank_score DESC)"""

RANK_MOVERS = f"""
WITH RECURSIVE {GRAPH}, {rank_history()},
moves AS (
    SELECT unnest(['up', 'down']) AS direction, unnest([-1, 1]) AS sign, vertex_id, url,
           rank_score AS old_score, r AS new_score, r / rank_score AS ratio
    FROM history JOIN saved_scores USING (vertex_id) LEFT JOIN url_index USING (vertex_id)
    WHERE step = 10 AND rank_score > 0
)
SELECT direction,
       row_number() OVER (
           PARTITION BY direction ORDER BY sign * {round_to_nine_digits("ratio")}, vertex_id
       )::INT AS position,
       vertex_id, url, old_score, new_score, ratio
FROM moves QUALIFY position <= 100"""

METRIC_AGREEMENT = f"""
WITH {_BY_METRIC},
listed AS (
    SELECT *, row_number() OVER (PARTITION BY metric ORDER BY score DESC, vertex_id) <= 30 AS is_top
    FROM scores
),
placed AS (
    SELECT a.metric AS metric_a, b.metric AS metric_b, a.is_top AND b.is_top AS in_both,
           rank() OVER by_a + count(*) OVER by_a AS x, rank() OVER by_b + count(*) OVER by_b AS y
    FROM listed a JOIN listed b USING (vertex_id)
    WINDOW by_a AS (PARTITION BY a.metric, b.metric ORDER BY a.score),
           by_b AS (PARTITION BY a.metric, b.metric ORDER BY b.score)
),
pairs(metric_a, metric_b) AS (VALUES ('rank', 'authority'), ('rank', 'hub'), ('authority', 'hub'))
SELECT metric_a, metric_b, count(x) AS page_count,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS spearman,
       count(*) FILTER (in_both)::INT AS top_overlap
FROM pairs LEFT JOIN placed USING (metric_a, metric_b) GROUP BY ALL"""

TOP_PAGES_PER_SECTION = f"""
WITH ranked AS (
    SELECT {host("url")} AS host, {section("url")} AS section, url, rank_score
    FROM saved_scores JOIN url_index USING (vertex_id)
    WHERE rank_score IS NOT NULL AND {on_site("url")}
)
SELECT host, section, row_number() OVER (own ORDER BY rank_score DESC, url)::INT AS position,
       url, rank_score, count(*) OVER own AS section_pages,
       sum(rank_score) OVER own / nullif(sum(rank_score) OVER (), 0) AS section_share
FROM ranked WINDOW own AS (PARTITION BY host, section) QUALIFY position <= 10"""

SECTION_RANK_FLOW = f"""
WITH {GRAPH},
carried AS (
    SELECT src, dst, coalesce(rank_score, 0) / count(*) OVER (PARTITION BY src) AS flow
    FROM edges LEFT JOIN saved_scores ON vertex_id = src
)
SELECT if(a.url IS NULL, '?', {section("a.url")}) AS src_section,
       if(b.url IS NULL, '?', {section("b.url")}) AS dst_section,
       count(*) AS edge_count, sum(flow) AS rank_flow
FROM carried LEFT JOIN url_index a ON a.vertex_id = src LEFT JOIN url_index b ON b.vertex_id = dst
GROUP BY ALL"""

TOP_BACKLINKS = f"""
WITH {GRAPH},
passed AS (
    SELECT dst, src, rank_score * count(*) / sum(count(*)) OVER (PARTITION BY src) AS contribution
    FROM edges JOIN saved_scores ON vertex_id = src WHERE rank_score > 0
    GROUP BY dst, src, rank_score
)
SELECT dst,
       row_number() OVER (PARTITION BY dst ORDER BY {round_to_nine_digits("contribution")} DESC, src)::INT
           AS position,
       src, contribution, contribution / sum(contribution) OVER (PARTITION BY dst) AS share
FROM passed QUALIFY position <= 5"""
