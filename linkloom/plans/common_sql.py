"""Building blocks for the ``*_sql`` modules, which state in DuckDB SQL what the queries return.

The SQL favors the plain definition over speed. Each block is a list of common table expressions.
"""

# edges and vertices of the logged graph.
GRAPH = """
edges AS (SELECT src, dst FROM link_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
vertices AS (
    SELECT DISTINCT vertex_id FROM (SELECT unnest([src, dst]) AS vertex_id FROM link_edges)
    WHERE vertex_id IS NOT NULL
)"""


def host(url: str) -> str:
    """The host of a valid URL."""
    authority = f"regexp_extract({url}, '//([^/?#]*)', 1)"
    return f"regexp_replace({authority}, '^.*@|:[0-9]*$', '', 'g')"


def on_site(url: str) -> str:
    """Whether a URL belongs to the default site."""
    return f"contains({host(url)}, 'site.example')"


def section(url: str) -> str:
    """The first segment of a URL's path."""
    return f"split_part(regexp_extract({url}, '^[^?#]*'), '/', 4)"


def round_to_nine_digits(value: str) -> str:
    """A double cut to nine significant digits."""
    return f"printf('%.8e', {value})::DOUBLE"


def _url_chars_pattern(punctuation: str) -> str:
    return rf"([-\w!.~''()*{punctuation}]|%[0-9A-Fa-f]{{2}}|[^\x00-\x9f\p{{Z}}])*"


# A URI reference with a server-based authority, by the grammar of RFC 2396 and RFC 2732.
_LABEL_TAIL = "([A-Za-z0-9-]*[A-Za-z0-9])?"
_OCTET = r"0*(25[0-5]|2[0-4]\d|1?\d?\d)"
_HOST = (
    rf"({_OCTET}\.){{3}}{_OCTET}|\[[0-9A-Fa-f.]*:[0-9A-Fa-f:.]+\]|[A-Za-z0-9]{_LABEL_TAIL}\.?"
    rf"|([A-Za-z0-9]{_LABEL_TAIL}\.)+[A-Za-z]{_LABEL_TAIL}\.?"
)
_QUERY = _url_chars_pattern(r";/?:@&=+$,\[\]")
_VALID_URL = (
    rf"([A-Za-z][A-Za-z0-9+.-]*:)?//({_url_chars_pattern(';:&=+$,')}@)?({_HOST})(:\d*)?"
    rf"(/{_url_chars_pattern(';/:@&=+$,')})?(\?{_QUERY})?(#{_QUERY})?"
)


def canonical(name: str, source: str, column: str, prefix: str = "''") -> str:
    """``<name>_added``: ``source`` plus the canonical form of ``column`` as ``name``.

    ``prefix`` is an expression over the ``cleaned`` text that is put in front of it.
    """
    return rf"""
{name}_parts AS (
    SELECT *,
        regexp_replace({column}, '[ \t\n]', '', 'g') AS bare,
        replace(if(starts_with(bare, 'www.'), replace(bare, 'www.', ''), bare),
                'https://', 'http://') AS cleaned,
        regexp_replace({prefix} || cleaned, '/$', '') AS whole,
        regexp_extract(whole, '^([^/]*//[^/?#]*)([^?#]*)(.*)', ['origin', 'path', 'rest']) AS part
    FROM {source}
),
{name}_added AS (
    SELECT * EXCLUDE (bare, cleaned, whole, part),
        CASE WHEN regexp_full_match(whole, '{_VALID_URL}') THEN lower(
            part.origin || list_reduce(
                [part.path[:1]] || regexp_extract_all(part.path, '[^/]+/?'),
                lambda kept, segment: CASE
                    WHEN rtrim(segment, '/') = '.' THEN kept
                    WHEN rtrim(segment, '/') = '..' AND NOT regexp_full_match(kept, '/(\.\./)*')
                        THEN regexp_replace(kept, '[^/]+/$', '')
                    ELSE kept || segment END
            ) || part.rest
        ) END AS {name}
    FROM {name}_parts
)"""


_HREF_PREFIX = f"""CASE
    WHEN starts_with(cleaned, '//') THEN 'http:'
    WHEN starts_with(cleaned, '/') THEN 'http://' || {host("src_url")}
    WHEN starts_with(cleaned, 'http:') THEN ''
    ELSE src_url || '/' END"""

# resolved holds every raw anchor with its status, and links those that are 'ok'.
RESOLVED = f"""
{canonical("src_url", "raw_anchors", "page_url")},
{canonical("target", "src_url_added", "href", _HREF_PREFIX)},
resolved AS MATERIALIZED (
    SELECT *,
        CASE WHEN src_url IS NULL THEN 'bad_page' WHEN contains(anchor, 'mailto:') THEN 'mailto'
             WHEN target IS NULL THEN 'invalid' ELSE 'ok' END AS status,
        if(status = 'ok', target, NULL) AS dst_url
    FROM target_added
),
links AS (SELECT * FROM resolved WHERE status = 'ok')"""


_UNIFORM_INITIAL_RANKS = (
    "SELECT 0 AS part, vertex_id, 1 / count(*) OVER () AS jump, jump AS r FROM vertices"
)


def rank_history(
    name: str = "history",
    edges: str = "edges",
    start: str = _UNIFORM_INITIAL_RANKS,
    iterations: int = 10,
) -> str:
    """``name``: the rank ``r`` of each ``part`` and vertex after each ``step``, from 0.

    ``start`` gives every vertex of each part its first rank and its share of the ``jump``.
    """
    return f"""
{name}_edges AS MATERIALIZED (
    SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS chance FROM {edges}
),
{name} AS (
    SELECT 0 AS step, part, vertex_id, jump::DOUBLE AS jump, r::DOUBLE AS r,
           vertex_id NOT IN (SELECT src FROM {edges}) AS dangling
    FROM ({start})
    UNION ALL
    SELECT step + 1, part, vertex_id, jump,
           0.15 * jump + 0.85 * (sum(if(dangling, r, 0)) OVER (PARTITION BY part) * jump
                                 + coalesce(incoming, 0)),
           dangling
    FROM {name} LEFT JOIN (
        SELECT part, dst AS vertex_id, sum(r * chance) AS incoming
        FROM {name} JOIN {name}_edges ON vertex_id = src GROUP BY part, dst
    ) USING (part, vertex_id)
    WHERE step < {iterations}
)"""


# The start of a run that continues from a table saved(vertex_id, rank_score).
SAVED_INITIAL_RANKS = """
SELECT 0 AS part, vertex_id, 1 / count(*) OVER () AS jump, coalesce(rank_score, jump) AS r
FROM vertices LEFT JOIN saved USING (vertex_id)"""


def hits_scores(
    edges: str = "SELECT 0 AS part, * FROM edges",
    saved: str = "SELECT * FROM saved_scores WHERE false",
    iterations: int = 10,
) -> str:
    """``scores``: both scores of each ``part`` and vertex after joint, unscaled iterations."""
    return f"""
flows AS MATERIALIZED (
    SELECT part, src, dst, 'hub' AS side, 'authority' AS other FROM ({edges})
    UNION ALL SELECT part, dst, src, 'authority', 'hub' FROM ({edges})
),
sides AS (
    SELECT DISTINCT 0 AS step, part, side, src AS vertex_id,
           coalesce(if(side = 'hub', hub_score, authority_score), 1)::DOUBLE AS score
    FROM flows LEFT JOIN ({saved}) ON src = vertex_id
    UNION ALL
    SELECT step + 1, part, other, dst, sum(score)
    FROM sides JOIN (SELECT src AS vertex_id, * FROM flows) USING (part, side, vertex_id)
    WHERE step < {iterations} GROUP BY step, part, other, dst
),
scores AS (
    SELECT part, vertex_id, max(score) FILTER (side = 'authority') AS authority_score,
           max(score) FILTER (side = 'hub') AS hub_score
    FROM sides WHERE step = {iterations} GROUP BY ALL
)"""


def parsed_lines(name: str, source: str, score_field: int | None = None) -> str:
    """``name``: the valid lines of ``source`` with ``vertex_id``, ``neighbors`` and ``score``."""
    list_field = 3 if score_field == 2 else 2
    return rf"""
{name} AS MATERIALIZED (
    SELECT * FROM (
        SELECT *, string_split(line_text, chr(9)) AS fields,
            if(len(fields) = 3, fields[{list_field}], fields[2]) AS listed,
            if(len(fields) = 3, fields[{score_field or 3}], NULL) AS score_text,
            try_cast(fields[1] AS BIGINT) AS vertex_id,
            [try_cast(id AS BIGINT) FOR id IN regexp_extract_all(listed, '\d+')] AS neighbors,
            try_cast(score_text AS DOUBLE) AS score
        FROM {source}
    )
    WHERE len(fields) BETWEEN 2 AND {3 if score_field else 2}
      AND regexp_full_match(fields[1], '\d+') AND vertex_id IS NOT NULL
      AND regexp_full_match(listed, 'HANG|[\d ]*') AND list_count(neighbors) = len(neighbors)
      AND (score_text IS NULL
           OR regexp_full_match(score_text, '\d+(\.\d+)?([Ee][+-]?\d+)?') AND isfinite(score))
)"""
