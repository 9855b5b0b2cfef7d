"""URL normalization rules that determine when two URLs refer to the same page.

The rules are string rewrites and are deliberately narrower than RFC 3986: stored indexes are keyed
by their output, so changing them changes vertex ids. ``operators.urls`` applies them in order.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    substring_index,
    try_parse_url,
    when,
)

# Characters removed from any position in a URL.
WHITESPACE_CHARS = " \t\n"

_URL_PARTS_PATTERN = r"^([^/]*//[^/?#]*)([^?#]*)(.*)"
_HOST_PATTERN = r"^[^/]*//(?:[^/?#@]*+@)?(\[[^\]]*\]|[^:/?#]*)"
_SECTION_PATTERN = r"^[^/]*//[^/?#]*/([^/?#]*)"


def _replace(text: Column, old: str, new: str = "") -> Column:
    return replace(text, lit(old), lit(new))


def remove_whitespace(url: Column) -> Column:
    """Remove all spaces, tabs and line feeds."""
    for char in WHITESPACE_CHARS:
        url = _replace(url, char)
    return url


def normalize_url_prefix(url: Column) -> Column:
    """Replace ``https://`` with ``http://``; remove every ``www.`` if the URL starts with one."""
    stripped_url = when(url.startswith("www."), _replace(url, "www.")).otherwise(url)
    return _replace(stripped_url, "https://", "http://")


def to_absolute_url(href: Column, page_url: Column) -> Column:
    """Resolve an href to an absolute URL, treating the full page URL as the base directory."""
    base = (
        when(href.startswith("http:"), "")
        .when(href.startswith("//"), "http:")
        .when(href.startswith("/"), concat(lit("http://"), host(page_url)))
        .otherwise(concat(page_url, lit("/")))
    )
    return concat(base, href)


def strip_trailing_slash(url: Column) -> Column:
    """Remove a single trailing slash."""
    return when(url.endswith("/"), left(url, length(url) - 1)).otherwise(url)


def _apply_path_segment(walked: Column, segment: Column) -> Column:
    has_parent = (walked != "/") & ~walked.endswith("/../")
    return (
        when(segment.isin(".", "./"), walked)
        .when(
            segment.isin("..", "../") & has_parent,
            regexp_replace(walked, r"/[^/]++/\z", "/"),
        )
        .otherwise(concat(walked, segment))
    )


def _remove_dot_segments(url: Column) -> Column:
    origin, path, suffix = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    segments = regexp_extract_all(path, lit("[^/]+/?"), 0)
    return concat(
        origin, aggregate(segments, left(path, lit(1)), _apply_path_segment), suffix
    )


def normalize_url(url: Column) -> Column:
    """Lowercase a URL and remove dot segments and duplicate slashes from its path.

    Returns null if the URL is malformed or has no host.
    """
    has_host = try_parse_url(url, lit("HOST")).isNotNull()
    may_need_cleanup = url.contains("/.") | (substring_index(url, "//", 2) != url)
    return when(
        has_host,
        lower(when(may_need_cleanup, _remove_dot_segments(url)).otherwise(url)),
    )


def host(url: Column | str) -> Column:
    """Extract the host of a valid URL, without user info or port."""
    return regexp_extract(url, _HOST_PATTERN, 1)


def section(url: Column | str) -> Column:
    """Return the first path segment of a valid URL, or '' if it has none."""
    return regexp_extract(url, _SECTION_PATTERN, 1)


def is_on_site(url: Column | str, site: str) -> Column:
    """Check whether the host contains ``site``; subdomains and lookalike domains also match."""
    return host(url).contains(site)


def page_identity(url: Column | str) -> Column:
    """Strip the query, fragment, trailing slashes and leading ``www.`` from a canonical URL."""
    stripped_url = rtrim(regexp_extract(url, r"^[^?#]*", 0), lit("/"))
    return regexp_replace(stripped_url, r"^http://www\.", "http://")
