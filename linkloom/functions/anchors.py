"""Hyperlink extraction from HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_remove,
    lit,
    regexp_extract_all,
    substring_index,
    transform,
    when,
    zip_with,
)

# Matches from '<a' to the closing quote of the next 'href="' on the same line.
ANCHOR_PATTERN = r'<a.*?href="(.*?)"'

# A lenient, case-insensitive pattern that accepts any quoting style and multiline tags.
ANY_QUOTING_PATTERN = r"""(?i)<a\s+(?:[^>]*?\s)??href\s*=\s*["']?([^"'\s>]*)"""

MAIL_SCHEME = "mailto:"


def find_anchors(html: Column | str) -> Column:
    """Return an array of all ``ANCHOR_PATTERN`` matches, in document order."""
    # If an '<a' has no href after it on its line, no later one does either. The second alternative
    # consumes the rest of that line, which keeps the scan linear on minified pages.
    matches = regexp_extract_all(html, lit(f"({ANCHOR_PATTERN})|<a.*"), 1)
    return array_remove(matches, "")


def href_of(anchor: Column) -> Column:
    """Extract an anchor's href, which is the text between its last two quotes."""
    return substring_index(substring_index(anchor, '"', -2), '"', 1)


def is_mailto(anchor: Column) -> Column:
    """Check whether ``mailto:`` occurs anywhere in the anchor, not only in its href."""
    return anchor.contains(MAIL_SCHEME)


def extract_hrefs(html: Column | str, pattern: str | None = None) -> Column:
    """Extract the distinct hrefs of a page, excluding mailto links.

    ``pattern`` overrides the default regex; its first group must capture the href.
    """
    if pattern is None:
        anchors = F.filter(find_anchors(html), lambda anchor: ~is_mailto(anchor))
        return array_distinct(transform(anchors, href_of))
    anchors, hrefs = (regexp_extract_all(html, lit(pattern), group) for group in (0, 1))
    masked_hrefs = zip_with(
        anchors, hrefs, lambda anchor, href: when(~is_mailto(anchor), href)
    )
    return array_distinct(array_compact(masked_hrefs))
