"""DataFrame transformations for URL canonicalization, resolution and filtering by site.

Each rule is a separate projection, because the rules reference their input several times and
nesting them would produce a very large expression tree.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from linkloom.functions import urls
from linkloom.functions.anchors import is_mailto
from linkloom.functions.columns import with_computed_once

_TEMP_URL_COLUMN = "_draft_url"


def _prepare_temp_url(df: DataFrame, input_col: str) -> DataFrame:
    temp_df = df.withColumn(_TEMP_URL_COLUMN, urls.remove_whitespace(col(input_col)))
    return temp_df.withColumn(
        _TEMP_URL_COLUMN, urls.normalize_url_prefix(col(_TEMP_URL_COLUMN))
    )


def _finalize_temp_url(df: DataFrame, output_col: str) -> DataFrame:
    temp_df = df.withColumn(
        _TEMP_URL_COLUMN, urls.strip_trailing_slash(col(_TEMP_URL_COLUMN))
    )
    return with_computed_once(
        temp_df, **{output_col: urls.normalize_url(col(_TEMP_URL_COLUMN))}
    ).drop(_TEMP_URL_COLUMN)


def canonicalize(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Canonicalize the absolute URLs in ``input_col`` into ``output_col``, null if invalid.

    Not idempotent: a canonical URL may end in a slash, which a second pass would drop.
    """
    return _finalize_temp_url(_prepare_temp_url(df, input_col), output_col)


def resolve_hrefs(links: DataFrame) -> DataFrame:
    """Add ``dst_url`` by resolving ``href`` against the canonical ``src_url``, null if invalid."""
    temp_df = _prepare_temp_url(links, "href")
    temp_df = temp_df.withColumn(
        _TEMP_URL_COLUMN, urls.to_absolute_url(col(_TEMP_URL_COLUMN), col("src_url"))
    )
    return _finalize_temp_url(temp_df, "dst_url")


def resolve_anchors(anchors: DataFrame) -> DataFrame:
    """Add ``src_url``, ``dst_url`` and ``status`` to rows of ``page_url, anchor, href``.

    The status is 'bad_page', 'mailto', 'invalid' or 'ok'; only an 'ok' row has a ``dst_url``.
    """
    status = (
        when(col("src_url").isNull(), "bad_page")
        .when(is_mailto(col("anchor")), "mailto")
        .when(col("dst_url").isNull(), "invalid")
        .otherwise("ok")
    )
    return (
        resolve_hrefs(canonicalize(anchors, "page_url", "src_url"))
        .withColumn("status", status)
        .withColumn("dst_url", when(col("status") == "ok", col("dst_url")))
    )


def filter_valid_anchors(anchors: DataFrame) -> DataFrame:
    """Resolve anchors and keep the rows with status 'ok'."""
    return resolve_anchors(anchors).filter(col("status") == "ok").drop("status")


def filter_site(df: DataFrame, url_col: str, site: str) -> DataFrame:
    """Keep the rows whose canonical URL has a host that contains ``site``."""
    return df.filter(col(url_col).contains(site) & urls.is_on_site(url_col, site))


def classify_site_urls(index: DataFrame, site: str) -> DataFrame:
    """Return the site's URLs with ``host`` and ``relation`` (main, subdomain or lookalike)."""
    host = col("host")
    relation = (
        when(host == site, "main")
        .when(host.endswith(f".{site}"), "subdomain")
        .otherwise("lookalike")
    )
    site_urls = filter_site(index, "url", site).withColumn("host", urls.host("url"))
    return site_urls.withColumn("relation", relation)
