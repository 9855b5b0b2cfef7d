"""Tests for URL canonicalization and link resolution."""

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from linkloom.functions import urls as url_functions
from linkloom.operators import urls
from tests.support import plain_crawl
from tests.support.compare import rows

CANONICAL_FORMS = {
    "https://Site.example/A/": "http://site.example/a",
    "http://site.example/a b\tc\n": "http://site.example/abc",
    "http://site.example/a\r": None,
    "http://www.site.example": "http://www.site.example",
    "www.site.example/a": None,
    "HTTPS://site.example": "https://site.example",
    "//site.example/a": "//site.example/a",
    "http://site.example/?id=1#Top": "http://site.example/?id=1#top",
    "http://site.example/r?u=https://b.example": "http://site.example/r?u=http://b.example",
    "http://site.example?u=/../x": "http://site.example?u=/../x",
    "http://site.example/a/./b/../c": "http://site.example/a/c",
    "http://site.example/a/b/../../../c": "http://site.example/../c",
    "http://site.example/../../a/..": "http://site.example/../../",
    "http://site.example/a../..": "http://site.example/",
    "http://site.example/.hidden/...": "http://site.example/.hidden/...",
    "http://site.example/a//b": "http://site.example/a/b",
    "http://site.example/a//": "http://site.example/a/",
    "http://site.example///": "http://site.example/",
    "http://site.example/É": "http://site.example/é",
    "http://Me@10.0.0.1:80/x?": "http://me@10.0.0.1:80/x?",
    "http://[2001:DB8::7]/x": "http://[2001:db8::7]/x",
    "http://site.example/%zz": None,
    "http://a_b.example/x": None,
    "http://sité.example": None,
    " ": None,
    None: None,
}

PAGE = "http://site.example:8080/n/p"
TARGETS = {
    "/x": "http://site.example/x",
    "/": "http://site.example",
    "//b.example/x": "http://b.example/x",
    "https://b.example/X/": "http://b.example/x",
    "x": f"{PAGE}/x",
    "../x": "http://site.example:8080/n/x",
    "../": "http://site.example:8080/n/",
    "": PAGE,
    "#top": f"{PAGE}/#top",
    "?q=1": f"{PAGE}/?q=1",
    "www.b.example/x": f"{PAGE}/b.example/x",
    "javascript:void(0)": f"{PAGE}/javascript:void(0)",
    "ftp://b.example/f": f"{PAGE}/ftp:/b.example/f",
    "http:foo": None,
    "/x#a#b": None,
    None: None,
}

URL_FRAGMENTS = "/ / // . .. ../ ./ a B É ? # %2F % www. https:// http: b.example :80 @ _ [ |".split()
HREFS = st.lists(st.sampled_from([*URL_FRAGMENTS, " "]), max_size=8).map("".join)


def test_canonicalizes_urls(table):
    raw_df = table([(url,) for url in CANONICAL_FORMS], "url string")
    assert dict(rows(urls.canonicalize(raw_df, "url", "canonical"))) == CANONICAL_FORMS


def resolve(table, hrefs):
    links_df = table([(PAGE, href) for href in hrefs], "src_url string, href string")
    return dict(rows(urls.resolve_hrefs(links_df).select("href", "dst_url")))


def test_resolves_hrefs(table):
    assert resolve(table, TARGETS) == TARGETS


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(hrefs=st.lists(HREFS, min_size=300, max_size=300))
def test_resolves_arbitrary_hrefs(table, hrefs):
    assert resolve(table, hrefs) == {
        href: plain_crawl.resolve(PAGE, href) for href in hrefs
    }


def test_extracts_url_components(table):
    expected = {
        "http://www.a.example/b//?c=/d#e": ("www.a.example", "b", "http://a.example/b"),
        "http://me:x@a.example:81": ("a.example", "", "http://me:x@a.example:81"),
        "http://a.example?b=/c@d": ("a.example", "", "http://a.example"),
        "http://[::1]:80/x": ("[::1]", "x", "http://[::1]:80/x"),
    }
    extractors = url_functions.host, url_functions.section, url_functions.page_identity
    result_df = table([(url,) for url in expected], "url string").select(
        "url", *(extractor(col("url")) for extractor in extractors)
    )
    assert {url: tuple(components) for url, *components in rows(result_df)} == expected


def test_classifies_site_urls_by_host_only(table):
    expected = {
        "http://site.example:8080/a": "main",
        "http://news.site.example": "subdomain",
        "http://mysite.example": "lookalike",
        "http://site.example.cache.test": "lookalike",
    }
    unrelated_urls = [
        "http://site.example@b.test",
        "http://b.test/site.example",
        "http://sitexexample",
    ]
    index_df = table([(url,) for url in [*expected, *unrelated_urls]], "url string")
    assert (
        dict(rows(urls.classify_site_urls(index_df, "site.example").drop("host")))
        == expected
    )
