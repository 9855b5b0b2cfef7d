"""Row-by-row Python reference implementation of the crawl rules, used to verify the Spark jobs."""

import base64
import re
import unicodedata
import zlib
from collections import defaultdict
from itertools import groupby, pairwise
from typing import NamedTuple

_URL_PATTERN = re.compile(
    r"(?P<origin>(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@\[\]]*@)?"
    r"(?P<host>\[[0-9a-f:]+\]|[a-z0-9.-]+)(?::[0-9]*)?)"
    r"(?P<path>(?:/[^?#\[\]]*)?)(?P<rest>(?:\?[^#]*)?(?:#[^#]*)?)",
    re.IGNORECASE | re.ASCII,
)
_ANCHOR_PATTERN = re.compile(
    '<a[^\n\r\x85\u2028\u2029]*?href="([^\n\r\x85\u2028\u2029]*?)"'
)


def _is_host(name):
    if name.startswith("[") or re.fullmatch(r"(\d+\.){3}\d+", name):
        return name.startswith("[") or all(
            int(octet) < 256 for octet in name.split(".")
        )
    labels = name.removesuffix(".").split(".")
    well_formed = all(label and label == label.strip("-") for label in labels)
    return well_formed and (len(labels) == 1 or labels[-1][0].isalpha())


def _has_illegal_character(url):
    has_control_or_space = any(
        unicodedata.category(c) in ("Cc", "Zs", "Zl", "Zp") for c in url
    )
    return has_control_or_space or re.search(r'["<>\\^`{|}]|%(?![0-9A-Fa-f]{2})', url)


def _normalize_path(path):
    segments, trailing_slash = [], False
    for segment in path.split("/")[1:]:
        removes_previous = segment == ".." and segments and segments[-1] != ".."
        trailing_slash = removes_previous or segment in ("", ".")
        if removes_previous:
            segments.pop()
        elif not trailing_slash:
            segments.append(segment)
    return "".join(f"/{segment}" for segment in segments) + (
        "/" if trailing_slash else ""
    )


def _clean_url(url):
    url = re.sub("[ \t\n]", "", url)
    if url.startswith("www."):
        url = url.replace("www.", "")
    return url.replace("https://", "http://")


def _canonicalize_url(url):
    parts = _URL_PATTERN.fullmatch(url.removesuffix("/"))
    if not parts or not _is_host(parts["host"]) or _has_illegal_character(url):
        return None
    return (parts["origin"] + _normalize_path(parts["path"]) + parts["rest"]).lower()


def canonical(url):
    return None if url is None else _canonicalize_url(_clean_url(url))


def host(url):
    return _URL_PATTERN.match(url)["host"]


def on_site(url):
    return "site.example" in host(url)


def resolve(page_url, href):
    href = _clean_url(href)
    bases = {
        "http:": "",
        "//": "http:",
        "/": f"http://{host(page_url)}",
        "": f"{page_url}/",
    }
    return _canonicalize_url(
        next(base for prefix, base in bases.items() if href.startswith(prefix)) + href
    )


def _inflates_to(compressed, length):
    try:
        return len(zlib.decompressobj().decompress(compressed, length)) == length
    except zlib.error:
        return False


def decode(payload):
    """Decode a payload into ``(html, status)``.

    For a corrupt payload, keep as many 2048-byte blocks as decompress without an error.
    """
    if not payload:
        return None, "missing"
    encoded = re.sub("[^A-Za-z0-9+/_-]", "", payload.split("=")[0])
    encoded = encoded[:-1] if len(encoded) % 4 == 1 else encoded
    compressed = base64.urlsafe_b64decode(encoded + "==")
    decompressor = zlib.decompressobj()
    try:
        decompressed = decompressor.decompress(compressed)
        status = "ok" if decompressor.eof else "truncated"
    except zlib.error:
        decompressed, status = b"", "corrupt"
        while _inflates_to(compressed, len(decompressed) + 2048):
            decompressed = zlib.decompressobj().decompress(
                compressed, len(decompressed) + 2048
            )
    return decompressed.decode(errors="replace"), status


def anchors(html):
    """Return an ``(anchor, href)`` tuple for each anchor matched in the HTML."""
    return [(match[0], match[1]) for match in _ANCHOR_PATTERN.finditer(html or "")]


class Record(NamedTuple):
    doc_id: int | None
    fetched_at: object
    payload: str | None
    html: str | None
    status: str
    url: str | None
    targets: frozenset


class Crawl:
    """Decoded records and resolved links built from ``(doc_id, fetched_at, payload)`` tuples."""

    def __init__(self, fetches, doc_urls, index=()):
        urls = {
            doc_id: canonical(url)
            for doc_id, url in doc_urls
            if doc_id is not None and canonical(url)
        }
        self.records = [self._record(*fetch, urls.get(fetch[0])) for fetch in fetches]
        self.pages = [
            record for record in self.records if record.payload and record.url
        ]
        self.links = {
            (p.doc_id, p.url, target) for p in self.pages for target in p.targets
        }
        self.urls = {page.url for page in self.pages} | {
            target for _, _, target in self.links
        }
        self.index = dict(index)
        self.site_ids = {
            url: vertex for url, vertex in self.index.items() if on_site(url)
        }

    @staticmethod
    def _record(doc_id, fetched_at, payload, url):
        html, status = decode(payload)
        hrefs = [
            href for anchor, href in anchors(html) if url and "mailto:" not in anchor
        ]
        targets = frozenset(resolve(url, href) for href in hrefs) - {None}
        return Record(doc_id, fetched_at, payload, html, status, url, targets)

    def out_lists(self, vertex_ids):
        """Build adjacency lists, restricted to the URLs in ``vertex_ids``."""
        adjacency = defaultdict(
            list,
            {vertex_ids[page.url]: [] for page in self.pages if page.url in vertex_ids},
        )
        for _, source, target in self.links:
            if source in vertex_ids and target in vertex_ids:
                adjacency[vertex_ids[source]].append(vertex_ids[target])
                adjacency.setdefault(vertex_ids[target], [])
        return dict(adjacency)

    def link_periods(self):
        """Yield a validity interval for each maximal run of consecutive fetches containing a link.

        Only fetches that decoded successfully and have a timestamp are considered.
        """
        fetches = defaultdict(lambda: defaultdict(set))
        for page in self.pages:
            if page.status == "ok" and page.fetched_at:
                fetches[page.doc_id, page.url][page.fetched_at] |= page.targets
        for doc_key, targets_by_time in fetches.items():
            fetch_times = sorted(targets_by_time)
            next_fetch_time = dict(pairwise([*fetch_times, None]))
            for target in set().union(*targets_by_time.values()):
                for has_link, run in groupby(
                    fetch_times, lambda time: target in targets_by_time[time]
                ):
                    if has_link and (run := list(run)):
                        yield *doc_key, target, run[0], next_fetch_time[run[-1]], run[
                            -1
                        ], len(run)
