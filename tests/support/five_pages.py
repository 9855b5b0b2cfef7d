"""A five-page sample crawl, small enough to verify by hand.

Its link graph contains a cycle, a self-loop, an unfetched dangling vertex, a page with no inbound
links and an isolated page.
"""

from pathlib import Path

from tests.support.warehouse import page

SITE = "site.example"

URL_LINES = [
    "10\thttps://site.example/",
    "",
    "11\thttp://site.example/replaced",
    "11\thttp://site.example/A",
    "12\thttp://site.example/b/",
    "14\thttp://site.example/d",
    "15\thttp://site.example/e",
    "16\thttp://site.example/unfetched",
]
CRAWL_LINES = [
    f"10\t{page('/a', '/A/', 'b')}\tignored",
    f"11\t{page('../b', 'mailto:x@site.example')}",
    f"12\t{page('/', '', 'c')}",
    f"14\t{page('//site.example/b', '/%zz')}",
    f"15\t{page('https://zoo.example/x')}",
]

URLS = [f"http://{SITE}{path}" for path in ("", "/a", "/b", "/b/c", "/d", "/e")]
INDEX_LINES = [f"{n}\t{url}" for n, url in enumerate([*URLS, "http://zoo.example/x"])]
PAIRS = [(0, 1), (0, 2), (1, 2), (2, 0), (2, 2), (2, 3), (4, 2), (5, None)]
ADJACENCY_LINES = ["0\t1 2", "1\t2", "2\t0 2 3", "3\tHANG", "4\t2", "5\tHANG"]
REVERSE_LINES = ["0\t2", "1\t0", "2\t0 1 2 4", "3\t2", "4\tHANG", "5\tHANG"]

# Expected scores, keyed by iteration count and ordered by vertex ID.
RANKS = {
    1: [0.119444444, 0.143055556, 0.473611111, 0.119444444, 0.072222222, 0.072222222],
    2: [0.186342593, 0.102916667, 0.420092593, 0.186342593, 0.052152778, 0.052152778],
    10: [0.173045621, 0.131281672, 0.407227385, 0.173045621, 0.057699851, 0.057699851],
}
AUTHORITIES = {
    1: [1, 1, 4, 1, None],
    3: [6, 5, 19, 6, None],
    10: [1491, 1109, 4370, 1491, None],
}
HUBS = {
    1: [2, 1, 3, None, 1],
    3: [9, 7, 13, None, 7],
    10: [2834, 2259, 3795, None, 2259],
}


def write_lines(path: Path, lines) -> str:
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def read_lines(folder: Path) -> list[str]:
    part_files = sorted(folder.glob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def collect_by_vertex(df, column):
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.vertex_id)]
