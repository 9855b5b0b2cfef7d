"""Test warehouses (directories of Parquet tables) for running the named queries."""

import base64
import os
import zlib
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.sources.tables import SCHEMAS

ROUGH, EMPTY = "rough", "empty"
SITE = "http://site.example"
LARGEST_ID = 2**63 - 1


def encode_payload(html):
    """Compress HTML with zlib and encode it as a base64 payload."""
    return base64.b64encode(zlib.compress(html.encode())).decode()


def page(*hrefs):
    """Return the encoded payload of a page with one anchor per href."""
    return encode_payload("".join(f'<a href="{href}">x</a>' for href in hrefs))


def at(month, day, hour=0, **offset):
    """Return a UTC timestamp in 2024, shifted by ``timedelta(**offset)``."""
    return datetime(2024, month, day, hour, tzinfo=UTC) + timedelta(**offset)


def _anchor(page_url, href, text="Text", found_at=at(3, 2), batch_no=2):
    return 900, page_url, f'<a href="{href}"', href, text, found_at, batch_no


def _edges(pairs, seen_at=at(2, 10), batch_no=10):
    return [(src, dst, seen_at, batch_no) for src, dst in pairs]


# Synthetic test data, including the corrupt payloads and malformed lines.
EDGE_CASE_ROWS = {
    "crawl_records": [
        (9001, page("/odd/a", "../b", "", "mailto:x@site.example"), at(3, 9), 1),
        (9001, page("/odd/a", "/odd/c"), at(3, 9), 30),
        (9001, page("/odd/a", "/odd/c"), at(3, 9), 15),
        (9001, page(), at(3, 9, microseconds=1), 2),
        (9001, page("/odd/undated", "/odd//"), None, 29),
        (9002, page("/odd/a")[:-8], at(3, 9), 3),
        (9003, "!!!", at(3, 9), 3),
        (9003, "", at(3, 9), 3),
        (9003, None, at(3, 9), 3),
        (-5, page("/odd/a"), None, 4),
        (None, page("/odd/lost"), None, 4),
        (None, None, None, 4),
    ],
    "doc_urls": [
        (90001, 9001, f"{SITE}/superseded"),
        (90002, 9001, "https://Site.example/odd/A/"),
        (90003, 9001, "not a url"),
        (90004, 9002, f"{SITE}/odd//"),
        (90005, 9003, f"{SITE}/odd/a"),
        (90006, -5, "//user:secret@site.example:81/x/../y?q=/../#f"),
        (90007, None, f"{SITE}/nobody"),
        (90008, 9004, None),
    ],
    "pages": [
        (9001, f"{SITE}/a", '<a href="">self</a><a href="/b">\n<a\nhref="/unseen">'),
        (9002, f"{SITE}/A/", '<a href="/b"><a title="mailto:" href="/c">'),
        (9003, f"{SITE}/b", None),
        (9004, None, '<a href="http://lost.example">'),
    ],
    "raw_anchors": [
        _anchor(f"{SITE}/odd", "a", " ÉTÉ\t Жук \n", at(3, 2, microseconds=1), 1),
        _anchor(f"{SITE}/odd", "a", "\u00a0", at(3, 2), 30),
        _anchor(f"{SITE}/odd", "a", None, None),
        _anchor("http://[::1]:80/x", "/y"),
        _anchor("http://lonely.example", "mailto:x@site.example"),
        _anchor("http://site.example@evil.example", "//evil.example/site.example"),
        (901, f"{SITE}/odd", None, "b", "Text", at(3, 2), 2),
        (901, f"{SITE}/odd", "<a", None, "Text", at(3, 2), 2),
        (902, None, None, None, None, None, 2),
    ],
    "url_index": [
        (9001, f"{SITE}/odd/a"),
        (9002, f"{SITE}/odd/"),
        (9003, "http://www.site.example/odd//?a=/b#c"),
        (9004, "http://site.example@evil.example?site.example/x"),
        (9005, f"{SITE}/odd/c"),
    ],
    "link_edges": [
        *_edges(pairwise([0, *range(9100, 9130), 9115])),
        *_edges(
            [(9001, 9002), (9002, 9003), (9003, 9004), (9200, 9200), (-7, LARGEST_ID)]
        ),
        *_edges([(9300, 0), (9300, 9301), (9301, 9100), (9302, 9301), (9302, 9303)]),
        *_edges([(None, None), (9400, None), (None, 9401), (9001, 9002)], seen_at=None),
        *_edges([(src, 9500) for src in range(9501, 9507)], at(2, 9, 23), 1),
        *_edges([(src, 9500) for src in range(9501, 9503)], at(2, 2), 30),
    ],
    "adjacency_lines": [
        (90001, "9001\t"),
        (90002, f"0009002\t  9001   {LARGEST_ID} "),
        (90003, f"9003\t1 {LARGEST_ID + 1}"),
        (90004, "9004\tHANG "),
        (90005, "+9005\t1"),
        (90006, "9006\t\u0663"),
        (90007, "9007\t1\t"),
        (90008, "9008\u2028\t1"),
    ],
    "rank_state_lines": [
        (90001, "9001\t1e999\tHANG"),
        (90002, "9002\t0\t"),
        (90003, "9003\t1.\t1"),
        (90004, "9004\t2E+0\t9002 9002"),
        (90005, "9004\t1d\t9002"),
    ],
    "hub_authority_lines": [
        (90001, "hub", "9001\t9002 \t0"),
        (90002, "hub", "9002\tHANG\t7.5"),
        (90003, "authority", "9002\t\t1e-400"),
        (90004, "authority", "9003\t9001 \t3"),
    ],
    "saved_scores": [
        (9001, 0.0, 0.0, 0.0),
        (9002, None, None, None),
        (9999, 0.5, None, 1e40),
    ],
    "spam_reviews": [
        (9001, True, at(3, 1)),
        (9001, False, at(3, 1)),
        (9002, None, at(3, 1)),
        (9400, True, at(3, 22)),
    ],
    "topic_pages": [("alone", 9400), ("Alone", 9200), ("", 9001), (None, None)],
}


def _arrow_table(rows, schema):
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_dataframe(spark, rows, schema):
    """Create a DataFrame from row tuples and a DDL schema string."""
    return spark.createDataFrame(
        _arrow_table(rows, to_arrow_schema(StructType.fromDDL(schema)))
    )


def get_or_create_warehouse(name, output_dir):
    """Return the path to the named warehouse.

    The ``ROUGH`` and ``EMPTY`` warehouses are generated in ``output_dir``. All others are
    expected to exist under ``TEST_DATA_DIR``.
    """
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    if name not in (ROUGH, EMPTY):
        return str(data_dir / name)
    for table in SCHEMAS:
        rows = pq.read_table(data_dir / "sf0.001" / f"{table}.parquet")
        rows = pa.concat_tables(
            [rows, _arrow_table(EDGE_CASE_ROWS[table], rows.schema)]
        )
        pq.write_table(
            rows if name == ROUGH else rows[:0], output_dir / f"{table}.parquet"
        )
    return str(output_dir)


def connect(folder):
    """Open an in-process DuckDB connection with a view for each table."""
    connection = duckdb.connect(config={"threads": 2})
    connection.execute("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    return connection
