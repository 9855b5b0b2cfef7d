"""Tests for writing and range-reading WACZ packages. All pages and corrupt data are synthetic."""

import base64
import gzip
import hashlib
import io
import json
import shutil
import zipfile
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from linkloom.llm import archive_reader, queries, zip_directory
from linkloom.llm.archive_reader import header_field, read_archives
from linkloom.llm.archive_writer import PackageLimits, sort_key, write_archives
from linkloom.llm.zip_directory import CorruptArchiveError
from tests.support.compare import assert_rows, rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
ROUND_TRIP_COLUMNS = ["page_id", "payload", "record_type", "refers_to", "problem"]


def expected_records(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, _, text in pages
            if text == html and other_id is not None
        ]
        original_id = (
            min(matching_ids, default=None) if len(payload) >= 100 else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, payload, *type_and_ref, None


def build_zip(members, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, (content, compression) in members.items():
            package.writestr(name, content, compression)
    return buffer.getvalue()


def read_zip_members(file):
    return {
        member.name: file.read_at(
            member.length, zip_directory.data_offset(file, member)
        )
        for member in zip_directory.iter_members(file)
        if member.length < 1 << 20
    }


def record(
    record_type, url, block, payload, content_type="application/http;msgtype=response"
):
    """Return a WARC record in the style of a third-party writer, along with its index fields."""
    digest = f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
    header = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Target-URI: <{url}>\r\n"
        f"WARC-Date: 2024-03-01T10:00:00Z\r\nWARC-Payload-Digest: {digest}\r\n"
        f"Content-Type: {content_type}\r\ncontent-length: {len(block)}\r\n\r\n"
    )
    fields = {
        "url": url,
        "digest": digest,
        "mime": "warc/revisit" if record_type == "revisit" else "a/b",
    }
    return header.encode() + block + b"\r\n\r\n", fields


def build_indexed_archive(name, records, compress=bytes):
    """Return the bytes of a WARC file and of its CDXJ index."""
    content, lines = b"", []
    for data, fields in records:
        location = {
            "filename": name,
            "offset": len(content),
            "length": len(compress(data)),
        }
        lines.append(f"example)/ 20240301100000 {json.dumps(fields | location)}\n")
        content += compress(data)
    return content, "".join(lines).encode()


@given(
    st.dictionaries(st.text("abé/", min_size=1).map("x{}x".format), st.binary()),
    st.sampled_from([b"", b"PK\5\6" + bytes(30), b"c" * 65_535]),
    st.booleans(),
)
def test_reads_members_from_standard_and_zip64_directories(
    contents, comment, use_zip64
):
    with pytest.MonkeyPatch.context() as patch:
        if use_zip64:
            patch.setattr(zipfile, "ZIP64_LIMIT", 3)
            patch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
        members = {
            name: (content, zipfile.ZIP_STORED) for name, content in contents.items()
        }
        data = build_zip(members, comment)
    assert read_zip_members(pa.BufferReader(data)) == contents


def test_reads_member_beyond_4_gib_with_random_access(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as sparse_file:
        sparse_file.seek(5 << 30)
        with zipfile.ZipFile(sparse_file, "w") as package:
            package.writestr("far", b"content")
    with zip_directory.open_random_access(f"file://{tmp_path}/sparse.zip") as file:
        assert read_zip_members(file) == {"far": b"content"}


@pytest.mark.parametrize("kept", [slice(0), slice(-1), slice(9, None)])
def test_corrupt_zip_directory_raises(kept):
    with pytest.raises(CorruptArchiveError):
        read_zip_members(
            pa.BufferReader(build_zip({"a": (b"b", zipfile.ZIP_STORED)})[kept])
        )


def test_report_includes_every_page(spark, corpus, stored):
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            original_id,
        )
        for page_id, payload, record_type, original_id, _ in expected_records(
            stored("pages", "page_id", "url", "html")
        )
    ]
    assert_rows(queries.archived_pages(spark, corpus), expected)


def test_edge_case_pages_round_trip(spark, table, tmp_path, words):
    long_text = " ".join(words(700_000))
    format_markers = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\nPK\5\6"
    pages = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a/b c\r\nWARC-Page-ID: 9", format_markers),
    ]
    pages += [(4, "u", "é" * 49 + "x"), (5, "u", "é" * 49 + "x"), (7, "u", "é" * 50)]
    pages += [(-6, "u", "é" * 50), (None, "u", "é" * 50), (None, "u", "alone " * 20)]
    pages += [*[(8, "u", long_text)] * 2, *[(9, "u", long_text)] * 2]
    extra_columns = {
        name: lit(name) for name in ("payload", "digest", "original", "date", "a.b")
    }
    write_archives(
        table(pages, PAGES_SCHEMA).withColumns(extra_columns), f"{tmp_path}/a b"
    )
    result_df = read_archives(spark, f"{tmp_path}/a b")
    assert_rows(result_df.select(ROUND_TRIP_COLUMNS), expected_records(pages))
    assert dict(
        rows(result_df.filter("page_id BETWEEN 1 AND 3").select("page_id", "url"))
    ) == {
        1: "about:blank",
        2: "about:blank",
        3: "http://a/b%20cWARC-Page-ID:%209",
    }


def test_skewed_payload_round_trips_across_packages_and_index_splits(
    spark, table, tmp_path, split_everything
):
    pages = [
        (n, f"http://a.example/{n}", f"page {n % 3 and n} " * 30) for n in range(1, 301)
    ]
    write_archives(
        table(pages, PAGES_SCHEMA),
        f"{tmp_path}/out",
        packing=PackageLimits(max_records=40),
    )
    packages_df = archive_reader.list_packages(spark, f"{tmp_path}/out")
    index_df = archive_reader.read_index(
        archive_reader.list_members(packages_df), stretch_bytes=199
    )
    assert packages_df.count() >= 8
    assert_rows(
        archive_reader.read_records(index_df).select(ROUND_TRIP_COLUMNS),
        expected_records(pages),
    )
    filtered_df = archive_reader.read_records(
        index_df, col("sort_key") == "example,a)/300"
    )
    assert_rows(
        filtered_df.select(ROUND_TRIP_COLUMNS),
        [(300, b"page 0 " * 30, "revisit", 3, None)],
    )


def test_packages_are_compatible_with_third_party_readers(spark, table, tmp_path):
    fetched_at = datetime(2024, 3, 1, 10, 30, tzinfo=UTC)
    pages_df = table(
        [(1, "http://b.example", "x" * 100), (2, "http://a.example", "x" * 100)],
        PAGES_SCHEMA,
    )
    write_archives(pages_df, str(tmp_path), fetched_at=lit(fetched_at))
    entries = []
    for package in map(zipfile.ZipFile, tmp_path.glob("*.wacz")):
        assert package.testzip() is None
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            digest = hashlib.sha256(package.read(resource["path"])).hexdigest()
            assert resource["hash"] == f"sha256:{digest}"
        lines = package.read("indexes/index.cdxj").decode().splitlines()
        content = gzip.decompress(package.read("archive/data.warc.gz"))
        assert lines == sorted(lines) and content.count(b"WARC/1.1\r\n") == len(lines)
        entries += [line.split()[:2] for line in lines]
    assert sorted(entries) == [[f"example,{host})/", "20240301103000"] for host in "ab"]
    id_columns = (
        header_field("header", name) for name in ("WARC-Record-ID", "warc-refers-to")
    )
    result_df = (
        read_archives(spark, str(tmp_path))
        .orderBy("page_id")
        .select(*id_columns, "fetched_at")
    )
    response, revisit = rows(result_df)
    assert (
        response[1:] == (None, fetched_at) and revisit[1] == response[0] != revisit[0]
    )


def test_reads_only_committed_packages(spark, table, tmp_path):
    write_archives(table([(1, "u", "one")], PAGES_SCHEMA), f"{tmp_path}/out")
    shutil.copy(
        next(tmp_path.glob("out/*.wacz")), tmp_path / "out/doubled-attempt.wacz"
    )
    (tmp_path / "out/lost-attempt.wacz").write_bytes(b"PK\3\4 cut short")
    assert read_archives(spark, f"{tmp_path}/out").count() == 1
    with pytest.raises(Exception, match="already exists"):
        write_archives(table([], PAGES_SCHEMA), f"{tmp_path}/out")
    (tmp_path / "stopped/_packages").mkdir(parents=True)
    with pytest.raises(ValueError, match="never finished"):
        read_archives(spark, f"{tmp_path}/stopped")


def test_empty_input_produces_no_records(spark, table, tmp_path):
    write_archives(table([], PAGES_SCHEMA), str(tmp_path))
    assert read_archives(spark, str(tmp_path)).collect() == []


def test_reads_third_party_packages_with_corrupt_records(spark, tmp_path):
    ok_header = b"HTTP/1.1 200 OK\r\n\r\n"
    chunked_header = b"HTTP/1.1 200 OK\nTransfer-Encoding: chunked\n\n"
    valid_records = [
        record("response", "plain", ok_header + b"one", b"one"),
        record(
            "response",
            "chunked",
            chunked_header + b"2;x\r\ntw\r\n1\r\no\r\n0\r\n\r\n",
            b"two",
        ),
        record("resource", "resource", b"a\r\n\r\nb", b"a\r\n\r\nb", "text/plain"),
    ]
    edge_case_records = [
        record("revisit", "revisit", ok_header, b"one"),
        record("revisit", "orphan", ok_header, b"never stored"),
        record("response", "altered", ok_header + b"after", b"before"),
        (b"not a record", {}),
    ]
    first_warc, first_index = build_indexed_archive(
        "a.warc.gz", valid_records, gzip.compress
    )
    second_warc, second_index = build_indexed_archive("b.warc", edge_case_records)
    packages = {
        "one.wacz": {
            "archive/a.warc.gz": (first_warc, zipfile.ZIP_STORED),
            "indexes/index.cdx.gz": (gzip.compress(first_index), zipfile.ZIP_STORED),
            "indexes/index.idx": (b"not needed", zipfile.ZIP_DEFLATED),
        },
        "two.wacz": {
            "indexes/i.cdxj": (
                b"!meta 0 {}\n\nbad line\n" + second_index,
                zipfile.ZIP_DEFLATED,
            ),
            "archive/b.warc": (second_warc, zipfile.ZIP_STORED),
        },
    }
    for name, members in packages.items():
        (tmp_path / name).write_bytes(build_zip(members))
    assert_rows(
        read_archives(spark, str(tmp_path)).select("url", "payload", "problem"),
        [
            ("plain", b"one", None),
            ("chunked", b"two", None),
            ("resource", b"a\r\n\r\nb", None),
            ("revisit", b"one", None),
            ("orphan", None, "the original of the revisit is not in the index"),
            (None, None, "the payload does not have its digest"),
            *[(None, None, "the range does not hold a whole WARC record")] * 2,
        ],
    )
    (tmp_path / "bare.wacz").write_bytes(
        build_zip({"archive/b.warc": (second_warc, zipfile.ZIP_STORED)})
    )
    with pytest.raises(Exception, match="bare.wacz: the package has no index"):
        read_archives(spark, str(tmp_path))


def test_sort_key_groups_urls_by_domain(spark):
    key = sort_key(lit("HTTPS://me@www.News.example:81/a?b#c"))
    assert spark.range(1).select(key).first()[0] == "example,news:81)/a?b"
