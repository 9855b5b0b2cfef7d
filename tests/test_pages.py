"""Tests for payload decoding and href extraction. All corrupt input is synthetic."""

import base64
import random
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.functions import payloads
from linkloom.functions.anchors import ANY_QUOTING_PATTERN, extract_hrefs
from linkloom.functions.payloads import BLOCK_BYTES, decode_payload
from linkloom.operators import crawl
from tests.support import plain_crawl
from tests.support.compare import rows
from tests.support.warehouse import encode_payload

LONG_TEXT = "".join(random.Random(0).choices("abcdefgh <>", k=5 * BLOCK_BYTES))

HREFS = {
    '<a class="k" href="/x">': ["/x"],
    '<a href="/x"><a href=""><a href="/x">': ["/x", ""],
    '<A HREF="/x">': [],
    "<a href='/x'>": [],
    '<a\nhref="/x">': [],
    '<a href="/x\u2028">': [],
    '<aside>\r<a href="/x">': ["/x"],
    '<article><link href="/css"><a href="/x">': ["/css", "/x"],
    '<a data-href="/d" href="/x">': ["/d"],
    '<!-- <a href="/c"> -->': ["/c"],
    '<a href="/q?a=1&amp;b=2">': ["/q?a=1&amp;b=2"],
    '<a href="mailto:x@site.example"><a title="mailto:" href="/x">': [],
    '<a href="MAILTO:x">': ["MAILTO:x"],
}


@settings(database=None, deadline=None)
@given(
    text=st.text(), url_safe=st.booleans(), padded=st.booleans(), gap=st.integers(0, 20)
)
def test_decodes_all_base64_variants(text, url_safe, padded, gap):
    payload = base64.b64encode(
        zlib.compress(text.encode()), b"-_" if url_safe else None
    )
    payload = payload if padded else payload.rstrip(b"=")
    assert decode_payload(payload[:gap] + " é".encode() + payload[gap:]) == (text, "ok")


@pytest.mark.parametrize(
    ("payload", "expected"),
    [
        (None, (None, "missing")),
        (b"", (None, "missing")),
        (b"=abcd", ("", "truncated")),
        (base64.b64encode(b"plain text"), ("", "corrupt")),
        (base64.b64encode(zlib.compress(b"page") + b"trailer"), ("page", "ok")),
        (base64.b64encode(zlib.compress(b"a\xe2\x82b\xff")), ("a\ufffdb\ufffd", "ok")),
    ],
)
def test_decode_payload_edge_cases(payload, expected):
    assert decode_payload(payload) == expected


def test_decodes_multibyte_character_across_block_boundary():
    text = "x" * (BLOCK_BYTES - 1) + "é"
    assert decode_payload(encode_payload(text).encode()) == (text, "ok")


def test_truncated_payload_returns_decompressed_prefix():
    payload = encode_payload(LONG_TEXT).encode()
    text, status = decode_payload(payload[: len(payload) // 8 * 4 + 1])
    assert (
        status == "truncated" and len(text) > BLOCK_BYTES and LONG_TEXT.startswith(text)
    )


@pytest.mark.parametrize(
    ("length", "blocks"), [(2047, 0), (4096, 1), (4097, 2), (10240, 4)]
)
def test_checksum_mismatch_keeps_preceding_blocks(length, blocks):
    compressed = zlib.compress(LONG_TEXT[:length].encode())[:-4] + bytes(4)
    assert decode_payload(base64.b64encode(compressed)) == (
        LONG_TEXT[: blocks * BLOCK_BYTES],
        "corrupt",
    )


@pytest.mark.parametrize(
    ("fault", "message", "blocks"),
    [(b"\x07", "invalid block type", 1), (b"\x03\x5e\x00\x00", "too far back", 2)],
)
def test_block_ending_at_corruption_is_kept_only_for_invalid_distance(
    fault, message, blocks
):
    compressor = zlib.compressobj()
    compressed = compressor.compress(LONG_TEXT[: 2 * BLOCK_BYTES].encode())
    compressed += compressor.flush(zlib.Z_SYNC_FLUSH) + fault
    with pytest.raises(zlib.error, match=message):
        zlib.decompress(compressed)
    assert decode_payload(base64.b64encode(compressed)) == (
        LONG_TEXT[: blocks * BLOCK_BYTES],
        "corrupt",
    )


def test_corruption_at_any_offset_keeps_preceding_blocks():
    compressed = zlib.compress(LONG_TEXT[:-7].encode())
    for offset in range(0, len(compressed), 7):
        payload = base64.b64encode(
            compressed[:offset] + b"\xff\xff" + compressed[offset + 2 :]
        )
        assert decode_payload(payload) == plain_crawl.decode(payload.decode())


def test_decoding_keeps_rows_aligned_across_batches(table):
    records_df = table(
        [(encode_payload(str(n)), n) for n in range(1500)],
        "payload string, doc_id bigint",
    )
    assert rows(crawl.decode_pages(records_df.coalesce(1))) == [
        (n, str(n), "ok") for n in range(1500)
    ]


def test_extract_hrefs_with_default_pattern(table):
    pages_df = table([(html,) for html in HREFS], "html string")
    assert dict(rows(pages_df.select("html", extract_hrefs("html")))) == HREFS


def test_extract_hrefs_with_custom_pattern(table):
    html = (
        "<A HREF='/a'><a\nhref = /b><a data-href=\"/d\" href=\"/c\"><a href='mailto:x'>"
    )
    result_df = table([(html,)], "html string").select(
        extract_hrefs("html", ANY_QUOTING_PATTERN)
    )
    assert rows(result_df) == [(["/a", "/b", "/c"],)]


def test_long_line_of_tags_without_links_is_scanned_in_linear_time(table):
    # Restarting the scan at every tag would take hours on this input.
    html = '<a href="/first">' + "<aside>" * 500_000 + '\n<a href="/last">'
    assert rows(table([(html,)], "html string").select(extract_hrefs("html"))) == [
        (["/first", "/last"],)
    ]


def test_decoded_batches_flush_by_size_without_splitting_pages(monkeypatch):
    monkeypatch.setattr(payloads, "_CHARS_PER_BATCH", 1000)
    pages = [letter * size for letter, size in zip("abcde", (600, 600, 5000, 1, 1))]
    encoded = [
        base64.b64encode(zlib.compress(page.encode())).decode() for page in pages
    ]
    batches = list(
        payloads.unpack_batches([pa.record_batch({"n": range(5), "payload": encoded})])
    )
    assert [batch["n"].to_pylist() for batch in batches] == [[0, 1], [2], [3, 4]]
    assert pa.concat_batches(batches)["html"].to_pylist() == pages
