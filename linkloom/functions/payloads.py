"""Decoding of crawl payloads, which are zlib-compressed, base64-encoded HTML.

Spark has no built-in zlib decompression function, so this runs in Python on Arrow batches.
"""

import binascii
import string
import sys
import zlib
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark import cloudpickle

OK = "ok"
TRUNCATED = "truncated"
CORRUPT = "corrupt"
MISSING = "missing"

# For a corrupt page, only complete blocks of this size before the error are recovered.
BLOCK_BYTES = 2048

# Decompressed pages are several times larger, so flush a batch once it reaches this size.
_CHARS_PER_BATCH = 1 << 24

_SYMBOLS = (string.ascii_letters + string.digits + "+/-_").encode()
_NOT_SYMBOLS = bytes(byte for byte in range(256) if byte not in _SYMBOLS)
_FROM_URL_SAFE = bytes.maketrans(b"-_", b"+/")


def _from_base64(payload: bytes) -> bytes:
    encoded = payload.partition(b"=")[0].translate(_FROM_URL_SAFE, _NOT_SYMBOLS)
    if len(encoded) % 4 == 1:
        encoded = encoded[:-1]
    return binascii.a2b_base64(encoded + b"=" * (-len(encoded) % 4))


def _decompress_until_error(compressed: bytes) -> bytes:
    """Decompress block by block, discarding the block in which zlib raises an error.

    zlib reads ahead after filling a block, so a block that ends exactly at the error is also lost.
    The exception is "invalid distance too far back", which is only detected once there is room for
    more output.
    """
    decompressor, blocks = zlib.decompressobj(), []
    with suppress(zlib.error):
        while (
            len(block := decompressor.decompress(compressed, BLOCK_BYTES))
            == BLOCK_BYTES
        ):
            blocks.append(block)
            compressed = decompressor.unconsumed_tail
    return b"".join(blocks)


def decode_payload(payload: bytes | None) -> tuple[str | None, str]:
    """Decode one payload and return the recoverable HTML and the decode status."""
    if not payload:
        return None, MISSING
    compressed = _from_base64(payload)
    decompressor = zlib.decompressobj()
    try:
        html_bytes = decompressor.decompress(compressed)
        status = OK if decompressor.eof else TRUNCATED
    except zlib.error:
        html_bytes, status = _decompress_until_error(compressed), CORRUPT
    return html_bytes.decode("utf-8", "replace"), status


def _with_decoded_pages(
    records: pa.RecordBatch, decoded: list[tuple[str | None, str]]
) -> pa.RecordBatch:
    columns = {
        name: records[name] for name in records.schema.names if name != "payload"
    }
    for name, values in zip(("html", "decode_status"), zip(*decoded)):
        columns[name] = pa.array(values, pa.string())
    return pa.record_batch(columns)


def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the ``payload`` column of each batch with ``html`` and ``decode_status``."""
    for batch in batches:
        decoded, char_count = [], 0
        for end, payload in enumerate(batch["payload"].cast(pa.large_binary()), 1):
            decoded.append(decode_payload(payload.as_py()))
            char_count += len(decoded[-1][0] or "")
            if char_count >= _CHARS_PER_BATCH or end == len(batch):
                yield _with_decoded_pages(batch[end - len(decoded) : end], decoded)
                decoded, char_count = [], 0


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
