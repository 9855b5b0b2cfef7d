"""Write pages as WARC 1.1 records in indexed WACZ (ZIP) packages.

Spark deduplicates payloads and builds the records and their index entries. Each task then streams
its rows into its own packages, so pages with a unique payload are never shuffled.

Each task attempt writes to unique file names. Only packages listed in the ``_packages`` manifest
are valid. Spark commits it last, so failed or duplicate attempts do not affect the result.
"""

import gzip
import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    isnull,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    sha1,
    sha2,
    split,
    struct,
    timestamp_add,
    to_json,
    translate,
    unix_seconds,
    when,
)

from linkloom.llm import arrays, frames
from linkloom.llm.arrays import Batches
from linkloom.llm.frames import Columns
from linkloom.llm.zip_directory import resolve_filesystem
from linkloom.scratch import materialize, scope
from linkloom.sources import folders

PACKAGE_LIST = "_packages"

# Smaller payloads are not deduplicated because the revisit headers would take more space.
MIN_REVISIT_BYTES = 100

# Constants defined by the WARC and WACZ specifications.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGES_HEADER = '{"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}'
_PACKAGE_FIELDS = {"profile": "data-package", "wacz_version": "1.1.1"}

_ARCHIVE = "data.warc.gz"


@dataclass(frozen=True)
class PackageLimits:
    """Package rollover thresholds. ``max_records`` also bounds the in-memory index."""

    max_bytes: int = 1 << 30
    max_records: int = 100_000
    compression_level: int = 4


def _add_member(package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    """Store a member without compression, and describe it as ``datapackage.json`` does."""
    digest, size = hashlib.sha256(), 0
    with package.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    name = path.rpartition("/")[2]
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _fill_package(
    package: zipfile.ZipFile, rows: Iterator[dict], packing: PackageLimits
) -> int:
    """Write rows until the package is full and return the number written."""
    index, pages = [], [_PAGES_HEADER]

    def compress_records() -> Iterator[bytes]:
        offset = 0
        for row in rows:
            record = gzip.compress(row["record"], packing.compression_level, mtime=0)
            location = (
                f'"filename":"{_ARCHIVE}","offset":"{offset}","length":"{len(record)}"'
            )
            index.append(f"{row['entry'].removesuffix('}')},{location}}}")
            pages.append(row["page"])
            yield record
            offset += len(record)
            if offset >= packing.max_bytes or len(index) >= packing.max_records:
                break

    resources = [_add_member(package, f"archive/{_ARCHIVE}", compress_records())]
    for path, lines in (
        ("indexes/index.cdxj", sorted(index)),
        ("pages/pages.jsonl", pages),
    ):
        resources.append(
            _add_member(package, path, (f"{line}\n".encode() for line in lines))
        )
    package.writestr(
        "datapackage.json", json.dumps(_PACKAGE_FIELDS | {"resources": resources})
    )
    return len(index)


def _write_packages(batches: Batches, folder: str, packing: PackageLimits) -> Batches:
    fs, path = resolve_filesystem(folder)
    rows = (
        row
        for chunk in arrays.split_batches(batches, "record")
        for row in chunk.to_pylist()
    )
    for first_row in rows:
        name = f"{uuid.uuid4().hex}.wacz"
        with (
            fs.open_output_stream(
                f"{path}/{name}", None, buffer_size=1 << 20
            ) as stream,
            zipfile.ZipFile(stream, "w") as package,
        ):
            num_records = _fill_package(package, chain([first_row], rows), packing)
        yield pa.record_batch({"name": [name], "records": [num_records]})


def _build_captures(pages_df: DataFrame, fetched_at: Column) -> DataFrame:
    payload = coalesce(col("html").cast("binary"), lit(b""))
    # A line break in a URL would terminate its header field.
    url = replace(regexp_replace("url", r"[\x00-\x1F\x7F]", ""), lit(" "), lit("%20"))
    epoch = expr("TIMESTAMP_NTZ '1970-01-01'")
    utc = timestamp_add("SECOND", unix_seconds(fetched_at), epoch)
    return pages_df.select(
        col("page_id").cast("bigint").alias("page_id"),
        coalesce(nullif(url, lit("")), lit("about:blank")).alias("url"),
        concat(translate(utc.cast("string"), " ", "T"), lit("Z")).alias("date"),
        payload.alias("payload"),
        concat(lit("sha256:"), sha2(payload, 256)).alias("digest"),
    )


def _capture_key() -> Column:
    """Build the key that distinguishes captures of a payload; lowest ``page_id`` sorts first."""
    return struct(isnull("page_id").alias("is_last"), "page_id", "date", "url")


def _with_originals(captures_df: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``original``: the key of the capture that each row duplicates, or null."""
    duplicates_df = materialize(
        captures_df.filter(octet_length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.min(_capture_key()).alias("first"), count("*").alias("captures"))
        .filter("captures > 1")
    )

    def build_columns(matched: Column) -> Columns:
        return {"original": when(matched["first"] != _capture_key(), matched["first"])}

    join_key = {"digest": col("digest")}
    return frames.join_results(
        captures_df, duplicates_df, join_key, build_columns, join=frames.sparse_lookup
    )


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a WARC or HTTP header block, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")


def _record_id(capture_key: Column) -> Column:
    """Build a name-based UUID so a revisit can reference its original without reading it."""
    hex_digest = sha1(concat(capture_key.cast("string"), "digest"))
    return regexp_replace(
        hex_digest,
        "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-5$3-8$4-$5>",
    )


def _record() -> Column:
    original = col("original")
    is_revisit = original.isNotNull()
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": octet_length("payload"),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(_capture_key()),
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("url"),
        "WARC-Page-ID": col("page_id"),
        "WARC-Payload-Digest": col("digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(original),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(http_header) + octet_length(body),
    }
    return concat(
        _format_header("WARC/1.1", warc_fields), http_header, body, lit(b"\r\n\r\n")
    )


def sort_key(url: Column) -> Column:
    """Build a SURT index key: ``example,news)/a?b`` for ``http://www.News.example/a?b#c``."""
    pattern = (
        r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\.)?([^/?#:]*)([^/?#]*)/?([^#]*)"
    )
    host, port, rest = (
        regexp_extract(lower(url), pattern, group) for group in (1, 2, 3)
    )
    return concat(array_join(reverse(split(host, r"\.")), ","), port, lit(")/"), rest)


def _index_entry() -> Column:
    """Build a record's CDXJ line, excluding its filename, offset and length."""
    mime = when(isnull("original"), "text/html").otherwise("warc/revisit")
    fields = struct("url", mime.alias("mime"), lit("200").alias("status"), "digest")
    timestamp = translate("date", "-:TZ", "")
    return concat_ws(" ", sort_key(col("url")), timestamp, to_json(fields))


def write_archives(
    pages_df: DataFrame,
    folder: str,
    *,
    fetched_at: Column | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    packing: PackageLimits = PackageLimits(),
) -> None:
    """Write one record per ``page_id, url, html`` row to packages in a new ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID becomes
    a ``response`` and the rest become ``revisit`` records that reference it. Null IDs sort last,
    with ties broken by timestamp and URL; rows that match on all of these produce identical records.
    ``fetched_at`` is a timestamp column that defaults to the time of the call if omitted or null.

    Null HTML is written as an empty payload, and pages are never truncated. URLs have control
    characters removed and spaces escaped; missing URLs become ``about:blank``. Other columns are
    ignored. Empty input produces a folder with no packages. Tasks write through ``pyarrow.fs``.
    """
    spark = pages_df.sparkSession
    fs, path = folders.get_fs_and_path(spark, folder)
    fs.mkdirs(path)
    folder = fs.makeQualified(path).toString()
    now = lit(datetime.now(UTC))
    captures_df = _build_captures(
        pages_df, now if fetched_at is None else coalesce(fetched_at, now)
    )
    write_partition = partial(_write_packages, folder=folder, packing=packing)
    with scope(spark):
        records_df = _with_originals(captures_df, min_revisit_bytes).select(
            _record().alias("record"),
            _index_entry().alias("entry"),
            to_json(struct("url", col("date").alias("ts"))).alias("page"),
        )
        manifest_df = records_df.mapInArrow(
            write_partition, "name string, records long"
        )
        manifest_df.write.parquet(f"{folder}/{PACKAGE_LIST}")
