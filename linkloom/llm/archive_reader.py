"""Read WARC records from WACZ (ZIP) packages without extracting them.

Reading has three stages, each of which returns a DataFrame:

1. ``list_members`` reads the ZIP central directory of each package.
2. ``read_index`` parses the CDXJ indexes and joins each entry to the archive member it references,
   giving each record's byte range within its package.
3. ``read_records`` fetches the ranges of selected index rows, coalescing nearby reads.

Filtering the index therefore limits I/O, and large packages are split across as many tasks as
needed. Revisit records are joined to the byte range of their original, so no payload is shuffled.
"""

import base64
import gzip
import hashlib
import io
import math
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    floor,
    get,
    json_tuple,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_replace,
    sequence,
    some,
    struct,
    try_subtract,
    when,
)

from linkloom.llm import arrays, zip_directory
from linkloom.llm.archive_writer import PACKAGE_LIST
from linkloom.llm.arrays import Batches, append_columns
from linkloom.llm.zip_directory import (
    DEFLATED,
    STORED,
    CorruptArchiveError,
    open_random_access,
)
from linkloom.operators.skew import lookup
from linkloom.scratch import materialize, materialize_with_totals
from linkloom.sources import folders

# Packages are divided into splits of this size, with several splits per task.
SPLIT_BYTES = 1 << 22
_SPLITS_PER_TASK = 16

# Records separated by at most this many bytes are fetched in a single request.
_GAP_BYTES = 1 << 16

_BUFFER_BYTES = 1 << 20
_INDEX_NAME_PATTERN = r"^indexes/.*\.cdxj?(\.gz)?$"
_INDEX_FIELDS = ("url", "mime", "status", "digest", "filename", "offset", "length")
_RANGE_COLUMNS = ("package", "offset", "length")

_RECORD_PARTS_SCHEMA = pa.schema(
    [
        (name, pa.binary())
        for name in ("header", "http_header", "payload", "original_header")
    ]
    + [("problem", pa.string())]
)
_RECORDS_SCHEMA = (
    "package string, offset long, header binary, http_header binary, payload binary, "
    "original_header binary, problem string"
)

_CORRUPTION_ERRORS = (ValueError, EOFError, zlib.error, gzip.BadGzipFile)
_HEADER_END = re.compile(rb"\r?\n\r?\n|\Z")


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``package`` paths committed by ``write_archives``, falling back to ``*.wacz``."""
    if folders.exists(spark, f"{folder}/{PACKAGE_LIST}"):
        if not folders.is_complete(spark, f"{folder}/{PACKAGE_LIST}"):
            raise ValueError(
                f"The writing of the archives in {folder} was never finished."
            )
        fs, path = folders.get_fs_and_path(spark, folder)
        manifest_df = spark.read.schema("name string").parquet(
            f"{folder}/{PACKAGE_LIST}"
        )
        package = concat(lit(f"{fs.makeQualified(path).toString()}/"), "name")
        return manifest_df.select(package.alias("package"))
    # Selecting only the path avoids opening the files.
    reader = spark.read.format("binaryFile").options(recursiveFileLookup=True)
    return reader.load(folder, pathGlobFilter="*.wacz").select(
        col("path").alias("package")
    )


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    try:
        with open_random_access(package) as file:
            yield file
    except _CORRUPTION_ERRORS as error:
        raise CorruptArchiveError(f"{package}: {error}") from error


def _read_directories(batches: Batches) -> Batches:
    for package in (name for batch in batches for name in batch["package"].to_pylist()):
        with _open_package(package) as file:
            members = [
                (
                    package,
                    info.name,
                    info.method,
                    zip_directory.data_offset(file, info),
                    info.length,
                )
                for info in zip_directory.iter_members(file)
                if info.name.startswith("archive/")
                or re.match(_INDEX_NAME_PATTERN, info.name)
            ]
            if not any(name.startswith("indexes/") for _, name, *_ in members):
                raise CorruptArchiveError("the package has no index")
        yield pa.record_batch(
            list(zip(*members)), ["package", "name", "method", "start", "size"]
        )


def _repartition_for_tasks(
    df: DataFrame, num_tasks: int, *keys: Column | str
) -> DataFrame:
    """Repartition rows that represent far more work than Spark can infer from their size."""
    return df.repartition(
        max(num_tasks, 2 * df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def list_members(packages_df: DataFrame) -> DataFrame:
    """Return ``package, name, method, start, size`` for each package's archives and indexes.

    Raises an error naming the package if its central directory is corrupt or it has no index.
    """
    schema = "package string, name string, method long, start long, size long"
    return materialize(
        _repartition_for_tasks(packages_df, 1, "package").mapInArrow(
            _read_directories, schema
        )
    )


class _DeflateReader(io.RawIOBase):
    """Streaming decompressor for a deflated ZIP member."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not (decompressed or self._inflater.eof):
            compressed = self._inflater.unconsumed_tail or self._stream.read(
                _BUFFER_BYTES
            )
            decompressed = self._inflater.decompress(compressed, len(buffer))
            if not (compressed or decompressed or self._inflater.eof):
                raise CorruptArchiveError("a deflated member is cut short")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


def _read_index_lines(file: pa.NativeFile, split: dict) -> Iterator[bytes]:
    """Yield the index lines that start within the split's byte range ``[first, end)``."""
    position = max(split["first"] - 1, 0)
    stream = file.get_stream(split["start"] + position, split["size"] - position)
    if split["method"] == DEFLATED:
        stream = _DeflateReader(stream)
    elif split["method"] != STORED:
        raise CorruptArchiveError(f"{split['name']} has an unknown compression method")
    reader = io.BufferedReader(stream, _BUFFER_BYTES)
    for line in gzip.open(reader) if split["name"].endswith(".gz") else reader:
        if split["end"] is not None and position >= split["end"]:
            return
        if position >= split["first"]:
            yield line
        position += len(line)


def _read_indexes(batches: Batches) -> Batches:
    for split in (row for batch in batches for row in batch.to_pylist()):
        with _open_package(split["package"]) as file:
            for lines in arrays.batched(
                _read_index_lines(file, split), len, _BUFFER_BYTES
            ):
                yield pa.record_batch(
                    {"package": [split["package"]] * len(lines), "line": lines}
                )


def read_index(members_df: DataFrame, stretch_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Return one row per indexed record, with the ``offset`` and ``length`` to fetch.

    The other columns are ``package, sort_key, timestamp, url, mime, status, digest``. Indexes may
    be uncompressed, deflated or gzipped; uncompressed ones are split across tasks. ``offset`` is
    null if a line is malformed or does not reference an archive stored without ZIP compression.
    """
    is_splittable = (col("method") == STORED) & ~col("name").endswith(".gz")
    max_offset = when(is_splittable, col("size")).otherwise(0)
    splits_df = (
        members_df.filter(col("name").rlike(_INDEX_NAME_PATTERN))
        .withColumn("first", explode(sequence(lit(0), max_offset, lit(stretch_bytes))))
        .withColumn("end", when(is_splittable, col("first") + stretch_bytes))
    )
    num_tasks = splits_df.count() // _SPLITS_PER_TASK
    partitioned_df = _repartition_for_tasks(
        splits_df, num_tasks, "package", "name", "first"
    )
    parts = F.split(make_valid_utf8(col("line").cast("string")), " ", 3)
    fields = json_tuple(get("parts", 2), *_INDEX_FIELDS).alias(*_INDEX_FIELDS)
    entries_df = materialize(
        partitioned_df.mapInArrow(_read_indexes, "package string, line binary")
        .filter(col("line").cast("string").rlike(r"^[^!\s]"))
        .withColumn("parts", parts)
        .select("package", get("parts", 0), get("parts", 1), fields)
        .toDF("package", "sort_key", "timestamp", *_INDEX_FIELDS)
    )
    warcs_df = members_df.filter(
        col("name").startswith("archive/") & (col("method") == STORED)
    )
    warcs_df = warcs_df.selectExpr(
        "package", "substr(name, 9) AS filename", "start", "size"
    )
    offset, length = (col(name).try_cast("bigint") for name in ("offset", "length"))
    in_bounds = (length > 0) & offset.between(0, try_subtract("size", length))
    return lookup(entries_df, warcs_df, ["package", "filename"], "left").select(
        "package",
        when(in_bounds, col("start") + offset).alias("offset"),
        length.alias("length"),
        *("sort_key", "timestamp", "url", "mime", "status", "digest"),
    )


def _parse_header_field(header: bytes, name: bytes) -> bytes:
    match = re.search(rb"(?i)\n" + name + rb":([^\r\n]*)", header)
    return match[1].strip() if match else b""


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode an HTTP body that uses chunked transfer encoding."""
    stream, chunks = io.BytesIO(body), []
    while size := int(stream.readline().partition(b";")[0], 16):
        chunks.append(stream.read(size))
        stream.readline()
    return b"".join(chunks)


def _matches_digest(payload: bytes, labeled_digest: bytes) -> bool:
    """Check a payload against a hex or Base32 digest; return True for unknown algorithms."""
    algorithm, _, value = labeled_digest.lower().rstrip(b"=").partition(b":")
    if algorithm not in (b"md5", b"sha1", b"sha256", b"sha512"):
        return True
    digest = hashlib.new(algorithm.decode(), payload).digest()
    return value == digest.hex().encode() or value == base64.b32encode(
        digest
    ).lower().rstrip(b"=")


def _parts(record: bytes) -> dict[str, bytes]:
    """Parse a record into its ``header``, ``http_header`` and verified ``payload``."""
    record = gzip.decompress(record) if record.startswith(b"\x1f\x8b") else record
    header, _, rest = record.partition(b"\r\n\r\n")
    size = _parse_header_field(header, b"content-length")
    if not (header.startswith(b"WARC/") and size.isdigit() and int(size) <= len(rest)):
        raise CorruptArchiveError("the range does not hold a whole WARC record")
    http_header, body = b"", rest[: int(size)]
    if _parse_header_field(header, b"content-type").startswith(b"application/http"):
        separator = _HEADER_END.search(body)
        http_header = body[: separator.start()]
        body = body[separator.end() :]
    if _parse_header_field(header, b"warc-type") == b"revisit":
        return {"header": header, "http_header": http_header}
    is_chunked = (
        b"chunked" in _parse_header_field(http_header, b"transfer-encoding").lower()
    )
    payload = _decode_chunked_body(body) if is_chunked and body else body
    # WARC writers may compute the digest either before or after decoding the chunks.
    digest = _parse_header_field(header, b"warc-payload-digest")
    if not (_matches_digest(payload, digest) or _matches_digest(body, digest)):
        raise CorruptArchiveError("the payload does not have its digest")
    return {"header": header, "http_header": http_header, "payload": payload}


def _fetch_ranges(ranges: pa.RecordBatch) -> Iterator[bytes]:
    """Yield the bytes of each range, coalescing nearby reads. The ranges must be sorted."""
    starts, lengths = (ranges[name].to_numpy() for name in ("offset", "length"))
    is_new_request = arrays.run_start_mask(
        ranges["package"].to_numpy(zero_copy_only=False)
    )
    is_new_request |= arrays.run_start_mask(starts // SPLIT_BYTES)
    is_new_request[1:] |= starts[1:] > (starts + lengths)[:-1] + _GAP_BYTES
    for rows in np.split(np.arange(len(ranges)), np.flatnonzero(is_new_request))[1:]:
        start, end = starts[rows[0]], (starts + lengths)[rows].max()
        with open_random_access(ranges["package"][rows[0]].as_py()) as file:
            data = file.read_at(end - start, start)
        yield from (
            data[pos : pos + size]
            for pos, size in zip(starts[rows] - start, lengths[rows])
        )


def _read_ranges(batches: Batches) -> Batches:
    @lru_cache(16)
    def read_original(package: str, offset: int, length: int) -> dict[str, bytes]:
        with open_random_access(package) as file:
            return _parts(file.read_at(length, offset))

    def resolve_record(
        record: bytes, original_range: dict | None
    ) -> dict[str, bytes | str]:
        parts = {}
        try:
            parts = _parts(record)
            if "payload" not in parts:
                original = read_original(**original_range) if original_range else {}
                if "payload" not in original:
                    raise CorruptArchiveError(
                        "the original of the revisit is not in the index"
                    )
                parts |= {
                    "payload": original["payload"],
                    "original_header": original["header"],
                }
        except _CORRUPTION_ERRORS as error:
            parts["problem"] = str(error)
        return parts

    def get_record_size(parts: dict) -> int:
        return sum(map(len, parts.values()))

    for ranges in batches:
        locations = ranges.select(["package", "offset"])
        records = map(
            resolve_record, _fetch_ranges(ranges), ranges["original"].to_pylist()
        )
        for chunk in arrays.batched(records, get_record_size, _BUFFER_BYTES):
            parts = pa.RecordBatch.from_pylist(chunk, _RECORD_PARTS_SCHEMA)
            yield append_columns(
                locations[: len(chunk)],
                **dict(zip(_RECORD_PARTS_SCHEMA.names, parts.columns)),
            )
            locations = locations[len(chunk) :]


def header_field(header: Column | str, name: str) -> Column:
    """Extract a WARC or HTTP header field by case-insensitive name; null if missing or empty."""
    value = regexp_extract(header, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return nullif(value, lit(""))


def read_records(index_df: DataFrame, wanted: Column | None = None) -> DataFrame:
    """Read one record per row of ``index_df``, optionally filtering the index by ``wanted``.

    Returns ``record_type, url, fetched_at, page_id, payload``; ``refers_to``, the ``page_id`` of a
    revisit's original; the full ``header`` and ``http_header``; and the record's location. A
    revisit takes its payload from a record with the same digest, even if ``wanted`` excludes it.

    Payloads are verified against their digests. Corrupt records and revisits with no original
    have a null ``payload`` and an error message in ``problem``.
    """
    is_revisit = col("mime").eqNullSafe("warc/revisit")
    originals_df = materialize(
        index_df.dropna(subset=["digest", "offset"])
        .groupBy("digest")
        .agg(
            F.min(when(~is_revisit, struct(*_RANGE_COLUMNS))).alias("original"),
            some(is_revisit).alias("is_revisited"),
        )
        .filter("is_revisited")
    )
    # Treat a missing byte range as empty so it is reported like any other corrupt record.
    ranges_df, totals = materialize_with_totals(
        lookup(
            index_df if wanted is None else index_df.filter(wanted),
            originals_df,
            "digest",
            "left",
        )
        .selectExpr("package", "nvl(offset, 0)", "nvl2(offset, length, 0)", "original")
        .toDF(*_RANGE_COLUMNS, "original"),
        bytes=F.sum(expr("length + nvl(original.length, 0)")),
    )
    num_tasks = math.ceil((totals["bytes"] or 0) / SPLIT_BYTES / _SPLITS_PER_TASK)
    partitioned_df = _repartition_for_tasks(
        ranges_df, num_tasks, "package", floor(col("offset") / SPLIT_BYTES)
    )
    header_cols = ("header", "http_header", "original_header")
    records_df = (
        partitioned_df.sortWithinPartitions("package", "offset")
        .mapInArrow(_read_ranges, _RECORDS_SCHEMA)
        .withColumns(
            {name: make_valid_utf8(col(name).cast("string")) for name in header_cols}
        )
    )
    return records_df.select(
        header_field("header", "WARC-Type").alias("record_type"),
        regexp_replace(
            header_field("header", "WARC-Target-URI"), "^<(.*)>$", "$1"
        ).alias("url"),
        header_field("header", "WARC-Date").try_cast("timestamp").alias("fetched_at"),
        header_field("header", "WARC-Page-ID").try_cast("bigint").alias("page_id"),
        "payload",
        header_field("original_header", "WARC-Page-ID")
        .try_cast("bigint")
        .alias("refers_to"),
        *("header", "http_header", "problem", "package", "offset"),
    )


def read_archives(
    spark: SparkSession, folder: str, wanted: Column | None = None
) -> DataFrame:
    """Read the records from the packages in a folder. See ``read_records`` for the output."""
    return read_records(read_index(list_members(list_packages(spark, folder))), wanted)
