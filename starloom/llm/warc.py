"""Write pages to WARC 1.1 archives with a capture index, and read them back by index lookup.

An archive is a directory. ``records`` contains ``.warc.gz`` files with one gzip member per record,
so records can be read by byte range. ``files`` is the file manifest and ``index`` is the capture
index. Payloads are deduplicated: a payload shared by several pages is stored once, in a response
record, and the other pages get revisit records.
"""

from __future__ import annotations

import re
import time
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import batched
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    nullif,
    sha2,
    struct,
    trim,
    try_to_timestamp,
    unix_seconds,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.filesystem import FileSystem
from starloom.llm.capture_index import (
    LINES_PER_BLOCK,
    GZIP_WBITS,
    find_captures,
    url_key,
    write_index,
)
from starloom.llm.columns import column, split_by_size, sanitize_utf8
from starloom.operators.joins import broadcast_if_small, lookup_join
from starloom.session import materialize, get_shuffle_partitions
from starloom.task_files import TaskFileSystem, generate_attempt_filename

MIN_REVISIT_PAYLOAD_BYTES = 100
TARGET_FILE_BYTES = 1 << 30

# The standard WARC profile for a revisit whose payload is stored elsewhere under the same digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_DOUBLE_CRLF = b"\r\n\r\n"

# Read tuning: byte range assigned to one task, bytes decoded per batch, max gap in a merged read.
_RANGE_GROUP_BYTES = 1 << 18
_BYTES_PER_BATCH = 4 << 20
_MAX_READ_GAP_BYTES = 1 << 14

_CAPTURE_SCHEMA = pa.schema(
    [
        (name, pa.string())
        for name in ("url", "timestamp", "record_type", "digest", "filename")
    ]
    + [(name, pa.int64()) for name in ("payload_bytes", "offset", "length")]
    + [("shared", pa.bool_())]
)
_RECORD_SCHEMA = pa.schema(
    [
        (name, pa.string())
        for name in ("page_key", "url", "captured_at", "record_type", "refers_to")
    ]
    + [("payload", pa.binary())]
)


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    key_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    captured_at: str | None = None,
    min_revisit_bytes: int = MIN_REVISIT_PAYLOAD_BYTES,
    file_bytes: int = TARGET_FILE_BYTES,
    block_lines: int = LINES_PER_BLOCK,
) -> None:
    """Write one record per page, plus the index, to a new or empty directory in shared storage.

    Payloads are stored as bytes: strings as UTF-8 and nulls as empty. Among pages with an identical
    payload of at least ``min_revisit_bytes``, the one with the smallest key is written as the
    response and the rest as revisits. Rows with that same key or a null key are also responses. A
    null or blank URL is stored as ``about:blank``; spaces and control characters in URLs are
    percent-encoded. Pages with no timestamp in the ``captured_at`` column get the current time.

    Payloads are not shuffled as long as the duplicate digests are small enough to broadcast. Output
    rolls over to a new file once the current one reaches ``file_bytes``.
    """
    fs = FileSystem(pages.sparkSession, archive_dir)
    if fs.names(archive_dir):
        raise FileExistsError(f"{archive_dir} is not empty")
    fs.make_folder(f"{archive_dir}/records")

    payload = coalesce(column(payload_col).cast("binary"), lit(b""))
    epoch_seconds = (
        unix_seconds(column(captured_at).cast("timestamp"))
        if captured_at
        else lit(None)
    )
    hashed_pages = pages.select(
        column(key_col).alias("page"),
        _target_uri(url_col).alias("url"),
        coalesce(epoch_seconds, lit(int(time.time()))).alias("seconds"),
        sha2(payload, 256).alias("digest"),
        payload.alias("payload"),
    )
    duplicate_digests = (
        hashed_pages.filter(
            (F.length("payload") >= min_revisit_bytes) & col("page").isNotNull()
        )
        .groupBy("digest")
        .agg(F.min("page").alias("first_page"), F.max("page").alias("last_page"))
        .filter("first_page < last_page")
        .drop("last_page")
    )
    records = lookup_join(
        hashed_pages, broadcast_if_small(duplicate_digests), ["digest"]
    ).selectExpr(
        "* EXCEPT (page, first_page)",
        "string(page) AS page",
        "string(if(page > first_page, first_page, NULL)) AS refers_to",
        "first_page IS NOT NULL AS shared",
    )
    address = fs.resolve(f"{archive_dir}/records")
    write_partition = partial(_write_records, address=address, file_bytes=file_bytes)
    captures = materialize(
        records.mapInArrow(write_partition, from_arrow_schema(_CAPTURE_SCHEMA))
    )
    file_stats = count("*").alias("pages"), F.max(expr("offset + length")).alias(
        "file_bytes"
    )
    captures.groupBy("filename").agg(*file_stats).write.parquet(f"{archive_dir}/files")
    index_entries = _resolve_revisits(captures).withColumn(
        "url_key", url_key(col("url"))
    )
    write_index(index_entries, f"{archive_dir}/index", block_lines)


def list_archive_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the manifest: the ``filename``, ``pages`` and ``file_bytes`` of each WARC file.

    Failed or re-executed tasks can leave partial or duplicate files in ``records``. Use this
    manifest rather than a directory listing when copying an archive or passing it to another tool.
    """
    return spark.read.parquet(f"{archive_dir}/files")


def read_pages(urls: DataFrame, archive_dir: str, url_col: str = "url") -> DataFrame:
    """Look up URLs in the index and read each capture once, in the ``read_records`` schema.

    URLs are matched on ``url_key``. A null or blank URL matches the pages stored without a URL.
    """
    url_keys = urls.select(url_key(_target_uri(url_col)))
    return read_records(find_captures(url_keys, f"{archive_dir}/index"), archive_dir)


def read_records(captures: DataFrame, archive_dir: str) -> DataFrame:
    """Read the record for each row returned by ``find_captures``, using byte-range reads.

    Returns ``page_key`` (as a string), ``url``, ``captured_at``, ``record_type``, ``refers_to``
    (the ``page_key`` of a revisit's response) and ``payload``, which is also resolved for revisits.
    """
    spark = captures.sparkSession
    address = FileSystem(spark, archive_dir).resolve(f"{archive_dir}/records")
    offset_bucket = expr(f"offset DIV {_RANGE_GROUP_BYTES}")
    # Captures are far smaller than their records. An explicit partition count prevents coalescing.
    records = (
        captures.select("filename", "offset", "length", "payload_bytes", "origin")
        .repartition(get_shuffle_partitions(spark), "filename", offset_bucket)
        .sortWithinPartitions("filename", "offset")
        .mapInArrow(
            partial(_read_records, address=address), from_arrow_schema(_RECORD_SCHEMA)
        )
    )
    return records.withColumn("captured_at", try_to_timestamp("captured_at"))


def _target_uri(url_col: str) -> Column:
    return coalesce(nullif(trim(sanitize_utf8(url_col)), lit("")), lit("about:blank"))


def _resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add the location of a response with the same digest to revisits. Other rows skip the join."""
    is_revisit = col("record_type") == "revisit"
    origins = (
        captures.filter(col("shared") & ~is_revisit)
        .groupBy("digest")
        .agg(F.min(struct("filename", "offset", "length")).alias("origin"))
    )
    revisits = lookup_join(captures.filter(is_revisit), origins, ["digest"])
    return revisits.unionByName(captures.filter(~is_revisit), allowMissingColumns=True)


def _write_records(
    batches: Iterator[pa.RecordBatch], address: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for start in range(0, len(batch), 256)
        for page in batch[start : start + 256].to_pylist()
    )
    for captures in batched(
        _write_files(pages, TaskFileSystem(address), file_bytes), 4096
    ):
        yield pa.RecordBatch.from_pylist(captures, _CAPTURE_SCHEMA)


def _write_files(
    pages: Iterator[dict], fs: TaskFileSystem, file_bytes: int
) -> Iterator[dict]:
    """Write pages to WARC files, rolling over by size, and yield each record's capture metadata."""
    page = next(pages, None)
    while page:
        filename = f"{generate_attempt_filename()}.warc.gz"
        with fs.create(filename) as out:
            offset = out.write(_build_warcinfo_record(filename))
            limit = max(file_bytes, offset + 1)
            while page and offset < limit:
                date = _format_warc_date(page["seconds"])
                length = out.write(_build_page_record(page, date))
                yield {
                    "url": page["url"],
                    "timestamp": re.sub(r"\D", "", date),
                    "record_type": (
                        "response" if page["refers_to"] is None else "revisit"
                    ),
                    "digest": page["digest"],
                    "filename": filename,
                    "payload_bytes": len(page["payload"]),
                    "offset": offset,
                    "length": length,
                    "shared": page["shared"],
                }
                offset, page = offset + length, next(pages, None)


def _format_warc_date(epoch_seconds: float) -> str:
    return "%04d-%02d-%02dT%02d:%02d:%02dZ" % time.gmtime(epoch_seconds)[:6]


def _make_record_id(*parts: str | None) -> str:
    """Build a deterministic record id, so that a revisit can derive the id of its response."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _escape_header_value(text: str | None) -> str | None:
    return text and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), text)


def _encode_page_key(key: str | None) -> str | None:
    """Encode a key as a header value. Unlike in a URL, ``%`` is literal and must be escaped."""
    return _escape_header_value(key and key.replace("%", "%25"))


def _decode_page_key(value: str | None) -> str | None:
    return value and unquote(value)


def _build_warcinfo_record(filename: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(filename),
        "WARC-Date": _format_warc_date(time.time()),
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: starloom\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict, date: str) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page["page"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_value(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Page-Key": _encode_page_key(page["page"]),
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"]) + _DOUBLE_CRLF
    if page["refers_to"] is None:
        return _serialize_record(fields, http_header + page["payload"])
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(page["refers_to"], page["digest"]),
        "WARC-Refers-To-Page-Key": _encode_page_key(page["refers_to"]),
    }
    return _serialize_record(fields, http_header)


def _serialize_record(fields: dict[str, str | None], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        b"".join([header, _DOUBLE_CRLF, block, _DOUBLE_CRLF]), wbits=GZIP_WBITS
    )


def _parse_record(gzip_member: bytes) -> tuple[dict[str, str], bytes]:
    """Decompress a record and return its WARC header fields and its payload (the HTTP body)."""
    header, _, rest = zlib.decompress(gzip_member, GZIP_WBITS).partition(_DOUBLE_CRLF)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if not version.startswith("WARC/") or len(rest) != int(
        fields["Content-Length"]
    ) + len(_DOUBLE_CRLF):
        raise ValueError(
            "The index points at something that isn't one whole WARC record"
        )
    return (
        fields,
        rest[rest.index(_DOUBLE_CRLF) + len(_DOUBLE_CRLF) : -len(_DOUBLE_CRLF)],
    )


def _read_records(
    batches: Iterator[pa.RecordBatch], address: str
) -> Iterator[pa.RecordBatch]:
    with TaskFileSystem(address) as fs, TaskFileSystem(address) as origin_fs:

        @lru_cache(maxsize=16)
        def read_origin_payload(filename: str, offset: int, length: int) -> bytes:
            return _parse_record(origin_fs.read(filename, offset, length))[1]

        def decode_record(gzip_member: bytes, origin: dict | None) -> dict:
            fields, payload = _parse_record(gzip_member)
            return {
                "page_key": _decode_page_key(fields.get("WARC-Page-Key")),
                "url": fields["WARC-Target-URI"],
                "captured_at": fields["WARC-Date"],
                "record_type": fields["WARC-Type"],
                "refers_to": _decode_page_key(fields.get("WARC-Refers-To-Page-Key")),
                "payload": read_origin_payload(**origin) if origin else payload,
            }

        for batch in batches:
            sizes = batch["length"].to_numpy() + batch["payload_bytes"].to_numpy()
            for start, stop in split_by_size(
                sizes + _MAX_READ_GAP_BYTES, _BYTES_PER_BATCH
            ):
                chunk = batch[start:stop]
                records = map(
                    decode_record,
                    _read_gzip_members(fs, chunk),
                    chunk["origin"].to_pylist(),
                )
                yield pa.RecordBatch.from_pylist(list(records), _RECORD_SCHEMA)


def _read_gzip_members(fs: TaskFileSystem, captures: pa.RecordBatch) -> Iterator[bytes]:
    """Yield the bytes of captures sorted by file and offset, coalescing nearby range reads."""
    filenames = captures["filename"].to_numpy(zero_copy_only=False)
    starts = captures["offset"].to_numpy()
    ends = starts + captures["length"].to_numpy()
    is_boundary = (filenames[1:] != filenames[:-1]) | (
        starts[1:] - ends[:-1] > _MAX_READ_GAP_BYTES
    )
    for indices in np.split(np.arange(len(captures)), np.flatnonzero(is_boundary) + 1):
        base_offset = starts[indices[0]]
        data = fs.read(
            filenames[indices[0]], base_offset, ends[indices[-1]] - base_offset
        )
        yield from (
            data[start:end]
            for start, end in zip(
                starts[indices] - base_offset, ends[indices] - base_offset
            )
        )
