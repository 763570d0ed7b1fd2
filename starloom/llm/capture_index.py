"""A two-level index for looking up a URL's captures in web archives without a full scan.

Each capture is a CDXJ line that starts with its URL key, in which the host is reversed so that a
site's pages and subdomains sort together. The sorted lines are split into gzip blocks, and a sparse
block index stores each block's key range and byte range. A lookup binary-searches the block index,
fetches the candidate blocks with range reads, and binary-searches those.

The index is sharded by key range, one shard per sort partition, each with its own block file and
block index. Only the shard manifest is sent to every task.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import batched, chain
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substring_index,
    to_json,
    trim,
)

from starloom.filesystem import FileSystem
from starloom.session import get_shuffle_partitions
from starloom.task_files import TaskFileSystem, generate_attempt_filename

LINES_PER_BLOCK = 1_000
GZIP_WBITS = 31

# Schema of a line's capture metadata. ``origin`` is the location of a revisit record's payload.
CAPTURE_FIELDS = {
    "record_type": "string",
    "digest": "string",
    "payload_bytes": "long",
    "filename": "string",
    "offset": "long",
    "length": "long",
    "origin": "struct<filename string, offset long, length long>",
}

_ROWS_PER_BATCH = 4096


def url_key(url: Column) -> Column:
    """Build the sort key: ``https://www.Example.org/a?y=2&x=1#top`` -> ``org,example)/a?x=1&y=2``.

    Case, scheme, user info, ``www``, default ports, query parameter order and the fragment are
    ignored. Spaces and control characters become ``%20``. A null URL is treated as empty.
    """
    normalized = regexp_replace(
        lower(trim(coalesce(url, lit("")))), r"[\x00-\x20]", "%20"
    )
    schemeless = regexp_replace(
        substring_index(normalized, "#", 1), r"^[a-z][a-z0-9+.-]*://", ""
    )
    authority = substring_index(regexp_extract(schemeless, "^[^/?]*", 0), "@", -1)
    host = regexp_replace(authority, r"^www\d*\.|\.?(:\d*)?$", "")
    query_params = split(regexp_extract(schemeless, r"(?s)\?(.*)", 1), "&")
    query = array_join(sort_array(array_remove(query_params, "")), "&")
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        regexp_extract(authority, r":(?!80$|443$)\d+$", 0),
        lit(")/"),
        concat_ws(
            "?",
            regexp_extract(schemeless, "^[^/?]*/([^?]*)", 1),
            nullif(query, lit("")),
        ),
    )


def write_index(
    captures_df: DataFrame, index_dir: str, block_lines: int = LINES_PER_BLOCK
) -> None:
    """Index rows that have ``url_key``, a 14-digit ``timestamp`` and the ``CAPTURE_FIELDS``.

    The sort is on the full line, so one URL's captures may span any number of blocks and shards.
    Writing the shard manifest commits the index.
    """
    fs = FileSystem(captures_df.sparkSession, index_dir)
    fs.make_folder(index_dir)
    line = concat_ws(" ", "url_key", "timestamp", to_json(struct(*CAPTURE_FIELDS)))
    lines_df = captures_df.select(line.cast("binary").alias("line")).orderBy("line")
    write_shard = partial(
        _write_shard, address=fs.resolve(index_dir), block_lines=block_lines
    )
    shards_df = lines_df.mapInArrow(
        write_shard, "first_key binary, last_key binary, shard string"
    )
    shards_df.write.parquet(f"{index_dir}/shards")


def find_captures(
    keys_df: DataFrame, index_dir: str, prefix: bool = False
) -> DataFrame:
    """Look up the keys in a single-column DataFrame, by exact match or, with ``prefix``, by prefix.

    The prefix ``org,example)/`` matches a host's pages, and ``org,example,`` its subdomains.
    Returns one row per distinct key and matching capture: ``wanted_key``, ``url_key``,
    ``timestamp`` and the ``CAPTURE_FIELDS``. Null and unmatched keys produce no rows.
    """
    spark = keys_df.sparkSession
    address = FileSystem(spark, index_dir).resolve(index_dir)
    manifest_rows = spark.read.parquet(f"{index_dir}/shards").collect()
    shards = sorted(
        (bytes(first), bytes(last), name) for first, last, name in manifest_rows
    )
    upper_bound_suffix = b"\xff" if prefix else b"\x00"

    lookup_df = (
        keys_df.toDF("key")
        .dropna()
        .distinct()
        .select(col("key").cast("binary"))
        .orderBy("key")
    )
    blocks_df = lookup_df.mapInArrow(
        partial(
            _locate_blocks, address=address, shards=shards, beyond=upper_bound_suffix
        ),
        "turn long, key binary, shard string, offset long, length long",
    )
    read_blocks = partial(_read_blocks, address=address, beyond=upper_bound_suffix)
    lines_df = (
        blocks_df.repartition(get_shuffle_partitions(spark), "shard", "offset", "turn")
        .sortWithinPartitions("shard", "offset")
        .drop("turn")
        .mapInArrow(read_blocks, "key binary, line binary")
    )
    parts = split(col("line").cast("string"), " ", 3)
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in CAPTURE_FIELDS.items()
    )
    return lines_df.select(
        col("key").cast("string").alias("wanted_key"),
        parts[0].alias("url_key"),
        parts[1].alias("timestamp"),
        inline(array(from_json(parts[2], schema))),
    )


def _parse_line_key(line: bytes) -> bytes:
    return line[: line.index(b" ")]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(values.to_pylist() for values in batch.columns))


def _to_record_batches(
    rows: Iterator[tuple], *column_names: str
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(
            [pa.array(values) for values in zip(*chunk)], column_names
        )


def _write_shard(
    batches: Iterator[pa.RecordBatch], address: str, block_lines: int
) -> Iterator[pa.RecordBatch]:
    blocks = batched((line for (line,) in _rows(batches)), block_lines)
    if not (first_block := next(blocks, None)):
        return
    fs = TaskFileSystem(address)
    shard = generate_attempt_filename()
    with fs.create(f"{shard}.cdxj.gz") as data_file, fs.create(
        f"{shard}.idx"
    ) as index_file:
        for block in chain([first_block], blocks):
            compressed = zlib.compress(b"\n".join(block) + b"\n", wbits=GZIP_WBITS)
            entry = (
                _parse_line_key(block[0]),
                _parse_line_key(block[-1]),
                data_file.tell(),
                len(compressed),
            )
            index_file.write(b"%b %b %d %d\n" % entry)
            data_file.write(compressed)
    yield from _to_record_batches(
        [(_parse_line_key(first_block[0]), entry[1], shard)],
        "first_key",
        "last_key",
        "shard",
    )


def _find_overlapping_entries(
    entries: Sequence[Sequence], low: bytes, high: bytes
) -> Sequence[Sequence]:
    """Return the sorted ``(first_key, last_key, ...)`` entries that overlap [low, high)."""
    start = bisect_left(entries, low, key=itemgetter(1))
    return entries[start : bisect_left(entries, high, start, key=itemgetter(0))]


def _locate_blocks(
    batches: Iterator[pa.RecordBatch],
    address: str,
    shards: Sequence[tuple],
    beyond: bytes,
) -> Iterator[pa.RecordBatch]:
    """Find the candidate blocks for sorted keys. ``turn`` salts hot blocks to avoid skew."""
    with TaskFileSystem(address) as fs:

        @lru_cache(maxsize=2)
        def load_block_index(shard: str) -> list[list[bytes]]:
            return [line.split(b" ") for line in fs.read(f"{shard}.idx").splitlines()]

        locations = (
            (row_index // _ROWS_PER_BATCH, key, shard, int(offset), int(length))
            for row_index, (key,) in enumerate(_rows(batches))
            for _, _, shard in _find_overlapping_entries(shards, key, key + beyond)
            for _, _, offset, length in _find_overlapping_entries(
                load_block_index(shard), key, key + beyond
            )
        )
        yield from _to_record_batches(
            locations, "turn", "key", "shard", "offset", "length"
        )


def _read_blocks(
    batches: Iterator[pa.RecordBatch], address: str, beyond: bytes
) -> Iterator[pa.RecordBatch]:
    with TaskFileSystem(address) as fs:

        @lru_cache(maxsize=1)
        def load_block(shard: str, offset: int, length: int) -> list[bytes]:
            compressed = fs.read(f"{shard}.cdxj.gz", offset, length)
            return zlib.decompress(compressed, GZIP_WBITS).splitlines()

        def find_lines(key: bytes, lines: list[bytes]) -> list[bytes]:
            start = bisect_left(lines, key, key=_parse_line_key)
            return lines[
                start : bisect_left(lines, key + beyond, start, key=_parse_line_key)
            ]

        matches = (
            (key, line)
            for key, *location in _rows(batches)
            for line in find_lines(key, load_block(*location))
        )
        yield from _to_record_batches(matches, "key", "line")
