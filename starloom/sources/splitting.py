"""Split CSV files that are too large for one task at record boundaries.

Whether a line starts inside a quoted field depends on the preceding text. Each byte range is
therefore probed under both assumptions, and one small summary row per range is used to resolve the
actual quote state. A later stage reads the splits by byte range, so file content is never shuffled
or stored.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.session import get_shuffle_partitions
from starloom.sources.csv_text import CsvChunk
from starloom.task_files import TaskFileSystem

_PROBE_TYPE = pa.struct(
    {"ends_quoted": pa.bool_()}
    | dict.fromkeys(["records", "first_end", "last_end"], pa.int64())
)
_PROBE_RESULT_SCHEMA = pa.schema(
    {"path": pa.string(), "start": pa.int64(), "probes": pa.list_(_PROBE_TYPE)}
)
_SPLIT_PLAN_SCHEMA = pa.schema(
    {"path": pa.string()}
    | dict.fromkeys(["header", "start", "stop", "first_row_no"], pa.int64())
)
_PART_SCHEMA = pa.schema(
    {"file_name": pa.string(), "file_bytes": pa.binary(), "first_row_no": pa.int64()}
)


def split_csv_files(
    spark: SparkSession, file_sizes: Mapping[str, int], part_bytes: int
) -> DataFrame:
    """Return one row per split of the given files, each a standalone CSV including the header.

    ``first_row_no`` is the row number of a split's first record within its file, or null for the
    first split. A malformed file produces a single empty split, which decodes as unreadable.
    """
    num_partitions = min(
        get_shuffle_partitions(spark),
        sum(size // part_bytes + 1 for size in file_sizes.values()),
    )
    files_df = spark.createDataFrame(
        pa.table({"path": list(file_sizes), "size": list(file_sizes.values())})
    )
    ranges_df = files_df.withColumn(
        "start", expr(f"explode(sequence(0L, size - 1, {part_bytes}L))")
    )
    return (
        ranges_df.selectExpr(
            "path", "start", f"least(start + {part_bytes}, size) AS stop"
        )
        .repartition(num_partitions)
        .mapInArrow(_probe_ranges, from_arrow_schema(_PROBE_RESULT_SCHEMA))
        .groupBy("path")
        .applyInArrow(_plan_splits, from_arrow_schema(_SPLIT_PLAN_SCHEMA))
        .repartition(num_partitions)
        .mapInArrow(_read_splits, from_arrow_schema(_PART_SCHEMA))
    )


def _probe_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Probe the lines starting in each byte range, assuming an unquoted and then a quoted start."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        directory, _, file_name = row["path"].rpartition("/")
        with TaskFileSystem(directory) as fs:
            start, stop = (
                _find_next_line_start(fs, file_name, row[bound])
                for bound in ("start", "stop")
            )
            lines = fs.read(file_name, start, stop - start)
        if start == 0:
            lines = lines.removeprefix(codecs.BOM_UTF8)
        probes = [
            _probe_csv_range(lines, stop - len(lines), in_quotes)
            for in_quotes in (False, True)
        ]
        yield pa.RecordBatch.from_pylist(
            [row | {"probes": probes}], _PROBE_RESULT_SCHEMA
        )


def _find_next_line_start(fs: TaskFileSystem, file_name: str, position: int) -> int:
    """Return the offset of the first line starting at or after ``position``, or the end of file."""
    if position == 0:
        return 0
    position -= 1
    while (block := fs.read(file_name, position, 1 << 16)) and b"\n" not in block:
        position += len(block)
    return position + block.find(b"\n") + 1


def _probe_csv_range(lines: bytes, offset: int, begins_quoted: bool) -> dict | None:
    """Return the final quote state, record count and record end offsets, or None if invalid CSV."""
    try:
        chunk = CsvChunk(lines, begins_quoted)
    except ValueError:
        return None
    record_ends = offset + chunk.record_ends
    boundaries = (
        {"first_end": record_ends[0], "last_end": record_ends[-1]}
        if len(record_ends)
        else {}
    )
    return {"ends_quoted": chunk.ends_quoted, "records": len(record_ends), **boundaries}


def _plan_splits(ranges: pa.Table) -> pa.Table:
    """Plan a file's splits from its probes in order. Each holds the records ending in one range."""
    initial_split = {
        "path": ranges["path"][0].as_py(),
        "header": 0,
        "start": 0,
        "stop": 0,
    }
    splits = []
    split = initial_split
    record_count = 0
    in_quotes = False
    for probes in ranges.sort_by("start")["probes"].to_pylist():
        if not (probe := probes[in_quotes]):
            break
        in_quotes = probe["ends_quoted"]
        record_count = record_count + probe["records"]
        if probe["records"]:
            splits.append(split | {"stop": probe["last_end"]})
            header_end = split["header"] or probe["first_end"]
            split = initial_split | {
                "header": header_end,
                "start": probe["last_end"],
                "first_row_no": record_count,
            }
    is_valid = splits and probe and not in_quotes
    return pa.Table.from_pylist(
        splits if is_valid else [initial_split], _SPLIT_PLAN_SCHEMA
    )


def _read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        directory, _, file_name = split["path"].rpartition("/")
        with TaskFileSystem(directory) as fs:
            header = fs.read(file_name, 0, split["header"])
            content = header + fs.read(
                file_name, split["start"], split["stop"] - split["start"]
            )
        split |= {"file_name": file_name, "file_bytes": content}
        yield pa.RecordBatch.from_pylist([split], _PART_SCHEMA)
