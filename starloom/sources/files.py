"""Read CSV and XLSX input files in parallel, matching columns by header name.

Spark's CSV source applies one header's column order to every file, and Spark has no XLSX source.
Files are therefore loaded as rows of ``file_name`` and ``file_bytes`` and decoded inside tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from starloom.filesystem import FileSystem
from starloom.functions.cells import all_present
from starloom.functions.names import quoted
from starloom.operators.joins import union_all
from starloom.operators.screening import drop_incomplete
from starloom.session import materialize, repartition_small_input
from starloom.sources import decoding
from starloom.sources.splitting import split_csv_files
from starloom.task_files import is_task_accessible

# A Parquet table of file contents cannot be split into partitions smaller than a row group.
_ROW_GROUP_BYTES = 128 << 20
_PART_BYTES = 8 << 20

# Marker files written by Hadoop tools, and hidden file names that Spark's readers skip.
_MARKER_FILE_PATTERN = re.compile(r"(^|/)(_SUCCESS|\.[^/]*\.crc)$")
_HIDDEN_FILE_PATTERN = re.compile(r"(^|/)[_.]|\._COPYING_$")


def list_input_files(
    spark: SparkSession, path: str
) -> tuple[dict[str, int], list[str]]:
    """Return the file sizes under a path, keyed by URI, and the hidden files that Spark skips.

    Only ``_SUCCESS`` markers and ``.crc`` checksums are excluded from both.
    """
    sizes, hidden_files = {}, []
    for uri, name, size in FileSystem(spark, path).walk(path):
        if not _HIDDEN_FILE_PATTERN.search(name):
            sizes[uri] = size
        elif not _MARKER_FILE_PATTERN.search(name):
            hidden_files.append(uri)
    return sizes, hidden_files


def read_files(
    spark: SparkSession, path: str, part_bytes: int = _PART_BYTES
) -> DataFrame:
    """Load a file, glob or directory (recursively) as rows of ``file_name`` and ``file_bytes``.

    No file is silently skipped: empty files have empty bytes, and a name that is duplicated or
    starts with ``_`` or ``.`` raises ``ValueError``. CSV files larger than twice ``part_bytes``
    are split into several rows so that no task loads one whole. Workbooks are not splittable, but
    the XLSX format limits the number of rows per sheet.
    """
    sizes, hidden_files = list_input_files(spark, str(path))
    if hidden_files:
        raise ValueError(
            f"Spark can't read hidden files; rename or remove {', '.join(hidden_files)}"
        )
    file_names = {uri: uri.rpartition("/")[2] for uri in sizes}
    if duplicates := [
        name for name, count in Counter(file_names.values()).items() if count > 1
    ]:
        raise ValueError(
            f"More than one file in {path} is named {', '.join(duplicates)}"
        )

    def read_whole_files(paths: list[str], condition: str) -> DataFrame:
        files_df = spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)
        return files_df.filter(condition).selectExpr(
            "substring_index(path, '/', -1) AS file_name",
            "content AS file_bytes",
            "bigint(NULL) AS first_row_no",
        )

    # Only filters on length are pushed down; Spark reads the whole file before applying any other.
    dfs = [read_whole_files([str(path)], f"length BETWEEN 1 AND {2 * part_bytes}")]
    large_files = {uri: size for uri, size in sizes.items() if size > 2 * part_bytes}
    if splittable := {
        uri: size
        for uri, size in large_files.items()
        if uri.endswith(".csv") and is_task_accessible(uri)
    }:
        dfs.append(split_csv_files(spark, splittable, part_bytes))
    if unsplittable := [
        _escape_glob(uri) for uri in large_files if uri not in splittable
    ]:
        dfs.append(read_whole_files(unsplittable, "true"))
    if empty_files := [file_names[uri] for uri, size in sizes.items() if size == 0]:
        empty_columns = {"file_bytes": lit(b""), "first_row_no": lit(None)}
        dfs.append(
            spark.createDataFrame(pa.table({"file_name": empty_files})).withColumns(
                empty_columns
            )
        )
    return union_all(dfs)


@dataclass(frozen=True)
class ScanResult:
    """The decoded contents of files. ``labels`` are per-file metadata columns, such as the name."""

    decoded: DataFrame
    labels: Sequence[str]
    columns: Sequence[str]

    def computed_once(
        self, materialize_fn: Callable[[DataFrame], DataFrame] = materialize
    ) -> ScanResult:
        """Return a materialized scan, so that files are decoded only once across all consumers."""
        return replace(self, decoded=materialize_fn(self.decoded))

    def rows(self) -> DataFrame:
        """Return all data rows, with a 1-based ``row_no`` per file. Empty cells are null."""
        return self.decoded.filter("row_no > 0").drop("status")

    def complete_rows(self) -> DataFrame:
        """Return the data rows in which no required column is blank."""
        return drop_incomplete(self.rows(), self.columns)

    def statuses(self) -> DataFrame:
        """Return one row per file with its ``status``: ok, unreadable or missing_column."""
        return self.decoded.filter("row_no = 0").select(*self.labels, "status")

    def rejected_files(self) -> DataFrame:
        return self.statuses().filter(col("status") != decoding.OK)

    def report(self) -> DataFrame:
        """Return each file's ``status``, ``rows_read`` and ``rows_kept`` (its complete rows)."""
        return self.decoded.groupBy(*self.labels, "status").agg(
            F.max("row_no").alias("rows_read"),
            count_if(all_present(self.columns)).alias("rows_kept"),
        )


def scan_files(files_df: DataFrame, columns: Sequence[str]) -> ScanResult:
    """Read the given columns of each file as strings.

    Names ending in ``.csv`` (case-sensitive) are parsed as CSV, and all others as the first sheet
    of a workbook. Column order may vary by file, and the first of any duplicate headers is used.
    A file that is unreadable or missing a column produces no data rows and does not fail the scan.
    """
    if "first_row_no" not in files_df.columns:
        repartitioned_df = repartition_small_input(
            files_df, "file_name", split_bytes=_ROW_GROUP_BYTES
        )
        files_df = repartitioned_df.withColumn("first_row_no", lit(None).cast("bigint"))
    label_types = dict(files_df.drop("file_bytes", "first_row_no").dtypes)
    fields = (
        label_types
        | {"status": "string", "row_no": "bigint"}
        | dict.fromkeys(columns, "string")
    )
    schema = ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in fields.items()
    )
    decode = partial(
        decoding.decode_batches, labels=list(label_types), columns=list(columns)
    )
    return ScanResult(files_df.mapInArrow(decode, schema), list(label_types), columns)


def scan_folder(spark: SparkSession, path: str, columns: Sequence[str]) -> ScanResult:
    """Run ``scan_files`` on a file, glob or directory."""
    return scan_files(read_files(spark, path), columns)


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
