"""Extract raw rows for the two feeds from source files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, when

from starloom.model.schema import FEED_COLUMNS, columns_of_type
from starloom.operators.columns import prepend_literal_columns
from starloom.operators.joins import (
    MAX_BROADCAST_FILES,
    broadcast_if_small,
    lookup_join,
    union_all,
)
from starloom.operators.ordering import add_row_numbers
from starloom.session import run_concurrently
from starloom.sources.files import ScanResult, read_files, scan_files
from starloom.sources.tables import Table
from starloom.sources.warehouse import Warehouse

REJECTED_FILES = {
    feed: Table(
        f"rejected_{feed}_files",
        {"file_name": "string", "status": "string", "batch_year": "int"},
        partition_by="batch_year",
    )
    for feed in FEED_COLUMNS
}
EXTRACTED_ROWS = {
    feed: Table(
        f"extracted_{feed}_rows",
        {
            "file_name": "string",
            "row_no": "bigint",
            **columns_of_type("string", column_names),
            "batch_year": "int",
        },
        partition_by="batch_year",
    )
    for feed, column_names in FEED_COLUMNS.items()
}

# A file must have fewer rows than this, so that ``src_seq`` values never collide across files.
_POSITIONS_PER_FILE = 10**10


def read_batch_files(
    spark: SparkSession, batch_year: int, **feed_paths: str
) -> DataFrame:
    """Read one batch's files from a file, glob or directory per feed: ``cost=..., wage=...``."""
    unknown_feeds = feed_paths.keys() - FEED_COLUMNS.keys()
    if unknown_feeds or not feed_paths:
        raise ValueError(
            f"Give a path for one or more of the feeds {', '.join(FEED_COLUMNS)}"
        )
    return union_all(
        prepend_literal_columns(
            read_files(spark, path), feed=feed, batch_year=batch_year
        )
        for feed, path in feed_paths.items()
    )


def scan_feed(files_df: DataFrame, feed: str) -> ScanResult:
    """Read a feed's required columns from its files."""
    return scan_files(files_df.filter(col("feed") == feed), FEED_COLUMNS[feed])


def extract_feed(files_df: DataFrame, feed: str) -> tuple[DataFrame, DataFrame]:
    """Return a feed's raw rows and rejected files. ``src_seq`` orders by file name, then row."""

    def assign_file_numbers() -> DataFrame:
        file_names_df = (
            files_df.filter(col("feed") == feed).select("file_name").distinct()
        )
        return broadcast_if_small(
            add_row_numbers(file_names_df, "file_no", ["file_name"]),
            MAX_BROADCAST_FILES,
        )

    tasks = [scan_feed(files_df, feed).computed_once, assign_file_numbers]
    scan, file_numbers_df = run_concurrently(files_df.sparkSession, tasks)
    raw_df = lookup_join(scan.rows(), file_numbers_df, ["file_name"])
    row_limit_error = raise_error(
        concat("file_name", lit(" has too many rows to number"))
    )
    row_no = when(col("row_no") < _POSITIONS_PER_FILE, col("row_no")).otherwise(
        row_limit_error
    )
    src_seq = col("file_no") * _POSITIONS_PER_FILE + row_no
    return raw_df.withColumn("src_seq", src_seq), scan.rejected_files()


def store_extracts(warehouse: Warehouse, files_df: DataFrame) -> DataFrame:
    """Write each feed's complete rows and rejected files, and return a per-file report.

    For each feed, the partitions of the years that it has files for are overwritten.
    """
    warehouse.ensure(*REJECTED_FILES.values(), *EXTRACTED_ROWS.values())

    def write_feed(feed: str) -> DataFrame:
        years = collect_batch_years(files_df.filter(col("feed") == feed))
        scan = scan_feed(files_df, feed).computed_once()
        warehouse.replace_partitions(EXTRACTED_ROWS[feed], scan.complete_rows(), years)
        warehouse.replace_partitions(REJECTED_FILES[feed], scan.rejected_files(), years)
        return scan.report()

    return union_all(
        run_concurrently(
            warehouse.spark, (partial(write_feed, feed) for feed in FEED_COLUMNS)
        )
    )


def collect_batch_years(*dfs: DataFrame) -> list[int]:
    """Return the distinct batch years across the DataFrames, in ascending order."""
    years_df = union_all(df.select("batch_year") for df in dfs).distinct()
    return sorted(row.batch_year for row in years_df.collect())
