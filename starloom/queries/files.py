"""Jobs that read the source files in ``landing_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.model.schema import COST, LANDING_FILES, WAGE
from starloom.plans.extract import scan_feed, store_extracts
from starloom.sources.tables import ParquetSource
from starloom.sources.warehouse import Warehouse


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cost CSV records as strings, with each record's source file and row number."""
    files_df = ParquetSource(spark, data_dir).read(LANDING_FILES)
    scan = scan_feed(files_df.filter(col("file_name").endswith(".csv")), COST)
    return scan.rows().drop("feed", "batch_year")


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first sheet of each wage workbook as strings, with source file and row number."""
    files_df = ParquetSource(spark, data_dir).read(LANDING_FILES)
    scan = scan_feed(files_df.filter(~col("file_name").endswith(".csv")), WAGE)
    return scan.rows().drop("feed", "batch_year")


def extract_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the complete rows of all files by feed and return each file's status and row counts."""
    files_df = ParquetSource(spark, data_dir).read(LANDING_FILES)
    return store_extracts(Warehouse.temporary(spark), files_df)
