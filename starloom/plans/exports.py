"""Denormalized exports of the star schema for dashboard tools."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame

from starloom.analytics.star import flatten
from starloom.filesystem import FileSystem
from starloom.sources.tables import Table, TableSource


def export_flat(star: TableSource, fact_table: Table, output_dir: str) -> DataFrame:
    """Write facts joined to their dimensions, partitioned by batch year, and return the export.

    Data is written to a staging directory and renamed to ``<output_dir>/flat_<table>`` once
    complete, so the previous export stays readable during the write and after a failure. The
    previous export is moved to ``<output_dir>/_superseded``; cleanup is left to a retention policy.
    """
    flat_df = flatten(star, fact_table)
    name = f"flat_{fact_table.name}"
    spark = flat_df.sparkSession
    run_id = f"{name}-{int(time.time())}-{uuid.uuid4().hex}"
    fs = FileSystem(spark, output_dir)
    export_path = f"{output_dir}/{name}"
    staging_path = f"{output_dir}/_{run_id}"
    try:
        flat_df.write.partitionBy("batch_year").parquet(staging_path)
    except Exception:
        fs.remove_folder(staging_path)
        raise
    if fs.exists(export_path):
        fs.make_folder(f"{output_dir}/_superseded")
        fs.rename(export_path, f"{output_dir}/_superseded/{run_id}")
    fs.rename(staging_path, export_path)
    return (
        spark.read.schema(flat_df.schema).parquet(export_path).select(flat_df.columns)
    )
