"""Backfills that replay a stored table through a streaming job in chunks, with restarts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from starloom.model import schema
from starloom.operators.columns import prepend_literal_columns
from starloom.operators.joins import union_all
from starloom.sources.tables import ParquetSource, Table
from starloom.sources.warehouse import Warehouse
from starloom.streaming import jobs
from starloom.streaming.runtime import StreamJob, replay

_STATE_COLUMNS = {schema.COST: "state_code", schema.WAGE: "prim_state"}


def stream_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landing files as they arrive and count the stored rows by feed, batch and state."""
    warehouse = _replay_stream(spark, data_dir, jobs.ingest_files, schema.LANDING_FILES)
    ingested_df = union_all(
        prepend_literal_columns(
            warehouse.read(jobs.STREAMED_ROW_TABLES[feed]), feed=feed
        ).select(
            "feed", "batch_year", col(state_column).alias("state_code"), "file_name"
        )
        for feed, state_column in _STATE_COLUMNS.items()
    )
    return ingested_df.groupBy("feed", "batch_year", "state_code").agg(
        count("*").alias("row_count"), count_distinct("file_name").alias("file_count")
    )


def stream_cost_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals per state and year, deduplicating resent reports."""
    return _replay_stream(spark, data_dir, jobs.total_costs, schema.COST_REPORTS).read(
        jobs.COST_TOTALS
    )


def stream_scd2_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the SCD Type 2 history of hospital names from out-of-order reports."""
    warehouse = _replay_stream(
        spark, data_dir, jobs.track_hospital_names, schema.COST_REPORTS
    )
    return warehouse.read(jobs.HOSPITAL_NAME_HISTORY)


def stream_occupation_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest corrected code per occupation, handling duplicate or out-of-order fixes."""
    warehouse = _replay_stream(
        spark, data_dir, jobs.track_occupation_fixes, schema.OCCUPATION_FIXES
    )
    return warehouse.read(jobs.LATEST_OCCUPATION_FIXES)


def stream_cost_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a cost fact with surrogate keys for each incoming staged report, exactly once."""
    job = partial(jobs.append_cost_facts, star=ParquetSource(spark, data_dir))
    facts_df = _replay_stream(spark, data_dir, job, schema.COST_STAGING).read(
        jobs.STREAMED_COST_FACTS
    )
    foreign_keys = ["hospital_id", "geographic_id", "date_id"]
    return facts_df.select(
        "fact_id", "src_seq", "batch_year", *foreign_keys, *schema.COST_MEASURES
    )


def _replay_stream(
    spark: SparkSession, data_dir: str, job: StreamJob, table: Table
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    replay(warehouse, job, table, ParquetSource(spark, data_dir).read(table))
    return warehouse
