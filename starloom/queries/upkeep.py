"""Maintenance jobs that create, truncate, count and export warehouse tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from starloom.analytics.integrity import table_sizes
from starloom.model import costs, schema
from starloom.model.schema import COST_FACTS, COST_STAGING, HOSPITAL_INFO
from starloom.operators.columns import prepend_literal_columns
from starloom.operators.joins import union_all
from starloom.plans.exports import export_flat
from starloom.plans.extract import collect_batch_years
from starloom.session import (
    checkpoint,
    materialize,
    run_concurrently,
    create_scratch_dir,
)
from starloom.sources.tables import ParquetSource, Table, TableSource
from starloom.sources.warehouse import Warehouse

_DIMENSIONS = tuple(schema.DIMENSION_TABLES.values())
_STAGING_AND_FACTS = (COST_STAGING, schema.WAGE_STAGING, COST_FACTS, schema.WAGE_FACTS)


def table_counts_and_max_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row count, maximum key and next load type (initial or incremental)."""
    source = ParquetSource(spark, data_dir)
    return table_sizes(source, (*_DIMENSIONS, *_STAGING_AND_FACTS))


def ensure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the tables missing from a dimensions-only warehouse, load it, and rerun ``ensure``."""
    source = ParquetSource(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.copy_from(source, *_DIMENSIONS)
    created_first = Warehouse(spark, warehouse.location).ensure(*schema.STAR_TABLES)
    run_concurrently(
        spark,
        (partial(warehouse.append, t, source.read(t)) for t in _STAGING_AND_FACTS),
    )
    created_second = Warehouse(spark, warehouse.location).ensure(*schema.STAR_TABLES)
    return table_sizes(warehouse, warehouse.tables()).select(
        "table_name",
        col("table_name").isin(created_first).alias("created_first"),
        col("table_name").isin(created_second).alias("created_second"),
        "row_count",
    )


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate one table, then all, then reload one; report every table's state per phase."""
    source = ParquetSource(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    phases = {
        "loaded": partial(
            warehouse.copy_from, source, *_DIMENSIONS, *_STAGING_AND_FACTS
        ),
        "one_emptied": partial(warehouse.truncate, COST_FACTS),
        "all_emptied": warehouse.truncate_all,
        "reloaded": partial(
            warehouse.append, HOSPITAL_INFO, source.read(HOSPITAL_INFO)
        ),
    }
    snapshots = []
    for phase, action in phases.items():
        action()
        snapshot_df = union_all(
            _describe_table(warehouse, table) for table in warehouse.tables()
        )
        snapshots.append(checkpoint(prepend_literal_columns(snapshot_df, phase=phase)))
    return union_all(snapshots)


def replace_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the cost staging table with each batch in turn, summarizing it after each load."""
    source = ParquetSource(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.copy_from(source, COST_STAGING)
    reports_df = costs.clean_reports(source.read(schema.COST_REPORTS))
    staged_df = materialize(costs.cost_staging(reports_df), ["batch_year"])

    def summarize_staging(df: DataFrame, year: int) -> DataFrame:
        return (
            prepend_literal_columns(df, loaded_year=year)
            .groupBy("loaded_year", "cal_year")
            .agg(
                count("*").alias("row_count"),
                count_distinct("provider_ccn").alias("providers"),
                F.sum("total_costs").alias("total_costs"),
            )
        )

    summaries = []
    for year in collect_batch_years(staged_df):
        warehouse.replace(COST_STAGING, staged_df.filter(col("batch_year") == year))
        summaries.append(
            checkpoint(summarize_staging(warehouse.read(COST_STAGING), year))
        )
    return union_all(summaries or [summarize_staging(staged_df, 0)])


def export_cost_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return cost facts denormalized with hospital, geography and date attributes."""
    export_dir = create_scratch_dir(spark, "export")
    return export_flat(ParquetSource(spark, data_dir), COST_FACTS, export_dir)


def export_wage_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return wage facts denormalized with occupation and date attributes."""
    export_dir = create_scratch_dir(spark, "export")
    return export_flat(ParquetSource(spark, data_dir), schema.WAGE_FACTS, export_dir)


def _describe_table(source: TableSource, table: Table) -> DataFrame:
    df = source.read(table)
    return df.agg(
        lit(table.name).alias("table_name"),
        count("*").alias("row_count"),
        lit(",".join(sorted(df.columns))).alias("column_names"),
    )
