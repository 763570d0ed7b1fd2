"""End-to-end loads from landing files or raw rows into the star schema."""

from __future__ import annotations

import datetime
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.analytics.kpis import yearly_provider_trend
from starloom.analytics.star import standardize_fact_table
from starloom.model import schema
from starloom.model.facts import COST_FACT, FACTS, WAGE_FACT
from starloom.model.schema import DIMENSION_TABLES, LANDING_FILES
from starloom.operators.joins import lookup_join, union_all
from starloom.plans import loads
from starloom.plans.batches import prepare_batches_from_rows
from starloom.plans.extract import collect_batch_years
from starloom.plans.loads import FactRules
from starloom.sources.tables import ParquetSource, Table
from starloom.sources.warehouse import Warehouse

_MEMBER_NAME_COLUMNS = {
    schema.HOSPITAL: "hospital_name",
    schema.OCCUPATION: "occupation_title",
}


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first year's files into an empty warehouse and return the coarse facts."""
    files_df = _read_landing_files(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    for year in collect_batch_years(files_df)[:1]:
        load_date = datetime.date(year, 1, 1)
        loads.load_files(
            spark, files_df, year, load_date, warehouse.location, FactRules.COARSE
        )
    return _join_facts_to_members(warehouse)


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each year's files in order with the coarse rules and return the final facts."""
    files_df = _read_landing_files(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    loads.load_pending_files(warehouse, files_df, FactRules.COARSE)
    return _join_facts_to_members(warehouse, "effective_date", "is_current")


def cost_trend_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the star schema from the cost files and return total costs by state and year."""
    warehouse = Warehouse.temporary(spark)
    loads.backfill_costs(warehouse, _read_landing_files(spark, data_dir))
    return yearly_provider_trend(warehouse)


def history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yearly batches into a copy of the warehouse and return the new keyed facts."""
    source = ParquetSource(spark, data_dir)
    warehouse = loads.copy_of_star(source)
    loaded_years = loads.load_pending_rows(warehouse, *_read_raw_feeds(source))
    facts_df = union_all(
        standardize_fact_table(warehouse, fact, "src_seq") for fact in FACTS
    )
    return facts_df.filter(col("batch_year").isin(list(loaded_years)))


def load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery from a failed load and summarize the resulting tables.

    The load fails in its second batch, after writing only the hospital dimension. It then resumes
    from persisted state alone, and the last batch is resubmitted to exercise idempotency.
    """
    source = ParquetSource(spark, data_dir)
    warehouse = loads.copy_of_star(source)
    raw_dfs = _read_raw_feeds(source)
    batches = prepare_batches_from_rows(warehouse, *raw_dfs)
    attempted_years = batches.years[:2]
    loads.load_batches(warehouse, replace(batches, years=attempted_years[:-1]))
    with suppress(_SimulatedFailure):
        failing_warehouse = _FailingWarehouse(spark, warehouse.location)
        loads.load_batches(
            failing_warehouse, replace(batches, years=attempted_years[-1:])
        )

    reopened_warehouse = Warehouse(spark, warehouse.location)
    pending_batches = loads.prepare_pending_rows(reopened_warehouse, *raw_dfs)
    loads.load_batches(reopened_warehouse, pending_batches)
    loads.load_batches(
        reopened_warehouse, replace(pending_batches, years=pending_batches.years[-1:])
    )
    return _summarize_tables(reopened_warehouse)


class _SimulatedFailure(Exception):
    """Raised to interrupt a load when simulating recovery."""


class _FailingWarehouse(Warehouse):
    """A warehouse whose ``replace`` fails for every table except the hospital dimension."""

    def replace(
        self, table: Table, df: DataFrame, metadata: dict | None = None
    ) -> None:
        if table.name != schema.HOSPITAL_INFO.name:
            raise _SimulatedFailure(table.name)
        super().replace(table, df, metadata)


def _read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetSource(spark, data_dir).read(LANDING_FILES)


def _read_raw_feeds(source: ParquetSource) -> list[DataFrame]:
    return [source.read(schema.COST_REPORTS), source.read(schema.WAGE_ROWS)]


def _join_facts_to_members(warehouse: Warehouse, *member_columns: str) -> DataFrame:
    warehouse.ensure(
        *schema.STAR_TABLES
    )  # The tables don't exist if there were no files to load.
    joined_dfs = []
    for fact in FACTS:
        members_df = warehouse.read(DIMENSION_TABLES[fact.member]).select(
            col(fact.member.id_column).alias("member_id"),
            col(_MEMBER_NAME_COLUMNS[fact.member]).alias("member_name"),
            *member_columns,
        )
        joined_dfs.append(
            lookup_join(
                standardize_fact_table(warehouse, fact), members_df, ["member_id"]
            )
        )
    output_columns = [
        "fact_name",
        "member_id",
        "member_name",
        "geographic_id",
        "date_id",
        "amount",
    ]
    return union_all(joined_dfs).select(*output_columns, *member_columns)


def _summarize_tables(warehouse: Warehouse) -> DataFrame:
    def summarize_table(
        table: Table, id_column: str, max_id_expr: str, amount_expr: str
    ) -> DataFrame:
        current_rows_expr = (
            "count_if(is_current)" if "is_current" in table.columns else "NULL"
        )
        return warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"count(DISTINCT {id_column}) AS distinct_ids",
            f"bigint({max_id_expr}) AS max_id",
            f"bigint({current_rows_expr}) AS current_rows",
            f"double({amount_expr}) AS amount_sum",
        )

    dimension_summaries = [
        summarize_table(
            table, dim.id_column, f"coalesce(max({dim.id_column}), 0)", "NULL"
        )
        for dim, table in DIMENSION_TABLES.items()
    ]
    fact_summaries = [
        summarize_table(fact.table, "fact_id", "NULL", f"sum({fact.amount})")
        for fact in (COST_FACT, WAGE_FACT)
    ]
    return union_all(dimension_summaries + fact_summaries)
