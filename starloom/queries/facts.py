"""Jobs that build facts from the staging tables and validate the stored fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starloom.analytics import integrity
from starloom.analytics.star import standardize_fact_table
from starloom.model import schema
from starloom.model.costs import build_financial_staging
from starloom.model.facts import (
    COST_FACT,
    FACTS,
    FINANCIAL_FACT,
    WAGE_FACT,
    FactSpec,
    build_point_in_time_report_facts,
)
from starloom.operators.joins import union_all
from starloom.plans.facts import rebuild_coarse_facts, refresh_fact_years
from starloom.sources.tables import DataFrameSource, ParquetSource, TableSource
from starloom.sources.warehouse import Warehouse

_REPORT_KEYS = ("hospital_id", "geographic_id", "date_id")
_FACT_COLUMNS = {
    FINANCIAL_FACT.name: (*_REPORT_KEYS, *schema.FINANCIAL_MEASURES),
    COST_FACT.name: (*_REPORT_KEYS, *schema.COST_MEASURES),
    WAGE_FACT.name: ("demographic_id", "date_id", *schema.WAGE_MEASURES),
}


def fact_financial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build coarse financial facts, joining dimensions on hospital name, state and year."""
    return _build_coarse_facts(
        FINANCIAL_FACT, _with_financial_staging(ParquetSource(spark, data_dir))
    )


def fact_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one coarse cost fact per hospital version, joining geography on state, date on year."""
    return _build_coarse_facts(COST_FACT, ParquetSource(spark, data_dir))


def fact_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one coarse wage fact per occupation version, joining the date dimension on year."""
    return _build_coarse_facts(WAGE_FACT, ParquetSource(spark, data_dir))


def fact_financial_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one financial fact per staged report, joined on full natural keys (-1 if unmatched)."""
    return _build_keyed_facts(
        FINANCIAL_FACT, _with_financial_staging(ParquetSource(spark, data_dir))
    )


def fact_costs_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one cost fact per staged report, joined on full natural keys (-1 if unmatched)."""
    return _build_keyed_facts(COST_FACT, ParquetSource(spark, data_dir))


def fact_wages_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one wage fact per staged estimate, keyed to its current occupation (-1 if none)."""
    return _build_keyed_facts(WAGE_FACT, ParquetSource(spark, data_dir))


def fact_costs_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each staged report to the hospital and geography versions valid on its begin date."""
    star = ParquetSource(spark, data_dir)
    return build_point_in_time_report_facts(
        star.read(schema.COST_STAGING), star
    ).select(
        "src_seq",
        "begin_date",
        "hospital_id",
        "hospital_name",
        "geographic_id",
        "rural_vs_urban",
        "total_costs",
    )


def rebuild_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three fact tables with the coarse rules and summarize by dimension member."""
    source = ParquetSource(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.copy_from(source, schema.COST_FACTS, schema.WAGE_FACTS)
    warehouse.ensure(schema.FINANCIAL_FACTS)
    rebuild_coarse_facts(warehouse, _with_financial_staging(source))
    facts_df = union_all(
        standardize_fact_table(warehouse, fact, no_place=None) for fact in FACTS
    )
    return facts_df.groupBy("fact_name", "member_id").agg(
        count("*").alias("row_count"),
        F.min("geographic_id").alias("min_geographic_id"),
        F.max("geographic_id").alias("max_geographic_id"),
        F.max("date_id").alias("date_id"),
        F.max("amount").alias("amount"),
    )


def refresh_fact_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the cost facts for the staged years only and return the full table."""
    source = ParquetSource(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.copy_from(source, schema.COST_FACTS)
    refresh_fact_years(warehouse, COST_FACT, star=source)
    return warehouse.read(schema.COST_FACTS)


def fact_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unresolved, dangling and expired references per fact table, foreign key and batch."""
    star = ParquetSource(spark, data_dir)
    return integrity.foreign_key_health(star, [schema.COST_FACTS, schema.WAGE_FACTS])


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the row counts and totals of the coarse and keyed facts against staging."""
    return integrity.reconcile(_with_financial_staging(ParquetSource(spark, data_dir)))


def _with_financial_staging(source: TableSource) -> TableSource:
    financial_staging_df = build_financial_staging(source.read(schema.COST_STAGING))
    return DataFrameSource(
        {schema.FINANCIAL_STAGING.name: financial_staging_df}, fallback=source
    )


def _build_coarse_facts(fact: FactSpec, star: TableSource) -> DataFrame:
    return fact.coarse(star.read(fact.staging), star).select(*_FACT_COLUMNS[fact.name])


def _build_keyed_facts(fact: FactSpec, star: TableSource) -> DataFrame:
    facts_df = fact.keyed(star.read(fact.staging), star)
    return facts_df.select("src_seq", "batch_year", *_FACT_COLUMNS[fact.name])
