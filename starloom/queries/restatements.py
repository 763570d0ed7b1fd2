"""Jobs that diff and apply restatements (corrected deliveries of earlier years)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from starloom.functions.names import format_composite_key
from starloom.model import schema
from starloom.model.facts import COST_FACT, WAGE_FACT
from starloom.operators.joins import lookup_join, union_all
from starloom.operators.scd import Dimension
from starloom.plans import loads
from starloom.plans.restatements import Feeds, restate, store_differences
from starloom.sources.tables import ParquetSource
from starloom.sources.warehouse import Warehouse


def restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that restatements add, withdraw or amend, with the changed columns."""
    corrected_feeds, original_feeds = _read_deliveries(ParquetSource(spark, data_dir))
    return store_differences(
        Warehouse.temporary(spark), corrected_feeds, original_feeds
    )


def restate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches, apply restatements and return each dimension version with fact totals."""
    source = ParquetSource(spark, data_dir)
    warehouse, (corrected_feeds, original_feeds) = loads.copy_of_star(
        source
    ), _read_deliveries(source)
    loads.load_pending_rows(warehouse, *original_feeds.values())
    restate(warehouse, corrected_feeds, original_feeds)
    return union_all(
        _summarize_facts_by_version(warehouse, d) for d in schema.VERSIONED_DIMENSIONS
    )


def _read_deliveries(source: ParquetSource) -> list[Feeds]:
    table_sets = schema.RESTATEMENT_TABLES, schema.RAW_TABLES
    return [
        {feed: source.read(table) for feed, table in tables.items()}
        for tables in table_sets
    ]


def _summarize_facts_by_version(
    warehouse: Warehouse, dimension: Dimension
) -> DataFrame:
    fact = WAGE_FACT if dimension is schema.OCCUPATION else COST_FACT
    id_column = dimension.id_column
    aggregations = count("*").alias("fact_rows"), F.sum(fact.amount).alias("amount_sum")
    totals_df = warehouse.read(fact.table).groupBy(id_column).agg(*aggregations)
    return lookup_join(
        warehouse.read(schema.DIMENSION_TABLES[dimension]), totals_df, [id_column]
    ).select(
        lit(dimension.name).alias("dimension_name"),
        col(id_column).alias("member_id"),
        format_composite_key(dimension.key).alias("key_label"),
        col(*dimension.tracked).alias("tracked_value"),
        "effective_date",
        "expiration_date",
        "is_current",
        zeroifnull("fact_rows").alias("fact_rows"),
        "amount_sum",
    )
