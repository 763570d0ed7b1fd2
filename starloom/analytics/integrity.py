"""Table statistics, referential integrity checks and fact-to-staging reconciliation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when

from starloom.model.facts import FACTS, FactSpec
from starloom.model.schema import DIMENSION_TABLES, UNRESOLVED_ID
from starloom.operators.columns import prepend_literal_columns
from starloom.operators.joins import lookup_join, union_all
from starloom.operators.scd import Dimension
from starloom.sources.tables import Table, TableSource


def table_sizes(star: TableSource, tables: Iterable[Table]) -> DataFrame:
    """Return each table's row count, max id, current row count and next load type."""

    def compute_stats(table: Table) -> DataFrame:
        id_column = next(iter(table.columns))
        current_expr = (
            "count_if(is_current)" if "is_current" in table.columns else "bigint(NULL)"
        )
        counts = star.read(table).selectExpr(
            "count(*) AS row_count",
            f"coalesce(max({id_column}), 0) AS max_id",
            f"{current_expr} AS current_rows",
            "if(count(*) = 0, 'initial', 'incremental') AS next_load",
        )
        return prepend_literal_columns(counts, table_name=table.name)

    return union_all(map(compute_stats, tables))


def foreign_key_health(star: TableSource, tables: Iterable[Table]) -> DataFrame:
    """Count facts with unresolved, dangling or expired references per foreign key and batch."""
    return union_all(
        _check_foreign_key(star, fact_table, dimension)
        for fact_table in tables
        for dimension in DIMENSION_TABLES
        if dimension.id_column in fact_table.columns
    )


def reconcile(star: TableSource) -> DataFrame:
    """Compare each fact's row count and main measure across staging and the coarse and keyed builds.

    Each measure total is also reported as a ratio to staging. The coarse build is labelled
    ``as_written``.
    """
    return union_all(_reconcile_fact_totals(star, fact) for fact in FACTS)


def _reconcile_fact_totals(star: TableSource, fact: FactSpec) -> DataFrame:
    staging = star.read(fact.staging)
    variants = {
        "staging": staging,
        "as_written": fact.coarse(staging, star),
        "keyed": fact.keyed(staging, star),
    }
    totals = union_all(
        df.agg(
            lit(fact.name).alias("fact_name"),
            lit(variant).alias("variant"),
            count("*").alias("row_count"),
            F.sum(fact.amount).alias("amount_sum"),
        )
        for variant, df in variants.items()
    )
    staging_total = F.max(when(col("variant") == "staging", col("amount_sum")))
    ratio = try_divide(
        "amount_sum", staging_total.over(Window.partitionBy("fact_name"))
    )
    return totals.withColumn("amount_ratio", ratio)


def _check_foreign_key(
    star: TableSource, fact_table: Table, dimension: Dimension
) -> DataFrame:
    foreign_key = dimension.id_column
    key_counts = star.read(fact_table).groupBy("batch_year", foreign_key).count()
    dimension_df = star.read(DIMENSION_TABLES[dimension]).select(
        foreign_key, dimension.is_current().alias("in_force")
    )
    is_unresolved = col(foreign_key) == UNRESOLVED_ID
    is_dangling = ~is_unresolved & col("in_force").isNull()

    def count_facts_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    counts = (
        lookup_join(key_counts, dimension_df, [foreign_key])
        .groupBy("batch_year")
        .agg(
            F.sum("count").alias("row_count"),
            count_facts_if(is_unresolved).alias("unresolved"),
            count_facts_if(is_dangling).alias("dangling"),
            count_facts_if(~col("in_force")).alias("expired"),
            count_if(is_dangling).alias("dangling_ids"),
        )
    )
    return prepend_literal_columns(
        counts, table_name=fact_table.name, column_name=foreign_key
    )
