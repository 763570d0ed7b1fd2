"""Helpers for joining fact tables to their dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starloom.functions.dates import make_calendar_date
from starloom.model.facts import FactSpec
from starloom.model.schema import (
    COST_FACTS,
    DATE,
    DIMENSION_TABLES,
    GEOGRAPHY,
    UNRESOLVED_ID,
    VERSIONED_DIMENSIONS,
)
from starloom.operators.joins import lookup_join
from starloom.operators.scd import Dimension
from starloom.sources.tables import Table, TableSource


def join_dimension(
    facts: DataFrame,
    star: TableSource,
    dimension: Dimension,
    *columns: str,
    how: str = "inner",
) -> DataFrame:
    """Add ``columns`` from the dimension row each fact references, whether current or expired.

    The date dimension also provides a derived ``begin_date``. Unmatched facts are dropped by default.
    """
    dimension_df = star.read(DIMENSION_TABLES[dimension])
    if "begin_date" in columns:
        dimension_df = dimension_df.withColumn("begin_date", make_calendar_date())
    join_key = [dimension.id_column]
    return lookup_join(
        facts, dimension_df.select(*join_key, *columns), join_key, how, null_safe=False
    )


def costs_by_state_and_year(star: TableSource) -> DataFrame:
    """Return cost facts with ``state_code`` and ``cal_year``, dropping unmatched facts."""
    costs_with_state = join_dimension(
        star.read(COST_FACTS), star, GEOGRAPHY, "state_code"
    )
    return join_dimension(costs_with_state, star, DATE, "cal_year")


def flatten(star: TableSource, fact_table: Table) -> DataFrame:
    """Denormalize facts, replacing foreign keys with dimension attributes (null if unmatched)."""
    df = join_dimension(star.read(fact_table), star, DATE, "begin_date", how="left")
    dimensions = [d for d in VERSIONED_DIMENSIONS if d.id_column in fact_table.columns]
    for dimension in dimensions:
        df = join_dimension(
            df, star, dimension, *dimension.key, *dimension.tracked, how="left"
        )
    attributes = [name for d in dimensions for name in (*d.key, *d.tracked)]
    measures = [name for name, dtype in fact_table.columns.items() if dtype == "double"]
    return df.select("fact_id", "batch_year", "begin_date", *attributes, *measures)


def standardize_fact_table(
    star: TableSource,
    fact: FactSpec,
    *columns: str,
    no_place: int | None = UNRESOLVED_ID,
) -> DataFrame:
    """Project a fact table onto the common schema: member, geography, date and main measure.

    Wage facts have no geography key, so their ``geographic_id`` is set to ``no_place``.
    """
    has_geography = "geographic_id" in fact.table.columns
    geographic_id = (
        col("geographic_id") if has_geography else lit(no_place).cast("bigint")
    )
    return star.read(fact.table).select(
        lit(fact.name).alias("fact_name"),
        *columns,
        "batch_year",
        col(fact.member.id_column).alias("member_id"),
        geographic_id.alias("geographic_id"),
        "date_id",
        col(fact.amount).alias("amount"),
    )
