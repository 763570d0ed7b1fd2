"""Extract dimension records from cleaned source rows and merge them into the dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import isnull, row_number

from starloom.functions.dates import (
    make_calendar_date,
    extract_calendar_fields,
    year_start_date,
)
from starloom.model.schema import COST, DATE, GEOGRAPHY, HOSPITAL, OCCUPATION, WAGE
from starloom.model.wages import OCCUPATION_COLUMN_MAPPING
from starloom.operators.dedup import first_per_key, mark_duplicates
from starloom.operators.scd import Dimension, MergeResult, merge

# The source feed for each dimension.
FEED_BY_DIMENSION = {HOSPITAL: COST, GEOGRAPHY: COST, OCCUPATION: WAGE, DATE: COST}

_WAREHOUSE_COLUMN_MAPPING = {
    "rural_versus_urban": "rural_vs_urban",
    **OCCUPATION_COLUMN_MAPPING,
}


def rename_to_warehouse_columns(dimension: Dimension, rows: DataFrame) -> DataFrame:
    """Map the columns of reports or wage estimates to the names used in the dimension table."""
    if dimension.key == DATE.key:
        rows = rows.withColumns(extract_calendar_fields("fiscal_year_begin_date"))
    return rows.withColumnsRenamed(_WAREHOUSE_COLUMN_MAPPING)


def select_dimension_attributes(dimension: Dimension, rows: DataFrame) -> DataFrame:
    """Select the dimension's key and tracked columns from each report or wage estimate."""
    renamed = rename_to_warehouse_columns(dimension, rows)
    return renamed.select("src_seq", "batch_year", *dimension.key, *dimension.tracked)


def members(dimension: Dimension, rows: DataFrame) -> DataFrame:
    """Return the first record per natural key and batch, which is the one that gets loaded."""
    key_cols = ["batch_year", *dimension.key]
    first_records = first_per_key(
        select_dimension_attributes(dimension, rows), key_cols, "src_seq"
    )
    return first_records.select(*key_cols, *dimension.tracked, "src_seq")


def marked_mentions(dimension: Dimension, rows: DataFrame) -> DataFrame:
    """Return all source records, with ``is_first`` flagging the one loaded per key and batch."""
    key_cols = ["batch_year", *dimension.key]
    flagged = mark_duplicates(
        select_dimension_attributes(dimension, rows), key_cols, "src_seq", "repeat_of"
    )
    return flagged.withColumn("is_first", isnull("repeat_of")).drop("repeat_of")


def begin_dates(reports: DataFrame) -> DataFrame:
    """Return each batch's distinct begin dates, numbered by first appearance in ``seen_order``.

    Window partitions stay small because they hold at most one row per calendar date.
    """
    seen_order = row_number().over(Window.partitionBy("batch_year").orderBy("src_seq"))
    return members(DATE, reports).select(
        "batch_year",
        make_calendar_date().alias("begin_date"),
        *DATE.key,
        "src_seq",
        seen_order.cast("bigint").alias("seen_order"),
    )


def merge_batches(
    dimension: Dimension, target: DataFrame, rows: DataFrame
) -> MergeResult:
    """Merge reports or wage estimates into a dimension, effective 1 January of each batch year."""
    return merge(
        dimension,
        target,
        select_dimension_attributes(dimension, rows),
        "src_seq",
        year_start_date("batch_year"),
    )
