"""Change sets, audit logs and summaries for merges of yearly batches into a dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from starloom.functions.names import format_composite_key
from starloom.operators.scd import CHANGED, NEW, UNCHANGED, MergeResult


def change_set(result: MergeResult) -> DataFrame:
    """Return the new and changed keys in each batch, with their incoming values."""
    return result.outcomes.filter(col("outcome") != UNCHANGED).select(
        *_lineage_columns(result),
        col("outcome").alias("change_type"),
        format_composite_key(result.dimension.key).alias("key_label"),
        _format_tracked_value(result, prefix="").alias("new_value"),
    )


def audit_entries(result: MergeResult) -> DataFrame:
    """Return the merge outcome and old and new id and value for each incoming key per batch."""
    return result.log.select(
        *_lineage_columns(result),
        "outcome",
        "old_id",
        "new_id",
        _format_tracked_value(result, prefix="old_").alias("old_value"),
        _format_tracked_value(result, prefix="").alias("new_value"),
    )


def batch_summary(result: MergeResult) -> DataFrame:
    """Return key counts by outcome and the resulting dimension row counts for each batch."""
    dimension = result.dimension
    rows_before, current_before = result.before.agg(
        count("*"), count_if(dimension.is_current())
    ).first()
    conditions = {
        f"{name}_keys": col("outcome") == name for name in (NEW, CHANGED, UNCHANGED)
    }
    batch_counts = result.outcomes.groupBy("batch_year").agg(
        count("*").alias("incoming_keys"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
        count("new_id").alias("added"),
        F.sum("closed_rows").alias("closed"),
    )
    window = Window.orderBy(
        "batch_year"
    )  # Safe without partitioning: only one row per batch.
    added = F.sum("added").over(window)
    closed = F.sum("closed").over(window)
    return batch_counts.select(
        lit(dimension.name).alias("dimension_name"),
        "batch_year",
        "incoming_keys",
        *conditions,
        (added + rows_before).alias("rows_after"),
        when(lit(dimension.versioned), added - closed + current_before).alias(
            "current_after"
        ),
    )


def _lineage_columns(result: MergeResult) -> list[Column | str]:
    return [lit(result.dimension.name).alias("dimension_name"), "batch_year", "src_seq"]


def _format_tracked_value(result: MergeResult, prefix: str) -> Column:
    """Format the tracked columns as a string: null if none, a composite key if several."""
    columns = [prefix + name for name in result.dimension.tracked]
    if len(columns) > 1:
        return format_composite_key(columns)
    return (col(columns[0]) if columns else lit(None)).cast("string")
