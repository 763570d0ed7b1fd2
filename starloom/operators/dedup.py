"""Deduplication by key.

These operators use aggregates rather than window functions. Partial aggregation runs before the
shuffle, so even a heavily skewed key shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, when

from starloom.functions.names import key_hash, as_struct
from starloom.operators.joins import lookup_join


def deduplicate_rows(rows: DataFrame, position: str) -> DataFrame:
    """Deduplicate on all columns except ``position``, keeping the first occurrence."""
    compare_cols = [name for name in rows.columns if name != position]
    return rows.groupBy(*compare_cols).agg(F.min(position).alias(position))


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: str | Column
) -> DataFrame:
    """Return the row with the minimum ``order_by`` value for each key."""
    return _deduplicate_by_key(rows, key, min_by, order_by)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order_by: str | Column
) -> DataFrame:
    """Return the row with the maximum ``order_by`` value for each key."""
    return _deduplicate_by_key(rows, key, max_by, order_by)


def mark_duplicates(
    rows: DataFrame, key: Sequence[str], position: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the position of the key's first row, or null on that first row."""
    duplicate_keys = (
        rows.groupBy(*key)
        .agg(F.min(position).alias(output_col), count("*").alias("_copies"))
        .filter("_copies > 1")
        .drop("_copies")
    )
    first_pos = col(output_col)
    return lookup_join(rows, duplicate_keys, key).withColumn(
        output_col, when(first_pos < col(position), first_pos)
    )


def _deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    agg_func: Callable[..., Column],
    order_by: str | Column,
) -> DataFrame:
    non_key_struct = as_struct(name for name in rows.columns if name not in key)
    deduplicated = rows.groupBy(key_hash(key), *key).agg(
        agg_func(non_key_struct, order_by).alias("_row")
    )
    return deduplicated.select(*key, "_row.*")
