"""Order-dependent operations that avoid moving a whole table or key into a single task.

A window function processes each window partition in one task. These operators instead use a
distributed sort to range-partition the rows evenly, process each partition independently, and pass
state from earlier partitions through a summary with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    last,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from starloom.functions.names import as_struct
from starloom.operators.joins import (
    MAX_BROADCAST_FILES,
    broadcast_if_small,
    lookup_join,
)
from starloom.session import checkpoint

PARTITION_ID_COLUMN = "_slice"
ROW_INDEX_COLUMN = "_index"

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def sort_into_partitions(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Sort and add ``PARTITION_ID_COLUMN`` and a zero-based, per-partition ``ROW_INDEX_COLUMN``.

    Spark picks partition boundaries by sampling, so the result is checkpointed to keep the
    partitions stable across readers and across retries after executor loss.
    """
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    position_cols = {
        PARTITION_ID_COLUMN: spark_partition_id(),
        ROW_INDEX_COLUMN: row_index,
    }
    return checkpoint(df.orderBy(*order_by).withColumns(position_cols))


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str | Column],
    after: int = 0,
    where: Column | None = None,
) -> DataFrame:
    """Prepend ``output_col`` with consecutive row numbers starting at ``after + 1``.

    ``order_by`` must not have ties. If given, ``where`` must never evaluate to null; rows that
    don't match it get a null row number and are not sorted.
    """
    return add_row_numbers_to_checkpointed(
        checkpoint(df), output_col, order_by, after, where
    )


def add_row_numbers_to_checkpointed(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str | Column],
    after: int = 0,
    where: Column | None = None,
) -> DataFrame:
    """Like ``add_row_numbers``, but skip checkpointing the input.

    ``df`` must be derived from checkpoints without a shuffle.
    """
    filtered = df if where is None else df.filter(where)
    if df.rdd.getNumPartitions() <= 1:
        row_number = monotonically_increasing_id() + (after + 1)
        numbered = filtered.sortWithinPartitions(*order_by).select(
            row_number.alias(output_col), "*"
        )
    else:
        numbered = _add_row_numbers_from_partitions(
            sort_into_partitions(filtered, order_by), output_col, after
        )
    if where is None:
        return numbered
    return numbered.unionByName(df.filter(~where), allowMissingColumns=True)


def add_group_row_numbers(
    df: DataFrame,
    output_col: str,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
) -> DataFrame:
    """Prepend ``output_col`` with row numbers in the given order, restarting at 1 in each group."""
    numbered = add_row_numbers(df, output_col, [*group_cols, *order_by])
    group_starts = broadcast_if_small(
        numbered.groupBy(*group_cols).agg(F.min(output_col).alias("_start"))
    )
    group_row_number = col(output_col) - col("_start") + 1
    return (
        lookup_join(numbered, group_starts, group_cols)
        .withColumn(output_col, group_row_number)
        .drop("_start")
    )


def add_row_numbers_in_storage_order(
    parquet_df: DataFrame, output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers, in storage order, to a DataFrame read directly from Parquet.

    Each number is the row's index in its file plus the row count of all preceding files, so the
    data is not sorted, shuffled or copied. The window processes only one row per file.
    """
    with_metadata = parquet_df.withColumns(
        {
            "_file": col("_metadata.file_path"),
            ROW_INDEX_COLUMN: col("_metadata.row_index"),
        }
    )
    rows_before = F.sum("count").over(Window.orderBy("_file")) - col("count")
    file_offsets = (
        with_metadata.groupBy("_file")
        .count()
        .select("_file", rows_before.alias("_before"))
    )
    row_number = col("_before") + col(ROW_INDEX_COLUMN) + (after + 1)
    joined = lookup_join(
        with_metadata,
        broadcast_if_small(file_offsets, MAX_BROADCAST_FILES),
        ["_file"],
        "inner",
    )
    return joined.select(row_number.alias(output_col), *parquet_df.columns)


def get_max_key(df: DataFrame, key_col: str) -> int:
    """Return the maximum value of ``key_col``, or 0 if there are no rows."""
    return df.agg(F.max(key_col)).first()[0] or 0


def get_top_n_per_group(
    df: DataFrame,
    rank_col: str,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    count: int,
) -> DataFrame:
    """Return the top ``count`` rows of each group, ranked from 1 in ``rank_col``.

    Up to ``windowGroupLimitThreshold``, Spark limits each task to ``count`` rows per group before
    the window's shuffle. Above it, a window would move each whole group into one task, so
    distributed row numbering is used instead.
    """
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if count <= int(threshold):
        window = Window.partitionBy(*group_cols).orderBy(*order_by)
        ranked = df.select(F.row_number().over(window).alias(rank_col), "*")
    else:
        ranked = add_group_row_numbers(df, rank_col, group_cols, order_by)
    return ranked.filter(col(rank_col) <= count).withColumn(
        rank_col, col(rank_col).cast("int")
    )


def with_previous_non_null(
    sorted_df: DataFrame, output_col: str, key: Sequence[str], value: Column
) -> DataFrame:
    """Add ``output_col`` with the last non-null ``value`` from preceding rows with the same key.

    ``sorted_df`` must come from ``sort_into_partitions`` with a sort order starting with ``key``.
    This is equivalent to ``lag`` if ``value`` is never null, and otherwise forward-fills it.
    """
    df = sorted_df.withColumn("_value", value)
    last_non_null = max_by(
        struct(as_struct(key).alias("key"), "_value"),
        when(col("_value").isNotNull(), col(ROW_INDEX_COLUMN)),
    )
    preceding_partitions = Window.orderBy(PARTITION_ID_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover_df = (
        df.groupBy(PARTITION_ID_COLUMN)
        .agg(last_non_null.alias("_tail"))
        .select(
            PARTITION_ID_COLUMN,
            last("_tail", ignorenulls=True).over(preceding_partitions).alias("_handed"),
        )
    )
    preceding_rows = (
        Window.partitionBy(PARTITION_ID_COLUMN, *key)
        .orderBy(ROW_INDEX_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_in_partition = last("_value", ignorenulls=True).over(preceding_rows)
    carryover_value = when(col("_handed.key") == as_struct(key), col("_handed._value"))
    return (
        df.withColumn(output_col, previous_in_partition)
        .join(broadcast(carryover_df), PARTITION_ID_COLUMN)
        .withColumn(output_col, coalesce(output_col, carryover_value))
        .drop("_value", "_handed")
    )


def _add_row_numbers_from_partitions(
    sorted_df: DataFrame, output_col: str, after: int
) -> DataFrame:
    num_partitions = sorted_df.rdd.getNumPartitions()
    row_counts = (
        dict(sorted_df.groupBy(PARTITION_ID_COLUMN).count().collect())
        if num_partitions > 1
        else {}
    )
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(num_partitions - 1)),
        initial=after + 1,
    )
    row_number = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{PARTITION_ID_COLUMN}] + {ROW_INDEX_COLUMN}"
    )
    return sorted_df.select(row_number.alias(output_col), "*").drop(
        PARTITION_ID_COLUMN, ROW_INDEX_COLUMN
    )
