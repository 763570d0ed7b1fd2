"""Distributed medians and median imputation for very large groups.

Spark's ``median`` collects all of a group's values in one task, and ``percentile_approx`` collects
a sketch from every task. This module builds a fine-grained histogram instead, which is an ordinary
distributed aggregate, then subdivides the middle bucket until the median is determined. Discrete
values, such as cents, usually take one pass, and arbitrary doubles take at most four.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, log, rint, signum

from starloom.functions.names import quoted, string_array_sql, text_literal
from starloom.operators.joins import broadcast_if_small, lookup_join
from starloom.session import checkpoint

# Number of buckets per factor of e in the first pass, and within the median bucket in later passes.
_NUM_BUCKETS = 1 << 14


def compute_column_medians(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    tolerance: float = 0.0,
) -> DataFrame:
    """Return ``numbers``, ``gaps`` and ``median_value`` for each group and ``column_name``.

    ``numbers`` is the non-null count and ``gaps`` the null count. The median is exact by default,
    averaging the two middle values for an even count. ``tolerance`` is the allowed relative rank
    error, which can avoid the later passes.
    """
    key = [*group_cols, "_column"]
    value = col("_value")
    unpivot_expr = (
        f"posexplode(array({', '.join(map(quoted, columns))})) AS (_column, _value)"
    )
    unpivoted = df.selectExpr(*map(quoted, group_cols), unpivot_expr)

    log_bucket = rint(log(F.abs(value)) * _NUM_BUCKETS)
    buckets = unpivoted.groupBy(*key, signum(value), log_bucket).agg(
        *_build_bucket_aggregates(), count_if(value.isNull()).alias("_nulls")
    )
    key_window = Window.partitionBy(key)
    totals = {
        "numbers": F.sum("_size").over(key_window),
        "gaps": F.sum("_nulls").over(key_window),
    }
    median_buckets = _find_median_bucket(
        buckets.withColumns({**totals, "_below": lit(0)}), key, tolerance
    )

    resolved = median_buckets.filter("_settled")
    while not (pending := median_buckets.filter("NOT _settled")).isEmpty():
        pending_values = lookup_join(
            unpivoted, broadcast_if_small(pending), key, "inner"
        )
        linear_bucket = rint(
            (value - col("_low")) / (col("_high") - col("_low")) * _NUM_BUCKETS
        )
        buckets = (
            pending_values.filter("_value BETWEEN _low AND _high")
            .groupBy(*key, "numbers", "gaps", "_below", linear_bucket)
            .agg(*_build_bucket_aggregates())
        )
        median_buckets = _find_median_bucket(buckets, key, tolerance)
        resolved = resolved.unionByName(median_buckets.filter("_settled"))
    column_name = expr(f"{string_array_sql(columns)}[_column] AS column_name")
    return resolved.select(*group_cols, column_name, "numbers", "gaps", "median_value")


def compute_group_medians(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    tolerance: float = 0.0,
) -> DataFrame:
    """Return one row per group with each column's median, or null if the column has no values."""
    pivot_exprs = (
        expr(
            f"max(if(column_name = {text_literal(name)}, median_value, NULL)) AS {quoted(name)}"
        )
        for name in columns
    )
    return (
        compute_column_medians(df, group_cols, columns, tolerance)
        .groupBy(*group_cols)
        .agg(*pivot_exprs)
    )


def fill_with_medians(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    tolerance: float = 0.0,
) -> DataFrame:
    """Impute nulls in ``columns`` with each column's group median."""
    fill_cols = {name: f"_fill_{name}" for name in columns}
    medians = compute_group_medians(
        df, group_cols, columns, tolerance
    ).withColumnsRenamed(fill_cols)
    imputed_cols = {
        name: expr(f"coalesce({quoted(name)}, {quoted(fill_col)})")
        for name, fill_col in fill_cols.items()
    }
    joined = lookup_join(df, broadcast_if_small(medians), group_cols)
    return joined.withColumns(imputed_cols).drop(*fill_cols.values())


def _build_bucket_aggregates() -> list[Column]:
    return [
        count("_value").alias("_size"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    ]


def _find_median_bucket(
    buckets: DataFrame, key: Sequence[str], tolerance: float
) -> DataFrame:
    """Return each key's median bucket, with the count of smaller values in ``_below``.

    If the median falls between two buckets, the two middle values are the lower bucket's maximum
    and the upper bucket's minimum.
    """
    cumulative_count = col("_below") + F.sum("_size").over(
        Window.partitionBy(*key).orderBy("_low")
    )
    within_tolerance = F.sum("_size") <= tolerance * col("numbers")
    return checkpoint(
        buckets.withColumn("_upto", cumulative_count)
        .filter("2 * _upto >= numbers AND 2 * (_upto - _size) <= numbers")
        .groupBy(*key, "numbers", "gaps")
        .agg(
            expr("min(_upto - _size) AS _below"),
            expr("min(_high) / 2 + max(_low) / 2 AS median_value"),
            (expr("count(*) > 1 OR min(_low) = max(_high)") | within_tolerance).alias(
                "_settled"
            ),
            F.min("_low").alias("_low"),
            F.max("_high").alias("_high"),
        )
    )
