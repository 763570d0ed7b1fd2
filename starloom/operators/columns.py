"""Projection helpers: conform a DataFrame to a schema, and compare or compute multiple columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, expr, inline, lit, struct, when

from starloom.functions.names import quoted


def conform_to_schema(
    df: DataFrame, schema: Mapping[str, str], defaults: Mapping[str, str] | None = None
) -> DataFrame:
    """Select exactly the columns in ``schema`` by name, in schema order and cast to its types.

    A missing column is filled with its SQL expression from ``defaults``. A missing column without
    a default raises an error, so a misspelt name never silently becomes an all-null column.
    """
    source_exprs = {**(defaults or {}), **{name: quoted(name) for name in df.columns}}
    missing = [name for name in schema if name not in source_exprs]
    if missing:
        raise ValueError(f"No value and no default for: {', '.join(missing)}")
    return df.selectExpr(
        *(
            f"CAST({source_exprs[name]} AS {dtype}) AS {quoted(name)}"
            for name, dtype in schema.items()
        )
    )


def prepend_literal_columns(df: DataFrame, **labels: object) -> DataFrame:
    """Prepend literal columns, such as the source feed or year."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but evaluate each expression once per row. Replaced columns move last.

    Predicate pushdown duplicates a ``withColumns`` expression into any filter on that column,
    which makes parse-then-filter several times slower. Using a generator blocks that pushdown.
    """
    if not columns:
        return df
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    replaced_cols = ", ".join(quoted(name) for name in df.columns if name in columns)
    other_cols = expr(f"* EXCEPT ({replaced_cols})") if replaced_cols else "*"
    return df.select(other_cols, inline(array(fields)))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, comma-separated in order, or an empty string."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def differing_columns(column_pairs: Mapping[str, str]) -> Column:
    """List the columns that differ from their mapped column, using null-safe equality."""
    return concat_matching_names(
        {new: ~col(new).eqNullSafe(col(old)) for new, old in column_pairs.items()}
    )
