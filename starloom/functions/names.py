"""SQL quoting and key expressions that are safe for column names with special characters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array_sql(values: Iterable[str]) -> str:
    """Return the SQL for an array of string literals."""
    return f"array({', '.join(map(text_literal, values))})"


def as_struct(names: Iterable[str]) -> Column:
    """Pack the named columns into a struct. Struct comparison is field by field and null-safe."""
    return expr(f"struct({', '.join(map(quoted, names))})")


def key_hash(key_cols: Iterable[str]) -> Column:
    """Hash the key columns. Prepending the hash to a sort key speeds up sorting into the same groups.

    Spark's sort uses a prefix of the first column only, and compares full rows on a tie.
    Natural keys tend to share a prefix, such as an industry code, a state or a year.
    """
    return expr(f"xxhash64({', '.join(map(quoted, key_cols))})")


def format_composite_key(names: Iterable[str]) -> Column:
    """Format a composite key as a ``_``-separated string, with nulls as empty strings.

    Different keys can produce the same string, so use it for display only, never as a join key.
    """
    parts = ", ".join(f"coalesce(string({quoted(name)}), '')" for name in names)
    return expr(f"concat_ws('_', {parts})")
