"""Row validation: separate complete, well-formed rows from invalid ones."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    expr,
    format_string,
    get,
    isnull,
    raise_error,
    when,
)

from starloom.functions.cells import NULL_TOKENS, is_blank, all_present
from starloom.functions.names import quoted, string_array_sql
from starloom.operators.columns import with_columns_once

ERROR_COLUMNS = ("reason", "column_name", "cell_text")
INVALID_CELLS = "faulty_cells"


@dataclass(frozen=True)
class ParseCheck:
    """A column that must parse, and the reason to report when ``parse`` returns null."""

    column: str
    parse: Callable[[str], Column]
    reason: str


def drop_incomplete(
    df: DataFrame, required: Sequence[str], null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Drop rows in which any ``required`` column is blank."""
    flagged_df = with_columns_once(
        df, {"_complete": all_present(required, null_tokens)}
    )
    return flagged_df.filter("_complete").drop("_complete")


class ValidationResult:
    """Raw rows classified by their first error: a blank required cell, else a failed check."""

    def __init__(
        self, raw_df: DataFrame, required: Sequence[str], checks: Sequence[ParseCheck]
    ):
        self._required = required
        self._checks = checks
        self._columns = dict(raw_df.dtypes)
        self._parsed = {check.column: f"_parsed_{i}" for i, check in enumerate(checks)}
        self._passed = " AND ".join(
            ["true", *(f"{p} IS NOT NULL" for p in self._parsed.values())]
        )
        parsed_columns = {
            self._parsed[check.column]: check.parse(check.column) for check in checks
        }
        self._rows = with_columns_once(
            raw_df, {"_complete": all_present(required), **parsed_columns}
        )

    def accepted(self, strict: bool = False) -> DataFrame:
        """Return the valid rows, with the checked columns parsed.

        With ``strict``, a complete row that fails a check fails the job with an error that
        identifies the cell.
        """
        df = self._rows
        is_valid = expr(f"_complete AND {self._passed}")
        if strict:
            error = raise_error(format_string("%s in %s: '%s'", *self._first_fault()))
            valid_or_error = when(col("_complete") & ~is_valid, error).otherwise(
                is_valid
            )
            df = with_columns_once(df, {"_keep": valid_or_error})
            is_valid = col("_keep")
        return df.filter(is_valid).selectExpr(self._typed_columns())

    def marked(self) -> DataFrame:
        """Return both valid and invalid rows in one pass, with the checked columns parsed.

        ``INVALID_CELLS`` is null for a valid row, and holds an invalid row's raw cells as strings.
        """
        cells_sql = ", ".join(f"string({quoted(name)})" for name in self._columns)
        invalid_cells_sql = f"if(_complete AND {self._passed}, NULL, array({cells_sql})) AS {INVALID_CELLS}"
        return self._rows.selectExpr(*self._typed_columns(), invalid_cells_sql)

    def rejected_among(self, flagged_df: DataFrame) -> DataFrame:
        """Rebuild the ``rejected`` output from stored rows that still have ``INVALID_CELLS``."""
        cells = col(INVALID_CELLS)
        raw_columns = (
            cells[i].cast(dtype).alias(name)
            for i, (name, dtype) in enumerate(self._columns.items())
        )
        invalid_df = flagged_df.filter(cells.isNotNull()).select(*raw_columns)
        return ValidationResult(invalid_df, self._required, self._checks).rejected()

    def rejected(self) -> DataFrame:
        """Return the raw invalid rows, with ``reason``, ``column_name`` and ``cell_text``."""
        invalid_df = self._rows.filter(f"NOT (_complete AND {self._passed})")
        errors_df = invalid_df.withColumns(
            dict(zip(ERROR_COLUMNS, self._first_fault()))
        )
        return errors_df.drop("_complete", *self._parsed.values())

    def _typed_columns(self) -> list[str]:
        parsed_exprs = {
            name: f"{parsed_name} AS {quoted(name)}"
            for name, parsed_name in self._parsed.items()
        }
        return [parsed_exprs.get(name, quoted(name)) for name in self._columns]

    def _first_fault(self) -> list[Column]:
        validated_columns = [*self._required, *self._parsed]
        reasons = ["blank"] * len(self._required) + [
            check.reason for check in self._checks
        ]
        cells_sql = f"array({', '.join(f'string({quoted(name)})' for name in validated_columns)})"
        error_flags = array(
            *map(is_blank, self._required), *map(isnull, self._parsed.values())
        )
        first_error_index = array_position(error_flags, True).cast("int") - 1
        return [
            get(expr(sql), first_error_index)
            for sql in (
                string_array_sql(reasons),
                string_array_sql(validated_columns),
                cells_sql,
            )
        ]
