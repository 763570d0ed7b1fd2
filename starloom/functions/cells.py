"""Parsers and checks for raw strings: null tokens, suppression markers, numbers, amounts and codes.

Every parser takes a column name and returns null for invalid input. Spark's own casts are too
lenient for this: they parse ``450d`` as 450 and ``NaN`` as a number.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from starloom.functions.names import quoted, string_array_sql

# Strings that represent a missing value. Matching is case-sensitive and values are not trimmed.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN")

# Markers that a publisher uses in place of a value: top-coded ("#") and withheld ("*").
SUPPRESSION_MARKERS = ("#", "*")

# Formatting characters to strip from monetary amounts.
_CURRENCY_CHARS = "$,"


def is_blank(name: str, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Return true if the value is null or one of the ``tokens``; never null."""
    return expr(
        f"array_contains({string_array_sql(tokens)}, string({quoted(name)})) IS NOT FALSE"
    )


def all_present(names: Iterable[str], tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Return true if none of the named columns is null or one of the ``tokens``; never null."""
    cols_sql = ", ".join(f"string({quoted(name)})" for name in names)
    if not tokens:
        return expr(f"concat({cols_sql}) IS NOT NULL")
    return expr(
        f"arrays_overlap(array({cols_sql}), {string_array_sql(tokens)}) IS FALSE"
    )


def is_marker(name: str, markers: Sequence[str] = SUPPRESSION_MARKERS) -> Column:
    """Return true if the value exactly matches one of the ``markers``; never null."""
    return expr(
        f"array_contains({string_array_sql(markers)}, string({quoted(name)})) IS TRUE"
    )


def nullify_markers(name: str, markers: Sequence[str] = SUPPRESSION_MARKERS) -> Column:
    """Replace values that exactly match one of the ``markers`` with null."""
    col_sql = quoted(name)
    return expr(
        f"if(array_contains({string_array_sql(markers)}, {col_sql}), NULL, {col_sql})"
    )


def parse_number(name: str) -> Column:
    """Parse a finite decimal as a double. Sign, point, exponent and outer spaces are optional."""
    return _parse_finite_double(name, ignored="")


def parse_amount(name: str) -> Column:
    """Parse a monetary amount as a double, ignoring every ``$`` and comma."""
    return _parse_finite_double(name, ignored=_CURRENCY_CHARS)


def parse_code(name: str, max_digits: int) -> Column:
    """Parse a code of 1 to ``max_digits`` ASCII digits as an int (bigint if ``max_digits`` > 9)."""
    col_sql = quoted(name)
    sql_type = "int" if max_digits <= 9 else "bigint"
    return expr(
        rf"{sql_type}(if({col_sql} RLIKE r'\A[0-9]{{1,{max_digits}}}\z', {col_sql}, NULL))"
    )


def _parse_finite_double(name: str, ignored: str) -> Column:
    col_sql = stripped = quoted(name)
    for char in ignored:
        stripped = f"replace({stripped}, '{char}')"
    # Adding zero normalizes -0.0 to 0.0, so equal values also match as streaming state keys.
    number = f"double(if({col_sql} RLIKE r'{_build_number_pattern(ignored)}', {stripped}, NULL)) + 0"
    return expr(f"nullif(nullif({number}, double('inf')), double('-inf'))")


def _build_number_pattern(ignored: str) -> str:
    """Build a non-backtracking regex for a number, allowing ``ignored`` characters anywhere."""
    skip = f"[{ignored}]*+" if ignored else ""
    spaces, sign = f"[ {ignored}]*+", f"[+-]?+{skip}"
    optional_digits = f"[0-9{ignored}]*+"
    digits = f"[0-9]{optional_digits}"
    mantissa = rf"(?:{digits}\.?+{optional_digits}|\.{skip}{digits})"
    return rf"\A{spaces}{sign}{mantissa}(?:[eE]{skip}{sign}{digits})?+{spaces}\z"
