"""Validate, clean and stage raw occupational wage estimates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from starloom.functions.cells import parse_code, parse_number, nullify_markers
from starloom.model.schema import (
    WAGE_COLUMNS,
    WAGE_NUMERIC_COLUMNS,
    WAGE_TEXT_COLUMNS,
    WAGE_MEASURES,
    WAGE_STAGING,
)
from starloom.operators.columns import conform_to_schema, with_columns_once
from starloom.operators.medians import fill_with_medians
from starloom.operators.screening import INVALID_CELLS, ParseCheck, ValidationResult
from starloom.session import repartition_small_input

# Maps source text columns to their warehouse column names.
OCCUPATION_COLUMN_MAPPING = {
    "occ_title": "occupation_title",
    "area_title": "area_name",
    "prim_state": "area_code",
    "occ_code": "industry_group",
}

# The numeric source columns that are loaded into the wage fact table.
STAGED_NUMERIC_COLUMNS = tuple(WAGE_MEASURES.values())

_INDUSTRY_CHECK = ParseCheck("naics", partial(parse_code, max_digits=9), "bad_industry")


def screen_estimates(raw: DataFrame) -> ValidationResult:
    """Validate that raw wage rows are complete and have an industry code of 1 to 9 digits."""
    return ValidationResult(raw, WAGE_COLUMNS, [_INDUSTRY_CHECK])


def typed_estimates(
    raw: DataFrame, figures: Sequence[str] = WAGE_NUMERIC_COLUMNS
) -> DataFrame:
    """Return the valid rows, including duplicates, with the ``figures`` columns parsed as numbers.

    Unparseable numbers become null, as do text values that are only a missing-value marker.
    """
    valid = screen_estimates(
        repartition_small_input(raw, "src_seq") if figures else raw
    ).accepted()
    return _cast_columns(valid, figures)


def flag_invalid_estimates(raw: DataFrame, figures: Sequence[str]) -> DataFrame:
    """Return ``typed_estimates`` plus all invalid rows, flagged by ``INVALID_CELLS``."""
    return _cast_columns(
        screen_estimates(repartition_small_input(raw, "src_seq")).marked(),
        figures,
        INVALID_CELLS,
    )


def clean_estimates(
    raw: DataFrame, figures: Sequence[str] = WAGE_NUMERIC_COLUMNS
) -> DataFrame:
    """Return typed estimates with nulls in ``figures`` imputed with the exact per-batch median.

    Each column adds to the cost of computing the medians, so request only the ones you need.
    """
    return fill_with_medians(typed_estimates(raw, figures), ["batch_year"], figures)


def wage_staging(estimates: DataFrame) -> DataFrame:
    """Return the occupation key and wage measures of each cleaned estimate."""
    measure_mapping = {
        source_col: measure for measure, source_col in WAGE_MEASURES.items()
    }
    return conform_to_schema(
        estimates.withColumnsRenamed(OCCUPATION_COLUMN_MAPPING | measure_mapping),
        WAGE_STAGING.columns,
    )


def _cast_columns(df: DataFrame, figures: Sequence[str], *extra_cols: str) -> DataFrame:
    text_cols = (nullify_markers(name).alias(name) for name in WAGE_TEXT_COLUMNS)
    df = df.select("src_seq", "batch_year", "naics", *text_cols, *figures, *extra_cols)
    return with_columns_once(df, {name: parse_number(name) for name in figures})
