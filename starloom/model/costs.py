"""Validate, clean and stage raw hospital cost reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    sha2,
    to_json,
    try_divide,
    unhex,
    xxhash64,
)

from starloom.functions.cells import parse_amount, parse_code, parse_number
from starloom.functions.dates import (
    make_calendar_date,
    extract_calendar_fields,
    parse_date,
)
from starloom.functions.names import as_struct
from starloom.model.schema import (
    AMOUNT_COLUMNS,
    COST_COLUMNS,
    COST_STAGING,
    FINANCIAL_STAGING,
)
from starloom.operators.columns import conform_to_schema, with_columns_once
from starloom.operators.dedup import deduplicate_rows, mark_duplicates
from starloom.operators.joins import semi_join
from starloom.operators.screening import INVALID_CELLS, ParseCheck, ValidationResult
from starloom.session import checkpoint, repartition_small_input

_CHECKS = (
    *(ParseCheck(name, parse_amount, "bad_number") for name in AMOUNT_COLUMNS),
    ParseCheck("cost_to_charge_ratio", parse_number, "bad_number"),
    ParseCheck("fiscal_year_begin_date", parse_date, "bad_date"),
)
_PROVIDER_CHECK = ParseCheck(
    "provider_ccn", partial(parse_code, max_digits=18), "bad_provider"
)

# Two reports are duplicates if they match on all of these columns.
_DEDUP_COLUMNS = ("batch_year", *COST_COLUMNS, "begin_date_text")


def screen_reports(raw: DataFrame) -> ValidationResult:
    """Validate raw reports. If ``provider_ccn`` is a string column, it must have 1 to 18 digits."""
    provider_is_string = dict(raw.dtypes)["provider_ccn"] == "string"
    checks = (_PROVIDER_CHECK, *_CHECKS) if provider_is_string else _CHECKS
    return ValidationResult(
        repartition_small_input(raw, "src_seq"), COST_COLUMNS, checks
    )


def parse_reports(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Return the complete, valid reports with their numeric columns and begin date parsed.

    Duplicates are retained. Use this to avoid the deduplication shuffle when duplicates cannot
    affect the result, such as when selecting the first row per key.
    """
    return (
        screen_reports(raw)
        .accepted(strict)
        .select("src_seq", "batch_year", *COST_COLUMNS)
    )


def clean_reports(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Return valid, typed reports, deduplicated per batch, with total revenue and two ratios.

    Amounts are compared by value, so ``$1,200`` equals ``1200``; dates are compared as raw strings.
    With ``strict``, a malformed amount or date fails the job instead of dropping the row.
    """
    reports = deduplicate_rows(_normalize_for_dedup(raw, strict), "src_seq")
    return reports.select(
        "src_seq",
        "batch_year",
        *COST_COLUMNS,
        total_revenue().alias("total_revenue"),
        profit_margin().alias("profit_margin"),
        try_divide("total_costs", total_revenue()).alias("cost_to_revenue"),
    )


def flag_invalid_reports(raw: DataFrame) -> DataFrame:
    """Return typed, deduplicated reports plus all invalid rows, flagged by ``INVALID_CELLS``."""
    flagged = screen_reports(_with_date_text(raw)).marked()
    return deduplicate_rows(
        flagged.select("src_seq", *_DEDUP_COLUMNS, INVALID_CELLS), "src_seq"
    )


def reports_with_digest(raw: DataFrame) -> DataFrame:
    """Return typed reports with a SHA-256 ``digest`` of the deduplication columns."""
    digest = unhex(sha2(to_json(as_struct(_DEDUP_COLUMNS)), 256))
    return _normalize_for_dedup(raw).withColumn("digest", digest)


def get_rejected_reports(raw: DataFrame) -> DataFrame:
    """Return the full raw rows that ``clean_reports`` drops, each with its rejection reason.

    Invalid rows report their first error in ``column_name`` and ``cell_text``. Valid rows that
    duplicate an earlier row have the reason ``duplicate`` and reference it in ``duplicate_of``.
    """
    candidates = checkpoint(_find_duplicate_candidates(raw)).withColumn(
        "raw", as_struct(raw.columns)
    )
    valid = screen_reports(_with_date_text(candidates)).accepted()
    keyed = valid.select("src_seq", "raw", as_struct(_DEDUP_COLUMNS).alias("identity"))
    duplicates = (
        mark_duplicates(keyed, ["identity"], "src_seq", "duplicate_of")
        .filter("duplicate_of IS NOT NULL")
        .select("raw.*", lit("duplicate").alias("reason"), "duplicate_of")
    )
    return (
        screen_reports(raw).rejected().unionByName(duplicates, allowMissingColumns=True)
    )


def total_revenue() -> Column:
    """Sum net patient service income, net Medicaid revenue and net CHIP revenue, in that order."""
    return expr(
        "net_income_from_service_to_patients"
        " + net_revenue_from_medicaid + net_revenue_from_stand_alone_chip"
    )


def profit() -> Column:
    return total_revenue() - col("total_costs")


def profit_margin() -> Column:
    """Return patient service income (not profit) over total revenue, or null if revenue is zero."""
    return try_divide("net_income_from_service_to_patients", total_revenue())


def with_financial_measures(df: DataFrame) -> DataFrame:
    """Derive ``total_income``, ``profit`` and ``profit_margin`` from the cost measures."""
    return df.withColumns(
        {
            "total_income": total_revenue(),
            "profit": profit(),
            "profit_margin": profit_margin(),
        }
    )


def cost_staging(reports: DataFrame) -> DataFrame:
    """Return the natural keys and cost measures of each cleaned report."""
    with_calendar_fields = reports.withColumns(
        extract_calendar_fields("fiscal_year_begin_date")
    )
    return conform_to_schema(with_calendar_fields, COST_STAGING.columns)


def build_financial_staging(staged_costs: DataFrame) -> DataFrame:
    """Return the natural keys and financial measures of each staged report."""
    return conform_to_schema(
        with_financial_measures(staged_costs), FINANCIAL_STAGING.columns
    )


def build_financial_summaries(staged_costs: DataFrame) -> DataFrame:
    """Return the charges, income and profit of each staged report, with state and begin date."""
    return with_financial_measures(staged_costs).select(
        "src_seq",
        "batch_year",
        "provider_ccn",
        "state_code",
        make_calendar_date().alias("begin_date"),
        "medicaid_charges",
        "stand_alone_chip_charges",
        "total_income",
        "profit",
        "net_income",
    )


def _normalize_for_dedup(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Return typed reports in which duplicates match on every column except ``src_seq``."""
    return (
        screen_reports(_with_date_text(raw))
        .accepted(strict)
        .select("src_seq", *_DEDUP_COLUMNS)
    )


def _find_duplicate_candidates(raw: DataFrame) -> DataFrame:
    """Return reports that share a hash of a few selective columns, a superset of the duplicates."""
    hash_cols = (
        "batch_year",
        "provider_ccn",
        parse_amount("total_costs"),
        parse_amount("net_income"),
    )
    fingerprinted = with_columns_once(raw, {"fingerprint": xxhash64(*hash_cols)})
    duplicate_fingerprints = (
        fingerprinted.groupBy("fingerprint").count().filter("count > 1")
    )
    return semi_join(fingerprinted, duplicate_fingerprints, ["fingerprint"]).drop(
        "fingerprint"
    )


def _with_date_text(raw: DataFrame) -> DataFrame:
    return raw.withColumn("begin_date_text", col("fiscal_year_begin_date"))
