"""Jobs that profile and clean the raw rows in ``cost_reports`` and ``wage_rows``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, isnull, size, when, year

from starloom.analytics import profiling
from starloom.functions.cells import is_blank, parse_amount
from starloom.functions.dates import extract_calendar_fields, parse_date
from starloom.model import costs, schema, wages
from starloom.model.dimensions import FEED_BY_DIMENSION, select_dimension_attributes
from starloom.model.schema import (
    COST,
    COST_REPORTS,
    RAW_TABLES,
    WAGE,
    WAGE_NUMERIC_COLUMNS,
    WAGE_ROWS,
)
from starloom.operators.columns import (
    prepend_literal_columns,
    concat_matching_names,
    with_columns_once,
)
from starloom.operators.joins import union_all
from starloom.operators.medians import compute_column_medians, fill_with_medians
from starloom.operators.ordering import add_group_row_numbers
from starloom.operators.screening import ERROR_COLUMNS
from starloom.plans.batches import limit_per_batch
from starloom.sources.tables import ParquetSource, Table
from starloom.sources.warehouse import Warehouse

SAMPLE_ROWS = 100

# Maximum rank error of an approximate median, as a fraction of the values in the batch.
MEDIAN_TOLERANCE = 0.001


def clean_cost_reports(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return complete, typed, deduplicated cost reports. If ``strict``, fail on malformed values."""
    return costs.clean_reports(
        ParquetSource(spark, data_dir).read(COST_REPORTS), strict
    )


def clean_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed wage estimates, imputing suppressed values with exact per-batch medians."""
    return wages.clean_estimates(ParquetSource(spark, data_dir).read(WAGE_ROWS))


def approx_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric wage columns with approximate medians, and count each row's missing values."""
    estimates_df = wages.typed_estimates(ParquetSource(spark, data_dir).read(WAGE_ROWS))
    null_count = len(WAGE_NUMERIC_COLUMNS) - size(
        array_compact(array(*WAGE_NUMERIC_COLUMNS))
    )
    numeric_df = estimates_df.select(
        "src_seq", "batch_year", *WAGE_NUMERIC_COLUMNS, null_count.alias("gaps")
    )
    return fill_with_medians(
        numeric_df, ["batch_year"], WAGE_NUMERIC_COLUMNS, MEDIAN_TOLERANCE
    )


def wage_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null count, null count and exact median per batch and numeric wage column."""
    estimates_df = wages.typed_estimates(ParquetSource(spark, data_dir).read(WAGE_ROWS))
    return compute_column_medians(estimates_df, ["batch_year"], WAGE_NUMERIC_COLUMNS)


def rejected_cost_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine in full every cost report that cleaning drops, and return the rejection reasons."""
    rejected_df = costs.get_rejected_reports(
        ParquetSource(spark, data_dir).read(COST_REPORTS)
    )
    quarantined_df = _quarantine(spark, "quarantined_cost_reports", rejected_df)
    return quarantined_df.select(
        "src_seq", "batch_year", *ERROR_COLUMNS, "duplicate_of"
    )


def rejected_wage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine in full every wage row that cleaning drops, and return the rejection reasons."""
    rejected_df = wages.screen_estimates(
        ParquetSource(spark, data_dir).read(WAGE_ROWS)
    ).rejected()
    quarantined_df = _quarantine(spark, "quarantined_wage_rows", rejected_df)
    return quarantined_df.select("src_seq", "batch_year", *ERROR_COLUMNS)


def parse_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each report's amounts as numbers, and list the non-blank columns that fail to parse."""
    raw_df = ParquetSource(spark, data_dir).read(COST_REPORTS)
    parsed_names = {name: f"parsed_{name}" for name in schema.AMOUNT_COLUMNS}
    malformed_conditions = {
        name: isnull(parsed_name) & ~is_blank(name)
        for name, parsed_name in parsed_names.items()
    }
    return with_columns_once(
        raw_df, {parsed_names[name]: parse_amount(name) for name in parsed_names}
    ).select(
        "src_seq",
        *(col(parsed_name).alias(name) for name, parsed_name in parsed_names.items()),
        concat_matching_names(malformed_conditions).alias("malformed_columns"),
    )


def parse_fiscal_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each report's begin date, and derive its calendar fields and reporting lag in years."""
    raw_df = ParquetSource(spark, data_dir).read(COST_REPORTS)
    status = (
        when(is_blank("fiscal_year_begin_date"), "blank")
        .when(isnull("begin_date"), "malformed")
        .otherwise("ok")
    )
    return with_columns_once(
        raw_df, {"begin_date": parse_date("fiscal_year_begin_date")}
    ).select(
        "src_seq",
        status.alias("status"),
        "begin_date",
        *(
            field.alias(name)
            for name, field in extract_calendar_fields("begin_date").items()
        ),
        (col("batch_year") - year("begin_date")).alias("years_late"),
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values per feed, batch and required column.

    Counts blanks, rows where the column is the only blank one, and suppression markers.
    """
    source = ParquetSource(spark, data_dir)
    return union_all(
        prepend_literal_columns(
            profiling.profile_missing_values(source.read(RAW_TABLES[feed]), columns),
            feed=feed,
        )
        for feed, columns in schema.FEED_COLUMNS.items()
    )


def overlong_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming values that exceed their column's maximum length in a SQL warehouse."""
    source = ParquetSource(spark, data_dir)
    return union_all(
        prepend_literal_columns(
            profiling.find_oversized_values(source.read(RAW_TABLES[feed]), max_lengths),
            feed=feed,
        )
        for feed, max_lengths in schema.TEXT_WIDTHS.items()
    )


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct hospital, geography and occupation keys in the raw rows, to size a load."""
    source = ParquetSource(spark, data_dir)
    count_dfs = []
    for dimension in schema.VERSIONED_DIMENSIONS:
        attributes_df = select_dimension_attributes(
            dimension, source.read(RAW_TABLES[FEED_BY_DIMENSION[dimension]])
        )
        cardinality_df = profiling.estimate_key_cardinality(
            attributes_df, dimension.key
        )
        count_dfs.append(
            prepend_literal_columns(cardinality_df, dimension_name=dimension.name)
        )
    return union_all(count_dfs)


def batch_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with conflicting values within a batch, which keep-first deduplication would hide."""
    source = ParquetSource(spark, data_dir)
    feeds = {
        COST: costs.clean_reports(source.read(COST_REPORTS)),
        WAGE: wages.typed_estimates(source.read(WAGE_ROWS), figures=()),
    }
    return union_all(
        prepend_literal_columns(
            profiling.find_conflicting_keys(
                dimension,
                select_dimension_attributes(
                    dimension, feeds[FEED_BY_DIMENSION[dimension]]
                ),
            ),
            dimension_name=dimension.name,
        ).drop(*dimension.key)
        for dimension in schema.VERSIONED_DIMENSIONS
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the cleaned rows of each feed and batch from 1, in file order."""
    source = ParquetSource(spark, data_dir)
    feeds = {
        COST: costs.clean_reports(source.read(COST_REPORTS)),
        WAGE: wages.typed_estimates(source.read(WAGE_ROWS), figures=()),
    }
    positions_df = union_all(
        prepend_literal_columns(df.select("batch_year", "src_seq"), feed=feed)
        for feed, df in feeds.items()
    )
    return add_group_row_numbers(
        positions_df, "row_id", ["feed", "batch_year"], ["src_seq"]
    )


def head_rows(
    spark: SparkSession, data_dir: str, count: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the first ``count`` cleaned rows of each feed and batch, as used by a trial load."""
    source = ParquetSource(spark, data_dir)
    reports_df = costs.clean_reports(source.read(COST_REPORTS)).selectExpr(
        "batch_year", "src_seq", "hospital_name AS member_name", "total_costs AS amount"
    )
    estimates_df = wages.clean_estimates(source.read(WAGE_ROWS), ["a_mean"]).selectExpr(
        "batch_year", "src_seq", "occ_title AS member_name", "a_mean AS amount"
    )
    return union_all(
        prepend_literal_columns(limit_per_batch(df, count), feed=feed)
        for feed, df in {COST: reports_df, WAGE: estimates_df}.items()
    )


def _quarantine(
    spark: SparkSession, table_name: str, rejected_df: DataFrame
) -> DataFrame:
    table = Table.like(table_name, rejected_df, partition_by="batch_year")
    return Warehouse.temporary(spark).save(table, rejected_df)
