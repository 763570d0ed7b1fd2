"""Jobs that split cleaned rows into dimension inputs and staging rows, and join staged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starloom.functions.dates import make_calendar_date
from starloom.model import costs, dimensions, schema, wages
from starloom.model.schema import COST_REPORTS, OCCUPATION, WAGE_ROWS, WAGE_STAGING
from starloom.operators import joins
from starloom.operators.columns import prepend_literal_columns
from starloom.plans.batches import store_star_inputs
from starloom.session import checkpoint
from starloom.sources.tables import ParquetSource
from starloom.sources.warehouse import Warehouse

_MAIN_MEASURES = {
    "stage_financial": "total_income",
    "stage_costs": "total_costs",
    "stage_wages": "mean_wage",
}


def dim_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first hospital name reported for each provider in each batch."""
    return dimensions.members(schema.HOSPITAL, _read_typed_reports(spark, data_dir))


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rural/urban flag reported for each location in each batch."""
    return dimensions.members(schema.GEOGRAPHY, _read_typed_reports(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's distinct fiscal begin dates, numbered in order of first occurrence."""
    return dimensions.begin_dates(_read_typed_reports(spark, data_dir))


def dim_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occupation of every wage estimate, flagging the row a load uses for each key."""
    raw_df = ParquetSource(spark, data_dir).read(WAGE_ROWS)
    return dimensions.marked_mentions(
        OCCUPATION, wages.typed_estimates(raw_df, figures=())
    )


def stage_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the natural keys and eight cost measures of every cleaned report."""
    raw_df = ParquetSource(spark, data_dir).read(COST_REPORTS)
    return costs.cost_staging(costs.clean_reports(raw_df))


def stage_financial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the natural keys, income, profit and margin of every cleaned report."""
    return costs.build_financial_staging(stage_costs(spark, data_dir))


def stage_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occupation key and seven wage measures of every cleaned estimate."""
    raw_df = ParquetSource(spark, data_dir).read(WAGE_ROWS)
    return wages.wage_staging(
        wages.clean_estimates(raw_df, wages.STAGED_NUMERIC_COLUMNS)
    )


def financial_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the charges, income, profit, state and begin date of every cleaned report."""
    return costs.build_financial_summaries(stage_costs(spark, data_dir))


def wage_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned estimate's occupation key, avoiding the cost of parsing its measures."""
    raw_df = ParquetSource(spark, data_dir).read(WAGE_ROWS)
    attributes_df = dimensions.select_dimension_attributes(
        OCCUPATION, wages.typed_estimates(raw_df, figures=())
    )
    return attributes_df.drop(*OCCUPATION.tracked)


def split_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four dimension inputs and three staging outputs, and summarize each by batch."""
    source = ParquetSource(spark, data_dir)
    outputs = store_star_inputs(
        Warehouse.temporary(spark), source.read(COST_REPORTS), source.read(WAGE_ROWS)
    )
    combined_df = joins.union_all(
        prepend_literal_columns(output_df, output_name=name).selectExpr(
            "output_name",
            "batch_year",
            "src_seq",
            f"double({_MAIN_MEASURES.get(name, 'NULL')}) AS amount",
        )
        for name, output_df in outputs.items()
    )
    return combined_df.groupBy("output_name", "batch_year").agg(
        count("*").alias("row_count"),
        F.min("src_seq").alias("first_seq"),
        F.max("src_seq").alias("last_seq"),
        F.sum("amount").alias("amount_sum"),
    )


def new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged wage rows whose key is not in the occupation dimension."""
    return joins.anti_join(
        *_read_wage_keys_and_occupations(spark, data_dir), OCCUPATION.key
    )


def matched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged wage rows whose key is in the occupation dimension, once each."""
    return joins.semi_join(
        *_read_wage_keys_and_occupations(spark, data_dir), OCCUPATION.key
    )


def merge_occupations_natural(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each staged wage row to every stored version of its occupation."""
    staged_df, occupations_df = _read_wage_keys_and_occupations(spark, data_dir)
    return joins.natural_join(staged_df, occupations_df, OCCUPATION.id_column).select(
        "src_seq", OCCUPATION.id_column, *OCCUPATION.key, *OCCUPATION.tracked
    )


def merge_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join staged financial measures to every date dimension row with the same begin date."""
    source = ParquetSource(spark, data_dir)
    summaries_df = costs.build_financial_summaries(source.read(schema.COST_STAGING))
    dates_df = source.read(schema.DATE_DIMENSION).withColumn(
        "begin_date", make_calendar_date()
    )
    output_columns = summaries_df.drop("src_seq", "batch_year", "state_code").columns
    joined_df = joins.lookup_join(summaries_df, dates_df, ["begin_date"], "inner")
    return joined_df.select("src_seq", "date_id", *output_columns)


def merge_costs_natural(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each report to the cost rows with the same batch, net income and charges."""
    join_key = [
        "batch_year",
        "net_income",
        "medicaid_charges",
        "stand_alone_chip_charges",
    ]
    summaries_df = checkpoint(financial_measures(spark, data_dir).drop("state_code"))
    costs_df = summaries_df.select(col("src_seq").alias("cost_seq"), *join_key)
    return joins.natural_join(summaries_df, costs_df, "cost_seq").select(
        "src_seq",
        "cost_seq",
        "batch_year",
        "provider_ccn",
        "begin_date",
        "total_income",
        "profit",
    )


def _read_typed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.parse_reports(ParquetSource(spark, data_dir).read(COST_REPORTS))


def _read_wage_keys_and_occupations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    source = ParquetSource(spark, data_dir)
    keys_df = source.read(WAGE_STAGING).select("src_seq", "batch_year", *OCCUPATION.key)
    return keys_df, source.read(schema.OCCUPATIONAL_INFO)
