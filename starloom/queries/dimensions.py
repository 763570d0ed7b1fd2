"""Jobs that merge incoming batches into the stored dimensions and maintain their SCD history."""

from __future__ import annotations

import datetime
from collections.abc import Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from starloom.analytics import changes
from starloom.model import costs, schema, wages
from starloom.model.dimensions import FEED_BY_DIMENSION, merge_batches
from starloom.model.schema import (
    COST,
    DIMENSION_TABLES,
    GEOGRAPHY,
    HOSPITAL,
    OCCUPATION,
)
from starloom.operators import history
from starloom.operators.columns import differing_columns, prepend_literal_columns
from starloom.operators.dedup import first_per_key, last_per_key
from starloom.operators.joins import lookup_join, union_all, anti_join
from starloom.operators.ordering import get_max_key
from starloom.operators.scd import CHANGED, Dimension, MergeResult, ScdType
from starloom.plans import dimensions as jobs
from starloom.plans.extract import collect_batch_years
from starloom.session import materialize, run_concurrently
from starloom.sources.tables import ParquetSource, Table
from starloom.sources.warehouse import Warehouse


def scd2_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all batches into the hospital dimension, adding a version for each name change."""
    return _merge_and_save_dimension(ParquetSource(spark, data_dir), HOSPITAL)


def scd2_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all batches into the geography dimension, adding a version for each rural/urban change."""
    return _merge_and_save_dimension(ParquetSource(spark, data_dir), GEOGRAPHY)


def scd2_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all batches into the occupation dimension, adding a version for each code change."""
    return _merge_and_save_dimension(ParquetSource(spark, data_dir), OCCUPATION)


def scd1_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all batches into the date dimension, inserting any new begin dates."""
    return _merge_and_save_dimension(ParquetSource(spark, data_dir), schema.DATE)


def scd1_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each provider's latest name, and count the batches that overwrote the name."""
    source = ParquetSource(spark, data_dir)
    versions_df = source.read(schema.HOSPITAL_INFO).select(
        "hospital_id", "provider_ccn", "hospital_name"
    )
    dimension = replace(HOSPITAL, scd_type=ScdType.OVERWRITE)
    initial_df = last_per_key(versions_df, HOSPITAL.key, "hospital_id")
    stored_df, result = _load_unversioned(
        source, dimension, versions_df, initial_df, COST
    )
    overwrite_counts_df = (
        result.outcomes.filter(col("outcome") == CHANGED).groupBy(*HOSPITAL.key).count()
    )
    return lookup_join(stored_df, overwrite_counts_df, HOSPITAL.key).select(
        *versions_df.columns, zeroifnull("count").alias("overwrites")
    )


def scd0_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per occupation with its original code."""
    source = ParquetSource(spark, data_dir)
    versions_df = source.read(schema.OCCUPATIONAL_INFO).select(
        OCCUPATION.id_column, *OCCUPATION.key, *OCCUPATION.tracked
    )
    dimension = replace(OCCUPATION, scd_type=ScdType.INSERT_ONLY)
    initial_df = first_per_key(versions_df, OCCUPATION.key, OCCUPATION.id_column)
    stored_df, _ = _load_unversioned(
        source, dimension, versions_df, initial_df, schema.WAGE
    )
    return stored_df


def load_declared_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define a site dimension and load it batch by batch under each SCD type.

    The last batch is loaded twice; the second load is a no-op.
    """
    key_columns = ("provider_ccn", *schema.GEOGRAPHY_KEY)
    tracked_columns = ("hospital_name", "street_address", "number_of_beds")
    raw_df = ParquetSource(spark, data_dir).read(schema.COST_REPORTS)
    valid_df = (
        costs.screen_reports(raw_df)
        .accepted()
        .select("src_seq", "batch_year", *key_columns, *tracked_columns)
    )
    incoming_df = materialize(valid_df, ["batch_year"])
    warehouse = Warehouse.temporary(spark)
    years = collect_batch_years(incoming_df)
    column_types = {
        "site_id": "bigint",
        **dict(incoming_df.select(*key_columns, *tracked_columns).dtypes),
    }

    def load_sites(scd_type: ScdType) -> DataFrame:
        site_dimension = Dimension(
            "site", "site_id", key_columns, tracked_columns, scd_type
        )
        table = schema.define_dimension_table(
            f"sites_{scd_type.name.lower()}", column_types
        )
        warehouse.ensure(table)
        for year in years + years[-1:]:
            batch_df = incoming_df.filter(col("batch_year") == year)
            jobs.load_dimension(
                warehouse, site_dimension, batch_df, datetime.date(year, 1, 1), table
            )
        return prepend_literal_columns(warehouse.read(table), scd_type=scd_type.value)

    return union_all(
        run_concurrently(spark, (partial(load_sites, scd_type) for scd_type in ScdType))
    )


def load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every batch into copies of the four dimensions, and return outcome counts per load."""
    source = ParquetSource(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    feeds, _ = run_concurrently(
        spark,
        [
            partial(_read_typed_feeds, source),
            partial(warehouse.copy_from, source, *DIMENSION_TABLES.values()),
        ],
    )
    merge_results = jobs.load_all_dimensions(warehouse, feeds).values()
    return union_all(
        run_concurrently(
            spark, (partial(changes.batch_summary, result) for result in merge_results)
        )
    )


def change_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new and changed hospital, geography and occupation records of every batch."""
    merge_results = _run_merges(
        ParquetSource(spark, data_dir), schema.VERSIONED_DIMENSIONS
    )
    return union_all(map(changes.change_set, merge_results))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the merge outcome, with old and new ids and values, per batch and incoming key."""
    warehouse = Warehouse.temporary(spark)
    jobs.record_audit(
        warehouse, _run_merges(ParquetSource(spark, data_dir), DIMENSION_TABLES)
    )
    return warehouse.read(jobs.LOAD_AUDIT)


def changed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tracked columns that each report with a known provider and geography would change."""
    source = ParquetSource(spark, data_dir)
    reports_df = costs.clean_reports(source.read(schema.COST_REPORTS))
    reports_df = reports_df.withColumnRenamed("rural_versus_urban", "rural_vs_urban")
    stored_names = {
        name: f"stored_{name}" for name in (*HOSPITAL.tracked, *GEOGRAPHY.tracked)
    }
    for dimension in (GEOGRAPHY, HOSPITAL):
        latest_df = history.get_latest_versions(
            dimension, source.read(DIMENSION_TABLES[dimension])
        )
        reports_df = lookup_join(
            reports_df,
            latest_df.withColumnsRenamed(stored_names),
            dimension.key,
            "inner",
        )
    changed_columns_expr = differing_columns(stored_names).alias("changed_columns")
    return reports_df.select(
        "src_seq", "batch_year", "hospital_id", "geographic_id", changed_columns_expr
    )


def apply_occupation_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply manual corrections to the occupation dimension, versioned by entry date."""
    source = ParquetSource(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.copy_from(source, schema.OCCUPATIONAL_INFO)
    jobs.correct_occupations(warehouse, source.read(schema.OCCUPATION_FIXES))
    return warehouse.read(schema.OCCUPATIONAL_INFO)


def append_with_defaults(
    spark: SparkSession,
    data_dir: str,
    load_date: datetime.date = datetime.date(2020, 1, 1),
) -> DataFrame:
    """Return the hospital dimension after appending the staged providers missing from it."""
    source = ParquetSource(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    stored_df = warehouse.save(schema.HOSPITAL_INFO, source.read(schema.HOSPITAL_INFO))
    staged_df = source.read(schema.COST_STAGING).select(
        "hospital_name", "provider_ccn", "src_seq"
    )
    new_providers_df = anti_join(
        first_per_key(staged_df, HOSPITAL.key, "src_seq"), stored_df, HOSPITAL.key
    )
    jobs.append_members(
        warehouse,
        HOSPITAL,
        new_providers_df.select(staged_df.columns),
        "src_seq",
        load_date,
    )
    return warehouse.read(schema.HOSPITAL_INFO)


def dimension_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-end snapshots of the hospital dimension."""
    stored_df = ParquetSource(spark, data_dir).read(schema.HOSPITAL_INFO)
    return history.build_year_end_snapshots(HOSPITAL, stored_df)


def dimension_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count integrity violations for each hospital, geography and occupation with invalid history."""
    source = ParquetSource(spark, data_dir)

    def check_integrity(dimension: Dimension) -> DataFrame:
        invalid_df = history.find_invalid_histories(
            dimension, source.read(DIMENSION_TABLES[dimension])
        )
        return prepend_literal_columns(
            invalid_df.drop(*dimension.key), dimension_name=dimension.name
        )

    return union_all(
        run_concurrently(
            spark, (partial(check_integrity, d) for d in schema.VERSIONED_DIMENSIONS)
        )
    )


def repair_hospital_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the hospital history, remap cost fact keys, and return row and fact counts per version."""
    source = ParquetSource(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.copy_from(source, schema.HOSPITAL_INFO, schema.COST_FACTS)
    versions_df = jobs.repair_dimension(warehouse, HOSPITAL)
    fact_counts_df = warehouse.read(schema.COST_FACTS).groupBy("hospital_id").count()
    return lookup_join(versions_df, fact_counts_df, ["hospital_id"]).select(
        *versions_df.columns, zeroifnull("count").alias("fact_rows")
    )


def _load_unversioned(
    source: ParquetSource,
    dimension: Dimension,
    versions_df: DataFrame,
    initial_df: DataFrame,
    feed: str,
) -> tuple[DataFrame, MergeResult]:
    """Load a feed into a table seeded with ``initial_df``, with new ids above all in ``versions_df``."""
    warehouse = Warehouse.temporary(source.spark)
    table = Table.like(dimension.name, versions_df)
    warehouse.save(table, initial_df)
    incoming_df = _read_typed_feed(source, feed)
    last_id = get_max_key(versions_df, dimension.id_column)
    result = jobs.load_dimension(
        warehouse, dimension, incoming_df, table=table, last_id=last_id
    )
    return warehouse.read(table), result


def _read_typed_feed(source: ParquetSource, feed: str) -> DataFrame:
    raw_df = source.read(schema.RAW_TABLES[feed])
    return (
        costs.parse_reports(raw_df)
        if feed == COST
        else wages.typed_estimates(raw_df, figures=())
    )


def _read_typed_feeds(source: ParquetSource) -> dict[str, DataFrame]:
    return jobs.prepare_dimension_feeds(
        source.read(schema.COST_REPORTS), source.read(schema.WAGE_ROWS)
    )


def _run_merges(
    source: ParquetSource, dimensions: Iterable[Dimension]
) -> list[MergeResult]:
    feeds = _read_typed_feeds(source)
    tasks = (
        partial(
            merge_batches,
            d,
            source.read(DIMENSION_TABLES[d]),
            feeds[FEED_BY_DIMENSION[d]],
        )
        for d in dimensions
    )
    return run_concurrently(source.spark, tasks)


def _merge_and_save_dimension(source: ParquetSource, dimension: Dimension) -> DataFrame:
    table = DIMENSION_TABLES[dimension]
    result = merge_batches(
        dimension,
        source.read(table),
        _read_typed_feed(source, FEED_BY_DIMENSION[dimension]),
    )
    return Warehouse.temporary(source.spark).save(table, result.after)
