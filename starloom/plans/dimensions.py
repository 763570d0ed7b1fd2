"""Jobs that load and maintain dimension tables."""

from __future__ import annotations

import datetime
from collections.abc import Collection, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, to_date

from starloom.analytics.changes import audit_entries
from starloom.functions.dates import year_start_date
from starloom.model.costs import parse_reports
from starloom.model.dimensions import FEED_BY_DIMENSION, rename_to_warehouse_columns
from starloom.model.schema import (
    COST,
    DIMENSION_TABLES,
    OCCUPATION,
    GEOGRAPHY_KEY,
    WAGE,
    define_dimension_table,
)
from starloom.model.wages import typed_estimates
from starloom.operators.history import repair_history
from starloom.operators.joins import union_all
from starloom.operators.ordering import get_max_key, add_row_numbers
from starloom.operators.scd import (
    LOAD_DATE,
    UNCHANGED,
    ROLLBACK_COLUMNS,
    Dimension,
    MergeResult,
    merge,
)
from starloom.plans.extract import collect_batch_years
from starloom.plans.facts import repoint_facts
from starloom.plans.load_records import LoadRecord, as_notes, loads_of, recorded_loads
from starloom.session import checkpoint, materialize, run_concurrently
from starloom.sources.tables import Table
from starloom.sources.warehouse import Warehouse

_BUILT_IN_TABLES = {
    (d.name, d.key, d.tracked): table for d, table in DIMENSION_TABLES.items()
}

LOAD_AUDIT = Table(
    "load_audit",
    {
        "dimension_name": "string",
        "batch_year": "int",
        "src_seq": "bigint",
        "outcome": "string",
        "old_id": "bigint",
        "new_id": "bigint",
        "old_value": "string",
        "new_value": "string",
    },
    partition_by="batch_year",
)


def prepare_dimension_feed(
    feed: str, raw_df: DataFrame, by_year: bool = False
) -> DataFrame:
    """Return the dimension keys and attributes from a raw feed's valid rows.

    Cost reports supply three dimensions, so they are parsed once and checkpointed. With
    ``by_year`` they are instead materialized by year, so each batch can be read independently.
    """
    if feed == WAGE:
        return typed_estimates(raw_df, figures=())
    selected_columns = [
        "src_seq",
        "batch_year",
        "provider_ccn",
        "hospital_name",
        *GEOGRAPHY_KEY,
    ]
    selected_columns += ["rural_versus_urban", "fiscal_year_begin_date"]
    reports_df = parse_reports(raw_df).select(selected_columns)
    return (
        materialize(reports_df, ["batch_year"]) if by_year else checkpoint(reports_df)
    )


def prepare_dimension_feeds(
    cost_df: DataFrame, wage_df: DataFrame
) -> dict[str, DataFrame]:
    return {
        COST: prepare_dimension_feed(COST, cost_df),
        WAGE: prepare_dimension_feed(WAGE, wage_df),
    }


def load_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    rows: DataFrame,
    load_date: datetime.date | Column | None = None,
    table: Table | None = None,
    position: str = "src_seq",
    last_id: int | None = None,
) -> MergeResult:
    """Merge rows into a built-in or user-defined dimension table of any SCD type.

    ``rows`` hold the key, the tracked columns and ``position``; for a built-in dimension they may
    be cost reports or wage estimates. They form one load if ``load_date`` is a date, and one load
    per distinct value if it is a column, by default 1 January of ``batch_year``. The ``table`` is
    created if missing. It defaults to the built-in one, or else to a table named after the
    dimension with column types taken from ``rows``.

    A load dated before the table's latest would expire versions before their effective date. It is
    skipped if it exactly replays an earlier load; otherwise the whole input is rejected. Reruns are
    therefore idempotent. The previous state stays readable until the new one is fully written.
    """
    built_in_table = _BUILT_IN_TABLES.get(
        (dimension.name, dimension.key, dimension.tracked)
    )
    dimension_columns = [*dimension.key, *dimension.tracked]
    if built_in_table and not set(dimension_columns) <= set(rows.columns):
        rows = rename_to_warehouse_columns(dimension, rows)
    if not (table := table or built_in_table):
        column_types = {
            dimension.id_column: "bigint",
            **dict(rows.select(dimension_columns).dtypes),
        }
        table = define_dimension_table(dimension.name, column_types)
    selected_columns = [
        name
        for name in rows.columns
        if name in (position, "batch_year", *dimension_columns)
    ]
    if not isinstance(load_date, datetime.date):
        selected_columns.append(
            (year_start_date("batch_year") if load_date is None else load_date).alias(
                LOAD_DATE
            )
        )
        load_date = col(LOAD_DATE)
    rows = rows.select(selected_columns)

    warehouse.ensure(table)
    target_df = warehouse.read(table, hidden=True)
    prior_loads = recorded_loads(warehouse, table)
    run_merge = partial(
        merge,
        position=position,
        load_date=load_date,
        last_id=last_id,
        turn=len(prior_loads),
    )
    result = run_merge(dimension, target_df, rows)
    loads = loads_of(result, turn=len(prior_loads))
    if backdated_loads := [
        load for load in loads if prior_loads and load.date < prior_loads[-1].date
    ]:
        if out_of_order_dates := [
            load.date
            for load in backdated_loads
            if not any(map(load.repeats, prior_loads))
        ]:
            raise _build_out_of_order_error(out_of_order_dates[0], table)
        result = run_merge(
            dimension, target_df, rows.filter(lit(load_date) >= prior_loads[-1].date)
        )
        loads = loads_of(result, turn=len(prior_loads))

    if any(loads.values()):
        warehouse.replace(table, result.after, as_notes([*prior_loads, *loads]))
    elif new_loads := [
        load for load in loads if not any(map(load.repeats, prior_loads))
    ]:
        warehouse.annotate(table, as_notes([*prior_loads, *new_loads]))
    before_df, after_df = (
        df.drop(*ROLLBACK_COLUMNS) for df in (result.before, result.after)
    )
    return replace(result, before=before_df, after=after_df)


def load_all_dimensions(
    warehouse: Warehouse,
    feeds: Mapping[str, DataFrame],
    load_date: datetime.date | None = None,
) -> dict[str, MergeResult]:
    """Merge each feed into the dimensions it supplies, and return the results by dimension name."""
    tasks = (
        partial(load_dimension, warehouse, dimension, feeds[feed], load_date)
        for dimension, feed in FEED_BY_DIMENSION.items()
        if feed in feeds
    )
    return {
        result.dimension.name: result
        for result in run_concurrently(warehouse.spark, tasks)
    }


def record_audit(warehouse: Warehouse, merge_results: Collection[MergeResult]) -> None:
    """Write the merge outcome of every incoming key to the audit table, one partition per batch.

    An existing partition is overwritten only if this load changed something in that batch, so a
    replay doesn't erase the audit trail of the load that made the changes.
    """
    warehouse.ensure(LOAD_AUDIT)
    years_to_skip = set(warehouse.partitions(LOAD_AUDIT))
    if years_to_skip:
        change_dfs = (
            result.outcomes.filter(col("outcome") != UNCHANGED)
            for result in merge_results
        )
        years_to_skip -= set(collect_batch_years(*change_dfs))
    audit_df = union_all(map(audit_entries, merge_results))
    warehouse.replace_partitions(
        LOAD_AUDIT, audit_df.filter(~col("batch_year").isin(years_to_skip))
    )


def correct_occupations(warehouse: Warehouse, corrections_df: DataFrame) -> MergeResult:
    """Apply manual corrections to occupation codes, versioned by the date each was entered."""
    return load_dimension(
        warehouse, OCCUPATION, corrections_df, to_date("entered_at"), position="fix_id"
    )


def append_members(
    warehouse: Warehouse,
    dimension: Dimension,
    rows: DataFrame,
    position: str,
    load_date: datetime.date,
) -> None:
    """Append rows to a dimension without change detection or rewriting existing rows.

    Ids continue in ``position`` order. Omitted columns take their defaults, which open a current
    version on ``load_date``. That date must not be before the table's latest load.
    """
    table = DIMENSION_TABLES[dimension]
    prior_loads = recorded_loads(warehouse, table)
    if prior_loads and load_date < prior_loads[-1].date:
        raise _build_out_of_order_error(load_date, table)
    load = LoadRecord(load_date, batch_year=None, digest=0, turn=len(prior_loads))
    last_id = get_max_key(warehouse.read(table), dimension.id_column)
    numbered_df = add_row_numbers(rows, dimension.id_column, [position], after=last_id)
    if "effective_date" not in rows.columns:
        numbered_df = numbered_df.withColumn("effective_date", lit(load_date))
    warehouse.annotate(table, as_notes([*prior_loads, load]))
    warehouse.append(table, numbered_df.withColumn("opened_by", lit(load.stamp)))


def repair_dimension(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Repair a dimension's history and remap fact foreign keys.

    Returns the versions with their run sizes. Facts are updated first, and only years that
    reference a merged version are rewritten. Their new ids exist both before and after the repair,
    so a job that fails halfway leaves no orphaned facts and is safe to rerun. Ids freed by merging
    at the top of the range will be reused, so copies of the facts must be republished.
    """
    table = DIMENSION_TABLES[dimension]
    repaired = repair_history(dimension, warehouse.read(table, hidden=True))
    id_mapping_df = repaired.merged_ids.withColumnRenamed("surviving_id", "new_id")
    remap_fact_keys = partial(
        repoint_facts, warehouse, {dimension.id_column: id_mapping_df}
    )
    versions_df, _ = run_concurrently(
        warehouse.spark, [partial(checkpoint, repaired.versions), remap_fact_keys]
    )
    warehouse.replace(table, versions_df, warehouse.notes(table))
    return versions_df.drop(*ROLLBACK_COLUMNS)


def _build_out_of_order_error(load_date: datetime.date, table: Table) -> ValueError:
    return ValueError(
        f"Load date {load_date} is before that of the last load of {table.name}"
    )
