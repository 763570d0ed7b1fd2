"""Diff and apply a corrected batch for a year after later years have already been loaded.

A correction can change the outcome of every later load: a name that looked new may have existed
all along, or one that looked unchanged may need a new version. Each dimension is therefore rolled
back to before the restated batch, and the loads from that point on are replayed. The result is
then reconciled with the stored history, so that surrogate keys and facts change only where needed.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, max_by

from starloom.model import costs, schema, wages
from starloom.model.dimensions import FEED_BY_DIMENSION, select_dimension_attributes
from starloom.model.schema import (
    COST,
    DATE_DIMENSION,
    DIMENSION_TABLES,
    FEED_COLUMNS,
    WAGE,
)
from starloom.operators.differences import diff_rows
from starloom.operators.joins import broadcast_if_small, lookup_join, union_all
from starloom.operators.ordering import get_max_key, add_row_numbers
from starloom.operators.scd import Dimension, merge, roll_back_to_stamp
from starloom.plans.batches import prepare_feed
from starloom.plans.dimensions import prepare_dimension_feed, load_dimension
from starloom.plans.extract import collect_batch_years
from starloom.plans.facts import refresh_keyed_facts, repoint_facts
from starloom.plans.load_records import LoadRecord, as_notes, loads_of, recorded_loads
from starloom.plans.loads import LOAD_LOG, FactRules, finished_batches, log_batches
from starloom.session import materialize, run_concurrently
from starloom.sources.tables import DataFrameSource, Table
from starloom.sources.warehouse import Warehouse

DIFFERENCES = Table(
    "restatement_differences",
    {"feed": "string", "batch_year": "int", "change_type": "string"}
    | schema.columns_of_type("bigint", ["old_seq", "new_seq"])
    | {"changed_columns": "string"}
    | schema.columns_of_type("double", ["old_amount", "new_amount"]),
)

# Per feed: the cleaning function, the business key used to match rows, and the main amount column.
_COMPARISONS = {
    COST: (
        costs.clean_reports,
        ("provider_ccn", *schema.GEOGRAPHY_KEY, "fiscal_year_begin_date"),
        "total_costs",
    ),
    WAGE: (
        wages.typed_estimates,
        ("naics", "occ_title", "area_title", "prim_state"),
        "a_mean",
    ),
}
_STAGING = {
    COST: (schema.COST_STAGING, costs.cost_staging),
    WAGE: (schema.WAGE_STAGING, wages.wage_staging),
}

# Maximum number of id remappings to broadcast. Each is a row of three numbers.
_MAX_BROADCAST_REMAPPINGS = 1_000_000

Feeds = Mapping[str, DataFrame]


def store_differences(
    warehouse: Warehouse, corrected_feeds: Feeds, original_feeds: Feeds
) -> DataFrame:
    """Save and return the cleaned rows that the corrected batches insert, delete or update.

    Both mappings hold raw rows by feed. Missing wage values are not imputed, so that a shifted
    median doesn't appear as a change in every imputed row.
    """

    def diff_feed(feed: str) -> DataFrame:
        clean_fn, key_columns, amount_column = _COMPARISONS[feed]
        original_df = original_feeds[feed].filter(
            col("batch_year").isin(collect_batch_years(corrected_feeds[feed]))
        )
        cleaned_dfs = clean_fn(original_df), clean_fn(corrected_feeds[feed])
        column_lists = (
            ["batch_year", *columns] for columns in (key_columns, FEED_COLUMNS[feed])
        )
        return diff_rows(*cleaned_dfs, *column_lists, "src_seq").selectExpr(
            f"'{feed}' AS feed",
            "coalesce(old.batch_year, new.batch_year) AS batch_year",
            "change_type",
            "changed_columns",
            *(f"{side}.src_seq AS {side}_seq" for side in ("old", "new")),
            *(f"{side}.{amount_column} AS {side}_amount" for side in ("old", "new")),
        )

    diff_dfs = run_concurrently(
        warehouse.spark, (partial(diff_feed, feed) for feed in corrected_feeds)
    )
    return warehouse.save(DIFFERENCES, union_all(diff_dfs))


def restate(
    warehouse: Warehouse, corrected_feeds: Feeds, original_feeds: Feeds
) -> None:
    """Replace each feed's batches with the raw rows in ``corrected_feeds``, by batch year.

    Dimension versions and keyed facts end up as if the corrected rows had been loaded originally.
    ``original_feeds`` must hold the raw rows that the later batches were loaded from; a mismatch
    raises ``ValueError``. Retained versions keep their ids, new versions get ids above the current
    maximum, and the date dimension is append-only. Facts of other batches only have their foreign
    keys updated.

    Facts are written before the dimensions, so an interrupted run can be completed by rerunning it.
    """
    spark = warehouse.spark
    latest_rules = max_by("fact_rules", "finished_at").alias("rules")
    batches = warehouse.read(LOAD_LOG).groupBy("batch_year").agg(latest_rules).collect()
    if any(batch.rules != FactRules.KEYED for batch in batches):
        raise ValueError(
            "Only batches that were loaded by the keyed rules can be restated"
        )
    years_by_feed = {
        feed: collect_batch_years(raw_df) for feed, raw_df in corrected_feeds.items()
    }
    tasks = (
        partial(prepare_feed, warehouse, f, raw_df, years_by_feed[f])
        for f, raw_df in corrected_feeds.items()
    )
    cleaned_feeds = dict(zip(corrected_feeds, run_concurrently(spark, tasks)))

    completed_batches = finished_batches(warehouse)
    new_years = (
        year
        for year in collect_batch_years(*cleaned_feeds.values())
        if year not in completed_batches
    )
    new_batches = {year: datetime.date(year, 1, 1) for year in new_years}

    def plan_restatement(feed: str) -> _FeedRestatement:
        load_dates = {
            year: completed_batches[year]
            for year in years_by_feed[feed]
            if year in completed_batches
        } | new_batches
        return _FeedRestatement(
            warehouse, feed, load_dates, cleaned_feeds[feed], original_feeds[feed]
        )

    restatements = run_concurrently(
        spark, (partial(plan_restatement, feed) for feed in corrected_feeds)
    )
    if COST in cleaned_feeds and (
        batch_dates := [*completed_batches.values(), *new_batches.values()]
    ):
        latest_date = max(
            batch_dates
            + [load.date for load in recorded_loads(warehouse, DATE_DIMENSION)]
        )
        load_dimension(warehouse, schema.DATE, cleaned_feeds[COST], latest_date)
    run_concurrently(spark, (restatement.store for restatement in restatements))
    log_batches(warehouse, new_batches, FactRules.KEYED.value)


@dataclass(frozen=True)
class _RestatedHistory:
    """A dimension's ``stored`` and ``corrected`` history, with the load records of the latter."""

    dimension: Dimension
    stored: DataFrame
    corrected: DataFrame
    kept_loads: list[LoadRecord]
    replayed_loads: list[LoadRecord]

    @property
    def stamps(self) -> dict[int, int]:
        """Map each replayed batch year to the stamp of its last load."""
        return {
            load.batch_year: load.stamp
            for load in self.replayed_loads
            if load.batch_year
        }

    def moves(self, year: int) -> DataFrame:
        """Return the ids that must be remapped in a batch's facts, each with its ``new_id``."""
        id_column = self.dimension.id_column
        key_columns = self.dimension.key
        old_df, new_df = (
            roll_back_to_stamp(df, self.stamps[year])
            .filter("is_current")
            .select(*key_columns, id_column)
            for df in (self.stored, self.corrected)
        )
        combined_df = old_df.unionByName(
            new_df.withColumnRenamed(id_column, "new_id"), allowMissingColumns=True
        )
        id_pairs_df = combined_df.groupBy(*key_columns).agg(
            *(F.max(column).alias(column) for column in (id_column, "new_id"))
        )
        remapped_df = id_pairs_df.filter(col(id_column) != col("new_id"))
        return remapped_df.select(lit(year).alias("batch_year"), id_column, "new_id")


class _FeedRestatement:
    """The corrected histories of one feed's dimensions, computed but not yet written."""

    def __init__(
        self,
        warehouse: Warehouse,
        feed: str,
        load_dates: Mapping[int, datetime.date],
        cleaned_df: DataFrame,
        original_df: DataFrame,
    ):
        self._warehouse = warehouse
        self._feed = feed
        self._dates = load_dates
        self._cleaned, self._histories = cleaned_df, []
        if load_dates:
            other_batches_df = original_df.filter(
                ~col("batch_year").isin(list(load_dates))
            )
            self._delivered = prepare_dimension_feed(
                feed, other_batches_df, by_year=True
            )
            feed_dimensions = (
                d for d in schema.VERSIONED_DIMENSIONS if FEED_BY_DIMENSION[d] == feed
            )
            tasks = (partial(self._replay, dimension) for dimension in feed_dimensions)
            self._histories = run_concurrently(warehouse.spark, tasks)

    def store(self) -> None:
        warehouse, (staging_table, build_staging) = (
            self._warehouse,
            _STAGING[self._feed],
        )
        for year in self._dates:
            staging_df = materialize(
                build_staging(self._cleaned.filter(col("batch_year") == year))
            )
            snapshots = {
                DIMENSION_TABLES[h.dimension].name: roll_back_to_stamp(
                    h.corrected, h.stamps[year]
                )
                for h in self._histories
            }
            source = DataFrameSource(
                {staging_table.name: staging_df, **snapshots}, fallback=warehouse
            )
            refresh_keyed_facts(warehouse, [year], source, [self._feed])

        id_remappings = {
            history.dimension.id_column: broadcast_if_small(
                union_all(map(history.moves, later_years)), _MAX_BROADCAST_REMAPPINGS
            )
            for history in self._histories
            if (later_years := history.stamps.keys() - self._dates.keys())
        }
        repoint_facts(warehouse, id_remappings)
        for history in self._histories:
            load_metadata = as_notes(history.kept_loads + history.replayed_loads)
            warehouse.replace(
                DIMENSION_TABLES[history.dimension], history.corrected, load_metadata
            )

    def _replay(self, dimension: Dimension) -> _RestatedHistory:
        table = DIMENSION_TABLES[dimension]
        stored_df = self._warehouse.read(table, hidden=True)
        loads = recorded_loads(self._warehouse, table)
        latest_load_by_year = {
            load.batch_year: load for load in loads if load.batch_year
        }
        for year in self._dates.keys() - latest_load_by_year.keys():
            loads.append(LoadRecord(self._dates[year], year, digest=0, turn=len(loads)))
        loads.sort(key=lambda load: load.stamp)
        start_index = next(
            i for i, load in enumerate(loads) if load.batch_year in self._dates
        )

        state_df = roll_back_to_stamp(stored_df, loads[start_index].stamp - 1)
        replayed_loads = []
        for load in loads[start_index:]:
            is_restated = load.batch_year in self._dates
            has_source_rows = load in latest_load_by_year.values()
            if is_restated or has_source_rows:
                incoming_df = self._cleaned if is_restated else self._delivered
                incoming_df = select_dimension_attributes(
                    dimension, incoming_df.filter(col("batch_year") == load.batch_year)
                )
            else:
                incoming_df = _reconstruct_load_rows(dimension, stored_df, load)
            state_df = materialize(state_df) if replayed_loads else state_df
            result = merge(
                dimension, state_df, incoming_df, "src_seq", load.date, turn=load.turn
            )
            digest = next((record.digest for record in loads_of(result, load.turn)), 0)
            if has_source_rows and not is_restated and digest != load.digest:
                raise ValueError(
                    f"Batch {load.batch_year} was loaded from other {self._feed} rows"
                )
            replayed_loads.append(load._replace(digest=digest) if is_restated else load)
            state_df = result.after

        corrected_df = materialize(
            _reuse_stored_ids(dimension, state_df, stored_df, loads[start_index].stamp)
        )
        return _RestatedHistory(
            dimension, stored_df, corrected_df, loads[:start_index], replayed_loads
        )


def _reconstruct_load_rows(
    dimension: Dimension, stored_df: DataFrame, load: LoadRecord
) -> DataFrame:
    """Rebuild a load's unavailable input, such as a day's fixes, from the versions it inserted."""
    src_seq = col(dimension.id_column).alias("src_seq")
    inserted_df = stored_df.filter(col("opened_by") == load.stamp)
    return inserted_df.select(src_seq, *dimension.key, *dimension.tracked)


def _reuse_stored_ids(
    dimension: Dimension, replayed_df: DataFrame, stored_df: DataFrame, start_stamp: int
) -> DataFrame:
    """Reuse stored ids for matching replayed versions and assign sequential new ids to the rest."""
    id_column = dimension.id_column
    join_keys = [*dimension.key, *dimension.tracked, "opened_by"]
    is_replayed = coalesce(col("opened_by") >= start_stamp, lit(False))
    stored_ids_df = stored_df.filter(is_replayed).select(
        *join_keys, col(id_column).alias("_stored_id")
    )
    numbered_df = add_row_numbers(
        lookup_join(replayed_df.filter(is_replayed), stored_ids_df, join_keys),
        "_new_id",
        [id_column],
        after=get_max_key(stored_df, id_column),
        where=isnull("_stored_id"),
    )
    renumbered_df = numbered_df.withColumn(id_column, coalesce("_stored_id", "_new_id"))
    return replayed_df.filter(~is_replayed).unionByName(
        renumbered_df.drop("_stored_id", "_new_id")
    )
