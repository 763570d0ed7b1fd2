"""Clean yearly batches before loading, and quarantine rejected files and malformed rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from starloom.model import costs, dimensions, wages
from starloom.model.schema import (
    COST,
    FEED_COLUMNS,
    GEOGRAPHY,
    HOSPITAL,
    OCCUPATION,
    WAGE,
    columns_of_type,
)
from starloom.operators.medians import fill_with_medians
from starloom.operators.ordering import get_top_n_per_group
from starloom.operators.screening import ERROR_COLUMNS, INVALID_CELLS
from starloom.plans.extract import REJECTED_FILES, collect_batch_years, extract_feed
from starloom.session import materialize, release, run_concurrently
from starloom.sources.tables import Table
from starloom.sources.warehouse import Warehouse

MALFORMED_ROWS = {
    feed: Table(
        f"malformed_{feed}_rows",
        {"src_seq": "bigint", "file_name": "string", "row_no": "bigint"}
        | columns_of_type("string", (*ERROR_COLUMNS, *column_names))
        | {"batch_year": "int"},
        defaults={"file_name": "NULL", "row_no": "NULL"},
        partition_by="batch_year",
    )
    for feed, column_names in FEED_COLUMNS.items()
}

_FEED_VALIDATORS = {COST: costs.screen_reports, WAGE: wages.screen_estimates}
_EXCLUDED_REPORT_COLUMNS = (
    "medicare_cbsa_number",
    "total_other_expenses",
    "fiscal_year_end_date",
    "begin_date_text",
)


@dataclass(frozen=True)
class CleanedBatches:
    """The cleaned rows of both feeds, partitioned by year so each can be read independently."""

    feeds: dict[str, DataFrame]
    years: Sequence[int]

    def rows(self, feed: str, year: int) -> DataFrame:
        return self.feeds[feed].filter(col("batch_year") == year)


class ValidatedFeed:
    """A feed that is parsed once and materialized for reuse by its downstream tables."""

    def __init__(self, feed: str, raw: DataFrame):
        retained_columns = MALFORMED_ROWS[feed].columns
        self._feed = feed
        self._raw = raw.select(
            [name for name in raw.columns if name in retained_columns]
        )
        if feed == WAGE:
            flagged_df = wages.flag_invalid_estimates(
                self._raw, wages.STAGED_NUMERIC_COLUMNS
            )
        else:
            flagged_df = costs.flag_invalid_reports(self._raw).drop(
                *_EXCLUDED_REPORT_COLUMNS
            )
        self._stored = materialize(flagged_df, ["batch_year"])

    def cleaned(self) -> DataFrame:
        valid_df = self._stored.filter(isnull(INVALID_CELLS)).drop(INVALID_CELLS)
        if self._feed == WAGE:
            return fill_with_medians(
                valid_df, ["batch_year"], wages.STAGED_NUMERIC_COLUMNS
            )
        return valid_df

    def malformed(self) -> DataFrame:
        return _FEED_VALIDATORS[self._feed](self._raw).rejected_among(self._stored)

    def release(self) -> None:
        release(self._stored)


def limit_per_batch(df: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` rows of each batch."""
    return get_top_n_per_group(df, "_place", ["batch_year"], ["src_seq"], count).drop(
        "_place"
    )


def store_star_inputs(
    warehouse: Warehouse, cost_df: DataFrame, wage_df: DataFrame
) -> dict[str, DataFrame]:
    """Clean both feeds and write four dimension inputs and three staging tables.

    Returns the seven tables by name, each partitioned by batch year.
    """
    builders_by_feed = {
        COST: {
            "dim_hospital": partial(dimensions.members, HOSPITAL),
            "dim_geography": partial(dimensions.members, GEOGRAPHY),
            "dim_date": dimensions.begin_dates,
            "stage_financial": lambda df: costs.build_financial_staging(
                costs.cost_staging(df)
            ),
            "stage_costs": costs.cost_staging,
        },
        WAGE: {
            "dim_occupation": partial(dimensions.marked_mentions, OCCUPATION),
            "stage_wages": wages.wage_staging,
        },
    }

    def save_table(name: str, df: DataFrame) -> tuple[str, DataFrame]:
        return name, warehouse.save(Table.like(name, df, partition_by="batch_year"), df)

    def save_feed_tables(feed: str, raw: DataFrame) -> list[tuple[str, DataFrame]]:
        validated_feed = ValidatedFeed(feed, raw)
        cleaned_df = validated_feed.cleaned()
        tasks = (
            partial(save_table, name, build(cleaned_df))
            for name, build in builders_by_feed[feed].items()
        )
        saved_tables = run_concurrently(warehouse.spark, tasks)
        validated_feed.release()
        return saved_tables

    cost_tables, wage_tables = run_concurrently(
        warehouse.spark,
        [
            partial(save_feed_tables, COST, cost_df),
            partial(save_feed_tables, WAGE, wage_df),
        ],
    )
    return dict(cost_tables + wage_tables)


def prepare_batches_from_rows(
    warehouse: Warehouse, cost_df: DataFrame, wage_df: DataFrame
) -> CleanedBatches:
    """Clean raw rows, and quarantine the malformed ones with their rejection reason.

    The result covers only the years that have at least one valid row.
    """
    input_years = collect_batch_years(cost_df, wage_df)
    raw_feeds = {COST: cost_df, WAGE: wage_df}
    tasks = (
        partial(prepare_feed, warehouse, *feed_and_df, input_years)
        for feed_and_df in raw_feeds.items()
    )
    cleaned_dfs = run_concurrently(warehouse.spark, tasks)
    return CleanedBatches(
        dict(zip(raw_feeds, cleaned_dfs)), collect_batch_years(*cleaned_dfs)
    )


def prepare_batches_from_files(
    warehouse: Warehouse,
    files_df: DataFrame,
    years: Sequence[int],
    feeds: Sequence[str] = (COST, WAGE),
) -> CleanedBatches:
    """Extract and clean the files of the given years.

    Rejected files and malformed rows are quarantined with their rejection reason.
    """
    years = sorted(years)
    files_df = files_df.filter(col("batch_year").isin(years))

    def extract_and_clean(feed: str) -> DataFrame:
        raw_df, rejected_df = extract_feed(files_df, feed)
        warehouse.ensure(REJECTED_FILES[feed])
        cleaned_df, _ = run_concurrently(
            warehouse.spark,
            [
                partial(prepare_feed, warehouse, feed, raw_df, years),
                partial(
                    warehouse.replace_partitions,
                    REJECTED_FILES[feed],
                    rejected_df,
                    years,
                ),
            ],
        )
        return cleaned_df

    cleaned_dfs = run_concurrently(
        warehouse.spark, (partial(extract_and_clean, feed) for feed in feeds)
    )
    return CleanedBatches(dict(zip(feeds, cleaned_dfs)), years)


def prepare_feed(
    warehouse: Warehouse, feed: str, raw: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Clean a feed's raw rows, and overwrite its malformed-row partitions for ``years``."""
    validated_feed = ValidatedFeed(feed, raw)
    warehouse.ensure(MALFORMED_ROWS[feed])
    write_malformed = partial(
        warehouse.replace_partitions,
        MALFORMED_ROWS[feed],
        validated_feed.malformed(),
        years,
    )
    cleaned_df, _ = run_concurrently(
        warehouse.spark, [validated_feed.cleaned, write_malformed]
    )
    return cleaned_df
