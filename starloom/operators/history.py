"""Query, validate and repair the version history of an SCD Type 2 dimension.

A version is valid from ``effective_date`` (inclusive) to ``expiration_date`` (exclusive). These
operators do not assume a consistent history: when versions conflict, the highest id is used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lag,
    lead,
    lit,
    make_date,
    max_by,
    struct,
    transform,
    unix_date,
    when,
)

from starloom.functions.dates import open_end_date
from starloom.functions.names import as_struct
from starloom.operators.dedup import last_per_key
from starloom.operators.joins import broadcast_if_small, lookup_join
from starloom.operators.ordering import sort_into_partitions, with_previous_non_null
from starloom.operators.scd import Dimension
from starloom.session import checkpoint

_VALIDITY_COLUMNS = ("effective_date", "expiration_date")
_MAX_DIRECT_JOIN_PERIODS = 64


def get_current_ids(dimension: Dimension, history_df: DataFrame) -> DataFrame:
    """Return the highest current id for each key that has a current version."""
    current_df = history_df.filter(dimension.is_current())
    max_id = F.max(dimension.id_column).alias(dimension.id_column)
    return current_df.groupBy(*dimension.key).agg(max_id)


def get_latest_versions(dimension: Dimension, history_df: DataFrame) -> DataFrame:
    """Return the key, id and tracked values of each key's latest version, preferring current ones."""
    order_by = struct(dimension.is_current(), dimension.id_column)
    latest = last_per_key(history_df, dimension.key, order_by)
    return latest.select(*dimension.key, dimension.id_column, *dimension.tracked)


def get_versions_as_of(
    dimension: Dimension, history_df: DataFrame, df: DataFrame, date: str
) -> DataFrame:
    """Return the point-in-time id and tracked values for each key and ``date`` in ``df``.

    For keys with few validity periods, each distinct date is compared with every period. Keys with
    many periods use an equi-join on blocks of days, which distributes the work across all tasks.
    """
    key = dimension.key
    output_cols = [dimension.id_column, *dimension.tracked]
    periods = history_df.select(*key, *_VALIDITY_COLUMNS, *output_cols)
    key_dates = df.select(*key, date).distinct()

    def join_directly(key_dates: DataFrame, periods: DataFrame) -> DataFrame:
        return (
            lookup_join(key_dates, periods, key, "inner")
            .filter(_is_valid_on(col(date)))
            .drop(*_VALIDITY_COLUMNS)
        )

    skewed_keys = (
        periods.groupBy(*key)
        .count()
        .filter(col("count") > _MAX_DIRECT_JOIN_PERIODS)
        .select(*key)
    )
    if (skewed_keys := broadcast_if_small(skewed_keys)).isEmpty():
        matched = join_directly(key_dates, periods)
    else:
        regular_dfs = [
            lookup_join(side, skewed_keys, key, "left_anti")
            for side in (key_dates, periods)
        ]
        skewed_dfs = [
            lookup_join(side, skewed_keys, key, "left_semi")
            for side in (key_dates, periods)
        ]
        matched = join_directly(*regular_dfs).unionByName(
            _range_join_by_blocks(dimension, *skewed_dfs, date)
        )
    return last_per_key(matched, [*key, date], dimension.id_column)


def _range_join_by_blocks(
    dimension: Dimension, key_dates: DataFrame, periods: DataFrame, date: str
) -> DataFrame:
    """Join each date to periods that contain it, always including the one with the highest id.

    As in a segment tree, a period is split into aligned blocks of 1, 2, 4, ... days, at most two of
    each size, and a date falls in one block of each size. Each block keeps only the period with
    the highest id.
    """
    block_sizes = explode(lit([2.0**level for level in range(32)])).alias("_size")
    start = ceil(unix_date("effective_date") / col("_size"))
    stop = floor(unix_date("expiration_date") / col("_size"))
    boundary_blocks = array(when(start % 2 != 0, start), when(stop % 2 != 0, stop - 1))
    period_blocks = periods.select("*", block_sizes).filter(start < stop)
    period_blocks = period_blocks.withColumn(
        "_block", explode(array_compact(boundary_blocks))
    ).drop(*_VALIDITY_COLUMNS)
    join_key = [*dimension.key, "_size", "_block"]
    date_blocks = key_dates.select("*", block_sizes)
    date_blocks = date_blocks.withColumn(
        "_block", floor(unix_date(date) / col("_size"))
    )
    latest_per_block = last_per_key(period_blocks, join_key, dimension.id_column)
    return lookup_join(date_blocks, latest_per_block, join_key, "inner").drop(
        "_size", "_block"
    )


def build_year_end_snapshots(dimension: Dimension, history_df: DataFrame) -> DataFrame:
    """Return each key's version as of 31 December of every year in which any version took effect."""
    years = history_df.agg(collect_set(F.year("effective_date"))).first()[0]
    year_ends = transform(
        lit(years).cast("array<int>"), lambda year: make_date(year, lit(12), lit(31))
    )
    latest_version = max_by(
        as_struct([dimension.id_column, *dimension.tracked]), dimension.id_column
    )
    return (
        history_df.withColumn(
            "snapshot_date", explode(F.filter(year_ends, _is_valid_on))
        )
        .groupBy("snapshot_date", *dimension.key)
        .agg(latest_version.alias("_winner"), count("*").alias("valid_versions"))
        .select("snapshot_date", *dimension.key, "_winner.*", "valid_versions")
    )


def find_invalid_histories(dimension: Dimension, history_df: DataFrame) -> DataFrame:
    """Return the keys with an invalid history, along with violation counts.

    A valid history has exactly one current row, and no consecutive versions that overlap, leave a
    gap or repeat the same values. ``bad_flags`` counts the rows whose ``is_current`` is
    inconsistent with the expiration date.
    """
    versions = _with_previous_version(dimension, history_df)
    previous_end = col("_previous.expiration_date")
    start = col("effective_date")
    violations = {
        "overlap_count": previous_end > start,
        "gap_count": previous_end < start,
        "repeat_count": col("_repeats"),
        "bad_flags": col("is_current") != (col("expiration_date") == open_end_date()),
    }
    return (
        versions.groupBy(*dimension.key)
        .agg(
            F.min(dimension.id_column).alias("first_id"),
            count("*").alias("versions"),
            count_if("is_current").alias("current_rows"),
            *(
                count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
        )
        .filter((col("current_rows") != 1) | (greatest(*violations) > 0))
    )


@dataclass(frozen=True)
class RepairResult:
    """The repaired ``versions``, and a mapping from each merged id to its ``surviving_id``."""

    versions: DataFrame
    merged_ids: DataFrame


def repair_history(dimension: Dimension, history_df: DataFrame) -> RepairResult:
    """Rebuild each key's history using only its effective dates and tracked values.

    Consecutive versions with equal values are merged into the first, with the run length stored in
    ``merged_versions``. Each version then expires when the next begins, and only the last is
    current. If loads are tracked, ``closed_by`` is set to the next version's ``opened_by``.
    """
    id_column = dimension.id_column
    is_run_start = ~col("_repeats")
    df = checkpoint(
        with_previous_non_null(
            _with_previous_version(dimension, history_df).drop("_previous"),
            "_last_opener",
            dimension.key,
            when(is_run_start, col(id_column)),
        )
    )
    next_version_cols = {"_next_start": "effective_date"}
    rollback_cols = []
    if "opened_by" in history_df.columns:
        next_version_cols["closed_by"] = "opened_by"
        rollback_cols = ["opened_by", "closed_by", open_end_date().alias("open_until")]
    runs = df.groupBy(col("_last_opener").alias(id_column)).agg(
        count_if("_repeats").alias("_absorbed"),
        *(
            F.max(when(is_run_start, col(source))).alias(name)
            for name, source in next_version_cols.items()
        ),
    )
    versions = lookup_join(
        df.filter(is_run_start).drop("closed_by"), runs, [id_column]
    ).select(
        id_column,
        *dimension.key,
        *dimension.tracked,
        "effective_date",
        *_build_expiration_columns(col("_next_start")),
        (coalesce("_absorbed", lit(0)) + 1).alias("merged_versions"),
        *rollback_cols,
    )
    merged_ids = df.filter("_repeats").select(
        id_column, col("_last_opener").alias("surviving_id")
    )
    return RepairResult(versions, merged_ids)


def build_history_from_observations(
    dimension: Dimension, observations: DataFrame
) -> DataFrame:
    """Build a version history from observations with one row per key and ``effective_date``.

    A new version starts whenever the tracked values differ from the previous observation.
    """
    window = Window.partitionBy(*dimension.key).orderBy("effective_date")
    values = as_struct(dimension.tracked)
    flagged = observations.withColumn(
        "_opens", ~values.eqNullSafe(lag(values).over(window))
    )
    return flagged.filter("_opens").select(
        *dimension.key,
        *dimension.tracked,
        "effective_date",
        *_build_expiration_columns(lead("effective_date").over(window)),
    )


def _with_previous_version(dimension: Dimension, history_df: DataFrame) -> DataFrame:
    """Add ``_previous`` (the key's prior version) and ``_repeats`` (true if values are unchanged)."""
    sorted_df = sort_into_partitions(
        history_df, [*dimension.key, "effective_date", dimension.id_column]
    )
    values = as_struct(dimension.tracked)
    version = struct("expiration_date", values.alias("values"))
    return with_previous_non_null(
        sorted_df, "_previous", dimension.key, version
    ).withColumn("_repeats", values.eqNullSafe(col("_previous.values")))


def _is_valid_on(date: Column) -> Column:
    return (col("effective_date") <= date) & (date < col("expiration_date"))


def _build_expiration_columns(next_start: Column) -> list[Column]:
    return [
        coalesce(next_start, open_end_date()).alias("expiration_date"),
        next_start.isNull().alias("is_current"),
    ]
