"""Slowly changing dimensions (SCD) of types 0, 1 and 2.

``merge`` applies any number of loads in one pass. The result is the same as applying them
sequentially, but the cost doesn't grow with their number: a key's loads are classified together
in a window, which holds one row per load however many incoming rows the key had.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass
from enum import IntEnum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    lag,
    last,
    lit,
    min_by,
    unix_date,
    when,
)

from starloom.functions.dates import open_end_date
from starloom.functions.names import key_hash, quoted, as_struct
from starloom.operators.columns import differing_columns
from starloom.operators.dedup import deduplicate_rows, first_per_key
from starloom.operators.joins import broadcast_if_small, lookup_join
from starloom.operators.ordering import get_max_key, add_row_numbers_to_checkpointed
from starloom.session import checkpoint, estimate_size_bytes

LOAD_DATE = "load_date"
NEW = "new"
CHANGED = "changed"
UNCHANGED = "unchanged"

# If a table has these columns, merges record what ``roll_back_to_stamp`` needs: the stamps of the
# loads that inserted and closed each row, and the expiration date it had while current.
ROLLBACK_COLUMNS = {"opened_by": "bigint", "closed_by": "bigint", "open_until": "date"}
MAX_LOADS_PER_DAY = 10**9

# A load above this many bytes for a dimension below it is mostly duplicates, so it is
# deduplicated before the sort.
_SMALL_DIMENSION_THRESHOLD = 1 << 20

_TEMP_COLUMNS = ("_in_force", "_stored_id", "_touched", "_superseded")


class ScdType(IntEnum):
    """How an existing key is handled when it arrives with different values."""

    INSERT_ONLY = 0
    OVERWRITE = 1
    VERSIONED = 2


@dataclass(frozen=True)
class Dimension:
    """A dimension's surrogate key, natural key and tracked columns.

    A versioned (type 2) table also has ``effective_date``, ``expiration_date`` (exclusive) and
    ``is_current``; these are optional for the other types. Keys and values are compared with
    exact, null-safe equality.
    """

    name: str
    id_column: str
    key: tuple[str, ...]
    tracked: tuple[str, ...] = ()
    scd_type: ScdType = ScdType.VERSIONED

    def __post_init__(self) -> None:
        for name, field_type in {
            "key": tuple,
            "tracked": tuple,
            "scd_type": ScdType,
        }.items():
            object.__setattr__(self, name, field_type(getattr(self, name)))

    @property
    def versioned(self) -> bool:
        return self.scd_type is ScdType.VERSIONED

    def is_current(self) -> Column:
        """Return whether a stored row is current. Always true for an unversioned dimension."""
        return col("is_current") if self.versioned else lit(True)


@dataclass(frozen=True)
class MergeResult:
    """A dimension ``before`` and ``after`` a merge, and the changes that the merge detected."""

    dimension: Dimension
    before: DataFrame
    after: DataFrame
    _steps: DataFrame

    @property
    def outcomes(self) -> DataFrame:
        """The first incoming row for each load and key, with three added columns.

        ``outcome`` is new, changed or unchanged, ``new_id`` is the id that the load assigned, if
        any, and ``closed_rows`` counts the versions that it closed.
        """
        closes_rows = lit(self.dimension.versioned) & (col("outcome") == CHANGED)
        current_count = when(col("_touched"), 1).otherwise(col("_in_force"))
        return self._steps.withColumn(
            "closed_rows", when(closes_rows, current_count).otherwise(0)
        ).drop(*_TEMP_COLUMNS)

    def changes_anything(self) -> bool:
        """Return whether ``after`` differs from ``before``."""
        return not self._steps.filter(col("outcome") != UNCHANGED).isEmpty()

    @property
    def new_rows(self) -> DataFrame:
        """The new keys, with their incoming values."""
        return self.outcomes.filter(col("outcome") == NEW)

    @property
    def changed_rows(self) -> DataFrame:
        """The ``log`` entries for changed keys, with their old and incoming values."""
        return self.log.filter(col("outcome") == CHANGED)

    @property
    def log(self) -> DataFrame:
        """The change log: each outcome joined to the latest row current just before its load.

        That row supplies ``old_id`` and ``old_<column>``; ``changed_columns`` lists what differs.
        """
        differing = differing_columns(
            {name: f"old_{name}" for name in self.dimension.tracked}
        )
        changed_columns = when(col("outcome") == CHANGED, differing).otherwise("")
        log_df = _with_old_values(self.dimension, self._steps, self.before)
        return log_df.withColumn("changed_columns", changed_columns).drop(
            *_TEMP_COLUMNS
        )


def merge(
    dimension: Dimension,
    target_df: DataFrame,
    source_df: DataFrame,
    position: str,
    load_date: datetime.date | Column,
    last_id: int | None = None,
    turn: int = 0,
) -> MergeResult:
    """Merge source rows into a target dimension, which may be empty.

    ``source_df`` holds the key, the tracked columns and ``position``. ``load_date`` is the date of
    a single load, or a date column with one load per distinct value. Each load is deduplicated by
    key, keeping the lowest position. A key is new if no target row has it, and changed if no
    current row matches its values. Keys absent from the source are left unchanged.

    Ids are assigned consecutively after ``last_id`` (by default the target's highest), ordered by
    load, then new keys before changed ones, then position. Reapplying the last load is a no-op.
    ``turn`` is a sequence number that distinguishes same-date merges in the ``ROLLBACK_COLUMNS``.
    """
    if last_id is None:
        last_id = get_max_key(target_df, dimension.id_column)
    if isinstance(load_date, datetime.date):
        deduped_df = _deduplicate_with_stored_state(
            dimension, source_df, target_df, position
        )
        classified_df = _classify_single_load(deduped_df, load_date)
    else:
        dated_df = source_df.withColumn(LOAD_DATE, load_date)
        deduped_df = first_per_key(dated_df, [*dimension.key, LOAD_DATE], position)
        classified_df = checkpoint(
            _classify_multiple_loads(
                dimension, _with_stored_state(dimension, deduped_df, target_df)
            )
        )

    outcome = col("outcome")
    needs_id = outcome != UNCHANGED if dimension.versioned else outcome == NEW
    order_by = [LOAD_DATE, outcome != NEW, position]
    outcomes_df = add_row_numbers_to_checkpointed(
        classified_df, "new_id", order_by, after=last_id, where=needs_id
    )
    if dimension.versioned:
        # Filtering on new_id lets Spark skip reading the unchanged rows.
        merged_df = _apply_scd2_changes(
            dimension, target_df, outcomes_df.filter("new_id IS NOT NULL"), turn
        )
    else:
        merged_df = _apply_scd1_changes(
            dimension, target_df, outcomes_df.filter(outcome != UNCHANGED), turn
        )
    return MergeResult(dimension, target_df, merged_df, outcomes_df)


def compute_load_stamp(date: datetime.date, turn: int) -> int:
    """Return a monotonically increasing load stamp from the load's date and sequence number."""
    return (date - datetime.date(1970, 1, 1)).days * MAX_LOADS_PER_DAY + turn


def roll_back_to_stamp(df: DataFrame, stamp: int) -> DataFrame:
    """Roll back all loads with a higher stamp in a table that has the ``ROLLBACK_COLUMNS``.

    Rows that those loads inserted are removed, and rows that they closed become current again.
    Values that they overwrote in place are not restored.
    """
    retained_df = df.filter(isnull("opened_by") | (col("opened_by") <= stamp))
    if "is_current" not in df.columns:
        return retained_df
    reopen_exprs = {
        "expiration_date": "open_until",
        "is_current": "true",
        "closed_by": "NULL",
    }
    return retained_df.withColumns(
        {
            name: expr(f"if(closed_by > {stamp}L, {restored}, {name})")
            for name, restored in reopen_exprs.items()
        }
    )


def _with_stored_state(
    dimension: Dimension, loads_df: DataFrame, target_df: DataFrame
) -> DataFrame:
    """Add each incoming row's ``outcome`` against the target table, ignoring other loads.

    ``_in_force`` counts the key's current rows, and ``_stored_id`` is the id of the latest one. A
    corrupt history can have several current rows, or none.
    """
    key = dimension.key
    is_current = _is_current(target_df)
    key_stats_df = target_df.groupBy(*key).agg(
        count_if(is_current).alias("_in_force"),
        F.max(when(is_current, col(dimension.id_column))).alias("_stored_id"),
    )
    loads_df = lookup_join(loads_df, key_stats_df, key)
    if _allows_updates(dimension):
        loads_df = _with_value_match(dimension, loads_df, target_df)
    return _with_outcome(dimension, loads_df)


def _deduplicate_with_stored_state(
    dimension: Dimension, source_df: DataFrame, target_df: DataFrame, position: str
) -> DataFrame:
    """Return each key's first row in a single load, with the ``_with_stored_state`` columns.

    The result is backed by a checkpoint. Source and target rows go through one aggregation with
    fixed-size state per key. Each task partially aggregates its rows before the shuffle, so key
    skew on either side is not a problem.
    """
    key = dimension.key
    tracked = dimension.tracked if _allows_updates(dimension) else ()
    if (
        source_df.select(*key, *tracked).dtypes
        != target_df.select(*key, *tracked).dtypes
    ):
        # A union would coerce the source column types, which would change the rows' digest.
        deduped_df = first_per_key(source_df, key, position)
        return checkpoint(_with_stored_state(dimension, deduped_df, target_df))

    non_key_columns = [name for name in source_df.columns if name not in key]
    is_mostly_duplicates = (
        0
        < estimate_size_bytes(target_df)
        < _SMALL_DIMENSION_THRESHOLD
        < estimate_size_bytes(source_df)
    )
    if is_mostly_duplicates and position in non_key_columns:
        source_df = deduplicate_rows(source_df, position)
    values = col(quoted(*tracked)) if len(tracked) == 1 else as_struct(tracked)
    is_current = _is_current(target_df)
    versions_df = target_df.select(
        *key,
        when(is_current, 1).otherwise(0).alias("_in_force"),
        when(is_current, col(dimension.id_column)).alias("_stored_id"),
        when(is_current, values).alias("_values"),
    )
    flagged_source_df = source_df.withColumn("_comes", lit(True))
    combined_df = flagged_source_df.unionByName(versions_df, allowMissingColumns=True)
    key_stats_df = combined_df.groupBy(key_hash(key), *key).agg(
        *(min_by(quoted(name), position).alias(name) for name in non_key_columns),
        F.max("_comes").alias("_comes"),
        F.sum("_in_force").alias("_in_force"),
        F.max("_stored_id").alias("_stored_id"),
        count("_values").alias("_filled"),
        F.min("_values").alias("_lowest"),
        F.max("_values").alias("_highest"),
    )
    deduped_df = key_stats_df.filter("_comes")
    output_columns = [*key, *map(quoted, non_key_columns), "_in_force", "_stored_id"]
    if not tracked:
        return _with_outcome(dimension, checkpoint(deduped_df.select(output_columns)))

    min_values = col("_lowest")
    max_values = col("_highest")
    is_match = values.isin(min_values, max_values) | (
        values.isNull() & expr("_filled < _in_force")
    )
    is_ambiguous = (col("_filled") > 2) & (min_values < values) & (values < max_values)
    deduped_df = deduped_df.select(
        *output_columns, when(is_match, True).when(is_ambiguous, False).alias("_held")
    )
    return _with_outcome(
        dimension,
        _resolve_ambiguous_matches(dimension, checkpoint(deduped_df), target_df),
    )


def _resolve_ambiguous_matches(
    dimension: Dimension, loads_df: DataFrame, target_df: DataFrame
) -> DataFrame:
    """Look up rows whose ``_held`` is false in the target, and set it to true (match) or null.

    Their values lie between the minimum and maximum of three or more current rows, which only
    happens in a corrupt history.
    """
    ambiguous_df = checkpoint(loads_df.filter("_held IS FALSE").drop("_held"))
    if ambiguous_df.isEmpty():
        return loads_df
    join_keys = [*dimension.key, *dimension.tracked]
    candidates_df = lookup_join(
        target_df,
        broadcast_if_small(ambiguous_df.select(join_keys)),
        join_keys,
        "left_semi",
    )
    resolved_df = checkpoint(_with_value_match(dimension, ambiguous_df, candidates_df))
    return loads_df.filter("_held IS NOT FALSE").unionByName(resolved_df)


def _with_value_match(
    dimension: Dimension, loads_df: DataFrame, target_df: DataFrame
) -> DataFrame:
    join_keys = [*dimension.key, *dimension.tracked]
    current_df = target_df.filter(_is_current(target_df)).select(
        *join_keys, lit(True).alias("_held")
    )
    return lookup_join(loads_df, current_df.distinct(), join_keys)


def _with_outcome(dimension: Dimension, loads_df: DataFrame) -> DataFrame:
    """Add ``outcome`` from ``_in_force`` (null for a new key) and ``_held`` (null if no match)."""
    outcome = when(isnull("_in_force"), NEW)
    if _allows_updates(dimension):
        has_effect = lit(dimension.versioned) | (col("_in_force") > 0)
        outcome = outcome.when(isnull("_held") & has_effect, CHANGED)
    return loads_df.withColumn("outcome", outcome.otherwise(UNCHANGED)).drop("_held")


def _classify_single_load(loads_df: DataFrame, load_date: datetime.date) -> DataFrame:
    null_date = lit(None).cast("date")
    return loads_df.withColumns(
        {LOAD_DATE: lit(load_date), "_touched": lit(False), "_superseded": null_date}
    )


def _classify_multiple_loads(dimension: Dimension, loads_df: DataFrame) -> DataFrame:
    """Adjust each ``outcome`` for earlier loads, and add the date of the key's next change.

    Target rows stay current until a load has values that match none of them. After that the key
    is ``_touched``, and its single current row holds the values of the previous load.
    """
    key_window = Window.partitionBy("_hash", *dimension.key)
    date_window = key_window.orderBy(LOAD_DATE)
    later_loads_window = _restrict_to_preceding_rows(
        key_window.orderBy(desc(LOAD_DATE))
    )
    is_change = col("outcome") != UNCHANGED
    has_prior_change = coalesce(
        F.max(is_change).over(_restrict_to_preceding_rows(date_window)), lit(False)
    )
    outcome_vs_previous = lit(UNCHANGED)
    if _allows_updates(dimension):
        values = as_struct(dimension.tracked)
        matches_previous = values == lag(values).over(date_window)
        outcome_vs_previous = when(matches_previous, UNCHANGED).otherwise(CHANGED)
    return (
        loads_df.withColumn("_hash", key_hash(dimension.key))
        .withColumns(
            {"_touched": has_prior_change, "_since_last_load": outcome_vs_previous}
        )
        .withColumn("outcome", expr("if(_touched, _since_last_load, outcome)"))
        .withColumn(
            "_superseded",
            F.min(when(is_change, col(LOAD_DATE))).over(later_loads_window),
        )
        .drop("_hash", "_since_last_load")
    )


def _apply_scd2_changes(
    dimension: Dimension, target_df: DataFrame, changes_df: DataFrame, turn: int
) -> DataFrame:
    """Close each key's current rows at its first change, and insert one version per change."""
    first_changes_df = changes_df.filter(
        ~col("_touched") & (col("_in_force") > 0)
    ).select(*dimension.key, col(LOAD_DATE).alias("_closed"))
    should_close = col("is_current") & col("_closed").isNotNull()
    closed_values = {
        "expiration_date": col("_closed"),
        "is_current": lit(False),
        "closed_by": _build_load_stamp_column(col("_closed"), turn),
        "open_until": col("expiration_date"),
    }
    existing_df = lookup_join(
        target_df, broadcast_if_small(first_changes_df), dimension.key
    ).withColumns(
        {
            c: when(should_close, closed_values[c]).otherwise(col(c))
            for c in target_df.columns
            if c in closed_values
        }
    )
    new_versions_df = _build_new_rows(
        dimension, target_df, changes_df, col("_superseded"), turn
    )
    return existing_df.drop("_closed").unionByName(
        new_versions_df, allowMissingColumns=True
    )


def _apply_scd1_changes(
    dimension: Dimension, target_df: DataFrame, changes_df: DataFrame, turn: int
) -> DataFrame:
    """Insert new keys, then update each changed key with the values of its latest change."""
    new_keys_df = changes_df.filter(col("outcome") == NEW)
    null_date = lit(None).cast("date")
    inserts_df = _build_new_rows(dimension, target_df, new_keys_df, null_date, turn)
    combined_df = target_df.unionByName(inserts_df, allowMissingColumns=True)
    if not _allows_updates(dimension):
        return combined_df
    latest_changes_df = changes_df.filter(
        (col("outcome") == CHANGED) & col("_superseded").isNull()
    )
    updates_df = latest_changes_df.select(
        *dimension.key, as_struct(dimension.tracked).alias("_final")
    )
    latest_values = col("_final")
    updated_columns = {
        name: when(
            latest_values.isNotNull() & _is_current(target_df), latest_values[name]
        ).otherwise(col(name))
        for name in dimension.tracked
    }
    return (
        lookup_join(combined_df, updates_df, dimension.key)
        .withColumns(updated_columns)
        .drop("_final")
    )


def _build_new_rows(
    dimension: Dimension,
    target_df: DataFrame,
    changes_df: DataFrame,
    close_date: Column,
    turn: int,
) -> DataFrame:
    """Build one row per change, with the validity and rollback columns that the target has."""
    metadata_columns = {
        "effective_date": col(LOAD_DATE),
        "expiration_date": coalesce(close_date, open_end_date()),
        "is_current": close_date.isNull(),
        "opened_by": _build_load_stamp_column(col(LOAD_DATE), turn),
        "closed_by": _build_load_stamp_column(close_date, turn),
        "open_until": open_end_date(),
    }
    return changes_df.select(
        col("new_id").alias(dimension.id_column),
        *dimension.key,
        *dimension.tracked,
        *(
            value.alias(name)
            for name, value in metadata_columns.items()
            if name in target_df.columns
        ),
    )


def _build_load_stamp_column(date: Column, turn: int) -> Column:
    return unix_date(date).cast("bigint") * MAX_LOADS_PER_DAY + turn


def _is_current(df: DataFrame) -> Column:
    return col("is_current") if "is_current" in df.columns else lit(True)


def _with_old_values(
    dimension: Dimension, outcomes_df: DataFrame, target_df: DataFrame
) -> DataFrame:
    """Add the id and values written by an earlier load, falling back to the target row's."""
    earlier_loads_window = _restrict_to_preceding_rows(
        Window.partitionBy(*dimension.key).orderBy(LOAD_DATE)
    )
    old_id = coalesce(F.max("new_id").over(earlier_loads_window), "_stored_id")
    if not dimension.tracked:
        return outcomes_df.withColumn("old_id", old_id)
    values = as_struct(dimension.tracked)
    target_values_df = target_df.select(
        col(dimension.id_column).alias("_stored_id"), values.alias("_old")
    )
    written_values = when(col("outcome") != UNCHANGED, values)
    old_values = coalesce(
        last(written_values, ignorenulls=True).over(earlier_loads_window), "_old"
    )
    old_columns = {
        "old_id": old_id,
        **{f"old_{name}": old_values[name] for name in dimension.tracked},
    }
    # New keys all have a null stored id, which would skew the join, so they bypass it.
    is_new = isnull("_stored_id")
    existing_df = lookup_join(
        outcomes_df.filter(~is_new), target_values_df, ["_stored_id"], null_safe=False
    )
    combined_df = existing_df.unionByName(
        outcomes_df.filter(is_new), allowMissingColumns=True
    )
    return combined_df.withColumns(old_columns).drop("_old")


def _allows_updates(dimension: Dimension) -> bool:
    return bool(dimension.tracked) and dimension.scd_type is not ScdType.INSERT_ONLY


def _restrict_to_preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
