"""Row-level diff between two snapshots of a table that has no unique key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, struct, when

from starloom.functions.names import as_struct
from starloom.operators.columns import prepend_literal_columns, concat_matching_names
from starloom.operators.joins import lookup_join, union_all
from starloom.operators.ordering import add_group_row_numbers
from starloom.session import materialize

ADDED = "added"
WITHDRAWN = "withdrawn"
AMENDED = "amended"


def diff_rows(
    old_df: DataFrame,
    new_df: DataFrame,
    key: Sequence[str],
    compare_cols: Sequence[str],
    position: str,
) -> DataFrame:
    """Return one row per change, with ``change_type``, ``old``, ``new`` and ``changed_columns``.

    ``compare_cols`` must include ``key``, and ``position`` must be unique on each side. Rows equal
    in all ``compare_cols`` are matched one-to-one, lowest ``position`` first, and dropped. Each
    key's remaining old and new rows are paired in order as amended; unpaired rows are withdrawn or
    added. Comparisons are null-safe, and reordering alone is not a change. Row numbering is
    distributed across partitions, so skewed keys are supported.
    """
    columns = (
        as_struct(key).alias("_key"),
        as_struct(compare_cols).alias("_row"),
        position,
    )
    sides = {False: old_df.select(*columns), True: new_df.select(*columns)}
    combined = materialize(
        union_all(
            prepend_literal_columns(df, _is_new=is_new) for is_new, df in sides.items()
        )
    )
    count_mismatches = (
        combined.groupBy("_row")
        .agg(
            count_if(~col("_is_new")).alias("_old"),
            count_if("_is_new").alias("_new"),
            F.min(struct("_is_new", position)).alias("_first"),
        )
        .filter("_old <> _new")
    )
    # A checkpoint would retain the join's per-field constraints, and the planner would try all subsets.
    candidates = materialize(lookup_join(combined, count_mismatches, ["_row"], "inner"))
    numbered = add_group_row_numbers(
        candidates, "_copy", ["_first", "_is_new"], [position]
    )
    unmatched = numbered.filter("_copy > least(_old, _new)")

    row_struct = struct("_row.*", position)
    pairs = (
        add_group_row_numbers(unmatched, "_turn", ["_key", "_is_new"], [position])
        .groupBy("_key", "_turn")
        .agg(
            F.max(when(~col("_is_new"), row_struct)).alias("old"),
            F.max(when(col("_is_new"), row_struct)).alias("new"),
        )
    )
    change_type = (
        when(isnull("old"), ADDED).when(isnull("new"), WITHDRAWN).otherwise(AMENDED)
    )
    change_flags = {
        name: ~col("old")[name].eqNullSafe(col("new")[name]) for name in compare_cols
    }
    changed_cols = when(change_type == AMENDED, concat_matching_names(change_flags))
    return pairs.select(
        change_type.alias("change_type"),
        "old",
        "new",
        changed_cols.alias("changed_columns"),
    )
