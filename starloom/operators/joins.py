"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from starloom.functions.names import key_hash, quoted
from starloom.session import checkpoint, choose_partition_count

# Broadcast row limits for general summaries and for file listings (a few hundred megabytes).
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_FILES = 1_000_000

MATCHES_PER_BLOCK = 1_000

# Types for which equal values are guaranteed to have equal hashes.
_HASHED_TYPES = {"string", "int", "bigint", "date"}


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_safe: bool = True,
) -> DataFrame:
    """Join ``df`` to ``table`` on same-named columns, using null-safe equality by default.

    Spark broadcasts the table if it is small enough, and otherwise splits skewed partitions. Skew
    handling requires both sides to come directly from a shuffle. With plain equality, a table just
    aggregated by the join key is not reshuffled; the null-safe comparison forces that shuffle.
    Plain equality is faster for the ids of a stored table, which are never null.

    Composite keys containing strings are compared by hash first, which sorts faster; see ``key_hash``.
    """
    aliases = {name: f"_joined_{name}" for name in on}
    eq_op = "<=>" if null_safe else "="
    condition_sql = " AND ".join(
        f"{quoted(name)} {eq_op} {quoted(alias)}" for name, alias in aliases.items()
    )
    condition = expr(condition_sql)
    if len(on) > 1 and _is_hash_compatible_string_key(df, table, on):
        condition = (key_hash(aliases) == key_hash(aliases.values())) & condition
    return df.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def anti_join(df: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key is not in ``table``."""
    return lookup_join(df, table.select(*on).distinct(), on, "left_anti")


def semi_join(df: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key is in ``table``, once each regardless of the match count."""
    return lookup_join(df, table.select(*on).distinct(), on, "left_semi")


def natural_join(
    left: DataFrame,
    right: DataFrame,
    right_id: str,
    block_size: int = MATCHES_PER_BLOCK,
) -> DataFrame:
    """Left-join on all shared columns, allowing many-to-many matches.

    Spark sizes join tasks by their input, so it misses keys whose output explodes. These keys are
    salted: right rows are hashed by ``right_id`` into blocks of about ``block_size``, and left rows
    are replicated to every block. All matches are preserved, and the blocks run in different tasks.
    """
    on = [name for name in left.columns if name in right.columns]
    if not on:
        raise ValueError("The two sides share no column")
    skewed_keys = broadcast_if_small(
        right.groupBy(*on)
        .agg(ceil(count("*") / block_size).alias("_blocks"))
        .filter("_blocks > 1")
    )
    if skewed_keys.isEmpty():
        return lookup_join(left, right, on)
    num_blocks = coalesce("_blocks", lit(1))
    salted_right = lookup_join(right, skewed_keys, on).withColumn(
        "_block", pmod(xxhash64(right_id), num_blocks)
    )
    replicated_left = lookup_join(left, skewed_keys, on).withColumn(
        "_block", explode(sequence(lit(0), num_blocks - 1))
    )
    repartitioned_left = replicated_left.repartition(
        choose_partition_count(replicated_left), *left.columns, "_block"
    )
    joined = lookup_join(
        repartitioned_left, salted_right.drop("_blocks"), [*on, "_block"]
    )
    is_empty_block = col("_blocks").isNotNull() & col(right_id).isNull()
    return joined.filter(~is_empty_block).drop("_blocks", "_block")


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint a narrow aggregate and add a broadcast hint if it has at most ``max_rows`` rows.

    Spark estimates an aggregate at the size of its input. Without the hint, it would shuffle the
    large side of a join before discovering that the aggregate is small.
    """
    df = checkpoint(df)
    return broadcast(df) if df.offset(max_rows).isEmpty() else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def _is_hash_compatible_string_key(
    df: DataFrame, table: DataFrame, on: Sequence[str]
) -> bool:
    """Return whether the key includes a string and hashes the same on both sides (unlike int vs bigint)."""
    left_types, right_types = (
        list(map(dict(side.dtypes).get, on)) for side in (df, table)
    )
    return (
        left_types == right_types
        and "string" in left_types
        and _HASHED_TYPES.issuperset(left_types)
    )
