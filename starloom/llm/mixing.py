"""Mix data sources to target weights by upsampling and downsampling their documents.

``compute_source_sizes`` sums the tokens per source, ``compute_source_targets`` allocates a token
budget across sources, and ``mix_sources`` samples documents to meet each target. All three use
built-in Spark expressions, and documents aren't shuffled unless there are too many sources to
broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    explode_outer,
    floor,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from starloom.llm.columns import column, temp_column_name
from starloom.llm.texts import WORD_PATTERN
from starloom.operators.joins import broadcast_if_small
from starloom.operators.ordering import add_row_numbers
from starloom.session import checkpoint


def word_count(text: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    count = regexp_count(column(text), lit(WORD_PATTERN))
    return coalesce(count, lit(0)).cast("long")


def compute_source_sizes(
    documents: DataFrame, size: Column, source: str = "source"
) -> DataFrame:
    """Return one row per ``source`` with ``source_size``, the sum of its documents' ``size``.

    A null source forms its own group, a null size counts as 0, and duplicate rows are all counted.
    """
    total = coalesce(F.sum(size), lit(0)).cast("long")
    return documents.groupBy(column(source).alias("source")).agg(
        total.alias("source_size")
    )


def with_cyclic_weights(sizes_df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``weight``, assigning ``weights`` round-robin to sources sorted ascending, nulls last."""
    index_col = temp_column_name("place")
    indexed_df = add_row_numbers(
        sizes_df, index_col, [asc_nulls_last("source")], after=-1
    )
    weight_index = (col(index_col) % len(weights)).cast("int")
    return indexed_df.withColumn(
        "weight", lit([float(w) for w in weights])[weight_index]
    ).drop(index_col)


def compute_source_targets(
    weighted_df: DataFrame, budget_share: float = 1.0, max_repeats: float = math.inf
) -> DataFrame:
    """Add ``target`` (tokens to sample) and ``rate`` (target / size) to weighted source sizes.

    The budget is ``budget_share`` times the total size, allocated in proportion to ``weight``. Each
    target is capped at ``max_repeats`` times its source's size, and the excess is redistributed
    until no source exceeds its cap. If all sources are capped, the remaining budget is unused.
    A source with no tokens, or with a null or non-positive weight, gets a target and rate of 0.
    """
    if budget_share < 0 or max_repeats < 0:
        raise ValueError("budget_share and max_repeats must not be negative")
    sources_df = checkpoint(weighted_df)
    size = col("source_size")
    is_eligible = (size > 0) & (col("weight") > 0)
    weight = when(is_eligible, col("weight").cast("double")).otherwise(0.0)
    cap = when(is_eligible, size * float(max_repeats)).otherwise(0.0)
    tokens_per_weight = _solve_tokens_per_weight(
        sources_df, weight, cap, F.sum(size) * float(budget_share)
    )
    target = least(cap, weight * tokens_per_weight)
    rate = when(is_eligible, least(target / size, lit(float(max_repeats)))).otherwise(
        0.0
    )
    return sources_df.withColumns({"target": target, "rate": rate})


def mix_sources(
    documents: DataFrame,
    targets_df: DataFrame,
    source: str = "source",
    key: str = "doc_id",
    seed: int = 0,
    keep_unused: bool = False,
) -> DataFrame:
    """Emit each document ``floor(rate)`` times, and once more with probability ``frac(rate)``.

    Copies are numbered from 0 in the ``copy`` column and include their source's ``source_size``,
    ``target`` and ``rate``. The random draw for the extra copy depends only on the seed and the
    document's ``key``, so reruns are deterministic and rows with equal or null keys share a draw.
    Documents with no copies, including those whose source is missing from ``targets_df``, are
    dropped; with ``keep_unused`` they are emitted once with a null ``copy``.
    """
    plan_col = temp_column_name("plan")
    copy_col = temp_column_name("copy")
    plan_fields = ("source_size", "target", "rate")
    plans_df = broadcast_if_small(
        targets_df.select(struct("source", *plan_fields).alias(plan_col))
    )
    joined_df = documents.join(
        plans_df, column(source).eqNullSafe(col(plan_col).source), "left"
    )

    rate = coalesce(col(plan_col).rate, lit(0.0))
    uniform_draw = (
        shiftrightunsigned(xxhash64(lit(seed).cast("long"), column(key)), 11) / 2.0**53
    )
    num_copies = floor(rate).cast("int") + (uniform_draw < rate - floor(rate)).cast(
        "int"
    )
    explode_fn = explode_outer if keep_unused else explode
    copy_indices = when(num_copies > 0, sequence(lit(0), num_copies - 1))
    output_cols = {
        "copy": col(copy_col),
        **{name: col(plan_col)[name] for name in plan_fields},
    }
    return (
        joined_df.select("*", explode_fn(copy_indices).alias(copy_col))
        .withColumns(output_cols)
        .drop(plan_col, copy_col)
    )


def _solve_tokens_per_weight(
    sources_df: DataFrame, weight: Column, cap: Column, budget: Column
) -> float:
    """Find the ``tokens_per_weight`` where ``min(cap, tokens_per_weight * weight)`` sums to budget.

    Uses water-filling, with one aggregation over the sources per iteration. Each iteration divides
    the budget left by capped sources among the uncapped ones, so the value never decreases. The
    loop ends at the first iteration that caps no additional sources.
    """
    tokens_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * tokens_per_weight
        num_capped, remaining_budget, uncapped_weight = sources_df.agg(
            count_if(is_capped),
            budget - F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return tokens_per_weight
        tokens_per_weight = max(tokens_per_weight, remaining_budget / uncapped_weight)
        prev_num_capped = num_capped
