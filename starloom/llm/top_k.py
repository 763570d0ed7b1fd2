"""Exact top-k search by inner product, with the three-phase uniform threshold (TPUT) algorithm.

The algorithm is from Cao and Wang, "Efficient Top-K Query Calculation in Distributed Networks"
(2004). The dimensions are split into ``m`` groups, so each query has ``m`` lists of partial scores,
and an item's score is the sum of its partial scores.

1. Each list reports its top items. The k-th best full score among them is the cutoff, a lower bound
   on the true k-th score.
2. The cutoff is sent to all lists. An item that reaches it scores at least ``cutoff / m`` in some
   list, so each list reports the partial scores at or above that threshold. An item is pruned if
   its upper bound, using the threshold for each unreported partial score, is below the cutoff.
3. The missing partial scores of the remaining items are looked up, and exact scores are ranked.

Queries and items are partitioned into blocks, and one task holds the lists for a pair of blocks (a
tile). All partial scores of a query-item pair are in the same task, so lookups need no shuffle, and
no task emits more than ``k`` rows per query, even with ties. Each vector is replicated once per
block of the other side, so blocks are as large as task memory allows, and components are cast to
the narrowest integer type before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bitwise_not,
    col,
    desc,
    explode,
    floor,
    forall,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
)

from starloom.llm.columns import column
from starloom.operators.joins import broadcast_if_small
from starloom.operators.ordering import get_top_n_per_group
from starloom.session import materialize

# Total number of vector components per block (16 MB as doubles).
BLOCK_CELLS = 1 << 21

_MIN_BLOCK_ROWS = 2048
_ENTRIES_PER_BATCH = 1 << 20
_INTEGER_BITS = {"tinyint": 7, "smallint": 15, "int": 31, "bigint": 63}
_NO_CUTOFF = -(1 << 63)
_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.int64())]
)

CandidateSelector = Callable[[np.ndarray, pa.Table], tuple[np.ndarray, np.ndarray]]


class _VectorTable(NamedTuple):
    """Materialized queries or items, with their row count and maximum vector length."""

    rows: DataFrame
    size: int
    width: int


def quantize_vector(vector: str, scale: float = 256) -> Column:
    """Quantize each component to a long as ``floor(scale * x)``.

    Return null if the vector is null, or if any component is null, non-finite or overflows a long.
    """
    scaled = transform(column(vector), lambda x: x.cast("double") * float(scale))
    is_valid = forall(scaled, lambda x: x.isNotNull() & (F.abs(x) < 2.0**63))
    return when(is_valid, transform(scaled, lambda x: floor(x)))


def exact_top_k(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "vector",
    exclude_self: bool = True,
    lists: int = 2,
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Return each query's top ``k`` items: ``query_id``, 1-based ``rank``, ``item_id``, ``score``.

    Both tables have an integer ``key`` and a ``vector`` of integers. Ties are broken by ascending
    item key, and a query with fewer than ``k`` candidates returns them all. With ``exclude_self``,
    an item is not a candidate for the query with the same key. Rows with a null key, vector or
    component are ignored. All other item rows are candidates, including duplicates, while queries
    are deduplicated by key, keeping the maximum vector. Shorter vectors are zero-padded. A score
    that overflows a long raises an error. ``lists`` and ``block_cells`` don't affect the result.
    """
    if min(k, lists, block_cells) < 1:
        raise ValueError("k, lists and block_cells must be positive")
    unique_queries_df = (
        _filter_valid_vectors(queries, key, vector)
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )
    tables = _stored(unique_queries_df), _stored(
        _filter_valid_vectors(items, key, vector)
    )
    queries, items = (table.rows for table in tables)
    block_rows = max(
        1, block_cells // max(k, lists, *(table.width for table in tables))
    )
    cores = items.sparkSession.sparkContext.defaultParallelism
    block_counts = _choose_block_counts(
        *(table.size for table in tables), block_rows, cores
    )
    order_by = [desc("score"), "item_id"]

    def search(
        queries_df: DataFrame, select_candidates: CandidateSelector
    ) -> DataFrame:
        def process_tile(query_block: pa.Table, item_block: pa.Table) -> pa.Table:
            return _search_tile(
                query_block, item_block, select_candidates, k, lists, exclude_self
            )

        tiles = _group_by_tile(queries_df, block_counts, own=0).cogroup(
            _group_by_tile(items, block_counts, own=1)
        )
        hits_df = tiles.applyInArrow(
            process_tile, "query_id long, item_id long, score long"
        )
        return get_top_n_per_group(hits_df, "rank", ["query_id"], order_by, k)

    initial_hits_df = search(
        queries, partial(_select_top_per_list, count=k + exclude_self)
    )
    cutoffs_df = initial_hits_df.filter(col("rank") == k).selectExpr(
        "query_id AS id", "score AS cutoff"
    )
    queries_with_cutoff_df = queries.join(broadcast_if_small(cutoffs_df), "id", "left")
    return search(queries_with_cutoff_df, _select_candidates_by_bound).select(
        "query_id", "rank", "item_id", "score"
    )


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    fields = column(key).cast("long"), column(vector).cast("array<long>")
    # The generator blocks predicate pushdown, which would recompute a derived vector per filter.
    typed_df = df.select(inline(array(struct(*fields))).alias("id", "vector"))
    return typed_df.dropna().filter(forall("vector", lambda x: x.isNotNull()))


def _stored(df: DataFrame) -> _VectorTable:
    """Materialize the rows with a ``lot`` salt that balances blocks regardless of key skew."""
    materialized_df = materialize(
        df.withColumn("lot", F.hash(monotonically_increasing_id()))
    )
    magnitude = greatest(array_max("vector"), bitwise_not(array_min("vector")))
    num_rows, max_length, max_magnitude = materialized_df.agg(
        F.count("*"), F.max(F.size("vector")), F.max(magnitude)
    ).first()
    element_type = next(
        type_name
        for type_name, bits in _INTEGER_BITS.items()
        if (max_magnitude or 0) < 1 << bits
    )
    downcast_df = materialized_df.withColumn(
        "vector", col("vector").cast(f"array<{element_type}>")
    )
    return _VectorTable(downcast_df, num_rows, max_length or 0)


def _choose_block_counts(
    num_queries: int, num_items: int, block_rows: int, cores: int
) -> list[int]:
    """Return the minimum query and item block counts that fit memory and give each core a tile."""
    query_blocks, item_blocks = (
        max(1, math.ceil(num_rows / block_rows))
        for num_rows in (num_queries, num_items)
    )
    blocks_for_parallelism = min(
        math.ceil(cores / query_blocks), num_items // _MIN_BLOCK_ROWS
    )
    return [query_blocks, max(item_blocks, blocks_for_parallelism)]


def _group_by_tile(df: DataFrame, block_counts: list[int], own: int) -> GroupedData:
    """Group side ``own`` by tile, replicating each row's block to every block of the other side."""
    block_ids = [
        (
            pmod("lot", lit(count))
            if side == own
            else explode(sequence(lit(0), lit(count - 1)))
        )
        for side, count in enumerate(block_counts)
    ]
    tile_cols = ["query_block", "item_block"]
    return df.select(
        "*", *(block_id.alias(name) for block_id, name in zip(block_ids, tile_cols))
    ).groupBy(*tile_cols)


def _select_top_per_list(
    partial_scores: np.ndarray, _: pa.Table, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Phase 1: select the query-item pairs that are in the top ``count`` of any list."""
    count = min(count, partial_scores.shape[2])
    is_candidate = np.zeros(partial_scores.shape[1:], bool)
    for scores in partial_scores:
        np.put_along_axis(
            is_candidate, np.argpartition(scores, -count)[:, -count:], True, axis=1
        )
    return np.nonzero(is_candidate)


def _select_candidates_by_bound(
    partial_scores: np.ndarray, queries: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Phase 2: select the pairs reported by any list whose upper bound reaches the cutoff."""
    cutoffs = (
        queries["cutoff"].fill_null(_NO_CUTOFF).to_numpy().astype(partial_scores.dtype)
    )
    thresholds = -(-cutoffs // len(partial_scores))
    query_idx, item_idx = np.nonzero(
        (partial_scores >= thresholds[:, None]).any(axis=0)
    )
    upper_bounds = np.maximum(
        partial_scores[:, query_idx, item_idx], thresholds[query_idx] - 1
    ).sum(axis=0)
    is_candidate = upper_bounds >= cutoffs[query_idx]
    return query_idx[is_candidate], item_idx[is_candidate]


def _search_tile(
    queries: pa.Table,
    items: pa.Table,
    select_candidates: CandidateSelector,
    k: int,
    lists: int,
    exclude_self: bool,
) -> pa.Table:
    """Compute a tile's partial scores, score candidates exactly, and keep the top ``k`` per query."""
    if not len(queries) or not len(items):
        return _HITS_SCHEMA.empty_table()
    query_ids = queries["id"].to_numpy()
    item_ids = items["id"].to_numpy()
    query_vectors, item_vectors = _split_dimensions(
        [queries["vector"], items["vector"]], lists
    )
    results = []
    batch_size = max(1, _ENTRIES_PER_BATCH // (lists * len(items)))
    for offset in range(0, len(queries), batch_size):
        partial_scores = query_vectors[
            :, offset : offset + batch_size
        ] @ item_vectors.transpose(0, 2, 1)
        query_idx, item_idx = select_candidates(
            partial_scores, queries[offset : offset + batch_size]
        )
        if exclude_self:
            is_not_self = query_ids[offset + query_idx] != item_ids[item_idx]
            query_idx = query_idx[is_not_self]
            item_idx = item_idx[is_not_self]
        scores = partial_scores[:, query_idx, item_idx].sum(axis=0).astype(np.int64)
        order = np.lexsort([item_ids[item_idx], ~scores, query_idx])
        top_idx = order[
            np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k
        ]
        hits = [
            query_ids[offset + query_idx[top_idx]],
            item_ids[item_idx[top_idx]],
            scores[top_idx],
        ]
        results.append(pa.table(hits, schema=_HITS_SCHEMA))
    return pa.concat_tables(results)


def _split_dimensions(
    vector_columns: list[pa.ChunkedArray], lists: int
) -> list[np.ndarray]:
    """Reshape each vector column to a (list, row, dimension) array whose dtype sums exactly.

    Doubles are exact below 2^53 and much faster to multiply; larger values need Python integers.
    """
    lengths = [pc.list_value_length(vectors).to_numpy() for vectors in vector_columns]
    values = [pc.list_flatten(vectors).to_numpy() for vectors in vector_columns]
    dims_per_list = max(1, math.ceil(max(map(np.max, lengths)) / lists))
    score_bound = (
        lists
        * dims_per_list
        * math.prod(np.abs(v.astype(float)).max(initial=1) for v in values)
    )
    arrays = []
    for vector_lengths, flat_values in zip(lengths, values):
        matrix = np.zeros((len(vector_lengths), lists * dims_per_list), np.int64)
        matrix[np.arange(lists * dims_per_list) < vector_lengths[:, None]] = flat_values
        by_list = matrix.reshape(-1, lists, dims_per_list).transpose(1, 0, 2)
        arrays.append(
            by_list.astype(float if score_bound < 2**52 else object, order="C")
        )
    return arrays
