"""Tests for threshold-based top-k search against brute-force scoring of all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, pmod

from starloom.llm.top_k import (
    _choose_block_counts,
    _select_candidates_by_bound,
    _stored,
    exact_top_k,
    quantize_vector,
)
from tests.helpers import collect_sorted_rows


def make_vectors_df(spark, rows):
    schema = pa.schema([("vec_id", pa.int64()), ("vector", pa.list_(pa.int64()))])
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def brute_force_top_k(queries, items, k, exclude_self=True):
    results = []
    for query_id, query_vector in sorted(queries):
        scored = sorted(
            (-sum(a * b for a, b in zip(query_vector, item_vector)), item_id)
            for item_id, item_vector in items
            if item_id != query_id or not exclude_self
        )
        results += [
            (query_id, rank, item_id, -neg_score)
            for rank, (neg_score, item_id) in enumerate(scored[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    "lists, cells, spread", [(2, 4096, 100), (3, 119, 100), (9, 360, 1)]
)
def test_matches_brute_force_with_ties_and_duplicate_vectors(
    spark, lists, cells, spread
):
    rng = random.Random(lists)
    items = [
        (vec_id, [rng.randint(-spread, spread) for _ in range(7)])
        for vec_id in range(-50, 250)
    ]
    items = [
        (vec_id, [spread] * 7 if vec_id % 3 == 0 else vector)
        for vec_id, vector in items
    ]
    queries = items[::7]
    result_df = exact_top_k(
        make_vectors_df(spark, queries),
        make_vectors_df(spark, items),
        5,
        lists=lists,
        block_cells=cells,
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(queries, items, 5)


def test_finds_best_item_not_ranked_first_in_any_list(spark):
    items = [(1, [10, -9]), (2, [9, -9]), (3, [-9, 10]), (4, [-9, 9]), (5, [2, 2])]
    result_df = exact_top_k(
        make_vectors_df(spark, [(5, [1, 1])]),
        make_vectors_df(spark, items),
        1,
        exclude_self=False,
    )
    assert collect_sorted_rows(result_df) == [(5, 1, 5, 4)]


def test_prunes_candidates_with_upper_bound_below_cutoff():
    entries = np.array([[[4, 5, 6, 5, 90]], [[4, -9, 0, 5, -99]]], float)
    _, item_indices = _select_candidates_by_bound(entries, pa.table({"cutoff": [10]}))
    assert item_indices.tolist() == [2, 3, 4]


def test_handles_edge_case_rows_and_scores_beyond_double_precision(spark):
    valid_rows = [
        (1, [2**31 + 1, 3]),
        (2, [2**31 - 1, -1]),
        (3, []),
        (4, [1]),
        (5, [-1, -1, 7]),
    ]
    duplicate_key_rows = [(4, [1]), (4, [0, 5])]
    invalid_rows = [(None, [9, 9]), (6, None), (7, [1, None])]
    df = make_vectors_df(spark, valid_rows + duplicate_key_rows + invalid_rows)
    df = df.withColumns(
        dict.fromkeys(["id", "lot", "score", "cutoff", "rank"], lit("mine"))
    )
    assert collect_sorted_rows(exact_top_k(df, df, 9)) == brute_force_top_k(
        valid_rows, valid_rows + duplicate_key_rows, 9
    )


@pytest.mark.parametrize(
    "vector, kind",
    [
        ([127, -128], "tinyint"),
        ([128], "smallint"),
        ([-32769], "int"),
        ([-(2**63)], "bigint"),
    ],
)
def test_vectors_are_downcast_to_narrowest_integer_type(spark, vector, kind):
    stored_df = _stored(make_vectors_df(spark, [(1, vector), (2, [])])).rows
    assert dict(stored_df.dtypes)["vector"] == f"array<{kind}>"
    assert collect_sorted_rows(stored_df, "vec_id", "vector") == [(1, vector), (2, [])]


def test_skewed_key_is_distributed_evenly_across_blocks(spark):
    stored_df = _stored(make_vectors_df(spark, [(7, [1])] * 4000)).rows
    block_sizes = [
        size for _, size in stored_df.groupBy(pmod("lot", lit(4))).count().collect()
    ]
    assert block_sizes == pytest.approx([1000] * 4, rel=0.15)


def test_chooses_minimum_block_counts_for_memory_and_cores():
    assert _choose_block_counts(60_000, 3_000_000, block_rows=32_768, cores=8) == [
        2,
        92,
    ]
    assert _choose_block_counts(1_000, 50_000, block_rows=32_768, cores=8) == [1, 8]
    assert _choose_block_counts(0, 100, block_rows=32_768, cores=8) == [1, 1]


def test_returns_empty_result_without_queries_or_candidates(spark):
    single_row_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    for queries_df, items_df in [
        (single_row_df, single_row_df),
        (single_row_df, empty_df),
        (empty_df, single_row_df),
    ]:
        result_df = exact_top_k(queries_df, items_df, 3)
        assert (result_df.columns, result_df.collect()) == (
            ["query_id", "rank", "item_id", "score"],
            [],
        )


def test_quantization_rounds_down_and_returns_null_for_invalid_vectors(spark):
    embeddings = [
        [0.5, -0.001, 0.0],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
        [1e30],
    ]
    df = spark.createDataFrame(enumerate(embeddings), "id long, embedding array<float>")
    actual = [
        row[1]
        for row in sorted(df.select("id", quantize_vector("embedding")).collect())
    ]
    assert actual == [[128, -1, 0], [], None, None, None, None, None]
