"""Tests for SimHash fingerprints and clusters against a brute-force Python reference."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from starloom.llm import simhash
from tests.helpers import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_adds_columns,
    make_documents_df,
    make_long_text,
    make_prose,
    words_of,
)

UINT64_MASK = 2**64 - 1


def plain_fingerprint(text, shingle_size=4):
    words = words_of(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size, 0) + 1)
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles if s], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def find_pairs_within_distance(fingerprints, max_distance=4):
    return [
        (i, j)
        for i, a in enumerate(fingerprints)
        for j, b in enumerate(fingerprints[:i])
        if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]


def generate_near_duplicates(rng, text, count):
    words = text.split()
    for _ in range(count):
        words[rng.randrange(len(words))] = "changed"
        yield " ".join(words)


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAÉb \n\t ", max_size=30), min_size=1),
    st.integers(1, 5),
)
def test_fingerprints_match_python_for_arbitrary_texts(texts, shingle_size):
    (actual,) = simhash._compute_fingerprints(
        pa.array(texts, pa.string()), shingle_size
    )
    assert actual.view(np.uint64).tolist() == [
        plain_fingerprint(text, shingle_size) for text in texts
    ]


@given(st.sets(st.integers(0, 63), max_size=4), st.integers(1, 4))
def test_fingerprints_within_distance_share_a_blocking_key(flipped_bits, key_blocks):
    difference = sum(1 << bit for bit in flipped_bits)
    assert any(
        difference & mask == 0 for mask in simhash.build_block_masks(4, key_blocks)
    )


def test_clusters_match_brute_force(spark):
    rng = random.Random(1)
    variants = [
        text
        for _ in range(4)
        for text in generate_near_duplicates(rng, make_prose(rng, 40), 25)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        *variants[:30],
        variants[0].upper(),
        make_long_text(),
    ]
    rng.shuffle(texts)
    fingerprints = list(map(plain_fingerprint, texts))
    component_ids = find_connected_components(
        range(len(texts)), find_pairs_within_distance(fingerprints)
    )
    assert any(
        (fingerprints[i] ^ fingerprints[root]).bit_count() > 4
        for i, root in component_ids.items()
    )

    clusters_df = simhash.cluster_near_duplicates(make_documents_df(spark, texts))
    assert collect_sorted_rows(
        clusters_df.withColumn("fingerprint", simhash.fingerprint_hex())
    ) == [
        (i, f"{fingerprint:016x}", component_ids[i])
        for i, fingerprint in enumerate(fingerprints)
    ]


@pytest.mark.parametrize("distance, key_blocks", [(4, 1), (4, 3), (2, 2), (0, 1)])
def test_edges_preserve_connectivity_in_skewed_buckets(
    spark, many_partitions, distance, key_blocks
):
    rng = random.Random(2)
    base_fingerprint = rng.getrandbits(64)
    skewed_values = {
        base_fingerprint ^ sum(1 << bit for bit in rng.sample(range(40, 64), 7))
        for _ in range(400)
    }
    values = sorted(
        value - (value >> 63 << 64) for value in skewed_values | {0, 1, UINT64_MASK}
    )
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": [*values, *values, None]})
    )
    edges = collect_sorted_rows(
        simhash.find_near_duplicate_edges(fingerprints_df, distance, key_blocks, 50)
    )
    brute_force_edges = [
        (values[i], values[j]) for i, j in find_pairs_within_distance(values, distance)
    ]
    assert find_connected_components(values, edges) == find_connected_components(
        values, brute_force_edges
    )


def test_clique_is_reduced_to_star_graph_within_task():
    clique = sorted({(1 << a) | (1 << b) for a in range(60) for b in range(60)})
    tiles = pa.record_batch({"own": [clique], "other": [clique]})
    edges = pa.Table.from_batches(simhash._verify_candidate_pairs(iter([tiles]), 4))
    assert sorted(edges["high"].to_pylist()) == clique[1:]
    assert set(edges["low"].to_pylist()) == {1}


def test_deduplication_keeps_one_row_per_cluster(spark):
    rng = random.Random(3)
    first, second, third = (make_prose(rng, 30) for _ in range(3))
    texts = [
        first,
        first,
        first.upper(),
        first,
        second,
        second,
        third,
        third,
        None,
        "",
        " ",
    ]
    df = make_documents_df(
        spark, texts, doc_id=[5, 5, 7, None, None, None, 8, 6, 2, 1, 3]
    )
    conflicting_cols = ["member", "fingerprint", "count", "stays"]
    df = df.withColumns(dict.fromkeys(conflicting_cols, lit("mine")))
    deduplicated_df = simhash.drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    expected = [(None, second), (1, ""), (5, first), (6, third)]
    assert collect_sorted_rows(deduplicated_df) == [
        (*row, *["mine"] * 4) for row in expected
    ]


def test_preserves_input_columns_and_handles_empty_input(spark):
    assert_adds_columns(spark, simhash.with_fingerprints)
    clusters_df = simhash.cluster_near_duplicates(make_documents_df(spark, []))
    assert (clusters_df.columns, clusters_df.count()) == (
        ["doc_id", "fingerprint", "component_id"],
        0,
    )
