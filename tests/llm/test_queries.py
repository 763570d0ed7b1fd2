"""Tests for the predefined corpus jobs on the sf0.01 dataset."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from starloom.llm import queries, queries_sql
from tests.helpers import assert_matches_sql, get_dataset_path, open_duckdb
from tests.llm.samples import collect_by_doc_id, words_of
from tests.llm.test_quality_rules import BASE_COLUMNS, plain_measures
from tests.llm.test_simhash import (
    find_pairs_within_distance,
    find_connected_components,
    plain_fingerprint,
)


@pytest.fixture(scope="module")
def folder():
    return get_dataset_path("sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    return (
        pq.read_table(f"{folder}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture(scope="module")
def labels(spark, folder):
    return spark.read.parquet(f"{folder}/labels.parquet")


def compute_match_rate(pairs):
    return sum(a == b for a, b in pairs) / len(pairs)


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES_SQL),
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS_SQL),
    ],
    ids=["archived_pages", "nearest_vectors"],
)
def test_job_matches_sql(spark, folder, query, sql):
    with open_duckdb(folder) as conn:
        assert_matches_sql(query(spark, folder), conn, sql)


def test_detects_toxicity_in_held_out_documents(spark, folder, texts, labels):
    scores_df = queries.toxicity_scores(spark, folder)
    expected_held_out = [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(len(texts))
    ]
    assert collect_by_doc_id(scores_df, "held_out") == expected_held_out
    held_out_df = scores_df.filter("held_out").join(labels, "doc_id")
    assert (
        compute_match_rate(collect_by_doc_id(held_out_df, "predicted", "toxic")) > 0.96
    )


def test_grades_and_rules_match_quality_labels(spark, folder, texts, labels):
    ratings_df = labels.selectExpr("doc_id", "quality * (2 - toxic) AS grade")
    graded_df = queries.graded_documents(spark, folder, ratings_df).filter("held_out")
    assert (
        compute_match_rate(
            collect_by_doc_id(graded_df.join(labels, "doc_id"), "kept", "quality")
        )
        > 0.96
    )
    assessed_df = queries.quality_verdicts(spark, folder)
    assert collect_by_doc_id(assessed_df, *BASE_COLUMNS) == list(
        map(plain_measures, texts)
    )
    base_passed_df = assessed_df.filter("NOT base_failed").join(labels, "doc_id")
    assert (
        compute_match_rate(collect_by_doc_id(base_passed_df, "kept", "quality")) > 0.98
    )


def test_near_duplicates_match_brute_force(spark, folder, texts):
    fingerprints = list(map(plain_fingerprint, texts))
    component_ids = find_connected_components(
        range(len(texts)), find_pairs_within_distance(fingerprints)
    )
    actual = collect_by_doc_id(
        queries.near_duplicates(spark, folder), "fingerprint", "component_id"
    )
    assert actual == [
        (f"{fingerprint:016x}", component_ids[i])
        for i, fingerprint in enumerate(fingerprints)
    ]


def test_every_document_is_encoded_and_counted(spark, folder, texts):
    sampled_rows = collect_by_doc_id(
        queries.sampled_pieces(spark, folder), "lossless", "n_pieces"
    )
    count_rows = collect_by_doc_id(
        queries.word_piece_counts(spark, folder), "n_words", "n_tokens"
    )
    assert [n_words for n_words, _ in count_rows] == [
        len(words_of(text)) for text in texts
    ]
    for (lossless, n_pieces), (n_words, n_tokens) in zip(
        sampled_rows, count_rows, strict=True
    ):
        assert lossless and n_words <= min(n_pieces, n_tokens)


def test_source_mix_approximates_target_sizes(spark, folder, texts):
    mix_rows = queries.source_mix(spark, folder).collect()
    total_words = sum(len(words_of(text)) for text in texts)
    target_sizes = {row.source: row.target for row in mix_rows}
    sampled_sizes = Counter()
    for row in mix_rows:
        assert (
            row.taken in (0, row.size, 2 * row.size)
            and row.target <= 2 * row.source_size
        )
        sampled_sizes[row.source] += row.taken
    assert len(mix_rows) == len(texts)
    assert sum(target_sizes.values()) == pytest.approx(1.5 * total_words)
    assert sampled_sizes == pytest.approx(target_sizes, rel=0.25)


def test_detects_license_notices(spark, folder, texts):
    license_by_notice = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0-only",
        "CC BY-NC": "CC-BY-NC-4.0",
        "All rights reserved": "All-Rights-Reserved",
    }
    actual = collect_by_doc_id(queries.license_findings(spark, folder), "licenses")
    assert list(map(set, actual)) == [
        {name for notice, name in license_by_notice.items() if notice in text}
        for text in texts
    ]
