"""Tests that file-writing and iterative operators give the same result after shuffle output loss."""

import random

import pytest

from starloom.llm.simhash import cluster_near_duplicates
from starloom.llm.warc import read_pages, write_archive
from tests.helpers import losing_shuffle_output, collect_sorted_rows
from tests.llm.samples import make_documents_df, make_prose


@pytest.fixture
def texts(many_partitions, alone):
    rng = random.Random(1)
    return [make_prose(rng) for _ in range(40)] * 3


def test_archive_contains_each_page_exactly_once(spark, texts, tmp_path):
    pages = make_documents_df(spark, texts).selectExpr(
        "doc_id AS page_id", "text AS html", "'x' AS url"
    )
    with losing_shuffle_output(spark):
        write_archive(pages.repartition(8, "page_id"), str(tmp_path))
        actual = collect_sorted_rows(
            read_pages(pages, str(tmp_path)), "page_key", "payload"
        )
    assert actual == sorted((str(n), text.encode()) for n, text in enumerate(texts))


def test_near_duplicate_clusters_are_unchanged(spark, texts):
    with losing_shuffle_output(spark):
        actual = collect_sorted_rows(
            cluster_near_duplicates(make_documents_df(spark, texts)),
            "doc_id",
            "component_id",
        )
    assert actual == [(n, n % 40) for n in range(len(texts))]
