"""Tests for source mixing: hand-computed target sizes and the resampling that meets them."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from starloom.llm.mixing import (
    mix_sources,
    compute_source_sizes,
    compute_source_targets,
    with_cyclic_weights,
    word_count,
)
from tests.builders import make_df
from tests.helpers import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_long_text,
    get_executed_plan,
    words_of,
)


def make_rates_df(spark, rates_by_source):
    rows = [(source, 1, rate, rate) for source, rate in rates_by_source.items()]
    return make_df(
        spark, "source string, source_size bigint, target double, rate double", rows
    )


def test_word_count_covers_entire_text(spark):
    texts = [*EDGE_CASE_TEXTS, make_long_text()]
    counted = make_documents_df(spark, texts).withColumn("size", word_count())
    assert collect_by_doc_id(counted, "size") == [len(words_of(text)) for text in texts]


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "\U0001f9ea", "～", "B", "b", ""]
    df = make_documents_df(
        spark, ["x y", "x", None, "x", "x", "x y", "x"], source=sources
    )
    weighted = with_cyclic_weights(compute_source_sizes(df, word_count()), [3, 1, 2])
    assert {source: (size, weight) for source, size, weight in weighted.collect()} == {
        "": (1, 3),
        "B": (1, 1),
        "b": (4, 2),
        "～": (1, 3),
        "\U0001f9ea": (0, 1),
        None: (1, 2),
    }


@pytest.mark.parametrize(
    "share, repeats, expected",
    [
        (0.6, float("inf"), [300, 200, 100, 0, 0]),
        # Initially 750, 500, 250. Capping source a at 200 pushes b over its own cap of 600.
        (1.5, 2, [200, 600, 700, 0, 0]),
        (9, 2, [200, 600, 1000, 0, 0]),
        (0, 2, [0, 0, 0, 0, 0]),
    ],
)
def test_excess_from_capped_sources_is_redistributed(spark, share, repeats, expected):
    sources = [
        ("a", 100, 3.0),
        ("b", 300, 2.0),
        ("c", 500, 1.0),
        ("d", 0, 5.0),
        ("e", 100, None),
    ]
    weighted = make_df(
        spark, "source string, source_size bigint, weight double", sources
    )
    targets = collect_sorted_rows(
        compute_source_targets(weighted, share, repeats), "source", "target", "rate"
    )
    assert [target for _, target, _ in targets] == pytest.approx(expected)
    assert [
        row[2] * size for row, (_, size, _) in zip(targets, sources)
    ] == pytest.approx(expected)


def test_copy_counts_are_stochastically_rounded_rates(spark):
    rates = {"thinned": 0.3, "doubled": 2.0, None: 1.75, "unused": 0.0}
    sources = [*rates, "unknown"] * 4_000
    df = make_documents_df(spark, [""] * len(sources), source=sources)
    mixed = collect_sorted_rows(
        mix_sources(df, make_rates_df(spark, rates)), "doc_id", "copy"
    )
    copies = Counter(doc_id for doc_id, _ in mixed)
    assert mixed == [
        (doc_id, n) for doc_id in sorted(copies) for n in range(copies[doc_id])
    ]
    for offset, source in enumerate(sources[:5]):
        counts, rate = [copies[n] for n in range(offset, len(sources), 5)], rates.get(
            source, 0
        )
        assert all(abs(count - rate) < 1 for count in counts)
        assert sum(counts) / len(counts) == pytest.approx(rate, abs=0.025)

    repartitioned_mix = mix_sources(df.repartition(3), make_rates_df(spark, rates))
    assert collect_sorted_rows(repartitioned_mix, "doc_id", "copy") == mixed
    assert (
        collect_sorted_rows(
            mix_sources(df, make_rates_df(spark, rates), seed=1), "doc_id", "copy"
        )
        != mixed
    )


def test_handles_unused_rows_duplicate_and_null_keys_and_column_collisions(spark):
    df = make_documents_df(
        spark, ["x"] * 4, doc_id=[1, 1, None, 2], source=["a", "a", "a", "b"]
    )
    df = df.withColumns(dict.fromkeys(["copy", "rate", "weight"], lit("mine")))
    mixed = mix_sources(df, make_rates_df(spark, {"a": 1.0}), keep_unused=True)
    assert collect_sorted_rows(mixed, "doc_id", "copy", "rate", "weight") == [
        (None, 0, 1.0, "mine"),
        (1, 0, 1.0, "mine"),
        (1, 0, 1.0, "mine"),
        (2, None, None, "mine"),
    ]


def test_empty_input_returns_empty_mix(spark):
    df = make_documents_df(spark, [], source=[])
    targets = compute_source_targets(
        with_cyclic_weights(compute_source_sizes(df, word_count()), [1])
    )
    assert mix_sources(df, targets).collect() == []


def test_mixing_plan_has_no_python_udf_or_document_shuffle(spark, many_partitions):
    mixed = mix_sources(
        make_documents_df(spark, ["x"], source=["a"]), make_rates_df(spark, {"a": 1.5})
    )
    assert not re.search("Python|Arrow|hashpartitioning", get_executed_plan(mixed))
