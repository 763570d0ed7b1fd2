"""Tests for the corpus pipeline on synthetic data with toxic, junk and duplicate documents."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from starloom.llm.piece_sampling import decode_pieces
from starloom.llm.queries import quality_verdicts
from starloom.session import materialize
from tests.helpers import collect_sorted_rows
from tests.llm.samples import (
    collect_by_doc_id,
    make_documents_df,
    make_long_text,
    make_prose,
)

CLEAN = range(0, 150)
TOXIC = range(150, 210)
JUNK = range(210, 220)
COPIES = range(220, 240)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [make_prose(rng, 20) for _ in CLEAN] + [
        make_prose(rng, 20, insults=2) for _ in TOXIC
    ]
    texts += [make_prose(rng, 20).upper() for _ in JUNK]
    texts += [texts[i % 3].replace(". ", ".\n", i % 4) for i in COPIES]
    sources = [("a", "b", None)[i % 3] for i in range(len(texts))]
    toxic_labels = [int(i in TOXIC) for i in range(len(texts))]
    df = make_documents_df(
        spark, texts, lang=["en"] * len(texts), source=sources, toxic=toxic_labels
    )
    df.drop("toxic").write.parquet(str(data_dir / "documents.parquet"))
    df.select("doc_id", "toxic").write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir), texts


def test_pipeline_outputs_tokenized_mix_of_clean_documents(spark, corpus, vocabulary):
    data_dir, texts = corpus
    encoded_df = corpus_pipeline.run(spark, data_dir)
    result = collect_sorted_rows(
        decode_pieces(encoded_df, vocabulary), "doc_id", "decoded"
    )
    assert all(
        doc_id in CLEAN and decoded == texts[doc_id] for doc_id, decoded in result
    )
    copy_counts = Counter(doc_id for doc_id, _ in result)
    assert {copy_counts[doc_id] for doc_id in CLEAN[::3]} == {2}
    assert len(result) == pytest.approx(1.5 * len(CLEAN), rel=0.08)


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, corpus):
    data_dir, texts = corpus
    edge_case_df = make_documents_df(
        spark,
        [None, "", texts[5], make_long_text(), make_prose(random.Random(2), 20)],
        doc_id=[-1, -2, 5, -3, None],
        lang=[None] * 5,
        source=["a"] * 5,
    )
    conflicting_cols = [
        "score",
        "predicted",
        "kept",
        "reason",
        "fingerprint",
        "copy",
        "rate",
        "weight",
    ]
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").union(edge_case_df)
    docs_df = docs_df.withColumns(dict.fromkeys(conflicting_cols, lit("mine")))

    id_counts_by_stage = [Counter(collect_sorted_rows(docs_df, "doc_id"))]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, data_dir))
        assert result_df.dtypes == docs_df.dtypes
        assert collect_sorted_rows(result_df.select(conflicting_cols).distinct()) == [
            ("mine",) * len(conflicting_cols)
        ]
        docs_df = result_df
        id_counts_by_stage.append(Counter(collect_sorted_rows(docs_df, "doc_id")))
    dropped_ids = [
        {doc_id for (doc_id,) in before - after}
        for before, after in zip(id_counts_by_stage, id_counts_by_stage[1:4])
    ]
    assert dropped_ids == [set(TOXIC), {*JUNK, -1, -2}, {*COPIES, 5}]
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert collect_sorted_rows(encoded_df.groupBy("lossless").count()) == [
        (True, id_counts_by_stage[-1].total())
    ]


def test_quality_stage_and_job_keep_valid_text_in_rare_language(spark, tmp_path):
    rng = random.Random(3)
    languages = ["de"] * 3 + ["en"] * 20
    docs_df = make_documents_df(
        spark, [make_prose(rng, 30, language) for language in languages], lang=languages
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        collect_by_doc_id(
            corpus_pipeline.drop_low_quality(spark, docs_df, str(tmp_path)), "lang"
        )
        == languages
    )
    assert collect_by_doc_id(quality_verdicts(spark, str(tmp_path)), "kept") == [
        True
    ] * len(languages)


def test_every_stage_handles_empty_input(spark, corpus):
    data_dir, _ = corpus
    empty_df = materialize(
        spark.read.parquet(f"{data_dir}/documents.parquet").filter("doc_id < 0")
    )
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty_df, data_dir).collect() == []
