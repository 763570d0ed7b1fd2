"""Tests for learning sentence toxicity scores from document labels, using synthetic insults."""

import math
import random
import string

import pytest

from starloom.llm.toxicity import (
    fit_toxicity_model,
    explode_offending_sentences,
    score_toxicity,
)
from tests.llm.samples import (
    INSULTS,
    EDGE_CASE_TEXTS,
    assert_adds_columns,
    collect_by_doc_id,
    make_documents_df,
    make_long_text,
    get_executed_plan,
    make_prose,
)


def make_labelled_documents(spark, seed, count):
    rng = random.Random(seed)
    labels = [int(i % 4 == 0) for i in range(count)]
    texts = [
        make_prose(rng, rng.randint(2, 20), insults=label * rng.randint(1, 2))
        for label in labels
    ]
    return make_documents_df(spark, texts, toxic=labels)


@pytest.fixture(scope="module")
def model(spark):
    train_df = make_labelled_documents(spark, seed=1, count=300)
    edge_case_df = make_documents_df(
        spark, [None, "", "dimwit"], doc_id=[900, 901, None], toxic=[0, None, 0]
    )
    train_df = train_df.union(edge_case_df).union(train_df.limit(5))
    return fit_toxicity_model(train_df, train_df)


def test_classifies_unseen_documents(spark, model):
    actual = collect_by_doc_id(
        score_toxicity(make_labelled_documents(spark, seed=2, count=400), model),
        "toxic",
        "predicted",
    )
    assert sum(label == predicted for label, predicted in actual) >= 396


def make_near_duplicates(count, words):
    rng = random.Random(4)
    filler_text = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(words)
    )
    return [f"You buffoon. {filler_text} {i}" for i in range(count)]


@pytest.mark.parametrize(
    "flood",
    [
        pytest.param(
            lambda: make_near_duplicates(800, words=244), id="many near copies"
        ),
        pytest.param(
            lambda: make_near_duplicates(40, words=4_000),
            id="near copies of many words",
        ),
        pytest.param(lambda: ["dimwit " * 1_000_001], id="one long repetitive text"),
    ],
)
def test_learns_all_insults_despite_skewed_training_data(spark, flood):
    texts = flood()
    skewed_df = make_documents_df(
        spark, texts, doc_id=range(-len(texts), 0), toxic=[1] * len(texts)
    )
    train_df = make_labelled_documents(spark, seed=1, count=300).union(skewed_df)
    test_df = make_documents_df(spark, [f"The {word}." for word in (*INSULTS, "moke")])
    scored_df = score_toxicity(test_df, fit_toxicity_model(train_df, train_df))
    assert collect_by_doc_id(scored_df, "predicted") == [1] * len(INSULTS) + [0]


def test_distributed_fit_matches_local_fit(spark, monkeypatch):
    monkeypatch.setattr("starloom.llm.toxicity._PAIRS_PER_TASK", 1_000)
    df = make_labelled_documents(spark, seed=1, count=80)
    local_model = fit_toxicity_model(df, df)
    distributed_model = fit_toxicity_model(df, df, local_pairs=0)
    assert (
        len(local_model.cues)
        and distributed_model.cues.tolist() == local_model.cues.tolist()
    )
    assert distributed_model.weights == pytest.approx(local_model.weights, abs=1e-3)
    assert distributed_model.leak == pytest.approx(local_model.leak, rel=1e-3)


def test_locates_offending_sentences_without_sentence_labels(spark, model):
    text = "İ \U0001f9ea is fine.  You BUFFOON, v1.2 of the moke!\nAlso fine\n 你好。the nitwit "
    scored_df = score_toxicity(make_documents_df(spark, [text]), model)
    sentence_rows = explode_offending_sentences(scored_df).orderBy("start").collect()
    assert [row.sentence for row in sentence_rows] == [
        "You BUFFOON, v1.2 of the moke!",
        "the nitwit",
    ]
    assert all(text[row.start : row.end] == row.sentence for row in sentence_rows)
    noisy_or = 1 - (1 - model.leak) * math.prod(1 - row.score for row in sentence_rows)
    assert scored_df.first().score == pytest.approx(noisy_or)


def test_long_text_is_flagged_only_with_trailing_insult(spark, model):
    clean_text = make_long_text()
    scored_df = score_toxicity(
        make_documents_df(spark, [clean_text, clean_text + " The dimwit."]), model
    )
    (clean_pred, clean_spans), (toxic_pred, (toxic_span,)) = collect_by_doc_id(
        scored_df, "predicted", "offending"
    )
    assert (clean_pred, clean_spans, toxic_pred, toxic_span["start"]) == (
        0,
        [],
        1,
        len(clean_text) + 1,
    )


def test_score_equals_leak_probability_for_texts_without_cues(spark, model):
    actual = collect_by_doc_id(
        score_toxicity(make_documents_df(spark, EDGE_CASE_TEXTS * 2), model),
        "score",
        "predicted",
    )
    assert actual == [(pytest.approx(model.leak), 0)] * (2 * len(EDGE_CASE_TEXTS))
    assert 0 < model.leak < 0.05


@pytest.mark.parametrize("condition", ["false", "toxic = 0"])
def test_flags_nothing_when_trained_without_toxic_examples(spark, condition):
    df = make_labelled_documents(spark, seed=3, count=8)
    scored_df = score_toxicity(df, fit_toxicity_model(df, df.filter(condition)))
    assert collect_by_doc_id(scored_df, "predicted") == [0] * 8


def test_preserves_input_columns_and_handles_empty_input(spark, model):
    assert_adds_columns(spark, lambda df: score_toxicity(df, model))


def test_filter_on_prediction_evaluates_udf_once_without_shuffle(spark, model):
    plan = get_executed_plan(
        score_toxicity(make_documents_df(spark, ["a"]), model).filter("predicted = 0")
    )
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan
