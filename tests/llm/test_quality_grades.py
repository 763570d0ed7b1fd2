"""Tests for ordinal regression on synthetic texts, where less noise means a higher grade."""

import random

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm.quality_grades import (
    _fit_cumulative_link,
    fit_grade_model,
    grade_documents,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_adds_columns,
    collect_by_doc_id,
    make_documents_df,
    make_long_text,
    make_prose,
)

NOISE_BY_GRADE = {1: 0.9, 2: 0.5, 4: 0.15, 5: 0.0}


def make_graded_documents(spark, seed, count):
    rng = random.Random(seed)
    grades = rng.choices(list(NOISE_BY_GRADE), k=count)

    def make_noisy_text(noise_rate):
        words = make_prose(rng).split()
        return " ".join(
            f"{w.upper()}$$" if rng.random() < noise_rate else w for w in words
        )

    return make_documents_df(
        spark,
        [make_noisy_text(NOISE_BY_GRADE[grade]) for grade in grades],
        grade=grades,
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_case_df = make_documents_df(
        spark, [None, "", "x"], doc_id=[900, 901, None], grade=[1, None, 5]
    )
    train_df = make_graded_documents(spark, seed=1, count=300).union(edge_case_df)
    return fit_grade_model(train_df, train_df.union(train_df))


def test_predicts_grades_of_unseen_documents_and_keeps_high_grades(spark, model):
    graded_rows = grade_documents(
        make_graded_documents(spark, seed=2, count=300), model, min_grade=4
    ).collect()
    predicted_grades = [
        model.grades[np.argmax(row.grade_probabilities)] for row in graded_rows
    ]
    assert (
        np.mean(
            [row.grade == grade for row, grade in zip(graded_rows, predicted_grades)]
        )
        > 0.9
    )
    assert np.mean([abs(row.grade - row.expected_grade) for row in graded_rows]) < 0.2
    assert np.mean([row.kept == (row.grade >= 4) for row in graded_rows]) > 0.98


def test_output_columns_are_consistent_for_edge_case_and_long_texts(spark, model):
    texts = [*EDGE_CASE_TEXTS, make_long_text(), *EDGE_CASE_TEXTS]
    graded_df = grade_documents(
        make_documents_df(spark, texts), model, min_grade=3, min_probability=0.7
    )
    actual = collect_by_doc_id(
        graded_df, "grade_probabilities", "expected_grade", "tail_probability", "kept"
    )
    assert list(model.grades) == [1, 2, 4, 5] and np.all(np.diff(model.thresholds) > 0)
    for probs, expected_grade, tail_prob, kept in actual:
        assert min(probs) >= 0 and sum(probs) == pytest.approx(1)
        assert expected_grade == pytest.approx(np.dot(probs, model.grades))
        assert (tail_prob, kept) == (pytest.approx(sum(probs[2:])), tail_prob >= 0.7)
    assert actual[0] == actual[1]
    assert actual[: len(EDGE_CASE_TEXTS)] == actual[-len(EDGE_CASE_TEXTS) :]
    assert actual[len(EDGE_CASE_TEXTS)][-1]


def test_fit_recovers_true_parameters():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.5])
    thresholds = np.array([-1.0, 0.2, 2.0])
    features = rng.normal(size=(20_000, 3))
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    examples = pa.table(
        {"slots": [[0, 1, 2]] * len(features), "values": features.tolist()}
    )
    fitted_params = _fit_cumulative_link(examples, levels, size=3, penalty=0.01)
    assert np.allclose(
        np.concatenate(fitted_params), [*thresholds, *weights], atol=0.07
    )


@pytest.mark.parametrize(
    "condition, expected",
    [("false", (None, None, True)), ("grade = 2", (2.0, 0.0, False))],
)
def test_handles_empty_or_single_grade_ratings(spark, condition, expected):
    df = make_graded_documents(spark, seed=3, count=12)
    graded_df = grade_documents(
        df, fit_grade_model(df, df.filter(condition)), min_grade=4
    )
    assert set(
        collect_by_doc_id(graded_df, "expected_grade", "tail_probability", "kept")
    ) == {expected}


def test_preserves_input_columns_and_handles_empty_input(spark, model):
    assert_adds_columns(spark, lambda df: grade_documents(df, model, min_grade=4))
