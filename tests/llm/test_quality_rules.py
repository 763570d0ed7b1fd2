"""Tests for base metrics against a Python reference and for divergence rules on synthetic text."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.quality_rules import (
    QualityThresholds,
    _assess_chunk,
    assess_quality,
    fit_references,
    jensen_shannon_distance,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_adds_columns,
    collect_by_doc_id,
    make_documents_df,
    make_long_text,
    make_prose,
    make_rare_word,
    words_of,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def plain_measures(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


@pytest.fixture(scope="module")
def references(spark):
    """Fit references on a corpus where a third of the rows are duplicates of one junk text."""
    rng = random.Random(1)
    languages = ["en", "de"] * 40
    texts = [make_prose(rng, language=language) for language in languages]
    junk_text = " | ".join(make_rare_word(rng).upper() for _ in range(150))
    texts += [junk_text] * 45 + EDGE_CASE_TEXTS
    languages += ["en"] * 45 + [None] * len(EDGE_CASE_TEXTS)
    return fit_references(make_documents_df(spark, texts, lang=languages))


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aaab  \n\t\r#é \U0001f9ea", max_size=80), min_size=1)
)
def test_base_metrics_match_python_for_arbitrary_texts(texts):
    metric_columns = _assess_chunk(
        pa.array(texts, pa.string()), [], QualityThresholds()
    )[: len(BASE_COLUMNS)]
    assert list(zip(*metric_columns)) == list(map(plain_measures, texts))


def test_base_metrics_match_python_for_edge_case_long_and_duplicate_rows(
    spark, references
):
    long_text = make_long_text()
    texts = [*EDGE_CASE_TEXTS, long_text + "\n" + long_text[:400], *EDGE_CASE_TEXTS]
    actual = collect_by_doc_id(
        assess_quality(make_documents_df(spark, texts), references),
        *BASE_COLUMNS,
        "kept"
    )
    assert [row[:-1] for row in actual] == list(map(plain_measures, texts))
    assert not any(failed and kept for *_, failed, kept in actual)


def test_references_are_fitted_per_language_and_robust_to_duplicates(references):
    assert [(r.language, r.common_words[:2]) for r in references] == [
        ("de", ("der", "die")),
        ("en", ("the", "of")),
    ]
    for reference in references:
        assert (
            sum(reference.class_shares)
            == sum(reference.word_shares)
            == pytest.approx(1)
        )
        assert reference.class_shares[0] > 0.75
        assert reference.word_shares[-1] == pytest.approx(0.58, abs=0.05)


def test_rejects_low_quality_text_with_expected_reason(spark, references):
    rng = random.Random(2)
    cases = [
        (make_prose(rng), None, "en"),
        (make_prose(rng, language="de"), None, "de"),
        (make_prose(rng).upper(), "character_classes", "en"),
        (make_prose(rng).replace(" ", "%%% "), "character_classes", "en"),
        (" ".join(make_rare_word(rng) for _ in range(150)), "common_words", "en"),
        (make_prose(rng, 3) * 4, "repetitive", "en"),
        ("Of the and.", "too_short", None),
        ("TOO LITTLE OF THIS TO SAY A THING ABOUT IT !!", None, None),
    ]
    assessed_df = assess_quality(
        make_documents_df(spark, [text for text, *_ in cases]), references
    )
    actual = collect_by_doc_id(assessed_df, "kept", "reason", "nearest_language")
    assert actual == [
        (reason is None, reason, language) for _, reason, language in cases
    ]


def test_keeps_valid_prose_of_varying_length(spark, references):
    rng = random.Random(3)
    texts = [
        make_prose(rng, num_sentences)
        for num_sentences in range(2, 42)
        for _ in range(10)
    ]
    assert (
        sum(
            collect_by_doc_id(
                assess_quality(make_documents_df(spark, texts), references), "kept"
            )
        )
        >= 398
    )


def test_jensen_shannon_distance_matches_known_values():
    distributions = np.array([[0.5, 0.5, 0], [0, 0, 1], [1, 0, 0]])
    mixture_entropy = -(0.75 * math.log2(0.75) + 0.25 * math.log2(0.25))
    assert jensen_shannon_distance(distributions, distributions[0]) == pytest.approx(
        [0, 1, math.sqrt(mixture_entropy - 0.5)]
    )


def test_applies_only_base_rules_without_references(spark):
    df = make_documents_df(
        spark, [make_prose(random.Random(4)).upper(), None], lang=["en", None]
    )
    assessed_df = assess_quality(df, fit_references(df.filter("doc_id < 0")))
    assert collect_by_doc_id(assessed_df, "kept", "char_distance") == [
        (True, None),
        (False, None),
    ]


@pytest.mark.parametrize(("common", "rare"), [("en", "de"), ("en", None), (None, "de")])
def test_applies_only_base_rules_to_language_with_insufficient_text(
    spark, common, rare
):
    rng = random.Random(5)
    texts = [
        make_prose(rng, 30, "de"),
        "Der die und.",
        make_prose(rng, 3, "de") * 4,
        make_prose(rng).upper(),
    ]
    texts += [make_prose(rng) for _ in range(40)]
    df = make_documents_df(spark, texts, lang=[rare] * 3 + [common] * 41)
    references = fit_references(df)
    assert [reference.language for reference in references] == [common]
    actual = collect_by_doc_id(
        assess_quality(df, references), "reason", "char_distance", "word_distance"
    )
    assert actual[:3] == [
        (reason, None, None) for reason in (None, "too_short", "repetitive")
    ]
    assert actual[3][0] == "character_classes"
    renamed_df = assess_quality(
        df.withColumnRenamed("lang", "a.b"), references, language="a.b"
    )
    assert collect_by_doc_id(renamed_df, "reason") == [reason for reason, *_ in actual]


def test_preserves_input_columns_and_handles_empty_input(spark, references):
    assert_adds_columns(spark, lambda df: assess_quality(df, references))
