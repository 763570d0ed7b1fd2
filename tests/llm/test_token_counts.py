"""Tests for the token-counting automaton against naive longest-match and Hugging Face WordPiece."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from starloom.llm.token_counts import LongestMatchAutomaton, count_tokens
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_adds_columns,
    collect_by_doc_id,
    make_documents_df,
    make_long_text,
    make_prose,
    words_of,
)

WORDPIECE_STRATEGY = st.builds(
    str.__add__, st.sampled_from(["", "##"]), st.text("abé", min_size=1, max_size=4)
)


@pytest.fixture(scope="module")
def automaton(vocabulary):
    return LongestMatchAutomaton.of_sentencepiece(vocabulary)


def count_tokens_reference(pieces, word):
    remaining, count = b" " + word.encode(), 0
    while remaining:
        match_length = next(
            end
            for end in range(min(len(remaining), 64), 0, -1)
            if remaining[:end] in pieces
        )
        remaining, count = remaining[match_length:], count + 1
    return count


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.sets(WORDPIECE_STRATEGY, max_size=25),
    st.lists(st.text("abé", min_size=1, max_size=12)),
)
def test_counts_match_wordpiece_tokenizer(pieces, words):
    reference_tokenizer = WordPiece(
        {piece: i for i, piece in enumerate(["?", *pieces])}, unk_token="?"
    )
    automaton = LongestMatchAutomaton.of_word_pieces(pieces)
    for word in words:
        tokens = [token.value for token in reference_tokenizer.tokenize(word)]
        assert automaton.count(word.encode()) == (0 if tokens == ["?"] else len(tokens))


def test_failure_link_emits_multiple_pieces_and_unknown_word_counts_as_one_token(spark):
    pieces = ["a", "abcdx", "##b", "##c", "##cdy", "##dz"]
    df = make_documents_df(spark, ["abcdz", "abcdx abcdy", "abcd\tb a"])
    counts_df = count_tokens(df, LongestMatchAutomaton.of_word_pieces(pieces))
    assert collect_by_doc_id(counts_df, "n_words", "n_tokens", "n_unknown") == [
        (1, 4, 0),
        (2, 4, 0),
        (3, 3, 2),
    ]


def test_counts_edge_case_long_and_duplicate_texts_with_real_vocabulary(
    spark, vocabulary, automaton
):
    pieces = {
        vocabulary.spellings[piece_id]
        for piece_id in (*vocabulary.text_ids, *vocabulary.byte_ids)
    }
    texts = [
        *EDGE_CASE_TEXTS,
        make_long_text(),
        make_prose(random.Random(1), language="de"),
        *EDGE_CASE_TEXTS,
    ]
    expected_counts = {
        word: count_tokens_reference(pieces, word)
        for text in texts
        for word in set(words_of(text))
    }
    counts_df = count_tokens(make_documents_df(spark, texts), automaton)
    assert collect_by_doc_id(counts_df, "n_words", "n_tokens", "n_unknown") == [
        (len(words), sum(map(expected_counts.get, words)), 0)
        for words in map(words_of, texts)
    ]


def test_avoids_quadratic_backtracking_on_pathological_word():
    automaton = LongestMatchAutomaton.of_word_pieces(
        ["a", "##a", "##" + "a" * 2_000 + "b"]
    )
    assert automaton.count(b"a" * 500_000) == 500_000


def test_preserves_input_columns_and_handles_empty_input(spark, automaton):
    assert_adds_columns(spark, lambda df: count_tokens(df, automaton))
