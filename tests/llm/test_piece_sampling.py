"""Tests for sampled segmentations: distribution, determinism and encode/decode round trips."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.piece_sampling import (
    _decode_chunk,
    _PieceSampler,
    decode_pieces,
    encode_pieces,
)
from starloom.llm.recipe import SENTENCEPIECE_MODEL_FILE
from starloom.llm.vocabulary import tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_adds_columns,
    collect_by_doc_id,
    make_documents_df,
    make_long_text,
    make_prose,
)


@pytest.fixture(scope="module")
def sampler(vocabulary):
    return _PieceSampler(vocabulary, alpha=0.2)


def enumerate_segmentations(vocabulary, text, alpha):
    """Map every segmentation of the text into regular text pieces to its probability."""
    scores = dict(zip(vocabulary.text_ids.tolist(), vocabulary.log_probabilities))
    piece_to_id = {
        vocabulary.spellings[piece_id].decode(): piece_id for piece_id in scores
    }

    def segment(suffix):
        if not suffix:
            yield ()
        for end in range(1, len(suffix) + 1):
            if suffix[:end] in piece_to_id:
                yield from (
                    (piece_to_id[suffix[:end]], *tail) for tail in segment(suffix[end:])
                )

    weights = {
        path: math.exp(alpha * sum(map(scores.get, path)))
        for path in segment(f" {text}")
    }
    total = sum(weights.values())
    return {path: weight / total for path, weight in weights.items()}


@pytest.mark.parametrize("text", ["others", "in in", "a  b.."])
def test_sample_frequencies_match_exact_distribution(vocabulary, sampler, text):
    num_samples = 40_000
    exact_probs = enumerate_segmentations(vocabulary, text, alpha=0.2)
    seeds = np.random.default_rng(0).integers(-(2**63), 2**63, num_samples)
    counts = Counter(
        map(tuple, sampler.sample(pa.array([text] * num_samples), seeds).to_pylist())
    )
    assert len(exact_probs) > 3 and counts.keys() <= exact_probs.keys()
    assert (
        sum(
            abs(counts[path] / num_samples - prob) for path, prob in exact_probs.items()
        )
        / 2
        < 0.015
    )


def test_high_alpha_returns_most_likely_segmentation(spark, vocabulary):
    exact_probs = enumerate_segmentations(vocabulary, "thereabouts", alpha=1)
    encoded_df = encode_pieces(
        make_documents_df(spark, ["thereabouts"] * 20), vocabulary, alpha=200
    )
    assert set(map(tuple, collect_by_doc_id(encoded_df, "piece_ids"))) == {
        max(exact_probs, key=exact_probs.get)
    }


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text() | st.text(" \n▁ae\r"), min_size=1))
def test_arbitrary_texts_round_trip(vocabulary, sampler, texts):
    ids = sampler.sample(pa.array(texts, pa.string()), np.arange(len(texts)))
    assert _decode_chunk(ids, vocabulary).cast(pa.string()).to_pylist() == texts


def test_edge_case_and_long_texts_round_trip_and_decode_with_sentencepiece(
    spark, vocabulary
):
    texts = [*EDGE_CASE_TEXTS, make_long_text(), "a" * 1_000_000 + " " * 100_000]
    encoded_df = encode_pieces(make_documents_df(spark, texts), vocabulary, verify=True)
    actual = collect_by_doc_id(
        decode_pieces(encoded_df, vocabulary), "piece_ids", "decoded", "lossless"
    )
    assert [row[1:] for row in actual] == [(text, True) for text in texts]
    assert [ids for ids, *_ in actual[:2]] == [None, []]
    model = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    assert [model.decode(ids) for ids, *_ in actual[2:]] == texts[2:]


def test_sampling_is_deterministic_per_key_and_seed(spark, vocabulary):
    text = make_prose(random.Random(1))
    df = make_documents_df(
        spark, [text] * 5 + ["other"], doc_id=[1, 1, 2, None, None, 0]
    )
    _, first, duplicate, second, *null_key_ids = baseline = collect_by_doc_id(
        encode_pieces(df, vocabulary), "piece_ids"
    )
    assert first == duplicate != second and null_key_ids[0] == null_key_ids[1]
    single_partition_df = df.orderBy("doc_id").coalesce(1)
    assert (
        collect_by_doc_id(encode_pieces(single_partition_df, vocabulary), "piece_ids")
        == baseline
    )
    assert (
        collect_by_doc_id(encode_pieces(df, vocabulary, seed=1), "piece_ids")[1]
        != first
    )


def test_decode_handles_control_ids_invalid_ids_and_invalid_utf8(spark, vocabulary):
    word_id = vocabulary.spellings.index(b" the")
    lead_byte_id = int(vocabulary.byte_ids[0xC3])
    id_lists = [[1, word_id, word_id, 2], [0, -1, None, 10**6], [lead_byte_id], None]
    df = spark.createDataFrame(enumerate(id_lists), "doc_id long, piece_ids array<int>")
    decoded = collect_by_doc_id(decode_pieces(df, vocabulary), "decoded")
    assert decoded == ["the the", "�" * 4, "�", None]


def test_rejects_model_without_byte_fallback(spark, vocabulary):
    with pytest.raises(ValueError, match="byte fallback"):
        encode_pieces(
            make_documents_df(spark, []), replace(vocabulary, byte_ids=np.zeros(0))
        )


def test_preserves_input_columns_and_handles_empty_input(spark, vocabulary):
    assert_adds_columns(spark, lambda df: encode_pieces(df, vocabulary, verify=True))
