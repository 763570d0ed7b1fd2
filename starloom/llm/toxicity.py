"""Toxicity scoring with multiple-instance learning: document labels train sentence-level scores.

A sentence is scored by a logistic model over its cues, which are word and word-stem features. A
document is toxic if any of its sentences is, so its score is the noisy-OR of the sentence scores:

    1 - (1 - leak) * product of (1 - sentence score)

Fitting this to document labels learns the cues without sentence-level labels. The leak term
accounts for toxic documents that no cue explains. Sentence scores are shifted so that a sentence
without cues scores exactly 0; otherwise every sufficiently long document would be flagged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count_if, inline, transform

from starloom.llm.columns import (
    MAX_CHUNK_BYTES,
    MAX_CHUNK_ROWS,
    column,
    split_by_size,
    apply_chunked_kernel,
    sanitize_utf8,
    with_struct_fields,
)
from starloom.llm.texts import (
    DIGIT,
    SPACE,
    SpanHasher,
    Spans,
    TextBuffer,
    to_list_array,
)
from starloom.llm.training import sample_labelled_documents, minimize, sigmoid, softplus
from starloom.session import checkpoint, materialize, release

# Stems are word prefixes of these lengths. They let the model generalize across inflections.
STEM_LENGTHS = (3, 4, 5, 6, 8)

# These end a sentence only before whitespace. Newlines and ideographic terminators always do.
SENTENCE_TERMINATORS = ".!?"
HARD_SENTENCE_TERMINATORS = "\n。！？"

_BIAS = -2.0
_FILTER_SLOTS = 1 << 20
_PAIRS_PER_TASK = 1_000_000
_RESULT_SCHEMA = "score double, predicted int, offending array<struct<start long, end long, score double>>"


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Sorted 64-bit feature hashes (``cues``), their positive ``weights``, and the ``leak``."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    key: str = "doc_id",
    text: str = "text",
    max_rows: int = 30_000,
    max_bytes: int = 96 << 20,
    penalty: float = 1.0,
    local_pairs: int = 4_000_000,
) -> ToxicityModel:
    """Fit a model on documents whose ``label`` in ``labels`` is 0 (clean) or positive (toxic).

    Training data comes from ``sample_labelled_documents``, capped at ``max_rows`` and
    ``max_bytes``. Spark counts its words and stems, and one becomes a candidate cue if it occurs in
    at least two toxic documents and is at least twice as frequent in toxic documents as in clean
    ones. All cues are fitted on the whole sample, and an L1 ``penalty`` selects the few that
    explain the labels. All features are derived from the text.

    Up to ``local_pairs`` sentence-cue pairs are collected to the driver for optimization. Above
    that, each optimizer step runs a Spark job that computes the same likelihood on the executors.

    If there are no toxic examples, the model has no cues and flags nothing.
    """
    sample_df = sample_labelled_documents(
        documents, labels, label, key, text, max_rows, max_bytes
    )
    sample_df = sample_df.withColumn("label", col("label") > 0)
    cues, precisions = _select_candidate_features(sample_df)
    bag_struct = apply_chunked_kernel(
        partial(_build_feature_bags, cues=cues),
        "sentences array<int>, cues array<int>",
        col("text"),
    )
    bags_df = materialize(with_struct_fields(sample_df, bag_struct).drop("text"))
    weights, leak = _fit_noisy_or(
        _build_loss_fn(bags_df, local_pairs), precisions, penalty
    )
    release(bags_df)
    is_selected = weights > 0.01
    return ToxicityModel(cues[is_selected], weights[is_selected], leak)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if ``score >= threshold``) and ``offending``.

    For a flagged document, ``offending`` lists the sentences that reach the threshold individually
    or, if none do, the highest-scoring ones, including ties. Each has a ``score`` and zero-based
    ``start`` and ``end`` (exclusive) offsets in code points. A null or empty text's score is the
    model's leak. Rows are scored independently, in one pass without a shuffle, so duplicate rows
    get the same score.
    """
    kernel = partial(_score_chunk, model=model, threshold=threshold)
    return with_struct_fields(
        documents, apply_chunked_kernel(kernel, _RESULT_SCHEMA, sanitize_utf8(text))
    )


def explode_offending_sentences(
    scored_df: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return a row per offending sentence: ``key``, ``start``, ``end``, ``score``, ``sentence``."""

    def with_sentence(span: Column) -> Column:
        start_pos = (span.start + 1).cast("int")
        length = (span.end - span.start).cast("int")
        return span.withField("sentence", sanitize_utf8(text).substr(start_pos, length))

    return scored_df.select(column(key), inline(transform("offending", with_sentence)))


class _SentenceFeatures:
    """A chunk of texts split into sentences, with hashed word and stem features for each."""

    def __init__(self, texts: pa.Array):
        # Arrow lowercases code points one-to-one, so offsets are also valid in the original text.
        self.chunk = TextBuffer.of_characters(pc.utf8_lower(texts))
        char_classes = self.chunk.classes()
        self.spans = _find_sentence_spans(self.chunk, char_classes == SPACE)
        words = self.chunk.runs(char_classes <= DIGIT)
        hasher = SpanHasher(self.chunk.units)
        positions = [words.starts]
        features = [hasher(words.starts, words.ends)]
        for length in STEM_LENGTHS:
            starts = words.starts[words.lengths >= length]
            positions.append(starts)
            features.append(hasher(starts, starts + length, salt=length))
        self.places = np.concatenate(positions)
        self.features = np.concatenate(features)

    def find(self, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence, cue) index pairs that occur, sorted by sentence."""
        prefilter = np.zeros(_FILTER_SLOTS, bool)
        prefilter[cues % _FILTER_SLOTS] = True
        candidate_idx = np.flatnonzero(
            prefilter[self.features.view(np.int64) & (_FILTER_SLOTS - 1)]
        )
        cue_idx = np.searchsorted(cues, self.features[candidate_idx]).clip(
            max=len(cues) - 1
        )
        is_match = cues[cue_idx] == self.features[candidate_idx]
        sentence_idx = (
            np.searchsorted(
                self.spans.starts, self.places[candidate_idx[is_match]], side="right"
            )
            - 1
        )
        return np.divmod(
            np.unique(sentence_idx * len(cues) + cue_idx[is_match]), max(len(cues), 1)
        )


def _find_sentence_spans(chunk: TextBuffer, is_space: np.ndarray) -> Spans:
    """Return the sentence spans of a chunk, trimmed of surrounding whitespace."""
    is_terminator = np.isin(
        chunk.units, list(map(ord, SENTENCE_TERMINATORS))
    ) & np.roll(is_space, -1)
    is_terminator |= np.isin(
        chunk.units, list(map(ord, HARD_SENTENCE_TERMINATORS)), kind="sort"
    )
    non_space_idx = np.flatnonzero(~is_space)
    boundaries = np.searchsorted(
        non_space_idx, np.flatnonzero(is_terminator), side="right"
    )
    boundaries = np.concatenate([[0], boundaries[np.diff(boundaries, prepend=0) > 0]])
    return chunk.spans(
        non_space_idx[boundaries[:-1]], non_space_idx[boundaries[1:] - 1] + 1
    )


def _logits_to_hazards(logits: np.ndarray) -> np.ndarray:
    """Convert summed cue weights to hazards, ``-log(1 - score)``, which add up under noisy-OR."""
    return softplus(_BIAS + logits) - softplus(np.float64(_BIAS))


def _select_candidate_features(sample_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features associated with toxic documents and their smoothed precisions."""
    num_toxic, num_clean = sample_df.agg(
        count_if("label"), count_if(~col("label"))
    ).first()
    counts_df = (
        sample_df.select("text", "label")
        .mapInArrow(_count_features, "feature long, toxic long, holders long")
        .groupBy("feature")
        .agg(*(F.sum(name).alias(name) for name in ("toxic", "holders")))
    )
    toxic_rate = col("toxic") / max(num_toxic, 1)
    clean_rate = (col("holders") - col("toxic") + 0.5) / (num_clean + 1)
    candidates = counts_df.filter(
        (col("toxic") >= 2) & (toxic_rate / clean_rate >= 2)
    ).toArrow()
    cues = candidates["feature"].to_numpy().view(np.uint64)
    order = np.argsort(cues)
    return (
        cues[order],
        (candidates["toxic"].to_numpy() / (candidates["holders"].to_numpy() + 2))[
            order
        ],
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in split_by_size(
            pc.binary_length(batch["text"]).to_numpy(), MAX_CHUNK_BYTES, MAX_CHUNK_ROWS
        ):
            sentences = _SentenceFeatures(batch["text"][start:stop])
            rows = (
                np.searchsorted(sentences.chunk.offsets, sentences.places, side="right")
                - 1
            )
            encoded = pa.array(sentences.features.view(np.int64)).dictionary_encode()
            codes = encoded.indices.to_numpy().astype(np.int64)
            pair_keys = np.sort(codes * MAX_CHUNK_ROWS + rows)
            feature_idx, row_idx = np.divmod(
                pair_keys[np.diff(pair_keys, prepend=-1) > 0], MAX_CHUNK_ROWS
            )
            is_toxic = batch["label"][start:stop].to_numpy(zero_copy_only=False)[
                row_idx
            ]
            num_features = len(encoded.dictionary)
            doc_counts = [
                np.bincount(x, minlength=num_features)
                for x in (feature_idx[is_toxic], feature_idx)
            ]
            yield pa.record_batch(
                [encoded.dictionary, *doc_counts], ["feature", "toxic", "holders"]
            )


def _build_feature_bags(texts: pa.Array, cues: np.ndarray) -> list[pa.Array]:
    """Return parallel lists of sentence indices and cue indices for the matches in each text."""
    sentences = _SentenceFeatures(texts)
    sentence_idx, cue_idx = sentences.find(cues)
    rows = sentences.spans.rows[sentence_idx]
    lengths = sentences.chunk.per_text(rows)
    sentence_idx_in_text = sentence_idx - np.searchsorted(sentences.spans.rows, rows)
    return [
        to_list_array(sentence_idx_in_text, lengths),
        to_list_array(cue_idx, lengths),
    ]


class _NoisyOrLoss:
    """Negative log-likelihood of labelled bags. It is additive over disjoint sets of bags."""

    def __init__(self, bags: pa.Table):
        bags = bags.combine_chunks()
        self.cue = pc.list_flatten(bags["cues"]).to_numpy().astype(np.int64)
        bag_idx = pc.list_parent_indices(bags["cues"]).to_numpy()
        sentence_keys = bag_idx << 32 | pc.list_flatten(bags["sentences"]).to_numpy()
        is_new_sentence = np.diff(sentence_keys, prepend=-1) > 0
        self.sentence = np.cumsum(is_new_sentence) - 1
        self.bag_of_sentence = bag_idx[is_new_sentence]
        self.toxic = bags["label"].to_numpy().astype(float)

    def __call__(self, weights: np.ndarray, background: float) -> np.ndarray:
        """Return the loss, then its gradient w.r.t. the ``background`` hazard and each weight."""
        logits = np.bincount(
            self.sentence, weights[self.cue], len(self.bag_of_sentence)
        )
        hazard = background + np.bincount(
            self.bag_of_sentence, _logits_to_hazards(logits), len(self.toxic)
        )
        losses, grad_hazard = _label_losses(hazard, self.toxic, 1 - self.toxic)
        grad_logits = grad_hazard[self.bag_of_sentence] * sigmoid(_BIAS + logits)
        grad_weights = np.bincount(self.cue, grad_logits[self.sentence], len(weights))
        return np.concatenate([[losses.sum(), grad_hazard.sum()], grad_weights])


def _label_losses(hazard: np.ndarray, toxic, clean) -> tuple[np.ndarray, np.ndarray]:
    """Return the loss and its derivative at each hazard, given toxic and clean example counts."""
    score = -np.expm1(-hazard)
    return (
        clean * hazard - toxic * np.log(score),
        clean - toxic * np.exp(-hazard) / score,
    )


def _build_loss_fn(
    bags_df: DataFrame, local_pairs: int
) -> Callable[[np.ndarray, float], np.ndarray]:
    """Build the ``_NoisyOrLoss`` over all bags: on the driver if small, otherwise distributed."""
    num_pairs = bags_df.agg(F.sum(array_size("cues"))).first()[0] or 0
    if num_pairs <= local_pairs:
        return _NoisyOrLoss(bags_df.toArrow().sort_by("draw"))
    partitioned_df = bags_df.repartition(
        1 + num_pairs // _PAIRS_PER_TASK, "draw"
    ).sortWithinPartitions("draw")
    partitioned_df = checkpoint(partitioned_df)

    def compute_distributed_loss(weights: np.ndarray, background: float) -> np.ndarray:
        kernel = partial(_partition_loss, weights=weights, background=background)
        partial_sums = partitioned_df.mapInArrow(
            kernel, "place long, amount double"
        ).toArrow()
        return np.bincount(
            partial_sums["place"].to_numpy(),
            partial_sums["amount"].to_numpy(),
            len(weights) + 2,
        )

    return compute_distributed_loss


def _partition_loss(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray, background: float
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's ``_NoisyOrLoss`` output as sparse (index, value) pairs."""
    loss_and_grad = np.zeros(len(weights) + 2)
    for batch in batches:
        loss_and_grad += _NoisyOrLoss(pa.table(batch))(weights, background)
    nonzero_idx = np.flatnonzero(loss_and_grad)
    yield pa.record_batch(
        [nonzero_idx, loss_and_grad[nonzero_idx]], ["place", "amount"]
    )


def _fit_noisy_or(
    loss_fn: Callable[[np.ndarray, float], np.ndarray],
    precisions: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Return the cue weights and leak that maximize the penalized likelihood.

    Weights are squares of the free parameters, which keeps them positive and the penalty smooth.
    Pseudo-counts of 0.5 toxic and 1 clean example without cues keep the leak away from 0 and 1.
    """

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        sqrt_weights = params[:-1]
        background = np.exp(params[-1].clip(-30, 5))
        weights = sqrt_weights**2
        loss_and_grad = loss_fn(weights, background)
        loss, grad_background = loss_and_grad[:2] + _label_losses(
            background, toxic=0.5, clean=1.0
        )
        gradient = np.append(
            2 * sqrt_weights * (loss_and_grad[2:] + penalty),
            background * grad_background,
        )
        return loss + penalty * weights.sum(), gradient

    params = minimize(objective, np.append(precisions, np.log(0.01)), steps=300)
    return params[:-1] ** 2, float(-np.expm1(-np.exp(params[-1])))


def _score_chunk(texts: pa.Array, model: ToxicityModel, threshold: float) -> list:
    sentences = _SentenceFeatures(texts)
    sentence_idx, cue_idx = sentences.find(model.cues)
    matched_sentence_idx, inverse_idx = np.unique(sentence_idx, return_inverse=True)
    spans = sentences.spans[matched_sentence_idx]
    hazards = _logits_to_hazards(np.bincount(inverse_idx, model.weights[cue_idx]))
    scores = 1 - (1 - model.leak) * np.exp(
        -np.bincount(spans.rows, hazards, len(texts))
    )
    is_flagged = scores >= threshold

    sentence_scores = -np.expm1(-hazards)
    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, spans.rows, sentence_scores)
    is_offending = is_flagged[spans.rows] & (
        sentence_scores >= np.minimum(max_scores, threshold)[spans.rows]
    )
    spans = spans[is_offending]
    text_offsets = sentences.chunk.offsets[spans.rows]
    offending_spans = pa.StructArray.from_arrays(
        [
            spans.starts - text_offsets,
            spans.ends - text_offsets,
            sentence_scores[is_offending],
        ],
        ["start", "end", "score"],
    )
    return [
        scores,
        is_flagged,
        to_list_array(offending_spans, sentences.chunk.per_text(spans.rows)),
    ]
