"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link.

Implements McCullagh's proportional odds model (1980). A single weight vector over hashed text
features gives each document a latent score, and ordered thresholds divide that scale into grades:

    P(grade >= k) = sigmoid(score - threshold of k)

All ratings therefore train the same weights, and the tail probabilities are monotonic in k.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.llm.columns import apply_chunked_kernel, sanitize_utf8, with_struct_fields
from starloom.llm.texts import (
    DIGIT,
    SPACE,
    SpanHasher,
    TextBuffer,
    to_list_array,
    lengths_to_offsets,
    splitmix64_mix,
)
from starloom.llm.training import sample_labelled_documents, minimize, sigmoid, softplus

_RESULT_SCHEMA = """expected_grade double, tail_probability double, kept boolean,
    grade_probabilities array<double>"""


@dataclass(frozen=True, eq=False)
class GradeModel:
    """Ordinal model: ascending ``grades``, a threshold per grade after the first, shared ``weights``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray


def fit_grade_model(
    documents: DataFrame,
    ratings: DataFrame,
    grade: str = "grade",
    key: str = "doc_id",
    text: str = "text",
    max_rows: int = 10_000,
    max_bytes: int = 20 << 20,
    hash_bits: int = 17,
    penalty: float = 0.05,
) -> GradeModel:
    """Fit a model on documents with an integer ``grade`` in ``ratings``, where higher is better.

    Training data comes from ``sample_labelled_documents``, capped at ``max_rows`` and
    ``max_bytes``, and features are extracted in Spark from the text alone. The fit maximizes the
    likelihood with an L2 ``penalty`` on the ``2 ** hash_bits`` weights. The model only covers
    grades present in the sample. A document with conflicting ratings contributes one example per
    distinct grade.
    """
    sample_df = sample_labelled_documents(
        documents, ratings, grade, key, text, max_rows, max_bytes
    )
    kernel = partial(_to_sparse_vectors, size=1 << hash_bits)
    vectors = apply_chunked_kernel(
        kernel, "slots array<int>, values array<float>", col("text")
    )
    examples = (
        with_struct_fields(sample_df, vectors).drop("text").toArrow().sort_by("draw")
    )
    grades, levels = np.unique(examples["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return GradeModel(grades, np.zeros(0), np.zeros(1 << hash_bits, np.float32))
    return GradeModel(
        grades, *_fit_cumulative_link(examples, levels, 1 << hash_bits, penalty)
    )


def grade_documents(
    documents: DataFrame,
    model: GradeModel,
    min_grade: int,
    min_probability: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add each document's predicted grade and whether it passes the quality threshold.

    ``grade_probabilities`` is aligned with ``model.grades``, and ``expected_grade`` is the mean of
    that distribution. ``tail_probability`` is P(grade >= ``min_grade``), and ``kept`` is true when
    it is at least ``min_probability``. Null or empty text has a latent score of 0. A model fitted
    on no ratings returns null predictions and keeps every row. Rows are scored independently, in
    one pass without a shuffle, so duplicate rows get identical results.
    """
    kernel = partial(
        _predict_grades,
        model=model,
        min_grade=min_grade,
        min_probability=min_probability,
    )
    return with_struct_fields(
        documents, apply_chunked_kernel(kernel, _RESULT_SCHEMA, sanitize_utf8(text))
    )


def _extract_features(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed text features as a sparse COO matrix of (rows, feature indices, values).

    There are three feature groups: lowercased tokens (words and runs of symbols), word shapes (such
    as uppercase, lowercase, punctuation), and token repetition frequency. Values are square roots
    of relative frequencies, so each group has unit L2 norm regardless of text length.
    """
    lowercased = TextBuffer.of_characters(pc.utf8_lower(texts))
    classes = TextBuffer.of_characters(texts).classes()

    def count_features(
        rows: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = np.sort(rows * size + (hashes.view(np.int64) & (size - 1)))
        group_starts = np.flatnonzero(np.diff(keys, prepend=-1))
        return *np.divmod(keys[group_starts], size), np.diff(
            group_starts, append=len(keys)
        )

    hasher = SpanHasher(lowercased.units)
    token_spans = lowercased.runs(classes <= DIGIT), lowercased.runs(classes > SPACE)
    token_features = count_features(
        np.concatenate([spans.rows for spans in token_spans]),
        np.concatenate([hasher(spans.starts, spans.ends) for spans in token_spans]),
    )

    is_run_start = np.diff(classes, prepend=SPACE) != 0
    is_run_start[lowercased.offsets[1:] - 1] = True
    shape_buffer = TextBuffer(
        classes[is_run_start], lengths_to_offsets(is_run_start)[lowercased.offsets]
    )
    words = shape_buffer.runs(shape_buffer.units != SPACE)
    shape_features = count_features(
        words.rows, SpanHasher(shape_buffer.units)(words.starts, words.ends, salt=1)
    )

    rows, _, counts = token_features
    frequencies = counts / lowercased.per_text(rows, counts)[rows]
    frequency_bins = np.where(counts > 1, np.ceil(-np.log2(frequencies)), -1).astype(
        np.int64
    )
    repetition_features = count_features(
        np.repeat(rows, counts), np.repeat(splitmix64_mix(frequency_bins), counts)
    )

    feature_groups = [
        (rows, indices, np.sqrt(counts / lowercased.per_text(rows, counts)[rows]))
        for rows, indices, counts in (
            token_features,
            shape_features,
            repetition_features,
        )
    ]
    return tuple(np.concatenate(parts) for parts in zip(*feature_groups))


def _to_sparse_vectors(texts: pa.Array, size: int) -> list[pa.Array]:
    rows, indices, values = _extract_features(texts, size)
    order = np.argsort(rows, kind="stable")
    lengths = np.bincount(rows, minlength=len(texts))
    return [
        to_list_array(indices[order], lengths),
        to_list_array(values[order].astype(np.float32), lengths),
    ]


def _fit_cumulative_link(
    examples: pa.Table, levels: np.ndarray, size: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit thresholds and weights. Threshold gaps are fitted in log space to enforce ordering."""
    lengths = pc.list_value_length(examples["slots"]).to_numpy()
    indices = pc.list_flatten(examples["slots"]).to_numpy()
    values = pc.list_flatten(examples["values"]).to_numpy()
    nonempty_rows = np.flatnonzero(lengths)
    starts = lengths_to_offsets(lengths)[nonempty_rows]
    num_thresholds = levels.max()

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum([params[0], *np.exp(params[1:num_thresholds].clip(-20, 20))])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[num_thresholds:]
        thresholds = compute_thresholds(params)
        scores = np.zeros(len(levels))
        scores[nonempty_rows] = np.add.reduceat(weights.take(indices) * values, starts)
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower_margin = scores - bounds[levels]
        upper_margin = bounds[levels + 1] - scores
        # Factor sigmoid(lower_margin) - sigmoid(-upper_margin) to avoid catastrophic cancellation.
        gap_factor = -np.expm1(bounds[levels] - bounds[levels + 1])
        loss = (
            softplus(-lower_margin) + softplus(-upper_margin) - np.log(gap_factor)
        ).sum()

        grad_lower = sigmoid(-lower_margin) + 1 / gap_factor - 1
        grad_upper = -sigmoid(-upper_margin) - 1 / gap_factor + 1
        grad_bounds = np.bincount(levels, grad_lower, num_thresholds + 2) + np.bincount(
            levels + 1, grad_upper
        )
        grad_threshold_params = np.cumsum(grad_bounds[num_thresholds:0:-1])[
            ::-1
        ] * np.append(1, np.diff(thresholds))
        grad_entries = np.repeat(-grad_lower - grad_upper, lengths)
        grad_entries *= values
        grad_weights = np.bincount(indices, grad_entries, size) + penalty * weights
        return loss + penalty * weights @ weights / 2, np.concatenate(
            [grad_threshold_params, grad_weights]
        )

    empirical_cdf = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    initial_thresholds = np.log(empirical_cdf / (1 - empirical_cdf))
    initial_params = np.concatenate(
        [initial_thresholds[:1], np.log(np.diff(initial_thresholds)), np.zeros(size)]
    )
    params = minimize(objective, initial_params, steps=100, tolerance=1e-5)
    return compute_thresholds(params), params[num_thresholds:].astype(np.float32)


def _predict_grades(
    texts: pa.Array, model: GradeModel, min_grade: int, min_probability: float
) -> list:
    if not len(model.grades):
        nulls = pa.nulls(len(texts))
        return [nulls, nulls, np.ones(len(texts), bool), nulls]
    rows, indices, values = _extract_features(texts, len(model.weights))
    scores = np.bincount(rows, model.weights[indices] * values, len(texts))
    tail_probs = sigmoid(
        scores[:, None] - np.concatenate([[-np.inf], model.thresholds, [np.inf]])
    )
    grade_probs = tail_probs[:, :-1] - tail_probs[:, 1:]
    pass_prob = tail_probs[:, np.searchsorted(model.grades, min_grade)]
    lengths = np.full(len(texts), len(model.grades))
    expected_grade = (grade_probs * model.grades).sum(axis=1)
    return [
        expected_grade,
        pass_prob,
        pass_prob >= min_probability,
        to_list_array(grade_probs.ravel(), lengths),
    ]
