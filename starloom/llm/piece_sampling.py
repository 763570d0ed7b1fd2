"""SentencePiece encoding with sampled segmentations, and lossless decoding.

Implements subword regularization (Kudo, 2018) with forward-filtering backward-sampling. Each
segmentation of a text is a path through a lattice. The forward pass sums the probabilities of all
paths to each position. The backward pass samples pieces from last to first, each in proportion to
the total probability of the paths ending in it. This samples a full segmentation exactly, with
probability proportional to the product of its piece probabilities raised to the power ``alpha``.

No piece can span a character pair that never occurs in the vocabulary, so texts are split at those
positions into fragments (mostly words). A task builds one lattice per distinct fragment and reuses
it for every occurrence. Runs without a split point, such as a single repeated letter, are also
split every ``MAX_FRAGMENT_LENGTH`` characters. This bounds lattice memory and only excludes pieces
that would span those splits.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from starloom.llm.columns import (
    column,
    split_by_size,
    apply_chunked_kernel,
    sanitize_utf8,
    with_struct_fields,
)
from starloom.llm.texts import (
    Spans,
    TextBuffer,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    splitmix64_mix,
)
from starloom.llm.vocabulary import PieceVocabulary

MAX_FRAGMENT_LENGTH = 2048

_CODE_POINT_BITS = 21
_NUM_PAIR_SLOTS = 1 << 20
_MAX_LATTICE_CHARS = 1 << 17


def encode_pieces(
    documents: DataFrame,
    vocabulary: PieceVocabulary,
    key: str = "doc_id",
    text: str = "text",
    alpha: float = 0.5,
    seed: int = 0,
    verify: bool = False,
) -> DataFrame:
    """Add ``piece_ids``, a sampled segmentation of the text, in one pass without a shuffle.

    ``alpha=0`` samples segmentations uniformly, and larger values favour the most likely one.
    Sampling is deterministic given the ``seed``, the row's ``key`` and its text, so results are
    identical across reruns, task retries, partitionings and duplicate rows. A null key is treated
    as a regular value. Use a different seed for each epoch.

    The text is not normalized, and the model's standard leading space is prepended.
    Out-of-vocabulary characters, including U+2581, fall back to their UTF-8 bytes. Null text yields
    null and empty text yields an empty array. With ``verify``, a ``lossless`` column indicates
    whether the ids decode back to the text.
    """
    if len(vocabulary.byte_ids) != 256:
        raise ValueError("Lossless encoding needs a model with byte fallback")
    kernel = partial(
        _encode_chunk, sampler=_PieceSampler(vocabulary, alpha), verify=verify
    )
    schema = "piece_ids array<int>" + (", lossless boolean" if verify else "")
    row_seed = xxhash64(lit(seed).cast("long"), column(key))
    return with_struct_fields(
        documents, apply_chunked_kernel(kernel, schema, sanitize_utf8(text), row_seed)
    )


def decode_pieces(
    df: DataFrame, vocabulary: PieceVocabulary, ids: str = "piece_ids"
) -> DataFrame:
    """Decode an array of piece ids into a ``decoded`` text column, stripping the leading space.

    A null array yields null, and control pieces decode to an empty string. Null ids, unknown ids
    and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def kernel(id_lists: pa.Array) -> list[pa.Array]:
        return [_decode_chunk(id_lists, vocabulary)]

    decoded_df = with_struct_fields(
        df, apply_chunked_kernel(kernel, "decoded binary", column(ids))
    )
    return decoded_df.withColumn("decoded", sanitize_utf8("decoded"))


class _PieceSampler:
    """Segmentation sampler backed by a code point trie and per-piece log weights."""

    def __init__(self, vocabulary: PieceVocabulary, alpha: float):
        self.vocabulary = vocabulary
        self.fallback = len(vocabulary.spellings)
        self.no_piece = len(vocabulary.spellings) + 1
        self.weights = np.full(self.no_piece + 1, -np.inf)
        self.weights[vocabulary.text_ids] = alpha * vocabulary.log_probabilities
        self.weights[self.fallback] = alpha * (vocabulary.log_probabilities.min() - 10)

        edges, node_to_piece, pairs = {}, {}, set()
        for piece_id in vocabulary.text_ids.tolist():
            code_points = list(map(ord, vocabulary.spellings[piece_id].decode()))
            node = 0
            for code_point in code_points:
                node = edges.setdefault(
                    node << _CODE_POINT_BITS | code_point, len(edges) + 1
                )
            node_to_piece[node] = piece_id
            pairs.update(zip(code_points, code_points[1:]))
        self.edges = pd.Index(list(edges), dtype=np.int64)
        self.piece_of_node = np.full(len(edges) + 1, self.no_piece, np.int32)
        self.piece_of_node[list(node_to_piece)] = list(node_to_piece.values())
        self.joins = np.zeros(_NUM_PAIR_SLOTS, bool)
        self.joins[_hash_pairs(*np.array(list(pairs), np.uint32).reshape(-1, 2).T)] = (
            True
        )

    def sample(self, texts: pa.Array, seeds: np.ndarray) -> pa.Array:
        prefixed = pc.binary_join_element_wise("", texts, " ")
        chunk = TextBuffer.of_characters(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )
        fragments = self._fragments(chunk)
        codes, distinct_values = chunk.distinct(fragments)
        representatives = np.zeros(len(distinct_values), np.int64)
        representatives[codes] = np.arange(len(fragments))
        longest_first = np.argsort(-fragments.lengths[representatives], kind="stable")
        distinct_fragments = fragments[representatives[longest_first]]
        lattice_ids = np.argsort(longest_first)[codes]

        # Each character's random number is a hash of the row seed and its position in the text.
        seed_offsets = (seeds - chunk.offsets[:-1])[fragments.rows]
        piece_ending_at = np.full(len(chunk.units), self.no_piece, np.int32)
        for start, stop in split_by_size(
            distinct_fragments.lengths, _MAX_LATTICE_CHARS
        ):
            lattice = _Lattice(self, chunk.units, distinct_fragments[start:stop])
            batch_indices = np.flatnonzero(
                (lattice_ids >= start) & (lattice_ids < stop)
            )
            occurrences = (
                fragments[batch_indices],
                lattice_ids[batch_indices] - start,
                seed_offsets[batch_indices],
            )
            lattice.sample_backward(*occurrences, piece_ending_at)
        return self._id_lists(chunk, piece_ending_at, texts.is_null())

    def _fragments(self, chunk: TextBuffer) -> Spans:
        """Split texts at positions no piece can span. A hash collision only skips a split."""
        is_boundary = np.ones(len(chunk.units) + 1, bool)
        is_boundary[1:-1] = ~self.joins[_hash_pairs(chunk.units[:-1], chunk.units[1:])]
        is_boundary[chunk.offsets] = is_boundary[chunk.offsets[1:] - 1] = True
        boundaries = np.flatnonzero(is_boundary)
        num_parts = -(-np.diff(boundaries) // MAX_FRAGMENT_LENGTH)
        starts = np.repeat(
            boundaries[:-1], num_parts
        ) + MAX_FRAGMENT_LENGTH * concat_ranges(0, num_parts)
        spans = chunk.spans(starts, np.append(starts[1:], boundaries[-1]))
        return spans[spans.ends < chunk.offsets[spans.rows + 1]]

    def _id_lists(
        self, chunk: TextBuffer, piece_ending_at: np.ndarray, null_mask: pa.Array
    ) -> pa.Array:
        """Return each text's piece ids in order, expanding fallback characters to byte ids."""
        positions = np.flatnonzero(piece_ending_at != self.no_piece)
        pieces = piece_ending_at[positions]
        fallback_indices = np.flatnonzero(pieces == self.fallback)
        code_points = chunk.units[positions[fallback_indices]]
        id_counts = np.ones(len(pieces), np.int64)
        id_counts[fallback_indices] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, side="right"
        )
        ids = np.repeat(pieces, id_counts)
        utf8 = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == self.fallback] = self.vocabulary.byte_ids[utf8]
        row_offsets = lengths_to_offsets(id_counts)[
            np.searchsorted(positions, chunk.offsets)
        ]
        return to_list_array(ids, np.diff(row_offsets), null_mask)


class _Lattice:
    """Segmentation lattices for fragments sorted by descending length, one cell per character.

    ``pieces[cell, n]`` is the piece of ``n + 1`` characters that ends at the cell.
    ``chances[cell, n]`` is the cumulative probability that a path to the cell ends in that piece or
    a shorter one.
    """

    def __init__(self, sampler: _PieceSampler, units: np.ndarray, fragments: Spans):
        self.offsets = lengths_to_offsets(fragments.lengths)
        self.pieces = self._match(
            sampler, units[concat_ranges(fragments.starts, fragments.lengths)]
        )
        self.chances = self._filter_forward(sampler.weights, fragments.lengths)

    def _match(self, sampler: _PieceSampler, code_points: np.ndarray) -> np.ndarray:
        """Find matching pieces by traversing the trie from all cells, one character per step."""
        has_next = np.ones(len(code_points), bool)
        has_next[self.offsets[1:] - 1] = False
        cells = np.arange(len(code_points))
        nodes = np.zeros(len(code_points), np.int64)
        by_length = []
        while len(cells):
            nodes = (
                sampler.edges.get_indexer(
                    nodes << _CODE_POINT_BITS | code_points[cells]
                )
                + 1
            )
            by_length.append(np.full(len(code_points), sampler.no_piece, np.int32))
            by_length[-1][cells] = sampler.piece_of_node[nodes]
            active = np.flatnonzero((nodes > 0) & has_next[cells])
            cells, nodes = cells[active] + 1, nodes[active]
        by_length[0][by_length[0] == sampler.no_piece] = sampler.fallback
        return np.stack(by_length).T

    def _filter_forward(self, weights: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        cumulative_probs = np.ones(self.pieces.shape, np.float32)
        # Log of the total weight of all paths to each boundary, including each fragment's start.
        log_forward = np.zeros(len(cumulative_probs) + len(lengths))
        start_boundaries = self.offsets[:-1] + np.arange(len(lengths))
        all_lookbacks = np.arange(self.pieces.shape[1])[:, None]
        for position, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            cells = self.offsets[:num_active] + position
            boundaries = start_boundaries[:num_active] + position
            lookbacks = all_lookbacks[: position + 1]
            scores = (
                log_forward[boundaries - lookbacks]
                + weights[self.pieces.T[: position + 1].take(cells, axis=1)]
            )
            max_score = scores.max(axis=0)
            cumulative_weights = np.exp(scores - max_score).cumsum(axis=0)
            log_forward[boundaries + 1] = max_score + np.log(cumulative_weights[-1])
            cumulative_probs[cells, : len(lookbacks)] = (
                cumulative_weights / cumulative_weights[-1]
            ).T
        return cumulative_probs

    def sample_backward(
        self,
        fragments: Spans,
        lattice_ids: np.ndarray,
        seed_offsets: np.ndarray,
        piece_ending_at: np.ndarray,
    ) -> None:
        """Sample a path per occurrence, writing each piece id at its last character's position."""
        remaining = fragments.lengths
        positions = fragments.ends - 1
        cells = self.offsets[lattice_ids + 1] - 1
        while len(cells):
            draws = (splitmix64_mix(seed_offsets + positions) >> np.uint64(40)).astype(
                np.float32
            ) * 2.0**-24
            length_index = (self.chances.take(cells, axis=0) > draws[:, None]).argmax(
                axis=1
            )
            piece_ending_at[positions] = self.pieces[cells, length_index]
            active = np.flatnonzero(remaining > length_index + 1)
            length = length_index[active] + 1
            seed_offsets = seed_offsets[active]
            remaining = remaining[active] - length
            positions = positions[active] - length
            cells = cells[active] - length


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * np.uint32(1021) + right) & np.uint32(_NUM_PAIR_SLOTS - 1)


def _encode_chunk(
    texts: pa.Array, seeds: pa.Array, sampler: _PieceSampler, verify: bool
) -> list[pa.Array]:
    ids = sampler.sample(texts.cast(pa.string()), seeds.to_numpy())
    if not verify:
        return [ids]
    is_lossless = pc.equal(
        _decode_chunk(ids, sampler.vocabulary), texts.cast(pa.binary())
    )
    return [ids, is_lossless.fill_null(True)]


def _decode_chunk(id_lists: pa.Array, vocabulary: PieceVocabulary) -> pa.Array:
    piece_bytes = pa.array([*vocabulary.spellings, "\ufffd".encode()], pa.binary())
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    replacement_id = len(vocabulary.spellings)
    parts = piece_bytes.take(
        np.where((ids < 0) | (ids > replacement_id), replacement_id, ids)
    )
    lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    joined = pc.binary_join(to_list_array(parts, lengths, id_lists.is_null()), b"")
    without_first_byte = pc.binary_replace_slice(joined, 0, 1, "")
    return pc.if_else(pc.starts_with(joined, " "), without_first_byte, joined)
