"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

The automaton is LinMaxMatch from Song et al., "Fast WordPiece Tokenization" (2021). It traverses a
trie of the vocabulary. When the next byte has no edge, longest-match-first would emit some pieces
and continue with the remaining suffix of the bytes read. Both depend only on the trie node, so each
node stores a failure link to the node for that suffix and, since only counts are needed, the number
of pieces popped. No byte is read twice.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.columns import apply_chunked_kernel, sanitize_utf8, with_struct_fields
from starloom.llm.texts import TextBuffer
from starloom.llm.vocabulary import PieceVocabulary

_ROOT, _DEAD = 0, -1

# Limits for the per-task cache of piece counts by word.
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_BYTES = 40


class LongestMatchAutomaton:
    """A trie of vocabulary pieces, where word-initial pieces have a leading space."""

    def __init__(self, pieces: Iterable[bytes]):
        pieces = set(pieces)
        prefixes = {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
        node_by_prefix = {b"": _ROOT}
        self._edges = {}
        self._failures = [_DEAD]
        self._pops = [0]
        # Failure links point to shorter prefixes, so create the nodes in order of prefix length.
        for prefix in sorted(prefixes, key=lambda prefix: (len(prefix), prefix)):
            parent = node_by_prefix[prefix[:-1]]
            byte = prefix[-1]
            if prefix in pieces:
                failure, pops = _ROOT, 1
            else:
                failure, pops = self._read(
                    self._failures[parent], [byte], self._pops[parent]
                )
            node_by_prefix[prefix] = self._edges[parent << 8 | byte] = len(self._pops)
            self._failures.append(failure)
            self._pops.append(pops)

    @classmethod
    def of_word_pieces(
        cls, pieces: Iterable[str], subword_prefix: str = "##"
    ) -> LongestMatchAutomaton:
        """Build from a WordPiece list whose continuation pieces start with ``subword_prefix``."""
        normalized = (
            p.removeprefix(subword_prefix) if p.startswith(subword_prefix) else f" {p}"
            for p in pieces
            if p
        )
        return cls(piece.encode() for piece in normalized)

    @classmethod
    def of_sentencepiece(cls, vocabulary: PieceVocabulary) -> LongestMatchAutomaton:
        """Build from a SentencePiece model. With byte fallback, no word is out of vocabulary."""
        return cls(
            vocabulary.spellings[piece_id]
            for piece_id in (*vocabulary.text_ids, *vocabulary.byte_ids)
        )

    def count(self, word: bytes) -> int:
        """Return the word's longest-match-first piece count, or 0 if it cannot be tokenized."""
        node, num_pieces = self._read(_ROOT, b" " + word, 0)
        while node > _ROOT:
            node, num_pieces = self._failures[node], num_pieces + self._pops[node]
        return num_pieces if node == _ROOT else 0

    def _read(self, node: int, data: Iterable[int], num_popped: int) -> tuple[int, int]:
        """Consume ``data`` from ``node`` and return the final node and the total pieces popped."""
        get_child = self._edges.get
        failures = self._failures
        pops = self._pops
        for byte in data:
            while not (child := get_child(node << 8 | byte)):
                if node == _DEAD:
                    return _DEAD, 0
                node, num_popped = failures[node], num_popped + pops[node]
            node = child
        return node, num_popped


def count_tokens(
    documents: DataFrame, automaton: LongestMatchAutomaton, text: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` columns, in one pass without a shuffle.

    Words are split on ASCII whitespace, which produces no tokens, and are tokenized without
    normalization or a length limit. An out-of-vocabulary word counts as one token and is included
    in ``n_unknown``. All three are 0 for a null or empty text. Duplicate rows are each counted.
    """
    kernel = partial(_count_chunk_tokens, known=_PieceCountCache(automaton))
    schema = "n_words long, n_tokens long, n_unknown long"
    return with_struct_fields(
        documents, apply_chunked_kernel(kernel, schema, sanitize_utf8(text))
    )


class _PieceCountCache(dict):
    """Cache of piece counts by word, populated on first access and cleared when full."""

    def __init__(self, automaton: LongestMatchAutomaton):
        self._automaton = automaton

    def __missing__(self, word: bytes) -> int:
        count = self._automaton.count(word)
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = count
        return count


def _count_chunk_tokens(texts: pa.Array, known: _PieceCountCache) -> list[np.ndarray]:
    chunk = TextBuffer.of_bytes(texts)
    words = chunk.runs(chunk.in_word())
    codes, dictionary = chunk.distinct(words)
    distinct_words = dictionary.to_numpy(zero_copy_only=False)
    piece_counts = np.fromiter(
        map(known.__getitem__, distinct_words), np.int64, len(distinct_words)
    )[codes]
    return [
        chunk.per_text(words.rows),
        chunk.per_text(words.rows, np.maximum(piece_counts, 1)),
        chunk.per_text(words.rows[piece_counts == 0]),
    ]
