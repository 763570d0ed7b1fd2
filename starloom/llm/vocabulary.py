"""Load the vocabulary of a trained SentencePiece model."""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import sentencepiece

# SentencePiece encodes a space as this character.
SPACE_MARK = "\u2581"


@dataclass(frozen=True, eq=False)
class PieceVocabulary:
    """The vocabulary of a SentencePiece model.

    ``spellings`` holds the UTF-8 bytes of each token id. ``text_ids`` lists the ids of the normal
    pieces, and ``log_probabilities`` is aligned with it. ``byte_ids`` holds the ids of the 256
    byte-fallback tokens, or is empty if the model has no byte fallback.
    """

    spellings: tuple[bytes, ...]
    text_ids: np.ndarray
    log_probabilities: np.ndarray
    byte_ids: np.ndarray


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def read_sentencepiece(path: str) -> PieceVocabulary:
    """Load the vocabulary from a ``.model`` file, which only needs to be readable on the driver.

    Unigram scores are already log probabilities. BPE scores only rank the merges, most frequent
    first, so BPE probabilities are estimated from the ranks using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    token_bytes, text_ids, byte_to_id = [], [], {}
    for token_id in range(model.get_piece_size()):
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            token_bytes.append(bytes([int(piece.strip("<>"), 16)]))
            byte_to_id[token_bytes[-1]] = token_id
        elif model.is_unknown(token_id):
            token_bytes.append("\ufffd".encode())
        elif model.is_control(token_id) or model.is_unused(token_id):
            token_bytes.append(b"")
        else:
            token_bytes.append(piece.replace(SPACE_MARK, " ").encode())
            text_ids.append(token_id)

    scores = np.array(model.get_score(text_ids))
    if np.all(scores == scores.round()):
        ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
        scores = -np.log(ranks * (1 / ranks).sum())
    byte_ids = np.array(
        [token_id for _, token_id in sorted(byte_to_id.items())], np.int32
    )
    return PieceVocabulary(
        tuple(token_bytes), np.array(text_ids, np.int32), scores, byte_ids
    )
