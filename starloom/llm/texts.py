"""Flat-array representation of a chunk of texts, for vectorized word processing."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# All word counts define a word as a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

CHAR_CLASS_NAMES = (
    "lower",
    "upper",
    "caseless",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "other",
)
LOWER, UPPER, CASELESS, DIGIT, SPACE, PUNCTUATION, SYMBOL, OTHER = range(
    len(CHAR_CLASS_NAMES)
)


def _build_char_class_table() -> np.ndarray:
    """Build the character class lookup table for code points up to U+20000.

    Nearly all code points in use beyond that are ideographs.
    """
    class_by_category = {
        "Ll": LOWER,
        "Lu": UPPER,
        "Lt": UPPER,
        "L": CASELESS,
        "M": CASELESS,
        "N": DIGIT,
    }
    class_by_category |= {"Z": SPACE, "P": PUNCTUATION, "S": SYMBOL, "C": OTHER}
    categories = (
        unicodedata.category(chr(code_point)) for code_point in range(0x20001)
    )
    table = np.array(
        [class_by_category.get(c, class_by_category[c[0]]) for c in categories],
        np.uint8,
    )
    table[list(b"\t\n\v\f\r")] = SPACE
    # Unicode classifies these as punctuation, but they are not used as punctuation in prose.
    table[list(b"#%&*@\\_{}")] = SYMBOL
    return table


_CHAR_CLASS_TABLE = _build_char_class_table()
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class Spans:
    """Sorted index ranges into a chunk's code units, each with the row index of its text."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, index: np.ndarray) -> Spans:
        return Spans(self.starts[index], self.ends[index], self.rows[index])

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts


@dataclass(frozen=True)
class TextBuffer:
    """Newline-terminated texts concatenated as bytes or code points. Nulls are treated as empty.

    Text ``i``, including its trailing newline, is ``units[offsets[i]:offsets[i + 1]]``.
    """

    units: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> TextBuffer:
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        return cls(
            np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1]), offsets
        )

    @classmethod
    def of_characters(cls, texts: pa.Array) -> TextBuffer:
        utf32_bytes = cls.of_bytes(texts).units.tobytes().decode().encode("utf-32-le")
        lengths = pc.utf8_length(texts).fill_null(0).to_numpy() + 1
        return cls(np.frombuffer(utf32_bytes, "<u4"), lengths_to_offsets(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def classes(self) -> np.ndarray:
        """Return the character class of each code point, as an index into ``CHAR_CLASS_NAMES``."""
        return _CHAR_CLASS_TABLE.take(self.units, mode="clip")

    def in_word(self) -> np.ndarray:
        """Return a boolean mask of the code units that match ``WORD_PATTERN``."""
        return (self.units != 0x20) & ((self.units < 0x09) | (self.units > 0x0D))

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal spans where ``mask`` is true. The mask must be false at newlines."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        return self.spans(boundaries[0::2], boundaries[1::2])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        counts = np.diff(np.searchsorted(starts, self.offsets))
        return Spans(starts, ends, np.repeat(np.arange(len(self)), counts))

    def per_text(
        self, rows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count each text's occurrences in ``rows``, or sum their integer ``weights`` if given."""
        return np.bincount(rows, weights, len(self)).astype(np.int64)

    def distinct(self, spans: Spans) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode non-overlapping spans, returning a code per span and each code's bytes.

        Contents are compared in full, so spans with different contents never share a code.
        """
        if not len(spans):
            return np.zeros(0, np.int64), pa.array([], pa.large_binary())
        byte_offsets = (
            np.stack([spans.starts, spans.ends], axis=1).ravel() * self.units.itemsize
        )
        buffers = [
            None,
            pa.py_buffer(byte_offsets.astype(np.int64)),
            pa.py_buffer(self.units),
        ]
        spans_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(byte_offsets) - 1, buffers
        )
        encoded = spans_and_gaps.take(
            np.arange(0, len(byte_offsets), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


class SpanHasher:
    """Polynomial rolling hash that uses prefix sums to hash any span in constant time."""

    def __init__(self, units: np.ndarray):
        self._inverse_powers = np.full(
            len(units) + 1, _HASH_BASE_INVERSE, np.uint64
        ).cumprod()
        self._sums = np.zeros(len(units) + 1, np.uint64)
        terms = np.full(len(units), _HASH_BASE, np.uint64).cumprod()
        terms *= units + np.uint32(1)
        terms.cumsum(out=self._sums[1:])

    def __call__(
        self, starts: np.ndarray, ends: np.ndarray, salt: int = 0
    ) -> np.ndarray:
        """Return a 64-bit hash per span. Different salts give unrelated hashes."""
        polynomial = (self._sums[ends] - self._sums[starts]) * self._inverse_powers[
            starts
        ]
        return splitmix64_mix(polynomial + np.uint64(salt << 32))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray, null_mask=None
) -> pa.Array:
    """Split ``values`` by ``lengths`` into an Arrow list array, null where ``null_mask`` is set."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values, mask=null_mask
    )
