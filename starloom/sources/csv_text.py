"""Vectorized parsing of CSV bytes into records and fields.

Records are terminated only by LF or CRLF and may have any number of fields. The Arrow and Spark
readers also treat a lone CR as a terminator, and Arrow rejects records with too few or too many
fields. This parser is used for both whole files and splits of large files.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_QUOTE, _COMMA, _LF, _CR = b'",\n\r'


class CsvChunk:
    """A chunk of complete lines from a UTF-8 CSV file, which may start or end in a quoted field.

    A quote opens a quoted field only at the start of the field and is literal elsewhere. Invalid
    UTF-8 and text after a closing quote raise ``ValueError``. Empty lines are skipped.
    """

    def __init__(self, lines: bytes, begins_quoted: bool = False):
        lines.decode()
        data = np.frombuffer(
            lines if lines.endswith(b"\n") else lines + b"\r\n", np.uint8
        )
        quoted_mask = _compute_quoted_mask(data, begins_quoted)
        self.ends_quoted = bool(quoted_mask[-1])

        field_ends = np.flatnonzero(((data == _COMMA) | (data == _LF)) & ~quoted_mask)
        field_starts = np.append(0, field_ends + 1)[:-1]
        last_fields = np.flatnonzero(data[field_ends] == _LF)
        line_ends = np.minimum(field_ends[last_fields] + 1, len(lines))
        field_ends[last_fields] -= data[field_ends[last_fields] - 1] == _CR

        field_counts = np.diff(last_fields, prepend=-1)
        is_record = (field_counts > 1) | (
            field_ends[last_fields] > field_starts[last_fields]
        )
        self.record_ends = line_ends[is_record]
        self._widths = field_counts[is_record]
        self._firsts = (last_fields - field_counts + 1)[is_record]

        # Reuse the raw bytes as an Arrow string array's data buffer, with fields at odd indices.
        self._is_quoted = data[field_starts] == _QUOTE
        offsets = np.zeros(2 * len(field_starts) + 1, np.int64)
        offsets[1::2], offsets[2::2] = (
            field_starts + self._is_quoted,
            field_ends - self._is_quoted,
        )
        self._is_empty = offsets[1::2] == offsets[2::2]
        self._buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]

    def header(self) -> list[str]:
        """Return the first record, or an empty list if there is none.

        An unquoted lone CR in it raises ``ValueError``, because a file with CR line endings would
        otherwise be parsed as a single header record.
        """
        if not len(self._widths):
            return []
        field_indices = self._firsts[0] + np.arange(self._widths[0])
        names = self._texts(field_indices).to_pylist()
        if any(
            "\r" in name for name in compress(names, ~self._is_quoted[field_indices])
        ):
            raise ValueError("Lines must end in LF or CRLF")
        return names

    def columns(self, positions: Sequence[int]) -> list[pa.Array]:
        """Return the columns at ``positions``, skipping the first record. Empty or missing fields are null."""
        field_counts = self._widths[1:]
        first_fields = self._firsts[1:]
        column_indices = np.array(positions)[:, None]
        field_indices = (
            first_fields + np.minimum(column_indices, field_counts - 1)
        ).ravel()
        values = self._texts(
            field_indices,
            (column_indices >= field_counts).ravel() | self._is_empty[field_indices],
        )
        return [
            values.slice(i * len(field_counts), len(field_counts))
            for i in range(len(positions))
        ]

    def _texts(
        self, field_indices: np.ndarray, null_mask: np.ndarray | None = None
    ) -> pa.Array:
        """Return the unquoted, unescaped string values of the given fields."""
        segments = pa.Array.from_buffers(
            pa.large_string(), 2 * len(self._is_empty), self._buffers
        )
        values = segments.take(pa.array(2 * field_indices + 1, mask=null_mask)).cast(
            pa.string()
        )
        is_quoted = pa.array(self._is_quoted[field_indices])
        unescaped = pc.replace_substring(values.filter(is_quoted), '""', '"')
        return (
            pc.replace_with_mask(values, is_quoted, unescaped)
            if len(unescaped)
            else values
        )


def _compute_quoted_mask(data: np.ndarray, begins_quoted: bool) -> np.ndarray:
    """Return a boolean mask of the bytes inside quoted fields. ``data`` must end in LF.

    An even-length run of quotes leaves the state unchanged. An odd-length run after a separator
    toggles it. Any other odd-length run resets it to unquoted, as the run either closes a field
    or is literal text.
    """
    quote_positions = np.flatnonzero(data == _QUOTE)
    run_starts = quote_positions[np.diff(quote_positions, prepend=-2) > 1]
    run_ends = quote_positions[np.diff(quote_positions, append=len(data) + 1) > 1] + 1
    is_odd = (run_ends - run_starts) % 2 == 1
    follows_separator = (data[run_starts - 1] == _COMMA) | (data[run_starts - 1] == _LF)

    toggle_counts = np.cumsum(is_odd & follows_separator) + begins_quoted
    toggle_counts -= np.maximum.accumulate(
        np.where(is_odd & ~follows_separator, toggle_counts, 0)
    )
    in_quotes = np.append(begins_quoted, toggle_counts % 2 == 1)

    closing_run_ends = run_ends[~in_quotes[1:] & (in_quotes[:-1] | follows_separator)]
    next_bytes = data[closing_run_ends]
    if not np.all(
        (next_bytes == _COMMA) | (data[closing_run_ends + (next_bytes == _CR)] == _LF)
    ):
        raise ValueError("Text follows a closing quote")
    return np.repeat(in_quotes, np.diff(run_starts, prepend=0, append=len(data)))
