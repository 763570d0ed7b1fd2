"""Turning the bytes of one CSV or XLSX file into cells, inside a task."""

from __future__ import annotations

import codecs
import io
import posixpath
import zipfile
import zlib
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import numpy as np
import pyarrow as pa

from starloom.sources.csv_text import CsvChunk

OK = "ok"
UNREADABLE = "unreadable"
MISSING_COLUMN = "missing_column"

_ROWS_PER_BATCH = 10_000

# A file's status, and its cells as blocks of one array per column.
DecodedFile = tuple[str, list[list[pa.Array]]]

# What the readers below raise on bytes that aren't in their format.
_FORMAT_ERRORS = (
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
    zipfile.BadZipFile,
    zlib.error,
)


def decode_batches(
    batches: Iterable[pa.RecordBatch], labels: Sequence[str], columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """For each file, yield a row 0 with its ``status`` and its data rows from ``row_no`` 1.

    Every row repeats its file's ``labels``. A later part of a file has a ``first_row_no``, and
    yields only data rows.
    """
    names = [*labels, "status", "row_no", *columns]
    status_row = [pa.nulls(1, pa.string())] * len(columns)
    for batch in batches:
        for file in batch.to_struct_array():
            name = file["file_name"].as_py()
            row_no = file["first_row_no"].as_py() or 0
            status, blocks = decode_file(name, file["file_bytes"].as_py(), columns)
            constants = [*(file[label] for label in labels), status]
            for cells in blocks if row_no else [status_row, *blocks]:
                size = len(cells[0])
                numbers = pa.array(np.arange(row_no, row_no + size))
                repeated = (pa.repeat(constant, size) for constant in constants)
                yield pa.record_batch([*repeated, numbers, *cells], names)
                row_no += size


def decode_file(file_name: str, content: bytes, columns: Sequence[str]) -> DecodedFile:
    """A file's status and its cells of the given columns. Damage anywhere voids the file."""
    try:
        return (_decode_csv if file_name.endswith(".csv") else _decode_sheet)(
            content, columns
        )
    except _FORMAT_ERRORS:
        return UNREADABLE, []


def column_name(header: str) -> str:
    """The column that a header supplies: lower case, with spaces and hyphens as underscores."""
    return header.lower().replace(" ", "_").replace("-", "_")


def _decode_csv(content: bytes, columns: Sequence[str]) -> DecodedFile:
    text = CsvChunk(content.removeprefix(codecs.BOM_UTF8))
    if text.ends_quoted:
        return UNREADABLE, []
    status, places = _resolve_column_indices(text.header(), columns)
    return status, [text.columns(places)] if places else []


def _decode_sheet(content: bytes, columns: Sequence[str]) -> DecodedFile:
    rows = _iter_sheet_rows(content)
    status, places = _resolve_column_indices(next(rows, []), columns)
    if not places:
        deque(rows, maxlen=0)  # Damage further on takes precedence.
    blocks = []
    while block := list(islice(filter(any, rows), _ROWS_PER_BATCH)):
        blocks.append([_extract_column(block, place) for place in places])
    return status, blocks


def _resolve_column_indices(
    header: Sequence[str], columns: Sequence[str]
) -> tuple[str, list[int]]:
    """The status that a header gives its file and, if that is ok, where the columns are."""
    names = [column_name(cell) for cell in header]
    if not set(columns) <= set(names):
        return MISSING_COLUMN if any(names) else UNREADABLE, []
    return OK, [names.index(name) for name in columns]


def _iter_sheet_rows(content: bytes) -> Iterator[list[str]]:
    """Row 1 of a workbook's first sheet and the later rows that it stores; absent cells are ''."""
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        book = _read_relationships(package, "", "Type")["officeDocument"]
        first, *_ = _iter_child_elements(package, book, "*/{*}sheets")
        attributes = {name.rpartition("}")[2]: value for name, value in first.items()}
        sheet = _read_relationships(package, book, "Id")[attributes["id"]]
        strings = _read_relationships(package, book, "Type").get("sharedStrings")
        shared = (
            [_extract_text(item) for item in _iter_child_elements(package, strings)]
            if strings
            else []
        )
        for index, row in enumerate(
            _iter_child_elements(package, sheet, "*/{*}sheetData")
        ):
            if index == 0 and int(row.get("r", 1)) > 1:
                yield []
            yield _parse_row_cells(row, shared)


def _extract_column(records: list[list[str]], place: int) -> pa.Array:
    cells = [
        record[place] or None if place < len(record) else None for record in records
    ]
    return pa.array(cells, pa.string())


def _read_relationships(package: zipfile.ZipFile, part: str, by: str) -> dict[str, str]:
    """The parts that a part refers to, by relationship ``Id`` or by the last word of ``Type``."""
    folder, name = posixpath.split(part)
    links = _iter_child_elements(
        package, posixpath.join(folder, "_rels", f"{name}.rels")
    )
    targets = {
        link.attrib[by].rpartition("/")[2]: link.attrib["Target"] for link in links
    }
    return {
        label: posixpath.normpath(posixpath.join(folder, target)).lstrip("/")
        for label, target in targets.items()
    }


def _iter_child_elements(
    package: zipfile.ZipFile, part: str, path: str = "*"
) -> Iterator[Element]:
    """Stream the children of a part's element at ``path``, letting go of each once it is whole."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with package.open(part) as stream:
        while block := stream.read(1 << 16):
            parser.feed(block)
            for parent in document.findall(path):
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.findall(f"{path}/*")


def _parse_row_cells(row: Element, shared: list[str]) -> list[str]:
    namespace = row.tag.removesuffix("row")
    value = namespace + "v"
    cells: list[str] = []
    for cell in row.findall(namespace + "c"):
        kind = cell.get("t")
        text = cell.findtext(value, "")
        if kind == "inlineStr":
            text = "".join(map(_extract_text, cell.findall(namespace + "is")))
        elif kind == "s" and text:
            text = shared[int(text)]
        elif kind == "b" and text:
            text = "FALSE" if text == "0" else "TRUE"
        number = (
            _parse_column_number(cell.get("r", "").rstrip("0123456789"))
            or len(cells) + 1
        )
        cells += [""] * (number - len(cells))
        cells[number - 1] = text
    return cells


def _extract_text(item: Element) -> str:
    """The text of a string item, plain or in formatted runs, without phonetic hints."""
    namespace = item.tag[: item.tag.rfind("}") + 1]
    text = item.findtext(namespace + "t", "")
    for run in item.findall(namespace + "r"):
        text += run.findtext(namespace + "t", "")
    return text


def _parse_column_number(letters: str) -> int:
    """A sheet column counted from 1: ``AB`` gives 28, and no letters give 0."""
    if len(letters) > 3:
        raise ValueError(f"Not a column: {letters}")
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) % 32
    return number
