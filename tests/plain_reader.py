"""A slow, simple reference parser for landing files, used to verify the distributed reader."""

from __future__ import annotations

import csv
import io
import re
import zipfile
from dataclasses import dataclass
from xml.dom import minidom

import pyarrow.parquet as pq

from starloom.model.schema import FEED_COLUMNS

_NULL_VALUES = {None, "NA", "N/A", "NULL", "NaN"}


@dataclass
class ParsedFile:
    name: str
    feed: str
    year: int
    status: str
    rows: list[dict]

    @property
    def kept(self) -> list[dict]:
        return [row for row in self.rows if _NULL_VALUES.isdisjoint(row.values())]


def read_landing_files(data_dir: str) -> list[ParsedFile]:
    """Parse all landing files and return them sorted by file name."""
    files = pq.read_table(f"{data_dir}/landing_files.parquet").to_pylist()
    return sorted((_read(**file) for file in files), key=lambda file: file.name)


def _read(file_name: str, feed: str, batch_year: int, file_bytes: bytes) -> ParsedFile:
    try:
        header, *records = (_read_csv if file_name.endswith(".csv") else _read_xlsx)(
            file_bytes
        )
    except (csv.Error, ValueError, zipfile.BadZipFile):
        return ParsedFile(file_name, feed, batch_year, "unreadable", [])
    positions = {
        re.sub("[ -]", "_", text.lower()): position
        for position, text in reversed(header.items())
    }
    if not positions.keys() >= set(FEED_COLUMNS[feed]):
        return ParsedFile(file_name, feed, batch_year, "missing_column", [])
    rows = [
        {c: record.get(positions[c]) or None for c in FEED_COLUMNS[feed]}
        for record in records
    ]
    return ParsedFile(file_name, feed, batch_year, "ok", rows)


def parse_csv_records(content: bytes) -> list[list[str]]:
    """Parse records with ``csv.reader``, masking bare CRs so they are not read as line endings."""
    text = re.sub("\r(?!\n)", "\ud800", content.decode("utf-8-sig"))
    records = csv.reader(io.StringIO(text, newline=""), strict=True)
    return [
        [cell.replace("\ud800", "\r") for cell in record]
        for record in records
        if record
    ]


def _read_csv(content: bytes) -> list[dict]:
    return [dict(enumerate(record)) for record in parse_csv_records(content)]


def _read_xlsx(content: bytes) -> list[dict]:
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(node, tag: str) -> str:
        return "".join(
            c.data for item in node.getElementsByTagName(tag) for c in item.childNodes
        )

    targets = {
        relationship.getAttribute(attribute).split("/")[-1]: relationship.getAttribute(
            "Target"
        )
        for relationship in find_elements("_rels/workbook.xml.rels", "Relationship")
        for attribute in ("Id", "Type")
    }
    shared_strings = [
        get_text(item, "t") for item in find_elements(targets["sharedStrings"], "si")
    ]

    def get_cell_value(cell) -> str:
        if cell.getAttribute("t") == "s":
            return shared_strings[int(get_text(cell, "v"))]
        return get_text(cell, "t") or get_text(cell, "v")

    first_sheet_id = find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
    rows = find_elements(targets[first_sheet_id], "row")
    header, *records = (
        {
            re.sub(r"\d", "", c.getAttribute("r")): get_cell_value(c)
            for c in row.getElementsByTagName("c")
        }
        for row in rows
    )
    if rows[0].getAttribute("r") != "1" or not any(header.values()):
        raise ValueError("The first row is empty")
    return [header, *(record for record in records if any(record.values()))]
