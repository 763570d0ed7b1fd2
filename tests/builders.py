"""Builders for test rows, tables and files. All data is synthetic."""

from __future__ import annotations

import csv
import datetime
import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starloom.model import schema
from starloom.sources.tables import Table

OPEN_END_DATE = datetime.date(9999, 12, 31)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def year_start(year: int) -> datetime.date:
    return datetime.date(year, 1, 1)


def report(src_seq: int, batch_year: int = 2020, **overrides) -> dict:
    """Build a raw cost report with valid defaults and optional column overrides."""
    return {
        **dict.fromkeys(schema.AMOUNT_COLUMNS, "100"),
        "src_seq": src_seq,
        "batch_year": batch_year,
        "provider_ccn": 1,
        "hospital_name": "MERCY",
        "state_code": "AL",
        "county": "HOUSTON",
        "city": "DOTHAN",
        "rural_versus_urban": "U",
        "medicare_cbsa_number": "20020",
        "cost_to_charge_ratio": "0.5",
        "fiscal_year_begin_date": f"01/01/{batch_year}",
        "fiscal_year_end_date": f"12/31/{batch_year}",
        **overrides,
    }


def make_wage_row(src_seq: int, batch_year: int = 2020, **overrides) -> dict:
    """Build a raw wage row with valid defaults and optional column overrides."""
    return {
        **dict.fromkeys(schema.WAGE_NUMERIC_COLUMNS, "10"),
        "src_seq": src_seq,
        "batch_year": batch_year,
        "naics": "000000",
        "naics_title": "All industries",
        "area_type": "2",
        "area_title": "Alabama",
        "prim_state": "AL",
        "own_code": "1",
        "occ_code": "00-0000",
        "occ_title": "All Occupations",
        **overrides,
    }


def make_arrow_table(table: Table, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()
    )
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(
    spark: SparkSession, table: Table | str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Build a DataFrame from mappings or tuples, given a table or DDL such as ``a int, b date``."""
    if isinstance(table, str):
        table = Table("rows", dict(column.split() for column in table.split(",")))
    return spark.createDataFrame(make_arrow_table(table, rows))


def make_records_with_header(
    columns: Sequence[str], rows: Iterable[Mapping]
) -> list[list]:
    """Return a header formatted as in the source files, followed by each row's values."""
    header = [
        name.replace("d_alone", "d-alone").replace("_", " ").title() for name in columns
    ]
    return [header, *([row.get(name) for name in columns] for row in rows)]


def make_csv_bytes(
    records: Iterable[Sequence], newline: str = "\n", bom: bool = False
) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=newline).writerows(records)
    return buffer.getvalue().encode("utf-8-sig" if bom else "utf-8")


def make_xlsx_bytes(records: Iterable[Sequence], shared: bool = True) -> bytes:
    """Build an XLSX workbook using shared or inline strings. Cells that are None are omitted."""
    shared_strings: dict[str, int] = {}

    def render_cell(ref: str, value: object) -> str:
        text = f'<t xml:space="preserve">{escape(str(value), {chr(13): "&#13;"})}</t>'
        if shared:
            return f'<c r="{ref}" t="s"><v>{shared_strings.setdefault(text, len(shared_strings))}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is>{text}</is></c>'

    rows = []
    for row_number, record in enumerate(records, 1):
        refs = (f"{_column_letters(index)}{row_number}" for index in range(len(record)))
        cells = (
            render_cell(ref, value)
            for ref, value in zip(refs, record)
            if value is not None
        )
        rows.append(f'<row r="{row_number}">{"".join(cells)}</row>')
    return make_workbook_from_xml(
        "".join(rows), "".join(f"<si>{text}</si>" for text in shared_strings)
    )


def make_workbook_from_xml(
    rows_xml: str, strings_xml: str = "", sheet_target: str = "sheets/b.xml"
) -> bytes:
    """Build a workbook whose first sheet is stored second, after a sheet that must be ignored."""

    def render_relationships(*targets: tuple[str, str]) -> str:
        items = (
            f'<Relationship Id="rId{rel_id}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in enumerate(targets, 1)
        )
        return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(items)}</Relationships>'

    def render_sheet(rows: str) -> str:
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'

    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><sheets>'
        '<sheet name="Figures" sheetId="7" r:id="rId2"/>'
        '<sheet name="About" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "sheets/a.xml"),
            ("worksheet", sheet_target),
            ("sharedStrings", "text.xml"),
        ),
        "xl/sheets/a.xml": render_sheet('<row r="1"><c r="A1"><v>1</v></c></row>'),
        "xl/sheets/b.xml": render_sheet(rows_xml),
        "xl/text.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, xml in parts.items():
            package.writestr(name, xml)
    return buffer.getvalue()


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )
