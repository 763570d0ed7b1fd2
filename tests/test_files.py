"""Tests for CSV and XLSX decoding. All malformed files are synthetic."""

import csv
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.sources.decoding import decode_file
from starloom.sources.files import read_files, scan_files, scan_folder
from tests.builders import make_csv_bytes, make_workbook_from_xml, make_xlsx_bytes
from tests.helpers import collect_sorted_rows
from tests.plain_reader import parse_csv_records

CELL_STRATEGY = st.text(
    st.sampled_from('ab ,"\n\r<&é\U0001f9ea'), min_size=1, max_size=6
)
HEADER_CELLS_XML = '<c t="str"><v>a</v></c><c t="str"><v>b</v></c>'


def decoded(file_name, content, columns=("a", "b")):
    status, batches = decode_file(file_name, content, columns)
    return status, [
        row
        for arrays in batches
        for row in zip(*(array.to_pylist() for array in arrays))
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(CELL_STRATEGY, st.none() | CELL_STRATEGY)), st.booleans())
def test_round_trip_preserves_cell_values(rows, flag):
    records = [("A", "B"), *rows]
    assert decoded("f.csv", make_csv_bytes(records, "\r\n", bom=flag)) == ("ok", rows)
    assert decoded("f.xlsx", make_xlsx_bytes(records, shared=flag)) == ("ok", rows)


def test_headers_match_by_normalized_name_using_first_duplicate():
    content = b"Other,Stand-Alone X,A,stand_alone x\n1,2,3,4\n"
    assert decoded("f.csv", content, ["a", "stand_alone_x"]) == ("ok", [("3", "2")])


def test_handles_short_long_and_empty_records():
    content = b'\na,b\n1\n\n1,2,3\n"",\n 007 ,NA\n5" pipe,x'
    expected = [
        ("1", None),
        ("1", "2"),
        (None, None),
        (" 007 ", "NA"),
        ('5" pipe', "x"),
    ]
    assert decoded("f.csv", content) == ("ok", expected)


def test_bare_carriage_return_is_not_a_line_ending():
    content = b'a,b\r\n1,MER\rCY\n\r\r\n"\r",x\r'
    assert decoded("f.csv", content) == (
        "ok",
        [("1", "MER\rCY"), ("\r", None), ("\r", "x\r")],
    )


@settings(deadline=None, database=None, max_examples=1_000)
@given(st.text('x"",,\n\ré', max_size=14))
def test_csv_decoding_matches_reference_parser(body):
    content = f"a,b\n{body}".encode()
    try:
        padded_records = ([*record, ""] for record in parse_csv_records(content)[1:])
        expected = "ok", [
            (first or None, second or None) for first, second, *_ in padded_records
        ]
    except csv.Error:
        expected = "unreadable", []
    assert decoded("f.csv", content) == expected


def test_csv_fields_have_no_size_limit():
    text = "line\n" * 100_000
    assert decoded("f.csv", make_csv_bytes([("a", "b"), (text, "x")])) == (
        "ok",
        [(text, "x")],
    )


@pytest.mark.parametrize(
    "name, content, status",
    [
        ("f.csv", b"a,b\n", "ok"),
        ("f.csv", b"a,c\n1,2\n", "missing_column"),
        ("f.csv", b'a,c\n1,"cut', "unreadable"),
        ("f.csv", b"", "unreadable"),
        ("f.csv", b"a,b\n" + b"1,2\n" * 30_000 + b'1,"cut', "unreadable"),
        ("f.csv", b'a,b\n"1"x,2\n', "unreadable"),
        ("f.csv", b"a,b\n\xff,2\n", "unreadable"),
        ("f.csv", b"a,b,c\r1,2,3\r", "unreadable"),
        ("f.xlsx", make_xlsx_bytes([[], "ab", "12"]), "unreadable"),
        (
            "f.xlsx",
            make_workbook_from_xml(f'<row r="2">{HEADER_CELLS_XML}</row>'),
            "unreadable",
        ),
        (
            "f.xlsx",
            make_workbook_from_xml(f'<row r="1">{HEADER_CELLS_XML}</row>'),
            "ok",
        ),
        ("f.CSV", b"a,b\n1,2\n", "unreadable"),
        ("f.xlsx", make_xlsx_bytes([]), "unreadable"),
        ("f.xlsx", make_xlsx_bytes(["ab", "12"])[:-30], "unreadable"),
        ("f.xlsx", make_workbook_from_xml("<row><c>"), "unreadable"),
        (
            "f.xlsx",
            make_workbook_from_xml('<row><c t="s"><v>3</v></c></row>'),
            "unreadable",
        ),
        (
            "f.xlsx",
            make_workbook_from_xml('<row><c r="ZZZZZZZZ1"><v>3</v></c></row>'),
            "unreadable",
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_empty_or_invalid_files_return_status_and_no_rows(name, content, status):
    assert decoded(name, content) == (status, [])


@settings(deadline=None, database=None, max_examples=300)
@given(st.integers(0, 10**6), st.binary(min_size=1, max_size=3))
def test_corrupted_workbook_does_not_raise(offset, random_bytes):
    content = bytearray(make_xlsx_bytes(["ab", "12"]))
    start = offset % len(content)
    content[start : start + len(random_bytes)] = random_bytes
    assert decoded("f.xlsx", bytes(content)) in [
        ("ok", [("1", "2")]),
        ("unreadable", []),
    ]


@pytest.mark.parametrize("target", ["sheets/b.xml", "/xl/sheets/b.xml"])
def test_decodes_all_xlsx_cell_types(target):
    shared_strings_xml = (
        "<si><t>A</t></si>"
        '<si><r><t xml:space="preserve">ri </t></r><r><rPr><b/></rPr><t>ch</t></r>'
        "<rPh><t>hint</t></rPh></si>"
    )
    rows_xml = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c>'
        '<c r="AB1" t="inlineStr"><is><t>B</t></is></c></row>'
        '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="AB2"><v>1.50E+3</v></c></row>'
        '<row r="3"><c r="A3" s="1"/></row>'
        '<row r="9"><c r="AA9"/><c t="str"><f>A1</f><v>formula</v></c></row>'
        '<row><c t="b"><v>1</v></c></row>'
        '<row><c r="C11"><v>5</v></c></row>'
    )
    expected = [("ri ch", "1.50E+3"), (None, "formula"), ("TRUE", None), (None, None)]
    assert decoded(
        "f.xlsx", make_workbook_from_xml(rows_xml, shared_strings_xml, target)
    ) == ("ok", expected)


def test_scan_folder_rejects_unreadable_files_and_continues(spark, tmp_path):
    (tmp_path / "one 100%.csv").write_bytes(b"a,b\n1,2\nNA,3\n")
    (tmp_path / "two.xlsx").write_bytes(make_xlsx_bytes(["ba", "45"]))
    (tmp_path / "bad.xlsx").write_bytes(b"no workbook")
    scan = scan_folder(spark, tmp_path, ["a", "b"])
    expected = [("one 100%.csv", 1, "1", "2"), ("two.xlsx", 1, "5", "4")]
    assert collect_sorted_rows(scan.complete_rows()) == expected
    assert collect_sorted_rows(scan.rejected_files()) == [("bad.xlsx", "unreadable")]


def test_nested_and_empty_files_get_a_status_and_hidden_data_files_raise(
    spark, tmp_path
):
    (tmp_path / "sub").mkdir()
    contents = {
        "ok.csv": b"a,b\n",
        "sub/deep.csv": b"b,a\n",
        "empty.csv": b"",
        "_SUCCESS": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    statuses = collect_sorted_rows(scan_folder(spark, tmp_path, ["a", "b"]).statuses())
    assert statuses == [
        ("deep.csv", "ok"),
        ("empty.csv", "unreadable"),
        ("ok.csv", "ok"),
    ]

    for name in ("_late.csv", "sub/.later.csv"):
        (tmp_path / name).write_bytes(b"a,b\n")
        for path in (tmp_path, tmp_path / "*", tmp_path / name):
            with pytest.raises(ValueError, match=name):
                read_files(spark, path)


def test_duplicate_file_names_raise(spark, tmp_path):
    for folder in (tmp_path / "x", tmp_path / "y"):
        folder.mkdir()
        (folder / "same.csv").write_bytes(b"a,b\n")
    with pytest.raises(ValueError, match="same.csv"):
        read_files(spark, tmp_path / "*")


def test_split_csv_read_matches_whole_file_read(spark, tmp_path):
    rng = random.Random(6)
    fields = [
        '5" pipe',
        '"\n"',
        '",\n,"',
        '"""\n"""',
        '""',
        "é",
        '"' + "x,y\n" * 60 + '"',
        "c\rr",
    ]
    lines = [
        f"{n},{rng.choice(fields)}" + rng.choice(["\n", "\r\n", "\n\n"])
        for n in range(600)
    ]
    text = '\ufeffa,b,"two\nlines"\n' + "".join(lines)
    files = {
        "sound [1] +%20.csv": text.encode(),
        "cut.csv": (text + '1,"never closed\n').encode(),
        "not_text.csv": text.encode() + b"\xff\n" + text.encode(),
        "other.csv": text.replace("a,b", "a,c").encode(),
        "old_ending.csv": text.replace('"two\nlines"\n', "c\r").encode(),
        "unended.csv": (text + "1,2\r").encode(),
        "small.csv": b"b,a\n1,2\n",
        "book.xlsx": make_xlsx_bytes(["ab", "12"]),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    whole_file_scan = scan_folder(spark, tmp_path, ["a", "b"]).computed_once()

    splits_df = read_files(spark, tmp_path, part_bytes=40)
    split_scan = scan_files(splits_df, ["a", "b"]).computed_once()
    assert splits_df.filter("file_name LIKE 'sound%'").count() > 20
    assert collect_sorted_rows(split_scan.rows()) == collect_sorted_rows(
        whole_file_scan.rows()
    )
    assert collect_sorted_rows(split_scan.statuses()) == collect_sorted_rows(
        whole_file_scan.statuses()
    )
    assert ("sound [1] +%20.csv", "ok", 600) in collect_sorted_rows(
        split_scan.report().drop("rows_kept")
    )
