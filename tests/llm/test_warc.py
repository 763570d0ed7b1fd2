"""Tests for WARC archives and their index, read via index lookups and directly with gzip."""

import datetime
import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from starloom.llm.capture_index import find_captures, url_key
from starloom.llm.warc import (
    list_archive_files,
    read_pages,
    read_records,
    write_archive,
)
from tests.builders import make_df
from tests.helpers import collect_sorted_rows
from tests.llm.samples import make_long_text

PAGE_SCHEMA = "page_id bigint, url string, html string"
DUPLICATE_HTML = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 10

# Synthetic pages. A third of them share the same URL and payload.
PAGES = [
    *(
        (n, f"https://site{n % 7}.example.org/p{n}", f"<p>{n}</p>" * 20)
        for n in range(100, 220)
    ),
    *((n, "http://example.org/hot", DUPLICATE_HTML) for n in range(300, 360)),
    (1, None, None),
    (2, "", ""),
    (3, "http://a.example.com/x y\r\nWARC-Type: revisit", "é" * 50),
    (4, "http://a.example.com/ü", "é" * 50),
    (5, "http://b.example.com/", "x" * 99),
    (6, "http://b.example.com", "x" * 99),
    (7, "http://b.example.com/long", make_long_text()),
    (-8, "http://c.example.com/first", DUPLICATE_HTML),
    (-8, "http://c.example.com/first", DUPLICATE_HTML),
    (None, "http://c.example.com/nameless", DUPLICATE_HTML),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("web") / "an archive")
    pages_df = make_df(spark, PAGE_SCHEMA, PAGES).withColumn(
        "seen", lit("2024-02-29 23:59:58")
    )
    pages_df = pages_df.withColumns(
        dict.fromkeys(["digest", "payload", "page"], lit("mine"))
    )
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    try:
        write_archive(
            pages_df, archive_dir, captured_at="seen", file_bytes=4_000, block_lines=4
        )
    finally:
        spark.conf.unset(conf_key)
    return archive_dir


def keys(spark, *values):
    return make_df(spark, "key string", [(value,) for value in values])


def read_records_sequentially(archive_dir):
    """Yield the header fields and payload of each record by scanning every WARC file."""
    for path in Path(archive_dir).glob("records/*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            length = int(fields["Content-Length"])
            assert (version, remaining[length : length + 4]) == (
                "WARC/1.1",
                b"\r\n\r\n",
            )
            yield fields, remaining[:length].partition(b"\r\n\r\n")[2]
            remaining = remaining[length + 4 :]


def test_all_pages_round_trip(spark, archive):
    def build_expected_row(page_id, html):
        original_id = {"é" * 50: 3, DUPLICATE_HTML: -8}.get(html)
        is_revisit = None not in (original_id, page_id) and page_id != original_id
        type_and_ref = (
            ("revisit", str(original_id)) if is_revisit else ("response", None)
        )
        return (
            None if page_id is None else str(page_id),
            *type_and_ref,
            (html or "").encode(),
        )

    table = read_pages(make_df(spark, PAGE_SCHEMA, PAGES), archive).toArrow()
    actual = zip(*table.drop_columns(["url", "captured_at"]).to_pydict().values())
    assert sorted(actual, key=repr) == sorted(
        (build_expected_row(page_id, html) for page_id, _, html in PAGES), key=repr
    )
    expected_timestamp = datetime.datetime(2024, 2, 29, 23, 59, 58, tzinfo=datetime.UTC)
    assert set(table["captured_at"].to_pylist()) == {expected_timestamp}
    urls = dict(zip(table["page_key"].to_pylist(), table["url"].to_pylist()))
    assert (urls["1"], urls["2"], urls["4"]) == (
        "about:blank",
        "about:blank",
        PAGES[-7][1],
    )
    assert urls["3"] == "http://a.example.com/x%20y%0D%0AWARC-Type:%20revisit"


def test_files_are_valid_warc_and_store_payloads_only_in_responses(archive):
    records = [
        record
        for record in read_records_sequentially(archive)
        if record[0]["WARC-Type"] != "warcinfo"
    ]
    responses = {
        f["WARC-Record-ID"]: body for f, body in records if f["WARC-Type"] == "response"
    }
    assert len(records) == len(PAGES)
    assert len(list(Path(archive).glob("records/*.warc.gz"))) > 10
    for fields, body in records:
        if fields["WARC-Type"] == "revisit":
            assert body == b""
            body = responses[fields["WARC-Refers-To"]]
        assert (
            fields["WARC-Payload-Digest"]
            == f"sha256:{hashlib.sha256(body).hexdigest()}"
        )


def test_index_is_sorted_across_shards_and_block_index_is_sparse(archive):
    shards = sorted(Path(archive).glob("index/*.cdxj.gz"))
    lines = [
        line
        for path in shards
        for line in gzip.decompress(path.read_bytes()).splitlines()
    ]
    num_entries = sum(
        len(path.read_bytes().splitlines())
        for path in Path(archive).glob("index/*.idx")
    )
    assert lines == sorted(lines) and len(lines) == len(PAGES)
    assert (
        sum(
            b"org,example)/hot " in gzip.decompress(path.read_bytes())
            for path in shards
        )
        > 1
    )
    assert num_entries <= len(PAGES) / 4 + len(shards)


def test_lookups_by_key_and_by_prefix(spark, archive):
    def count_captures(*values, prefix=False):
        captures_df = find_captures(keys(spark, *values), f"{archive}/index", prefix)
        return dict(captures_df.groupBy("wanted_key").count().collect())

    hot_key = "org,example)/hot"
    missing_keys = ["", "aaa", "org,example)/ho", "org,example)/hot2", "zzz"]
    assert count_captures(hot_key, hot_key, None, "com,example,b)/", *missing_keys) == {
        hot_key: 60,
        "com,example,b)/": 2,
    }
    counts_by_prefix = {
        "org,example,": 120,
        "org,example,site2)/": 18,
        "org,": 180,
        "": len(PAGES),
    }
    assert count_captures(*counts_by_prefix, "net,", prefix=True) == counts_by_prefix


def test_lookup_reads_only_matching_block_and_record(spark, tmp_path):
    write_archive(
        make_df(spark, PAGE_SCHEMA, PAGES[:120]), str(tmp_path), block_lines=4
    )
    lookup_key = "org,example,site3)/p150"
    capture = find_captures(keys(spark, lookup_key), f"{tmp_path}/index").first()

    def zero_outside_range(path, offset, length):
        content = path.read_bytes()
        masked = bytes(offset) + content[offset : offset + length]
        path.write_bytes(masked.ljust(len(content), b"\0"))

    # Deliberately zero out everything except the matching record and its index block.
    for path in tmp_path.glob("records/*.warc.gz"):
        zero_outside_range(
            path, capture.offset, capture.length * (path.name == capture.filename)
        )
    for idx_path in tmp_path.glob("index/*.idx"):
        entries = map(str.split, idx_path.read_text().splitlines())
        byte_ranges = [
            (int(start), int(size))
            for min_key, max_key, start, size in entries
            if min_key <= lookup_key <= max_key
        ]
        zero_outside_range(
            idx_path.with_suffix(".cdxj.gz"), *(byte_ranges or [(0, 0)])[0]
        )
    records_df = read_records(
        find_captures(keys(spark, lookup_key), f"{tmp_path}/index"), str(tmp_path)
    )
    assert collect_sorted_rows(records_df, "page_key", "payload") == [
        ("150", b"<p>150</p>" * 20)
    ]


def test_file_listing_excludes_orphan_files_from_failed_tasks(spark, tmp_path):
    write_archive(
        make_df(spark, PAGE_SCHEMA, PAGES[:120]), str(tmp_path), file_bytes=4_000
    )
    written_paths = sorted(tmp_path.glob("records/*.warc.gz"))
    # Simulate a truncated file left behind by a failed task.
    (tmp_path / "records/00000-lost.warc.gz").write_bytes(
        written_paths[0].read_bytes()[:500]
    )
    names, page_counts, sizes = zip(
        *collect_sorted_rows(list_archive_files(spark, str(tmp_path)))
    )
    assert list(zip(names, sizes)) == [
        (path.name, path.stat().st_size) for path in written_paths
    ]
    assert sum(page_counts) == 120


def test_string_keys_round_trip(spark, tmp_path):
    first_key, *other_keys = ["a b", "a%20b", "b\r\nWARC-Type: response", "é 100%"]
    rows = [
        (key, "http://example.org", DUPLICATE_HTML) for key in (first_key, *other_keys)
    ] + [("", None, "")]
    pages_df = make_df(spark, "page_id string, url string, html string", rows)
    write_archive(pages_df, str(tmp_path))
    actual = collect_sorted_rows(
        read_pages(pages_df, str(tmp_path)), "page_key", "refers_to"
    )
    assert actual == [
        ("", None),
        (first_key, None),
        *((key, first_key) for key in other_keys),
    ]


def test_url_key_canonicalizes_urls(spark):
    expected = {
        "https://user:pw@WWW.Example.org:443/A/b?y=2&x=1#top": "org,example)/a/b?x=1&y=2",
        "http://blog.example.org.:8080": "org,example,blog:8080)/",
        "example.org?a=/b": "org,example)/?a=/b",
        " http://example.org/a b\n? ": "org,example)/a%20b%20",
        "": ")/",
        None: ")/",
    }
    assert (
        dict(keys(spark, *expected).select("key", url_key(col("key"))).collect())
        == expected
    )


def test_empty_archive_returns_no_pages_and_cannot_be_overwritten(spark, tmp_path):
    pages_df = make_df(spark, PAGE_SCHEMA, PAGES[:1])
    write_archive(pages_df.filter("page_id < 0"), str(tmp_path))
    assert read_pages(pages_df, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError, match=re.escape(str(tmp_path))):
        write_archive(pages_df, str(tmp_path))
