"""Tests for streaming jobs with late data, duplicates, and crashes between write and commit."""

import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starloom.cli import main
from starloom.model import schema
from starloom.sources.tables import DataFrameSource
from starloom.streaming import jobs, runtime
from tests.builders import (
    OPEN_END_DATE,
    make_arrow_table,
    make_csv_bytes,
    make_df,
    make_records_with_header,
    year_start,
    report,
    make_xlsx_bytes,
)
from tests.helpers import collect_sorted_rows


@pytest.fixture
def feed(spark, warehouse, tmp_path, monkeypatch):
    """Return a function that writes one micro-batch to the input directory and runs a job.

    With ``crash=True``, the job fails between the write and the commit and is then restarted.
    """
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def start_and_crash(target, name, stream, write_batch, *args, **kwargs):
        def write_and_crash(batch_df, micro_batch):
            write_batch(batch_df, micro_batch)
            if target is warehouse:
                raise OSError("made-up crash")

        return runtime.start(target, name, stream, write_and_crash, *args, **kwargs)

    def run_micro_batch(job, table, rows, crash=False):
        pq.write_table(
            make_arrow_table(table, rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        stream = runtime.read_inbox(spark, input_dir, table)
        if crash:
            expect_crash = pytest.raises(StreamingQueryException, match="made-up crash")
            with monkeypatch.context() as patch, expect_crash:
                patch.setattr(jobs, "start", start_and_crash)
                job(warehouse, stream).awaitTermination()
        job(warehouse, stream).awaitTermination()

    return run_micro_batch


def test_duplicate_report_is_counted_once_per_batch_year(warehouse, feed):
    run = partial(feed, jobs.total_costs, schema.COST_REPORTS)
    run([report(5, net_income="0")])
    duplicate = report(1, total_costs="$100.0", net_income="-0")
    run(
        [duplicate, duplicate | {"src_seq": 9, "batch_year": 2021}, report(7, city="")],
        crash=True,
    )
    assert collect_sorted_rows(warehouse.read(jobs.COST_TOTALS)) == [
        ("AL", 2020, 2, 200, 600)
    ]


def test_running_job_deduplicates_before_shuffle_and_prunes_snapshots(
    spark, warehouse, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream = runtime.read_inbox(spark, input_dir, schema.COST_REPORTS)
    query = jobs.total_costs(warehouse, stream, every="100 milliseconds")
    try:
        for batch_id in range(3):
            rows = [report(n) for n in range(5_000)] + [
                report(0, provider_ccn=batch_id + 2)
            ]
            pq.write_table(
                make_arrow_table(schema.COST_REPORTS, rows), tmp_path / "portion"
            )
            (tmp_path / "portion").rename(input_dir / f"{batch_id}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    operators = [
        op for progress in query.recentProgress for op in progress.stateOperators
    ]
    shuffled_duplicates = sum(
        op.customMetrics.get("numDroppedDuplicateRows", 0) for op in operators
    )
    assert collect_sorted_rows(warehouse.read(jobs.COST_TOTALS), "reports") == [(4,)]
    assert shuffled_duplicates == 2
    assert len(warehouse.superseded_snapshots()) == 2


def test_late_reports_split_and_merge_name_versions(warehouse, feed):
    def get_name_history():
        rows = collect_sorted_rows(
            warehouse.read(jobs.HOSPITAL_NAME_HISTORY).filter("provider_ccn = 1")
        )
        return sorted((start.year, end.year, name) for _, name, start, end, _ in rows)

    run = partial(feed, jobs.track_hospital_names, schema.COST_REPORTS)
    run([report(10, 2020), report(30, 2022), report(11, provider_ccn=2)])
    assert get_name_history() == [(2020, 9999, "MERCY")]
    run([report(25, 2021, hospital_name="OTHER")], crash=True)
    assert get_name_history() == [
        (2020, 2021, "MERCY"),
        (2021, 2022, "OTHER"),
        (2022, 9999, "MERCY"),
    ]
    run([report(21, 2021), report(20, 2021, hospital_name="FAULTY", total_costs="?")])
    assert collect_sorted_rows(warehouse.read(jobs.HOSPITAL_NAME_HISTORY)) == [
        (provider, "MERCY", year_start(2020), OPEN_END_DATE, True)
        for provider in (1, 2)
    ]


def test_older_fix_does_not_overwrite_newer_fix(warehouse, feed):
    def make_fix(fix_id, day, title, code):
        return (
            fix_id,
            datetime.datetime(2019, 12, day),
            None,
            title,
            "North",
            "AL",
            code,
        )

    run = partial(feed, jobs.track_occupation_fixes, schema.OCCUPATION_FIXES)
    run(
        [
            make_fix(1, 9, "A", "new"),
            make_fix(2, 1, "B", "old"),
            make_fix(3, 1, None, "kept"),
        ]
    )
    run(
        [
            make_fix(1, 9, "A", "new"),
            make_fix(4, 2, "A", "old"),
            make_fix(5, 1, "B", None),
        ],
        crash=True,
    )
    latest_fixes_df = warehouse.read(jobs.LATEST_OCCUPATION_FIXES)
    assert collect_sorted_rows(
        latest_fixes_df, "fix_id", "industry_group", "fixes"
    ) == [
        (1, "new", 2),
        (3, "kept", 1),
        (5, None, 2),
    ]


def test_micro_batch_rewrites_only_affected_buckets(warehouse, feed):
    def list_files():
        tables = (jobs.YEARLY_HOSPITAL_NAMES, jobs.HOSPITAL_NAME_HISTORY)
        return {path for table in tables for path in warehouse.read(table).inputFiles()}

    run = partial(feed, jobs.track_hospital_names, schema.COST_REPORTS)
    run([report(n, provider_ccn=n) for n in range(100)])
    before = list_files()
    run([report(100, 2021, hospital_name="MERCY II")])
    assert (len(before), len(before - list_files()), len(list_files() - before)) == (
        16,
        2,
        2,
    )
    assert warehouse.read(jobs.HOSPITAL_NAME_HISTORY).count() == 101


def test_stream_backfills_truncated_table_without_duplicating_other_tables(
    warehouse, feed
):
    content = make_csv_bytes(make_records_with_header(schema.COST_COLUMNS, [report(0)]))
    run = partial(feed, jobs.ingest_files, schema.LANDING_FILES)
    run([("good.csv", "cost", 2020, content)])
    run([("bad.csv", "cost", 2020, b"")])
    warehouse.truncate(jobs.STREAMED_ROW_TABLES["cost"])
    run([])
    assert collect_sorted_rows(
        warehouse.read(jobs.STREAMED_ROW_TABLES["cost"]), "file_name"
    ) == [("good.csv",)]
    assert collect_sorted_rows(
        warehouse.read(jobs.STREAMED_REJECT_TABLES["cost"]), "file_name"
    ) == [("bad.csv",)]


def test_files_skipped_by_stream_are_logged(spark, tmp_path, caplog):
    skipped = [
        "cost/2020/_late.csv",
        "cost/2020/deep/a.csv",
        "cost/b.csv",
        "cost/2020/empty.csv",
    ]
    for name in (*skipped, "cost/2020/fine.csv", "cost/2020/_SUCCESS"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"" if "empty" in name else b"a\n")
    runtime.read_deliveries(spark, tmp_path)
    assert {record.args[0] for record in caplog.records} == {
        f"file:{tmp_path}/{n}" for n in skipped
    }


def test_facts_are_appended_exactly_once_with_stable_ids(spark, warehouse, feed):
    dimensions = DataFrameSource(
        {t.name: make_df(spark, t, []) for t in schema.DIMENSION_TABLES.values()}
    )
    run = partial(
        feed, partial(jobs.append_cost_facts, star=dimensions), schema.COST_STAGING
    )
    run([{"src_seq": 8}, {"src_seq": 6}])
    run([])
    run([{"src_seq": 7}, {"src_seq": 1}], crash=True)
    actual = collect_sorted_rows(
        warehouse.read(jobs.STREAMED_COST_FACTS), "fact_id", "src_seq", "hospital_id"
    )
    assert actual == [(1, 6, -1), (2, 8, -1), (3, 1, -1), (4, 7, -1)]


def test_files_are_ingested_exactly_once_and_rejects_are_recorded(warehouse, feed):
    content = make_csv_bytes(
        make_records_with_header(schema.COST_COLUMNS, [report(0, city=None), report(0)])
    )
    run = partial(feed, jobs.ingest_files, schema.LANDING_FILES)
    run([("new.csv", "cost", 2021, content)])
    run(
        [("late.csv", "cost", 2020, content), ("wrong.csv", "wage", 2020, content)],
        crash=True,
    )
    ingested_df = warehouse.read(jobs.STREAMED_ROW_TABLES["cost"])
    actual = collect_sorted_rows(ingested_df, "file_name", "row_no", "batch_year")
    assert actual == [("late.csv", 2, 2020), ("new.csv", 2, 2021)]
    rejects = collect_sorted_rows(
        warehouse.read(jobs.STREAMED_REJECT_TABLES["wage"]), "file_name", "status"
    )
    assert rejects == [("wrong.csv", "missing_column")]


def test_cli_ingests_files_from_landing_directory(warehouse, tmp_path):
    landing_files = {
        "cost/2021/new one.csv": make_csv_bytes(
            make_records_with_header(schema.COST_COLUMNS, [report(0)])
        ),
        "cost/2020/late.xlsx": make_xlsx_bytes(
            make_records_with_header(schema.COST_COLUMNS, [report(0)])
        ),
    }
    for name, content in landing_files.items():
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True)
        path.write_bytes(content)
        main(
            [
                "--warehouse",
                warehouse.location,
                "stream",
                "files",
                str(tmp_path / "landing"),
            ]
        )
    actual = collect_sorted_rows(
        warehouse.read(jobs.STREAMED_ROW_TABLES["cost"]), "file_name", "batch_year"
    )
    assert actual == [("late.xlsx", 2020), ("new one.csv", 2021)]
