"""Tests for loading landing directories via the library API and the CLI, using synthetic files."""

import datetime
from pathlib import Path

import pytest

from starloom.cli import main
from starloom.model import schema
from starloom.plans import dimensions
from starloom.plans.batches import prepare_batches_from_rows
from starloom.plans.extract import (
    EXTRACTED_ROWS,
    REJECTED_FILES,
    read_batch_files,
    store_extracts,
)
from starloom.sources.database import Database
from tests.builders import (
    OPEN_END_DATE,
    make_csv_bytes,
    make_wage_row,
    make_df,
    make_records_with_header,
    year_start,
    report,
    make_xlsx_bytes,
)
from tests.helpers import collect_sorted_rows


def write_landing_files(
    landing_dir: Path, reports: list[dict], estimates: list[dict]
) -> dict[str, str]:
    (landing_dir / "cost").mkdir(parents=True)
    (landing_dir / "cost" / "b.csv").write_bytes(
        make_csv_bytes(make_records_with_header(schema.COST_COLUMNS, reports[1:]))
    )
    (landing_dir / "cost" / "a.xlsx").write_bytes(
        make_xlsx_bytes(make_records_with_header(schema.COST_COLUMNS, reports[:1]))
    )
    (landing_dir / "cost" / "c.csv").write_bytes(b"Provider CCN\n1\n")
    (landing_dir / "wages.xlsx").write_bytes(
        make_xlsx_bytes(make_records_with_header(schema.WAGE_COLUMNS, estimates))
    )
    return {"cost": str(landing_dir / "cost"), "wage": str(landing_dir / "wages.xlsx")}


@pytest.fixture
def first_delivery(tmp_path):
    reports = [
        report(0, provider_ccn="002", hospital_name="LAKESIDE"),
        report(0, provider_ccn="001"),
        report(0, provider_ccn="01T001"),
        report(0, provider_ccn="003", county="NA"),
    ]
    return write_landing_files(
        tmp_path / "2020", reports, [make_wage_row(0), make_wage_row(0, naics="31-33")]
    )


def prepare_raw_rows(warehouse, reports, estimates=()):
    spark = warehouse.spark
    raw_dfs = make_df(spark, schema.COST_REPORTS, reports), make_df(
        spark, schema.WAGE_ROWS, estimates
    )
    return prepare_batches_from_rows(warehouse, *raw_dfs)


def collect_star_tables(warehouse):
    return {
        t.name: collect_sorted_rows(warehouse.read(t).drop("fact_id"))
        for t in schema.STAR_TABLES
    }


def test_cli_repair_fix_and_publish_commands(spark, warehouse, settings, tmp_path):
    def run_cli(*args):
        main(["--warehouse", warehouse.location, *map(str, args)])

    natural_key = (0, "Nurses", "Alabama", "AL")
    duplicate_versions = [
        (n, *natural_key, "29-1111", year_start(2015 + n), OPEN_END_DATE, True)
        for n in (1, 2)
    ]
    fact = {"fact_id": 1, "batch_year": 2017, "demographic_id": 2, "date_id": -1}
    warehouse.save(
        schema.OCCUPATIONAL_INFO,
        make_df(spark, schema.OCCUPATIONAL_INFO, duplicate_versions),
    )
    warehouse.save(schema.WAGE_FACTS, make_df(spark, schema.WAGE_FACTS, [fact]))
    fix = (1, datetime.datetime(2019, 1, 1, 12), *natural_key, "29-1141")
    make_df(spark, schema.OCCUPATION_FIXES, [fix]).write.parquet(
        str(tmp_path / "fixes")
    )
    database = Database.embedded(spark)

    run_cli("repair", "occupation")
    run_cli("fix", tmp_path / "fixes")
    with pytest.raises(SystemExit, match="spark.starloom.jdbc.url"):
        run_cli("publish", "wage_facts")
    settings({"spark.starloom.jdbc.url": database.url})
    run_cli("publish", "occupational_info", "wage_facts")

    assert collect_sorted_rows(database.read(schema.WAGE_FACTS), "demographic_id") == [
        (1,)
    ]
    assert collect_sorted_rows(database.read(schema.OCCUPATIONAL_INFO)) == [
        (1, *natural_key, "29-1111", year_start(2016), year_start(2019), False),
        (2, *natural_key, "29-1141", year_start(2019), OPEN_END_DATE, True),
    ]


def test_extract_rerun_overwrites_rows_and_rejected_files(
    spark, warehouse, first_delivery
):
    store_extracts(warehouse, read_batch_files(spark, 2020, **first_delivery))
    corrected_csv = make_csv_bytes(
        make_records_with_header(schema.COST_COLUMNS, [report(0)])
    )
    Path(first_delivery["cost"], "c.csv").write_bytes(corrected_csv)
    store_extracts(
        warehouse, read_batch_files(spark, 2020, cost=first_delivery["cost"])
    )
    assert collect_sorted_rows(warehouse.read(REJECTED_FILES["cost"])) == []
    assert collect_sorted_rows(
        warehouse.read(EXTRACTED_ROWS["cost"]), "file_name", "row_no"
    ) == [
        ("a.xlsx", 1),
        ("b.csv", 1),
        ("b.csv", 2),
        ("c.csv", 1),
    ]
    assert warehouse.read(EXTRACTED_ROWS["wage"]).count() == 2


def test_replay_writes_no_snapshot_and_preserves_original_audit(spark, warehouse):
    raw_dfs = make_df(spark, schema.COST_REPORTS, [report(1)]), make_df(
        spark, schema.WAGE_ROWS, []
    )
    feeds = dimensions.prepare_dimension_feeds(*raw_dfs)
    for _ in range(2):
        merge_results = dimensions.load_all_dimensions(warehouse, feeds)
        dimensions.record_audit(warehouse, merge_results.values())
    assert len(list(Path(warehouse.location).glob("hospital_info/v*/_COMPLETE"))) == 1
    audit_rows = collect_sorted_rows(
        warehouse.read(dimensions.LOAD_AUDIT), "dimension_name", "outcome", "new_id"
    )
    assert audit_rows == [
        (name, "new", 1) for name in ("date", "geography", "hospital")
    ]


def test_append_members_does_not_rewrite_existing_files(spark, warehouse):
    existing_row = (7, 1, "MERCY", year_start(2016), OPEN_END_DATE, True)
    before_df = warehouse.save(
        schema.HOSPITAL_INFO, make_df(spark, schema.HOSPITAL_INFO, [existing_row])
    )
    schema_ddl = "hospital_name string, provider_ccn bigint, seq int"
    new_members_df = make_df(spark, schema_ddl, [("B", 3, 2), ("A", 2, 1)])
    dimensions.append_members(
        warehouse, schema.HOSPITAL, new_members_df, "seq", year_start(2020)
    )
    after_df = warehouse.read(schema.HOSPITAL_INFO)
    assert set(before_df.inputFiles()) < set(after_df.inputFiles())
    assert collect_sorted_rows(after_df) == [
        existing_row,
        (8, 2, "A", year_start(2020), OPEN_END_DATE, True),
        (9, 3, "B", year_start(2020), OPEN_END_DATE, True),
    ]
    backdated_df = make_df(
        spark, schema.COST_REPORTS, [report(1, 2019, provider_ccn=2)]
    )
    with pytest.raises(ValueError, match="before that of the last load"):
        dimensions.load_dimension(warehouse, schema.HOSPITAL, backdated_df)
