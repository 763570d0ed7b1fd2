"""Tests for restatements of source files on hand-computed cases. All test data is synthetic."""

import datetime

import pytest

from starloom.cli import main
from starloom.model import schema
from starloom.operators.differences import diff_rows
from starloom.plans import dimensions
from starloom.plans.restatements import DIFFERENCES, restate
from tests.builders import (
    OPEN_END_DATE,
    make_csv_bytes,
    make_wage_row,
    make_df,
    make_records_with_header,
    year_start,
    report,
)
from tests.helpers import collect_sorted_rows


def make_named_reports(spark, *rows):
    """Build a raw cost report feed from (year, provider, hospital name) tuples."""
    reports = [
        report(seq, year, provider_ccn=provider, hospital_name=name)
        for seq, (year, provider, name) in enumerate(rows)
    ]
    return {"cost": make_df(spark, schema.COST_REPORTS, reports)}


def test_cli_restatement_preserves_later_manual_correction(spark, warehouse, tmp_path):
    def write_csv(name, feed, rows):
        (tmp_path / name).write_bytes(
            make_csv_bytes(make_records_with_header(schema.FEED_COLUMNS[feed], rows))
        )
        return tmp_path / name

    def run_cli(*args):
        main(["--warehouse", warehouse.location, *map(str, args), "--year", "2020"])

    cost_path = write_csv("costs.csv", "cost", [])
    wage_path = write_csv("2020.csv", "wage", [make_wage_row(0)])
    run_cli("load", "--date", "2021-01-01", "--cost", cost_path, "--wage", wage_path)
    correction = (
        1,
        datetime.datetime(2022, 1, 1),
        0,
        "All Occupations",
        "Alabama",
        "AL",
        "fixed",
    )
    dimensions.correct_occupations(
        warehouse, make_df(spark, schema.OCCUPATION_FIXES, [correction])
    )

    restated_path = write_csv(
        "again.csv", "wage", [make_wage_row(0, occ_code="restated", a_mean="7")]
    )
    run_cli(
        "restate",
        "--feed",
        "wage",
        "--files",
        restated_path,
        "--loaded",
        tmp_path / "{year}.csv",
    )
    differences = collect_sorted_rows(
        warehouse.read(DIFFERENCES), "changed_columns", "old_amount", "new_amount"
    )
    assert differences == [("occ_code,a_mean", 10, 7)]
    versions_df = warehouse.read(schema.OCCUPATIONAL_INFO)
    assert collect_sorted_rows(
        versions_df, "demographic_id", "industry_group", "expiration_date"
    ) == [
        (2, "fixed", OPEN_END_DATE),
        (3, "restated", year_start(2022)),
    ]
    assert collect_sorted_rows(
        warehouse.read(schema.WAGE_FACTS), "demographic_id", "mean_wage"
    ) == [(3, 7)]


def test_diff_matches_identical_rows_one_to_one_and_pairs_remaining_in_order(
    spark, many_partitions
):
    ddl_schema = "seq int, key string, a int, b int"
    old_rows = [
        (1, "k", 1, 1),
        (2, "k", 1, 1),
        (3, "k", 1, 1),
        (4, None, None, 2),
        (5, "moved", 0, 0),
    ]
    new_rows = [
        (1, "moved", 0, 0),
        (2, "k", 9, 1),
        (3, "k", 1, 1),
        (4, None, 3, None),
        (5, "new", 0, 0),
    ]
    input_dfs = (make_df(spark, ddl_schema, rows) for rows in (old_rows, new_rows))
    diff_df = diff_rows(*input_dfs, ["key"], ["key", "a", "b"], "seq")
    assert collect_sorted_rows(
        diff_df, "change_type", "old.seq", "new.seq", "changed_columns"
    ) == [
        ("added", None, 5, None),
        ("amended", 2, 2, "a"),
        ("amended", 4, 4, "a,b"),
        ("withdrawn", 3, None, None),
    ]
