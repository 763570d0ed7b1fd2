"""Tests for job reruns, partial failures and runs after a reset. All test data is synthetic."""

import datetime
from dataclasses import replace

import pytest
from starloom.model import schema
from starloom.operators.scd import Dimension, ScdType
from starloom.plans import dimensions
from starloom.sources.warehouse import Warehouse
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

HOSPITAL_NAME_BY_YEAR = {2020: "MERCY", 2021: "MERCY II", 2022: "MERCY"}


def make_landing_files(spark):
    """Build three years of landing files in which a hospital name changes and then reverts.

    Each year also includes a late-arriving report dated in the previous year.
    """
    files = []
    for year, name in HOSPITAL_NAME_BY_YEAR.items():
        late_report = report(
            0, provider_ccn=year, fiscal_year_begin_date=f"7/1/{year - 1}"
        )
        rows_by_feed = {
            "cost": [report(0, year, hospital_name=name), late_report],
            "wage": [
                make_wage_row(0, occ_code=name),
                make_wage_row(0, occ_title="Nurses"),
            ],
        }
        for feed, rows in rows_by_feed.items():
            content = make_csv_bytes(
                make_records_with_header(schema.FEED_COLUMNS[feed], rows)
            )
            files.append((f"{feed} {year}.csv", feed, year, content))
    return make_df(spark, schema.LANDING_FILES, files)


def collect_tables(warehouse, tables=schema.STAR_TABLES):
    reopened = Warehouse(warehouse.spark, warehouse.location)
    return {
        table.name: collect_sorted_rows(reopened.read(table).drop("fact_id"))
        for table in tables
    }


def test_replayed_corrections_are_skipped_and_late_corrections_are_rejected(
    spark, warehouse
):
    def apply_corrections(*days_and_codes):
        natural_key = (0, "Nurses", "Alabama", "AL")
        rows = [
            (day, datetime.datetime(2019, 12, day), *natural_key, code)
            for day, code in days_and_codes
        ]
        dimensions.correct_occupations(
            warehouse, make_df(spark, schema.OCCUPATION_FIXES, rows)
        )
        stored_rows = collect_sorted_rows(warehouse.read(schema.OCCUPATIONAL_INFO))
        return [(code, start.day, end.day) for *_, code, start, end, _ in stored_rows]

    assert apply_corrections((1, "A"), (5, "B")) == [("A", 1, 5), ("B", 5, 31)]
    assert apply_corrections((7, "B")) == [("A", 1, 5), ("B", 5, 31)]
    expected_versions = [("A", 1, 5), ("B", 5, 9), ("C", 9, 31)]
    assert (
        apply_corrections((1, "A"), (5, "B"), (7, "B"), (9, "C")) == expected_versions
    )
    for late_correction in [(3, "X"), (5, "X")]:
        with pytest.raises(ValueError, match="before that of the last load"):
            apply_corrections(late_correction, (11, "D"))
    assert apply_corrections() == expected_versions


@pytest.mark.parametrize(
    "scd_type, expected",
    [
        (
            0,
            [
                (1, "a", "gold", 2020, OPEN_END_DATE),
                (2, "b", "tin", 2021, OPEN_END_DATE),
            ],
        ),
        (
            1,
            [(1, "a", None, 2020, OPEN_END_DATE), (2, "b", "tin", 2021, OPEN_END_DATE)],
        ),
        (
            2,
            [
                (1, "a", "gold", 2020, year_start(2021)),
                (2, "b", "tin", 2021, OPEN_END_DATE),
                (3, "a", None, 2021, OPEN_END_DATE),
            ],
        ),
    ],
)
def test_loads_user_defined_dimension(spark, warehouse, scd_type, expected):
    customer_dim = Dimension("customer", "customer_id", ["login"], ["tier"], scd_type)

    def load(year, *rows):
        rows = make_df(spark, "line int, login string, tier string", rows)
        load_date = year_start(year)
        return dimensions.load_dimension(
            warehouse, customer_dim, rows, load_date, position="line"
        )

    load(2020, (1, "a", "gold"))
    second_load = load(2021, (1, "a", None), (2, "b", "tin"))
    assert collect_sorted_rows(second_load.new_rows, "login") == [("b",)]
    assert collect_sorted_rows(second_load.changed_rows, "login", "old_tier") == [
        ("a", "gold")
    ] * (scd_type > 0)
    assert collect_sorted_rows(warehouse.read(warehouse.definition("customer"))) == [
        (*member, year_start(year), end, end == OPEN_END_DATE)
        for *member, year, end in expected
    ]


def test_type_1_load_of_built_in_dimension_preserves_expired_versions(spark, warehouse):
    expired_row = (1, 1, "MERCY", year_start(2016), year_start(2017), False)
    current_row = (2, 1, "MERCY II", year_start(2017), OPEN_END_DATE, True)
    warehouse.save(
        schema.HOSPITAL_INFO,
        make_df(spark, schema.HOSPITAL_INFO, [expired_row, current_row]),
    )
    type_1_dim = replace(schema.HOSPITAL, scd_type=ScdType.OVERWRITE)
    dimensions.load_dimension(
        warehouse, type_1_dim, make_df(spark, schema.COST_REPORTS, [report(1)])
    )
    assert collect_sorted_rows(warehouse.read(schema.HOSPITAL_INFO)) == [
        expired_row,
        (2, 1, "MERCY", *current_row[3:]),
    ]


def test_repair_rewrites_only_fact_partitions_referencing_merged_versions(
    spark, warehouse
):
    def list_files_by_year():
        return [
            set(warehouse.read(schema.COST_FACTS, [y]).inputFiles())
            for y in (2016, 2017)
        ]

    duplicate_versions = [
        (n, 1, "MERCY", year_start(2015 + n), OPEN_END_DATE, True) for n in (1, 2)
    ]
    facts = [(1, 2016, -1, 1), (2, 2017, -1, 2), (3, 2017, -1, 999)]
    warehouse.save(
        schema.HOSPITAL_INFO, make_df(spark, schema.HOSPITAL_INFO, duplicate_versions)
    )
    warehouse.save(schema.COST_FACTS, make_df(spark, schema.COST_FACTS, facts))
    files_before = list_files_by_year()
    dimensions.repair_dimension(warehouse, schema.HOSPITAL)
    files_after = list_files_by_year()
    assert files_after[0] == files_before[0] and files_after[1].isdisjoint(
        files_before[1]
    )
    stored_rows = collect_sorted_rows(
        warehouse.read(schema.COST_FACTS), "fact_id", "hospital_id"
    )
    assert stored_rows == [(1, 1), (2, 1), (3, 999)]
    dimensions.repair_dimension(warehouse, schema.HOSPITAL)
    assert list_files_by_year() == files_after
