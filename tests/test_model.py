"""Tests for cleaning and fact rules, using synthetic rows with hand-computed expected results."""

import datetime
import math

import pytest

from starloom.analytics import kpis, models
from starloom.model import costs, schema, wages
from starloom.model.dimensions import merge_batches
from starloom.model.facts import COST_FACT, FINANCIAL_FACT, WAGE_FACT
from starloom.plans.dimensions import correct_occupations
from starloom.session import checkpoint
from starloom.sources.tables import DataFrameSource
from tests.builders import make_wage_row, make_df, report
from tests.helpers import assert_rows_equal, collect_sorted_rows

_REPORT_COLUMNS = (
    "provider_ccn",
    "hospital_name",
    "state_code",
    "city",
    "fiscal_year_begin_date",
    "net_income_from_service_to_patients",
    "net_revenue_from_medicaid",
    "net_revenue_from_stand_alone_chip",
    "total_costs",
)
_REPORT_ROWS = [
    (10001, "MERCY", "AL", "DOTHAN", "10/01/2020", "$1,000", "600", "400", "$1,500"),
    (10001, "MERCY", "AL", "DOTHAN", "10/01/2020", "1000", "600", "400", "1500"),
    (10002, "MERCY", "GA", "ATLANTA", "01/01/2020", "300", "100", "100", "1000"),
    (10003, "LAKESIDE", "AL", "BOAZ", "07/01/2020", "-$200", "150", "50", "100"),
    (10004, "HILLTOP", "AL", "", "07/01/2020", "1", "1", "1", "1"),
    (10001, "MERCY SOUTH", "AL", "DOTHAN", "1/1/2020", "100", "200", "100", "300"),
]
_ESTIMATE_COLUMNS = (
    "occ_title",
    "occ_code",
    "area_title",
    "prim_state",
    "a_mean",
    "a_pct75",
)
_ESTIMATE_ROWS = [
    ("All Occupations", "00-0000", "Alabama", "AL", "40000", "50000"),
    ("Nurses", "29-1141", "Alabama", "AL", "60000", "#"),
    ("Surgeons", "29-1240", "Alabama", "AL", "*", "90000"),
    ("All Occupations", "00-0000", "Georgia", "GA", "50000", "60000"),
    ("Nurses", "29-1141", "Georgia", "GA", "100000", "120000"),
    ("Clerks", "43-9061", "Georgia", "GA", None, "999999"),
]


def make_raw_reports_df(spark, rows):
    return make_df(spark, schema.COST_REPORTS, rows)


def make_raw_estimates_df(spark, rows):
    return make_df(spark, schema.WAGE_ROWS, rows)


@pytest.fixture(scope="module")
def reports(spark):
    rows = [
        report(n, **dict(zip(_REPORT_COLUMNS, values)))
        for n, values in enumerate(_REPORT_ROWS, 1)
    ]
    return checkpoint(costs.clean_reports(make_raw_reports_df(spark, rows)))


@pytest.fixture(scope="module")
def estimates(spark):
    rows = [
        make_wage_row(n, h_mean="**", **dict(zip(_ESTIMATE_COLUMNS, values)))
        for n, values in enumerate(_ESTIMATE_ROWS, 1)
    ]
    return checkpoint(wages.clean_estimates(make_raw_estimates_df(spark, rows)))


@pytest.fixture(scope="module")
def star(spark, reports, estimates):
    tables = {}
    for dimension, table in schema.DIMENSION_TABLES.items():
        source_df = estimates if dimension is schema.OCCUPATION else reports
        result = merge_batches(dimension, make_df(spark, table, []), source_df)
        tables[table.name] = checkpoint(result.after)
    return DataFrameSource(tables)


def test_cleaning_drops_incomplete_and_duplicate_rows_and_adds_ratios(reports):
    assert collect_sorted_rows(
        reports, "src_seq", "total_revenue", "profit_margin", "cost_to_revenue"
    ) == [
        (1, 2000, 0.5, 0.75),
        (3, 500, 0.6, 2.0),
        (4, 0, None, None),
        (6, 400, 0.25, 0.75),
    ]


def test_each_report_is_either_valid_or_rejected_with_original_values(spark):
    raw_df = make_raw_reports_df(
        spark,
        [
            report(1),
            report(2, total_costs="$1,00", remarks="sent again"),
            report(3, fiscal_year_begin_date="1/1/2020"),
            report(4) | {"batch_year": 2021},
            report(5, net_income="(5)", fiscal_year_end_date="NA"),
            report(6, net_income="(5)", fiscal_year_begin_date="02/30/2020"),
            report(7, fiscal_year_begin_date="02/30/2020"),
            report(8, fiscal_year_begin_date="02/30/2020"),
        ],
    )
    rejected_df = costs.get_rejected_reports(raw_df)
    assert collect_sorted_rows(costs.clean_reports(raw_df), "src_seq") == [
        (1,),
        (3,),
        (4,),
    ]
    assert collect_sorted_rows(
        rejected_df, "src_seq", "reason", "column_name", "cell_text", "duplicate_of"
    ) == [
        (2, "duplicate", None, None, 1),
        (5, "blank", "fiscal_year_end_date", "NA", None),
        (6, "bad_number", "net_income", "(5)", None),
        (7, "bad_date", "fiscal_year_begin_date", "02/30/2020", None),
        (8, "bad_date", "fiscal_year_begin_date", "02/30/2020", None),
    ]
    assert collect_sorted_rows(rejected_df, *raw_df.columns) == collect_sorted_rows(
        raw_df.filter("src_seq NOT IN (1, 3, 4)")
    )


@pytest.mark.parametrize(
    "cells, message",
    [
        ({"net_income": "(5)"}, r"bad_number in net_income: '\(5\)'"),
        (
            {"fiscal_year_begin_date": "02/30/2020"},
            "bad_date in fiscal_year_begin_date",
        ),
    ],
)
def test_strict_cleaning_raises_on_malformed_value_in_complete_row(
    spark, cells, message
):
    incomplete_df = make_raw_reports_df(
        spark, [report(1), report(2, city=None, **cells)]
    )
    assert costs.clean_reports(incomplete_df, strict=True).count() == 1
    with pytest.raises(Exception, match=message):
        costs.clean_reports(
            make_raw_reports_df(spark, [report(1, **cells)]), strict=True
        ).count()


def test_missing_values_are_imputed_with_median_of_valid_rows(estimates):
    assert collect_sorted_rows(estimates, "src_seq", "a_mean", "a_pct75", "h_mean") == [
        (1, 40000, 50000, None),
        (2, 60000, 75000, None),
        (3, 55000, 90000, None),
        (4, 50000, 60000, None),
        (5, 100000, 120000, None),
    ]


def test_keyed_rules_resolve_surrogate_keys_per_report(reports, star):
    facts_df = FINANCIAL_FACT.keyed(
        costs.build_financial_staging(costs.cost_staging(reports)), star
    )
    assert collect_sorted_rows(
        facts_df, "src_seq", "hospital_id", "geographic_id", "date_id", "profit"
    ) == [
        (1, 1, 1, 1, 500),
        (3, 2, 2, 2, -500),
        (4, 3, 3, 3, -100),
        (6, 1, 1, 2, 100),
    ]


def test_coarse_rules_fan_out_across_matching_hospital_names_and_locations(
    reports, star
):
    staging_df = costs.cost_staging(reports)
    key_columns = ("hospital_id", "geographic_id", "date_id")
    financial_df = FINANCIAL_FACT.coarse(
        costs.build_financial_staging(staging_df), star
    )
    assert collect_sorted_rows(financial_df, *key_columns, "total_income") == [
        (hospital_id, geographic_id, 3, income)
        for hospital_id, income in [(1, 2000), (2, 2000), (3, 0)]
        for geographic_id in (1, 3)
    ]
    assert collect_sorted_rows(
        COST_FACT.coarse(staging_df, star), *key_columns, "total_costs"
    ) == [
        (1, 1, 3, 1500),
        (2, 2, 3, 1000),
        (3, 1, 3, 100),
    ]


def test_wage_year_missing_from_date_dimension_is_dropped_or_unresolved(
    estimates, star
):
    staging_df = wages.wage_staging(estimates)
    assert (
        collect_sorted_rows(WAGE_FACT.coarse(staging_df, star), "date_id") == [(3,)] * 5
    )
    unmatched_year_df = staging_df.replace(2020, 2023, "batch_year")
    assert collect_sorted_rows(WAGE_FACT.coarse(unmatched_year_df, star)) == []
    assert (
        collect_sorted_rows(WAGE_FACT.keyed(unmatched_year_df, star), "date_id")
        == [(-1,)] * 5
    )


def test_fix_expires_only_the_matching_occupation_within_an_industry(
    spark, star, warehouse
):
    entered_at = datetime.datetime(2022, 6, 1, 23, 59)
    fix = (1, entered_at, 0, "All Occupations", "Alabama", "AL", "99-9999")
    fixes_df = make_df(spark, schema.OCCUPATION_FIXES, [fix, fix])
    warehouse.copy_from(star, schema.OCCUPATIONAL_INFO)
    result = correct_occupations(warehouse, fixes_df)
    assert collect_sorted_rows(result.log, "outcome", "old_id", "new_id") == [
        ("changed", 1, 6)
    ]
    expired_rows = collect_sorted_rows(
        result.after.filter("NOT is_current"), "demographic_id", "expiration_date"
    )
    assert expired_rows == [(1, datetime.date(2022, 6, 1))]


def test_correlation_requires_three_states_and_nonzero_variance(spark):
    pairs_by_year = {
        2019: [(1, 1), (2, 2)],
        2020: [(1, 12), (2, 14), (3, 16)],
        2021: [(0.1, 1), (0.1, 2), (0.1, 3)],
        2022: [(1, 0.1), (2, 0.1), (3, 0.1)],
    }
    observations = [
        (year, f"S{n}", *pair)
        for year in pairs_by_year
        for n, pair in enumerate(pairs_by_year[year])
    ]
    cost_rows = [
        report(0, y, state_code=s, total_costs=str(cost))
        for y, s, _, cost in observations
    ]
    wage_rows = [
        make_wage_row(0, y, prim_state=s, a_mean=str(wage))
        for y, s, wage, _ in observations
    ]
    result_df = kpis.cost_wage_correlation(
        costs.parse_reports(make_raw_reports_df(spark, cost_rows)),
        wages.typed_estimates(make_raw_estimates_df(spark, wage_rows)),
    )
    expected = [
        (2020, 3, 1.0, 2.0, 10.0),
        (2021, 3, None, None, None),
        (2022, 3, None, 0.0, 0.1),
    ]
    assert_rows_equal(collect_sorted_rows(result_df), expected)


def test_wage_predictions_do_not_leak_latest_year_wages(spark):
    def predict_wages(training_rows, latest_wage):
        titles = ["Nurses", " NURSES", "Clerks", "Unseen", "*"]
        latest_rows = [
            make_wage_row(n, 2021, occ_title=t, a_mean=latest_wage)
            for n, t in enumerate(titles)
        ]
        estimates_df = wages.typed_estimates(
            make_raw_estimates_df(spark, training_rows + latest_rows), ["a_mean"]
        )
        return [
            wage
            for *_, wage in collect_sorted_rows(
                models.predict_latest_wages(estimates_df)
            )
        ]

    training_rows = [
        make_wage_row(8, occ_title="Nurses", a_mean="80"),
        make_wage_row(9, occ_title="Clerks", a_mean="20"),
    ]
    nurse, nurse_variant, clerk, unseen, untitled = baseline = predict_wages(
        training_rows, "1e9"
    )
    assert nurse == nurse_variant > unseen == untitled > clerk > 0
    assert all(map(math.isclose, baseline, predict_wages(training_rows, "*")))
    assert predict_wages([], "5") == [None] * 5
