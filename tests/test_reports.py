"""Tests for each report on small, hand-computed cases. All test data is synthetic."""

import datetime

import pytest
from pyspark.sql.functions import rand

from starloom.analytics import kpis, models, profiling, providers
from starloom.model import costs, schema, wages
from starloom.model.facts import build_point_in_time_report_facts
from starloom.sources.tables import DataFrameSource
from tests.builders import OPEN_END_DATE, make_wage_row, make_df, year_start, report
from tests.helpers import assert_rows_equal, collect_sorted_rows

ALWAYS_CURRENT = (year_start(2000), OPEN_END_DATE, True)

# Provider 10 was renamed in 2018 and its costs double every year. Provider 20's stay flat.
HOSPITALS = [
    (1, 10, "OLD", year_start(2000), year_start(2018), False),
    (2, 10, "NEW", year_start(2018), OPEN_END_DATE, True),
    (3, 20, "FLAT", *ALWAYS_CURRENT),
]
LOCATIONS = [
    (1, "AL", "EAST", "A", "U", *ALWAYS_CURRENT),
    (2, "AL", "EAST", "B", "R", *ALWAYS_CURRENT),
]

# Hospital ID, geographic ID, year and total costs.
# The last two facts have null costs and an unknown location, respectively.
COSTS = [(1, 1, 2017, 100), (2, 1, 2018, 200), (3, 2, 2017, 50), (3, 2, 2018, 50)]
COSTS += [(3, 2, 2015, None), (2, -1, 2016, 300)]

# Occupation ID, year, mean wage, and 25th and 75th percentile wages.
WAGES = [
    (1, 2017, 40, 20, 60),
    (2, 2017, 60, 0, 70),
    (1, 2018, 75, 50, 100),
    (-1, 2018, 9, 9, 9),
]


@pytest.fixture(scope="module")
def star(spark):
    cost_facts = [
        {"fact_id": n, "batch_year": year, "date_id": year, "hospital_id": hospital_id}
        | {
            "geographic_id": geographic_id,
            "total_costs": cost,
            "medicaid_charges": cost,
        }
        | {"net_revenue_from_stand_alone_chip": 10}
        for n, (hospital_id, geographic_id, year, cost) in enumerate(COSTS, 1)
    ]
    wage_columns = (
        "demographic_id",
        "batch_year",
        "mean_wage",
        "pct25_annual_wage",
        "pct75_annual_wage",
    )
    areas = {1: ("Alabama", "AL"), 2: ("Georgia", "GA")}
    tables = [
        (schema.HOSPITAL_INFO, HOSPITALS),
        (schema.GEOGRAPHIC_INFO, LOCATIONS),
        (schema.DATE_DIMENSION, [(year, year, 1, 1, 1) for year in range(2015, 2019)]),
        (
            schema.OCCUPATIONAL_INFO,
            [(n, 0, "Nurses", *a, "29", *ALWAYS_CURRENT) for n, a in areas.items()],
        ),
        (schema.COST_FACTS, cost_facts),
        (schema.WAGE_FACTS, [dict(zip(wage_columns, row)) for row in WAGES]),
    ]
    return DataFrameSource(
        {table.name: make_df(spark, table, rows) for table, rows in tables}
    )


def cleaned(spark, *reports):
    return costs.clean_reports(make_df(spark, schema.COST_REPORTS, reports))


def make_typed_estimates_df(spark, *estimates):
    return wages.typed_estimates(make_df(spark, schema.WAGE_ROWS, estimates))


def assert_df_rows_equal(df, *expected):
    assert_rows_equal(collect_sorted_rows(df), expected)


def test_cost_trend_compares_with_previous_calendar_year(star):
    assert_df_rows_equal(
        kpis.yearly_cost_trend(star),
        ("AL", 2015, 1, None, None),
        ("AL", 2017, 2, 150.0, None),
        ("AL", 2018, 2, 250.0, 100.0),
    )


def test_costs_are_joined_to_wages_by_state(star):
    result = kpis.cost_beside_wage(star)
    assert_df_rows_equal(
        result, ("AL", 2017, 2, 1, 75, 40), ("AL", 2018, 2, 1, 125, 75)
    )


def test_cost_growth_tracks_provider_across_name_change(star):
    assert_df_rows_equal(
        kpis.top_cost_growth(star, count=1), ("AL", 2018, 1, 10, 200, 100, 100)
    )


def test_rollup_counts_each_report_once_per_level(star):
    totals = (2, 2, 250, 20, 0.08)
    assert_df_rows_equal(
        kpis.medicaid_rollup(star).filter("cal_year = 2018").drop("cal_year"),
        ("city", "AL", "EAST", "A", 1, 1, 200, 10, 0.05),
        ("city", "AL", "EAST", "B", 1, 1, 50, 10, 0.2),
        ("county", "AL", "EAST", None, *totals),
        ("state", "AL", None, None, *totals),
        ("all", None, None, None, *totals),
    )


def test_wage_trend_aggregates_areas_and_skips_spread_with_zero_denominator(star):
    assert_df_rows_equal(
        kpis.wage_trend(star),
        ("Nurses", 2017, 2, 50, None, 3, None),
        ("Nurses", 2018, 1, 75, None, 2, 1.5),
    )


def test_latest_report_is_selected_by_date_with_point_in_time_name(star):
    assert_df_rows_equal(
        providers.latest_reports(star),
        (10, 2, year_start(2018), "NEW", 200, None, 3),
        (20, 4, year_start(2018), "FLAT", 50, None, 3),
    )


def test_before_after_comparison_weights_known_providers_equally(spark, star):
    later_costs = [(10, 500), (10, 700), (20, 150), (30, 9_999)]
    reports = [
        report(n, provider_ccn=p, total_costs=str(c))
        for n, (p, c) in enumerate(later_costs)
    ]
    result = kpis.compare_costs_before_after(star, cleaned(spark, *reports), 2020)
    assert_df_rows_equal(result, ("AL", 2, (200 + 50) / 2, (600 + 150) / 2, 3))


def test_excess_costs_use_state_trend_and_provider_baseline(spark, star):
    # The geometric mean of 2x and flat growth is 2 ** 0.5. Provider 20's baseline is 50 in mid-2017.
    reports_df = cleaned(
        spark, report(1, provider_ccn=20, total_costs=str(3 * 50 * 2**1.25))
    )
    assert_df_rows_equal(
        models.excess_costs(star, reports_df, 2020), ("AL", 2020, 1, 2**0.5, 3)
    )


def test_turnover_distinguishes_returning_and_new_providers(spark, star):
    providers_by_year = {2020: [10, 30, 30], 2021: [20, 30], 2023: [40]}
    rows = [
        (year, provider)
        for year in providers_by_year
        for provider in providers_by_year[year]
    ]
    reports_df = cleaned(
        spark, *(report(n, y, provider_ccn=p) for n, (y, p) in enumerate(rows))
    )
    assert_df_rows_equal(
        providers.turnover(reports_df, star.read(schema.HOSPITAL_INFO)),
        (2020, 2, 1, 0, 1, 1),
        (2021, 2, 1, 1, 0, 1),
        (2023, 1, 0, 0, 1, 2),
    )


def test_point_in_time_join_uses_version_valid_on_report_date(spark, star):
    dates = [datetime.date(1999, 12, 31), datetime.date(2017, 12, 31), year_start(2018)]
    provider_fields = (10, "?", "AL", "EAST", "B")
    staged_rows = [
        (n, 2019, d.year, 0, d.month, d.day, *provider_fields)
        for n, d in enumerate(dates)
    ]
    facts_df = build_point_in_time_report_facts(
        make_df(spark, schema.COST_STAGING, staged_rows), star
    )
    assert collect_sorted_rows(
        facts_df, "src_seq", "hospital_id", "hospital_name", "geographic_id"
    ) == [
        (0, -1, None, -1),
        (1, 1, "OLD", 2),
        (2, 2, "NEW", 2),
    ]


def test_rural_urban_margins_for_single_quarter(spark):
    # With 200 of other revenue, these give total revenues of 400, 250 and 0.
    net_income_by_service_income = {"200": "5", "50": "-5", "-200": "0"}
    reports = [
        report(
            n, net_income_from_service_to_patients=service_income, net_income=net_income
        )
        for n, (service_income, net_income) in enumerate(
            net_income_by_service_income.items()
        )
    ]
    result = kpis.rural_urban_margins(cleaned(spark, *reports))
    assert_df_rows_equal(result, ("U", 2020, 1, 3, 650, 350, 1 / 3, (0.5 + 0.2) / 2))


def test_employment_trend_deduplicates_areas_and_weights_wages_by_employment(spark):
    estimates_df = make_typed_estimates_df(
        spark,
        make_wage_row(1, tot_emp="30", a_mean="10"),
        make_wage_row(2, tot_emp="999"),
        make_wage_row(3, tot_emp="10", a_mean="50", area_title="Mobile"),
        make_wage_row(4, 2022, tot_emp="50", a_mean="30"),
    )
    assert_df_rows_equal(
        kpis.employment_trend(estimates_df).drop("naics", "occ_title"),
        (2020, 2, 40, 20, 100),
        (2022, 1, 50, 30, 125),
    )


def test_correlation_is_null_for_constant_values_with_unequal_group_sizes(spark):
    states = [
        state for state, count in {"A": 1, "B": 3, "C": 7}.items() for _ in range(count)
    ]
    rows = [(2020, s, str(ord(s)), "50000.1") for s in states]
    rows += [(2021, s, "50000.1", str(ord(s))) for s in states]
    reports = [
        report(0, year, state_code=s, total_costs=cost) for year, s, cost, _ in rows
    ]
    estimates = [
        make_wage_row(0, year, prim_state=s, a_mean=wage) for year, s, _, wage in rows
    ]
    reports = costs.parse_reports(make_df(spark, schema.COST_REPORTS, reports))
    assert_df_rows_equal(
        kpis.cost_wage_correlation(
            reports.coalesce(1), make_typed_estimates_df(spark, *estimates).coalesce(1)
        ),
        (2020, 3, None, None, None),
        (2021, 3, None, 0.0, 50000.1),
    )


def test_key_cardinality_estimates_ignore_duplicates_and_partitioning(spark):
    def estimate_counts(df):
        counts_df = profiling.estimate_key_cardinality(df, ["key"])
        return [
            count
            for _, count in collect_sorted_rows(
                counts_df, "batch_label", "distinct_keys"
            )
        ]

    keys_df = spark.range(0, 60_000, 1, 2).selectExpr(
        "2020 + id % 3 AS batch_year", "id DIV 2 AS key"
    )
    duplicated_df = keys_df.union(keys_df.filter("key % 3 = 0")).repartition(7, rand(1))
    assert (
        estimate_counts(duplicated_df)
        == estimate_counts(keys_df)
        == pytest.approx([20e3] * 3 + [30e3], rel=0.03)
    )
