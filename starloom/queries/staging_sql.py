"""DuckDB reference queries for testing the dimension input and staging jobs."""

from starloom.model.schema import COST_MEASURES, OCCUPATION_KEY
from starloom.queries.cleaning_sql import (
    CLEAN_COST_REPORTS,
    CLEAN_WAGES,
    WAGES_WITH_NULLS,
    expand_template,
)

FINANCIAL_COLUMNS = """
net_income_from_service_to_patients + net_revenue_from_medicaid
    + net_revenue_from_stand_alone_chip AS total_income,
total_income - total_costs AS profit,
net_income_from_service_to_patients / nullif(total_income, 0) AS profit_margin
"""

OCCUPATION_JOIN_CONDITION = expand_template(
    "s.@ IS NOT DISTINCT FROM o.@", OCCUPATION_KEY, " AND "
)

STAGED_COSTS = f"""
SELECT src_seq, batch_year,
    year(fiscal_year_begin_date)::INTEGER AS cal_year,
    quarter(fiscal_year_begin_date)::INTEGER AS cal_quarter,
    month(fiscal_year_begin_date)::INTEGER AS cal_month,
    day(fiscal_year_begin_date)::INTEGER AS cal_day,
    provider_ccn, hospital_name, state_code, county, city, {expand_template("@", COST_MEASURES)}
FROM ({CLEAN_COST_REPORTS})
"""

STAGED_FINANCIALS = f"""
SELECT * EXCLUDE ({expand_template("@", COST_MEASURES)}), {FINANCIAL_COLUMNS} FROM ({STAGED_COSTS})
"""

STAGED_WAGES = f"""
SELECT src_seq, batch_year, naics,
    occ_title AS occupation_title, area_title AS area_name, prim_state AS area_code,
    h_mean AS mean_hourly_wage, a_mean AS mean_wage, a_median AS median_annual_wage,
    a_pct25 AS pct25_annual_wage, h_pct25 AS pct25_hourly_wage,
    a_pct75 AS pct75_annual_wage, h_pct75 AS pct75_hourly_wage
FROM ({CLEAN_WAGES})
"""

BATCH_HOSPITALS = f"""
SELECT DISTINCT ON (batch_year, provider_ccn) batch_year, provider_ccn, hospital_name, src_seq
FROM ({CLEAN_COST_REPORTS})
ORDER BY src_seq
"""

BATCH_GEOGRAPHIES = f"""
SELECT DISTINCT ON (batch_year, state_code, county, city)
    batch_year, state_code, county, city, rural_versus_urban AS rural_vs_urban, src_seq
FROM ({CLEAN_COST_REPORTS})
ORDER BY src_seq
"""

BATCH_DATES = f"""
SELECT *, row_number() OVER (PARTITION BY batch_year ORDER BY src_seq) AS seen_order
FROM (
    SELECT batch_year, make_date(cal_year, cal_month, cal_day) AS begin_date,
        cal_year, cal_quarter, cal_month, cal_day, min(src_seq) AS src_seq
    FROM ({STAGED_COSTS})
    GROUP BY ALL
)
"""

BATCH_OCCUPATIONS = f"""
SELECT src_seq, batch_year, naics, occ_title AS occupation_title, area_title AS area_name,
    prim_state AS area_code, occ_code AS industry_group,
    src_seq = min(src_seq) OVER (PARTITION BY batch_year, naics, occ_title, area_title, prim_state)
        AS is_first
FROM ({WAGES_WITH_NULLS})
"""

WAGE_KEYS = f"SELECT * EXCLUDE (industry_group, is_first) FROM ({BATCH_OCCUPATIONS})"

FINANCIAL_MEASURES = f"""
SELECT src_seq, batch_year, provider_ccn, state_code, fiscal_year_begin_date AS begin_date,
    medicaid_charges, stand_alone_chip_charges, total_revenue AS total_income,
    total_revenue - total_costs AS profit, net_income
FROM ({CLEAN_COST_REPORTS})
"""

UNMATCHED_OCCUPATION_ROWS = f"""
SELECT src_seq, batch_year, {expand_template("@", OCCUPATION_KEY)}
FROM wage_staging s ANTI JOIN occupational_info o ON {OCCUPATION_JOIN_CONDITION}
"""

MATCHED_OCCUPATION_ROWS = f"""
SELECT src_seq, batch_year, {expand_template("@", OCCUPATION_KEY)}
FROM wage_staging s SEMI JOIN occupational_info o ON {OCCUPATION_JOIN_CONDITION}
"""

WAGES_WITH_OCCUPATION_VERSIONS = f"""
SELECT src_seq, demographic_id, {expand_template("s.@", OCCUPATION_KEY)}, industry_group
FROM wage_staging s LEFT JOIN occupational_info o ON {OCCUPATION_JOIN_CONDITION}
"""

FINANCIALS_WITH_DATES = f"""
SELECT src_seq, date_id, provider_ccn, make_date(cal_year, cal_month, cal_day) AS begin_date,
    medicaid_charges, stand_alone_chip_charges, total_income, profit, net_income
FROM (SELECT *, {FINANCIAL_COLUMNS} FROM cost_staging)
JOIN date_dimension USING (cal_year, cal_month, cal_day)
"""

FINANCIALS_WITH_COST_ROWS = f"""
WITH reports AS ({FINANCIAL_MEASURES})
SELECT r.src_seq, c.src_seq AS cost_seq, batch_year, r.provider_ccn, r.begin_date,
    r.total_income, r.profit
FROM reports r
JOIN reports c USING (batch_year, net_income, medicaid_charges, stand_alone_chip_charges)
"""

STAR_INPUT_SUMMARY = f"""
SELECT output_name, batch_year, count(*) AS row_count, min(src_seq) AS first_seq,
    max(src_seq) AS last_seq, sum(amount) AS amount_sum
FROM (
    SELECT 'stage_costs' AS output_name, batch_year, src_seq, total_costs AS amount
    FROM ({STAGED_COSTS})
    UNION ALL SELECT 'stage_financial', batch_year, src_seq, total_income FROM ({STAGED_FINANCIALS})
    UNION ALL SELECT 'stage_wages', batch_year, src_seq, mean_wage FROM ({STAGED_WAGES})
    UNION ALL SELECT 'dim_hospital', batch_year, src_seq, NULL FROM ({BATCH_HOSPITALS})
    UNION ALL SELECT 'dim_geography', batch_year, src_seq, NULL FROM ({BATCH_GEOGRAPHIES})
    UNION ALL SELECT 'dim_date', batch_year, src_seq, NULL FROM ({BATCH_DATES})
    UNION ALL SELECT 'dim_occupation', batch_year, src_seq, NULL FROM ({BATCH_OCCUPATIONS})
)
GROUP BY ALL
"""
