"""DuckDB reference SQL for testing the KPIs and models."""

from starloom.queries.cleaning_sql import (
    CLEAN_COST_REPORTS,
    CLEAN_WAGES,
    expand_template,
)
from starloom.queries.staging_sql import STAGED_COSTS

COSTS_WITH_DIMENSIONS = """
SELECT f.*, state_code, county, city, cal_year, provider_ccn
FROM cost_facts f
JOIN geographic_info USING (geographic_id)
JOIN date_dimension USING (date_id)
LEFT JOIN hospital_info USING (hospital_id)
"""

YEARLY_COST_TREND = f"""
WITH totals AS (
    SELECT state_code, cal_year, count(*) AS reports, sum(total_costs) AS total_costs
    FROM ({COSTS_WITH_DIMENSIONS})
    GROUP BY ALL
)
SELECT t.*, t.total_costs - p.total_costs AS cost_change
FROM totals t LEFT JOIN totals p ON p.state_code = t.state_code AND p.cal_year = t.cal_year - 1
"""

COST_VS_WAGE = f"""
SELECT state_code, cal_year, reports, wage_estimates, mean_cost, mean_wage
FROM (
    SELECT state_code, cal_year, count(total_costs) AS reports, avg(total_costs) AS mean_cost
    FROM ({COSTS_WITH_DIMENSIONS})
    GROUP BY ALL
)
JOIN (
    SELECT area_code AS state_code, batch_year AS cal_year, count(mean_wage) AS wage_estimates,
        avg(mean_wage) AS mean_wage
    FROM wage_facts JOIN occupational_info USING (demographic_id)
    GROUP BY ALL
) USING (state_code, cal_year)
WHERE reports > 0 AND wage_estimates > 0
"""

COST_BEFORE_AND_AFTER = f"""
SELECT state_code, count(*) AS providers, avg(earlier) AS cost_before, avg(later) AS cost_after,
    cost_after / nullif(cost_before, 0) AS cost_ratio
FROM (
    SELECT provider_ccn, avg(total_costs) AS earlier
    FROM cost_facts JOIN hospital_info USING (hospital_id) JOIN date_dimension USING (date_id)
    WHERE cal_year < 2020
    GROUP BY ALL
)
JOIN (
    SELECT provider_ccn, avg(total_costs) AS later, arg_min(state_code, src_seq) AS state_code
    FROM ({STAGED_COSTS})
    WHERE cal_year >= 2020
    GROUP BY ALL
) USING (provider_ccn)
WHERE earlier IS NOT NULL
GROUP BY state_code
"""

RURAL_URBAN_MARGINS = f"""
SELECT rural_versus_urban, year(fiscal_year_begin_date)::INTEGER AS cal_year,
    quarter(fiscal_year_begin_date)::INTEGER AS cal_quarter, count(*) AS reports,
    sum(total_revenue) AS total_income, sum(total_revenue - total_costs) AS profit,
    count(*) FILTER (net_income < 0) / count(*) AS loss_share,
    median(profit_margin) AS median_margin
FROM ({CLEAN_COST_REPORTS})
GROUP BY ALL
"""

MEDICAID_ROLLUP = f"""
SELECT cal_year,
    ['city', 'county', 'state', 'all'][bit_count(grouping(state_code, county, city)) + 1]
        AS geo_level,
    state_code, county, city, count(*) AS reports, count(DISTINCT provider_ccn) AS providers,
    coalesce(sum(medicaid_charges), 0) + coalesce(sum(stand_alone_chip_charges), 0) AS charges,
    coalesce(sum(net_revenue_from_medicaid), 0)
        + coalesce(sum(net_revenue_from_stand_alone_chip), 0) AS revenue,
    revenue / nullif(charges, 0) AS recovery_rate
FROM ({COSTS_WITH_DIMENSIONS})
GROUP BY cal_year, ROLLUP (state_code, county, city)
"""

TOP_COST_GROWTH = f"""
WITH totals AS (
    SELECT state_code, provider_ccn, cal_year, sum(total_costs) AS costs
    FROM ({COSTS_WITH_DIMENSIONS})
    WHERE total_costs IS NOT NULL
    GROUP BY ALL
)
SELECT t.state_code, t.cal_year,
    row_number() OVER (
        PARTITION BY t.state_code, t.cal_year ORDER BY t.costs - p.costs DESC, t.provider_ccn
    )::INTEGER AS cost_rank,
    t.provider_ccn, t.costs AS total_costs, p.costs AS previous_costs,
    t.costs - p.costs AS cost_change
FROM totals t
JOIN totals p ON p.state_code = t.state_code AND p.provider_ccn = t.provider_ccn
    AND p.cal_year = t.cal_year - 1
QUALIFY cost_rank <= 10
"""

WAGE_TREND = """
WITH levels AS (
    SELECT occupation_title, batch_year, count(*) AS wage_estimates, avg(mean_wage) AS mean_wage,
        avg(mean_hourly_wage) AS mean_hourly_wage,
        avg(pct75_annual_wage / pct25_annual_wage) FILTER (pct25_annual_wage > 0) AS wage_spread
    FROM wage_facts JOIN occupational_info USING (demographic_id)
    WHERE occupation_title IS NOT NULL
    GROUP BY ALL
)
SELECT t.*, t.mean_wage / nullif(p.mean_wage, 0) AS growth_ratio
FROM levels t
LEFT JOIN levels p ON p.occupation_title = t.occupation_title AND p.batch_year = t.batch_year - 1
"""

EMPLOYMENT_TREND = f"""
SELECT *, 100 * employment
    / nullif(first(employment) OVER (PARTITION BY naics, occ_title ORDER BY batch_year), 0)
    AS employment_index
FROM (
    SELECT naics, occ_title, batch_year, count(*) AS areas, sum(tot_emp) AS employment,
        sum(tot_emp * a_mean) / nullif(employment, 0) AS weighted_wage
    FROM (
        SELECT DISTINCT ON (batch_year, naics, occ_title, area_title, prim_state) *
        FROM ({CLEAN_WAGES})
        ORDER BY src_seq
    )
    WHERE occ_title IS NOT NULL
    GROUP BY naics, occ_title, batch_year
)
"""

_HAS_VARIANCE = "stddev_pop(@) > 1e-12 * avg(abs(@))"

COST_WAGE_CORRELATION = f"""
SELECT cal_year, count(*) AS states,
    if({expand_template(_HAS_VARIANCE, "xy", " AND ")}, corr(y, x), NULL) AS correlation,
    if({expand_template(_HAS_VARIANCE, "x")}, regr_slope(y, x), NULL) AS slope,
    if({expand_template(_HAS_VARIANCE, "x")}, regr_intercept(y, x), NULL) AS intercept
FROM (SELECT state_code, cal_year, avg(total_costs) AS y FROM ({STAGED_COSTS}) GROUP BY ALL)
JOIN (
    SELECT prim_state AS state_code, batch_year AS cal_year, avg(a_mean) AS x
    FROM ({CLEAN_WAGES})
    GROUP BY ALL
) USING (state_code, cal_year)
WHERE x IS NOT NULL
GROUP BY cal_year
HAVING states >= 3
"""

LATEST_REPORTS = """
SELECT DISTINCT ON (provider_ccn) provider_ccn, fact_id,
    make_date(cal_year, cal_month, cal_day) AS begin_date, hospital_name, total_costs, net_income,
    count(*) OVER (PARTITION BY provider_ccn) AS reports
FROM cost_facts JOIN hospital_info USING (hospital_id) JOIN date_dimension USING (date_id)
ORDER BY begin_date DESC, batch_year DESC, fact_id DESC
"""

PROVIDER_TURNOVER = f"""
WITH sightings AS (SELECT DISTINCT batch_year, provider_ccn FROM ({CLEAN_COST_REPORTS})),
batches AS (SELECT batch_year, list(provider_ccn) AS present FROM sightings GROUP BY ALL),
compared AS (
    SELECT *,
        coalesce(
            lag(present) OVER (ORDER BY batch_year),
            (SELECT list(DISTINCT provider_ccn) FROM hospital_info WHERE is_current),
            []
        ) AS previous,
        list_concat(
            (SELECT list(provider_ccn) FROM hospital_info),
            (SELECT list(provider_ccn) FROM sightings s WHERE s.batch_year < b.batch_year),
            []
        ) AS known
    FROM batches b
)
SELECT batch_year, len(present) AS providers, len(list_intersect(present, previous)) AS continuing,
    len(list_intersect(present, known)) - continuing AS returned,
    providers - continuing - returned AS first_time, len(previous) - continuing AS dropped_out
FROM compared
"""

HOSPITAL_LINEAGES = f"""
WITH RECURSIVE sites AS MATERIALIZED (
    SELECT DISTINCT provider_ccn, [hospital_name, state_code, county, city] AS site
    FROM ({CLEAN_COST_REPORTS})
),
reach (provider_ccn, reached) AS (
    SELECT provider_ccn, provider_ccn FROM sites
    UNION
    SELECT r.provider_ccn, b.provider_ccn
    FROM reach r JOIN sites a ON a.provider_ccn = r.reached JOIN sites b USING (site)
)
SELECT provider_ccn, min(reached) AS lineage_id, count(DISTINCT reached) AS lineage_size
FROM reach
GROUP BY ALL
"""

EXCESS_COSTS = f"""
WITH training AS (
    SELECT state_code, provider_ccn, cal_year AS x, ln(total_costs) AS y
    FROM ({COSTS_WITH_DIMENSIONS})
    WHERE total_costs > 0 AND cal_year < 2020 AND provider_ccn IS NOT NULL
),
slopes AS (
    SELECT state_code, sum(dx * dy) / sum(dx * dx) AS slope
    FROM (
        SELECT state_code, x - avg(x) OVER provider AS dx, y - avg(y) OVER provider AS dy
        FROM training
        WINDOW provider AS (PARTITION BY state_code, provider_ccn)
    )
    GROUP BY state_code
    HAVING sum(dx * dx) > 0
),
levels AS (
    SELECT state_code, provider_ccn, slope, avg(y - slope * x) AS level
    FROM training JOIN slopes USING (state_code)
    GROUP BY ALL
)
SELECT state_code, cal_year, count(*) AS reports, exp(slope) AS yearly_growth,
    exp(avg(ln(total_costs) - level - slope * cal_year)) AS excess_ratio
FROM ({STAGED_COSTS}) JOIN levels USING (state_code, provider_ccn)
WHERE total_costs > 0 AND cal_year >= 2020
GROUP BY ALL
"""
