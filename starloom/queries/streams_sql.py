"""DuckDB reference queries for testing the final output of the streaming jobs."""

from starloom.queries.cleaning_sql import CLEAN_COST_REPORTS
from starloom.queries.staging_sql import BATCH_HOSPITALS

COST_TOTALS = f"""
SELECT state_code, year(fiscal_year_begin_date)::INTEGER AS cal_year, count(*) AS reports,
    sum(total_costs) AS total_costs, sum(total_revenue) AS total_revenue
FROM ({CLEAN_COST_REPORTS})
GROUP BY ALL
"""

NAME_HISTORY = f"""
SELECT provider_ccn, hospital_name, effective_date,
    coalesce(lead(effective_date) OVER in_order, DATE '9999-12-31') AS expiration_date,
    lead(effective_date) OVER in_order IS NULL AS is_current
FROM (
    SELECT *, make_date(batch_year, 1, 1) AS effective_date
    FROM ({BATCH_HOSPITALS})
    QUALIFY hospital_name
        IS DISTINCT FROM lag(hospital_name) OVER (PARTITION BY provider_ccn ORDER BY batch_year)
)
WINDOW in_order AS (PARTITION BY provider_ccn ORDER BY effective_date)
"""

LATEST_FIXES = """
SELECT naics, occupation_title, area_name, area_code, fix_id, industry_group,
    count(*) OVER same_key AS fixes
FROM (SELECT DISTINCT * FROM occupation_fixes)
WINDOW same_key AS (PARTITION BY naics, occupation_title, area_name, area_code)
QUALIFY row_number() OVER (same_key ORDER BY entered_at DESC, fix_id DESC) = 1
"""
