"""DuckDB reference queries for testing the table maintenance jobs."""

from starloom.model.schema import COST_MEASURES, WAGE_MEASURES
from starloom.queries.cleaning_sql import expand_template
from starloom.queries.staging_sql import STAGED_COSTS

TABLE_SIZES = """
WITH sizes (table_name, row_count, highest, current_rows) AS (
    SELECT 'hospital_info', count(*), max(hospital_id), count(*) FILTER (is_current)
    FROM hospital_info
    UNION ALL SELECT 'geographic_info', count(*), max(geographic_id), count(*) FILTER (is_current)
    FROM geographic_info
    UNION ALL SELECT 'occupational_info', count(*), max(demographic_id),
        count(*) FILTER (is_current)
    FROM occupational_info
    UNION ALL SELECT 'date_dimension', count(*), max(date_id), NULL FROM date_dimension
    UNION ALL SELECT 'cost_staging', count(*), max(src_seq), NULL FROM cost_staging
    UNION ALL SELECT 'wage_staging', count(*), max(src_seq), NULL FROM wage_staging
    UNION ALL SELECT 'cost_facts', count(*), max(fact_id), NULL FROM cost_facts
    UNION ALL SELECT 'wage_facts', count(*), max(fact_id), NULL FROM wage_facts
)
SELECT table_name, row_count, coalesce(highest, 0) AS max_id, current_rows,
    if(row_count = 0, 'initial', 'incremental') AS next_load
FROM sizes
"""

ENSURED_TABLES = f"""
SELECT table_name, regexp_matches(table_name, '_(staging|facts)$') AS created_first,
    false AS created_second, row_count
FROM (
    SELECT table_name, row_count FROM ({TABLE_SIZES})
    UNION ALL VALUES ('financial_staging', 0), ('financial_facts', 0)
)
"""

RESET_PHASES = f"""
SELECT phase, table_name,
    CASE
        WHEN phase = 'loaded' THEN row_count
        WHEN phase = 'one_emptied' AND table_name <> 'cost_facts' THEN row_count
        WHEN phase = 'reloaded' AND table_name = 'hospital_info' THEN row_count
        ELSE 0
    END AS row_count,
    (SELECT string_agg(column_name, ',' ORDER BY column_name) FROM information_schema.columns c
        WHERE c.table_name = s.table_name) AS column_names
FROM (
    SELECT *, unnest(['loaded', 'one_emptied', 'all_emptied', 'reloaded']) AS phase
    FROM ({TABLE_SIZES})
) s
"""

STAGING_AFTER_EACH_LOAD = f"""
SELECT batch_year AS loaded_year, cal_year, count(*) AS row_count,
    count(DISTINCT provider_ccn) AS providers, sum(total_costs) AS total_costs
FROM ({STAGED_COSTS})
GROUP BY ALL
"""

FLAT_COSTS = f"""
SELECT fact_id, batch_year, make_date(cal_year, cal_month, cal_day) AS begin_date, provider_ccn,
    hospital_name, state_code, county, city, rural_vs_urban, {expand_template("@", COST_MEASURES)}
FROM cost_facts
LEFT JOIN hospital_info USING (hospital_id)
LEFT JOIN geographic_info USING (geographic_id)
LEFT JOIN date_dimension USING (date_id)
"""

FLAT_WAGES = f"""
SELECT fact_id, batch_year, make_date(cal_year, cal_month, cal_day) AS begin_date, naics,
    occupation_title, area_name, area_code, industry_group, {expand_template("@", WAGE_MEASURES)}
FROM wage_facts
LEFT JOIN occupational_info USING (demographic_id)
LEFT JOIN date_dimension USING (date_id)
"""
