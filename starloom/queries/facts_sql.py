"""DuckDB reference SQL for testing the fact jobs."""

from starloom.model.schema import COST_MEASURES, WAGE_MEASURES
from starloom.queries.cleaning_sql import expand_template
from starloom.queries.staging_sql import FINANCIAL_COLUMNS, OCCUPATION_JOIN_CONDITION

GEOGRAPHY_JOIN_CONDITION = (
    "(g.state_code, g.county, g.city) = (s.state_code, s.county, s.city)"
)
DATE_JOIN_CONDITION = (
    "(d.cal_year, d.cal_month, d.cal_day) = (s.cal_year, s.cal_month, s.cal_day)"
)

_COSTS = expand_template("@", COST_MEASURES)
_WAGES = expand_template("@", WAGE_MEASURES)
_DATE_IDS_BY_YEAR = (
    "(SELECT cal_year, max(date_id) AS date_id FROM date_dimension GROUP BY cal_year)"
)

COARSE_FINANCIAL_FACTS = f"""
WITH kept AS MATERIALIZED (
    SELECT DISTINCT ON (hospital_name) *
    FROM cost_staging JOIN {_DATE_IDS_BY_YEAR} USING (cal_year)
    ORDER BY date_id DESC, src_seq
)
SELECT hospital_id, geographic_id, date_id, {FINANCIAL_COLUMNS}
FROM kept
JOIN (FROM hospital_info WHERE is_current) USING (hospital_name)
JOIN geographic_info USING (state_code)
"""

COARSE_COST_FACTS = f"""
SELECT DISTINCT ON (hospital_id) hospital_id, geographic_id, date_id, {_COSTS}
FROM cost_staging
JOIN {_DATE_IDS_BY_YEAR} USING (cal_year)
JOIN geographic_info USING (state_code)
JOIN hospital_info USING (provider_ccn)
ORDER BY date_id DESC, src_seq, geographic_id
"""

COARSE_WAGE_FACTS = f"""
SELECT DISTINCT ON (demographic_id) demographic_id, date_id, {_WAGES}
FROM wage_staging
JOIN {_DATE_IDS_BY_YEAR} ON cal_year = batch_year
JOIN occupational_info USING (naics, occupation_title, area_name, area_code)
ORDER BY date_id DESC, src_seq
"""

KEYED_COST_FACTS = f"""
SELECT src_seq, batch_year,
    (SELECT coalesce(max(hospital_id), -1) FROM hospital_info h
        WHERE is_current AND h.provider_ccn = s.provider_ccn) AS hospital_id,
    (SELECT coalesce(max(geographic_id), -1) FROM geographic_info g
        WHERE is_current AND {GEOGRAPHY_JOIN_CONDITION}) AS geographic_id,
    (SELECT coalesce(max(date_id), -1) FROM date_dimension d WHERE {DATE_JOIN_CONDITION}) AS date_id,
    {_COSTS}
FROM cost_staging s
"""

KEYED_FINANCIAL_FACTS = f"""
SELECT * EXCLUDE ({_COSTS}), {FINANCIAL_COLUMNS} FROM ({KEYED_COST_FACTS})
"""

KEYED_WAGE_FACTS = f"""
SELECT src_seq, batch_year,
    (SELECT coalesce(max(demographic_id), -1) FROM occupational_info o
        WHERE is_current AND {OCCUPATION_JOIN_CONDITION}) AS demographic_id,
    (SELECT coalesce(max(date_id), -1) FROM date_dimension WHERE cal_year = batch_year) AS date_id,
    {_WAGES}
FROM wage_staging s
"""

COST_FACTS_AS_OF = f"""
SELECT DISTINCT ON (src_seq) src_seq, begin_date,
    coalesce(h.hospital_id, -1) AS hospital_id, h.hospital_name,
    coalesce(g.geographic_id, -1) AS geographic_id, rural_vs_urban, total_costs
FROM (SELECT *, make_date(cal_year, cal_month, cal_day) AS begin_date FROM cost_staging) s
LEFT JOIN hospital_info h ON h.provider_ccn = s.provider_ccn
    AND h.effective_date <= begin_date AND begin_date < h.expiration_date
LEFT JOIN geographic_info g ON {GEOGRAPHY_JOIN_CONDITION}
    AND g.effective_date <= begin_date AND begin_date < g.expiration_date
ORDER BY h.hospital_id DESC, g.geographic_id DESC
"""

COARSE_AMOUNTS = f"""
SELECT 'financial' AS fact_name, hospital_id AS member_id, geographic_id, date_id,
    total_income AS amount
FROM ({COARSE_FINANCIAL_FACTS})
UNION ALL SELECT 'cost', hospital_id, geographic_id, date_id, total_costs FROM ({COARSE_COST_FACTS})
UNION ALL SELECT 'wage', demographic_id, NULL, date_id, mean_wage FROM ({COARSE_WAGE_FACTS})
"""

REBUILT_FACT_SUMMARY = f"""
SELECT fact_name, member_id, count(*) AS row_count, min(geographic_id) AS min_geographic_id,
    max(geographic_id) AS max_geographic_id, date_id, amount
FROM ({COARSE_AMOUNTS})
GROUP BY ALL
"""

# Exclude fact_id because new facts may be assigned IDs in any order.
REFRESHED_COST_FACTS = f"""
SELECT * EXCLUDE (fact_id) FROM cost_facts ANTI JOIN cost_staging USING (batch_year)
UNION ALL BY NAME
SELECT * EXCLUDE (src_seq) FROM ({KEYED_COST_FACTS})
"""

FOREIGN_KEY_HEALTH = """
WITH foreign_keys AS (
    SELECT 'cost_facts' AS table_name, column_name, batch_year, id
    FROM cost_facts UNPIVOT (id FOR column_name IN (date_id, hospital_id, geographic_id))
    UNION ALL
    SELECT 'wage_facts', column_name, batch_year, id
    FROM wage_facts UNPIVOT (id FOR column_name IN (demographic_id, date_id))
),
targets AS (
    SELECT 'date_id' AS column_name, date_id AS id, true AS is_current FROM date_dimension
    UNION ALL SELECT 'hospital_id', hospital_id, is_current FROM hospital_info
    UNION ALL SELECT 'geographic_id', geographic_id, is_current FROM geographic_info
    UNION ALL SELECT 'demographic_id', demographic_id, is_current FROM occupational_info
)
SELECT table_name, column_name, batch_year, count(*) AS row_count,
    count(*) FILTER (id = -1) AS unresolved,
    count(*) FILTER (id <> -1 AND is_current IS NULL) AS dangling,
    count(*) FILTER (NOT is_current) AS expired,
    count(DISTINCT id) FILTER (id <> -1 AND is_current IS NULL) AS dangling_ids
FROM foreign_keys LEFT JOIN targets USING (column_name, id)
GROUP BY ALL
"""

FACT_RECONCILIATION = f"""
WITH totals (fact_name, variant, row_count, amount_sum) AS (
    SELECT 'financial', 'staging', count(*), sum(total_income)
    FROM (SELECT {FINANCIAL_COLUMNS} FROM cost_staging)
    UNION ALL SELECT 'financial', 'as_written', count(*), sum(total_income)
    FROM ({COARSE_FINANCIAL_FACTS})
    UNION ALL SELECT 'financial', 'keyed', count(*), sum(total_income)
    FROM ({KEYED_FINANCIAL_FACTS})
    UNION ALL SELECT 'cost', 'staging', count(*), sum(total_costs) FROM cost_staging
    UNION ALL SELECT 'cost', 'as_written', count(*), sum(total_costs) FROM ({COARSE_COST_FACTS})
    UNION ALL SELECT 'cost', 'keyed', count(*), sum(total_costs) FROM ({KEYED_COST_FACTS})
    UNION ALL SELECT 'wage', 'staging', count(*), sum(mean_wage) FROM wage_staging
    UNION ALL SELECT 'wage', 'as_written', count(*), sum(mean_wage) FROM ({COARSE_WAGE_FACTS})
    UNION ALL SELECT 'wage', 'keyed', count(*), sum(mean_wage) FROM ({KEYED_WAGE_FACTS})
)
SELECT t.*, t.amount_sum / nullif(s.amount_sum, 0) AS amount_ratio
FROM totals t JOIN totals s ON s.fact_name = t.fact_name AND s.variant = 'staging'
"""
