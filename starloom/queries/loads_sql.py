"""DuckDB reference SQL for testing keyed loads of the raw rows."""

from starloom.model.schema import GEOGRAPHY, HOSPITAL, OCCUPATION
from starloom.queries.dimensions_sql import (
    DATES_BY_ARRIVAL,
    HOSPITAL_HISTORY,
    MERGED_DATES,
    OCCUPATION_HISTORY,
    GEOGRAPHY_HISTORY,
    yearly_states_sql,
)
from starloom.queries.facts_sql import DATE_JOIN_CONDITION, GEOGRAPHY_JOIN_CONDITION
from starloom.queries.staging_sql import (
    FINANCIAL_COLUMNS,
    OCCUPATION_JOIN_CONDITION,
    STAGED_COSTS,
    STAGED_WAGES,
)

_CURRENT_AS_OF_BATCH = "is_current AND since <= s.batch_year AND s.batch_year < until"

LOADED_FACTS = f"""
WITH hospitals AS MATERIALIZED ({yearly_states_sql(HOSPITAL)}),
places AS MATERIALIZED ({yearly_states_sql(GEOGRAPHY)}),
occupations AS MATERIALIZED ({yearly_states_sql(OCCUPATION)}),
dates AS MATERIALIZED ({DATES_BY_ARRIVAL}),
reports AS MATERIALIZED (
    SELECT src_seq, batch_year, total_costs, {FINANCIAL_COLUMNS},
        (SELECT max(hospital_id) FROM hospitals h
            WHERE {_CURRENT_AS_OF_BATCH} AND h.provider_ccn = s.provider_ccn) AS member_id,
        (SELECT max(geographic_id) FROM places g WHERE {_CURRENT_AS_OF_BATCH} AND {GEOGRAPHY_JOIN_CONDITION})
            AS geographic_id,
        (SELECT max(date_id) FROM dates d WHERE since <= s.batch_year AND {DATE_JOIN_CONDITION}) AS date_id
    FROM ({STAGED_COSTS}) s
)
SELECT 'financial' AS fact_name, src_seq, batch_year, member_id, geographic_id, date_id,
    total_income AS amount
FROM reports
UNION ALL
SELECT 'cost', src_seq, batch_year, member_id, geographic_id, date_id, total_costs FROM reports
UNION ALL
SELECT 'wage', src_seq, batch_year,
    (SELECT max(demographic_id) FROM occupations o WHERE {_CURRENT_AS_OF_BATCH} AND {OCCUPATION_JOIN_CONDITION}),
    -1,
    (SELECT coalesce(max(date_id), -1) FROM dates
        WHERE since <= s.batch_year AND cal_year = s.batch_year),
    mean_wage
FROM ({STAGED_WAGES}) s
"""

LOADED_TABLE_SUMMARY = f"""
WITH members AS (
    SELECT 'hospital_info' AS table_name, hospital_id AS id, is_current FROM ({HOSPITAL_HISTORY})
    UNION ALL SELECT 'geographic_info', geographic_id, is_current FROM ({GEOGRAPHY_HISTORY})
    UNION ALL SELECT 'occupational_info', demographic_id, is_current FROM ({OCCUPATION_HISTORY})
    UNION ALL SELECT 'date_dimension', date_id, NULL FROM ({MERGED_DATES})
),
loaded AS MATERIALIZED (
    SELECT 'cost_facts' AS table_name, batch_year, total_costs AS amount FROM ({STAGED_COSTS})
    UNION ALL SELECT 'wage_facts', batch_year, mean_wage FROM ({STAGED_WAGES})
),
earlier AS (
    SELECT 'cost_facts' AS table_name, batch_year, total_costs AS amount FROM cost_facts
    UNION ALL SELECT 'wage_facts', batch_year, mean_wage FROM wage_facts
),
facts AS (FROM loaded UNION ALL FROM earlier ANTI JOIN loaded USING (batch_year))
SELECT table_name, count(id) AS row_count, count(DISTINCT id) AS distinct_ids,
    coalesce(max(id), 0) AS max_id,
    if(table_name = 'date_dimension', NULL, count(*) FILTER (is_current)) AS current_rows,
    NULL::DOUBLE AS amount_sum
FROM unnest(['hospital_info', 'geographic_info', 'occupational_info', 'date_dimension'])
    AS listed (table_name)
LEFT JOIN members USING (table_name)
GROUP BY table_name
UNION ALL
SELECT table_name, count(batch_year), count(batch_year), NULL, NULL, sum(amount)
FROM unnest(['cost_facts', 'wage_facts']) AS listed (table_name)
LEFT JOIN facts USING (table_name)
GROUP BY table_name
"""
