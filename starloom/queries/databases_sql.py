"""DuckDB reference queries that define the expected database state after publishing in tests."""

from starloom.model import schema
from starloom.queries.dimensions_sql import (
    DATES_BY_ARRIVAL,
    HOSPITAL_HISTORY,
    MERGED_DATES,
    OCCUPATION_HISTORY,
    GEOGRAPHY_HISTORY,
    yearly_states_sql,
)
from starloom.queries.loads_sql import LOADED_FACTS
from starloom.sources.tables import Table

COSTS_WITH_HOSPITALS = """
SELECT f.*, hospital_name, expiration_date, is_current
FROM cost_facts f LEFT JOIN hospital_info USING (hospital_id)
"""

_DIMENSION_STATES = " UNION ALL ".join(
    f"""SELECT '{schema.DIMENSION_TABLES[dimension].name}' AS table_name,
        {dimension.id_column} AS id, is_current, since, until
    FROM ({yearly_states_sql(dimension)})"""
    for dimension in schema.VERSIONED_DIMENSIONS
)

PUBLISHED_BATCHES = f"""
WITH loaded AS MATERIALIZED (SELECT fact_name, batch_year, amount FROM ({LOADED_FACTS})),
years AS (SELECT DISTINCT batch_year AS year FROM loaded),
states AS MATERIALIZED (
    {_DIMENSION_STATES}
    UNION ALL SELECT 'date_dimension', date_id, NULL, since, 10000 FROM ({DATES_BY_ARRIVAL})
),
members AS (
    SELECT year, table_name,
        count(id) FILTER (since <= year AND year < until) AS rows_now,
        count(id) FILTER (since < year AND year <= until) AS rows_before,
        count(id) FILTER (since <= year AND year < until AND NOT is_current) AS closed_now,
        count(id) FILTER (since < year AND year <= until AND NOT is_current) AS closed_before,
        coalesce(max(id) FILTER (since <= year), 0) AS max_id
    FROM years
    CROSS JOIN unnest({[table.name for table in schema.DIMENSION_TABLES.values()]}) t (table_name)
    LEFT JOIN states USING (table_name)
    GROUP BY ALL
),
facts AS (
    SELECT *, true AS is_new FROM loaded
    UNION ALL SELECT 'cost', batch_year, total_costs, false FROM cost_facts
    UNION ALL SELECT 'wage', batch_year, mean_wage, false FROM wage_facts
)
SELECT year AS batch_year, table_name, rows_now - rows_before AS rows_inserted,
    closed_now - closed_before AS rows_updated, 0::BIGINT AS rows_deleted, rows_now AS row_count,
    max_id, if(table_name = 'date_dimension', NULL, rows_now - closed_now) AS current_rows,
    NULL::DOUBLE AS amount_sum
FROM members
UNION ALL
SELECT year, fact_name || '_facts', count(*) FILTER (batch_year = year AND is_new), 0,
    count(*) FILTER (batch_year = year AND NOT is_new), count(*) FILTER (is_stored), NULL, NULL,
    sum(amount) FILTER (is_stored)
FROM (
    SELECT *, is_new = (batch_year <= year AND batch_year IN (FROM years)) AS is_stored
    FROM years
    CROSS JOIN unnest(['financial', 'cost', 'wage']) t (fact_name)
    LEFT JOIN facts USING (fact_name)
)
GROUP BY year, fact_name
"""


def _describe_columns_sql(table: Table, source_sql: str) -> str:
    length_overrides = {"state_code": 10, "area_code": 10, "rural_vs_urban": 50}
    max_lengths = {
        name: length_overrides.get(name, 255)
        for name, dtype in table.columns.items()
        if dtype == "string"
    }
    utf16_length_exprs = {
        name: rf"length(regexp_replace({name}, '[^\x00-\x{{FFFF}}]', 'xx', 'g'))"
        for name in max_lengths
    }
    length_check = (
        " AND ".join(
            f"coalesce({utf16_length_exprs[name]} <= {limit}, true)"
            for name, limit in max_lengths.items()
        )
        or "true"
    )
    primary_key, *other_columns = table.columns
    columns_with_defaults = {"effective_date", "expiration_date", "is_current"}
    columns_with_defaults |= {name for name in other_columns if name.endswith("_id")}
    column_stats_sql = " UNION ALL ".join(
        f"""SELECT '{table.name}' AS table_name, '{name}' AS column_name,
            {name == primary_key} AS is_primary_key, {name in columns_with_defaults} AS has_default,
            {max_lengths.get(name, "NULL")}::INTEGER AS max_length,
            count({name}) FILTER (fits) AS stored_values,
            (max({utf16_length_exprs.get(name, "NULL")}) FILTER (fits))::INTEGER AS longest_text,
            count(*) FILTER ({utf16_length_exprs.get(name, 0)} > {max_lengths.get(name, 0)}) AS refused_values
        FROM offered""" for name in table.columns
    )
    return f"FROM (WITH offered AS MATERIALIZED (SELECT *, {length_check} AS fits FROM ({source_sql})) {column_stats_sql})"


CONSTRAINED_COLUMNS = " UNION ALL ".join(
    [
        _describe_columns_sql(schema.HOSPITAL_INFO, HOSPITAL_HISTORY),
        _describe_columns_sql(schema.GEOGRAPHIC_INFO, GEOGRAPHY_HISTORY),
        _describe_columns_sql(schema.OCCUPATIONAL_INFO, OCCUPATION_HISTORY),
        _describe_columns_sql(schema.DATE_DIMENSION, MERGED_DATES),
        _describe_columns_sql(schema.COST_FACTS, "FROM cost_facts"),
        _describe_columns_sql(schema.WAGE_FACTS, "FROM wage_facts"),
    ]
)
