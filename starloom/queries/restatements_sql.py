"""DuckDB reference queries for testing the restatement jobs.

The expected history is computed as a fresh load of the corrected feeds, with no rollback.
"""

from collections.abc import Sequence

from starloom.model import schema
from starloom.operators.scd import Dimension
from starloom.queries.cleaning_sql import (
    CLEAN_COST_REPORTS,
    WAGES_WITH_NULLS,
    expand_template,
)
from starloom.queries.dimensions_sql import (
    HOSPITAL_HISTORY,
    OCCUPATION_HISTORY,
    GEOGRAPHY_HISTORY,
)
from starloom.queries.loads_sql import LOADED_FACTS


def _differences_sql(
    feed: str, cleaned_sql: str, key: Sequence[str], amount_column: str
) -> str:
    raw_table = schema.RAW_TABLES[feed].name
    corrected_table = schema.RESTATEMENT_TABLES[feed].name
    columns = schema.FEED_COLUMNS[feed]
    compared_columns = f"batch_year, {expand_template('@', columns)}"
    join_key = ["batch_year", *key]
    diff_exprs = expand_template("if(a.@ IS DISTINCT FROM b.@, '@', NULL)", columns)
    return f"""
    WITH both_sides AS (
        SELECT *, false AS is_new FROM ({cleaned_sql}) SEMI JOIN {corrected_table} USING (batch_year)
        UNION ALL SELECT *, true FROM ({cleaned_sql.replace(f"FROM {raw_table}", f"FROM {corrected_table}")})
    ),
    remaining AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY is_new, {expand_template("@", join_key)} ORDER BY src_seq) AS n
        FROM (
            FROM both_sides
            QUALIFY row_number() OVER (PARTITION BY is_new, {compared_columns} ORDER BY src_seq)
                > count(*) OVER (PARTITION BY {compared_columns})
                    - count(*) OVER (PARTITION BY is_new, {compared_columns})
        )
    )
    SELECT '{feed}' AS feed, coalesce(a.batch_year, b.batch_year) AS batch_year,
        if(a.n IS NULL, 'added', if(b.n IS NULL, 'withdrawn', 'amended')) AS change_type,
        a.src_seq AS old_seq, b.src_seq AS new_seq,
        if(a.n = b.n, concat_ws(',', {diff_exprs}), NULL) AS changed_columns,
        a.{amount_column} AS old_amount, b.{amount_column} AS new_amount
    FROM (FROM remaining WHERE NOT is_new) a
    FULL JOIN (FROM remaining WHERE is_new) b
        ON {expand_template("a.@ IS NOT DISTINCT FROM b.@", [*join_key, "n"], " AND ")}
    """


_REPORT_KEY = ["provider_ccn", "state_code", "county", "city", "fiscal_year_begin_date"]
_ESTIMATE_KEY = ["naics", "occ_title", "area_title", "prim_state"]

RESTATEMENT_DIFFERENCES = f"""
FROM ({_differences_sql("cost", CLEAN_COST_REPORTS, _REPORT_KEY, "total_costs")})
UNION ALL FROM ({_differences_sql("wage", WAGES_WITH_NULLS, _ESTIMATE_KEY, "a_mean")})
"""


def _substitute_corrected_feeds(sql: str) -> str:
    for feed, raw_table in schema.RAW_TABLES.items():
        corrected_table = schema.RESTATEMENT_TABLES[feed].name
        subquery = f"FROM {raw_table.name} ANTI JOIN {corrected_table} USING (batch_year) UNION ALL BY NAME FROM {corrected_table}"
        sql = sql.replace(f"FROM {raw_table.name}", f"FROM ({subquery})")
    return sql


def _restated_versions_sql(
    dimension: Dimension, history_sql: str, fact_name: str, foreign_key: str
) -> str:
    id_column, (tracked_column,) = dimension.id_column, dimension.tracked
    max_id_sql = f"(SELECT coalesce(max({id_column}), 0) FROM {schema.DIMENSION_TABLES[dimension].name})"
    version_key = [*dimension.key, tracked_column, "effective_date"]
    return f"""
    WITH earlier AS MATERIALIZED ({history_sql}),
    matched AS (
        SELECT c.*, if(c.{id_column} <= {max_id_sql}, c.{id_column}, e.{id_column}) AS kept_id
        FROM ({_substitute_corrected_feeds(history_sql)}) c
        LEFT JOIN (FROM earlier WHERE {id_column} > {max_id_sql}) e
            ON {expand_template("c.@ IS NOT DISTINCT FROM e.@", version_key, " AND ")}
    )
    SELECT '{dimension.name}' AS dimension_name,
        coalesce(
            kept_id,
            (SELECT coalesce(max({id_column}), 0) FROM earlier)
                + row_number() OVER (PARTITION BY kept_id ORDER BY {id_column})
        ) AS member_id,
        concat_ws('_', {expand_template("coalesce(@::VARCHAR, '')", dimension.key)}) AS key_label,
        {tracked_column} AS tracked_value, effective_date, expiration_date, is_current,
        coalesce(fact_rows, 0) AS fact_rows, amount_sum
    FROM matched
    LEFT JOIN (
        SELECT {foreign_key} AS used_id, count(*) AS fact_rows, sum(amount) AS amount_sum
        FROM facts WHERE fact_name = '{fact_name}' GROUP BY ALL
    ) ON used_id = {id_column}
    """


RESTATED_VERSIONS = f"""
WITH loaded AS MATERIALIZED ({_substitute_corrected_feeds(LOADED_FACTS)}),
facts AS (
    SELECT fact_name, member_id, geographic_id, amount FROM loaded
    UNION ALL
    SELECT 'cost', hospital_id, geographic_id, total_costs
    FROM cost_facts ANTI JOIN loaded USING (batch_year)
    UNION ALL
    SELECT 'wage', demographic_id, -1, mean_wage FROM wage_facts ANTI JOIN loaded USING (batch_year)
)
FROM ({_restated_versions_sql(schema.HOSPITAL, HOSPITAL_HISTORY, "cost", "member_id")})
UNION ALL FROM ({_restated_versions_sql(schema.GEOGRAPHY, GEOGRAPHY_HISTORY, "cost", "geographic_id")})
UNION ALL FROM ({_restated_versions_sql(schema.OCCUPATION, OCCUPATION_HISTORY, "wage", "member_id")})
"""
