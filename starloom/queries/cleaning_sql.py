"""DuckDB reference queries that define the expected results of the cleaning jobs in tests."""

from __future__ import annotations

from collections.abc import Iterable

from starloom.model.schema import (
    AMOUNT_COLUMNS,
    COST_COLUMNS,
    WAGE_COLUMNS,
    WAGE_NUMERIC_COLUMNS,
    WAGE_TEXT_COLUMNS,
)


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template, and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def _parse_number_sql(text_expr: str) -> str:
    number_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"try_cast({text_expr} AS DOUBLE)"
    return f"if(regexp_full_match({text_expr}, '{number_pattern}') AND isfinite({cast_expr}), {cast_expr}, NULL)"


_IS_BLANK = "(@ IS NULL OR @::VARCHAR IN ('', 'NA', 'N/A', 'NULL', 'NaN'))"
_PARSE_NUMBER = _parse_number_sql("@")
_PARSE_AMOUNT = _parse_number_sql("regexp_replace(@, '[$,]', '', 'g')")
_PARSE_BEGIN_DATE = """CASE
    WHEN contains(@, '0000') THEN NULL
    WHEN regexp_full_match(@, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(@, '%m/%d/%Y')
    WHEN regexp_full_match(@, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(@, '%Y-%m-%d')
END::DATE""".replace("@", "fiscal_year_begin_date")


def _first_fault(reason: str, error_condition: str, columns: Iterable[str]) -> str:
    error_struct = f"{{reason: '{reason}', column_name: '@', cell_text: @::VARCHAR}}"
    return expand_template(f"WHEN {error_condition} THEN {error_struct}", columns, " ")


_COST_ERRORS = f"""
SELECT *, CASE
    {_first_fault("blank", _IS_BLANK, COST_COLUMNS)}
    {_first_fault("bad_number", f"{_PARSE_AMOUNT} IS NULL", AMOUNT_COLUMNS)}
    {_first_fault("bad_number", f"{_PARSE_NUMBER} IS NULL", ["cost_to_charge_ratio"])}
    {_first_fault("bad_date", f"{_PARSE_BEGIN_DATE} IS NULL", ["fiscal_year_begin_date"])}
END AS fault
FROM cost_reports
"""

_WAGE_ERRORS = f"""
SELECT *, CASE
    {_first_fault("blank", _IS_BLANK, WAGE_COLUMNS)}
    {_first_fault("bad_industry", "NOT regexp_full_match(@, '[0-9]{1,9}')", ["naics"])}
END AS fault
FROM wage_rows
"""

_VALID_REPORTS = f"""
SELECT *, min(src_seq) OVER (PARTITION BY batch_year, {expand_template("@", COST_COLUMNS)}) AS first_seq
FROM (
    SELECT * REPLACE (
        {expand_template(f"{_PARSE_AMOUNT} AS @", AMOUNT_COLUMNS)}, {expand_template(f"{_PARSE_NUMBER} AS @", ["cost_to_charge_ratio"])}
    )
    FROM ({_COST_ERRORS})
    WHERE fault IS NULL
)
"""

CLEAN_COST_REPORTS = f"""
SELECT * REPLACE ({_PARSE_BEGIN_DATE} AS fiscal_year_begin_date),
    net_income_from_service_to_patients + net_revenue_from_medicaid
        + net_revenue_from_stand_alone_chip AS total_revenue,
    net_income_from_service_to_patients / nullif(total_revenue, 0) AS profit_margin,
    total_costs / nullif(total_revenue, 0) AS cost_to_revenue
FROM (
    SELECT src_seq, batch_year, {expand_template("@", COST_COLUMNS)}
    FROM ({_VALID_REPORTS})
    WHERE src_seq = first_seq
)
"""

REJECTED_COST_REPORTS = f"""
SELECT src_seq, batch_year, unnest(fault), NULL::BIGINT AS duplicate_of
FROM ({_COST_ERRORS})
WHERE fault IS NOT NULL
UNION ALL
SELECT src_seq, batch_year, 'duplicate', NULL, NULL, first_seq
FROM ({_VALID_REPORTS})
WHERE src_seq > first_seq
"""

REJECTED_WAGE_ROWS = f"""
SELECT src_seq, batch_year, unnest(fault) FROM ({_WAGE_ERRORS}) WHERE fault IS NOT NULL
"""

WAGES_WITH_NULLS = f"""
SELECT src_seq, batch_year, try_cast(naics AS INTEGER) AS naics,
    {expand_template("CASE WHEN @ NOT IN ('#', '*') THEN @ END AS @", WAGE_TEXT_COLUMNS)},
    {expand_template(f"{_PARSE_NUMBER} AS @", WAGE_NUMERIC_COLUMNS)}
FROM ({_WAGE_ERRORS})
WHERE fault IS NULL
"""

CLEAN_WAGES = f"""
SELECT * REPLACE ({expand_template("coalesce(@, median(@) OVER batch) AS @", WAGE_NUMERIC_COLUMNS)})
FROM ({WAGES_WITH_NULLS})
WINDOW batch AS (PARTITION BY batch_year)
"""

WAGE_MEDIANS = f"""
SELECT batch_year, column_name, count(figure) AS numbers, count(*) - count(figure) AS gaps,
    median(figure) AS median_value
FROM ({WAGES_WITH_NULLS})
UNPIVOT INCLUDE NULLS (figure FOR column_name IN ({expand_template("@", WAGE_NUMERIC_COLUMNS)}))
GROUP BY ALL
"""

PARSED_AMOUNTS = f"""
SELECT src_seq, {expand_template(f"{_PARSE_AMOUNT} AS @", AMOUNT_COLUMNS)}, malformed_columns
FROM (
    SELECT *, concat_ws(
        ',', {expand_template(f"CASE WHEN NOT {_IS_BLANK} AND {_PARSE_AMOUNT} IS NULL THEN '@' END", AMOUNT_COLUMNS)}
    ) AS malformed_columns
    FROM cost_reports
)
"""

PARSED_FISCAL_DATES = f"""
SELECT src_seq,
    CASE
        WHEN {expand_template(_IS_BLANK, ["fiscal_year_begin_date"])} THEN 'blank'
        WHEN begin_date IS NULL THEN 'malformed'
        ELSE 'ok'
    END AS status,
    begin_date,
    year(begin_date)::INTEGER AS cal_year,
    quarter(begin_date)::INTEGER AS cal_quarter,
    month(begin_date)::INTEGER AS cal_month,
    day(begin_date)::INTEGER AS cal_day,
    batch_year - cal_year AS years_late
FROM (SELECT *, {_PARSE_BEGIN_DATE} AS begin_date FROM cost_reports)
"""


def _missing_value_profile_sql(feed: str, table: str, columns: Iterable[str]) -> str:
    return f"""
    SELECT '{feed}' AS feed, batch_year, column_name, count(*) AS row_count,
        count(*) FILTER (blank) AS blanks,
        count(*) FILTER (blank AND row_blanks = 1) AS sole_blanks,
        count(*) FILTER (cell IN ('#', '*')) AS markers
    FROM (
        SELECT *, {expand_template(_IS_BLANK, ["cell"])} AS blank,
            sum(blank::INTEGER) OVER (PARTITION BY src_seq) AS row_blanks
        FROM (SELECT src_seq, batch_year, {expand_template("@::VARCHAR AS @", columns)} FROM {table})
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({expand_template("@", columns)}))
    )
    GROUP BY ALL
    """


MISSING_VALUE_PROFILE = f"""
{_missing_value_profile_sql("cost", "cost_reports", COST_COLUMNS)}
UNION ALL
{_missing_value_profile_sql("wage", "wage_rows", WAGE_COLUMNS)}
"""

OVERLONG_VALUES = """
WITH cells AS (
    SELECT 'cost' AS feed, src_seq, batch_year, column_name, cell
    FROM cost_reports
    UNPIVOT (cell FOR column_name IN (state_code, rural_versus_urban, hospital_name, county, city))
    UNION ALL
    SELECT 'wage', src_seq, batch_year, column_name, cell
    FROM wage_rows UNPIVOT (cell FOR column_name IN (prim_state, occ_title, occ_code, area_title))
)
SELECT feed, src_seq, batch_year, column_name, length(cell)::INTEGER AS text_length,
    CASE
        WHEN column_name IN ('state_code', 'prim_state') THEN 10
        WHEN column_name = 'rural_versus_urban' THEN 50
        ELSE 255
    END AS max_length
FROM cells
WHERE text_length > max_length
"""

EXACT_KEY_COUNTS = """
WITH raw_keys AS (
    SELECT 'hospital' AS dimension_name, batch_year, [provider_ccn::VARCHAR] AS parts
    FROM cost_reports
    UNION ALL SELECT 'geography', batch_year, [state_code, county, city] FROM cost_reports
    UNION ALL SELECT 'occupation', batch_year, [naics, occ_title, area_title, prim_state]
    FROM wage_rows
)
SELECT dimension_name, coalesce(batch_year::VARCHAR, 'all') AS batch_label,
    count(*) AS row_count, count(DISTINCT parts) AS distinct_keys
FROM raw_keys
WHERE list_count(parts) = len(parts)
GROUP BY GROUPING SETS ((dimension_name, batch_year), (dimension_name))
"""

BATCH_KEY_CONFLICTS = f"""
WITH reports AS ({CLEAN_COST_REPORTS}),
mentions AS (
    SELECT 'hospital' AS dimension_name, batch_year, src_seq,
        [provider_ccn::VARCHAR] AS parts, hospital_name AS value
    FROM reports
    UNION ALL
    SELECT 'geography', batch_year, src_seq, [state_code, county, city], rural_versus_urban
    FROM reports
    UNION ALL
    SELECT 'occupation', batch_year, src_seq,
        [naics::VARCHAR, occ_title, area_title, prim_state], occ_code
    FROM ({WAGES_WITH_NULLS})
),
judged AS (
    SELECT *, first(src_seq) OVER same_key AS first_seq, first(value) OVER same_key AS kept_value
    FROM mentions
    WINDOW same_key AS (PARTITION BY dimension_name, batch_year, parts ORDER BY src_seq)
)
SELECT dimension_name, batch_year, first_seq, kept_value, count(*) AS row_count,
    count(DISTINCT [value]) AS distinct_values,
    count(*) FILTER (value IS DISTINCT FROM kept_value) AS overruled_rows
FROM judged
GROUP BY ALL
HAVING distinct_values > 1
"""

_NUMBERED_ROWS = f"""
SELECT row_number() OVER (PARTITION BY feed, batch_year ORDER BY src_seq) AS row_id, *
FROM (
    SELECT 'cost' AS feed, batch_year, src_seq, hospital_name AS member_name, total_costs AS amount
    FROM ({CLEAN_COST_REPORTS})
    UNION ALL
    SELECT 'wage', batch_year, src_seq, occ_title, a_mean FROM ({CLEAN_WAGES})
)
"""

SURROGATE_KEYS = f"SELECT row_id, feed, batch_year, src_seq FROM ({_NUMBERED_ROWS})"

HEAD_ROWS = f"SELECT * EXCLUDE (row_id) FROM ({_NUMBERED_ROWS}) WHERE row_id <= 100"
