"""DuckDB reference SQL for testing the dimension jobs.

SCD Type 2 merges are replayed load by load in a recursive query, unlike the single-pass operator.
"""

from __future__ import annotations

from starloom.model.schema import DIMENSION_TABLES, GEOGRAPHY, HOSPITAL, OCCUPATION
from starloom.operators.scd import Dimension
from starloom.queries.cleaning_sql import CLEAN_COST_REPORTS, expand_template
from starloom.queries.staging_sql import (
    BATCH_DATES,
    BATCH_HOSPITALS,
    BATCH_OCCUPATIONS,
    BATCH_GEOGRAPHIES,
    OCCUPATION_JOIN_CONDITION,
)

_FIRST_OCCUPATIONS = f"SELECT * FROM ({BATCH_OCCUPATIONS}) WHERE is_first"
_BATCHES = {
    HOSPITAL: BATCH_HOSPITALS,
    GEOGRAPHY: BATCH_GEOGRAPHIES,
    OCCUPATION: _FIRST_OCCUPATIONS,
}


def _key_join_condition_sql(dimension: Dimension) -> str:
    return expand_template("v.@ IS NOT DISTINCT FROM i.@", dimension.key, " AND ")


def _replay_loads_sql(dimension: Dimension, incoming_sql: str, result_sql: str) -> str:
    """Build a query that replays the loads in ``incoming_sql`` and then runs ``result_sql``.

    ``result_sql`` can read the CTEs ``incoming`` (input rows, with loads numbered by ``step``)
    and ``states`` (the dimension snapshot after each step).
    """
    id_col, key_cols, (tracked_col,) = (
        dimension.id_column,
        expand_template("@", dimension.key),
        dimension.tracked,
    )
    join_condition = _key_join_condition_sql(dimension)
    return f"""
    WITH RECURSIVE incoming AS MATERIALIZED (
        SELECT *, dense_rank() OVER (ORDER BY load_date) AS step FROM ({incoming_sql})
    ),
    steps AS (
        -- The row without an id keeps the recursion going when the table is empty.
        FROM (
            SELECT 0::BIGINT AS step, * FROM {DIMENSION_TABLES[dimension].name}
            UNION ALL BY NAME SELECT 0 AS step
        )
        UNION ALL (
            WITH stored AS (FROM steps WHERE {id_col} IS NOT NULL),
            opening AS (
                SELECT *, EXISTS (FROM stored v WHERE {join_condition}) AS known
                FROM incoming i
                WHERE i.step = (SELECT max(step) + 1 FROM steps) AND NOT EXISTS (
                    FROM stored v
                    WHERE {join_condition} AND v.is_current AND v.{tracked_col} IS NOT DISTINCT FROM i.{tracked_col}
                )
            )
            SELECT v.* REPLACE (
                v.step + 1 AS step,
                if(v.is_current AND i.known, i.load_date, v.expiration_date) AS expiration_date,
                v.is_current AND i.known IS NULL AS is_current
            )
            FROM steps v LEFT JOIN opening i ON {join_condition}
            WHERE v.step < (SELECT max(step) FROM incoming)
            UNION ALL
            SELECT step,
                (SELECT coalesce(max({id_col}), 0) FROM stored)
                    + row_number() OVER (ORDER BY known, src_seq),
                {key_cols}, {tracked_col}, load_date, DATE '9999-12-31', true
            FROM opening
        )
    ),
    states AS (FROM steps WHERE {id_col} IS NOT NULL)
    {result_sql}
    """


def _replay_batches_sql(dimension: Dimension, result_sql: str) -> str:
    incoming_sql = f"SELECT *, make_date(batch_year, 1, 1) AS load_date FROM ({_BATCHES[dimension]})"
    return _replay_loads_sql(dimension, incoming_sql, result_sql)


def yearly_states_sql(dimension: Dimension) -> str:
    """Return SQL for every dimension snapshot and its valid batch years, ``[since, until)``."""
    return _replay_batches_sql(
        dimension,
        """
        SELECT *,
            (SELECT coalesce(max(batch_year), 0) FROM incoming i WHERE i.step = v.step) AS since,
            (SELECT coalesce(min(batch_year), 10000) FROM incoming i WHERE i.step > v.step) AS until
        FROM states v
        """,
    )


def _audit_sql(dimension: Dimension) -> str:
    id_col, (tracked_col,) = dimension.id_column, dimension.tracked
    before_sql = f"FROM states v WHERE v.step = i.step - 1 AND {_key_join_condition_sql(dimension)}"
    after_sql = "FROM states v WHERE v.step = i.step"
    return _replay_batches_sql(
        dimension,
        f"""
        SELECT '{dimension.name}' AS dimension_name, batch_year, src_seq,
            (SELECT max({id_col}) {before_sql} AND is_current) AS old_id,
            (SELECT v.{tracked_col} {before_sql} AND is_current ORDER BY {id_col} DESC LIMIT 1) AS old_value,
            {tracked_col} AS new_value,
            (SELECT max({id_col}) {before_sql}) AS last_before,
            (SELECT max({id_col}) {after_sql} AND {_key_join_condition_sql(dimension)}) AS last_after,
            concat_ws('_', {expand_template("coalesce(@::VARCHAR, '')", dimension.key)}) AS key_label,
            (SELECT count(*) {after_sql}) AS rows_after,
            (SELECT count(*) {after_sql} AND is_current) AS current_after
        FROM incoming i
        """,
    )


_FINAL_STATE = (
    "SELECT * EXCLUDE (step) FROM states WHERE step = (SELECT max(step) FROM steps)"
)

HOSPITAL_HISTORY = _replay_batches_sql(HOSPITAL, _FINAL_STATE)

GEOGRAPHY_HISTORY = _replay_batches_sql(GEOGRAPHY, _FINAL_STATE)

OCCUPATION_HISTORY = _replay_batches_sql(OCCUPATION, _FINAL_STATE)

CORRECTED_OCCUPATIONS = _replay_loads_sql(
    OCCUPATION,
    f"""
    SELECT DISTINCT ON (load_date, {expand_template("@", OCCUPATION.key)})
        *, fix_id AS src_seq, entered_at::DATE AS load_date
    FROM occupation_fixes
    ORDER BY fix_id
    """,
    _FINAL_STATE,
)

DATES_BY_ARRIVAL = f"""
SELECT *, 0 AS since FROM date_dimension
UNION ALL
SELECT (SELECT coalesce(max(date_id), 0) FROM date_dimension)
        + row_number() OVER (ORDER BY batch_year, src_seq),
    cal_year, cal_quarter, cal_month, cal_day, batch_year
FROM (SELECT DISTINCT ON (begin_date) * FROM ({BATCH_DATES}) ORDER BY batch_year)
ANTI JOIN date_dimension USING (cal_year, cal_quarter, cal_month, cal_day)
"""

MERGED_DATES = f"SELECT * EXCLUDE (since) FROM ({DATES_BY_ARRIVAL})"

_DATE_AUDIT = f"""
WITH dates AS MATERIALIZED ({DATES_BY_ARRIVAL})
SELECT *, old_id AS last_before,
    (SELECT count(*) FROM dates WHERE since <= batch_year) AS rows_after
FROM (
    SELECT 'date' AS dimension_name, batch_year, src_seq,
        max(date_id) FILTER (since < batch_year) AS old_id, max(date_id) AS last_after
    FROM ({BATCH_DATES}) JOIN dates USING (cal_year, cal_quarter, cal_month, cal_day)
    GROUP BY ALL
)
"""

_OUTCOMES = f"""
SELECT *, nullif(last_after, last_before) AS new_id,
    CASE WHEN last_before IS NULL THEN 'new' WHEN new_id IS NULL THEN 'unchanged' ELSE 'changed' END
        AS outcome
FROM (
    FROM ({_audit_sql(HOSPITAL)})
    UNION ALL BY NAME FROM ({_audit_sql(GEOGRAPHY)})
    UNION ALL BY NAME FROM ({_audit_sql(OCCUPATION)})
    UNION ALL BY NAME FROM ({_DATE_AUDIT})
)
"""

LOAD_AUDIT = f"""
SELECT dimension_name, batch_year, src_seq, outcome, old_id, new_id, old_value, new_value
FROM ({_OUTCOMES})
"""

CHANGE_SETS = f"""
SELECT dimension_name, batch_year, src_seq, outcome AS change_type, key_label, new_value
FROM ({_OUTCOMES})
WHERE outcome <> 'unchanged' AND dimension_name <> 'date'
"""

DIMENSION_LOAD_SUMMARY = f"""
SELECT dimension_name, batch_year, count(*) AS incoming_keys,
    {expand_template("count(*) FILTER (outcome = '@') AS @_keys", ["new", "changed", "unchanged"])},
    rows_after, current_after
FROM ({_OUTCOMES})
GROUP BY ALL
"""

LATEST_HOSPITAL_NAMES = f"""
WITH names AS (
    SELECT hospital_id, provider_ccn, hospital_name, 0 AS batch_year, 0 AS src_seq
    FROM (SELECT DISTINCT ON (provider_ccn) * FROM hospital_info ORDER BY hospital_id DESC)
    UNION ALL BY NAME
    FROM ({BATCH_HOSPITALS})
),
providers AS (
    SELECT provider_ccn, max(hospital_id) AS stored_id, min((batch_year, src_seq)) AS first_seen,
        arg_max(hospital_name, batch_year) AS last_name, count(*) FILTER (differs) AS overwrites
    FROM (
        SELECT *, hospital_name <> lag(hospital_name)
            OVER (PARTITION BY provider_ccn ORDER BY batch_year) AS differs
        FROM names
    )
    GROUP BY ALL
)
SELECT coalesce(
        stored_id,
        (SELECT coalesce(max(hospital_id), 0) FROM hospital_info)
            + row_number() OVER (ORDER BY stored_id IS NOT NULL, first_seen)
    ) AS hospital_id,
    provider_ccn, last_name AS hospital_name, overwrites
FROM providers
"""

ORIGINAL_OCCUPATION_CODES = f"""
SELECT demographic_id, {expand_template("@", OCCUPATION.key)}, industry_group
FROM occupational_info
QUALIFY demographic_id = min(demographic_id) OVER (PARTITION BY {expand_template("@", OCCUPATION.key)})
UNION ALL
SELECT (SELECT coalesce(max(demographic_id), 0) FROM occupational_info)
        + row_number() OVER (ORDER BY batch_year, src_seq),
    {expand_template("@", OCCUPATION.key)}, industry_group
FROM (
    SELECT DISTINCT ON ({expand_template("@", OCCUPATION.key)}) *
    FROM ({_FIRST_OCCUPATIONS})
    ORDER BY batch_year
) s
ANTI JOIN occupational_info o ON {OCCUPATION_JOIN_CONDITION}
"""

CHANGED_COLUMNS = f"""
SELECT src_seq, batch_year, hospital_id, geographic_id,
    concat_ws(
        ',',
        if(r.hospital_name <> h.hospital_name, 'hospital_name', NULL),
        if(rural_versus_urban <> rural_vs_urban, 'rural_vs_urban', NULL)
    ) AS changed_columns
FROM ({CLEAN_COST_REPORTS}) r
JOIN (
    SELECT DISTINCT ON (provider_ccn) *
    FROM hospital_info
    ORDER BY is_current DESC, hospital_id DESC
) h USING (provider_ccn)
JOIN (
    SELECT DISTINCT ON (state_code, county, city) *
    FROM geographic_info
    ORDER BY is_current DESC, geographic_id DESC
) USING (state_code, county, city)
"""

HOSPITALS_WITH_STAGED_PROVIDERS = """
FROM hospital_info
UNION ALL
SELECT (SELECT coalesce(max(hospital_id), 0) FROM hospital_info)
        + row_number() OVER (ORDER BY src_seq),
    provider_ccn, hospital_name, DATE '2020-01-01', DATE '9999-12-31', true
FROM (SELECT DISTINCT ON (provider_ccn) * FROM cost_staging ORDER BY src_seq)
ANTI JOIN hospital_info USING (provider_ccn)
"""

YEAR_END_HOSPITALS = """
SELECT snapshot_date, provider_ccn, max(hospital_id) AS hospital_id,
    arg_max(hospital_name, hospital_id) AS hospital_name, count(*) AS valid_versions
FROM (SELECT DISTINCT make_date(year(effective_date), 12, 31) AS snapshot_date FROM hospital_info)
JOIN hospital_info ON effective_date <= snapshot_date AND snapshot_date < expiration_date
GROUP BY snapshot_date, provider_ccn
"""


def _invalid_histories_sql(dimension: Dimension) -> str:
    id_col, key_cols, (tracked_col,) = (
        dimension.id_column,
        expand_template("@", dimension.key),
        dimension.tracked,
    )
    return f"""
    SELECT '{dimension.name}' AS dimension_name, min({id_col}) AS first_id, count(*) AS versions,
        count(*) FILTER (is_current) AS current_rows,
        count(*) FILTER (expiration_date > next_start) AS overlap_count,
        count(*) FILTER (expiration_date < next_start) AS gap_count,
        count(next_start) FILTER ({tracked_col} IS NOT DISTINCT FROM next_value) AS repeat_count,
        count(*) FILTER (is_current <> (expiration_date = DATE '9999-12-31')) AS bad_flags
    FROM (
        SELECT *, lead(effective_date) OVER w AS next_start, lead({tracked_col}) OVER w AS next_value
        FROM {DIMENSION_TABLES[dimension].name}
        WINDOW w AS (PARTITION BY {key_cols} ORDER BY effective_date, {id_col})
    )
    GROUP BY {key_cols}
    HAVING current_rows <> 1 OR overlap_count + gap_count + repeat_count + bad_flags > 0
    """


INVALID_HISTORIES = " UNION ALL ".join(
    map(_invalid_histories_sql, (HOSPITAL, GEOGRAPHY, OCCUPATION))
)

REPAIRED_HOSPITALS = """
WITH flagged AS (
    SELECT *, hospital_name IS DISTINCT FROM lag(hospital_name) OVER in_order AS opens,
        row_number() OVER in_order AS place,
        (SELECT count(*) FROM cost_facts f WHERE f.hospital_id = h.hospital_id) AS facts
    FROM hospital_info h
    WINDOW in_order AS (PARTITION BY provider_ccn ORDER BY effective_date, hospital_id)
),
runs AS (
    SELECT provider_ccn, hospital_name, run, arg_min(hospital_id, place) AS first_id,
        min(effective_date) AS start, count(*) AS merged_versions, sum(facts)::BIGINT AS fact_rows
    FROM (
        SELECT *, sum(opens::INTEGER) OVER (PARTITION BY provider_ccn ORDER BY place) AS run
        FROM flagged
    )
    GROUP BY ALL
)
SELECT first_id AS hospital_id, provider_ccn, hospital_name, start AS effective_date,
    coalesce(lead(start) OVER by_run, DATE '9999-12-31') AS expiration_date,
    lead(start) OVER by_run IS NULL AS is_current, merged_versions, fact_rows
FROM runs
WINDOW by_run AS (PARTITION BY provider_ccn ORDER BY run)
"""

_SITE_KEY = "provider_ccn, state_code, county, city"

SITES_BY_SCD_TYPE = f"""
WITH sightings AS (
    SELECT *, make_date(batch_year, 1, 1) AS effective_date,
        row_number() OVER years > 1 AS known, held IS DISTINCT FROM lag(held) OVER years AS opens,
        arg_max(held, batch_year) OVER (PARTITION BY {_SITE_KEY}) AS latest
    FROM (
        SELECT DISTINCT ON (batch_year, {_SITE_KEY}) src_seq, batch_year, {_SITE_KEY},
            struct_pack(hospital_name, street_address, number_of_beds) AS held
        FROM cost_reports SEMI JOIN ({CLEAN_COST_REPORTS}) USING (src_seq)
        ORDER BY src_seq
    )
    WINDOW years AS (PARTITION BY {_SITE_KEY} ORDER BY batch_year)
)
SELECT scd_type,
    row_number() OVER (PARTITION BY scd_type ORDER BY batch_year, known, src_seq) AS site_id,
    {_SITE_KEY}, unnest(if(scd_type = 1, latest, held)), effective_date,
    lead(effective_date, 1, DATE '9999-12-31') OVER versions AS expiration_date,
    lead(effective_date) OVER versions IS NULL AS is_current
FROM sightings CROSS JOIN unnest([0, 1, 2]) t (scd_type)
WHERE if(scd_type = 2, opens, NOT known)
WINDOW versions AS (PARTITION BY scd_type, {_SITE_KEY} ORDER BY batch_year)
"""
