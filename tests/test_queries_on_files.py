"""Tests for jobs that ingest landing files, checked against a reference reader of the same files."""

import re
from collections import Counter

import duckdb
import pytest

from starloom.model import schema
from starloom.queries import (
    dimensions_sql,
    facts_sql,
    files,
    loads,
    staging_sql,
    streams,
)
from tests.builders import make_arrow_table
from tests.helpers import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.plain_reader import read_landing_files

STORED_FACTS_SQL = f"""
SELECT fact_name, member_id, coalesce(hospital_name, occupation_title) AS member_name,
    coalesce(geographic_id, -1) AS geographic_id, date_id, amount,
    coalesce(h.effective_date, o.effective_date) AS effective_date,
    coalesce(h.is_current, o.is_current) AS is_current
FROM ({facts_sql.COARSE_AMOUNTS})
LEFT JOIN hospital_info h ON fact_name <> 'wage' AND hospital_id = member_id
LEFT JOIN occupational_info o ON fact_name = 'wage' AND demographic_id = member_id
"""


@pytest.fixture(scope="module")
def delivered(data_dir):
    return read_landing_files(data_dir)


def load_star_in_duckdb(landing_files):
    """Load the files into an empty star schema in DuckDB and return the connection.

    The dimensions cover all years, while the staging tables hold only the last year.
    """
    rows_by_feed = {"cost": [], "wage": []}
    for file in landing_files:
        for row in file.kept:
            row = row | {
                "src_seq": len(rows_by_feed[file.feed]),
                "batch_year": file.year,
            }
            if file.feed == "wage":
                rows_by_feed["wage"].append(row)
            elif re.fullmatch("[0-9]{1,18}", row["provider_ccn"]):
                rows_by_feed["cost"].append(
                    row | {"provider_ccn": int(row["provider_ccn"])}
                )

    conn = duckdb.connect()
    for feed, table in schema.RAW_TABLES.items():
        conn.from_arrow(make_arrow_table(table, rows_by_feed[feed])).create(table.name)
    for table in schema.DIMENSION_TABLES.values():
        conn.from_arrow(make_arrow_table(table, [])).create(table.name)
    last_year = max((file.year for file in landing_files), default=0)
    sql_by_table = {
        "hospital_info": dimensions_sql.HOSPITAL_HISTORY,
        "geographic_info": dimensions_sql.GEOGRAPHY_HISTORY,
        "occupational_info": dimensions_sql.OCCUPATION_HISTORY,
        "date_dimension": dimensions_sql.MERGED_DATES,
        "cost_staging": f"FROM ({staging_sql.STAGED_COSTS}) WHERE batch_year = {last_year}",
        "wage_staging": f"FROM ({staging_sql.STAGED_WAGES}) WHERE batch_year = {last_year}",
    }
    for name, sql in sql_by_table.items():
        conn.execute(f"CREATE OR REPLACE TABLE {name} AS {sql}")
    return conn


@pytest.mark.parametrize(
    "job, feed, is_csv",
    [(files.scan_csv, "cost", True), (files.scan_workbooks, "wage", False)],
)
def test_scans_return_all_records_in_file_order(result, delivered, feed, is_csv):
    expected = [
        (file.name, row_number, *row.values())
        for file in delivered
        if file.feed == feed and file.name.endswith(".csv") == is_csv
        for row_number, row in enumerate(file.rows, 1)
    ]
    assert result.columns == ["file_name", "row_no", *schema.FEED_COLUMNS[feed]]
    assert_rows_equal(collect_sorted_rows(result), expected)


@pytest.mark.parametrize("job", [files.extract_subset])
def test_extract_reports_status_and_row_counts_per_file(result, delivered):
    expected = [
        (f.name, f.feed, f.year, f.status, len(f.rows), len(f.kept)) for f in delivered
    ]
    assert_rows_equal(collect_sorted_rows(result), expected)


@pytest.mark.parametrize("job", [streams.stream_landing_files])
def test_streamed_files_are_ingested_exactly_once(result, delivered):
    row_counts, file_counts = Counter(), Counter()
    for file in delivered:
        state_column = "state_code" if file.feed == "cost" else "prim_state"
        group_keys = [(file.feed, file.year, row[state_column]) for row in file.kept]
        row_counts.update(group_keys)
        file_counts.update(set(group_keys))
    expected = [(*key, row_counts[key], file_counts[key]) for key in row_counts]
    assert_rows_equal(collect_sorted_rows(result), expected)


@pytest.mark.parametrize("job", [loads.initial_load])
def test_initial_load_stores_first_year_facts(result, delivered):
    first_year = min((file.year for file in delivered), default=0)
    conn = load_star_in_duckdb([file for file in delivered if file.year == first_year])
    expected_sql = (
        f"SELECT * EXCLUDE (effective_date, is_current) FROM ({STORED_FACTS_SQL})"
    )
    assert_matches_sql(result, conn, expected_sql)


@pytest.mark.parametrize("job", [loads.incremental_load])
def test_incremental_load_stores_last_year_facts(result, delivered):
    assert_matches_sql(result, load_star_in_duckdb(delivered), STORED_FACTS_SQL)


@pytest.mark.parametrize("job", [loads.cost_trend_from_files])
def test_cost_trend_counts_every_cleaned_report_once(result, delivered):
    expected_sql = f"""
    WITH totals AS (
        SELECT state_code, cal_year, count(*) AS reports,
            count(DISTINCT provider_ccn) AS providers, sum(total_costs) AS total_costs
        FROM ({staging_sql.STAGED_COSTS})
        GROUP BY ALL
    )
    SELECT t.*, t.total_costs - p.total_costs AS cost_change
    FROM totals t LEFT JOIN totals p ON p.state_code = t.state_code AND p.cal_year = t.cal_year - 1
    """
    assert_matches_sql(result, load_star_in_duckdb(delivered), expected_sql)
