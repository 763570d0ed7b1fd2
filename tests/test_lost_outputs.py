"""Tests that jobs which assign IDs or rely on ordering are deterministic after shuffle output loss."""

import pytest

from starloom.queries import (
    cleaning,
    cleaning_sql,
    dimensions,
    dimensions_sql,
    facts,
    facts_sql,
)
from tests.helpers import assert_matches_sql, losing_shuffle_output, open_duckdb
from tests.odd_tables import write_edge_case_tables

CASES = [
    (cleaning.surrogate_key, cleaning_sql.SURROGATE_KEYS),
    (dimensions.scd2_hospital, dimensions_sql.HOSPITAL_HISTORY),
    (dimensions.repair_hospital_history, dimensions_sql.REPAIRED_HOSPITALS),
    (facts.rebuild_facts, facts_sql.REBUILT_FACT_SUMMARY),
]


@pytest.mark.usefixtures("many_partitions", "alone")
@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_result_is_unchanged_when_stages_are_recomputed(spark, tmp_path, job, sql):
    write_edge_case_tables(tmp_path)
    with losing_shuffle_output(spark), open_duckdb(tmp_path) as duckdb_conn:
        assert_matches_sql(job(spark, str(tmp_path)), duckdb_conn, sql)
