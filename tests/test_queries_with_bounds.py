"""Tests for jobs with no exact expected result: approximations, a fitted model and unordered IDs."""

import math
import statistics

import pytest

from starloom.model.schema import WAGE_NUMERIC_COLUMNS
from starloom.queries import (
    cleaning,
    cleaning_sql,
    facts,
    facts_sql,
    reports,
    reports_sql,
    streams,
)
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    get_dataset_path,
    open_duckdb,
    collect_sorted_rows,
)


def assert_near_rank(estimate, values, quantile, tolerance):
    values, count = sorted(values), len(values)
    min_rank = max(math.floor((quantile - tolerance) * count), 1)
    max_rank = min(math.ceil((quantile + tolerance) * count) + 1, count)
    assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


@pytest.mark.parametrize("job", [cleaning.approx_median_fill])
def test_imputes_approximate_median_and_preserves_non_null_values(result, duck):
    imputed_by_seq = {row.src_seq: row for row in result.collect()}
    result = duck.sql(cleaning_sql.WAGES_WITH_NULLS)
    input_rows = [dict(zip(result.columns, row)) for row in result.fetchall()]
    null_counts = {
        row["src_seq"]: sum(row[column] is None for column in WAGE_NUMERIC_COLUMNS)
        for row in input_rows
    }
    assert {seq: row.gaps for seq, row in imputed_by_seq.items()} == null_counts

    for year in {row["batch_year"] for row in input_rows}:
        batch = [row for row in input_rows if row["batch_year"] == year]
        for column in WAGE_NUMERIC_COLUMNS:
            value_pairs = [
                (row[column], imputed_by_seq[row["src_seq"]][column]) for row in batch
            ]
            non_null_values = [
                before for before, _ in value_pairs if before is not None
            ]
            imputed_values = {after for before, after in value_pairs if before is None}
            assert all(before in (None, after) for before, after in value_pairs)
            assert len(imputed_values) <= 1
            if not non_null_values:
                assert imputed_values == {None}
            elif imputed_values:
                assert_near_rank(imputed_values.pop(), non_null_values, 0.5, 0.001)


@pytest.mark.parametrize("job", [cleaning.approx_key_counts])
def test_key_cardinality_estimates_are_within_five_percent(result, duck):
    exact_rows = sorted(duck.sql(cleaning_sql.EXACT_KEY_COUNTS).fetchall())
    estimated_rows = collect_sorted_rows(result)
    assert [row[:3] for row in estimated_rows] == [row[:3] for row in exact_rows]
    for (*_, estimate), (*_, exact_count) in zip(estimated_rows, exact_rows):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


@pytest.mark.parametrize("job", [reports.approx_cost_percentiles])
def test_cost_percentiles_are_within_rank_tolerance(result, duck):
    groups = duck.sql(f"""
        SELECT state_code, cal_year, count(*), list(total_costs) FROM ({reports_sql.COSTS_WITH_DIMENSIONS})
        WHERE total_costs IS NOT NULL GROUP BY ALL
    """).fetchall()
    estimated_rows = collect_sorted_rows(result)
    assert [row[:3] for row in estimated_rows] == sorted(group[:3] for group in groups)
    for row, group in zip(estimated_rows, sorted(groups)):
        assert list(row[3:]) == sorted(row[3:])
        for estimate, quantile in zip(
            row[3:], (0.1, 0.25, 0.5, 0.75, 0.9), strict=True
        ):
            assert_near_rank(estimate, group[3], quantile, 0.01)


@pytest.mark.parametrize("job", [facts.refresh_fact_year])
def test_refresh_overwrites_only_staged_years(result, duck):
    assert_matches_sql(result.drop("fact_id"), duck, facts_sql.REFRESHED_COST_FACTS)

    retained_rows = duck.sql(
        "FROM cost_facts ANTI JOIN cost_staging USING (batch_year)"
    ).fetchall()
    max_retained_id = max((row[0] for row in retained_rows), default=0)
    rows = collect_sorted_rows(result)
    assert_rows_equal([row for row in rows if row[0] <= max_retained_id], retained_rows)
    new_id_offsets = [
        row[0] - max_retained_id for row in rows if row[0] > max_retained_id
    ]
    assert new_id_offsets == list(range(1, len(new_id_offsets) + 1))


@pytest.mark.parametrize("job", [streams.stream_cost_facts])
def test_streamed_facts_match_keyed_facts_with_consecutive_ids(result, duck):
    assert_matches_sql(result.drop("fact_id"), duck, facts_sql.KEYED_COST_FACTS)
    assert collect_sorted_rows(result, "fact_id") == [
        (index + 1,) for index in range(result.count())
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_wage_model_halves_median_baseline_error_on_holdout_batch(spark, scale):
    data_dir = get_dataset_path(scale)
    predictions = reports.wage_gap_model(spark, data_dir).collect()
    with open_duckdb(data_dir) as conn:
        [(median_wage, holdout_count)] = conn.sql(f"""
            SELECT median(a_mean) FILTER (batch_year < last AND a_mean > 0),
                count(*) FILTER (batch_year = last)
            FROM (SELECT *, max(batch_year) OVER () AS last FROM ({cleaning_sql.WAGES_WITH_NULLS}))
        """).fetchall()
    labeled_rows = [row for row in predictions if (row.a_mean or 0) > 0]
    model_error = statistics.median(
        abs(row.predicted_wage / row.a_mean - 1) for row in labeled_rows
    )
    baseline_error = statistics.median(
        abs(median_wage / row.a_mean - 1) for row in labeled_rows
    )
    assert len(predictions) == holdout_count
    assert all(0 < row.predicted_wage < math.inf for row in predictions)
    assert model_error <= baseline_error / 2
