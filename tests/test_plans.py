"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql.functions import expr

from starloom.model import costs, schema, wages
from starloom.operators.joins import broadcast_if_small, lookup_join
from starloom.queries import cleaning, facts, reports, staging
from starloom.session import repartition_small_input
from starloom.sources.tables import ParquetSource
from tests.helpers import get_dataset_path

# The JVM never JIT-compiles a method larger than this many bytes, so it is interpreted per row.
JIT_METHOD_SIZE_LIMIT = 8_000


@pytest.fixture
def tables():
    return get_dataset_path("sf0.001")


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


def test_join_to_aggregate_splits_skewed_partition(
    spark, many_partitions, settings, plan_of
):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "nullif(if(id % 3 > 0, 0, id), 9) AS key"
    )
    lookup_df = spark.range(500).groupBy(expr("nullif(id, 9) AS key")).count()
    joined_df = lookup_join(skewed_df, lookup_df, ["key"])
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in plan_of(joined_df)


def test_broadcast_if_small_respects_row_limit(spark, many_partitions, plan_of):
    df = spark.range(100)
    assert "Broadcast" in plan_of(lookup_join(df, broadcast_if_small(df, 100), ["id"]))
    assert "Broadcast" not in plan_of(
        lookup_join(df, broadcast_if_small(df, 99), ["id"])
    )


def test_large_inputs_are_not_repartitioned(spark):
    large_df = spark.range(10**12)
    assert repartition_small_input(large_df, "id") is large_df


def test_cleaning_parses_once_shuffles_once_and_prunes_unused_columns(
    spark, tables, plan_of
):
    plan = plan_of(cleaning.clean_cost_reports(spark, tables), "formatted")
    assert len(re.findall(r"RLIKE\(cost_to_charge_ratio", plan)) == 1
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert "remarks" not in plan


def test_parser_codegen_stays_under_jit_size_limit(spark, tables, settings, plan_of):
    settings({"spark.sql.adaptive.enabled": "false"})
    source = ParquetSource(spark, tables)
    for df in (
        costs.clean_reports(source.read(schema.COST_REPORTS)),
        wages.clean_estimates(source.read(schema.WAGE_ROWS)),
        cleaning.parse_currency(spark, tables),
        cleaning.missing_value_profile(spark, tables),
        cleaning.approx_median_fill(spark, tables),
    ):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen"))
        assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT


@pytest.mark.parametrize("job", [cleaning.head_rows, reports.kpi_top_cost_growth])
def test_top_n_limit_is_applied_before_shuffle(spark, tables, plan_of, job):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(job(spark, tables)))


@pytest.mark.parametrize(
    "job", [staging.dim_hospital, facts.fact_costs, reports.latest_per_key]
)
def test_deduplication_uses_aggregation_instead_of_window(spark, tables, plan_of, job):
    plan = plan_of(job(spark, tables))
    assert "partial_m" in plan
    assert "Window" not in plan


@pytest.mark.parametrize(
    "job",
    [
        cleaning.clean_wages,
        facts.fact_costs_as_of,
        facts.fact_reconciliation,
        reports.excess_cost_model,
        staging.merge_costs_natural,
    ],
)
def test_jobs_use_only_equi_joins_and_no_python_udfs(spark, tables, plan_of, job):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow", plan_of(job(spark, tables))
    )


def test_only_dates_and_size_checked_locations_are_broadcast(
    spark, tables, many_partitions, plan_of
):
    plan = plan_of(facts.fact_reconciliation(spark, tables))
    first_join_keys = re.findall(r"BroadcastHashJoin \[(?:coalesce\()?(\w+)", plan)
    assert set(first_join_keys) == {"cal_year", "batch_year", "state_code"}


def test_fan_out_join_stays_partitioned_by_hospital_id(
    spark, tables, many_partitions, plan_of
):
    last_shuffle = re.search(
        r"Exchange (\w+\(\w+)", plan_of(facts.fact_financial(spark, tables))
    )
    assert last_shuffle[1] == "hashpartitioning(hospital_id"


def test_star_joins_avoid_null_safe_key_comparison(spark, tables, plan_of):
    assert "coalesce(" not in plan_of(reports.approx_cost_percentiles(spark, tables))
