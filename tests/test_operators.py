"""Tests comparing the generic operators with plain Python on data with nulls and skewed keys."""

import math
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, when

from starloom.operators import columns, dedup, joins, medians, ordering
from starloom.operators.components import connected_components_by_shared_values
from starloom.operators.effects import fit_additive_model
from starloom.operators.trends import get_prior_year_value
from tests.builders import make_df
from tests.helpers import assert_rows_equal, sort_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_skewed_rows(count=600):
    """Generate (key, position, value) rows with sparse positions and about half on one hot key."""
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None, *"abcde"]
    return [
        (rng.choice(keys), position, rng.choice([None, rng.random()]))
        for position in rng.sample(range(-(2**61), 2**61), count)
    ]


def group_by_key(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1]):
        groups[row[0]].append(row)
    return groups


@pytest.fixture
def skewed(spark):
    return make_df(
        spark, "key string, position bigint, value double", make_skewed_rows()
    )


def test_conform_to_schema_matches_by_name_and_fills_defaults(spark):
    df = make_df(spark, "b string, a int, extra int", [("x", 1, 9)])
    column_types = {"a": "bigint", "b": "string", "c": "int"}
    result_df = columns.conform_to_schema(
        df, column_types, defaults={"a": "5", "c": "-1"}
    )
    assert result_df.dtypes == [("a", "bigint"), ("b", "string"), ("c", "int")]
    assert collect_sorted_rows(result_df) == [(1, "x", -1)]
    with pytest.raises(ValueError, match="no default for: c"):
        columns.conform_to_schema(df, {"c": "int"})


def test_differing_columns_is_null_safe(spark):
    df = make_df(
        spark, "a int, a0 int, b int, b0 int", [(None, None, 1, 1), (1, None, 1, 2)]
    )
    diff_expr = columns.differing_columns({"a": "a0", "b": "b0"})
    assert collect_sorted_rows(df.select(diff_expr)) == [("",), ("a,b",)]


def test_first_and_last_per_key(skewed):
    groups = group_by_key(make_skewed_rows()).values()
    for deduplicate, index in [(dedup.first_per_key, 0), (dedup.last_per_key, -1)]:
        assert collect_sorted_rows(
            deduplicate(skewed, ["key"], "position")
        ) == sort_rows(g[index] for g in groups)


def test_duplicates_reference_first_occurrence(skewed):
    groups = group_by_key(make_skewed_rows()).values()
    expected = [(row[1], None if row is g[0] else g[0][1]) for g in groups for row in g]
    marked_df = dedup.mark_duplicates(skewed, ["key"], "position", "first")
    assert collect_sorted_rows(marked_df, "position", "first") == sort_rows(expected)


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(skewed, partitions):
    numbered_df = ordering.add_row_numbers(
        skewed.repartition(partitions), "n", ["position"], after=2**40
    )
    positions = sorted(row[1] for row in make_skewed_rows())
    assert numbered_df.columns == ["n", *skewed.columns]
    assert collect_sorted_rows(numbered_df, "n", "position") == list(
        enumerate(positions, 2**40 + 1)
    )


def test_row_numbers_and_max_key_handle_empty_input(skewed):
    assert (
        ordering.add_row_numbers(skewed.filter("false"), "n", ["position"]).collect()
        == []
    )
    assert ordering.get_max_key(skewed.filter("false"), "position") == 0


def test_row_numbers_restart_in_each_group(skewed):
    expected = [
        (n, *row)
        for g in group_by_key(make_skewed_rows()).values()
        for n, row in enumerate(g, 1)
    ]
    assert collect_sorted_rows(
        ordering.add_group_row_numbers(skewed, "n", ["key"], ["position"])
    ) == sort_rows(expected)


def test_storage_order_row_numbers_are_contiguous(spark, skewed, tmp_path):
    skewed.repartition(3).write.partitionBy("key").parquet(str(tmp_path / "rows"))
    stored_df = spark.read.parquet(str(tmp_path / "rows"))
    numbered_df = ordering.add_row_numbers_in_storage_order(stored_df, "n", after=10)
    assert collect_sorted_rows(numbered_df, "n") == [(n,) for n in range(11, 611)]
    assert collect_sorted_rows(numbered_df, *skewed.columns) == collect_sorted_rows(
        skewed
    )


@pytest.mark.parametrize("threshold", ["1000", "5"])
def test_top_n_per_group_below_and_above_window_group_limit_threshold(
    skewed, settings, threshold
):
    settings({"spark.sql.optimizer.windowGroupLimitThreshold": threshold})
    groups = group_by_key(make_skewed_rows()).values()
    expected = [(n, *row) for group in groups for n, row in enumerate(group[:55], 1)]
    assert collect_sorted_rows(
        ordering.get_top_n_per_group(skewed, "n", ["key"], ["position"], 55)
    ) == sort_rows(expected)


@pytest.mark.parametrize("least", [0.0, 0.98])
def test_previous_non_null_propagates_across_partitions(skewed, least):
    expected = []
    for group in group_by_key(make_skewed_rows()).values():
        previous_value = None
        for _, position, value in group:
            expected.append((position, previous_value))
            previous_value = value if value and value > least else previous_value
    partitioned_df = ordering.sort_into_partitions(skewed, ["key", "position"])
    value_expr = when(col("value") > least, col("value"))
    result_df = ordering.with_previous_non_null(
        partitioned_df, "last", ["key"], value_expr
    )
    assert (
        partitioned_df.filter("key = 'hot'")
        .select(ordering.PARTITION_ID_COLUMN)
        .distinct()
        .count()
        > 2
    )
    assert collect_sorted_rows(result_df, "position", "last") == sort_rows(expected)


def make_numeric_edge_cases(spark):
    """Build groups of varying size with a different distribution in each column.

    Return the DataFrame, its numeric column names and the values for each (key, column) pair.
    """
    rng = random.Random(2)
    samplers = {
        "spread": lambda n: rng.lognormvariate(0, 9) - 1,
        "tied": lambda n: float(n % 2),
        "gappy": lambda n: rng.choice([None, 5.0, 1e308]),
        "void": lambda n: None,
        "signed": lambda n: rng.choice([-math.inf, -2.0, -1.0, 0.0, 1.0, 2.0, 3.0]),
        "crowded": lambda n: -1 - rng.choice([-1, 1]) * 2.0 ** -rng.uniform(16, 53),
    }
    group_sizes = {None: 1, "two": 2, "three": 3, "even": 4_000, "odd": 3_001}
    rows = [
        {"key": key} | {name: sampler(n) for name, sampler in samplers.items()}
        for key, size in group_sizes.items()
        for n in range(size)
    ]
    grouped_values = {
        (key, name): [row[name] for row in rows if row["key"] == key]
        for key in group_sizes
        for name in samplers
    }
    df = make_df(
        spark, "key string, " + ", ".join(f"{name} double" for name in samplers), rows
    )
    return df, list(samplers), grouped_values


def test_medians_are_exact_for_edge_case_distributions(spark):
    df, column_names, grouped_values = make_numeric_edge_cases(spark)
    expected = []
    for key, values in grouped_values.items():
        halved_values = [value / 2 for value in values if value is not None]
        median = statistics.median(halved_values) * 2 if halved_values else None
        expected.append(
            (*key, len(halved_values), len(values) - len(halved_values), median)
        )
    assert collect_sorted_rows(
        medians.compute_column_medians(df, ["key"], column_names)
    ) == sort_rows(expected)


def test_approximate_medians_are_within_tolerance(spark):
    df, column_names, grouped_values = make_numeric_edge_cases(spark)
    for key, name, count, _, median in collect_sorted_rows(
        medians.compute_column_medians(df, ["key"], column_names, 0.4)
    ):
        sorted_values = sorted(
            value for value in grouped_values[key, name] if value is not None
        )
        if sorted_values:
            assert (
                sorted_values[count // 10] <= median <= sorted_values[-1 - count // 10]
            )


def test_nulls_are_imputed_with_group_median(spark):
    rows = [(1, 1.0), (1, 2.0), (1, 3.0), (1, 10.0), (1, None), (2, None)]
    imputed_df = medians.fill_with_medians(
        make_df(spark, "g int, v double", rows), ["g"], ["v"]
    )
    assert collect_sorted_rows(imputed_df) == [
        (1, 1.0),
        (1, 2.0),
        (1, 2.5),
        (1, 3.0),
        (1, 10.0),
        (2, None),
    ]


def test_composite_join_keys_match_per_column_and_are_null_safe(spark):
    left_df = make_df(
        spark,
        "a string, b string",
        [("x_y", "z"), ("x", "y_z"), (None, "z"), ("", "z")],
    )
    right_df = make_df(
        spark, "a string, b string", [("x_y", "z"), (None, "z"), (None, "z")]
    )
    assert collect_sorted_rows(joins.semi_join(left_df, right_df, ["a", "b"])) == [
        (None, "z"),
        ("x_y", "z"),
    ]
    assert collect_sorted_rows(joins.anti_join(left_df, right_df, ["a", "b"])) == [
        ("", "z"),
        ("x", "y_z"),
    ]


@pytest.mark.parametrize("block_size", [1, 7, 1_000])
def test_natural_join_preserves_all_matches_when_splitting_skewed_keys(
    spark, block_size
):
    left_rows = list(enumerate(["hot"] * 30 + [None, None, "lone", "unmatched"]))
    right_rows = list(enumerate(["hot"] * 25 + [None, None, "lone", "other"]))
    expected = [
        (left_id, key, right_id)
        for left_id, key in left_rows
        for right_id in [i for i, right_key in right_rows if right_key == key] or [None]
    ]
    input_dfs = make_df(spark, "l int, key string", left_rows), make_df(
        spark, "r int, key string", right_rows
    )
    assert collect_sorted_rows(
        joins.natural_join(*input_dfs, "r", block_size)
    ) == sort_rows(expected)


def test_connected_components_of_long_chain_clique_and_isolated_nodes(spark):
    nodes = random.Random(3).sample(range(-30_000, 30_000), 21_000)
    chain = nodes[:20_000]
    clique = nodes[20_000:-10]
    isolated_nodes = nodes[-10:]
    rows = [(node, index + step) for index, node in enumerate(chain) for step in (0, 1)]
    rows += [(node, None) for node in clique * 2] + [
        (node, 100_000 + node) for node in isolated_nodes
    ]
    components = [chain, clique, *([node] for node in isolated_nodes)]
    node_sites_df = make_df(spark, "node int, site int", rows)
    result_df = connected_components_by_shared_values(
        node_sites_df, "node", ["site"], "root"
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, min(component)) for component in components for node in component
    )


def test_prior_year_value_is_null_when_prior_year_is_missing(spark):
    rows = [(1, 2018, 1), (1, 2019, 2), (1, 2021, 4), (2, 2020, 8)]
    df = make_df(spark, "k int, y int, v int", rows)
    result_df = df.select("y", get_prior_year_value("v", ["k"], "y"))
    assert collect_sorted_rows(result_df) == [
        (2018, None),
        (2019, 1),
        (2020, None),
        (2021, None),
    ]


def test_additive_model_recovers_effects_and_trend(spark):
    features = [
        (a, b, year) for a in (None, 1, 2) for b in (0, 1) for year in (2020, 2021)
    ]
    rows = [
        (a, b, year, (a or 0) + 10.0 * b + 0.5 * (year - 2020))
        for a, b, year in features
    ]
    training_df = make_df(spark, "a int, b int, year int, y double", rows)
    model = fit_additive_model(
        training_df, "y", ["a", "b"], "year", sweeps=1, shrinkage=0
    )
    test_df = make_df(spark, "a int, b int, year int", [(None, 1, 2024), (99, 0, 2020)])
    expected = [(None, 1, 2024, 12.0), (99, 0, 2020, 1.0)]
    assert_rows_equal(collect_sorted_rows(model.predict(test_df, "y")), expected)
    assert fit_additive_model(training_df.filter("false"), "y", ["a"], "year") is None
