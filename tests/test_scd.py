"""Tests for slowly changing dimensions, checked against a row-by-row reference implementation."""

import datetime
import random
import re
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, udf

from starloom.operators import history
from starloom.operators.scd import Dimension, ScdType, merge
from tests.builders import OPEN_END_DATE, make_df, year_start
from tests.helpers import sort_rows, collect_sorted_rows

SAMPLE_DIMENSION = Dimension("thing", "id", ("key",), ("a", "b"))
STORED_SCHEMA = (
    "id bigint, key int, a string, b int, "
    "effective_date date, expiration_date date, is_current boolean"
)
INCOMING_SCHEMA = "seq bigint, key int, a string, b int, load_date date"
LOG_COLUMNS = ("seq", "outcome", "old_id", "new_id", "old_a", "old_b")


def run_reference_merge(scd_type, stored_rows, incoming_rows):
    """Apply the loads sequentially in Python and return the resulting table and change log."""
    is_versioned = scd_type is ScdType.VERSIONED
    rows = [list(row if is_versioned else row[:4]) for row in stored_rows]
    log = []
    for load_date in sorted({row[4] for row in incoming_rows}):
        first_by_key = {}
        for seq, key, *values, _ in sorted(
            row for row in incoming_rows if row[4] == load_date
        ):
            first_by_key.setdefault(key, (seq, values))
        existing_keys = {row[1] for row in rows}
        for key in sorted(
            first_by_key, key=lambda key: (key in existing_keys, first_by_key[key][0])
        ):
            seq, values = first_by_key[key]
            current_rows = [
                row for row in rows if row[1] == key and (not is_versioned or row[6])
            ]
            old_row = list(max(current_rows, default=[None] * 4))
            is_unchanged = scd_type is ScdType.INSERT_ONLY or any(
                row[2:4] == values for row in current_rows
            )
            outcome = (
                "new"
                if key not in existing_keys
                else "unchanged" if is_unchanged else "changed"
            )
            for row in current_rows if outcome == "changed" else []:
                row[2:] = [*row[2:5], load_date, False] if is_versioned else values
            new_id = None
            if outcome == "new" or (outcome == "changed" and is_versioned):
                new_id = max((row[0] for row in rows), default=0) + 1
                rows.append(
                    [
                        new_id,
                        key,
                        *values,
                        *([load_date, OPEN_END_DATE, True] if is_versioned else []),
                    ]
                )
            log.append((seq, outcome, old_row[0], new_id, *old_row[2:4]))
    return sort_rows(map(tuple, rows)), sort_rows(log)


def run_scd_merge(spark, scd_type, stored_rows, incoming_rows, load_date=None):
    stored_df = make_df(spark, STORED_SCHEMA, stored_rows)
    if scd_type is not ScdType.VERSIONED:
        stored_df = stored_df.select("id", "key", "a", "b")
    dimension = replace(SAMPLE_DIMENSION, scd_type=scd_type)
    incoming_df = make_df(spark, INCOMING_SCHEMA, incoming_rows)
    return merge(
        dimension, stored_df, incoming_df, "seq", load_date or col("load_date")
    )


def make_yearly_rows(sequences):
    """Build incoming rows from a string per key, with one letter per year and a dash for no row."""
    return [
        (10 * index + key, key, letter, 0, year_start(2020 + index))
        for key, letters in sequences.items()
        for index, letter in enumerate(letters)
        if letter != "-"
    ]


CHANGE_SEQUENCE_ROWS = make_yearly_rows(
    {1: "AAA", 2: "ABB", 3: "ABA", 4: "ABC", 5: "A--", 6: "-AA"}
)


def test_type_2_adds_versions_only_on_change_and_assigns_ids_to_new_keys_first(spark):
    merged_df = run_scd_merge(spark, ScdType.VERSIONED, [], CHANGE_SEQUENCE_ROWS).after
    assert [
        (key, a, start.year, end.year)
        for _, key, a, _, start, end, _ in collect_sorted_rows(merged_df)
    ] == [
        (1, "A", 2020, 9999),
        (2, "A", 2020, 2021),
        (3, "A", 2020, 2021),
        (4, "A", 2020, 2021),
        (5, "A", 2020, 9999),
        (6, "A", 2021, 9999),
        (2, "B", 2021, 9999),
        (3, "B", 2021, 2022),
        (4, "B", 2021, 2022),
        (3, "A", 2022, 9999),
        (4, "C", 2022, 9999),
    ]
    assert history.find_invalid_histories(SAMPLE_DIMENSION, merged_df).isEmpty()


@pytest.mark.parametrize("scd_type, letters", [(0, "AAAAAA"), (1, "ABACAA")])
def test_unversioned_types_keep_one_row_and_id_per_key(spark, scd_type, letters):
    merged_df = run_scd_merge(spark, ScdType(scd_type), [], CHANGE_SEQUENCE_ROWS).after
    assert collect_sorted_rows(merged_df, "id", "key", "a") == [
        (n, n, a) for n, a in enumerate(letters, 1)
    ]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("scd_type", ScdType)
@pytest.mark.parametrize(
    "load_date", [None, year_start(2020)], ids=["many loads", "one load"]
)
def test_single_pass_merge_matches_sequential_loads_on_invalid_histories(
    spark, scd_type, load_date
):
    rng = random.Random(4)

    def sample_values():
        return map(rng.choice, ([None, *range(250)], [None, "A", "a"], [0, 0, None]))

    stored_rows = [
        (row_id, *sample_values(), year_start(2015), OPEN_END_DATE, rng.random() < 0.7)
        for row_id in rng.sample(range(1, 10**6), 350)
    ]
    incoming_rows = [
        (seq, *sample_values(), load_date or year_start(rng.randint(2020, 2026)))
        for seq in range(1_500)
    ]
    result = run_scd_merge(spark, scd_type, stored_rows, incoming_rows, load_date)
    expected_rows, expected_log = run_reference_merge(
        scd_type, stored_rows, incoming_rows
    )
    assert collect_sorted_rows(result.after) == expected_rows
    assert collect_sorted_rows(result.log, *LOG_COLUMNS) == expected_log


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.sampled_from(ScdType),
    st.lists(
        st.tuples(st.none() | st.integers(0, 3), st.none() | st.text("Aa ", max_size=1))
    ),
)
def test_replaying_last_load_is_idempotent(spark, scd_type, key_value_pairs):
    last_load = [
        (100 + n, key, a, 0, year_start(2023))
        for n, (key, a) in enumerate(key_value_pairs)
    ]
    first_merge = run_scd_merge(spark, scd_type, [], CHANGE_SEQUENCE_ROWS + last_load)
    replayed_df = make_df(spark, INCOMING_SCHEMA, last_load)
    second_merge = merge(
        first_merge.dimension, first_merge.after, replayed_df, "seq", year_start(2023)
    )
    assert collect_sorted_rows(second_merge.after) == collect_sorted_rows(
        first_merge.after
    )
    assert second_merge.log.filter("outcome != 'unchanged'").isEmpty()


def test_change_sets_list_changed_columns(spark):
    stored_rows = [
        (key, key, "A", 0, year_start(2015), OPEN_END_DATE, True) for key in (1, 2, 3)
    ]
    values_by_key = {1: ("A", 0), 2: ("A", None), 3: ("B", 1), 4: ("A", 0)}
    result = run_scd_merge(
        spark,
        ScdType.VERSIONED,
        stored_rows,
        [(k, k, *v, year_start(2020)) for k, v in values_by_key.items()],
    )
    assert collect_sorted_rows(result.new_rows, "key", "new_id") == [(4, 4)]
    assert collect_sorted_rows(result.changed_rows, "key", "changed_columns") == [
        (2, "b"),
        (3, "a,b"),
    ]


def test_rejects_unknown_scd_type():
    with pytest.raises(ValueError):
        Dimension("thing", "id", ("key",), scd_type=3)


@pytest.mark.usefixtures("many_partitions")
def test_history_repair_of_skewed_key_is_valid_and_idempotent(spark):
    rng = random.Random(5)
    stored_rows = [
        (
            n,
            rng.choice([0, n % 9]),
            rng.choice("AAAB"),
            None,
            year_start(rng.randint(2000, 2020)),
        )
        + (year_start(2010), True)
        for n in range(1, 400)
    ]
    survivor_ids, survivor = {}, None
    for row_id, key, a, *_ in sorted(
        stored_rows, key=lambda row: (row[1], row[4], row[0])
    ):
        survivor = (
            survivor if survivor and survivor[1:] == (key, a) else (row_id, key, a)
        )
        survivor_ids[row_id] = survivor[0]

    repaired = history.repair_history(
        SAMPLE_DIMENSION, make_df(spark, STORED_SCHEMA, stored_rows)
    )
    assert dict(collect_sorted_rows(repaired.merged_ids)) == {
        old: new for old, new in survivor_ids.items() if old != new
    }
    versions_df = repaired.versions.drop("merged_versions")
    assert history.find_invalid_histories(SAMPLE_DIMENSION, versions_df).isEmpty()
    assert collect_sorted_rows(
        history.repair_history(SAMPLE_DIMENSION, versions_df).versions,
        *versions_df.columns,
    ) == collect_sorted_rows(versions_df)


@pytest.mark.usefixtures("many_partitions")
def test_as_of_lookup_distributes_skewed_key_without_range_join(spark, capsys):
    rng = random.Random(7)

    def offset_to_date(offset):
        return year_start(1970) + datetime.timedelta(offset)

    stored_rows = []
    for n in range(1, 700):
        start_offset = rng.randint(-900, 900)
        end_date = (
            OPEN_END_DATE
            if n % 200 == 1
            else offset_to_date(start_offset + rng.randint(-2, 40))
        )
        stored_rows.append(
            (
                n,
                1 if n % 20 == 0 else None,
                "A",
                n,
                offset_to_date(start_offset),
                end_date,
                True,
            )
        )
    lookups = [
        (key, offset_to_date(offset))
        for key in (None, 1, 2)
        for offset in range(-950, 950)
    ]
    expected = [
        (key, date, max(valid_ids))
        for key, date in lookups
        if (
            valid_ids := [
                row[0]
                for row in stored_rows
                if row[1] == key and row[4] <= date < row[5]
            ]
        )
    ]
    lookups_df = make_df(spark, "key int, day date", lookups)
    matched_df = history.get_versions_as_of(
        SAMPLE_DIMENSION, make_df(spark, STORED_SCHEMA, stored_rows), lookups_df, "day"
    )
    assert collect_sorted_rows(matched_df, "key", "day", "id") == sort_rows(expected)
    matched_df.explain()
    assert re.search(
        r"SortMergeJoin \[.*_size.*_block.*\], Inner\n", capsys.readouterr().out
    )


@pytest.mark.usefixtures("many_partitions")
def test_change_log_avoids_null_key_skew_for_new_keys(spark, capsys):
    stored_rows = [(1, 0, "A", 0, year_start(2015), OPEN_END_DATE, True)]
    incoming_rows = [(key, key, "B", 0, year_start(2020)) for key in range(200)]
    log_df = run_scd_merge(spark, ScdType.VERSIONED, stored_rows, incoming_rows).log
    assert collect_sorted_rows(log_df.groupBy("old_a").count()) == [
        (None, 199),
        ("A", 1),
    ]
    log_df.explain()
    assert "isnull(_stored_id" not in re.sub(r".*Filter.*", "", capsys.readouterr().out)


def test_single_load_change_detection_scans_stored_rows_once(spark, many_partitions):
    rows_read = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_read(_):
        rows_read.add(1)
        return True

    versions = [
        (n, n, "a", 1, year_start(2019), OPEN_END_DATE, True) for n in range(1, 21)
    ]
    stored_df = make_df(spark, STORED_SCHEMA, versions).filter(
        count_read.asNondeterministic()("id")
    )
    incoming_rows = [(1, 1, "a", 1, None), (2, 2, "b", 1, None), (3, 99, "a", 1, None)]
    incoming_df = make_df(spark, INCOMING_SCHEMA, incoming_rows).drop("load_date")
    result = merge(
        SAMPLE_DIMENSION, stored_df, incoming_df, "seq", year_start(2020), last_id=20
    )
    assert collect_sorted_rows(result.outcomes, "key", "outcome", "new_id") == [
        (1, "unchanged", None),
        (2, "changed", 22),
        (99, "new", 21),
    ]
    assert rows_read.value == len(versions)


@pytest.mark.parametrize("tracked", [("a",), ("a", "b")])
def test_single_load_treats_match_with_any_current_row_as_unchanged(spark, tracked):
    incoming_values = ["a", "b", "c", "d", "e", "f", "g", None]
    is_current_by_value = {"b": True, "c": False, "d": True, "f": True, None: True}
    versions = [
        (10 * key + n, key, value, 1, year_start(2019), OPEN_END_DATE, is_current)
        for key in range(len(incoming_values))
        for n, (value, is_current) in enumerate(is_current_by_value.items(), 1)
    ]
    incoming_rows = [
        (key, key, value, 1, None) for key, value in enumerate(incoming_values)
    ]
    stored_df = make_df(spark, STORED_SCHEMA, versions)
    incoming_df = make_df(spark, INCOMING_SCHEMA, incoming_rows)
    dimension = replace(SAMPLE_DIMENSION, tracked=tracked)
    result = merge(
        dimension, stored_df, incoming_df.drop("load_date"), "seq", year_start(2020)
    )
    assert collect_sorted_rows(result.outcomes, "key", "outcome", "closed_rows") == [
        (key, "unchanged", 0) if is_current_by_value.get(value) else (key, "changed", 4)
        for key, value in enumerate(incoming_values)
    ]
