"""Tests for warehouse tables and scratch storage."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, upper, when

from starloom.session import (
    materialize,
    release,
    run_concurrently,
    create_scratch_dir,
    get_shared_dir,
)
from starloom.sources.tables import Table
from starloom.sources.warehouse import Warehouse
from tests.builders import make_df
from tests.helpers import collect_sorted_rows

UNPARTITIONED_TABLE = Table(
    "plain", {"year": "int", "name": "string"}, defaults={"name": "'unnamed'"}
)
PARTITIONED_TABLE = replace(UNPARTITIONED_TABLE, name="by_year", partition_by="year")
HIDDEN_COLUMN_TABLE = replace(
    UNPARTITIONED_TABLE, name="kept", hidden={"checked": "boolean"}
)


def years(spark, *values, name="x"):
    return make_df(spark, "name string, year int", [(name, year) for year in values])


def make_failing_df(spark):
    year = when(col("id") == 3, raise_error("made-up failure")).otherwise(1)
    return spark.range(4).select(year.alias("year"))


def list_data_files(warehouse, pattern):
    return set(Path(warehouse.location).glob(f"{pattern}/*.parquet"))


@pytest.mark.parametrize(
    "table",
    [UNPARTITIONED_TABLE, PARTITIONED_TABLE, HIDDEN_COLUMN_TABLE],
    ids=lambda table: table.name,
)
def test_table_lifecycle(spark, warehouse, table):
    assert warehouse.ensure(table) == [table.name]
    warehouse.append(table, years(spark, 1))
    warehouse.append(table, years(spark, 2).drop("name"))
    assert collect_sorted_rows(warehouse.read(table)) == [(1, "x"), (2, "unnamed")]
    warehouse.replace(table, years(spark, 3))

    reopened = Warehouse(spark, warehouse.location)
    assert reopened.ensure(table.with_columns(extra="int")) == []
    assert collect_sorted_rows(reopened.read(table)) == [(3, "x")]
    reopened.truncate_all()
    assert reopened.read(table).dtypes == list(table.columns.items())
    assert reopened.read(table).isEmpty()


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(LookupError, match="no table plain"):
        warehouse.read(UNPARTITIONED_TABLE)


def test_save_overwrites_whole_table_in_dynamic_partition_overwrite_mode(
    spark, warehouse, settings
):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    warehouse.save(PARTITIONED_TABLE, years(spark, 1, 2))
    assert collect_sorted_rows(warehouse.save(PARTITIONED_TABLE, years(spark, 2))) == [
        (2, "x")
    ]


def test_replace_partitions_rewrites_only_given_partitions(spark, warehouse):
    warehouse.save(PARTITIONED_TABLE, years(spark, 1, 2, 3))
    original_files = list_data_files(warehouse, "by_year/*/year=1")
    warehouse.replace_partitions(
        PARTITIONED_TABLE, years(spark, 2, 4, name="new"), also=[2, 3, 5]
    )
    assert collect_sorted_rows(warehouse.read(PARTITIONED_TABLE)) == [
        (1, "x"),
        (2, "new"),
        (4, "new"),
    ]
    assert list_data_files(warehouse, "by_year/*/year=1") == original_files != set()


def test_failed_write_preserves_last_committed_state(spark, warehouse):
    replace_cases = [
        (table, warehouse.replace) for table in (UNPARTITIONED_TABLE, PARTITIONED_TABLE)
    ]
    for table, write in [
        *replace_cases,
        (PARTITIONED_TABLE, warehouse.replace_partitions),
    ]:
        warehouse.save(table, years(spark, 1))
        with pytest.raises(Exception, match="made-up failure"):
            write(table, make_failing_df(spark))
        assert collect_sorted_rows(
            Warehouse(spark, warehouse.location).read(table)
        ) == [(1, "x")]
        write(table, warehouse.read(table).withColumn("name", upper("name")))
        assert collect_sorted_rows(warehouse.read(table)) == [(1, "X")]


def test_superseded_snapshots_remain_readable_and_are_listed(spark, warehouse):
    first_snapshot_df = warehouse.save(HIDDEN_COLUMN_TABLE, years(spark, 1))
    warehouse.replace(HIDDEN_COLUMN_TABLE, years(spark, 2))
    assert collect_sorted_rows(first_snapshot_df) == [(1, "x")]
    superseded = [
        Path(snapshot_dir).name for snapshot_dir in warehouse.superseded_snapshots()
    ]
    assert superseded == ["v000000", "v000001"]


def test_prune_removes_only_old_snapshots_written_by_same_instance(spark, warehouse):
    warehouse.save(HIDDEN_COLUMN_TABLE, years(spark, 1))
    reopened = Warehouse(spark, warehouse.location)
    for year in (2, 3, 4):
        reopened.replace(HIDDEN_COLUMN_TABLE, years(spark, year))
        reopened.prune(HIDDEN_COLUMN_TABLE)
    remaining = sorted(
        snapshot_dir.name for snapshot_dir in Path(warehouse.location).glob("kept/v*")
    )
    assert remaining == ["v000000", "v000001", "v000003", "v000004"]


def test_tables_can_be_queried_in_sql(spark, warehouse):
    warehouse.save(HIDDEN_COLUMN_TABLE, years(spark, 1, 2))
    warehouse.create_views()
    assert spark.sql("SELECT sum(year) FROM kept").first()[0] == 3


def test_scratch_dir_is_created_under_checkpoint_dir(spark):
    assert create_scratch_dir(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_run_concurrently_raises_after_other_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(9).count())]
        )
    assert counts == [9]


def test_hidden_columns_and_metadata_are_persisted_and_truncate_clears_metadata(
    spark, warehouse
):
    warehouse.ensure(HIDDEN_COLUMN_TABLE)
    warehouse.replace(
        HIDDEN_COLUMN_TABLE,
        years(spark, 1).withColumn("checked", lit(True)),
        {"turn": 1},
    )
    assert collect_sorted_rows(warehouse.read(HIDDEN_COLUMN_TABLE)) == [(1, "x")]
    assert collect_sorted_rows(warehouse.read(HIDDEN_COLUMN_TABLE, hidden=True)) == [
        (1, "x", True)
    ]
    assert warehouse.notes(HIDDEN_COLUMN_TABLE) == {"turn": 1}
    warehouse.annotate(HIDDEN_COLUMN_TABLE, {"turn": 2})
    assert Warehouse(spark, warehouse.location).notes(HIDDEN_COLUMN_TABLE) == {
        "turn": 2
    }
    warehouse.truncate(HIDDEN_COLUMN_TABLE)
    assert warehouse.notes(HIDDEN_COLUMN_TABLE) == {}


def test_release_deletes_only_materialized_scratch_files(spark, warehouse):
    table_df = warehouse.save(UNPARTITIONED_TABLE, years(spark, 1))
    scratch_df = materialize(years(spark, 1))
    paths = [
        Path(df.inputFiles()[0].removeprefix("file:")) for df in (table_df, scratch_df)
    ]
    release(table_df)
    release(scratch_df)
    assert [path.exists() for path in paths] == [True, False]
