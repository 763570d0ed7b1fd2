"""Spark session configuration, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from starloom.filesystem import FileSystem
from starloom.functions.names import quoted

Result = TypeVar("Result")

SETTINGS = {
    # Split skewed join partitions, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load runs the same few hundred stages for every batch, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Spark's default minimum scan split size, and the smallest input that justifies a task.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_TASK_BYTES = 192 << 10

_MATERIALIZED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results."""
    builder = SparkSession.builder.appName("starloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="starloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory in shared storage that is deleted when the application exits."""
    scratch_dir = f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    FileSystem(spark, scratch_dir).make_temporary_folder(scratch_dir)
    return scratch_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Like ``checkpoint``, but write Parquet so that readers of wide data can prune their scans."""
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark, "table")
    rows.write.partitionBy(*partition_by).parquet(f"{scratch_dir}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")
    materialized_df = materialized_df.select(*map(quoted, rows.columns))
    _MATERIALIZED[materialized_df] = scratch_dir
    return materialized_df


def release(df: DataFrame) -> None:
    """Delete the files backing a ``materialize`` result, which must not be read afterwards.

    This is a no-op for any other DataFrame.
    """
    if scratch_dir := _MATERIALIZED.pop(df, None):
        FileSystem(df.sparkSession, scratch_dir).remove_folder(scratch_dir)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without running a Spark job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(rows: DataFrame) -> int:
    """Return the shuffle partition count, reduced to as low as the core count for small inputs.

    Use this for shuffles whose partitions Spark doesn't coalesce automatically.
    """
    spark = rows.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(rows) // _MIN_TASK_BYTES,
    )
    return min(get_shuffle_partitions(spark), target_partitions)


def repartition_small_input(
    rows: DataFrame, *key: str, split_bytes: int = _MIN_SPLIT_BYTES
) -> DataFrame:
    """Repartition by a unique ``key`` if the scan would leave most cores idle.

    Use this before transformations that cost far more than the scan. Larger inputs are
    returned without a shuffle.
    """
    if rows.isStreaming:
        return rows
    size_bytes = estimate_size_bytes(rows)
    num_tasks = min(
        rows.sparkSession.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    num_splits = 1 + size_bytes // split_bytes
    return rows.repartition(num_tasks, *key) if num_tasks >= 2 * num_splits else rows


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently to improve executor utilization.

    Results are returned in input order. An exception is raised only after all steps have
    finished, so no write is still in progress when the caller sees it.
    """
    steps = list(steps)
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
