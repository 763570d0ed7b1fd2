"""Shared utilities for streaming jobs: sources, query startup, upserts and replay."""

from __future__ import annotations

import logging
import re
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr, floor, rand
from pyspark.sql.streaming import StreamingQuery

from starloom.filesystem import FileSystem
from starloom.functions.names import quoted
from starloom.model.schema import FEED_COLUMNS
from starloom.operators.joins import anti_join
from starloom.session import (
    create_scratch_dir,
    get_shuffle_partitions,
    choose_partition_count,
)
from starloom.sources.files import list_input_files
from starloom.sources.tables import Table
from starloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

StreamJob = Callable[[Warehouse, DataFrame], StreamingQuery]

_BUCKET_COLUMN = "bucket"
_QUERY_START_LOCK = threading.RLock()
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_inbox(
    spark: SparkSession, input_dir: str, table: Table, **options: str
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, using the table's schema."""
    reader = spark.readStream.schema(table.ddl).options(
        recursiveFileLookup="true", **options
    )
    return reader.parquet(str(input_dir))


def read_deliveries(spark: SparkSession, input_dir: str, **options: str) -> DataFrame:
    """Stream the CSV and XLSX files that arrive as ``<input_dir>/<feed>/<year>/<file>``.

    Hidden and empty files may be in-progress uploads, so they are skipped rather than rejected.
    At startup, a warning is logged for each such file and for files outside the expected layout.
    """
    file_sizes, skipped_paths = list_input_files(spark, str(input_dir))
    base_path = FileSystem(spark, str(input_dir)).resolve(str(input_dir))
    path_pattern = re.compile(
        rf"{re.escape(base_path)}/({'|'.join(FEED_COLUMNS)})/[0-9]{{4}}/[^/]+"
    )
    skipped_paths += [
        path
        for path, size in file_sizes.items()
        if not (size and path_pattern.fullmatch(path))
    ]
    for path in skipped_paths:
        logger.warning(
            "%s is hidden, empty or out of place, and will not be read", path
        )
    file_schema = (
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    reader = (
        spark.readStream.format("binaryFile").schema(file_schema).options(**options)
    )
    return reader.load(f"{input_dir}/*/[0-9][0-9][0-9][0-9]").selectExpr(
        "split_part(path, '/', -1) AS file_name",
        "split_part(path, '/', -3) AS feed",
        "int(split_part(path, '/', -2)) AS batch_year",
        "content AS file_bytes",
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, regardless of how far apart the duplicates arrive.

    Spark's streaming deduplication shuffles every duplicate to its key's task. Deduplicating each
    Arrow batch before the shuffle prevents a hot key from overloading a single task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    tables: Sequence[Table],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a checkpointed query that calls ``write_batch`` with each micro-batch and its ID.

    By default the query stops after processing the available data. If ``every`` is set to a
    trigger interval such as "1 minute", it keeps running. A batch may be retried after a failure,
    so ``write_batch`` must be idempotent. None of the jobs drop late rows, so state never expires.
    State is stored in RocksDB rather than on the heap, unless the session configures its own
    state store.

    The output ``tables`` are created if missing. Truncating any of them invalidates the
    checkpoint, and the job then restarts from batch 0.
    """
    progress_table = Table(
        f"{name}_progress", {"portion": "bigint"}, describes=[t.name for t in tables]
    )
    warehouse.ensure(*tables, progress_table)
    writer = (
        stream.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.folder(progress_table)}/_stream")
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    spark = stream.sparkSession
    state_store_conf = {
        key: spark.conf.get(key, default) for key, default in _STATE_STORE_CONF.items()
    }
    with _override_conf(spark, state_store_conf):
        return writer.start()


def with_hash_buckets(table: Table, key: Sequence[str], spark: SparkSession) -> Table:
    """Return the table definition hash-partitioned by ``key``, for use with ``upsert``.

    There is one bucket per shuffle partition. As with streaming state, the count is fixed by the
    session that creates the table.
    """
    bucket_expr = f"pmod(xxhash64({', '.join(map(quoted, key))}), {get_shuffle_partitions(spark)})"
    defaults = {**table.defaults, _BUCKET_COLUMN: bucket_expr}
    return replace(
        table,
        defaults=defaults,
        partition_by=_BUCKET_COLUMN,
        hidden={_BUCKET_COLUMN: "int"},
    )


def get_affected_buckets(
    warehouse: Warehouse, table: Table, rows: DataFrame
) -> list[int]:
    """Return the buckets of a ``with_hash_buckets`` table that the keys in ``rows`` hash to."""
    return rows.agg(collect_set(_get_bucket_expr(warehouse, table))).first()[0]


def upsert(
    warehouse: Warehouse, table: Table, rows: DataFrame, key: Sequence[str]
) -> None:
    """Insert ``rows``, replacing all existing rows with a matching key.

    Only the affected buckets are read and rewritten. ``rows`` is evaluated multiple times.
    """
    if buckets := get_affected_buckets(warehouse, table, rows):
        unchanged = anti_join(warehouse.read(table, buckets), rows, key)
        merged = unchanged.unionByName(rows).withColumn(
            _BUCKET_COLUMN, _get_bucket_expr(warehouse, table)
        )
        warehouse.replace_partitions(table, merged.hint("rebalance", _BUCKET_COLUMN))


def replay(
    warehouse: Warehouse,
    job: StreamJob,
    table: Table,
    rows: DataFrame,
    num_batches: int = 3,
) -> None:
    """Replay stored rows through a streaming job to backfill its tables or test its recovery.

    The rows are randomly split into ``num_batches`` batches. The job stops after each batch and
    resumes from its checkpoint for the next.
    """
    spark = warehouse.spark
    shuffle_conf = {"spark.sql.shuffle.partitions": str(choose_partition_count(rows))}
    scratch_dir = create_scratch_dir(spark, "replay")
    fs = FileSystem(spark, scratch_dir)
    pending_dir = f"{scratch_dir}/waiting"
    input_dir = f"{scratch_dir}/inbox"
    batched = rows.withColumn("portion", floor(rand(seed=0) * num_batches))
    batched.write.partitionBy("portion").parquet(pending_dir)
    fs.make_folder(input_dir)
    for partition in (f"portion={batch_id}" for batch_id in range(num_batches)):
        if fs.exists(f"{pending_dir}/{partition}"):
            fs.rename(f"{pending_dir}/{partition}", f"{input_dir}/{partition}")
        with _override_conf(spark, shuffle_conf):
            query = job(warehouse, read_inbox(spark, input_dir, table))
        query.awaitTermination()


def _get_bucket_expr(warehouse: Warehouse, table: Table) -> Column:
    return expr(warehouse.definition(table.name).defaults[_BUCKET_COLUMN])


@contextmanager
def _override_conf(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config while a query starts. The query keeps its own copy."""
    with _QUERY_START_LOCK:
        original_conf = {name: spark.conf.get(name, None) for name in overrides}
        try:
            for name, value in overrides.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
