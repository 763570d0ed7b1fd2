"""A warehouse of Parquet tables under one root directory.

Layout::

    <location>/<table>/definition.json    the definition that the table was created with
    <location>/<table>/v000000/           the initial snapshot
    <location>/<table>/v000001/           later snapshots, one per overwrite

All state is in this directory, so any session can open it. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from dataclasses import asdict, fields
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from starloom.filesystem import FileSystem
from starloom.operators.columns import conform_to_schema
from starloom.session import run_concurrently, create_scratch_dir
from starloom.sources.tables import Table, TableSource

_DEFINITION_FILE = "definition.json"
_COMPLETE_MARKER = "_COMPLETE"
_METADATA_DIR = "_notes"
_INITIAL_SNAPSHOT = "v000000"


class Warehouse:
    """A Parquet table store. Writes match columns by name to the immutable stored definition."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._files = FileSystem(spark, self.location)
        self._definitions: dict[str, Table] = {}
        self._own_snapshots: dict[str, list[str]] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space, kept until the application ends."""
        return cls(spark, create_scratch_dir(spark, "warehouse"))

    def tables(self) -> list[Table]:
        """Return the stored table definitions, ordered by name."""
        definitions = (
            self.definition(name) for name in self._files.names(self.location)
        )
        return [table for table in definitions if table]

    def definition(self, name: str) -> Table | None:
        """Return a table's stored definition, or None if the table does not exist."""
        path = f"{self.location}/{name}/{_DEFINITION_FILE}"
        if name not in self._definitions and self._files.exists(path):
            raw_definition = json.loads(self._files.read_text(path))
            known_fields = {
                field.name for field in fields(Table)
            } & raw_definition.keys()
            self._definitions[name] = Table(
                **{field: raw_definition[field] for field in known_fields}
            )
        return self._definitions.get(name)

    def ensure(self, *tables: Table) -> list[str]:
        """Create any missing tables as empty tables and return their names."""
        missing_tables = [table for table in tables if not self.definition(table.name)]
        for table in missing_tables:
            table_dir = f"{self.location}/{table.name}"
            self._files.make_folder(f"{table_dir}/{_INITIAL_SNAPSHOT}")
            self._files.write_text(
                f"{table_dir}/{_DEFINITION_FILE}", json.dumps(asdict(table), indent=2)
            )
            self._definitions[table.name] = table
        return [table.name for table in missing_tables]

    def read(
        self,
        table: Table,
        partitions: Iterable[int] | None = None,
        hidden: bool = False,
    ) -> DataFrame:
        """Read the table's latest committed snapshot, optionally with its ``hidden`` columns.

        If ``partitions`` is given, no other partitions are read or even listed.
        """
        table = self._stored(table)
        output_table = table.with_columns(**table.hidden) if hidden else table
        paths = [base_path := self.folder(table)]
        if partitions is not None:
            partition_dirs = (
                f"{base_path}/{table.partition_by}={int(value)}" for value in partitions
            )
            paths = list(filter(self._files.exists, partition_dirs))
        df = (
            self.spark.read.schema(output_table.ddl)
            .option("basePath", base_path)
            .parquet(*paths)
        )
        return (
            df
            if df.columns == list(output_table.columns)
            else df.select(*output_table.columns)
        )

    def partitions(self, table: Table) -> list[int]:
        """Return the table's partition values in ascending order."""
        table = self._stored(table)
        prefix = f"{table.partition_by}="
        names = self._files.names(self.folder(table))
        return sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows without rewriting existing data."""
        table = self._stored(table)
        _build_writer(table, df).mode("append").parquet(self.folder(table))

    def replace(
        self, table: Table, df: DataFrame, metadata: dict | None = None
    ) -> None:
        """Overwrite the table's data and metadata.

        Both are written to a new snapshot that becomes current only once it is complete, so ``df``
        may be derived from the table itself, and a failed write leaves the table unchanged.
        """
        table = self._stored(table)
        snapshot_dir = self._next_snapshot(table)
        _build_writer(table, df).parquet(snapshot_dir)
        self._complete(table, snapshot_dir, metadata)

    def notes(self, table: Table) -> dict:
        """Return the latest metadata recorded for the table's current snapshot."""
        metadata_dir = f"{self.folder(table)}/{_METADATA_DIR}"
        versions = list(filter(str.isdigit, self._files.names(metadata_dir)))
        return (
            json.loads(self._files.read_text(f"{metadata_dir}/{versions[-1]}"))
            if versions
            else {}
        )

    def annotate(self, table: Table, metadata: dict) -> None:
        """Replace the table's metadata, which must be small, without changing its data."""
        self._write_notes(self.folder(table), metadata)

    def replace_partitions(
        self, table: Table, df: DataFrame, also: Iterable[int] = ()
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Partitions listed in ``also`` are overwritten even if ``df`` has no rows for them. Existing
        rows remain readable until all new rows are written.
        """
        table = self._stored(table)
        if not table.partition_by:
            raise ValueError(f"Table {table.name} has no partitions")
        snapshot_dir = self.folder(table)
        partition_dirs = [
            f"{snapshot_dir}/{table.partition_by}={int(value)}" for value in also
        ]
        old_files = {
            partition: self._files.any_data_file(partition)
            for partition in partition_dirs
        }
        _build_writer(table, df, "dynamic").mode("overwrite").parquet(snapshot_dir)
        for partition, old_file in old_files.items():
            if old_file and self._files.exists(old_file):
                self._no_rows(table).drop(table.partition_by).write.parquet(
                    partition, "overwrite"
                )

    def save(self, table: Table, df: DataFrame) -> DataFrame:
        """Create the table if it is missing, overwrite it, and return the stored data."""
        self.ensure(table)
        self.replace(table, df)
        return self.read(table)

    def copy_from(self, source: TableSource, *tables: Table) -> None:
        """Copy tables from another source, overwriting existing data."""
        run_concurrently(
            self.spark, (partial(self.save, t, source.read(t)) for t in tables)
        )

    def truncate(self, *tables: Table) -> None:
        """Remove all rows from the tables, keeping their definitions.

        Their progress tables are truncated first, so that no job treats an empty table as loaded.
        """
        target_tables = {table.name: self._stored(table) for table in tables}
        progress_tables = {
            t.name: t for t in self.tables() if target_tables.keys() & set(t.describes)
        }
        for table in (progress_tables | target_tables).values():
            snapshot_dir = self._next_snapshot(table)
            self._files.make_folder(snapshot_dir)
            self._complete(table, snapshot_dir)

    def truncate_all(self) -> None:
        self.truncate(*self.tables())

    def create_views(self) -> None:
        """Register each table's current snapshot as a temporary view with the table's name."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(table.name)

    def prune(self, table: Table) -> None:
        """Delete all but the latest two of the snapshots written by this instance.

        This stops long-running jobs from accumulating snapshots. The previous snapshot is retained
        for in-flight readers, and snapshots from other runs are never deleted.
        """
        own_snapshots = self._own_snapshots.get(table.name, [])
        while len(own_snapshots) > 2:
            self._files.remove_folder(own_snapshots.pop(0))

    def superseded_snapshots(self) -> list[str]:
        """List snapshot directories no new reader will open. A retention policy may delete them."""
        superseded = []
        for table in self.tables():
            snapshot_dirs = [
                f"{self.location}/{table.name}/{name}"
                for name in self._snapshots(table)
            ]
            superseded += snapshot_dirs[: snapshot_dirs.index(self.folder(table))]
        return superseded

    def folder(self, table: Table) -> str:
        """Return the directory of the table's latest committed snapshot."""
        table_dir = f"{self.location}/{self._stored(table).name}"
        for name in reversed(self._snapshots(table)):
            if self._files.exists(f"{table_dir}/{name}/{_COMPLETE_MARKER}"):
                return f"{table_dir}/{name}"
        return f"{table_dir}/{_INITIAL_SNAPSHOT}"

    def _stored(self, table: Table) -> Table:
        definition = self.definition(table.name)
        if not definition:
            raise LookupError(f"There is no table {table.name} in {self.location}")
        return definition

    def _snapshots(self, table: Table) -> list[str]:
        names = self._files.names(f"{self.location}/{table.name}")
        return sorted(
            (n for n in names if re.fullmatch(r"v\d+", n)), key=lambda n: int(n[1:])
        )

    def _next_snapshot(self, table: Table) -> str:
        return f"{self.location}/{table.name}/v{int(self._snapshots(table)[-1][1:]) + 1:06d}"

    def _complete(
        self, table: Table, snapshot_dir: str, metadata: dict | None = None
    ) -> None:
        if metadata:
            self._write_notes(snapshot_dir, metadata)
        self._files.write_text(f"{snapshot_dir}/{_COMPLETE_MARKER}", "")
        self._own_snapshots.setdefault(table.name, []).append(snapshot_dir)

    def _write_notes(self, snapshot_dir: str, metadata: dict) -> None:
        metadata_dir = f"{snapshot_dir}/{_METADATA_DIR}"
        self._files.write_text(
            f"{metadata_dir}/{len(self._files.names(metadata_dir)):06d}",
            json.dumps(metadata),
        )

    def _no_rows(self, table: Table) -> DataFrame:
        null_defaults = dict.fromkeys(table.columns, "NULL")
        return conform_to_schema(
            self.spark.range(0).drop("id"), table.columns, null_defaults
        )


def _build_writer(
    table: Table, df: DataFrame, overwrite_mode: str = "static"
) -> DataFrameWriter:
    defaults = {**dict.fromkeys(table.hidden, "NULL"), **table.defaults}
    writer = conform_to_schema(df, {**table.columns, **table.hidden}, defaults).write
    writer = writer.option("partitionOverwriteMode", overwrite_mode)
    return writer.partitionBy(table.partition_by) if table.partition_by else writer
