"""Table definitions and the sources that tables are read from."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.names import quoted


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage options.

    ``defaults`` holds a SQL expression for each column that writers may omit. ``hidden`` columns
    are internal metadata, stored with the rows but read only on request. A table that tracks the
    load progress of other tables lists them in ``describes`` and is truncated when any of them is.
    """

    name: str
    columns: Mapping[str, str]
    defaults: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None
    hidden: Mapping[str, str] = field(default_factory=dict)
    describes: Sequence[str] = ()

    @classmethod
    def like(cls, name: str, df: DataFrame, **options) -> Table:
        """Create a table definition from a DataFrame's schema."""
        return cls(name, dict(df.dtypes), **options)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in self.columns.items()
        )

    def with_columns(self, **columns: str) -> Table:
        return replace(self, columns={**self.columns, **columns})


class TableSource(Protocol):
    """The interface through which jobs and reports read tables."""

    def read(self, table: Table) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetSource:
    """A read-only source with each table at ``<folder>/<name>.parquet``, a file or a directory."""

    spark: SparkSession
    folder: str

    def read(self, table: Table) -> DataFrame:
        df = self.spark.read.schema(table.ddl).parquet(
            f"{self.folder}/{table.name}.parquet"
        )
        return df if df.columns == list(table.columns) else df.select(*table.columns)


@dataclass(frozen=True)
class DataFrameSource:
    """A source backed by DataFrames keyed by table name. Other tables come from ``fallback``."""

    frames: Mapping[str, DataFrame]
    fallback: TableSource | None = None

    def read(self, table: Table) -> DataFrame:
        if self.fallback and table.name not in self.frames:
            return self.fallback.read(table)
        return self.frames[table.name]
