"""Create, modify and read the tables of a SQL database over JDBC.

Spark tasks commit independently, so readers could see a partial write, and a task lost right after
its commit would write duplicates on retry. Rows are therefore written in parallel to a staging
table, validated by row count, and then applied to the target table in a single transaction.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, encode, octet_length

from starloom.filesystem import FileSystem
from starloom.functions.names import quoted
from starloom.operators.columns import conform_to_schema, concat_matching_names
from starloom.session import run_concurrently, create_scratch_dir
from starloom.sources.tables import Table, TableSource

_CONFIG_PREFIX = "spark.starloom.jdbc."
_TUNING_OPTIONS = {"connections": "connections", "batchSize": "batch_size"}

# JDBC type codes of the length-limited text types: CHAR, VARCHAR, NCHAR and NVARCHAR.
_BOUNDED_TEXT_TYPES = {"1", "12", "-15", "-9"}


class ColumnMetadata(NamedTuple):
    """Column metadata from the database catalog. ``width`` is set only for bounded text types."""

    name: str
    is_primary_key: bool
    has_default: bool
    width: int | None


class WriteCounts(NamedTuple):
    inserted: int = 0
    updated: int = 0
    deleted: int = 0


@dataclass(frozen=True)
class TableChange:
    """A delete, update and insert on one table, applied in that order. The first column is the key.

    ``delete`` maps columns to integer values and removes rows matching all of them, so an empty
    mapping deletes every row. ``update`` holds keys and their new column values. ``insert`` adds
    rows; with ``only_missing``, rows whose key already exists are skipped.
    """

    table: Table
    delete: Mapping[str, int] | None = None
    update: DataFrame | None = None
    insert: DataFrame | None = None
    only_missing: bool = False


def utf16_length(col_name: str) -> Column:
    """Return the length in UTF-16 code units, as SQL widths count it (two above U+FFFF)."""
    return (octet_length(encode(col(quoted(col_name)), "UTF-16BE")) / 2).cast("int")


def find_overlong_columns(widths: Mapping[str, int]) -> Column:
    """Return each row's comma-separated names of columns exceeding their width; empty if none."""
    return concat_matching_names(
        {name: utf16_length(name) > width for name, width in widths.items()}
    )


@dataclass(frozen=True)
class Database:
    """A database identified by a JDBC URL and connection ``properties``, such as user and password.

    Implements ``TableSource``, so it can be copied into a warehouse or queried by reports.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """The database named by ``spark.starloom.jdbc.url``, if any.

        Under the same prefix, ``connections`` and ``batchSize`` say how each table is transferred,
        and all other settings become connection properties.
        """
        settings = {
            name.removeprefix(_CONFIG_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(_CONFIG_PREFIX)
        }
        url = settings.pop("url", None)
        tuning = {
            _TUNING_OPTIONS[name]: int(settings.pop(name))
            for name in _TUNING_OPTIONS.keys() & settings
        }
        return cls(spark, url, settings, **tuning) if url else None

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create a temporary on-disk Derby database for testing, visible only to this process."""
        scratch_dir = create_scratch_dir(spark, "database")
        scheme, _, path = (
            FileSystem(spark, scratch_dir).resolve(scratch_dir).partition(":")
        )
        if spark.sparkContext.master.partition("[")[0] != "local" or scheme != "file":
            raise ValueError(
                f"Embedding needs one process with a local disk; set {_CONFIG_PREFIX}url"
            )
        null_stream_method = "java.io.OutputStream.nullOutputStream"
        spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)
        return cls(spark, f"jdbc:derby:{path}/derby;create=true")

    def columns(self, table: Table) -> dict[str, ColumnMetadata]:
        """Return column metadata keyed by lowercase name; empty if the table does not exist."""
        with self._connect() as connection:
            metadata, name = connection.getMetaData(), table.name
            name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
            table_id = connection.getCatalog(), connection.getSchema(), name
            primary_keys = {
                key
                for (key,) in _fetch_rows(
                    metadata.getPrimaryKeys(*table_id), "COLUMN_NAME"
                )
            }
            metadata_fields = (
                "TABLE_NAME",
                "COLUMN_NAME",
                "DATA_TYPE",
                "COLUMN_SIZE",
                "COLUMN_DEF",
            )
            column_rows = _fetch_rows(
                metadata.getColumns(*table_id, "%"), *metadata_fields
            )
        return {
            column.lower(): ColumnMetadata(
                column,
                column in primary_keys,
                bool(default),
                int(size) if jdbc_type in _BOUNDED_TEXT_TYPES else None,
            )
            for table_name, column, jdbc_type, size, default in column_rows
            if table_name == name
        }

    def ensure(
        self,
        table: Table,
        with_primary_key: bool = False,
        widths: Mapping[str, int] | None = None,
    ) -> bool:
        """Create the table with its defaults if it does not exist. Return whether it was created.

        ``with_primary_key`` makes the first column the primary key. Text columns are unbounded
        unless listed in ``widths``.
        """
        if self.columns(table):
            return False
        column_defs = []
        for name, data_type in table.columns.items():
            data_type = (
                f"VARCHAR({widths[name]})"
                if name in (widths or ())
                else self._type(data_type)
            )
            column_defs.append(f"{self.quote(name)} {data_type}")
            if name in table.defaults:
                column_defs[-1] += f" DEFAULT {self.literal(table.defaults[name])}"
        if with_primary_key:
            column_defs[0] += " NOT NULL PRIMARY KEY"
        with self.transaction() as execute:
            execute(f"CREATE TABLE {table.name} ({', '.join(column_defs)})")
        return True

    def apply(self, *changes: TableChange) -> list[WriteCounts]:
        """Apply all changes atomically and return the affected row counts for each.

        Text exceeding its column width is rejected, since a database may silently truncate spaces.
        """
        with ExitStack() as exit_stack:
            tasks = (partial(self._prepare, change, exit_stack) for change in changes)
            plans = run_concurrently(self.spark, tasks)
            with self.transaction() as execute:
                return [
                    WriteCounts(**{op: execute(sql) for op, sql in plan.items()})
                    for plan in plans
                ]

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite a table's rows, preserving its schema. Create the table if it is missing."""
        self.ensure(table)
        self.apply(TableChange(table, delete={}, insert=df))

    def copy_from(self, source: TableSource, *tables: Table) -> None:
        """Copy tables from another source in one transaction, overwriting existing rows."""
        for table in tables:
            self.ensure(table)
        self.apply(
            *(
                TableChange(table, delete={}, insert=source.read(table))
                for table in tables
            )
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table over parallel connections, range-partitioned on its first column."""
        db_columns = self._stored(table)
        key = db_columns[next(iter(table.columns))].name
        bounds_sql = (
            f"MIN({self.quote(key)}) AS lowest, MAX({self.quote(key)}) AS highest"
        )
        min_key, max_key = (
            bound or 0 for bound in self.first(f"SELECT {bounds_sql} FROM {table.name}")
        )
        df = self.spark.read.option("fetchsize", self.batch_size).jdbc(
            self.url,
            table.name,
            column=key,
            lowerBound=min_key,
            upperBound=max_key,
            numPartitions=self.connections,
            properties=dict(self.properties),
        )
        declared_names = {column.name: name for name, column in db_columns.items()}
        return conform_to_schema(
            df.withColumnsRenamed(declared_names), table.columns, table.defaults
        )

    def first(self, query: str) -> Row:
        """Run a query in the database and return its first row."""
        options = {**self.properties, "url": self.url, "query": query}
        return self.spark.read.format("jdbc").options(**options).load().first()

    @contextmanager
    def transaction(self) -> Iterator[Callable[[str], int]]:
        """Yield a function that executes a statement and returns its affected row count.

        The transaction commits on exit and rolls back on error.
        """
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            connection.setAutoCommit(False)
            try:
                yield statement.executeUpdate
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def quote(self, name: str) -> str:
        return self._dialect().quoteIdentifier(name)

    def literal(self, expression: str) -> str:
        """Translate a Spark SQL literal or ``current_date()`` to the database's dialect."""
        if expression in ("true", "false") and self._type("boolean") != "BOOLEAN":
            return str(int(expression == "true"))
        return re.sub(r"^DATE(?=')|(?<=^current_date)\(\)", "", expression)

    def _prepare(self, change: TableChange, exit_stack: ExitStack) -> dict[str, str]:
        """Stage a change's rows and return its SQL statements, keyed by ``WriteCounts`` field."""
        table = change.table
        db_columns = self._stored(change.table)
        quoted_names = {
            name: self.quote(column.name) for name, column in db_columns.items()
        }
        key = quoted_names[next(iter(table.columns))]
        target = table.name
        statements = {}
        if change.delete is not None:
            predicates = (
                f"{quoted_names[name]} = {int(value)}"
                for name, value in change.delete.items()
            )
            statements["deleted"] = (
                f"DELETE FROM {target} WHERE {' AND '.join(predicates) or '1 = 1'}"
            )
        if change.update is not None and (
            source := self._stage(change.update, db_columns, exit_stack)
        ):
            with self.transaction() as execute:
                execute(f"CREATE UNIQUE INDEX {source}_key ON {source} ({key})")
            match_sql = f"FROM {source} WHERE {source}.{key} = {target}.{key}"
            columns = (
                quoted_names[name]
                for name in change.update.columns
                if quoted_names[name] != key
            )
            assignments = ", ".join(
                f"{name} = (SELECT {name} {match_sql})" for name in columns
            )
            statements["updated"] = (
                f"UPDATE {target} SET {assignments} WHERE EXISTS (SELECT 1 {match_sql})"
            )
        if change.insert is not None:
            insert_df = conform_to_schema(change.insert, table.columns, table.defaults)
            if source := self._stage(insert_df, db_columns, exit_stack):
                columns = ", ".join(quoted_names[name] for name in insert_df.columns)
                sql = f"INSERT INTO {target} ({columns}) SELECT {columns} FROM {source}"
                match_sql = (
                    f"SELECT 1 FROM {target} WHERE {target}.{key} = {source}.{key}"
                )
                statements["inserted"] = (
                    sql + f" WHERE NOT EXISTS ({match_sql})" * change.only_missing
                )
        return statements

    def _stage(
        self,
        df: DataFrame,
        db_columns: Mapping[str, ColumnMetadata],
        exit_stack: ExitStack,
        max_attempts: int = 3,
    ) -> str | None:
        """Write ``df`` to a new staging table and return its name, or None if ``df`` is empty.

        The staging table is dropped when ``exit_stack`` closes.
        """
        widths = {
            name: db_columns[name].width
            for name in df.columns
            if db_columns[name].width
        }
        expected_count, overlong_columns = df.agg(
            count("*"), F.max(find_overlong_columns(widths))
        ).first()
        if overlong_columns:
            raise ValueError(f"Text is too long for the database in {overlong_columns}")
        if not expected_count:
            return None
        staging_table = Table(f"staged_{uuid.uuid4().hex[:16]}", {})
        exit_stack.callback(self._drop, staging_table)
        writer = df.toDF(*(db_columns[name].name for name in df.columns)).write.options(
            numPartitions=self.connections, batchsize=self.batch_size
        )
        for _ in range(max_attempts):
            writer.jdbc(
                self.url, staging_table.name, "overwrite", dict(self.properties)
            )
            if (
                self.first(f"SELECT COUNT(*) AS n FROM {staging_table.name}")[0]
                == expected_count
            ):
                return staging_table.name
        raise RuntimeError(
            f"The database doesn't hold the {expected_count} rows written to it"
        )

    def _drop(self, table: Table) -> None:
        if self.columns(table):
            with self.transaction() as execute:
                execute(f"DROP TABLE {table.name}")

    def _stored(self, table: Table) -> dict[str, ColumnMetadata]:
        """Return metadata for the table's declared columns that exist in the database."""
        if not (db_columns := self.columns(table)):
            raise LookupError(f"The database has no table {table.name}")
        return {
            name: db_columns[name.lower()]
            for name in table.columns
            if name.lower() in db_columns
        }

    def _connect(self) -> closing:
        properties = self.spark._jvm.PythonUtils.toScalaMap(dict(self.properties))
        options_cls = self._class("execution.datasources.jdbc.JDBCOptions")
        factory = self._dialect().createConnectionFactory(
            options_cls(self.url, "none", properties)
        )
        return closing(factory.apply(-1))

    def _type(self, data_type: str) -> str:
        data_type = self._class("types.DataType").fromDDL(data_type)
        jdbc_utils = self._class("execution.datasources.jdbc.JdbcUtils")
        return jdbc_utils.getJdbcType(
            data_type, self._dialect()
        ).databaseTypeDefinition()

    def _dialect(self):
        return self._class("jdbc.JdbcDialects").get(self.url)

    def _class(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.spark.sql.{name}")


def _fetch_rows(result_set, *columns: str) -> list[tuple[str | None, ...]]:
    """Fetch the given columns of a small JDBC result set as strings."""
    with closing(result_set):
        return [
            tuple(map(result_set.getString, columns))
            for _ in iter(result_set.next, False)
        ]
