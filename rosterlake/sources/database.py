"""Distributed reads and writes of relational database tables over JDBC."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Literal

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from rosterlake.session import materialize
from rosterlake.sources.warehouse import MissingTableError, validate_table_name

SETTINGS_PREFIX = "spark.rosterlake.jdbc."

_DEFAULT_OPTIONS = {"numPartitions": "8", "batchsize": "10000", "fetchsize": "10000"}
_MAX_STAGING_ATTEMPTS = 3


class Database:
    """Database client configured with Spark JDBC `options`, such as `url`, `user` and `password`.

    `numPartitions` limits the number of concurrent connections per read or write.
    """

    def __init__(self, spark: SparkSession, options: Mapping[str, str]):
        if "url" not in options:
            raise ValueError(
                f"a JDBC url is needed, for example in {SETTINGS_PREFIX}url"
            )
        self.spark = spark
        self._options = {**_DEFAULT_OPTIONS, **options}

    @classmethod
    def from_settings(
        cls, spark: SparkSession, settings: Mapping[str, str] | None = None
    ) -> Database:
        """Create a client from `spark.rosterlake.jdbc.*` in `settings` or the session config."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in (
                spark.conf.getAll if settings is None else settings
            ).items()
            if key.startswith(SETTINGS_PREFIX)
        }
        return cls(spark, options)

    def tables(self) -> list[str]:
        """List the lowercased table names in the connection's current schema."""
        with self._connection() as connection:
            rs = connection.getMetaData().getTables(
                connection.getCatalog(), connection.getSchema(), "%", None
            )
            return sorted(
                rs.getString("TABLE_NAME").lower() for _ in iter(rs.next, False)
            )

    def exists(self, name: str) -> bool:
        return validate_table_name(name).lower() in self.tables()

    def read(self, name: str, split_by: str | None = None) -> DataFrame:
        """Read a table, optionally range-partitioned on the integer column `split_by`."""
        if not self.exists(name):
            raise MissingTableError(name)
        reader = self._reader().option("dbtable", name)
        if split_by is not None:
            column = self._quoted([split_by])
            low, high = self.query(
                f"SELECT MIN({column}) lo, MAX({column}) hi FROM {name}"
            ).first()
            if low is not None:
                reader = reader.options(
                    partitionColumn=split_by, lowerBound=low, upperBound=high + 1
                )
        return reader.load()

    def query(self, text: str) -> DataFrame:
        """Push down a SELECT query written in the database's SQL dialect."""
        return self._reader().option("query", text).load()

    def write(
        self,
        name: str,
        df: DataFrame,
        mode: Literal["replace", "append"],
        column_types: Mapping[str, str] | None = None,
        index_col: str | None = None,
    ) -> None:
        """Replace or append to a table. A new or replaced table is indexed on `index_col`, if set.

        A task retried after committing inserts duplicates, so rows are loaded into a staging table
        and published only after the row count is validated. A replaced table is renamed to a backup
        and dropped last, so the next write can restore it after a crash.
        """
        if mode not in ("replace", "append"):
            raise ValueError(f"unknown write mode: {mode!r}")
        backup = f"replaced_{zlib.crc32(name.lower().encode()):08x}"
        if self.exists(backup):
            self._execute(
                f"DROP TABLE {backup}"
                if self.exists(name)
                else self._rename(backup, name)
            )
        target_exists = self.exists(name)
        staging = self._stage(materialize(df), column_types or {})
        if target_exists and mode == "append":
            columns = self._quoted(df.columns)
            try:
                self._execute(
                    f"INSERT INTO {name} ({columns}) SELECT {columns} FROM {staging}"
                )
            finally:
                self.drop(staging)
            return
        if index_col is not None:
            self._execute(
                f"CREATE INDEX {staging}_index ON {staging} ({self._quoted([index_col])})"
            )
        if target_exists:
            self._execute(*self._swap(name, backup, staging))
            self.drop(backup)
        else:
            self._execute(self._rename(staging, name))

    def drop(self, name: str) -> None:
        """Drop a table, raising `MissingTableError` if it doesn't exist."""
        if not self.exists(name):
            raise MissingTableError(name)
        self._execute(f"DROP TABLE {name}")

    def _stage(self, df: DataFrame, column_types: Mapping[str, str]) -> str:
        row_count = df.count()
        for _ in range(_MAX_STAGING_ATTEMPTS):
            staging = f"staging_{uuid.uuid4().hex[:16]}"
            count_matches = False
            try:
                self._insert(staging, df, column_types)
                count_matches = (
                    self.query(f"SELECT COUNT(*) n FROM {staging}").first()[0]
                    == row_count
                )
            finally:
                if not count_matches and self.exists(staging):
                    self.drop(staging)
            if count_matches:
                return staging
        raise RuntimeError(
            f"could not stage exactly {row_count} rows; the table is unchanged"
        )

    def _insert(
        self, name: str, df: DataFrame, column_types: Mapping[str, str]
    ) -> None:
        writer = df.write.format("jdbc").options(**self._options, dbtable=name)
        if column_types:
            columns_ddl = ", ".join(
                f"{column} {dtype}" for column, dtype in column_types.items()
            )
            writer = writer.option("createTableColumnTypes", columns_ddl)
        writer.save()

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self._options)

    def _swap(self, name: str, backup: str, staging: str) -> list[str]:
        """Build the table swap SQL. MySQL auto-commits DDL but can rename two tables atomically."""
        if self._options["url"].startswith(("jdbc:mysql:", "jdbc:mariadb:")):
            return [f"RENAME TABLE {name} TO {backup}, {staging} TO {name}"]
        return [self._rename(name, backup), self._rename(staging, name)]

    def _rename(self, old_name: str, new_name: str) -> str:
        if self._options["url"].startswith(("jdbc:derby:", "jdbc:db2:")):
            return f"RENAME TABLE {old_name} TO {new_name}"
        return f"ALTER TABLE {old_name} RENAME TO {new_name}"

    def _quoted(self, columns: list[str]) -> str:
        with self._connection() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
        return ", ".join(
            quote + column.replace(quote, quote * 2) + quote for column in columns
        )

    def _execute(self, *statements: str) -> None:
        """Execute statements that Spark's JDBC source doesn't support, in a single transaction."""
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()

    @contextmanager
    def _connection(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._options.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(
            self._options["url"], properties
        )
        connection.setAutoCommit(False)
        try:
            yield connection
        finally:
            connection.rollback()
            connection.close()
