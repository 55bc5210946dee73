"""Relational database tables with parallel JDBC reads and writes."""

import os
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from wattloom.functions.times import from_utc_ntz, to_utc_ntz
from wattloom.session import new_scratch_path, is_local_mode
from wattloom.sinks.folders import resolve_write_tag

SETTINGS_PREFIX = "spark.wattloom.database."
MAX_WRITE_ATTEMPTS = 3
JDBC_BATCH_SIZE = "10000"
TAG_COLUMN = "write_tag"

# Timestamps are stored in UTC without a time zone, regardless of the session time zone.
SQL_TYPES = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "timestamp": "TIMESTAMP",
    "string": "TEXT",
}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, including the maximum number of concurrent connections."""

    url: str
    connections: int = 8
    login: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Self:
        """Load ``spark.wattloom.database.{url,connections,user,password}`` from the session config.

        In local mode, a missing URL defaults to a new embedded database that is only accessible
        from the session's own process.
        """
        settings = {
            name: value
            for name in ("url", "connections", "user", "password")
            if (value := spark.conf.get(SETTINGS_PREFIX + name, None))
        }
        url = settings.pop("url", None) or _embedded_url(spark)
        return cls(url, int(settings.pop("connections", cls.connections)), settings)


class DatabaseTable:
    """A JDBC table with an explicit schema whose first column is an integer ID."""

    def __init__(self, spark: SparkSession, database: Database, name: str, schema: str):
        if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", name):
            raise ValueError(f"not a plain table name: {name!r}")
        self.spark = spark
        self.database = database
        self.name = name
        self.schema = StructType.fromDDL(schema)
        self._id = self.schema.names[0]
        self._times = [
            col.name for col in self.schema if col.dataType == TimestampType()
        ]

    def replace(self, df: DataFrame) -> None:
        """Drop and recreate the table with the ID as its primary key, then insert ``df``."""
        if self._exists():
            self._execute(f"DROP TABLE {self.name}")
        self._create(f"PRIMARY KEY ({self._id})")
        self.insert(df)

    def insert(self, df: DataFrame) -> None:
        """Insert rows with new IDs into a table whose primary key is the ID.

        If a task is lost just after committing, its retry causes a primary key violation. The load
        then resumes with the rows that are still missing from the table.
        """
        missing_df = df = df.select(*self.schema.names)
        for attempts_left in reversed(range(MAX_WRITE_ATTEMPTS)):
            try:
                self._insert(missing_df)
                return
            except Py4JJavaError:
                if not attempts_left:
                    raise
                missing_df = df.join(self.read().select(self._id), self._id, "anti")

    def append(self, df: DataFrame, tag: str) -> None:
        """Append rows, using ``tag`` as an idempotency key. Duplicate IDs are allowed.

        The tag is stored with each row. If a failure leaves the wrong row count for the tag, its
        rows are deleted and reinserted.
        """
        tag = resolve_write_tag(tag)
        if not self._exists():
            self._create(f"{TAG_COLUMN} VARCHAR(100) NOT NULL")
            index_name = f"{self.name.replace('.', '_')}_{TAG_COLUMN}"
            self._execute(f"CREATE INDEX {index_name} ON {self.name} ({TAG_COLUMN})")

        tag_clause = f"FROM {self.name} WHERE {TAG_COLUMN} = '{tag}'"
        n_rows, attempts = df.count(), 0
        while self._fetch(f"SELECT COUNT(*) AS n {tag_clause}") != (n_rows,):
            if attempts == MAX_WRITE_ATTEMPTS:
                raise RuntimeError(
                    f"{self.name} did not get exactly {n_rows} rows for {tag}"
                )
            attempts += 1
            self._execute(f"DELETE {tag_clause}")
            self._insert(df.select(*self.schema.names, F.lit(tag).alias(TAG_COLUMN)))

    def read(self) -> DataFrame:
        """Read the table, partitioned by ID range. Filters are pushed down to the database."""
        bounds_query = (
            f"SELECT MIN({self._id}) AS low, MAX({self._id}) AS high FROM {self.name}"
        )
        min_id, max_id = self._fetch(bounds_query)
        df = self.spark.read.options(
            fetchsize=JDBC_BATCH_SIZE, preferTimestampNTZ=True
        ).jdbc(
            self.database.url,
            self.name,
            column=self._id,
            lowerBound=min_id or 0,
            upperBound=max_id or 0,
            numPartitions=self.database.connections,
            properties=dict(self.database.login),
        )
        df = df.withColumns({name: from_utc_ntz(name) for name in self._times})
        return df.select(*(F.col(name).alias(name) for name in self.schema.names))

    def _insert(self, df: DataFrame) -> None:
        df = df.withColumns({name: to_utc_ntz(name) for name in self._times})
        # Give each connection a disjoint key range to avoid lock contention on the index.
        ranged_df = df.repartitionByRange(self.database.connections, self._id)
        writer = ranged_df.sortWithinPartitions(self._id).write.option(
            "batchsize", JDBC_BATCH_SIZE
        )
        writer.jdbc(self.database.url, self.name, "append", dict(self.database.login))

    def _create(self, extra_ddl: str) -> None:
        columns_ddl = ", ".join(map(self._declaration, self.schema))
        self._execute(f"CREATE TABLE {self.name} ({columns_ddl}, {extra_ddl})")

    def _declaration(self, column: StructField) -> str:
        sql_type = SQL_TYPES[column.dataType.simpleString()]
        if sql_type == "TEXT" and self.database.url.startswith("jdbc:derby:"):
            sql_type = "CLOB" if column.nullable else "VARCHAR(32672)"
        return f"{column.name} {sql_type}" + ("" if column.nullable else " NOT NULL")

    def _exists(self) -> bool:
        with self._statement() as statement:
            connection = statement.getConnection()
            metadata = connection.getMetaData()
            name = (
                self.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else self.name
            )
            name = name.lower() if metadata.storesLowerCaseIdentifiers() else name
            schema, _, table = name.rpartition(".")
            # getTables treats an underscore as a wildcard, so also check for an exact name match.
            result_set = metadata.getTables(
                None, schema or connection.getSchema(), table, None
            )
            while result_set.next():
                if result_set.getString("TABLE_NAME") == table:
                    return True
        return False

    def _fetch(self, query: str) -> tuple:
        """Run a small query and return its first row."""
        with self._statement() as statement:
            result_set = statement.executeQuery(query)
            result_set.next()
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            return tuple(result_set.getObject(index) for index in column_indexes)

    def _execute(self, sql: str) -> None:
        with self._statement() as statement:
            statement.execute(sql)

    @contextmanager
    def _statement(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.database.login.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.database.url, properties)
        try:
            yield connection.createStatement()
        finally:
            connection.close()


def _embedded_url(spark: SparkSession) -> str:
    database_dir = new_scratch_path(spark, "database").removeprefix("file:")
    if not is_local_mode(spark) or "://" in database_dir:
        raise ValueError(
            f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
        )
    return f"jdbc:derby:directory:{os.path.abspath(database_dir)};create=true"
