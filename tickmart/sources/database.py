"""Parallel JDBC reads and writes for relational databases."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tickmart.schema import Table
from tickmart.session import is_local

# Session settings under this prefix configure the database: ``url``, optionally ``connections`` and
# ``batch_size``, and any connection properties.
SETTINGS_PREFIX = "spark.tickmart.jdbc."

# Suppress the log file in the working directory, and disable lock escalation, which cannot succeed
# while two tasks write to the same table.
_DERBY_PROPERTIES = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.locks.escalationThreshold": str(2**31 - 1),
}


@dataclass(frozen=True)
class JdbcConfig:
    """JDBC connection settings. ``connections`` limits how many tasks access the database concurrently."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000

    def quote(self, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        return self._dialect().quoteIdentifier(column)

    def read(self, query: str, split_by: str | None = None) -> DataFrame:
        """Read a query's typed result, range-partitioned on the integer column ``split_by`` if given."""
        properties = {**self.properties, "fetchsize": str(self.batch_size)}
        subquery = f"({query}) pulled"
        if split_by is not None:
            column = self.quote(split_by)
            lower_bound, upper_bound = self.read(
                f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {subquery}"
            ).first()
            if lower_bound is not None:
                return self.spark.read.jdbc(
                    self.url,
                    subquery,
                    split_by,
                    int(lower_bound),
                    int(upper_bound),
                    self.connections,
                    properties=properties,
                )
        return self.spark.read.jdbc(self.url, subquery, properties=properties)

    def read_table(self, table: Table) -> DataFrame:
        return self.read(f"SELECT * FROM {table.name}", split_by=table.key)

    def append(self, table: Table, df: DataFrame) -> None:
        """Insert rows in batches, with one transaction per task."""
        properties = {**self.properties, "batchsize": str(self.batch_size)}
        repartitioned_df = df.selectExpr(*table.columns).repartition(
            self.connections, table.key
        )
        repartitioned_df.sortWithinPartitions(table.key).write.jdbc(
            self.url, table.name, "append", properties
        )

    def create(self, table: Table, parents: Sequence[Table] | None = None) -> None:
        """Create a table with native column types and a primary key if it does not exist.

        If ``parents`` is given, even if empty, also add length limits, NOT NULL constraints and foreign keys.
        """
        with closing(self._connect()) as connection:
            metadata = connection.getMetaData()
            stored_name = (
                table.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.name
            )
            matching_tables = metadata.getTables(
                connection.getCatalog(), connection.getSchema(), stored_name, None
            )
            with closing(matching_tables):
                if matching_tables.next():
                    return
        length_limits, required_columns = (
            ({}, ()) if parents is None else (table.length_limits, table.required)
        )
        definitions = [
            f"{self.quote(column)} {self._own_type(sql_type, length_limits.get(column))}"
            + (" NOT NULL" if column in (table.key, *required_columns) else "")
            for column, sql_type in table.spark_types().items()
        ]
        definitions.append(f"PRIMARY KEY ({self.quote(table.key)})")
        for parent in parents or ():
            definitions.append(
                f"FOREIGN KEY ({self.quote(parent.key)}) REFERENCES {parent.name} ({self.quote(parent.key)})"
            )
        self._execute(f"CREATE TABLE {table.name} ({', '.join(definitions)})")

    def update(self, table: Table, staging: Table) -> None:
        """Update ``table`` from the non-key columns of ``staging`` in one statement, matching on the primary key."""
        key = self.quote(table.key)
        assignments = [
            f"{column} = (SELECT {column} FROM {staging.name} WHERE {staging.name}.{key} = {table.name}.{key})"
            for column in map(self.quote, staging.columns[1:])
        ]
        self._execute(
            f"UPDATE {table.name} SET {', '.join(assignments)} WHERE {key} IN (SELECT {key} FROM {staging.name})"
        )

    @contextmanager
    def staging_table(self, table: Table, *columns: str) -> Iterator[Table]:
        """Create a staging table with the key and ``columns`` of ``table``, and drop it on exit."""
        staging = Table(
            f"staged_{uuid.uuid4().hex[:20]}",
            {name: table.types[name] for name in (table.key, *columns)},
        )
        self.create(staging)
        try:
            yield staging
        finally:
            self._execute(f"DROP TABLE {staging.name}")

    def _dialect(self):
        return getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )

    def _own_type(self, sql_type: str, length_limit: int | None) -> str:
        data_type_class = getattr(
            self.spark._jvm, "org.apache.spark.sql.types.DataType"
        )
        jdbc_utils = getattr(
            self.spark._jvm, "org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils"
        )
        native_type = jdbc_utils.getJdbcType(
            data_type_class.fromDDL(sql_type), self._dialect()
        ).databaseTypeDefinition()
        if length_limit is None:
            return native_type
        # Derby accepts Spark strings only as CLOBs and measures length in UTF-16 code units, up to two per character.
        return (
            f"CLOB({2 * length_limit})"
            if self.url.startswith("jdbc:derby:")
            else f"VARCHAR({length_limit})"
        )

    def _execute(self, sql: str) -> None:
        with closing(self._connect()) as connection, closing(
            connection.createStatement()
        ) as statement:
            statement.execute(sql)

    def _connect(self):
        """Open a connection through Spark's connection factory, so that it uses the same JDBC drivers."""
        jvm = self.spark._jvm
        options_class = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )
        options = options_class(
            self.url, "unused", jvm.PythonUtils.toScalaMap(dict(self.properties))
        )
        return self._dialect().createConnectionFactory(options).apply(-1)


def get_jdbc_config(spark: SparkSession) -> JdbcConfig | None:
    """Build a config from the session's ``spark.tickmart.jdbc.*`` settings, or return None if no URL is set."""
    if spark.conf.get(f"{SETTINGS_PREFIX}url", None) is None:
        return None
    settings = {
        key.removeprefix(SETTINGS_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(SETTINGS_PREFIX)
    }
    tuning_options = {
        key: int(settings.pop(key))
        for key in ("connections", "batch_size")
        if key in settings
    }
    return JdbcConfig(spark, settings.pop("url"), settings, **tuning_options)


@contextmanager
def trial_database(spark: SparkSession) -> Iterator[JdbcConfig]:
    """Yield the configured database, or fall back to an embedded one that is dropped on exit.

    The embedded database is the Derby bundled with Spark. It opens no port and is visible only
    within its own process, so it works only in local mode.
    """
    if config := get_jdbc_config(spark):
        yield config
        return
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SETTINGS_PREFIX}url to a database that every executor can reach."
        )
    for key, value in _DERBY_PROPERTIES.items():
        spark._jvm.System.setProperty(key, value)
    url = f"jdbc:derby:memory:tickmart{uuid.uuid4().hex}"
    try:
        yield JdbcConfig(spark, f"{url};create=true", connections=2)
    finally:
        # Derby reports a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            JdbcConfig(spark, f"{url};drop=true")._connect()
