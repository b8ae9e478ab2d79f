"""Load records into a relational database over JDBC.

Spark's JDBC writer commits once per task, so it cannot load a table atomically, and a retried
task may write duplicate rows. Executors therefore write to a staging table, and a single
database transaction merges the staged rows into the target table.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager, suppress
from dataclasses import dataclass, field
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from estatemirror.errors import UsageError
from estatemirror.model.spec import PRIMARY_KEY, ColumnSpec, TableSpec

URL_CONF_KEY = "spark.estatemirror.database.url"
USER_ENV_VAR = "ESTATEMIRROR_DB_USER"
PASSWORD_ENV_VAR = "ESTATEMIRROR_DB_PASSWORD"


@dataclass(frozen=True)
class Database:
    """A PostgreSQL or Apache Derby database.

    Attributes:
        properties: JDBC connection properties, such as ``user`` and ``password``.
        connections: Maximum number of tasks that may connect concurrently.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def configured(cls, spark: SparkSession, url: str | None = None) -> Database | None:
        """Return the database at ``url`` or in the Spark config, if any, using credentials from the environment."""
        url = url or spark.conf.get(URL_CONF_KEY, None)
        env_vars = {"user": USER_ENV_VAR, "password": PASSWORD_ENV_VAR}
        properties = {
            name: os.environ[env_var]
            for name, env_var in env_vars.items()
            if env_var in os.environ
        }
        return cls(spark, url, properties) if url else None

    @property
    def fingerprint(self) -> str:
        """A hash that identifies the database without exposing its URL, which may contain a password."""
        return hashlib.sha256(self.url.encode()).hexdigest()[:12]

    def create_table(self, spec: TableSpec) -> None:
        """Create the table with its primary key if it does not exist."""
        with self._transaction() as connection:
            if not _has_table(connection, spec.name):
                columns_ddl = ", ".join(
                    self._declaration(column) for column in spec.columns
                )
                _execute(
                    connection,
                    f'CREATE TABLE "{spec.name}" ({columns_ddl}, PRIMARY KEY ("{PRIMARY_KEY}"))',
                )

    def add_constraints(self, specs: Sequence[TableSpec]) -> None:
        """Add foreign key constraints between these tables, and set comments if the database supports them."""
        with self._transaction() as connection:
            for spec in specs:
                for statement in self.constraint_statements(
                    spec, specs, _get_foreign_key_names(connection, spec.name)
                ):
                    _execute(connection, statement)

    def drop_foreign_keys(self, specs: Sequence[TableSpec]) -> None:
        """Drop the foreign key constraints created by ``add_constraints``."""
        with self._transaction() as connection:
            for spec in specs:
                managed_constraints = {
                    _get_constraint_name(spec, key) for key in spec.foreign_keys
                }
                for name in managed_constraints & _get_foreign_key_names(
                    connection, spec.name
                ):
                    _execute(
                        connection,
                        f'ALTER TABLE "{spec.name}" DROP CONSTRAINT "{name}"',
                    )

    def upsert(self, spec: TableSpec, df: DataFrame) -> None:
        """Atomically insert new rows and overwrite the updatable columns of existing ones.

        Rows with the same ID must be identical; use ``deduplicate_changes`` to prepare a batch of records.
        """
        self.load({spec: df})

    def load(
        self, tables: Mapping[TableSpec, DataFrame], emptying: Sequence[TableSpec] = ()
    ) -> None:
        """Clear the ``emptying`` tables and upsert into ``tables`` in one transaction. Both must list parents first."""
        with ExitStack() as stack:
            staging_tables = {
                spec: stack.enter_context(self._staged(spec, df))
                for spec, df in tables.items()
            }
            statements = [f'DELETE FROM "{spec.name}"' for spec in reversed(emptying)]
            statements += [
                sql
                for spec, staging in staging_tables.items()
                for sql in self.merge_statements(spec, staging)
            ]
            with self._transaction() as connection:
                for statement in statements:
                    _execute(connection, statement)

    def count(self, spec: TableSpec) -> int:
        with self._transaction() as connection, closing(
            connection.createStatement()
        ) as statement:
            result_set = statement.executeQuery(f'SELECT COUNT(*) FROM "{spec.name}"')
            result_set.next()
            return result_set.getLong(1)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table in parallel, with one partition per connection."""
        # Derby has no hash function, so partition by the minute and second of the creation time instead.
        partition_expr = (
            'CAST(MINUTE("created_date") * 61 + SECOND("created_date") AS INTEGER)'
            if self._is_derby
            else f'hashtext("{PRIMARY_KEY}") & 2147483647'
        )
        predicates = [
            f"MOD({partition_expr}, {self.connections}) = {partition}"
            for partition in range(self.connections)
        ]
        return self.spark.read.jdbc(
            self.url,
            f'"{spec.name}"',
            predicates=predicates,
            properties=self._options(),
        )

    def merge_statements(self, spec: TableSpec, staging: str) -> list[str]:
        """Build the SQL statements that deduplicate the staged rows and upsert them into the target table."""
        column_list = ", ".join(f'"{name}"' for name in spec.names)
        if not self._is_derby:
            updates = ", ".join(
                f'"{name}" = EXCLUDED."{name}"' for name in spec.updatable
            )
            return [
                f'INSERT INTO "{spec.name}" ({column_list}) SELECT DISTINCT ON ("{PRIMARY_KEY}") {column_list} FROM "{staging}" '
                f'ON CONFLICT ("{PRIMARY_KEY}") DO UPDATE SET {updates}'
            ]
        cast_exprs = {
            column.name: f'CAST(s."{column.name}" AS {self._sql_type(column)})'
            for column in spec.columns
        }
        staged_row_sql = (
            f'FROM "{staging}" s WHERE s."{PRIMARY_KEY}" = t."{PRIMARY_KEY}"'
        )
        updates = ", ".join(
            f'"{name}" = (SELECT {cast_exprs[name]} {staged_row_sql})'
            for name in spec.updatable
        )
        return [
            f'CREATE INDEX "{staging}_key" ON "{staging}" ("{PRIMARY_KEY}", "copy")',
            f'DELETE FROM "{staging}" s WHERE EXISTS '
            f'(SELECT 1 FROM "{staging}" o WHERE o."{PRIMARY_KEY}" = s."{PRIMARY_KEY}" AND o."copy" < s."copy")',
            f'UPDATE "{spec.name}" t SET {updates} WHERE EXISTS (SELECT 1 {staged_row_sql})',
            f'DELETE FROM "{staging}" s WHERE EXISTS (SELECT 1 FROM "{spec.name}" t WHERE t."{PRIMARY_KEY}" = s."{PRIMARY_KEY}")',
            f'INSERT INTO "{spec.name}" ({column_list}) SELECT {", ".join(cast_exprs.values())} FROM "{staging}" s',
        ]

    def constraint_statements(
        self,
        spec: TableSpec,
        parent_specs: Sequence[TableSpec],
        existing_constraints: Collection[str],
    ) -> list[str]:
        """Build the SQL statements that add a table's missing foreign keys to ``parent_specs`` and set its comments."""
        statements = [
            f'ALTER TABLE "{spec.name}" ADD CONSTRAINT "{name}" FOREIGN KEY ("{key.name}") '
            f'REFERENCES "{key.parent}" ("{PRIMARY_KEY}") ON DELETE {"CASCADE" if key.cascade else "NO ACTION"}'
            for key in spec.foreign_keys
            if (name := _get_constraint_name(spec, key)) not in existing_constraints
            and key.parent in [parent.name for parent in parent_specs]
        ]
        comments = {f'TABLE "{spec.name}"': spec.comment}
        comments |= {
            f'COLUMN "{spec.name}"."{column.name}"': column.comment
            for column in spec.columns
        }
        return statements + [
            "COMMENT ON {} IS '{}'".format(target, comment.replace("'", "''"))
            for target, comment in comments.items()
            if comment and not self._is_derby
        ]

    @contextmanager
    def _staged(self, spec: TableSpec, df: DataFrame) -> Iterator[str]:
        """Write ``df`` to a staging table, yield its name and drop it on exit. Task retries may add duplicates."""
        staging = f"{spec.name}_{uuid4().hex[:12]}"
        columns_ddl = ", ".join(
            f'"{column.name}" {self._sql_type(column, limited=False)}'
            for column in spec.columns
        )
        with self._transaction() as connection:
            _execute(
                connection,
                f'CREATE TABLE "{staging}" ("copy" VARCHAR(36), {columns_ddl})',
            )
        try:
            # Unlike Spark's uuid(), this generates different values when a task is retried.
            row_id_expr = "java_method('java.util.UUID', 'randomUUID') AS copy"
            writer = (
                df.repartition(self.connections)
                .selectExpr(row_id_expr, *spec.names)
                .write
            )
            writer.jdbc(
                self.url, f'"{staging}"', "append", self._options(batchsize="5000")
            )
            yield staging
        finally:
            with self._transaction() as connection:
                _execute(connection, f'DROP TABLE "{staging}"')

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _options(self, **options: str) -> dict[str, str]:
        return {**self.properties, "preferTimestampNTZ": "true", **options}

    def _declaration(self, column: ColumnSpec) -> str:
        default_clause = {
            None: "",
            "localtimestamp()": " DEFAULT CURRENT_TIMESTAMP",
        }.get(column.default, f" DEFAULT {column.default}")
        return f'"{column.name}" {self._sql_type(column)}{default_clause}{" NOT NULL" if column.required else ""}'

    def _sql_type(self, column: ColumnSpec, limited: bool = True) -> str:
        if column.data_type != "string":
            return column.data_type.removesuffix("_ntz").upper()
        if not self._is_derby:
            return f"VARCHAR({column.max_length})" if column.max_length else "TEXT"
        # Derby measures length in UTF-16 code units, and some code points need two.
        # Spark can write null strings to Derby only as CLOB.
        return (
            f"VARCHAR({2 * column.max_length})"
            if column.max_length and (limited or column.required)
            else "CLOB"
        )

    @contextmanager
    def _transaction(self) -> Iterator:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            if not connection.isClosed():
                connection.rollback()
            raise
        finally:
            connection.close()


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an in-memory Derby database in the driver JVM and drop it on exit.

    Use it where a database server cannot be run. Requires local mode, as cluster executors cannot reach it.
    """
    if spark.sparkContext.master.split("[")[0] != "local":
        raise UsageError(
            f"A cluster cannot use an embedded database. Set {URL_CONF_KEY}."
        )
    jvm = spark._jvm
    jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:{uuid4().hex}"
    try:
        yield Database(spark, f"{url};create=true")
    finally:
        # Derby raises an exception even when the drop succeeds.
        with suppress(Py4JJavaError):
            jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")


def _has_table(connection, name: str) -> bool:
    result_set = connection.getMetaData().getTables(
        None, connection.getSchema(), name, None
    )
    try:
        return result_set.next()
    finally:
        result_set.close()


def _get_constraint_name(spec: TableSpec, key: ColumnSpec) -> str:
    return f"{spec.name}_{key.name}_fkey"


def _get_foreign_key_names(connection, table: str) -> set[str]:
    with closing(
        connection.getMetaData().getImportedKeys(None, connection.getSchema(), table)
    ) as result_set:
        return {result_set.getString("FK_NAME") for _ in iter(result_set.next, False)}


def _execute(connection, sql: str) -> None:
    statement = connection.createStatement()
    try:
        statement.execute(sql)
    finally:
        statement.close()
