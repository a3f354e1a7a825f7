"""Sync the warehouse to a relational database for downstream applications.

Executors write a table's changed rows to a staging table over JDBC, and the database merges them in one
transaction. The statements are standard SQL, targeting PostgreSQL 15 or later and tested on Apache Derby. The
JDBC driver must be on ``--driver-class-path`` as well as in ``--jars``, and the JVMs should run in UTC, because
JDBC converts timestamps using the JVM time zone.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderloom.functions.rows import hash_columns
from orderloom.schema import (
    DISCOUNT_PLACES,
    TABLES,
    Table,
    get_dependency_levels,
    with_discount_places,
)
from orderloom.sources.warehouse import Change, ConcurrentUpdate, Snapshot, Warehouse
from orderloom.threads import parallel_map
from orderloom.workspace import new_temp_path, is_local_mode

# Spark-to-database type mappings, for the types that differ.
STANDARD_TYPES = {"string": "text", "timestamp_ntz": "timestamp"}
DERBY_TYPES = {
    "string": "clob",
    "timestamp_ntz": "timestamp",
    "decimal(38,0)": "decimal(31,0)",
    "decimal(38,9)": "decimal(31,9)",
}

# Metadata table that tracks the source warehouse and last synced version of each table.
VERSIONS = "warehouse_versions"
VERSIONS_COLUMNS = (
    "table_name varchar(64) PRIMARY KEY, warehouse varchar(32), version bigint"
)
NEVER = -1
MAX_STAGING_ATTEMPTS = 5
URL_SETTING = "spark.orderloom.database.url"


@dataclass(frozen=True)
class StagingTable:
    """The staging table ``name`` for ``table``. ``rows`` counts all its rows, including ``removals`` tombstones."""

    table: Table
    name: str
    rows: int
    removals: int


class Database:
    """A client for the database at a JDBC ``url``. At most ``connections`` tasks read or write a table at a time."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.connections = connections
        self.properties = dict(properties or {})
        self._types = DERBY_TYPES if url.startswith("jdbc:derby:") else STANDARD_TYPES

    def create_tables(
        self, enforce_rules: bool = True, discount_places: int = DISCOUNT_PLACES
    ) -> None:
        """Create any missing tables. If ``enforce_rules`` is false, primary keys are the only constraints.

        Lookup table values get no unique constraint: the warehouse keeps them unique, and the longest would exceed
        the index size limit. ``sync`` still respects such a constraint if one exists.
        """
        existing = self._table_names()
        with self._transaction() as execute:
            for table in TABLES.values():
                if table.name not in existing:
                    constraints = [
                        f"PRIMARY KEY ({table.id_column})",
                        *(_build_constraint_clauses(table) if enforce_rules else []),
                    ]
                    columns = self._columns(
                        with_discount_places(table.columns, discount_places)
                    )
                    execute(
                        f"CREATE TABLE {table.name} ({columns}, {', '.join(constraints)})"
                    )
            if VERSIONS not in existing:
                execute(f"CREATE TABLE {VERSIONS} ({VERSIONS_COLUMNS})")
                for name in TABLES:
                    execute(f"INSERT INTO {VERSIONS} VALUES ('{name}', NULL, {NEVER})")

    def sync(self, warehouse: Warehouse, version: int | None = None) -> dict[str, int]:
        """Sync the database to ``version`` (the latest by default) and return the number of rows sent per table.

        Only changed and deleted rows are sent, parents before children. A table's rows and version commit
        atomically, so the next call resumes after a failure. If there are deletes, e.g. from a rename that merged
        entries, all tables commit in one transaction, because referencing rows must change before a parent is deleted.
        """
        if self._numbers(
            f"SELECT count(*) FROM {VERSIONS} WHERE warehouse <> '{warehouse.identity}'"
        ) != [0]:
            raise ValueError(
                f"the database follows another warehouse than {warehouse.root}, with other ids"
            )
        target = warehouse.snapshot(version)
        synced_versions = {
            name: self._numbers(
                f"SELECT version FROM {VERSIONS} WHERE table_name = '{name}'"
            )[0]
            for name in TABLES
        }
        stale_tables = [
            name for name in TABLES if synced_versions[name] < target.version
        ]

        with ExitStack() as stack:

            def stage(name: str) -> StagingTable:
                changes = _get_changed_rows(
                    (
                        None
                        if synced_versions[name] == NEVER
                        else warehouse.snapshot(synced_versions[name])
                    ),
                    target,
                    name,
                )
                return stack.enter_context(self._staged(TABLES[name], changes))

            def commit(tables: Sequence[StagingTable]) -> None:
                with self._transaction() as execute:
                    for name in (staged.table.name for staged in tables):
                        assignments = f"warehouse = '{warehouse.identity}', version = {target.version}"
                        version_matches = f"table_name = '{name}' AND version = {synced_versions[name]}"
                        if not execute(
                            f"UPDATE {VERSIONS} SET {assignments} WHERE {version_matches}"
                        ):
                            raise ConcurrentUpdate(
                                f"another job has sent {name} to the database"
                            )
                    for statement in build_sync_statements(
                        tables, self.url.startswith("jdbc:postgresql:")
                    ):
                        execute(statement)

            staged = dict(
                zip(stale_tables, parallel_map(self.spark, stage, stale_tables))
            )
            if any(table.removals for table in staged.values()):
                commit(list(staged.values()))
            else:
                for level in get_dependency_levels():
                    parallel_map(
                        self.spark,
                        commit,
                        [[staged[name]] for name in level if name in staged],
                    )
        return {name: staged[name].rows if name in staged else 0 for name in TABLES}

    def copy_to(self, root: str) -> Warehouse:
        """Bootstrap a warehouse from the nine database tables, preserving IDs. Not safe under concurrent writes."""
        warehouse = Warehouse.create(self.spark, root)
        parts = warehouse.write({name: self.read(name) for name in TABLES})
        warehouse.publish(warehouse.snapshot(), Change(replace=parts))
        return warehouse

    def read(self, name: str) -> DataFrame:
        """Read a table in parallel, partitioned by ID range, and cast it to its declared schema."""
        table = TABLES[name]
        min_id, max_id = self._numbers(
            f"SELECT min({table.id_column}), max({table.id_column}) FROM {name}"
        )
        reader = self.spark.read.options(preferTimestampNTZ=True, fetchsize=10_000)
        df = reader.jdbc(
            self.url,
            name,
            table.id_column,
            min_id,
            max_id,
            self.connections,
            None,
            self.properties,
        )
        return df.selectExpr(
            *[
                f"CAST({column} AS {data_type}) AS {column}"
                for column, data_type in table.columns.items()
            ]
        )

    @contextmanager
    def _staged(self, table: Table, df: DataFrame) -> Iterator[StagingTable]:
        """Yield a staging table that contains each row of ``df`` exactly once.

        Retrying a task that committed before its executor was lost writes duplicates; all rows are then restaged.
        """
        for _ in range(MAX_STAGING_ATTEMPTS):
            with self._staging_table(table, dict(df.dtypes)) as staging_name:
                db_columns = self.spark.read.jdbc(
                    self.url, staging_name, properties=self.properties
                ).columns
                writer = df.toDF(*db_columns).write.options(
                    numPartitions=self.connections, batchsize=10_000
                )
                writer.jdbc(self.url, staging_name, "append", self.properties)
                row_count, distinct_count = self._numbers(
                    f"SELECT count(*), count(DISTINCT {table.id_column}) FROM {staging_name}"
                )
                if row_count == distinct_count:
                    (delete_count,) = self._numbers(
                        f"SELECT count(*) FROM {staging_name} WHERE removed = 1"
                    )
                    yield StagingTable(table, staging_name, row_count, delete_count)
                    return
        raise RuntimeError(
            f"tasks kept repeating while {table.name} was staged; turn spark.speculation off"
        )

    @contextmanager
    def _staging_table(self, table: Table, columns: Mapping[str, str]) -> Iterator[str]:
        staging_name = f"staging_{table.name}_{uuid.uuid4().hex}"
        with self._transaction() as execute:
            execute(f"CREATE TABLE {staging_name} ({self._columns(columns)})")
        try:
            yield staging_name
        finally:
            with self._transaction() as execute:
                execute(f"DROP TABLE {staging_name}")

    def _columns(self, columns: Mapping[str, str]) -> str:
        return ", ".join(
            f"{name} {self._types.get(data_type, data_type)}"
            for name, data_type in columns.items()
        )

    def _connect(self) -> closing[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))

    @contextmanager
    def _transaction(self) -> Iterator[Callable[[str], int]]:
        """Yield a function that executes a statement and returns its row count. All statements commit atomically."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement().executeLargeUpdate
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _numbers(self, query: str) -> list[int]:
        """Run a query and return its first row as integers, with nulls read as 0."""
        with self._connect() as connection, closing(
            connection.createStatement().executeQuery(query)
        ) as result:
            result.next()
            return [
                result.getLong(index + 1)
                for index in range(result.getMetaData().getColumnCount())
            ]

    def _table_names(self) -> set[str]:
        with self._connect() as connection:
            result = connection.getMetaData().getTables(
                None, connection.getSchema(), "%", None
            )
            return {
                result.getString("TABLE_NAME").lower() for _ in iter(result.next, False)
            }


def get_trial_database(spark: SparkSession) -> Database:
    """Return the database at ``spark.orderloom.database.url``, falling back to a new embedded one in local mode.

    An embedded database is only accessible from this process. Its tables have only primary key constraints,
    because the dumps used in a trial run may violate the others.
    """
    url = spark.conf.get(URL_SETTING, None)
    if not url and not is_local_mode(spark):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that every executor can reach"
        )
    database = Database(
        spark,
        url
        or f"jdbc:derby:{urlsplit(new_temp_path(spark, 'database')).path};create=true",
    )
    database.create_tables(enforce_rules=bool(url))
    return database


def build_sync_statements(
    tables: Sequence[StagingTable], advance_sequences: bool
) -> list[str]:
    """Build the SQL that applies the staged tables (given parents first) without violating foreign or unique keys.

    Rows to be deleted or renamed first have their unique key set to null, since another row may reuse it. Upserts
    then run parents first, followed by deletes, children first. With ``advance_sequences``, PostgreSQL's ID
    sequences are advanced past the staged IDs so that other writers don't generate conflicting ones.
    """
    statements = []
    for staged in tables:
        table = staged.table
        if table.is_dictionary or (table.natural_key and staged.removals):
            where_clause = "" if table.is_dictionary else " WHERE removed = 1"
            statements.append(
                f"UPDATE {table.name} SET {table.natural_key[0]} = NULL WHERE {_staged_id_predicate(staged, where_clause)}"
            )
        statements.append(_build_merge_statement(table, staged.name))
        if advance_sequences and table.natural_key and staged.rows:
            sequence = f"pg_get_serial_sequence('{table.name}', '{table.id_column}')"
            last_id = f"greatest(nextval({sequence}), (SELECT max({table.id_column}) FROM {staged.name}))"
            statements.append(
                f"DO $$ BEGIN PERFORM setval({sequence}, {last_id}); END $$"
            )
    for staged in reversed(tables):
        if staged.removals:
            statements.append(
                f"DELETE FROM {staged.table.name} WHERE {_staged_id_predicate(staged, ' WHERE removed = 1')}"
            )
    return statements


def _staged_id_predicate(staged: StagingTable, where_clause: str) -> str:
    return f"{staged.table.id_column} IN (SELECT {staged.table.id_column} FROM {staged.name}{where_clause})"


def _get_changed_rows(before: Snapshot | None, after: Snapshot, name: str) -> DataFrame:
    """Return inserted and updated rows, plus a tombstone (the ID with ``removed`` set to 1) for each deleted row."""
    table = TABLES[name]
    if before is None:
        return after.read(name).withColumn("removed", lit(0))
    old_files = before.files(name)
    new_files = after.files(name)
    # Data files are immutable, so skip those shared by both snapshots.
    old_df, new_df = (
        snapshot.read(name, files=sorted(files)).withColumn(
            "digest", hash_columns(table.value_columns)
        )
        for snapshot, files in (
            (before, old_files - new_files),
            (after, new_files - old_files),
        )
    )
    upserts = new_df.join(old_df, [table.id_column, "digest"], "left_anti").selectExpr(
        *table.columns, "0 AS removed"
    )
    deletes = old_df.join(new_df, table.id_column, "left_anti").selectExpr(
        table.id_column, "1 AS removed"
    )
    return upserts.unionByName(deletes, allowMissingColumns=True)


def _build_constraint_clauses(table: Table) -> list[str]:
    constraints = [
        f"FOREIGN KEY ({column}) REFERENCES {parent} ({TABLES[parent].id_column})"
        for column, parent in table.references.items()
    ]
    if table.natural_key and not table.is_dictionary:
        constraints.append(f"UNIQUE ({', '.join(table.natural_key)})")
    return constraints


def _build_merge_statement(table: Table, staging_name: str) -> str:
    updates = ", ".join(f"{name} = sent.{name}" for name in table.value_columns)
    values = ", ".join(f"sent.{name}" for name in table.columns)
    return f"""
        MERGE INTO {table.name} kept USING {staging_name} sent ON kept.{table.id_column} = sent.{table.id_column}
        WHEN MATCHED AND sent.removed = 0 THEN UPDATE SET {updates}
        WHEN NOT MATCHED AND sent.removed = 0 THEN INSERT ({", ".join(table.columns)}) VALUES ({values})
    """
