"""Write relational tables in small transactions and read them in parallel by key range.

Spark's JDBC writer uses one transaction per partition and fails the job on a persistent error.
Here each batch commits, retries and fails independently, over any DB-API connection to a database
that supports ``ON CONFLICT``, such as PostgreSQL or SQLite.
"""

import json
import math
import sqlite3
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass
from datetime import date
from itertools import batched, chain, pairwise
from typing import Any
from urllib.parse import urlparse
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StringType, StructType

from quadlake.sources.remote import Retry
from quadlake.storage.scratch import interim, stage

COLUMN_TYPES = {
    "string": "TEXT",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    # Stored as a JSON array, since not every database has a native array type.
    "array<string>": "TEXT",
}
BATCH_SIZE = 50
DEFAULT_NUM_WRITERS = 4
DEFAULT_NUM_READERS = 4
INSERT_RETRY = Retry(attempts=3, delay=2, backoff=2)
ROWS_PER_FETCH = 1000
ROWS_PER_SORT = 25_000
SQLITE_LOCK_TIMEOUT_SECONDS = 600

Statement = tuple[str, Sequence]
# Maps a batch of rows to the (statement, parameter rows) pairs to run in one transaction.
TransactionBuilder = Callable[[Sequence[tuple]], Sequence[tuple[str, Sequence[tuple]]]]


def sqlite_connection_factory(location: str) -> Callable[[], sqlite3.Connection]:
    """Return a SQLite connection factory. Needs no server, but executors must all mount the file."""
    url = urlparse(location)
    if url.scheme not in ("", "file"):
        raise ValueError(
            f"SQLite cannot open {location}; name a database that executors can reach"
        )

    def connect():
        connection = sqlite3.connect(url.path, timeout=SQLITE_LOCK_TIMEOUT_SECONDS)
        # The file is a copy that can be rebuilt, so commits can skip fsync.
        connection.execute("PRAGMA synchronous = OFF")
        return connection

    return connect


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _temporal_to_string_type(kind: pa.DataType) -> pa.DataType:
    if pa.types.is_list(kind):
        return pa.list_(_temporal_to_string_type(kind.value_type))
    if pa.types.is_struct(kind):
        return pa.struct(
            [(field.name, _temporal_to_string_type(field.type)) for field in kind]
        )
    return pa.string() if pa.types.is_temporal(kind) else kind


def _to_sql_parameters(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Convert a batch to tuples, with dates and times as ISO strings to avoid time zone shifts."""
    columns = [
        column.cast(_temporal_to_string_type(column.type)) for column in batch.columns
    ]
    return zip(*(column.to_pylist() for column in columns))


def _to_arrow_array(values: Sequence, kind: pa.DataType) -> pa.Array:
    """Convert fetched values to an Arrow array. Temporal values and lists may arrive as strings."""
    if pa.types.is_list(kind):
        values = [
            json.loads(value) if isinstance(value, str) else value for value in values
        ]
    return pa.array(values).cast(kind)


def execute_transaction(
    connect: Callable[[], Any], statements: Sequence[Statement]
) -> list[tuple]:
    """Execute statements in a single transaction and return the last statement's rows."""
    with closing(connect()) as connection, closing(connection.cursor()) as cursor:
        for statement in statements:
            cursor.execute(*statement)
        rows = cursor.fetchall() if cursor.description else []
        connection.commit()
    return list(map(tuple, rows))


def _partition_by_key_range(
    rows: DataFrame, keys: Sequence[str], writers: int
) -> DataFrame:
    """Return at most one partition per writer, in key-sorted runs for index page locality.

    Large inputs are pre-sorted in bounded ranges so that no writer buffers its whole partition.
    """
    num_ranges = math.ceil(rows.count() / ROWS_PER_SORT)
    if num_ranges <= writers:
        return rows.repartition(writers, *keys).sortWithinPartitions(*keys)
    sorted_df = rows.repartitionByRange(num_ranges, *keys).sortWithinPartitions(*keys)
    return stage(sorted_df).coalesce(writers)


class _PartitionWriter:
    """Writes a task's batches over a single connection, reconnecting after a failure."""

    def __init__(
        self, connect: Callable[[], Any], transaction: TransactionBuilder, retry: Retry
    ):
        self.connect = connect
        self.transaction = transaction
        self.retry = retry
        self.connection = None

    def commit(self, rows: Sequence[tuple]) -> tuple[int, str | None]:
        """Commit ``rows`` and return the attempt count and final error (None on success)."""
        for attempt in self.retry:
            try:
                self.connection = self.connection or self.connect()
                with closing(self.connection.cursor()) as cursor:
                    for statement, parameters in self.transaction(rows):
                        cursor.executemany(statement, parameters)
                self.connection.commit()
                return attempt, None
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
                self.close()
        return attempt, error

    def close(self) -> None:
        """Close the connection, rolling back any uncommitted changes."""
        connection, self.connection = self.connection, None
        if connection is not None:
            with suppress(Exception):
                connection.close()


@dataclass(frozen=True)
class DatabaseTable:
    """A table with primary key ``keys``. ``placeholder`` is the database's bind parameter marker."""

    connect: Callable[[], Any]
    name: str
    schema: StructType
    keys: Sequence[str]
    placeholder: str = "?"

    @property
    def _table(self) -> str:
        return ".".join(map(_quote_identifier, self.name.split(".")))

    @property
    def _columns(self) -> str:
        return ", ".join(map(_quote_identifier, self.schema.names))

    @property
    def _keys(self) -> str:
        return ", ".join(map(_quote_identifier, self.keys))

    def create(self, indexed: Sequence[str] = ()) -> None:
        """Create the table if it does not exist, with an index on each ``indexed`` column."""
        column_defs = [
            f"{_quote_identifier(field.name)} {COLUMN_TYPES[field.dataType.simpleString()]}"
            for field in self.schema
        ]
        table_def = ", ".join([*column_defs, f"PRIMARY KEY ({self._keys})"])
        statements = [f"CREATE TABLE IF NOT EXISTS {self._table} ({table_def})"]
        for column in indexed:
            index_def = f"{_quote_identifier(f'{self.name}_by_{column}')} ON {self._table} ({_quote_identifier(column)})"
            statements.append(f"CREATE INDEX IF NOT EXISTS {index_def}")
        execute_transaction(self.connect, [(statement, ()) for statement in statements])

    def _insertion(self, overwrite: bool = False) -> str:
        placeholders = ", ".join([self.placeholder] * len(self.schema))
        non_key_cols = [
            _quote_identifier(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        updates = ", ".join(f"{name} = excluded.{name}" for name in non_key_cols)
        conflict_action = (
            f"UPDATE SET {updates}" if overwrite and updates else "NOTHING"
        )
        return (
            f"INSERT INTO {self._table} ({self._columns}) VALUES ({placeholders})"
            f" ON CONFLICT ({self._keys}) DO {conflict_action}"
        )

    def _deletion(self, keys: Sequence[str]) -> str:
        predicate = " AND ".join(
            f"{_quote_identifier(key)} = {self.placeholder}" for key in keys
        )
        return f"DELETE FROM {self._table} WHERE {predicate}"

    def write(self, rows: DataFrame, overwrite: bool = False, **options) -> DataFrame:
        """Eagerly insert ``rows`` and return each batch's row count, attempts and final error.

        Existing keys are skipped, or updated if ``overwrite`` is set, so batch and task retries
        cannot create duplicates. ``options`` are passed to `_execute`.
        """
        array_cols = [
            field.name for field in self.schema if isinstance(field.dataType, ArrayType)
        ]
        rows = rows.withColumns({name: F.to_json(name) for name in array_cols})
        statement = self._insertion(overwrite)
        rows = rows.select(*self.schema.names)
        return self._execute(lambda batch: [(statement, batch)], rows, **options)

    def delete(self, rows: DataFrame, **options) -> DataFrame:
        """Eagerly delete the keys in ``rows`` and return the same report as `write`."""
        statement = self._deletion(self.keys)
        return self._execute(
            lambda batch: [(statement, batch)], rows.select(*self.keys), **options
        )

    def write_with_details(
        self,
        rows: DataFrame,
        details: "DatabaseTable",
        details_df: DataFrame,
        **options,
    ) -> DataFrame:
        """Upsert ``rows`` and replace their child rows in ``details`` with ``details_df``.

        Each key is updated in both tables in one transaction, so it should have only a few detail
        rows (zero is allowed). Returns the same report as `write`, counting parent keys.
        """
        keys = list(self.keys)
        key_indices = [self.schema.names.index(key) for key in self.keys]
        upsert_sql = self._insertion(True)
        delete_sql = details._deletion(keys)
        insert_sql = details._insertion()

        def build_transaction(batch):
            return [
                (upsert_sql, [row[:-1] for row in batch]),
                (delete_sql, [tuple(row[i] for i in key_indices) for row in batch]),
                (
                    insert_sql,
                    [
                        tuple(detail.values())
                        for row in batch
                        for detail in row[-1] or ()
                    ],
                ),
            ]

        details_agg = F.collect_list(F.struct(*details.schema.names)).alias("_details")
        joined_df = rows.join(details_df.groupBy(*keys).agg(details_agg), keys, "left")
        return self._execute(
            build_transaction,
            joined_df.select(*self.schema.names, "_details"),
            **options,
        )

    def _execute(
        self,
        build_transaction: TransactionBuilder,
        rows: DataFrame,
        batch_size: int = BATCH_SIZE,
        writers: int = DEFAULT_NUM_WRITERS,
        retry: Retry = INSERT_RETRY,
    ) -> DataFrame:
        report_schema = StructType.fromDDL("row_count int, attempts int, error string")
        connect = self.connect
        report_type = pa.struct(to_arrow_schema(report_schema))

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(_PartitionWriter(connect, build_transaction, retry)) as writer:
                chunks = batched(
                    chain.from_iterable(map(_to_sql_parameters, batches)), batch_size
                )
                results = ((len(chunk), *writer.commit(chunk)) for chunk in chunks)
                for result_batch in batched(results, ROWS_PER_FETCH):
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(result_batch, report_type)
                    )

        with interim(
            lambda: _partition_by_key_range(rows, self.keys, writers)
        ) as partitioned_df:
            return stage(partitioned_df.mapInArrow(write_partition, report_schema))

    def _rows(
        self, where: Mapping[str, Any], start: tuple = (), end: tuple = ()
    ) -> Statement:
        """Build the FROM and WHERE clauses for ``where`` and the primary key range [start, end)."""
        predicates, parameters = ["1 = 1"], []

        def add_predicate(left: str, operator: str, values: Sequence) -> None:
            placeholders = ", ".join([self.placeholder] * len(values)) or "NULL"
            predicates.append(f"{left} {operator} ({placeholders})")
            parameters.extend(
                str(value) if type(value) is date else value for value in values
            )

        for name, allowed in where.items():
            add_predicate(
                _quote_identifier(name),
                "IN",
                allowed if isinstance(allowed, list) else [allowed],
            )
        for operator, bound in ((">=", start), ("<", end)):
            if bound:
                add_predicate(f"({self._keys})", operator, bound)
        return f"FROM {self._table} WHERE {' AND '.join(predicates)}", parameters

    def count(self, where: Mapping[str, Any] | None = None) -> int:
        """Count the rows that `read` should return for the same filter."""
        clauses, parameters = self._rows(where or {})
        return execute_transaction(
            self.connect, [(f"SELECT count(*) {clauses}", parameters)]
        )[0][0]

    def _cuts(self, readers: int, where: Mapping[str, Any]) -> list[tuple]:
        """Split rows into equal-sized key ranges and return each lower bound except the first."""
        row_count = self.count(where) if readers > 1 else 0
        row_numbers = {row_count * i // readers + 1 for i in range(readers)} - {1}
        if not row_numbers:
            return []
        clauses, parameters = self._rows(where)
        subquery = f"SELECT {self._keys}, row_number() OVER (ORDER BY {self._keys}) _place {clauses}"
        boundary_filter = (
            f"_place IN ({', '.join(map(str, row_numbers))}) ORDER BY _place"
        )
        statement = (
            f"SELECT {self._keys} FROM ({subquery}) AS numbered WHERE {boundary_filter}"
        )
        return execute_transaction(self.connect, [(statement, parameters)])

    def read(
        self,
        spark: SparkSession,
        readers: int = DEFAULT_NUM_READERS,
        where: Mapping[str, Any] | None = None,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the table with ``readers`` parallel tasks over equal-sized primary key ranges.

        ``where`` maps columns to a value or list of values. Both it and the ``columns`` projection
        are pushed down to the database. Each evaluation of the result re-reads the table.
        """
        schema = StructType(
            [self.schema[name] for name in columns or self.schema.names]
        )
        connect, arrow_schema, where = (
            self.connect,
            to_arrow_schema(schema),
            where or {},
        )
        # Cast to text so that native JSON columns preserve numeric precision.
        select_list = ", ".join(
            ("CAST({} AS TEXT)" if field.dataType == StringType() else "{}").format(
                _quote_identifier(name)
            )
            for name, field in zip(schema.names, schema)
        )
        key_ranges = pairwise([(), *self._cuts(readers, where), ()])
        partition_clauses = [self._rows(where, *bounds) for bounds in key_ranges]

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for partition_id in (
                i for batch in batches for i in batch["id"].to_pylist()
            ):
                with closing(connect()) as connection:
                    (clauses, parameters), cursor = (
                        partition_clauses[partition_id],
                        connection.cursor(),
                    )
                    cursor.execute(f"SELECT {select_list} {clauses}", parameters)
                    while rows := cursor.fetchmany(ROWS_PER_FETCH):
                        arrays = list(
                            map(_to_arrow_array, zip(*rows), arrow_schema.types)
                        )
                        yield pa.record_batch(arrays, schema=arrow_schema)

        return spark.range(
            len(partition_clauses), numPartitions=len(partition_clauses)
        ).mapInArrow(read_partition, schema)

    def replacement(
        self, source: "DatabaseTable", partition_cols: Sequence[str] = (), **where: Any
    ) -> list[Statement]:
        """Build statements to overwrite the table, or only matching partitions, from ``source``."""
        clauses, parameters = source._rows(where)
        delete_statement = f"DELETE FROM {self._table}", ()
        if column_list := ", ".join(map(_quote_identifier, partition_cols)):
            delete_statement = (
                f"{delete_statement[0]} WHERE ({column_list}) IN (SELECT {column_list} {clauses})",
                parameters,
            )
        insert_sql = f"INSERT INTO {self._table} ({self._columns}) SELECT {self._columns} {clauses}"
        return [delete_statement, (insert_sql, parameters)]


@contextmanager
def work_table(
    connect: Callable[[], Any],
    schema: StructType,
    keys: Sequence[str],
    placeholder: str = "?",
) -> Iterator[DatabaseTable]:
    """Create a uniquely named staging table and drop it on exit."""
    table = DatabaseTable(connect, f"quadlake_{uuid4().hex}", schema, keys, placeholder)
    table.create()
    try:
        yield table
    finally:
        execute_transaction(
            connect, [(f"DROP TABLE {_quote_identifier(table.name)}", ())]
        )
