"""Relational database access over JDBC.

Executors read from and write to the database in parallel. Connection settings come from the
caller and are never logged.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

from dimledger.errors import CommitFailed
from dimledger.operators.schema import empty_dataframe
from dimledger.sources.statements import (
    SqlTable,
    checked_name,
    name_parts,
    quoted,
    stored_name,
)

SETTINGS_PREFIX = "spark.dimledger.jdbc."
COPY_ATTEMPTS = 3
SAMPLED_KEYS_PER_READER = 200

# JDBC large object (LOB) types, which a database may not support in comparisons.
LARGE_OBJECT_TYPES = (
    "BLOB",
    "CLOB",
    "LONGNVARCHAR",
    "LONGVARBINARY",
    "LONGVARCHAR",
    "NCLOB",
)


class Database:
    """A client for a database whose JDBC driver is on the session's classpath.

    Table names are used as given, so quote those that are case-sensitive.

    :param properties: user, password and any other connection or Spark JDBC options.
    :param connections: the maximum number of concurrent read or write tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.connections = connections
        self._url = url
        self._properties = {
            "fetchsize": "10000",
            "batchsize": "10000",
            **(properties or {}),
        }

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """Create a client for the database at ``spark.dimledger.jdbc.url``.

        Other ``spark.dimledger.jdbc.*`` settings, such as ``user`` and ``password``, become
        connection properties. A local session without a URL falls back to :meth:`embedded`.
        """
        properties = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" in properties:
            return cls(spark, properties.pop("url"), properties)
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError(
                f"set {SETTINGS_PREFIX}url to a database that executors can reach"
            )
        return cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession, name: str = "dimledger") -> Database:
        """Return an in-memory Derby database. It opens no port, so it only works in local mode."""
        system_properties = spark._jvm.java.lang.System.getProperties()
        system_properties.putIfAbsent(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:memory:{name};create=true")

    def schema(self, table: str) -> StructType:
        return self._read(checked_name(table)).schema

    def query(self, sql: str, partition_column: str | None = None) -> DataFrame:
        """Push a query down to the database and return the result.

        :param partition_column: an integer or date column used to parallelize the read.
        """
        return self._read_split(f"({sql}) answer", partition_column)

    def scan(self, table: str, partition_column: str | None = None) -> DataFrame:
        """Read an entire table. See :meth:`query` for ``partition_column``."""
        return self._read_split(checked_name(table), partition_column)

    def count(self, table: str, condition: str = "1 = 1") -> int:
        with self._connection() as connection:
            sql = f"SELECT COUNT(*) FROM {checked_name(table)} WHERE {condition}"
            result_set = connection.createStatement().executeQuery(sql)
            result_set.next()
            return result_set.getLong(1)

    def exists(self, table: str) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            *db_schema, name = (
                _normalize_identifier_case(part, metadata) for part in name_parts(table)
            )
            db_schema = db_schema[0] if db_schema else connection.getSchema()
            result_set = metadata.getTables(
                connection.getCatalog(), db_schema, name, None
            )
            while result_set.next():
                if result_set.getString("TABLE_NAME") == name:
                    return True
            return False

    def can_compare(self, table: str, columns: Sequence[str]) -> bool:
        """Return whether the columns are comparable in SQL, meaning none has a LOB type."""
        column_list = ", ".join(
            map(SqlTable(table, self.schema(table)).column, columns)
        )
        lob_types = {
            getattr(self.spark._jvm.java.sql.Types, name) for name in LARGE_OBJECT_TYPES
        }
        with self._connection() as connection:
            sql = f"SELECT {column_list} FROM {table} WHERE 1 = 0"
            metadata = connection.createStatement().executeQuery(sql).getMetaData()
            return all(
                metadata.getColumnType(i + 1) not in lob_types
                for i in range(len(columns))
            )

    def create(
        self,
        table: str,
        schema: StructType,
        varchar_lengths: Mapping[str, int] | None = None,
    ) -> None:
        """Create an empty table from a Spark schema using the database's default type mapping.

        :param varchar_lengths: lengths for string columns used in comparisons, since unbounded
            text types may not be comparable.
        """
        writer = empty_dataframe(self.spark, schema.toNullable()).write
        if varchar_lengths:
            types = ", ".join(
                f"`{name}` VARCHAR({length})"
                for name, length in varchar_lengths.items()
            )
            writer = writer.option("createTableColumnTypes", types)
        writer.jdbc(self._url, checked_name(table), properties=self._properties)

    def index(
        self, table: str, columns: Sequence[str], *, unique: bool = False
    ) -> None:
        index_type = "UNIQUE INDEX" if unique else "INDEX"
        name = f"dimledger_{uuid.uuid4().hex}"
        column_list = ", ".join(map(quoted, columns))
        self.execute(
            [f"CREATE {index_type} {name} ON {checked_name(table)} ({column_list})"]
        )

    def execute(self, statements: Iterable[str]) -> None:
        """Execute statements in a single transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def copy_in(self, table: str, df: DataFrame) -> None:
        """Create a table containing exactly the rows of ``df``."""
        self.create(table, df.schema)
        self._fill(table, df)

    @contextmanager
    def staged(
        self, df: DataFrame, keys: Sequence[str] = (), *, unique: bool = True
    ) -> Iterator[str]:
        """Load ``df`` into a staging table, yield the table name and drop the table on exit.

        :param keys: the lookup columns to index. String keys are sized to fit their longest
            value.
        """
        table = f"dimledger_stage_{uuid.uuid4().hex}"
        string_keys = [
            key for key in keys if isinstance(df.schema[key].dataType, StringType)
        ]
        max_lengths = [
            F.greatest(F.max(F.octet_length(key)), F.lit(1)).alias(key)
            for key in string_keys
        ]
        self.create(
            table,
            df.schema,
            df.agg(*max_lengths).first().asDict() if string_keys else None,
        )
        try:
            self._fill(table, df)
            if keys:
                self.index(table, keys, unique=unique)
            yield table
        finally:
            self.execute([f"DROP TABLE {table}"])

    def _fill(self, table: str, df: DataFrame) -> None:
        """Write ``df``, which should be cheap to recompute, to a new, empty table.

        If an executor is lost just after a task commits, Spark reruns the task and writes
        duplicates. Source and target row counts are therefore compared, and the table is
        reloaded on a mismatch.
        """
        expected_count = df.count()
        for _ in range(COPY_ATTEMPTS):
            self._append(table, df)
            if self.count(table) == expected_count:
                return
            self.execute([f"DELETE FROM {table}"])
        raise CommitFailed(f"could not write {expected_count} rows exactly once")

    def _append(self, table: str, df: DataFrame) -> None:
        options = {**self._properties, "numPartitions": str(self.connections)}
        df.write.jdbc(self._url, table, mode="append", properties=options)

    def _read(self, source: str, **options) -> DataFrame:
        return self.spark.read.jdbc(
            self._url, source, properties=self._properties, **options
        )

    def _read_split(self, source: str, partition_column: str | None) -> DataFrame:
        unpartitioned_df = self._read(source)
        if partition_column is None or self.connections == 1:
            return unpartitioned_df
        name = stored_name(unpartitioned_df.schema, partition_column)
        column = quoted(name)
        n_partitions = self.connections
        if isinstance(unpartitioned_df.schema[name].dataType, IntegralType):
            return self._read(source, predicates=self._key_ranges(source, column))
        bounds_df = self.query(
            f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {source}"
        )
        low, high = bounds_df.first()
        if low is None:
            return unpartitioned_df
        return (
            self.spark.read.options(partitionColumn=name, numPartitions=n_partitions)
            .options(lowerBound=low.isoformat(), upperBound=high.isoformat())
            .jdbc(self._url, source, properties=self._properties)
        )

    def _key_ranges(self, source: str, column: str) -> list[str]:
        """Build one index-friendly range predicate per read partition.

        Keys are sparse, so the bounds are quantiles of a sample taken in the database.
        """
        stats_sql = f"SELECT COUNT(*) AS n, MIN({column}) AS low, MAX({column}) AS high FROM {source}"
        n_rows, low, high = self.query(stats_sql).first()
        if low is None:
            return ["1 = 1"]
        n_partitions = self.connections
        stride = n_rows // (n_partitions * SAMPLED_KEYS_PER_READER) | 1
        sample_filter = f"MOD({column}, {stride}) = 0"
        sample_df = self.query(
            f"SELECT DISTINCT {column} FROM {source} WHERE {sample_filter}"
        )
        quantiles = F.percentile_approx(
            sample_df[0], [i / n_partitions for i in range(1, n_partitions)]
        )
        uniform_bounds = [
            low + (high - low) * i // n_partitions for i in range(1, n_partitions)
        ]
        bounds = sample_df.agg(quantiles).first()[0] or uniform_bounds
        return [
            f"{column} < {bounds[0]} OR {column} IS NULL",
            *(
                f"{column} >= {start} AND {column} < {end}"
                for start, end in pairwise(bounds)
            ),
            f"{column} >= {bounds[-1]}",
        ]

    @contextmanager
    def _connection(self) -> Iterator:
        """Open a connection through Spark's connection factory so it uses the same driver jars."""
        jvm = self.spark._jvm
        settings = {**self._properties, "url": self._url, "dbtable": "unused"}
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            jvm.PythonUtils.toScalaMap(settings)
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self._url)
        connection = dialect.createConnectionFactory(options).apply(-1)
        try:
            yield connection
        finally:
            connection.close()


def _normalize_identifier_case(identifier: str, metadata) -> str:
    if identifier.startswith('"'):
        return identifier.strip('"')
    if metadata.storesUpperCaseIdentifiers():
        return identifier.upper()
    return identifier.lower() if metadata.storesLowerCaseIdentifiers() else identifier
