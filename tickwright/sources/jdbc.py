"""JDBC-backed summary and alert tables.

Spark's JDBC writer commits per task, so a task retried after an executor failure can insert
duplicates. Rows are therefore written to a staging table, validated by row count, and then copied
to the target table in a single transaction.
"""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickwright.functions.clock import HOUR, to_micros
from tickwright.sources.dataset import create_empty_df
from tickwright.sources.scratch import cached
from tickwright.sources.tables import TableSpec, TimeRange, Table, get_daily_ranges

log = logging.getLogger(__name__)

_MAX_STAGING_ATTEMPTS = 3
# Without a fetch size, the PostgreSQL driver loads a task's entire result set at once.
_FETCH_SIZE = 10_000
# SQLSTATE codes for a missing table or schema: PostgreSQL, Derby (two), MySQL and H2.
_TABLE_NOT_FOUND_SQLSTATES = ("42P01", "42X05", "42Y07", "42S02")


@dataclass(frozen=True)
class JdbcTable(Table):
    """A database table; if missing, the first write creates it with an index on ``window_start``.

    ``properties`` are Spark's JDBC options, such as ``user`` and ``password``. ``column_names``
    maps schema column names to database column names where they differ.
    """

    url: str
    name: str
    layout: TableSpec
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    column_names: Mapping[str, str] = field(default_factory=dict)
    max_connections: int = 8

    def read(self, spark: SparkSession) -> DataFrame:
        if not self._exists(spark, self.name):
            return create_empty_df(spark, self.layout.schema)
        subquery = f"(SELECT DISTINCT {self._quoted(spark, 'window_start')} FROM {self.name}) starts"
        window_starts_df = spark.read.jdbc(
            self.url, subquery, properties=dict(self.properties)
        )
        return self.read_slices(
            spark, get_daily_ranges(window_starts_df.toDF("window_start"))
        )

    def read_slices(
        self, spark: SparkSession, time_ranges: Sequence[TimeRange]
    ) -> DataFrame:
        if not time_ranges or not self._exists(spark, self.name):
            return create_empty_df(spark, self.layout.schema)
        predicates = self._hour_conditions(spark, time_ranges)
        df = spark.read.option("fetchsize", _FETCH_SIZE).jdbc(
            self.url, self.name, predicates=predicates, properties=dict(self.properties)
        )
        columns = [
            col(self._stored_name(column.name)).cast(column.dataType).alias(column.name)
            for column in self.layout.schema
        ]
        return df.select(*columns).coalesce(self.max_connections)

    def append(self, df: DataFrame) -> None:
        self._publish(df, replace_minutes=False)

    def upsert(self, df: DataFrame) -> None:
        with cached(df):
            existing_df = self.read_slices(df.sparkSession, get_daily_ranges(df))
            self._publish(self._overlay(existing_df, df), replace_minutes=True)

    def _publish(self, df: DataFrame, replace_minutes: bool) -> None:
        """Insert ``df`` in one transaction, optionally replacing rows by ``window_start``."""
        spark = df.sparkSession
        names = self.layout.schema.names
        renamed_df = df.select(
            *(col(name).alias(self._stored_name(name)) for name in names)
        )
        with cached(renamed_df):
            expected_count = renamed_df.count()
            if not expected_count:
                return
            if not self._exists(spark, self.name):
                self._create(create_empty_df(spark, renamed_df.schema))
            columns = ", ".join(self._quoted(spark, name) for name in names)
            start_col = self._quoted(spark, "window_start")
            with self._staged(
                renamed_df, expected_count
            ) as staging_table, self._transaction(spark) as statement:
                if replace_minutes:
                    statement.execute(
                        f"DELETE FROM {self.name} WHERE {start_col} IN (SELECT {start_col} FROM {staging_table})"
                    )
                statement.execute(
                    f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table}"
                )

    def _create(self, empty_df: DataFrame) -> None:
        spark = empty_df.sparkSession
        index_name = f"{self.name.rpartition('.')[2]}_by_start"
        self._write(empty_df, self.name)
        with self._transaction(spark) as statement:
            start_col = self._quoted(spark, "window_start")
            statement.execute(f"CREATE INDEX {index_name} ON {self.name} ({start_col})")

    @contextmanager
    def _staged(self, df: DataFrame, expected_count: int) -> Iterator[str]:
        """Load a staging table, verify its row count and yield its name; drop it on exit."""
        spark = df.sparkSession
        for _ in range(_MAX_STAGING_ATTEMPTS):
            staging_table = f"{self.name}_{uuid.uuid4().hex[:16]}"
            self._write(create_empty_df(spark, df.schema), staging_table)
            try:
                self._write(df, staging_table)
                staged_count = self._count(spark, staging_table)
                if staged_count == expected_count:
                    yield staging_table
                    return
                log.warning(
                    "%s holds %d rows, not %d; staging again",
                    staging_table,
                    staged_count,
                    expected_count,
                )
            finally:
                with self._transaction(spark) as statement:
                    statement.execute(f"DROP TABLE {staging_table}")
        raise RuntimeError(f"could not stage {expected_count} rows for {self.name}")

    def _write(self, df: DataFrame, table: str) -> None:
        writer = df.write.option("numPartitions", self.max_connections)
        writer.jdbc(self.url, table, "append", dict(self.properties))

    def _count(self, spark: SparkSession, source: str) -> int:
        with self._transaction(spark) as statement:
            result = statement.executeQuery(f"SELECT COUNT(*) FROM {source}")
            result.next()
            return result.getLong(1)

    def _exists(self, spark: SparkSession, table: str) -> bool:
        try:
            self._count(spark, f"{table} WHERE 1 = 0")
        except Py4JJavaError as error:
            is_sql_error = spark._jvm.java.sql.SQLException._java_lang_class.isInstance
            java_error = error.java_exception
            if (
                is_sql_error(java_error)
                and java_error.getSQLState() in _TABLE_NOT_FOUND_SQLSTATES
            ):
                return False
            raise
        return True

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[Any]:
        """Yield a JDBC statement, committing on success and rolling back on error."""
        # Connect through Spark to pick up JDBC driver jars passed to spark-submit.
        options = (
            spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
                self.url,
                self.name,
                spark._jvm.PythonUtils.toScalaMap(dict(self.properties)),
            )
        )
        connection_factory = self._dialect(spark).createConnectionFactory(options)
        with closing(connection_factory.apply(-1)) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _hour_conditions(
        self, spark: SparkSession, time_ranges: Sequence[TimeRange]
    ) -> list[str]:
        """Build SQL predicates that split the time ranges into hours for parallel reads."""
        dialect = self._dialect(spark)
        start_col = self._quoted(spark, "window_start")
        new_timestamp = spark._jvm.java.sql.Timestamp

        def to_sql_literal(epoch_micros: int) -> str:
            # JDBC stores timestamps in the JVM's time zone, so format the literal in the JVM.
            timestamp = new_timestamp(epoch_micros // 1000)
            timestamp.setNanos(epoch_micros % 1_000_000 * 1000)
            return dialect.compileValue(timestamp)

        hourly_bounds = (
            (lower, min(lower + to_micros(HOUR) - 1, time_range.last))
            for time_range in time_ranges
            for lower in range(time_range.first, time_range.last + 1, to_micros(HOUR))
        )
        return [
            f"{start_col} BETWEEN {to_sql_literal(lower)} AND {to_sql_literal(upper)}"
            for lower, upper in hourly_bounds
        ]

    def _dialect(self, spark: SparkSession) -> Any:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _stored_name(self, column: str) -> str:
        return self.column_names.get(column, column)

    def _quoted(self, spark: SparkSession, column: str) -> str:
        return self._dialect(spark).quoteIdentifier(self._stored_name(column))
