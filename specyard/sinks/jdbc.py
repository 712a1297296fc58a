"""Warehouse tables in a SQL database, written and read in parallel over JDBC."""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from specyard.errors import ConfigurationError, LoadError
from specyard.functions.text import quoted
from specyard.schemas import TableDefinition
from specyard.sinks.jdbc_ranges import build_partition_predicates
from specyard.sinks.layout import repartition_and_sort
from specyard.sinks.table import fit, anti_join_keys
from specyard.storage.scratch import materialize_with_count

logger = logging.getLogger(__name__)

_MAX_LOAD_ATTEMPTS = 3

# These databases cannot store NaN or infinity. Write null instead, which cannot be mistaken for a real value.
_FINITE_ONLY_URL_PREFIXES = (
    "jdbc:derby:",
    "jdbc:mysql:",
    "jdbc:mariadb:",
    "jdbc:sqlserver:",
)


def create_embedded_database(spark: SparkSession, database_dir: str) -> str:
    """Return the JDBC URL of a new Derby database in the local ``database_dir``, for testing in local mode.

    Derby runs inside the driver JVM and opens no port, so executors in other processes cannot connect to it. Disk
    syncs are disabled because the database is only meant for testing.
    """
    parsed_url = urlparse(database_dir)
    if parsed_url.scheme not in ("", "file"):
        raise ConfigurationError(
            f"an embedded database cannot be kept at {database_dir}"
        )
    system_properties = spark._jvm.java.lang.System.getProperties()
    system_properties.putIfAbsent("derby.stream.error.file", f"{parsed_url.path}.log")
    system_properties.putIfAbsent("derby.system.durability", "test")
    return f"jdbc:derby:{parsed_url.path};create=true"


@dataclass(frozen=True)
class JdbcTable:
    """A database table accessed through at most ``connections`` concurrent connections.

    Spark commits each partition separately and writes it again if the executor is lost just after the commit. Rows are
    therefore loaded into a staging table, validated by row count, and moved to the target table in one transaction.

    ``properties`` are JDBC options such as ``user``, ``password`` and ``driver`` (the driver class name).
    ``create_options`` is appended to the ``CREATE TABLE`` statement, e.g. ``DISTSTYLE EVEN SORTKEY (year)``.
    Reads are range-partitioned on the integer column ``split_by``, by default the table's first integer column.
    """

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4
    batch_rows: int = 1_000
    create_options: str = ""
    split_by: str | None = None

    def create_if_absent(self, definition: TableDefinition) -> None:
        self._report_unkept_layout(definition)
        self._create(self.name, definition, self.create_options)

    def definition(self) -> TableDefinition:
        """Return the table definition. Nullability comes from JDBC metadata, as Spark marks every column nullable."""
        schema = self._scan(self.name).schema
        with self._connection() as connection:
            metadata = (
                connection.createStatement()
                .executeQuery(f"SELECT * FROM {self.name} WHERE 1 = 0")
                .getMetaData()
            )
            nullable = [
                metadata.isNullable(index) != 0 for index in range(1, len(schema) + 1)
            ]
        return TableDefinition(
            StructType(
                [
                    StructField(column.name, column.dataType, flag)
                    for column, flag in zip(schema, nullable)
                ]
            )
        )

    def read(self, near: DataFrame | None = None) -> DataFrame:
        with self._connection() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
        dtypes = self._scan(self.name).dtypes
        quoted_names = {
            name: f"{quote}{name.replace(quote, 2 * quote)}{quote}"
            for name, _ in dtypes
        }
        split_by = self.split_by or next(
            (name for name, data_type in dtypes if data_type in ("int", "bigint")), None
        )
        length_exprs = [
            f"COALESCE(LENGTH({quoted_names[name]}), 0)"
            for name, data_type in dtypes
            if data_type == "string"
        ]
        column = quoted_names[split_by] if split_by else "0"
        salt_expr = " + ".join(length_exprs) or "0"
        return self._scan(
            self.name,
            build_partition_predicates(
                self._ask, self.name, column, salt_expr, self.connections
            ),
        )

    def append(self, df: DataFrame) -> int:
        definition = self.definition()
        prepared_df, row_count = self._settle(df, definition)
        with self._staged(prepared_df, row_count, definition) as staging_table:
            self._execute(f"INSERT INTO {self.name} SELECT * FROM {staging_table}")
        return row_count

    def replace(self, df: DataFrame) -> int:
        definition = self.definition()
        prepared_df, row_count = self._settle(df, definition)
        with self._staged(prepared_df, row_count, definition) as staging_table:
            self._execute(
                f"DELETE FROM {self.name}",
                f"INSERT INTO {self.name} SELECT * FROM {staging_table}",
            )
        return row_count

    def replace_keys(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Match keys in Spark and overwrite the whole table, since many databases ignore case or trailing spaces."""
        self.replace(
            anti_join_keys(self.read(), keys_df).unionByName(fit(df, self.definition()))
        )

    def recreate(self, df: DataFrame, sort_by: Sequence[str] = ()) -> int:
        definition = TableDefinition(df.schema.toNullable(), tuple(sort_by))
        prepared_df, row_count = self._settle(df, definition)
        self._report_unkept_layout(definition)
        self._create(self.name, definition, self.create_options, if_present="overwrite")
        self._fill(self.name, prepared_df, row_count)
        return row_count

    def _report_unkept_layout(self, definition: TableDefinition) -> None:
        if definition.sort_by and not self.create_options:
            message = "%s is sent its rows in order of %s, but has no layout clause that would keep them so"
            logger.warning(message, self.name, ", ".join(definition.sort_by))

    def _settle(
        self, df: DataFrame, definition: TableDefinition
    ) -> tuple[DataFrame, int]:
        """Materialize and count ``df`` before modifying the table, since it may be invalid or derived from the table."""
        materialized_df, row_count = materialize_with_count(
            self._storable(fit(df, definition))
        )
        return (
            repartition_and_sort(materialized_df, definition.sort_by, self.connections)
            if definition.sort_by
            else materialized_df
        ), row_count

    @contextmanager
    def _staged(
        self, df: DataFrame, row_count: int, definition: TableDefinition
    ) -> Iterator[str]:
        """Load ``df`` into a staging table in the same database schema, yield its name, and drop it on exit."""
        schema_name, dot, _ = self.name.rpartition(".")
        staging_table = f"{schema_name}{dot}staging_{uuid.uuid4().hex[:16]}"
        self._create(staging_table, definition)
        try:
            self._fill(staging_table, df, row_count)
            yield staging_table
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _fill(self, table: str, df: DataFrame, expected_count: int) -> None:
        """Truncate ``table`` and load ``df``, retrying if the row count is off, e.g. from a task retry's duplicates."""
        for _ in range(_MAX_LOAD_ATTEMPTS):
            self._execute(f"TRUNCATE TABLE {table}")
            writer = df.write.options(
                numPartitions=self.connections, batchsize=self.batch_rows
            )
            writer.jdbc(self.url, table, "append", dict(self.properties))
            ((actual_count,),) = self._ask(f"SELECT COUNT(*) AS arrived FROM {table}")
            if actual_count == expected_count:
                return
            logger.warning(
                "%s holds %d rows instead of %d", table, actual_count, expected_count
            )
        raise LoadError(
            f"{table} did not receive exactly {expected_count} rows in {_MAX_LOAD_ATTEMPTS} attempts"
        )

    def _storable(self, df: DataFrame) -> DataFrame:
        if not self.url.startswith(_FINITE_ONLY_URL_PREFIXES):
            return df
        # Spark orders NaN above infinity, so one comparison excludes both.
        float_cols = {
            name: F.col(quoted(name))
            for name, data_type in df.dtypes
            if data_type in ("float", "double")
        }
        return df.withColumns(
            {
                name: F.when(F.abs(value) < float("inf"), value)
                for name, value in float_cols.items()
            }
        )

    def _create(
        self,
        table: str,
        definition: TableDefinition,
        options: str = "",
        if_present: str = "ignore",
    ) -> None:
        empty_df = self.spark.createDataFrame([], definition.schema).limit(0)
        empty_df.write.option("createTableOptions", options).jdbc(
            self.url, table, if_present, dict(self.properties)
        )

    def _ask(self, query: str) -> list[tuple]:
        """Run ``query`` in the database and collect its result, which should be small."""
        return self._scan(f"({query}) asked").collect()

    def _scan(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        # Disable predicate pushdown for Derby, which stores strings in a type it cannot compare.
        reader = self.spark.read.option(
            "pushDownPredicate", not self.url.startswith("jdbc:derby:")
        )
        return reader.jdbc(
            self.url, table, predicates=predicates, properties=dict(self.properties)
        )

    def _connection(self):
        java = self.spark._jvm.java
        if "driver" in self.properties:
            # A driver class from a JAR added to the session is only visible through Spark's DriverRegistry.
            registry = getattr(
                self.spark._jvm,
                "org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry",
            )
            registry.register(self.properties["driver"])
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))

    def _execute(self, *statements: str) -> None:
        """Run statements in one transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except Exception:
                connection.rollback()
                raise
