"""Temporary paths and tables used to run a query's job."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from specyard.errors import ConfigurationError
from specyard.schemas import NARROW_TABLE
from specyard.session import is_local_mode
from specyard.sinks.catalog import CatalogTable
from specyard.sinks.jdbc import JdbcTable, create_embedded_database
from specyard.sinks.json_files import write_file_per_row
from specyard.sinks.quarantine import Quarantine
from specyard.sources.tables import read_table
from specyard.storage.scratch import make_scratch_folder

# Config key for the JDBC URL of a database where queries may create tables. Spark redacts configs with "secret" in the key.
DATABASE_SETTING = "spark.specyard.secret.jdbcUrl"


class Workspace:
    """Provides access to the landing tables in ``data_dir`` and a new scratch folder for all output."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir
        self._folder = make_scratch_folder(spark, "query")
        self._suffix = uuid.uuid4().hex[:12]
        self.quarantine = Quarantine(spark, self.path("quarantine"))

    def read(self, name: str, spread: bool = False) -> DataFrame:
        return read_table(self._spark, self._data_dir, name, spread)

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def catalog_table(self, name: str, file_count: int | None = None) -> CatalogTable:
        """Return a handle to a catalog table that has not been created yet."""
        return CatalogTable(
            self._spark, f"{name}_{self._suffix}", self.path(name), file_count
        )

    def database_table(self, name: str) -> JdbcTable:
        """Return a handle to a JDBC table that has not been created yet, using an embedded database if none is configured."""
        url = self._spark.conf.get(DATABASE_SETTING, None)
        if url is None and not is_local_mode(self._spark):
            raise ConfigurationError(
                f"executors cannot see an embedded database; set {DATABASE_SETTING}"
            )
        if url is None:
            url = create_embedded_database(self._spark, self.path("database"))
        return JdbcTable(self._spark, url, f"{name}_{self._suffix}")

    def narrow_table(self) -> CatalogTable:
        """Create a writable copy of the narrow warehouse table."""
        table = self.catalog_table("narrow_specs")
        table.create_if_absent(NARROW_TABLE)
        table.append(self.read("narrow_specs"))
        return table

    def raw_stage(self) -> str:
        """Unpack the archived raw stage into its original files and return their directory."""
        write_file_per_row(self.read("raw_files", spread=True), self.path("delivered"))
        return self.path("delivered")
