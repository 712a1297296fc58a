"""The backend-independent warehouse table interface used by the load jobs."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specyard.errors import LoadError
from specyard.functions.text import quoted
from specyard.operators.conform import project_to_schema
from specyard.operators.groups import skew_join
from specyard.schemas import TableDefinition


class Table(Protocol):
    def create_if_absent(self, definition: TableDefinition) -> None:
        """Create an empty table if none exists. An existing table keeps its rows and definition."""

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the table. If ``near`` is given, rows that match none of its keys may be pruned."""

    def append(self, df: DataFrame) -> int:
        """Append ``df``, matching columns by name, and return the number of rows written."""

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df``, keeping its definition, and return the number of rows written."""

    def replace_keys(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Atomically delete rows matching the materialized ``keys_df`` and insert ``df``, whose keys must be in it."""

    def recreate(self, df: DataFrame, sort_by: Sequence[str] = ()) -> int:
        """Recreate the table with the schema and data of ``df``, and return the number of rows written."""


def anti_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that have no match in the materialized ``keys_df``."""
    row_struct = F.struct(*map(quoted, df.columns))
    return skew_join(df, keys_df, keys_df.columns, row_struct, "left_anti").select(
        *map(quoted, df.columns)
    )


def fit(df: DataFrame, definition: TableDefinition) -> DataFrame:
    """Conform ``df`` to the table's columns, order and types. A null in a required column fails the write."""
    missing_columns = {name.lower() for name in definition.required} - {
        name.lower() for name in df.columns
    }
    if missing_columns:
        raise LoadError(f"the rows lack the required columns {sorted(missing_columns)}")
    not_null_checks = {
        name: F.coalesce(
            quoted(name), F.raise_error(f"null in the required column {name}")
        )
        for name in definition.required
    }
    return project_to_schema(df, definition.schema).withColumns(not_null_checks)
