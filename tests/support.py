"""Test data builders and order-insensitive table comparison helpers."""

import json
import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from specyard.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after 2023-12-31 23:00 UTC, which is one hour before a year boundary."""
    return datetime(2023, 12, 31, 23, tzinfo=UTC) + timedelta(minutes=minutes)


def make_spec_record(**overrides) -> dict:
    """Build a valid spec record and apply ``overrides`` to it."""
    return {
        "make": "Alder",
        "model": "Swift 125",
        "year": "2019",
        "type": "Scooter",
        **overrides,
    }


def make_response_row(
    response_id: int, body, make: str = "Alder", year: int = 2019, **overrides
) -> dict:
    """Build a request log row. If ``body`` is a list, it is serialized as JSON."""
    defaults = {
        "run_id": 1,
        "attempt": 1,
        "requested_at": timestamp_at(response_id),
        "elapsed_ms": 10,
        "status": 200,
    }
    encoded_body = json.dumps(body) if isinstance(body, list) else body
    return {
        "response_id": response_id,
        "make": make,
        "year": year,
        "body": encoded_body,
        **defaults,
        **overrides,
    }


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of a landed table. Missing fields are null."""
    fields = (column.split() for column in SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        list(rows), pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in fields)
    )


def make_landed_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def records(spark: SparkSession, *specs: Mapping) -> DataFrame:
    """Build a ``spec_records`` DataFrame. By default, IDs start at 1 and fetch times are one minute apart."""
    rows = (
        {"record_id": i, "run_id": 1, "fetched_at": timestamp_at(i), **spec}
        for i, spec in enumerate(specs, start=1)
    )
    return make_landed_df(spark, "spec_records", rows)


def write_tables(directory: Path, **tables: Iterable[Mapping]) -> str:
    """Write all landed tables to ``directory`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def write_files(directory: Path, contents: Mapping[str, object]) -> str:
    """Write files under ``directory``, serializing non-string content as JSON."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (directory / name).parent.mkdir(exist_ok=True)
        (directory / name).write_text(
            content if isinstance(content, str) else json.dumps(content)
        )
    return str(directory)


def snapshot_files(directory: Path | str) -> dict[str, bytes]:
    """Return the contents of every file under ``directory``, keyed by path."""
    return {
        str(path): path.read_bytes()
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the landed tables and return the result."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def to_sorted_tuples(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, optionally selecting only ``columns``."""
    if isinstance(table, DataFrame):
        table = (table.selectExpr(*columns) if columns else table).toArrow()
    elif columns:
        table = table.select(columns)

    def sort_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (0, 0) if value is None else (1, value)

    return sorted(
        zip(*(column.to_pylist() for column in table.columns)),
        key=lambda row: list(map(sort_key, row)),
    )


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in to_sorted_tuples(df, column)]


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match. Floats use a tolerance because summation order can vary."""
    actual = actual.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected

    def normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).split("[")[0].removesuffix("_view"))
            for field in table.schema
        ]

    assert normalize_schema(actual) == normalize_schema(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(
                (
                    pytest.approx(value, rel=1e-9, nan_ok=True)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_shuffle_bytes(collected_df: DataFrame) -> int:
    """Return the uncompressed size of the largest shuffle in the plan of an already collected DataFrame."""
    sizes = [0]
    nodes = [collected_df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            sizes.append(node.metrics().apply("dataSize").value())
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return max(sizes)


def find_connected_components(node_key_pairs: Iterable[tuple]) -> set[frozenset]:
    """Find connected components from (node, key) pairs by brute force. Nodes that share a key are connected."""
    nodes_by_key, component_by_node = {}, {}
    for node, key in node_key_pairs:
        nodes_by_key.setdefault(key, set()).add(node)
    for nodes in nodes_by_key.values():
        merged = frozenset(nodes).union(
            *(component_by_node.get(node, ()) for node in nodes)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())
