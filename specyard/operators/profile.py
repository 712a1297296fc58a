"""Profiling, preview and sampling utilities for any DataFrame."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from specyard.functions.text import quoted, shape
from specyard.operators.groups import (
    top_n_per_group,
    with_group_aggregates,
    with_group_sizes,
)
from specyard.operators.ordered import OrderedGroups, position
from specyard.session import create_small_dataframe
from specyard.storage.scratch import materialize

# Positions below this threshold use a top-k, which avoids a shuffle; higher ones require numbering every row.
TOP_K_POSITIONS = 10_000


def unpivot_non_null(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns``, which must share a type, into ``keep``, ``column_name`` and non-null ``value`` rows."""
    return df.unpivot(
        list(keep), list(map(quoted, columns)), "column_name", "value"
    ).filter("value IS NOT NULL")


def describe_schema(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return one row per schema field, with a one-based ``column_no``, ``column_name`` and ``data_type``."""
    rows = [
        (ordinal, field.name, field.dataType.simpleString())
        for ordinal, field in enumerate(schema, start=1)
    ]
    return create_small_dataframe(
        spark, rows, "column_no int, column_name string, data_type string"
    )


@dataclass(frozen=True)
class NonNullCounts:
    rows: int
    duplicates: int | None
    filled: dict[str, int]


def count_non_null(df: DataFrame, with_duplicates: bool = False) -> NonNullCounts:
    """Count rows, non-null values per column and, optionally, duplicate rows in a single scan."""
    columns = list(map(quoted, df.columns))
    if with_duplicates:
        weighted = df.groupBy(*columns).agg(F.expr("count(1) AS _copies"))
    else:
        weighted = df.withColumn("_copies", F.lit(1))
    non_null_exprs = (f"sum(if({column} IS NULL, 0, _copies))" for column in columns)
    sums = weighted.selectExpr("sum(_copies)", "count(1)", *non_null_exprs).first()
    total, distinct, *counts = (count or 0 for count in sums)
    return NonNullCounts(
        total,
        total - distinct if with_duplicates else None,
        dict(zip(df.columns, counts)),
    )


def count_rows(df: DataFrame) -> DataFrame:
    """Return a single row with the row count in ``total_rows``."""
    return df.agg(F.expr("count(1) AS total_rows"))


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return a single row with ``total_rows``, ``distinct_rows`` and ``duplicate_rows``.

    Rows are compared on all columns using null-safe equality.
    """
    row_counts = df.groupBy(*map(quoted, df.columns)).agg(F.expr("count(1) AS _copies"))
    totals = row_counts.selectExpr(
        "coalesce(sum(_copies), 0) AS total_rows", "count(1) AS distinct_rows"
    )
    return totals.withColumn("duplicate_rows", F.expr("total_rows - distinct_rows"))


def _to_lossless_string(field: StructField) -> str:
    """Build a SQL expression that casts a column to string while keeping distinct values distinct.

    Timestamps use epoch microseconds because local times repeat when daylight saving time ends.
    """
    column = quoted(field.name)
    value = (
        f"unix_micros({column})"
        if isinstance(field.dataType, TimestampType)
        else column
    )
    return f"CAST({value} AS string) AS {column}"


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its type and exact non-null, null, distinct and empty counts, in a single scan.

    ``empty_count`` and ``max_chars`` are populated for string columns only.
    """
    as_strings = df.selectExpr(*map(_to_lossless_string, df.schema))
    value_counts = (
        as_strings.unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    column_stats = value_counts.groupBy("column_name").agg(
        F.expr("sum(count) FILTER (WHERE value IS NOT NULL) AS filled"),
        F.expr("sum(count) FILTER (WHERE value IS NULL) AS nulls"),
        F.expr("sum(count) FILTER (WHERE value = '') AS empties"),
        F.expr("count(value) AS distinct_values"),
        F.expr("max(char_length(value)) AS longest"),
    )
    return (
        describe_schema(df.sparkSession, df.schema)
        .join(F.broadcast(column_stats), "column_name", "left")
        .selectExpr(
            "column_no",
            "column_name",
            "data_type",
            "coalesce(filled, 0) AS non_null_count",
            "coalesce(nulls, 0) AS null_count",
            "coalesce(distinct_values, 0) AS distinct_count",
            "if(data_type = 'string', coalesce(empties, 0), NULL) AS empty_count",
            "if(data_type = 'string', longest, NULL) AS max_chars",
        )
    )


def profile_formats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the format patterns of each column's values, with a count, share and example per pattern."""
    # Aggregate first so the pattern is evaluated once per distinct value instead of once per row.
    value_counts = unpivot_non_null(df, columns).groupBy("column_name", "value").count()
    formats = value_counts.groupBy("column_name", shape("value").alias("shape")).agg(
        F.sum("count").alias("value_count"), F.min("value").alias("example")
    )
    with_totals = with_group_aggregates(
        materialize(formats), ["column_name"], "shape", filled=(F.sum, "value_count")
    )
    return with_totals.selectExpr(
        "column_name",
        "shape",
        "value_count",
        "value_count / filled AS share",
        "example",
    )


def preview(df: DataFrame, order_by: Sequence[str], limit: int = 20) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_by``, which is required because DataFrames are unordered.

    Only the leading sort column is scanned in full. Its maximum within the preview is then pushed down as a filter,
    which lets Parquet skip nearly all data in the other columns.
    """
    sort_col = F.col(quoted(order_by[0]))
    (upper_bound,) = (
        df.select(sort_col)
        .orderBy(sort_col)
        .limit(limit)
        .agg(F.max(sort_col))
        .toArrow()[0]
        .to_pylist()
    )
    return (
        df.filter(sort_col.isNull() | (sort_col <= upper_bound))
        .orderBy(*order_by)
        .limit(limit)
    )


def unpivot_as_text(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot to long format: ``keep``, a one-based ``column_no``, ``column_name`` and untruncated ``cell_text``."""
    value_map = F.map_from_arrays(F.lit(list(columns)), F.array(*map(quoted, columns)))
    unpivoted = df.select(
        *keep, F.posexplode(value_map).alias("column_no", "column_name", "cell_text")
    )
    return unpivoted.withColumn("column_no", F.expr("column_no + 1"))


def get_rows_at_positions(
    df: DataFrame, order_by: Sequence[str], positions: Iterable[int]
) -> DataFrame:
    """Return the rows at the zero-based ``positions`` when sorted by ``order_by``, with the position as ``row_no``."""
    positions = list(positions)
    limit = max(positions, default=-1) + 1
    if limit <= TOP_K_POSITIONS:
        row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
        numbered = preview(df, order_by, limit).withColumn("row_no", row_number)
    else:
        numbered = OrderedGroups(df, [], order_by).annotate(df, row_no=position())
    zero_indexed = numbered.selectExpr("row_no - 1 AS row_no", *map(quoted, df.columns))
    return zero_indexed.filter(F.col("row_no").isin(positions))


def sample_per_group(
    df: DataFrame, keys: Sequence[str], id_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Return a uniform sample of ``sample_size`` rows per group, with a ``group_size`` column.

    Rows are selected by a seeded hash of ``id_col``, so the sample is deterministic regardless of data layout.
    """
    sampled = top_n_per_group(
        df, keys, [F.xxhash64(F.lit(seed), id_col), id_col], sample_size
    ).drop("place")
    return with_group_sizes(sampled, df, keys, "group_size")
