"""Conform records to a table schema. All transformations are projections, with no shuffle or Python worker."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType, StructType

from specyard.errors import DataQualityError
from specyard.functions.evaluation import evaluate_once
from specyard.functions.numbers import cast_integer, is_invalid_quantity, parse_quantity
from specyard.functions.text import quoted
from specyard.schemas import (
    MODEL_YEAR_KEY,
    NARROW_OPTIONAL_COLUMNS,
    UNITS,
    WEIGHTS,
    Quantity,
)


def project_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, in order. Extra columns are dropped; missing ones become null."""
    existing_columns = {name.lower() for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({quoted(field.name) if field.name.lower() in existing_columns else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in schema
        )
    )


def _get_empty_literal(data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return "''"
    if isinstance(data_type, NumericType):
        return "0"
    if isinstance(data_type, BooleanType):
        return "false"
    raise TypeError(f"the type {data_type.simpleString()} has no empty value")


def empty_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace ``''``, numeric 0 and false with null in ``columns``. The strings ``'0'`` and ``' '`` are preserved."""
    schema = df.schema
    return df.withColumns(
        {
            name: F.expr(
                f"nullif({quoted(name)}, {_get_empty_literal(schema[name].dataType)})"
            )
            for name in columns
        }
    )


def with_integer_year(records: DataFrame) -> DataFrame:
    """Cast the ``year`` column from string to int. Values that are not plain decimals become null."""
    return records.withColumn("year", cast_integer("year"))


def conform_to_narrow_table(records: DataFrame) -> DataFrame:
    """Conform values to the narrow table: cast ``year`` to int and replace empty optional strings with null."""
    return empty_to_null(with_integer_year(records), NARROW_OPTIONAL_COLUMNS)


def filter_valid_model_years(records: DataFrame) -> DataFrame:
    """Cast ``year`` to int and keep the records with no nulls in their model year key."""
    return with_integer_year(records).filter(
        " AND ".join(f"{column} IS NOT NULL" for column in MODEL_YEAR_KEY)
    )


def validate_quantities(records: DataFrame, quantities: Iterable[Quantity]) -> None:
    """Raise ``DataQualityError`` if a non-null, non-empty quantity cannot be parsed.

    This runs as a separate action because Spark prunes unused columns, along with any checks embedded in them.
    """
    count_exprs = [
        F.count_if(is_invalid_quantity(qty.column, qty.unit)).alias(qty.column)
        for qty in quantities
    ]
    invalid_counts = {
        column: count
        for column, count in records.agg(*count_exprs).first().asDict().items()
        if count
    }
    if invalid_counts:
        raise DataQualityError("unreadable quantities", invalid_counts)


def with_parsed_quantities(
    records: DataFrame, quantities: Iterable[Quantity], strict: bool = False
) -> DataFrame:
    """Parse each quantity into a new float column. Unparseable values become null, or raise if ``strict``."""
    quantities = tuple(quantities)
    if strict:
        validate_quantities(records, quantities)
    return records.withColumns(
        {qty.figure_column: parse_quantity(qty.column, qty.unit) for qty in quantities}
    )


def select_valid_measures(
    records: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Select ``keep`` and the quantity ``columns`` parsed as doubles. Non-finite or non-positive values become null."""
    measures = F.struct(
        *(
            parse_quantity(column, UNITS[column], "double").alias(column)
            for column in columns
        )
    )
    parsed = records.select(*keep, evaluate_once(measures).alias("figures")).select(
        *keep, "figures.*"
    )
    # Spark orders NaN above infinity, so the upper bound excludes it too.
    valid_exprs = (
        f"if({column} > 0 AND {column} < double('inf'), {column}, NULL) AS {column}"
        for column in columns
    )
    return parsed.selectExpr(*keep, *valid_exprs)


def normalize(records: DataFrame, strict: bool = False) -> DataFrame:
    """Apply the core transform: cast ``year`` to int and add ``dry_weight_kg`` and ``total_weight_kg``."""
    return with_parsed_quantities(with_integer_year(records), WEIGHTS, strict)


def union_batches(batches: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union batches by column name, keeping duplicates and recording each row's batch in ``source_column``.

    Missing columns are filled with null. A column that is a string in any batch is cast to string in all, since Spark
    would otherwise coerce the strings to the other type and lose incompatible values. Numeric types widen as usual.
    """
    string_columns = {
        name
        for batch in batches.values()
        for name, data_type in batch.dtypes
        if data_type == "string"
    }

    def align_batch(source: str, batch: DataFrame) -> DataFrame:
        columns_to_cast = [
            name
            for name, data_type in batch.dtypes
            if name in string_columns and data_type != "string"
        ]
        aligned = batch.withColumns(
            {name: F.col(quoted(name)).cast("string") for name in columns_to_cast}
        )
        return aligned.select(F.lit(source).alias(source_column), "*")

    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True),
        (align_batch(source, batch) for source, batch in batches.items()),
    )
