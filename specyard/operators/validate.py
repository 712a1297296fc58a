"""Validate that records contain the values required by the warehouse."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specyard.errors import DataQualityError
from specyard.functions.numbers import cast_integer
from specyard.functions.text import concat_matching_names
from specyard.schemas import REQUIRED_COLUMNS


def _required_values() -> dict[str, Column | str]:
    """Map each required column to the value the warehouse would load. A non-numeric year is treated as missing."""
    return {
        column: cast_integer(column) if column == "year" else column
        for column in REQUIRED_COLUMNS
    }


def is_complete() -> Column:
    """Check whether a raw string record has all required values. ``''`` is valid for make, model and type."""
    return reduce(and_, map(F.isnotnull, _required_values().values()))


def missing_columns() -> Column:
    """Return the comma-separated names of a record's missing required columns."""
    return concat_matching_names(
        {column: F.isnull(value) for column, value in _required_values().items()}
    )


def missing_reason() -> Column:
    """Why an incomplete record is set aside, such as ``missing:make,year``."""
    return F.concat(F.lit("missing:"), missing_columns())


def split_complete(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into complete rows and rejected rows with a ``reason``. Both retain their raw string values."""
    is_valid = is_complete()
    return records.filter(is_valid), records.filter(~is_valid).withColumn(
        "reason", missing_reason()
    )


def split_exploded(
    records: DataFrame, malformed_reason: Column
) -> tuple[DataFrame, DataFrame]:
    """Apply :func:`split_complete` to exploded JSON arrays, rejecting malformed input with ``malformed_reason``."""
    accepted, rejected = split_complete(records)
    reason = F.when(F.col("readable"), F.col("reason")).otherwise(malformed_reason)
    return accepted.drop("readable"), rejected.withColumn("reason", reason).drop(
        "readable"
    )


def require_complete(records: DataFrame) -> None:
    """Raise ``DataQualityError`` with per-column counts if any record is missing a required value."""
    null_count_exprs = [
        F.count_if(F.isnull(value)).alias(column)
        for column, value in _required_values().items()
    ]
    null_counts = {
        column: count
        for column, count in records.agg(*null_count_exprs).first().asDict().items()
        if count
    }
    if null_counts:
        raise DataQualityError("required values are missing", null_counts)
