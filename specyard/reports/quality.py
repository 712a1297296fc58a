"""Data quality checks for values and records that a load would drop, reject or accept despite being incorrect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specyard.functions.figures import DECIMAL_PATTERN
from specyard.functions.numbers import cast_integer, is_invalid_quantity
from specyard.functions.text import matches
from specyard.operators.conform import filter_valid_model_years
from specyard.operators.groups import find_duplicates_by_key, varying_columns
from specyard.operators.profile import unpivot_non_null
from specyard.schemas import (
    CONTENT_COLUMNS,
    LENGTHS,
    MODEL_YEAR_KEY,
    SPEC_COLUMNS,
    UNITS,
    WEIGHT_COLUMNS,
)

# The warehouse's default size for a text column declared without a length.
TEXT_COLUMN_BYTES = 256

# The unit of each column's parenthesized value, and the conversion factor from the metric unit.
SECONDARY_UNITS = {
    **dict.fromkeys(WEIGHT_COLUMNS, ("pounds", 2.20462)),
    "displacement": ("cubic inches", 0.0610237),
    "top_speed": ("mph", 0.621371),
    "fuel_capacity": ("US gallons", 0.264172),
    **dict.fromkeys((length.column for length in LENGTHS), ("inches", 0.0393701)),
}


def find_unloadable(
    records: DataFrame, max_bytes: int = TEXT_COLUMN_BYTES
) -> DataFrame:
    """Return one row per invalid value and ``problem``: ``bad_year``, ``bad_weight`` or ``too_long`` for a text column."""
    column_name = F.col("column_name")
    failure_conditions = {
        "bad_year": (column_name == "year") & cast_integer("value").isNull(),
        "bad_weight": column_name.isin(*WEIGHT_COLUMNS)
        & is_invalid_quantity("value", "kg"),
        "too_long": (F.octet_length("value") > max_bytes) & (column_name != "year"),
    }
    violations = [
        F.when(condition, problem) for problem, condition in failure_conditions.items()
    ]
    invalid_values = unpivot_non_null(records, SPEC_COLUMNS, keep=["record_id"]).filter(
        F.coalesce(*violations).isNotNull()
    )
    return invalid_values.select(
        "record_id",
        "column_name",
        F.explode(F.array(*violations)).alias("problem"),
        F.col("value").alias("raw_text"),
        F.octet_length("value").alias("size_bytes"),
    ).filter("problem IS NOT NULL")


def find_unit_mismatches(
    records: DataFrame, abs_tol: float = 0.1, rel_tol: float = 0.01
) -> DataFrame:
    """Find secondary-unit values that differ from the converted metric value by more than ``abs_tol + rel_tol * expected``."""

    def build_measurement_struct(
        column: str, secondary_unit: str, factor: float
    ) -> Column:
        is_well_formed = matches(
            column,
            rf"^\s*+{DECIMAL_PATTERN} {UNITS[column]} \({DECIMAL_PATTERN} {secondary_unit}\)\s*+\z",
        )
        return F.struct(
            F.lit(column),
            F.lit(UNITS[column]),
            F.lit(factor),
            F.when(is_well_formed, F.col(column)),
        )

    measurements = F.array(
        *(
            build_measurement_struct(column, *conversion)
            for column, conversion in SECONDARY_UNITS.items()
        )
    )
    return (
        records.select(
            "record_id",
            F.inline(measurements).alias("column_name", "unit", "factor", "text"),
        )
        .selectExpr(
            "record_id",
            "column_name",
            "double(substring_index(text, unit, 1)) AS metric_value",
            "double(substring_index(substring_index(text, '(', -1), ' ', 1)) AS stated_value",
            "metric_value * factor AS expected_value",
        )
        .filter(
            F.expr("abs(stated_value - expected_value)")
            > abs_tol + rel_tol * F.col("expected_value")
        )
    )


def find_conflicts(records: DataFrame) -> DataFrame:
    """Find model years with conflicting records within a run, and list the columns that differ."""
    group_keys = ["run_id", *MODEL_YEAR_KEY]
    # Nearly all groups have a single record, so filter to duplicate keys before comparing the 38 content columns.
    duplicates = find_duplicates_by_key(
        filter_valid_model_years(records), group_keys, "record_id"
    )
    versions = duplicates.groupBy(*group_keys, *CONTENT_COLUMNS).count()
    return (
        versions.groupBy(*group_keys)
        .agg(
            F.sum("count").alias("record_count"),
            F.expr("count(1) AS version_count"),
            varying_columns(CONTENT_COLUMNS).alias("differing_columns"),
        )
        .filter("version_count > 1")
    )
