"""Queries that cast, parse, repair and validate values in the landed records."""

from pyspark.sql import DataFrame, SparkSession

from specyard.functions.components import extract_component_specs
from specyard.functions.figures import extract_engine_specs
from specyard.operators import conform
from specyard.reports import catalog, quality, weights
from specyard.schemas import (
    NARROW_COLUMNS,
    NARROW_OPTIONAL_COLUMNS,
    QUANTITIES,
    SPEC_COLUMNS,
    WEIGHT_COLUMNS,
    WEIGHTS,
    WIDE_TABLE,
)
from specyard.sources.tables import read_table


def normalize_specs(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return all landed records with the year cast to an integer and both weights parsed as kilograms."""
    return conform.normalize(
        read_table(spark, data_dir, "spec_records").select("record_id", *SPEC_COLUMNS),
        strict,
    )


def cast_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw year string and its integer value."""
    years_df = read_table(spark, data_dir, "spec_records").selectExpr(
        "record_id", "year AS year_text", "year"
    )
    return conform.with_integer_year(years_df)


def parse_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw dry and total weight strings and their values in kilograms."""
    raw_weights_df = read_table(spark, data_dir, "spec_records").select(
        "record_id", *WEIGHT_COLUMNS
    )
    return conform.with_parsed_quantities(raw_weights_df, WEIGHTS)


def project_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the narrow table onto the wide table's schema, filling missing columns with null."""
    return conform.project_to_schema(
        read_table(spark, data_dir, "narrow_specs"), WIDE_TABLE.schema
    )


def empty_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the narrow columns of each landed record, replacing empty strings with null in optional columns."""
    records_df = read_table(spark, data_dir, "spec_records").select(
        "record_id", *NARROW_COLUMNS
    )
    return conform.empty_to_null(records_df, NARROW_OPTIONAL_COLUMNS)


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the narrow table and the landed records by column name."""
    batches = {
        name: read_table(spark, data_dir, name)
        for name in ("narrow_specs", "spec_records")
    }
    return conform.union_batches(batches, "source_table").select(
        "source_table", "record_id", *SPEC_COLUMNS
    )


def parse_all_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the metric value from every column that has a unit."""
    parsed_df = conform.with_parsed_quantities(
        read_table(spark, data_dir, "spec_records", spread=True), QUANTITIES
    )
    return parsed_df.select(
        "record_id", *(quantity.figure_column for quantity in QUANTITIES)
    )


def parse_engine_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse power in kilowatts, engine speeds, bore, stroke and compression ratio from each record."""
    spec_exprs = extract_engine_specs()
    return (
        read_table(spark, data_dir, "spec_records", spread=True)
        .withColumns(spec_exprs)
        .select("record_id", *spec_exprs)
    )


def parse_tire_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the width, aspect ratio and rim size of each front and rear tire."""
    return catalog.extract_tire_sizes(
        read_table(spark, data_dir, "spec_records", spread=True)
    )


def standardize_component_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse brake, suspension, frame, cooling and fuel system descriptions into categorical and numeric columns."""
    spec_exprs = extract_component_specs()
    return (
        read_table(spark, data_dir, "spec_records", spread=True)
        .withColumns(spec_exprs)
        .select("record_id", *spec_exprs)
    )


def repair_unreadable_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover kilogram values from weight strings that the standard parser rejects."""
    return weights.repair_unreadable(read_table(spark, data_dir, "spec_records"))


def fill_missing_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's dry and total weights, imputing one from the other when only one is published."""
    return weights.fill_missing(read_table(spark, data_dir, "spec_records"))


def plausible_weight_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the plausible dry weight range per type by iteratively removing outliers until none remain."""
    return weights.compute_plausible_ranges(read_table(spark, data_dir, "spec_records"))


def unloadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that would become null in the year cast, fail weight parsing or overflow a text column."""
    return quality.find_unloadable(read_table(spark, data_dir, "spec_records"))


def unit_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find metric values that are inconsistent with their parenthesized imperial equivalents."""
    return quality.find_unit_mismatches(
        read_table(spark, data_dir, "spec_records", spread=True)
    )


def conflicting_model_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (make, model, year) keys with conflicting records within a single run."""
    return quality.find_conflicts(read_table(spark, data_dir, "spec_records"))
