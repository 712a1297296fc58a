"""Queries that profile the landed records with counts, samples and approximate statistics."""

from pyspark.sql import DataFrame, SparkSession

from specyard.operators import profile
from specyard.operators.conform import union_batches, with_parsed_quantities
from specyard.plans.maintain import update_run_summaries
from specyard.queries.workspace import Workspace
from specyard.reports import estimates
from specyard.schemas import SPEC_COLUMNS, UNITS, WEIGHT_COLUMNS, WEIGHTS
from specyard.sources.tables import read_table

# String columns that contain numeric values.
NUMERIC_TEXT_COLUMNS = (
    "year",
    *UNITS,
    "bore_stroke",
    "compression",
    "front_tire",
    "rear_tire",
)

# Row positions used to manually spot-check weight parsing.
SPOT_CHECK_POSITIONS = (0, 1, 555, 749)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed records."""
    return profile.count_rows(read_table(spark, data_dir, "spec_records"))


def distinct_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct rows in the narrow table."""
    return profile.count_duplicates(read_table(spark, data_dir, "narrow_specs")).select(
        "distinct_rows"
    )


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, distinct and duplicate rows in the landed records and in the narrow table."""
    counts_by_table = {
        "spec_records": profile.count_duplicates(
            read_table(spark, data_dir, "spec_records").select(*SPEC_COLUMNS)
        ),
        "narrow_specs": profile.count_duplicates(
            read_table(spark, data_dir, "narrow_specs")
        ),
    }
    return union_batches(counts_by_table, "table_name")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the landed records: type, maximum length, and non-null, null, empty and distinct counts."""
    return profile.profile_columns(read_table(spark, data_dir, "spec_records"))


def value_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the value formats that a parser must handle in each numeric text column."""
    return profile.profile_formats(
        read_table(spark, data_dir, "spec_records"), NUMERIC_TEXT_COLUMNS
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first few landed records by ``record_id``."""
    return profile.preview(read_table(spark, data_dir, "spec_records"), ["record_id"])


def preview_rows(spark: SparkSession, data_dir: str, limit: int = 1) -> DataFrame:
    """Return the first ``limit`` landed records, unpivoted to one row per column with untruncated values."""
    preview_df = profile.preview(
        read_table(spark, data_dir, "spec_records"), ["record_id"], limit
    )
    return profile.unpivot_as_text(preview_df, SPEC_COLUMNS, keep=["record_id"])


def rows_at_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed weights of the records at the spot-check positions."""
    records_df = read_table(spark, data_dir, "spec_records").select(
        "record_id", "make", "model", *WEIGHT_COLUMNS
    )
    return with_parsed_quantities(
        profile.get_rows_at_positions(records_df, ["record_id"], SPOT_CHECK_POSITIONS),
        WEIGHTS,
    )


def row_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the middle record of the table, whose offset is too large for a top-k query."""
    records_df = read_table(spark, data_dir, "spec_records").select(
        "record_id", "make", "model", "year"
    )
    return profile.get_rows_at_positions(
        records_df, ["record_id"], [records_df.count() // 2]
    )


def review_sample(
    spark: SparkSession, data_dir: str, size: int = 50, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample, stratified by type, for manual review of parsed weights."""
    records_df = read_table(spark, data_dir, "spec_records").select(
        "record_id", "type", *WEIGHT_COLUMNS
    )
    sample_df = with_parsed_quantities(
        profile.sample_per_group(records_df, ["type"], "record_id", size, seed), WEIGHTS
    )
    return sample_df.selectExpr("* EXCEPT (group_size)", "group_size AS type_records")


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each column, per run and overall."""
    return estimates.estimate_column_cardinality(
        read_table(spark, data_dir, "spec_records")
    )


def approx_distinct_rows_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duplicate and new distinct rows for each run from compact, persisted run summaries."""
    workspace = Workspace(spark, data_dir)
    summary_table = workspace.catalog_table("run_summaries")
    update_run_summaries(workspace.read("spec_records"), summary_table)
    return estimates.estimate_growth(summary_table.read())


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of dry and total weight for each type."""
    return estimates.estimate_weight_quantiles(
        read_table(spark, data_dir, "spec_records")
    )


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent values in each column, such as placeholders and high-volume makes."""
    return estimates.find_frequent_values(read_table(spark, data_dir, "spec_records"))
