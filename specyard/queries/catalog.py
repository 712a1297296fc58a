"""Catalog queries: current and historical records, name standardization, competitor matching and predictions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specyard.models import dry_weight, machine_type, segments
from specyard.operators import history
from specyard.operators.conform import filter_valid_model_years
from specyard.queries.workspace import Workspace
from specyard.reports import catalog, names
from specyard.sources.tables import read_table

AS_OF_TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)

# Evaluate ML models on the latest model year, which best represents the records they will see at inference time.
HELD_OUT_YEAR = "2022"


def catalog_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF_TIMESTAMP
) -> DataFrame:
    """Return the expected point-in-time snapshot of the wide table, for auditing or rolling back a load."""
    runs_df = read_table(spark, data_dir, "extract_runs")
    return catalog.get_snapshot_as_of(
        read_table(spark, data_dir, "spec_records"), runs_df, as_of
    )


def cap_records_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 30 records (the extract limit) per make and year, with each pair's total record count."""
    return catalog.limit_records_per_pair(read_table(spark, data_dir, "spec_records"))


def merge_sparse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each model year's records into one, using the latest non-empty value of each column."""
    return history.coalesce_latest_values(
        filter_valid_model_years(read_table(spark, data_dir, "spec_records"))
    )


def spec_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field values that were filled, removed or changed between consecutive records of a model year."""
    return history.detect_field_changes(
        filter_valid_model_years(read_table(spark, data_dir, "spec_records"))
    )


def weight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current catalog weights by make, type and year, including all subtotals."""
    return catalog.summarize_weights(read_table(spark, data_dir, "spec_records"))


def power_to_weight_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten models by power-to-weight ratio for each type and year."""
    return catalog.rank_by_power_to_weight(read_table(spark, data_dir, "spec_records"))


def model_year_weight_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's change in dry weight between successive model years."""
    return catalog.compute_weight_changes(read_table(spark, data_dir, "spec_records"))


def similar_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar models from other makes for each model year."""
    return catalog.find_nearest_competitors(read_table(spark, data_dir, "spec_records"))


def make_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a make to its canonical form and flag makes missing from the request list."""
    listed_makes_df = read_table(spark, data_dir, "manufacturers")
    return names.standardize_makes(
        read_table(spark, data_dir, "spec_records"), listed_makes_df
    )


def model_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spelling variants and typos of model names, and assign each cluster a canonical name."""
    return names.standardize_models(read_table(spark, data_dir, "spec_records"))


def shared_platform_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rebadged and related models into families connected by shared engines or chassis."""
    return names.find_platform_families(read_table(spark, data_dir, "spec_records"))


def predict_missing_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing types, and score the held-out year for evaluation."""
    workspace = Workspace(spark, data_dir)
    records_df = workspace.read("spec_records", spread=True)
    return machine_type.train_and_fill(
        records_df, F.col("year") == HELD_OUT_YEAR, workspace.path("model")
    )


def predict_missing_dry_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing or invalid dry weights, and score the held-out year for evaluation."""
    workspace = Workspace(spark, data_dir)
    records_df = workspace.read("spec_records", spread=True)
    return dry_weight.train_and_fill(
        records_df, F.col("year") == HELD_OUT_YEAR, workspace.path("model")
    )


def spec_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the current catalog into eight segments by size and performance."""
    workspace = Workspace(spark, data_dir)
    return segments.segment_catalog(
        workspace.read("spec_records"), workspace.path("model")
    )
