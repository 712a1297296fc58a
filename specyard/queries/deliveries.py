"""Queries over the ingested JSON array files and JSON Lines data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specyard.functions.strict_json import (
    parse_json_record,
    json_record_keys,
    parse_json_records,
)
from specyard.operators.json_records import explode_json_arrays, unpivot_table
from specyard.plans import transform
from specyard.queries.workspace import Workspace
from specyard.reports import deliveries
from specyard.schemas import MODEL_YEAR_KEY, SPEC_COLUMNS
from specyard.sources.json_files import scan_array_files
from specyard.sources.tables import read_table
from specyard.stages import RawStage, TypedStage


def json_array_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw stage with one column per JSON key and count the non-null values in each column."""
    records_df, _ = scan_array_files(
        RawStage(spark, Workspace(spark, data_dir).raw_stage()).read_files()
    )
    return (
        unpivot_table(records_df)
        .groupBy("column_name")
        .agg(F.expr("count(1) AS non_null_count"))
    )


def json_array_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines that are valid JSON objects to a raw stage as JSON array files and read them back."""
    workspace = Workspace(spark, data_dir)
    stage = RawStage(spark, workspace.path("raw"))
    stage.write(
        workspace.read("record_lines")
        .filter(parse_json_record("payload", ()).isNotNull())
        .selectExpr("payload AS record")
    )
    return (
        explode_json_arrays(stage.read_files(), "content", keep=())
        .filter("readable")
        .select(*SPEC_COLUMNS)
    )


def json_lines_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read JSON Lines files with the declared schema. Corrupt lines are quarantined and also kept in the result."""
    workspace = Workspace(spark, data_dir)
    workspace.read("record_lines", spread=True).select("payload").write.text(
        workspace.path("lines")
    )
    return transform.read_json_lines(
        spark, workspace.path("lines"), workspace.quarantine
    )


def transform_to_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the raw stage into the typed stage and read the result back."""
    workspace = Workspace(spark, data_dir)
    transform.transform_stage(
        spark, workspace.raw_stage(), workspace.path("typed"), workspace.quarantine
    )
    return TypedStage(spark, workspace.path("typed")).read()


def compact_raw_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw stage into files of bounded size and return each record's new file name and key count."""
    workspace = Workspace(spark, data_dir)
    transform.compact_stage(
        spark,
        workspace.raw_stage(),
        workspace.path("compact"),
        workspace.quarantine,
        records_per_file=1_000,
    )
    records_with_keys = F.arrays_zip(
        parse_json_records("content", MODEL_YEAR_KEY), json_record_keys("content")
    )
    return (
        RawStage(spark, workspace.path("compact"))
        .read_files()
        .select("file_path", F.inline(records_with_keys).alias("record", "keys"))
        .selectExpr(
            "substring_index(file_path, '/', -1) AS file_name",
            "record.*",
            "size(keys) AS key_count",
        )
    )


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unreadable, empty and duplicate raw stage files, and report record and key counts."""
    return deliveries.audit_files(read_table(spark, data_dir, "raw_files", spread=True))


def records_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the JSON Lines records to a table with one column per key and return the table unpivoted."""
    workspace = Workspace(spark, data_dir)
    return unpivot_table(
        transform.publish_with_inferred_schema(
            workspace.read("record_lines"), workspace.path("all_keys")
        )
    )


def derive_table_definition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a schema from the JSON Lines records, create the table, and return its column definitions."""
    workspace = Workspace(spark, data_dir)
    columns_df = deliveries.describe_keys(workspace.read("record_lines"))
    definition = deliveries.to_table_definition(columns_df)
    if definition.columns:
        workspace.catalog_table("derived").create_if_absent(definition)
    return columns_df


def key_coverage_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each JSON key's fill rate per make and whether the warehouse tables would drop the key."""
    return deliveries.compute_key_coverage(read_table(spark, data_dir, "record_lines"))


def schema_drift_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys that were added, were removed or changed JSON type between consecutive runs."""
    return deliveries.detect_schema_drift(read_table(spark, data_dir, "record_lines"))
