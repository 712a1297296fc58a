"""File-to-file transformation jobs that leave their input unchanged."""

from pyspark.sql import DataFrame, SparkSession

from specyard.errors import ConfigurationError
from specyard.operators.conform import normalize
from specyard.operators.json_records import (
    MAX_COLUMNS,
    explode_json_arrays,
    records_to_table,
)
from specyard.schemas import SPEC_COLUMNS
from specyard.sinks.json_files import RECORDS_PER_FILE
from specyard.sinks.quarantine import Quarantine
from specyard.sources.json_files import (
    report_unreadable,
    scan_json_lines,
    split_into_records,
)
from specyard.stages import RawStage, TypedStage
from specyard.storage import files
from specyard.storage.scratch import materialize
from specyard.storage.versions import VersionedFolder


def _require_target_outside_source(
    spark: SparkSession, source: str, target: str
) -> None:
    if f"{files.qualify_path(spark, target)}/".startswith(
        f"{files.qualify_path(spark, source)}/"
    ):
        raise ConfigurationError(
            f"writing to {target} would change the input at {source}"
        )


def transform_stage(
    spark: SparkSession, raw_location: str, typed_location: str, quarantine: Quarantine
) -> int:
    """Cast the year and parse the weights of every raw stage record, then overwrite the typed stage.

    Unreadable files are reported to the quarantine. In strict mode, unreadable files or weights fail the job.
    """
    _require_target_outside_source(spark, raw_location, typed_location)
    parsed_df = materialize(
        explode_json_arrays(
            RawStage(spark, raw_location).read_files(), "content", ["file_path"]
        )
    )
    quarantine.put("transform", report_unreadable(parsed_df.filter("NOT readable")))
    records_df = parsed_df.filter("readable").select(*SPEC_COLUMNS)
    return TypedStage(spark, typed_location).write(
        normalize(records_df, quarantine.strict)
    )


def compact_stage(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: Quarantine,
    records_per_file: int = RECORDS_PER_FILE,
) -> int:
    """Compact a raw stage of unevenly sized files into one whose files average at least half ``records_per_file``."""
    _require_target_outside_source(spark, source, target)
    records_df, unreadable_df = split_into_records(RawStage(spark, source).read_files())
    quarantine.put("compact", unreadable_df)
    # Each task can leave one partially filled file, so limit the partition count based on the number of full files.
    num_partitions = records_df.count() // records_per_file + 1
    return RawStage(spark, target).write(
        records_df.coalesce(num_partitions), records_per_file
    )


def read_json_lines(
    spark: SparkSession, path: str, quarantine: Quarantine
) -> DataFrame:
    """Return the records and corrupt lines from a JSON Lines directory. Corrupt lines are also quarantined."""
    parsed_df = materialize(scan_json_lines(spark, path))
    corrupt_df = parsed_df.filter("corrupt_line IS NOT NULL")
    quarantine.put(
        "scan", corrupt_df.selectExpr("corrupt_line", "'damaged_line' AS reason")
    )
    return parsed_df


def publish_with_inferred_schema(
    lines_df: DataFrame, location: str, max_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Infer one column per JSON key in ``lines_df``, overwrite the table at ``location`` and read it back."""
    spark = lines_df.sparkSession
    distinct_df = lines_df.select("line_id", "payload").distinct()
    table_df = records_to_table(
        distinct_df, "payload", keep=["line_id"], max_columns=max_columns
    )
    with VersionedFolder(spark, location).publish() as version:
        table_df.write.parquet(version.folder)
    return spark.read.parquet(version.folder)
