"""Read landed tables (``<data_dir>/<name>.parquet``, either a file or a folder) with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from specyard.schemas import NARROW_OPTIONAL_COLUMNS, SPEC_COLUMNS
from specyard.session import count_task_slots
from specyard.storage import files

# Maximum input size per micro-batch while a stream processes its backlog.
BYTES_PER_BATCH = 64 * 2**30


def _string_columns_ddl(columns: tuple[str, ...]) -> str:
    return ", ".join(f"{column} string" for column in columns)


SCHEMAS = {
    # Records landed by all runs, with spec values as unparsed strings.
    "spec_records": f"record_id bigint, run_id bigint, fetched_at timestamp, {_string_columns_ddl(SPEC_COLUMNS)}",
    # The manually maintained list of makes to request.
    "manufacturers": "make string",
    # The request log. Rows with the same response_id are duplicates.
    "api_responses": (
        "response_id bigint, run_id bigint, make string, year int, attempt int, requested_at timestamp,"
        " elapsed_ms int, status int, body string"
    ),
    # The archived raw stage, one row per file.
    "raw_files": "file_id bigint, run_id bigint, file_path string, written_at timestamp, content string",
    # Records delivered as JSON Lines, one row per line. Rows with the same line_id are duplicates.
    "record_lines": "line_id bigint, run_id bigint, fetched_at timestamp, payload string",
    # The narrow warehouse table, populated by earlier appends.
    "narrow_specs": f"make string, model string, year int, type string, {_string_columns_ddl(NARROW_OPTIONAL_COLUMNS)}",
    # One row per extract run.
    "extract_runs": "run_id bigint, started_at timestamp, ended_at timestamp, run_state string",
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a landed table.

    Set ``spread`` for expensive per-row work such as parsing. Parquet only splits at row group boundaries, so this
    repartitions a table that has far fewer row groups than there are cores. It never shuffles a large table.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return (
        df.repartition(count_task_slots(spark))
        if spread and _is_underpartitioned(df)
        else df
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a landed table as a stream, including files that are added later."""
    # A file source requires a folder or a glob. This glob matches the table whether it is a file or a folder.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    stream = (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", BYTES_PER_BATCH)
        .parquet(pattern)
    )
    if spread and _is_underpartitioned(read_table(spark, data_dir, name)):
        return stream.repartition(count_task_slots(spark))
    return stream


def _is_underpartitioned(df: DataFrame) -> bool:
    spark = df.sparkSession
    min_row_groups = count_task_slots(spark) // 2
    row_group_count = 0
    for path in files.iter_input_files(df):
        row_group_count += files.count_row_groups(spark, path)
        if row_group_count >= min_row_groups:
            return False
    return True
