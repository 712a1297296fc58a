"""Readers for JSON array files (one array per file) and JSON Lines files (one record per line).

Both read raw text and parse it strictly. Spark's built-in JSON reader silently accepts an error object as a record,
treats JSON Lines as a single-record file, and skips empty files.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specyard.functions.strict_json import json_record_texts
from specyard.operators.json_records import (
    MAX_COLUMNS,
    explode_json_lines,
    records_to_table,
)
from specyard.schemas import SPEC_COLUMNS
from specyard.storage import files
from specyard.storage.scratch import materialize

UNREADABLE_FILE = "unreadable_file"

_FROM_FOLDER = "from_folder"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_whole_files(
    spark: SparkSession, path: str, include_empty: bool = True
) -> DataFrame:
    """Read a file, or a directory recursively, as one (``file_path``, ``content``) row per file.

    Spark schedules no tasks for zero-byte files. ``include_empty`` adds them from the scan's existing file listing.
    """
    scan_df = spark.read.load(
        path, "binaryFile", _FILE_SCHEMA, recursiveFileLookup=True
    )
    contents_df = scan_df.selectExpr(
        "_metadata.file_path", "string(content) AS content"
    )
    return (
        _with_empty_files(contents_df, files.get_input_files_df(scan_df))
        if include_empty
        else contents_df
    )


def _with_empty_files(contents_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Add an empty-content row for each ``uri`` in ``listing_df`` missing from ``contents_df``, comparing paths only."""
    normalized_df = listing_df.selectExpr(
        "regexp_replace(uri, '^([^:/]+):///', '$1:/') AS file_path", "'' AS content"
    )
    return contents_df.union(
        normalized_df.join(contents_df.select("file_path"), "file_path", "left_anti")
    )


def stream_whole_files(
    spark: SparkSession, input_dir: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the files that land in ``input_dir`` as (``file_id``, ``file_path``, ``content``) rows.

    Zero-byte files produce no rows until the micro-batch is passed through :func:`add_empty_files_to_batch`.
    """
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    content = (
        F.col("content").cast("string").alias("content", metadata={_FROM_FOLDER: True})
    )
    return _with_file_ids(
        reader.load(input_dir, "binaryFile", _FILE_SCHEMA).select(
            "_metadata.file_path", content
        )
    )


def add_empty_files_to_batch(
    batch_df: DataFrame, batch_id: int, checkpoint_dir: str
) -> DataFrame:
    """Add the empty files recorded in the stream's checkpoint to a :func:`stream_whole_files` micro-batch.

    Batches from any other stream are returned unchanged.
    """
    if _FROM_FOLDER not in batch_df.schema["content"].metadata:
        return batch_df
    spark = batch_df.sparkSession

    def read_end_offset(micro_batch_id: int) -> int:
        offset_log = files.read_text(
            spark, f"{checkpoint_dir}/offsets/{micro_batch_id}"
        )
        return json.loads(offset_log.splitlines()[-1])["logOffset"] + 1

    log_offsets = range(
        read_end_offset(batch_id - 1) if batch_id else 0, read_end_offset(batch_id)
    )
    log_paths = [
        f"{checkpoint_dir}/sources/0/{{{offset},{offset}.compact}}"
        for offset in log_offsets
    ]
    listing_df = spark.read.json(log_paths, "path string, batchId bigint").filter(
        f"batchId >= {log_offsets.start}"
    )
    return _with_file_ids(
        _with_empty_files(
            batch_df.drop("file_id"), listing_df.selectExpr("path AS uri").distinct()
        )
    )


def _with_file_ids(contents_df: DataFrame) -> DataFrame:
    return contents_df.selectExpr("xxhash64(file_path) AS file_id", "*")


def split_into_records(files_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse JSON array files once, returning each full ``record`` as compact JSON and a report of unreadable files."""
    record_texts = F.coalesce(json_record_texts("content"), F.lit([None]))
    exploded_df = materialize(
        files_df.select("file_path", F.explode(record_texts).alias("record"))
    )
    return exploded_df.filter("record IS NOT NULL").select("record"), report_unreadable(
        exploded_df.filter("record IS NULL")
    )


def report_unreadable(unreadable_df: DataFrame) -> DataFrame:
    """Return the ``file_path`` and a rejection ``reason`` for files that are not a JSON array of objects."""
    return unreadable_df.select("file_path", F.lit(UNREADABLE_FILE).alias("reason"))


def scan_array_files(
    files_df: DataFrame,
    declared_columns: Sequence[str] = (),
    max_columns: int = MAX_COLUMNS,
) -> tuple[DataFrame, DataFrame]:
    """Return the records, with a string column per declared or discovered key, and a report of unreadable files."""
    records_df, unreadable_df = split_into_records(files_df)
    return (
        records_to_table(
            records_df, "record", declared=declared_columns, max_columns=max_columns
        ),
        unreadable_df,
    )


def scan_json_lines(
    spark: SparkSession, path: str, columns: Sequence[str] = SPEC_COLUMNS
) -> DataFrame:
    """Read JSON Lines files into string ``columns``. A malformed line produces a row with only ``corrupt_line`` set."""
    return explode_json_lines(spark.read.text(path, lineSep="\n"), "value", columns)
