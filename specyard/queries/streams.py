"""Queries that run a streaming job over all available data in a landing table and return the job's output table."""

from pyspark.sql import DataFrame, SparkSession

from specyard.sources.tables import stream_table
from specyard.storage.scratch import make_scratch_folder
from specyard.streaming.ingest import (
    DistinctRecords,
    LatestRecords,
    RawFileLoad,
    ResponseIngest,
)
from specyard.streaming.job import StreamJob
from specyard.streaming.monitors import KeyRegistry, OpenFailures, RequestHealth


def _run_stream_job(job_class: type[StreamJob], stream_df: DataFrame) -> DataFrame:
    spark = stream_df.sparkSession
    return job_class(spark, make_scratch_folder(spark, "stream")).catch_up(stream_df)


def stream_response_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream of API responses into the wide table."""
    return _run_stream_job(
        ResponseIngest, stream_table(spark, data_dir, "api_responses")
    )


def stream_raw_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stream of raw files and return the load result for each file."""
    return _run_stream_job(
        RawFileLoad, stream_table(spark, data_dir, "raw_files", spread=True)
    )


def stream_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record for each model year, regardless of arrival order."""
    return _run_stream_job(LatestRecords, stream_table(spark, data_dir, "spec_records"))


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records that were redelivered or fetched by multiple runs."""
    return _run_stream_job(
        DistinctRecords, stream_table(spark, data_dir, "record_lines", spread=True)
    )


def stream_request_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate health metrics for extract requests over five-minute windows."""
    return _run_stream_job(
        RequestHealth, stream_table(spark, data_dir, "api_responses", spread=True)
    )


def stream_open_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the make/year pairs with failed requests since their last successful response."""
    return _run_stream_job(
        OpenFailures, stream_table(spark, data_dir, "api_responses", spread=True)
    )


def stream_key_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a registry of the JSON keys and value types received from the source."""
    return _run_stream_job(KeyRegistry, stream_table(spark, data_dir, "record_lines"))
