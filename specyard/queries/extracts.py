"""Queries that replay the extract from the request log or report on that log."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specyard.operators import responses
from specyard.operators.json_records import explode_json_arrays
from specyard.plans.extract import (
    ResponseJournal,
    ExtractPlan,
    fetch_pending_responses,
    extract,
    extract_unless_staged,
)
from specyard.plans.flows import append_flow, overwrite_flow
from specyard.queries.workspace import Workspace
from specyard.reports import requests
from specyard.schemas import REQUEST_KEY, SPEC_COLUMNS
from specyard.session import create_small_dataframe
from specyard.sources.service import ReplayService
from specyard.sources.tables import read_table
from specyard.stages import RawStage


def _build_replay_plan(workspace: Workspace, answer: str = "newest") -> ExtractPlan:
    """Build an extract plan for all listed makes that replays logged responses instead of calling the API."""
    return ExtractPlan(
        workspace.read("manufacturers"),
        ReplayService(workspace.read("api_responses"), answer),
    )


def parameter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request parameters for a full extract: every combination of listed make and model year."""
    return responses.build_parameter_grid(read_table(spark, data_dir, "manufacturers"))


def extract_to_raw_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract and read back the published raw stage."""
    workspace = Workspace(spark, data_dir)
    result = extract(
        _build_replay_plan(workspace), workspace.path("raw"), workspace.quarantine
    )
    records_df = explode_json_arrays(
        RawStage(spark, result.location).read_files(), "content", keep=()
    )
    return records_df.filter("readable").select(*SPEC_COLUMNS)


def cached_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for three runs: an initial extract, a cache hit despite newer responses, and a forced refresh."""
    workspace = Workspace(spark, data_dir)
    runs = [
        extract_unless_staged(
            _build_replay_plan(workspace, replay_mode),
            workspace.path("raw"),
            workspace.quarantine,
            refresh,
        )
        for replay_mode, refresh in (
            ("oldest", False),
            ("newest", False),
            ("newest", True),
        )
    ]
    return create_small_dataframe(
        spark,
        [
            (
                run_no,
                run.cache_hit,
                run.requests,
                run.failed_requests,
                run.staged_records,
            )
            for run_no, run in enumerate(runs, 1)
        ],
        "run_no int, cache_hit boolean, requests bigint, failed_requests bigint, staged_records bigint",
    )


def resume_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an extract stopped after half of the years and return request and record counts per make and year."""
    workspace = Workspace(spark, data_dir)
    journal = ResponseJournal(RawStage(spark, workspace.path("raw")))
    fetch_pending_responses(
        replace(_build_replay_plan(workspace, "oldest"), years=range(2015, 2019)),
        journal,
    )
    extract(_build_replay_plan(workspace), workspace.path("raw"), workspace.quarantine)
    return (
        journal.read()
        .groupBy(*REQUEST_KEY)
        .agg(
            F.expr("int(count(1)) AS requests"),
            F.expr("max(if(record_count IS NULL, NULL, pass_no)) AS answered_in"),
            F.expr("coalesce(sum(record_count), 0) AS staged_records"),
        )
    )


def extract_and_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the append flow twice and return the narrow table, which then contains every record twice."""
    workspace = Workspace(spark, data_dir)
    table = workspace.catalog_table("narrow_specs")
    for _ in range(2):
        append_flow(
            _build_replay_plan(workspace),
            workspace.path("raw"),
            table,
            workspace.quarantine,
        )
    return table.read()


def staged_overwrite_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the overwrite flow from the extract through the raw and typed stages and return the wide table."""
    workspace = Workspace(spark, data_dir)
    table = workspace.catalog_table("wide_specs")
    overwrite_flow(
        _build_replay_plan(workspace),
        workspace.path("raw"),
        workspace.path("typed"),
        table,
        workspace.quarantine,
    )
    return table.read()


def drop_empty_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged responses that contain records, with their record counts."""
    non_empty_df = responses.drop_empty_responses(
        read_table(spark, data_dir, "api_responses", spread=True)
    )
    return non_empty_df.select("response_id", *REQUEST_KEY, "record_count")


def flatten_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the request log to one row per record, with its response ID and request parameters for lineage."""
    return responses.flatten_responses(read_table(spark, data_dir, "api_responses"))


def failed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every failed request with its parameters and failure reason."""
    return responses.get_failed_responses(
        read_table(spark, data_dir, "api_responses", spread=True)
    )


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which makes and years were never requested, failed, returned no records or hit the API result limit."""
    responses_df = read_table(spark, data_dir, "api_responses", spread=True)
    return requests.compute_coverage(
        read_table(spark, data_dir, "manufacturers"), responses_df
    )


def extract_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize requests, retries, failures, records and latency per run, and flag runs that exceeded the time limit."""
    responses_df = read_table(spark, data_dir, "api_responses", spread=True)
    return requests.summarize_runs(
        read_table(spark, data_dir, "extract_runs"), responses_df
    )


def monthly_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily request counts against the monthly quota, including how many returned unchanged responses."""
    return requests.compute_quota_usage(read_table(spark, data_dir, "api_responses"))


def refresh_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule the full request grid, stalest first, in monthly batches that fit the quota."""
    responses_df = read_table(spark, data_dir, "api_responses", spread=True)
    return requests.build_refresh_queue(
        read_table(spark, data_dir, "manufacturers"), responses_df
    )
