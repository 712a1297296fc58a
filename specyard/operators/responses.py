"""Build the request parameter grid, and validate and flatten API responses.

A response is *valid* if its ``status`` is 200 and its ``body`` is a JSON array of objects, possibly empty. APIs can
return error objects or truncated bodies with status 200, and well-formed arrays with status 500, so both are checked.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specyard.functions.evaluation import evaluate_once
from specyard.functions.strict_json import json_record_count
from specyard.operators.json_records import explode_json_arrays
from specyard.schemas import SPEC_COLUMNS

# Default model years to extract.
MODEL_YEARS = range(2015, 2023)

# API limits: requests per calendar month and records per response.
MONTHLY_QUOTA = 50_000
MAX_RECORDS_PER_RESPONSE = 30


def build_parameter_grid(
    makes: DataFrame, years: Iterable[int] = MODEL_YEARS
) -> DataFrame:
    """Return one request row per distinct (``make``, ``year``) combination. Makes are not normalized."""
    distinct_makes = makes.select("make").filter("make IS NOT NULL").distinct()
    return distinct_makes.withColumn(
        "year", F.explode(F.lit(sorted(set(years))).cast("array<int>"))
    )


def successful_response_body() -> Column:
    """Return the response body if the status is 200, otherwise null."""
    return F.expr("if(status = 200, body, NULL)")


def record_count() -> Column:
    """Return the number of records in a valid response, or null for a failed one."""
    return json_record_count(successful_response_body())


def failure_reason() -> Column:
    """Classify a failed response as ``timeout``, ``http_error`` or ``bad_body``."""
    return F.expr(
        "CASE WHEN status IS NULL THEN 'timeout' WHEN status != 200 THEN 'http_error' ELSE 'bad_body' END"
    )


def deduplicate_and_count_records(
    responses: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one row per ``response_id`` with ``columns`` and ``record_count``, without shuffling response bodies."""
    return responses.groupBy("response_id", *columns).agg(
        F.max(record_count()).alias("record_count")
    )


def get_failed_responses(responses: DataFrame) -> DataFrame:
    """Return one row per failed request with its parameters and ``reason``, even if a retry succeeded."""
    counts = deduplicate_and_count_records(
        responses, ["run_id", "make", "year", "attempt", "requested_at", "status"]
    )
    return (
        counts.filter("record_count IS NULL")
        .drop("record_count")
        .withColumn("reason", failure_reason())
    )


def drop_empty_responses(responses: DataFrame) -> DataFrame:
    """Keep valid responses with at least one record and add their ``record_count``."""
    return responses.withColumn("record_count", evaluate_once(record_count())).filter(
        "record_count > 0"
    )


def flatten_responses(
    responses: DataFrame, columns: Sequence[str] = SPEC_COLUMNS
) -> DataFrame:
    """Deduplicate valid responses and explode them into one row per record, with the request parameters."""
    request_columns = ["run_id", "request_make", "request_year"]
    deduplicated = (
        responses.filter("status = 200 AND body != '[]'")
        .selectExpr(
            "response_id",
            "run_id",
            "make AS request_make",
            "year AS request_year",
            "body",
        )
        .distinct()
    )
    records = explode_json_arrays(
        deduplicated, "body", ["response_id", *request_columns], columns
    ).filter("readable")
    return records.select("response_id", "record_no", *request_columns, *columns)
