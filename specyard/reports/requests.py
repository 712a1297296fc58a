"""Monitoring reports for API extracts: request grid coverage, run health and quota usage."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from specyard.functions.text import digest
from specyard.operators import quantiles
from specyard.operators.ordered import OrderedGroups, position, lag_struct
from specyard.operators.responses import (
    MODEL_YEARS,
    MONTHLY_QUOTA,
    MAX_RECORDS_PER_RESPONSE,
    successful_response_body,
    deduplicate_and_count_records,
    build_parameter_grid,
    record_count,
)
from specyard.schemas import REQUEST_KEY, RESPONSE_ORDER
from specyard.storage.scratch import materialize_with_count

# Maximum allowed duration of an extract run.
RUN_LIMIT_MINUTES = 30


def compute_coverage(
    makes: DataFrame, request_log: DataFrame, years: Iterable[int] = MODEL_YEARS
) -> DataFrame:
    """Return the number of ``requests`` and the latest ``outcome`` for each make/year pair in the request grid.

    ``at_limit`` means that the response reached the API's record limit and may be truncated.
    """
    request_stats = (
        deduplicate_and_count_records(request_log, [*REQUEST_KEY, "requested_at"])
        .groupBy(*REQUEST_KEY)
        .agg(
            F.expr("count(1) AS requests"),
            F.max("requested_at").alias("last_requested_at"),
            F.max_by("record_count", F.struct(*RESPONSE_ORDER)).alias("record_count"),
        )
    )
    outcome = (
        F.when(F.isnull("requests"), "never_asked")
        .when(F.isnull("record_count"), "failed")
        .when(F.col("record_count") == 0, "empty")
        .when(F.col("record_count") >= MAX_RECORDS_PER_RESPONSE, "at_limit")
        .otherwise("complete")
    )
    coverage = (
        build_parameter_grid(makes, years)
        .join(request_stats, list(REQUEST_KEY), "left")
        .withColumn("outcome", outcome)
    )
    return coverage.selectExpr(
        *REQUEST_KEY,
        "coalesce(requests, 0) AS requests",
        "last_requested_at",
        "outcome",
        "bigint(record_count)",
    )


def summarize_runs(
    runs: DataFrame, request_log: DataFrame, limit_minutes: int = RUN_LIMIT_MINUTES
) -> DataFrame:
    """Summarize each run in either table: time limit overrun, requests, retries, failures, records and p95 latency."""
    count_exprs = {
        "requests": "count(1)",
        "retries": "count_if(attempt > 1)",
        "failed": "count_if(record_count IS NULL)",
        "empty_answers": "count_if(record_count = 0)",
        "record_count": "sum(record_count)",
    }
    latency_histogram = (
        deduplicate_and_count_records(request_log, ["run_id", "attempt", "elapsed_ms"])
        .groupBy("run_id", "elapsed_ms")
        .agg(
            *(
                F.expr(f"{count_expr} AS {name}")
                for name, count_expr in count_exprs.items()
            )
        )
    )
    run_stats = (
        quantiles.with_cumulative_counts(
            latency_histogram, ["run_id"], "elapsed_ms", "requests"
        )
        .groupBy("run_id")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            quantiles.percentile("elapsed_ms", 95).alias("p95"),
        )
    )
    return runs.join(run_stats, "run_id", "full").selectExpr(
        "run_id",
        "run_state",
        f"unix_micros(ended_at) - unix_micros(started_at) > {limit_minutes * 60_000_000} AS over_limit",
        *(f"coalesce({name}, 0) AS {name}" for name in count_exprs),
        "p95 AS p95_elapsed_ms",
    )


def compute_quota_usage(
    request_log: DataFrame, quota: int = MONTHLY_QUOTA
) -> DataFrame:
    """Compute the request count, remaining monthly quota and number of unchanged responses per UTC date."""
    responses = request_log.select(
        *REQUEST_KEY,
        *RESPONSE_ORDER,
        digest(successful_response_body()).alias("digest"),
    ).distinct()
    responses, row_count = materialize_with_count(
        responses.withColumn("answered", F.isnotnull("digest"))
    )
    response_groups = OrderedGroups(
        responses, [*REQUEST_KEY, "answered"], RESPONSE_ORDER, row_count
    )
    daily_counts = (
        response_groups.annotate(responses, before=lag_struct("digest"))
        .groupBy(
            F.expr(
                "date_from_unix_date(int(floor(unix_seconds(requested_at) / 86400))) AS request_date"
            )
        )
        .agg(
            F.expr("count(1) AS requests"),
            F.expr("count_if(digest = before.digest) AS unchanged_requests"),
        )
    )
    month_to_date_window = Window.partitionBy(F.trunc("request_date", "month")).orderBy(
        "request_date"
    )
    return daily_counts.withColumn(
        "month_to_date", F.sum("requests").over(month_to_date_window)
    ).selectExpr(
        "request_date",
        "requests",
        "month_to_date",
        f"{quota} - month_to_date AS quota_left",
        "unchanged_requests",
    )


def build_refresh_queue(
    makes: DataFrame,
    request_log: DataFrame,
    years: Iterable[int] = MODEL_YEARS,
    quota: int = MONTHLY_QUOTA,
) -> DataFrame:
    """Rank all make/year pairs by last successful response, oldest first, and assign each a refresh month within ``quota``."""
    success_time = F.when(record_count().isNotNull(), F.col("requested_at"))
    last_success = request_log.groupBy(*REQUEST_KEY).agg(
        F.max(success_time).alias("last_good_at")
    )
    pairs, row_count = materialize_with_count(
        build_parameter_grid(makes, years).join(last_success, list(REQUEST_KEY), "left")
    )
    queue = OrderedGroups(
        pairs, [], ["last_good_at", *REQUEST_KEY], row_count
    ).annotate(pairs, queue_no=position())
    return queue.withColumn("month_no", F.expr(f"int((queue_no - 1) DIV {quota} + 1)"))
