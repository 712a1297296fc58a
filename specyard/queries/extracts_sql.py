"""DuckDB reference SQL for the queries in ``extracts``."""

from specyard.queries.parts_sql import (
    REQUEST_GRID,
    IS_COMPLETE,
    NARROW_JSON_TEXT_COLUMNS,
    RESPONSE_RECORDS,
    RESPONSES,
    response_per_pair,
    normalized,
    parse_object_array,
    json_text_columns,
    cast_year,
)

_STAGED_RECORDS = f"(SELECT unnest(records) AS record FROM {response_per_pair()})"

PARAMETER_GRID = f"SELECT * FROM {REQUEST_GRID}"

EXTRACT_TO_RAW_STAGE = f"SELECT {json_text_columns()} FROM {_STAGED_RECORDS}"

CACHED_EXTRACT = f"""
WITH runs AS (SELECT 1 AS run_no, records FROM {response_per_pair('ASC')} UNION ALL SELECT 3, records FROM {response_per_pair()}),
     counts AS (
        SELECT run_no, false AS cache_hit, count(*) AS requests, count(*) - count(records) AS failed_requests,
               CAST(coalesce(sum(len(records)), 0) AS BIGINT) AS staged_records
        FROM runs GROUP BY run_no)
SELECT * FROM counts UNION ALL SELECT 2, true, 0, 0, staged_records FROM counts WHERE run_no = 1
"""

RESUME_EXTRACT = f"""
SELECT make, year,
       CASE WHEN year <= 2018 AND early.records IS NULL THEN 2 ELSE 1 END AS requests,
       CASE WHEN early.records IS NOT NULL THEN 1 WHEN late.records IS NOT NULL THEN 2 END AS answered_in,
       coalesce(len(early.records), len(late.records), 0) AS staged_records
FROM {response_per_pair()} late LEFT JOIN (SELECT * FROM {response_per_pair('ASC')} WHERE year <= 2018) early USING (make, year)
"""

EXTRACT_AND_APPEND = f"""
WITH accepted AS (SELECT * FROM {cast_year(f'(SELECT {NARROW_JSON_TEXT_COLUMNS} FROM {_STAGED_RECORDS})')} WHERE {IS_COMPLETE})
SELECT * FROM accepted UNION ALL SELECT * FROM accepted
"""

STAGED_OVERWRITE_LOAD = (
    f"SELECT * FROM {normalized(f'({EXTRACT_TO_RAW_STAGE})')} WHERE {IS_COMPLETE}"
)

DROP_EMPTY_RESPONSES = f"""
SELECT response_id, make, year, CAST(len({parse_object_array('body')}) AS INTEGER) AS record_count
FROM api_responses WHERE status = 200 AND record_count > 0
"""

FLATTEN_RESPONSES = f"SELECT * FROM {RESPONSE_RECORDS}"

FAILED_RESPONSES = f"""
SELECT response_id, run_id, make, year, attempt, requested_at, status,
       CASE WHEN status IS NULL THEN 'timeout' WHEN status = 200 THEN 'bad_body' ELSE 'http_error' END AS reason
FROM {RESPONSES} WHERE records IS NULL
"""

REQUEST_COVERAGE = f"""
SELECT make, year, coalesce(requests, 0) AS requests, requested_at AS last_requested_at,
       CASE WHEN response_id IS NULL THEN 'never_asked' WHEN records IS NULL THEN 'failed'
            WHEN len(records) = 0 THEN 'empty' WHEN len(records) < 30 THEN 'complete' ELSE 'at_limit' END AS outcome,
       len(records) AS record_count
FROM {response_per_pair()}
LEFT JOIN (SELECT make, year, count(DISTINCT response_id) AS requests FROM api_responses GROUP BY ALL)
USING (make, year)
"""

EXTRACT_RUN_SUMMARY = f"""
WITH ranked AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY run_id ORDER BY elapsed_ms)
              >= 95 * count(*) OVER (PARTITION BY run_id) AS is_slow
    FROM {RESPONSES})
SELECT run_id, run_state, epoch_us(ended_at) - epoch_us(started_at) > 30 * 60000000 AS over_limit,
       count(response_id) AS requests,
       count(*) FILTER (attempt > 1) AS retries,
       count(response_id) - count(records) AS failed,
       count(*) FILTER (len(records) = 0) AS empty_answers,
       CAST(coalesce(sum(len(records)), 0) AS BIGINT) AS record_count,
       min(elapsed_ms) FILTER (is_slow) AS p95_elapsed_ms
FROM extract_runs FULL JOIN ranked USING (run_id) GROUP BY ALL
"""

MONTHLY_QUOTA_USAGE = """
WITH log AS (SELECT DISTINCT * FROM api_responses),
     compared AS (
        SELECT response_id, body = lag(body) OVER (PARTITION BY make, year ORDER BY requested_at, response_id) AS same
        FROM log WHERE status = 200 AND body IS NOT NULL),
     days AS (
        SELECT CAST(make_timestamp(epoch_us(requested_at)) AS DATE) AS request_date, count(*) AS requests,
               count(*) FILTER (same) AS unchanged_requests
        FROM log LEFT JOIN compared USING (response_id) GROUP BY ALL)
SELECT request_date, requests,
       CAST(sum(requests) OVER (PARTITION BY date_trunc('month', request_date) ORDER BY request_date) AS BIGINT)
           AS month_to_date,
       50000 - month_to_date AS quota_left, unchanged_requests
FROM days
"""

REFRESH_PLAN = f"""
SELECT make, year, last_good_at, row_number() OVER (ORDER BY last_good_at NULLS FIRST, make, year) AS queue_no,
       CAST(ceil(queue_no / 50000) AS INTEGER) AS month_no
FROM {REQUEST_GRID}
LEFT JOIN (SELECT make, year, max(requested_at) AS last_good_at FROM {RESPONSES} WHERE records IS NOT NULL GROUP BY ALL)
USING (make, year)
"""
