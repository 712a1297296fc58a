"""DuckDB SQL equivalents of the final tables produced by the queries in ``streams``."""

from specyard.queries.parts_sql import (
    FILE_RECORDS,
    IS_COMPLETE,
    IS_LATEST,
    LINE_ENTRIES,
    LINE_RECORDS,
    RESPONSE_RECORDS,
    RESPONSES,
    for_each_column,
    normalized,
    parse_object_array,
    json_text_columns,
    cast_year,
)
from specyard.schemas import REQUIRED_COLUMNS, SPEC_COLUMNS

STREAM_RESPONSE_INGEST = f"""
SELECT * EXCLUDE (run_id, request_make, request_year) FROM {normalized(RESPONSE_RECORDS)} WHERE {IS_COMPLETE}
"""

STREAM_RAW_FILE_LOAD = f"""
WITH counts AS (
    SELECT file_id, count(*) AS offered, count(*) FILTER ({IS_COMPLETE}) AS loaded
    FROM {cast_year(f'(SELECT file_id, {json_text_columns(REQUIRED_COLUMNS)} FROM {FILE_RECORDS})')} GROUP BY file_id)
SELECT file_id, {parse_object_array('content')} IS NOT NULL AS readable, coalesce(loaded, 0) AS loaded_rows,
       coalesce(offered - loaded, 0) AS rejected_rows
FROM raw_files LEFT JOIN counts USING (file_id)
"""

STREAM_UPSERT_LATEST = f"""
SELECT * EXCLUDE (run_id) FROM {normalized('spec_records')} WHERE {IS_COMPLETE} QUALIFY {IS_LATEST}
"""

STREAM_DROP_REPEATS = f"SELECT DISTINCT {json_text_columns()} FROM {LINE_RECORDS}"

STREAM_REQUEST_HEALTH = f"""
SELECT to_timestamp(floor(epoch(requested_at) / 300) * 300) AS window_start, count(*) AS requests,
       count(*) - count(records) AS failed, count(*) FILTER (status = 429) AS throttled,
       count(*) - count(status) AS timeouts, CAST(coalesce(sum(len(records)), 0) AS BIGINT) AS record_count,
       avg(elapsed_ms) AS avg_elapsed_ms
FROM {RESPONSES} GROUP BY window_start
"""

STREAM_OPEN_FAILURES = f"""
SELECT make, year, count(*) AS open_failures, min(requested_at) AS failing_since,
       last(status ORDER BY requested_at, response_id) AS last_status
FROM (SELECT * FROM {RESPONSES}
      QUALIFY count(records) OVER (PARTITION BY make, year ORDER BY requested_at DESC, response_id DESC) = 0)
GROUP BY make, year
"""

STREAM_KEY_REGISTRY = f"""
SELECT key_name, value_kind, key_name IN ({for_each_column("'#'", SPEC_COLUMNS)}) AS is_declared, count(*) AS line_count,
       min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
FROM {LINE_ENTRIES} GROUP BY key_name, value_kind
"""
