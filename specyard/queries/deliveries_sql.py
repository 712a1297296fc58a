"""DuckDB reference SQL for the queries in ``deliveries``."""

from specyard.queries.parts_sql import (
    FILE_RECORDS,
    LINE_ENTRIES,
    LINE_RECORDS,
    for_each_column,
    normalized,
    parse_object_array,
    json_text_columns,
    trimmed,
)
from specyard.schemas import NARROW_COLUMNS, SPEC_COLUMNS

_MAKE = "CASE WHEN json_type(record, '$.make') = 'VARCHAR' THEN json_extract_string(record, '$.make') END"

JSON_ARRAY_SCAN = f"""
SELECT entry.key AS column_name, count(*) AS non_null_count
FROM {FILE_RECORDS} file, json_each(file.record) entry WHERE entry.type <> 'NULL' GROUP BY ALL
"""

JSON_ARRAY_SINK = f"SELECT {json_text_columns()} FROM {LINE_RECORDS}"

JSON_LINES_SCAN = f"""
WITH lines AS (
    SELECT payload, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN [TRY_CAST(payload AS JSON)]
                         ELSE {parse_object_array('payload')} END AS records
    FROM record_lines WHERE {trimmed('payload')} <> '')
SELECT {json_text_columns()}, CASE WHEN record IS NULL THEN payload END AS corrupt_line
FROM (SELECT payload, unnest(coalesce(records, [NULL])) AS record FROM lines)
"""

TRANSFORM_TO_STAGE = (
    f"SELECT * FROM {normalized(f'(SELECT {json_text_columns()} FROM {FILE_RECORDS})')}"
)

RAW_FILE_AUDIT = f"""
SELECT file_id, file_path, strlen(content) AS size_bytes,
       CASE WHEN records IS NULL THEN 'unreadable' WHEN len(records) = 0 THEN 'empty' ELSE 'ok' END AS verdict,
       len(records) AS record_count,
       CAST(len(list_distinct(flatten([json_keys(record) FOR record IN records]))) AS INTEGER) AS key_count,
       nullif(min(file_id) OVER (PARTITION BY content), file_id) AS copy_of
FROM (SELECT *, {parse_object_array('content')} AS records FROM raw_files)
"""

RECORDS_TO_TABLE = f"""
SELECT line_id, key_name AS column_name, value_text AS cell_text FROM {LINE_ENTRIES} WHERE value_kind <> 'null'
"""

DERIVE_TABLE_DEFINITION = f"""
SELECT CAST(row_number() OVER (ORDER BY key_name) AS INTEGER) AS column_no, key_name AS column_name,
       CASE WHEN bool_and(value_kind = 'boolean') FILTER (value_kind <> 'null') THEN 'boolean'
            WHEN bool_and(json_kind IN ('BIGINT', 'UBIGINT') AND TRY_CAST(value_text AS BIGINT) IS NOT NULL)
                 FILTER (value_kind <> 'null') THEN 'bigint'
            WHEN bool_and(value_kind = 'number') FILTER (value_kind <> 'null') THEN 'double'
            ELSE 'string' END AS data_type,
       count(value_text) < (SELECT count(DISTINCT line_id) FROM {LINE_RECORDS}) AS nullable,
       count(value_text) AS non_null_count,
       CAST(max(strlen(value_text)) FILTER (value_kind = 'string') AS INTEGER) AS max_bytes
FROM {LINE_ENTRIES} GROUP BY key_name
"""

KEY_COVERAGE_BY_MAKE = f"""
WITH makes AS (SELECT {_MAKE} AS make, count(DISTINCT line_id) AS make_records FROM {LINE_RECORDS} GROUP BY ALL),
     filled AS (
        SELECT {_MAKE} AS make, key_name, count(*) FILTER (value_text <> '') AS filled_records
        FROM {LINE_ENTRIES} GROUP BY ALL)
SELECT makes.make, key_name, make_records, filled_records, filled_records / make_records AS filled_share,
       CASE WHEN key_name IN ({for_each_column("'#'", NARROW_COLUMNS)}) THEN 'both'
            WHEN key_name IN ({for_each_column("'#'", SPEC_COLUMNS)}) THEN 'wide' ELSE 'neither' END AS kept_by
FROM makes JOIN filled ON makes.make IS NOT DISTINCT FROM filled.make
"""

SCHEMA_DRIFT_BY_RUN = f"""
WITH kinds AS (
        SELECT run_id, key_name, string_agg(DISTINCT value_kind, ',' ORDER BY value_kind) AS kinds
        FROM {LINE_ENTRIES} WHERE value_kind <> 'null' GROUP BY ALL),
     steps AS (
        SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id
        FROM (SELECT DISTINCT run_id FROM {LINE_RECORDS}) QUALIFY previous_run_id IS NOT NULL),
     earlier AS (SELECT steps.*, key_name, kinds AS old_kinds FROM steps JOIN kinds ON kinds.run_id = previous_run_id),
     later AS (SELECT steps.*, key_name, kinds AS new_kinds FROM steps JOIN kinds USING (run_id))
SELECT run_id, previous_run_id, key_name, old_kinds, new_kinds,
       CASE WHEN old_kinds IS NULL THEN 'added' WHEN new_kinds IS NULL THEN 'removed' ELSE 'retyped' END AS drift
FROM earlier FULL JOIN later USING (run_id, previous_run_id, key_name) WHERE old_kinds IS DISTINCT FROM new_kinds
"""
