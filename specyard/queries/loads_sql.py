"""DuckDB reference SQL for the queries in ``loads``."""

from specyard.queries.parts_sql import (
    DATED_RECORDS,
    FILE_RECORDS,
    IS_COMPLETE,
    IS_LATEST,
    NARROW,
    NARROW_RECORDS,
    NARROW_JSON_TEXT_COLUMNS,
    RESPONSE_RECORDS,
    RESPONSES,
    SPECS,
    WEIGHTS_KG,
    for_each_column,
    integer,
    column_names_where,
    normalized,
    json_text_columns,
    cast_year,
)
from specyard.schemas import (
    CONTENT_COLUMNS,
    NARROW_OPTIONAL_COLUMNS,
    SPEC_COLUMNS,
    WIDE_TABLE,
)

_SOURCE = f"(SELECT * FROM {NARROW_RECORDS} QUALIFY {IS_LATEST})"
_COMPARED_COLUMNS = sorted(("type", *NARROW_OPTIONAL_COLUMNS))

NARROW_TABLE_ROWS = "SELECT * FROM narrow_specs"

DISTINCT_NARROW_ROWS = "SELECT DISTINCT * FROM narrow_specs"

TABLE_APPEND = (
    f"SELECT * FROM narrow_specs UNION ALL SELECT {NARROW} FROM {NARROW_RECORDS}"
)

JSON_LINES_SINK = (
    f"SELECT {SPECS}, dry_weight_kg, total_weight_kg FROM {normalized('spec_records')}"
)

LOAD_STAGE_TO_DATABASE = f"{JSON_LINES_SINK} WHERE {IS_COMPLETE}"

NARROW_APPEND_LOAD = f"""
SELECT * FROM narrow_specs
UNION ALL SELECT * FROM {cast_year(f'(SELECT {NARROW_JSON_TEXT_COLUMNS} FROM {FILE_RECORDS})')} WHERE {IS_COMPLETE}
"""

_COLUMN_COUNTS = " UNION ALL ".join(
    f"""SELECT {column_no} AS column_no, '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type,
               {f'(SELECT count({field.name}) FROM raw)' if field.name in SPEC_COLUMNS else 'NULL'} AS raw_non_null,
               (SELECT count({field.name}) FROM loaded) AS loaded_non_null"""
    for column_no, field in enumerate(WIDE_TABLE.schema, start=1)
)

PROFILE_TRANSFORM_OVERWRITE = f"""
WITH raw AS MATERIALIZED (SELECT {json_text_columns()} FROM {FILE_RECORDS}),
     loaded AS MATERIALIZED (SELECT * FROM {normalized('raw')} WHERE {IS_COMPLETE})
SELECT *, (SELECT count(*) FROM raw) AS raw_rows,
       (SELECT count(*) FROM raw) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw)) AS raw_duplicates,
       (SELECT count(*) FROM loaded) AS loaded_rows
FROM ({_COLUMN_COUNTS})
"""

RECREATE_WITH_FOUND_KEYS = f"""
WITH records AS MATERIALIZED (SELECT row_number() OVER () AS number, record FROM {FILE_RECORDS}),
     entries AS (
        SELECT number, entry.key AS name, json_extract_string(entry.value, '$') AS text
        FROM records, json_each(record) entry WHERE entry.key NOT IN ({for_each_column("'#'", WIDE_TABLE.columns)})),
     others AS (
        SELECT number, string_agg(concat_ws('=', name, text), '|' ORDER BY name) AS other_columns
        FROM (SELECT number, unnest((SELECT list(DISTINCT name) FROM entries)) AS name FROM records)
        LEFT JOIN entries USING (number, name) GROUP BY number)
SELECT {SPECS}, dry_weight_kg, total_weight_kg, coalesce(other_columns, '') AS other_columns
FROM {normalized(f'(SELECT number, {json_text_columns()} FROM records)')} LEFT JOIN others USING (number)
"""

REPLAY_QUARANTINE = f"""
WITH records AS MATERIALIZED {cast_year(RESPONSE_RECORDS)},
     usual AS (
        SELECT make, model, type AS usual_type FROM records WHERE {IS_COMPLETE} GROUP BY make, model, type
        QUALIFY row_number() OVER (PARTITION BY make, model ORDER BY count(*) DESC, type) = 1),
     requested AS (
        SELECT * REPLACE (coalesce(make, request_make) AS make, coalesce(year, request_year) AS year)
        FROM records WHERE NOT ({IS_COMPLETE}))
SELECT *, {IS_COMPLETE} AS released
FROM (SELECT response_id, record_no, make, model, year, coalesce(type, usual_type) AS type
      FROM requested LEFT JOIN usual USING (make, model))
"""

REQUIRE_COLUMNS = f"""
SELECT record_id, run_id, make, model, year, type,
       concat_ws(',', CASE WHEN make IS NULL THEN 'make' END, CASE WHEN model IS NULL THEN 'model' END,
                 CASE WHEN {integer('year')} IS NULL THEN 'year' END, CASE WHEN type IS NULL THEN 'type' END)
           AS missing_columns
FROM spec_records WHERE missing_columns <> ''
"""

WIDEN_NARROW_TABLE = f"""
SELECT {SPECS}, {WEIGHTS_KG}
FROM (SELECT * FROM narrow_specs UNION ALL BY NAME SELECT * EXCLUDE (year) FROM spec_records WHERE false)
"""

BULK_LOAD_FROM_FILES = f"SELECT {NARROW} FROM {NARROW_RECORDS}"

UPSERT_NARROW_TABLE = f"""
WITH source AS {_SOURCE},
     actions AS (
        SELECT record_id,
               CASE WHEN count(held.make) = 0 THEN 'inserted'
                    WHEN bool_or({for_each_column('held.# IS DISTINCT FROM source.#', _COMPARED_COLUMNS, ' OR ')}) THEN 'updated'
                    ELSE 'unchanged' END AS merge_action
        FROM source LEFT JOIN narrow_specs held USING (make, model, year) GROUP BY record_id)
SELECT {NARROW}, merge_action FROM source JOIN actions USING (record_id)
UNION ALL SELECT *, 'kept' FROM narrow_specs ANTI JOIN source USING (make, model, year)
"""

APPEND_NEW_ROWS_ONLY = (
    f"SELECT {NARROW} FROM {NARROW_RECORDS} EXCEPT SELECT * FROM narrow_specs"
)

DEDUPE_NARROW_TABLE = (
    f"SELECT {NARROW}, count(*) AS copies FROM narrow_specs GROUP BY ALL"
)

REPLACE_REFETCHED_SLICES = f"""
WITH answers AS (
        SELECT make, year, response_id, len(records) AS offered FROM {RESPONSES} WHERE records IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY make, year ORDER BY requested_at DESC, response_id DESC) = 1),
     loads AS (
        SELECT response_id, count(*) AS loaded FROM {cast_year(RESPONSE_RECORDS)}
        WHERE {IS_COMPLETE} AND make = request_make AND year = request_year GROUP BY ALL),
     slices AS (SELECT make, year, count(*) AS held FROM narrow_specs GROUP BY ALL)
SELECT make, year, response_id, coalesce(held, 0) AS rows_before,
       CASE WHEN response_id IS NULL THEN held ELSE coalesce(loaded, 0) END AS rows_after,
       coalesce(offered, 0) - coalesce(loaded, 0) AS set_aside
FROM answers LEFT JOIN loads USING (response_id) FULL JOIN slices USING (make, year)
"""

SPEC_HISTORY = f"""
WITH marked AS (
        SELECT *, row_number() OVER deliveries = 1
                  OR {for_each_column('# IS DISTINCT FROM lag(#) OVER deliveries', CONTENT_COLUMNS, ' OR ')} AS starts
        FROM {DATED_RECORDS} WINDOW deliveries AS (PARTITION BY make, model, year ORDER BY fetched_at, record_id)),
     numbered AS (
        SELECT *,
               count(*) FILTER (starts) OVER (PARTITION BY make, model, year ORDER BY fetched_at, record_id) AS version
        FROM marked),
     counted AS (SELECT *, count(*) OVER (PARTITION BY make, model, year, version) AS record_count FROM numbered)
SELECT {SPECS}, CAST(version AS INTEGER) AS version_no, record_id AS first_record_id, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY make, model, year ORDER BY version) AS valid_to, record_count
FROM counted WHERE starts
"""

RECONCILE_WAREHOUSE = f"""
WITH compared AS (
    SELECT make, model, year, record_id, count(held.make) AS warehouse_rows,
           {column_names_where('bool_or(held.# IS DISTINCT FROM source.#)', _COMPARED_COLUMNS)} AS differing
    FROM {_SOURCE} source FULL JOIN narrow_specs held USING (make, model, year) GROUP BY 1, 2, 3, 4)
SELECT make, model, year, record_id, warehouse_rows,
       CASE WHEN warehouse_rows = 0 THEN 'source_only' WHEN record_id IS NULL THEN 'warehouse_only'
            WHEN differing = '' THEN 'equal' ELSE 'different' END AS verdict,
       CASE WHEN verdict = 'different' THEN differing END AS differing_columns
FROM compared
"""
