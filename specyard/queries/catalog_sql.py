"""DuckDB SQL reference implementations of the ``catalog`` queries that have exact results."""

from specyard.queries.parts_sql import (
    DATED_RECORDS,
    IS_COMPLETE,
    IS_LATEST,
    for_each_column,
    positive_quantity,
    normalized,
    cast_year,
)
from specyard.schemas import CONTENT_COLUMNS

_CATALOG = f"""(
    SELECT make, model, year, type, {positive_quantity('power')} AS power_hp, {positive_quantity('dry_weight')} AS dry_weight_kg,
           {positive_quantity('total_weight')} AS total_weight_kg
    FROM {DATED_RECORDS} QUALIFY {IS_LATEST}
)"""

_NORMALIZED_MAKE = "regexp_replace(lower(make), '[[:space:]-]', '', 'g')"

CATALOG_AS_OF = f"""
SELECT * EXCLUDE (fetched_at) FROM {normalized('spec_records')}
WHERE {IS_COMPLETE} AND run_id IN (
    SELECT run_id FROM extract_runs WHERE run_state = 'success' AND ended_at < TIMESTAMPTZ '2024-01-01 00:00:00+00')
QUALIFY {IS_LATEST}
"""

CAP_RECORDS_PER_PAIR = f"""
SELECT record_id, make, year, model,
       CAST(row_number() OVER (PARTITION BY make, year ORDER BY fetched_at, record_id) AS INTEGER) AS place,
       count(*) OVER (PARTITION BY make, year) AS pair_records
FROM {cast_year('spec_records')} WHERE make IS NOT NULL AND year IS NOT NULL QUALIFY place <= 30
"""

MERGE_SPARSE_RECORDS = f"""
SELECT make, model, year, {for_each_column("last(# ORDER BY fetched_at, record_id) FILTER (# <> '') AS #", CONTENT_COLUMNS)},
       count(*) AS record_count, max(fetched_at) AS last_fetched_at
FROM {DATED_RECORDS} GROUP BY make, model, year
"""

SPEC_FIELD_CHANGES = f"""
WITH compared AS (
        SELECT *, lag(content) OVER (PARTITION BY make, model, year ORDER BY fetched_at, record_id) AS earlier
        FROM (SELECT *, [{for_each_column('#', CONTENT_COLUMNS)}] AS content FROM {DATED_RECORDS})),
     pairs AS (
        SELECT record_id, make, model, year, fetched_at, unnest([{for_each_column("'#'", CONTENT_COLUMNS)}]) AS column_name,
               unnest(earlier) AS old_text, unnest(content) AS new_text
        FROM compared WHERE earlier IS NOT NULL)
SELECT *,
       CASE WHEN old_text IS NULL THEN 'filled' WHEN new_text IS NULL THEN 'removed' ELSE 'changed' END AS change_kind
FROM pairs WHERE old_text IS DISTINCT FROM new_text
"""

WEIGHT_SUMMARY = f"""
SELECT CAST(grouping(make, type, year) AS INTEGER) AS level, make, type, year, count(*) AS model_years,
       count(dry_weight_kg) AS dry_count, avg(dry_weight_kg) AS dry_avg_kg, min(dry_weight_kg) AS dry_min_kg,
       max(dry_weight_kg) AS dry_max_kg, count(total_weight_kg) AS total_count, avg(total_weight_kg) AS total_avg_kg
FROM {_CATALOG} GROUP BY CUBE (make, type, year)
"""

POWER_TO_WEIGHT_LEADERS = f"""
SELECT type, year,
       CAST(row_number() OVER (PARTITION BY type, year ORDER BY hp_per_kg DESC, make, model) AS INTEGER) AS place,
       make, model, power_hp, dry_weight_kg, hp_per_kg
FROM (SELECT *, power_hp / dry_weight_kg AS hp_per_kg FROM {_CATALOG})
WHERE type IS NOT NULL AND hp_per_kg IS NOT NULL QUALIFY place <= 10
"""

MODEL_YEAR_WEIGHT_CHANGES = f"""
SELECT make, model, year, dry_weight_kg, lag(year) OVER years AS previous_year,
       dry_weight_kg - lag(dry_weight_kg) OVER years AS change_kg
FROM {_CATALOG} WHERE dry_weight_kg IS NOT NULL WINDOW years AS (PARTITION BY make, model ORDER BY year)
"""

MAKE_SPELLINGS = f"""
SELECT make, record_count, first(make) OVER (PARTITION BY folded ORDER BY record_count DESC, make) AS standard_make,
       folded IN (SELECT {_NORMALIZED_MAKE} FROM manufacturers WHERE make IS NOT NULL) AS is_listed
FROM (SELECT make, {_NORMALIZED_MAKE} AS folded, count(*) AS record_count FROM spec_records GROUP BY ALL) WHERE folded <> ''
"""
