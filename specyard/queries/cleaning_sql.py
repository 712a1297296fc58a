"""DuckDB SQL reference implementations of the ``cleaning`` queries."""

from specyard.queries.parts_sql import (
    DATED_RECORDS,
    SPECS,
    WEIGHTS_KG,
    unpivot,
    for_each_column,
    integer,
    positive_quantity,
    column_names_where,
    normalized,
    number,
    quantity,
    trimmed,
)
from specyard.schemas import (
    CONTENT_COLUMNS,
    NARROW_OPTIONAL_COLUMNS,
    QUANTITIES,
    SPEC_COLUMNS,
    UNITS,
    WEIGHT_COLUMNS,
)

# Defined independently of the library's conversion table, so a wrong unit or factor there causes a result mismatch.
_CONVERSIONS = {
    "kg": ("pounds", 2.20462),
    "ccm": ("cubic inches", 0.0610237),
    "km/h": ("mph", 0.621371),
    "litres": ("US gallons", 0.264172),
    "mm": ("inches", 0.0393701),
}
_SECONDARY_UNITS = {
    column: _CONVERSIONS[unit] for column, unit in UNITS.items() if unit in _CONVERSIONS
}

_NUMBER_PATTERN = "([0-9]+(?:[.][0-9]+)?)"
_IS_UNREADABLE_WEIGHT = f"value <> '' AND {quantity('value', 'DOUBLE', 'kg')} IS NULL"


def _extract_and_cast(column: str, pattern: str, data_type: str, group: int = 1) -> str:
    return f"TRY_CAST(regexp_extract({trimmed(column)}, '{pattern}', {group}) AS {data_type})"


NORMALIZE_SPECS = f"SELECT record_id, {SPECS}, dry_weight_kg, total_weight_kg FROM {normalized('spec_records')}"

CAST_INTEGER = (
    f"SELECT record_id, year AS year_text, {integer('year')} AS year FROM spec_records"
)

PARSE_QUANTITY = (
    f"SELECT record_id, dry_weight, total_weight, {WEIGHTS_KG} FROM spec_records"
)

PROJECT_TO_SCHEMA = f"""
SELECT {SPECS}, CAST(NULL AS FLOAT) AS dry_weight_kg, CAST(NULL AS FLOAT) AS total_weight_kg
FROM (SELECT * FROM narrow_specs UNION ALL BY NAME SELECT * EXCLUDE (year) FROM spec_records WHERE false)
"""

EMPTY_TO_NULL = f"""
SELECT record_id, make, model, year, type, {for_each_column("nullif(#, '') AS #", NARROW_OPTIONAL_COLUMNS)} FROM spec_records
"""

UNION_BATCHES = f"""
SELECT 'spec_records' AS source_table, record_id, {SPECS} FROM spec_records
UNION ALL BY NAME SELECT 'narrow_specs' AS source_table, * REPLACE (CAST(year AS VARCHAR) AS year) FROM narrow_specs
"""

PARSE_ALL_QUANTITIES = f"""
SELECT record_id, {', '.join(f'{quantity(spec.column)} AS {spec.figure_column}' for spec in QUANTITIES)}
FROM spec_records
"""

PARSE_ENGINE_FIGURES = f"""
SELECT record_id,
       {_extract_and_cast('power', f'[(]{_NUMBER_PATTERN} +kW', 'DOUBLE')} AS power_kw,
       {_extract_and_cast('power', '@ ([0-9]{1,6}) RPM', 'INTEGER')} AS power_rpm,
       {_extract_and_cast('torque', '@ ([0-9]{1,6}) RPM', 'INTEGER')} AS torque_rpm,
       {_extract_and_cast('bore_stroke', f'^{_NUMBER_PATTERN} x {_NUMBER_PATTERN} mm', 'DOUBLE', 1)} AS bore_mm,
       {_extract_and_cast('bore_stroke', f'^{_NUMBER_PATTERN} x {_NUMBER_PATTERN} mm', 'DOUBLE', 2)} AS stroke_mm,
       {_extract_and_cast('compression', f'^{_NUMBER_PATTERN}:1$', 'DOUBLE')} AS compression_ratio
FROM spec_records
"""

PARSE_TIRE_SIZES = f"""
WITH matched AS (
    SELECT record_id, split_part(column_name, '_', 1) AS wheel, {trimmed('value')} AS text,
           regexp_extract(text, '^([0-9]{{2,3}})/([0-9]{{2,3}})[ ZRB-]+([0-9]{{2}})(?: |$)', ['width', 'aspect', 'rim'])
               AS metric,
           regexp_extract(text, '^([0-9][.][0-9]{{1,2}})-([0-9]{{2}})(?: |$)', ['width', 'rim']) AS inch
    FROM {unpivot(['front_tire', 'rear_tire'])} WHERE text <> '')
SELECT record_id, wheel,
       CASE WHEN metric.rim <> '' THEN 'metric' WHEN inch.rim <> '' THEN 'inch' ELSE 'other' END AS notation,
       coalesce(TRY_CAST(metric.width AS DOUBLE), TRY_CAST(inch.width AS DOUBLE) * 25.4) AS width_mm,
       TRY_CAST(metric.aspect AS INTEGER) AS aspect_percent, TRY_CAST(metric.rim || inch.rim AS INTEGER) AS rim_inches
FROM matched
"""

REPAIR_UNREADABLE_WEIGHTS = f"""
WITH found AS (
        SELECT *, regexp_extract(value, '(?i)([0-9,.]+) *(kg|pounds)', ['digits', 'unit']) AS hit
        FROM {unpivot(WEIGHT_COLUMNS)} WHERE {_IS_UNREADABLE_WEIGHT}),
     rewritten AS (
        SELECT *, split_part(hit.digits, ',', 1) || coalesce(array_to_string(
            [CASE WHEN regexp_matches(piece, '^[0-9]{{3}}([.]|$)') THEN piece ELSE '.' || piece END
             FOR piece IN string_split(hit.digits, ',')[2:]], ''), '') AS figure
        FROM found)
SELECT record_id, column_name, value AS raw_text,
       CASE WHEN {number('figure', 'DOUBLE')} IS NOT NULL THEN lower(hit.unit) END AS found_unit,
       {number('figure', 'DOUBLE')} * CASE lower(hit.unit) WHEN 'pounds' THEN 0.45359237 ELSE 1 END AS weight_kg
FROM rewritten
"""

FILL_MISSING_WEIGHTS = f"""
WITH weights AS (
        SELECT record_id, type, {positive_quantity('dry_weight')} AS dry, {positive_quantity('total_weight')} AS total FROM spec_records),
     ratios AS (
        SELECT *, coalesce(CASE WHEN type IS NOT NULL THEN median(total / dry) OVER (PARTITION BY type) END,
                           median(total / dry) OVER ()) AS ratio
        FROM weights)
SELECT record_id, coalesce(dry, total / ratio) AS dry_weight_kg, coalesce(total, dry * ratio) AS total_weight_kg,
       CASE WHEN dry IS NULL AND total / ratio IS NOT NULL THEN 'dry'
            WHEN total IS NULL AND dry * ratio IS NOT NULL THEN 'total' END AS filled
FROM ratios
"""

PLAUSIBLE_WEIGHT_RANGES = f"""
WITH RECURSIVE remaining AS (
    SELECT type, {positive_quantity('dry_weight')} AS kg, 0 AS passes FROM spec_records WHERE type IS NOT NULL AND kg IS NOT NULL
    UNION ALL
    SELECT type, kg, passes + 1
    FROM (SELECT *, abs(kg - avg(kg) OVER types) > 3 * stddev_samp(kg) OVER types
                    AND min(kg) OVER types < max(kg) OVER types AS far
          FROM remaining WINDOW types AS (PARTITION BY type))
    QUALIFY bool_or(far) OVER (PARTITION BY type) AND NOT far)
SELECT type, max(count(*)) OVER (PARTITION BY type) AS value_count, count(*) AS kept_count, passes AS rounds,
       min(kg) AS min_kg, max(kg) AS max_kg, avg(kg) AS mean_kg
FROM remaining GROUP BY type, passes QUALIFY passes = max(passes) OVER (PARTITION BY type)
"""

UNLOADABLE_VALUES = f"""
WITH problems AS (
    SELECT *, 'bad_year' AS problem FROM {unpivot(['year'])} WHERE {integer('value')} IS NULL
    UNION ALL SELECT *, 'bad_weight' FROM {unpivot(WEIGHT_COLUMNS)} WHERE {_IS_UNREADABLE_WEIGHT}
    UNION ALL SELECT *, 'too_long' FROM {unpivot(SPEC_COLUMNS)} WHERE column_name <> 'year' AND strlen(value) > 256)
SELECT record_id, column_name, problem, value AS raw_text, CAST(strlen(value) AS INTEGER) AS size_bytes FROM problems
"""

_STATED_AND_EXPECTED_VALUES = " UNION ALL ".join(
    f"""SELECT record_id, '{column}' AS column_name, {_extract_and_cast(column, pattern, 'DOUBLE', 1)} AS metric_value,
               {_extract_and_cast(column, pattern, 'DOUBLE', 2)} AS stated_value, metric_value * {factor} AS expected_value
        FROM spec_records"""
    for column, (secondary_unit, factor) in _SECONDARY_UNITS.items()
    for pattern in [
        f"^{_NUMBER_PATTERN} {UNITS[column]} [(]{_NUMBER_PATTERN} {secondary_unit}[)]$"
    ]
)

UNIT_MISMATCHES = f"""
SELECT * FROM ({_STATED_AND_EXPECTED_VALUES}) WHERE abs(stated_value - expected_value) > 0.1 + 0.01 * expected_value
"""

CONFLICTING_MODEL_YEARS = f"""
SELECT run_id, make, model, year, count(*) AS record_count,
       count(DISTINCT [{for_each_column('#', CONTENT_COLUMNS)}]) AS version_count,
       {column_names_where('count(DISTINCT [#]) > 1', sorted(CONTENT_COLUMNS))} AS differing_columns
FROM {DATED_RECORDS} GROUP BY run_id, make, model, year HAVING version_count > 1
"""
