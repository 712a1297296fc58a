"""DuckDB reference SQL for the exact (non-approximate) queries in ``profiles``."""

from specyard.queries.parts_sql import SPECS, WEIGHTS_KG, unpivot, for_each_column
from specyard.queries.profiles import NUMERIC_TEXT_COLUMNS
from specyard.schemas import SPEC_COLUMNS

_NUMBERED_RECORDS = (
    "(SELECT row_number() OVER (ORDER BY record_id) - 1 AS row_no, * FROM spec_records)"
)
_TYPES = {
    "record_id": "bigint",
    "run_id": "bigint",
    "fetched_at": "timestamp",
    **dict.fromkeys(SPEC_COLUMNS, "string"),
}

ROW_COUNT = "SELECT count(*) AS total_rows FROM spec_records"

DISTINCT_ROW_COUNT = (
    "SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM narrow_specs)"
)

DUPLICATE_ROW_COUNT = f"""
SELECT *, total_rows - distinct_rows AS duplicate_rows
FROM (SELECT 'spec_records' AS table_name, count(*) AS total_rows,
             (SELECT count(*) FROM (SELECT DISTINCT {SPECS} FROM spec_records)) AS distinct_rows
      FROM spec_records
      UNION ALL SELECT 'narrow_specs', count(*), ({DISTINCT_ROW_COUNT}) FROM narrow_specs)
"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT {column_no} AS column_no, '{name}' AS column_name, '{data_type}' AS data_type,
               count({name}) AS non_null_count, count(*) - count({name}) AS null_count,
               count(DISTINCT {name}) AS distinct_count,
               {f"count(*) FILTER ({name} = '')" if data_type == 'string' else 'NULL'} AS empty_count,
               CAST({f'max(length({name}))' if data_type == 'string' else 'NULL'} AS INTEGER) AS max_chars
        FROM spec_records"""
    for column_no, (name, data_type) in enumerate(_TYPES.items(), start=1)
)

VALUE_FORMAT_PROFILE = f"""
SELECT column_name, regexp_replace(value, '[0-9]+', '9', 'g') AS shape, count(*) AS value_count,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share, min(value) AS example
FROM {unpivot(NUMERIC_TEXT_COLUMNS)} GROUP BY column_name, shape
"""

PREVIEW = "SELECT * FROM spec_records ORDER BY record_id LIMIT 20"

PREVIEW_ROWS = f"""
SELECT record_id, CAST(unnest(range(1, 42)) AS INTEGER) AS column_no,
       unnest([{for_each_column("'#'", SPEC_COLUMNS)}]) AS column_name, unnest([{SPECS}]) AS cell_text
FROM {_NUMBERED_RECORDS} WHERE row_no = 0
"""

ROWS_AT_POSITIONS = f"""
SELECT row_no, record_id, make, model, dry_weight, total_weight, {WEIGHTS_KG}
FROM {_NUMBERED_RECORDS} WHERE row_no IN (0, 1, 555, 749)
"""

ROW_AT = f"""
SELECT row_no, record_id, make, model, year FROM {_NUMBERED_RECORDS} WHERE row_no = (SELECT count(*) // 2 FROM spec_records)
"""
