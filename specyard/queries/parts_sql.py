"""DuckDB SQL fragments shared by the reference queries. Each table is exposed as a view of the same name."""

from collections.abc import Iterable

from specyard.schemas import (
    NARROW_OPTIONAL_COLUMNS,
    REQUIRED_COLUMNS,
    SPEC_COLUMNS,
    UNITS,
)

SPECS = ", ".join(SPEC_COLUMNS)
NARROW = ", ".join(REQUIRED_COLUMNS + NARROW_OPTIONAL_COLUMNS)
HAS_MODEL_YEAR = "make IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL"
IS_COMPLETE = f"{HAS_MODEL_YEAR} AND type IS NOT NULL"
IS_LATEST = "row_number() OVER (PARTITION BY make, model, year ORDER BY fetched_at DESC, record_id DESC) = 1"


def for_each_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render the template for each column, replacing ``#`` with the column name, and join the results."""
    return separator.join(template.replace("#", column) for column in columns)


def trimmed(expr: str) -> str:
    return f"regexp_replace({expr}, '^[[:space:]]+|[[:space:]]+$', '', 'g')"


def integer(expr: str) -> str:
    integer_part = (
        f"regexp_replace(split_part({trimmed(expr)}, '.', 1), '^([+-]?)', '\\10')"
    )
    is_decimal = (
        f"regexp_full_match({trimmed(expr)}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')"
    )
    return f"CASE WHEN {is_decimal} THEN TRY_CAST({integer_part} AS INTEGER) END"


def number(expr: str, data_type: str) -> str:
    pattern = "[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|Infinity)|NaN"
    return f"CASE WHEN regexp_full_match({trimmed(expr)}, '{pattern}') THEN TRY_CAST({trimmed(expr)} AS {data_type}) END"


def quantity(column: str, data_type: str = "FLOAT", unit: str | None = None) -> str:
    return number(f"split_part({column}, ' {unit or UNITS[column]}', 1)", data_type)


def positive_quantity(column: str) -> str:
    value = quantity(column, "DOUBLE")
    return f"CASE WHEN isfinite({value}) AND {value} > 0 THEN {value} END"


WEIGHTS_KG = f"{quantity('dry_weight')} AS dry_weight_kg, {quantity('total_weight')} AS total_weight_kg"


def cast_year(relation: str) -> str:
    return f"(SELECT * REPLACE ({integer('year')} AS year) FROM {relation})"


def normalized(relation: str) -> str:
    return f"(SELECT *, {WEIGHTS_KG} FROM {cast_year(relation)})"


def unpivot(columns: Iterable[str], relation: str = "spec_records") -> str:
    """Build a subquery that unpivots non-null values into rows of ``record_id``, ``column_name`` and ``value``."""
    select_template = f"SELECT record_id, '#' AS column_name, # AS value FROM {relation} WHERE # IS NOT NULL"
    return f"({for_each_column(select_template, columns, ' UNION ALL ')})"


def column_names_where(condition: str, columns: Iterable[str]) -> str:
    return (
        "concat_ws(',', "
        + for_each_column(f"CASE WHEN {condition} THEN '#' END", columns)
        + ")"
    )


def parse_object_array(expr: str) -> str:
    """Build an expression that parses a JSON array of objects into a list, or yields null for any other input."""
    parsed_json = f"TRY_CAST({expr} AS JSON)"
    has_only_objects = f"len([kind FOR kind IN json_type({parsed_json}, '$[*]') IF kind <> 'OBJECT']) = 0"
    return f"CASE WHEN json_type({parsed_json}) = 'ARRAY' AND {has_only_objects} THEN json_extract({parsed_json}, '$[*]') END"


def json_text_columns(columns: Iterable[str] = SPEC_COLUMNS) -> str:
    """Build a select list that extracts each column as a string from the JSON object in ``record``."""
    return for_each_column("json_extract_string(record, '$.#') AS #", columns)


NARROW_JSON_TEXT_COLUMNS = f"{json_text_columns(REQUIRED_COLUMNS)}, " + for_each_column(
    """CASE WHEN CAST(json_extract(record, '$.#') AS VARCHAR) NOT IN ('""', '0', '0.0', '-0.0', 'false', '[]', '{}')
            THEN json_extract_string(record, '$.#') END AS #""",
    NARROW_OPTIONAL_COLUMNS,
)

REQUEST_GRID = """(
    SELECT make, CAST(unnest(range(2015, 2023)) AS INTEGER) AS year
    FROM (SELECT DISTINCT make FROM manufacturers WHERE make IS NOT NULL)
)"""

RESPONSES = f"""(
    SELECT *, CASE WHEN status = 200 THEN {parse_object_array('body')} END AS records FROM (SELECT DISTINCT * FROM api_responses)
)"""

RESPONSE_RECORDS = f"""(
    SELECT response_id, CAST(record_no - 1 AS INTEGER) AS record_no, run_id, request_make, request_year, {json_text_columns()}
    FROM (SELECT response_id, run_id, make AS request_make, year AS request_year, unnest(records) AS record,
                 generate_subscripts(records, 1) AS record_no
          FROM {RESPONSES})
)"""


def response_per_pair(direction: str = "DESC") -> str:
    """Build a subquery joining each (make, year) in the grid to its latest (``DESC``) or earliest (``ASC``) response."""
    order_by = f"requested_at {direction}, response_id {direction}"
    selected_responses = f"SELECT * FROM {RESPONSES} QUALIFY row_number() OVER (PARTITION BY make, year ORDER BY {order_by}) = 1"
    return f"(SELECT * FROM {REQUEST_GRID} LEFT JOIN ({selected_responses}) USING (make, year))"


FILE_RECORDS = f"(SELECT file_id, unnest({parse_object_array('content')}) AS record FROM raw_files)"

LINE_RECORDS = """(
    SELECT * FROM (SELECT line_id, run_id, fetched_at, TRY_CAST(payload AS JSON) AS record FROM record_lines)
    WHERE json_type(record) = 'OBJECT'
)"""

LINE_ENTRIES = f"""(
    SELECT line_id, run_id, fetched_at, record, entry.key AS key_name, entry.type AS json_kind,
           CASE entry.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
                           WHEN 'DOUBLE' THEN 'number' ELSE lower(entry.type) END AS value_kind,
           json_extract_string(entry.value, '$') AS value_text
    FROM (SELECT DISTINCT * FROM {LINE_RECORDS}) line, json_each(line.record) entry
)"""

DATED_RECORDS = f"(SELECT * FROM {cast_year('spec_records')} WHERE {HAS_MODEL_YEAR})"

NARROW_RECORDS = f"""(
    SELECT record_id, fetched_at, make, model, year, type, {for_each_column("nullif(#, '') AS #", NARROW_OPTIONAL_COLUMNS)}
    FROM {DATED_RECORDS} WHERE type IS NOT NULL
)"""
