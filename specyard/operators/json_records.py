"""Parse JSON string columns into rows, preserving all keys and flagging malformed input."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from specyard.errors import LoadError
from specyard.functions import strict_json
from specyard.functions.evaluation import evaluate_once
from specyard.functions.text import ColumnOrName, matches, quoted
from specyard.schemas import SPEC_COLUMNS, text_schema

# Default limit on distinct keys. Beyond this, the keys are assumed to be data rather than a schema and the job fails.
MAX_COLUMNS = 10_000


def _explode_records(df: DataFrame, keep: Sequence[str], records: Column) -> DataFrame:
    """Explode ``records`` into one row per record. A null array yields one row with ``readable`` set to false.

    Downstream filters apply to the generated columns, so Spark cannot push them down and re-parse the JSON for each.
    """
    exploded = df.select(
        *keep,
        F.posexplode(F.coalesce(records, F.array(F.lit(None)))).alias(
            "record_no", "record"
        ),
    )
    return exploded.selectExpr(
        *keep, "record_no", "record IS NOT NULL AS readable", "record.*"
    )


def explode_json_arrays(
    df: DataFrame,
    json_col: ColumnOrName,
    keep: Sequence[str],
    columns: Sequence[str] = SPEC_COLUMNS,
    falsy_as_null: Sequence[str] = (),
) -> DataFrame:
    """Explode JSON arrays into one row per object.

    The result contains ``keep``, a zero-based ``record_no``, ``readable`` and ``columns`` as strings. Input that is
    not a JSON array of objects yields one row with ``readable`` set to false and nulls in all ``columns``.
    In the ``falsy_as_null`` columns, ``""``, numeric 0, ``false``, ``[]`` and ``{}`` become null; ``"0"`` is preserved.
    """
    if not falsy_as_null:
        return _explode_records(
            df, keep, strict_json.parse_json_records(json_col, columns)
        )

    marked = _explode_records(
        df,
        keep,
        strict_json.parse_json_records(
            strict_json.mark_ambiguous_strings(json_col), columns
        ),
    )
    values = F.zip_with(
        F.array(*columns),
        F.lit([column in falsy_as_null for column in columns]),
        lambda value, null_if_falsy: F.when(
            ~(null_if_falsy & strict_json.is_falsy(value)),
            strict_json.strip_string_markers(value),
        ),
    )
    cleaned = marked.select(
        *keep, "record_no", "readable", evaluate_once(values).alias("values")
    )
    column_exprs = (
        f"values[{index}] AS {quoted(column)}" for index, column in enumerate(columns)
    )
    return cleaned.selectExpr(*keep, "record_no", "readable", *column_exprs)


def explode_json_lines(
    df: DataFrame, json_col: str, columns: Sequence[str] = SPEC_COLUMNS
) -> DataFrame:
    """Parse lines containing a JSON object or an array of objects into one row per object.

    The result contains ``columns`` and ``corrupt_line``. Blank lines are skipped. Any other invalid line yields one
    row with its raw text in ``corrupt_line`` and nulls elsewhere.
    """
    records = F.when(
        matches(json_col, r"^\s*+\["), strict_json.parse_json_records(json_col, columns)
    ).otherwise(F.array(strict_json.parse_json_record(json_col, columns)))
    exploded = _explode_records(
        df.filter(matches(json_col, r"\S")), [json_col], records
    )
    return exploded.selectExpr(
        *map(quoted, columns), f"if(readable, NULL, {json_col}) AS corrupt_line"
    )


def explode_json_entries(
    df: DataFrame, json_col: str, keep: Sequence[str], extract: Sequence[str] = ()
) -> DataFrame:
    """Explode JSON objects into one row per top-level key: ``keep``, ``key_name``, ``value_kind`` and ``value_text``.

    Every object, including ``{}``, also yields one row with a null ``key_name``, so objects can be counted in the same
    pass. Non-object input is dropped. Each key in ``extract`` becomes a column on all of an object's rows, populated
    only if its value is a string.
    """

    def extract_string_value(key: str) -> Column:
        value = F.get(
            "entries.value", F.array_position("entries.key", key).cast("int") - 1
        )
        return F.when(
            strict_json.infer_json_type(value) == "string",
            strict_json.strip_string_markers(value),
        ).alias(key)

    entries = strict_json.parse_json_entries(
        strict_json.mark_ambiguous_strings(json_col)
    )
    parsed = df.select(*keep, evaluate_once(entries).alias("entries"))
    extracted = parsed.select("*", *map(extract_string_value, extract))
    exploded = extracted.selectExpr(
        *keep, *extract, "inline(concat(entries, array(NULL))) AS (key_name, value)"
    )
    value = F.col("value")
    return exploded.select(
        *keep,
        *extract,
        "key_name",
        strict_json.infer_json_type(value).alias("value_kind"),
        strict_json.strip_string_markers(value).alias("value_text"),
    )


def collect_columns(keys_df: DataFrame, max_columns: int = MAX_COLUMNS) -> list[Row]:
    """Collect a DataFrame with one row per key, raising ``LoadError`` if it has more than ``max_columns`` rows."""
    rows = keys_df.limit(max_columns + 1).collect()
    if len(rows) > max_columns:
        raise LoadError(
            f"the records have more than {max_columns} different keys; raise max_columns if all are meant"
        )
    return rows


def column_names(
    keys: Iterable[str], reserved_names: Iterable[str] = ()
) -> dict[str, str]:
    """Map each key to a unique column name, adding a numeric suffix if it is empty or collides case-insensitively."""
    used_names = {"", *map(str.lower, reserved_names)}
    names = {}
    for key in keys:
        name, suffix = key, 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{key}_{suffix}"
        used_names.add(name.lower())
        names[key] = name
    return names


def records_to_table(
    df: DataFrame,
    json_col: str,
    keep: Sequence[str] = (),
    declared: Sequence[str] = (),
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Parse each JSON object in ``json_col`` into a row, with a string column for every top-level key in the dataset.

    The ``declared`` keys come first, even if absent from the data. The input is scanned twice, once to discover the
    keys. Each column's original key is stored in its metadata under ``json_key``.
    """
    keys_df = (
        df.select(F.inline(strict_json.parse_json_entries(json_col)))
        .select("key")
        .distinct()
    )
    keys = [
        *declared,
        *sorted(
            {row.key for row in collect_columns(keys_df, max_columns)} - set(declared)
        ),
    ]
    names = column_names(keys, keep)
    record = strict_json.parse_json_record(json_col, keys).cast(
        text_schema(names.values())
    )
    parsed = df.select(*keep, evaluate_once(record).alias("record")).filter(
        "record IS NOT NULL"
    )
    columns = (
        F.expr(f"record.{quoted(name)}").alias(name, metadata={"json_key": key})
        for key, name in names.items()
    )
    return parsed.select(*keep, *columns)


def unpivot_table(df: DataFrame) -> DataFrame:
    """Unpivot the output of :func:`records_to_table` into one row per non-null value.

    The result contains the non-JSON columns, ``column_name`` and ``cell_text``.
    """
    keys = {
        field.name: field.metadata["json_key"]
        for field in df.schema
        if "json_key" in field.metadata
    }
    id_columns = [quoted(name) for name in df.columns if name not in keys]
    value_map = F.map_from_arrays(
        F.lit(list(keys.values())), F.array(*map(quoted, keys))
    ).cast("map<string, string>")
    return df.select(
        *id_columns, F.explode(value_map).alias("column_name", "cell_text")
    ).filter("cell_text IS NOT NULL")
