"""Strict JSON parsing with ``from_json``.

By default, ``from_json`` ignores trailing content, reads a single object as a one-element array, and returns partial
results for malformed input. Each of these would produce records from a failed delivery. The input is therefore wrapped
in an envelope and accepted only if the envelope's last key directly follows it and the record is not corrupt.

Values are returned as strings: JSON strings are decoded, other values become compact JSON with numeric literals
preserved, and JSON null becomes null. To distinguish ``0`` from ``"0"``, apply :func:`mark_ambiguous_strings` before
parsing and read the values with :func:`infer_json_type` and :func:`strip_string_markers`.
"""

import secrets
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from specyard.functions.evaluation import bind
from specyard.functions.text import ColumnOrName, matches
from specyard.schemas import text_schema

# Generate random sentinels per process so that input cannot be crafted to contain them.
_FIRST_KEY, _LAST_KEY, _NUMBER_TAG, _STRING_TAG = (
    f"~{secrets.token_hex(12)}~" for _ in range(4)
)
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

_STRING_MARKER = "'"

# Matches the start of a string value whose type is ambiguous after decoding: it starts like an array, an object or the
# marker, or contains only characters found in numbers, true and false up to its end or first escape.
_AMBIGUOUS_STRING_START_PATTERN = r""":\s*+"(?=[\[{']|[-+.0-9Eaeflrstu]*+["\\])"""

_NUMBER_PATTERN = r"^-?\d[-+.\deE]*+\z"
_ZERO_PATTERN = r"^-?0(?:\.0++)?(?:[eE][-+]?\d++)?\z"

# Spark reserializes parsed numbers, which changes -0 and may change any literal with a fraction or an exponent.
_LOSSY_NUMBER_PATTERN = (
    r"(?:-0|-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][-+]?\d++)?)(?=\s*+[,}\]])"
)
_TAGGED_NUMBER_PATTERN = rf'"?{_NUMBER_TAG}([-+.\deE]++)"?'
_NEXT_LOSSY_NUMBER_PATTERN = rf"""(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!{_LOSSY_NUMBER_PATTERN})[-+.\deE]++)*+)({_LOSSY_NUMBER_PATTERN})"""
# Cheap pre-check for lossy numbers. Skips short decimals such as 12.75, which round-trip unchanged.
_LOSSY_NUMBER_END_PATTERN = r"[-+.eE]\d++(?=\s*+[,}\]])(?<!\D\d{1,3}\.\d?[1-9])"


def _parse_strict(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse exactly one well-formed JSON value of ``data_type``. Return null for any other input."""
    schema = (
        StructType()
        .add("envelope", MapType(StringType(), data_type))
        .add("damage", StringType())
    )
    wrapped_json = F.concat(
        F.lit(f'{{"envelope":{{"{_FIRST_KEY}":'),
        text,
        F.lit(f',"{_LAST_KEY}":null}}}}'),
    )

    def unwrap_envelope(parsed: Column) -> Column:
        envelope = parsed["envelope"]
        is_valid = parsed["damage"].isNull() & (
            F.map_keys(envelope) == F.lit([_FIRST_KEY, _LAST_KEY])
        )
        return F.when(is_valid, envelope[_FIRST_KEY])

    return bind(F.from_json(wrapped_json, schema, _PARSER_OPTIONS), unwrap_envelope)


def _parse_preserving_numbers(
    text: ColumnOrName, data_type: DataType, restore: Callable[[Column], Column]
) -> Column:
    """Parse with :func:`_parse_strict`, encoding lossy numbers as tagged strings that ``restore`` then untags.

    Few inputs contain a lossy number; the rest only incur the cost of the pre-check.
    """

    def parse(raw_json: Column, has_lossy_number: Column) -> Column:
        tagged_json = F.regexp_replace(
            raw_json, _NEXT_LOSSY_NUMBER_PATTERN, f'$1"{_NUMBER_TAG}$2"'
        )
        parsed = _parse_strict(
            F.when(has_lossy_number, tagged_json).otherwise(raw_json), data_type
        )
        return bind(
            parsed,
            lambda value: F.when(
                has_lossy_number & value.isNotNull(), restore(value)
            ).otherwise(value),
        )

    return bind(
        text,
        lambda raw_json: bind(
            matches(raw_json, _LOSSY_NUMBER_END_PATTERN),
            lambda has_match: parse(raw_json, has_match),
        ),
    )


def _untag_numbers(value: Column) -> Column:
    return F.regexp_replace(value, _TAGGED_NUMBER_PATTERN, "$1")


def _untag_records(records: Column, schema: StructType) -> Column:
    """Remove number tags from all fields, accessing them by position because their names may differ only in case."""
    positional_names = [f"_{index}" for index in range(len(schema))]
    fields_sql = ", ".join(
        f"regexp_replace(record.{name}, r'{_TAGGED_NUMBER_PATTERN}', '$1')"
        for name in positional_names
    )
    untag = F.expr(f"record -> if(record IS NULL, NULL, struct({fields_sql}))")
    return F.call_function(
        "transform", records.cast(ArrayType(text_schema(positional_names))), untag
    ).cast(ArrayType(schema))


def parse_json_record(text: ColumnOrName, keys: Iterable[str]) -> Column:
    """Parse a JSON object into a struct with one string field per key. Return null for any other input."""
    schema = text_schema(keys)
    if not schema.fields:
        return _parse_strict(text, schema)
    return _parse_preserving_numbers(
        text, schema, lambda record: F.get(_untag_records(F.array(record), schema), 0)
    )


def parse_json_records(text: ColumnOrName, keys: Iterable[str]) -> Column:
    """Parse a JSON array of objects into structs with one string field per key. Return null for any other input."""
    schema = text_schema(keys)
    array_type = ArrayType(schema)
    restore = partial(_untag_records, schema=schema)
    parsed = (
        _parse_preserving_numbers(text, array_type, restore)
        if schema.fields
        else _parse_strict(text, array_type)
    )
    return bind(parsed, lambda records: F.when(F.forall(records, F.isnotnull), records))


def json_record_count(text: ColumnOrName) -> Column:
    """Return the length of a JSON array of objects without materializing its values, or null for any other input."""
    return F.array_size(parse_json_records(text, keys=()))


def json_record_keys(text: ColumnOrName) -> Column:
    """Return the distinct keys of each element in a JSON array of objects, or null for any other input."""
    parsed = _parse_strict(text, ArrayType(MapType(StringType(), StringType())))

    def extract_keys(records: Column) -> Column:
        distinct_keys = F.transform(
            records, lambda record: F.array_distinct(F.map_keys(record))
        )
        return F.when(F.forall(records, F.isnotnull), distinct_keys)

    return bind(parsed, extract_keys)


def json_record_texts(text: ColumnOrName) -> Column:
    """Split a JSON array of objects into compact JSON strings, preserving keys and types; otherwise return null."""

    def extract_objects(raw_json: Column, needs_tagging: Column) -> Column:
        tagged_json = F.when(
            needs_tagging,
            F.regexp_replace(raw_json, r'"(?=\{|\\u007)', f'"{_STRING_TAG}'),
        ).otherwise(raw_json)
        parsed = _parse_preserving_numbers(
            tagged_json,
            ArrayType(StringType()),
            lambda records: F.transform(records, _untag_numbers),
        )

        def validate_and_untag(records: Column) -> Column:
            untagged = F.when(
                needs_tagging,
                F.transform(
                    records, lambda record: F.replace(record, F.lit(_STRING_TAG))
                ),
            )
            return F.when(
                F.forall(records, lambda record: record.startswith("{")),
                untagged.otherwise(records),
            )

        return bind(parsed, validate_and_untag)

    # Tag strings that start with a brace so they are not mistaken for objects after decoding.
    return bind(
        text,
        lambda raw_json: bind(
            raw_json.contains('"{') | raw_json.contains(r"\u007"),
            partial(extract_objects, raw_json),
        ),
    )


def parse_json_entries(text: ColumnOrName) -> Column:
    """Parse a JSON object into an array of (``key``, ``value``) entries. Return null for any other input.

    For duplicate keys, only the last value is kept.
    """

    def deduplicate_entries(record: Column) -> Column:
        keys = F.map_keys(record)
        entries = F.map_entries(record)
        last_entries = F.filter(
            entries,
            lambda entry, index: F.array_position(F.reverse(keys), entry["key"])
            == F.size(keys) - index,
        )
        return F.when(
            F.size(F.array_distinct(keys)) < F.size(keys), last_entries
        ).otherwise(entries)

    def untag_entry(entry: Column) -> Column:
        is_tagged = entry["value"].contains(_NUMBER_TAG)
        return F.when(
            is_tagged, entry.withField("value", _untag_numbers(entry["value"]))
        ).otherwise(entry)

    # A map with duplicate keys cannot be rebuilt, so convert it to entries before untagging the values.
    parsed = _parse_preserving_numbers(
        text, MapType(StringType(), StringType()), lambda record: record
    )
    return F.transform(bind(parsed, deduplicate_entries), untag_entry)


def mark_ambiguous_strings(text: ColumnOrName) -> Column:
    """Add a marker to JSON string values that resemble other types. Keys and JSON validity are unaffected."""
    return F.regexp_replace(
        text, _AMBIGUOUS_STRING_START_PATTERN, f':"{_STRING_MARKER}'
    )


def strip_string_markers(value: ColumnOrName) -> Column:
    """Remove string markers from a value parsed from marked JSON, restoring the original parsed value."""
    first_char = F.substring(value, 1, 1)
    return F.coalesce(
        F.when(first_char == _STRING_MARKER, F.substr(value, F.lit(2))),
        F.when(
            first_char.isin("[", "{"),
            F.regexp_replace(value, f':"{_STRING_MARKER}', ':"'),
        ),
        value,
    )


def infer_json_type(value: Column) -> Column:
    """Return the type of a value parsed from marked JSON: string, number, boolean, array, object or null."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value.isin("true", "false"), "boolean")
        .when(matches(value, _NUMBER_PATTERN), "number")
        .otherwise("string")
    )


def is_falsy(value: Column) -> Column:
    """Check whether a value parsed from marked JSON is an empty string, zero, false, or an empty collection."""
    may_be_zero = value.startswith("0") | value.startswith("-0")
    return value.isin(_STRING_MARKER, "false", "[]", "{}") | (
        may_be_zero & matches(value, _ZERO_PATTERN)
    )
