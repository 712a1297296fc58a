"""Reports on source deliveries: JSON schema inference, key coverage, schema drift and file audits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from specyard.functions.evaluation import evaluate_once
from specyard.functions.strict_json import json_record_keys
from specyard.functions.text import digest
from specyard.operators.groups import with_group_aggregates
from specyard.operators.json_records import (
    MAX_COLUMNS,
    collect_columns,
    column_names,
    explode_json_entries,
)
from specyard.operators.ordered import (
    OrderedGroups,
    lead_struct,
    position,
    lag_struct,
    total,
)
from specyard.schemas import NARROW_COLUMNS, SPEC_COLUMNS, TableDefinition
from specyard.storage.scratch import materialize, materialize_with_count

_DATA_TYPES = {
    "boolean": BooleanType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "string": StringType(),
}


def _explode_json_entries(
    lines: DataFrame, keep: tuple[str, ...] = (), pick: tuple[str, ...] = ()
) -> DataFrame:
    """Deduplicate redelivered lines and explode the top-level entries of those that are JSON objects."""
    return explode_json_entries(
        lines.select("line_id", "payload", *keep).distinct(), "payload", keep, pick
    )


def describe_keys(lines: DataFrame) -> DataFrame:
    """Infer a column definition for each JSON key: ordinal position, ``data_type``, ``nullable`` and ``max_bytes``."""
    key_stats, row_count = materialize_with_count(
        _explode_json_entries(lines)
        .groupBy(F.col("key_name").alias("column_name"))
        .agg(
            F.expr("count_if(key_name IS NULL) AS objects"),
            F.expr("count(value_text) AS non_null_count"),
            F.expr("count_if(value_kind = 'boolean') AS booleans"),
            F.expr("count_if(value_kind = 'number') AS numbers"),
            F.expr(
                "count_if(value_kind = 'number' AND try_cast(value_text AS bigint) IS NOT NULL) AS integers"
            ),
            F.expr(
                "max(if(value_kind = 'string', octet_length(value_text), NULL)) AS max_bytes"
            ),
        )
    )
    # The row holding the object count has a null key, so it sorts first.
    key_order = OrderedGroups(key_stats, [], ["column_name"], row_count)
    numbered_keys = key_order.annotate(
        key_stats, place=position(), all_objects=total("objects")
    )
    return numbered_keys.filter("column_name IS NOT NULL").selectExpr(
        "int(place - 1) AS column_no",
        "column_name",
        """CASE non_null_count WHEN 0 THEN 'string' WHEN booleans THEN 'boolean' WHEN integers THEN 'bigint'
                               WHEN numbers THEN 'double' ELSE 'string' END AS data_type""",
        "non_null_count < all_objects AS nullable",
        "non_null_count",
        "max_bytes",
    )


def to_table_definition(
    key_profile: DataFrame, max_columns: int = MAX_COLUMNS
) -> TableDefinition:
    """Convert the output of :func:`describe_keys` to a table definition."""
    columns = sorted(
        collect_columns(key_profile, max_columns), key=lambda column: column.column_no
    )
    names = column_names(column.column_name for column in columns)
    fields = [
        StructField(
            names[column.column_name], _DATA_TYPES[column.data_type], column.nullable
        )
        for column in columns
    ]
    return TableDefinition(StructType(fields))


def compute_key_coverage(lines: DataFrame) -> DataFrame:
    """Compute the fill rate per make and JSON key, and report which warehouse tables include the key."""
    counts = (
        _explode_json_entries(lines, pick=("make",))
        .groupBy(F.struct("make").alias("maker"), "key_name")
        .agg(
            F.expr("count_if(key_name IS NULL) AS objects"),
            F.expr("count_if(value_text != '') AS filled_records"),
        )
    )
    target_tables = (
        F.when(F.col("key_name").isin(*NARROW_COLUMNS), "both")
        .when(F.col("key_name").isin(*SPEC_COLUMNS), "wide")
        .otherwise("neither")
    )
    with_totals = with_group_aggregates(
        materialize(counts), ["maker"], "key_name", make_records=(F.sum, "objects")
    )
    return with_totals.filter("key_name IS NOT NULL").select(
        "maker.make",
        "key_name",
        "make_records",
        "filled_records",
        F.expr("filled_records / make_records AS filled_share"),
        target_tables.alias("kept_by"),
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Find the keys that were ``added``, ``removed`` or ``retyped`` in each run compared with the previous run."""
    key_types = materialize(
        _explode_json_entries(lines, keep=("run_id",))
        .filter("key_name IS NULL OR value_text IS NOT NULL")
        .dropDuplicates(["run_id", "key_name", "value_kind"])
        .groupBy("run_id", "key_name")
        .agg(F.expr("array_join(array_sort(collect_set(value_kind)), ',') AS kinds"))
    )
    runs = key_types.filter("key_name IS NULL").select("run_id")
    run_order = OrderedGroups(runs, [], ["run_id"])
    adjacent_runs = run_order.annotate(
        runs, before=lag_struct("run_id"), after=lead_struct("run_id")
    )
    # Emit each run's types twice: as the new types versus the previous run, and as the old types versus the next.
    comparison_rows = (
        key_types.filter("key_name IS NOT NULL")
        .join(adjacent_runs, "run_id")
        .selectExpr(
            """stack(2, run_id, before.run_id, key_name, NULL, kinds, after.run_id, run_id, key_name, kinds, NULL)
           AS (run_id, previous_run_id, key_name, old_kinds, new_kinds)"""
        )
    )
    drift = F.expr(
        "CASE WHEN old_kinds IS NULL THEN 'added' WHEN new_kinds IS NULL THEN 'removed' ELSE 'retyped' END"
    )
    return (
        comparison_rows.filter("run_id IS NOT NULL AND previous_run_id IS NOT NULL")
        .groupBy("run_id", "previous_run_id", "key_name")
        .agg(
            F.max("old_kinds").alias("old_kinds"), F.max("new_kinds").alias("new_kinds")
        )
        .filter("old_kinds IS DISTINCT FROM new_kinds")
        .withColumn("drift", drift)
    )


def audit_files(array_files: DataFrame) -> DataFrame:
    """Report each file's size, status (``ok``, ``empty``, ``unreadable``), record and key counts, and any file it duplicates."""
    parsed = array_files.select(
        "file_id",
        "file_path",
        F.expr("bigint(octet_length(content)) AS size_bytes"),
        digest("content").alias("digest"),
        evaluate_once(json_record_keys("content")).alias("keys"),
    )
    file_stats = parsed.selectExpr(
        "* EXCEPT (keys)",
        "CASE WHEN keys IS NULL THEN 'unreadable' WHEN array_size(keys) = 0 THEN 'empty' ELSE 'ok' END AS verdict",
        "bigint(array_size(keys)) AS record_count",
        "array_size(array_distinct(flatten(keys))) AS key_count",
    )
    with_original = with_group_aggregates(
        materialize(file_stats), ["digest"], "file_id", original=(F.min, "file_id")
    )
    return with_original.selectExpr(
        "* EXCEPT (digest, original)", "nullif(original, file_id) AS copy_of"
    )
