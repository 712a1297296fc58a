"""Track the change history of each model year across its successive records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specyard.operators.ordered import (
    OrderedGroups,
    lead_struct,
    position,
    lag_struct,
    total,
)
from specyard.schemas import CONTENT_COLUMNS, MODEL_YEAR_KEY, RECORD_ORDER


def _with_content_array(records: DataFrame) -> DataFrame:
    """Pack the content columns into one array. Array comparison is element-wise and null-safe."""
    return records.selectExpr(
        *MODEL_YEAR_KEY,
        *RECORD_ORDER,
        f"array({', '.join(CONTENT_COLUMNS)}) AS content",
    )


def versions(records: DataFrame) -> DataFrame:
    """Build each model year's SCD Type 2 history: one row per run of identical content, with its validity period.

    ``records`` must have a complete model year key. Reverting to earlier content starts a new version.
    """
    model_years = OrderedGroups(records, MODEL_YEAR_KEY, RECORD_ORDER)
    lagged = model_years.annotate(
        _with_content_array(records),
        before=lag_struct("content"),
        place=position(),
        deliveries=total(F.lit(1)),
    )
    version_starts = lagged.filter("before IS NULL OR before.content != content").drop(
        "before"
    )
    numbered = model_years.annotate(
        version_starts,
        version_no=position(),
        successor=lead_struct("fetched_at", "place"),
    )
    return numbered.selectExpr(
        *MODEL_YEAR_KEY,
        *(
            f"content[{index}] AS {column}"
            for index, column in enumerate(CONTENT_COLUMNS)
        ),
        "int(version_no) AS version_no",
        "record_id AS first_record_id",
        "fetched_at AS valid_from",
        "successor.fetched_at AS valid_to",
        "coalesce(successor.place, deliveries + 1) - place AS record_count",
    )


def detect_field_changes(records: DataFrame) -> DataFrame:
    """Return one row per field ``filled``, ``removed`` or ``changed`` since the model year's previous record."""
    model_years = OrderedGroups(records, MODEL_YEAR_KEY, RECORD_ORDER)
    lagged = model_years.annotate(
        _with_content_array(records), before=lag_struct("content")
    )
    id_columns = ["record_id", *MODEL_YEAR_KEY, "fetched_at"]
    unpivoted = lagged.filter("before.content != content").select(
        *id_columns,
        F.inline(
            F.arrays_zip(F.lit(list(CONTENT_COLUMNS)), "before.content", "content")
        ).alias("column_name", "old_text", "new_text"),
    )
    kind = F.expr(
        "CASE WHEN old_text IS NULL THEN 'filled' WHEN new_text IS NULL THEN 'removed' ELSE 'changed' END"
    )
    return unpivoted.filter("old_text IS DISTINCT FROM new_text").withColumn(
        "change_kind", kind
    )


def coalesce_latest_values(records: DataFrame) -> DataFrame:
    """Return one row per model year with the latest non-null, non-empty value of each content column."""
    with_sort_key = records.withColumn("_stamp", F.struct(*RECORD_ORDER))
    latest_values = (
        F.expr(f"max_by({name}, if({name} != '', _stamp, NULL)) AS {name}")
        for name in CONTENT_COLUMNS
    )
    return with_sort_key.groupBy(*MODEL_YEAR_KEY).agg(
        *latest_values,
        F.expr("count(1) AS record_count"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
