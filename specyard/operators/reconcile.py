"""Reconcile the narrow warehouse table against the current source data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specyard.operators.groups import varying_columns
from specyard.schemas import MODEL_YEAR_KEY, NARROW_COLUMNS


def compare_model_years(source: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Compare the source and warehouse rows for each model year present on either side.

    The result contains the key, ``record_id``, ``warehouse_rows``, ``verdict`` and ``differing_columns``.
    ``source`` must have one row per model year. A column mismatches if and only if it varies across the union of the
    source and warehouse rows, so a single aggregation replaces a join and avoids skew from hot keys.
    """
    combined = source.select("record_id", *NARROW_COLUMNS).unionByName(
        warehouse.select(*NARROW_COLUMNS), allowMissingColumns=True
    )
    compared = combined.groupBy(*MODEL_YEAR_KEY).agg(
        F.max("record_id").alias("record_id"),
        F.expr("count(1) - count(record_id) AS warehouse_rows"),
        varying_columns(set(NARROW_COLUMNS) - set(MODEL_YEAR_KEY)).alias("varying"),
    )
    match_status = (
        F.when(F.isnull("record_id"), "warehouse_only")
        .when(F.col("warehouse_rows") == 0, "source_only")
        .when(F.col("varying") == "", "equal")
        .otherwise("different")
    )
    result = compared.withColumn("verdict", match_status)
    return result.withColumn(
        "differing_columns", F.expr("if(verdict = 'different', varying, NULL)")
    ).drop("varying")
