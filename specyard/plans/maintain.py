"""Maintenance jobs that update a warehouse table without appending duplicates or running a full reload.

Each job makes a single atomic change to its table and is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specyard.functions.evaluation import evaluate_once
from specyard.functions.numbers import cast_integer
from specyard.operators import history, responses, validate
from specyard.operators.conform import (
    union_batches,
    with_integer_year,
    filter_valid_model_years,
)
from specyard.operators.groups import skew_join, newest
from specyard.operators.json_records import explode_json_arrays
from specyard.operators.reconcile import compare_model_years
from specyard.plans.load import STEP, admit_narrow
from specyard.reports.estimates import summarize_runs
from specyard.schemas import (
    MODEL_YEAR_KEY,
    NARROW_COLUMNS,
    NARROW_OPTIONAL_COLUMNS,
    NARROW_TABLE,
    RECORD_ORDER,
    REQUEST_KEY,
    RESPONSE_ORDER,
    TableDefinition,
)
from specyard.sinks.quarantine import Quarantine
from specyard.sinks.table import Table
from specyard.storage.scratch import materialize


def upsert_latest(
    records_df: DataFrame, table: Table, quarantine: Quarantine
) -> DataFrame:
    """Upsert the latest record per model year into the narrow table, replacing all existing rows for that key.

    Returns the merged table with a ``merge_action``: ``inserted``, ``updated``, ``unchanged`` or ``kept``.
    """
    valid_df, _ = admit_narrow(records_df, quarantine)
    source_df = materialize(
        newest(valid_df, MODEL_YEAR_KEY, RECORD_ORDER).select(
            "record_id", *NARROW_COLUMNS
        )
    )
    keys_df = source_df.select(*MODEL_YEAR_KEY)
    table.create_if_absent(NARROW_TABLE)

    action = F.expr(
        "CASE verdict WHEN 'source_only' THEN 'inserted' WHEN 'equal' THEN 'unchanged' ELSE 'updated' END"
    )
    comparison_df = compare_model_years(source_df, table.read(near=keys_df)).filter(
        "record_id IS NOT NULL"
    )
    actions_df = materialize(
        comparison_df.select(*MODEL_YEAR_KEY, action.alias("merge_action"))
    )
    table.replace_keys(keys_df, source_df)
    return skew_join(
        table.read(), actions_df, MODEL_YEAR_KEY, F.struct("*"), "left"
    ).fillna({"merge_action": "kept"})


def append_new_rows(
    records_df: DataFrame, table: Table, quarantine: Quarantine
) -> DataFrame:
    """Append and return the distinct rows that are not already in the narrow table."""
    valid_df, _ = admit_narrow(records_df, quarantine)
    table.create_if_absent(NARROW_TABLE)
    # A single aggregation over the union deduplicates before the shuffle and gives null-safe equality.
    incoming_df = valid_df.selectExpr(*NARROW_COLUMNS, "false AS held")
    combined_df = incoming_df.unionByName(
        table.read().selectExpr(*NARROW_COLUMNS, "true AS held")
    )
    distinct_df = combined_df.groupBy(*NARROW_COLUMNS).agg(
        F.bool_or("held").alias("held")
    )
    new_rows_df = materialize(distinct_df.filter("NOT held").drop("held"))
    table.append(new_rows_df)
    return new_rows_df


def deduplicate_table(table: Table) -> DataFrame:
    """Rewrite a table without duplicates. Return the distinct rows with their original counts in ``copies``."""
    existing_df = table.read()
    counts_df = materialize(
        existing_df.groupBy(*existing_df.columns).agg(F.expr("count(1) AS copies"))
    )
    table.replace(counts_df)
    return counts_df


def replace_slices(
    log_df: DataFrame, table: Table, quarantine: Quarantine
) -> DataFrame:
    """Overwrite each (make, year) slice of the narrow table with its latest successful response in ``log_df``, if any.

    An empty response clears its slice because the models were withdrawn; failed responses are ignored. Records from
    another slice are quarantined. Returns one row per slice with the ``response_id`` used, ``rows_before``,
    ``rows_after`` and the quarantined record count in ``set_aside``.
    """
    successful_df = log_df.withColumn(
        "record_count", evaluate_once(responses.record_count())
    ).filter("record_count >= 0")
    latest_df = materialize(
        newest(successful_df, REQUEST_KEY, RESPONSE_ORDER).select(
            *REQUEST_KEY, "response_id", "body"
        )
    )
    renamed_df = latest_df.withColumnsRenamed(
        {"make": "request_make", "year": "request_year"}
    )
    lineage_columns = ["response_id", "request_make", "request_year"]
    records_df = materialize(
        explode_json_arrays(
            renamed_df, "body", lineage_columns, NARROW_COLUMNS, NARROW_OPTIONAL_COLUMNS
        )
    )

    is_complete = validate.is_complete()
    is_valid = (
        is_complete
        & (F.col("make") == F.col("request_make"))
        & (cast_integer("year") == F.col("request_year"))
    )
    reason = F.when(is_complete, "other_slice").otherwise(validate.missing_reason())
    quarantine.put(
        STEP, records_df.filter(~is_valid).drop("readable").withColumn("reason", reason)
    )

    table.create_if_absent(NARROW_TABLE)
    counts_before_df = materialize(
        table.read().groupBy(*REQUEST_KEY).agg(F.expr("count(1) AS rows_before"))
    )
    table.replace_keys(
        latest_df.select(*REQUEST_KEY), with_integer_year(records_df.filter(is_valid))
    )

    audit_dfs = {
        "before": counts_before_df,
        "answer": latest_df.select(*REQUEST_KEY, "response_id"),
        "after": table.read().selectExpr(*REQUEST_KEY, "1L AS rows_after"),
        "quarantine": quarantine.read(STEP).selectExpr(
            "request_make make", "request_year year", "1L AS set_aside"
        ),
    }
    counts = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("rows_before", "rows_after", "set_aside")
    )
    return (
        union_batches(audit_dfs, "fact")
        .groupBy(*REQUEST_KEY)
        .agg(F.max("response_id").alias("response_id"), *counts)
    )


def build_history(records_df: DataFrame, table: Table) -> int:
    """Rebuild the history table from all landed records and return the number of versions written."""
    versions_df = history.versions(filter_valid_model_years(records_df))
    table.create_if_absent(TableDefinition(versions_df.schema))
    return table.replace(versions_df)


def merge_history(batch_df: DataFrame, prior_df: DataFrame, table: Table) -> None:
    """Merge a batch of landed records into the history table.

    ``prior_df`` contains the records the table was built from. A late-arriving record can split a closed version,
    so the model years in the batch are rebuilt from all their records. Other model years are unchanged.
    """
    valid_df = filter_valid_model_years(batch_df)
    affected_keys_df = materialize(valid_df.select(*MODEL_YEAR_KEY).distinct())
    affected_prior_df = skew_join(
        filter_valid_model_years(prior_df),
        affected_keys_df,
        MODEL_YEAR_KEY,
        "record_id",
        "left_semi",
    )
    versions_df = history.versions(materialize(valid_df.unionByName(affected_prior_df)))
    table.create_if_absent(TableDefinition(versions_df.schema))
    table.replace_keys(affected_keys_df, versions_df)


def update_run_summaries(records_df: DataFrame, table: Table) -> int:
    """Upsert a summary for each run in ``records_df`` and return the total number of runs in the table."""
    summaries_df = summarize_runs(records_df)
    table.create_if_absent(TableDefinition(summaries_df.schema))
    combined_df = (
        table.read()
        .withColumn("fresh", F.lit(False))
        .unionByName(summaries_df.withColumn("fresh", F.lit(True)))
    )
    return table.replace(newest(combined_df, ["run_id"], ["fresh"]))
