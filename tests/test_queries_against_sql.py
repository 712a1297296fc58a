"""Test that every query with a SQL equivalent returns the same rows as DuckDB on sample and edge-case data."""

import pytest

from specyard.queries import (
    catalog,
    catalog_sql,
    cleaning,
    cleaning_sql,
    deliveries,
    deliveries_sql,
    extracts,
    extracts_sql,
    loads,
    loads_sql,
    profiles,
    profiles_sql,
    streams,
    streams_sql,
)
from tests.support import assert_tables_equal, run_sql

SQL_BY_QUERY = {
    extracts.parameter_grid: extracts_sql.PARAMETER_GRID,
    extracts.extract_to_raw_stage: extracts_sql.EXTRACT_TO_RAW_STAGE,
    extracts.cached_extract: extracts_sql.CACHED_EXTRACT,
    extracts.resume_extract: extracts_sql.RESUME_EXTRACT,
    extracts.extract_and_append: extracts_sql.EXTRACT_AND_APPEND,
    extracts.staged_overwrite_load: extracts_sql.STAGED_OVERWRITE_LOAD,
    extracts.drop_empty_responses: extracts_sql.DROP_EMPTY_RESPONSES,
    extracts.flatten_responses: extracts_sql.FLATTEN_RESPONSES,
    extracts.failed_responses: extracts_sql.FAILED_RESPONSES,
    extracts.request_coverage: extracts_sql.REQUEST_COVERAGE,
    extracts.extract_run_summary: extracts_sql.EXTRACT_RUN_SUMMARY,
    extracts.monthly_quota_usage: extracts_sql.MONTHLY_QUOTA_USAGE,
    extracts.refresh_plan: extracts_sql.REFRESH_PLAN,
    deliveries.json_array_scan: deliveries_sql.JSON_ARRAY_SCAN,
    deliveries.json_array_sink: deliveries_sql.JSON_ARRAY_SINK,
    deliveries.json_lines_scan: deliveries_sql.JSON_LINES_SCAN,
    deliveries.transform_to_stage: deliveries_sql.TRANSFORM_TO_STAGE,
    deliveries.raw_file_audit: deliveries_sql.RAW_FILE_AUDIT,
    deliveries.records_to_table: deliveries_sql.RECORDS_TO_TABLE,
    deliveries.derive_table_definition: deliveries_sql.DERIVE_TABLE_DEFINITION,
    deliveries.key_coverage_by_make: deliveries_sql.KEY_COVERAGE_BY_MAKE,
    deliveries.schema_drift_by_run: deliveries_sql.SCHEMA_DRIFT_BY_RUN,
    loads.create_table_if_absent: loads_sql.NARROW_TABLE_ROWS,
    loads.table_append: loads_sql.TABLE_APPEND,
    loads.jdbc_scan: loads_sql.NARROW_TABLE_ROWS,
    loads.jdbc_overwrite: loads_sql.DISTINCT_NARROW_ROWS,
    loads.json_lines_sink: loads_sql.JSON_LINES_SINK,
    loads.load_stage_to_database: loads_sql.LOAD_STAGE_TO_DATABASE,
    loads.narrow_append_load: loads_sql.NARROW_APPEND_LOAD,
    loads.profile_transform_overwrite: loads_sql.PROFILE_TRANSFORM_OVERWRITE,
    loads.recreate_with_found_keys: loads_sql.RECREATE_WITH_FOUND_KEYS,
    loads.replay_quarantine: loads_sql.REPLAY_QUARANTINE,
    loads.require_columns: loads_sql.REQUIRE_COLUMNS,
    loads.widen_narrow_table: loads_sql.WIDEN_NARROW_TABLE,
    loads.bulk_load_from_files: loads_sql.BULK_LOAD_FROM_FILES,
    loads.upsert_narrow_table: loads_sql.UPSERT_NARROW_TABLE,
    loads.append_new_rows_only: loads_sql.APPEND_NEW_ROWS_ONLY,
    loads.dedupe_narrow_table: loads_sql.DEDUPE_NARROW_TABLE,
    loads.replace_refetched_slices: loads_sql.REPLACE_REFETCHED_SLICES,
    loads.spec_history: loads_sql.SPEC_HISTORY,
    loads.reconcile_warehouse: loads_sql.RECONCILE_WAREHOUSE,
    cleaning.normalize_specs: cleaning_sql.NORMALIZE_SPECS,
    cleaning.cast_integer: cleaning_sql.CAST_INTEGER,
    cleaning.parse_quantity: cleaning_sql.PARSE_QUANTITY,
    cleaning.project_to_schema: cleaning_sql.PROJECT_TO_SCHEMA,
    cleaning.empty_to_null: cleaning_sql.EMPTY_TO_NULL,
    cleaning.union_batches: cleaning_sql.UNION_BATCHES,
    cleaning.parse_all_quantities: cleaning_sql.PARSE_ALL_QUANTITIES,
    cleaning.parse_engine_figures: cleaning_sql.PARSE_ENGINE_FIGURES,
    cleaning.parse_tire_sizes: cleaning_sql.PARSE_TIRE_SIZES,
    cleaning.repair_unreadable_weights: cleaning_sql.REPAIR_UNREADABLE_WEIGHTS,
    cleaning.fill_missing_weights: cleaning_sql.FILL_MISSING_WEIGHTS,
    cleaning.plausible_weight_ranges: cleaning_sql.PLAUSIBLE_WEIGHT_RANGES,
    cleaning.unloadable_values: cleaning_sql.UNLOADABLE_VALUES,
    cleaning.unit_mismatches: cleaning_sql.UNIT_MISMATCHES,
    cleaning.conflicting_model_years: cleaning_sql.CONFLICTING_MODEL_YEARS,
    profiles.row_count: profiles_sql.ROW_COUNT,
    profiles.distinct_row_count: profiles_sql.DISTINCT_ROW_COUNT,
    profiles.duplicate_row_count: profiles_sql.DUPLICATE_ROW_COUNT,
    profiles.column_profile: profiles_sql.COLUMN_PROFILE,
    profiles.value_format_profile: profiles_sql.VALUE_FORMAT_PROFILE,
    profiles.preview: profiles_sql.PREVIEW,
    profiles.preview_rows: profiles_sql.PREVIEW_ROWS,
    profiles.rows_at_positions: profiles_sql.ROWS_AT_POSITIONS,
    profiles.row_at: profiles_sql.ROW_AT,
    catalog.catalog_as_of: catalog_sql.CATALOG_AS_OF,
    catalog.cap_records_per_pair: catalog_sql.CAP_RECORDS_PER_PAIR,
    catalog.merge_sparse_records: catalog_sql.MERGE_SPARSE_RECORDS,
    catalog.spec_field_changes: catalog_sql.SPEC_FIELD_CHANGES,
    catalog.weight_summary: catalog_sql.WEIGHT_SUMMARY,
    catalog.power_to_weight_leaders: catalog_sql.POWER_TO_WEIGHT_LEADERS,
    catalog.model_year_weight_changes: catalog_sql.MODEL_YEAR_WEIGHT_CHANGES,
    catalog.make_spellings: catalog_sql.MAKE_SPELLINGS,
    streams.stream_response_ingest: streams_sql.STREAM_RESPONSE_INGEST,
    streams.stream_raw_file_load: streams_sql.STREAM_RAW_FILE_LOAD,
    streams.stream_upsert_latest: streams_sql.STREAM_UPSERT_LATEST,
    streams.stream_drop_repeats: streams_sql.STREAM_DROP_REPEATS,
    streams.stream_request_health: streams_sql.STREAM_REQUEST_HEALTH,
    streams.stream_open_failures: streams_sql.STREAM_OPEN_FAILURES,
    streams.stream_key_registry: streams_sql.STREAM_KEY_REGISTRY,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = run_sql(data_dir, SQL_BY_QUERY[query])
    assert expected.num_rows > 0
    assert_tables_equal(query(spark, data_dir), expected)
