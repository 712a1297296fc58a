"""Tests for the CLI and for requirements common to all built-in queries."""

import pytest

from specyard.cli import API_KEY_ENV_VAR, QUERIES, main
from specyard.queries import cleaning_sql, extracts_sql, loads_sql
from tests.support import assert_tables_equal, run_sql, write_tables

# These queries profile their input, so they return rows even when it is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "cached_extract": 3,
    "column_profile": 44,
    "distinct_row_count": 1,
    "duplicate_row_count": 2,
    "profile_transform_overwrite": 43,
    "row_count": 1,
    "approx_column_cardinality": 41,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", QUERIES)
def test_queries_handle_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


def test_etl_steps_run_as_separate_commands(spark, odd_dir, tmp_path, catalog_table):
    raw_args = ["--raw", str(tmp_path / "raw")]
    typed_args = ["--typed", str(tmp_path / "typed")]
    quarantine_args = ["--quarantine", str(tmp_path / "quarantine")]
    source_args = [
        "--replay",
        f"{odd_dir}/api_responses.parquet",
        "--makes-table",
        f"{odd_dir}/manufacturers.parquet",
    ]
    assert main(["transform", *raw_args, *typed_args, *quarantine_args]) == 1
    assert (
        main(
            [
                "extract",
                *source_args,
                "--years-per-pass",
                "4",
                *raw_args,
                *quarantine_args,
            ]
        )
        == 0
    )
    assert (
        main(["transform", *raw_args, *typed_args, *quarantine_args, "--strict"]) == 1
    )
    assert main(["transform", *raw_args, *typed_args, *quarantine_args]) == 0
    assert (
        main(["load", *typed_args, "--table", catalog_table.name, *quarantine_args])
        == 0
    )
    assert_tables_equal(
        catalog_table.read(), run_sql(odd_dir, extracts_sql.STAGED_OVERWRITE_LOAD)
    )


def test_maintenance_commands_operate_on_same_table(
    spark, odd_dir, tmp_path, catalog_table
):
    table_args = [
        "--table",
        catalog_table.name,
        "--table-location",
        catalog_table.location,
    ]
    load_args = [
        *table_args,
        "--data-dir",
        odd_dir,
        "--quarantine",
        str(tmp_path / "quarantine"),
    ]
    assert main(["dedupe", *table_args]) == 1
    assert main(["bulk-load", "--to", str(tmp_path / "export"), *load_args]) == 0
    assert main(["append-new", *load_args]) == 0
    assert main(["dedupe", *table_args]) == 0
    assert_tables_equal(
        catalog_table.read(),
        run_sql(odd_dir, f"SELECT DISTINCT * FROM ({loads_sql.BULK_LOAD_FROM_FILES})"),
    )


def test_query_command_saves_result_as_parquet(spark, odd_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "normalize_specs",
                "--data-dir",
                odd_dir,
                "--save",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert_tables_equal(
        spark.read.parquet(str(tmp_path / "out")),
        run_sql(odd_dir, cleaning_sql.NORMALIZE_SPECS),
    )


def test_live_extract_requires_api_key(spark, tmp_path, monkeypatch, caplog):
    monkeypatch.delenv(API_KEY_ENV_VAR, raising=False)
    path_args = [
        "--raw",
        str(tmp_path / "raw"),
        "--quarantine",
        str(tmp_path / "quarantine"),
    ]
    assert main(["extract", "--url", "https://specs.example", *path_args]) == 1
    assert API_KEY_ENV_VAR in caplog.text
