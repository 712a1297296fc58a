"""Tests for the transform, load and maintenance jobs: output, quarantined records and idempotency."""

import gzip
import json
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from specyard.errors import DataQualityError
from specyard.operators.conform import normalize
from specyard.plans import flows, maintain, transform
from specyard.plans.extract import ExtractPlan, extract
from specyard.queries import loads, loads_sql
from specyard.schemas import NARROW_TABLE
from specyard.session import create_small_dataframe
from specyard.sinks.delimited import export_delimited, read_delimited
from specyard.sources.service import ReplayService
from specyard.sources.tables import read_table
from tests.support import (
    assert_tables_equal,
    make_landed_df,
    records,
    make_response_row,
    run_sql,
    make_spec_record,
    to_sorted_tuples,
    values,
    write_files,
    write_tables,
)


@pytest.fixture
def delivered(tmp_path) -> str:
    """Create a raw stage with two valid records, one incomplete record and three intentionally malformed files."""
    valid_record = make_spec_record(
        model="Rider's Ñandú ",
        year=2020,
        power=0,
        engine="0",
        cooling="",
        starter=False,
        dry_weight="9 kg",
    )
    return write_files(
        tmp_path / "delivered here",
        {
            "june/indented.json": json.dumps(
                [valid_record, make_spec_record(year="soon", type=None)], indent=4
            ),
            "july/one line.json": [valid_record],
            "no-records.json": [],
            "cut.json": '[{"make": "Alder"}, {"make": "Al',
            "lines.json": "{}\n{}\n",
            "zero-bytes.json": "",
        },
    )


def get_file_names(df) -> list[str]:
    return values(df, "substring_index(file_path, '/', -1)")


def test_keys_differing_only_in_case_map_to_separate_columns(spark, tmp_path):
    content = '[{"make": "a", "Make": 1.50, "dry_weight_kg": 7, "Dry_Weight_Kg": "", "z.z": null}]'
    data_dir = write_tables(tmp_path, raw_files=[{"file_id": 1, "content": content}])
    actual = to_sorted_tuples(
        loads.recreate_with_found_keys(spark, data_dir),
        "make",
        "dry_weight_kg",
        "other_columns",
    )
    assert actual == [("a", None, "Dry_Weight_Kg=|Make=1.50|z.z")]


def test_corrupt_lines_are_retained_and_quarantined(spark, tmp_path, quarantine):
    input_dir = write_files(
        tmp_path / "lines",
        {"a.jsonl": '{"make": "a"}\r\n\n \t\n[]\n[{}, {"make": 1}]\n {"cut\n'},
    )
    df = transform.read_json_lines(spark, input_dir, quarantine)
    assert to_sorted_tuples(df, "make", "corrupt_line") == [
        (None, None),
        (None, ' {"cut'),
        ("1", None),
        ("a", None),
    ]
    assert to_sorted_tuples(quarantine.read("scan")) == [(' {"cut', "damaged_line")]


def replay(spark, *response_records):
    responses_df = make_landed_df(
        spark, "api_responses", [make_response_row(1, list(response_records))]
    )
    return ExtractPlan(
        create_small_dataframe(spark, [("Alder",)], "make string"),
        ReplayService(responses_df),
        [2019],
    )


def test_compacting_empty_stage_writes_no_part_files(spark, tmp_path, quarantine):
    transform.compact_stage(
        spark,
        write_files(tmp_path / "raw", {"a.json": []}),
        f"{tmp_path}/compact",
        quarantine,
    )
    assert not list((tmp_path / "compact").rglob("part-*"))


def test_staged_flow_parses_json_once_per_step(
    spark, tmp_path, catalog_table, quarantine, written_plans
):
    flows.overwrite_flow(
        replay(spark, make_spec_record()),
        f"{tmp_path}/raw",
        f"{tmp_path}/typed",
        catalog_table,
        quarantine,
    )
    assert (
        sum(
            plan.count("from_json(") + plan.count("FileScan json")
            for plan in written_plans
        )
        == 3
    )


@pytest.mark.parametrize(
    "record",
    [
        make_spec_record(type=None),
        make_spec_record(dry_weight="128kg"),
        "not an object",
    ],
)
def test_staged_flow_fails_before_load_in_strict_mode(
    spark, tmp_path, catalog_table, strict, record
):
    with pytest.raises(DataQualityError):
        flows.overwrite_flow(
            replay(spark, record),
            f"{tmp_path}/raw",
            f"{tmp_path}/typed",
            catalog_table,
            strict,
        )
    assert not spark.catalog.tableExists(catalog_table.name)


def test_delimited_round_trip_preserves_values(spark, tmp_path):
    rng = random.Random(5)
    tokens = [
        "\\",
        "|",
        "\n",
        "\r",
        "\t",
        '"',
        " ",
        "N",
        "134",
        "012",
        "\ufeff",
        "\x00",
        "🏁",
    ]
    texts = [
        None,
        "",
        "\\N",
        "None",
        *("".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(600)),
    ]
    rows = [("\ufefffirst", 1, ""), *zip(texts, range(999), reversed(texts))]
    df = create_small_dataframe(spark, rows, "a string, b int, c string")
    export_delimited(df, str(tmp_path))
    assert_tables_equal(read_delimited(spark, str(tmp_path), df.schema), df)


def test_append_new_rows_is_incremental_and_idempotent(spark, table, quarantine):
    source_df = records(
        spark,
        make_spec_record(model="a"),
        make_spec_record(model="b"),
        make_spec_record(model="b", power=""),
        make_spec_record(model="B"),
    )
    batches = [source_df.filter("model = 'a'"), source_df, source_df]
    appended_models = [
        values(maintain.append_new_rows(batch_df, table, quarantine), "model")
        for batch_df in batches
    ]
    assert appended_models == [["a"], ["B", "b"], []]
    assert values(table.read(), "model") == ["B", "a", "b"]


def test_deduplicate_table_preserves_schema(spark, table):
    table.create_if_absent(NARROW_TABLE)
    table.append(
        records(
            spark, make_spec_record(), make_spec_record(), make_spec_record(power="")
        )
    )
    assert to_sorted_tuples(maintain.deduplicate_table(table), "power", "copies") == [
        (None, 2),
        ("", 1),
    ]
    assert (
        values(table.read(), "power") == [None, ""]
        and table.definition().schema == NARROW_TABLE.schema
    )


def test_merge_history_is_independent_of_batching(spark, odd_dir, catalog_table):
    records_df = read_table(spark, odd_dir, "spec_records")
    batch_col = F.pmod(F.xxhash64("record_id"), F.lit(3))
    for batch_id in (0, 1, 2, 2):
        maintain.merge_history(
            records_df.filter(batch_col == batch_id),
            records_df.filter(batch_col < batch_id),
            catalog_table,
        )
    assert_tables_equal(catalog_table.read(), run_sql(odd_dir, loads_sql.SPEC_HISTORY))
