"""Regression tests for physical plan properties that matter at scale and that minor changes can easily break."""

import re

import pytest

from specyard.queries import catalog, cleaning, extracts, profiles
from tests.support import get_physical_plan


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    settings = {
        "spark.sql.maxMetadataStringLength": "10000",
        "spark.sql.debug.maxToStringFields": "1000",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def name(query) -> str:
    return query.__name__ if callable(query) else ""


@pytest.mark.parametrize(
    "query",
    [
        extracts.flatten_responses,
        extracts.failed_responses,
        extracts.drop_empty_responses,
        extracts.request_coverage,
    ],
    ids=name,
)
def test_response_body_is_parsed_once(spark, sample_dir, query):
    plan = get_physical_plan(query(spark, sample_dir))
    # Ignore final aggregates: the plan lists their arguments, but only the partial aggregates evaluate them.
    assert re.sub(r"functions=\[(?!partial_).*", "", plan).count("from_json(") == 1


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (cleaning.normalize_specs, 0),
        (cleaning.union_batches, 0),
        (cleaning.unloadable_values, 0),
        (cleaning.fill_missing_weights, 0),
        (catalog.catalog_as_of, 1),
        (catalog.merge_sparse_records, 1),
        (catalog.spec_field_changes, 1),
        (catalog.weight_summary, 2),
    ],
    ids=name,
)
def test_plan_has_no_unnecessary_shuffles(spark, sample_dir, query, shuffles):
    plan = get_physical_plan(query(spark, sample_dir))
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Python|InArrow|CartesianProduct|NestedLoop", plan)


def test_scan_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(catalog.power_to_weight_leaders(spark, sample_dir))
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    scanned_columns = {field.split(":")[0] for field in schema.split(",")}
    assert scanned_columns == {
        "record_id",
        "fetched_at",
        "make",
        "model",
        "year",
        "type",
        "power",
        "dry_weight",
    }


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (extracts.flatten_responses, "EqualTo(status,200)"),
        (profiles.preview_rows, "LessThanOrEqual(record_id,"),
    ],
    ids=name,
)
def test_filters_are_pushed_down_to_scan(spark, sample_dir, query, pushed):
    assert pushed in get_physical_plan(query(spark, sample_dir))


def test_table_with_enough_partitions_skips_repartition_and_full_file_listing(
    spark, sample_dir, tmp_path, monkeypatch
):
    specs_df = spark.read.parquet(f"{sample_dir}/spec_records.parquet")
    monkeypatch.setattr(
        type(specs_df),
        "inputFiles",
        lambda _: pytest.fail("every file name was fetched"),
    )
    specs_df.repartition(spark.sparkContext.defaultParallelism).write.parquet(
        str(tmp_path / "spec_records.parquet")
    )
    assert "Exchange" not in get_physical_plan(
        cleaning.unit_mismatches(spark, str(tmp_path))
    )
