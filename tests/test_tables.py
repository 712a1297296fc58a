"""Tests for catalog tables, embedded database tables, and their underlying storage."""

from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from specyard.errors import ConfigurationError, LoadError
from specyard.operators.conform import with_integer_year
from specyard.schemas import MODEL_YEAR_KEY, NARROW_TABLE, REQUIRED_COLUMNS, WIDE_TABLE
from specyard.session import create_small_dataframe
from specyard.sinks.catalog import CatalogTable
from specyard.storage import files, scratch
from specyard.storage.versions import VersionedFolder
from tests.support import records, make_spec_record, to_sorted_tuples, values


def make_models_df(spark, *names):
    return records(spark, *(make_spec_record(model=name) for name in names))


def test_create_if_absent_preserves_existing_table(spark, table):
    table.create_if_absent(NARROW_TABLE)
    table.append(make_models_df(spark, "a"))
    table.create_if_absent(WIDE_TABLE)
    assert table.definition().schema == NARROW_TABLE.schema
    assert values(table.read(), "model") == ["a"]


def test_append_adds_rows_and_replace_overwrites_them(spark, table):
    table.create_if_absent(WIDE_TABLE)
    assert [
        table.append(df)
        for df in (
            make_models_df(spark, "a", "b"),
            make_models_df(spark, "a"),
            make_models_df(spark),
        )
    ] == [2, 1, 0]
    assert values(table.read(), "model") == ["a", "a", "b"]
    assert table.replace(table.read().filter("model != 'a'")) == 1
    assert values(table.read(), "model") == ["b"]
    assert table.replace(make_models_df(spark)) == 0
    assert table.read().count() == 0
    assert table.definition().schema == WIDE_TABLE.schema
    assert tuple(table.definition().required) == REQUIRED_COLUMNS


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_raises_and_leaves_table_unchanged(spark, table, write):
    table.create_if_absent(NARROW_TABLE)
    table.append(make_models_df(spark, "old"))
    with pytest.raises(Exception, match="null in the required column model"):
        getattr(table, write)(make_models_df(spark, *"abcdefgh", None).repartition(4))
    with pytest.raises(LoadError):
        getattr(table, write)(make_models_df(spark, "a").drop("type"))
    assert values(table.read(), "model") == ["old"]


@pytest.mark.parametrize("write", ["append", "replace"])
def test_write_succeeds_after_task_retry(spark, table, write):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor was lost")

    df = make_models_df(spark, *"abcdef").repartition(2)
    table.create_if_absent(NARROW_TABLE)
    assert getattr(table, write)(df.mapInArrow(fail_first_attempt, df.schema)) == 6
    assert values(table.read(), "model") == list("abcdef")


def test_jdbc_task_retry_does_not_introduce_duplicates(
    spark, database_table, monkeypatch
):
    table = database_table
    table.create_if_absent(NARROW_TABLE)
    original_jdbc = DataFrameWriter.jdbc
    pending_retries = ["once"]

    def duplicate_first_append(writer, url, name, mode, properties):
        if mode == "append" and pending_retries and pending_retries.pop():
            original_jdbc(writer, url, name, mode, properties)
        original_jdbc(writer, url, name, mode, properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_append)
    table.replace(make_models_df(spark, "a", "a", "b"))
    assert not pending_retries and values(table.read(), "model") == ["a", "a", "b"]


def test_jdbc_read_uses_all_partitions_for_single_year(spark, database_table):
    database_table.create_if_absent(NARROW_TABLE)
    database_table.append(
        records(spark, *(make_spec_record(engine="x" * length) for length in range(55)))
    )
    assert values(
        database_table.read().groupBy(F.spark_partition_id()).count(), "count"
    ) == [18, 18, 19]


def test_jdbc_read_balances_range_partitions_despite_outliers(spark, database_table):
    years = [None, -(2**31), 2**31 - 1, *[*range(2000, 2029)] * 2]
    database_table.recreate(
        create_small_dataframe(spark, [(year,) for year in years], "year int")
    )
    partition_stats_df = (
        database_table.read()
        .groupBy(F.spark_partition_id())
        .agg(F.max("year"), F.count("*"))
    )
    assert to_sorted_tuples(partition_stats_df) == [
        (0, 2008, 20),
        (1, 2018, 20),
        (2, 2**31 - 1, 21),
    ]


def test_jdbc_write_nulls_non_finite_floats_and_preserves_finite_values(
    spark, database_table
):
    float_strings = [
        "NaN",
        "Infinity",
        "-Infinity",
        "3.4028235E38",
        "3.4028233E38",
        "1.5",
    ]
    weights_df = create_small_dataframe(
        spark, [(text,) for text in float_strings], "text string"
    ).selectExpr("float(text) AS kg")
    database_table.recreate(weights_df)
    assert (
        values(database_table.read(), "kg")
        == [None] * 3 + values(weights_df, "kg")[1:4]
    )
    assert (
        spark.read.jdbc(
            database_table.url, '(SELECT COUNT("kg") AS n FROM specs) t'
        ).first()[0]
        == 3
    )


def test_jdbc_table_uses_configured_driver_and_logs_unsupported_layout(
    spark, database_table, caplog
):
    with pytest.raises(Exception, match="no.such.Driver"):
        replace(database_table, properties={"driver": "no.such.Driver"}).read()
    table = replace(
        database_table,
        properties={"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"},
    )
    table.create_if_absent(WIDE_TABLE)
    assert (
        table.append(make_models_df(spark, "a")) == 1
        and "no layout clause" in caplog.text
    )


def upsert_model(spark, table, model):
    updates_df = with_integer_year(
        records(spark, make_spec_record(model=model, power="merged"))
    )
    table.replace_keys(updates_df.select(*MODEL_YEAR_KEY), updates_df)


def test_single_key_upsert_rewrites_only_affected_bucket(spark, catalog_table):
    catalog_table.create_if_absent(NARROW_TABLE)
    catalog_table.append(make_models_df(spark, *map(str, range(99))))
    upsert_model(spark, catalog_table, "1")
    files_before = set(spark.table(catalog_table.name).inputFiles())
    upsert_model(spark, catalog_table, "2")
    files_after = set(spark.table(catalog_table.name).inputFiles())
    assert (len(files_before), len(files_after), len(files_before & files_after)) == (
        8,
        8,
        7,
    )
    (superseded_folder,) = VersionedFolder(spark, catalog_table.location).superseded()
    assert not any(superseded_folder in path for path in files_after)

    assert catalog_table.append(make_models_df(spark, "3", "new")) == 2
    upsert_model(spark, catalog_table, "3")
    reloaded_df = replace(catalog_table, name=f"{catalog_table.name}_later").read()
    assert reloaded_df.count() == 100 and values(
        reloaded_df.filter("power = 'merged'"), "model"
    ) == ["1", "2", "3"]


@pytest.mark.parametrize(("published", "power"), [(False, None), (True, "merged")])
def test_interrupted_upsert_is_atomic(
    spark, catalog_table, monkeypatch, published, power
):
    catalog_table.create_if_absent(NARROW_TABLE)
    catalog_table.append(make_models_df(spark, "a", "b"))
    upsert_model(spark, catalog_table, "a")
    original_write_text = files.write_text

    def interrupt_publish(*args):
        if published:
            original_write_text(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "write_text", interrupt_publish)
        upsert_model(spark, catalog_table, "b")
    assert to_sorted_tuples(catalog_table.read(), "model", "power") == [
        ("a", "merged"),
        ("b", power),
    ]


def test_new_catalog_table_reads_existing_data_at_location(spark, catalog_table):
    catalog_table.create_if_absent(NARROW_TABLE)
    catalog_table.replace(make_models_df(spark, "a"))
    catalog_table.append(make_models_df(spark, "b"))
    new_table = replace(catalog_table, name=f"{catalog_table.name}_later")
    new_table.create_if_absent(WIDE_TABLE)
    assert values(new_table.read(), "model") == ["a", "b"]
    assert new_table.definition() == NARROW_TABLE


def test_table_location_supports_spaces_and_quotes(spark, catalog_table, tmp_path):
    table = replace(catalog_table, location=str(tmp_path / "rider's table"))
    table.create_if_absent(NARROW_TABLE)
    table.replace(make_models_df(spark, "a"))
    assert values(table.read(), "model") == ["a"]


def test_externally_created_table_keeps_format_and_schema(spark, catalog_table):
    spark.sql(
        f"CREATE TABLE {catalog_table.name} (MODEL string, year int) USING orc PARTITIONED BY (year)"
    )
    table = CatalogTable(spark, catalog_table.name)
    table.create_if_absent(NARROW_TABLE)
    table.append(make_models_df(spark, "a", "a"))
    table.replace(table.read().distinct())
    with pytest.raises(LoadError):
        table.recreate(make_models_df(spark))
    assert to_sorted_tuples(table.read()) == [("a", 2019)]


def test_version_becomes_current_only_after_publish_completes(spark, tmp_path):
    versions = VersionedFolder(spark, str(tmp_path))
    with versions.publish() as first_version:
        first_version.facts["records"] = 1
    with pytest.raises(KeyboardInterrupt), versions.publish() as interrupted_version:
        spark.range(1).write.json(interrupted_version.folder)
        raise KeyboardInterrupt
    assert (versions.current(), versions.superseded()) == (first_version, [])
    with versions.publish() as third_version:
        pass
    assert (versions.current(), versions.superseded()) == (
        third_version,
        [first_version.folder, interrupted_version.folder],
    )


def test_materialize_writes_to_session_checkpoint_dir(spark):
    (path,) = scratch.materialize(spark.range(1).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises_configuration_error(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError):
        scratch.get_checkpoint_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
