"""Test that streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

import pyarrow.parquet as pq
import pytest

from specyard.queries import streams_sql
from specyard.session import create_small_dataframe
from specyard.sources.json_files import stream_whole_files
from specyard.sources.tables import stream_table
from specyard.streaming import tables
from specyard.streaming.ingest import (
    DistinctRecords,
    LatestRecords,
    RawFileLoad,
    ResponseIngest,
)
from specyard.streaming.job import STATE_SETTINGS
from specyard.streaming.monitors import KeyRegistry, OpenFailures, RequestHealth
from tests.support import (
    make_arrow_table,
    assert_tables_equal,
    timestamp_at,
    get_physical_plan,
    make_response_row,
    run_sql,
    make_spec_record,
    to_sorted_tuples,
    values,
    write_files,
)

JOBS = {
    ResponseIngest: ("api_responses", streams_sql.STREAM_RESPONSE_INGEST),
    RawFileLoad: ("raw_files", streams_sql.STREAM_RAW_FILE_LOAD),
    LatestRecords: ("spec_records", streams_sql.STREAM_UPSERT_LATEST),
    DistinctRecords: ("record_lines", streams_sql.STREAM_DROP_REPEATS),
    RequestHealth: ("api_responses", streams_sql.STREAM_REQUEST_HEALTH),
    OpenFailures: ("api_responses", streams_sql.STREAM_OPEN_FAILURES),
    KeyRegistry: ("record_lines", streams_sql.STREAM_KEY_REGISTRY),
}


class IncrementalStreamHarness:
    """Append files to a source table one at a time and restart the streaming job to process each one."""

    def __init__(self, spark, folder, job_class):
        self.spark = spark
        self.folder = folder
        self.job_class = job_class
        self.name = JOBS[job_class][0]
        self.table = folder / f"{self.name}.parquet"
        self.table.mkdir()

    def add(self, batch) -> None:
        pq.write_table(batch, self.table / f"{len(list(self.table.iterdir()))}.parquet")

    def job(self):
        return self.job_class(self.spark, str(self.folder / "job"))

    def catch_up(self, job=None):
        return (job or self.job()).catch_up(
            stream_table(self.spark, str(self.folder), self.name)
        )


@pytest.mark.parametrize("job_class", JOBS)
def test_output_is_unaffected_by_batching_failures_and_replays(
    spark, odd_dir, tmp_path, monkeypatch, job_class
):
    harness = IncrementalStreamHarness(spark, tmp_path, job_class)
    rows = pq.read_table(f"{odd_dir}/{harness.name}.parquet")
    batch_size = len(rows) // 3
    harness.add(rows[2 * batch_size :])
    harness.catch_up()

    def crash(*args):
        raise RuntimeError("stopped")

    # Crash once after writing a batch's files but before its commit marker, and once after committing its first output.
    write_marker = tables.files.write_text
    for batch, failing_write in (
        (rows[:batch_size], crash),
        (rows[batch_size : 2 * batch_size], lambda *args: crash(write_marker(*args))),
    ):
        harness.add(batch)
        with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
            patch.setattr(tables.files, "write_text", failing_write)
            harness.catch_up()
        result = harness.catch_up()
    assert_tables_equal(result, run_sql(odd_dir, JOBS[job_class][1]))
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_open_failures_tracks_failures_since_last_success(spark, tmp_path):
    harness = IncrementalStreamHarness(spark, tmp_path, OpenFailures)

    def process_batch(*responses):
        harness.add(make_arrow_table("api_responses", responses))
        return to_sorted_tuples(
            harness.catch_up(), "open_failures", "failing_since", "last_status"
        )

    first_failure = make_response_row(1, "", status=500)
    assert process_batch(first_failure, make_response_row(3, None, status=None)) == [
        (2, timestamp_at(1), None)
    ]
    assert process_batch(make_response_row(2, [])) == [(1, timestamp_at(3), None)]
    assert process_batch(make_response_row(4, [])) == []
    assert process_batch(first_failure, make_response_row(5, "[")) == [
        (1, timestamp_at(5), 200)
    ]


def test_failed_responses_and_incomplete_records_are_quarantined_once(spark, tmp_path):
    harness = IncrementalStreamHarness(spark, tmp_path, ResponseIngest)
    responses = [
        make_response_row(1, [make_spec_record(), make_spec_record(make=None)]),
        make_response_row(2, [make_spec_record()], status=500),
        make_response_row(3, None, status=None),
    ]
    for _ in range(2):
        harness.add(
            make_arrow_table(
                "api_responses",
                [*responses, make_response_row(4, "null"), make_response_row(5, [])],
            )
        )
        assert harness.catch_up().count() == 1
    assert to_sorted_tuples(
        harness.job().quarantine.read(), "response_id", "reason"
    ) == [
        (1, "missing:make"),
        (2, "http_error"),
        (3, "timeout"),
        (4, "bad_body"),
    ]


def test_landing_folder_files_are_loaded_incrementally(spark, tmp_path):
    job = RawFileLoad(spark, str(tmp_path / "job"))
    content = [make_spec_record(dry_weight="9 kg"), {}]
    first_batch = {"a é%.json": content, "cut.json": "[{", "zero bytes.json": ""}
    for batch in (
        first_batch,
        {"alone.json": ""},
        {"later/copy.json": content, "none.json": []},
    ):
        load_log_df = job.catch_up(
            stream_whole_files(spark, write_files(tmp_path / "landing", batch))
        )
    counts = to_sorted_tuples(load_log_df, "readable", "loaded_rows", "rejected_rows")
    assert counts == [(False, 0, 0)] * 3 + [(True, 0, 0), (True, 1, 1), (True, 1, 1)]
    assert values(job.records.read(), "file_id") == values(
        load_log_df.filter("loaded_rows = 1"), "file_id"
    )
    assert (
        to_sorted_tuples(job.records.read(), "year", "dry_weight_kg")
        == [(2019, 9.0)] * 2
    )


def test_small_batches_do_not_rewrite_upsert_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_CHANGE_FOLDERS", 3)
    table = tables.UpsertTable(spark, str(tmp_path), ["id"], keep="value >= 0")
    table.merge(spark.range(5000).selectExpr("id", "id AS value"), 0)
    for batch_id in range(1, 6):
        table.merge(
            create_small_dataframe(
                spark, [(0, batch_id), (batch_id, -1)], "id bigint, value bigint"
            ),
            batch_id,
        )
    folder_types = [folder.name.split("-")[1] for folder in sorted(tmp_path.iterdir())]
    assert folder_types == [
        "snapshot",
        "changes",
        "changes",
        "changes",
        "snapshot",
        "changes",
    ]
    assert to_sorted_tuples(table.read().filter("id < 8")) == [(0, 5), (6, 6), (7, 7)]
    assert table.superseded() == [
        str(folder) for folder in sorted(tmp_path.iterdir())[:4]
    ]


def test_append_only_table_compacts_batch_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "JOINED_FOLDERS", 2)
    table = tables.AppendOnlyTable(spark, str(tmp_path))
    for batch_id in (0, 1, 2, 3, 4, 4, 5, 6):
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert values(table.read(), "id") == list(range(7))
    assert len(list(tmp_path.iterdir())) - len(table.superseded()) == 3


def test_upsert_table_read_filters_before_deduplicating(spark, tmp_path):
    table = tables.UpsertTable(spark, str(tmp_path), ["id"])
    for batch_id, size in enumerate([5000, 3]):
        table.merge(spark.range(size).selectExpr("id", "id % 2500 AS pair"), batch_id)
    filtered_df = table.read(among=spark.range(1).toDF("pair"))
    assert get_physical_plan(filtered_df).index(
        "Exchange hashpartitioning(id"
    ) < get_physical_plan(filtered_df).index("LeftSemi")
    assert values(filtered_df, "id") == [0, 2500]


@pytest.mark.parametrize("job_class", [ResponseIngest, RawFileLoad])
def test_batch_is_parsed_once_in_jvm_for_all_outputs(
    spark, odd_dir, tmp_path, written_plans, job_class
):
    job = job_class(spark, str(tmp_path))
    stream = stream_table(spark, odd_dir, JOBS[job_class][0])
    job.catch_up(stream)
    assert written_plans and not any(
        "from_json(" in plan.partition("InMemoryRelation")[0] for plan in written_plans
    )
    assert (
        "Arrow" not in job.prepare(stream)._jdf.queryExecution().analyzed().toString()
    )
